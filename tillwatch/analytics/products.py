"""Product analytics: best sellers, view conversion and product affinity."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.aggregates import total
from tillwatch.functions.money import exact_sum
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.times import (
    DAY,
    HALF_HOUR,
    MICROSECOND,
    to_micros,
    period_number,
    week_start,
)
from tillwatch.operators.asof import asof_join
from tillwatch.operators.itemsets import frequent_sets
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.similarity import find_similar_items
from tillwatch.operators.timeline import Timeline
from tillwatch.operators.walks import compute_expected_visits
from tillwatch.storage import materialize


def select_product_interactions(events: DataFrame) -> DataFrame:
    """Select user, product and event time from the views or orders where all three are non-null."""
    columns = ("user_id", "product_id", "event_time")
    return events.filter(all_not_null(*columns)).select(*columns)


def rank_best_sellers(
    orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue per week and catalog category."""
    weekly_sales = (
        orders.filter(all_not_null("product_id", "event_time"))
        .groupBy(week_start("event_time").alias("week_start"), "product_id")
        .agg(exact_sum("amount").alias("revenue"), F.count("*").alias("order_count"))
    )
    keys = ["week_start", "category"]
    order_by = [F.desc("revenue"), "product_id"]
    ranked = top_per_group(
        weekly_sales.join(products, "product_id"), keys, order_by, top_n, "product_rank"
    )
    return ranked.select(*keys, "product_rank", "product_id", "revenue", "order_count")


def compute_view_conversion(
    products: DataFrame, views: DataFrame, orders: DataFrame, within: timedelta = DAY
) -> DataFrame:
    """Compute the share of each catalog product's views after which the viewer orders it."""
    matched = asof_join(
        select_product_interactions(views),
        orders,
        ["user_id", "product_id"],
        within,
        forward=True,
        amounts={"views": F.lit(1)},
    )
    counts = matched.groupBy("product_id").agg(
        F.sum("views").alias("views"),
        F.count_distinct("user_id").alias("viewers"),
        total(F.when(all_not_null("match"), F.col("views"))).alias("converted_views"),
    )
    return (
        products.join(counts, "product_id", "left")
        .fillna(0, ["views", "viewers", "converted_views"])
        .withColumn("conversion", F.try_divide("converted_views", "views"))
    )


def find_frequent_itemsets(
    orders: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets with support and lift, using one basket per user and day."""
    basket_items = select_product_interactions(orders).select(
        F.col("user_id").alias("owner"),
        period_number("event_time", DAY).alias("basket"),
        F.col("product_id").alias("item"),
    )
    return frequent_sets(basket_items, max_size, min_baskets, min_support).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        "support",
        "lift",
    )


def find_co_viewed_products(views: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each product's ``top_n`` most similar products by viewer overlap."""
    interactions = views.filter(all_not_null("user_id", "product_id")).select(
        F.col("user_id").alias("member"), F.col("product_id").alias("item")
    )
    return find_similar_items(interactions, top_n).select(
        F.col("item").alias("product_id"),
        F.col("rank").alias("neighbour_rank"),
        F.col("other").alias("other_product_id"),
        F.col("shared").alias("shared_viewers"),
        "similarity",
    )


def compute_product_pagerank(
    views: DataFrame, within: timedelta = HALF_HOUR, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank over user transitions between product pages.

    Each teleport restarts the random walk at a random product, so a product's stationary
    probability equals its share of the expected visits between two teleports.
    """
    page_views = select_product_interactions(views).select(
        "user_id",
        F.col("product_id").alias("target"),
        to_micros("event_time").alias("at"),
    )
    timeline = Timeline.profile(page_views, ["user_id"], "at")
    page_views = timeline.thin_crowds(page_views)
    with_previous = timeline.preceding(
        page_views, F.struct("target", "at"), "before", ties=["target"]
    )
    is_transition = (F.col("before.target") != F.col("target")) & (
        F.col("at") - F.col("before.at") <= within // MICROSECOND
    )
    # Keep non-transition views with a null source so that every viewed product appears as a target.
    source = F.when(is_transition, F.col("before.target")).alias("source")
    view_counts = materialize(with_previous.groupBy(source, "target").count())

    edges = view_counts.filter(all_not_null("source"))
    incoming = view_counts.groupBy(F.col("target").alias("node")).agg(
        total(F.when(all_not_null("source"), F.col("count"))).alias("moves_in")
    )
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("count").alias("moves_out")
    )
    nodes = materialize(
        incoming.join(outgoing, "node", "left").fillna({"moves_out": 0})
    )

    transition_probs = edges.join(nodes, F.col("source") == F.col("node")).select(
        "source",
        "target",
        (damping * F.col("count") / F.col("moves_out")).alias("probability"),
    )
    initial_weights = nodes.select(
        F.lit(0).alias("walk"), "node", F.lit(1.0).alias("weight")
    )
    visits = compute_expected_visits(transition_probs, initial_weights)
    score = F.col("visits") / visits.agg(F.sum("visits")).scalar()
    return nodes.join(visits, "node").select(
        F.col("node").alias("product_id"), "moves_in", "moves_out", score.alias("score")
    )
