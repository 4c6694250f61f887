"""Product analytics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import products
from tillwatch.sources.tables import read_table, read_tables


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products by revenue per week and catalog category.

    Categories come from the catalog because producer values are unreliable. Products missing from
    the catalog are excluded. Revenue is summed in integer cents to keep ranks deterministic.

    Returns revenue and orders per week, category and ``product_rank``; ties go to the smaller id.
    """
    return products.rank_best_sellers(
        *read_tables(spark, data_dir, "order_events", "products")
    )


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-order conversion rate for every catalog product.

    Identifies product pages that get traffic but no sales. A view converts if the same user orders
    the product within 24 hours, and one order can convert several views.

    Returns one row per product with its views, distinct viewers, converted views and
    ``conversion``, which is null for products with no views.
    """
    tables = read_tables(spark, data_dir, "products", "view_events", "order_events")
    return products.compute_view_conversion(*tables)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products and compute their lift.

    The itemsets are candidates for bundles. A basket holds one user's ordered products for one
    date. An itemset must appear in at least three baskets and have at least 0.1% support.

    Returns each itemset's product ids, size, basket count, ``support`` across all baskets, and
    ``lift``: the ratio of its observed frequency to that expected under independence.
    """
    return products.find_frequent_itemsets(read_table(spark, data_dir, "order_events"))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar products for each product by viewer overlap.

    Feeds the "customers also viewed" recommendations. Using the Jaccard similarity of the viewer
    sets keeps best-sellers from dominating every list. A pair of products needs at least two shared
    viewers.

    Returns up to five rows per product, by ``neighbour_rank``, with shared viewers and similarity.
    """
    return products.find_co_viewed_products(read_table(spark, data_dir, "view_events"))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the transitions between product pages.

    View counts show where visitors land; PageRank shows where their browsing leads. A transition
    occurs when a user views another product within 30 minutes.

    Returns one row per viewed product with ``moves_in``, ``moves_out`` and a ``score``. The scores
    sum to 1.
    """
    return products.compute_product_pagerank(read_table(spark, data_dir, "view_events"))
