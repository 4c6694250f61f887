"""Order attribution by device, location and external referrer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.analytics.users import filter_valid_user_events
from tillwatch.functions.aggregates import total
from tillwatch.functions.evaluation import once
from tillwatch.functions.money import finite_or_null
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.text import url_host
from tillwatch.functions.times import HALF_HOUR, WEEK, to_micros
from tillwatch.operators.asof import asof_join
from tillwatch.operators.timeline import Timeline
from tillwatch.operators.walks import compute_visits_and_hit_probability
from tillwatch.storage import materialize

OWN_HOST = "shop.example"

# Sentinel start and conversion states. Hostnames cannot contain a slash, so these never collide.
_START, _WON = "/start", "/won"
_NEGLIGIBLE_EFFECT = 1e-9


def touches(views: DataFrame, own_host: str = OWN_HOST) -> DataFrame:
    """Return views from external referrers, with the referrer's ``host``."""
    host = once(url_host("referrer")).alias("host")
    referrals = (
        filter_valid_user_events(views)
        .filter(all_not_null("referrer"))
        .select("user_id", "event_time", host)
    )
    return referrals.filter(~F.col("host").isin("", own_host))


def attribute_to_latest_activity(
    orders: DataFrame, activity: DataFrame, lookback: timedelta = HALF_HOUR
) -> DataFrame:
    """Aggregate orders and revenue by the buyer's last device and location within ``lookback``."""
    matched = F.col("match").isNotNull().alias("matched")
    return _attribute_orders(
        orders, activity, lookback, ["device", "location"], matched
    )


def attribute_to_last_referrer(
    orders: DataFrame,
    views: DataFrame,
    lookback: timedelta = WEEK,
    own_host: str = OWN_HOST,
) -> DataFrame:
    """Aggregate orders and revenue by last external referrer within ``lookback`` (null if none)."""
    return _attribute_orders(orders, touches(views, own_host), lookback, ["host"])


def _attribute_orders(
    orders: DataFrame,
    touchpoints: DataFrame,
    lookback: timedelta,
    columns: list[str],
    *extra_keys: Column,
) -> DataFrame:
    measures = {"order_count": F.lit(1), "revenue": finite_or_null("amount")}
    attributed = asof_join(
        orders, touchpoints, ["user_id"], lookback, take=columns, amounts=measures
    )
    return attributed.groupBy(
        *extra_keys, *[F.col("match")[name].alias(name) for name in columns]
    ).agg(F.sum("order_count").alias("order_count"), total("revenue").alias("revenue"))


def compute_removal_effects(
    orders: DataFrame, views: DataFrame, own_host: str = OWN_HOST
) -> DataFrame:
    """Compute the fraction of conversions lost by removing each external referrer.

    A journey is a user's touchpoints up to an order (converted) or after their last order (not
    converted). Journeys define a Markov chain over referrer hosts, and removing a host loses the
    walks that visit it and then convert. The number of walks that visit a host is its touchpoint
    count divided by the expected number of visits per such walk.
    """
    transitions = materialize(
        _count_journey_transitions(orders, touches(views, own_host))
    )
    touch_counts = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("count").alias("touches")
    )
    conversions = (
        transitions.filter(F.col("target") == _WON).agg(F.sum("count")).scalar()
    )
    effect = F.col("touches") / F.col("visits") * F.col("goal_chance") / conversions
    host_stats = touch_counts.join(
        compute_visits_and_hit_probability(transitions, _WON), "node"
    ).filter(F.col("node") != _WON)
    return host_stats.select(
        F.col("node").alias("host"),
        "touches",
        F.when(effect < _NEGLIGIBLE_EFFECT, 0.0)
        .otherwise(effect)
        .alias("removal_effect"),
    )


def _count_journey_transitions(orders: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Count start-to-host, host-to-host and host-to-conversion transitions."""
    event_micros = to_micros("event_time").alias("at")
    events = touchpoints.select(
        "user_id", event_micros, F.col("host").alias("target")
    ).union(
        filter_valid_user_events(orders).select("user_id", event_micros, F.lit(_WON))
    )
    timeline = Timeline.profile(events, ["user_id"], "at")
    events = timeline.thin_crowds(events).withColumn(
        "is_order", F.col("target") == _WON
    )
    event = F.struct("at", "target")
    with_previous = timeline.preceding(
        events, event, "before", ties=["is_order", "target"]
    )
    source = F.coalesce(F.nullif(F.col("before.target"), F.lit(_WON)), F.lit(_START))
    return (
        with_previous.filter(~event.eqNullSafe(F.col("before")))
        .withColumn("source", source)
        .filter((F.col("source") != _START) | ~F.col("is_order"))
        .groupBy("source", "target")
        .count()
    )
