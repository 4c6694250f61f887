"""User analytics and order attribution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import attribution, users
from tillwatch.sources.tables import read_table, read_tables


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active users per day, with new users and stickiness.

    A user is active on any date on which they have an event.

    Returns one row per date with activity: new users, distinct users over the trailing 1, 7 and 28
    days including that date, and ``stickiness``, the ratio of daily to 28-day active users.
    """
    return users.active_users(read_table(spark, data_dir, "activity_events"))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer retention and revenue by weekly cohort.

    Separates retention from acquisition. A buyer's cohort is the week of their first order, with
    weeks starting on Monday.

    Returns one row per cohort and elapsed ``week_number`` with orders: the buyer count, the cohort
    size, their ratio as ``retention``, and revenue.
    """
    return users.compute_cohort_retention(read_table(spark, data_dir, "order_events"))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Used for campaign targeting. Each score is the buyer's quintile among all buyers, with 5 the
    best. Tied values share the lower score.

    Returns one row per buyer with the last order time, order count and spend, and the three scores.
    """
    return users.compute_rfm_scores(read_table(spark, data_dir, "order_events"))


def weekly_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each week's users by whether they had a session, viewed a product and ordered.

    Shows how many users only browse, and reveals tracking gaps such as buyers without a session.

    Returns the exact ``users`` count per week and observed combination of the three flags.
    """
    return users.compute_weekly_overlap(
        was_active=read_table(spark, data_dir, "activity_events"),
        viewed=read_table(spark, data_dir, "view_events"),
        ordered=read_table(spark, data_dir, "order_events"),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared sessions.

    A component is likely one household, or one person with several accounts. Links are transitive
    with no depth limit, so a shared guest account can connect many users.

    Returns one row per user with ``group_id``, the smallest user id in the component, and
    ``group_size``. An unlinked user has a group size of 1.
    """
    return users.find_linked_accounts(read_table(spark, data_dir, "activity_events"))


def revenue_by_device_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order's revenue to the device and location of the buyer's latest activity.

    Orders have no device or location, so both are taken from the buyer's latest event as of the
    order time, with a 30-minute lookback.

    Returns orders and revenue per device and location. Unmatched orders are grouped into one row
    with ``matched`` set to false, so every order is counted once.
    """
    orders_df, activity_df = read_tables(
        spark, data_dir, "order_events", "activity_events"
    )
    return attribution.attribute_to_latest_activity(orders_df, activity_df)


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the last external referrer that sent the buyer to a product page.

    Uses last-touch attribution: an order is credited to the referrer of the buyer's latest
    externally referred view of any product, with a seven-day lookback.

    Returns orders and revenue per ``host``, with a null host for unattributed orders.
    """
    orders_df, views_df = read_tables(spark, data_dir, "order_events", "view_events")
    return attribution.attribute_to_last_referrer(orders_df, views_df)


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of conversions that would be lost without each external referrer.

    Last-touch attribution ignores referrers earlier in a journey. This models converting and
    non-converting journeys as a Markov chain. A referrer's removal effect is the relative drop in
    conversion probability when every journey through it is treated as non-converting.

    Returns one row per ``host`` with its ``touches`` and its ``removal_effect`` from 0 to 1, which
    is null if no journey converts.
    """
    orders_df, views_df = read_tables(spark, data_dir, "order_events", "view_events")
    return attribution.compute_removal_effects(orders_df, views_df)
