"""User analytics: active users, cohort retention, RFM scores and linked accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.aggregates import total
from tillwatch.functions.money import exact_sum, finite_or_null
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.times import to_micros, week_start
from tillwatch.operators.components import connected_components
from tillwatch.operators.ranking import with_quantile_scores
from tillwatch.operators.skew import salted_join
from tillwatch.storage import materialize


def filter_valid_user_events(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("user_id", "event_time"))


def active_users(activity: DataFrame) -> DataFrame:
    """Compute exact new, daily, 7-day and 28-day active user counts for each day with activity.

    A user is counted once per rolling window, on their first active day in it: the day whose
    previous active day falls outside the window. This way only counts aggregated by day and gap
    are exploded over the following days, rather than user-level rows.
    """
    max_days = 28
    user_days = filter_valid_user_events(activity).select(
        "user_id", F.to_date("event_time").alias("day")
    )
    gap = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    is_new = F.isnull("gap").alias("is_new")
    capped_gap = F.least("gap", F.lit(max_days)).alias("gap")
    gap_counts = (
        user_days.distinct()
        .withColumn("gap", gap)
        .groupBy("day", is_new, capped_gap)
        .count()
    )
    exploded = gap_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max_days - 1)))
    )
    age = F.col("age")

    def count_users(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    def count_active_users(days: int) -> Column:
        return count_users((age < days) & (age + F.col("gap") >= days)).alias(
            f"users_{days}d"
        )

    return (
        exploded.groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            count_users((age == 0) & F.col("is_new")).alias("new_users"),
            *map(count_active_users, (1, 7, max_days)),
        )
        .filter(F.col("users_1d") > 0)
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly buyer retention and revenue, with cohorts defined by first-order week."""
    buyer_weeks = (
        filter_valid_user_events(orders)
        .groupBy("user_id", week_start("event_time").alias("week"))
        .agg(total(finite_or_null("amount")).alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    cohort_weeks = buyer_weeks.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
    ).agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_week"))
    return cohort_weeks.select(
        "cohort_week",
        "week_number",
        "buyers",
        cohort_size.alias("cohort_size"),
        (F.col("buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def compute_rfm_scores(orders: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend by quantile across all buyers."""
    buyers = (
        filter_valid_user_events(orders)
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_order"),
            F.count("*").alias("order_count"),
            exact_sum("amount").alias("spend"),
        )
    )
    metrics = {
        "recency_score": to_micros("last_order"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    return with_quantile_scores(materialize(buyers), metrics, num_quantiles)


def compute_weekly_overlap(**event_tables: DataFrame) -> DataFrame:
    """Count weekly users by the combination of named event tables they appear in."""
    flagged_dfs = [
        filter_valid_user_events(events).select(
            week_start("event_time").alias("week_start"),
            "user_id",
            *[F.lit(name == source_name).alias(name) for name in event_tables],
        )
        for source_name, events in event_tables.items()
    ]
    return (
        reduce(DataFrame.union, flagged_dfs)
        .groupBy("week_start", "user_id")
        .agg(*[F.bool_or(name).alias(name) for name in event_tables])
        .groupBy("week_start", *event_tables)
        .agg(F.count("*").alias("users"))
    )


def find_linked_accounts(activity: DataFrame) -> DataFrame:
    """Group users connected by shared sessions and return each user's group id and size.

    The group id is the smallest user id in the connected component. Users in a session are linked
    to the session's smallest user id rather than pairwise.
    """
    user_sessions = activity.filter(all_not_null("user_id")).select(
        "session_id", "user_id"
    )
    user_sessions = materialize(user_sessions.distinct())
    valid_sessions = user_sessions.filter(all_not_null("session_id"))
    shared_sessions = (
        valid_sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("anchor"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = salted_join(valid_sessions, shared_sessions, ["session_id"]).select(
        "user_id", "anchor"
    )
    members = materialize(connected_components(edges).toDF("user_id", "group_id"))
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    users = user_sessions.select("user_id").distinct()
    return users.join(
        salted_join(members, group_sizes, ["group_id"]), "user_id", "left"
    ).select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
