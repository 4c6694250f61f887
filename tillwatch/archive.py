"""Event archives deduplicated by id, and the daily metrics table built from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ACTIVITY, KINDS, ORDER, VIEW, EventKind, field_type
from tillwatch.functions.aggregates import total
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.times import DAY, period_number
from tillwatch.operators.messages import decode
from tillwatch.operators.sieve import RepeatSieve
from tillwatch.sinks.upsert import PartitionSpec, UpsertTable, partition_by_period
from tillwatch.sources.tables import MESSAGE_SCHEMA
from tillwatch.storage import cached, materialize, scratch_scope

_DAILY_SCHEMA = (
    "event_date date, order_count bigint, total_revenue double, buyers bigint, "
    "event_count bigint, sessions bigint, view_count bigint, visitors bigint"
)


class EventArchive:
    """Stores the latest version of each event of a ``kind`` in ``path/events``, partitioned by day.

    Versions are ranked by latest event time, then origin (archive over topic), then highest amount
    and highest remaining values, so the result is independent of merge order. Records missing an
    id or event time cannot be ranked and are quarantined in ``path/set_aside``.
    """

    def __init__(self, spark: SparkSession, kind: EventKind, path: str):
        self._kind, self._id = kind, kind.fields[0]
        schema = f"{kind.schema}, origin string"
        self.events = UpsertTable(
            spark, f"{path}/events", schema, partition_by_period("event_time", DAY)
        )
        self.set_aside = UpsertTable(
            spark,
            f"{path}/set_aside",
            f"{schema}, {MESSAGE_SCHEMA}, copies bigint",
            PartitionSpec(
                F.coalesce(period_number("broker_time", DAY), F.lit(0)),
                "day of arrival",
            ),
            _deduplicate_with_max_copies,
        )

    def merge_events(self, events: DataFrame) -> None:
        """Upsert typed events with origin ``archive``."""
        typed_columns = {
            name: F.col(name).cast(field_type(name)) for name in self._kind.fields
        }
        self._merge(events.withColumns({**typed_columns, "origin": F.lit("archive")}))

    def merge_messages(self, messages: DataFrame) -> None:
        """Decode messages and upsert them with origin ``topic``."""
        invalid_payload = F.when(
            ~all_not_null(self._id, "event_time"), F.col("payload")
        )
        decoded = (
            decode(messages, self._kind)
            .drop("is_object")
            .withColumn("payload", invalid_payload)
        )
        with cached(decoded):
            self._merge(decoded.withColumn("origin", F.lit("topic")))

    def _merge(self, updates: DataFrame) -> None:
        """Quarantine invalid ``updates`` and upsert the latest version of the rest.

        Only ids that may have duplicates are ranked, in the same pass that extracts invalid
        records. For stored partitions with no such id, only ids and event times are scanned.
        """
        is_valid = all_not_null(self._id, "event_time")
        events = updates.filter(is_valid).select(*self._kind.columns, "origin")
        stored = self.events.read().withColumn("part", self.events.layout.number)
        with scratch_scope():
            dup_filter = RepeatSieve(
                events, self._id, stored=None if self.events.is_empty() else stored
            )
            stored_candidates = dup_filter.suspects(
                self.events.read(dup_filter.parts_with_repeats)
            )
            latest = materialize(
                self._best(
                    dup_filter.suspects(updates, also=~is_valid), stored_candidates
                )
            )
            self.set_aside.merge(
                latest.filter(~is_valid).select("unusable.*", "copies")
            )
            self._keep_latest(events, latest.filter(is_valid), dup_filter)

    def _keep_latest(
        self, events: DataFrame, latest: DataFrame, dup_filter: RepeatSieve
    ) -> None:
        """Overwrite the day partitions that receive a new version or contain a superseded one.

        ``latest`` replaces the duplicate candidates in both the incoming ``events`` and the stored
        partitions. All other rows are written to their partition without ranking, or left in place
        if that partition is unchanged.
        """
        unique_events = dup_filter.singles(events)
        if self.events.is_empty():
            self.events.replace(
                unique_events.unionByName(latest.select(events.columns))
            )
            return
        times = F.explode(F.array_compact(F.array("event_time", "rival_time"))).alias(
            "event_time"
        )
        changes = (
            latest.filter("is_new")
            .select(times)
            .union(unique_events.select("event_time"))
        )
        if days := self.events.partitions_of(changes):
            deduped = latest.filter(self.events.layout.number.isin(days)).select(
                events.columns
            )
            retained = dup_filter.singles(
                self.events.read(days & dup_filter.parts_with_repeats)
            )
            retained = retained.unionByName(
                self.events.read(days - dup_filter.parts_with_repeats)
            )
            self.events.replace(
                retained.unionByName(unique_events).unionByName(deduped), days
            )

    def _best(self, updates: DataFrame, stored_candidates: DataFrame) -> DataFrame:
        """Return the highest-ranked version of each id.

        ``is_new`` marks an incoming version, and ``rival_time`` is the stored version's event time.
        Invalid records are not ranked: each distinct one gets its own row, with the record in
        ``unusable`` and its count in ``copies``.
        """
        is_valid = all_not_null(self._id, "event_time")
        empty_df = self.set_aside.read([]).drop("copies")
        incoming = empty_df.unionByName(updates, allowMissingColumns=True).select(
            empty_df.columns
        )
        invalid_record = F.when(~is_valid, F.struct(*empty_df.columns)).alias(
            "unusable"
        )
        tiebreakers = sorted(self._kind.fields[1:], key=lambda name: name != "amount")
        is_archived = (F.col("origin") == "archive").alias("is_archived")
        sort_key = F.struct(
            "event_time", is_archived, *tiebreakers, "origin", "stored_time"
        )
        combined = stored_candidates.withColumn(
            "stored_time", F.col("event_time")
        ).unionByName(incoming, True)
        latest = combined.groupBy(self._id, invalid_record).agg(
            F.max(F.when(is_valid, sort_key)).alias("best"),
            F.max("stored_time").alias("rival_time"),
            F.count("*").alias("copies"),
        )
        is_new = F.isnull("best.stored_time").alias("is_new")
        return latest.select(
            self._id, "best.*", "rival_time", is_new, "unusable", "copies"
        ).drop("is_archived", "stored_time")


class DailyClose:
    """Maintains the three ``archives`` under ``path`` and a daily sales and traffic table.

    Each daily row records the archive state it was built from, so ``publish`` detects stale days
    even if a previous run failed between merging and publishing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.archives = {
            k: EventArchive(spark, k, f"{path}/{k.name}_archive") for k in KINDS
        }
        self._daily = UpsertTable(
            spark,
            f"{path}/daily",
            f"{_DAILY_SCHEMA}, built_from string",
            PartitionSpec(F.lit(0), "one partition"),
        )

    def read(self) -> DataFrame:
        return self._daily.read().drop("built_from")

    def close(self, topics: Mapping[EventKind, DataFrame]) -> None:
        """Merge the messages of every topic, and publish only once all merges have succeeded."""
        for kind, messages in topics.items():
            self.archives[kind].merge_messages(messages)
        self.publish()

    def publish(self) -> None:
        """Recompute all days with changed events in a single write, preserving the other rows."""
        stamps = [archive.events.stamps() for archive in self.archives.values()]
        current_stamps = {
            day: " ".join(by_day.get(day, "-") for by_day in stamps)
            for day in set().union(*stamps)
        }
        published = self._daily.read()
        day = F.unix_date("event_date")
        published_stamps = dict(published.select(day, "built_from").collect())
        stale_days = sorted(
            {
                epoch_day
                for epoch_day, _ in current_stamps.items() ^ published_stamps.items()
            }
        )
        if stale_days:
            events = {
                kind: archive.events.read(stale_days)
                for kind, archive in self.archives.items()
            }
            stamp_map = F.map_from_arrays(
                F.lit(stale_days),
                F.lit([current_stamps.get(epoch_day, "") for epoch_day in stale_days]),
            )
            recomputed = compute_daily_metrics(events).withColumn(
                "built_from", stamp_map[day]
            )
            self._daily.replace(
                published.filter(~day.isin(stale_days)).unionByName(recomputed), [0]
            )


def compute_daily_metrics(events: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Compute daily sales and traffic metrics from the typed ``events`` of each kind.

    Grouping sets aggregate each event by both user and session. This single aggregation yields all
    three distinct counts and partially aggregates hot keys (shared accounts) before the shuffle.
    """
    tagged_dfs = (
        rows.withColumn("kind", F.lit(kind.name)) for kind, rows in events.items()
    )
    all_events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    dated_events = all_events.withColumn("event_date", F.to_date("event_time"))
    count_columns = {"order_count": ORDER, "event_count": ACTIVITY, "view_count": VIEW}
    keys = ["event_date", "user_id", "session_id"]
    metrics_by_id = dated_events.groupingSets([keys[:2], keys[::2]], *keys).agg(
        (F.grouping("session_id") == 1).alias("is_user"),
        F.sum("amount").alias("revenue"),
        *[
            F.count_if(F.col("kind") == kind.name).alias(name)
            for name, kind in count_columns.items()
        ],
    )
    is_user = F.col("is_user")
    return metrics_by_id.groupBy("event_date").agg(
        *[total(F.when(is_user, F.col(name))).alias(name) for name in count_columns],
        F.sum(F.when(is_user, F.col("revenue"))).alias("total_revenue"),
        F.count_if(all_not_null("user_id") & (F.col("order_count") > 0)).alias(
            "buyers"
        ),
        F.count("session_id").alias("sessions"),
        F.count("user_id").alias("visitors"),
    )


def _deduplicate_with_max_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the maximum ``copies`` so that repeated merges are idempotent."""
    return rows.groupBy(rows.drop("copies").columns).agg(
        F.max("copies").alias("copies")
    )
