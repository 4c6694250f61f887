"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks of words."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_CHAR_PATTERN,
    document_key,
    text_or_empty,
    total,
    unwrap_columns,
    join_annotations,
    word_count,
    wrap_columns,
)
from tillwatch.session import get_shuffle_partitions
from tillwatch.storage import materialize

_BUCKETS_PER_TASK = 4


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources in code point order, with the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 32,
    num_shards: int = 16,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Compute how many words to sample from each document for a mix weighted by ``source``.

    The mix contains ``budget`` times the corpus word count. ``compute_source_targets`` allocates
    those words by ``weight``, an expression over ``source`` and ``source_size``, and
    ``allocate_block_quotas`` converts the targets to whole blocks per shard. Each source's
    documents are ordered by a hash seeded with ``seed``, repeated ``max_epochs`` times, and split
    into blocks of ``block_words``, which fill the shard quotas in order. A document is assigned
    entirely to the shard in which it starts. The document that crosses the end of a source's quota
    is included or dropped in full, whichever is closer to the target, and is truncated at the quota
    only if both options would miss the target by more than a block.

    Adds ``size`` (word count), ``source_size``, ``target``, ``taken`` (sampled words, including
    repeats) and ``draws`` (the epoch, shard and word count of each sample). Each source is split
    into hash-range buckets (the ``lane`` column), so a large source spreads across all tasks, and
    the result does not depend on the task count. Only the table with one row per source is ranked
    in a single task.

    A null source is treated like any other. Null or empty text has size 0 and is never sampled.
    A long text spans several blocks. Ids may be null or duplicated, and duplicate rows each count.
    Empty input gives empty output. Other columns pass through unless an output column has the same
    name. If ``keep_text`` is false, ``text`` is dropped before the shuffle.
    """
    doc_hash = F.xxhash64(F.lit(seed), document_key())
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    bucket = F.struct(
        F.col("source").alias("source"),
        F.shiftright(doc_hash, 64 - bucket_bits).alias("no"),
    )
    rows = wrap_columns(
        docs, lane=bucket, lot=doc_hash, size=word_count(text_or_empty())
    )
    if not keep_text:
        rows = materialize(rows.withColumn("row", F.col("row").dropFields("text")))

    buckets = materialize(rows.groupBy("lane").agg(F.sum("size").alias("lane_size")))
    sources = buckets.groupBy("lane.source").agg(
        F.sum("lane_size").alias("source_size")
    )
    targets = materialize(
        compute_source_targets(sources.withColumn("weight", weight), budget, max_epochs)
    )
    shard_ranges = _compute_shard_ranges(
        allocate_block_quotas(targets, block_words, num_shards), block_words, max_epochs
    )

    bucket_window = Window.partitionBy("lane").orderBy("lot", "row.doc_id")
    start = F.col("lane_start") + _exclusive_running_sum(F.col("size"), bucket_window)
    bucket_plan = materialize(_plan_buckets(buckets, shard_ranges))
    with_offsets = join_annotations(rows, bucket_plan, "lane").withColumn(
        "start", start
    )
    mix = with_offsets.withColumn(
        "draws", _compute_samples(F.col("start"), F.col("size"), block_words)
    )
    results = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unwrap_columns(
        mix, **results, taken=total(F.col("draws.words")), draws=F.col("draws")
    )


def explode_samples(mix: DataFrame) -> DataFrame:
    """Return one row per sample from ``mix_sources``, with ``epoch``, ``shard`` and ``text``."""
    rows = wrap_columns(mix, draw=F.explode("draws"))
    text = F.col("row.text")
    num_words = F.col("draw.words")
    tokens = F.split(text, f"(?<={WORD_CHAR_PATTERN})(?={WHITESPACE_PATTERN})")
    truncated = F.array_join(F.slice(tokens, 1, num_words.cast("int")), "")
    sampled = F.when(num_words < F.col("row.size"), truncated).otherwise(text)
    return unwrap_columns(
        rows, text=sampled, epoch=F.col("draw.epoch"), shard=F.col("draw.shard")
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``: its share by ``weight`` of ``budget`` times the total size.

    Targets are capped at ``max_epochs`` times ``source_size``, and the excess is redistributed to
    the other sources by weight. A null or non-positive weight gives a target of zero.

    This is a water-filling allocation: sources reach their caps in order of size divided by weight.
    Assuming that exactly the first k are capped gives a level (words per unit of weight) for the
    rest, and the correct level is the maximum over all k.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    cap_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    global_window = Window.partitionBy()
    words_left = budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum(cap, cap_order)
    weight_left = F.sum(weight).over(global_window) - _exclusive_running_sum(
        weight, cap_order
    )
    level = F.when(weight > 0, words_left / F.greatest(weight_left, weight))
    allocation = F.coalesce(weight * F.max("level").over(global_window), F.lit(0.0))
    with_levels = sources.withColumn("level", level)
    return with_levels.select(
        "source", "source_size", F.least(cap, allocation).alias("target")
    )


def allocate_block_quotas(
    targets: DataFrame, block_words: int, num_shards: int
) -> DataFrame:
    """Compute the number of ``blocks`` and the ``first_block`` for each source and ``shard``.

    Block n of a source (zero-based) has the quotient target / (2n + 1). Blocks are allocated by
    descending quotient, with ties broken by source name, and fill the shards in order. Every prefix
    of the shards is therefore a Sainte-Laguë apportionment, and rounding errors never accumulate.

    Rounding changes the total by at most half a block per source. All but a few of each source's
    blocks are therefore determined in advance, and only the remaining candidates are ranked.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    total_words = F.sum("target").over(global_window)
    sources = targets.withColumns(
        {
            "share": F.coalesce(F.try_divide("target", total_words), F.lit(0.0)),
            "all_blocks": F.round(F.round(total_words) / block_words),
            "margin": F.count("*").over(global_window),
        }
    )
    num_blocks = F.col("seats")
    share = F.col("share")
    margin = F.col("margin")
    candidates = (
        sources.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        .repartition("shard")
        .withColumn(
            "seats", F.floor(F.col("all_blocks") * (F.col("shard") + 1) / num_shards)
        )
        .withColumn(
            "safe", F.greatest(F.floor(share * (num_blocks - margin)), F.lit(0))
        )
        .withColumn(
            "block",
            F.explode(F.sequence("safe", F.ceil(share * (num_blocks + margin)))),
        )
    )
    quotient = F.col("target") / (2 * F.col("block") + 1)
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
    )
    guaranteed = F.sum(F.when(F.col("block") == F.col("safe"), F.col("safe"))).over(
        shard_window
    )
    cumulative = (
        candidates.withColumn("won", rank <= num_blocks - guaranteed)
        .groupBy(*targets.columns, "shard")
        .agg((F.min("safe") + F.count_if("won")).alias("so_far"))
    )
    offset = F.lag("so_far", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    quotas = cumulative.withColumns(
        {"first_block": offset, "blocks": F.col("so_far") - offset}
    )
    return quotas.drop("so_far")


def _compute_shard_ranges(
    quotas: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Compute, per source, the range of word offsets that each shard samples in each epoch."""
    epoch_offset = F.col("epoch") * F.col("source_size")
    start = F.col("first_block") * block_words - epoch_offset
    end = start + F.col("blocks") * block_words
    limit = F.col("all_blocks") * block_words - epoch_offset
    span = F.struct(
        "epoch", "shard", start.alias("start"), end.alias("end"), limit.alias("last")
    )
    return (
        quotas.withColumn(
            "all_blocks", F.sum("blocks").over(Window.partitionBy("source"))
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .groupBy("source", "source_size", "target")
        .agg(F.sort_array(F.collect_list(span)).alias("stretches"))
    )


def _plan_buckets(buckets: DataFrame, shard_ranges: DataFrame) -> DataFrame:
    """Return each bucket's start offset within its source and the shard ranges that overlap it."""
    start = F.col("lane_start")
    size = F.col("lane_size")
    source_window = Window.partitionBy("lane.source").orderBy("lane.no")
    overlaps = F.filter(
        "stretches", lambda span: (span.end > start) & (span.start < start + size)
    )
    return (
        buckets.withColumn("lane_start", _exclusive_running_sum(size, source_window))
        .join(shard_ranges, F.col("lane.source").eqNullSafe(F.col("source")))
        .select(
            "lane", "lane_start", "source_size", "target", overlaps.alias("stretches")
        )
    )


def _compute_samples(start: Column, size: Column, block_words: int) -> Column:
    def contains_start(span: Column) -> Column:
        return (size > 0) & (span.start <= start) & (start < span.end)

    def build_sample(span: Column) -> Column:
        quota_left = span.last - start
        target_left = F.col("target") - span.epoch * F.col("source_size") - start
        rounded = F.when(2 * target_left >= size, size).otherwise(0)
        tail_words = F.when(
            F.abs(rounded - target_left) <= block_words, rounded
        ).otherwise(quota_left)
        num_words = (
            F.when(size <= quota_left, size).otherwise(tail_words).alias("words")
        )
        return F.struct(span.epoch.alias("epoch"), span.shard.alias("shard"), num_words)

    samples = F.transform(F.filter("stretches", contains_start), build_sample)
    return F.filter(samples, lambda sample: sample.words > 0)


def _exclusive_running_sum(value: Column, window: Window) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
