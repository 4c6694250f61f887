"""Deduplicate lines by exact match or bounded edit distance."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.documents import (
    WHITESPACE_CHARS,
    document_key,
    let,
    bloom_join_annotations,
    text_or_empty,
    unwrap_columns,
    join_annotations,
    wrap_columns,
)
from tillwatch.llm.repeats import with_first_occurrence
from tillwatch.operators.skew import salted_join
from tillwatch.storage import materialize

_LENGTH_STEP = 16
_MAX_BLOCKS = 64
_MAX_FRAGMENT_LENGTH = 128


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` edits of an earlier line.

    Lines are trimmed, compared by Levenshtein distance over code points, and ordered by document,
    then line number. An earlier line counts as a match even if it is itself removed.
    ``removed_lines`` lists the zero-based numbers of the removed lines.

    Two lines within the threshold share a deletion variant, produced by deleting at most
    ``max_edits`` characters from each. Variants are hashed and joined, and each candidate's
    distance is verified. For one edit, a lossless prefilter first finds the fragments in which a
    deletion can produce a match. Higher thresholds emit about length ** max_edits variants per line
    and are best suited to short lines.

    Every row is returned, even if all its lines are removed. Blank lines are kept, and null text
    becomes empty. Null ids sort last. Rows with the same id and text are treated as one document
    and get the same result; other rows with equal ids are ordered by text hash. Lines may have any
    length. Empty input gives empty output. Other columns pass through unless an output column has
    the same name.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    rows = wrap_columns(docs, doc=document_key())
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    digest = F.unhex(F.md5("line")).alias("digest")
    half_keys = _split_into_blocks(
        F.col("line"), F.lit(0), lambda _: F.lit(2), keys_only=True
    ).alias("halves")
    occurrences = materialize(
        _locate_nonblank_lines(lines).select("place", digest, half_keys)
    )
    is_first = (F.col("place") == F.col("first")).alias("is_first")
    flagged = materialize(
        with_first_occurrence(occurrences).select("place", "halves", is_first)
    )
    duplicates = flagged.filter(~F.col("is_first")).select("place")
    if max_edits:
        distinct_lines = flagged.filter("is_first")
        fragments = _build_candidate_fragments(texts, distinct_lines, max_edits)
        duplicates = duplicates.union(_find_near_duplicate_lines(fragments, max_edits))

    line_numbers = F.coalesce("numbers", F.array().cast("array<int>"))
    annotated = join_annotations(
        rows, materialize(_collect_line_numbers(duplicates)), "doc"
    )
    deduped_text = _remove_lines(text_or_empty("row.text"), line_numbers)
    return unwrap_columns(annotated, text=deduped_text, removed_lines=line_numbers)


def _locate_nonblank_lines(lines: DataFrame) -> DataFrame:
    """Return the location (``place``) and trimmed text of each non-blank ``line``."""
    # Trimming scans the whole line, so apply it only to the few lines that need it.
    needs_trim = reduce(
        or_, map(F.col("line").endswith, WHITESPACE_CHARS), F.ascii("line") <= ord(" ")
    )
    line = F.when(needs_trim, F.btrim("line", F.lit(WHITESPACE_CHARS))).otherwise(
        F.col("line")
    )
    trimmed = lines.select(F.struct("doc", "number").alias("place"), line.alias("line"))
    return trimmed.filter(F.col("line") != "")


def _collect_line_numbers(locations: DataFrame) -> DataFrame:
    line_numbers = F.sort_array(F.collect_set("place.number"))
    return locations.groupBy(F.col("place.doc").alias("doc")).agg(
        line_numbers.alias("numbers")
    )


def _lookup_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    matched = bloom_join_annotations(
        texts, materialize(_collect_line_numbers(locations)), "doc"
    )
    lines = let(
        F.split("text", "\n"),
        lambda all_lines: F.transform(
            "numbers", lambda index: F.struct(index, all_lines[index])
        ),
    )
    return _locate_nonblank_lines(
        matched.select("doc", F.inline(lines).alias("number", "line"))
    )


def _build_candidate_fragments(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the fragments that need deletion variants, keyed by a hash of the surrounding text.

    Lines that share a half are split into blocks, and long blocks with a shared key are split
    again. A fragment exactly at the length limit is both emitted and split again, so it can match
    either a shorter or a longer fragment.
    """
    line_cols = (
        "place",
        F.lit(0).cast("bigint").alias("key"),
        F.col("line").alias("fragment"),
    )
    if max_edits > 1:
        return materialize(_lookup_lines(texts, distinct_lines).select(*line_cols))
    half_keys = distinct_lines.select("place", F.explode("halves").alias("key"))
    pending = _lookup_lines(texts, _filter_shared_keys(half_keys)).select(*line_cols)
    results = []

    def count_blocks(length: Column) -> Column:
        return F.least(F.floor(F.sqrt(length)) + 1, F.lit(_MAX_BLOCKS))

    while not results or not pending.isEmpty():
        blocks = pending.select(
            "place",
            F.inline(_split_into_blocks(F.col("fragment"), F.col("key"), count_blocks)),
        )
        candidates = materialize(_filter_shared_keys(materialize(blocks)))
        results.append(candidates.filter(F.length("fragment") <= _MAX_FRAGMENT_LENGTH))
        pending = candidates.filter(F.length("fragment") >= _MAX_FRAGMENT_LENGTH)
    return reduce(DataFrame.union, results)


def _split_into_blocks(
    line: Column,
    parent_key: Column,
    count_blocks: Callable[[Column], Column],
    keys_only: bool = False,
) -> Column:
    """Split ``line`` into ``count_blocks(length)`` keyed fragments.

    Each key hashes ``parent_key`` with the text before and after the fragment. Lines one edit apart
    have the same prefix and suffix around the edit, so they share the key of the block containing
    it, provided their block boundaries align. To align them, the prefix is measured from the start
    and the suffix from the end, both based on the shorter line's length, rounded down. Since a line
    may be the shorter or the longer of a pair, it can have two such lengths.
    """

    def build_blocks(length: Column) -> Column:
        def build_block(index: Column) -> Column:
            prefix_len = F.floor(length * index / count_blocks(length)).cast("int")
            suffix_len = (
                length - F.floor(length * (index + 1) / count_blocks(length))
            ).cast("int")
            key = F.xxhash64(
                parent_key,
                length,
                index,
                F.left(line, prefix_len),
                F.right(line, suffix_len),
            )
            fragment = F.substr(
                line, prefix_len + 1, F.length(line) - prefix_len - suffix_len
            )
            return (
                key
                if keys_only
                else F.struct(key.alias("key"), fragment.alias("fragment"))
            )

        return F.transform(
            F.sequence(F.lit(0).cast("bigint"), count_blocks(length) - 1), build_block
        )

    lengths = let(F.length(line), lambda length: F.array(length, length - 1))
    rounded_lengths = F.transform(
        lengths, lambda length: length - length % _LENGTH_STEP
    )
    return F.flatten(F.transform(F.array_distinct(rounded_lengths), build_blocks))


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    shared_keys = df.groupBy("key").count().filter(F.col("count") > 1).select("key")
    return salted_join(df, shared_keys, ["key"])


def _generate_deletion_variants(fragments: DataFrame, max_edits: int) -> DataFrame:
    """Emit a rekeyed row for each variant of a fragment with up to ``max_edits`` deletions.

    ``gaps`` holds the deletion positions in ascending order, with 0 for each unused deletion.
    """
    variant, pos = F.col("rest"), F.col("gap")
    no_deletions = F.array().cast("array<int>")
    df = fragments.withColumns(
        {"rest": F.col("fragment"), "gap": F.lit(0), "gaps": no_deletions}
    )
    for _ in range(max_edits):
        positions = F.when(pos <= F.length(variant), F.sequence(pos, F.length(variant)))
        edited = F.when(
            pos > 0, F.overlay(variant, F.lit(""), pos, F.lit(1))
        ).otherwise(variant)
        df = df.withColumn("gap", F.explode(positions))
        df = df.withColumns({"rest": edited, "gaps": F.array_append("gaps", pos)})
    return df.select(
        F.xxhash64("key", variant).alias("key"), "gaps", "place", "fragment"
    )


def _find_near_duplicate_lines(fragments: DataFrame, max_edits: int) -> DataFrame:
    """Return the locations of lines that have a verified match with an earlier line.

    Lines that produce a variant through the same deletion positions align with any third line in
    the same way, so the earliest represents the group. This limits join fan-out however many lines
    share a variant. Equal keys imply equal surrounding text, so the distance between two fragments
    equals the distance between their lines.
    """
    variants = materialize(
        _filter_shared_keys(_generate_deletion_variants(fragments, max_edits))
    )
    earliest = F.min(F.struct("place", "fragment")).alias("earliest")
    representatives = variants.groupBy("key", "gaps").agg(earliest).drop("gaps")
    distance = F.levenshtein("fragment", "earliest.fragment", max_edits)
    candidate_pairs = salted_join(variants, representatives, ["key"])
    is_later = F.col("place") > F.col("earliest.place")
    return candidate_pairs.filter(is_later & (distance >= 0)).select("place")


def _remove_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at ``indices``, which must be sorted in ascending order."""

    def join_remaining(lines: Column) -> Column:
        def slice_between(lower: Column, upper: Column) -> Column:
            return F.slice(lines, lower + 2, upper - lower - 1)

        bounds = F.array_prepend(indices, -1), F.array_append(indices, F.size(lines))
        return F.array_join(F.flatten(F.zip_with(*bounds, slice_between)), "\n")

    return F.when(F.size(indices) == 0, text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )
