"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHAR_PATTERN}+"), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def document_key(*sort_cols: Column) -> Column:
    """Build a non-null document key that sorts by ``sort_cols``, then id, with nulls last."""
    sort_fields = [field for column in sort_cols for field in (column.isNull(), column)]
    return F.struct(
        *(field.alias(f"rank{n}") for n, field in enumerate(sort_fields)),
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_hash"),
    )


def join_annotations(
    rows: DataFrame, annotations_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join text ``rows`` to a narrow ``annotations_df``, using a hash join to avoid sorting."""
    # Stored structs have nullable fields, so cast the key first. An implicit cast in the join would
    # hide the partitioning from a downstream window, which would then shuffle the texts again.
    aligned = rows.withColumn(key, F.col(key).cast(annotations_df.schema[key].dataType))
    return aligned.join(annotations_df.hint("shuffle_hash"), key, how)


def bloom_join_annotations(
    rows: DataFrame, annotations_df: DataFrame, key: str
) -> DataFrame:
    """Inner join text ``rows`` to a narrow ``annotations_df``, which is read twice.

    A Bloom filter on the join key (at most 2 ** 20 64-bit words) drops unmatched rows before the
    shuffle. It is selective up to about ten million annotations; beyond that, results stay correct
    but the false positive rate rises.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 44)
    shifts = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(3)
    ]
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.expr("1L"), n) for n in shifts),
    )
    bloom = annotations_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom), may_match, "left_semi").join(
        annotations_df.hint("shuffle_hash"), key
    )


def wrap_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    return docs.select(F.struct("*").alias("row"), *_alias_columns(temp_cols))


def unwrap_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_columns``; ``result_cols`` replace or follow them."""
    restored_cols = {
        name: result_cols.pop(name.lower(), F.col("row")[name])
        for name in rows.schema["row"].dataType.fieldNames()
    }
    return rows.select(*_alias_columns(restored_cols), *_alias_columns(result_cols))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
