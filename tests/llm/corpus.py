"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df
from tillwatch.sources.tables import table_path

SYLLABLES = "an be ció do en fu gü hi ke lo mé nu or pa qui ra ßo te un vi".split()

# Covers null and duplicate ids, null, empty and blank texts, a duplicate row and non-ASCII text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (None, "A row without an id."),
    (None, None),
    (9004, "The very same row.\nIt comes twice."),
    (9004, "The very same row.\nIt comes twice."),
    (9004, "Another text under that id."),
    (-7, "İstanbul ΣΊΣΥΦΟΣ \U0001f600 no break\x00 \x1c here"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(table_path(sample_dir, table)).to_pylist()


def read_sample_texts(sample_dir: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]


def by_id(row: tuple) -> tuple:
    return row[0] is None, row[0] or 0
