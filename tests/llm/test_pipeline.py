"""End-to-end test of the five pipeline stages, validating each output against its input."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import split_words
from tests.llm.test_simhash import brute_force
from tests.support import assert_same_rows
from tillwatch.llm.queries import quality_verdicts, read_corpus_table
from tillwatch.storage import materialize


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    stage_dfs = [read_corpus_table(spark, sample_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    _, cleaned, line_deduped, near_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    valid_ids_df = quality_verdicts(spark, sample_dir).filter("kept").select("doc_id")
    assert_same_rows(valid_ids_df, [(row.doc_id,) for row in cleaned])
    assert all(row.n_chars == len(row.text) for row in cleaned + line_deduped + mixed)

    line_counts = Counter(
        line
        for row in line_deduped
        for line in row.text.split("\n")
        if split_words(line)
    )
    assert len(line_deduped) == len(cleaned) and max(line_counts.values()) == 1

    canonical_ids = {
        min_id for _, _, min_id in brute_force([row[:2] for row in line_deduped])
    }
    assert_same_rows(
        near_deduped, [row for row in line_deduped if row.doc_id in canonical_ids]
    )

    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) < 0.002 * word_counts[0]

    packed_doc_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert (
        packed_doc_counts == Counter(row.doc_id for row in mixed)
        and max(packed_doc_counts.values()) == 2
    )
    pipeline_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in pipeline_rows], [row[:5] for row in packed])
