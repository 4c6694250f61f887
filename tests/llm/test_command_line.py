"""Tests for the CLI that runs training-data jobs by name."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from tillwatch.llm.__main__ import JOBS, main
from tillwatch.llm.queries import source_mix


def test_save_writes_full_job_result(spark, sample_dir, out):
    main(["source_mix", sample_dir, "--save", out])

    assert_same_rows(spark.read.parquet(out), source_mix(spark, sample_dir).collect())


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
