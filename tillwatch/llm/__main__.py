"""Run a built-in training-data job on the tables in a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillwatch.llm import queries
from tillwatch.session import build_session
from tillwatch.storage import scratch_scope

JOBS = (
    queries.quality_verdicts,
    queries.without_repeated_lines,
    queries.without_repeated_passages,
    queries.near_duplicates,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.toxicity_scores,
    queries.top_inner_products,
    queries.source_mix,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    with scratch_scope():
        result = arguments.job(build_session(), arguments.data_dir)
        if arguments.save:
            result.write.parquet(arguments.save)
        else:
            result.show(arguments.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --save"
        )
    return parser


if __name__ == "__main__":
    main()
