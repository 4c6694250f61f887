"""Built-in jobs that run on a directory of the shop's tables.

Every public function in the subpackages takes a session and ``data_dir`` and returns its result.
Jobs that write also take ``out_dir`` for their tables and checkpoints, which defaults to a new
directory under ``spark.checkpoint.dir``. A ``NAME.sql`` file next to a job holds the equivalent
DuckDB query, and the tests check that both return the same result.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and name[0] != "_"
            ):
                jobs[name] = member
    return jobs


def equivalent_sql() -> dict[str, str]:
    """Load each job's SQL, if any, expanding ``{NAME}`` to the query in ``NAME.sql``."""
    templates = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in all_jobs() if name in templates}
