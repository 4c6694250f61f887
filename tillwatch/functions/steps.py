"""Session funnel steps encoded as ordinals and bitmasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.events import FUNNEL_STEPS


def step_number(steps: Sequence[str] = FUNNEL_STEPS) -> Column:
    """Return the 1-based position of ``event_type`` in ``steps``, or null if it is not a step."""
    cases = (
        F.when(F.col("event_type") == step, n) for n, step in enumerate(steps, start=1)
    )
    return F.coalesce(*cases)


def step_bitmask(steps: Sequence[str] = FUNNEL_STEPS) -> Column:
    """Aggregate the steps present in a group into a bitmask with one bit per step."""
    bits = (F.when(F.col("event_type") == step, 1 << n) for n, step in enumerate(steps))
    return F.bit_or(F.coalesce(*bits, F.lit(0)))


def reached_step(bitmask_col: str, step: int) -> Column:
    """Check whether ``bitmask_col`` contains every step from 1 through ``step``."""
    required_mask = (1 << step) - 1
    return F.col(bitmask_col).bitwiseAND(required_mask) == required_mask
