"""The live reports that can run beside the two summaries, by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from tillwatch.events import ACTIVITY, KINDS, ORDER, VIEW, EventKind
from tillwatch.streaming import audience, intake, orders, revenue, sessions, summaries
from tillwatch.streaming.jobs import LiveTable


@dataclass(frozen=True)
class LiveReport:
    """``build`` takes a session, a source for each of ``kinds`` and the report's own folder.

    The zone of times without an offset is ``zone`` for the first kind and ``KIND_zone`` for others.
    """

    build: Callable[..., LiveTable]
    kinds: tuple[EventKind, ...]


LIVE_REPORTS = {
    "abandoned_carts": LiveReport(sessions.abandoned_carts, (ACTIVITY,)),
    "buyer_profiles": LiveReport(revenue.buyer_profiles, (ORDER,)),
    "checkout_matches": LiveReport(orders.checkout_matches, (ACTIVITY, ORDER)),
    "closed_sessions": LiveReport(sessions.closed_sessions, (ACTIVITY,)),
    "deduplicated_orders": LiveReport(summaries.deduplicated_orders, (ORDER,)),
    "estimated_audience": LiveReport(audience.estimated_audience, (ACTIVITY,)),
    "login_funnel": LiveReport(sessions.login_funnel, (ACTIVITY,)),
    "order_bursts": LiveReport(orders.order_bursts, (ORDER,)),
    "sliding_revenue": LiveReport(revenue.sliding_revenue, (ORDER,)),
    "trending_products": LiveReport(audience.trending_products, (VIEW,)),
    "view_summary": LiveReport(audience.view_summary, (VIEW,)),
    **{
        f"{kind.name}_quarantine": LiveReport(
            partial(intake.validation, kind=kind), (kind,)
        )
        for kind in KINDS
    },
}
