"""The shop's three kinds of event and the values that their fields should take."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# The values that well-behaved senders use. STEPS is in the order of a complete session.
CATEGORIES = ("Electronics", "Clothing", "Groceries", "Books", "Beauty")
PAYMENT_METHODS = ("card", "wallet", "cod")
DEVICES = ("mobile", "desktop", "tablet")
FUNNEL_STEPS = ("login", "search", "add_to_cart", "checkout", "logout")
AMOUNT_RANGE = (5, 500)

# The length of the event-time windows that dashboards show.
WINDOW = timedelta(minutes=5)


@dataclass(frozen=True)
class EventKind:
    """The wire format of one topic: a flat JSON object of ``fields`` and a ``timestamp``."""

    name: str
    topic: str
    fields: tuple[str, ...]
    time_has_offset: bool

    @property
    def wire_fields(self) -> tuple[str, ...]:
        return (*self.fields, "timestamp")

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of a decoded or archived event."""
        return (*self.fields, "event_time")

    @property
    def schema(self) -> str:
        """The schema of a decoded event."""
        typed = [f"{name} {field_type(name)}" for name in self.fields]
        return ", ".join([*typed, "event_time timestamp_ntz"])


def field_type(name: str) -> str:
    """Ids decode as text, since senders also quote them or use words such as ``anonymous``."""
    return "double" if name == "amount" else "string"


ORDER = EventKind(
    name="order",
    topic="orders",
    fields=(
        "order_id",
        "user_id",
        "product_id",
        "category",
        "amount",
        "payment_method",
    ),
    time_has_offset=True,
)
ACTIVITY = EventKind(
    name="activity",
    topic="userActivity",
    fields=("event_id", "user_id", "session_id", "event_type", "device", "location"),
    time_has_offset=False,
)
VIEW = EventKind(
    name="view",
    topic="productViews",
    fields=("view_id", "user_id", "product_id", "category", "device", "referrer"),
    time_has_offset=True,
)
KINDS = (ORDER, ACTIVITY, VIEW)
