"""Small synthetic shop dataset covering the edge cases that the jobs must handle.

Timestamps use coarse intervals with microsecond jitter, so they tie and fall exactly on window
boundaries and time limits. Keys are skewed (one user, session and product each cover a third of the
rows), every column has nulls, rows are duplicated, and some payloads are deliberately corrupted.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone

from tillwatch.events import CATEGORIES, DEVICES, PAYMENT_METHODS, FUNNEL_STEPS

_ARCHIVE_START = datetime(2024, 3, 2, 23)
_NIGHT_START = datetime(2024, 4, 1, 22)
_CORRUPT_PAYLOADS = (
    None,
    b"",
    b"{}",
    b"null",
    b"42",
    b"[{}]",
    b'{"user_id": 1',
    b"\xff\xfe",
    b"ping",
)
_REFERRERS = (
    "https://a.example/x",
    "HTTP://A.Example:8080",
    "http://b.example?q=1",
    "https://c.example#top",
    "https://É.example/",
    "https://shop.example/p",
    "https:///nohost",
    " https://padded.example",
    "ftp://d.example",
    "",
)


class EdgeCaseShop:
    def __init__(self, seed: int, size: int = 900):
        self._random = random.Random(seed)
        self._size = size

    def tables(self) -> dict[str, list]:
        tables = {
            "products": [
                (product_id, CATEGORIES[product_id % 3]) for product_id in range(1, 40)
            ]
        }
        factories = {"order": self._order, "activity": self._step, "view": self._view}
        for name, make_event in factories.items():
            events = [
                {**make_event(), "event_time": self._archive_time()}
                for _ in range(self._size)
            ]
            tables[f"{name}_events"] = self._with_repeats(
                list(map(self._with_nulls, events))
            )
            tables[f"{name}_messages"] = self._messages(
                [make_event() for _ in range(self._size)]
            )
        for name, make_row in (
            ("order", self._order_revision),
            ("activity", self._activity_revision),
        ):
            tables[f"{name}_summary_log"] = self._with_repeats(
                [make_row() for _ in range(self._size)]
            )
        return tables

    def _pick(self, common_values: tuple, *edge_cases: object) -> object:
        return self._random.choice(
            edge_cases if edge_cases and self._random.random() < 0.15 else common_values
        )

    def _skewed(self, cardinality: int) -> int:
        return (
            7 if self._random.random() < 1 / 3 else self._random.randrange(cardinality)
        )

    def _order(self) -> dict:
        return {
            "order_id": f"o{self._skewed(self._size)}",
            "user_id": self._skewed(40),
            "product_id": self._skewed(14),
            "category": self._pick(CATEGORIES, "", "books", "Books ", "Électronique"),
            "amount": self._pick(
                (5.0, 0.1, 19.99, 500.0), 0.0, -3.5, 500.01, math.nan, math.inf
            ),
            "payment_method": self._pick(
                PAYMENT_METHODS, " COD ", "Card", "", "\twallet"
            ),
        }

    def _step(self) -> dict:
        session = self._skewed(120)
        return {
            "event_id": self._pick((f"e{self._random.random()}",), ""),
            "user_id": (
                session if self._random.random() < 0.95 else self._random.randrange(130)
            ),
            "session_id": f"s{session}" if session else "",
            "event_type": self._pick(FUNNEL_STEPS, "Login", "checkout ", "wishlist"),
            "device": self._pick(DEVICES, "", "Mobile"),
            "location": self._pick(
                ("Oslo", "Lima"), "\u00c5s", "A\u030as", 'a,"b"\n', "", "😀"
            ),
        }

    def _view(self) -> dict:
        return {
            "view_id": f"v{self._random.random()}",
            "user_id": self._skewed(40),
            "product_id": self._skewed(30),
            "category": self._pick(CATEGORIES[:2], "BOOKS"),
            "device": self._pick(DEVICES, "tv"),
            "referrer": self._pick(_REFERRERS),
        }

    def _window(self) -> tuple[datetime, datetime]:
        start = _ARCHIVE_START + timedelta(minutes=5 * self._random.randrange(9, 15))
        return start, start + timedelta(minutes=5)

    def _order_revision(self) -> tuple:
        order = self._with_nulls(self._order())
        values = [order[name] for name in ("category", "payment_method", "amount")]
        return (*self._window(), *values, self._random.randrange(4))

    def _activity_revision(self) -> tuple:
        event, (start, end) = self._with_nulls(self._step()), self._window()
        keys = [
            self._pick(("7", "8"), "007", "", None),
            event["device"],
            event["location"],
        ]
        span = [
            start + self._jitter(),
            start + self._jitter(),
            self._random.randrange(2),
        ]
        return (start, end, *keys, self._random.randrange(1, 4), *span)

    def _jitter(self) -> timedelta:
        return timedelta(
            microseconds=self._pick((0,), -1, 1, 900_000, 1_100_000, 120_000_000)
        )

    def _archive_time(self) -> datetime:
        if self._random.random() < 0.005:
            return datetime(2001, 1, 1) + self._jitter()
        day = self._pick((0, 1, 7, 8, 15, 16, 23), *range(26))
        minutes = 5 * self._random.randrange(24)
        return _ARCHIVE_START + timedelta(days=day, minutes=minutes) + self._jitter()

    def _with_nulls(self, row: dict) -> dict:
        return {
            name: None if self._random.random() < 0.04 else row[name] for name in row
        }

    def _with_repeats(self, rows: list) -> list:
        rows = rows + self._random.choices(rows, k=len(rows) // 10)
        self._random.shuffle(rows)
        return rows

    def _messages(self, events: list[dict]) -> list[tuple]:
        received = []
        for event in events:
            # Simulate a broker outage from 23:00 to 23:30, so one half hour has no batch.
            slot = self._random.choice([*range(12), *range(18, 36)])
            arrival = _NIGHT_START + timedelta(minutes=5 * slot)
            lag = timedelta(minutes=self._pick((0, 0, 5, 10), 35, 40, 45, 70, 120))
            received.append(
                (arrival, self._payload(event, arrival - lag + self._jitter()))
            )
        redelivered = [
            (arrival + timedelta(hours=1), payload)
            for arrival, payload in received[:40]
        ]
        offsets = dict.fromkeys(range(3), 2**32)
        messages = []
        for arrival, payload in sorted(
            self._with_repeats(received) + redelivered, key=lambda row: row[0]
        ):
            partition = self._pick((0, 0, 1), 2 if arrival.hour != 22 else 1)
            offsets[partition] += self._pick((1,), 2, 5, 62, 64, 200)
            messages.append((partition, offsets[partition], arrival, payload))
        return messages

    def _payload(self, event: dict, event_time: datetime) -> bytes | None:
        if self._random.random() < 0.04:
            return self._random.choice(_CORRUPT_PAYLOADS)
        utc_time = event_time.replace(tzinfo=UTC)
        local_time = utc_time.astimezone(
            timezone(timedelta(minutes=self._pick((330, -210, 0))))
        )
        timestamps = (
            event_time.isoformat(),
            local_time.isoformat(),
            f"{event_time.isoformat()}Z",
        )
        event = {
            **event,
            "timestamp": self._pick(
                timestamps, int(utc_time.timestamp()), "soon", "", 1.5
            ),
        }
        event["user_id"] = self._pick(
            (event["user_id"],), "007", "7", "", "anonymous", True
        )
        if not math.isfinite(event.get("amount", 0)):
            event["amount"] = self._pick(("12.5", "NaN", True, {"value": 5}, [5], 12))
        if self._random.random() < 0.1:
            unknown_field = self._pick(("UserId", "client", "a.b"))
            event[unknown_field] = self._pick(({"user_id": 1}, [], None, 2.5))
        fields = list(self._with_nulls(event).items())
        self._random.shuffle(fields)
        json_options = {
            "ensure_ascii": self._pick((True, False)),
            "indent": self._pick((None,), 1),
        }
        return json.dumps(dict(fields), **json_options).encode()
