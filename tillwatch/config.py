"""TOML configuration for topics, summary tables, checkpoints and live reports."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillwatch.events import KINDS, EventKind
from tillwatch.operators.summaries import SUMMARIES, Summary
from tillwatch.sinks.database import Database
from tillwatch.sources.topics import (
    LATEST,
    KafkaTopic,
    PublishedTopic,
    RecordedTopic,
    backlog,
)
from tillwatch.streaming.jobs import LiveTable
from tillwatch.streaming.reports import LIVE_REPORTS
from tillwatch.streaming.summaries import LiveSummaries

_PER_KIND_KEYS = {
    "topic",
    "start",
    "window_minutes",
    "delay_minutes",
    "zone",
    "column_types",
}
_DATABASE_KEYS = {"url", "user", "password", "connections", "options", "rejects"}
_KNOWN_KEYS = {
    "jobs": {"checkpoints", "interval_seconds", "preview"},
    "topics": {"brokers", "folder", "recordings", "start", "options"},
    "tables": {"folder", "track_runs", *_DATABASE_KEYS},
    "reports": {"folder"},
    **{kind.name: _PER_KIND_KEYS for kind in KINDS},
}


class ConfigError(ValueError):
    """Raised when the configuration is invalid."""


class Config:
    """Validated configuration. ``${NAME}`` in a value expands to that environment variable."""

    def __init__(self, text: str):
        try:
            sections = tomllib.loads(text)
        except tomllib.TOMLDecodeError as error:
            raise ConfigError(str(error)) from error
        for name, section in sections.items():
            if name not in _KNOWN_KEYS or not isinstance(section, dict):
                raise ConfigError(f"unknown section [{name}]")
            if unknown_keys := section.keys() - _KNOWN_KEYS[name]:
                raise ConfigError(
                    f"unknown keys in [{name}]: {', '.join(sorted(unknown_keys))}"
                )
        self._sections = sections

    @classmethod
    def load(cls, path: str) -> Config:
        try:
            return cls(Path(path).read_text("utf-8"))
        except OSError as error:
            raise ConfigError(f"cannot read {path}: {error.strerror}") from error

    def topic(self, kind: EventKind) -> KafkaTopic | PublishedTopic | RecordedTopic:
        topics = self._section("topics")
        overrides = self._section(kind.name)
        name = overrides.get("topic", kind.topic)
        start = overrides.get("start", topics.get("start", LATEST))
        match self._one_of("topics", "brokers", "folder", "recordings"):
            case "brokers":
                return KafkaTopic(
                    topics["brokers"], name, start, topics.get("options", {})
                )
            case "folder":
                return PublishedTopic(f"{topics['folder']}/{name}", start)
            case _:
                return backlog(topics["recordings"], kind, start)

    def target(self) -> str | Database:
        tables = self._section("tables")
        if self._one_of("tables", "url", "folder") == "folder":
            return tables["folder"]
        credentials = tables.get("user"), tables.get("password")
        return Database(tables["url"], *credentials, tables.get("options", {}))

    def checkpoints(self) -> str:
        return self._section("jobs")[self._one_of("jobs", "checkpoints")]

    def live_summaries(self, summaries: Sequence[Summary] = SUMMARIES) -> LiveSummaries:
        return replace(
            self.summary_tables(),
            sources={
                self._tuned(summary): self.topic(summary.kind) for summary in summaries
            },
            checkpoints=self.checkpoints(),
            preview=self._section("jobs").get("preview", False),
            interval=self._interval(),
        )

    def summary_tables(self) -> LiveSummaries:
        """Return the configured summary tables without any streaming sources."""
        tables = self._section("tables")
        return LiveSummaries(
            sources={},
            target=self.target(),
            checkpoints="",
            connections=tables.get("connections", 1),
            column_types={
                k.name: self._section(k.name).get("column_types", {}) for k in KINDS
            },
            rejects=tables.get("rejects"),
            track_runs=tables.get("track_runs", False),
        )

    def live_report(self, spark: SparkSession, name: str) -> LiveTable:
        """Build one of ``LIVE_REPORTS`` from the configured topics, in its [reports] subfolder."""
        report = LIVE_REPORTS[name]
        zone_params = ["zone", *(f"{kind.name}_zone" for kind in report.kinds[1:])]
        zones = {
            p: self._section(k.name).get("zone", "UTC")
            for p, k in zip(zone_params, report.kinds)
        }
        folder = self._section("reports")[self._one_of("reports", "folder")]
        table = report.build(
            spark, *map(self.topic, report.kinds), f"{folder}/{name}", **zones
        )
        return replace(table, job=replace(table.job, interval=self._interval()))

    def _interval(self) -> timedelta | None:
        seconds = self._section("jobs").get("interval_seconds")
        return None if seconds is None else timedelta(seconds=seconds)

    def _tuned(self, summary: Summary) -> Summary:
        overrides = self._section(summary.kind.name)
        durations = {
            name: timedelta(minutes=overrides[f"{name}_minutes"])
            for name in ("window", "delay")
            if f"{name}_minutes" in overrides
        }
        return replace(summary, zone=overrides.get("zone", summary.zone), **durations)

    def _section(self, name: str) -> dict[str, Any]:
        return _expand_env_vars(self._sections.get(name, {}))

    def _one_of(self, section: str, *keys: str) -> str:
        present_keys = [key for key in keys if key in self._sections.get(section, {})]
        if len(present_keys) != 1:
            raise ConfigError(f"[{section}] needs exactly one of: {', '.join(keys)}")
        return present_keys[0]


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    except KeyError as error:
        raise ConfigError(f"environment variable {error} is not set") from None
