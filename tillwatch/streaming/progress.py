"""Log micro-batch progress metrics, especially late rows silently dropped by a watermark."""

from __future__ import annotations

import logging
from uuid import UUID

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

logger = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs one line per batch with the query name. Register with ``spark.streams.addListener``."""

    def __init__(self) -> None:
        self._names: dict[UUID, str] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._names[event.runId] = event.name or str(event.id)
        logger.info("stream %s started", self._names[event.runId])

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        # Spark counts dropped rows after partial aggregation, so each may represent many messages.
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        logger.log(
            logging.WARNING if num_dropped else logging.INFO,
            "stream %s batch %d: %d messages in %d ms, %d groups open, %d late groups dropped",
            progress.name or progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            num_dropped,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        name = self._names.pop(event.runId, event.id)
        logger.info("stream %s %s", name, "failed" if event.exception else "ended")
