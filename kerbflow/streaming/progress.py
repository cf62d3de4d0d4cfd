"""Log the progress of every micro-batch to make backlogs visible."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressLogListener(StreamingQueryListener):
    """Log query start, progress and termination. Register with ``spark.streams.addListener``."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("query %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        log_args = (
            progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )
        log.info("query %s, batch %d: %d rows in %d ms", *log_args)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("query %s %s", event.id, "failed" if event.exception else "ended")
