"""How many sessions a live query keeps open, batch by batch."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQueryListener

log = logging.getLogger(__name__)


def log_open(query: str | None, batch_id: int, rows: int) -> None:
    log.info("query %s, batch %d: %d sessions open", query, batch_id, rows)


class OpenSessions(StreamingQueryListener):
    """Reports the rows in a query's state after each batch; for session windows these are the open sessions.

    Spark counts them while it commits the state, so no session is read for it.  Register
    it with ``spark.streams.addListener(OpenSessions())``.  ``report`` gets the query's name,
    the batch and the number; queries without state are left out.
    """

    def __init__(self, report: Callable[[str | None, int, int], None] = log_open):
        self.report = report

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.stateOperators:
            self.report(progress.name, progress.batchId, sum(s.numRowsTotal for s in progress.stateOperators))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
