"""Exact totals of a streaming query's observed metrics.

A query itself keeps only its latest progress reports, so a run of many micro-batches has to be
summed up while it goes on.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from threading import Event

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener


class MetricTotals(StreamingQueryListener):
    """Sums every observed metric over all micro-batches, per query run."""

    def __init__(self) -> None:
        self._totals: dict[str, Counter] = defaultdict(Counter)
        self._ended: dict[str, Event] = defaultdict(Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        totals = self._totals[str(event.progress.runId)]
        for metrics in (event.progress.observedMetrics or {}).values():
            totals.update({name: int(value or 0) for name, value in metrics.asDict().items()})

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def so_far(self, query: StreamingQuery) -> dict[str, int]:
        return dict(self._totals[str(query.runId)])

    def final(self, query: StreamingQuery, timeout: float = 60.0) -> dict[str, int]:
        """Totals of a query that has stopped, once its last report is in."""
        if not self._ended[str(query.runId)].wait(timeout):
            raise TimeoutError(f"no end of streaming query {query.id} was reported")
        return self.so_far(query)
