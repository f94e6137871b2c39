"""Per-trigger progress logging for monitoring streaming jobs."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

logger = logging.getLogger(__name__)

_POLL_SECONDS = 30


def get_trigger_metrics(progress: StreamingQueryProgress) -> dict[str, int]:
    """Return a trigger's input rows, duration, state rows and rows dropped by watermark, plus any observed metrics."""
    metrics = {
        "messages": progress.numInputRows,
        "milliseconds": progress.batchDuration,
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "late_groups": sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ),
    }
    for observation, values in progress.observedMetrics.items():
        metrics |= {
            f"{observation}_{name}": value for name, value in values.asDict().items()
        }
    return metrics


def monitor_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging each non-empty trigger. Raise the query's exception if it fails."""
    is_terminated, last_logged_batch_id = False, -1
    while not is_terminated:
        is_terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > last_logged_batch_id:
                last_logged_batch_id = progress.batchId
                formatted_metrics = " ".join(
                    f"{name}={value}"
                    for name, value in get_trigger_metrics(progress).items()
                )
                logger.info("batch %d: %s", progress.batchId, formatted_metrics)
