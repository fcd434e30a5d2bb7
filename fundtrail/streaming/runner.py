"""Helpers for running streaming queries with a `foreachBatch` handler."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundtrail.session import temporary_settings

IDLE_SECONDS = 300


@dataclass(frozen=True)
class RunningStream:
    """A started `query` and a `settle` callback that runs deferred work once the query has caught up."""

    query: StreamingQuery
    settle: Callable[[], object]

    def wait(self, idle_seconds: float = IDLE_SECONDS) -> None:
        """Await termination, then call `settle`. Also call it whenever no batch completes for `idle_seconds`."""
        latest_batch_id = self._last_batch()
        while not self.query.awaitTermination(idle_seconds):
            previous_batch_id = latest_batch_id
            latest_batch_id = self._last_batch()
            if previous_batch_id == latest_batch_id:
                self.settle()
        self.settle()

    def _last_batch(self) -> int:
        return max(
            (
                progress.batchId
                for progress in self.query.recentProgress
                if progress.numInputRows
            ),
            default=-1,
        )


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    folder: str,
    *,
    settle: Callable[[], object] = lambda: None,
    every: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> RunningStream:
    """Start a query that passes each micro-batch to `batch_handler` and checkpoints to `<folder>/checkpoint`.

    `every` is the trigger interval, such as '1 minute'; without it, the query stops after processing all available
    data. `settle` never runs concurrently with a batch. `settings` apply to this query only.
    """
    write_lock = Lock()

    def run_with_lock(callback: Callable, *args: DataFrame) -> None:
        with write_lock:
            callback(*args)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
    writer = writer.foreachBatch(
        lambda batch_df, _: run_with_lock(batch_handler, batch_df)
    )
    # A query copies the session config at startup, so the original settings can be restored immediately.
    with temporary_settings(stream_df.sparkSession, settings or {}):
        query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    return RunningStream(query, lambda: run_with_lock(settle))
