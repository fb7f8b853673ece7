"""Lifecycle management for a job's streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import freeing_scratch
from tallyhouse.runtime.session import configured
from tallyhouse.sources.replay import Replay

FLUSH_SECONDS = 5
STATE_PARTITIONS = 8

BatchHandler = Callable[[DataFrame, str], object]
"""A callback that takes a micro-batch and a batch ID that is stable across retries."""

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Job:
    """The running queries of one job. When used as a context manager, stops them on exit."""

    queries: tuple[StreamingQuery, ...]

    def __add__(self, other: Job) -> Job:
        return Job(self.queries + other.queries)

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in self.queries:
            query.stop()

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, stop_event: threading.Event | None = None) -> None:
        """Block until the queries terminate or ``stop_event`` is set, propagating any query failure."""
        while not all([query.awaitTermination(1) for query in self.queries]):
            if stop_event and stop_event.is_set():
                return

    def feed(self, replay: Replay, batches: Iterable[int] | None = None) -> None:
        """Replay batches sequentially, waiting for each to be processed, then stop the queries."""
        with self:
            for batch in replay.batches if batches is None else batches:
                replay.deliver(batch)
                self.catch_up()
                replay.mark_processed(batch)


@dataclass(frozen=True)
class Runner:
    """Runs a job's queries with a given trigger interval and one checkpoint location for both offsets and state.

    If ``flush_seconds`` is None, the job processes all available input and terminates.
    ``before_batch`` is called before each micro-batch's handler, while the query is not polling its source.
    """

    checkpoint: Folder
    flush_seconds: float | None = FLUSH_SECONDS
    state_partitions: int = STATE_PARTITIONS
    before_batch: Callable[[], None] | None = None

    def pin(self, **settings: object) -> None:
        """Record the settings that checkpointed state depends on, and raise if they differ on restart."""
        settings_dir = self.checkpoint / "settings"
        requested = ",".join(f"{name}={value}" for name, value in settings.items())
        saved = settings_dir.names()
        if not saved:
            settings_dir.touch(requested)
        elif saved != [requested]:
            raise ValueError(
                f"The checkpoint {self.checkpoint.path} was made with {saved[0]}, not {requested}"
            )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> Job:
        """Start a query that passes each micro-batch to ``handler``, resuming from its checkpoint."""

        def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
            if self.before_batch:
                self.before_batch()
            # Batch numbers reset with a new checkpoint; the query ID keeps batch IDs unique across checkpoints.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            with freeing_scratch():
                handler(batch_df, f"{query_id}/{batch_number}")

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            handle_batch
        )
        if self.flush_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.flush_seconds} seconds")
        return Job((writer.start(checkpointLocation=(self.checkpoint / name).path),))

    def upsert(
        self,
        name: str,
        aggregated_df: DataFrame,
        write_fn: Callable[[DataFrame], object],
    ) -> Job:
        """Start an update-mode query that passes an aggregation's changed rows to ``write_fn``.

        The rows hold totals rather than deltas, so rewriting a batch is idempotent.
        Map-side aggregation reduces the input to a few counters per time window.
        These need few partitions, and each partition adds a state file and an output file per micro-batch.
        A query copies the session config at startup, so the partition count is only overridden while it starts.
        """
        with configured(
            aggregated_df.sparkSession,
            {"spark.sql.shuffle.partitions": self.state_partitions},
        ):
            return self.start(
                name,
                aggregated_df,
                lambda batch_df, batch_id: write_fn(batch_df),
                "update",
            )

    def run(
        self,
        start_job: Callable[[Runner], Job],
        stop_event: threading.Event | None = None,
    ) -> None:
        """Run a job until it terminates or ``stop_event`` is set. After stopping, drain any pending input."""
        with start_job(self) as job:
            job.wait(stop_event)
        if self.flush_seconds is not None:
            replace(self, flush_seconds=None).run(start_job)
