"""Shared infrastructure for streaming jobs: checkpoints, triggers, batch labels and quarantining of invalid rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termloom.plans.settings import defaults
from termloom.plans.workspace import temporary_tables
from termloom.sources.quarantine import Quarantine, screen

# By default Spark runs one listing task per file, up to 10,000, and each task returns more than just the file status.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Store state in RocksDB rather than on the heap, unless the session config overrides it.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``label`` is stable across replays and unique to the checkpoint."""

    rows: DataFrame
    label: str
    quarantine: Quarantine | None


class StreamRunner:
    """Runs a job's streaming queries under a single checkpoint directory.

    Without an ``interval``, the job processes all available input and exits, and the next run resumes
    from the checkpoint. With one, such as ``"1 minute"``, it keeps running. Without a ``quarantine``
    directory, invalid input fails the job.
    """

    def __init__(
        self,
        checkpoint: str,
        quarantine: str | None = None,
        interval: str | None = None,
    ):
        self._checkpoint = checkpoint
        self._quarantine = quarantine
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def for_each_batch(
        self, name: str, stream: DataFrame, handler: Callable[[Batch], None]
    ) -> None:
        """Start an append-mode query that passes new rows to ``handler``, which must be idempotent on replay."""
        self._start(name, stream, handler, "append")

    def for_each_update(
        self, name: str, aggregate: DataFrame, handler: Callable[[Batch], None]
    ) -> None:
        """Start an update-mode query that passes each batch's changed aggregate rows to ``handler``."""
        with defaults(aggregate.sparkSession, _ROCKSDB_SETTINGS):
            self._start(name, aggregate, handler, "update")

    def screen(
        self, stream: DataFrame, is_valid: Column, reason: str, row_id: Column
    ) -> DataFrame:
        """Return a stream's valid rows. Invalid rows either fail the job or are quarantined by a separate query."""
        if self._quarantine is None:
            return screen(stream, is_valid, reason, row_id, None)
        rejected = stream.filter(~F.coalesce(is_valid, F.lit(False)))
        self.for_each_batch(
            reason, rejected, lambda batch: batch.quarantine.keep(batch.rows, reason)
        )
        return stream.filter(is_valid)

    def wait(self) -> None:
        """Block until all queries have terminated. If one fails, stop the others and raise its error."""
        try:
            running = self._queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. Uncommitted batches are reprocessed by the next run."""
        while self._queries:
            self._queries.pop().stop()

    def _start(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[Batch], None],
        output_mode: str,
    ) -> None:
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
            with temporary_tables(spark):
                handler(
                    Batch(
                        batch_df,
                        label,
                        (
                            Quarantine(self._quarantine, label)
                            if self._quarantine
                            else None
                        ),
                    )
                )

        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self._checkpoint}/{name}"
        )
        with defaults(
            spark,
            {_LISTING_PARALLELISM_KEY: str(2 * spark.sparkContext.defaultParallelism)},
        ):
            self._queries.append(
                writer.trigger(**self._trigger).foreachBatch(process_batch).start()
            )
