"""Streaming jobs that persist their results to a directory.

Each job stores its checkpoint alongside its output. Recreating a job with the same directory
resumes from that checkpoint with exactly-once semantics. No job sets a watermark, because floats
can deliver data years late and late data must not be dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hydroprofile.operators.membership import (
    BITMAP_SCHEMA,
    IdSet,
    bitmap_of,
    merge_bitmaps,
)
from hydroprofile.runtime import with_settings
from hydroprofile.schema import MESSAGE_ID
from hydroprofile.sources.versioned import AppendedTable, VersionedTable

# Number of batches between compactions of the stored ID bitmaps.
BATCHES_PER_BITMAP = 32

# Small aggregates need few state partitions, and each partition writes a file per batch.
STATE_PARTITIONS = 4


class StreamJob(ABC):
    """Base class for jobs that persist the result of a stream to a directory."""

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given trigger, defaulting to a one-minute interval."""
        return (
            self.stream.writeStream.foreachBatch(self.store)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark replays the batch after a crash."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job runs."""


class SnapshotJob(StreamJob):
    """Writes a full snapshot of a small streaming aggregate after each micro-batch."""

    output_mode = "complete"

    def __init__(self, aggregate_df: DataFrame, folder: str):
        super().__init__(aggregate_df, folder)
        # This setting fixes the number of state partitions when the query first starts.
        state_conf = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        self.stream = with_settings(aggregate_df, state_conf)
        self._table = VersionedTable(self.spark, f"{folder}/table", aggregate_df.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()


class AppendOnceJob(StreamJob):
    """Appends each message to a table exactly once, even with duplicate or late deliveries.

    Spark's streaming deduplication would keep one state entry per message indefinitely and shuffle
    all duplicates of a message to a single task. This job combines duplicates before the shuffle
    and tracks stored IDs in bitmaps, using as little as one bit per ID.
    """

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages, folder)
        self.batches = AppendedTable(self.spark, f"{folder}/batches", messages.schema)
        self._ids = AppendedTable(self.spark, f"{folder}/ids", BITMAP_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._ids.has(batch_id):
            return
        last_compacted_batch = (batch_id - 1) // BATCHES_PER_BITMAP * BATCHES_PER_BITMAP
        stored_ids = self._ids.read_since(last_compacted_batch - 1)
        if not self.batches.has(batch_id):
            new_df = batch_df.dropDuplicates([MESSAGE_ID])
            if batch_id > 0:
                new_df = (
                    IdSet.of(batch_df, MESSAGE_ID)
                    .also_in_bitmaps(stored_ids)
                    .others(new_df)
                )
            self.batches.write(new_df, batch_id)

        ids = bitmap_of(self.batches.read(batch_id), MESSAGE_ID)
        should_compact = batch_id % BATCHES_PER_BITMAP == 0
        self._ids.write(
            merge_bitmaps(ids.union(stored_ids)) if should_compact else ids, batch_id
        )

    def read(self) -> DataFrame:
        return self.batches.read_since()
