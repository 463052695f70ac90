"""Keep the keyed event table current from a stream of arriving event loads.

Each micro-batch:

1. stores its raw rows under ``raw/event_start_month=.../series_bucket=.../batch_id=...`` (an
   overwrite of exactly that batch's folders, so a replayed batch writes the same files again);
2. recomputes the staged events of every partition the batch touched from all raw rows
   received so far in those partitions, and overwrites just those of the table.

A partition is a start month; events without a start time are spread over buckets by group
and name instead of sharing one partition that only grows.

Event ids number rows that agree on group, name, start time and raw description, so a
late row can change the numbers of rows received earlier; recomputing whole partitions
(all they depend on is part of the identity, so equal rows never span two) leaves no
stale id behind. Progress is recorded in the stream's checkpoint; because both writes
are idempotent, a batch replayed after a crash is applied exactly once in effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans import raw, staging
from ..sources.schemas import EVENTS
from ..sources.sinks import COMPRESSION

MONTH = "event_start_month"
BUCKET = "series_bucket"
BATCH = "batch_id"
BUCKETS = 64  # for events without a start time


class StopAfterBatch(RuntimeError):
    """Raised inside a micro-batch to stop the stream once its writes are done."""


def with_partition(events: DataFrame) -> DataFrame:
    """Add the start month and, for events that have none, a bucket by group and name."""
    series = staging.identity_keys()[:2]
    bucket = F.when(F.col("event_start_time").isNull(), F.pmod(F.xxhash64(*series), F.lit(BUCKETS)).cast("int")).otherwise(0)
    return events.withColumn(MONTH, F.trunc("event_start_time", "month")).withColumn(BUCKET, bucket)


class EventTableStream:
    """The stream's folders: raw rows, the keyed table and the checkpoint, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_path = f"{self.root}/raw"
        self.table_path = f"{self.root}/events"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.stop_after: int | None = None

    def source(self, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The event source as a stream, with its declared schema. ``path`` is a folder or
        a glob of Parquet files; each file is one arriving load."""
        reader = self.spark.readStream.schema(EVENTS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = with_partition(raw.raw_events(batch)).withColumn(BATCH, F.lit(batch_id))
        # The touched partitions are gathered while the rows are written: at most one per calendar month and bucket.
        seen = Observation()
        (rows.observe(seen, F.collect_set(F.struct(MONTH, BUCKET)).alias("touched"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(MONTH, BUCKET, BATCH).parquet(self.raw_path))
        touched = [tuple(r) for r in seen.get["touched"]]
        if touched:
            received = self.spark.read.schema(rows.schema).parquet(self.raw_path)
            affected = received.where(
                F.col(MONTH).isin([month for month, _ in touched if month is not None])
                | (F.col(MONTH).isNull() & F.col(BUCKET).isin([bucket for month, bucket in touched if month is None])))
            table = self._rows(staging.stg_events(affected.drop(MONTH, BUCKET, BATCH)))
            (table.hint("rebalance", MONTH, BUCKET).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
             .partitionBy(MONTH, BUCKET).parquet(self.table_path))
        if self.stop_after is not None and batch_id >= self.stop_after:
            raise StopAfterBatch(f"stopped after micro-batch {batch_id}")

    def start(self, path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Process everything available now, in micro-batches, and stop."""
        nothing = self.spark.createDataFrame([], self._schema())
        nothing.write.mode("append").partitionBy(MONTH, BUCKET).parquet(self.table_path)  # a source without rows leaves a table too
        return (self.source(path, max_files_per_trigger).writeStream
                .foreachBatch(self.apply_batch)
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True)
                .start())

    def run(self, path: str, max_files_per_trigger: int | None = None) -> None:
        self.stop_after = None
        self.start(path, max_files_per_trigger).awaitTermination()

    def run_with_restarts(self, path: str, stops: Sequence[int], max_files_per_trigger: int | None = 1) -> None:
        """Stop the job after each listed micro-batch (its writes done, its progress not yet
        committed), restart it from the checkpoint, and finally run to the end."""
        for stop in stops:
            self.stop_after = stop
            query = self.start(path, max_files_per_trigger)
            try:
                query.awaitTermination()
            except Exception as err:  # the stream ends with the stop raised in the batch
                if "StopAfterBatch" not in str(err) and "stopped after micro-batch" not in str(err):
                    raise
        self.run(path, max_files_per_trigger)

    def table(self) -> DataFrame:
        """The table kept by the stream, without its storage-only columns."""
        return self.spark.read.schema(self._schema()).parquet(self.table_path).drop(MONTH, BUCKET)

    def _rows(self, events: DataFrame) -> DataFrame:
        """The table's rows for some staged events, with their partition."""
        return with_partition(events)

    def _schema(self) -> StructType:
        return self._rows(staging.stg_events(raw.raw_events(self.spark.createDataFrame([], EVENTS)))).schema


class AnswerTableStream(EventTableStream):
    """The same stream for the flattened answers: a batch re-flattens the partitions it touches,
    so answers follow their event to its new id. A partition never loses answers, so every one
    that had some is overwritten."""

    def _rows(self, events: DataFrame) -> DataFrame:
        return staging.stg_event_rsvps(super()._rows(events), extra=(MONTH, BUCKET))


def source_glob(source_dir: str, name: str = "events_raw") -> str:
    """A glob naming the event file(s) of a folder, as the file stream source needs."""
    return f"{source_dir.rstrip('/')}/{name}*.parquet"
