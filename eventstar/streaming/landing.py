"""Landing of JSON files as they arrive: every line gives its typed row once, whatever stops the stream.

A micro-batch writes its rows and its damaged lines to folders of its own, so a batch that is applied again
after a crash writes the same files again. Progress is recorded in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.landing import OTHER_FIELDS, parse_lines, write_lines
from ..sources.schemas import SOURCE_SCHEMAS

BATCH = "batch_id"


class JsonLandingStream:
    """The typed rows, the quarantine and the checkpoint of one source, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{BATCH}={batch_id}"
        write_lines(parse_lines(batch, self.name), f"{self.root}/rows/{folder}", f"{self.root}/quarantine/{folder}", OTHER_FIELDS)

    def run(self, path: str, max_files_per_trigger: int | None = None) -> None:
        """Land all files that are there now, in micro-batches, and stop. ``path`` is a folder or a glob of text files."""
        reader = self.spark.readStream.option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        (reader.text(path).writeStream.foreachBatch(self.apply_batch)
         .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())

    def table(self) -> DataFrame:
        """All landed rows: the declared columns, and ``other_fields`` with what the lines hold beyond them."""
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in SOURCE_SCHEMAS[self.name])}, {OTHER_FIELDS} string"
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("overwrite").parquet(f"{self.root}/rows/{BATCH}=-1")  # a source without files has a table too
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows").drop(BATCH)

    def quarantine(self) -> DataFrame:
        """The damaged lines, unchanged."""
        return self.spark.read.option("lineSep", "\n").text(f"{self.root}/quarantine").select("value")
