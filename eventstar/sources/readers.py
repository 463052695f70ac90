"""Readers for the delivered sources, always with their declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema (no inference pass)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_nested_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the four sources delivered as JSON lines, with its declared nested schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).json(path)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files under a folder, one row each, with path, length and modification time; none is opened."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


@dataclass(frozen=True)
class Sources:
    """The four delivered sources of one build."""

    events: DataFrame
    groups: DataFrame
    users: DataFrame
    venues: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(
            events=read_source(spark, source_dir, "events_raw"),
            groups=read_source(spark, source_dir, "groups_raw"),
            users=read_source(spark, source_dir, "users_raw"),
            venues=read_source(spark, source_dir, "venues_raw"),
        )
