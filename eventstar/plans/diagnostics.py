"""Diagnostics for over-counting and broken references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recurring_id_collisions(events: DataFrame, k: int = 10) -> DataFrame:
    """Event ids shared by occurrences with different start times: the top ``k``, most
    distinct start times first, ties by id. Empty when ids are built correctly."""
    per_id = (events.groupBy("event_id").agg(F.count_distinct("event_start_time").alias("distinct_dates"))
              .where(F.col("distinct_dates") > 1))
    return per_id.orderBy(F.col("distinct_dates").desc(), F.col("event_id").asc()).limit(k)


def fact_fanout(attendance: DataFrame, dim_events: DataFrame, k: int = 10) -> DataFrame:
    """Natural event ids with more than one attendance row: the top ``k``."""
    joined = attendance.select("event_sk").join(dim_events.select("event_sk", "event_id"), "event_sk")
    per_id = (joined.groupBy("event_id").agg(F.count(F.lit(1)).alias("fact_rows_per_event_id"))
              .where(F.col("fact_rows_per_event_id") > 1))
    return per_id.orderBy(F.col("fact_rows_per_event_id").desc(), F.col("event_id").asc()).limit(k)


def repeated_metric_signatures(attendance: DataFrame, min_events: int = 5) -> DataFrame:
    """Attending / not-attending count pairs shared by more than ``min_events`` events."""
    return (attendance.groupBy("attending_count", "not_attending_count")
            .agg(F.count(F.lit(1)).alias("dup_rows"))
            .where(F.col("dup_rows") > min_events)
            .orderBy(F.col("dup_rows").desc()))


def _orphans(kind: str, refs: DataFrame, known: DataFrame) -> DataFrame:
    """refs: one row per reference (column ``ref``, non-NULL); known: ids of the source.
    References are counted per id first, so a busy id meets its source as one row."""
    ids = known.select(F.col("id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    counted = refs.groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
    orphan = F.col("_known").isNull()
    none = F.lit(0).cast("long")
    return counted.join(ids, counted["ref"] == ids["_known"], "left").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), none).alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_ids"),
        F.coalesce(F.sum("n"), none).alias("total_rows"),
    ).select(F.lit(kind).alias("reference_kind"), "orphan_rows", "orphan_ids", "total_rows")


def orphan_event_references(events: DataFrame, groups: DataFrame, venues: DataFrame, users: DataFrame) -> DataFrame:
    """Event rows and RSVP elements naming a group, venue or member absent from its source.
    Every delivery counts, repeats included."""
    group_refs = events.select(F.col("group_id").alias("ref")).where(F.col("ref").isNotNull())
    venue_refs = events.select(F.col("venue_id").alias("ref")).where(F.col("ref").isNotNull())
    user_refs = (events.select(F.explode("rsvps").alias("r")).select(F.col("r.user_id").alias("ref"))
                 .where(F.col("ref").isNotNull()))
    parts = [
        _orphans("group", group_refs, groups.select(F.col("group_id").alias("id"))),
        _orphans("venue", venue_refs, venues.select(F.col("venue_id").alias("id"))),
        _orphans("user", user_refs, users.select(F.col("user_id").alias("id"))),
    ]
    return reduce(DataFrame.unionByName, parts)
