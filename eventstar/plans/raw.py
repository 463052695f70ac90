"""Raw layer: typed, renamed source rows; epoch milliseconds become whole-second timestamps.

Every source row is kept (repeated deliveries included); nothing is trimmed,
case-folded or validated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import epoch_to_timestamp, ms_to_seconds


def raw_events(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("group_id").cast("string").alias("group_id"),
        F.col("name").alias("event_name"),
        F.col("description").alias("event_description"),
        epoch_to_timestamp("created").alias("event_created_at"),
        epoch_to_timestamp("time").alias("event_start_time"),
        ms_to_seconds("duration").alias("event_duration_seconds"),
        F.col("rsvp_limit"),
        F.col("venue_id").cast("string").alias("venue_id"),
        F.col("status").alias("event_status"),
        F.col("rsvps"),
        F.col("ingested_at"),
    )


def raw_groups(groups: DataFrame) -> DataFrame:
    return groups.select(
        F.col("group_id").cast("string").alias("group_id"),
        F.col("name").alias("group_name"),
        "city", "lat", "lon",
        epoch_to_timestamp("created").alias("created_at"),
        F.col("description").alias("group_description"),
        F.col("link").alias("group_link"),
        "topics",
        "ingested_at",
    )


def raw_users(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("user_id").cast("string").alias("user_id"),
        "city", "country", "hometown", "memberships", "ingested_at",
    )


def raw_venues(venues: DataFrame) -> DataFrame:
    return venues.select(
        F.col("venue_id").cast("string").alias("venue_id"),
        F.col("name").alias("venue_name"),
        "city", "country", "lat", "lon", "ingested_at",
    )
