"""Dimensions: calendar, events, groups, members and venues.

Group, member and venue dimensions are derived from activity: only groups and members
with a membership, and venues that hosted an event, get a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import age_as_of
from ..functions.flags import bucketize
from ..operators.calendar import calendar_attributes, date_bounds, date_spine, period_flags
from ..settings import Settings
from .enriched import STATUS_FLAGS


def event_date_bounds(events: DataFrame) -> DataFrame:
    """One row: the earliest event date (creation or start) and one year past the latest."""
    return date_bounds(events, ["event_created_at", "event_start_time"], pad_months=12)


def dim_date(events: DataFrame) -> DataFrame:
    """A daily calendar over every event date plus a year, with attributes and period flags."""
    spine = date_spine(event_date_bounds(events), "date_day")
    return spine.select(F.col("date_day").alias("date_id"), "date_day", *calendar_attributes("date_day"),
                        *period_flags("date_day"))


def dim_events(events_with_venues: DataFrame) -> DataFrame:
    return events_with_venues.select(
        "event_sk", "event_id", "group_id", "venue_id", "event_name", "event_description", "event_created_at",
        "event_start_time", "event_duration_seconds", "rsvp_limit", "event_status", "event_version_number",
        *STATUS_FLAGS,
        F.to_date("event_start_time").alias("event_start_date_id"),
        F.to_date("event_created_at").alias("event_created_date_id"),
    )


def dim_groups(memberships: DataFrame, settings: Settings | None = None) -> DataFrame:
    """One row per group seen in memberships; an unknown group keeps its hash but has NULL
    id, attributes and metrics, and is classed Small and Mature.

    Rows are unique per (user, group), so members of a group are counted without a
    distinct; a grouped aggregate combines map-side, so a group holding a large share
    of all memberships is still spread over many tasks before the final merge.
    """
    s = settings or Settings()
    known = F.col("group_id").isNotNull()
    grouped = memberships.groupBy("group_sk", "group_id", "group_name", "group_city", "group_created_at").agg(
        F.count(F.when(known, F.col("user_id"))).alias("total_members"),
        F.count(F.when(known & F.col("is_early_adopter"), F.lit(1))).alias("early_adopter_count"),
        F.count(F.when(known, F.lit(1))).alias("active_memberships"),
    )
    metrics = [F.when(known, F.col(c)).alias(c) for c in ("total_members", "early_adopter_count", "active_memberships")]
    days = age_as_of("DAY", "group_created_at", s.as_of)
    out = grouped.select("group_sk", "group_id", "group_name", "group_city", "group_created_at",
                         days.alias("days_since_creation"), *metrics)
    return out.select(
        "*",
        bucketize("total_members", [(">", s.group_large_members, "Large"), (">", s.group_medium_members, "Medium")],
                  "Small").alias("group_size_category"),
        bucketize("days_since_creation", [("<", s.group_new_days, "New"), ("<", s.group_established_days, "Established")],
                  "Mature").alias("group_age_category"),
    )


def dim_users(memberships: DataFrame, settings: Settings | None = None) -> DataFrame:
    """One row per member with a membership: known groups joined, first and last join,
    early-adopter counts. (user, group) is unique, so known groups count without a distinct."""
    s = settings or Settings()
    grouped = memberships.groupBy("user_sk", "user_id", "user_city", "user_country", "user_hometown").agg(
        F.count("group_id").alias("total_groups_joined"),
        F.min("joined_at").alias("first_joined_at"),
        F.max("joined_at").alias("last_joined_at"),
        F.count(F.when(F.col("is_early_adopter"), F.lit(1))).alias("early_adopter_count"),
    )
    return grouped.select(
        "*",
        (F.col("early_adopter_count") > 0).alias("is_any_early_adopter"),
        (F.col("early_adopter_count") > s.frequent_early_adopter).alias("is_frequent_early_adopter"),
    )


def dim_venues(events_with_venues: DataFrame, settings: Settings | None = None) -> DataFrame:
    """One row per known venue that hosted an event of any status. ``event_sk`` is unique,
    so events are counted without a distinct; groups need one."""
    s = settings or Settings()
    grouped = (events_with_venues.where(F.col("venue_id").isNotNull())
               .groupBy("venue_sk", "venue_id", "venue_name", "venue_city", "venue_country", "venue_lat", "venue_lon")
               .agg(F.count("event_sk").alias("total_events"),
                    F.count_distinct("group_id").alias("total_groups_hosted")))
    return grouped.select(
        "*",
        bucketize("total_events", [(">", s.venue_high_events, "High"), (">", s.venue_medium_events, "Medium")],
                  "Low").alias("venue_popularity"),
        (F.col("total_groups_hosted") > s.venue_multi_group).alias("is_multi_group_venue"),
    )
