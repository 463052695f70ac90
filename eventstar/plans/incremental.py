"""Keyed tables loaded run by run, replayed over the whole history of daily loads.

A scheduled build runs once per load time L1 < L2 < ... of the sources it reads; run k
sees the rows delivered up to Lk. Run 1 builds each table from everything it sees;
later runs keep only rows strictly newer than the table's high-water mark and merge
them on the table's key (replace matched rows, insert the rest, never delete). That
drops late rows and later edits, which is the point of measuring drift against a full
refresh.

With thousands of loads a run-by-run loop would be thousands of jobs. The functions
here compute the tables after the last run directly:

* the mark a run sees equals the greatest watermark value of all rows delivered before
  its load (``max_before_each_load``), because every run either loads a row or already
  holds a newer one;
* a row therefore loads at its own delivery if it beats that mark (or arrives in run 1),
  and never later;
* lookups (venues, members, groups) are taken as of the load that wrote the row
  (``as_of``).

Each function takes the raw sources and the time of run 1, which sees everything delivered up to
then. It is the first load (``first_load``), but for tables whose mark is a time that early loads
may lack: their runs start with the load that brings the first one (``first_answered_load``,
``first_joined_load``), since a table without a mark would never load anything. ``plans.runner`` applies one further load with real merges, and the
tests check both against a literal replay.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import epoch_to_timestamp
from ..functions.keys import surrogate_key
from ..operators.asof import as_of, max_before_each_load, versions_valid_until
from ..operators.dedup import ascending_nulls_first, number_duplicates
from ..operators.watermark import FLOOR
from ..settings import Settings
from . import enriched, raw, staging

LOADED_AT = "loaded_at"


def first_load(*sources: DataFrame) -> Column:
    """The first run's load time: the earliest ``ingested_at`` over the given sources (a scalar subquery)."""
    loads = reduce(DataFrame.unionByName, [s.select("ingested_at") for s in sources])
    return loads.agg(F.min("ingested_at")).scalar()


def first_answered_load(events_raw: DataFrame) -> Column:
    """The first load that holds an answer with a time."""
    answered = F.exists("rsvps", lambda r: r["when"].isNotNull())
    return first_load(events_raw.where(answered))


def first_joined_load(users_raw: DataFrame) -> Column:
    """The first load that holds a membership with a join time."""
    return first_load(users_raw.where(F.exists("memberships", lambda m: m["joined"].isNotNull())))


def _by_run(df: DataFrame, first: Column) -> DataFrame:
    """Rows with the run that sees them first in place of their load: run 1 sees all earlier loads."""
    return df.withColumn("ingested_at", F.greatest("ingested_at", first))


def _first_load_of(df: DataFrame) -> Column:
    return df.agg(F.min("ingested_at")).scalar()


# --------------------------------------------------------------------------- events
def loaded_events(events_raw: DataFrame, first: Column) -> DataFrame:
    """The event table after the last run, in stg_events columns plus ``loaded_at``.

    A row loads in run 1, or at its own delivery if its creation time beats every
    creation time delivered before. Its id is numbered against all rows delivered up to
    and including its load: the rows of earlier loads in its group (all of which precede
    it, being older) plus its place among the rows of its own load.
    """
    rows = _by_run(raw.raw_events(events_raw), first)
    prior = max_before_each_load(rows, "ingested_at", "event_created_at")
    order = ascending_nulls_first(["ingested_at", "event_created_at", *staging.EVENT_ORDER_REST,
                                   *(name for name, _ in staging.EVENT_IDENTITY)])
    numbered = number_duplicates(rows, staging.identity_keys(), order).join(prior, "ingested_at", "left")
    loads = (_first_load_of(rows) == first) & (
        (F.col("ingested_at") == first) | (F.col("event_created_at") > F.col("prior_max")))
    return (staging.identify_events(numbered.where(loads))
            .select(*staging.STG_EVENT_COLUMNS, F.col("ingested_at").alias(LOADED_AT)))


def incremental_stg_events(events_raw: DataFrame, first: Column | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """The event table. Here and below, ``loaded`` are the ``loaded_events`` of the same run 1 for callers that have
    them already: numbering events is the dearest step of every table built from them."""
    first = first if first is not None else first_load(events_raw)
    events = loaded if loaded is not None else loaded_events(events_raw, first)
    return events.drop(LOADED_AT)


def incremental_stg_event_rsvps(events_raw: DataFrame, first: Column | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """The RSVP table follows the event table: each run flattens the events it newly loaded
    (their ids are new, so no stored key is ever matched)."""
    first = first if first is not None else first_load(events_raw)
    return staging.stg_event_rsvps(loaded if loaded is not None else loaded_events(events_raw, first))


# --------------------------------------------------------------------------- groups
def loaded_groups(groups_raw: DataFrame, first: Column) -> DataFrame:
    """The group table after the last run: each group as the run saw it that saw it first, if that was
    run 1 or its creation time beat all delivered before. ``loaded_at`` is that run."""
    rows = raw.raw_groups(groups_raw).withColumn("run", F.greatest("ingested_at", first))
    prior = max_before_each_load(rows, "run", "created_at")
    first_seen = Window.partitionBy("group_id").orderBy("run", F.desc("ingested_at"))
    arrivals = (rows.withColumn("_place", F.row_number().over(first_seen)).where(F.col("_place") == 1)
                .join(prior, "run", "left"))
    loads = (rows.agg(F.min("run")).scalar() == first) & (
        (F.col("run") == first) | (F.col("created_at") > F.col("prior_max")))
    return arrivals.where(loads).select(
        "group_id", "group_name", "city", "lat", "lon", "created_at", "group_description", "group_link",
        F.col("run").alias(LOADED_AT))


def incremental_stg_groups(groups_raw: DataFrame, first: Column | None = None) -> DataFrame:
    first = first if first is not None else first_load(groups_raw)
    return loaded_groups(groups_raw, first).drop(LOADED_AT)


# --------------------------------------------------------------------------- users and venues
def upsert_stg_users(users_raw: DataFrame) -> DataFrame:
    """Every run merges every member it sees, so the table after the last run is the latest
    delivery of each member: the full-refresh result."""
    return staging.stg_users(raw.raw_users(users_raw))


def upsert_stg_venues(venues_raw: DataFrame) -> DataFrame:
    return staging.stg_venues(raw.raw_venues(venues_raw))


def user_versions(users_raw: DataFrame) -> DataFrame:
    """Each delivered member version with the load that replaces it."""
    rows = raw.raw_users(users_raw).select(
        F.col("user_id").alias("u_user_id"), F.col("city").alias("user_city"),
        F.col("country").alias("user_country"), F.col("hometown").alias("user_hometown"), "ingested_at")
    return versions_valid_until(rows, "u_user_id")


def venue_versions(venues_raw: DataFrame) -> DataFrame:
    rows = raw.raw_venues(venues_raw)
    side = rows.select(F.col("venue_id").alias("v_venue_id"), "venue_name", F.col("city").alias("venue_city"),
                       F.col("country").alias("venue_country"), F.col("lat").alias("venue_lat"),
                       F.col("lon").alias("venue_lon"), "ingested_at")
    return versions_valid_until(side, "v_venue_id")


# --------------------------------------------------------------------------- memberships
def _membership_elements(users_raw: DataFrame) -> DataFrame:
    """Every membership element with the load that delivered it."""
    rows = raw.raw_users(users_raw)
    return (rows.select("user_id", "ingested_at", F.explode("memberships").alias("m"))
            .select("user_id", F.col("m.group_id").cast("string").alias("group_id"),
                    epoch_to_timestamp("m.joined").alias("joined_at"), "ingested_at"))


def loaded_memberships(users_raw: DataFrame, first: Column, floor: dt.datetime = FLOOR) -> DataFrame:
    """The membership table after the last run, with ``loaded_at`` (the run that last wrote
    the row). A membership element counts in run 1, or later if its join time beats every
    join time delivered before (1900-01-01 while nothing was). A member and group keep the
    latest join among the counted elements; a later counted element replaces the row."""
    elements = _by_run(_membership_elements(users_raw), first)
    prior = max_before_each_load(elements, "ingested_at", "joined_at")
    marked = elements.join(prior, "ingested_at", "left")
    fresh = (F.col("ingested_at") > first) & (F.col("joined_at") > F.coalesce(F.col("prior_max"), F.lit(floor)))
    counted = marked.where((F.col("ingested_at") == first) | fresh)
    return (counted.groupBy("user_id", "group_id")
            .agg(F.max("joined_at").alias("joined_at"),
                 F.coalesce(F.max(F.when(fresh, F.col("ingested_at"))), first).alias(LOADED_AT))
            .select("user_id", "group_id", "joined_at", surrogate_key("user_id", "group_id").alias("membership_key"),
                    LOADED_AT))


def incremental_stg_memberships(users_raw: DataFrame, first: Column | None = None) -> DataFrame:
    first = first if first is not None else first_load(users_raw)
    return loaded_memberships(users_raw, first).drop(LOADED_AT)


# --------------------------------------------------------------------------- enriched tables
def incremental_int_events_with_venues(events_raw: DataFrame, venues_raw: DataFrame,
                                       first: Column | None = None, keep_answers: bool = False,
                                       loaded: DataFrame | None = None) -> DataFrame:
    """Each loaded event with the venue version current at its load; later venue edits
    do not reach it. Same rows as the event table (both use a creation-time mark)."""
    first = first if first is not None else first_load(events_raw, venues_raw)
    events = loaded if loaded is not None else loaded_events(events_raw, first)
    joined = as_of(events, "venue_id", LOADED_AT, venue_versions(venues_raw), "v_venue_id")
    return enriched.project_events_with_venues(joined, keep_answers, extra=(LOADED_AT,) if keep_answers else ())


def incremental_int_event_rsvps(events_raw: DataFrame, venues_raw: DataFrame, users_raw: DataFrame,
                                first: Column | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """Latest answers of loaded events, loaded with an answer-time mark.

    An answer of an event loaded in run 1 always counts; an answer of an event loaded
    later counts only if its second beats every answer second of events loaded before
    (answers not newer are lost, even for new events). The counted answers are reduced to
    the latest per event and user and take the event and member attributes current at that load.
    """
    first = first if first is not None else first_answered_load(events_raw)
    events = loaded if loaded is not None else loaded_events(events_raw, first)
    seconds = F.transform("rsvps", lambda r: (r["when"] / 1000).cast("long"))
    per_event = events.select(LOADED_AT, F.array_max(seconds).alias("_max_second"))
    prior = max_before_each_load(per_event, LOADED_AT, "_max_second", "prior_second")
    marked = events.join(prior, LOADED_AT, "left")
    counted = F.when(F.col(LOADED_AT) == first, F.col("rsvps")).otherwise(
        F.filter("rsvps", lambda r: (r["when"] / 1000).cast("long") > F.col("prior_second")))
    events = marked.withColumn("rsvps", counted)
    joined = as_of(events, "venue_id", LOADED_AT, venue_versions(venues_raw), "v_venue_id")
    with_answers = enriched.project_events_with_venues(joined, keep_answers=True, extra=(LOADED_AT,))
    answers = enriched.event_answers(with_answers, extra=(LOADED_AT,))
    with_users = as_of(answers, "user_id", LOADED_AT, user_versions(users_raw), "u_user_id")
    return enriched.int_event_rsvps(with_users)


def incremental_int_user_memberships(users_raw: DataFrame, groups_raw: DataFrame, first: Column | None = None,
                                     settings: Settings | None = None) -> DataFrame:
    """Each membership row as last written, with the member version current at that load
    and the group as the incremental group table held it then (groups that never loaded,
    or loaded later, give NULL group columns)."""
    settings = settings or Settings()
    first = first if first is not None else first_joined_load(users_raw)
    rows = loaded_memberships(users_raw, first)
    with_users = as_of(rows, "user_id", LOADED_AT, user_versions(users_raw), "u_user_id")
    groups = loaded_groups(groups_raw, first).select(
        F.col("group_id").alias("g_group_id"), "group_name", F.col("city").alias("group_city"),
        F.col("created_at").alias("group_created_at"), F.col(LOADED_AT).alias("_group_loaded_at"))
    joined = with_users.join(groups, (with_users["group_id"] == groups["g_group_id"])
                             & (groups["_group_loaded_at"] <= with_users[LOADED_AT]), "left")
    return enriched.membership_columns(joined, settings)
