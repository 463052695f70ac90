"""Enriched layer: events with venues, latest answers, memberships with members and groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import elapsed
from ..functions.flags import equals_flag, value_flags
from ..functions.keys import pack_keys, surrogate_key, unpack_keys
from ..settings import Settings

STATUS_FLAGS = {
    "is_suggested": "suggested",
    "is_proposed": "proposed",
    "is_cancelled": "cancelled",
    "is_past": "past",
    "is_upcoming": "upcoming",
}
RESPONSE_FLAGS = {
    "is_attending": "yes",
    "is_not_attending": "no",
    "is_waitlisted": "waitlist",
}

EVENTS_WITH_VENUES_COLUMNS = [
    "event_sk", "venue_sk", "event_id", "group_id", "event_name", "event_description", "event_created_at",
    "event_start_time", "event_duration_seconds", "rsvp_limit", "event_status", "event_version_number",
    *STATUS_FLAGS, "venue_id", "venue_name", "venue_city", "venue_country", "venue_lat", "venue_lon",
]

EVENT_RSVP_COLUMNS = [
    "rsvp_sk", "user_sk", "event_sk", "event_id", "event_id_clean", "group_id", "event_name", "event_status",
    "event_start_time", "venue_id", "user_id", "user_city", "user_country", "rsvp_last_modified_at", "response",
    "guests", "rsvp_version_number", *RESPONSE_FLAGS,
]


def events_with_venues(events: DataFrame, venues: DataFrame, keep_answers: bool = False) -> DataFrame:
    """Each staged event (``event_id`` is unique, so its version number is 1) with its venue.

    The venue columns come from the venue side of a left join: an event whose venue is
    NULL or unknown gets NULL venue columns but still a ``venue_sk`` (the hash of NULL).
    With ``keep_answers`` the event's RSVP array is kept as ``rsvps`` for the answer-level
    models, which then need no join back to the events.
    """
    v = venue_side(venues)
    joined = events.join(v, events["venue_id"] == v["v_venue_id"], "left")
    return project_events_with_venues(joined, keep_answers)


def venue_side(venues: DataFrame) -> DataFrame:
    """Staged venue columns renamed for the event join."""
    return venues.select(
        F.col("venue_id").alias("v_venue_id"), F.col("venue_name"), F.col("city").alias("venue_city"),
        F.col("country").alias("venue_country"), F.col("lat").alias("venue_lat"), F.col("lon").alias("venue_lon"))


def project_events_with_venues(joined: DataFrame, keep_answers: bool = False, extra: tuple = ()) -> DataFrame:
    """The enriched event columns from staged events joined to ``venue_side`` columns."""
    cols = [
        F.col("event_id").alias("event_sk"),
        surrogate_key(F.col("v_venue_id")).alias("venue_sk"),
        "event_id", "group_id", "event_name",
        F.col("event_description_clean").alias("event_description"),
        "event_created_at", "event_start_time", "event_duration_seconds", "rsvp_limit", "event_status",
        F.lit(1).alias("event_version_number"),
        *value_flags("event_status", STATUS_FLAGS),
        F.col("v_venue_id").alias("venue_id"),
        "venue_name", "venue_city", "venue_country", "venue_lat", "venue_lon",
        *extra,
    ]
    if keep_answers:
        joined = joined.withColumn("_ordered_answers", ordered_answers("rsvps"))
        cols.append(first_answer_per_user("_ordered_answers").alias("answers"))
    return joined.select(*cols)


def ordered_answers(rsvps: str, latest_first: bool = True) -> Column:
    """An event's RSVP array ordered for picking each user's latest (or earliest) answer: by user,
    then answer second (NULL last either way), then response and guests ascending (NULL first).

    Because an ``event_id`` names exactly one staged row, all answers of an
    (event, user) pair sit in that row's array, so no shuffle is needed to dedupe them.
    """
    second = (lambda r: (r["when"] / 1000).cast("long"))
    shaped = F.transform(F.col(rsvps), lambda r: F.struct(
        r["user_id"].alias("user_id"),
        second(r).isNull().alias("no_time"),
        (-second(r) if latest_first else second(r)).alias("rank"),
        r["response"].alias("response"),
        r["guests"].alias("guests"),
        second(r).alias("second"),
    ))
    return F.sort_array(shaped, asc=True)


def first_answer_per_user(ordered: str) -> Column:
    """Keep the first element of each user in an array from ``ordered_answers``.

    The array is a column of its own, so the lambda reads it instead of sorting again."""
    arr = F.col(ordered)
    return F.filter(arr, lambda x, i: (i == 0) | ~arr[i - 1]["user_id"].eqNullSafe(x["user_id"]))


ANSWER_EVENT_COLUMNS = ["event_id", "group_id", "event_name", "event_status", "event_start_time", "venue_id"]


def event_answers(events: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per (event, user) latest answer, with the event's attributes; built from
    ``events_with_venues(..., keep_answers=True)``. ``extra`` columns are carried along.

    The rows are kept narrow for the shuffles to come: ``with_answer_keys`` adds the keys and flags
    that follow from them. The outer explode keeps Spark from picking the answers a second time in a
    filter for events that have some."""
    flat = events.select(*ANSWER_EVENT_COLUMNS, *extra, F.explode_outer("answers").alias("a")).where("a is not null")
    return flat.select(
        *ANSWER_EVENT_COLUMNS,
        F.col("a.user_id").cast("string").alias("user_id"),
        F.timestamp_seconds(F.col("a.second")).alias("rsvp_last_modified_at"),
        F.col("a.response").alias("response"),
        F.col("a.guests").alias("guests"),
        *extra,
    )


def with_answer_keys(answers: DataFrame) -> DataFrame:
    """Add the keys and flags that follow from an answer's own columns; those it has already stay."""
    columns = {
        "rsvp_sk": surrogate_key("user_id", "event_id"), "user_sk": surrogate_key("user_id"),
        "event_sk": F.col("event_id"), "venue_sk": surrogate_key("venue_id"), "event_id_clean": F.col("event_id"),
        "rsvp_version_number": F.lit(1),
    }
    flags = [("event_status", STATUS_FLAGS), ("response", RESPONSE_FLAGS)]
    columns |= {name: equals_flag(column, value) for column, values in flags for name, value in values.items()}
    return answers.withColumns({name: column for name, column in columns.items() if name not in answers.columns})


def answers_with_members(answers: DataFrame, users: DataFrame) -> DataFrame:
    """Latest answers with member city and country (NULL when unknown)."""
    u = users.select(F.col("user_id").alias("u_user_id"), F.col("city").alias("user_city"),
                     F.col("country").alias("user_country"))
    packed = pack_keys(answers, ["event_id"])
    joined = packed.join(u, packed["user_id"] == u["u_user_id"], "left").drop("u_user_id")
    return unpack_keys(joined, ["event_id"])


def int_event_rsvps(member_answers: DataFrame) -> DataFrame:
    """Latest answer per event and user with member attributes, from ``answers_with_members``."""
    return with_answer_keys(member_answers).select(*EVENT_RSVP_COLUMNS)


def int_user_memberships_with_groups(memberships: DataFrame, users: DataFrame, groups: DataFrame,
                                     settings: Settings | None = None) -> DataFrame:
    """Each latest membership with member and group attributes and an early-adopter flag.

    Hashes come from the membership; ids and attributes from the member and group rows,
    so a membership of an unknown group keeps its ``group_sk`` but has a NULL
    ``group_id``. Early adopters joined at most 30 whole days after the group's creation
    (earlier than creation included); an unknown group gives false.
    """
    settings = settings or Settings()
    u = users.select(F.col("user_id").alias("u_user_id"), F.col("city").alias("user_city"),
                     F.col("country").alias("user_country"), F.col("hometown").alias("user_hometown"))
    g = groups.select(F.col("group_id").alias("g_group_id"), "group_name", F.col("city").alias("group_city"),
                      F.col("created_at").alias("group_created_at"))
    joined = (memberships.join(u, memberships["user_id"] == u["u_user_id"], "left")
              .join(g, memberships["group_id"] == g["g_group_id"], "left"))
    return membership_columns(joined, settings)


def membership_columns(joined: DataFrame, settings: Settings) -> DataFrame:
    """The enriched membership columns from memberships joined to member columns
    (``u_user_id``, ``user_city``, ``user_country``, ``user_hometown``) and group columns
    (``g_group_id``, ``group_name``, ``group_city``, ``group_created_at``)."""
    days = elapsed("DAY", "group_created_at", "joined_at")
    return joined.select(
        surrogate_key(F.col("user_id"), F.col("group_id")).alias("membership_sk"),
        surrogate_key(F.col("user_id")).alias("user_sk"),
        surrogate_key(F.col("group_id")).alias("group_sk"),
        F.col("u_user_id").alias("user_id"), "user_city", "user_country", "user_hometown",
        F.col("g_group_id").alias("group_id"), "group_name", "group_city", "group_created_at",
        "joined_at",
        F.lit(1).alias("membership_version_number"),
        days.alias("days_from_group_creation_to_join"),
        F.coalesce(days <= settings.early_adopter_days, F.lit(False)).alias("is_early_adopter"),
    )
