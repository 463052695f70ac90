"""Staging layer: event identity, cleaned text, flattened arrays, latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import TEXT_TIMESTAMP, epoch_to_text, epoch_to_timestamp
from ..functions.keys import surrogate_key
from ..functions.text import clean_description
from ..operators.dedup import ascending_nulls_first, latest_delivery, number_duplicates
from ..operators.nearest import nearest_date_match
from ..operators.watermark import after_watermark
from ..sources.sinks import set_aside

# The four fields that identify an event occurrence, and the text standing for each when NULL.
EVENT_IDENTITY = [
    ("group_id", "gid_null"),
    ("event_name", "ename_null"),
    ("event_start_time", "etime_null"),
    ("event_description", "edesc_null"),
]

STG_EVENT_COLUMNS = [
    "group_id", "event_name", "event_description_clean", "event_created_at", "event_start_time",
    "event_duration_seconds", "rsvp_limit", "venue_id", "event_status", "rsvps",
    "event_id", "event_id_clean", "event_partition_date",
]


def _identity_text(name: str) -> F.Column:
    c = F.col(name)
    return F.date_format(c, TEXT_TIMESTAMP) if name == "event_start_time" else c


EVENT_ORDER_REST = ["event_duration_seconds", "rsvp_limit", "venue_id", "event_status", "rsvps"]


def identity_keys() -> list[F.Column]:
    """The texts that an event id hashes, with NULLs filled in: rows equal in these share a numbering."""
    return [F.coalesce(_identity_text(name), F.lit(null_text)) for name, null_text in EVENT_IDENTITY]


def stg_events(raw: DataFrame) -> DataFrame:
    """Every delivered event row with a synthetic ``event_id``, a cleaned description and a
    partition date.

    There is no event id in the source. The id hashes group, name, start time (as text),
    raw description and ``rn``, the row's number among rows equal in those four, taken in
    order of creation time, load time and then the remaining columns (NULLs first). Exact
    copies therefore get separate ids, and editing any of the four fields gives a new id.
    """
    order = [F.col("event_created_at").asc_nulls_first(), F.col("ingested_at").asc_nulls_first(),
             *ascending_nulls_first([*EVENT_ORDER_REST, *(name for name, _ in EVENT_IDENTITY)])]
    return identify_events(number_duplicates(raw, identity_keys(), order)).select(*STG_EVENT_COLUMNS)


def with_newer_occurrences(raw: DataFrame, stored: DataFrame, folder: str | None = None) -> DataFrame:
    """The raw rows that have a row newer than all of ``stored`` among those they are numbered with.

    Numbering them gives the newer rows the ids they would get among all rows, so a small load
    does not number the whole history again. With a ``scratch_folder`` as ``folder`` the identities of
    the newer rows are written there first: Spark then knows whether they are few enough to be sent to
    the history, which otherwise is shuffled to meet them."""
    identity = F.xxhash64(*identity_keys()).alias("_identity")
    newer = after_watermark(raw, stored, "event_created_at").select(identity).distinct()
    if folder:
        newer = set_aside(newer, folder)
    return raw.select("*", identity).join(newer, "_identity", "left_semi").drop("_identity")


def unnumbered_events(raw: DataFrame) -> DataFrame:
    """``stg_events`` for results that show no event id: one row per raw row, no shuffle.

    The id is any value that no other row has, so events can still be counted and grouped."""
    row_id = F.monotonically_increasing_id().cast("string")
    return describe_events(raw.withColumn("event_id", row_id)).select(*STG_EVENT_COLUMNS)


def identify_events(numbered: DataFrame) -> DataFrame:
    """Add ``event_id`` (from the identity fields and ``rn``), the cleaned description and the
    partition date to numbered raw event rows; other columns are kept."""
    return describe_events(numbered.withColumn("event_id", surrogate_key(*identity_keys(), F.col("rn"))))


def describe_events(identified: DataFrame) -> DataFrame:
    return (identified
            .withColumn("event_description_clean", clean_description("event_description"))
            .withColumn("event_id_clean", F.col("event_id"))
            .withColumn("event_partition_date", F.to_date("event_start_time")))


def stg_event_rsvps(events: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per element of each event's RSVP array (repeated answers kept); NULL or
    empty arrays give none. ``extra`` event columns are carried along (for storage)."""
    flat = events.select("event_id", "event_id_clean", "event_created_at", *extra, F.explode("rsvps").alias("r"))
    user_id = F.col("r.user_id").cast("string")
    return flat.select(
        "event_id", "event_id_clean",
        user_id.alias("user_id"),
        F.col("r.response").alias("rsvp_response"),
        epoch_to_timestamp("r.when").alias("rsvp_last_modified_at"),
        F.col("r.guests").alias("rsvp_guests"),
        surrogate_key(F.col("event_id"), user_id).alias("user_event_key"),
        "event_created_at",
        *extra,
    )


def stg_rsvps(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Re-attach each RSVP to the nearest-dated occurrence of its series (same group and
    event name) that starts no earlier than the day before the RSVP.

    One row per (group, name, user, RSVP second). The status is the holder's, the
    ``event_id`` the match's. RSVPs with no occurrence in reach drop out, so
    ``is_matched_to_event`` is always true.
    """
    answers = (raw.select("group_id", "event_name", "event_status", F.explode("rsvps").alias("r"))
               .where(F.col("r.when").isNotNull())
               .select("group_id", "event_name", "event_status",
                       F.col("r.user_id").alias("user_id"),
                       epoch_to_text("r.when").alias("rsvp_time"),
                       F.to_date(epoch_to_timestamp("r.when")).alias("rsvp_date"),
                       F.col("r.response").alias("response"),
                       F.col("r.guests").alias("guests")))
    occurrences = events.select("group_id", "event_name", F.to_date("event_start_time").alias("start_date"), "event_id")
    matched = nearest_date_match(answers, occurrences, ["group_id", "event_name"], "rsvp_date", "start_date",
                                 "event_id", grace_days=1)
    # Answers sharing (group, name, user, second) share their date and so their match;
    # among them the smallest (status, response, guests), NULLs first, is kept.
    key = ["group_id", "event_name", "user_id", "rsvp_time"]
    picked = matched.groupBy(*key).agg(
        F.min(F.struct("day_gap", (-F.unix_date("match_date")).alias("later_first"),
                       "event_id", "event_status", "response", "guests")).alias("p"))
    return picked.select(
        "group_id", "event_name", F.col("p.event_status").alias("event_status"), "user_id", "rsvp_time",
        F.col("p.response").alias("response"), F.col("p.guests").alias("guests"), F.col("p.event_id").alias("event_id"),
        F.lit(True).alias("is_matched_to_event"),
    )


def latest_groups(raw: DataFrame) -> DataFrame:
    """The latest delivered version of each group, topics included."""
    return latest_delivery(raw, ["group_id"]).drop("ingested_at")


def stg_groups(raw: DataFrame) -> DataFrame:
    """Latest version of each group, without topics; the description is not cleaned."""
    return latest_groups(raw).drop("topics")


def stg_group_topics(raw: DataFrame) -> DataFrame:
    """One row per topic element of each group's latest version; repeats and case or
    spacing variants stay separate rows."""
    return (latest_groups(raw)
            .select("group_id", F.explode("topics").alias("topic"))
            .withColumn("topic_key", surrogate_key("group_id", "topic")))


def latest_users(raw: DataFrame) -> DataFrame:
    """The latest delivered version of each member, memberships included."""
    return latest_delivery(raw, ["user_id"]).drop("ingested_at")


def stg_users(raw: DataFrame) -> DataFrame:
    return latest_users(raw).select("user_id", "city", "country", "hometown")


def membership_elements(raw: DataFrame) -> DataFrame:
    """Every membership element of every delivered member row."""
    return (raw.select("user_id", F.explode("memberships").alias("m"))
            .select("user_id",
                    F.col("m.group_id").cast("string").alias("group_id"),
                    epoch_to_timestamp("m.joined").alias("joined_at")))


def stg_memberships(raw: DataFrame) -> DataFrame:
    """The latest join per member and group over all deliveries, with a membership key."""
    return latest_memberships(membership_elements(raw))


def latest_memberships(elements: DataFrame) -> DataFrame:
    """A grouped max combines map-side, so a group holding many members is no hot task."""
    return (elements.groupBy("user_id", "group_id").agg(F.max("joined_at").alias("joined_at"))
            .withColumn("membership_key", surrogate_key("user_id", "group_id")))


def stg_user_memberships(raw: DataFrame) -> DataFrame:
    """Every membership element of each member's latest delivery, repeats kept, with the
    join time as 'yyyy-MM-dd HH:mm:ss' text."""
    return (latest_users(raw)
            .select("user_id", F.explode("memberships").alias("m"))
            .select("user_id",
                    F.col("m.group_id").cast("string").alias("group_id"),
                    epoch_to_text("m.joined").alias("joined_at")))


def stg_venues(raw: DataFrame) -> DataFrame:
    return latest_delivery(raw, ["venue_id"]).drop("ingested_at")
