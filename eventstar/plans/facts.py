"""Facts: event attendance, RSVPs, memberships, and daily group and venue activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import age_as_of, elapsed, guarded_percent, lead_time
from ..functions.flags import bucketize
from ..functions.keys import pack_keys, surrogate_key, unpack_keys
from ..operators.milestones import is_same, milestone_days
from ..settings import Settings
from .enriched import ANSWER_EVENT_COLUMNS, RESPONSE_FLAGS, with_answer_keys


def fact_event_attendance(events_with_answers: DataFrame) -> DataFrame:
    """Per event: responses, yes / no / waitlist counts, guests, distinct respondents,
    expected attendance (yes answers plus every guest, whatever the answer) and the
    uncapped share of capacity filled (NULL unless the limit is positive).

    Counts run over the event's deduplicated answer array, which holds exactly its
    latest-answer rows, so the fact needs neither a shuffle nor a join back to events;
    an event without answers gets zeros.
    """
    a = F.col("answers")  # NULL for an event without a list; array_size is then NULL in every session
    total = F.array_size(a)
    def responses(word):
        return F.array_size(F.filter(a, lambda x: x["response"].eqNullSafe(F.lit(word))))
    guests = F.aggregate(a, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["guests"].cast("long"), F.lit(0).cast("long")))
    respondents = F.array_size(F.filter(a, lambda x: x["user_id"].isNotNull()))
    counted = events_with_answers.select(
        "event_sk",
        F.to_date("event_start_time").alias("attendance_date_id"),
        F.coalesce(total, F.lit(0)).cast("long").alias("total_responses"),
        F.coalesce(responses("yes"), F.lit(0)).cast("long").alias("attending_count"),
        F.coalesce(responses("no"), F.lit(0)).cast("long").alias("not_attending_count"),
        F.coalesce(responses("waitlist"), F.lit(0)).cast("long").alias("waitlist_count"),
        F.coalesce(guests, F.lit(0).cast("long")).alias("total_guests"),
        F.coalesce(respondents, F.lit(0)).cast("long").alias("unique_respondents"),
        "rsvp_limit",
    )
    return counted.select(
        "event_sk", "attendance_date_id", "total_responses", "attending_count", "not_attending_count",
        "waitlist_count", "total_guests", "unique_respondents",
        (F.col("attending_count") + F.col("total_guests")).alias("total_expected_attendance"),
        guarded_percent(F.col("attending_count") + F.col("total_guests"), F.col("rsvp_limit")).alias("percent_capacity_filled"),
    )


def fact_event_attendance_from_rows(dim_events: DataFrame, event_rsvps: DataFrame) -> DataFrame:
    """fact_event_attendance from stored int_event_rsvps rows: aggregate per event, then
    left-join so events without answers keep zeros. Used where the enriched tables are
    stored (incremental runs), since their rows may differ from the events' arrays."""
    counts = event_rsvps.groupBy("event_sk").agg(
        F.count(F.lit(1)).alias("total_responses"),
        F.count(F.when(F.col("response") == "yes", F.lit(1))).alias("attending_count"),
        F.count(F.when(F.col("response") == "no", F.lit(1))).alias("not_attending_count"),
        F.count(F.when(F.col("response") == "waitlist", F.lit(1))).alias("waitlist_count"),
        F.sum("guests").alias("total_guests"),
        F.count_distinct("user_id").alias("unique_respondents"),
    )
    joined = dim_events.select("event_sk", "event_start_date_id", "rsvp_limit").join(counts, "event_sk", "left")
    zero = F.lit(0).cast("long")
    filled = joined.select(
        "event_sk", F.col("event_start_date_id").alias("attendance_date_id"), "rsvp_limit",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in
          ("total_responses", "attending_count", "not_attending_count", "waitlist_count", "total_guests",
           "unique_respondents")])
    expected = F.col("attending_count") + F.col("total_guests")
    return filled.select(
        "event_sk", "attendance_date_id", "total_responses", "attending_count", "not_attending_count",
        "waitlist_count", "total_guests", "unique_respondents", expected.alias("total_expected_attendance"),
        guarded_percent(expected, F.col("rsvp_limit")).alias("percent_capacity_filled"))


def fact_rsvps_from_rows(event_rsvps: DataFrame, events_with_venues: DataFrame, dim_users: DataFrame,
                         settings: Settings | None = None) -> DataFrame:
    """fact_rsvps from stored int_event_rsvps and int_events_with_venues rows.

    Keys of the answers are left out of both shuffles and computed again after them."""
    ev = events_with_venues.select("event_id", "venue_sk", F.col("is_past"), F.col("is_upcoming"),
                                   F.col("is_cancelled"))
    rows = event_rsvps.select(*ANSWER_EVENT_COLUMNS, "user_id", "rsvp_last_modified_at", "response", "guests")
    answers = (rows.join(dim_users, surrogate_key(rows["user_id"]) == dim_users["user_sk"], "left_semi")
               .join(ev, "event_id", "inner"))
    return fact_rsvps(answers, None, settings)


def membership_user_ids(memberships: DataFrame) -> DataFrame:
    """Ids of members that have a membership: exactly the users of the member dimension."""
    return memberships.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def fact_rsvps(answers: DataFrame, member_ids: DataFrame | None, settings: Settings | None = None) -> DataFrame:
    """Each latest RSVP by a member with a membership, with its lead time to the event,
    timing band and attendance. RSVPs of users without memberships are left out (they
    still count in fact_event_attendance)."""
    s = settings or Settings()
    if member_ids is not None:
        answers = unpack_keys(pack_keys(answers, ["event_id"]).join(member_ids, "user_id", "left_semi"), ["event_id"])
    kept = with_answer_keys(answers)
    minutes, hours, days = lead_time("rsvp_last_modified_at", "event_start_time")
    whole_days = elapsed("DAY", "rsvp_last_modified_at", "event_start_time")
    rsvp_date = F.to_date("rsvp_last_modified_at")
    event_date = F.to_date("event_start_time")
    return kept.select(
        "rsvp_sk", "user_sk", "event_sk", "venue_sk", "event_id", "user_id", "group_id", "event_name",
        F.col("rsvp_last_modified_at").alias("rsvp_time"),
        rsvp_date.alias("rsvp_date"),
        "response", "guests", "rsvp_version_number", *RESPONSE_FLAGS,
        "event_status", "event_start_time",
        event_date.alias("event_date"),
        "is_past", "is_upcoming", "is_cancelled",
        minutes.alias("minutes_from_rsvp_to_event"),
        hours.alias("hours_from_rsvp_to_event"),
        days.alias("days_from_rsvp_to_event"),
        F.coalesce(rsvp_date == event_date, F.lit(False)).alias("is_same_day_rsvp"),
        bucketize(whole_days, [("<=", s.last_minute_days, "Last Minute"), ("<=", s.within_week_days, "Within Week")],
                  "Early").alias("rsvp_timing_category"),
        F.when(F.col("is_attending"), F.col("guests") + 1).otherwise(F.lit(0)).alias("total_attendance"),
    )


def fact_group_memberships(memberships: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Each latest membership with member and group context and its age at ``as_of``.

    The member and group dimensions are built from these same rows, so every row's
    ``user_sk`` and ``group_sk`` is in them; memberships of unknown groups stay, with
    NULL group columns."""
    s = settings or Settings()
    return memberships.select(
        "membership_sk", "user_sk", "group_sk", "user_id", "group_id", "joined_at",
        F.to_date("joined_at").alias("joined_date"),
        "membership_version_number", "days_from_group_creation_to_join", "is_early_adopter",
        "group_name", "group_city", "group_created_at", "user_city", "user_country", "user_hometown",
        age_as_of("DAY", "joined_at", s.as_of).alias("membership_age_days"),
        age_as_of("MONTH", "joined_at", s.as_of).alias("membership_age_months"),
        (F.col("membership_version_number") == 1).alias("is_active"),
    )


def fact_group_activity(memberships: DataFrame) -> DataFrame:
    """New members and new early adopters per known group and join day, with first and
    latest join-day flags and the group's age in whole days at that day's midnight."""
    daily = (memberships.where(F.col("group_id").isNotNull())
             .groupBy("group_id", "group_sk", "group_name", "group_created_at",
                      F.to_date("joined_at").alias("activity_date"))
             .agg(F.count("user_id").alias("new_members"),
                  F.count(F.when(F.col("is_early_adopter"), F.lit(1))).alias("new_early_adopters")))
    marked = milestone_days(daily, "group_id", "activity_date")
    return (marked.where((F.col("new_members") > 0) | (F.col("new_early_adopters") > 0))
            .select("group_sk", "activity_date", "group_id", "group_name", "new_members", "new_early_adopters",
                    is_same("activity_date", "_first").alias("is_first_member_date"),
                    is_same("activity_date", "_last").alias("is_latest_member_date"),
                    elapsed("DAY", "group_created_at", F.col("activity_date").cast("timestamp")).alias("days_since_creation")))


def fact_venue_activity(events_with_venues: DataFrame) -> DataFrame:
    """Events, groups and cancellations per known venue and start day, with first and
    last day markers and days since the venue's first event."""
    daily = (events_with_venues.where(F.col("venue_id").isNotNull() & F.col("event_start_time").isNotNull())
             .groupBy("venue_id", "venue_sk", "venue_name", F.to_date("event_start_time").alias("activity_date"))
             .agg(F.count("event_sk").alias("daily_events"),
                  F.count_distinct("group_id").alias("daily_groups"),
                  F.count(F.when(F.col("is_cancelled"), F.lit(1))).alias("cancelled_events")))
    marked = milestone_days(daily, "venue_id", "activity_date")
    return marked.select(
        "venue_sk", "activity_date", "venue_id", "venue_name", "daily_events", "daily_groups", "cancelled_events",
        is_same("activity_date", "_first").alias("is_first_event_date"),
        is_same("activity_date", "_last").alias("is_last_event_date"),
        F.datediff("activity_date", "_first").cast("long").alias("days_since_first_event"),
        F.datediff("_last", "_first").cast("long").alias("venue_active_days"),
    )
