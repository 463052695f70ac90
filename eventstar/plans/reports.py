"""Analytic reports over the marts: venues, timing, topics, weekdays, series, answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import epoch_to_timestamp
from ..functions.keys import sanitize_identifier
from ..operators.nearest import nearest_date_match
from .enriched import ordered_answers


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _sum_or_zero(col):
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def top_venues_by_events(dim_venues: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known venues that hosted the most distinct events, ties by venue id."""
    top = dim_venues.orderBy(F.col("total_events").desc(), F.col("venue_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_events").desc(), F.col("venue_id").asc()))
    return top.select(rank.alias("venue_rank"), "venue_id", "venue_name", "venue_city", "total_events",
                      "total_groups_hosted")


def rsvp_timing_mix_by_month(fact_rsvps: DataFrame) -> DataFrame:
    """RSVPs per event month and timing band, with attending answers, their guests and share."""
    month = F.trunc("event_date", "month").alias("event_month")
    out = fact_rsvps.groupBy(month, "rsvp_timing_category").agg(
        F.count(F.lit(1)).alias("rsvps"),
        _count_if(F.col("is_attending")).alias("attending"),
        _sum_or_zero(F.when(F.col("is_attending"), F.col("guests"))).alias("guests"),
    )
    return out.withColumn("share_attending", F.col("attending") / F.col("rsvps"))


def topic_group_counts(topics: DataFrame) -> DataFrame:
    """Groups carrying each exact topic text, and how often it is listed."""
    return topics.groupBy("topic").agg(F.count_distinct("group_id").alias("groups"),
                                       F.count(F.lit(1)).alias("listings"))


def attendance_by_weekday(attendance: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Events, expected attendance, mean capacity use and over-capacity events per weekday."""
    days = dim_date.select("date_id", "day_of_week", "day_of_week_name")
    joined = attendance.join(days, attendance["attendance_date_id"] == days["date_id"], "inner")
    return joined.groupBy("day_of_week", "day_of_week_name").agg(
        F.count(F.lit(1)).alias("events"),
        _sum_or_zero("total_expected_attendance").alias("expected_attendance"),
        F.avg("percent_capacity_filled").alias("mean_percent_filled"),
        _count_if(F.col("percent_capacity_filled") > 100).alias("events_over_capacity"),
    )


def venue_city_yearly_activity(venue_activity: DataFrame, dim_venues: DataFrame) -> DataFrame:
    """Events held, cancellations, active venues and active days per venue city and year."""
    venues = dim_venues.select("venue_sk", "venue_city")
    joined = venue_activity.join(venues, "venue_sk")
    return joined.groupBy("venue_city", F.year("activity_date").alias("activity_year")).agg(
        _sum_or_zero("daily_events").alias("events"),
        _sum_or_zero("cancelled_events").alias("cancelled"),
        F.count_distinct("venue_id").alias("active_venues"),
        F.count(F.lit(1)).alias("active_days"),
    )


def early_adopter_share_by_size(dim_groups: DataFrame) -> DataFrame:
    """Groups, members, early adopters and memberships per size class, and the early share."""
    out = dim_groups.groupBy("group_size_category").agg(
        F.count(F.lit(1)).alias("groups"),
        _sum_or_zero("total_members").alias("members"),
        _sum_or_zero("early_adopter_count").alias("early_adopters"),
        _sum_or_zero("active_memberships").alias("memberships"),
    )
    return out.withColumn("early_share", F.when(F.col("memberships") > 0,
                                                F.col("early_adopters") / F.col("memberships")))


def series_occurrences(events: DataFrame) -> DataFrame:
    """Per recurring series (group and exact event name): rows, distinct starts, first and
    last start, cancellations."""
    return (events.where(F.col("group_id").isNotNull() & F.col("event_name").isNotNull())
            .groupBy("group_id", "event_name").agg(
                F.count(F.lit(1)).alias("event_rows"),
                F.count_distinct("event_start_time").alias("distinct_starts"),
                F.min("event_start_time").alias("first_start"),
                F.max("event_start_time").alias("last_start"),
                _count_if(F.col("event_status").eqNullSafe(F.lit("cancelled"))).alias("cancelled"),
            ))


def response_change_summary(events: DataFrame) -> DataFrame:
    """How members change answers: per event and member with at least two answers, the first
    and the final response; one row per pair that occurs, with its count.

    First and final are picked by answer second (a NULL time is neither), ties by response and
    guests ascending with NULLs first. An event's answers all sit in its own row, so both are
    picked there and only the counts of pairs are shuffled."""
    known = events.select(F.filter("rsvps", lambda r: r["user_id"].isNotNull()).alias("rsvps"))
    ordered = known.select(ordered_answers("rsvps", latest_first=False).alias("oldest"), ordered_answers("rsvps").alias("newest"))
    picked = ordered.select(_first_of_several("oldest").alias("first"), _first_of_several("newest").alias("final"))
    both = F.zip_with("first", "final", lambda a, b: F.struct(a["response"].alias("first_response"),
                                                              b["response"].alias("final_response")))
    pairs = (picked.select(F.explode(both).alias("p")).groupBy("p.first_response", "p.final_response")
             .agg(F.count(F.lit(1)).alias("pairs")))
    return pairs.withColumn("changed", ~F.col("first_response").eqNullSafe(F.col("final_response")))


def _first_of_several(ordered: str) -> Column:
    """The first answer of each user with at least two, from an array ordered by user."""
    arr = F.col(ordered)

    def first_with_next(x: Column, i: Column) -> Column:
        other_before = (i == 0) | (F.get(arr, i - 1)["user_id"] != x["user_id"])
        return other_before & (F.get(arr, i + 1)["user_id"] == x["user_id"])

    return F.filter(arr, first_with_next)


def approx_distinct_respondents_by_group(event_rsvps: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct members answering each group's events, with the exact answer count.

    The sketches combine map-side and count small groups nearly exactly; with 2^14 buckets
    large ones have a standard error under 1 %, so every group stays well within 5 %."""
    return (event_rsvps.where(F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("group_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_buckets))).cast("double").alias("respondents_estimate"),
                 F.count(F.lit(1)).alias("answers")))


def approx_rsvp_lead_quantiles(fact_rsvps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of lead minutes per event year; rank error at most
    1 / ``accuracy`` of the rows."""
    q = F.percentile_approx("minutes_from_rsvp_to_event", [0.5, 0.9, 0.99], accuracy)
    out = (fact_rsvps.where(F.col("minutes_from_rsvp_to_event").isNotNull())
           .groupBy(F.year("event_date").alias("event_year"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return out.select("event_year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def event_rsvps_nearest_drift(events: DataFrame) -> DataFrame:
    """Per group, the answers whose nearest-dated occurrence of the series is on another day
    than the event that holds them.

    Answers are counted per series, holder's day and answer day first; only those counts are
    matched, so a busy series costs no more than its calendar."""
    series = ["group_id", "event_name"]
    held = F.to_date("event_start_time")
    counted = (events.select(*series, held.alias("held_on"), F.explode("rsvps").alias("r"))
               .groupBy(*series, "held_on", F.to_date(epoch_to_timestamp("r.when")).alias("answered_on"))
               .agg(F.count(F.lit(1)).alias("n")))
    occurrences = events.select(*series, held.alias("start_date"), F.lit(0).alias("occurrence"))
    nearest = nearest_date_match(counted, occurrences, series, "answered_on", "start_date", "occurrence", grace_days=1)
    drift = F.when(~F.col("match_date").eqNullSafe(F.col("held_on")), F.col("n")).otherwise(0)
    parts = counted.select("group_id", "n", F.lit(0).alias("m"), F.lit(0).alias("d")).unionByName(
        nearest.select("group_id", F.lit(0).alias("n"), F.col("n").alias("m"), drift.alias("d")))
    sums = parts.groupBy("group_id").agg(F.sum("n").alias("answers"), F.sum("m").alias("matched"), F.sum("d").alias("drifted"))
    return sums.withColumn("drift_share", F.col("drifted") / F.nullif("matched", F.lit(0)))


def double_booked_attendance(events_with_answers: DataFrame) -> DataFrame:
    """For each occurrence of an event, its attendees and how many of them attend another one at the same time.

    Repeated deliveries of an event are one occurrence, named by group, name and start. A member's
    occurrences are compared in order of start, month by month: one overlaps another exactly if one that starts
    earlier ends after its start, or the next one starts before its end. So no member's whole history
    meets in one task, and no pairs are formed."""
    held = events_with_answers.where(~F.col("is_cancelled") & F.col("event_start_time").isNotNull() & (F.col("event_duration_seconds") > 0))
    occurrence = ["group_id", "event_name", "event_start_time"]
    lengths = held.groupBy(*occurrence).agg(F.max("event_duration_seconds").alias("seconds"))
    last = F.max(F.struct(F.col("a.second"), (F.col("a.response") == "yes").alias("yes")))["yes"]  # NULL times are earliest
    going = (held.select(*occurrence, F.explode("answers").alias("a")).where("a.user_id is not null")
             .groupBy(*occurrence, F.col("a.user_id").alias("user_id")).agg(last.alias("attends")).where("attends"))
    same = [going[c].eqNullSafe(lengths[c]) for c in occurrence]
    start = F.unix_seconds("event_start_time")
    attended = (going.join(lengths, same).select(*(going[c] for c in occurrence), "user_id", "seconds")
                .withColumns({"start": start, "end": start + F.col("seconds")}))
    months = F.sequence(F.trunc("event_start_time", "month"), F.to_date(F.timestamp_seconds("end")), F.expr("interval 1 month"))
    in_order = Window.partitionBy("user_id", "month").orderBy("start", "end", "group_id", "event_name")
    earlier = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    clash = F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(F.lead("start").over(in_order) < F.col("end"), F.lit(False))
    members = (attended.withColumn("month", F.explode(months)).withColumn("clash", clash)
               .groupBy(*occurrence, "user_id").agg(F.max("clash").alias("clash")))
    return (members.groupBy(*occurrence).agg(F.count(F.lit(1)).alias("attending"), _count_if(F.col("clash")).alias("double_booked"))
            .withColumn("double_booked_share", F.col("double_booked") / F.col("attending")))


def city_community_overview(groups: DataFrame, members: DataFrame, venues: DataFrame, events_with_answers: DataFrame) -> DataFrame:
    """Groups, members, venues, events and attendance of every city that a group, member or venue names.

    City names are compared in lower case without spaces around them. ``city_key`` is the name as a
    folder can carry it; several cities may share one. Everything is added up in one grouping."""
    measures = ["groups", "members", "venues", "events", "attending"]

    def rows(df: DataFrame, city: str, **counted: Column) -> DataFrame:
        return df.select(F.lower(F.trim(city)).alias("city"),
                         *(counted.get(m, F.lit(0)).cast("long").alias(m) for m in measures))

    one = F.lit(1)
    attending = F.coalesce(F.size(F.filter("answers", lambda a: a["response"] == "yes")), F.lit(0))
    parts = (rows(groups, "city", groups=one), rows(members, "city", members=one), rows(venues, "city", venues=one),
             rows(events_with_answers, "venue_city", events=one, attending=F.when(F.col("answers").isNotNull(), attending).otherwise(0)))
    return (reduce(DataFrame.unionByName, parts).where("city <> ''").groupBy("city").agg(*(F.sum(m).alias(m) for m in measures))
            .select("city", sanitize_identifier("city").alias("city_key"), *measures))
