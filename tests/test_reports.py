"""Reports against brute-force versions computed in Python from the model rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventstar.plans import reports
from eventstar.plans.model import Build
from eventstar.settings import CHECK_AS_OF, Settings


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return Build.from_dir(spark, str(data_dir / "sf0.01"), Settings(as_of=CHECK_AS_OF))


def test_top_venues(build):
    venues = [r.asDict() for r in build.dim_venues.collect()]
    expected = sorted(venues, key=lambda v: (-v["total_events"], v["venue_id"]))[:10]
    got = reports.top_venues_by_events(build.dim_venues).orderBy("venue_rank").collect()
    assert [r["venue_rank"] for r in got] == list(range(1, len(expected) + 1))
    assert [r["venue_id"] for r in got] == [v["venue_id"] for v in expected]


def test_respondent_estimates_within_five_percent(build):
    exact = defaultdict(set)
    answers = Counter()
    for r in build.int_event_rsvps.select("group_id", "user_id").collect():
        if r["group_id"] is not None and r["user_id"] is not None:
            exact[r["group_id"]].add(r["user_id"])
            answers[r["group_id"]] += 1
    got = {r["group_id"]: r for r in reports.approx_distinct_respondents_by_group(build.int_event_rsvps).collect()}
    assert set(got) == set(exact)
    for g, users in exact.items():
        assert abs(got[g]["respondents_estimate"] - len(users)) <= 0.05 * len(users)
        assert got[g]["answers"] == answers[g]


def test_respondent_estimates_of_many_small_groups(spark):
    sizes = spark.range(20_000).select(F.col("id").cast("string").alias("group_id"), (F.col("id") % 40 + 1).alias("size"))
    answers = sizes.select("group_id", "size", F.explode(F.sequence(F.lit(1), "size")).alias("n")).select(
        "group_id", "size", F.concat_ws("-", "group_id", "n").alias("user_id"))
    found = reports.approx_distinct_respondents_by_group(answers).join(sizes, "group_id")
    assert found.count() == 20_000
    assert found.where(F.abs(F.col("respondents_estimate") - F.col("size")) > 0.05 * F.col("size")).count() == 0


def test_lead_quantiles_within_rank_error(build):
    by_year = defaultdict(list)
    for r in build.fact_rsvps.select("event_date", "minutes_from_rsvp_to_event").collect():
        if r[1] is not None:
            by_year[r[0].year if r[0] else None].append(r[1])
    got = {r["event_year"]: r for r in reports.approx_rsvp_lead_quantiles(build.fact_rsvps).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[year][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_response_changes(build):
    groups = defaultdict(list)
    for r in build.stg_event_rsvps.collect():
        if r["user_id"] is not None:
            groups[(r["event_id"], r["user_id"])].append(r)

    def order(r, latest):
        t = r["rsvp_last_modified_at"]
        rest = tuple((x is not None, x) for x in (r["rsvp_response"], r["rsvp_guests"]))
        return (t is None, -t.timestamp() if latest and t else (t.timestamp() if t else 0), rest)

    expected = Counter()
    for rows in groups.values():
        if len(rows) >= 2:
            first = min(rows, key=lambda r: order(r, False))["rsvp_response"]
            final = min(rows, key=lambda r: order(r, True))["rsvp_response"]
            expected[(first, final)] += 1
    got = {(r["first_response"], r["final_response"]): r for r in reports.response_change_summary(build.stg_events).collect()}
    assert {k: v["pairs"] for k, v in got.items()} == dict(expected)
    assert all(v["changed"] == (k[0] != k[1]) for k, v in got.items())


def test_topics_and_series(build):
    topics = Counter()
    groups = defaultdict(set)
    for r in build.stg_group_topics.collect():
        topics[r["topic"]] += 1
        groups[r["topic"]].add(r["group_id"])
    got = {r["topic"]: (r["groups"], r["listings"]) for r in reports.topic_group_counts(build.stg_group_topics).collect()}
    assert got == {t: (len(groups[t]), n) for t, n in topics.items()}
    series = defaultdict(list)
    for r in build.stg_events.collect():
        if r["group_id"] is not None and r["event_name"] is not None:
            series[(r["group_id"], r["event_name"])].append(r)
    got = {(r["group_id"], r["event_name"]): r for r in reports.series_occurrences(build.stg_events).collect()}
    assert set(got) == set(series)
    for key, rows in series.items():
        starts = [r["event_start_time"] for r in rows if r["event_start_time"] is not None]
        assert got[key]["event_rows"] == len(rows)
        assert got[key]["distinct_starts"] == len(set(starts))
        assert got[key]["cancelled"] == sum(r["event_status"] == "cancelled" for r in rows)


def test_weekday_and_size_reports(build):
    week = {r["day_of_week"]: r for r in reports.attendance_by_weekday(build.fact_event_attendance, build.dim_date).collect()}
    facts = [r for r in build.fact_event_attendance.collect() if r["attendance_date_id"] is not None]
    assert sum(r["events"] for r in week.values()) == len(facts)
    assert sum(r["events_over_capacity"] for r in week.values()) == sum(
        1 for r in facts if r["percent_capacity_filled"] is not None and r["percent_capacity_filled"] > 100)
    sizes = {r["group_size_category"]: r for r in reports.early_adopter_share_by_size(build.dim_groups).collect()}
    dims = build.dim_groups.collect()
    assert sum(r["groups"] for r in sizes.values()) == len(dims)
    assert sum(r["memberships"] for r in sizes.values()) == sum(r["active_memberships"] or 0 for r in dims)
