"""Declared checks find planted faults; diagnostics flag over-counting."""

import tempfile

from builders import SETTINGS, event, group, ms, rsvp, sources, user, venue
from pyspark.sql import functions as F

from eventstar.plans import diagnostics, quality
from eventstar.plans.model import Build


def test_check_kinds(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "k int, v string")
    parent = spark.createDataFrame([(1,)], "k int")
    tables = {"t": df, "p": parent}
    checks = [quality.Check("t", "k", "not_null"), quality.Check("t", "k", "unique"),
              quality.Check("t", "v", "not_null"), quality.Check("t", "k,v", "unique_combination"),
              quality.Check("t", "k", "relationships", "p", "k")]
    got = {(r["column_name"], r["check_type"]): (r["failures"], r["status"])
           for r in quality.run_checks(tables.__getitem__, checks).collect()}
    assert got == {("k", "not_null"): (1, "fail"), ("k", "unique"): (1, "fail"), ("v", "not_null"): (1, "fail"),
                   ("k,v", "unique_combination"): (0, "pass"), ("k", "relationships"): (1, "fail")}


def test_diagnostics_find_planted_faults(spark):
    b = Build(sources(spark, events=[event(), event(name="Other")], venues=[venue()]), SETTINGS)
    assert diagnostics.recurring_id_collisions(b.stg_events).count() == 0
    assert diagnostics.fact_fanout(b.fact_event_attendance, b.dim_events).count() == 0
    # made-up corruption: one id reused for two start times, and a duplicated fact row
    broken = b.stg_events.withColumn("event_id", F.lit("same"))
    assert [tuple(r) for r in diagnostics.recurring_id_collisions(broken).collect()] == []
    other_start = b.stg_events.withColumn("event_start_time", F.col("event_start_time") + F.expr("interval 1 day"))
    twice = b.stg_events.unionByName(other_start)
    assert [r["distinct_dates"] for r in diagnostics.recurring_id_collisions(twice).collect()] == [2, 2]
    doubled = b.fact_event_attendance.unionByName(b.fact_event_attendance)
    assert [r["fact_rows_per_event_id"] for r in diagnostics.fact_fanout(doubled, b.dim_events).collect()] == [2, 2]


def test_orphans(spark):
    s = sources(spark, events=[event(group_id=1, venue_id=100, rsvps=[rsvp(7, ms("2020-01-02")), rsvp(8, ms("2020-01-02"))]),
                               event(group_id=2, venue_id=200, name="x")],
                groups=[group(1)], users=[user(7)], venues=[venue(100)])
    got = {r["reference_kind"]: tuple(r)[1:] for r in diagnostics.orphan_event_references(s.events, s.groups, s.venues, s.users).collect()}
    assert got == {"group": (1, 1, 2), "venue": (1, 1, 2), "user": (1, 1, 2)}


def test_freshness(spark):
    import datetime as dt

    s = sources(spark, events=[event(created=ms("2024-06-20"))], groups=[group()], users=[], venues=[venue()])
    got = {r["source"]: r for r in quality.source_freshness(s.events, s.groups, s.users, s.venues,
                                                            dt.datetime(2024, 7, 1)).collect()}
    assert got["events"]["status"] == "warn" and got["events"]["age_seconds"] == 11 * 86400
    assert got["users"]["newest"] is None and got["users"]["status"] == "warn"
    assert got["groups"]["warn_after_days"] == 30


def test_delivery_gaps_come_from_file_times(spark):
    import datetime as dt
    import os
    import tempfile

    from eventstar.plans.quality import delivery_gaps
    from eventstar.sources.readers import data_files

    root, now = tempfile.mkdtemp(), dt.datetime(2024, 7, 1)
    for source, days in {"events": [0, 1, 1, 9, 20], "groups": [40], "users": []}.items():
        os.mkdir(f"{root}/{source}")
        for k, age in enumerate(days):
            with open(f"{root}/{source}/{k}.parquet", "w", encoding="utf-8") as file:
                file.write("no table: files are not opened")
            at = (now - dt.timedelta(days=age)).replace(tzinfo=dt.timezone.utc).timestamp()
            os.utime(f"{root}/{source}/{k}.parquet", (at, at))
    found = delivery_gaps({s: data_files(spark, f"{root}/{s}") for s in ("events", "groups", "users")}, now)
    day = 86400
    assert sorted((r.source, r.deliveries, r.age_seconds, r.longest_gap_seconds, r.late_deliveries, r.status) for r in found.collect()) == [
        ("events", 4, 0, 11 * day, 2, "pass"), ("groups", 1, 40 * day, None, 0, "warn"), ("users", 0, None, None, 0, "warn")]


def test_checks_in_turn_leave_no_shuffle_behind(spark):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "k int, v string").repartition(3)
    checks = [quality.Check("t", "k", "not_null"), quality.Check("t", "k", "unique"), quality.Check("t", "v", "unique"),
              quality.Check("t", "k,v", "unique_combination"), quality.Check("t", "k", "relationships", "p", "k")]
    tables = {"t": table, "p": spark.createDataFrame([(1,)], "k int")}
    found = quality.run_checks_in_turn(tables.__getitem__, checks)
    assert sorted(found.collect()) == sorted(quality.run_checks(tables.__getitem__, checks).collect())
    assert "Exchange" not in found._jdf.queryExecution().toString()
