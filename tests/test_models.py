"""Hand-computed cases for the models, on tiny made-up sources."""

import datetime as dt

from builders import DAY_MS, HOUR_MS, SETTINGS, event, group, ms, rsvp, sources, user, venue

from eventstar.plans.model import Build


def build(spark, **kw) -> Build:
    return Build(sources(spark, **kw), SETTINGS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_events_differing_only_in_creation_get_separate_ids(spark):
    b = build(spark, events=[event(created=ms("2020-01-01")), event(created=ms("2020-01-02")),
                             event(created=ms("2020-01-02"))])
    ids = [r["event_id"] for r in b.stg_events.collect()]
    assert len(ids) == 3 and len(set(ids)) == 3


def test_a_name_like_the_text_for_null_gets_its_own_id(spark):
    rows = Build(sources(spark, events=[event(name="ename_null"), event(name=None), event(name=None)])).stg_events.collect()
    assert len({r["event_id"] for r in rows}) == 3


def test_event_without_answers_counts_zero(spark):
    b = build(spark, events=[event(rsvps=None, rsvp_limit=10), event(rsvps=[], rsvp_limit=10, name="Other")],
              venues=[venue()])
    got = rows(b.fact_event_attendance, "total_responses", "attending_count", "total_guests", "unique_respondents",
               "total_expected_attendance", "percent_capacity_filled")
    assert got == [(0, 0, 0, 0, 0, 0.0), (0, 0, 0, 0, 0, 0.0)]


def test_changed_answer_keeps_latest(spark):
    b = build(spark, events=[event(rsvps=[rsvp(7, ms("2020-01-02"), "yes"), rsvp(7, ms("2020-01-03"), "no")])],
              users=[user(7, [(1, ms("2019-02-01"))])], groups=[group()])
    assert b.stg_event_rsvps.count() == 2
    assert rows(b.int_event_rsvps, "user_id", "response") == [("7", "no")]


def test_tied_answers_pick_smallest_remaining_columns(spark):
    same = ms("2020-01-02") + 100
    b = build(spark, events=[event(rsvps=[rsvp(7, same + 500, "yes", 2), rsvp(7, same, "no", 1), rsvp(7, same, "no", None)])])
    assert rows(b.int_event_rsvps, "response", "guests") == [("no", None)]


def test_guests_of_every_answer_count_as_expected(spark):
    answers = [rsvp(1, ms("2020-01-02"), "yes", 2), rsvp(2, ms("2020-01-02"), "no", 1),
               rsvp(3, ms("2020-01-02"), "waitlist", 0)]
    b = build(spark, events=[event(rsvps=answers, rsvp_limit=3)])
    got = rows(b.fact_event_attendance, "attending_count", "not_attending_count", "waitlist_count", "total_guests",
               "total_expected_attendance", "percent_capacity_filled")
    assert got == [(1, 1, 1, 3, 4, 133.3)]


def test_unknown_venue_keeps_hash_but_no_venue_rows(spark):
    b = build(spark, events=[event(venue_id=999)], venues=[venue(100)])
    r = b.int_events_with_venues.collect()[0]
    assert r["venue_id"] is None and r["venue_sk"] is not None
    assert b.dim_venues.count() == 0 and b.fact_venue_activity.count() == 0


def test_unknown_group_membership(spark):
    b = build(spark, users=[user(7, [(1, ms("2019-02-01")), (55, ms("2019-02-01"))])], groups=[group(1)])
    dims = {r["group_id"]: r for r in b.dim_groups.collect()}
    unknown = dims[None]
    assert unknown["total_members"] is None and unknown["group_size_category"] == "Small"
    assert unknown["group_age_category"] == "Mature" and unknown["group_sk"] is not None
    assert b.fact_group_memberships.count() == 2
    assert rows(b.fact_group_activity, "group_id") == [("1",)]


def test_answer_by_user_without_membership(spark):
    b = build(spark, events=[event(rsvps=[rsvp(7, ms("2020-01-02")), rsvp(8, ms("2020-01-02"))])],
              users=[user(7, [(1, ms("2019-02-01"))]), user(8, None)], groups=[group()])
    assert rows(b.fact_event_attendance, "total_responses") == [(2,)]
    assert rows(b.fact_rsvps, "user_id") == [("7",)]


def test_attending_with_null_guests_has_null_attendance(spark):
    b = build(spark, events=[event(rsvps=[rsvp(7, ms("2020-01-02"), "yes", None)])],
              users=[user(7, [(1, ms("2019-02-01"))])], groups=[group()])
    assert rows(b.fact_rsvps, "total_attendance") == [(None,)]


def test_timing_bands(spark):
    start = ms("2020-01-10 18:00")
    leads = [-5 * HOUR_MS, 47 * HOUR_MS + 59 * 60_000, 48 * HOUR_MS, 7 * DAY_MS + 23 * HOUR_MS, 8 * DAY_MS]
    answers = [rsvp(i + 1, start - lead) for i, lead in enumerate(leads)]
    evs = [event(time=start, rsvps=answers), event(name="No start", time=None, rsvps=[rsvp(1, start)])]
    evs[1] = evs[1][:4] + (None,) + evs[1][5:]
    users = [user(i + 1, [(1, ms("2019-02-01"))]) for i in range(5)]
    b = build(spark, events=evs, users=users, groups=[group()])
    got = {(r["event_name"], r["user_id"]): r["rsvp_timing_category"] for r in b.fact_rsvps.collect()}
    assert [got[("Meetup", str(i + 1))] for i in range(5)] == [
        "Last Minute", "Last Minute", "Within Week", "Within Week", "Early"]
    assert got[("No start", "1")] == "Early"


def test_early_adopter_threshold(spark):
    created = ms("2019-01-01 12:00")
    joins = [created - DAY_MS, created + 30 * DAY_MS + 23 * HOUR_MS, created + 31 * DAY_MS]
    users = [user(i + 1, [(1, j)]) for i, j in enumerate(joins)]
    b = build(spark, users=users, groups=[group(created=created)])
    assert rows(b.int_user_memberships_with_groups, "user_id", "is_early_adopter") == [
        ("1", True), ("2", True), ("3", False)]


def test_group_age_bands(spark):
    as_of = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    ages = {10: 89, 11: 90, 12: 364, 13: 365}
    groups = [group(g, created=int((as_of - dt.timedelta(days=d)).timestamp() * 1000)) for g, d in ages.items()]
    users = [user(1, [(g, ms("2024-06-30")) for g in ages])]
    b = build(spark, users=users, groups=groups)
    got = {int(r["group_id"]): r["group_age_category"] for r in b.dim_groups.collect()}
    assert [got[g] for g in ages] == ["New", "Established", "Established", "Mature"]


def test_user_early_adopter_flags(spark):
    created = ms("2019-01-01")
    users = [user(u, [(g, created + (DAY_MS if g <= early else 90 * DAY_MS)) for g in range(1, 5)])
             for u, early in ((1, 0), (2, 1), (3, 2), (4, 3))]
    b = build(spark, users=users, groups=[group(g, created=created) for g in range(1, 5)])
    got = rows(b.dim_users, "user_id", "early_adopter_count", "is_any_early_adopter", "is_frequent_early_adopter")
    assert got == [("1", 0, False, False), ("2", 1, True, False), ("3", 2, True, False), ("4", 3, True, True)]


def test_venue_bands(spark):
    evs = []
    for v, (n_events, n_groups) in {1: (5, 1), 2: (6, 1), 3: (10, 3), 4: (11, 4)}.items():
        for i in range(n_events):
            evs.append(event(group_id=i % n_groups, name=f"E{v}-{i}", venue_id=v))
    b = build(spark, events=evs, venues=[venue(v) for v in range(1, 5)])
    got = rows(b.dim_venues, "venue_id", "total_events", "venue_popularity", "is_multi_group_venue")
    assert got == [("1", 5, "Low", False), ("2", 6, "Medium", False), ("3", 10, "Medium", False),
                   ("4", 11, "High", True)]


def test_days_since_creation_uses_elapsed_days(spark):
    created = ms("2024-01-01 12:00")
    users = [user(u, [(1, ms(day))]) for u, day in ((1, "2024-01-01 13:00"), (2, "2024-01-02 10:00"),
                                                     (3, "2024-01-03 10:00"))]
    b = build(spark, users=users, groups=[group(created=created)])
    got = rows(b.fact_group_activity, "activity_date", "days_since_creation", "is_first_member_date",
               "is_latest_member_date")
    assert got == [(dt.date(2024, 1, 1), 0, True, False), (dt.date(2024, 1, 2), 0, False, False),
                   (dt.date(2024, 1, 3), 1, False, True)]


def test_nearest_occurrence(spark):
    occ = [event(name="S", time=ms("2020-01-10 18:00"), created=ms("2019-12-01")),
           event(name="S", time=ms("2020-01-20 18:00"), created=ms("2019-12-02"))]
    holder = event(name="S", time=ms("2020-01-20 18:00"), created=ms("2019-12-03"), status="past",
                   rsvps=[rsvp(1, ms(d)) for d in ("2020-01-09", "2020-01-11", "2020-01-12", "2020-01-22")])
    b = build(spark, events=occ + [holder])
    ids = {r["event_id"]: r["event_start_time"].date() for r in b.stg_events.collect()}
    got = sorted((r["rsvp_time"][:10], ids[r["event_id"]], r["event_status"]) for r in b.stg_rsvps.collect())
    assert got == [("2020-01-09", dt.date(2020, 1, 10), "past"), ("2020-01-11", dt.date(2020, 1, 10), "past"),
                   ("2020-01-12", dt.date(2020, 1, 20), "past")]


def test_nearest_occurrence_tie_prefers_later_date(spark):
    occ = [event(name="S", time=ms("2020-01-10 18:00")), event(name="S", time=ms("2020-01-12 18:00"))]
    holder = event(name="S", time=None, rsvps=[rsvp(1, ms("2020-01-11 08:00"))])
    holder = holder[:4] + (None,) + holder[5:]
    b = build(spark, events=occ + [holder])
    ids = {r["event_id"]: r["event_start_time"] for r in b.stg_events.collect()}
    assert [ids[r["event_id"]].date() for r in b.stg_rsvps.collect()] == [dt.date(2020, 1, 12)]


def test_date_bounds_pad_a_year(spark):
    b = build(spark, events=[event(created=ms("2020-02-01"), time=ms("2020-02-29 10:00"))])
    r = b.event_date_bounds.collect()[0]
    assert (r["start_date"], r["end_date"]) == (dt.date(2020, 2, 1), dt.date(2021, 2, 28))
    assert b.dim_date.count() == (dt.date(2021, 2, 28) - dt.date(2020, 2, 1)).days


def test_no_events_gives_empty_calendar(spark):
    b = build(spark)
    assert b.dim_date.count() == 0
