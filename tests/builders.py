"""Small hand-built source tables for tests (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from eventstar.settings import Settings
from eventstar.sources.readers import Sources
from eventstar.sources.schemas import EVENTS, GROUPS, USERS, VENUES

LOAD = dt.datetime(2024, 1, 1, 2, 0)
DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC 'YYYY-MM-DD[ HH:MM[:SS]]' text."""
    fmt = {10: "%Y-%m-%d", 16: "%Y-%m-%d %H:%M", 19: "%Y-%m-%d %H:%M:%S"}[len(text)]
    t = dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def event(group_id=1, name="Meetup", description="<p>Hi</p>", created=None, time=None, duration=7_200_000,
          rsvp_limit=10, venue_id=100, status="upcoming", rsvps=None, ingested_at=LOAD):
    created = created if created is not None else ms("2020-01-01")
    time = time if time is not None else ms("2020-01-10 18:00")
    return (group_id, name, description, created, time, duration, rsvp_limit, venue_id, status, rsvps, ingested_at)


def rsvp(user_id, when, response="yes", guests=0):
    return (user_id, when, response, guests)


def group(group_id=1, name="Group", created=None, topics=None, ingested_at=LOAD, city="City"):
    created = created if created is not None else ms("2019-01-01")
    return (group_id, name, city, 1.0, 2.0, created, "<b>about</b>", "https://example.invalid/g", topics, ingested_at)


def user(user_id, memberships=None, city="City", ingested_at=LOAD):
    return (user_id, city, "xx", None, memberships, ingested_at)


def venue(venue_id=100, name="Hall", ingested_at=LOAD):
    return (venue_id, name, "City", "xx", 1.0, 2.0, ingested_at)


def sources(spark, events=(), groups=(), users=(), venues=()) -> Sources:
    return Sources(
        events=spark.createDataFrame(list(events), EVENTS),
        groups=spark.createDataFrame(list(groups), GROUPS),
        users=spark.createDataFrame(list(users), USERS),
        venues=spark.createDataFrame(list(venues), VENUES),
    )


AS_OF = dt.date(2024, 7, 1)
SETTINGS = Settings(as_of=AS_OF)
