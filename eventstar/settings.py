"""Build parameters: thresholds of the classification bands and the as-of date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


@dataclass(frozen=True)
class Settings:
    """Parameters shared by every model.

    ``as_of`` is the day whose midnight (UTC) stands for "today" in ages such as
    ``days_since_creation``; fix it to make a build reproducible.
    """

    as_of: dt.date = field(default_factory=_today)
    # Group size bands on total_members: above large -> Large, above medium -> Medium.
    group_large_members: int = 100
    group_medium_members: int = 50
    # Group age bands on days since creation: below new -> New, below established -> Established.
    group_new_days: int = 90
    group_established_days: int = 365
    # Venue popularity bands on total events, and the multi-group threshold.
    venue_high_events: int = 10
    venue_medium_events: int = 5
    venue_multi_group: int = 3
    # A member is an early adopter when joining at most this many whole days after creation.
    early_adopter_days: int = 30
    # Users with more early joins than this are frequent early adopters.
    frequent_early_adopter: int = 2
    # RSVP timing bands in whole days before the start.
    last_minute_days: int = 1
    within_week_days: int = 7
    # Partitions of keyed tables without a month. A merge writes those again that hold a changed key:
    # choose as many as keep one below a gigabyte. Another number than before has the next merge lay the table out anew.
    key_buckets: int = 16


CHECK_AS_OF = dt.date(2024, 7, 1)
"""The as-of date used by the published jobs, so their results are reproducible."""
