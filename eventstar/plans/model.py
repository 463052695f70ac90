"""The model graph of one build: every dataset as a lazy DataFrame, built on first use.

``Build`` wires the layers together (raw -> staging -> enriched -> marts -> BI) and
memoizes each plan, so a dataset used by several models is planned once; it triggers
no Spark action. Use ``Build.from_dir`` for the four Parquet sources of a folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..settings import Settings
from ..sources.readers import Sources
from . import bi, dims, enriched, facts, raw, staging


class Build:
    """With ``numbered=False`` events get row ids without a shuffle, for results that show no event id."""

    def __init__(self, sources: Sources, settings: Settings | None = None, numbered: bool = True):
        self.sources = sources
        self.numbered = numbered
        self.settings = settings or Settings()

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, settings: Settings | None = None,
                 numbered: bool = True) -> "Build":
        return cls(Sources.read(spark, source_dir), settings, numbered)

    # raw
    @cached_property
    def raw_events(self) -> DataFrame:
        return raw.raw_events(self.sources.events)

    @cached_property
    def raw_groups(self) -> DataFrame:
        return raw.raw_groups(self.sources.groups)

    @cached_property
    def raw_users(self) -> DataFrame:
        return raw.raw_users(self.sources.users)

    @cached_property
    def raw_venues(self) -> DataFrame:
        return raw.raw_venues(self.sources.venues)

    # staging
    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw_events) if self.numbered else staging.unnumbered_events(self.raw_events)

    @cached_property
    def stg_event_rsvps(self) -> DataFrame:
        return staging.stg_event_rsvps(self.stg_events)

    @cached_property
    def stg_rsvps(self) -> DataFrame:
        return staging.stg_rsvps(self.raw_events, self.stg_events)

    @cached_property
    def stg_groups(self) -> DataFrame:
        return staging.stg_groups(self.raw_groups)

    @cached_property
    def stg_group_topics(self) -> DataFrame:
        return staging.stg_group_topics(self.raw_groups)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw_users)

    @cached_property
    def stg_memberships(self) -> DataFrame:
        return staging.stg_memberships(self.raw_users)

    @cached_property
    def stg_user_memberships(self) -> DataFrame:
        return staging.stg_user_memberships(self.raw_users)

    @cached_property
    def stg_venues(self) -> DataFrame:
        return staging.stg_venues(self.raw_venues)

    # enriched
    @cached_property
    def int_events_with_venues(self) -> DataFrame:
        return enriched.events_with_venues(self.stg_events, self.stg_venues)

    @cached_property
    def events_with_answers(self) -> DataFrame:
        """int_events_with_venues plus each event's deduplicated answer array."""
        return enriched.events_with_venues(self.stg_events, self.stg_venues, keep_answers=True)

    @cached_property
    def event_answers(self) -> DataFrame:
        return enriched.event_answers(self.events_with_answers)

    @cached_property
    def member_answers(self) -> DataFrame:
        return enriched.answers_with_members(self.event_answers, self.stg_users)

    @cached_property
    def int_event_rsvps(self) -> DataFrame:
        return enriched.int_event_rsvps(self.member_answers)

    @cached_property
    def int_user_memberships_with_groups(self) -> DataFrame:
        return enriched.int_user_memberships_with_groups(self.stg_memberships, self.stg_users, self.stg_groups,
                                                         self.settings)

    # marts
    @cached_property
    def event_date_bounds(self) -> DataFrame:
        return dims.event_date_bounds(self.stg_events)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.stg_events)

    @cached_property
    def dim_events(self) -> DataFrame:
        return dims.dim_events(self.int_events_with_venues)

    @cached_property
    def dim_groups(self) -> DataFrame:
        return dims.dim_groups(self.int_user_memberships_with_groups, self.settings)

    @cached_property
    def dim_users(self) -> DataFrame:
        return dims.dim_users(self.int_user_memberships_with_groups, self.settings)

    @cached_property
    def dim_venues(self) -> DataFrame:
        return dims.dim_venues(self.int_events_with_venues, self.settings)

    @cached_property
    def fact_event_attendance(self) -> DataFrame:
        return facts.fact_event_attendance(self.events_with_answers)

    @cached_property
    def fact_rsvps(self) -> DataFrame:
        return facts.fact_rsvps(self.event_answers, facts.membership_user_ids(self.stg_memberships), self.settings)

    @cached_property
    def fact_group_memberships(self) -> DataFrame:
        return facts.fact_group_memberships(self.int_user_memberships_with_groups, self.settings)

    @cached_property
    def fact_group_activity(self) -> DataFrame:
        return facts.fact_group_activity(self.int_user_memberships_with_groups)

    @cached_property
    def fact_venue_activity(self) -> DataFrame:
        return facts.fact_venue_activity(self.int_events_with_venues)

    # BI views
    def bi(self, name: str) -> DataFrame:
        return bi.bi_view(name, getattr(self, bi.BI_SOURCES[name]))

    def dataset(self, name: str) -> DataFrame:
        """Any model by name (raw, staging, enriched, mart or BI view)."""
        if name in bi.BI_KEYS:
            return self.bi(name)
        return getattr(self, name)


STAGING_TABLES = ["stg_events", "stg_event_rsvps", "stg_groups", "stg_group_topics", "stg_users",
                  "stg_memberships", "stg_venues"]
ENRICHED_TABLES = ["int_events_with_venues", "int_event_rsvps", "int_user_memberships_with_groups"]
MART_TABLES = ["dim_date", "dim_events", "dim_groups", "dim_users", "dim_venues", "fact_event_attendance",
               "fact_rsvps", "fact_group_memberships", "fact_group_activity", "fact_venue_activity"]
BI_VIEWS = list(bi.BI_KEYS)
