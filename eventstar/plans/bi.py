"""BI presentation views: mart rows unchanged, key columns cast to text and moved last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key columns moved to the end of each BI view, in this order.
BI_KEYS = {
    "pbi_dim_date": [],
    "pbi_dim_groups": ["group_sk"],
    "pbi_dim_users": ["user_sk"],
    "pbi_dim_venues": ["venue_sk"],
    "pbi_fact_events": ["event_sk"],
    "pbi_fact_rsvps": ["rsvp_sk", "user_sk", "event_sk"],
    "pbi_fact_group_memberships": ["membership_sk", "user_sk", "group_sk"],
    "pbi_fact_group_activity": ["group_sk"],
    "pbi_fact_venue_activity": ["venue_sk"],
}

# The mart each BI view serves.
BI_SOURCES = {
    "pbi_dim_date": "dim_date",
    "pbi_dim_groups": "dim_groups",
    "pbi_dim_users": "dim_users",
    "pbi_dim_venues": "dim_venues",
    "pbi_fact_events": "fact_event_attendance",
    "pbi_fact_rsvps": "fact_rsvps",
    "pbi_fact_group_memberships": "fact_group_memberships",
    "pbi_fact_group_activity": "fact_group_activity",
    "pbi_fact_venue_activity": "fact_venue_activity",
}


def keys_to_string(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All other columns in their order, then ``keys`` cast to string in the given order."""
    rest = [c for c in df.columns if c not in keys]
    return df.select(*rest, *[F.col(k).cast("string").alias(k) for k in keys])


def bi_view(name: str, mart: DataFrame) -> DataFrame:
    return keys_to_string(mart, BI_KEYS[name])
