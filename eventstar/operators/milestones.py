"""First and last active day of an entity, marked on its daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def milestone_days(daily: DataFrame, key: str, first_of: str, last_of: str | None = None) -> DataFrame:
    """Add ``_first`` and ``_last``: least and greatest of the given columns over the
    entity's daily rows. A window over the daily rows replaces a second scan and a
    self-join; an entity has at most one row per calendar day."""
    w = Window.partitionBy(key)
    return (daily.withColumn("_first", F.min(first_of).over(w))
                 .withColumn("_last", F.max(last_of or first_of).over(w)))


def is_same(a, b):
    """Equality that gives false, not NULL, when either side is NULL."""
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))
