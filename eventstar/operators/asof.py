"""Per-load watermarks and as-of lookups for replaying a sequence of daily loads.

A table loaded run by run with a high-water mark sees, at each run, the greatest
watermark value of everything loaded before. These helpers compute that value for
every load at once, and pick the version of a lookup table that a run at a given
load time would have seen, so a history of loads is replayed without a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before_each_load(df: DataFrame, load: str, value: str, name: str = "prior_max") -> DataFrame:
    """One row per distinct ``load``: the greatest ``value`` over rows of earlier loads
    (NULL when there is none). The per-load table has one row per load time, so the
    running window over it is bounded by the number of loads, not by the data, and it is
    marked for broadcast: a join to it does not shuffle the other side."""
    per_load = df.groupBy(load).agg(F.max(value).alias("_load_max"))
    earlier = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(per_load.select(load, F.max("_load_max").over(earlier).alias(name)))


def versions_valid_until(versions: DataFrame, key: str, load: str = "ingested_at") -> DataFrame:
    """Distinct versions of a keyed lookup with the load time each one is replaced at
    (``valid_until``, NULL for the current version). Rows sharing (key, load) are copies."""
    distinct = versions.dropDuplicates([key, load])
    nxt = Window.partitionBy(key).orderBy(load)
    return distinct.withColumn("valid_until", F.lead(load).over(nxt))


def as_of(df: DataFrame, df_key: str, at: str, versions: DataFrame, key: str, load: str = "ingested_at") -> DataFrame:
    """Left-join each row to the version of the lookup current at time ``at``: the one
    loaded at or before ``at`` and not yet replaced. ``versions`` comes from
    ``versions_valid_until``; an equi-join on the key with a range filter, so each row
    meets only its key's few versions."""
    cond = ((df[df_key] == versions[key]) & (versions[load] <= df[at])
            & (versions["valid_until"].isNull() | (versions["valid_until"] > df[at])))
    return df.join(versions, cond, "left")
