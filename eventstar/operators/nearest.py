"""Nearest-date matching (an as-of join in both directions) without a cross product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_date_match(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date: str,
    right_date: str,
    right_id: str,
    grace_days: int = 1,
) -> DataFrame:
    """Attach to each left row the right row with equal ``keys`` whose date d satisfies
    ``left_date <= d + grace_days`` and is nearest in days; ties go to the later d, then
    to the smaller ``right_id``. Left rows with no candidate, or a NULL key or date, drop out.

    Adds ``match_date``, ``right_id`` and ``day_gap`` columns to the left rows.

    Only two candidates can win: the first right date on or after the left date and
    the last one before it (if within the grace period). Both come from running
    windows over the *distinct* dates of each key on either side, so a key's window
    holds at most the number of calendar days in the data, however many rows share
    the key; the left rows then pick up their match by an equi-join on (keys, date).
    """
    keys = list(keys)
    not_null = [F.col(k).isNotNull() for k in keys]
    cond_left = F.col(left_date).isNotNull()
    for c in not_null:
        cond_left = cond_left & c
    cond_right = F.col(right_date).isNotNull()
    for c in not_null:
        cond_right = cond_right & c

    # One right row per (keys, date): on equal dates the smaller id always wins.
    occ = (right.where(cond_right)
           .groupBy(*keys, F.col(right_date).alias("_d"))
           .agg(F.min(right_id).alias("_id")))
    asked = left.where(cond_left).select(*keys, F.col(left_date).alias("_d")).distinct()

    marks = (asked.select(*keys, "_d", F.lit(0).alias("_kind"), F.lit(None).cast(f"struct<d:date,id:{occ.schema['_id'].dataType.simpleString()}>").alias("_occ"))
             .unionByName(occ.select(*keys, "_d", F.lit(1).alias("_kind"), F.struct(F.col("_d").alias("d"), F.col("_id").alias("id")).alias("_occ"))))
    # Left dates sort before right dates of the same day, so "following" includes a
    # right row on the same day and "preceding" only strictly earlier days.
    order = [F.col("_d"), F.col("_kind")]
    ahead = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    behind = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (marks
               .withColumn("_next", F.first("_occ", ignorenulls=True).over(ahead))
               .withColumn("_prev", F.last("_occ", ignorenulls=True).over(behind))
               .where(F.col("_kind") == 0)
               .withColumn("_gap_next", F.datediff(F.col("_next.d"), F.col("_d")))
               .withColumn("_gap_prev", F.when(F.datediff(F.col("_d"), F.col("_prev.d")) <= grace_days,
                                                F.datediff(F.col("_d"), F.col("_prev.d"))))
               .withColumn("_pick", F.when(F.col("_gap_prev").isNull(), F.col("_next"))
                           .when(F.col("_gap_next").isNull(), F.col("_prev"))
                           .when(F.col("_gap_next") <= F.col("_gap_prev"), F.col("_next"))
                           .otherwise(F.col("_prev")))
               .where(F.col("_pick").isNotNull())
               .select(*keys, F.col("_d").alias(left_date),
                       F.col("_pick.d").alias("match_date"),
                       F.col("_pick.id").alias(right_id),
                       F.abs(F.datediff(F.col("_pick.d"), F.col("_d"))).alias("day_gap")))
    return left.where(cond_left).join(matched, [*keys, left_date], "inner")
