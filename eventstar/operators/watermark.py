"""High-water-mark filters for incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLOOR = dt.datetime(1900, 1, 1)


def high_water_mark(target: DataFrame, col: str):
    """The target's greatest ``col`` as a scalar subquery (NULL for an empty target)."""
    return target.agg(F.max(col)).scalar()


def after_watermark(batch: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Batch rows strictly newer than the target's greatest ``col``. Late rows and ties
    are skipped, and an empty target (NULL maximum) lets nothing through."""
    return batch.where(F.col(col) > high_water_mark(target, col))


def after_watermark_floored(batch: DataFrame, target: DataFrame, col: str, floor: dt.datetime = FLOOR) -> DataFrame:
    """As after_watermark, but an empty target counts as ``floor`` (1900-01-01)."""
    return batch.where(F.col(col) > F.coalesce(high_water_mark(target, col), F.lit(floor)))
