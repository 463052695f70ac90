"""Category flags and threshold bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_flag(col, value) -> Column:
    """True iff the column equals ``value`` exactly (case-sensitive); NULL gives false."""
    return _col(col).eqNullSafe(F.lit(value))


def value_flags(col, mapping: dict[str, str]) -> list[Column]:
    """One boolean column per (flag name -> value)."""
    return [equals_flag(col, value).alias(name) for name, value in mapping.items()]


def bucketize(col, bands: Sequence[tuple[str, object, str]], default: str) -> Column:
    """First matching band wins. Each band is (operator, threshold, label) with
    operator one of '>', '>=', '<', '<='. NULL matches no band and takes the default."""
    c = _col(col)
    ops = {">": c.__gt__, ">=": c.__ge__, "<": c.__lt__, "<=": c.__le__}
    out = None
    for op, threshold, label in bands:
        cond = ops[op](F.lit(threshold))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)
