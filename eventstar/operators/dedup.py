"""Version selection and numbering of duplicates, safe against hot keys and mass copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES = "_copies"
COPY_BLOCK = 100_000  # copies that are expanded from one array
BUSY_GROUP = 10_000  # rows of a group from which on copies are collapsed before it is sorted


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    latest: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the greatest ``latest`` (NULLs last); ties go to the
    ``tiebreak`` columns ascending with NULLs first (default: every other column).

    A ``row_number`` window with a limit of one: Spark applies the limit inside each
    map task before the shuffle (a partial window-group limit), so a key holding a large
    share of all rows ships at most one row per task, and columns nobody reads are
    pruned from the scan. A NULL key forms its own group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != latest]
    order = list(tiebreak) if tiebreak is not None else rest
    w = Window.partitionBy(*keys).orderBy(F.col(latest).desc_nulls_last(), *ascending_nulls_first(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_delivery(df: DataFrame, keys: Sequence[str], loaded_at: str = "ingested_at") -> DataFrame:
    """Latest delivered version per key, for sources whose rows sharing (key, load) are copies."""
    return latest_per_key(df, keys, loaded_at, tiebreak=[])


def ascending_nulls_first(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies (``_copies``). A grouped count
    over all columns combines map-side, so mass copies never meet in one task."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, first: str, name: str = "rn") -> DataFrame:
    """Turn each collapsed row back into its copies, numbered ``first``, ``first`` + 1, ...

    A narrow step in two stages, blocks of ``COPY_BLOCK`` copies and then the copies of each
    block, so no array is longer than that. The copies of one row come from the task that
    holds it; the next shuffle or rebalanced write spreads them."""
    payload = [c for c in df.columns if c not in (COPIES, first)]
    last = F.col(first) + F.col(COPIES) - 1
    blocks = df.select(*payload, last.alias("_last"),
                       F.explode(F.sequence(F.col(first), last, F.lit(COPY_BLOCK).cast("long"))).alias("_from"))
    return blocks.select(*payload, F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_from") + COPY_BLOCK - 1, F.col("_last")))).alias(name))


def number_duplicates(df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Number rows that share ``partition`` from 1 in ``order``; every row is kept.

    ``order`` must cover every column (so rows tie only if they are exact copies).
    Groups of up to ``BUSY_GROUP`` rows are numbered as they are, with one shuffle of the rows. In
    larger ones copies are collapsed first and numbered as a block, so the window only ever sorts
    their distinct rows; those are bounded by how often one record is re-delivered, not by how
    often it is copied.
    """
    marked = df.withColumn("_group", F.xxhash64(*partition))
    sizes = marked.groupBy("_group").agg(F.count(F.lit(1)).alias("_rows"))
    busy = F.broadcast(sizes.where(F.col("_rows") > BUSY_GROUP).select("_group"))  # few: each stands for many rows
    w = Window.partitionBy(*partition).orderBy(*order)
    small = marked.join(busy, "_group", "left_anti").drop("_group").withColumn(name, F.row_number().over(w).cast("long"))

    collapsed = collapse_copies(marked.join(busy, "_group", "left_semi").drop("_group"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = collapsed.withColumn("_first", F.sum(COPIES).over(upto) - F.col(COPIES) + 1)
    return small.unionByName(expand_copies(numbered, "_first", name))
