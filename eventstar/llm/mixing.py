"""Mixing documents from several sources to target shares of all words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstar.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 32  # draws that are tried for each source


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``, one row for each source.

    Sources take the weights in turn, by code point and NULL last. The targets add up to the
    size of all sources and follow the weights, but stop at ``most`` times a source's size;
    what is over goes to the other sources by weight until none is above. That ends where every
    target is the lower of its bound and ``level * weight`` for one common level: with the
    sources in the order in which they reach their bound, the level follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    after = by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    level = (F.col("total") - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
            .withColumn("bound", F.col("source_size") * float(most))
            .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
            .withColumn("level", level)
            # sources at their bound come first; the first that stays below sets the level for the rest
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.struct(
                F.col("bound") / F.col("weight"), F.col("level")))).over(Window.partitionBy())["level"])
            .select("source", "source_size",
                    F.least("bound", F.coalesce(F.col("level") * F.col("weight"), "bound")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float], most: float = 3.0, seed: int = 0) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` and ``copies``, one row for each document.

    ``size`` is the number of words. A document is taken ``floor(rate)`` times for its source's
    rate ``target / source_size``, and once more with the rest of the rate as the chance. That
    chance is drawn from a hash of ``doc_id`` and ``seed``, so reruns agree. A source of few
    documents could miss its target by much: ``DRAWS`` draws are tried for each source, all in one
    pass, and the one whose words come nearest to the target counts.

    * A NULL text has size 0. NULL is a source like any other, and so is the empty name.
    * Sources without any words have target 0, and their documents are not taken.
    * Rows with equal ``doc_id``, and all rows without one, share one draw. Columns with the
      names of the added ones are replaced. An empty table gives no rows.

    Only one row for each source is ever gathered; the documents stay where they are if Spark
    finds those rows small enough to broadcast.
    """
    shared_dir(docs.sparkSession)
    own = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = own.select(F.struct(*(own[c] for c in own.columns)).alias("row"), size.alias("size"))
    sizes = rows.select("row.source", "row.doc_id", "size")
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "name").checkpoint()
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))

    def copies(doc_id: Column, draw: Column) -> Column:
        chance = F.pmod(F.xxhash64(doc_id, draw), F.lit(1 << 53)) / F.lit(float(1 << 53))
        return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")

    tried = (sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).groupBy("name", "target")
             .agg(*(F.sum(F.col("size") * copies(F.col("doc_id"), F.lit(seed + k))).alias(f"taken_{k}") for k in range(DRAWS))))
    misses = F.array(*(F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), F.lit(seed + k).alias("draw")) for k in range(DRAWS)))
    nearest = tried.select(F.col("name").alias("of"), F.array_min(misses)["draw"].alias("draw"))
    chosen = targets.join(nearest, F.col("name").eqNullSafe(F.col("of"))).drop("of").checkpoint()
    return (rows.join(chosen, F.col("row.source").eqNullSafe(F.col("name")))
            .select("row.*", "size", "source_size", "target", copies(F.col("row.doc_id"), F.col("draw")).alias("copies")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Every document as many times as its ``copies`` say, as equal rows."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
