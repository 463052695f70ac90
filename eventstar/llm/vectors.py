"""Exact top-k search by inner product, with candidates in columns and pruned by bounds.

Candidates lie in vertical layout: one row of numbers for each dimension. A query adds up its
scores over a block of dimensions at a time. What the dimensions still to come can add or take
is bounded by the lengths of the remaining parts of both vectors; a candidate whose best case
is below the k-th best worst case goes, and the columns are compacted to those that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8  # dimensions added up between two prunings
BLOCK_NUMBERS = 1 << 20  # components of the candidates in one task, about: 8 MB, which stay in the CPU's caches
QUERY_NUMBERS = 4 << 20  # and of the queries, which pass by one after the other
LIMIT = 2**63 - 1


def search_block(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """For each query, the places and scores of its ``k`` best candidates with another id, ties to smaller ids."""
    size = queries.shape[1]
    exact = size * float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) < 2**52
    kind = np.float64 if exact else object  # beyond that, only Python's integers add up exactly
    columns = np.ascontiguousarray(candidates.T.astype(kind))
    starts = range(0, size, BLOCK)
    rest = [np.sqrt((candidates[:, s + BLOCK:].astype(float)**2).sum(axis=1)) for s in starts]
    for query, own in zip(queries, query_ids):
        alive = np.flatnonzero(ids != own)
        totals = np.zeros(len(alive), kind)
        query = query.astype(kind)
        for s, mass in zip(starts, rest):
            part = columns[s:s + BLOCK] if len(alive) == len(ids) else columns[s:s + BLOCK, alive]
            totals = totals + query[s:s + BLOCK] @ part
            if len(alive) > k:
                slack = mass[alive] * float(np.sqrt((query[s + BLOCK:].astype(float)**2).sum())) * (1 + 1e-9) + 1e-6
                least = np.partition((totals - slack).astype(float), len(alive) - k)[len(alive) - k]
                stay = (totals + slack).astype(float) >= least
                alive, totals = alive[stay], totals[stay]
        best = np.lexsort((ids[alive], -totals))[:k]
        yield alive[best], totals[best]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row, its ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; components become ``floor(scale * x)``, and
    ``score`` is their inner product, an exact integer. Equal scores go to the smaller
    ``vec_id``. A query with fewer than ``k`` others gets all of them.

    * Vectors that are NULL or empty, hold a NULL or a number that is not finite, or have no
      ``vec_id`` take no part. Vectors of different lengths never meet.
    * A query does not find rows with its own ``vec_id``. Ids should be unique: if rows share
      one, each is searched for and may be found.
    * A score beyond what 64 bits hold is given as the greatest or the least such number.
    * Other columns are not looked at. An empty table, or one without queries, gives no rows.

    Every block of queries meets every block of candidates in a task of its own, and each such
    meeting gives out ``k`` rows for each query.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole)
              .select(F.col("vec_id").cast("long"), is_query.alias("asks"), F.size("embedding").alias("size"),
                      F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
    n, asking, size = usable.agg(F.count("*"), F.count_if("asks"), F.max("size")).first()
    n_candidates, parts = (max(1, -(-rows * (size or 1) // numbers)) for rows, numbers in ((n, BLOCK_NUMBERS), (asking, QUERY_NUMBERS)))
    # Every candidate is copied to each part of the queries: as few parts as fill all cores, or as memory asks for.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_queries = max(parts, min(-(-2 * cores // n_candidates), asking))
    place = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = usable.filter("asks").withColumns({"part": F.pmod(place, F.lit(n_queries)).cast("int"), "block": every(n_candidates)})
    held = usable.withColumns({"block": F.pmod(place, F.lit(n_candidates)).cast("int"), "part": every(n_queries)})

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(candidates):
            ids = candidates.column("vec_id").to_numpy()
            own = queries.column("vec_id").to_numpy()
            matrix = [pa.compute.list_flatten(t.column("vector")).to_numpy().reshape(len(t), -1) for t in (queries, candidates)]
            for query, (found, scores) in zip(own, search_block(*matrix, own, ids, k)):
                scores = np.clip(scores, -LIMIT - 1, LIMIT) if scores.dtype == object else scores
                out.append(np.stack([np.full(len(found), query), ids[found], scores.astype(np.int64)], axis=1))
        rows = np.concatenate(out) if out else np.empty((0, 3), np.int64)
        return pa.table({name: pa.array(column) for name, column in zip(("query_id", "vec_id", "score"), rows.T)})

    keys = ["size", "part", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
