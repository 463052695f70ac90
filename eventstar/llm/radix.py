"""Places of rows in sorted order, by a distributed radix sort from the last digit to the first.

The rows lie in blocks of consecutive places. One pass deals them by one digit of their key: every
block counts and sorts its rows by that digit, keeping their order otherwise, and running sums over
all blocks' counts say where each digit's rows of each block go. Rows with one digit travel as one
packed run, so a pass moves few large values, and no task ever holds more than a block. After
the first digit of the first key the places are final.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstar.session import shared_dir

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 19


def _digits(spans: list[int]) -> list[tuple[int, int]]:
    """``(key, shift)`` of every digit that the keys' spans of values need, the last digit first."""
    return [(k, shift) for k in reversed(range(len(spans))) for shift in range(0, spans[k].bit_length(), DIGIT_BITS)]


def _offsets(runs: DataFrame) -> DataFrame:
    """``(digit, block, place)``: where each run starts if all runs stand by digit, then by block."""
    earlier = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # one row for each digit
    bases = (runs.groupBy("digit").agg(F.sum("n").alias("total"))
             .select("digit", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    before = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    own = runs.select("digit", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return own.join(bases, "digit").select("digit", "block", (F.col("base") + F.col("before")).alias("place"))


def sorted_places(rows: DataFrame, keys: dict[str, bool]) -> DataFrame:
    """``rows`` plus ``place``, from 0, in the order of ``keys``: column names, and whether each descends.

    All columns of ``rows`` are longs without NULL. Rows that are equal in all keys stand in any
    order. ``rows`` is read more than once, so give a stored one. An empty table gives no rows.
    """
    shared_dir(rows.sparkSession)
    names = rows.columns
    size = 8 * len(names)
    limits = rows.agg(F.count("*"), *(f(k) for k in keys for f in (F.min, F.max))).first()
    count, lows, highs = limits[0], limits[1::2], limits[2::2]
    if not count:
        return rows.withColumn("place", F.lit(0).cast("long"))

    def pack(batches):
        for batch in batches:
            records = np.stack([batch.column(c).to_numpy() for c in names], axis=1)
            yield pa.record_batch({"start": batch.column("spot")[:1], "records": pa.array([records.tobytes()], pa.binary())})

    def deal_by(key: int, shift: int):
        column, descends = names.index(list(keys)[key]), list(keys.values())[key]
        low, high = np.int64(lows[key]), np.int64(highs[key])

        def deal(table: pa.Table) -> pa.Table:
            order = np.argsort(table.column("start").to_numpy())
            packed = table.column("records").to_pylist()
            records = np.frombuffer(b"".join(packed[k] for k in order), np.int64).reshape(-1, len(names))
            values = (high - records[:, column] if descends else records[:, column] - low).view(np.uint64)
            digits = ((values >> np.uint64(shift)) & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.uint16)
            counts = np.bincount(digits, minlength=1 << DIGIT_BITS)
            records = records[np.argsort(digits, kind="stable")]  # a counting sort, for numbers this small
            ends = np.cumsum(counts)
            found = np.flatnonzero(counts)
            runs = [records[b - n:b].tobytes() for b, n in zip(ends[found].tolist(), counts[found].tolist())]
            return pa.table({"block": pa.repeat(table.column("block")[0], len(found)), "digit": pa.array(found, pa.int32()),
                             "n": pa.array(counts[found], pa.int64()), "records": pa.array(runs, pa.binary())})

        return deal

    def unpack(batches):
        for batch in batches:
            for start, records in zip(batch.column("start").to_pylist(), batch.column("records").to_pylist()):
                table = np.frombuffer(records, np.int64).reshape(-1, len(names))
                yield pa.record_batch([*map(pa.array, table.T), pa.array(start + np.arange(len(table)))], [*names, "place"])

    blocks = -(-count // BLOCK_ROWS)
    pieces = (rows.withColumn("spot", F.monotonically_increasing_id()).mapInArrow(pack, "start long, records binary")
              .withColumn("block", F.pmod(F.xxhash64("start"), F.lit(blocks))))
    for key, shift in _digits([high - low for low, high in zip(lows, highs)]):
        runs = pieces.groupBy("block").applyInArrow(deal_by(key, shift), "block long, digit int, n long, records binary").checkpoint()
        last = F.col("place") + F.col("n") - 1
        cut = (runs.join(_offsets(runs), ["digit", "block"])
               .select("place", "n", "records", F.explode(F.sequence(F.floor(F.col("place") / BLOCK_ROWS), F.floor(last / BLOCK_ROWS)))
                       .alias("block")))
        start = F.greatest("place", F.col("block") * BLOCK_ROWS)
        end = F.least(F.col("place") + F.col("n"), (F.col("block") + 1) * BLOCK_ROWS)
        pieces = cut.select("block", start.alias("start"), F.substring(
            "records", ((start - F.col("place")) * size + 1).cast("int"), ((end - start) * size).cast("int")).alias("records"))
    if not any(high - low for low, high in zip(lows, highs)):  # all rows are equal: any order will do
        places = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        taken = F.octet_length("records") / size
        pieces = pieces.select("records", F.coalesce(F.sum(taken).over(places), F.lit(0)).cast("long").alias("start"))
    return pieces.mapInArrow(unpack, ", ".join(f"{c} long" for c in [*names, "place"]))
