"""Exact duplicates of whole texts, found with a Bloom filter before anything is shuffled.

Two passes over the documents. The first sets ``PROBES`` cells of a filter for each text, by its
digest, and keeps the cells that were set more than once. The second looks every text up: one
of whose cells is not among them has no copy and passes straight through. Only the others are
shuffled and compared by their full digest, so a text that merely shares its cells with others
costs a little time and changes nothing.

The filter is cut into blocks of 4 KB; all cells of a text lie in one block, so one lookup finds
them. Its size follows the number of documents up to ``MOST_BLOCKS``. Beyond that the filter fills
up and more texts take the way of the possible copies.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.session import shared_dir

PROBES = 2
BLOCK_CELLS = 32_768  # what one bitmap of Spark's bitmap functions holds
TEXTS_PER_BLOCK = 2048  # 16 cells for each text
MOST_BLOCKS = 32_768  # 128 MB, the most that is broadcast
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text (NULL: empty) with A-Z in lower case and all else as it is."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # lower() is the faster way where it changes A-Z only
    return F.sha2(F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL)), 256)


def _cells(digest: Column) -> list[Column]:
    """The cells of a digest within its block."""
    return [F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(BLOCK_CELLS)) for k in range(1, PROBES + 1)]


def _is_set(bitmap: Column, cell: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (cell % 8).cast("int")) == 1


def repeated_cells(digests: DataFrame, blocks: int) -> DataFrame:
    """``(block, bitmap)`` of the cells that more than one row of ``digests(digest, block)`` sets."""
    cells = digests.select("block", F.explode(F.array(*_cells(F.col("digest")))).alias("cell"))
    counted = cells.groupBy("block", "cell").count().filter("count > 1")  # adds up in each task before the shuffle
    return counted.groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bitmap"))


def find_copies(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``, one row for each row.

    Texts are equal if they are identical once A-Z are in lower case. Of equal texts the one with the
    greatest ``doc_id`` stays: ``keep_id`` names it and ``kept`` marks it. ``group_size`` counts
    the rows with that text.

    * A NULL text counts as empty; NULL and empty texts are copies of each other.
    * Rows that share the greatest ``doc_id`` of their text are the same document given more
      than once, and all are marked.
    * Rows without ``doc_id`` stay only if no row with their text has one; ``keep_id`` is then NULL.
    * Columns with the names of the added ones are replaced, all others are returned unchanged. An
      empty table gives no rows.
    """
    own = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    return find_equal_digests(own.withColumn("text_sha256", text_digest(F.col("text"))))


def find_equal_digests(rows: DataFrame) -> DataFrame:
    """``rows(doc_id, text_sha256, ...)`` plus ``keep_id``, ``group_size`` and ``kept``, as in ``find_copies``.

    ``rows`` are read four times. Where the texts themselves are not needed afterwards, store their
    digests first and give those.
    """
    shared_dir(rows.sparkSession)
    blocks = min(MOST_BLOCKS, max(1, -(-rows.count() // TEXTS_PER_BLOCK)))
    block = F.pmod(F.xxhash64("digest"), F.lit(blocks))
    placed = rows.select(F.col("text_sha256").alias("digest"), F.struct(*(rows[c] for c in rows.columns)).alias("row"))
    cells = repeated_cells(placed.select("digest", block.alias("block")), blocks).checkpoint()
    looked_up = placed.join(F.broadcast(cells), block == F.col("block"), "left")
    hits = reduce(and_, [_is_set(F.col("bitmap"), cell) for cell in _cells(F.col("digest"))])
    again = F.coalesce(hits, F.lit(False))  # a block without repeated cells has no bitmap
    shared = looked_up.filter(again)
    groups = (shared.groupBy(F.col("digest").alias("name")).agg(F.max("row.doc_id").alias("greatest"), F.count("*").alias("size"))
              .filter("size > 1").checkpoint())
    # Both sides of this join are plain shuffles, so Spark can split a text that very many rows share.
    met = shared.join(groups, F.col("digest") == F.col("name"), "left")
    one, own_id = F.lit(1).cast("long"), F.col("row.doc_id")
    keep = F.when(F.col("size").isNull(), own_id).otherwise(F.col("greatest"))
    return (looked_up.filter(~again).select("row.*", own_id.alias("keep_id"), one.alias("group_size"), F.lit(True).alias("kept"))
            .unionByName(met.select("row.*", keep.alias("keep_id"), F.coalesce("size", one).alias("group_size"),
                                    own_id.eqNullSafe(keep).alias("kept"))))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each text, columns unchanged; see ``find_copies`` for which."""
    return find_copies(docs).filter("kept").select(*docs.columns)
