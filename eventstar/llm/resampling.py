"""Documents drawn so that their words are spread like those of a target.

Words fall into a fixed number of buckets. A bucket gains what its share in the target exceeds its
share in the documents, as a logarithm; a document's weight is the sum over its words. Random noise
of the Gumbel distribution is added to the weight, and the highest scores are drawn: that is the
same as drawing without replacement with chances in proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.llm.radix import sorted_places
from eventstar.llm.text import LETTERS_ONLY, LOWER, Texts, find_words, slices, spread
from eventstar.session import shared_dir

SHORT_BYTES = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``zlib.crc32`` of the bytes of each span, all spans at once, one byte after the other."""
    sizes = ends - starts
    order = np.argsort(np.minimum(sizes, SHORT_BYTES + 1).astype(np.uint8), kind="stable")[::-1]
    starts, sizes = starts[order], sizes[order]
    long = int(np.searchsorted(-sizes, -SHORT_BYTES, "left"))
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for k in range(int(sizes[long]) if long < len(sizes) else 0):
        n = int(np.searchsorted(-sizes[long:], -k, "left"))  # spans that still go on come first
        own = crc[long:long + n]
        crc[long:long + n] = CRC_TABLE[(own ^ data[starts[long:long + n] + k]) & np.uint32(255)] ^ (own >> np.uint32(8))
    crc = ~crc
    for k in range(long):
        crc[k] = zlib.crc32(data[starts[k]:starts[k] + sizes[k]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def feature_buckets(texts: Texts, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text it belongs to, and each text's number of words."""
    words = find_words(texts, LETTERS_ONLY)
    data, starts, ends, owner = LOWER[texts.data], words.starts, words.ends, words.owner
    if longest > 1:  # put the words next to each other, with one space between them
        sizes = ends - starts + 1
        data = np.append(data, np.uint8(32))[spread(starts, sizes)]
        ends = np.cumsum(sizes) - 1
        starts = ends - sizes + 1
        data[ends] = 32
    found, owners = [], []
    for size in range(1, longest + 1):
        n = max(0, len(starts) - size + 1)
        within = np.flatnonzero(owner[:n] == owner[size - 1:size - 1 + n])
        found.append(crc32_spans(data, starts[within], ends[within + size - 1]) % buckets)
        owners.append(owner[within])
    return np.concatenate(found), np.concatenate(owners), words.counts


def count_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``(bucket, n)``: how many features of all ``texts(text)`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in slices(batch):
                total += np.bincount(feature_buckets(part, longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(some), "n": pa.array(total[some])})

    return texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """What one feature of each bucket adds to a document's weight, in thousandths.

    One is added to every count, so that a bucket that either side lacks has a finite gain. Only one
    number for each bucket is gathered.
    """
    counts = np.zeros((2, buckets), np.int64)
    for own, texts in zip(counts, (docs, target)):
        for row in count_features(texts, longest, buckets).collect():
            own[row.bucket] = row.n
    (s, t), (all_s, all_t) = counts.tolist(), counts.sum(axis=1).tolist()
    return np.array([math.floor(1000 * math.log((b + 1) * (all_s + buckets) / ((a + 1) * (all_t + buckets))))
                     for a, b in zip(s, t)])


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths that depends on ``doc_id`` and ``seed`` alone, so that reruns draw the same."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, fewest_words: int = 20, seed: int = 0,
             longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs(doc_id, text, ...)``.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, regardless of the
    case of A-Z; features are runs of up to ``longest`` of them. Of the documents with
    ``fewest_words`` words or more, ``percent`` of a hundred are drawn, rounded down: those with
    the highest ``score``, ties to the smaller ``doc_id``. ``rank`` is their place, from 1, and NULL
    for all others.

    * NULL and empty texts have no features and weight 0; they are drawn only if no words are asked for.
    * Rows without ``doc_id`` are returned, but take no part in the draw.
    * Repeated rows count and may be drawn as often as they stand there, next to each other.
    * Other columns are not looked at. An empty table gives no rows, an empty ``target`` is one in
      which all buckets are as likely.
    """
    shared_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            for part, texts in slices(batch):
                found, owner, words = feature_buckets(texts, longest, buckets)
                weight = np.bincount(owner, gains[found], len(words)).astype(np.int64)  # exact: far below 2**53
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": pa.array(words), "weight": pa.array(weight),
                                       "n_features": pa.array(np.bincount(owner, minlength=len(words)))})

    scored = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(run, "doc_id long, n_words long, weight long, n_features long")
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint())
    fit = F.col("doc_id").isNotNull() & (F.col("n_words") >= fewest_words)
    columns = ["doc_id", "n_features", "weight", "score"]
    entered = scored.filter(fit).select(*columns)
    drawn = percent * entered.count() // 100
    placed = sorted_places(entered, {"score": True, "doc_id": False})
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return (placed.select(*columns, rank.alias("rank"))
            .unionByName(scored.filter(~fit).select(*columns, F.lit(None).cast("long").alias("rank"))))
