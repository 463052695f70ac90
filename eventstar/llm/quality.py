"""Quality rules: boosted trees over document statistics, with fixed lower bounds.

The statistics are counted over whole texts with numpy inside Spark tasks. Trees are grown on
a bounded sample of labelled documents and flattened into node arrays, which score all
documents of a batch level by level. Some statistics may only speak against a text: a tree
that would let more symbols or repetition raise the score is not grown.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.llm.text import LETTERS_ONLY, Texts, find_words, hash_runs, hash_spans, mix, slices

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = {  # what the trees see, and whether it may only lower the score
    "words": False, "word length": False, "symbols for each word": True, "share of repeated lines": True,
    "share of repeated words": True, "digits for each character": False, "capitals for each character": False,
    "punctuation for each word": False, "words in a line": False, "share of distinct words": False,
}
SAMPLE = 10_000  # labelled documents of each class that training reads at most, by a hash of doc_id
TREES, DEPTH, BINS, RATE, LEAST_ROWS, SHRINK = 60, 3, 32, 0.2, 20, 1.0
FEWEST_WORDS, MOST_REPEATED = 50, 50  # words, percent


class Trees(NamedTuple):
    """Node k of a tree sends a row to node 2k + 1 if its statistic is at most the cut, else to 2k + 2."""

    statistic: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray  # (trees, inner nodes)
    value: np.ndarray  # (trees, leaves)
    base: float


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _lines(texts: Texts, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines that have a word, and how many of them equal an earlier one."""
    data, bounds = texts
    borders = np.unique(np.concatenate([bounds, np.flatnonzero(data == 10), np.flatnonzero(data == 10) + 1]))
    starts, ends = borders[:-1], borders[1:]
    full = np.searchsorted(first_word, ends) > np.searchsorted(first_word, starts)
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(bounds, starts, "right") - 1
    _, place, count = np.unique(hash_spans(data, starts, ends) ^ mix(owner.astype(np.uint64)), return_index=True,
                                return_counts=True)
    n = len(bounds) - 1
    return np.bincount(owner, minlength=n), np.bincount(owner[place], count - 1, n).astype(np.int64)


def measure(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The counts (one column for each of ``COUNTS``) and the statistics of each text."""
    data, bounds = texts
    words = find_words(texts)
    owner, counts = words.owner, words.counts
    n = len(counts)
    hashes = hash_spans(data, words.starts, words.ends) ^ mix(owner.astype(np.uint64))  # equal only within a text
    distinct = np.bincount(owner[np.unique(hashes, return_index=True)[1]], minlength=n)
    runs = hash_runs(hashes, 3)
    runs = np.where(owner[2:] == owner[:-2], runs, mix(np.arange(len(runs), dtype=np.uint64)))
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[place] > 1)
    repeated = np.zeros(len(owner), bool)
    for k in range(3):
        repeated[twice + k] = True
    solid = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    characters = np.bincount(owner, solid[words.ends] - solid[words.starts], n).astype(np.int64)
    lines, copies = _lines(texts, words.starts)
    found = np.stack([counts, characters, _per_text(SYMBOLS[data], bounds), copies,
                      np.bincount(owner, repeated, n).astype(np.int64)], axis=1)
    some, size, line = np.maximum(counts, 1), np.maximum(characters, 1), np.maximum(lines, 1)
    digits, capitals = _per_text((data >= 48) & (data <= 57), bounds), _per_text((data >= 65) & (data <= 90), bounds)
    points = _per_text(LETTERS_ONLY[data] & (data > 32), bounds)
    return found, np.stack([counts, characters / some, found[:, 2] / some, copies / line, found[:, 4] / some, digits / size,
                            capitals / size, points / some, counts / line, distinct / some], axis=1)


def grow(x: np.ndarray, y: np.ndarray, lowering: np.ndarray) -> Trees:
    """Trees for the log odds of ``y``; statistics marked ``lowering`` never raise them."""
    cuts = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) for c in x.T]
    bins = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    out = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)), base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        low, high = {0: -np.inf}, {0: np.inf}  # bounds that earlier cuts on lowering statistics set
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            best = _best_cut(bins[rows], slope[rows], bend[rows], cuts, lowering, low[k], high[k])
            left, right = 2 * k + 1, 2 * k + 2
            low[left] = low[right] = low[k]
            high[left] = high[right] = high[k]
            if best is None:
                node[rows] = left
                continue
            column, place, middle = best
            out.statistic[tree, k], out.cut[tree, k] = column, cuts[column][place]
            node[rows] = np.where(bins[rows, column] <= place, left, right)
            if lowering[column]:
                low[left] = high[right] = middle
        for leaf in range(leaves):
            rows = node == inner + leaf
            value = slope[rows].sum() / (bend[rows].sum() + SHRINK)
            out.value[tree, leaf] = RATE * np.clip(value, low[inner + leaf], high[inner + leaf])
        score += out.value[tree, node - inner]
    return out


def _best_cut(bins, slope, bend, cuts, lowering, low, high) -> tuple[int, int, float] | None:
    """The column, cut and middle of the two sides' values that gain most, if any cut gains."""
    best, gain = None, 1e-6
    for column, own in enumerate(cuts):
        if not len(own) or len(bins) < 2 * LEAST_ROWS:
            continue
        n, s, b = (np.cumsum(np.bincount(bins[:, column], w, len(own) + 1)) for w in (None, slope, bend))
        left, right = s[:-1] / (b[:-1] + SHRINK), (s[-1] - s[:-1]) / (b[-1] - b[:-1] + SHRINK)
        left, right = np.clip(left, low, high), np.clip(right, low, high)
        gains = (s[:-1] * left - (b[:-1] + SHRINK) * left**2 / 2 + (s[-1] - s[:-1]) * right
                 - (b[-1] - b[:-1] + SHRINK) * right**2 / 2) - s[-1]**2 / (b[-1] + SHRINK) / 2
        allowed = (n[:-1] >= LEAST_ROWS) & (n[-1] - n[:-1] >= LEAST_ROWS)
        if lowering[column]:
            allowed &= left >= right
        gains = np.where(allowed, gains, -np.inf)
        if gains.max() > gain:
            place = int(gains.argmax())
            best, gain = (column, place, float(left[place] + right[place]) / 2), gains[place]
    return best


def score(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The log odds of each row, all rows at once through one level of a tree after the other."""
    total, rows = np.full(len(x), trees.base), np.arange(len(x))
    for statistic, cut, value in zip(trees.statistic, trees.cut, trees.value):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, statistic[node]] > cut[node])
        total += value[node - len(cut)]
    return total


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Trees | None:
    """Grow trees on at most ``2 * SAMPLE`` labelled documents; None if a class has no document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.record_batch({"x": pa.array(list(measure(texts)[1])), "label": part.column("label")})

    marks = labels.dropna(subset=["doc_id", label]).groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    chosen = [marks.filter(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for v in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("text", "label").mapInArrow(run, "x array<double>, label int").collect())
    if len({r.label for r in rows}) < 2:
        return None
    rows = sorted((r.x, r.label) for r in rows)
    return grow(np.array([x for x, _ in rows]), np.array([y for _, y in rows], float), np.array(list(STATISTICS.values())))


def judge_quality(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` for every row of ``docs(doc_id, text, ...)``.

    A text fails the base rules with under 50 words, or with over half of them in three-word
    runs that the text has twice or more. What passes is kept if the trees find good quality at
    least as likely as bad (``score`` from 0.5 on), and always if there are no trees. NULL and
    empty texts have no words and fail. Repeated rows are all returned, other columns are not
    looked at, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees and tuple(trees))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value and Trees(*shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                counts, x = measure(texts)
                odds = score(trees, x) if trees else np.zeros(len(x))
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, counts.T), pa.array(1 / (1 + np.exp(-odds)))],
                                      ["doc_id", *COUNTS, "score"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "score double"])
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= 0.5)))
