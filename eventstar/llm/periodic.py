"""Stretches of a text in which the same few words come again and again.

A run is a stretch of words with a period: words that far apart are the same. For each period the
text is probed on a grid of multiples of that period, so all periods together take about as many
probes as a harmonic sum, n log n. A run that is long enough covers three neighbouring points of
its grid; where those agree, the run's borders are found by two questions for the longest common
extension, forwards and backwards.

Those questions are answered by a difference cover: places whose remainders by ``CYCLE`` lie in
``COVER``. Only the suffixes that start there are sorted. Whatever two places are asked for, a few
words further on both are in the cover; the words up to there are compared one by one, and the rest is the
least common prefix between two sorted suffixes, looked up in a table of range minima.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.llm.text import Texts, Words, find_words, hash_spans, slices, spread

CYCLE, COVER = 21, [0, 1, 4, 14, 16]  # every difference of two places is one of two members of the cover
COPIES, FEWEST_WORDS = 4, 6  # a run holds its period this often at least, and this many words


def _shifts() -> np.ndarray:
    """For each pair of remainders, the fewest steps after which both are in the cover."""
    inside = np.isin(np.arange(CYCLE), COVER)
    steps = np.arange(CYCLE)
    both = inside[(steps[:, None, None] + steps[None, :, None]) % CYCLE] & inside[(steps[:, None, None] + steps) % CYCLE]
    return both.argmax(axis=0)


SHIFTS = _shifts()


class CommonExtensions:
    """Tells how many words are the same from two places of a sequence on."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` are small integers; what lies beyond the end is different everywhere."""
        n = len(words)
        beyond = int(words.max(initial=0)) + 1 + np.arange(2 * CYCLE)
        self.words = np.concatenate([words, beyond]).astype(np.int64)
        places = np.arange(n + CYCLE)
        self.places = places[np.isin(places % CYCLE, COVER)]
        self.number = np.full(n + 2 * CYCLE, -1)  # where a place stands among those of the cover
        self.number[self.places] = np.arange(len(self.places))
        levels = self._sort(self.words[self.places[:, None] + np.arange(CYCLE)])
        order = np.argsort(levels[-1], kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [self._neighbours(order, levels)]
        while 1 << len(self.minima) < len(order):
            last, reach = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-reach], last[reach:]))

    def _sort(self, heads: np.ndarray) -> list[np.ndarray]:
        """Ranks of the cover's suffixes by their first ``CYCLE`` words, by twice as many, and so on until all differ.

        A place and the one ``CYCLE`` words on are in the cover together, so doubling never leaves it.
        """
        order = np.lexsort(heads.T[::-1])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], (heads[order[1:]] != heads[order[:-1]]).any(axis=1)]))
        levels = [rank]
        while (top := int(levels[-1].max(initial=0))) + 1 < len(rank):
            ahead = self._ahead(np.arange(len(rank)), len(levels) - 1)
            later = np.where(ahead >= 0, levels[-1][ahead] + 1, 0)
            keys = levels[-1] * (top + 2) + later
            levels.append(np.unique(keys, return_inverse=True)[1])
        return levels

    def _ahead(self, at: np.ndarray, level: int) -> np.ndarray:
        """The members of the cover that lie behind the words which ``level`` has compared, or -1 past the end."""
        place = self.places[at] + (CYCLE << level)
        return np.where(place < len(self.number), self.number[np.minimum(place, len(self.number) - 1)], -1)

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """How many words each sorted suffix shares with the next one."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        going = np.ones(len(a), bool)
        for level in reversed(range(len(levels))):
            same = np.flatnonzero(going & (levels[level][a] == levels[level][b]))
            shared[same] += CYCLE << level
            a_next, b_next = self._ahead(a[same], level), self._ahead(b[same], level)
            ended = (a_next < 0) | (b_next < 0)
            going[same[ended]] = False
            a[same], b[same] = np.where(ended, a[same], a_next), np.where(ended, b[same], b_next)
        left = np.flatnonzero(going)
        shared[left] += self._compare(self.places[a[left]], self.places[b[left]], np.full(len(left), CYCLE))
        return shared

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words are the same from ``a`` and ``b`` on, up to ``most``, word by word."""
        same = np.zeros(len(a), np.int64)
        at = np.arange(len(a))
        for k in range(CYCLE):
            at = at[(most[at] > k)]
            at = at[self.words[a[at] + k] == self.words[b[at] + k]]
            same[at] += 1
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that are the same from each place of ``a`` and of ``b`` on; the places differ."""
        steps = SHIFTS[a % CYCLE, b % CYCLE]
        same = self._compare(a, b, steps)
        met = np.flatnonzero(same == steps)
        x, y = (self.rank[self.number[p[met] + steps[met]]] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            table = self.minima[k]
            same[met[own]] += np.minimum(table[low[own]], table[high[own] - (1 << k)])
        return same


def grid_matches(words: np.ndarray, owner: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Places on the grid of each period where ``copies`` neighbouring points of one text have the same word."""
    longest = int(np.bincount(owner).max(initial=0)) // copies
    found, periods = [], []
    for period in range(1, longest + 1):
        points = words[::period]
        same = points[1:] == points[:-1]
        for _ in range(copies - 2):
            same = same[1:] & same[:-1]
        if same.any():
            at = np.flatnonzero(same) * period
            at = at[owner[at] == owner[at + (copies - 1) * period]]
            found.append(at)
            periods.append(np.full(len(at), period))
    none = [np.empty(0, np.int64)]
    return np.concatenate(found or none), np.concatenate(periods or none)


def runs_of(texts: Texts, words: Words, copies: int = COPIES, fewest: int = FEWEST_WORDS) -> np.ndarray:
    """All runs as rows ``(text, start, length, period)``, in that order; starts count from each text's first word."""
    hashes = hash_spans(texts.data, words.starts, words.ends)
    names = np.unique(hashes, return_inverse=True)[1]
    at, period = grid_matches(names, words.owner, copies)
    repeating = np.unique(words.owner[at])  # most texts have no such place and are done
    if not len(repeating):
        return np.empty((0, 4), np.int64)
    counts = words.counts[repeating]
    chosen = spread(words.first[:-1][repeating], counts)
    place = np.full(len(names) + 1, -1)
    borders = np.cumsum(counts + 1) - 1  # a word of its own after each text keeps runs inside
    sequence = np.empty(len(chosen) + len(repeating), np.int64)
    inner = np.ones(len(sequence), bool)
    inner[borders] = False
    sequence[inner], sequence[borders] = names[chosen], len(hashes) + np.arange(len(repeating))
    place[chosen] = np.flatnonzero(inner)
    at = place[at]
    forwards, backwards = CommonExtensions(sequence), CommonExtensions(sequence[::-1])
    last = len(sequence) - 1
    start = at - backwards(last - at, last - (at + period)) + 1
    length = forwards(at, at + period) + at + period - start
    long = length >= np.maximum(fewest, copies * period)
    found = np.unique(np.stack([start, length, period], axis=1)[long], axis=0)
    smallest = np.ones(len(found), bool)  # multiples of a run's period lead to the same stretch
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    text = np.searchsorted(borders, found[:, 0])
    found[:, 0] -= np.concatenate([[0], borders[:-1] + 1])[text]
    rows = np.column_stack([repeating[text], found])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _collapse(texts: Texts, words: Words, runs: np.ndarray) -> list[str]:
    """Each text's words without those that repeat a run's first period, joined by one space."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    home = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, home + runs[:, 3], 1)
    np.add.at(change, home + runs[:, 2], -1)
    keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    sizes = words.ends[keep] - words.starts[keep] + 1
    data = np.append(texts.data, np.uint8(32))[spread(words.starts[keep], sizes)]
    ends = np.cumsum(sizes)
    data[ends - 1] = 32
    bounds = np.concatenate([[0], ends])[np.searchsorted(keep, words.first)].tolist()
    whole = data.tobytes()
    return [whole[a:max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:])]


def find_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs(doc_id, text, ...)``.

    ``runs`` lists ``(start, length, period)``, counted in words from 0, by start and period: every
    stretch of at least ``FEWEST_WORDS`` words that holds its smallest period ``COPIES`` times or more
    and that no neighbouring word would continue. Words are parted by ASCII white space and compared
    as they are. ``collapsed`` has the words that no run contains after its first period, joined by spaces.

    * NULL and empty texts have no words, no runs and an empty ``collapsed``.
    * Repeated rows are all returned, other columns are not looked at, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        for batch in batches:
            for part, texts in slices(batch):
                words = find_words(texts)
                runs = runs_of(texts, words)
                bounds = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1))
                listed = pa.StructArray.from_arrays([pa.array(c) for c in runs.T[1:]], fields=list(kind))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_words": pa.array(words.counts),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
                    "collapsed": pa.array(_collapse(texts, words, runs), pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def digest_runs(found: DataFrame) -> DataFrame:
    """The number of runs of each text, its longest run, and SHA-256 digests of all runs and of what is left."""
    told = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    # of the longest runs the one that starts first, then the one with the smallest period
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                              (-r.period).alias("period"))))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
                    (-F.col("best.period")).alias("period"),
                    F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
                    F.sha2(told, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
