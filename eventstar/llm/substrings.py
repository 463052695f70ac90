"""Removal of passages that already stand earlier in a corpus, by suffix automata.

A passage is a run of at least ``window`` words. Every window is assigned to an *anchor*,
the group of a few words inside it with the least hash, so equal windows have equal anchors
wherever they stand. Anchors that occur once cannot belong to a repeated window and go. The
words around all other anchors are the reference: it is sharded by anchor, each shard gets
a suffix automaton of its own, and the texts of the shard are streamed through it in corpus
order. After each word the automaton knows the longest ending that it has read before; where
that is a window or more, the words it covers are marked.

The reference is as large as what the corpus repeats, so the shards are shuffled to the
tasks, not broadcast. An anchor that stands in very many places, such as the edge of a
frequent line, would make one shard too large: its windows are sharded one by one. Copies that
a task sees together are settled before the shuffle, so a passage that stands in a third of all
documents sends its shard one row for each few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.llm.text import Texts, Words, find_words, hash_runs, hash_spans, mix, slices, spread
from eventstar.session import shared_dir

GRAM = 6  # words of an anchor
CROWD = 10_000  # occurrences above which an anchor's windows are sharded one by one
PLACE = np.uint64((1 << 24) - 1)


class SuffixAutomaton:
    """Grows word by word and tells how much of the current ending it has read before."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.suffix = [-1]
        self.length = [0]
        self.end = 0

    def read(self, word) -> int:
        """Append a word; the length of the longest ending that also ends earlier."""
        steps, suffix, length = self.steps, self.suffix, self.length
        state, new = self.end, len(steps)
        steps.append({})
        length.append(length[state] + 1)
        suffix.append(0)
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = suffix[state]
        if state >= 0:
            target = steps[state][word]
            if length[target] > length[state] + 1:
                target = self._split(state, word, target)
            suffix[new] = target
        self.end = new
        return length[suffix[new]]

    def _split(self, state: int, word, target: int) -> int:
        """Give the endings of ``target`` that ``state`` leads to a state of their own."""
        own = len(self.steps)
        self.steps.append(dict(self.steps[target]))
        self.length.append(self.length[state] + 1)
        self.suffix.append(self.suffix[target])
        self.suffix[target] = own
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = own
            state = self.suffix[state]
        return own


def repeated_spans(contexts: list[list[bytes]], window: int) -> list[list[tuple[int, int]]]:
    """For each word list, the maximal spans covered by windows that stand earlier, here or in a list before."""
    automaton = SuffixAutomaton()
    found = []
    for number, words in enumerate(contexts):
        spans: list[tuple[int, int]] = []
        for k, word in enumerate(words):
            if automaton.read(word) >= window:
                begin = k + 1 - window
                if spans and begin <= spans[-1][1]:
                    begin = spans.pop()[0]
                spans.append((begin, k + 1))
        automaton.read(number)  # no text has a number for a word, so no match goes over a border
        found.append(spans)
    return found


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (size - reach)], values[size - reach:])


def anchors(texts: Texts, words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: its hash, first window, number of windows, and all word hashes."""
    hashes = hash_spans(texts.data, words.starts, words.ends)
    none = np.empty(0, np.int64)
    if len(hashes) < window:
        return none, none, none, hashes
    grams = hash_runs(hashes, min(GRAM, window))
    places = np.arange(len(grams), dtype=np.uint64) & PLACE
    best = _least((grams & ~PLACE) | places, window - min(GRAM, window) + 1)
    start = np.arange(len(best))
    whole = np.flatnonzero(start + window <= words.first[1:].repeat(words.counts)[:len(best)])
    if not len(whole):
        return none, none, none, hashes
    place = (best[whole] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(whole) != 1)]))
    begin = whole[new]
    at = begin + ((place[new] - begin) & int(PLACE))
    return grams[at].view(np.int64), begin, np.diff(np.append(new, len(whole))), hashes


def _chosen(part: pa.RecordBatch, names: np.ndarray, owner: np.ndarray, column: str) -> np.ndarray:
    """Whether each run's anchor is in the list that ``column`` holds for its text."""
    lists = part.column(column)
    listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    home = np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
    return np.isin(mix(names.view(np.uint64) ^ mix(owner.astype(np.uint64))), mix(listed ^ mix(home)))


def _contexts(part: pa.RecordBatch, texts: Texts, window: int) -> pa.RecordBatch:
    """The words around each anchor that occurs again, one row for each run of windows.

    Each window of a crowded anchor is a run of its own and has its own hash for an anchor. Of
    equal runs in this part, which is in corpus order, only the first is sent to its shard: the
    others are known to stand earlier, and go out as spans without a context.
    """
    words = find_words(texts)
    names, begin, count, hashes = anchors(texts, words, window)
    owner = np.searchsorted(words.first, begin, "right") - 1
    crowded = _chosen(part, names, owner, "crowded")
    some = _chosen(part, names, owner, "anchors") & ~crowded
    single = spread(begin[crowded], count[crowded])
    names = np.concatenate([names[some], hash_runs(hashes, window)[single].view(np.int64)])
    begin, count = np.concatenate([begin[some], single]), np.concatenate([count[some], np.ones(len(single), np.int64)])
    order = np.argsort(begin, kind="stable")
    owner = np.searchsorted(words.first, begin[order], "right") - 1
    start = begin[order] - words.first[owner]
    rows = part.column("row").to_pylist()
    first: dict[tuple[int, bytes], tuple[int, int]] = {}
    out: list[tuple[int, int, int, int, bytes | None]] = []  # anchor, text, start, end, context
    at = -1
    for name, text, a, n in zip(names[order].tolist(), owner.tolist(), start.tolist(),
                                (count[order] + window - 1).tolist()):
        if text != at:
            at, own = text, texts.data[texts.bounds[text]:texts.bounds[text + 1]].tobytes().split()
        context = b" ".join(own[a:a + n])
        known = first.setdefault((name, context), (rows[text], a))
        if known == (rows[text], a):
            out.append((name, text, a, a + n, context))
        elif out and out[-1][4] is None and out[-1][1] == text and a <= out[-1][3]:
            out[-1] = (*out[-1][:3], a + n, None)
        else:
            out.append((rows[text], text, a, a + n, None))
    names, owner, start, end, contexts = zip(*out) if out else ((),) * 5
    owner = pa.array(owner, pa.int64())
    return pa.record_batch({
        "anchor": pa.array(names, pa.int64()), "id": part.column("id").take(owner), "row": part.column("row").take(owner),
        "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()), "context": pa.array(contexts, pa.binary())})


def _resolve(shard: Iterator[tuple[int, int, int, int, bytes | None]], window: int) -> Iterator[tuple[int, int, int]]:
    """Spans ``(row, begin, end)`` to remove, from all contexts of one anchor in corpus order."""
    first: dict[bytes, tuple[int, int]] = {}
    for _, row, start, end, context in shard:
        if context is None or first.setdefault(context, (row, start)) != (row, start):
            yield row, start, end
    if len(first) > 1:
        for (row, start), spans in zip(first.values(), repeated_spans([c.split(b" ") for c in first], window)):
            for begin, end in spans:
                yield row, start + begin, start + end


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    table = np.array(spans, np.int64).reshape(-1, 3)
    return pa.record_batch({"row": pa.array(table[:, 0]), "begin": pa.array(table[:, 1].astype(np.int32)),
                            "end": pa.array(table[:, 2].astype(np.int32))})


def _without_spans(part: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
    """The rows with the words of their ``spans`` cut out, each with the white space after it."""
    words = find_words(texts)
    lists = part.column("spans")
    spans = lists.flatten()
    home = words.first[:-1].repeat(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, home + spans.field("begin").to_numpy(), 1)
    np.add.at(change, home + spans.field("end").to_numpy(), -1)
    gone = np.flatnonzero(np.cumsum(change[:-1]))
    owner = np.searchsorted(words.first, gone, "right") - 1
    after = np.minimum(np.append(words.starts, len(texts.data))[gone + 1], texts.bounds[owner + 1])
    keep = np.ones(len(texts.data), bool)
    keep[spread(words.starts[gone], after - words.starts[gone])] = False
    bounds = np.concatenate([[0], np.cumsum(keep)])[texts.bounds]
    text = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(bounds), pa.py_buffer(texts.data[keep]))
    return pa.record_batch({
        "text": pc.if_else(part.column("text").is_null(), None, text.cast(pa.string())), "rest": part.column("rest"),
        "n_words": pa.array(words.counts), "n_removed": pa.array(np.bincount(owner, minlength=part.num_rows))})


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` without the words of passages that stand earlier, plus ``n_words`` and ``n_removed``.

    Every word goes that is covered by a run of ``window`` words which also starts earlier: in
    a document with a smaller ``doc_id``, or earlier in the same one. All is judged on the
    texts as given, not on what is left of them. White space before kept words stays.

    * NULL texts stay NULL and have no words; a text that is removed as a whole becomes empty.
    * A row repeated exactly is one document given twice: both copies lose the same words.
      Rows with one ``doc_id`` but different texts follow each other in a fixed order, and
      rows without ``doc_id`` come first.
    * Other columns are returned unchanged, except ones named ``n_words`` or ``n_removed``,
      which are replaced. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    added = ("n_words", "n_removed")
    rest = [c for c in docs.columns if c not in ("text", *added)]
    base = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.col("text").cast("string"), F.struct(*(docs[c] for c in rest)).alias("rest"))

    def by_slice(work):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in slices(batch):
                    yield work(part, texts)
        return run

    def list_anchors(part: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        words = find_words(texts)
        names, begin, _, _ = anchors(texts, words, window)
        owner = np.searchsorted(words.first, begin, "right") - 1
        return pa.record_batch({"anchor": pa.array(names, pa.int64()), "row": part.column("row").take(pa.array(owner))})

    def stream_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("anchor", "row", "start", "end", "context"))))
        spans = (span for _, shard in groupby(rows, key=lambda r: r[0]) for span in _resolve(shard, window))
        while block := list(islice(spans, 100_000)):
            yield _span_batch(block)

    listed = base.select("row", "text").mapInArrow(by_slice(list_anchors), "anchor long, row long")
    # Written first: a join of two plain shuffles can split an anchor that stands in very many texts.
    counts = listed.groupBy("anchor").count().filter("count > 1").checkpoint()
    again = (listed.join(counts.hint("shuffle_hash"), "anchor").groupBy("row")
             .agg(F.collect_set("anchor").alias("anchors"),
                  F.collect_set(F.when(F.col("count") > CROWD, F.col("anchor"))).alias("crowded")))

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(batch, [("id", "ascending"), ("row", "ascending")], null_placement="at_start")
            for part, texts in slices(batch.take(order)):
                yield _contexts(part, texts, window)

    spans = (base.join(again, "row")
             .mapInArrow(cut_contexts, "anchor long, id long, row long, start int, end int, context binary")
             .repartition("anchor").sortWithinPartitions("anchor", "id", "row", "start").drop("id")
             .mapInArrow(stream_shards, "row long, begin int, end int")
             .groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    schema = base.select("text", "rest", *(F.lit(0).cast("long").alias(c) for c in added)).schema
    cut = base.join(spans, "row", "left").mapInArrow(by_slice(_without_spans), schema)
    return cut.select(*(F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns if c not in added),
                      *added)
