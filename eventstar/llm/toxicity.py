"""Toxic documents by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of one row from each of two hashed tables, so that a clean
word that shares a row with an insult in one table does not look like it. Filters of
several widths slide over the whole text and keep their highest value; a logistic unit
weighs those. Every labelled document is learnt from: the documents are dealt into shares, each Spark
task trains on one share from a common start, and what the tasks changed is averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.llm.text import LETTERS_ONLY, LOWER, Texts, Words, find_words, hash_spans, slices

ROW_BITS = 18  # rows of each embedding table, as a power of two
SIZE = 8  # numbers in an embedding
WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
EPOCHS = 4
RATE = 0.05
SHARE_DOCS = 4000  # labelled documents that one task trains on, about
SHARE_WORDS = 8_000_000  # and about as many of their words at most
UNIT = 1 << 32  # changes are added up as whole numbers of this fraction, so that their order does not matter
CELL = 256  # values are told apart to this fraction where thresholds are set
SPEECH_BITS = 14  # rows of the table that tells languages apart, as a power of two


class Network(NamedTuple):
    rows: np.ndarray  # (2, rows, SIZE): the embedding tables
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    offsets: np.ndarray  # (widths * FILTERS,)
    weights: np.ndarray  # (widths * FILTERS,)
    bias: np.ndarray  # (1,)
    speech: np.ndarray  # (rows, languages + 1): how much a word speaks for each language; zeros for all others
    thresholds: np.ndarray  # (languages + 1,): where a text in that language counts as toxic


def word_rows(texts: Texts) -> tuple[np.ndarray, Words]:
    """The rows of each word in the two tables, as (2, words), regardless of ASCII case."""
    words = find_words(texts, LETTERS_ONLY)
    hashes = hash_spans(LOWER[texts.data], words.starts, words.ends)
    return np.stack([hashes >> np.uint64(64 - ROW_BITS), hashes & np.uint64((1 << ROW_BITS) - 1)]).astype(np.int32), words


def in_training(doc_id: Column) -> Column:
    """Whether labels of this document may be learnt from; the others are for measuring."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


Labelled = tuple[np.ndarray, int, str | None]  # a document's word rows, label and language


def _labelled(docs: DataFrame, labels: DataFrame, label: str, aside: bool) -> DataFrame:
    """Text, label and language of every document whose label may be learnt from: the fifth that is set
    ``aside`` for the thresholds, or all others.

    Texts are joined again for each use: stored, they would take as much room as the documents. Labels grow
    with the documents, so they are merged and never broadcast."""

    def own(rows: DataFrame) -> DataFrame:
        return rows.filter(in_training(F.col("doc_id")) & ((F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0) == F.lit(aside)))

    marks = own(labels).groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")).filter("label in (0, 1)")
    return own(docs.select(F.col("doc_id").cast("long"), "text", "lang")).join(marks.hint("merge"), "doc_id")


def _unpack(batch: pa.RecordBatch) -> Iterator[Labelled]:
    for part, texts in slices(batch):
        rows, words = word_rows(texts)
        for a, b, label, lang in zip(words.first, words.first[1:], part.column("label").to_pylist(), part.column("lang").to_pylist()):
            yield rows[:, a:b], label, lang


def _count(training: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """How many documents of each label hold a word of each row, as (label, table, row); how often each
    language uses a word of each row, as (language, row); the documents of each label, and all their words."""
    size = 4 << ROW_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2, 1 << ROW_BITS), np.int64)
        spoken = np.zeros((len(names), 1 << SPEECH_BITS), np.int64)
        total = np.zeros(3, np.int64)
        for batch in batches:
            for rows, label, lang in _unpack(batch):
                for table in (0, 1):
                    seen[label, table, np.unique(rows[table])] += 1
                if lang:
                    spoken[names.index(lang)] += np.bincount(_speech_rows(rows), minlength=1 << SPEECH_BITS)
                total[[label, 2]] += 1, rows.shape[1]
        counts = np.concatenate([seen.ravel(), total, spoken.ravel()])
        at = np.flatnonzero(counts)
        yield pa.record_batch({"at": pa.array(at), "n": pa.array(counts[at])})

    found = training.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 3 + (len(names) << SPEECH_BITS), np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts[:size].reshape(2, 2, -1), counts[size + 3:].reshape(len(names), -1), counts[size:size + 2], int(counts[size + 2])


def _parameters(flat: np.ndarray) -> dict[str, np.ndarray | list[np.ndarray]]:
    """The network's parameters as views of one array of rows of ``SIZE`` numbers, embeddings first."""
    tables, rest = flat[:2 << ROW_BITS], flat[2 << ROW_BITS:].ravel()
    filters = []
    for width in WIDTHS:
        filters.append(rest[:width * SIZE * FILTERS].reshape(width, SIZE, FILTERS))
        rest = rest[width * SIZE * FILTERS:]
    n = len(WIDTHS) * FILTERS
    return {"rows": tables.reshape(2, -1, SIZE), "filters": filters, "offsets": rest[:n], "weights": rest[n:2 * n],
            "bias": rest[2 * n:2 * n + 1]}


def _start(seen: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Parameters before training: the first number of a row is how much likelier toxic texts have its words."""
    n = len(WIDTHS) * FILTERS
    flat = np.zeros(((2 << ROW_BITS) + -(-(sum(WIDTHS) * SIZE * FILTERS + 2 * n + 1) // SIZE), SIZE), np.float32)
    p = _parameters(flat)
    likelier = np.log((seen[1] + 0.5) / (total[1] + 1)) - np.log((seen[0] + 0.5) / (total[0] + 1))
    p["rows"][:, :, 0] = np.where(seen.sum(axis=0) > 0, likelier, 0) / 4
    rng = np.random.default_rng(0)
    for kernel in p["filters"]:
        kernel[:] = rng.normal(0, 0.1, kernel.shape)
        kernel[:, 0, :] = 1 / len(kernel)
    p["offsets"][:], p["weights"][:], p["bias"][:] = -0.5, 0.3, -1.0
    return flat


def _convolve(embedded: np.ndarray, filters: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each width, the filters' values at every position; shorter texts are padded with zeros."""
    for kernel in filters:
        n = max(1, len(embedded) - len(kernel) + 1)
        out = np.zeros((n, kernel.shape[2]), np.float32)
        for k, part in enumerate(kernel):
            values = embedded[k:k + n] @ part
            out[:len(values)] += values
        yield out


def _train(sample: list[Labelled], p: dict, share: np.ndarray) -> None:
    """Adagrad, one document at a time; only the positions that won a maximum move. ``share`` weighs the labels."""
    speed = {k: [np.full_like(x, 0.1) for x in v] if isinstance(v, list) else np.full_like(v, 0.1) for k, v in p.items()}

    def move(x: np.ndarray, s: np.ndarray, at, slope: np.ndarray) -> None:
        s[at] += slope**2
        x[at] -= RATE * slope / np.sqrt(s[at])

    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(sample)):
            rows, label, _ = sample[i]
            if not rows.shape[1]:
                continue
            embedded = p["rows"][0, rows[0]] + p["rows"][1, rows[1]]
            values = list(_convolve(embedded, p["filters"]))
            at = [v.argmax(axis=0) for v in values]
            top = np.concatenate([v[a, np.arange(FILTERS)] for v, a in zip(values, at)]) + p["offsets"]
            active = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-float(active @ p["weights"] + p["bias"][0]))) - label) * share[label]
            back = error * p["weights"] * (top > 0)
            move(p["weights"], speed["weights"], slice(None), error * active)
            move(p["bias"], speed["bias"], slice(None), np.float32([error]))
            move(p["offsets"], speed["offsets"], slice(None), back)
            for k, kernel in enumerate(p["filters"]):
                own = back[k * FILTERS:(k + 1) * FILTERS]
                for f in np.flatnonzero(own):
                    for j in range(min(len(kernel), len(embedded) - at[k][f])):
                        word = at[k][f] + j
                        slope = own[f] * kernel[j, :, f]
                        move(kernel, speed["filters"][k], (j, slice(None), f), own[f] * embedded[word])
                        for table in (0, 1):
                            move(p["rows"], speed["rows"], (table, rows[table, word]), slope)


def _train_on_shares(training: DataFrame, shares: int, start: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Parameters after training: each row moves by the mean of what the tasks that moved it did."""
    shared = training.sparkSession.sparkContext.broadcast(start)
    names = [f"d{k}" for k in range(SIZE)]

    def run(own: pa.Table) -> pa.Table:
        start = shared.value
        flat = start.copy()
        sample = sorted((x for batch in own.to_batches() for x in _unpack(batch)), key=lambda x: (x[0].tobytes(), x[1], x[2] or ""))
        _train(sample, _parameters(flat), share)
        at = np.flatnonzero((flat != start).any(axis=1))
        moves = np.rint((flat[at].astype(float) - start[at]) * UNIT).astype(np.int64)
        return pa.table({"at": at} | {name: moves[:, k] for k, name in enumerate(names)})

    dealt = training.withColumn("share", F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(shares)))
    moves = (dealt.groupBy("share").applyInArrow(run, ", ".join(f"{name} long" for name in ("at", *names)))
             .groupBy("at").agg(*((F.sum(name) / F.count(name) / UNIT).alias(name) for name in names)).toArrow())
    end = start.copy()
    end[moves["at"].to_numpy()] += np.column_stack([moves[name].to_numpy() for name in names]).astype(np.float32)
    return end


def _speech_rows(rows: np.ndarray) -> np.ndarray:
    return rows[0] >> (ROW_BITS - SPEECH_BITS)


def _speech(spoken: np.ndarray) -> np.ndarray:
    """How much more than by chance each word speaks for each language.

    The last column is for texts whose words speak for none of them.
    """
    seen = (spoken.T + 0.1).astype(np.float32)
    return np.column_stack([np.log(seen / seen.sum(axis=0) * len(seen)), np.zeros(len(seen))]).astype(np.float32)


def _segments(values: np.ndarray, first: np.ndarray, how: np.ufunc) -> np.ndarray:
    """``how`` over each text's rows of ``values``; texts without rows get zeros."""
    out = np.zeros((len(first) - 1, values.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = how.reduceat(values, first[full], axis=0)
    return out


def logits(net: Network, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The network's value for each text, and the place of the language that its words speak for."""
    embedded = net.rows[0, rows[0]] + net.rows[1, rows[1]]
    tops = []
    for kernel in net.filters:
        width, n = len(kernel), len(embedded)
        values = np.zeros((n, FILTERS), np.float32)
        left = first[1:].repeat(np.diff(first)) - np.arange(n)  # words from here to the end of the text
        for k, part in enumerate(kernel):
            values[:n - k] += np.where((left > k)[:n - k, None], embedded[k:] @ part, 0)
        short = np.minimum(np.diff(first), width).repeat(np.diff(first))
        values[left < short] = -np.inf  # a filter ends with its text, or covers all of a shorter one
        tops.append(_segments(values, first, np.maximum))
    active = np.maximum(np.concatenate(tops, axis=1) + net.offsets, 0) * (np.diff(first) > 0)[:, None]
    return active @ net.weights + net.bias[0], _segments(net.speech[_speech_rows(rows)], first, np.add).argmax(axis=1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Network | None:
    """Train on all labelled documents; None if a class has no document.

    A fifth of them is kept from training and sets each language's threshold: the
    value between the classes there, drawn to zero where the language has few documents.
    """
    training = _labelled(docs, labels, label, aside=False)
    names = sorted(r.lang for r in docs.select("lang").distinct().collect() if r.lang)
    seen, spoken, total, words = _count(training, names)
    if not total.all():
        return None
    shares = math.ceil(max(total.sum() / SHARE_DOCS, words / SHARE_WORDS))
    flat = _train_on_shares(training, shares, _start(seen, total), total.sum() / (2 * total))
    speech = _speech(spoken[spoken.any(axis=1)])  # of the languages that labelled documents are in
    net = Network(**_parameters(flat), speech=speech, thresholds=np.zeros(speech.shape[1], np.float32))
    return net._replace(thresholds=_thresholds(_labelled(docs, labels, label, aside=True), net))


def _thresholds(aside: DataFrame, net: Network) -> np.ndarray:
    """Each language's threshold, from how many documents of each label have each value."""
    shared = aside.sparkSession.sparkContext.broadcast(tuple(net))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network(*shared.value)
        for batch in batches:
            found = [(*logits(net, rows, np.array([0, rows.shape[1]])), label) for rows, label, _ in _unpack(batch)]
            cells = np.rint(np.array([value[0] for value, _, _ in found], float) * CELL)
            yield pa.record_batch({"language": pa.array([int(language[0]) for _, language, _ in found], pa.int32()),
                                   "cell": pa.array(np.clip(cells, -100 * CELL, 100 * CELL).astype(np.int32)),
                                   "label": pa.array([label for _, _, label in found], pa.int32())})

    found = (aside.mapInArrow(run, "language int, cell int, label int").groupBy("language", "cell")
             .agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).orderBy("cell").toArrow())
    language, cells, clean, toxic = (found[name].to_numpy() for name in ("language", "cell", "clean", "toxic"))
    last = len(net.thresholds) - 1  # texts in other languages share one threshold
    own = [language == k if k < last else np.full(len(cells), True) for k in range(last + 1)]
    return np.array([_threshold(cells[o] / CELL, clean[o], toxic[o]) for o in own], np.float32)


def _threshold(values: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors, the middle one of equals; drawn to zero as 20 documents that say so.

    ``values`` ascend; ``clean`` and ``toxic`` documents have each."""
    if not clean.sum() or not toxic.sum():
        return 0.0
    cuts = np.concatenate([[0.0], (values[1:] + values[:-1]) / 2])
    below = np.searchsorted(values, cuts)
    missed, spared = (np.concatenate([[0], np.cumsum(n)])[below] for n in (toxic, clean))
    errors = missed + clean.sum() - spared
    best = np.sort(cuts[errors == errors.min()])
    n = clean.sum() + toxic.sum()
    return float(best[len(best) // 2] * n / (n + 20))


def _scores(net: Network | None, texts: Texts) -> np.ndarray:
    if net is None:
        return np.zeros(len(texts.bounds) - 1)
    rows, words = word_rows(texts)
    values, language = logits(net, rows, words.first)
    return 1 / (1 + np.exp(-(values - net.thresholds[language]).astype(float)))


def score_toxicity(docs: DataFrame, net: Network | None) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text, ...)``, each text read whole.

    ``score`` lies between 0 and 1, and from 0.5 on a text counts as toxic. It depends on the
    text alone: NULL, empty and wordless texts all get the score of a text with nothing toxic,
    and equal texts get equal scores. Without a network (no labels to learn from) every score
    is 0. Repeated rows are all returned, other columns are not looked at, and an empty table gives
    no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net and tuple(net))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value and Network(*shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(_scores(net, texts))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_clean(docs: DataFrame, net: Network | None) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(net and tuple(net))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value and Network(*shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                yield part.filter(pa.array(_scores(net, texts) < 0.5))

    return docs.mapInArrow(run, docs.schema)
