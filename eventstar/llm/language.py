"""The language of a text by unigram pieces, summed over all ways to cut its words.

The pieces are the tokens of a public byte-level vocabulary. Each language has a probability
for each piece, learnt from labelled texts. A word may be cut into pieces in many ways; a
forward pass adds up the probabilities of all of them, and a text's score is the product over
its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstar.llm.bpe import read_ranks
from eventstar.llm.text import LOWER, PowerSums, Texts, find_words, hash_spans, slices
from eventstar.llm.tokens import SPLIT_PATTERN, kept_in_worker

SAMPLE = 500  # labelled documents of each language that training reads at most, by a hash of doc_id
MEMO_WORDS = 500_000
BYTES_AT_ONCE = 1 << 16
LEAD_SHIFT = np.uint64(44)
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class Model(NamedTuple):
    languages: list[str]
    pieces: np.ndarray  # hashes of the pieces, ascending
    sizes: np.ndarray  # the lengths in bytes that pieces have
    chances: np.ndarray  # (pieces, languages): the logarithm of each piece's probability


def in_training(doc_id: Column) -> Column:
    """Whether this document's language may be learnt from; the others are for measuring."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


def fit(docs: DataFrame, ranks_path: str) -> Model:
    """Learn from at most ``SAMPLE`` documents of each value of ``lang``.

    The vocabulary's own merges cut the sample into pieces; their counts, with half a count
    added to each piece, are the probabilities. Texts are cut where they lie: only the counts are gathered.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.filter(in_training(F.col("doc_id")) & F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE).select("doc_id").distinct())
    tokens = read_ranks(ranks_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = None
        for batch in batches:
            encoding = encoding or tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, special_tokens={},
                                                     mergeable_ranks={t: i for i, t in enumerate(tokens)})
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                ids, n = np.unique(encoding.encode_ordinary(" " + " ".join(_letters(text.as_py() or ""))), return_counts=True)
                yield pa.record_batch({"lang": pa.repeat(lang, len(ids)), "piece": pa.array(ids, pa.int64()), "n": pa.array(n)})

    found = (docs.filter("lang is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
             .select("lang", "text").mapInArrow(count, "lang string, piece long, n long")
             .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.lang for r in found})
    counts = np.full((len(tokens), len(languages)), 0.5)
    for row in found:
        counts[row.piece, languages.index(row.lang)] += row.n
    sizes = np.array([len(t) for t in tokens])
    ends = np.cumsum(sizes)
    hashes = PowerSums(np.frombuffer(b"".join(tokens), np.uint8)).hashes(ends - sizes, ends)
    order = np.argsort(hashes)
    return Model(languages, hashes[order], np.unique(sizes), np.log(counts / counts.sum(axis=0))[order])


def _letters(text: str) -> list[str]:
    """A text's words as they are scored: no ASCII but letters, and those in lower case."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.where(NOT_LETTERS[data], 32, LOWER[data]).astype(np.uint8).tobytes().decode().split()


def forward(model: Model, words: list[bytes]) -> np.ndarray:
    """The log probability of each word in each language, over all ways to cut it into pieces."""
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    firsts = np.cumsum(sizes) - sizes
    left = np.repeat(firsts + sizes, sizes) - np.arange(len(data))  # bytes from here to the end of the word
    sums = PowerSums(data)
    leads = np.zeros(1 << 20, bool)
    leads[model.pieces >> LEAD_SHIFT] = True
    begins, places, lengths = [], [], []
    for size in model.sizes[model.sizes <= sizes.max()]:
        begin = np.flatnonzero(left >= size)
        hashes = sums.hashes(begin, begin + size)
        likely = np.flatnonzero(leads[hashes >> LEAD_SHIFT])  # most spans are no piece, and few of those get here
        place = np.minimum(np.searchsorted(model.pieces, hashes[likely]), len(model.pieces) - 1)
        right = model.pieces[place] == hashes[likely]
        begins.append(begin[likely[right]])
        places.append(place[right])
        lengths.append(np.full(int(right.sum()), size))
    begin, place, length = map(np.concatenate, (begins, places, lengths))
    word = np.repeat(np.arange(len(words)), sizes)[begin]
    begin, end = begin + word, begin + word + length  # each word has one place more than bytes: its end
    step = end - (firsts + np.arange(len(words)))[word]
    order = np.lexsort((end, step))
    begin, end, place, step = begin[order], end[order], place[order], step[order]
    reach = np.full((len(data) + len(words), len(model.languages)), -np.inf)
    reach[firsts + np.arange(len(words))] = 0
    borders = np.searchsorted(step, np.arange(1, int(sizes.max()) + 2))
    for a, b in zip(borders.tolist(), borders[1:].tolist()):  # all words advance by one byte
        ways = reach[begin[a:b]] + model.chances[place[a:b]]
        own = np.flatnonzero(np.concatenate([[True], end[a + 1:b] != end[a:b - 1]]))
        reach[end[a:b][own]] = np.logaddexp.reduceat(ways, own, axis=0)
    return reach[firsts + np.arange(len(words)) + sizes]


class WordScores:
    """Log probabilities of words in each language, remembered by the word's hash."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.scores = np.empty((0, len(self.model.languages)))

    def __call__(self, texts: Texts) -> np.ndarray:
        """The sum over each text's words; zeros for a text without letters."""
        data = np.where(NOT_LETTERS[texts.data], 32, LOWER[texts.data]).astype(np.uint8)
        words = find_words(Texts(data, texts.bounds))
        distinct, place = np.unique(hash_spans(data, words.starts, words.ends), return_inverse=True)
        if len(self.known) + len(distinct) > MEMO_WORDS:
            self.forget()
        known = np.fromiter((self.known.get(x, -1) for x in distinct.tolist()), np.int64, len(distinct))
        if len(new := np.flatnonzero(known < 0)):
            example = np.empty(len(distinct), np.int64)
            example[place] = np.arange(len(place))
            known[new] = np.arange(len(self.scores), len(self.scores) + len(new))
            self.known.update(zip(distinct[new].tolist(), known[new].tolist()))
            starts, ends = words.starts[example[new]], words.ends[example[new]]
            parts = np.unique(np.cumsum(ends - starts) // BYTES_AT_ONCE, return_index=True)[1][1:]
            self.scores = np.concatenate([self.scores, *(
                # each after a space, as the vocabulary's pieces have it
                forward(self.model, [b" " + data[a:b].tobytes() for a, b in zip(own_starts, own_ends)])
                for own_starts, own_ends in zip(np.split(starts, parts), np.split(ends, parts)))])
        out = np.zeros((len(texts.bounds) - 1, self.scores.shape[1]))
        if len(full := np.flatnonzero(words.counts)):
            out[full] = np.add.reduceat(self.scores[known[place]], words.first[full], axis=0)
        return out


def _has_letter(part: pa.RecordBatch, texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    plain = np.concatenate([[0], np.cumsum(~NOT_LETTERS[texts.data] & (texts.data < 128))])[texts.bounds]
    found = np.diff(plain) > 0
    for k in np.flatnonzero(~found):
        found[k] = any(c.isalpha() for c in part.column("text")[k].as_py() or "")
    return found


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text, ...)``, each text read whole.

    ``score`` is the probability of the predicted language if all languages are as likely
    before reading. A text that is NULL or has no letter is ``und`` with score 0, and so is every text if
    there was nothing to learn from. Equal texts get equal results; of languages with equal
    scores the first by name is taken. Repeated rows are all returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    name = sha256(repr(model.languages).encode() + model.chances.tobytes()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        score = kept_in_worker(name, lambda: WordScores(model))
        for batch in batches:
            for part, texts in slices(batch):
                known = _has_letter(part, texts) & (len(model.languages) > 0)
                chance, best = np.zeros(len(known)), np.zeros(len(known), int)
                if known.any():
                    logs = score(texts)
                    best = logs.argmax(axis=1)
                    chance = np.where(known, 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1), 0)
                names = [model.languages[b] if k else "und" for b, k in zip(best.tolist(), known.tolist())]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                       "score": pa.array(chance)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
