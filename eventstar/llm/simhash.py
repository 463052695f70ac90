"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``d`` bits have a value half way between them:
each reaches it by flipping at most half of ``d`` bits. So every fingerprint gives out all
values in that radius, and two that give out the same value are compared. No pair within
the distance is missed and no bucket of merely similar keys is searched.

Written out, those values are thousands of rows for each fingerprint. A value's group is
therefore a linear function of its bits (an exclusive or of a code for each set bit): the
group of a flipped fingerprint follows from the flips alone, and the shuffle carries each
fingerprint once to each group that it reaches, where its values are made anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.llm.components import connected_components
from eventstar.llm.text import mix
from eventstar.session import shared_dir

GROUP_BITS = 6  # the least number of groups, as a power of two
GROUP_ROWS = 16 << 20  # fingerprints that one group may hold
PASS_VALUES = 4 << 20  # values that a task makes and sorts at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space parts
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text, with the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(marks, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _flips(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)],
                    np.uint64)


def _group_of(values: np.ndarray, bits: int) -> np.ndarray:
    """The group of each value: the exclusive or of a fixed code for each bit that is set."""
    codes = mix(np.arange(1, 65, dtype=np.uint64)) & np.uint64((1 << bits) - 1)
    out = np.zeros(len(values), np.uint64)
    for b in range(64):
        out ^= ((values >> np.uint64(b)) & np.uint64(1)) * codes[b]
    return out.astype(np.int64)


def _group_bits(n: int, flips: np.ndarray) -> int:
    """The fewest groups, as a power of two, that keep each below ``GROUP_ROWS``."""
    bits = GROUP_BITS
    while n * (len(np.unique(_group_of(flips, bits))) / 2**bits) > GROUP_ROWS:
        bits += 1
    return bits


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join the same nodes: each node with the least node of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _colliding(marks: np.ndarray, group: int, bits: int, flips: np.ndarray, most: int):
    """Pairs of distinct fingerprints that share a value of this group, checked bit by bit."""
    home, flip_home = _group_of(marks, bits), _group_of(flips, bits)
    classes = [(marks[home == c], flips[flip_home == (c ^ group)]) for c in np.unique(home)]
    total = sum(len(m) * len(f) for m, f in classes)
    top = max(0, int(np.ceil(np.log2(max(1, total / PASS_VALUES)))))  # passes go by the leading bits of the values
    for part in range(1 << top):
        sources, values = [], []
        for own, masks in classes:
            for mask in masks:
                if top:
                    lead = part ^ int(mask >> np.uint64(64 - top))
                    lo = np.searchsorted(own, np.uint64(lead << (64 - top)))
                    hi = len(own) if lead + 1 == 1 << top else np.searchsorted(own, np.uint64((lead + 1) << (64 - top)))
                    chosen = own[lo:hi]
                else:
                    chosen = own
                sources.append(chosen)
                values.append(chosen ^ mask)
        source, value = np.concatenate(sources), np.concatenate(values)
        low = np.uint64((1 << max(1, int(len(value)).bit_length())) - 1)
        order = np.sort((mix(value) & ~low) | np.arange(len(value), dtype=np.uint64))
        same = (order[1:] & ~low) == (order[:-1] & ~low)
        near = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        at = (order[near] & low).astype(np.int64)
        at = at[np.argsort(value[at], kind="stable")]
        meet = value[at][1:] == value[at][:-1]
        pairs = np.unique(np.stack([source[at][1:][meet], source[at][:-1][meet]], axis=1), axis=0)
        yield pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= most]


def near_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` bits.

    ``marks`` has one distinct non-NULL ``fingerprint`` per row. Each group gives out a
    spanning forest of its pairs, so a crowd of close fingerprints stays as many rows as it
    has members, and reachability is the same as over all pairs.
    """
    flips = _flips((max_bits + 1) // 2)
    bits = _group_bits(marks.count(), flips)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.unique(_group_of(flips, bits))
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            groups = (_group_of(own, bits)[:, None] ^ reach[None, :]).ravel()
            order = np.argsort(groups, kind="stable")
            packed = np.repeat(own, len(reach))[order]
            keys, begin = np.unique(groups[order], return_index=True)
            blocks = [x.tobytes() for x in np.split(packed, begin[1:])]
            yield pa.record_batch({"group": pa.array(keys, pa.int64()), "block": pa.array(blocks, pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        own = np.sort(np.frombuffer(b"".join(table.column("block").to_pylist()), np.uint64))
        a, b = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for pairs in _colliding(own, table.column("group")[0].as_py(), bits, flips, max_bits):
            a, b = _forest(np.concatenate([a, pairs[:, 0]]), np.concatenate([b, pairs[:, 1]]))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = marks.select("fingerprint").mapInArrow(send, "group long, block binary")
    return sent.groupBy("group").applyInArrow(meet, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    ``fingerprint`` is 16 lower-case hex digits, ``component_id`` the least ``doc_id``
    reachable over links of at most ``max_bits`` differing bits, the own one included.

    * Texts that are NULL, empty or white space have fingerprint zero and link like others.
    * Exact copies share a fingerprint and meet as one; repeated rows are all returned.
    * Rows without ``doc_id`` are returned; a group that has no ``doc_id`` has no
      ``component_id``.
    * Other columns, whatever their names, are not looked at. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(near_links(least, max_bits))
    joined = least.join(roots, least.fingerprint == roots.node)
    reached = joined.groupBy("root").agg(F.min("least").alias("reached"))
    linked = roots.join(reached, "root").select(F.col("node").alias("fingerprint"), "reached")
    classes = (least.join(linked, "fingerprint", "left")
               .select("fingerprint", F.coalesce("reached", "least").alias("component_id")).checkpoint())
    # Both sides of this join are plain shuffles, so Spark can split a fingerprint that very many texts have.
    return (marked.join(classes, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the least ``doc_id`` of each near-duplicate group, columns unchanged.

    Of rows with that ``doc_id`` one is kept. Rows without ``doc_id`` cannot be named in a group and
    all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.filter(docs["doc_id"].isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.filter(docs["doc_id"].isNull()))
