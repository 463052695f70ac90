"""Words of whole text columns, found and hashed with numpy inside Spark tasks.

A word is a run of bytes other than the six ASCII white-space characters, so every
function works on UTF-8 bytes and never needs to decode a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LETTERS_ONLY = SPACE.copy()  # also parts words at ASCII punctuation and control characters
LETTERS_ONLY[[b for b in range(128) if not chr(b).isalnum()]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 1 << 20  # texts are worked on in slices of about this size
HASH_BYTES = 1 << 16  # hashing keeps its arrays inside the CPU caches
LONG_BYTES = 64  # spans from this length on are hashed one by one
FACTOR = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """Some texts in one byte buffer; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word k is ``data[starts[k]:ends[k]]``; text i has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The rows of a batch with their texts (NULL: empty), about ``SLICE_BYTES`` at a time.

    A longer text is a slice of its own, whole.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(begin, end - begin), Texts(data[bounds[begin]:bounds[end]], bounds[begin:end + 1] - bounds[begin])
        begin = end
    pa.default_memory_pool().release_unused()  # workers stay alive between tasks


def find_words(texts: Texts, gaps: np.ndarray = SPACE) -> Words:
    """The words of some texts; ``gaps`` says for each byte whether it parts words."""
    data, bounds = texts
    solid = np.concatenate([[False], ~gaps[data], [False]])
    edge = solid[1:] != solid[:-1]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    split = np.unique(inner[solid[inner] & solid[inner + 1]])  # two texts that touch without white space
    at = np.flatnonzero(edge)
    starts, ends = at[0::2], at[1::2]
    if len(split):
        starts, ends = np.sort(np.concatenate([starts, split])), np.sort(np.concatenate([ends, split]))
    return Words(starts, ends, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = _powers(FACTOR, HASH_BYTES), _powers(pow(FACTOR, -1, 1 << 64), HASH_BYTES)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap.

    Short spans are hashed together as sums of powers. Some long strings of a regular build would
    agree in such a sum, so spans from ``LONG_BYTES`` on get their XXH64.
    """
    out = np.empty(len(starts), np.uint64)
    long = ends - starts >= LONG_BYTES
    for k in np.flatnonzero(long):
        out[k] = xxhash.xxh64_intdigest(data[starts[k]:ends[k]])
    short = np.flatnonzero(~long)
    starts, ends = starts[short], ends[short]
    k = 0
    while k < len(short):
        begin = int(starts[k])
        last = int(np.searchsorted(ends, begin + HASH_BYTES - 1, "right"))
        sums = PowerSums(data[begin:ends[last - 1]])
        out[short[k:last]] = sums.hashes(starts[k:last] - begin, ends[k:last] - begin)
        k = last
    return out


class PowerSums:
    """Hashes of any spans of some bytes, which may overlap, from running sums of powers."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        self.up, self.down = (UP, DOWN) if n <= HASH_BYTES else (_powers(FACTOR, n), _powers(pow(FACTOR, -1, 1 << 64), n))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:n - 1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes (none if there are fewer)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0xD1342543DE82EF95)
        out += hashes[k:k + n]
    return mix(out)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
