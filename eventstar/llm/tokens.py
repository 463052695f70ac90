"""Token ids of whole texts, with every distinct word encoded once per Python worker."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

import numpy as np

from eventstar.llm.text import LETTERS_ONLY, SPACE, Texts, hash_spans, spread

MEMO_WORDS = 500_000  # distinct words whose ids a worker remembers at once
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LETTER = ~LETTERS_ONLY & (np.arange(256) < 128)
PUNCTUATION = LETTERS_ONLY & (np.arange(256) > 32) & (np.arange(256) < 127)


def find_units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit starts, and the first unit of each text.

    A unit is a word with the white space before it, or the punctuation after it.
    ``SPLIT_PATTERN`` never matches across these borders, nor looks past them, so units can be
    encoded by themselves. Bytes that could end white space other than ASCII set no border.
    """
    data, bounds = texts
    one, two, three = (np.concatenate([np.zeros(k, np.uint8), data[:max(0, len(data) - k)]]) for k in (1, 2, 3))
    solid = (one > 32) & (one != 127) & (two != 0xC2) & ~((one >= 128) & (three >= 0xE1) & (three <= 0xE3))
    border = SPACE[data] & solid[:len(data)]
    border |= PUNCTUATION[data] & LETTER[one[:len(data)]]
    border[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(border)
    return starts, np.searchsorted(starts, bounds)


Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned when this Python process first asked for ``name``.

    Spark hands a worker process from task to task, but sends functions anew each time; what
    should outlast a task has to hang on a module of the process.
    """
    store = sys.modules.setdefault("eventstar_worker_store", types.ModuleType("eventstar_worker_store"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


class WordEncoder:
    """Encodes texts by the units they consist of.

    ``encode`` gives the ids of some strings in a row, and how many ids each string has.
    """

    def __init__(self, encode: Encode) -> None:
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)  # word k has ids[ends[k]:ends[k + 1]]

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start."""
        starts, first = find_units(texts)
        ends = np.append(starts[1:], len(texts.data))[:len(starts)]
        distinct, place = np.unique(hash_spans(texts.data, starts, ends), return_inverse=True)
        if len(self.known) + len(distinct) > MEMO_WORDS:
            self.forget()
        known = np.fromiter((self.known.get(x, -1) for x in distinct.tolist()), np.int64, len(distinct))
        if len(new := np.flatnonzero(known < 0)):
            example = np.empty(len(distinct), np.int64)
            example[place] = np.arange(len(starts))
            data = texts.data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            known[new] = self._learn(distinct[new].tolist(), [data[a:b].decode() for a, b in spans])
        word = known[place]
        lengths = self.ends[word + 1] - self.ends[word]
        return self.ids[spread(self.ends[word], lengths)], np.concatenate([[0], np.cumsum(lengths)])[first]

    def _learn(self, hashes: list[int], words: list[str]) -> np.ndarray:
        ids, sizes = self.encode(words)
        begin, base = int(self.ends[-1]), len(self.ends) - 1
        need = begin + len(ids)
        if need > len(self.ids):
            self.ids = np.concatenate([self.ids[:begin], np.empty(2 * need - begin, np.uint32)])
        self.ids[begin:need] = ids
        self.ends = np.concatenate([self.ends, begin + np.cumsum(sizes)])
        self.known.update(zip(hashes, range(base, base + len(hashes))))
        return np.arange(base, base + len(hashes))
