"""Runs of repeated words against a search over all periods. All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from eventstar.llm import periodic


def plain_runs(words):
    """Every period's maximal stretches; the smallest period of each stretch wins."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        begin = 0
        for k, same in enumerate(equal):
            if not same:
                length = k - begin + period
                if k > begin and length >= max(6, 4 * period):
                    found.setdefault((begin, length), period)
                begin = k + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts():
    rng = random.Random(2)
    out = [None, "", " \t ", "a", "a " * 5, "a " * 6, "x y\n" * 4, "A a " * 9, "é b " * 8, "ab " * 40_000, "b" * 200 + " c " * 7]
    for _ in range(150):
        words = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(80))]
        period = [rng.choice("abcd") for _ in range(rng.randrange(1, 9))]
        words[20:20] = (period * 30)[:rng.randrange(100)]
        out.append(" ".join(words))
    return out


def test_runs_equal_a_search_over_all_periods(spark):
    rows = [(k, t, 1, "x") for k, t in enumerate(texts())] + [(None, "z " * 9, 1, "x"), (7, "A a " * 9, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, best string").repartition(3)
    found = periodic.find_runs(docs)
    digests = {r.doc_id: r for r in periodic.digest_runs(found).collect()}
    given = {r[0]: (r[1] or "").encode().split() for r in rows}
    assert found.count() == len(rows)
    for r in found.collect():
        words = given[r.doc_id]
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed.encode()) == (len(words), runs, left)
        told = digests[r.doc_id]
        best = min(runs, key=lambda x: (-x[1], x[0], x[2])) if runs else (None, None, None)
        assert (told.n_runs, told.start, told.length, told.period) == (len(runs), *best)
        assert told.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert told.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert told.collapsed_sha256 == hashlib.sha256(left).hexdigest()
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_common_extensions_equal_word_by_word():
    rng = np.random.default_rng(4)
    for size, kinds in ((1, 1), (2, 1), (30, 1), (200, 2), (500, 1), (400, 50)):
        words = rng.integers(0, kinds, size)
        words[size // 2:] = words[:size - size // 2]  # long repeats
        ask = periodic.CommonExtensions(words)
        a, b = rng.integers(0, size, 300), rng.integers(0, size, 300)
        a, b = a[a != b], b[a != b]
        want = []
        for x, y in zip(a.tolist(), b.tolist()):
            k = 0
            while max(x, y) + k < size and words[x + k] == words[y + k]:
                k += 1
            want.append(k)
        assert ask(a, b).tolist() == want
