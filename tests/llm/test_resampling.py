"""The weighted draw against plain Python, and the radix sort against Spark's own. All texts are made up."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventstar.llm import radix, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[k:k + n]).encode() for n in range(1, longest + 1) for k in range(len(words) - n + 1)], len(words)


def corpus():
    rng = random.Random(3)
    texts = [None, "", "- -", "é漢字 ünï\u0085x 12a", "b" * 70 + " B" * 30, "Straße, 1.5 & co-op"]
    texts += [" ".join(rng.choice(["Red", "green", "blue", "grün", "x1", "w" * 64]) for _ in range(k)) for k in range(80)]
    return [(k, t, "z") for k, t in enumerate(texts)] + [(None, texts[-1], "z"), (85, texts[-1], "z")]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_draw_equals_plain_python(spark, longest, buckets):
    rows, target = corpus(), ["red blue", "Blue x1", None]
    own = [[zlib.crc32(f) % buckets for f in features(t, longest)[0]] for _, t, _ in rows]
    aim = [zlib.crc32(f) % buckets for t in target for f in features(t, longest)[0]]
    s, t = np.bincount([b for f in own for b in f], minlength=buckets), np.bincount(aim, minlength=buckets)
    gain = [math.floor(1000 * math.log((b + 1) * (int(s.sum()) + buckets) / ((a + 1) * (int(t.sum()) + buckets))))
            for a, b in zip(s.tolist(), t.tolist())]
    want = []
    for (doc_id, text, _), found in zip(rows, own):
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([doc_id, len(found), weight, score, None])
    fit = [w for w, (_, text, _) in zip(want, rows) if w[0] is not None and features(text, 1)[1] >= 20]
    for k, w in enumerate(sorted(fit, key=lambda w: (-w[3], w[0]))[:30 * len(fit) // 100]):
        w[4] = k + 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(4)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, aims, percent=30, seed=7, longest=longest, buckets=buckets).collect()
    assert sorted(map(str, (list(r) for r in got))) == sorted(map(str, want))
    assert resampling.resample(docs.limit(0), aims).count() == 0
    assert resampling.resample(docs, aims.limit(0)).count() == len(rows)


def test_crc_of_spans():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts = np.array([0, 3, 3, 10, 80, 200, 1000, 1300])
    ends = np.array([3, 3, 4, 74, 145, 201, 1200, 5000])
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert resampling.crc32_spans(data, starts, ends).tolist() == want


@pytest.mark.parametrize("block_rows", [64, 1 << 19])
def test_places_equal_a_plain_sort(spark, block_rows, monkeypatch):
    monkeypatch.setattr(radix, "BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    rows = [(rng.choice([-(2**40), 0, 5, 2**33 + k % 7]), k - 500, k * 3) for k in range(1000)]
    df = spark.createDataFrame(rows, "high long, low long, more long").repartition(3).checkpoint()
    got = sorted(map(tuple, radix.sorted_places(df, {"high": True, "low": False}).collect()), key=lambda r: r[3])
    assert [r[:3] for r in got] == sorted(rows, key=lambda r: (-r[0], r[1])) and [r[3] for r in got] == list(range(1000))
    same = df.withColumn("high", F.lit(1).cast("long"))
    assert sorted(r.place for r in radix.sorted_places(same, {"high": True}).collect()) == list(range(1000))
    assert radix.sorted_places(df.limit(0), {"high": True}).count() == 0
