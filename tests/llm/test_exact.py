"""Exact duplicates against a plain grouping of the texts. All texts are made up for the tests."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventstar.llm import exact

SCHEMA = "doc_id long, text string, row string, digest int, kept map<string,int>"
TEXTS = [None, "", " ", "a", "A", "É", "é", "İx", "ẞ", "Straße", "STRASSE", "x" * 2_000_000, "X" * 2_000_000]


@pytest.fixture(scope="module")
def rows():
    """Unique texts, copies in other case, a text that a third of all rows have, repeated rows and rows without id."""
    texts = TEXTS + [f"text {k}" for k in range(60)] + ["Most Frequent"] * 20 + ["most frequent"] * 20 + ["text 5", "TEXT 5"]
    found = [(k, t, "r", 1, {"a": 1}) for k, t in enumerate(texts)]
    return found + [found[-1], (None, "text 7", "r", 1, None), (None, "nobody", "r", 1, None), (None, "nobody", "r", 1, None)]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("per_block, most", [(2048, 32_768), (1, 7), (1000, 1)])
def test_copies_equal_a_plain_grouping(spark, rows, per_block, most, monkeypatch):
    monkeypatch.setattr(exact, "TEXTS_PER_BLOCK", per_block)
    monkeypatch.setattr(exact, "MOST_BLOCKS", most)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    want = []
    for doc_id, text, *_ in rows:
        own = groups[lowered(text)]
        keep = max((i for i in own if i is not None), default=None)
        want.append((doc_id, keep, len(own), doc_id == keep))
    out = exact.find_copies(docs)
    assert out.columns == ["doc_id", "text", "row", "digest", "text_sha256", "keep_id", "group_size", "kept"]
    got = [tuple(r) for r in out.select("doc_id", "keep_id", "group_size", "kept").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact.drop_copies(docs).columns == docs.columns


def test_a_filter_without_room_changes_nothing(spark, monkeypatch):
    """With so few cells that all are set twice, every text takes the way of the possible copies."""
    monkeypatch.setattr(exact, "BLOCK_CELLS", 2)
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), F.col("id") % 40).alias("text"))
    assert {r.doc_id for r in exact.drop_copies(docs).collect()} == set(range(10, 50))


def test_no_python_and_no_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = exact.find_copies(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert exact.find_copies(docs.limit(0)).count() == 0
