"""DataFrame operators: numbering with mass copies, latest version, nearest date, as-of."""

import datetime as dt

from pyspark.sql import functions as F

from eventstar.operators import asof, dedup, nearest


def test_numbering_with_mass_copies_matches_plain_row_number(spark):
    rows = [("a", 1)] * 25 + [("a", 0)] * 3 + [("b", 5)] * 2 + [(None, 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    collapsed = dedup.collapse_copies(df)
    from pyspark.sql import Window
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = collapsed.withColumn("_first", F.sum(dedup.COPIES).over(w) - F.col(dedup.COPIES) + 1)
    out = dedup.expand_copies(numbered, "_first", "rn")
    got = sorted((r["g"] or "", r["v"], r["rn"]) for r in out.collect())
    expected = sorted([("a", 0, i) for i in range(1, 4)] + [("a", 1, i) for i in range(4, 29)]
                      + [("b", 5, 1), ("b", 5, 2), ("", 1, 1)])
    assert got == expected


def test_number_duplicates(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("a", 1), ("b", 1)], "g string, v int")
    out = dedup.number_duplicates(df, ["g"], [F.col("v").asc()])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 1), ("a", 1, 2), ("a", 2, 3), ("b", 1, 1)]


def test_busy_groups_are_numbered_like_small_ones(spark, monkeypatch):
    rows = [("a", 1)] * 25 + [("a", 0)] * 3 + [("b", 5)] * 2 + [(None, 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    expected = sorted([("a", 0, i) for i in range(1, 4)] + [("a", 1, i) for i in range(4, 29)]
                      + [("b", 5, 1), ("b", 5, 2), ("", 1, 1)])
    for limit in (0, 2, 100):
        monkeypatch.setattr(dedup, "BUSY_GROUP", limit)
        out = dedup.number_duplicates(df, ["g"], [F.col("v").asc()])
        assert sorted((r["g"] or "", r["v"], r["rn"]) for r in out.collect()) == expected


def test_copies_beyond_one_block(spark, monkeypatch):
    monkeypatch.setattr(dedup, "COPY_BLOCK", 10)
    df = spark.createDataFrame([("a", 25, 4), ("b", 10, 1), ("c", 1, 7)], f"g string, {dedup.COPIES} long, first long")
    got = sorted(tuple(r) for r in dedup.expand_copies(df, "first").collect())
    assert got == [("a", n) for n in range(4, 29)] + [("b", n) for n in range(1, 11)] + [("c", 7)]


def test_latest_per_key_breaks_ties_ascending_nulls_first(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, None), (1, 4, "a"), (2, None, "z"), (None, 1, "n")],
                               "k int, t int, v string")
    got = sorted((r["k"] or 0, r["t"], r["v"]) for r in dedup.latest_per_key(df, ["k"], "t").collect())
    assert got == [(0, 1, "n"), (1, 5, None), (2, None, "z")]


def test_nearest_date_match_equals_join_and_rank(spark):
    left = spark.createDataFrame([("s", dt.date(2020, 1, d), d) for d in (1, 9, 11, 12, 15, 22, 30)],
                                 "k string, d date, tag int")
    right = spark.createDataFrame([("s", dt.date(2020, 1, d), f"e{d}") for d in (10, 10, 13, 20, 21)] +
                                  [("s", dt.date(2020, 1, 13), "a13")], "k string, rd date, id string")
    got = {r["tag"]: (r["match_date"].day, r["id"]) for r in
           nearest.nearest_date_match(left, right, ["k"], "d", "rd", "id").collect()}
    # brute force: every candidate with d <= rd + 1, least gap, later date, smaller id
    expected = {}
    for lr in left.collect():
        cands = [(abs((rr["rd"] - lr["d"]).days), -rr["rd"].toordinal(), rr["id"], rr["rd"].day)
                 for rr in right.collect() if lr["d"] <= rr["rd"] + dt.timedelta(days=1)]
        if cands:
            best = min(cands)
            expected[lr["tag"]] = (best[3], best[2])
    assert got == expected


def test_as_of_lookup(spark):
    versions = spark.createDataFrame([("v", dt.datetime(2020, 1, 1), "old"), ("v", dt.datetime(2020, 2, 1), "new"),
                                      ("v", dt.datetime(2020, 2, 1), "new")], "vk string, ingested_at timestamp, name string")
    rows = spark.createDataFrame([("v", dt.datetime(2019, 12, 1)), ("v", dt.datetime(2020, 1, 15)),
                                  ("v", dt.datetime(2020, 2, 1)), ("w", dt.datetime(2020, 3, 1))],
                                 "key string, at timestamp")
    out = asof.as_of(rows, "key", "at", asof.versions_valid_until(versions, "vk"), "vk")
    got = sorted((r["at"].month, r["key"], r["name"]) for r in out.collect())
    assert got == [(1, "v", "old"), (2, "v", "new"), (3, "w", None), (12, "v", None)]


def test_max_before_each_load(spark):
    df = spark.createDataFrame([(1, 10), (1, 5), (2, 3), (3, 20)], "load int, v int")
    got = {r["load"]: r["prior_max"] for r in asof.max_before_each_load(df, "load", "v").collect()}
    assert got == {1: None, 2: 10, 3: 10}
