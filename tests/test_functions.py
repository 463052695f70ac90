"""Hand-computed cases for the Column helpers."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventstar.functions import dates, flags, keys, text


def one(spark, expr, data=None, schema="x string"):
    df = spark.createDataFrame(data or [(None,)], schema)
    return df.select(expr.alias("v")).collect()[0]["v"]


def test_epoch_truncates_milliseconds(spark):
    df = spark.createDataFrame([(1999,), (-1500,), (None,)], "ms long")
    out = df.select(dates.epoch_to_timestamp("ms").alias("t"), dates.ms_to_seconds("ms").alias("s"),
                    dates.epoch_to_text("ms").alias("txt")).collect()
    assert [r["s"] for r in out] == [1, -1, None]
    assert [r["txt"] for r in out] == ["1970-01-01 00:00:01", "1969-12-31 23:59:59", None]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    expected = hashlib.md5(f"a-{keys.KEY_NULL}-3".encode()).hexdigest()
    got = one(spark, keys.surrogate_key(F.lit("a"), F.lit(None).cast("string"), F.lit(3)))
    assert got == expected
    assert one(spark, keys.surrogate_key(F.lit("u"), F.lit("e"))) != one(spark, keys.surrogate_key(F.lit("e"), F.lit("u")))


def test_sanitize_identifier(spark):
    assert one(spark, keys.sanitize_identifier(F.lit("a-b c_9"))) == "a_b_c_9"


def test_tags(spark):
    assert one(spark, text.tags_to_space(F.lit("a<b>c<>d"))) == "a c<>d"
    assert one(spark, text.delete_tags(F.lit("a<b>c<>d"))) == "acd"
    assert one(spark, text.delete_tags(F.lit("1 < 2"))) == "1 < 2"


def test_entities_decode_in_sequence(spark):
    assert one(spark, text.decode_entities(F.lit("&amp;lt; &amp;nbsp; &#39;"))) == "< &nbsp; &#39;"


def test_paragraphs_and_cleaning(spark):
    raw = "a\n\n b \na"
    assert one(spark, text.dedupe_paragraphs(F.lit(raw))) == "a¶b"
    # collapsing white space first removes every line feed, so nothing is left to dedupe
    assert one(spark, text.clean_description(F.lit(raw))) == "a b a"
    assert one(spark, text.dedupe_paragraphs(F.lit("\n\n"))) == ""
    assert one(spark, text.dedupe_paragraphs(F.lit(None).cast("string"))) is None
    # tabs and carriage returns survive paragraph trimming; only U+0020 is trimmed
    assert one(spark, text.dedupe_paragraphs(F.lit("\tx \r\n x"))) == "\tx \r¶x"


def test_clean_keeps_no_break_space(spark):
    assert one(spark, text.clean_description(F.lit("<p>a&nbsp;  </p>\x0b"))) == "a  "


def test_guarded_percent(spark):
    df = spark.createDataFrame([(23, 80), (4, 3), (5, 0), (5, -1), (5, None)], "n long, d int")
    got = [r[0] for r in df.select(dates.guarded_percent("n", "d")).collect()]
    assert got == [28.7, 133.3, None, None, None]


def test_lead_time_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(9,), (-9,), (90,), (None,)], "m long")
    got = df.select(dates.round_decimal("m", 60), dates.round_decimal("m", 1440)).collect()
    assert [tuple(r) for r in got] == [(0.2, 0.0), (-0.2, -0.0), (1.5, 0.1), (None, None)]


def test_elapsed_days_truncate(spark):
    df = spark.createDataFrame([("2020-01-01 23:00:00", "2020-01-02 01:00:00")], "a string, b string")
    df = df.select(F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
    r = df.select(dates.elapsed("DAY", "a", "b"), dates.calendar_day_gap(F.to_date("a"), F.to_date("b"))).collect()[0]
    assert tuple(r) == (0, 1)


@pytest.mark.parametrize("members,label", [(50, "Small"), (51, "Medium"), (100, "Medium"), (101, "Large"),
                                           (None, "Small")])
def test_bucketize(spark, members, label):
    band = flags.bucketize(F.lit(members).cast("long"), [(">", 100, "Large"), (">", 50, "Medium")], "Small")
    assert one(spark, band) == label


def test_equals_flag_is_exact(spark):
    df = spark.createDataFrame([("past",), ("Past",), (" past",), (None,)], "s string")
    assert [r[0] for r in df.select(flags.equals_flag("s", "past")).collect()] == [True, False, False, False]
