"""What tables take up: compression, and how wide answers are while they are shuffled."""

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import HOUR_MS, event, ms, rsvp, sources, user
from eventstar.functions.keys import pack_keys, unpack_keys
from eventstar.plans.model import Build
from eventstar.plans.runner import keyed_tables, table_drift
from eventstar.session import configure
from eventstar.sources.sinks import overwrite_table, scratch_folder, set_aside, write_partitioned


def _codecs(folder):
    found = [pq.ParquetFile(f).metadata for f in folder.rglob("*.parquet")]
    return {m.row_group(0).column(0).compression for m in found if m.num_row_groups}  # a file without rows has none


def test_tables_are_compressed_with_zstd(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    overwrite_table(df, str(tmp_path / "whole"))
    write_partitioned(df, str(tmp_path / "parts"), ["k"])
    assert _codecs(tmp_path / "whole") == _codecs(tmp_path / "parts") == {"ZSTD"}


def test_set_aside_keeps_rows_and_schema(spark):
    df = spark.createDataFrame([(1, ["a"]), (1, ["a"]), (None, None)], "k int, v array<string>")
    back = set_aside(df)
    assert back.schema == df.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    assert set_aside(df.where("k = 7")).count() == 0


def test_keys_are_shuffled_as_bytes_and_come_back_as_they_were(spark):
    keys = ["00ff" * 8, "ABCD", "abc", "no hex", "", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    packed = pack_keys(df, ["k"])
    assert [r._k_bytes for r in packed.collect()] == [bytearray.fromhex("00ff" * 8), None, None, None, b"", None]
    assert [r.k for r in unpack_keys(packed, ["k"]).collect()] == keys


def test_scratch_tables_go_with_their_folder(spark):
    with scratch_folder(spark) as folder:
        back = set_aside(spark.range(3), folder)
        path = Path(folder.removeprefix("file:"))
        assert back.count() == 3 and path.is_dir()
    assert not path.exists()


def test_answers_get_their_keys_after_the_member_join(spark):
    answered = ms("2020-01-09 12:00")
    build = Build(sources(spark, events=[event(rsvps=[rsvp(1, answered), rsvp(1, answered + HOUR_MS, "no")]), event(name="B", rsvps=[])],
                          users=[user(1)]))
    assert not {c for c in build.member_answers.columns if c.endswith("_sk")}
    row, = build.int_event_rsvps.collect()
    assert (row.response, row.user_city, row.is_not_attending, row.event_sk) == ("no", "City", True, row.event_id)


def test_drift_is_counted_after_one_shuffle_by_key(spark):
    full = spark.createDataFrame([("a", 1), ("b", 2), ("c", None), (None, 4)], "k string, v int")
    loaded = spark.createDataFrame([("a", 1), ("b", 3), ("d", 1), (None, 4)], "k string, v int")
    drift = table_drift("t", full, loaded, "k")
    assert tuple(drift.first()) == ("t", 4, 4, 1, 1, 1)
    assert drift._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_shuffle_files_go_when_their_query_ends(spark, tmp_path):
    def shuffled():
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_\d+", manager.getAllFiles().mkString(" ")))
    configure(spark)
    before = shuffled()
    overwrite_table(spark.range(100, numPartitions=3).groupBy((F.col("id") % 7).alias("k")).count(), str(tmp_path / "t"))
    assert shuffled() <= before
