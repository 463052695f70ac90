"""The event stream reaches the full-refresh event table, also across stops and restarts."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from builders import event, ms, sources
from support import diff_rows, spark_rows

from eventstar.plans.model import Build
from eventstar.sources.readers import read_source
from eventstar.streaming.events import EventTableStream


def land(spark, source_dir, root, files=6):
    events = read_source(spark, source_dir, "events_raw")
    chunks = (events.select("ingested_at").distinct()
              .withColumn("chunk", F.ntile(files).over(Window.orderBy("ingested_at"))))
    tagged = events.join(chunks, "ingested_at")
    for k in range(1, files + 1):
        tagged.where(F.col("chunk") == k).select(*events.columns).coalesce(1).write.parquet(f"{root}/load-{k:03d}")
    return f"{root}/load-*/*.parquet"


def test_stream_with_restarts_equals_full_refresh(spark, data_dir):
    source = str(data_dir / "sf0.001")
    root = tempfile.mkdtemp(prefix="eventstar-stream-")
    pattern = land(spark, source, f"{root}/landing")
    stream = EventTableStream(spark, f"{root}/stream")
    stream.run_with_restarts(pattern, stops=[0, 2, 3], max_files_per_trigger=1)
    expected = Build.from_dir(spark, source).stg_events
    got = stream.table()
    msg = diff_rows(spark_rows(got), spark_rows(expected))
    assert not msg, msg
    assert got.select("event_id").distinct().count() == got.count()


def test_stream_of_one_file(spark, data_dir):
    from eventstar.streaming.events import source_glob

    source = str(data_dir / "sf0.001")
    stream = EventTableStream(spark, tempfile.mkdtemp(prefix="eventstar-stream-"))
    stream.run(source_glob(source))
    assert not diff_rows(spark_rows(stream.table()), spark_rows(Build.from_dir(spark, source).stg_events))


def test_events_without_a_start_rewrite_only_their_own_bucket(spark):
    first = [event(name=f"Series {k}", description=None)[:4] + (None,) + event()[5:] for k in range(8)] + [event(time=ms("2020-03-01"))]
    stream = EventTableStream(spark, tempfile.mkdtemp(prefix="eventstar-stream-"))
    stream.apply_batch(sources(spark, events=first).events, 0)
    before = set(stream.table().inputFiles())
    stream.apply_batch(sources(spark, events=first[:1]).events, 1)
    after = stream.table()
    assert len(before - set(after.inputFiles())) == 1
    assert not diff_rows(spark_rows(after), spark_rows(Build(sources(spark, events=first + first[:1])).stg_events))


def test_a_batch_is_read_once(spark):
    rows = [event(), event(), event(name=None, description=None)[:4] + (None,) + event()[5:], event(time=ms("2020-03-01"))]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    s = sources(spark, events=rows)
    stream = EventTableStream(spark, tempfile.mkdtemp(prefix="eventstar-stream-"))
    stream.apply_batch(s.events.mapInArrow(counted, s.events.schema), 0)
    assert read.value == len(rows)
    stream.apply_batch(s.events.limit(0), 1)
    assert not diff_rows(spark_rows(stream.table()), spark_rows(Build(s).stg_events))
