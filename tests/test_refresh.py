"""Marts updated by a new load equal marts built in full, and the feed names every row that differs."""

import datetime as dt
import tempfile

import pytest
from builders import SETTINGS
from pyspark.sql import functions as F
from support import diff_rows, spark_rows

from eventstar.plans import refresh
from eventstar.plans.model import Build
from eventstar.sources.readers import Sources


@pytest.mark.parametrize("folder, load_from", [("sf0.001", dt.datetime(2023, 7, 1)), ("odd", dt.datetime(2024, 3, 1))])
def test_updated_marts_equal_a_full_build(spark, data_dir, folder, load_from):
    sources = Sources.read(spark, str(data_dir / folder))
    earlier = Sources(*(x.where(F.col("ingested_at") < F.lit(load_from)) for x in (sources.events, sources.groups, sources.users, sources.venues)))
    root = tempfile.mkdtemp(prefix="eventstar-test-")
    feed = spark_rows(refresh.refresh_marts(spark, sources, root, load_from, SETTINGS))
    before, after, want = Build(earlier, SETTINGS), Build(sources, SETTINGS), []
    for name, table in refresh.mart_tables(spark, root, SETTINGS).items():
        full = after.dataset(name)
        message = diff_rows(spark_rows(table.read().select(*full.columns)), spark_rows(full))
        assert not message, (name, message)
        assert not table.superseded(), name  # the run built the marts itself, so nobody reads what it replaced
        keys = [full.columns.index(k) for k in refresh.MART_KEYS[name]]
        old, new = ({tuple(r[k] for k in keys): r for r in spark_rows(df)} for df in (before.dataset(name), full))
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change = "insert" if key not in old else "delete" if key not in new else "update"
                want.append((name, key[0], key[1] if len(key) > 1 else None, change))
    assert sorted(feed, key=str) == sorted(want, key=str) and {r[3] for r in feed} >= {"insert", "update"}
    assert refresh.refresh_marts(spark, sources, root, load_from, SETTINGS).isEmpty()
