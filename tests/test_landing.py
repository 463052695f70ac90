"""Landing of JSON lines: typed rows come back exactly, damaged lines go to the quarantine."""

import json
import os
import tempfile

import pytest

from eventstar.sources.landing import land_sources
from eventstar.sources.readers import read_nested_json
from eventstar.streaming.landing import JsonLandingStream


def test_damaged_lines_are_kept_aside(spark):
    # Made up for the test: two whole events, and lines that are deliberately damaged.
    whole = [{"group_id": 9007199254740993, "name": 'a "b"\n\tc é', "time": 5, "rsvps": [],
              "ingested_at": "2021-02-03T04:05:06.123456Z"},
             {"name": "x", "rsvps": [{"user_id": 1, "when": 2, "guests": 0}, {}]}]
    damaged = [json.dumps(whole[0])[:40], "{", "[1", '{"group_id": "no number"}', "plain words \r",
               json.dumps(whole[1]) * 2, json.dumps(whole[1]) + " more", json.dumps(whole[1]) + "]", json.dumps(whole[1]) + "}",
               json.dumps(whole[1]) + ', "end": {}', json.dumps(whole[1]) + ", {}", "[{}]", "null", "7"]
    root = tempfile.mkdtemp()
    with open(f"{root}/events.json", "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([json.dumps(whole[0], ensure_ascii=False), *damaged, "", json.dumps(whole[1])]))
    landed = land_sources(spark, {"events_raw": f"{root}/events.json"}, f"{root}/landed")["events_raw"]
    first, second = sorted(landed.collect(), key=lambda r: r.name)
    assert (first.group_id, first.name, first.rsvps) == (whole[0]["group_id"], whole[0]["name"], [])
    assert first.ingested_at.microsecond == 123456 and first.ingested_at.hour == 4
    assert [tuple(r) for r in second.rsvps] == [(1, 2, None, 0), (None,) * 4] and second.time is None
    kept = spark.read.option("lineSep", "\n").text(f"{root}/landed/quarantine/events_raw")
    assert sorted(r.value for r in kept.collect()) == sorted(damaged)
    assert read_nested_json(spark, f"{root}/landed/quarantine/events_raw", "events_raw").columns == landed.columns


def test_a_stream_that_stops_anywhere_lands_every_line_once(spark):
    # Made up for the test: three files, the last with a field that no schema declares, each with a damaged line.
    root = tempfile.mkdtemp()
    os.mkdir(f"{root}/in")
    for k in range(3):
        line = {"group_id": k, "rsvps": [{"user_id": k}]} | ({"fee": {"amount": 2**53 + 1, "of": None}, "é": [1.5]} if k == 2 else {})
        with open(f"{root}/in/{k}.json", "w", encoding="utf-8") as out:
            out.write(f'{json.dumps(line)}\n{{"group_id": {k}}} {{}}\n')

    class Stopping(JsonLandingStream):
        def apply_batch(self, batch, batch_id):
            super().apply_batch(batch, batch_id)
            if batch_id == stop:
                raise RuntimeError("stopped after its writes")

    for stop in (0, 1, 2):
        with pytest.raises(Exception, match="stopped after its writes"):
            Stopping(spark, f"{root}/landed", "events_raw").run(f"{root}/in", 1)
    stream = JsonLandingStream(spark, f"{root}/landed", "events_raw")
    stream.run(f"{root}/in", 1)
    found = sorted((r.group_id, r.rsvps[0].user_id, r.other_fields) for r in stream.table().collect())
    assert found == [(0, 0, None), (1, 1, None), (2, 2, '{"fee":{"amount":9007199254740993,"of":null},"é":[1.5]}')]
    assert sorted(r.value for r in stream.quarantine().collect()) == [f'{{"group_id": {k}}} {{}}' for k in range(3)]
    assert JsonLandingStream(spark, f"{root}/none", "groups_raw").table().isEmpty()
