"""Feed queries against their SQL statements, plus the laws of the id
assignment, the JSON round trip and the audit times."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from dockflow.plans import feed

CASES = {
    "read_station_feed": feed.read_station_feed,
    "json_documents": feed.json_documents,
    "explode_station_list": feed.explode_station_list,
    "project_stations": feed.project_stations,
    "project_docks": feed.project_docks,
    "enforce_schema": feed.enforce_schema,
    "ingest_station_feed": feed.ingest_station_feed,
    "archive_raw": feed.archive_raw,
    "latest_snapshot_id": feed.latest_snapshot_id,
    "replay_feed_archive": feed.replay_feed_archive,
    "upsert_stations": feed.upsert_stations,
    "audit_timestamps": feed.audit_timestamps,
}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_ids_are_unique_increasing_and_new(spark, request, folder):
    base = request.getfixturevalue(folder)
    ids = feed.append_with_ids(spark, base)
    stored_max = spark.read.parquet(f"{base}/dock_readings.parquet").agg(F.max("id")).first()[0]
    rows = ids.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert all(r.id > stored_max for r in rows)
    by_poll = {}
    for r in sorted(rows, key=lambda r: (r.snapshot_id, r.position)):
        by_poll.setdefault(r.snapshot_id, []).append(r.id)
    assert all(a < b for v in by_poll.values() for a, b in zip(v, v[1:]))
    assert len(rows) == feed.explode_station_list(spark, base).where("station_id IS NOT NULL").count()


def test_reencoding_keeps_the_value(spark, odd):
    for row in feed.reencoded_documents(spark, odd).collect():
        assert json.loads(row.reencoded) == json.loads(row.data)


def test_audit_times_move_only_on_change(spark, small):
    now = "2030-01-01T00:00:00+00:00"
    out = {r.id: r for r in feed.audit_timestamps(spark, small, now=now).collect()}
    registry = {r.id: r for r in spark.read.parquet(f"{small}/station_registry.parquet").collect()}
    merged = {r.id: r for r in feed.upsert_stations(spark, small).collect()}
    cols = feed.ATTRIBUTES
    for sid, row in out.items():
        if sid not in registry:
            assert row.created_at == row.updated_at
            assert row.created_at.year == 2030 or row.created_at.year == 2029
            continue
        old = registry[sid]
        assert row.created_at == old.created_at
        same = all(getattr(old, c) == getattr(merged[sid], c) for c in cols)
        if same:
            assert row.updated_at == old.updated_at
        else:
            assert row.updated_at != old.updated_at


def test_landed_files_become_polls_once(spark, tmp_path):
    from dockflow.sources import feed as source
    # Two made-up feed files in a landing folder.
    landing = tmp_path / "landing"
    landing.mkdir()
    docs = [{"executionTime": "2026-11-01 01:00:00 AM",
             "stationBeanList": [{"id": 7, "stationName": "A", "availableBikes": 3, "availableDocks": 4}]},
            {"executionTime": "2026-11-01 01:05:00 AM",
             "stationBeanList": [{"id": 7, "stationName": "A", "availableBikes": 2, "availableDocks": 5},
                                 {"id": 8, "stationName": "B", "availableBikes": 9, "availableDocks": 0}]}]
    for i, d in enumerate(docs):
        (landing / f"stations-{i}.json").write_text(json.dumps(d))
    landed = source.read_landed_feed(spark, str(landing))
    polls = source.register_polls(landed, None)
    got = sorted((r.snapshot_id, json.loads(r.data)["executionTime"]) for r in polls.collect())
    assert [g[0] for g in got] == [1, 2]
    rows, rejected = feed.feed_readings(polls)
    assert rows.count() == 3 and rejected.count() == 0
    again = source.register_polls(landed, polls)
    assert again.count() == 0


def test_documents_must_be_exactly_one_json_value(spark):
    from dockflow.functions import payload as J
    # Made-up broken documents next to valid ones.
    docs = {'{"a": 1}': True, '  {"a": 1}  ': True, "null": True, "[1, 2]": True,
            '{"a": 1} x': False, '{"a": 1}{"b": 2}': False, '{"a": 1': False, "": False,
            "   ": False, "1, 2": False, '{"a": 1}] x': False, '{"a": 1}]': False,
            '{"a": 1, "a": 2}': True, "{'a': 1}": False, '{"a": NaN}': False}
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = {r.d: r.ok for r in df.select("d", J.is_json(F.col("d")).alias("ok")).collect()}
    assert got == docs


LARGE_POLL = """
from pyspark.sql import functions as F
from dockflow.plans import feed
from dockflow.session import build_session

spark = build_session("local[1]", extra_conf={"spark.ui.enabled": "false"})
station = F.concat(F.lit('{"id":7,"stationName":"' + "x" * 970), F.col("id"), F.lit('","id":8}'))
text = F.concat(F.lit('{"stationBeanList":['), F.repeat(F.concat(station, F.lit(",")), F.lit(139_999)), station,
                F.lit("]}"))
polls = spark.range(1).select(F.lit(1).cast("long").alias("snapshot_id"), F.lit("f").alias("file_name"),
                              F.timestamp_seconds(F.lit(0)).alias("fetched_at"), text.alias("data"))
print("stations:", feed.feed_readings(polls)[0].where("station_id = 8").count())
"""


def test_a_very_large_poll_keeps_all_its_stations():
    # A made-up poll of 140 MB, in a session of its own with the memory that it needs.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": "--driver-memory 4g pyspark-shell"}
    for name in ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET"):
        env.pop(name, None)
    done = subprocess.run([sys.executable, "-c", LARGE_POLL], env=env, capture_output=True, text=True, timeout=300)
    assert "stations: 140000" in done.stdout, done.stderr[-2000:]


def test_documents_are_parsed_once_and_not_shuffled(spark, small):
    plan = feed.ingest_station_feed(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "from_json(ArrayType" in line]) == 1
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "data#" in line]
