"""Write steps: reruns change nothing, a backfill equals its hourly runs and
leaves other dates' files untouched, and ingests append each poll once."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from dockflow.plans import recovery
from dockflow.plans import warehouse as WH
from dockflow.sources import tables
from helpers import sql_text


def _fresh(spark, small):
    wh = tempfile.mkdtemp(prefix="dockflow-wh-")
    WH.import_tables(spark, small, wh)
    return wh


def _rows(spark, wh, name, drop=("day", "bucket")):
    df = spark.read.parquet(os.path.join(wh, f"{name}.parquet"))
    rows = [tuple(r) for r in df.drop(*[c for c in drop if c in df.columns]).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                with open(p, "rb") as f:
                    out[os.path.relpath(p, path)] = f.read()
    return out


@pytest.fixture(scope="module")
def hours(spark, small):
    last = spark.read.parquet(f"{small}/availability_15m.parquet").agg(
        F.max(F.unix_seconds("time_interval"))).first()[0]
    last -= last % 3600
    return [last - 3600 * k for k in (3, 2, 1)]


def test_backfill_equals_hourly_runs_and_keeps_other_days(spark, small, hours):
    now = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    a = _fresh(spark, small)
    path = os.path.join(a, "availability_15m.parquet")
    before = _files(path)
    WH.run_backfill_availability(spark, a, now, hours=[h * 1_000_000 for h in hours])
    b = _fresh(spark, small)
    for h in reversed(hours):
        WH.run_backfill_availability(spark, b, now, hours=[h * 1_000_000])
    assert _rows(spark, a, tables.AVAILABILITY) == _rows(spark, b, tables.AVAILABILITY)
    after = _files(path)
    touched = {dt.datetime.fromtimestamp(h, dt.timezone.utc).date().isoformat() for h in hours}
    for name, data in before.items():
        if not any(f"day={d}" in name for d in touched):
            assert after.get(name) == data, name


def test_feed_ingest_appends_each_poll_once(spark, small):
    wh = _fresh(spark, small)
    polls = spark.read.parquet(f"{small}/feed_snapshots.parquet")
    n0 = len(_rows(spark, wh, tables.DOCK_READINGS))
    WH.run_ingest_station_feed(spark, wh, polls)
    n1 = len(_rows(spark, wh, tables.DOCK_READINGS))
    reg1 = _rows(spark, wh, tables.STATION_REGISTRY)
    WH.run_ingest_station_feed(spark, wh, polls)
    assert len(_rows(spark, wh, tables.DOCK_READINGS)) == n1
    assert _rows(spark, wh, tables.STATION_REGISTRY) == reg1
    from dockflow.plans import feed
    assert n1 - n0 == feed.ingest_station_feed(spark, small).count()
    archived = spark.read.parquet(os.path.join(wh, "feed_archive.parquet"))
    assert archived.count() == polls.select("snapshot_id").distinct().count()


def test_location_enrichment_runs_once(spark, small):
    wh = _fresh(spark, small)
    replies = spark.read.parquet(f"{small}/geocode_replies.parquet")
    from dockflow.plans import locations
    expected = locations.enrich_station_locations(spark, small).count()
    n0 = len(_rows(spark, wh, tables.STATION_PLACES))
    WH.run_enrich_station_locations(spark, wh, replies, "2030-01-01T00:00:00")
    n1 = len(_rows(spark, wh, tables.STATION_PLACES))
    WH.run_enrich_station_locations(spark, wh, replies, "2030-01-01T00:00:00")
    assert n1 - n0 == expected
    assert len(_rows(spark, wh, tables.STATION_PLACES)) == n1
    ids = [r[0] for r in _rows(spark, wh, tables.STATION_PLACES)]
    assert len(ids) == len(set(ids))


def test_weather_ingest_and_correction_are_repeatable(spark, small):
    wh = _fresh(spark, small)
    replies = spark.read.parquet(f"{small}/weather_replies.parquet")
    now = "2030-01-01T00:00:00"
    WH.run_ingest_weather(spark, wh, replies, now)
    w1 = _rows(spark, wh, tables.WEATHER_HOURS)
    WH.run_ingest_weather(spark, wh, replies, now)
    assert _rows(spark, wh, tables.WEATHER_HOURS) == w1
    n = len(_rows(spark, wh, tables.AVAILABILITY))
    WH.run_correct_weather(spark, wh, now)
    a1 = _rows(spark, wh, tables.AVAILABILITY)
    assert len(a1) == n
    WH.run_correct_weather(spark, wh, now)
    assert _rows(spark, wh, tables.AVAILABILITY) == a1


def test_geocode_lookups_land_replies_and_locate_stations(spark, small):
    import json as _json
    wh = _fresh(spark, small)
    # A made-up geocoder: every request resolves to one neighbourhood.
    def fetch(key, timeout):
        return _json.dumps({"status": "OK", "results": [{"address_components": [
            {"short_name": "10099", "long_name": "10099", "types": ["postal_code"]},
            {"short_name": "Test Hood", "long_name": "Test Hood", "types": ["neighborhood"]}]}]})
    from dockflow.plans import locations
    before = locations.anti_join_unlocated(spark, wh).count()
    WH.run_geocode_lookups(spark, wh, fetch, "2030-01-01T00:00:00", rate_per_second=0)
    after = locations.anti_join_unlocated(spark, wh).count()
    assert after < before or before == 0
    ids = [r[0] for r in _rows(spark, wh, tables.STATION_PLACES)]
    assert len(ids) == len(set(ids))
    WH.run_geocode_lookups(spark, wh, fetch, "2030-01-02T00:00:00", rate_per_second=0)
    assert locations.anti_join_unlocated(spark, wh).count() == after


def test_weather_lookups_land_and_merge(spark, small):
    import json as _json
    wh = _fresh(spark, small)
    now = dt.datetime(2030, 1, 1, 12, tzinfo=dt.timezone.utc)
    start = int(now.timestamp()) - 3 * 3600
    measures = ("precipIntensity", "temperature", "apparentTemperature", "dewPoint", "humidity", "windSpeed",
                "windGust", "cloudCover", "uvIndex", "visibility", "ozone")

    # A made-up weather service answering three hours for any request.
    def fetch(key, timeout):
        return _json.dumps({"hourly": {"data": [dict({"time": start + 3600 * i, "summary": "Clear",
                                                      "icon": "clear-day"}, **{m: 1.5 for m in measures})
                                                 for i in range(3)]}})
    zips = spark.read.parquet(f"{small}/station_places.parquet").where("zip IS NOT NULL").select("zip").distinct()
    WH.run_weather_lookups(spark, wh, fetch, now, rate_per_second=0)
    w = spark.read.parquet(os.path.join(wh, "weather_hours.parquet"))
    new = w.where(F.col("timestamp") >= F.timestamp_seconds(F.lit(start)))
    assert new.count() <= 3 * zips.count() and new.count() > 0
    assert {r.status for r in new.collect()} == {"observed", "predicted"}


def test_deduped_readings_are_stable_on_rerun(spark, odd):
    from dockflow.plans import readings
    first = tempfile.mkdtemp(prefix="dockflow-dedupe-")
    readings.write_deduped_readings(spark, odd, tables.table_path(first, tables.DOCK_READINGS))
    second = tempfile.mkdtemp(prefix="dockflow-dedupe-")
    readings.write_deduped_readings(spark, first, tables.table_path(second, tables.DOCK_READINGS))
    assert _rows(spark, first, tables.DOCK_READINGS) == _rows(spark, second, tables.DOCK_READINGS)
    ids = [r[0] for r in _rows(spark, first, tables.DOCK_READINGS)]
    assert len(ids) == len(set(ids))
    assert len(ids) == readings.dedupe_readings(spark, odd).count()


def test_replayed_registry_is_a_new_table(spark, small):
    wh = _fresh(spark, small)
    before = _files(os.path.join(wh, "station_registry.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="dockflow-replay-"), "station_registry.parquet")
    WH.write_replayed_registry(spark, wh, out)
    from dockflow.plans import feed
    assert spark.read.parquet(out).count() == feed.replay_feed_archive(spark, small).count()
    assert _files(os.path.join(wh, "station_registry.parquet")) == before


def test_older_polls_ingested_late_do_not_roll_stations_back(spark, small):
    import json as _json
    wh = _fresh(spark, small)
    schema = "snapshot_id long, fetched_at timestamp, file_name string, data string"

    # Made-up polls of one station: the newer poll is ingested first.
    def poll(sid, hour, name):
        doc = {"stationBeanList": [{"id": 900002, "stationName": name, "latitude": 40.7,
                                    "longitude": -73.9, "availableBikes": 1, "availableDocks": 2}]}
        return (sid, dt.datetime(2030, 1, 1, hour, tzinfo=dt.timezone.utc), f"f{sid}", _json.dumps(doc))

    WH.run_ingest_station_feed(spark, wh, spark.createDataFrame([poll(900, 12, "Newer")], schema))
    WH.run_ingest_station_feed(spark, wh, spark.createDataFrame([poll(899, 9, "Older")], schema))
    reg = spark.read.parquet(os.path.join(wh, "station_registry.parquet")).where("id = 900002").collect()
    assert [r.name for r in reg] == ["Newer"]


def test_station_history_is_a_new_table(spark, small, tmp_path):
    from dockflow.plans import feed
    out = str(tmp_path / "station_history.parquet")
    WH.write_station_history(spark, small, out)
    assert spark.read.parquet(out).drop("bucket").exceptAll(feed.station_history(spark, small)).count() == 0
    assert spark.read.parquet(out).count() == feed.station_history(spark, small).count()


def test_each_poll_is_decoded_once_per_run(spark, small):
    wh = _fresh(spark, small)
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    stored = spark.read.parquet(f"{small}/feed_snapshots.parquet")
    polls = stored.withColumn("data", F.udf(counted, "string").asNondeterministic()("data"))
    WH.run_ingest_station_feed(spark, wh, polls)
    assert read.value == 2 * stored.count()  # once to decode it, once to archive it
    archived = spark.read.parquet(os.path.join(wh, "feed_archive.parquet"))
    assert archived.count() == stored.select("snapshot_id").distinct().count()
    quarantine = spark.read.parquet(os.path.join(wh, "quarantine.parquet"))
    from dockflow.plans import feed
    assert quarantine.where("source = 'feed' and reason = 'document'").count() == feed.read_station_feed(spark, small).where("not valid").count()


def test_corrections_read_only_days_with_forecasts(spark, small, hours):
    now = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    first = _fresh(spark, small)
    assert WH._forecast_days(spark, first) is None
    WH.run_correct_weather(spark, first, now)

    def open_days(wh):
        a = spark.read.parquet(os.path.join(wh, "availability_15m.parquet"))
        return sorted(r.day for r in a.where("lower(rtrim(weather_status)) = 'predicted'").select("day").distinct().collect())

    noted = WH._forecast_days(spark, first)
    assert noted == open_days(first)
    WH.run_backfill_availability(spark, first, now, hours=[hours[0] * 1_000_000])
    day = dt.datetime.fromtimestamp(hours[0], dt.timezone.utc).date()
    assert WH._forecast_days(spark, first) == sorted({*noted, day})
    # Forecasts that turn out different later are found as by a job that reads everything.
    weather = os.path.join(first, "weather_hours.parquet")
    changed = spark.read.parquet(weather).withColumn("status", F.lit("observed")).withColumn(
        "temperature", (F.col("temperature") / 2).cast("decimal(5,2)")).checkpoint()
    from dockflow.operators import sinks
    sinks.replace_partitions(changed, weather, "day")
    whole = tempfile.mkdtemp(prefix="dockflow-wh-")
    WH.import_tables(spark, first, whole, [tables.AVAILABILITY, tables.WEATHER_HOURS])
    for wh in (first, whole):
        WH.run_correct_weather(spark, wh, now)
    assert _rows(spark, first, tables.AVAILABILITY) == _rows(spark, whole, tables.AVAILABILITY)
    assert WH._forecast_days(spark, first) == open_days(first)


def test_jobs_can_count_readings_on_the_hour_mark(spark, small):
    now = dt.datetime(2030, 1, 1, 13, 30, tzinfo=dt.timezone.utc)
    mark = dt.datetime(2030, 1, 1, 12, tzinfo=dt.timezone.utc)
    built = {}
    for closed in ("neither", "left"):
        wh = _fresh(spark, small)
        station = spark.read.parquet(f"{small}/station_registry.parquet").where("name is not null").first().id
        schema = spark.read.parquet(os.path.join(wh, "dock_readings.parquet")).drop("day").schema
        row = {"id": 10**9, "station_id": station, "available_bikes": 3, "available_docks": 4,
               "station_status": "In Service", "created_at": mark}
        reading = spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).withColumn("day", F.lit(mark.date()))
        reading.write.mode("append").partitionBy("day").parquet(os.path.join(wh, "dock_readings.parquet"))
        WH.run_build_availability(spark, wh, now, closed=closed)
        built[closed] = spark.read.parquet(os.path.join(wh, "availability_15m.parquet")).where(F.col("time_interval") == mark).count()
    assert built == {"neither": 0, "left": 1}


def test_wider_coordinates_keep_western_stations(spark, small):
    import json as _json
    # A made-up poll of one station at 122 degrees west.
    doc = {"stationBeanList": [{"id": 900003, "stationName": "West", "latitude": 37.7, "longitude": -122.4,
                                "availableBikes": 1, "availableDocks": 2}]}
    at = dt.datetime(2030, 1, 1, 12, 20, tzinfo=dt.timezone.utc)
    polls = spark.createDataFrame([(901, at, "f901", _json.dumps(doc))],
                                  "snapshot_id long, fetched_at timestamp, file_name string, data string")
    kept = {}
    for precision in (10, 11):
        wh = tempfile.mkdtemp(prefix="dockflow-wh-")
        WH.import_tables(spark, small, wh, coordinate_precision=precision)
        WH.run_ingest_station_feed(spark, wh, polls)
        WH.run_build_availability(spark, wh, at + dt.timedelta(hours=1))
        kept[precision] = [str(r.longitude) for name in ("station_registry", "availability_15m")
                           for r in spark.read.parquet(os.path.join(wh, f"{name}.parquet")).where("longitude < -120").collect()
                           if r.asDict().get("id", r.asDict().get("station_id")) == 900003]
    assert kept == {10: [], 11: ["-122.40000000"] * 2}
    from dockflow.plans import feed
    wide = feed.upsert_stations(spark, small, precision=11)
    assert wide.schema["longitude"].dataType.precision == 11
    assert wide.count() >= feed.upsert_stations(spark, small).count()


def _rebuilt_with_sql(base, out):
    """Tables in ``out`` that the statements of the single steps give, one after the other, from landed documents."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    landed = (tables.FEED_SNAPSHOTS, tables.GEOCODE_REPLIES, tables.WEATHER_REPLIES)
    for name in tables.TABLE_NAMES:
        con.execute(f"CREATE TABLE {name} AS FROM read_parquet('{tables.table_path(base, name)}') {'' if name in landed else 'LIMIT 0'}")
    steps = [(tables.STATION_REGISTRY, "upsert_stations", "*"), (tables.STATION_PLACES, "enrich_station_locations", "station_id AS id, *"),
             (tables.WEATHER_HOURS, "ingest_weather", "*"),
             (tables.DOCK_READINGS, "ingest_station_feed", "row_number() OVER (ORDER BY snapshot_id, position) AS id, *")]
    for name, step, columns in steps:
        con.execute(f"CREATE TABLE made AS SELECT {columns} FROM (\n{sql_text(step)}\n)")
        con.execute(f"DROP TABLE {name}")
        con.execute(f"ALTER TABLE made RENAME TO {name}")
    for name in tables.TABLE_NAMES:
        con.execute(f"COPY {name} TO '{tables.table_path(out, name)}' (FORMAT parquet)")


def test_rebuilt_warehouse_is_new_and_can_go_on(spark, small, tmp_path):
    now, wh = dt.datetime(2030, 1, 1), str(tmp_path / "new")
    WH.run_rebuild_from_landing(spark, small, wh, now)
    built = spark.read.parquet(os.path.join(wh, "availability_15m.parquet"))
    wanted = recovery.rebuild_from_landing(spark, small)
    assert sorted(map(str, built.select(wanted.columns).collect())) == sorted(map(str, wanted.collect()))
    readings = _rows(spark, wh, tables.DOCK_READINGS)
    assert len({r[0] for r in readings}) == len(readings) > 0
    with pytest.raises(AnalysisException):
        WH.run_rebuild_from_landing(spark, small, wh, now)
    availability = _rows(spark, wh, tables.AVAILABILITY)
    WH.run_ingest_station_feed(spark, wh, tables.read_table(spark, small, tables.FEED_SNAPSHOTS), now)
    WH.run_backfill_availability(spark, wh, now)
    assert _rows(spark, wh, tables.DOCK_READINGS) == readings and _rows(spark, wh, tables.AVAILABILITY) == availability


def test_rebuild_without_documents(spark, small, tmp_path):
    for name in (tables.FEED_SNAPSHOTS, tables.GEOCODE_REPLIES, tables.WEATHER_REPLIES):
        tables.read_table(spark, small, name).limit(0).write.parquet(tables.table_path(str(tmp_path), name))
    wh, now = str(tmp_path / "new"), dt.datetime(2030, 1, 1)
    WH.run_rebuild_from_landing(spark, str(tmp_path), wh, now)
    assert _rows(spark, wh, tables.AVAILABILITY) == []
    WH.run_ingest_station_feed(spark, wh, tables.read_table(spark, small, tables.FEED_SNAPSHOTS), now)
    assert len(_rows(spark, wh, tables.DOCK_READINGS)) > 0
