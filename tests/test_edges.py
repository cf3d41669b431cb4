"""Edge cases of text folding, numbers, hour lists, storage paths and restarts."""

import pytest
from pyspark.sql import functions as F

from dockflow.functions import payload
from dockflow.functions.text import collation_key
from dockflow.operators import merge, sinks
from dockflow.plans import warehouse
from dockflow.session import checkpoint_dir
from dockflow.sources import tables
from dockflow.streaming import rollup


def test_accents_fold_to_their_letters(spark):
    cases = {"Où": "ou", "ź": "z", "ẾÀ": "ea", "été ": "ete", "Łódź": "lodz", "Straße": "straße", "άλφα Ἀρχή": "αλφα αρχη"}
    df = spark.createDataFrame(list(cases.items()), "a string, b string")
    assert df.where(collation_key(F.col("a")) != F.col("b")).collect() == []


def test_numbers_follow_json(spark):
    texts = {"1.5": True, "-0.2e-3": True, "7": True, "1.5f": False, "NaN": False, "Infinity": False, " 1": False, "01": False, "": False}
    df = spark.createDataFrame([(f'{{"v":"{t}"}}', ok) for t, ok in texts.items()], "j string, ok boolean")
    number = payload.number_at(payload.record(F.col("j"), ["v"]), "v")
    assert df.where(number.isNotNull() != F.col("ok")).collect() == []


def test_rows_are_numbered_in_order_above_the_last_id(spark):
    rows = merge.number_rows(spark.range(1_000).repartition(7), "n", 50, ["id"]).orderBy("id").collect()
    ids = [r.n for r in rows]
    assert ids == sorted(set(ids)) and ids[0] > 50
    assert merge.number_rows(spark.range(0), "n", 50).count() == 0


@pytest.fixture(scope="module")
def stored(spark, small, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.import_tables(spark, small, base)
    return base


def test_streams_read_tables_by_uri(spark, small, stored):
    plain = rollup.stream_rollup_15min(spark, small).count()
    assert plain == rollup.stream_rollup_15min(spark, f"file://{small}").count() > 0
    assert plain == rollup.stream_rollup_15min(spark, f"file://{stored}").count()


def test_ids_stay_distinct_after_a_stopped_ingest(spark, small, tmp_path, monkeypatch):
    base = str(tmp_path)
    warehouse.import_tables(spark, small, base)
    polls = tables.read_table(spark, small, tables.FEED_SNAPSHOTS).dropDuplicates(["snapshot_id"]).orderBy("snapshot_id")
    first, both = polls.limit(2), polls.limit(4)

    append = sinks.append_new

    def append_and_stop(*args, **options):
        append(*args, **options)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "append_new", append_and_stop)
        with pytest.raises(RuntimeError):
            warehouse.run_ingest_station_feed(spark, base, first)
    warehouse.run_ingest_station_feed(spark, base, both)
    new = tables.read_table(spark, base, tables.DOCK_READINGS).where("snapshot_id is not null")
    assert new.count() == new.select("id").distinct().count() > 0


def test_checkpoint_folder_leaves_settings_alone(spark):
    before = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir(spark)
    assert spark.conf.get("spark.checkpoint.dir", None) == before
