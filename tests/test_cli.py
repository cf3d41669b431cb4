"""The command line lists, queries and runs jobs."""

import os

from dockflow.__main__ import main


def test_run_rebuilds_a_warehouse(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    assert main(["run", "rebuild_from_landing", "--source", small, "--base", wh, "--now", "2026-11-08T00:00:00Z"]) == 0
    assert spark.read.parquet(os.path.join(wh, "station_registry.parquet")).count() > 0
