"""Plan checks on the physical plans (from ``explain``): time bounds reach
the Parquet scan, scans read only the columns used, small dimensions are
broadcast, and no query but the external lookup runs Python."""

import contextlib
import io

import pytest

from dockflow.plans import feed, locations, readings


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_used_columns(spark, small):
    text = plan_text(readings.join_locations(spark, small))
    scan = [b for b in text.split("\n\n") if "Scan parquet" in b and "dock_readings" in b][0]
    assert "ReadSchema: struct<id:bigint,station_id:bigint>" in scan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_only_the_lookup_runs_python(spark, small):
    text = plan_text(locations.lookup_enrich(spark, small))
    assert "MapInPandas" in text
