"""The "now" a job runs at.

Every job that reads the clock takes ``now`` as an argument.  When a caller
leaves it out, the job runs at the present of its own data (the latest
instant of a named table column), which makes replays reproducible.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from dockflow.sources.tables import latest_instant, read_table


def resolve_now(spark: SparkSession, base: str, now, table: str, column: str):
    """``now`` as given, else the latest ``column`` of ``table`` (epoch micros)."""
    if now is not None:
        return now
    micros = latest_instant(read_table(spark, base, table), column)
    if micros is None:
        raise ValueError(f"{table} is empty; pass now explicitly")
    return int(micros)
