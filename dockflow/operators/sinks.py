"""Writing tables.

Every stored table is a Parquet folder partitioned by one column: facts by
their UTC ``day``, dimensions by a hash ``bucket`` of their id.  Two write
modes cover all jobs:

* :func:`replace_partitions` - dynamic partition overwrite.  Only the
  partitions present in the DataFrame are replaced; every other partition
  keeps its files byte for byte.  The DataFrame may be computed from the
  partitions it replaces: Spark stages the new files and swaps them in at
  job commit, after every task has read its input.
* :func:`append_new` - append only rows whose key is not stored yet, so a
  job that is run again (or restarted after losing executors) adds nothing
  twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from dockflow.functions.time import utc_date

DIMENSION_BUCKETS = 16


def day_of(ts: Column) -> Column:
    return utc_date(ts)


def bucket_of(key: Column, buckets: int = DIMENSION_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_if_present(spark: SparkSession, path: str):
    """The table at ``path``, or None when nothing has been written there
    yet (a missing path, or a folder holding only an empty commit, which has
    no schema to read)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _balanced(df: DataFrame, partition_col: str) -> DataFrame:
    """Few files per partition value, and several tasks for a large one."""
    return df.hint("rebalance", F.col(partition_col)).sortWithinPartitions(partition_col)


def create_table(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a new table; fails if there is one.  An empty table keeps its columns,
    in a partition of its own, so that later jobs can read it."""
    if df.isEmpty():
        nothing = {"date": "1970-01-01", "int": "0"}[dict(df.dtypes)[partition_col]]
        df.drop(partition_col).coalesce(1).write.mode("errorifexists").parquet(f"{path}/{partition_col}={nothing}")
    else:
        _balanced(df, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``."""
    (_balanced(df, partition_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def append_new(spark: SparkSession, df: DataFrame, path: str, keys, partition_col: str,
               scoped: bool = False) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not stored yet; returns
    the rows that were new.

    With ``scoped``, a key can only be stored in the partition its row
    belongs to (the partition value is a function of the key, e.g. the day
    of a reading's time), so only the partitions present in ``df`` are read
    for the check - partition pruning instead of a scan of the whole table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    new = df
    stored = read_if_present(spark, path)
    if stored is not None:
        if scoped:
            values = [r[0] for r in df.select(partition_col).distinct().collect()]
            stored = stored.where(F.col(partition_col).isin(values))
        new = df.join(stored.select(*keys), keys, "left_anti")
        # Appended files must carry the stored column types exactly.
        types = {f.name: f.dataType for f in stored.schema.fields}
        new = new.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                           for c in df.columns])
    _balanced(new, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
    return new


def table_dir(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")
