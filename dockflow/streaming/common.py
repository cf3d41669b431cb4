"""Stream sources and scratch locations shared by the streaming jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import checkpoint_dir
from dockflow.sources import tables


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of stored table ``name`` as they appear.

    A table stored as a folder is streamed directly; a table stored as a
    single file is streamed from its folder, filtered to that file name.
    """
    path = tables.table_path(base, name)
    table = tables.read_table(spark, base, name)
    # Spark lists the files, so any storage it can read will do.
    single_file = [os.path.basename(f) for f in table.inputFiles()] == [os.path.basename(path)]
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if single_file:
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def scratch(spark: SparkSession, label: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` stream to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
