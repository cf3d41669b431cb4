"""Structured Streaming versions of the incremental jobs.

Each stream keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point.  Sinks are written with ``foreachBatch`` in a
way that is safe when Spark replays a micro-batch after a failure: appends
are keyed (nothing is added twice) and merges write absolute values.
"""
