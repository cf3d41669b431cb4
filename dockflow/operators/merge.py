"""Keyed merges (upserts), last-write-wins and id assignment.

Parquet has no in-place UPDATE, so a merge computes the table afterwards as
a DataFrame and the sink rewrites only what it touched.  Every merge tests a
match flag rather than ``coalesce(new, old)``, because an update overwrites
with NULL too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import checkpoint_dir


def latest_per_key(df: DataFrame, keys, order, columns) -> DataFrame:
    """Last write wins: per key, the row that is greatest by the ``order``
    columns (the state a sequence of overwrites in that order leaves).

    Written as an aggregate over a struct led by the order columns rather
    than a window: the aggregate runs partially before the shuffle, so a key
    holding a large share of the rows never lands whole in one task.
    ``order`` must be unique per key (e.g. a time and an id).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def changed(old_cols, new_cols) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    tests = [~o.eqNullSafe(n) for o, n in zip(old_cols, new_cols)]
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def upsert(target: DataFrame, updates: DataFrame, keys, update_columns,
           keep_columns=(), now: Column | None = None,
           created_col: str | None = None, updated_col: str | None = None,
           compare_columns=None) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``keys``.

    New keys take the update row.  Matched keys take ``update_columns`` from
    the update, NULLs included, and keep ``keep_columns`` (and every other
    target column).  Unmatched target rows stay as they are; nothing is
    deleted.  With audit columns, new rows get ``created = updated = now``;
    matched rows keep ``created`` and move ``updated`` to ``now`` only when
    an update column changed (NULL equal to NULL), so merging the same
    updates twice changes nothing.  ``compare_columns`` (default: the
    update columns) are the ones whose change moves ``updated``.

    Output columns are the target's, in the target's order.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = target.columns
    audit = {c for c in (created_col, updated_col) if c}
    t = target.select(*[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_t"))
    u_cols = [c for c in updates.columns if c in cols]
    u = updates.select(*[F.col(c).alias(f"n_{c}") for c in u_cols], F.lit(True).alias("_in_u"))
    cond = reduce(lambda a, b: a & b, [t[f"o_{k}"] == u[f"n_{k}"] for k in keys])
    j = t.join(u, cond, "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_u = F.col("_in_u").isNotNull()
    upd = [c for c in update_columns if c not in keys]
    cmp = upd if compare_columns is None else [c for c in compare_columns if c not in keys]
    diff = changed([F.col(f"o_{c}") for c in cmp], [F.col(f"n_{c}") for c in cmp])
    out = []
    for c in cols:
        o, n = F.col(f"o_{c}"), (F.col(f"n_{c}") if c in u_cols else F.lit(None))
        if c in keys:
            expr = F.when(in_t, o).otherwise(n)
        elif c == created_col:
            expr = F.when(in_t, o).otherwise(now)
        elif c == updated_col:
            expr = F.when(~in_t, now).when(in_u & diff, now).otherwise(o)
        elif c in keep_columns:
            expr = F.when(in_t, o).otherwise(n)
        elif c in upd:
            expr = F.when(in_u, n).otherwise(o)
        else:
            expr = F.when(in_t, o).otherwise(n)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def update_only(target: DataFrame, corrections: DataFrame, keys, columns,
                now: Column | None = None, updated_col: str | None = None) -> DataFrame:
    """Overwrite ``columns`` of target rows that have a correction; never
    insert.  ``corrections`` must be unique on ``keys``.  The row count of
    the target is unchanged."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    c = corrections.select(*keys, *[F.col(x).alias(f"n_{x}") for x in columns],
                           F.lit(True).alias("_fix"))
    j = target.join(c, keys, "left")
    hit = F.col("_fix").isNotNull()
    out = []
    for name in target.columns:
        if name in columns:
            out.append(F.when(hit, F.col(f"n_{name}")).otherwise(F.col(name))
                       .cast(target.schema[name].dataType).alias(name))
        elif name == updated_col:
            out.append(F.when(hit, now).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return j.select(*out)


def assign_ids(rows: DataFrame, base_id: int, group_col: str, position_col: str,
               first_group: int, stride: int) -> DataFrame:
    """Unique increasing ids without a global sort or a single-task ranking.

    Each group (a poll) owns a block of ``stride`` ids,
    ``base_id + (group - first_group) * stride + position + 1``, where
    ``stride`` exceeds every position.  Ids never collide across groups,
    grow with position inside a group, all exceed ``base_id`` and may leave
    gaps.  The three scalars come from small aggregates; the rows themselves
    are numbered where they are, with no shuffle.
    """
    offset = (F.col(group_col) - F.lit(int(first_group))) * F.lit(int(stride))
    return rows.withColumn("id", F.lit(int(base_id)) + offset + F.col(position_col).cast("long") + 1)


def number_rows(rows: DataFrame, column: str, above: int, order=()) -> DataFrame:
    """Add ``column``: ids above ``above``, growing in ``order`` where given.

    No task sees all rows: each partition counts its own, and owns a block of
    ids.  Ids may leave gaps.  The rows are checkpointed, so that a lost
    executor cannot number them anew.
    """
    checkpoint_dir(rows.sparkSession)
    place = F.monotonically_increasing_id()  # partition number above the lower 33 bits, row number in them
    rows = (rows.orderBy(*order) if order else rows).select(
        "*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND((1 << 33) - 1).alias("_row")).checkpoint()
    stride = (rows.agg(F.max("_row")).first()[0] or 0) + 1
    return assign_ids(rows, above, "_part", "_row", 0, stride).withColumnRenamed("id", column).drop("_part", "_row")
