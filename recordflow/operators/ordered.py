"""Ordered computations within a key that stay balanced when one key holds a large share of rows.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task. Here rows are
range-partitioned by (key, order) instead, so a hot key is spread over consecutive partitions in
order, each holding a bounded slice. The next row within a partition's slice of a key comes from
a window over (key, partition); for the last row of each slice, the first row of the key's next
slice comes from a small table with one row per slice, whose window per key spans at most as many
rows as there are partitions. A running maximum works the same way: a window within each slice,
plus the maximum carried over from the key's earlier slices. The sliced rows are checkpointed to
the shared folder once, since they are read twice and must be cut the same way both times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.schema import col
from recordflow.storage import ensure_checkpoint_dir


def _slices(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned by (keys, order) with their partition as ``_slice``, checkpointed."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample of the input, whose order after a shuffle is not fixed, so
    # the slices are cut once and checkpointed: every later use, and any retried task, sees the
    # same slice of every row.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *[col(k) for k in keys], *[col(o) for o in order])
    return ranged.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def _join_slices(local: DataFrame, per_slice: DataFrame, keys: list[str]) -> DataFrame:
    """Add to each row the columns held per key and slice; null keys match each other."""
    other = per_slice.withColumnsRenamed({c: f"_of_{c}" for c in [*keys, "_slice"]})
    same = F.col("_slice") == F.col("_of__slice")
    for k in keys:
        same = same & col(k).eqNullSafe(col(f"_of_{k}"))
    return local.join(other, same, "left")


def next_within_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    take: list[str],
    prefix: str = "next_",
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each row, the ``take`` columns of the next row of its key in ``order`` (null for
    the last row), named ``prefix + column``.

    ``keys`` plus ``order`` must identify a row. ``partitions`` sets how many ranges the rows are
    cut into (default: the session's shuffle partitions).
    """
    key_cols = [col(k) for k in keys]
    order_cols = [col(o) for o in order]
    ranged = _slices(df, keys, order, partitions)
    within = Window.partitionBy(*key_cols, F.col("_slice")).orderBy(*order_cols)
    nexts: list[Column] = [F.lead(col(c)).over(within).alias(prefix + c) for c in take]
    local = ranged.select("*", *nexts, F.lead(F.lit(1)).over(within).isNull().alias("_last"))

    firsts = ranged.groupBy(*key_cols, "_slice").agg(
        F.min_by(F.struct(*[col(c) for c in take]), F.struct(*order_cols)).alias("_first")
    )
    by_slice = Window.partitionBy(*key_cols).orderBy("_slice")
    following = firsts.select(*keys, "_slice", F.lead("_first").over(by_slice).alias("_following"))
    joined = _join_slices(local, following, keys)
    fixed = [
        F.when(F.col("_last"), F.col("_following").getField(c)).otherwise(F.col(prefix + c)).alias(prefix + c)
        for c in take
    ]
    return joined.select(*[col(c) for c in df.columns], *fixed)


def prior_max_within_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    out: str = "prior_max",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows of the same key that come strictly
    before each row in ``order`` (null for a key's first row).

    ``keys`` plus ``order`` must identify a row; ``value`` may be a struct, compared field by
    field. Within a slice the running maximum is a window over (key, slice); each slice then adds
    the maximum of the key's earlier slices, from a table of one row per slice.
    """
    key_cols = [col(k) for k in keys]
    order_cols = [col(o) for o in order]
    ranged = _slices(df.withColumn("_value", value), keys, order, partitions)
    within = (
        Window.partitionBy(*key_cols, F.col("_slice"))
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_local", F.max("_value").over(within))
    per_slice = ranged.groupBy(*key_cols, "_slice").agg(F.max("_value").alias("_slice_max"))
    earlier = Window.partitionBy(*key_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(*keys, "_slice", F.max("_slice_max").over(earlier).alias("_carry"))
    joined = _join_slices(local, carried, keys)
    best = F.when(F.col("_carry").isNull(), F.col("_local")).when(F.col("_local").isNull(), F.col("_carry")).otherwise(
        F.greatest("_local", "_carry")
    )
    return joined.select(*[col(c) for c in df.columns], best.alias(out))


def number_within_key(df: DataFrame, keys: list[str], order: list[str], out: str = "number", partitions: int | None = None) -> DataFrame:
    """Add ``out``: each row's 1-based place among the rows of its key in ``order``.

    Rows are numbered within slices, and each slice adds the number of the key's rows in earlier ones.
    Rows tied on every ordering column are numbered in any order.
    """
    key_cols = [col(k) for k in keys]
    ranged = _slices(df, keys, order, partitions)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*key_cols, F.col("_slice")).orderBy(*[col(o) for o in order])))
    per_slice = ranged.groupBy(*key_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*key_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counted = per_slice.select(*keys, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return _join_slices(local, counted, keys).select(*[col(c) for c in df.columns], (F.col("_before") + F.col("_local")).alias(out))
