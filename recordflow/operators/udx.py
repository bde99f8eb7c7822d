"""User functions: per row, per row with many outputs, per partition, per group, and mergeable
aggregates. These are the only operators that run Python; all of them move data in Arrow
batches, never row by row through pickling.

* ``udf_map``: one output per input, as a vectorised (Arrow) UDF.
* ``udtf_flat_map``: zero or more outputs per input, per Arrow batch.
* ``udf_map_partitions``: setup, per-partition start, per-batch, per-partition finish and
  teardown hooks. A partition is one task attempt, so hooks run on fresh state and must be
  idempotent under retries.
* ``udf_group_reduce``: records gathered by key (and spread over ``salt`` sub-groups so a hot key
  is reduced by several tasks), reduced per batch and merged per key, one Python call per batch.
* ``udf_group_apply``: a function per key over a lazy iterator of its batches, for logic that
  cannot be merged from partials.
* ``udaf_combine``: a mergeable aggregate with separate input, accumulator and output types. Each
  task keeps a bounded map of per-key accumulators and flushes it when it grows past a limit; only
  accumulators cross the shuffle, and the merge and final extraction run per key.
"""

from collections.abc import Callable, Iterator
from typing import Any, Tuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.schema import as_struct, col


def udf_map(fn: Callable[[pd.Series], pd.Series], return_type) -> Callable:
    """Wrap a vectorised function of pandas Series into a Column function (one output per input)."""
    return F.pandas_udf(fn, returnType=return_type)


def udtf_flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Apply ``fn`` to each batch of rows; it may return any number of rows per input row."""
    out_schema = as_struct(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = fn(batch)
            if result is not None and len(result):
                yield result[out_schema.names]

    return df.mapInPandas(run, out_schema)


class PartitionFn:
    """A per-partition function with lifecycle hooks; override what you need.

    ``setup`` and ``teardown`` bracket one task attempt (teardown runs even on failure);
    ``start`` runs before the first batch and ``finish`` may emit rows after the last one.
    """

    def setup(self) -> None:
        pass

    def start(self) -> None:
        pass

    def process(self, batch: pd.DataFrame) -> pd.DataFrame | None:
        return None

    def finish(self) -> pd.DataFrame | None:
        return None

    def teardown(self) -> None:
        pass


def udf_map_partitions(df: DataFrame, make_fn: Callable[[], PartitionFn], schema) -> DataFrame:
    """Run a fresh ``PartitionFn`` over each partition's batches."""
    out_schema = as_struct(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make_fn()
        fn.setup()
        try:
            fn.start()
            for batch in batches:
                out = fn.process(batch)
                if out is not None and len(out):
                    yield out[out_schema.names]
            out = fn.finish()
            if out is not None and len(out):
                yield out[out_schema.names]
        finally:
            fn.teardown()

    return df.mapInPandas(run, out_schema)


def _same_key(frame: pd.DataFrame, keys: list[str], row: pd.Series) -> pd.Series:
    """Rows of ``frame`` whose key equals ``row``'s key, with null equal to null."""
    same = pd.Series(True, index=frame.index)
    for k in keys:
        v = row[k]
        same &= frame[k].isna() if pd.isna(v) else (frame[k] == v)
    return same


def merge_sorted_runs(
    df: DataFrame,
    keys: list[str],
    merge_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema,
    combine_fn: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Shuffle ``df`` by ``keys`` and call ``merge_fn`` on batches that hold whole keys.

    Rows are sorted by key within each partition, so a key's rows are contiguous; the rows of the
    key that ends a batch are carried into the next one. ``merge_fn`` gets a pandas DataFrame of
    complete keys and returns one output row per key, vectorised (one Python call per batch, not
    per key). ``combine_fn`` merges what is carried into one row of the input's own layout, so a
    key with any number of rows costs each of them once and memory holds one batch.
    """
    out_schema = as_struct(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            tail = _same_key(batch, keys, batch.iloc[-1])
            first_tail = int(tail.to_numpy().argmax())
            carry = combine_fn(batch.iloc[first_tail:])[batch.columns]
            done = batch.iloc[:first_tail]
            if len(done):
                yield merge_fn(done)[out_schema.names]
        if carry is not None and len(carry):
            yield merge_fn(carry)[out_schema.names]

    shuffled = df.repartition(*[col(k) for k in keys]).sortWithinPartitions(*[col(k) for k in keys])
    return shuffled.mapInPandas(run, out_schema)


def udf_group_reduce(
    df: DataFrame,
    keys: list[str],
    reduce_fn: Callable[[pd.DataFrame], pd.DataFrame],
    merge_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema,
    salt: int | None = None,
) -> DataFrame:
    """Gather each key's records and reduce them, vectorised and safe for hot keys.

    Records are shuffled to the task of their key (and of one of ``salt`` sub-groups, drawn at
    random so that even a hot key made of identical records is spread over ``salt`` tasks; by default
    as many as the session has shuffle partitions) and sorted by key there. Spark reruns the whole stage when a task of such a shuffle is retried, so
    the draw never loses or repeats a record.
    ``reduce_fn`` gets batches of those records and returns partial results, one row per key of
    the batch; ``merge_fn`` combines the partials of one key, which may come from several batches
    and sub-groups, and must be associative and commutative. A task sends on one partial per key. Both take and return pandas
    DataFrames whose first columns are the keys, in the layout of ``schema``.
    """
    out_schema = as_struct(schema)
    key_cols = [col(k) for k in keys]
    salt = salt or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if salt > 1:
        spread = (F.rand(seed=7) * F.lit(salt)).cast("int")
        gathered = df.repartition(*key_cols, spread).sortWithinPartitions(*key_cols)
    else:
        gathered = df.repartition(*key_cols).sortWithinPartitions(*key_cols)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if batch.empty:
                continue
            partial = reduce_fn(batch)[out_schema.names]
            if held is not None:
                partial = merge_fn(pd.concat([held, partial], ignore_index=True))[out_schema.names]
            # Records are sorted by key, so only the last key can go on in the next batch.
            last = _same_key(partial, keys, batch.iloc[-1])
            held = partial[last]
            if not last.all():
                yield partial[~last]
        if held is not None:
            yield held

    partial = gathered.mapInPandas(partials, out_schema)
    return merge_sorted_runs(partial, keys, merge_fn, out_schema, merge_fn)


def udf_group_apply(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[tuple, Iterator[pd.DataFrame]], pd.DataFrame],
    schema,
) -> DataFrame:
    """Call ``fn(key, batches)`` once per key with a lazy iterator of the key's rows.

    For logic that cannot be merged from partial results. A key's rows stream through one task in
    batches, so a group need not fit in memory, but it is one task's work, and every key costs a
    Python call: prefer :func:`udf_group_reduce` for many small keys or mergeable results.
    """
    out_schema = as_struct(schema)
    value_cols = [c for c in df.columns if c not in keys]

    def apply_group(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = fn(tuple(key), (b[value_cols] for b in batches))
        if out is not None and len(out):
            yield out[out_schema.names]

    return df.groupBy(*[col(k) for k in keys]).applyInPandas(apply_group, out_schema)


class CombineFn:
    """A mergeable aggregate in vectorised form.

    ``accumulator`` and ``output`` are DDL strings of the accumulator and output columns.
    ``add_input(batch)`` gets a batch with a ``_key`` column and the input columns and returns one
    accumulator row per key present (indexed by ``_key``); ``merge(accs)`` gets accumulator rows
    with a ``_key`` column, possibly several per key, and returns one per key;
    ``extract(accs)`` turns merged accumulators into output columns. Merging must be associative
    and commutative.
    """

    accumulator: str = ""
    output: str = ""

    def add_input(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, accs: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def extract(self, accs: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError


def udaf_combine(df: DataFrame, key: str, inputs: list[str], fn: CombineFn, key_type: str = "string", flush_at: int = 100_000) -> DataFrame:
    """Aggregate ``inputs`` per ``key`` with a ``CombineFn``, combining before the shuffle.

    Output: the key (named as the input key) followed by the ``fn.output`` columns.
    """
    acc_schema = as_struct(f"_key {key_type}, {fn.accumulator}")
    acc_names = acc_schema.names
    out_schema = as_struct(f"{_quote(key)} {key_type}, {fn.output}")

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch.rename(columns={key: "_key"})
            acc = fn.add_input(batch).reset_index()
            held = acc if held is None else fn.merge(pd.concat([held, acc], ignore_index=True)).reset_index()
            if len(held) >= flush_at:
                yield held[acc_names]
                held = None
        if held is not None and len(held):
            yield held[acc_names]

    accs = df.select(col(key), *[col(c) for c in inputs]).mapInPandas(partials, acc_schema)

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        merged = fn.merge(group)
        return fn.extract(merged).reset_index().rename(columns={"_key": key})

    return merge_sorted_runs(accs, ["_key"], finish, out_schema, lambda group: fn.merge(group).reset_index())


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class MeanCombine(CombineFn):
    """The mean of one numeric column: accumulator (total, count), output a double."""

    def __init__(self, value: str, out: str = "mean", count_out: str | None = "n"):
        self.value = value
        self.out = out
        self.count_out = count_out
        self.accumulator = "total double, n bigint"
        self.output = (f"{_quote(count_out)} bigint, " if count_out else "") + f"{_quote(out)} double"

    def add_input(self, batch: pd.DataFrame) -> pd.DataFrame:
        g = batch.groupby("_key", dropna=False, sort=False)
        return pd.DataFrame({"total": g[self.value].sum(min_count=0).astype("float64"), "n": g.size().astype("int64")})

    def merge(self, accs: pd.DataFrame) -> pd.DataFrame:
        g = accs.groupby("_key", dropna=False, sort=False)
        return pd.DataFrame({"total": g["total"].sum().astype("float64"), "n": g["n"].sum().astype("int64")})

    def extract(self, accs: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(index=accs.index)
        if self.count_out:
            out[self.count_out] = accs["n"].astype("int64")
        out[self.out] = accs["total"] / accs["n"]
        return out


__all__ = [
    "CombineFn",
    "MeanCombine",
    "PartitionFn",
    "udaf_combine",
    "udf_group_apply",
    "udf_group_reduce",
    "merge_sorted_runs",
    "udf_map",
    "udf_map_partitions",
    "udtf_flat_map",
]
