"""Grouping and aggregation.

Counting, summing and the approximate aggregates use Spark's built-in aggregates, which combine
partially on each task before the shuffle: a key holding a third of all rows still ships one small
partial per task. Gathering (``group_by_key``, ``group_rows``) keeps whole groups in one array by
definition; it suits groups of bounded size, and its partial aggregation still spreads the work of
building a hot group's array over the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.schema import col


def _c(c) -> Column:
    return col(c) if isinstance(c, str) else c


def group_by_key(df: DataFrame, key, value, sort: bool = True, out: str = "values") -> DataFrame:
    """All values of each key in one array (null values kept), sorted when ``sort`` is true."""
    # collect_list skips nulls; wrapping each value in a struct keeps them.
    gathered = F.collect_list(F.struct(_c(value).alias("v")))
    if sort:
        gathered = F.array_sort(gathered)
    return df.groupBy(_c(key).alias("key")).agg(F.transform(gathered, lambda s: s["v"]).alias(out))


def count_per_key(df: DataFrame, key, label: str | None = None, key_name: str = "key") -> DataFrame:
    """Rows per key as ``n``; with ``label``, also a text ``label`` of the form ``'<label><n>'``."""
    counted = df.groupBy(_c(key).alias(key_name)).agg(F.count(F.lit(1)).alias("n"))
    if label is not None:
        counted = counted.withColumn("label", F.concat(F.lit(label), F.col("n").cast("string")))
    return counted


def group_rows(df: DataFrame, keys: list[str], key_field: str | None = None, value_field: str = "rows", sort: bool = True) -> DataFrame:
    """Group by fields into the key (a struct named ``key_field``, or the fields themselves) and
    the list of whole rows as structs, sorted by all fields in order when ``sort`` is true."""
    rows = F.collect_list(F.struct(*[col(c) for c in df.columns]))
    if sort:
        rows = F.array_sort(rows)
    if key_field is None:
        return df.groupBy(*[col(k) for k in keys]).agg(rows.alias(value_field))
    return df.groupBy(F.struct(*[col(k) for k in keys]).alias(key_field)).agg(rows.alias(value_field))


def aggregate_fields(df: DataFrame, keys: list, aggregates: dict[str, Column]) -> DataFrame:
    """Per group of ``keys``, each output name gets its aggregate Column, e.g.
    ``{"n": F.count("name"), "total": F.sum("episode")}``."""
    return df.groupBy(*[_c(k) for k in keys]).agg(*[agg.alias(name) for name, agg in aggregates.items()])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the newest row of each key: greatest ``order`` columns, compared left to right.

    Written as an aggregate (``max_by`` over a struct of the ordering columns), so it combines
    partially before the shuffle and a hot key costs one small partial per task. Rows tied on every
    ordering column must be identical for the choice to be deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    value = F.struct(*[col(c) for c in rest])
    ordering = F.struct(*[col(c) for c in order])
    picked = df.groupBy(*[col(k) for k in keys]).agg(F.max_by(value, ordering).alias("_row"))
    # Keys come straight from the grouping, so the result keeps the aggregate's partitioning by
    # key and a later join or aggregation on the key needs no further shuffle.
    return picked.select(*[col(c) if c in keys else F.col("_row").getField(c).alias(c) for c in df.columns])


def approx_distinct(df: DataFrame, keys: list, value, lg_k: int = 12, out: str = "approx_distinct") -> DataFrame:
    """Distinct count per group by an HLL sketch of ``2**lg_k`` cells, exact for a few values and
    within about 2 % for many at the default size."""
    sketch = F.hll_sketch_agg(_c(value), lg_k)
    return df.groupBy(*[_c(k) for k in keys]).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(out))


def approx_quantiles(df: DataFrame, keys: list, value, probabilities: list[float], names: list[str], accuracy: int = 10000) -> DataFrame:
    """Quantiles per group by a mergeable quantile sketch; each estimate is a value of the group
    whose rank lies within ``n / accuracy`` of the exact quantile's rank."""
    q = F.percentile_approx(_c(value), probabilities, accuracy)
    grouped = df.groupBy(*[_c(k) for k in keys]).agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return grouped.select(
        *[c for c in grouped.columns if c not in ("_q",)],
        *[F.get(F.col("_q"), i).alias(name) for i, name in enumerate(names)],
    )
