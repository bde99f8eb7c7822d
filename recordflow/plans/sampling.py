"""A reproducible random sample of each team's records, for review by hand."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import udx
from recordflow.plans.tables import typed_roster
from recordflow.schema import CHARACTER_COLUMNS, col


class SmallestPerKey(udx.PartitionFn):
    """The ``k`` rows of each key that come first by ``order``, emitted when the partition ends.

    Rows that come later than ``k`` others of their key are dropped as they arrive. When more than
    ``limit`` rows are held, because there are very many keys, they are emitted early.
    """

    def __init__(self, key: str, order: list[str], k: int, limit: int = 500_000):
        self.key, self.order, self.k, self.limit = key, order, k, limit

    def start(self) -> None:
        self.held = None

    def process(self, batch: pd.DataFrame) -> pd.DataFrame | None:
        rows = batch if self.held is None else pd.concat([self.held, batch], ignore_index=True)
        self.held = rows.sort_values(self.order, kind="stable").groupby(self.key, dropna=False, sort=False).head(self.k)
        if len(self.held) > self.limit:
            return self.finish()
        return None

    def finish(self) -> pd.DataFrame | None:
        rows, self.held = self.held, None
        return rows


def sample_per_key(df: DataFrame, key: str, k: int, seed: int = 0) -> DataFrame:
    """Draw ``k`` rows of each key at random without replacement, or all if it has fewer; with the
    number of the key's rows as ``n_records``.

    Every row draws a waiting time and the first ``k`` of a key are taken. The times come from a hash of
    the seed and the row's values, so the same rows give the same sample however they are ordered or
    dealt out. Equal rows are counted first; the time of the first of m of them is that of one row
    divided by m, and each later one adds the next such wait, which gives each the same chance as
    if it had drawn alone. No more than ``k`` rows of a key leave a task.
    """
    names = df.columns
    counted = df.groupBy(*[col(c) for c in names]).agg(F.count(F.lit(1)).alias("_copies"))
    uniform = lambda i: (F.pmod(F.xxhash64(F.lit(seed), i, *[col(c) for c in names]), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    wait = lambda i: -F.log(uniform(i)) / (F.col("_copies") - i)
    first = F.lit(0).cast("long")
    until = lambda i: F.aggregate(F.sequence(first, i), F.lit(0.0), lambda total, j: total + wait(j))
    times = F.transform(F.sequence(first, F.least("_copies", F.lit(k)) - 1), until)
    drawn = counted.select(*[col(c) for c in names], F.explode(times).alias("_time"))

    earliest = udx.udf_map_partitions(drawn, lambda: SmallestPerKey(key, ["_time"], k), drawn.schema)
    place = F.row_number().over(Window.partitionBy(col(key)).orderBy("_time", *[col(c) for c in names]))
    sizes = counted.groupBy(col(key).alias("_key")).agg(F.sum("_copies").alias("n_records"))
    taken = earliest.withColumn("_place", place).filter(F.col("_place") <= k)
    return taken.join(sizes, col(key).eqNullSafe(F.col("_key"))).select(*[col(c) for c in names], "n_records")


def team_record_sample(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 0) -> DataFrame:
    """``k`` typed records of every combiner team, drawn at random; the same ones for the same seed.
    Records without a team count as the team 'None'."""
    return sample_per_key(typed_roster(spark, data_dir).select(*CHARACTER_COLUMNS), "combiner", k, seed)
