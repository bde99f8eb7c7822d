"""Frequent items by a mergeable Misra-Gries summary.

Each task summarises its rows in at most ``k`` counters: per Arrow batch the exact counts are
merged into the summary, and when it holds more than ``k`` items the (k+1)-th largest count is
subtracted from all and non-positive ones dropped. A summary of ``n`` rows under-counts any item by
at most ``n / (k + 1)``, and summaries merge by adding counts, so the merged error is at most
``N / (k + 1)`` over all ``N`` rows. Only ``k`` rows per task cross the shuffle, whatever the skew.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.schema import col


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def frequent_items(df: DataFrame, item: str, support: float, k: int = 2000, out_count: str = "approx_count", out_share: str = "share") -> DataFrame:
    """Items holding at least ``support`` of all rows, with under-estimated counts.

    Every item with at least ``support * N`` rows is reported, its count within ``N / (k + 1)``
    below the truth; no item below ``support * N - N / (k + 1)`` is reported. Null items are
    not counted as items but count towards ``N``.
    """
    if k + 1 <= 1 / support:
        raise ValueError("k must exceed 1 / support for the guarantee to hold")
    schema = f"{_q(item)} string, _count bigint, _total boolean"

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[item]
            seen += len(values)
            counts = values.dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            summary = _reduce(summary, k)
        frame = pd.DataFrame({item: summary.index.astype(object), "_count": summary.to_numpy(dtype="int64"), "_total": False})
        total = pd.DataFrame({item: [None], "_count": [seen], "_total": [True]})
        yield pd.concat([frame, total], ignore_index=True)

    sketches = df.select(col(item)).mapInPandas(summarise, schema)
    merged = sketches.groupBy(col(item), F.col("_total")).agg(F.sum("_count").alias("_count"))
    # At most 1 / (support - 1/(k+1)) items can pass the threshold, fewer than k, so the top k
    # merged counters hold every candidate; the total row counts N, which no item exceeds, so it
    # is always among the top k + 1 and one ordered limit yields both.
    top = merged.orderBy(F.desc("_count"), F.desc("_total")).limit(k + 1)
    n_all = F.max(F.when(F.col("_total"), F.col("_count"))).over(Window.partitionBy())
    ranked = top.withColumn("_n", n_all).filter(~F.col("_total"))
    threshold = F.col("_n") * F.lit(support) - F.col("_n") / F.lit(k + 1)
    return ranked.filter(F.col("_count") >= threshold).select(
        col(item),
        F.col("_count").alias(out_count),
        (F.col("_count") / F.col("_n")).alias(out_share),
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
