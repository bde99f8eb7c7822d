"""Mixing sources to target weights, counted in words.

Each source gets a target number of words. A source's complete epochs are taken first; what is left
of the target is filled by weighted sampling without replacement after Efraimidis and Spirakis:
every document draws an exponential key whose rate is its quality weight, and documents are taken in
key order until their prefix sum reaches the budget.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.text import Texts, Words, map_texts
from recordflow.storage import stored

#: Source weights in order of the source's name, repeated over all sources.
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
_BUCKETS = 4096

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _measures(texts: Texts) -> dict[str, pa.Array]:
    """Words, and as quality weight the share of letters among the other characters, 0.05 at least."""
    words = Words(texts)
    letters = np.concatenate(([0], np.cumsum(_LETTER[texts.bytes])))
    spoken = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    count, total = np.diff(letters[texts.offsets]), np.diff(spoken[words.bounds])
    return {"__size": pa.array(words.counts.astype(np.int64)), "__quality": pa.array(np.maximum(count / np.maximum(total, 1), 0.05))}


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order (null last) weigh ``weights`` in turn and share the total size. No
    target exceeds ``max_epochs`` times its source; what a source cannot use goes to the others by
    weight. That is a water level: sources fill up in order of their capacity per unit of weight, and
    the first one that does not fill sets the level for itself and all after it. The windows see one
    row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capacity = F.lit(max_epochs) * F.col("source_size")
    return (
        sizes.withColumn("weight", weight)
        .withColumn("room", capacity / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(capacity).over(before), F.lit(0))) / F.sum("weight").over(onward))
        .withColumn("level", F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "level"))).over(everything)["level"])
        .withColumn("target", F.least(capacity.cast("double"), F.col("level") * F.col("weight")))
        .drop("weight", "room", "level")
    )


def _key(row_id: Column) -> Column:
    """An exponential key with the document's quality as its rate; the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(row_id, F.lit("mix")), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.col("__quality")


def mix_sources(
    df: DataFrame,
    row_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    carry: list[str] | None = None,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source, in words), ``copies`` and
    ``taken`` (``copies`` times ``size``) to the columns in ``carry`` (default: all), replacing any of
    the same names. A source's taken words differ from its target by half a document at most, since
    documents are taken whole. Null and empty texts have size 0. Rows that agree in ``row_id`` draw
    the same key and are taken alike.

    Only rows of key and size are shuffled, by source and key range, so a large source is spread over
    many tasks; the documents themselves meet one cut-off per source.
    """
    new = ["size", "source_size", "target", "copies", "taken"]
    carry = [c for c in (carry or df.columns) if c not in new]
    inputs = df.withColumn("__source", F.col(f"`{source}`").cast("string")).withColumn("__id", F.col(f"`{row_id}`"))
    measured = map_texts(inputs, _measures, {"__size": "bigint", "__quality": "double"}, text, [*carry, "__source", "__id"]).withColumn("__key", _key(F.col("__id")))
    small = map_texts(inputs, _measures, {"__size": "bigint", "__quality": "double"}, text, ["__source", "__id"])
    rows = stored(small.select(F.col("__source").alias("source"), _key(F.col("__id")).alias("key"), F.col("__size").alias("size"), "__quality"), "mix_keys")

    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("__quality").alias("rate"))
    targets = source_targets(totals, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix_targets")

    # The cut-off key of each source: sums over key ranges find the range, prefix sums inside it the
    # last document. Keys are exponential with the source's mean rate, so the ranges are even.
    same = F.col("source").eqNullSafe(F.col("__s"))
    limits = targets.select(F.col("source").alias("__s"), "rate", "rest")
    spread = F.floor(_BUCKETS * (1 - F.exp(-F.col("key") * F.col("rate"))))
    ranged = rows.join(limits, same).select("source", "key", "size", "rest", spread.alias("part"))
    sums = ranged.groupBy("source", "part").agg(F.sum("size").alias("inside"), F.max("rest").alias("rest"), F.max("key").alias("last"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored(sums.withColumn("before", F.coalesce(F.sum("inside").over(earlier), F.lit(0))), "mix_ranges")
    whole = sums.filter(F.col("before") + F.col("inside") <= F.col("rest")).select("source", F.col("last").alias("key"))
    edge = sums.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("inside") > F.col("rest")))
    edge = edge.select(F.col("source").alias("__s"), F.col("part").alias("p"), "before")
    in_order = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    partial = (
        ranged.join(edge, same & (F.col("part") == F.col("p")))
        .withColumn("upto", F.col("before") + F.sum("size").over(in_order))
        .filter(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .select("source", "key")
    )
    cuts = whole.unionByName(partial).groupBy("source").agg(F.max("key").alias("cut"))
    cuts = targets.join(cuts.withColumnRenamed("source", "__s"), same, "left").select(
        F.col("source").alias("__s"), "source_size", "target", F.col("epochs").alias("__epochs"), F.coalesce("cut", F.lit(-1.0)).alias("__cut")
    )
    # Written first, so that Spark knows its size when it plans the join with the documents.
    cuts = stored(cuts, "mix_cuts")
    copies = F.col("__epochs") + (F.col("__key") <= F.col("__cut")).cast("long")
    return (
        measured.join(cuts, F.col("__source").eqNullSafe(F.col("__s")))
        .withColumn("copies", F.least(copies, F.lit(max_epochs)))
        .select(*[F.col(f"`{c}`") for c in carry], F.col("__size").alias("size"), "source_size", "target", "copies", (F.col("copies") * F.col("__size")).alias("taken"))
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), carry=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
