"""Sharding by extendible hashing: shards of bounded size whose number follows the data.

Documents hash to a string of bits. A directory, indexed by a prefix of those bits, points to
shards; a shard over the byte limit splits on its next bit, and only that one, so shards differ in
depth. The splits are worked out on sizes summed by prefix, before any document moves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.storage import stored

SHARD_BYTES = 64 << 20
#: Bits of the key's hash; rows of one key then split on bits of their position in the input.
_KEY_BITS, _ROW_BITS = 40, 22
_ALL_BITS = _KEY_BITS + _ROW_BITS
#: Bits that one pass over the sizes looks further down.
_STRIDE = 8


def _split(table: pa.Table, depth: int, bits: int, limit: int) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Shards found between ``depth`` and ``depth + bits`` bits, and prefixes still over the limit.

    ``table`` sums bytes and rows by prefixes of ``depth + bits`` bits.
    """
    prefixes, sizes, rows = (table[c].to_numpy() for c in ("prefix", "bytes", "rows"))
    shards = []
    for d in range(depth, depth + bits + 1):
        groups, which = np.unique(prefixes >> (depth + bits - d), return_inverse=True)
        total, count = (np.bincount(which, x, len(groups)) for x in (sizes, rows))
        fits = (total <= limit) | (count == 1)
        shards += [(int(p), d, int(n)) for p, n in zip(groups[fits], total[fits])]
        rest = ~fits[which]
        prefixes, sizes, rows = prefixes[rest], sizes[rest], rows[rest]
    return shards, prefixes


def shard_directory(sizes: DataFrame, limit: int) -> list[tuple[int, int, int]]:
    """The shards of rows (``bits``, ``bytes``) as (prefix, depth, bytes), in order of their bits.

    The driver holds the directory. It has a few entries for each shard, so its size is that of the
    data divided by the limit.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = max(_STRIDE, (2 * total // limit).bit_length())
    depth, over, shards = 0, None, []
    while depth < _ALL_BITS and (over is None or len(over)):
        bits = min(bits, _ALL_BITS - depth)
        part = sizes.select(F.shiftright("bits", _ALL_BITS - depth - bits).alias("prefix"), "bytes")
        if over is not None:
            split = sizes.sparkSession.createDataFrame([(int(p),) for p in over], "p bigint")
            part = part.join(split, F.shiftright("prefix", bits) == F.col("p"), "left_semi")
        found, over = _split(part.groupBy("prefix").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).toArrow(), depth, bits, limit)
        shards += found
        depth, bits = depth + bits, _STRIDE
    return sorted(shards, key=lambda s: s[0] << (_ALL_BITS - s[1]))


def assign_shards(df: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Add the shard of every row: ``shard`` (its bit prefix as text), ``shard_bytes`` and ``n_bytes``.

    A row weighs the UTF-8 bytes of its text (null: 0), and no shard exceeds ``limit`` unless it holds
    a single row that does. Rows of one key stay together while they fit; a key that alone exceeds the
    limit, null keys included, is split by position in the input. An empty table has no shards. The
    new columns replace those of the same names. Documents are not shuffled.
    """
    key = F.shiftrightunsigned(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), 64 - _KEY_BITS)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - _ROW_BITS)
    size = F.coalesce(F.octet_length(F.col(f"`{text}`").cast("string")), F.lit(0)).cast("long")
    new = {"shard", "shard_bytes", "n_bytes"}
    kept = [F.col(f"`{c}`") for c in df.columns if c not in new]
    rows = df.select(*kept, size.alias("n_bytes"), F.shiftleft(key, _ROW_BITS).bitwiseOR(row).alias("__bits"))
    shards = shard_directory(stored(rows.select(F.col("__bits").alias("bits"), F.col("n_bytes").alias("bytes")), "shard_sizes"), limit)
    directory = df.sparkSession.sparkContext.broadcast(
        (
            np.array([p << (_ALL_BITS - d) for p, d, _ in shards], np.int64),
            np.array([format(p, f"0{d}b") if d else "" for p, d, _ in shards], object),
            np.array([n for *_, n in shards], np.int64),
        )
    )

    @F.pandas_udf("shard string, shard_bytes bigint")
    def look_up(bits: pd.Series) -> pd.DataFrame:
        starts, names, sizes = directory.value
        at = np.searchsorted(starts, bits.to_numpy(), side="right") - 1
        return pd.DataFrame({"shard": names[at], "shard_bytes": sizes[at]})

    return rows.withColumn("__found", look_up("__bits")).select(*kept, "n_bytes", "__found.shard", "__found.shard_bytes")


def write_shards(df: DataFrame, path: str, keys: Sequence[str] = ("doc_id",), text: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write a table as one folder for each shard, each written by one task as its size is bounded."""
    assign_shards(df, keys, text, limit).repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document, with the bytes of both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, limit=limit).drop("text")
