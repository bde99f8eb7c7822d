"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), nearest first; similar vectors have
much the same pivots in much the same order. The vector is entered in the inverted list of each of them.
Two vectors share a pivot when both have it at about the same place, and those that share ``SHARED``
are verified by their cosine. A pair counts only in the list of its lowest shared pivots, so links can
be counted without writing any pair down. The number of pivots grows with the square root of the number
of vectors, which keeps the comparisons per vector level.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from recordflow.llm.components import connected_components, local_roots
from recordflow.llm.text import once_per_worker
from recordflow.storage import stored

MIN_COSINE = 0.9
#: Pivots for each root of the number of vectors.
PIVOTS_PER_ROOT = 2
#: Vectors that pivots are chosen from, at most; a quarter of them become pivots at most.
PIVOT_SAMPLE = 32768
NEAREST = 8
SHARED = 2
#: Places by which two vectors' orders of pivots may differ at a shared pivot.
MOVED = 4
#: Vectors in one block of an inverted list; longer lists are compared block by block. Blocks grow with
#: the usual length of a list, up to this many bytes.
BLOCK = 2048
BLOCK_BYTES = 64 << 20
#: Pairs that a task holds before it reduces them to components.
PAIRS_HELD = 1 << 20


def _unit(packed: list[bytes], kind: str) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pivots_for(vectors: int) -> int:
    """How many pivots an index of so many vectors has."""
    return min(math.ceil(PIVOTS_PER_ROOT * math.sqrt(vectors)), PIVOT_SAMPLE // 4)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors far from each other: each is the one least similar to those before it."""
    chosen, nearest = [0], np.full(len(sample), -np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
        chosen.append(int(nearest.argmin()))
    return sample[chosen]


def _packed(df: DataFrame, row_id: str, vector: str, kind: str) -> DataFrame:
    """Valid vectors packed as numbers of ``kind``, with a digest that tells equal ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for i, v in zip(batch.column("id").to_pylist(), batch.column("vector")):
                values = v.values
                if values is None or not len(values) or values.null_count:
                    continue
                row = values.to_numpy().astype(kind)
                if np.isfinite(row).all() and row.any():
                    ids.append(i)
                    packed.append(row.tobytes())
            same = [hashlib.blake2b(p, digest_size=16).digest() for p in packed]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(same, pa.binary()), pa.array(packed, pa.binary())], names=["vec", "same", "packed"])

    source = df.select(F.col(f"`{row_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector")).filter("id IS NOT NULL AND vector IS NOT NULL")
    return source.mapInArrow(run, "vec bigint, same binary, packed binary")


def inverted_lists(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int, kind: str) -> DataFrame:
    """The inverted lists: one row for each vector and near pivot, with all its near pivots in order."""
    key = f"pivots {hashlib.sha256(b''.join(p.tobytes() for p in pivots.values())).hexdigest()}"
    content = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = once_per_worker(key, lambda: content.value)
        for batch in batches:
            packed = batch.column("packed").to_pylist()
            sizes = np.array([len(p) for p in packed])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                points = own.get(int(size))
                if points is None or len(points) < SHARED:
                    # Without pivots for their length, all vectors of it share one list.
                    near = np.tile(np.arange(SHARED, dtype=np.int16), (len(at), 1))
                    listed = near[:, :1]
                else:
                    likeness = _unit([packed[i] for i in at], kind) @ points.T
                    listed = near = np.argsort(-likeness, axis=1, kind="stable")[:, :nearest].astype(np.int16)
                times = listed.shape[1]
                rows = batch.take(pa.array(np.repeat(at, times)))
                orders = [n.tobytes() for n in near for _ in range(times)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(orders), size, np.int32)), pa.array(listed.ravel()), rows.column("vec"), rows.column("copies"), pa.array(orders, pa.binary()), rows.column("packed")],
                    names=["size", "pivot", "vec", "copies", "near", "packed"],
                )

    return vectors.select("vec", "copies", "packed").mapInArrow(run, "size int, pivot smallint, vec bigint, copies bigint, near binary, packed binary")


def _shared_up_to(x: np.ndarray, y: np.ndarray, highest: int) -> np.ndarray:
    """How many pivots up to ``highest`` each pair of orders shares at about the same place."""
    low, found = np.where(x <= highest, x, -1), np.zeros(len(x), np.int8)
    for i in range(x.shape[1]):
        found += (low[:, i : i + 1] == y[:, max(0, i - MOVED) : i + MOVED + 1]).any(axis=1)
    return found


def _list_pairs(table: pa.Table, kind: str, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of rows within one list, or between two blocks of it, each pair once.

    Rows meet where they have a second, higher pivot in common. Pairs that share a pivot below that one
    belong to another list.
    """
    pivot, i, j = (table[c][0].as_py() for c in ("pivot", "i", "j"))
    near = np.frombuffer(b"".join(table["near"].to_pylist()), np.int16).reshape(table.num_rows, -1)
    units, own, place = _unit(table["packed"].to_pylist(), kind), table["own"].to_numpy(), (near == pivot).argmax(axis=1)
    rows, places = np.nonzero(near > pivot)
    second = near[rows, places]
    order = np.argsort(second, kind="stable")
    rows, places, second = rows[order], places[order], second[order]
    starts = np.flatnonzero(np.diff(second, prepend=-1))
    ends = np.append(starts[1:], len(second))
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        members, moved = rows[start:end], places[start:end]
        left, right = np.flatnonzero(own[members] == i), np.flatnonzero(own[members] == j)
        for at in range(0, len(left), 512):
            part = left[at : at + 512]
            x, y = np.nonzero(units[members[part]] @ units[members[right]].T >= min_cosine)
            x, y = part[x], right[y]
            a, b = members[x], members[y]
            fits = (np.abs(moved[x] - moved[y]) <= MOVED) & (np.abs(place[a] - place[b]) <= MOVED)
            if i == j:
                fits &= a < b
            a, b = a[fits], b[fits]
            if len(a):
                lowest = _shared_up_to(near[a], near[b], second[start]) == SHARED
                yield a[lowest], b[lowest]


def block_links(table: pa.Table, kind: str, min_cosine: float) -> pa.Table:
    """How many links each vector has within one list, or between two blocks of it, and its root."""
    vec, copies = table["vec"].to_numpy(), table["copies"].to_numpy()
    links, held, count = np.zeros(len(vec), np.int64), [(vec[:0], vec[:0])], 0
    for x, y in _list_pairs(table, kind, min_cosine):
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
        held.append((vec[x], vec[y]))
        count += len(x)
        if count > PAIRS_HELD:
            held, count = [local_roots(*map(np.concatenate, zip(*held)))], 0
    node, root = local_roots(*map(np.concatenate, zip(*held)))
    some = np.flatnonzero(links)
    to = dict(zip(node.tolist(), root.tolist()))
    return pa.table({"vec": vec[some], "links": links[some], "root": pa.array([to.get(v, v) for v in vec[some].tolist()], pa.int64())})


def near_vectors(df: DataFrame, row_id: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE, nearest: int = NEAREST) -> DataFrame:
    """Near-duplicate classes of vectors: ``row_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine, in double precision, is ``min_cosine`` or more; ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest id reachable, and the vector of
    that id is ``kept``. Null and zero vectors and those with null or non-finite components link with
    nothing; vectors of different lengths do not link. Ids are integers; rows without one link with
    nothing, belong to no component and are not kept. Rows that share an id get the most links and the smallest
    component that any of them has.

    The index holds every vector. Pivots come from at most ``PIVOT_SAMPLE`` vectors, those whose digest
    is smallest. Links never fall below the threshold; a pair can be missed when its vectors share fewer
    than ``SHARED`` of their ``nearest`` pivots at about the same place.
    """
    single = isinstance(df.select(F.col(f"`{vector}`")).schema[0].dataType.elementType, FloatType)
    kind = "f4" if single else "f8"
    vectors = stored(_packed(df, row_id, vector, kind), "vectors")
    distinct = vectors.groupBy("same").agg(F.min("vec").alias("vec"), F.count("*").alias("copies"))
    distinct = stored(distinct.join(vectors.select("vec", "packed").dropDuplicates(["vec"]), "vec"), "vectors_distinct")
    total = distinct.count()
    wanted = pivots_for(total)
    sample = [r.packed for r in distinct.orderBy("same").limit(4 * wanted).select("packed").collect()]
    by_size = {size: [p for p in sample if len(p) == size] for size in {len(p) for p in sample}}
    lists = inverted_lists(distinct, {size: choose_pivots(_unit(own, kind), wanted) for size, own in by_size.items()}, nearest, kind)
    usual = 2 * nearest * total // max(wanted, 1)
    block = max(BLOCK, min(usual, BLOCK_BYTES // max(by_size, default=1)))
    lengths = lists.groupBy("size", "pivot").agg(F.count("*").alias("length")).filter("length > 1")
    lengths = stored(lengths.select("size", "pivot", F.ceil(F.col("length") / block).cast("int").alias("blocks")), "vector_lists")
    pairs = (
        lists.join(lengths, ["size", "pivot"])
        .withColumn("own", F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .drop("other", "blocks")
    )
    found = pairs.groupBy("size", "pivot", "i", "j").applyInArrow(lambda t: block_links(t, kind, min_cosine), "vec bigint, links bigint, root bigint")
    found = stored(found, "vector_links")
    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("vec", "root")).select(F.col("node").alias("vec"), "component")
    classes = distinct.select("vec", "same", "copies").join(counts, "vec", "left").join(components, "vec", "left")
    classes = classes.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    own = vectors.select("vec", "same").join(stored(classes, "vector_classes"), "same")
    own = own.groupBy("vec").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    rows = df.select(F.col(f"`{row_id}`").cast("long").alias("vec")).join(own, "vec", "left")
    component = F.coalesce("component_id", "vec")
    return rows.select(F.col("vec").alias(row_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec"), F.lit(False)).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
