"""Connected components of large link tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.storage import stored

#: Links that a task holds at once.
_TASK_LINKS = 4_000_000


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node reachable from each node within one set of links; roots are left out."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        np.minimum.at(root, before, root)
        root = root[root]
        if (root == before).all():
            break
    some = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[some], nodes[root[some]]


def _contracted(links: DataFrame) -> DataFrame:
    """The links of each task replaced by one link from each node to its root there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            rows += batch.num_rows
            if rows > _TASK_LINKS:
                held = [local_roots(*map(np.concatenate, zip(*held)))]
                rows = len(held[0][0])
                if rows > _TASK_LINKS // 2:
                    yield _links(*held.pop())
                    rows = 0
        if held:
            yield _links(*local_roots(*map(np.concatenate, zip(*held))))

    return links.mapInArrow(run, "node bigint, root bigint")


def _links(node: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], names=["node", "root"])


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one root and no root has one of its own."""
    ends = stars.select(F.col("node").alias("at"), F.lit(1).alias("roots"), F.lit(0).alias("nodes"))
    ends = ends.union(stars.select("root", F.lit(0), F.lit(1)))
    odd = ends.groupBy("at").agg(F.sum("roots").alias("roots"), F.max("nodes").alias("nodes")).filter("roots > 1 OR roots = 1 AND nodes = 1")
    return odd.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links``, as ``node`` and ``component``.

    ``links`` has two integer columns; direction, repeats and links of a node to itself do not
    matter. Links are contracted within tasks first, which settles small tables. Otherwise every
    node's neighbours move to its smallest neighbour, larger and smaller ones in turn, until each
    component is a star around its smallest node; that takes a logarithmic number of rounds. Nodes
    with very many links are never gathered: rounds use only minima by node and joins.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long"), F.col(b).cast("long")).filter(F.col(a) != F.col(b))
    # From the larger node to the smaller one.
    stars = stored(_contracted(_contracted(links).distinct()).distinct(), "component_links")
    while not _settled(stars):
        # Larger neighbours of each node move to the smallest of all its neighbours.
        both = stars.union(stars.select("root", "node")).toDF("at", "near")
        least = stored(both.groupBy("at").agg(F.least("at", F.min("near")).alias("least")), "component_least")
        stars = both.filter("near > at").join(least, "at").select(F.col("near").alias("node"), F.col("least").alias("root")).distinct()
        # A node and its smaller neighbours move to the smallest of these.
        least = stored(stars.groupBy("node").agg(F.min("root").alias("least")), "component_least")
        stars = (
            stars.join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least.select("node", F.col("least").alias("root")))
            .filter("node != root")
            .distinct()
        )
        stars = stored(stars, "component_links")
    return stars.select("node", F.col("root").alias("component")).union(stars.select("root", "root").distinct())
