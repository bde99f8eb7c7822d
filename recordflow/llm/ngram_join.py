"""Near-duplicate texts by an exact Jaccard join over word n-grams, verified in prefix trees.

Texts with the same n-gram set are one from the start. The others are candidates when they share a
rare n-gram out of a sample of each set; such samples are small, and n-grams that many texts share
hardly bring texts together. Where they do, as with a long template that many texts fill in, the texts of
such a large group are told apart once more by the rarest n-grams of their whole sets. Each group of candidates then stores its sets in a prefix
tree, ordered by frequency, and all sets of the group traverse it at once: overlaps of shared
prefixes are counted once, and subtrees are left as soon as the remaining lengths rule out a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components, local_roots
from recordflow.llm.marks import is_marked, marked_slots, slot_of
from recordflow.llm.text import Texts, Words, map_texts, mix, ragged, sequence_hashes, slices
from recordflow.storage import stored

NGRAM = 5
PERCENT = 75
#: N-grams with the smallest hashes that stand for a set when candidates are sought.
SAMPLE = 64
#: Set elements in one block of a group; larger groups are compared block by block.
BLOCK = 1 << 16
_MATRIX = 1 << 25


def ngram_sets(texts: Texts, size: int = NGRAM) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams, A-Z lower-cased.

    A text with fewer words has its whole sequence as one n-gram; one without words has none.
    """
    words = Words(texts)
    hashes = words.hashes(lower=True)
    grams = sequence_hashes(hashes, size)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        elif b > a:
            out.append(mix(sequence_hashes(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out


@lru_cache
def sure_overlap(percent: int, sample: int = SAMPLE, risk: float = 1e-12) -> int:
    """Elements that the samples of two linked sets share, but for a chance below ``risk``.

    Of the ``sample`` smallest hashes in the union of two sets, each is common with the probability
    of their similarity, and all common ones are in both samples.
    """
    p, below = percent / 100, 0.0
    for k in range(sample + 1):
        below += comb(sample, k) * p**k * (1 - p) ** (sample - k)
        if below > risk:
            return max(k, 1)
    return sample


def _candidates(sets: DataFrame, percent: int, sampled: bool = True) -> DataFrame:
    """Links between sets that may be similar: ``doc`` and the smallest document met on a shared key.

    A prefix filter over the samples: with elements in one order for all, rare ones first, two lists
    that share at least c elements share one outside the last c - 1 of each list. The samples are the
    whole sets if not ``sampled``.
    """
    keys = sets.select("doc", F.explode("sample").alias("key"))
    frequency = keys.groupBy("key").agg(F.count("*").alias("frequency")).filter("frequency > 1")
    frequency = stored(frequency, "join_frequencies")
    n = F.col("n_shingles")
    listed = F.least(n, F.lit(SAMPLE)) if sampled else n
    # Sets whose partners are all sampled whole overlap by the threshold itself.
    whole = F.ceil(n * percent / 100)
    overlap = F.when(n <= SAMPLE * percent // 100, whole).otherwise(sure_overlap(percent)) if sampled else whole
    # Kept apart from the keys, of which there are many for each document.
    least = stored(sets.groupBy("doc").agg(F.min(F.least(overlap, listed)).alias("least")), "join_overlaps")
    order = Window.partitionBy("doc").orderBy(F.desc("frequency"), F.desc("key"))
    keys = keys.join(frequency, "key").withColumn("from_last", F.row_number().over(order)).join(least, "doc")
    keys = stored(keys.filter("from_last >= least").select("key", "doc"), "join_keys")
    first = keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    return keys.join(stored(first, "join_first"), "key").filter("doc != first").select("doc", "first").distinct()


class PrefixTree:
    """Sets of integers in a tree of their sorted elements."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.shared = np.zeros(len(sets), np.int64)  # with the set before
        for i, (a, b) in enumerate(zip(self.sets, self.sets[1:]), 1):
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            self.shared[i] = differ[0] if len(differ) else n

    def links(self, queries: list[np.ndarray], elements: int, percent: int) -> Iterator[tuple[np.ndarray, int]]:
        """For each stored set with links, the queries whose Jaccard similarity reaches the threshold."""
        has = np.zeros((elements, len(queries)), np.uint8)
        for q, s in enumerate(queries):
            has[s, q] = 1
        sizes = np.array([len(q) for q in queries])
        total = 100 + percent
        # Sets from a to b share their first ``depth`` elements; ``overlap`` counts them per live query.
        stack = [(0, len(self.sets), 0, np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            a, b, depth, live, overlap = stack.pop()
            inner = self.shared[a + 1 : b]
            end = int(inner.min()) if len(inner) else len(self.sets[a])
            if end > depth:
                part = has[self.sets[a][depth:end]]
                overlap = overlap + (part.sum(axis=0, dtype=np.int64)[live] if len(live) * 4 > len(queries) else part[:, live].sum(axis=0, dtype=np.int64))
            low, high = self.sizes[a:b].min(), self.sizes[a:b].max()
            able = (total * (overlap + high - end) >= percent * (sizes[live] + high)) & (total * sizes[live] >= percent * (sizes[live] + low))
            live, overlap = live[able], overlap[able]
            if not len(live):
                continue
            if b - a == 1:
                near = live[100 * overlap >= percent * (sizes[live] + self.sizes[a] - overlap)]
                if len(near):
                    yield near, self.order[a]
                continue
            cuts = [a, *(np.flatnonzero(inner == end) + a + 1).tolist(), b]
            stack += [(x, y, end, live, overlap) for x, y in zip(cuts, cuts[1:])]


def group_links(docs: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all linked sets of a group, comparing those in ``left`` with those in ``right``."""
    if not len(left) or not len(right):  # a few long texts may leave a block empty
        return docs[:0], docs[:0]
    elements, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(elements), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(elements))
    ranked = [np.sort(r) for r in np.split(rank[which], np.cumsum([len(s) for s in sets])[:-1])]
    tree = PrefixTree([ranked[i] for i in right])
    found = []
    step = max(1, _MATRIX // max(1, len(elements)))
    for at in range(0, len(left), step):
        own = left[at : at + step]
        for near, one in tree.links([ranked[i] for i in own], len(elements), percent):
            found.append(np.stack([docs[own[near]], np.full(len(near), docs[right[one]])]))
    if not found:
        return docs[:0], docs[:0]
    a, b = np.concatenate(found, axis=1)
    return local_roots(a, b)


def _of_marked(docs: DataFrame, ids: DataFrame, function: Callable[[Texts], dict[str, pa.Array]], schema: str) -> DataFrame:
    """Columns computed from the texts whose ids are marked, beside their ``doc``. A few others, marked
    by chance, are among them."""
    wanted = docs.sparkSession.sparkContext.broadcast(marked_slots(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Most texts have no candidates and go no further.
            batch = batch.filter(pa.array(is_marked(wanted.value, batch.column("slot").to_numpy())))
            for rows, texts in slices([batch], "text"):
                made = function(texts)
                yield pa.RecordBatch.from_arrays([rows.column("doc"), *made.values()], names=["doc", *made])

    return docs.select("doc", "text", slot_of("doc").alias("slot")).mapInArrow(run, f"doc bigint, {schema}")


def _groups(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of connected candidates: ``doc``, ``group`` and the ``blocks`` that its sets fill."""
    grouped = connected_components(links).select(F.col("node").alias("doc"), F.col("component").alias("group"))
    grouped = stored(grouped.join(sets.select("doc", "n_shingles").dropDuplicates(["doc"]), "doc"), "join_groups")
    blocks = grouped.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    return stored(grouped.join(blocks, "group").select("doc", "group", "blocks"), "join_blocks")


def _told_apart(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """``groups`` with those of several blocks formed anew, from the whole sets of their texts."""
    large = groups.filter("blocks > 1").select("doc")
    if large.isEmpty():
        return groups

    def listed(texts: Texts) -> dict[str, pa.Array]:
        sets = ngram_sets(texts, size)
        sizes = [len(s) for s in sets]
        return {"n_shingles": pa.array(sizes, pa.int64()), "sample": ragged(np.concatenate(sets).view(np.int64), np.cumsum([0, *sizes]))}

    # Listed where the texts are read: a second Python step after the join could need a second worker in each task.
    sets = _of_marked(docs, large, listed, "n_shingles bigint, sample array<bigint>").join(large, "doc", "left_semi")
    sets = stored(sets, "join_whole_sets")
    return groups.filter("blocks = 1").union(_groups(_candidates(sets, percent, sampled=False), sets))


def _verified(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within groups of candidates (``doc``, ``group``, ``blocks``)."""

    def packed(texts: Texts) -> dict[str, pa.Array]:
        return {"grams": pa.array([s.tobytes() for s in ngram_sets(texts, size)], pa.binary())}

    sets = _of_marked(docs, groups.select("doc"), packed, "grams binary").join(groups, "doc")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    pairs = (
        sets.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    )

    def run(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        a, b = group_links(table["doc"].to_numpy(), grams, np.flatnonzero(own == i), np.flatnonzero(own == j), percent)
        return pa.table({"a": a, "b": b})

    return pairs.select("doc", "group", "own", "i", "j", "grams").groupBy("group", "i", "j").applyInArrow(run, "a bigint, b bigint")


def near_duplicates(df: DataFrame, row_id: str = "doc_id", text: str = "text", size: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """The class of near-duplicates of every text: ``row_id``, ``n_shingles`` and ``component_id``.

    Two texts link when the n-grams they share are at least ``percent`` percent of those that either
    has; ``component_id`` is the smallest id reachable by links, that of the row itself included. Null
    and empty texts have no n-grams and link with nothing. Ids are integers; rows that share an id
    count as linked, and rows without one get no component.
    """
    docs = df.select(F.col(f"`{row_id}`").cast("long").alias("doc"), F.col(f"`{text}`").cast("string").alias("text"))

    def sketch(texts: Texts) -> dict[str, pa.Array]:
        sets = ngram_sets(texts, size)
        samples = [s[:SAMPLE].view(np.int64) for s in sets]
        return {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "same": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "sample": ragged(np.concatenate(samples), np.cumsum([0, *map(len, samples)])),
        }

    sets = stored(map_texts(docs, sketch, {"n_shingles": "bigint", "same": "binary", "sample": "array<bigint>"}, carry=["doc"]), "join_sets")
    filled = sets.filter("n_shingles > 0 AND doc IS NOT NULL")
    first = filled.groupBy("same").agg(F.min("doc").alias("first"))
    first = stored(first, "join_representatives")
    distinct = stored(filled.join(first.select(F.col("first").alias("doc")), "doc", "left_semi"), "join_distinct")

    grouped = _told_apart(docs, _groups(_candidates(distinct, percent), distinct), size, percent)
    links = stored(_verified(docs, grouped, size, percent), "join_links")
    components = connected_components(links)

    named = first.join(components.withColumnRenamed("node", "first"), "first", "left").select("same", F.coalesce("component", "first").alias("component_id"))
    result = sets.join(stored(named, "join_classes"), "same", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc")).otherwise(F.when(F.col("doc").isNotNull(), F.col("component_id")))
    return result.select(F.col("doc").alias(row_id), "n_shingles", component.alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
