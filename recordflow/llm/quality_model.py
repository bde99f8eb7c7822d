"""A learned quality score: random-indexing word vectors, pooled per text, and a small network.

Words fall into a fixed number of hash buckets. Every word has a sparse random index vector, made
from its hash; a bucket's vector is the sum of the index vectors of the words around its words, over
the whole corpus. A text is the mean of its words' vectors together with their spread. A two-layer
network, fitted on a bounded sample of labelled texts, turns that into a probability, which a
temperature fitted on texts set aside calibrates.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.text import Texts, Words, map_texts, mix, once_per_worker, slices
from recordflow.storage import stored

BUCKETS = 1 << 15
SIZE = 64
#: Words on either side that count as context.
REACH = 2
#: Labelled texts that the network is fitted on, at most.
SAMPLE = 20_000
_CHUNK = BUCKETS // 64


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def add_contexts(sums: np.ndarray, words: Words, hashes: np.ndarray) -> None:
    """Add to each word's bucket the index vectors of its neighbours: two signed ones per word."""
    bucket, owner = _bucket(hashes), words.owners()
    spread = mix(hashes.copy())
    flat = sums.reshape(-1)
    for part in (20, 40):
        place = (spread >> np.uint64(part) & np.uint64(SIZE - 1)).astype(np.int64)
        sign = np.where(spread >> np.uint64(part + 10) & np.uint64(1), 1.0, -1.0)
        for k in range(1, REACH + 1):
            near = owner[k:] == owner[:-k]
            a, b = np.flatnonzero(near), np.flatnonzero(near) + k
            for at, other in ((a, b), (b, a)):
                flat += np.bincount(bucket[at] * SIZE + place[other], sign[other], flat.size)


def word_vectors(df: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all buckets, from every text. The driver gets ``BUCKETS`` vectors, 8 MB."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, SIZE))
        for _, texts in slices(batches, "text"):
            words = Words(texts)
            add_contexts(sums, words, words.hashes())
        chunks = [sums[a : a + _CHUNK].astype(np.float32).tobytes() for a in range(0, BUCKETS, _CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks, pa.binary())], names=["chunk", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, sums in zip(batch.column("chunk").to_pylist(), batch.column("sums")):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(sums.as_buffer(), np.float32).astype(float)
        values = [v.tobytes() for v in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(values, pa.binary())], names=["chunk", "sums"])

    source = df.select(F.col(f"`{text}`").cast("string").alias("text"))
    schema = "chunk int, sums binary"
    rows = source.mapInArrow(count, schema).repartition(BUCKETS // _CHUNK, "chunk").mapInArrow(add, schema).collect()
    vectors = np.concatenate([np.frombuffer(r.sums, float) for r in sorted(rows, key=lambda r: r.chunk)]).reshape(BUCKETS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors, and the logarithm of its length."""
    words = Words(texts)
    out = np.zeros((len(texts), 2 * SIZE + 1), np.float32)
    bucket = _bucket(words.hashes())
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if b > a:
            own = vectors[bucket[a:b]]
            mean = own.mean(axis=0)
            out[i, :SIZE] = mean
            out[i, SIZE:-1] = np.sqrt(np.maximum(np.einsum("ij,ij->j", own, own) / (b - a) - mean * mean, 0))
            out[i, -1] = np.log1p(b - a)
    return out


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class Network:
    """Two layers over scaled inputs, and the temperature of the result."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.center) / self.scale @ a + b, 0) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _probability(self.logits(x).astype(float) / self.temperature)


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 0) -> Network:
    """Fit by Adam on nine tenths of the rows; the last tenth sets the temperature."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    aside, own = order[: len(x) // 10], order[len(x) // 10 :]
    net = Network(
        x[own].mean(axis=0), x[own].std(axis=0) + 1e-3,
        [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)],
    )
    z = (x - net.center) / net.scale
    first, second, step = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
    for _ in range(epochs):
        random.shuffle(own)
        for at in range(0, len(own), 256):
            rows = own[at : at + 256]
            a, b, c, d = net.weights
            inner = np.maximum(z[rows] @ a + b, 0)
            error = (_probability(inner @ c + d) - y[rows]) / len(rows)
            back = np.outer(error, c) * (inner > 0)
            slopes = [z[rows].T @ back + 1e-4 * a, back.sum(axis=0), inner.T @ error + 1e-4 * c, np.array([error.sum()])]
            step += 1
            for k, g in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                net.weights[k] -= 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if len(aside):
        logits, truth = net.logits(x[aside]), y[aside]
        grid = np.geomspace(0.25, 8, 41)
        right = np.where(truth == 1, logits, -logits)
        losses = [np.logaddexp(0, -right / t).mean() for t in grid]
        net.temperature = float(grid[int(np.argmin(losses))])
    return net


def score_quality(
    df: DataFrame,
    labels: DataFrame,
    held_out: Column,
    row_id: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
    sample: int = SAMPLE,
) -> DataFrame:
    """Score every text of ``df`` between 0 and 1: the probability that its label is 1.

    ``labels`` holds ``row_id`` and the label; rows where ``held_out`` (an expression over ``row_id``)
    is true are never learned from. Only the text enters a score. At most ``sample`` labelled rows, in
    order of a hash of their id, fit the network; word vectors come from all texts. Null and empty
    texts all get one score. Without labels of both kinds every score is the share of ones (0.5
    without any label). Columns in ``carry`` are kept; ``score`` replaces one of that name.
    """
    vectors = word_vectors(df, text)
    shared, key = df.sparkSession.sparkContext.broadcast(vectors), f"word vectors {uuid.uuid4()}"
    known = labels.filter(~held_out & F.col(f"`{label}`").isNotNull() & F.col(f"`{row_id}`").isNotNull())
    known = known.select(F.col(f"`{row_id}`").alias("id"), F.col(f"`{label}`").cast("double").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample)
    known = stored(known, "quality_sample")  # a bounded number of ids
    rows = df.select(F.col(f"`{row_id}`").alias("id"), F.col(f"`{text}`").alias("text")).join(F.broadcast(known), "id")

    def pool(texts: Texts) -> dict[str, pa.Array]:
        own = once_per_worker(key, lambda: shared.value)
        return {"features": pa.array([f.tobytes() for f in pooled(texts, own)], pa.binary())}

    table = map_texts(rows, pool, {"features": "binary"}, carry=["id", "label"]).toArrow().sort_by("id")
    y = table["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        network = float(y.mean()) if len(y) else 0.5
    else:
        network = fit_network(np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(len(y), -1), y)

    def score(texts: Texts) -> dict[str, pa.Array]:
        if isinstance(network, float):
            return {"score": pa.array(np.full(len(texts), network))}
        own = once_per_worker(key, lambda: shared.value)
        return {"score": pa.array(network.scores(pooled(texts, own)))}

    return map_texts(df, score, {"score": "double"}, text, carry)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels.

    ``held_out`` marks the fifth of all ids that is kept for measuring; a document is predicted to be
    good from a score of 0.3.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels, held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
