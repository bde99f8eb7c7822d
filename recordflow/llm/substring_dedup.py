"""Removing passages that repeat an earlier document, found by seed and extend.

Seeds are winnowed anchors: any two equal windows of ``window`` words hold the same anchor at the
same place. Documents meet on anchors they share. A seed is then extended both ways at once: if all
the words of all windows around it also stand in an earlier document, the whole stretch repeats.
Only where texts part company near a seed, and for one document of each such variant, the windows
are compared one by one. Runs of repeated windows form the maximal repeats.

No step pairs documents with each other, so a passage in a third of all documents costs as much per
document as one in two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.llm.anchors import window_anchors
from recordflow.llm.marks import is_marked, marked_slots, may_match, slot_of
from recordflow.llm.text import Texts, Words, mix, sequence_hashes, slices
from recordflow.storage import stored

WINDOW = 50
SEED = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _seeds(docs: DataFrame, window: int) -> DataFrame:
    """The anchors of every document: ``seed``, ``around`` (hash of all words of all windows that the
    anchor stands for), ``doc``, ``version`` and ``place`` (its word position)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            words = Words(texts)
            hashes = words.hashes()
            starts, anchors, owner = window_anchors(words, hashes, window, SEED)
            if not len(starts):
                continue
            first = np.flatnonzero(np.insert((anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]), 0, True))
            last = np.append(first[1:], len(starts)) - 1
            whole = sequence_hashes(hashes, window)
            around = mix(whole[starts[first]] * _STEP + whole[starts[last]] + (last - first).astype(np.uint64))
            at = pa.array(owner[first])
            yield pa.RecordBatch.from_arrays(
                [
                    _signed(sequence_hashes(hashes, SEED)[anchors[first]]),
                    _signed(around),
                    rows.column("doc").take(at),
                    rows.column("version").take(at),
                    pa.array((anchors[first] - words.bounds[owner[first]]).astype(np.int32)),
                ],
                names=["seed", "around", "doc", "version", "place"],
            )

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "version", "text").mapInArrow(run, f"seed bigint, around bigint, doc {doc}, version bigint, place int")


def _open_windows(docs: DataFrame, window: int) -> DataFrame:
    """The single windows around the anchors listed in ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            words = Words(texts)
            hashes = words.hashes()
            starts, anchors, owner = window_anchors(words, hashes, window, SEED)
            some = np.flatnonzero(_listed(rows.column("places"), words)[anchors]) if len(starts) else starts
            starts, anchors, owner = starts[some], anchors[some], owner[some]
            at = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [
                    _signed(sequence_hashes(hashes, SEED)[anchors]),
                    _signed(sequence_hashes(hashes, window)[starts]),
                    rows.column("doc").take(at),
                    rows.column("version").take(at),
                    pa.array((starts - words.bounds[owner]).astype(np.int32)),
                ],
                names=["seed", "words", "doc", "version", "start"],
            )

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"seed bigint, words bigint, doc {doc}, version bigint, start int")


def _listed(column: pa.Array, words: Words) -> np.ndarray:
    """Whether each word's position in its text is in the text's list."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    out = np.zeros(len(words), bool)
    out[column.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.bounds[:-1], sizes)] = True
    return out


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which windows of ``docs`` (``doc``, ``version``, ``text``) repeat a document with a smaller ``doc``.

    One row per document that has some: ``anchors``, word positions whose windows all repeat, and
    ``starts``, first words of single windows that do.
    """
    seeds = _seeds(docs, window)
    shared = seeds.groupBy("seed").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    shared = stored(shared.select("seed"), "dedup_shared_seeds")
    met = stored(seeds.join(shared, "seed"), "dedup_seeds")
    variants = stored(met.groupBy("seed", "around").agg(F.min("doc").alias("first")), "dedup_variants")
    several = stored(variants.groupBy("seed").agg((F.count("*") > 1).alias("several")), "dedup_several")
    judged = met.join(stored(variants.join(several, "seed"), "dedup_judged"), ["seed", "around"])
    place = F.col("place")
    places = stored(
        judged.filter((F.col("doc") > F.col("first")) | F.col("several"))
        .groupBy("doc", "version")
        .agg(
            F.collect_list(F.when(F.col("doc") > F.col("first"), place)).alias("anchors"),
            F.collect_list(F.when(F.col("doc") == F.col("first"), place)).alias("places"),
        ),
        "dedup_places",
    )
    unsure = places.filter(F.size("places") > 0).select("doc", "version", "places")
    # Few rows are left to shuffle, and with a shuffle no task runs two Python steps at once.
    opened = docs.filter(may_match(unsure, "doc")).join(unsure.hint("merge"), ["doc", "version"]).select("doc", "version", "text", "places")
    windows = stored(_open_windows(opened, window), "dedup_windows")
    earliest = windows.groupBy("seed", "words").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    earliest = stored(earliest.select("seed", "words", "first"), "dedup_earliest")
    single = windows.join(earliest, ["seed", "words"]).filter("doc > first")
    starts = single.groupBy("doc", "version").agg(F.collect_list("start").alias("starts"))
    return places.filter(F.size("anchors") > 0).select("doc", "version", "anchors").join(starts, ["doc", "version"], "full")


def _cut(texts: Texts, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    kept = np.flatnonzero(keep)
    owner = np.searchsorted(words.bounds, kept, side="right") - 1
    gap = np.append(owner[1:] == owner[:-1], False) if len(kept) else np.zeros(0, bool)
    edge = np.zeros(len(texts.bytes) + 2, np.int32)
    edge[words.starts[kept]] += 1
    edge[words.ends[kept] + gap] -= 1
    inside = np.cumsum(edge[: len(texts.bytes)]) > 0
    data = texts.bytes.copy()
    data[words.ends[kept[gap]]] = 0x20
    offsets = np.concatenate(([0], np.cumsum(inside)))[texts.offsets]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


def remove_repeats(df: DataFrame, row_id: str = "doc_id", text: str = "text", window: int = WINDOW, carry: Sequence[str] | None = None) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts in an earlier document.

    Words are runs of characters other than ASCII white space, compared unchanged; an earlier document
    is one with a smaller ``row_id``. Windows are judged on the input, so a passage stays in the first
    document that has it. Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by
    one space) to the columns in ``carry`` (default: all), replacing any of the same names.

    Null texts have no words. Rows that share an id never remove words from each other; rows without
    an id are left whole.
    """
    new = ["n_words", "n_removed", "kept_text"]
    carry = [c for c in (df.columns if carry is None else carry) if c not in new]
    # The version tells apart different texts under one id.
    version = F.xxhash64(F.col(f"`{text}`").cast("string"))
    keyed = df.select(F.col(f"`{row_id}`").alias("doc"), version.alias("version"), F.col(f"`{text}`").cast("string").alias("text"))
    found = stored(repeated_windows(keyed.filter("doc IS NOT NULL"), window), "dedup_found")
    docs = df.select(
        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)],
        F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{row_id}`").alias("doc"), version.alias("version"),
    )
    own = [f"c{i}" for i in range(len(carry))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            words = Words(texts)
            keep = np.ones(len(words), bool)
            repeated = _listed(rows.column("starts"), words)
            whole = _listed(rows.column("anchors"), words)
            if whole.any():
                starts, anchors, _ = window_anchors(words, words.hashes(), window, SEED)
                repeated[starts[whole[anchors]]] = True
            first = np.flatnonzero(repeated)
            if len(first):
                edge = np.zeros(len(words) + 1, np.int32)
                edge[first] += 1
                edge[first + window] -= 1
                keep = np.cumsum(edge[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(keep)))
            removed = words.counts - np.diff(left[words.bounds])
            yield pa.RecordBatch.from_arrays(
                [*[rows.column(c) for c in own], pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)), _cut(texts, words, keep)],
                names=[*own, *new],
            )

    # Documents without repeats are not shuffled. They are told apart where they are read, and the few others
    # are always shuffled to their repeats, so that no task runs two Python steps at once.
    marked = df.sparkSession.sparkContext.broadcast(marked_slots(found))

    def run_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(rows.filter(pa.array(~is_marked(marked.value, rows.column("slot").to_numpy()))) for rows, _ in slices(batches, "text"))

    joined = docs.filter(may_match(found, "doc")).join(found.hint("merge"), ["doc", "version"], "left").select(*own, "text", "anchors", "starts")
    nothing = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in ("anchors", "starts")]
    others = docs.select(*own, "text", *nothing, slot_of("doc").alias("slot"))
    fields = StructType([docs.schema[c] for c in own] + StructType.fromDDL("n_words bigint, n_removed bigint, kept_text string").fields)
    result = joined.mapInArrow(run, fields).union(others.mapInArrow(run_others, fields))
    return result.select(*[F.col(o).alias(c) for o, c in zip(own, carry)], *new)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeats of an earlier one, and a digest of what is kept."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), carry=["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
