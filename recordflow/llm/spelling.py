"""Spelling variants: words of a corpus one edit apart, grouped under the most frequent one.

A letter added to a word changes its letter counts by one, and a letter replaced changes two of them by
one, so the squared distance between the letter counts of two such words is one or two. Gram matrices of
letter counts give these distances for whole blocks of words; only pairs within reach are compared letter
by letter. A block holds the words of two neighbouring lengths that have the same number of letters in
each of several groups once the longer ones lose a letter, so any two words one edit apart meet in one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.text import mix
from recordflow.storage import stored

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
#: Rows that one call compares, block by block.
PART_ROWS = 100_000
#: Rows of a Gram matrix made at once.
_CHUNK = 1024
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(df: DataFrame, text: str = "text", id: str = "doc_id", min_length: int = 7, drop_one_in: int = 31) -> DataFrame:
    """Occurrences of every word of at least ``min_length`` letters: ``word``, ``n``.

    Words are runs of Latin letters, with A to Z in lower case. One in ``drop_one_in`` pairs of row and
    word loses a letter (0: none), chosen by a hash of both, which adds misspellings at a known rate.
    """
    found = F.regexp_extract_all(F.translate(F.col(f"`{text}`").cast("string"), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    long = F.filter(found, lambda w: F.length(w) >= min_length)
    words = df.select(F.coalesce(F.col(f"`{id}`").cast("string"), F.lit("")).alias("id"), F.explode(long).alias("word"))
    if drop_one_in:
        words = words.withColumn("hash", F.crc32(F.concat("id", F.lit(":"), "word").cast("binary")))
        at = (F.col("hash") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring(F.col("word"), at + 2, F.length("word")))
        words = words.select(F.when(F.col("hash") % drop_one_in == 0, shorter).otherwise(F.col("word")).alias("word"))
        words = words.filter(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters end to end, one byte each, and where each word begins, with the end of the last."""
    words = words.to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.concatenate(([0], np.cumsum(lengths)))


def _blocked(words: DataFrame, groups: int, parts: int) -> DataFrame:
    """Each word in every block it belongs to: once whole (``gone`` -1), and once without a letter of
    each group that it has letters of (``gone`` is the group, ``first`` whether it is the word's first)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = mix(np.arange(1, groups + 1, dtype=np.uint64))
        for batch in batches:
            data, at = _letters(batch.column(0))
            if not len(data):
                continue
            owner = np.repeat(np.arange(batch.num_rows), np.diff(at))
            held = np.bincount(owner * groups + data % groups, minlength=batch.num_rows * groups).reshape(-1, groups)
            # A sum of weights stands for the counts of all groups, and with them for the length.
            whole = (held.astype(np.uint64) * weight).sum(axis=1, dtype=np.uint64)
            row, gone = np.nonzero(held)
            first = np.concatenate(([True], row[1:] != row[:-1]))
            block = np.concatenate([whole, whole[row] - weight[gone]])
            rows = np.concatenate([np.arange(batch.num_rows), row])
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((mix(block.copy()) % np.uint64(parts)).astype(np.int64)),
                    pa.array(block.view(np.int64)),
                    taken.column(0),
                    taken.column(1),
                    pa.array(np.concatenate([np.full(batch.num_rows, -1), gone]).astype(np.int32)),
                    pa.array(np.concatenate([np.zeros(batch.num_rows, bool), first])),
                ],
                names=["part", "block", "word", "n", "gone", "first"],
            )

    return words.select("word", "n").mapInArrow(run, "part bigint, block bigint, word string, n bigint, gone int, first boolean")


def _near(letters: np.ndarray, whole: np.ndarray, gone: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one block that are one edit apart. The ``whole`` words are a letter shorter than
    the others, and their last column of ``letters`` is empty."""
    n, width = letters.shape
    known, code = np.unique(letters, return_inverse=True)
    code = code.reshape(n, width) + np.arange(n)[:, None] * len(known)
    counts = np.bincount(code.ravel(), minlength=n * len(known)).reshape(n, -1).astype(np.float32)
    counts[:, 0] *= known[0] != 0  # an empty column is no letter
    square = (counts * counts).sum(axis=1)
    left, right = [], []
    longer = np.flatnonzero(~whole)
    for i in range(0, len(longer), _CHUNK):
        rows = longer[i : i + _CHUNK]
        distance = square[rows, None] + square - 2 * (counts[rows] @ counts.T)
        a, b = np.nonzero(distance <= 2)
        a, reach = rows[a], distance[a, b]
        both = ~whole[b]
        # Words with the same letters in each group meet in several blocks and count in the first.
        fits = np.where(both, (reach == 2) & (a < b) & ((gone[a] != gone[b]) | first[a]), reach == 1)
        a, b, both = a[fits], b[fits], both[fits]
        x, y = letters[a], letters[b]
        differs = x != y
        replaced = differs.sum(axis=1) == 1
        # The longer word without its letter at the first difference must go on like the shorter one.
        start = differs.argmax(axis=1)
        added = ((x[:, 1:] == y[:, :-1]) | (np.arange(width - 1) < start[:, None])).all(axis=1)
        found = np.where(both, replaced, added)
        left.append(a[found])
        right.append(b[found])
    return np.concatenate(left or [longer]), np.concatenate(right or [longer])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one letter added, left out or replaced, in both directions:
    ``word``, ``near`` and ``near_n``. ``words`` has each ``word`` of Latin letters once, with its ``n``.
    """
    many = words.count()
    # More words need smaller blocks; each word is in one more than it has groups.
    groups = max(4, min(16, math.ceil(math.log2(many + 1) * 0.6)))
    parts = many * 7 // PART_ROWS + 1

    def compare(part: pa.Table) -> pa.Table:
        part = part.combine_chunks().sort_by("block")
        data, at = _letters(part["word"])
        data = np.append(data, np.uint8(0))
        block, gone, first = (part[c].to_numpy() for c in ("block", "gone", "first"))
        cuts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(cuts, cuts[1:]):
            whole = gone[start:end] == -1
            if end - start < 2 or whole.all():
                continue
            sizes = np.diff(at[start : end + 1])
            width = int(sizes.max())
            place = np.arange(width)
            letters = np.where(place < sizes[:, None], data[np.minimum(at[start:end, None] + place, len(data) - 1)], 0)
            a, b = _near(letters, whole, gone[start:end], first[start:end])
            left.append(a + start)
            right.append(b + start)
        a, b = np.concatenate(left), np.concatenate(right)
        a, b = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
        return pa.table({"word": part["word"].take(a), "near": part["word"].take(b), "near_n": part["n"].take(b)})

    return _blocked(words, groups, parts).groupBy("part").applyInArrow(compare, "word string, near string, near_n bigint")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Group words under the spelling they are probably meant to be.

    ``words`` has ``word`` and its occurrences ``n``. A word's ``form`` is the most frequent word one edit
    away (the first in code-point order of equals) if that occurs at least ``ratio`` times as often, else
    null. ``root`` follows forms to the last one; a word without a form is its own. ``n_near`` counts the
    words one edit away and ``form_n`` is the form's ``n``.
    """
    words = stored(words.select("word", "n"), "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.less")
    near = words.join(near, "word", "left").withColumn("formed", form_n >= F.col("n") * ratio)
    near = near.select(
        "word",
        F.when(F.col("formed"), F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("formed"), form_n).alias("form_n"),
    )
    near = stored(near, "spelling_forms")

    # Every step leads to a word that is more frequent, so there are few; each round doubles them.
    roots = near.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "spelling_roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among all words of the documents that occur at least twice."""
    counts = count_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return spelling_variants(counts.filter("n >= 2"))
