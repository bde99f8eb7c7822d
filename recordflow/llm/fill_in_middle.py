"""Fill-in-the-middle examples: texts cut into a prefix, a middle and a suffix, with the middle last.

Texts are cut between lines. Whole record batches are cut at once with Arrow's compute functions: texts
split into lists of lines, the lines laid end to end with the text that each came from, the lines of each
part taken out and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.llm.text import slices

#: Set before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def _draws(seed: int, id: str) -> list[Column]:
    """Four whole numbers below 2^32 for each row, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id}`").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def cut_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """The number of lines of each text, and its prefix, middle and suffix.

    A line ends with its line feed; what follows the last one is a line unless it is empty. For a text
    of n lines the prefix ends after ``first % (n + 1)`` or ``second % (n + 1)`` lines, whichever is less,
    and the middle after the other.
    """
    pieces = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    parents = pc.list_parent_indices(pieces).to_numpy()
    counts = pc.list_value_length(pieces).to_numpy()
    starts = np.concatenate(([0], np.cumsum(counts)))[:-1]
    ordinals = np.arange(len(parents)) - starts[parents]
    last = ordinals == counts[parents] - 1
    lines = pc.binary_join_element_wise(pieces.flatten(), pc.if_else(pa.array(last), "", "\n").cast(pa.large_string()), pa.scalar("", pa.large_string()))
    n = counts - (pc.binary_length(lines).to_numpy()[starts + counts - 1] == 0)

    cuts = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)
    # What an empty last piece belongs to makes no difference.
    role = (ordinals >= cuts[0][parents]).astype(int) + (ordinals >= cuts[1][parents])
    parts = []
    for k in range(3):
        sizes = np.bincount(parents[role == k], minlength=len(texts))
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int64())
        lists = pa.LargeListArray.from_arrays(offsets, lines.filter(pa.array(role == k)))
        parts.append(pc.binary_join(lists, pa.scalar("", pa.large_string())))
    return pa.array(n, pa.int64()), parts


def fill_in_middle(
    df: DataFrame,
    text: str = "text",
    id: str = "doc_id",
    carry: Sequence[str] = ("doc_id",),
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
) -> DataFrame:
    """Rearrange texts for training to fill in a missing middle; one row per input row.

    ``percent`` of the texts are cut at random places between lines and written as ``<P>`` prefix ``<S>``
    suffix ``<M>`` middle ('psm'), or for ``suffix_first_percent`` of them as ``<S>`` suffix ``<P>`` prefix
    ``<M>`` middle ('spm'). Empty texts, and texts that hold a marker, stay as they are ('plain'). Adds the
    number of lines ``n``, ``form``, ``prefix_chars`` and ``middle_chars`` (null where plain) and
    ``output``, from which :func:`restored` rebuilds the text.

    The places depend on ``seed`` and the id only, so repeated rows are cut alike; null ids count as
    empty ones. A null text counts as empty. Columns in ``carry`` are kept; new ones replace those of the
    same name.
    """
    new = {"n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output": "string"}
    kept = [c for c in carry if c not in new]
    draws = [d.alias(f"__draw{k}") for k, d in enumerate(_draws(seed, id))]
    source = df.select(*[F.col(f"`{c}`") for c in kept], *draws, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("__text"))
    fields = StructType([source.schema[c] for c in kept] + StructType.fromDDL(", ".join(f"`{c}` {kind}" for c, kind in new.items())).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_mark, suffix_mark, middle_mark = (pa.scalar(m, pa.large_string()) for m in MARKERS)
        for rows, _ in slices(batches, "__text"):
            texts = rows.column("__text")
            h = [rows.column(f"__draw{k}").to_numpy() for k in range(4)]
            n, (prefix, middle, suffix) = cut_lines(texts, h[0], h[1])
            plain = pc.or_(pc.equal(texts, ""), pa.array(h[2] % 100 >= percent))
            for mark in MARKERS:
                plain = pc.or_(plain, pc.match_substring(texts, mark))
            spm = pa.array(h[3] % 100 < suffix_first_percent)
            join = lambda *parts: pc.binary_join_element_wise(*parts, pa.scalar("", pa.large_string()))
            first = pc.if_else(spm, join(suffix_mark, suffix, prefix_mark, prefix), join(prefix_mark, prefix, suffix_mark, suffix))
            output = pc.if_else(plain, texts.cast(pa.large_string()), join(first, middle_mark, middle))
            form = pc.if_else(plain, PLAIN, pc.if_else(spm, SUFFIX_FIRST, PREFIX_FIRST))
            chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], n, form, *chars, output.cast(pa.string())], names=fields.names)

    return source.mapInArrow(run, fields)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "|".join(MARKERS), -1)
    psm = F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2))
    spm = F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))
    return F.when(form == PREFIX_FIRST, psm).when(form == SUFFIX_FIRST, spm).otherwise(output)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged, with hashes of what was written and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    rebuilt = restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(rebuilt).alias("restored_sha256")
    )
