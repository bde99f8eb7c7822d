"""Quality rules: plain counts over a text, and its perplexity under a model of the whole corpus.

The model is an interpolated modified Kneser-Ney model over the bytes of UTF-8 text, one for all
languages. An n-gram counts as often as different bytes precede it, so copies of a text or passage add
nothing and cannot vouch for each other. Each of these is judged by all the others, so that an n-gram
which occurs nowhere else falls back to shorter ones. The model is a table with a row for each n-gram, as
large as the corpus makes it; texts are scored in parts, each joined with the n-grams that it holds. A text is
rejected when its perplexity leaves the band of its language: too low for boilerplate and mechanical
repetition, too high for garbled text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from recordflow.llm.text import Texts, Words, hash_spans, mix, sequence_hashes, slices
from recordflow.storage import stored

#: Bytes of an n-gram in the model, with the one before it.
ORDER = 5
#: Text bytes that are scored together.
PART_BYTES = 16 << 20
#: Texts that quartiles need to be stable.
BAND_TEXTS = 100
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_FLUSH = 2_000_000


def grams(texts: Texts) -> np.ndarray:
    """The n-gram that ends at each byte, its bytes packed into one integer, the latest lowest.

    Bytes before the start of a text count as zero.
    """
    data = texts.bytes.astype(np.int64)
    out = data.copy()
    for k in range(1, ORDER):
        out[k:] |= data[:-k] << (8 * k)
    sizes = np.diff(texts.offsets)
    for k in range(ORDER - 1):
        at = texts.offsets[:-1][sizes > k] + k
        out[at] &= _mask(k + 1)
    return out


def count_grams(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each n-gram occurs in all texts: ``gram``, ``n``. Counted per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, texts in slices(batches, "text"):
            new, n = np.unique(grams(texts), return_counts=True)
            codes, which = np.unique(np.concatenate([codes, new]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, n]), len(codes)).astype(np.int64)
            if len(codes) > _FLUSH:
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["gram", "n"])
                codes, counts = codes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["gram", "n"])

    source = df.select(F.col(f"`{text}`").cast("string").alias("text"))
    return source.mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def ngram_costs(counts: DataFrame) -> DataFrame:
    """What each n-gram's last byte costs after the others: ``gram``, ``cost``, from ``count_grams``.

    The n-grams of the result are a byte shorter, and count as often as different bytes precede them. The
    cost is the negative logarithm of the probability by all others of these.
    """
    level, levels = counts, []
    for k in range(ORDER - 1, 0, -1):
        level = level.groupBy(F.col("gram").bitwiseAND(_mask(k)).alias("gram")).agg(F.count("*").alias("n"))
        levels.append(level.select(F.lit(k).alias("order"), "gram", "n"))
    grams = stored(reduce(DataFrame.union, levels), "ngram_orders")

    discount = fewer = F.lit(0.0)
    for order, *seen in grams.groupBy("order").agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).collect():
        n1, n2, n3, n4 = (max(1, x) for x in seen)
        y = n1 / (n1 + 2 * n2)
        own = F.array(F.lit(0.0), *[F.lit(float(min(max(i - (i + 1) * y * b / a, 0.05), i))) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))])
        discount = F.when(F.col("order") == order, own[F.least("n", F.lit(3)).cast("int")]).otherwise(discount)
        fewer = F.when(F.col("order") == order, own[F.least(F.col("n") - 1, F.lit(3)).cast("int")]).otherwise(fewer)
    context = Window.partitionBy("order", F.shiftright("gram", 8))  # at most 256 rows each
    grams = grams.withColumns({"discount": discount, "fewer": fewer})
    grams = stored(grams.withColumns({"total": F.sum("n").over(context), "spare": F.sum("discount").over(context)}), "ngram_discounts")

    lower = None
    for k in range(1, ORDER):
        level = grams.filter(F.col("order") == k).withColumn("suffix", F.col("gram").bitwiseAND(_mask(k - 1)))
        level = level.withColumns({"below": F.lit(1 / 256), "below_others": F.lit(1 / 256)}) if k == 1 else level.join(lower, "suffix")
        p = (F.col("n") - F.col("discount") + F.col("spare") * F.col("below")) / F.col("total")
        # Without one occurrence; the last one takes a shorter n-gram's with it.
        rest = F.when(F.col("n") == 1, F.col("below_others")).otherwise(F.col("below"))
        spare = F.col("spare") - F.col("discount") + F.col("fewer")
        others = F.when(F.col("total") == 1, rest).otherwise((F.col("n") - 1 - F.col("fewer") + spare * rest) / F.greatest(F.col("total") - 1, F.lit(1)))
        lower = level.select(F.col("gram").alias("suffix"), p.alias("below"), others.alias("below_others"))
    return lower.select(F.col("suffix").alias("gram"), (-F.log("below_others")).alias("cost"))


def _mask(order: int) -> int:
    return (1 << (8 * order)) - 1


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word windows."""
    words, data = Words(texts), texts.bytes
    # Characters that are no continuation bytes; white space is one byte each.
    white = len(data) and _per_text(np.isin(data, [0x20, *range(0x09, 0x0E)]), texts.offsets)
    chars = _per_text((data & 0xC0) != 0x80, texts.offsets) - white

    # Lines with a word. Two are equal when their hashes and texts are.
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, texts.offsets)
    starts, ends = breaks[:-1], breaks[1:]
    ends = ends - ((ends > starts) & (data[ends - 1] == 10)) if len(starts) else ends
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    _, first = np.unique(mix(hash_spans(data, starts, ends) + owner.astype(np.uint64)), return_index=True)
    lines = np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))

    at, owner = words.windows(3)
    key = mix(sequence_hashes(words.hashes(), 3)[at] + owner.astype(np.uint64)) if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(key) else at
    covered = np.zeros(len(words) + 2, bool)
    for k in range(3):
        covered[again + k] = True
    return {
        "n_words": words.counts,
        "word_chars": chars,
        "n_symbols": _per_text(_SYMBOLS[data], texts.offsets),
        "n_dup_lines": lines,
        "n_repeat_words": _per_text(covered[: len(words)], words.bounds),
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def score_texts(df: DataFrame, text: str = "text", carry: Sequence[str] = ("doc_id", "lang")) -> DataFrame:
    """Add the plain counts, and the cross-entropy per byte and per word (null without words).

    The model is that of all texts of the DataFrame. Texts are dealt into parts by a hash of their row;
    each part asks for the cost of its distinct n-grams once.
    """
    counts = stored(count_grams(df, text), "ngram_counts")
    parts = (counts.agg(F.sum("n")).first()[0] or 0) // PART_BYTES + 1
    kept = [c for c in carry if c not in (*COUNTS, "byte_entropy", "word_entropy")]
    source = df.select(*[F.col(f"`{c}`") for c in kept])
    # A text that is carried along is held once.
    own = text if text in kept and source.schema[text].dataType == StringType() else "__text"
    if own not in kept:
        source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(own))
    hashed = [f"`{f.name}`" for f in source.schema if "map<" not in f.dataType.simpleString()]
    source = source.withColumn("__part", F.pmod(F.xxhash64(*hashed), F.lit(parts)))

    def distinct(part: pa.Table) -> pa.Table:
        codes = [np.unique(grams(texts) & _mask(ORDER - 1)) for _, texts in slices(part.to_batches(), own)]
        codes = np.unique(np.concatenate(codes))
        return pa.table({"part": np.full(len(codes), part["__part"][0].as_py()), "gram": codes})

    asked = source.groupBy("__part").applyInArrow(distinct, "part bigint, gram bigint")
    costs = asked.join(ngram_costs(counts), "gram").select("part", "gram", F.col("cost").cast("float").alias("cost"))

    new = dict.fromkeys(COUNTS, "bigint") | {"byte_entropy": "double", "word_entropy": "double"}
    fields = StructType([source.schema[c] for c in kept] + StructType.fromDDL(", ".join(f"{c} {kind}" for c, kind in new.items())).fields)

    def score(part: pa.Table, costs: pa.Table) -> pa.Table:
        codes, cost = costs["gram"].to_numpy(), costs["cost"].to_numpy()
        order = np.argsort(codes)
        codes, cost = codes[order], cost[order].astype(float)
        out = []
        for rows, texts in slices(part.to_batches(), own):
            made = text_counts(texts)
            total = _per_text(cost[np.searchsorted(codes, grams(texts) & _mask(ORDER - 1))], texts.offsets)
            sizes = {"byte_entropy": np.diff(texts.offsets), "word_entropy": made["n_words"]}
            values = [pa.array(made[c].astype(np.int64)) for c in COUNTS]
            values += [pa.array(total / np.maximum(n, 1), mask=made["n_words"] == 0) for n in sizes.values()]
            out.append(pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + values, names=fields.names))
        return pa.Table.from_batches(out)

    # Every part has texts; one whose texts are all empty has no costs.
    return source.groupBy("__part").cogroup(costs.groupBy("part")).applyInArrow(score, fields)


def quality_verdicts(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    carry: Sequence[str] = ("doc_id",),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    fence: float = 3.0,
) -> DataFrame:
    """Judge every text of a DataFrame by the rules; one row per input row.

    ``base_failed`` marks texts under ``min_words`` words or with more than ``max_repeat_percent``
    percent of their words in repeated three-word windows. Of the others, ``kept`` are those whose
    entropy per byte and per word (the logarithm of perplexity) lie within ``fence`` interquartile
    ranges of the quartiles. These are measured among texts of the same language and a similar length
    (the same power of two of words), since the mean of a short text fluctuates more; copies count
    once. With under ``BAND_TEXTS`` such texts the quartiles are those of the language, with a range
    widened for texts shorter than its median by the square root of the ratio; with as few in the
    language, those of all texts. Null and empty texts fail. Columns in
    ``carry`` are kept; new ones replace those of the same name.
    """
    source = df.withColumn("__lang", F.col(f"`{lang}`").cast("string"))
    scored = stored(score_texts(source, text, [*carry, "__lang"]), "quality_scores")
    scored = scored.withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    )
    scored = scored.withColumn("__length", F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int"))
    measures = ("byte_entropy", "word_entropy")
    passed = scored.filter(~F.col("base_failed")).select("__lang", "__length", "n_words", *measures).distinct()

    def bands(name: str, *by: str) -> DataFrame:
        values = [F.percentile_approx(m, [0.25, 0.75], 10_000).alias(m) for m in measures]
        band = F.struct(*[F.col(m) for m in measures], F.col("words")).alias(name)
        found = passed.groupBy(*by).agg(F.count("*").alias("n"), F.percentile_approx("n_words", 0.5, 10_000).alias("words"), *values)
        return found.filter((F.col("n") >= BAND_TEXTS) | F.lit(not by)).select(*by, band)

    judged = scored.join(stored(bands("__similar", "__lang", "__length"), "quality_bands"), ["__lang", "__length"], "left")
    judged = judged.join(stored(bands("__own", "__lang"), "quality_bands"), "__lang", "left").crossJoin(F.broadcast(bands("__all")))
    wider = F.coalesce(F.col("__own"), F.col("__all"))
    widening = F.when(F.col("__similar").isNotNull(), 1.0).otherwise(F.greatest(F.lit(1.0), F.sqrt(wider["words"] / F.greatest("n_words", F.lit(1)))))
    inside = ~F.col("base_failed")
    for m in measures:
        low, high = (F.coalesce(F.col("__similar")[m], wider[m])[i] for i in (0, 1))
        margin = fence * (high - low) * widening
        inside = inside & F.col(m).between(low - margin, high + margin)
    return judged.withColumn("kept", F.coalesce(inside, F.lit(False))).drop("__lang", "__length", "__similar", "__own", "__all")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules over all documents: counts, whether the plain rules failed, and the verdict."""
    verdicts = quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return verdicts.select("doc_id", *COUNTS, "base_failed", "kept", "byte_entropy", "word_entropy")
