"""A corpus prepared for language-model training, stage by stage.

Every stage takes the documents its predecessor kept and returns documents with the same columns; the
last one returns tokens. ``run`` applies all stages, writing each result before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.byte_bpe import encode_texts
from recordflow.llm.mixing import mix_sources
from recordflow.llm.ngram_join import near_duplicates
from recordflow.llm.quality_rules import quality_verdicts
from recordflow.llm.substring_dedup import remove_repeats
from recordflow.storage import stored


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns a stage reads, and each document as a whole, apart from what the stage adds."""
    return docs.select(*columns, F.struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    judged = quality_verdicts(docs.select("text", "lang", others), carry=["text", "document"]).filter("kept")
    return judged.select(*[F.col("text" if c == "text" else f"document.`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates.

    Documents without an id belong to no class and stay.
    """
    others = near_duplicates(docs).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(stored(others, "pipeline_duplicates"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; texts without any keep their white space."""
    cut = remove_repeats(_packed(docs, "doc_id", "text"), carry=["document"])
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    shorter = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("document.n_chars"))
    changed = {"text": text, "n_chars": shorter}
    return cut.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources asks; those it does not take go."""
    mixed = mix_sources(_packed(docs, "doc_id", "source", "text"), carry=["document"]).filter("taken > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ids are packed little-endian unsigned 32-bit integers."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), carry=["doc_id", "source"])


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
