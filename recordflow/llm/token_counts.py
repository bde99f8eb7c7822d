"""Token counts of whole texts under a word-piece BPE tokenizer file.

A text is cut at ASCII white space, which the tokenizer drops, so its count is the sum over its
chunks. Distinct chunks are normalised and pre-tokenised by the tokenizer's own rules; the pieces
are then merged as ragged arrays, each taking its lowest-ranked pair in every round, and the symbols
that survive are counted.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm.merging import PairTable, PieceCache
from recordflow.llm.text import Texts, Words, map_texts, once_per_worker

TOKEN_LIMIT = 2048


class ChunkCounter:
    """Counts the tokens of chunks of text under one tokenizer file (JSON, BPE with word ends)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, rules = spec["model"], Tokenizer.from_str(content)
        self.normalizer, self.pre_tokenizer = rules.normalizer, rules.pre_tokenizer
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = PairTable(
            [vocabulary[a] for a, _ in merges], [vocabulary[b] for _, b in merges], range(len(merges)), [vocabulary[a + b] for a, b in merges]
        )
        # Ids of single characters, inside a word and at its end.
        top = max(ord(c) for c in vocabulary if len(c) == 1) + 1
        self.inner, self.final = np.zeros(top, np.int32), np.zeros(top, np.int32)
        for c in (c for c in vocabulary if len(c) == 1):
            self.inner[ord(c)], self.final[ord(c)] = vocabulary[c], vocabulary[c + self.suffix]
        self.cache = PieceCache(self._count_new)

    def _pieces(self, chunk: str) -> tuple[int, list[str]]:
        """Special tokens in a chunk, and its other pieces as byte characters."""
        for s in self.special:
            if s in chunk:
                before, _, rest = chunk.partition(s)
                (a, x), (b, y) = self._pieces(before), self._pieces(rest)
                return a + b + 1, x + y
        return 0, [p for p, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(chunk))] if chunk else []

    def _count_new(self, chunks: list[bytes]) -> list[int]:
        counts, owners, pieces = np.zeros(len(chunks), np.int64), [], []
        for i, chunk in enumerate(chunks):
            word = chunk.decode().strip(" \t\n\v\f\r")
            special, own = (0, [word.lower()]) if word.isascii() and word.isalpha() else self._pieces(word)
            counts[i] = special
            pieces += own
            owners += [i] * len(own)
        if pieces:
            lengths = np.array([len(p) for p in pieces])
            points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
            symbols = self.inner[points]
            last = np.cumsum(lengths) - 1
            symbols[last] = self.final[points[last]]
            _, left = self.pairs.merge(symbols, lengths)
            np.add.at(counts, owners, left)
        return counts.tolist()

    def count(self, texts: Texts) -> np.ndarray:
        """Tokens of each text."""
        words = Words(texts)
        if not len(words):
            return np.zeros(len(texts), np.int64)
        # A chunk runs from one word's start to the next, so that chunks need no copy. White space
        # between words, that which opens the next text included, adds no tokens.
        cuts = np.append(words.starts, texts.offsets[-1])
        chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(cuts), pa.py_buffer(texts.bytes)])
        distinct = chunks.dictionary_encode()
        counts = np.array(self.cache.lookup(distinct.dictionary.to_pylist()), np.int64)[distinct.indices.to_numpy()]
        total = np.concatenate(([0], np.cumsum(counts)))
        return total[words.bounds[1:]] - total[words.bounds[:-1]]


def count_tokens(df: DataFrame, tokenizer_path: str, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Counts are those of the tokenizer's library without begin, end or other added tokens; the
    strings of special tokens inside a text count as one token each. Null and empty texts count 0.
    Columns in ``carry`` are kept; new ones replace those of the same name.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        data = f.read()
    content, key = df.sparkSession.sparkContext.broadcast(data), f"ChunkCounter {hashlib.sha256(data.encode()).hexdigest()}"

    def count(texts: Texts) -> dict[str, pa.Array]:
        counter = once_per_worker(key, lambda: ChunkCounter(content.value))
        return {"n_bytes": pa.array(np.diff(texts.offsets)), "n_tokens": pa.array(counter.count(texts))}

    return map_texts(df, count, {"n_bytes": "bigint", "n_tokens": "bigint"}, text, carry)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
