"""Token counts and byte-level BPE against the tokenizers' own libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from recordflow.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from recordflow.llm.text import Texts
from recordflow.llm.token_counts import ChunkCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORD_PIECES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/word_bpe_49k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def noise() -> list[str]:
    """Random strings of parts that the split rules treat differently."""
    pick = random.Random(5)
    parts = ["'", "s", "t", "re", "ve", "ll", "r", " ", "  ", "\n", "\t", "a", "B", "é", "1", "²", "!", "*", "　", "\xa0", "\x85", "\x1c", "中", "😀", "é", "İ", "Σ", "ǅ", "<|endoftext|>", "'S", "the ", "ing", "\0"]
    made = ["".join(pick.choices(parts, k=pick.choice([1, 2, 3, 5, 8, 20, 60]))) for _ in range(1500)]
    return [*made, "=" * 3000, "ab" * 500 + " x", " " * 700]


def test_encoding_equals_the_library(library, noise):
    with open(RANKS, "rb") as f:
        own = ByteBpe(f.read())
    ids, begins = own.encode(Texts(pa.array(noise)))
    for text, a, b in zip(noise, begins, begins[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text), repr(text)


def test_counts_equal_the_library(noise):
    with open(WORD_PIECES, encoding="utf-8") as f:
        own = ChunkCounter(f.read())
    expected = [len(e.ids) for e in Tokenizer.from_file(WORD_PIECES).encode_batch(noise, add_special_tokens=False)]
    assert own.count(Texts(pa.array(noise))).tolist() == expected


def test_round_trip_and_offsets(docs, texts, library):
    encoded = encode_texts(docs, RANKS, carry=["doc_id", "n_tokens", "size"], offsets=True)
    rows = {r.doc_id: r for r in decode_ids(encoded, RANKS).collect()}
    assert len(rows) == len(texts)
    at_once = {r.doc_id: bytes(r.decoded) for r in encode_texts(docs, RANKS, decoded=True).collect()}
    assert at_once == {i: (t or "").encode() for i, t in texts}
    for i, text in texts:
        data, ids = (text or "").encode(), np.frombuffer(rows[i].token_ids, "<u4")
        ends = np.frombuffer(rows[i].token_ends, "<u4").tolist()
        assert bytes(rows[i].decoded) == data and rows[i].size == "keep me"
        assert ids.tolist() == library.encode_ordinary(text or "") and rows[i].n_tokens == len(ids)
        assert [data[a:b] for a, b in zip([0, *ends], ends)] == [library.decode_single_token_bytes(t) for t in ids]


def test_counts_of_a_table(docs, texts, no_docs):
    library = Tokenizer.from_file(WORD_PIECES)
    rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, WORD_PIECES).collect()}
    assert rows == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts}
    assert count_tokens(no_docs, WORD_PIECES).count() == encode_texts(no_docs, RANKS).count() == 0
