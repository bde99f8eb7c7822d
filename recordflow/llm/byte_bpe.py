"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pieces as this pattern's matches would cut them::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without a regular expression. Every code point gets a class, which includes what the pattern
looks ahead for; each class is a transition function over the few states a match can be in. Function
composition is associative, so the state before every character comes from a scan over compositions,
held as indices into a table of all functions that can arise. Distinct pieces are then merged once
each and cached.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from recordflow.llm.merging import PairTable, PieceCache
from recordflow.llm.text import Texts, map_texts, once_per_worker

# Character classes. LAST_* is white space followed by something else; APOSTROPHE_n opens a
# contraction of n letters if a piece starts there.
LETTER, NUMBER, OTHER, APOSTROPHE_1, APOSTROPHE_2, LAST_SPACE, LAST_WHITE, WHITE = range(8)
# What the current match is: open to nothing further, a run of one class, a space that may open a
# run, white space, or a contraction with so many letters to come.
FRESH, LETTERS, NUMBERS, OTHERS, SPACE, WHITES, ONE_MORE, TWO_MORE = range(8)

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_BLOCK = 256


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether the character starts a piece."""
    if kind == LETTER:
        if state in (ONE_MORE, TWO_MORE):
            return (FRESH if state == ONE_MORE else ONE_MORE), False
        return LETTERS, state not in (LETTERS, SPACE)
    if kind == NUMBER:
        return NUMBERS, state not in (NUMBERS, SPACE)
    if kind in (OTHER, APOSTROPHE_1, APOSTROPHE_2):
        if kind == OTHER or state in (OTHERS, SPACE):
            return OTHERS, state not in (OTHERS, SPACE)
        return (ONE_MORE if kind == APOSTROPHE_1 else TWO_MORE), True
    if kind == WHITE:
        return WHITES, state != WHITES
    return (SPACE if kind == LAST_SPACE else FRESH), True


@lru_cache(maxsize=1)
def _machine() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All transition functions that compositions of single characters reach: their values by
    state, the table of compositions (first, then second), and the piece starts by state and class.

    Functions 0 to 7 belong to the classes, 8 to 15 to the same classes at the start of a text,
    where the state before does not matter.
    """
    single = [tuple(_step(s, k)[0] for s in range(8)) for k in range(8)]
    functions = single + [(f[FRESH],) * 8 for f in single]
    index = {}
    for i, f in enumerate(functions):
        index.setdefault(f, i)
    done = 0
    while done < len(functions):
        f = functions[done]
        for g in single:
            h = tuple(g[s] for s in f)
            if h not in index:
                index[h] = len(functions)
                functions.append(h)
        done += 1
    values = np.array(functions, np.uint8)
    composed = np.array([[index[tuple(g[s] for s in f)] if (tuple(g[s] for s in f)) in index else 0 for g in functions] for f in functions], np.uint8)
    starts = np.array([[_step(s, k)[1] for k in range(8)] for s in range(8)])
    return values, composed, starts


def _scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Inclusive scan: entry i is the composition of functions 0 to i."""
    n = len(functions)
    if n <= _BLOCK:
        out = functions.copy()
        step = 1
        while step < n:
            out[step:] = composed[out[:-step], out[step:]]
            step *= 2
        return out
    blocks = -(-n // _BLOCK)
    grid = np.zeros(blocks * _BLOCK, np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(blocks, _BLOCK).T)
    for j in range(1, _BLOCK):
        grid[j] = composed[grid[j - 1], grid[j]]
    before = _scan(grid[-1, :-1], composed)
    grid[:, 1:] = composed[before[None, :], grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, white space as WHITE."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    out[WHITE_SPACE] = WHITE
    return out


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of valid UTF-8 bytes, and the position of each one's first byte."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[at].astype(np.int32)
    if len(at) == len(data):
        return first, at
    points = first.copy()
    for lead, length, mask in ((0xC0, 2, 0x1F), (0xE0, 3, 0x0F), (0xF0, 4, 0x07)):
        some = np.flatnonzero(first >= lead)
        value = first[some] & mask
        for k in range(1, length):
            value = value << 6 | (data[np.minimum(at[some] + k, len(data) - 1)] & 0x3F)
        points[some] = value
    return points, at


def piece_offsets(texts: Texts) -> np.ndarray:
    """Byte offsets at which pieces start, and the end; pieces never span two texts."""
    if not len(texts.bytes):
        return np.zeros(1, np.int64)
    points, at = code_points(texts.bytes)
    kind = _classes()[points]
    opening = np.searchsorted(at, texts.offsets[:-1][np.diff(texts.offsets) > 0])
    last = np.zeros(len(at), bool)
    last[opening[1:] - 1] = True
    last[-1] = True

    white = kind == WHITE
    ends = white & ~last
    ends[:-1] &= ~white[1:]
    kind[ends] = np.where(points[ends] == 0x20, LAST_SPACE, LAST_WHITE)

    quote = np.flatnonzero((points == 0x27) & ~last)
    following = points[quote + 1]
    kind[quote[np.isin(following, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
    two = quote[~last[quote + 1]]
    pair = points[two + 1] << 8 | points[np.minimum(two + 2, len(at) - 1)]
    kind[two[np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (points[two + 1] < 128)]] = APOSTROPHE_2

    values, composed, starts = _machine()
    functions = kind.copy()
    functions[opening] += 8
    state = np.empty(len(at), np.uint8)
    state[0] = FRESH
    state[1:] = values[_scan(functions, composed)[:-1], FRESH]
    state[opening] = FRESH
    return np.append(at[starts[state, kind]], len(texts.bytes))


class ByteBpe:
    """Encoder and decoder for one file of ranks: base64 of a token's bytes and its id per line."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks_file.splitlines() if line)}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        left, right, whole = np.array(pairs, np.int64).T
        self.pairs = PairTable(left, right, whole, whole)
        self.whole = {t: np.uint32(i).tobytes() for t, i in ranks.items()}
        self.cache = PieceCache(self._encode_new)
        by_id = [b""] * (max(ranks.values()) + 1)
        for t, i in ranks.items():
            by_id[i] = t
        self.tokens = pa.array(by_id, pa.large_binary())

    def _encode_new(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece; a piece that is itself a token stays whole."""
        out = [self.whole.get(p) for p in pieces]
        todo = [i for i, x in enumerate(out) if x is None]
        if todo:
            lengths = np.array([len(pieces[i]) for i in todo])
            symbols = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in todo]), np.uint8)]
            ids, left = self.pairs.merge(symbols, lengths)
            packed, ends = ids.astype("<u4").tobytes(), np.cumsum(left * 4).tolist()
            for i, a, b in zip(todo, [0, *ends], ends):
                out[i] = packed[a:b]
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset of each text's first id."""
        cuts = piece_offsets(texts)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(texts.bytes)])
        distinct = pieces.dictionary_encode()
        which = distinct.indices.to_numpy()
        known = self.cache.lookup(distinct.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(known), "<u4")
        sizes = np.array([len(k) for k in known], np.int64) // 4
        begins = np.concatenate(([0], np.cumsum(sizes)))[:-1] if len(sizes) else sizes
        n = sizes[which]
        ends = np.concatenate(([0], np.cumsum(n)))
        ids = flat[np.repeat(begins[which] - ends[:-1], n) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts[:-1], texts.offsets)]

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
        """The bytes that the ids between offsets stand for."""
        pieces = self.tokens.take(pa.array(ids.astype(np.int64)))
        _, starts, data = pieces.buffers()
        cuts = np.frombuffer(starts, np.int64)[: len(pieces) + 1][begins] if len(pieces) else begins * 0
        parts = [None, pa.py_buffer(cuts), data if data is not None else pa.py_buffer(b"")]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins) - 1, parts).cast(pa.binary())


def _shared_coder(spark: SparkSession, ranks_path: str):
    """A function that gives each Python worker its own coder, made once from a broadcast file.

    The rank file has a fixed size (a vocabulary of some ten thousand tokens).
    """
    with open(ranks_path, "rb") as f:
        data = f.read()
    content, key = spark.sparkContext.broadcast(data), f"ByteBpe {hashlib.sha256(data).hexdigest()}"
    return lambda: once_per_worker(key, lambda: ByteBpe(content.value))


def _packed(values: np.ndarray, offsets: np.ndarray, item: int) -> pa.Array:
    """A binary column of the bytes of ``values`` between offsets."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets * item), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())


def encode_texts(
    df: DataFrame, ranks_path: str, text: str = "text", carry: Sequence[str] = ("doc_id",), offsets: bool = False, decoded: bool = False
) -> DataFrame:
    """Encode every whole text, without special tokens.

    Adds ``n_tokens`` and ``token_ids``, the ids as little-endian unsigned 32-bit integers in one
    binary value. With ``offsets`` it also adds ``token_ends`` in the same form: the byte position
    in the text where each token ends, which maps token ranges back to the text. With ``decoded`` it
    adds the bytes that the ids decode to, to verify them in the same pass. Null and empty
    texts have no tokens. Columns in ``carry`` are kept; new ones replace those of the same name.
    """
    coder = _shared_coder(df.sparkSession, ranks_path)

    def encode(texts: Texts) -> dict[str, pa.Array]:
        own = coder()
        ids, begins = own.encode(texts)
        made = {"n_tokens": pa.array(np.diff(begins)), "token_ids": _packed(ids, begins, 4)}
        if offsets:
            sizes = np.diff(np.frombuffer(own.tokens.buffers()[1], np.int64)[: len(own.tokens) + 1])
            ends = np.cumsum(sizes[ids]) - np.repeat(texts.offsets[:-1], np.diff(begins))
            made["token_ends"] = _packed(ends.astype("<u4"), begins, 4)
        if decoded:
            made["decoded"] = own.decode(ids, begins)
        return made

    schema = {"n_tokens": "bigint", "token_ids": "binary"} | ({"token_ends": "binary"} if offsets else {}) | ({"decoded": "binary"} if decoded else {})
    return map_texts(df, encode, schema, text, carry)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", to: str = "decoded", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the bytes that packed token ids stand for, as column ``to``; null ids give no bytes.

    ``keep`` names the columns to keep (default: all). The bytes are UTF-8 when the ids are those
    of a whole text; a part of a text may end inside a character.
    """
    coder = _shared_coder(df.sparkSession, ranks_path)
    kept = [c for c in (df.columns if keep is None else keep) if c != to]
    columns = [F.col(f"`{c}`") for c in kept]
    source = df.select(*columns, F.col(f"`{ids}`").alias("__ids"))

    def run(batches):
        own = coder()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                column = rows.column("__ids").fill_null(b"").cast(pa.large_binary())
                ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in column.to_pylist()]))).astype(np.int64)
                all_ids = np.frombuffer(b"".join(column.to_pylist()), "<u4")
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], own.decode(all_ids, ends)], names=[*kept, to])

    return source.mapInArrow(run, StructType([source.schema[c] for c in kept] + [StructField(to, BinaryType())]))


def token_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` over the packed ids and
    ``decoded_sha256`` over the decoded bytes. The rank file defaults to ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    decoded = encode_texts(docs, path, decoded=True)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
