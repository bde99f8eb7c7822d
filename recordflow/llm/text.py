"""Whole texts as flat numpy arrays: Arrow batches in, word positions and hashes out.

Every function works on the UTF-8 bytes of many texts at once. A word is a run of bytes other than
the ASCII white space characters (space, tab, line feed, vertical tab, form feed, carriage return);
since those never occur inside a multi-byte character, words can be cut without decoding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 512


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), in place."""
    x ^= x >> np.uint64(33)
    x *= _M1
    x ^= x >> np.uint64(33)
    x *= _M2
    x ^= x >> np.uint64(33)
    return x


_WORKER: dict[str, object] = {}


def once_per_worker(key: str, make: Callable[[], object]) -> object:
    """What ``make`` builds, kept in this Python worker for later tasks under the same key."""
    if key not in _WORKER:
        while len(_WORKER) >= 4:
            _WORKER.pop(next(iter(_WORKER)))
        _WORKER[key] = make()
    return _WORKER[key]


class Texts:
    """Some texts as one byte array; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, column: pa.Array):
        """Take a string column; a null text counts as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        first, last = int(self.offsets[0]), int(self.offsets[-1])
        self.offsets = self.offsets - first
        self.bytes = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words:
    """The words of some texts: byte positions, and the range of words of each text."""

    def __init__(self, texts: Texts):
        self.texts = texts
        inside = ~IS_SPACE[texts.bytes]
        first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[first] = inside[first]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        ends[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1] = inside[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        #: Words of text i are bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, with A-Z lower-cased first if asked."""
        data = self.texts.bytes
        if lower:
            data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
        return hash_spans(data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` consecutive words of one text, and their texts."""
        per_text = np.maximum(self.counts - size + 1, 0)
        owner = np.repeat(np.arange(len(per_text)), per_text)
        begins = np.concatenate(([0], np.cumsum(per_text)))[:-1]
        return np.arange(len(owner)) - begins[owner] + self.bounds[owner], owner


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", buffer=padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) * _STEP)
    at, pos = None, starts
    for _ in range(_LONG_WORD // 8):
        chunk = eight[pos] & _LOW_BYTES[np.minimum(left, 8)]
        if at is None:
            out = mix((out + _STEP) ^ chunk)
        else:
            out[at] = mix((out[at] + _STEP) ^ chunk)
        more = np.flatnonzero(left > 8)
        at = more if at is None else at[more]
        pos, left = pos[more] + 8, left[more] - 8
        if not len(at):
            return out
    for i, p, n in zip(at, pos, left):
        out[i] ^= np.uint64(int.from_bytes(hashlib.blake2b(data[p : p + n].tobytes(), digest_size=8).digest(), "little"))
    return out


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive values, built from runs of powers of two."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out, covered, run, length = None, 0, hashes, 1
    while True:
        if size & length:
            if out is None:
                out = run
            else:
                n = min(len(out), len(run) - covered)
                out = mix(out[:n] * _STEP + run[covered : covered + n])
            covered += length
        if covered == size:
            return out[: len(hashes) - size + 1]
        run = mix(run[:-length] * _STEP + run[length:])
        length *= 2


def ragged(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column whose row i holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches so that the texts of each part stay within ``SLICE_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                rows = batch.slice(a, b - a)
                yield rows, Texts(rows.column(text))


def map_texts(
    df: DataFrame,
    function: Callable[[Texts], dict[str, pa.Array]],
    schema: dict[str, str],
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add columns computed from whole texts, many texts at a time.

    ``function`` returns one array per new column, named and typed by ``schema``. The result holds
    the columns in ``carry`` and the new ones; a new column replaces a carried one of its name.
    """
    new = list(schema)
    kept = [c for c in carry if c not in new]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("__text"))
    fields = StructType([source.schema[c] for c in kept] + StructType.fromDDL(", ".join(f"`{c}` {kind}" for c, kind in schema.items())).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "__text"):
            made = function(texts)
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + [made[c] for c in new], names=kept + new)

    return source.mapInArrow(run, fields)
