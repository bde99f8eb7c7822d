"""Byte-pair merging of many short pieces at once.

Pieces are held as ragged arrays of symbol ids. In every round each piece merges its lowest-ranked
pair (the leftmost one of equals), all pieces together; finished pieces leave the arrays. That is
the order in which a piece-by-piece encoder merges, so the symbols left are the same.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Longer pieces are merged one by one with a heap, as each of them would take many rounds.
LONG_PIECE = 64
_NONE = np.iinfo(np.int32).max
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Rank and merged symbol of every pair that may merge, in an open-addressing hash table."""

    def __init__(self, left, right, rank, merged):
        key = np.asarray(left, np.int64) << 32 | np.asarray(right, np.int64)
        self.bits = max(4, int(len(key) * 4).bit_length())
        size = 1 << self.bits
        self.keys = np.full(size, -1, np.int64)
        self.ranks = np.full(size, _NONE, np.int32)
        self.merged = np.zeros(size, np.int32)
        slot, todo = self._slot(key), np.arange(len(key))
        rank, merged = np.asarray(rank, np.int32), np.asarray(merged, np.int32)
        while len(todo):
            at = slot[todo]
            free = self.keys[at] == -1
            _, first = np.unique(np.where(free, at, -1 - np.arange(len(at))), return_index=True)
            put = first[free[first]]
            self.keys[at[put]], self.ranks[at[put]], self.merged[at[put]] = key[todo[put]], rank[todo[put]], merged[todo[put]]
            todo = np.delete(todo, put)
            taken = self.keys[slot[todo]] != -1
            slot[todo[taken]] = (slot[todo[taken]] + 1) & (size - 1)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * _SPREAD >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The table slot of each pair; the slot of a pair that never merges has no rank."""
        key = left.astype(np.int64) << 32 | right
        slot = self._slot(key)
        off = np.flatnonzero((self.keys[slot] != key) & (self.keys[slot] != -1))
        while len(off):
            slot[off] = (slot[off] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[off]]
            off = off[(found != key[off]) & (found != -1)]
        return slot

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every piece to its end; returns the symbols left and how many each piece has."""
        symbols, lengths = np.asarray(symbols, np.int32), np.asarray(lengths, np.int64)
        left = lengths.copy()
        begins = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        out = symbols.copy()
        long = np.flatnonzero(lengths > LONG_PIECE)
        for p in long:
            done = self._merge_one(symbols[begins[p] : begins[p] + lengths[p]].tolist())
            out[begins[p] : begins[p] + len(done)] = done
            left[p] = len(done)
        active = np.flatnonzero((lengths > 1) & (lengths <= LONG_PIECE))
        sizes = lengths[active]
        at = np.repeat(begins[active] - np.concatenate(([0], np.cumsum(sizes)))[:-1], sizes) + np.arange(sizes.sum())
        symbols = symbols[at]
        while len(active):
            starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
            slot = self.find(symbols[:-1], symbols[1:])
            ranks = np.append(self.ranks[slot], _NONE)
            ranks[starts[1:] - 1] = _NONE
            best = np.minimum.reduceat(ranks, starts)
            going = best < _NONE
            hit = np.flatnonzero(ranks == np.repeat(np.where(going, best, -1), sizes))
            owner = np.searchsorted(starts, hit, side="right") - 1
            hit = hit[np.concatenate(([True], owner[1:] != owner[:-1]))] if len(hit) else hit
            symbols[hit] = self.merged[slot[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            if not going.all():
                over = np.flatnonzero(~going)
                ended = np.repeat(~going, sizes)
                n = sizes[over]
                to = np.repeat(begins[active[over]] - np.concatenate(([0], np.cumsum(n)))[:-1], n) + np.arange(n.sum())
                out[to] = symbols[ended]
                left[active[over]] = n
                keep &= ~ended
            symbols = symbols[keep]
            active, sizes = active[going], sizes[going] - 1
        kept = np.repeat(begins - np.concatenate(([0], np.cumsum(left)))[:-1], left) + np.arange(left.sum())
        return out[kept], left

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one long piece: a heap of pairs by rank and position over a linked list."""
        n = len(symbols)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        slots = self.find(np.array(symbols[:-1]), np.array(symbols[1:]))
        heap = [(int(r), i, symbols[i], symbols[i + 1], int(m)) for i, (r, m) in enumerate(zip(self.ranks[slots], self.merged[slots])) if r < _NONE]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, merged = heapq.heappop(heap)
            j = after[i]
            if j == -1 or symbols[i] != a or symbols[j] != b:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[j] != -1:
                before[after[j]] = i
            for k in (before[i], i):
                if k != -1 and after[k] != -1:
                    x, y = symbols[k], symbols[after[k]]
                    s = int(self.find(np.array([x]), np.array([y]))[0])
                    if self.ranks[s] < _NONE:
                        heapq.heappush(heap, (int(self.ranks[s]), k, x, y, int(self.merged[s])))
        return [s for s in symbols if s != -1]


class PieceCache:
    """Symbols of pieces met before, forgotten together when too many have gathered."""

    def __init__(self, encode, limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.known: dict = {}

    def lookup(self, pieces: list) -> list:
        """The encoded form of each piece; ``encode`` gets all that are new in one call."""
        if len(self.known) > self.limit:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        if new:
            self.known.update(zip(new, self.encode(new)))
        known = self.known
        return [known[p] for p in pieces]
