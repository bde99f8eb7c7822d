"""Fingerprints, their likeness and the search for similar ones against plain statements of each."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm.fingerprints import CHAIN, COMMON_WORDS, document_fingerprints, likeness, similar_texts, spots
from tests.llm.conftest import WORDS


def chains(text: str) -> set[tuple]:
    """The next content words after each common word, in order."""
    words = re.findall(r"[^\W_]+", text.lower())
    found, after = set(), []
    for word in reversed(words):
        if word not in COMMON_WORDS:
            after = [word, *after[: CHAIN - 1]]
        elif len(after) == CHAIN:
            found.add(tuple(after))
    return found or ({tuple(words)} if words else set())


def speech(seed: int, n: int) -> str:
    """Invented running text: every third word or so is a common one."""
    pick = np.random.default_rng(seed)
    return " ".join(COMMON_WORDS[pick.integers(40)] if pick.random() < 0.35 else WORDS[pick.integers(24)] + "xyz"[pick.integers(3)] for _ in range(n))


def test_fingerprints_hold_the_chains(spark, docs, texts):
    more = [(i, speech(i, 150)) for i in range(100, 130)] + [(200, "The, the of quick-brown fox in jumps"), (201, speech(100, 150).upper()), (202, "of of the")]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    got = {r.doc_id: r.s for r in df.select("doc_id", spots(F.col("text")).alias("s")).collect()}
    for i, text in [*texts, *more]:
        assert got[i] == sorted(set(got[i])) and len(got[i]) == len(chains(text)) if text is not None else got[i] is None
    sets = {i: chains(t) for i, t in [*texts, *more] if t is not None}
    # Equal sets have equal fingerprints, and only they do.
    for i, j in itertools.combinations(sets, 2):
        assert (sets[i] == sets[j]) == (got[i] == got[j])


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.mark.parametrize("at_least", [0.75, 0.5])
def test_similar_sets_equal_a_full_search(spark, at_least):
    pick = np.random.default_rng(2)
    sets = {0: set(), 1: set(), 2: {5}, 3: {5}}
    for i in range(8, 90):
        base = set(pick.integers(0, 400, pick.integers(1, 60)).tolist()) if i % 4 == 0 else set(sets[i - 1])
        sets[i] = {x + (pick.random() < 0.08) * 1000 for x in base}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, spots array<int>")
    got = {(r.a, r.b): r.likeness for r in similar_texts(df, at_least).collect()}
    expected = {(a, b): jaccard(sets[a], sets[b]) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]}
    assert got == pytest.approx({p: j for p, j in expected.items() if j >= at_least}) and len(got) > 20
    left, right = (df.select(F.col("id").alias(f"id_{c}"), F.col("spots").alias(c)) for c in "ab")
    every = {(r.id_a, r.id_b): r.j for r in left.crossJoin(right).select("id_a", "id_b", likeness(F.col("a"), F.col("b")).alias("j")).collect()}
    assert every == pytest.approx({(a, b): jaccard(sets[a], sets[b]) for a in sets for b in sets})


def test_edited_documents(spark, texts, tmp_path):
    rows = [*texts, *[(i, speech(i, 400)) for i in range(100, 120)], (130, speech(110, 400))]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    text, order = {i: t or "" for i, t in rows}, sorted(got, reverse=True)
    assert len(got) == len(rows)
    for i, j in zip(order, [*order[1:], order[0]]):
        n = len(text[i])
        edited = text[i][: n - n // 3] + text[j][: n // 3]
        assert (got[i].n_chars, got[i].edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].near_edited == pytest.approx(jaccard(chains(text[i]), chains(edited)))
        assert got[i].near_next == pytest.approx(jaccard(chains(text[i]), chains(text[j])))
        assert got[i].fingerprint.count(" ") == max(len(chains(text[i])) - 1, 0)
    assert got[110].fingerprint == got[130].fingerprint and got[105].near_edited > 0.4 > 0.1 > got[105].near_next
