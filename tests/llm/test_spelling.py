"""Spelling variants against a search through all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from recordflow.llm.spelling import count_words, spelling_variants
from tests.llm.conftest import prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(texts) -> Counter:
    words = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= 7:
                words[word] += 1
    return words


def test_words_are_counted_with_their_slips(spark, docs, texts, no_docs):
    more = [(100, "Straßen ÉCOLESX écolesx ×÷×÷×÷× a_bcdefgh " * 9), (None, "Sevenletters"), (None, "Sevenletters")]
    more += [(i, prose(i, 60).translate({ord(str(d)): "qwertyuiop"[d] for d in range(10)})) for i in range(200, 260)]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    expected = counted([*texts, *more])
    assert {r.word: r.n for r in count_words(df).collect()} == expected and len(expected) > 1000
    assert count_words(no_docs).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(words: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b is not None and words[b] >= ratio * n else None for (w, n), b in zip(words.items(), best.values())}

    def root(w: str) -> str:
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("chunk", [3, 1024])
def test_variants_equal_a_full_search(spark, monkeypatch, chunk):
    monkeypatch.setattr("recordflow.llm.spelling._CHUNK", chunk)
    pick = random.Random(1)
    words = {}
    for _ in range(60):
        word = "".join(pick.choice("aabcdéÿ") for _ in range(pick.randint(1, 9)))
        for n in (5000, 300, 20, 2, 2):  # chains of ever rarer misspellings
            words[word] = n
            i = pick.randrange(len(word) + 1)
            word = word[:i] + pick.choice(["", "a", "d", "ÿ"]) + word[i + pick.randint(0, 1) :] or "a"
    words |= {"aaaaaaa": 30, "aaaaaaaa": 300, "aaaaaaaaa": 3000, "x" * 700: 2, "x" * 701: 50, "abcdefg": 10, "gfedcba": 1000}
    rows = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    got = spelling_variants(rows).collect()
    assert {r.word: tuple(r)[1:] for r in got} == variants(words) and len(got) == len(words)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
