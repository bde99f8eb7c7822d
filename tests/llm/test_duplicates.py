"""Repeated passages, near-duplicate texts and near-duplicate vectors against brute force."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from recordflow.llm import ngram_join, substring_dedup
from recordflow.llm.components import connected_components, local_roots
from recordflow.llm.marks import may_match
from recordflow.llm.ngram_join import group_links, near_duplicates, sure_overlap
from recordflow.llm.substring_dedup import remove_repeats
from recordflow.llm.vector_dedup import NEAREST, choose_pivots, inverted_lists, near_vectors, pivots_for
from tests.llm.conftest import passage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def classes(ids, links) -> dict[int, int]:
    """Smallest id reachable from each, by plain union-find."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def without_repeats(texts, window: int = 50) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(t or "") for i, t in texts}
    for i, own in words.items():
        for a in range(len(own) - window + 1):
            first.setdefault(tuple(own[a : a + window]), i)
    out = {}
    for i, own in words.items():
        cut = {b for a in range(len(own) - window + 1) if first[tuple(own[a : a + window])] < i for b in range(a, a + window)}
        out[i] = (len(own), len(cut), " ".join(w for k, w in enumerate(own) if k not in cut))
    return out


def test_removes_each_repeated_window(docs, texts):
    rows = remove_repeats(docs, carry=["doc_id", "size"]).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == without_repeats(texts)
    assert {r.size for r in rows} == {"keep me"}


def test_one_passage_in_many_documents(spark):
    shared = passage(1, 90)
    texts = [(i, " ".join(passage(10 + i, i % 40) + shared[i % 7 : 90 - i % 11] + passage(500 + i, 30))) for i in range(300)]
    rows = remove_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == without_repeats(texts)


def test_rows_with_one_id_or_none_keep_their_words(spark):
    text = " ".join(passage(1, 60))
    rows = remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 60)]


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b)


def test_near_duplicates_of_all_kinds(spark, docs, texts):
    base, more = passage(20, 150), []
    for i in range(60):  # copies with ever more edits, some of them linked only through others
        own = list(base)
        for k in range(i % 12):
            own[(k * 13 + i) % 150] = f"edit{i}x{k}"
        more.append((100 + i, " ".join(own)))
    everything = texts + more
    sets = {i: shingles(t) for i, t in everything}
    expected = classes(sets, [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])])
    both = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    rows = near_duplicates(both).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), expected[i]) for i in sets}


@pytest.mark.parametrize("own", [60, 14])
def test_texts_of_one_template(spark, monkeypatch, own):
    """Texts that fill in a template, which with 14 words of their own makes them near-duplicates."""
    monkeypatch.setattr("recordflow.llm.ngram_join.BLOCK", 3000)
    met = []
    compare = ngram_join._verified
    monkeypatch.setattr(ngram_join, "_verified", lambda docs, groups, *how: met.append(groups) or compare(docs, groups, *how))
    frame = passage(1, 120)
    texts = [(i, " ".join(frame[:80] + passage(100 + i, own) + frame[80:])) for i in range(400)]
    sets = {i: shingles(t) for i, t in texts}
    expected = classes(sets, [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])])
    got = near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in got} == expected and len(set(expected.values())) == (400 if own == 60 else 1)
    # Without any links, no text is left to be compared with others.
    assert met[0].count() == (0 if own == 60 else 400)


def python_steps(df) -> int:
    """The most Python steps that one task of a plan runs at once, each in a worker of its own."""
    steps = {}
    most = 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        steps[depth] = 0 if "Exchange" in line else steps.get(depth - 3, 0) + ("InArrow" in line or "EvalPython" in line)
        most = max(most, steps[depth])
    return most


def test_tasks_need_one_python_worker(spark, monkeypatch):
    """Workers stay with their executor, so a second one in each task would double their memory."""
    written = {}
    for module in (ngram_join, substring_dedup):
        monkeypatch.setattr(module, "stored", lambda df, job, write=module.stored: written.setdefault(job, []).append(python_steps(df)) or write(df, job))
    monkeypatch.setattr(ngram_join, "BLOCK", 300)
    frame = passage(1, 120)
    rows = [(i, " ".join(frame[:80] + passage(100 + i, 14) + frame[80:])) for i in range(40)]
    # Read from files, as tables are, so that Spark may broadcast the small sides of joins.
    texts = substring_dedup.stored(spark.createDataFrame(rows, "doc_id bigint, text string"), "texts")
    assert {r.component_id for r in near_duplicates(texts).collect()} == {0}
    cut = remove_repeats(texts)
    assert {r.doc_id: r.n_removed for r in cut.collect()} == {i: 80 if i else 0 for i in range(40)}
    assert {"join_whole_sets", "dedup_windows"} <= set(written)
    assert python_steps(cut) == 1 and max(map(max, written.values())) == 1


def test_group_links_connect_what_is_similar():
    random = np.random.default_rng(3)
    base = random.choice(5000, 100, replace=False)
    sets = [np.unique(np.concatenate([random.choice(base, random.integers(60, 100), replace=False), random.choice(5000, 8)])).astype(np.uint64) for _ in range(80)]
    docs = np.arange(80)
    near = [(a, b) for a, b in combinations(range(80), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    assert near and classes(range(80), zip(*group_links(docs, sets, docs, docs, 75))) == classes(range(80), near)


def test_overlap_of_samples_is_a_safe_bound():
    random = np.random.default_rng(0)
    common = random.random((20_000, 64)) < 0.75
    assert common.sum(axis=1).min() >= sure_overlap(75) > 16


def test_components_of_long_chains(spark):
    random = np.random.default_rng(1)
    nodes = random.permutation(3000)
    links = [*zip(nodes[:1000].tolist(), nodes[1:1001].tolist()), *((int(nodes[2000]), int(n)) for n in nodes[2001:2500]), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in classes(range(3000), links).items() if n in linked}
    node, root = local_roots(*np.array(links).T)
    assert dict(zip(node.tolist(), root.tolist())) == {n: c for n, c in got.items() if n != c}


@pytest.fixture(scope="module")
def vectors():
    """Clusters from tight to loose, exact copies, a scaled copy and invalid vectors."""
    random = np.random.default_rng(2)
    rows = []
    for spread in (0.02, 0.2, 0.35, 0.45):
        for _ in range(12):
            center = random.normal(size=32)
            rows += [center + spread * random.normal(size=32) for _ in range(8)]
    rows += [rows[0]] * 5 + [rows[0] * 3]
    rows = [r.astype(np.float32).tolist() for r in rows]
    return [*enumerate(rows + [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]])]


def test_near_vectors_against_brute_force(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").repartition(4)
    got = {r.vec_id: r for r in near_vectors(df).collect()}
    valid = {i: np.array(v, float) for i, v in vectors if i < len(vectors) - 6}
    unit = {i: v / np.linalg.norm(v) for i, v in valid.items()}
    links = [(a, b) for a, b in combinations(unit, 2) if unit[a] @ unit[b] >= 0.9]
    count = np.bincount(np.array(links).ravel(), minlength=len(vectors))
    assert len(got) == len(vectors) and all(got[i].n_links <= count[i] for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.98 * count.sum() > 0
    assert got[0].n_links == count[0]
    assert all(got[i].component_id == i and got[i].kept for i in range(len(vectors) - 6, len(vectors)))


def test_vectors_meet_about_as_many_others_in_larger_tables(spark):
    random, met = np.random.default_rng(4), []
    for total in (1000, 4000):
        rows = random.normal(size=(total, 16)).astype(np.float32)
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        df = spark.createDataFrame([(i, 1, r.tobytes()) for i, r in enumerate(rows)], "vec bigint, copies bigint, packed binary")
        lists = inverted_lists(df, {rows[0].nbytes: choose_pivots(unit, pivots_for(total))}, NEAREST, "f4").select("pivot", "near").collect()
        lengths = Counter((r.pivot, second) for r in lists for second in np.frombuffer(r.near, np.int16).tolist() if second > r.pivot)
        met.append(sum(n * n for n in lengths.values()) / total)
    assert met[1] < 1.5 * met[0]


def test_empty_tables(spark, no_docs):
    assert remove_repeats(no_docs).count() == near_duplicates(no_docs).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_marks_find_all_ids_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) AS doc", "id AS place")
    wanted = rows.filter("place % 10 = 0 OR doc IS NULL").select("doc")
    found = {r.place for r in rows.filter(may_match(wanted, "doc")).collect()}
    asked = {7, *range(0, 20_000, 10)}
    assert asked <= found and len(found - asked) < 20
    assert rows.filter(may_match(wanted.limit(0), "doc")).count() == 0
