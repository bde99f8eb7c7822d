"""Quality rules and scores, licences, source mixes, shards, and the pipeline as a whole."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordflow.llm.license_scan import license_templates, scan_licenses
from recordflow.llm.mixing import mix_sources, source_targets
from recordflow.llm.quality_model import score_quality
from recordflow.llm.quality_rules import quality_verdicts
from recordflow.llm.sharding import assign_shards, write_shards
from recordflow.llm.substring_dedup import remove_repeats
from recordflow.llm.vector_dedup import near_vectors
from tests.conftest import DATA_DIR
from tests.llm.conftest import passage, prose

WORD = r"[^\x20\x09-\x0D]+"


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_plain_counts(docs, texts, no_docs):
    rows = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for i, r in rows.items()} == {i: counts(t) for i, t in texts}
    for i, text in texts:
        words, *_, repeated = counts(text)
        assert rows[i].base_failed == (words < 50 or 100 * repeated > 50 * words)
        assert not (rows[i].kept and rows[i].base_failed)
    assert quality_verdicts(no_docs).count() == 0


@pytest.fixture(scope="module")
def mixed_quality(spark):
    """Invented prose, one text in ten of it garbled."""
    random = np.random.default_rng(0)
    rows = []
    for i in range(600):
        bad = i % 10 == 0
        text = "".join(random.choice(list("qxzjkvw#%7"), 700)) if bad else prose(i, 150)
        rows.append((i, re.sub("(.{6})", r"\1 ", text) if bad else text, "en", int(not bad)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")


def test_perplexity_rejects_garbled_text(mixed_quality):
    kept = {r.doc_id for r in quality_verdicts(mixed_quality).filter("kept").collect()}
    good = {i for i in range(600) if i % 10}
    assert len(kept & good) >= 0.99 * len(good) and not kept - good


def test_ngrams_of_one_text_do_not_vouch_for_it(spark, monkeypatch):
    """The last text is made up of random letters, so nearly all its n-grams occur once."""
    garbled = " ".join("".join(chr(c) for c in np.random.default_rng(i).integers(0x21, 0x7F, 7)) for i in range(100))
    df = spark.createDataFrame([(i, prose(i, 150), "en") for i in range(200)] + [(200, garbled, "en")], "doc_id bigint, text string, lang string")
    scores = lambda: {r.doc_id: r.byte_entropy for r in quality_verdicts(df).collect()}
    whole = scores()
    assert whole[200] > 2 * max(v for i, v in whole.items() if i < 200)
    # The verdict does not depend on how the texts are dealt into parts.
    monkeypatch.setattr("recordflow.llm.quality_rules.PART_BYTES", 20_000, raising=False)
    assert scores() == pytest.approx(whole)


def test_bands_separate_labelled_texts(spark):
    """The bands are measured without labels; these tell how well they separate."""
    data = f"{DATA_DIR}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    judged = quality_verdicts(spark.read.parquet(f"{data}/documents.parquet")).filter("NOT base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] >= 0.995 and share[0] <= 0.35


def test_a_rare_language_has_its_own_band(spark):
    """Invented texts: 120 of the rare language, under a thousandth of all, with far longer words."""
    common = spark.range(130_000).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 60), i -> substr('abcdefgh', 1 + pmod(xxhash64(id, i), 7), 2))) text", "'en' lang")
    rare = spark.range(200_000, 200_120).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 60), i -> sha2(concat(id, '-', i), 256))) text", "'xx' lang")
    kept = quality_verdicts(common.union(rare)).filter("kept AND doc_id >= 200000").count()
    assert kept >= 118


def test_scores_separate_held_out_texts(spark, mixed_quality, docs):
    held_out = F.col("doc_id") % 3 == 0
    labels = mixed_quality.select("doc_id", "quality")
    rows = score_quality(mixed_quality.select("doc_id", "text"), labels, held_out).collect()
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 600
    right = [(r.score >= 0.5) == bool(r.doc_id % 10) for r in rows if r.doc_id % 3 == 0]
    assert np.mean(right) >= 0.97
    assert {r.score for r in score_quality(docs, labels.limit(0), held_out).collect()} == {0.5}


def test_licences(spark):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    rows = [
        (0, prose(1, 50) + "\nLICENSED under the apache license -- version 2.0\n" + prose(2, 20), ["Apache-2.0"]),
        (1, prose(1, 9) + " " + notice.replace("published", "issued"), ["GPL-3.0"]),
        (2, "Licensed under CC BY-NC 4.0. All rights reserved.", ["CC-BY-NC-4.0", "all-rights-reserved"]),
        (3, "A licence to drive, under the apache helicopter", []), (4, None, []), (5, "", []), (6, "license", []),
    ]
    got = scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")).collect()
    assert {r.doc_id: [x["license"] for x in r.licenses] for r in got} == {i: names for i, _, names in rows}
    first = next(r for r in got if r.doc_id == 0).licenses[0]
    assert (first["dice"], first["first_word"], first["n_words"]) == (1.0, 50, 8)


def test_similar_licences_are_told_apart(spark):
    gnu = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    forms = {"GPL-2.0": ("program", ";", "", ";", 2), "LGPL-2.1": ("library", ";", "Lesser ", ";", "2.1"), "AGPL-3.0": ("program", ":", "Affero ", ",", 3), "GPL-3.0": ("program", ":", "", ",", 3)}
    cases = [(name, gnu.format(*form)) for name, form in forms.items()]
    cases += [(name, texts[-1]) for name, texts in license_templates().items() if len(texts[-1]) > 600]
    rows = [(i, prose(i, 30) + "\n" + text + "\n" + prose(i + 100, 30)) for i, (_, text) in enumerate(cases)]
    got = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i][0]["license"] for i in range(len(cases))] == [name for name, _ in cases]
    assert all(len(got[i]) == 1 for i in range(len(forms)))


def test_a_licence_beside_a_similar_better_one(spark):
    """An edited notice, and further on an exact one of a licence with nearly the same words."""
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    text = notice.format("").replace("redistribute", "share") + "\n" + prose(4, 60) + "\n" + notice.format("Affero ")
    (row,) = scan_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert {(x["license"], x["first_word"] > 50) for x in row.licenses} == {("GPL-3.0", False), ("AGPL-3.0", True)}


def test_one_table_with_clashing_names(spark):
    """Names that operators use inside, several texts under one id, and rows without one."""
    rows = [(i % 7 if i % 9 else None, prose(i % 40, 90), "en", "a", 1, 2, 3, 4, [float(i % 5), 1.0]) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, s int, p int, part int, version int, embedding array<double>")
    assert mix_sources(df).count() == quality_verdicts(df, carry=df.columns).count() == remove_repeats(df).count() == len(rows)
    vectors = near_vectors(df, row_id="doc_id").collect()
    assert len(vectors) == len(rows) and all(r.kept is False for r in vectors if r.doc_id is None)


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight; whatever exceeds three times a source is shared again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, fixed = {s: i % 3 + 1 for i, s in enumerate(names)}, {}
    while True:
        free = [s for s in names if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 10, "c": 20, None: 70}, {"x": 5}, {"a": 1, "b": 1, "c": 1, "d": 5000}, {"a": 0, "b": 40}])
def test_source_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(targets(sizes))


def test_mix_meets_its_targets(spark):
    rows = [(i, [None, "a", "b", "c"][min(3, i % 10)], prose(i, 5 + i % 23)) for i in range(4000)] + [(9000, "a", None), (9001, "d", "")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(5)
    got = mix_sources(df).collect()
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert target == pytest.approx(targets(size))
    assert all(abs(taken[s] - target[s]) <= 28 for s in size)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(df.repartition(2)).collect()))


def test_shards_fit_and_only_full_ones_split(spark, tmp_path):
    rows = [(i, "x" * (i % 97)) for i in range(3000)] + [(None, "y" * 50)] * 400 + [(5000, "z" * 9000), (5001, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = assign_shards(df, limit=4000).collect()
    size, members = defaultdict(int), Counter(r.shard for r in got)
    for r in got:
        size[r.shard] += r.n_bytes
    assert len(got) == len(rows) and all(size[r.shard] == r.shard_bytes for r in got)
    assert all(n <= 4000 or members[s] == 1 for s, n in size.items())
    # A shard exists only because its parent was too large.
    parents = {s[:-1] for s in size if s}
    assert all(sum(n for s, n in size.items() if s.startswith(p)) > 4000 for p in parents)
    assert {r.shard for r in assign_shards(df, limit=1 << 30).collect()} == {""}
    assert assign_shards(df.limit(0)).count() == 0
    write_shards(df, str(tmp_path / "shards"), limit=100_000)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_pipeline_stages(spark):
    shared = passage(1, 60)
    rows = [(i, " ".join(passage(100 + i, 120) + (shared if i % 50 == 0 else [])), "en", f"s{i % 3}", 0) for i in range(200)]
    rows += [(300, rows[1][1], "en", "s1", 0), (301, "too short", "en", "s1", 0), (302, None, None, None, None), (303, "same " * 200, "en", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        made = stage(spark, docs, "")
        assert stage(spark, docs.limit(0), "").count() == 0
        if k < 4:
            assert made.columns == docs.columns
        if k < 3:
            assert ids(made) == list(range(200)) + [300] * (k == 0)
        if k == 2:
            texts = {r.doc_id: r.text for r in made.collect()}
            assert [i for i in range(200) if " ".join(shared) in texts[i]] == [0]
        docs = made
    assert docs.agg(F.min("n_tokens")).first()[0] > 0
