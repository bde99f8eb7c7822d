"""Rearranged texts against a plain statement of the rules, and back."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from recordflow.llm.fill_in_middle import fill_in_middle, restored


def rearranged(id: int, text: str | None, percent: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_texts_are_rearranged_and_restored(spark, docs, texts, no_docs, percent):
    more = [(i, t) for i, t in enumerate(["\n", "\n\n\n", "a\nb", "a\r\nb\n", "x <M> y\nz\n", "<\nP>\n<S\n>", "é\n😀😀\n\nz", " a\u0085\n b"] * 8, start=100)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string")).withColumn("n", F.lit("clash"))
    made = fill_in_middle(rows, percent=percent, carry=["doc_id", "text", "n"]).withColumn("back", restored(F.col("output"), F.col("form")))
    got = {r.doc_id: r for r in made.collect()}
    expected = {i: rearranged(i, t, percent) for i, t in [*texts, *more]}
    assert {i: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for i, r in got.items()} == expected
    assert all(r.back == (r.text or "") for r in got.values())
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0
