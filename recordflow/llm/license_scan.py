"""Finding licence texts and notices inside documents.

Texts and licence templates are normalised to lower-case words without punctuation. A template
matches where a stretch of its own length reaches a Dice coefficient over distinct word bigrams.
Size bounds come first: a text that holds too few of a template's bigrams anywhere is not compared
with it, which leaves almost none to compare. Licences share much of their wording, so where matches
overlap only the best one counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.text import Texts, Words, map_texts, sequence_hashes

#: Public licence notices, several wordings each; the full texts are files beside this one.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    **{
        f"GPL-{v}.0": [
            f"This work is licensed under the GNU General Public License, version {v}.",
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            f"published by the Free Software Foundation; either version {v} of the License, or (at your option) any later version.",
        ]
        for v in (1, 2)
    },
    **{
        f"LGPL-{v}": [
            f"This work is licensed under the GNU {kind} General Public License, version {v}.",
            f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License as "
            f"published by the Free Software Foundation; either version {v.removesuffix('.0')} of the License, or (at your option) any later version.",
        ]
        for v, kind in (("2.0", "Library"), ("2.1", "Lesser"), ("3.0", "Lesser"))
    },
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": ["Released under the ISC License.", "Licensed under the ISC License."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "all-rights-reserved": ["All rights reserved."],
}
MIN_DICE = 0.8


def license_templates() -> dict[str, list[str]]:
    """The notices and the full text of each licence."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    return {name: NOTICES.get(name, []) + ([texts[name]] if name in texts else []) for name in [*NOTICES, *(texts.keys() - NOTICES.keys())]}


# ASCII letters in lower case, digits, and all bytes of longer characters; the rest separates words.
_NORMAL = np.full(256, 0x20, np.uint8)
_NORMAL[128:] = np.arange(128, 256)
for _first, _last, _shift in (("0", "9", 0), ("a", "z", 0), ("A", "Z", 32)):
    _NORMAL[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1) + _shift


def _bigrams(texts: Texts) -> tuple[Words, np.ndarray]:
    """The words of normalised texts, and the hash of each word with the next one."""
    texts.bytes = _NORMAL[texts.bytes]
    words = Words(texts)
    return words, np.append(sequence_hashes(words.hashes(), 2), np.uint64(0))[: len(words)]


def _apart(found: list[dict], taken: list[tuple[int, int]]) -> list[dict]:
    """Matches that overlap no better one; their stretches are added to ``taken``. Words in common count
    for a match, others against it."""
    kept = []
    for m in sorted(found, key=lambda m: (-(2 * m["dice"] - 1) * m["n_words"], m["license"])):
        start, end = m["first_word"], m["first_word"] + m["n_words"]
        if all(end <= a or b <= start for a, b in taken):
            taken.append((start, end))
            kept.append(m)
    return kept


class LicenseMatcher:
    """Compares texts with licence templates."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_dice: float):
        self.names = [name for name, forms in templates.items() for _ in forms]
        words, grams = _bigrams(Texts(pa.array([form for forms in templates.values() for form in forms])))
        self.sets = [np.unique(grams[a : b - 1]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.lengths = words.counts - 1
        if not (self.lengths > 0).all():
            raise ValueError("a licence template needs two words at least")
        self.known, self.min_dice = np.unique(np.concatenate(self.sets)), min_dice
        #: Which template holds which known bigram.
        self.holds = np.array([np.isin(self.known, own) for own in self.sets])

    def match(self, texts: Texts) -> list[list[dict]]:
        """For each text its licences, each with the best stretch: name, dice, first word, words."""
        words, grams = _bigrams(texts)
        at, _ = words.windows(2)
        hits = at[np.isin(grams[at], self.known)]
        owner = np.searchsorted(words.bounds, hits, side="right") - 1
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in np.unique(owner):
            own = hits[np.searchsorted(owner, i) : np.searchsorted(owner, i, side="right")]
            first, total = words.bounds[i], words.counts[i] - 1
            which = np.searchsorted(self.known, grams[own])
            kept, taken, open_ = [], [], range(len(self.names))
            # A template whose best stretch lies in a better match may have another one elsewhere.
            while open_:
                best = {t: m for t in open_ if (m := self._best(t, own, which, grams, first, total, taken))}
                won = _apart(list(best.values()), taken)
                kept += won
                open_ = [t for t, m in best.items() if m not in won]
            once = {m["license"]: m for m in reversed(kept)}
            out[i] = sorted(once.values(), key=lambda m: (-m["dice"], -m["n_words"], m["license"]))
        return out

    def _best(
        self, t: int, own: np.ndarray, which: np.ndarray, grams: np.ndarray, first: int, total: int, taken: list[tuple[int, int]]
    ) -> dict | None:
        """The stretch of a text that is most like template ``t``, among those outside ``taken``.

        ``own`` are the places of known bigrams, ``which`` says which they are; the text has ``total``
        bigrams from ``first`` on."""
        bigrams, length = self.sets[t], self.lengths[t]
        # Equal stretches share this many bigrams at least; so must the text as a whole.
        least = max(self.min_dice * (len(bigrams) + 1) / (2 - self.min_dice) - 1, 1)
        if len(own) < least:
            return None
        near = own[self.holds[t][which]]
        if len(near) < least:
            return None
        # Full stretches that start at a shared bigram.
        starts = near[np.searchsorted(near, near + length) - np.arange(len(near)) >= least]
        for a, b in taken:
            starts = starts[(starts - first + length + 1 <= a) | (starts - first >= b)]
        best, after = None, 0
        for start in starts:
            if start < after:
                continue
            part = np.unique(grams[start : min(start + length, first + total)])
            shared, size = len(np.intersect1d(part, bigrams, assume_unique=True)), len(part) + len(bigrams)
            dice, goal = 2 * shared / size, best["dice"] if best else self.min_dice
            if dice >= self.min_dice and (best is None or dice > goal):
                n_words = int(min(length, total + first - start) + 1)
                best = {"license": self.names[t], "dice": dice, "first_word": int(start - first), "n_words": n_words}
                goal = dice
            # Each word further on adds one shared bigram at most and drops one other.
            after = start + (goal * size - 2 * shared) / (2 + goal)
        return best


def scan_licenses(
    df: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, min_dice: float = MIN_DICE, text: str = "text", carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``licenses``: the licences whose text or notice stands in each text, best match first.

    Each has its name, Dice coefficient, first word (in the normalised text) and number of words.
    Texts without any, null and empty ones included, get an empty list. Columns in ``carry`` are kept;
    ``licenses`` replaces one of that name. Without ``templates``, those of ``license_templates`` count.
    """
    matcher = LicenseMatcher(license_templates() if templates is None else templates, min_dice)
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
    schema = {"licenses": "array<struct<license: string, dice: double, first_word: int, n_words: int>>"}
    return map_texts(df, lambda t: {"licenses": pa.array(matcher.match(t), kind)}, schema, text, carry)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences found in every document, the best one apart."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.try_element_at("licenses", F.lit(1))["license"].alias("license"), F.try_element_at("licenses", F.lit(1))["dice"].alias("dice"), "licenses")
