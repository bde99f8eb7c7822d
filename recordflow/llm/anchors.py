"""Winnowed anchors: few word n-grams such that equal passages share one."""

from __future__ import annotations

import numpy as np

from recordflow.llm.text import Words, sequence_hashes

_PLACE_BITS = 24


def window_anchors(words: Words, hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every window of ``window`` consecutive words of one text.

    A window's anchor is the n-gram of ``gram`` words with the smallest hash in it, the last of
    equals, so windows with the same words have the same anchor at the same place. Returns the first
    word of each window, the first word of its anchor, and the index of its text.
    """
    starts, owner = words.windows(window)
    if not len(starts):
        return starts, starts, owner
    grams = sequence_hashes(hashes, gram)
    place = np.arange(len(grams)) - np.repeat(words.bounds[:-1], words.counts)[: len(grams)]
    low = np.uint64((1 << _PLACE_BITS) - 1)
    key = grams & ~low | (low - (place.astype(np.uint64) & low))
    span, length = window - gram + 1, 1
    least = key
    while length * 2 <= span:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    least = np.minimum(least[starts], least[starts + span - length])
    # The low bits hold the place of the n-gram in its text, from the end.
    first = words.bounds[owner]
    near = starts - first
    found = (low - (least & low)).astype(np.int64)
    return starts, first + near + (found - near & int(low)), owner
