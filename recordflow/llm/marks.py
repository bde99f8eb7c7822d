"""Telling rows that a join may match from those it can't, before anything is shuffled.

The ids to look for are marked in a table of bits whose size is fixed. Rows whose id is not marked have
no match and can stay where they are; of the others, a few are marked by chance, so the join still
decides. With billions of ids most bits are set: then less is saved, and results stay the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOT_BITS = 26


def slot_of(column: str) -> Column:
    """The place of an id in the table of bits."""
    return F.shiftrightunsigned(F.xxhash64(column), 64 - _SLOT_BITS)


def marked_slots(ids: DataFrame) -> np.ndarray:
    """A table of bits, 64 to a number, in which the slots of the given ids are set.

    Its size is fixed: the driver gets 16 MB at most, and each task 8 MB, however many ids there are.
    """
    slot = slot_of(ids.columns[0])
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    words = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (_SLOT_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def is_marked(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot is set in the table."""
    return (table[slots >> 6] >> (slots & 63) & 1).astype(bool)


def may_match(ids: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be among ``ids``: true for all that are, and for few others."""
    wanted = ids.sparkSession.sparkContext.broadcast(marked_slots(ids))

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        return pd.Series(is_marked(wanted.value, slots.to_numpy()))

    return marked(slot_of(column))
