"""Inner equi-joins: on keyed pairs, and on several fields named differently on each side.

Joins are declared and left to Catalyst: a side whose size Spark knows to be small (a literal
lookup, a fixed-size guide read from a file with statistics) is broadcast by the planner, and AQE
converts a sort-merge join to a broadcast one when a side turns out small at run time, and splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.schema import col


def _key_not_null(df: DataFrame, key: str = "key"):
    """Null keys never match; for a struct key, a null in any field means no match either."""
    key_type = df.schema[key].dataType
    if isinstance(key_type, T.StructType):
        cond = F.col(key).isNotNull()
        for f in key_type.fields:
            cond = cond & F.col(key).getField(f.name).isNotNull()
        return cond
    return F.col(key).isNotNull()


def join_keyed(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two ``key``/``value`` collections: one ``key, left, right`` row per matching pair."""
    lhs = left.filter(_key_not_null(left)).select("key", F.col("value").alias("left"))
    rhs = right.filter(_key_not_null(right)).select("key", F.col("value").alias("right"))
    return lhs.join(rhs, "key", "inner")


def join_fields(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str]) -> DataFrame:
    """Inner join on ``left_on[i] == right_on[i]``; all left columns, then all right columns.

    Names are matched to their own side. Nulls never match.
    """
    if len(left_on) != len(right_on) or not left_on:
        raise ValueError("join fields must pair up")
    lhs = left.alias("l")
    rhs = right.alias("r")
    cond = None
    for lname, rname in zip(left_on, right_on):
        eq = F.col("l." + _q(lname)) == F.col("r." + _q(rname))
        cond = eq if cond is None else cond & eq
    return lhs.join(rhs, cond, "inner").select(
        *[F.col("l." + _q(c)) for c in left.columns], *[F.col("r." + _q(c)) for c in right.columns]
    )


def anti_join_fields(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str]) -> DataFrame:
    """Left rows with no right row equal on the paired fields (nulls never match)."""
    lhs = left.alias("l")
    rhs = right.alias("r")
    cond = None
    for lname, rname in zip(left_on, right_on):
        eq = F.col("l." + _q(lname)) == F.col("r." + _q(rname))
        cond = eq if cond is None else cond & eq
    return lhs.join(rhs, cond, "left_anti").select(*[col(c) for c in left.columns])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
