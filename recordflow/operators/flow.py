"""One input feeding several outputs: branches counted side by side, and rows routed to tags.

Each of these reads its input once, however many outputs there are. An output on its own is the
result filtered by its tag.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.schema import col


def branch_counts(df: DataFrame, key: str, branches: dict[str, Column]) -> DataFrame:
    """Rows per key in several branches of one input: ``{output column: condition}``.

    Only keys that occur in every branch are returned, as an inner join of the branches would do;
    null keys are not.
    """
    rows = df.filter(col(key).isNotNull() & reduce(or_, branches.values()))
    counts = rows.groupBy(col(key)).agg(*[F.count_if(condition).alias(name) for name, condition in branches.items()])
    return counts.filter(reduce(and_, [col(name) > 0 for name in branches]))


def route_outputs(df: DataFrame, routes: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Route rows to tagged outputs, ``{tag: (condition, value)}``, as one ``tag, value`` table.

    Routes may overlap; a row that meets no condition appears in no output. Values become text.
    """
    routed = [
        F.when(condition, F.struct(F.lit(tag).alias("tag"), value.cast("string").alias("value")))
        for tag, (condition, value) in routes.items()
    ]
    return df.select(F.inline(F.filter(F.array(*routed), lambda r: r.isNotNull())))


def route_by_tag(df: DataFrame, tag: Column) -> DataFrame:
    """Each row once, with the tag of the single route it belongs to (for per-tag folders)."""
    return df.select(tag.alias("tag"), *df.columns)
