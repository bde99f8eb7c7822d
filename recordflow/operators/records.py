"""Record operators: projections, filters, added and updated fields, keyed pairs.

All are single Column-expression projections or filters, so Catalyst collapses them into one
codegen'd stage and pushes plain comparisons on raw columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.strings import concat_values
from recordflow.schema import col


def _cols(df: DataFrame, c) -> Column:
    return col(c) if isinstance(c, str) else c


def select_fields(df: DataFrame, *names: str) -> DataFrame:
    """Keep the named fields, in the given order; names are taken literally."""
    return df.select(*[col(n) for n in names])


def filter_field(df: DataFrame, name: str, predicate) -> DataFrame:
    """Keep rows whose named field meets ``predicate``: a value (equality) or a function of the column."""
    c = col(name)
    cond = predicate(c) if callable(predicate) else (c == F.lit(predicate))
    return df.filter(cond)


def add_field(df: DataFrame, name: str, type_name: str, default) -> DataFrame:
    """Append a typed field holding ``default``. An existing name, in any case, is refused."""
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"field {name!r} already exists")
    return df.withColumn(name, F.lit(default).cast(type_name))


def fill_nulls(df: DataFrame, columns, value: str = "None") -> DataFrame:
    """Copy the rows with nulls in ``columns`` replaced by ``value``; empty strings stay as they are."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    return df.select(
        *[F.coalesce(col(c), F.lit(value)).alias(c) if c in columns else col(c) for c in df.columns]
    )


def update_field(df: DataFrame, updates: dict) -> DataFrame:
    """Copy the rows with fields replaced; values are literals or Columns. Unknown names are refused.

    A dotted key ``"outer.inner"`` replaces a field inside a struct column.
    """
    out = df
    for name, value in updates.items():
        value = value if isinstance(value, Column) else F.lit(value)
        if "." in name and name.split(".", 1)[0] in df.columns and name not in df.columns:
            outer, inner = name.split(".", 1)
            out = out.withColumn(outer, col(outer).withField(inner, value))
            continue
        if name not in df.columns:
            raise ValueError(f"no field {name!r} to update")
        out = out.withColumn(name, value)
    return out


def filter_in_list(df: DataFrame, name: str, values, updates: dict | None = None) -> DataFrame:
    """Keep rows whose lower-cased field is in ``values``, then apply ``updates`` to them."""
    kept = df.filter(F.lower(col(name)).isin(list(values)))
    return update_field(kept, updates) if updates else kept


def expand_rows(df: DataFrame, condition: Column, when_true: list, when_false: list, out: str = "message") -> DataFrame:
    """Zero or more output rows per input row: ``when_true`` messages on a match, else ``when_false``.

    Messages are Columns or literals. Repeats are kept; an empty list drops the row.
    """
    def arr(items):
        items = [i if isinstance(i, Column) else F.lit(i) for i in items]
        return F.array(*items) if items else F.array().cast("array<string>")

    return df.select(F.explode(F.when(condition, arr(when_true)).otherwise(arr(when_false))).alias(out))


def project_pair(df: DataFrame, key, value, null_value: str | None = None) -> DataFrame:
    """A ``key``/``value`` pair per row; a null value reads ``null_value`` when one is given."""
    v = _cols(df, value)
    if null_value is not None:
        v = F.coalesce(v, F.lit(null_value))
    return df.select(_cols(df, key).alias("key"), v.alias("value"))


def key_by(df: DataFrame, *keys, sep: str | None = None) -> DataFrame:
    """Pair each whole record (as a struct) with a key.

    One key column is used as is; several make a struct key, or with ``sep`` a text key joined by
    it (null when any part is null).
    """
    parts = [_cols(df, k) for k in keys]
    if len(parts) == 1:
        key = parts[0]
    elif sep is not None:
        key = concat_values(*parts, sep=sep)
    else:
        key = F.struct(*parts)
    return df.select(key.alias("key"), F.struct(*[col(c) for c in df.columns]).alias("value"))


def dedup_rows(df: DataFrame, subset=None) -> DataFrame:
    """Remove exact repeats (null equal to null); with ``subset``, one row per distinct subset."""
    return df.dropDuplicates(subset) if subset else df.distinct()


__all__ = [
    "add_field",
    "dedup_rows",
    "expand_rows",
    "fill_nulls",
    "filter_field",
    "filter_in_list",
    "key_by",
    "project_pair",
    "select_fields",
    "update_field",
]
