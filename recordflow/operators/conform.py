"""Conforming raw records to a declared schema: rename, cast, fill defaults, quarantine the rest.

A Spark reader schema cannot enforce required fields (``nullable=False`` is not checked) or strict
integers (casts trim blanks and accept ``1.0``), so the checks are expressions. Each row gets the
name of its first failing field; good rows are projected to the target schema and bad rows go to
a quarantine with that name. Both are lazy views of one input, so a job that writes both reads the
source twice unless it persists it; they are never gathered on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.strings import is_int32_text, is_int64_text
from recordflow.schema import CHARACTER_FIELDS, col

_INT_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


@dataclass(frozen=True)
class Field:
    """One field of a declared schema: where it comes from and what it must be."""

    source: str
    target: str
    type: str = "string"
    required: bool = True
    default: object = None


class SchemaMismatch(ValueError):
    """A declared column is missing from the input."""


def require_columns(df: DataFrame, names) -> None:
    """Fail up front when a declared column is missing; Spark would read it as null silently."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise SchemaMismatch(f"declared columns missing from the input: {missing}")


def _fits(df: DataFrame, field: Field) -> Column:
    """True when a non-null value can take the field's type without loss."""
    source_type = df.schema[field.source].dataType
    c = col(field.source)
    if field.type in _INT_RANGES:
        lo, hi = _INT_RANGES[field.type]
        if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return c.between(lo, hi)
        if isinstance(source_type, T.StringType):
            return is_int32_text(c) if field.type == "int" else is_int64_text(c)
        return c.try_cast(field.type).isNotNull() & (c.try_cast(field.type) == c)
    if field.type in ("string", source_type.simpleString()):
        return F.lit(True)
    return c.try_cast(field.type).isNotNull()


def first_failure(df: DataFrame, fields: list[Field]) -> Column:
    """The source name of the first field, in order, that is null when required or does not fit."""
    outcome = None
    for field in fields:
        c = col(field.source)
        bad = (c.isNull() & F.lit(field.required)) | (c.isNotNull() & ~_fits(df, field))
        outcome = F.when(bad, F.lit(field.source)) if outcome is None else outcome.when(bad, F.lit(field.source))
    return outcome.otherwise(F.lit(None).cast("string"))


def typed_values(df: DataFrame, fields: list[Field]) -> list[Column]:
    """The target columns of valid rows: cast, with defaults in place of nulls."""
    projected = []
    for field in fields:
        value = col(field.source)
        if field.type != "string" or not isinstance(df.schema[field.source].dataType, T.StringType):
            value = value.try_cast(field.type)
        if field.default is not None:
            value = F.coalesce(value, F.lit(field.default).cast(field.type))
        projected.append(value.alias(field.target))
    return projected


def conform(df: DataFrame, fields: list[Field], strict: bool = False, reason_col: str = "failed_column"):
    """Return ``(conformed, rejects)`` for a raw DataFrame and a list of declared fields.

    ``conformed`` holds one row per valid input row with the target names and types and defaults
    filled in for nulls; ``rejects`` holds the invalid rows unchanged plus ``reason_col``. With
    ``strict`` the conformed view fails the job on the first invalid row instead.
    """
    require_columns(df, [f.source for f in fields])
    checked = df.withColumn(reason_col, first_failure(df, fields))
    # Validity as a plain conjunction of per-field checks, so Catalyst can push the null and range
    # tests of good rows down to the scan; the reason column is only needed for the rejects.
    valid = None
    for field in fields:
        c = col(field.source)
        ok = (c.isNotNull() & _fits(df, field)) if field.required else (c.isNull() | _fits(df, field))
        valid = ok if valid is None else valid & ok
    if strict:
        valid = F.when(
            valid, F.lit(True)
        ).otherwise(F.raise_error(F.concat(F.lit("invalid record: bad field "), F.col(reason_col))))
    conformed = checked.filter(valid).select(*typed_values(df, fields))
    rejects = checked.filter(F.col(reason_col).isNotNull())
    return conformed, rejects


# The typed character record: required text and 32-bit integers; a missing combiner reads 'None'.
CHARACTER_CONFORM = [
    Field(source, target, "int" if "Apperance" in source else "string", required, None if required else "None")
    for source, target, required in CHARACTER_FIELDS
]

def conform_roster(raw: DataFrame, strict: bool = False):
    """Raw roster records to typed character records; returns ``(typed, rejects)``."""
    return conform(raw, CHARACTER_CONFORM, strict=strict)


def validation_outcomes(raw: DataFrame) -> DataFrame:
    """Each raw roster row's outcome: ``'valid'`` or the name of its first failing column."""
    require_columns(raw, [f.source for f in CHARACTER_CONFORM])
    return raw.select(F.coalesce(first_failure(raw, CHARACTER_CONFORM), F.lit("valid")).alias("outcome"))
