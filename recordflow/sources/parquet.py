"""Reading Parquet under a declared schema.

The file's own schema is read first (a 64-bit column cannot be read as a 32-bit one), declared
columns are checked to exist, extra columns are pruned away before the scan, and values are
checked and cast by expressions. Filters and projections applied afterwards still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from recordflow.operators.conform import Field, conform
from recordflow.schema import as_struct

_SPARK_TO_FIELD_TYPE = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.BooleanType: "boolean",
}


def declared_fields(schema) -> list[Field]:
    """The checks that a declared schema implies: its names, types and required fields."""
    fields = []
    for f in as_struct(schema).fields:
        type_name = _SPARK_TO_FIELD_TYPE.get(type(f.dataType))
        if type_name is None:
            type_name = f.dataType.simpleString()
        fields.append(Field(f.name, f.name, type_name, required=not f.nullable))
    return fields


def scan_parquet(spark: SparkSession, paths, schema=None, strict: bool = False):
    """Read Parquet; with a declared ``schema`` return ``(rows, rejects)`` checked against it.

    Without a schema the files' own schema is used and a plain DataFrame is returned. A declared
    column missing from the files fails the job; rows with a null required value or a value out of
    range for its declared type go to ``rejects`` with the first failing column.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    if schema is None:
        return df
    return conform(df, declared_fields(schema), strict=strict)
