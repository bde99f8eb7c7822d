"""Tables made from literal rows.

Rows are handed to Spark as an Arrow table, which becomes a ``LocalTableScan`` with a known row
count and size, so a join against it can be planned as a broadcast. Only for small, literal inputs
such as lookups: the rows pass through the driver by construction.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from recordflow.schema import as_struct


def source_inline(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame of literal ``rows`` (tuples in schema order) under a declared schema."""
    struct = as_struct(schema)
    arrow_schema = to_arrow_schema(struct)
    columns = list(zip(*rows)) if rows else [() for _ in struct.fields]
    table = pa.table(
        [pa.array(list(values), type=field.type) for values, field in zip(columns, arrow_schema)],
        schema=arrow_schema,
    )
    return spark.createDataFrame(table, schema=struct)
