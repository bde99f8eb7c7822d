"""Writers. Every sink writes a folder of part files through Spark's commit protocol, so a failed
or retried task never leaves a partial file visible, and returns the path it wrote.

Sinks refuse to write over an existing folder by default, so they never delete anything; pass
``mode="append"`` to add to a table. Jobs that must replace a table on every run write it in parts
(:mod:`recordflow.sources.parts`), which are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.render import render_record
from recordflow.schema import col
from recordflow.sources.csv import EXACT_CSV_OPTIONS

# Written for a null field by the quoted CSV writer and read back as null; the empty string stays
# the empty string.
CSV_NULL_MARKER = "\\N"


def sink_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists", gather: bool = True) -> str:
    """Write Parquet, optionally partitioned by columns (one folder per value).

    Rows of one partition value are brought together first, so that the number of files follows the
    data; Spark still splits a large value over several tasks. With two or three values there is little
    to gain from that: ``gather=False`` saves the shuffle."""
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    writer = (df.hint("rebalance", *columns) if columns and gather else df).write.mode(mode)
    if columns:
        writer = writer.partitionBy(*columns)
    writer.parquet(path)
    return path


def sink_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write JSON Lines, one object per row, with null fields written as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def sink_text(df: DataFrame, path: str, column: str | None = None, partition_by=None, mode: str = "errorifexists") -> str:
    """Write one line per row from a single text column (the only non-partition column)."""
    if column is not None:
        keep = [column] + ([partition_by] if isinstance(partition_by, str) else list(partition_by or []))
        df = df.select(*keep)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.text(path)
    return path


def sink_csv(df: DataFrame, path: str, quote_all: bool = True, mode: str = "errorifexists") -> str:
    """Write CSV with a header at the top of every part file.

    Every field is quoted with inner quotes doubled; outer blanks are kept; a null is written as
    the marker ``\\N`` so it reads back as null while the empty string reads back empty. A text that
    equals the marker fails the write, as it could not be told from a null.
    """
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            c = col(field.name)
            df = df.withColumn(field.name, F.when(c == CSV_NULL_MARKER, F.raise_error(F.lit(f"null marker as text in {field.name}"))).otherwise(c))
    opts = dict(EXACT_CSV_OPTIONS)
    opts.pop("multiLine")
    opts.update({"quoteAll": str(quote_all).lower(), "nullValue": CSV_NULL_MARKER})
    df.write.mode(mode).options(**opts).csv(path)
    return path


def preview_rows(df: DataFrame, n: int = 20, label: str | None = None, out: str = "line") -> DataFrame:
    """A bounded preview: at most ``n`` rows, each rendered as one display line.

    Rendering happens on the executors; only the ``n`` chosen lines ever reach the driver when the
    preview is shown. Which rows are chosen is left to Spark.
    """
    lines = df.select(render_record(label, df.columns).alias(out)) if label else df.select(
        F.col(df.columns[0]).cast("string").alias(out)
    )
    return lines.limit(n)
