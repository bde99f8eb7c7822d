"""Checks of the raw tables before a load: a profile of every column, and changes that never arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.strings import trim_white_space
from recordflow.operators.ordered import next_within_key
from recordflow.plans.tables import read_table
from recordflow.schema import CHANGE_COLUMNS, RAW_ROSTER_COLUMNS, col

# Text columns are profiled for empty and padded values as well.
_EPISODE_TEXT = ["title", "written_by", "original_air_date", "prod_code"]
_ROSTER_TEXT = ["Name", "AlternateForm", "Combiner", "allegiance"]
RAW_TABLES = {
    "roster": RAW_ROSTER_COLUMNS,
    "roster_changes": CHANGE_COLUMNS,
    "csv_lines": ["file_name", "line_no", "value"],
    "episodes": ["season", "no_overall", "no_in_season", *_EPISODE_TEXT, "broadcast_order"],
}


def _profile_sql(table: str, column: str) -> str:
    text = column in [*_ROSTER_TEXT, "op", "file_name", "value", *_EPISODE_TEXT]
    space = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    empty = f"""count(*) FILTER (WHERE "{column}" = '')""" if text else "NULL::BIGINT"
    padded = f"""count(*) FILTER (WHERE regexp_matches("{column}", '^{space}|{space}$'))""" if text else "NULL::BIGINT"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count("{column}") AS n_null,
       {empty} AS n_empty, {padded} AS n_padded, count(DISTINCT "{column}") AS n_distinct,
       (SELECT coalesce(max(n), 0) FROM (SELECT count("{column}") AS n FROM {table} GROUP BY "{column}")) AS n_top
FROM {table}"""


RAW_PROFILE_SQL = "\nUNION ALL".join(_profile_sql(t, c) for t, columns in RAW_TABLES.items() for c in columns)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, empty and padded texts (null for other types), distinct values,
    and the rows that hold the most frequent one.

    Every column is read and counted on its own, so a task holds values of one column only, and
    numbers and moments as they are, not as text.
    """
    return reduce(DataFrame.unionByName, [_profile_column(df, f) for f in df.schema.fields])


def _profile_column(df: DataFrame, field: T.StructField) -> DataFrame:
    is_text = isinstance(field.dataType, T.StringType)
    compact = isinstance(field.dataType, (T.IntegralType, T.TimestampType, T.StringType))
    counted = df.select((col(field.name) if compact else col(field.name).cast("string")).alias("value"))
    counted = counted.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    text_rows = lambda condition: rows(condition) if is_text else F.lit(None).cast("long")
    return counted.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("n_rows"),
        rows(value.isNull()).alias("n_null"),
        text_rows(value == "").alias("n_empty"),
        text_rows(value != trim_white_space(value)).alias("n_padded"),
        F.count(value).alias("n_distinct"),
        F.coalesce(F.max(F.when(value.isNotNull(), n)), F.lit(0)).alias("n_top"),
    ).select(F.lit(field.name).alias("column_name"), "*")


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every column of the four raw tables, all rows as they are."""
    profiles = [profile_columns(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, profiles)


MISSING_RANGES_SQL = """
WITH ids AS (
  SELECT change_id, any_value(ingested_at) AS arrived, lead(change_id) OVER (ORDER BY change_id) AS next_id,
         lead(any_value(ingested_at)) OVER (ORDER BY change_id) AS next_at
  FROM roster_changes GROUP BY change_id)
SELECT change_id + 1 AS first_missing_id, next_id - 1 AS last_missing_id, next_id - change_id - 1 AS n_missing,
       arrived AS previous_ingested_at, next_at AS next_ingested_at
FROM ids WHERE next_id > change_id + 1"""


def missing_change_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of change ids that no row of the feed has, with the arrival of the changes around them.

    Each change learns the next one from an ordered scan over range slices, never in one task."""
    ids = read_table(spark, data_dir, "roster_changes").groupBy("change_id").agg(F.min("ingested_at").alias("at"))
    linked = next_within_key(ids.withColumn("feed", F.lit(0)), ["feed"], ["change_id"], ["change_id", "at"])
    gaps = linked.filter(F.col("next_change_id") > F.col("change_id") + 1)
    return gaps.select(
        (F.col("change_id") + 1).alias("first_missing_id"),
        (F.col("next_change_id") - 1).alias("last_missing_id"),
        (F.col("next_change_id") - F.col("change_id") - 1).alias("n_missing"),
        F.col("at").alias("previous_ingested_at"),
        F.col("next_at").alias("next_ingested_at"),
    )
