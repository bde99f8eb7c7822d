"""Reading the workload's tables from a data folder, and the conformed views shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.conform import conform_roster


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def typed_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed roster: valid raw rows as typed character records."""
    typed, _ = conform_roster(read_table(spark, data_dir, "roster"))
    return typed


def roster_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the roster export files (the episode guide's file left out)."""
    return read_table(spark, data_dir, "csv_lines").filter(F.col("file_name").startswith("roster_export"))


def distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with redelivered copies removed: one row per change id.

    Copies are exact, so which one is kept does not matter; the shuffle is by change id, which is
    spread evenly even when one name holds a large share of the changes.
    """
    return read_table(spark, data_dir, "roster_changes").dropDuplicates(["change_id"])
