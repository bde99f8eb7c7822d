"""Streaming jobs over the change feed, read from a folder where change files arrive.

Every query keeps its progress in a checkpoint folder, so it can be stopped and restarted at any
point and resumes without loss or duplicate output. Jobs run with the available-now trigger by
default: each run processes everything that has arrived and stops, which is also how an
incremental batch job is run again and again over a growing input.

* ``dedup_stream``: each change id once, copies dropped across batches and restarts (the seen ids
  are kept in the state store).
* ``latest_stream``: the newest change per name.
* ``upsert_stream``: the roster with every change applied that has arrived.
* ``hourly_counts_stream``: distinct changes per event-time hour and operation, however late they
  arrive.
* ``sessions_stream``: each name's changes in editing sessions.

All but the first combine each micro-batch by itself and add what is left to a table, one part per batch
(:mod:`recordflow.sources.parts`). Reading the table combines the parts the same way, so a batch
costs what it holds, and a part counts once even if its batch is run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.ordered import prior_max_within_key
from recordflow.plans.changes import apply_changes, latest_changes
from recordflow.schema import CHANGE_COLUMNS, CHANGE_SCHEMA, RAW_ROSTER_COLUMNS, RAW_ROSTER_SCHEMA
from recordflow.sources.parts import read_newest, read_parts, write_part


def read_change_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change files under ``source_dir`` as a stream, a bounded number of files per batch."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir).select(*CHANGE_COLUMNS)


def _run(query_writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _add_batches(changes: DataFrame, combine: Callable[[DataFrame], DataFrame], table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Combine every micro-batch and write it as the table's part of that number."""
    add = lambda batch, number: write_part(combine(batch), table_dir, number)
    return _run(changes.writeStream.foreachBatch(add), checkpoint_dir, available_now)


def dedup_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each change id once to a Parquet sink (exactly once, through the checkpoint)."""
    changes = read_change_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["change_id"])
    return _run(changes.writeStream.format("parquet").option("path", sink_dir).outputMode("append"), checkpoint_dir, available_now)


def latest_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the newest change per name (greatest ``changed_at``, then ``change_id``) in a table, to
    which each micro-batch adds the newest change of each of its names."""
    changes = read_change_stream(spark, source_dir, max_files_per_trigger)
    return _add_batches(changes, latest_changes, table_dir, checkpoint_dir, available_now)


def read_latest_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest change per name so far; a late change never replaces a newer one."""
    return latest_changes(read_parts(spark, table_dir, CHANGE_SCHEMA))


def upsert_stream(
    spark: SparkSession,
    base: DataFrame,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of changes into the roster table, starting from ``base``.

    The first run writes the distinct base rows to ``base`` under ``table_dir``; every micro-batch
    adds its newest change per name to ``changes``."""
    if read_newest(spark, f"{table_dir}/base") is None:
        write_part(base.select(*RAW_ROSTER_COLUMNS).distinct(), f"{table_dir}/base")
    return latest_stream(spark, source_dir, f"{table_dir}/changes", checkpoint_dir, max_files_per_trigger, available_now)


def read_roster_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current roster: the base rows with every change applied that has been merged. Per name the
    newest change decides, whatever the order in which changes arrived."""
    return apply_changes(read_parts(spark, f"{table_dir}/base", RAW_ROSTER_SCHEMA), read_parts(spark, f"{table_dir}/changes", CHANGE_SCHEMA))


HOURLY_SCHEMA = "window_start TIMESTAMP, op STRING, n BIGINT"


def hourly_counts_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct changes per UTC event hour and operation.

    Copies are dropped by change id, whose seen values stay in the state store. Each micro-batch adds
    the counts of its new changes, so a change counts however late it arrives."""
    distinct = read_change_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["change_id"])

    def count(batch: DataFrame) -> DataFrame:
        counts = batch.groupBy(F.window("changed_at", "1 hour"), "op").agg(F.count(F.lit(1)).alias("n"))
        return counts.select(F.col("window.start").alias("window_start"), "op", "n")

    return _add_batches(distinct, count, table_dir, checkpoint_dir, available_now)


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts per hour and operation so far."""
    return read_parts(spark, table_dir, HOURLY_SCHEMA).groupBy("window_start", "op").agg(F.sum("n").alias("n"))


SESSION_EVENTS_SCHEMA = "Name STRING, changed_at TIMESTAMP, n BIGINT"


def sessions_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """What :func:`read_sessions` needs of every distinct change. Copies are dropped by change id, whose
    seen values stay in the state store; each micro-batch adds its changes, counted per name and
    moment."""
    distinct = read_change_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["change_id"])
    count = lambda batch: batch.groupBy("Name", "changed_at").agg(F.count(F.lit(1)).alias("n"))
    return _add_batches(distinct, count, table_dir, checkpoint_dir, available_now)


def read_sessions(spark: SparkSession, table_dir: str, pause_seconds: int = 3600) -> DataFrame:
    """Each name's changes so far in editing sessions, which end before a pause longer than
    ``pause_seconds``.

    Sessions are found when they are read, so a late change may still join two into one. A name's
    changes are never gathered: each learns the moment before it and the start of its session from
    ordered scans over range slices.
    """
    moments = read_parts(spark, table_dir, SESSION_EVENTS_SCHEMA).groupBy("Name", "changed_at").agg(F.sum("n").alias("n"))
    moments = prior_max_within_key(moments, ["Name"], ["changed_at"], F.col("changed_at"), out="before")
    pause = F.unix_micros("changed_at") - F.unix_micros("before")
    begins = F.col("before").isNull() | (pause > pause_seconds * 1_000_000)
    moments = moments.withColumn("begins", F.when(begins, F.col("changed_at")))
    moments = prior_max_within_key(moments, ["Name"], ["changed_at"], F.col("begins"), out="begun")
    sessions = moments.groupBy("Name", F.coalesce("begins", "begun").alias("session_start"))
    return sessions.agg(F.max("changed_at").alias("session_end"), F.sum("n").alias("n_changes"))


__all__ = [
    "dedup_stream",
    "hourly_counts_stream",
    "latest_stream",
    "read_hourly_counts",
    "read_latest_table",
    "read_roster_table",
    "read_sessions",
    "sessions_stream",
    "upsert_stream",
]
