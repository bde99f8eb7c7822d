"""Inputs at the edges of what the readers, writers and streams accept."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from recordflow.operators.conform import Field, conform
from recordflow.operators.ordered import next_within_key, number_within_key
from recordflow.plans.changes import apply_changes
from recordflow.plans.roster import combiner_distinct_names_approx
from recordflow.plans.tables import typed_roster
from recordflow.plans.writes import CHARACTER_DDL, write_partitioned_roster
from recordflow.schema import CHANGE_SCHEMA
from recordflow.sources.sinks import sink_csv, sink_parquet
from recordflow.streaming import changes as streams


def test_changes_of_any_lateness_count_once(spark, tmp_path):
    """A change 40 days late, a redelivered copy, and restarts between batches."""
    start = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)

    def change(i: int, days: int) -> tuple:
        at = start + dt.timedelta(days=days)
        return (i, f"name{i}", "upsert", at, start + dt.timedelta(days=60), "Jet", None, "Vanguard", 1, 1)

    columns = ["change_id", "Name", "op", "changed_at", "ingested_at", "AlternateForm", "Combiner", "allegiance", "FirstApperanceSeason", "FirstApperanceEpisode"]
    source = str(tmp_path / "in")
    for batch in ([change(1, 0), change(2, 50)], [change(3, 10), change(1, 0)], [change(4, 0), change(3, 10)]):
        rows = [tuple(dict(zip(columns, r))[f.name] for f in CHANGE_SCHEMA.fields) for r in batch]
        spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        streams.hourly_counts_stream(spark, source, str(tmp_path / "t"), str(tmp_path / "c"))
    got = {r["window_start"].astimezone(dt.timezone.utc): r["n"] for r in streams.read_hourly_counts(spark, str(tmp_path / "t")).collect()}
    assert got == {start: 2, start + dt.timedelta(days=10): 1, start + dt.timedelta(days=50): 1}


def test_distinct_names_of_every_team(spark, sf001):
    exact = typed_roster(spark, sf001).groupBy("combiner").agg(F.countDistinct("name").alias("n"))
    rows = combiner_distinct_names_approx(spark, sf001).join(exact, "combiner").collect()
    errors = sorted(abs(r["approx_names"] - r["n"]) / r["n"] for r in rows)
    assert errors[-1] <= 0.15 and errors[int(0.95 * len(errors))] <= 0.05


def test_required_dates_must_parse(spark):
    df = spark.createDataFrame([("2024-02-30", "1.5"), ("2024-02-28", "1.5"), ("2024-02-28", "x")], "d string, v string")
    good, bad = conform(df, [Field("d", "d", "date", True, None), Field("v", "v", "double", True, None)])
    assert good.count() == 1 and sorted(r.failed_column for r in bad.collect()) == ["d", "v"]


def test_null_keys_are_one_key(spark):
    df = spark.createDataFrame([(None, i) for i in range(40)] + [("a", i) for i in range(5)], "k string, i int")
    rows = next_within_key(df, ["k"], ["i"], ["i"], partitions=6).collect()
    assert {(r.k, r.i): r.next_i for r in rows} == {(k, i): i + 1 if i + 1 < n else None for k, n in ((None, 40), ("a", 5)) for i in range(n)}
    assert all(r.number == r.i + 1 for r in number_within_key(df, ["k"], ["i"], partitions=6).collect())


def test_text_equal_to_the_null_marker_is_refused(spark, tmp_path):
    with pytest.raises(Exception, match="null marker"):
        sink_csv(spark.createDataFrame([("\\N",)], "v string"), str(tmp_path / "out"))


def test_partitioned_tables(spark, tmp_path):
    empty = write_partitioned_roster(spark, spark.createDataFrame([], CHARACTER_DDL), str(tmp_path / "empty"))
    assert empty.count() == 0 and len(empty.columns) == 6
    spark.range(10_000).withColumn("p", F.col("id") % 5).repartition(40).createOrReplaceTempView("many")
    sink_parquet(spark.table("many"), str(tmp_path / "parts"), partition_by="p")
    assert len(list((tmp_path / "parts").rglob("*.parquet"))) <= 10


def test_changes_apply_to_rows_without_a_name_and_read_the_feed_once(spark):
    raw = "Name string, AlternateForm string, Combiner string, allegiance string, FirstApperanceSeason bigint, FirstApperanceEpisode bigint"
    # Made up for the test.
    base = [("kept", "car"), ("kept", "car"), (None, "jet"), (None, "jet"), ("gone", "ship"), ("new form", "tank")]
    feed = [(1, "gone", "delete", 5, None), (2, "new form", "upsert", 5, "truck"), (3, "new form", "upsert", 4, "late")]
    roster = spark.createDataFrame([(n, f, None, None, 1, 1) for n, f in base], raw)
    changes = spark.createDataFrame([(i, n, op, t, f) for i, n, op, t, f in feed], "change_id bigint, Name string, op string, at int, AlternateForm string").select(
        "change_id", "Name", "op", F.timestamp_seconds("at").alias("changed_at"), F.timestamp_seconds("at").alias("ingested_at"), "AlternateForm",
        F.lit(None).cast("string").alias("Combiner"), F.lit(None).cast("string").alias("allegiance"),
        F.lit(1).cast("bigint").alias("FirstApperanceSeason"), F.lit(1).cast("bigint").alias("FirstApperanceEpisode"),
    )
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    applied = apply_changes(roster, changes.mapInPandas(count, changes.schema))
    assert sorted((r["Name"] or "", r["AlternateForm"]) for r in applied.collect()) == [("", "jet"), ("kept", "car"), ("new form", "truck")]
    assert seen.value == len(feed)
