"""Streams and incremental runs over files that arrive in portions, restarted between runs."""

from __future__ import annotations

import datetime as dt

import pytest

from recordflow.schema import CHANGE_SCHEMA, RAW_ROSTER_SCHEMA
from recordflow.streaming import changes as streams

T0 = dt.datetime(2025, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def change(cid, name, op, changed_h, ingested_h, form="Tank"):
    values = (form, None, "Vanguard", 1, 2) if op == "upsert" else (None, None, None, None, None)
    return (cid, name, op, at(changed_h), at(ingested_h), *values)


# Made-up change feed: a copy delivered again in a later portion, a late older change that must
# not win, a delete, and a change to a name missing from the base roster.
PORTIONS = [
    [change(1, "Omni", "upsert", 0, 0.1, "Jet"), change(2, "Thul", "upsert", 1, 1.1)],
    [change(3, "Omni", "upsert", 5, 5.1, "Car"), change(1, "Omni", "upsert", 0, 0.1, "Jet"), change(4, "Thul", "delete", 6, 6.1)],
    [change(5, "Omni", "upsert", 2, 30, "Boat"), change(6, "Newbie", "upsert", 7, 7.2), change(7, "Thul", "upsert", 3, 31)],
]
BASE = [
    ("Omni", "Old", None, "Vanguard", 0, 1),
    ("Omni", "Old", None, "Vanguard", 0, 1),
    ("Thul", "Tank", "", "Marauder", 0, 2),
    ("Keep", "Van", "T", "Neutral", 1, 1),
    (None, "Ghost", None, "Neutral", 1, 1),
]


def _arrive(spark, folder, i):
    spark.createDataFrame(PORTIONS[i], CHANGE_SCHEMA).write.parquet(f"{folder}/arrival={i}")


def test_dedup_stream_across_runs(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(3):
        _arrive(spark, src, i)
        streams.dedup_stream(spark, src, out, ck)
        streams.dedup_stream(spark, src, out, ck)  # a restart with nothing new adds nothing
    ids = sorted(r["change_id"] for r in spark.read.schema(CHANGE_SCHEMA).parquet(out).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_upsert_and_latest_streams(spark, tmp_path):
    src = str(tmp_path / "in")
    base = spark.createDataFrame(BASE, RAW_ROSTER_SCHEMA)
    for i in range(3):
        _arrive(spark, src, i)
        streams.upsert_stream(spark, base, src, str(tmp_path / "roster"), str(tmp_path / "ck1"), max_files_per_trigger=1)
        streams.latest_stream(spark, src, str(tmp_path / "latest"), str(tmp_path / "ck2"))
    rows = sorted((tuple(r) for r in streams.read_roster_table(spark, str(tmp_path / "roster")).collect()), key=repr)
    assert rows == sorted(
        [
            ("Omni", "Car", None, "Vanguard", 1, 2),
            ("Keep", "Van", "T", "Neutral", 1, 1),
            (None, "Ghost", None, "Neutral", 1, 1),
            ("Newbie", "Tank", None, "Vanguard", 1, 2),
        ],
        key=repr,
    )
    latest = {r["Name"]: r["change_id"] for r in streams.read_latest_table(spark, str(tmp_path / "latest")).collect()}
    assert latest == {"Omni": 3, "Thul": 4, "Newbie": 6}


def test_hourly_counts_count_late_changes_once(spark, tmp_path):
    src = str(tmp_path / "in")
    for i in range(3):
        _arrive(spark, src, i)
        streams.hourly_counts_stream(spark, src, str(tmp_path / "t"), str(tmp_path / "ck"), max_files_per_trigger=1)
    got = {(r["window_start"].astimezone(dt.timezone.utc), r["op"]): r["n"] for r in streams.read_hourly_counts(spark, str(tmp_path / "t")).collect()}
    expected = {(at(h), "upsert"): 1 for h in (0, 1, 5, 2, 7, 3)}
    expected[(at(6), "delete")] = 1
    assert got == expected
