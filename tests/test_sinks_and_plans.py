"""Writers round-trip values exactly, and plans keep filters at the scan and Python out of the
built-in operators."""

from __future__ import annotations

import pytest


from recordflow.plans import changes, roster
from recordflow.sources.sinks import  sink_json, sink_parquet

# Made-up values for the test: quotes, commas, blanks, a line break, Unicode, null and empty.
TRICKY = [
    ("a", ' lead and trail ', 'say "hi", then go', "1"),
    ("b", "", None, "2"),
    ("c", "two\nlines", "Ræforge-00000I", None),
]
SCHEMA = "k string, s string, t string, n string"


def test_json_writes_explicit_nulls_and_parquet_replaces(spark, tmp_path):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    sink_json(df, str(tmp_path / "json"))
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "json").glob("part-*"))
    assert '"t":null' in text
    assert sorted(tuple(r) for r in spark.read.schema(SCHEMA).json(str(tmp_path / "json")).collect()) == sorted(TRICKY)
    sink_parquet(df, str(tmp_path / "pq"), partition_by="k")
    with pytest.raises(Exception):
        sink_parquet(df, str(tmp_path / "pq"), partition_by="k")
    assert spark.read.parquet(str(tmp_path / "pq")).count() == len(TRICKY)


def test_rerun_replaces_a_versioned_table(spark, sf001, tmp_path):
    from recordflow.plans import writes

    first = writes.roster_partitioned_write(spark, sf001, out_dir=str(tmp_path / "t")).count()
    second = writes.roster_partitioned_write(spark, sf001, out_dir=str(tmp_path / "t"))
    assert second.count() == first
    assert dict(second.dtypes)["firstApperanceSeason"] == "int"
    merged = changes.roster_change_merge(spark, sf001, out_dir=str(tmp_path / "m")).count()
    assert changes.roster_change_merge(spark, sf001, out_dir=str(tmp_path / "m")).count() == merged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projection_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        scan = _plan(roster.named_character_card(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for expected in ("EqualTo(Name,Omnivrax)", "IsNotNull(Name)", "IsNotNull(AlternateForm)", "IsNotNull(allegiance)"):
        assert expected in pushed
    assert "ReadSchema: struct<Name:string,AlternateForm:string,allegiance:string" in scan
    assert "Combiner" not in scan.split("ReadSchema:", 1)[1]


def test_builtin_jobs_run_no_python(spark, sf001):
    for job in (roster.combiner_count_labels, roster.combiner_member_lists, changes.change_counts_per_name, changes.change_latest_per_name):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_combine_ships_accumulators_not_rows(spark, sf001):
    plan = _plan(roster.combiner_mean_first_episode(spark, sf001))
    # Read from the root down: the merge, then the only shuffle, then the per-task partials.
    assert plan.count("Exchange") == 1 and plan.count("MapInPandas") == 2
    assert plan.index("MapInPandas run") < plan.index("Exchange") < plan.index("MapInPandas partials")


def test_latest_per_name_combines_before_shuffle(spark, sf001):
    plan = _plan(changes.change_latest_per_name(spark, sf001))
    assert "partial_max_by" in plan
