"""Jobs that compare two states of the roster: at two moments, and with and without a delivery of
changes.

A state is the base roster with some of the changes applied. Both states come from one pass over the
feed: per name, the newest change of each. Names for which these are the same change, or none, are
equal in both states and leave the job there; base records are looked up only for the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.strings import join_delimited
from recordflow.plans.changes import DEDUP_SQL, LATEST_SQL, MERGE_SQL, apply_changes, roster_as_of_sql
from recordflow.plans.tables import read_table
from recordflow.schema import RAW_ROSTER_COLUMNS
from recordflow.sources.sinks import sink_parquet
from recordflow.storage import job_dir

_VALUES = RAW_ROSTER_COLUMNS[1:]


def differing_names(base: DataFrame, changes: DataFrame, in_first: Column, in_second: Column) -> DataFrame:
    """The records of names whose newest change differs between two selections of the changes.

    ``Name``, ``first`` and ``second``: a record's values in each state, null where there is none. A
    state with a change has one record or none, repeated on every row of its name; a state without one
    has the name's base records, one per row.
    """
    order = F.struct("changed_at", "change_id", "op", F.struct(*_VALUES).alias("values"))
    newest = changes.groupBy("Name").agg(
        F.max(F.when(in_first, order)).alias("first"), F.max(F.when(in_second, order)).alias("second")
    )
    moved = newest.filter(~F.col("first.change_id").eqNullSafe(F.col("second.change_id")))
    rows = base.filter(F.col("Name").isNotNull()).select("Name", F.struct(*_VALUES).alias("base"))
    rows = moved.join(rows, "Name", "left")

    def state(side: str) -> Column:
        changed = F.when(F.col(f"{side}.op") == "upsert", F.col(f"{side}.values"))
        return F.when(F.col(side).isNull(), F.col("base")).otherwise(changed).alias(side)

    return rows.select("Name", state("first"), state("second"))


# ---------------------------------------------------------------- two moments

FIRST_MOMENT = dt.datetime(2025, 9, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
SECOND_MOMENT = dt.datetime(2025, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def snapshot_diff_sql(first: dt.datetime = FIRST_MOMENT, second: dt.datetime = SECOND_MOMENT) -> str:
    def values(side: str, column: str) -> str:
        return f"list_sort(list_distinct(list(coalesce('=' || {column}, '')) FILTER (WHERE side = {side})))"

    fields = ", ".join(f"CASE WHEN {values('1', c)} IS DISTINCT FROM {values('2', c)} THEN '{c}' END" for c in _VALUES)
    return f"""
WITH both_states AS (SELECT 1 AS side, * FROM ({roster_as_of_sql(first)}) UNION ALL SELECT 2, * FROM ({roster_as_of_sql(second)})),
named AS (
  SELECT Name, bool_or(side = 1) AS before, bool_or(side = 2) AS after, concat_ws(',', {fields}) AS fields
  FROM both_states WHERE Name IS NOT NULL GROUP BY Name)
SELECT Name, CASE WHEN NOT before THEN 'added' WHEN NOT after THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN before AND after THEN fields END AS changed_fields
FROM named WHERE NOT (before AND after AND fields = '')"""


SNAPSHOT_DIFF_SQL = snapshot_diff_sql()


def roster_snapshot_diff(spark: SparkSession, data_dir: str, first: dt.datetime = FIRST_MOMENT, second: dt.datetime = SECOND_MOMENT) -> DataFrame:
    """Characters added to, removed from or changed in the roster between two moments.

    One row per exact name whose records differ. For a changed one, ``changed_fields`` names the
    columns whose values differ, in table order. A name changed and changed back gives no row.
    """
    base, changes = read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "roster_changes")
    upto = lambda moment: F.col("changed_at") <= F.lit(moment.astimezone(dt.timezone.utc)).cast("timestamp")
    rows = differing_names(base, changes, upto(first), upto(second))
    # One of the two states has a single record, so comparing row by row compares the sets.
    differs = [F.max(~F.col(f"first.{c}").eqNullSafe(F.col(f"second.{c}"))).alias(f"_{c}") for c in _VALUES]
    named = rows.groupBy("Name").agg(F.max(F.col("first").isNotNull()).alias("before"), F.max(F.col("second").isNotNull()).alias("after"), *differs)
    fields = join_delimited(F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in _VALUES])))
    both = F.col("before") & F.col("after")
    status = F.when(both, "changed").when(F.col("after"), "added").otherwise("removed")
    named = named.filter(F.col("before") | F.col("after")).select("Name", status.alias("status"), F.when(both, fields).alias("changed_fields"))
    return named.filter(F.col("changed_fields").isNull() | (F.col("changed_fields") != ""))


# ---------------------------------------------------------------- a faulty delivery

FAULTY_FROM = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
FAULTY_UNTIL = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def delivery_rollback_sql(since: dt.datetime = FAULTY_FROM, until: dt.datetime = FAULTY_UNTIL) -> str:
    stamp = lambda t: f"TIMESTAMPTZ '{t.astimezone(dt.timezone.utc):%Y-%m-%d %H:%M:%S}+00'"
    left = f"FROM roster_changes WHERE NOT (ingested_at >= {stamp(since)} AND ingested_at < {stamp(until)})"
    corrected = "WITH " + DEDUP_SQL.replace("FROM roster_changes", left) + "," + LATEST_SQL + MERGE_SQL.split(LATEST_SQL, 1)[1]
    return f"""
WITH was AS ({MERGE_SQL}), now AS ({corrected})
SELECT 'remove' AS action, * FROM (SELECT * FROM was EXCEPT SELECT * FROM now)
UNION ALL SELECT 'add', * FROM (SELECT * FROM now EXCEPT SELECT * FROM was)"""


DELIVERY_ROLLBACK_SQL = delivery_rollback_sql()


def roster_delivery_rollback(
    spark: SparkSession, data_dir: str, since: dt.datetime = FAULTY_FROM, until: dt.datetime = FAULTY_UNTIL, out_dir: str | None = None
) -> DataFrame:
    """Undo the changes that arrived from ``since`` up to but not including ``until``.

    Writes the roster without them to ``roster`` under ``out_dir``, and returns the records by which
    it differs from the current one: those to 'remove' from that and those to 'add'.
    """
    base, changes = read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "roster_changes")
    moment = lambda t: F.lit(t.astimezone(dt.timezone.utc)).cast("timestamp")
    remains = ~((F.col("ingested_at") >= moment(since)) & (F.col("ingested_at") < moment(until)))
    sink_parquet(apply_changes(base, changes.filter(remains)), f"{out_dir or job_dir(spark, 'roster_delivery_rollback')}/roster")
    rows = differing_names(base, changes, F.lit(True), remains)
    held = rows.select("Name", F.explode(F.array(
        F.struct(F.col("first").alias("record"), F.lit(True).alias("was"), F.lit(False).alias("now")),
        F.struct(F.col("second").alias("record"), F.lit(False).alias("was"), F.lit(True).alias("now")),
    )).alias("in")).filter("in.record IS NOT NULL")
    held = held.groupBy("Name", "in.record").agg(F.max("in.was").alias("was"), F.max("in.now").alias("now")).filter("was != now")
    return held.select(F.when(F.col("was"), "remove").otherwise("add").alias("action"), "Name", "record.*")
