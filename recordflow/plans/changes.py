"""Jobs over the roster change feed: dedup, latest change per name, activity reports, and
applying the feed to the base roster as upserts and deletes.

The feed is the largest table and heavily skewed (one name holds about a tenth of all changes).
Every per-name step is an aggregate that combines partially before its shuffle, so the hot name
costs one small partial per task; the only full shuffle of raw rows is the dedup by change id,
which is spread evenly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import aggregates
from recordflow.operators.ordered import next_within_key, prior_max_within_key
from recordflow.operators.sketches import frequent_items
from recordflow.plans.tables import distinct_changes, read_table
from recordflow.schema import CHANGE_COLUMNS, RAW_ROSTER_COLUMNS
from recordflow.sources.parts import read_newest, write_part
from recordflow.storage import job_dir, stored

# One row per change id in DuckDB (copies are exact, so any one will do).
DEDUP_SQL = """
changes AS (SELECT * FROM roster_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingested_at) = 1)"""

# The newest change per name in DuckDB: greatest changed_at, then greatest change_id.
LATEST_SQL = """
latest AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY Name ORDER BY changed_at DESC, change_id DESC) = 1)"""

FEED_DEDUP_SQL = "WITH " + DEDUP_SQL + "\nSELECT * FROM changes"


def change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with redelivered copies dropped: one row per change id, values unchanged."""
    return distinct_changes(spark, data_dir).select(*CHANGE_COLUMNS)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each name (greatest ``changed_at``, then ``change_id``), deletes
    included. Written as an aggregate, so no name's changes are ever gathered in one place."""
    return aggregates.latest_per_key(changes, ["Name"], ["changed_at", "change_id"]).select(*CHANGE_COLUMNS)


LATEST_PER_NAME_SQL = "WITH " + DEDUP_SQL + "," + LATEST_SQL + "\nSELECT * FROM latest"


def change_latest_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest change of each name in the feed, all ten columns unchanged.

    Redelivered copies are identical, so they never make the choice ambiguous and need not be
    removed first."""
    return latest_changes(read_table(spark, data_dir, "roster_changes"))


COUNTS_PER_NAME_SQL = "WITH " + DEDUP_SQL + """
SELECT Name, count(*) AS n_changes, count(*) FILTER (WHERE op = 'delete') AS n_deletes,
       max(changed_at) AS last_changed_at
FROM changes GROUP BY 1"""


def change_counts_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes per name: all, deletes, and the latest event time."""
    return distinct_changes(spark, data_dir).groupBy("Name").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("op") == "delete", F.lit(1))).alias("n_deletes"),
        F.max("changed_at").alias("last_changed_at"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


ACTIVITY_PER_DAY_SQL = "WITH " + DEDUP_SQL + """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, op, count(*) AS n FROM changes GROUP BY 1, 2"""


def change_activity_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes per UTC event day and operation; late arrivals count on their event day."""
    changes = distinct_changes(spark, data_dir)
    return changes.groupBy(utc_day(F.col("changed_at")).alias("day"), "op").agg(F.count(F.lit(1)).alias("n"))


LATE_CHANGES_SQL = "WITH " + DEDUP_SQL + """
SELECT change_id, Name, op, changed_at, ingested_at,
       CAST(floor(epoch_us(ingested_at) / 1000000.0 - epoch_us(changed_at) / 1000000.0) AS BIGINT) AS lag_seconds
FROM changes WHERE ingested_at - changed_at > INTERVAL 1 HOUR"""


def late_changes(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Distinct changes that arrived more than ``threshold_seconds`` after they happened, with the
    lag in whole seconds (rounded down)."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("changed_at")
    changes = distinct_changes(spark, data_dir).select("change_id", "Name", "op", "changed_at", "ingested_at")
    return changes.filter(lag_us > F.lit(threshold_seconds * 1_000_000)).withColumn(
        "lag_seconds", F.floor(lag_us / F.lit(1_000_000)).cast("bigint")
    )


def change_heavy_hitters_approx(spark: SparkSession, data_dir: str, support: float = 0.01, k: int = 2000) -> DataFrame:
    """Names holding at least ``support`` of all distinct changes, with approximate counts.

    A Misra-Gries summary of ``k`` counters per task: counts are under-estimated by at most
    ``N / (k + 1)`` (0.0005 N by default), every name above the support is reported and none below
    half of it can be."""
    out = frequent_items(distinct_changes(spark, data_dir), "Name", support=support, k=k, out_count="approx_changes")
    return out.select("Name", "approx_changes", "share")


HISTORY_SQL = "WITH " + DEDUP_SQL + """
SELECT Name, change_id, op, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY Name ORDER BY changed_at, change_id) AS valid_to,
       lead(change_id) OVER (PARTITION BY Name ORDER BY changed_at, change_id) IS NULL AS is_current,
       AlternateForm, Combiner, allegiance, FirstApperanceSeason, FirstApperanceEpisode
FROM changes"""


def roster_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct change as a version of its name's record, valid from its event time until
    the name's next change (``valid_to`` null and ``is_current`` true for the newest).

    A type-2 history of the roster. The next change of a name is found without gathering the
    name's changes in one task, so the name holding a tenth of the feed is spread like any other.
    """
    changes = distinct_changes(spark, data_dir)
    linked = next_within_key(changes, ["Name"], ["changed_at", "change_id"], ["changed_at", "change_id"])
    return linked.select(
        "Name",
        "change_id",
        "op",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_change_id").isNull().alias("is_current"),
        *RAW_ROSTER_COLUMNS[1:],
    )


SUPERSEDED_SQL = "WITH " + DEDUP_SQL + """,
ranked AS (
  SELECT *, max({'changed_at': changed_at, 'change_id': change_id})
              OVER (PARTITION BY Name ORDER BY ingested_at, change_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM changes)
SELECT change_id, Name, op, changed_at, ingested_at,
       best.change_id AS superseded_by, best.changed_at AS superseded_by_changed_at
FROM ranked WHERE best > {'changed_at': changed_at, 'change_id': change_id}"""


def superseded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that never took effect when the feed is applied in arrival order: a newer change
    of the same name (by event time, then id) had already arrived. Each comes with the newest
    change that had arrived before it.

    Arrival order is ``ingested_at``, then ``change_id``. The running newest change per name is
    computed without gathering a name's changes in one task.
    """
    changes = distinct_changes(spark, data_dir).select("change_id", "Name", "op", "changed_at", "ingested_at")
    ranked = prior_max_within_key(
        changes, ["Name"], ["ingested_at", "change_id"], F.struct("changed_at", "change_id"), out="_best"
    )
    return ranked.filter(F.col("_best") > F.struct("changed_at", "change_id")).select(
        "change_id",
        "Name",
        "op",
        "changed_at",
        "ingested_at",
        F.col("_best.change_id").alias("superseded_by"),
        F.col("_best.changed_at").alias("superseded_by_changed_at"),
    )


TEAM_EVENTS_SQL = "WITH " + DEDUP_SQL + """,
ch AS (SELECT Name, change_id, changed_at,
              CASE WHEN op = 'upsert' AND Combiner IS NOT NULL AND Combiner <> '' THEN Combiner END AS team
       FROM changes),
seq AS (SELECT *, lag(team) OVER w AS prev_team, row_number() OVER w AS rn FROM ch
        WINDOW w AS (PARTITION BY Name ORDER BY changed_at, change_id)),
base AS (SELECT DISTINCT Name, Combiner AS team FROM roster
         WHERE Name IS NOT NULL AND Combiner IS NOT NULL AND Combiner <> ''),
events AS (
  SELECT prev_team AS team, changed_at, 'leave' AS kind FROM seq
  WHERE rn > 1 AND prev_team IS NOT NULL AND prev_team IS DISTINCT FROM team
  UNION ALL
  SELECT team, changed_at, 'join' FROM seq WHERE rn > 1 AND team IS NOT NULL AND team IS DISTINCT FROM prev_team
  UNION ALL
  SELECT b.team, s.changed_at, 'leave' FROM seq s JOIN base b ON s.Name = b.Name
  WHERE s.rn = 1 AND b.team IS DISTINCT FROM s.team
  UNION ALL
  SELECT s.team, s.changed_at, 'join' FROM seq s
  WHERE s.rn = 1 AND s.team IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM base b WHERE b.Name = s.Name AND b.team = s.team))"""

TEAM_CHANGES_SQL = TEAM_EVENTS_SQL + """
SELECT team, CAST(timezone('UTC', changed_at) AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'join') AS n_joined, count(*) FILTER (WHERE kind = 'leave') AS n_left
FROM events GROUP BY 1, 2"""

TEAM_SIZE_SQL = TEAM_EVENTS_SQL + """,
daily AS (
  SELECT team, CAST(timezone('UTC', changed_at) AS DATE) AS day,
         count(*) FILTER (WHERE kind = 'join') - count(*) FILTER (WHERE kind = 'leave') AS delta
  FROM events GROUP BY 1, 2),
start AS (SELECT team, count(*) AS n FROM base GROUP BY 1)
SELECT d.team, d.day,
       CAST(coalesce(s.n, 0) + sum(d.delta) OVER (PARTITION BY d.team ORDER BY d.day
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS members
FROM daily d LEFT JOIN start s USING (team)"""


def _base_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (name, team) pairs of the base roster, teams being non-empty combiners."""
    raw = read_table(spark, data_dir, "roster")
    return raw.filter(F.col("Name").isNotNull() & (F.col("Combiner") != "")).select(
        "Name", F.col("Combiner").alias("base_team")
    ).distinct()


def membership_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team join or leave (``team``, ``at``, ``kind``) as the feed is applied in
    event order, starting from the base roster's teams.

    A change's team is its combiner when it is an upsert with a non-empty combiner, else none. A
    change moves its name from the previous team (the team of the name's previous change, or for
    its first change the non-empty combiners of its base roster rows) to its own. Consecutive
    changes of a name are paired without gathering the name's changes in one task.
    """
    team = F.when((F.col("op") == "upsert") & (F.col("Combiner") != ""), F.col("Combiner"))
    changes = distinct_changes(spark, data_dir).select("Name", "change_id", "changed_at", team.alias("team"))
    paired = next_within_key(changes, ["Name"], ["changed_at", "change_id"], ["changed_at", "team"])
    moves = paired.filter(F.col("next_changed_at").isNotNull() & ~F.col("team").eqNullSafe(F.col("next_team")))
    later = moves.select(F.col("team"), F.col("next_changed_at").alias("at"), F.lit("leave").alias("kind")).unionByName(
        moves.select(F.col("next_team").alias("team"), F.col("next_changed_at").alias("at"), F.lit("join").alias("kind"))
    )

    firsts = changes.groupBy("Name").agg(F.min_by(F.struct("changed_at", "team"), F.struct("changed_at", "change_id")).alias("f"))
    firsts = firsts.select("Name", F.col("f.changed_at").alias("at"), F.col("f.team").alias("team"))
    base = _base_teams(spark, data_dir)
    left_base = firsts.join(base, "Name").filter(~F.col("base_team").eqNullSafe(F.col("team"))).select(
        F.col("base_team").alias("team"), "at", F.lit("leave").alias("kind")
    )
    joined_first = firsts.filter(F.col("team").isNotNull()).join(
        base, (firsts.Name == base.Name) & (firsts.team == base.base_team), "left_anti"
    ).select("team", "at", F.lit("join").alias("kind"))
    return later.unionByName(left_base).unionByName(joined_first).filter(F.col("team").isNotNull())


def _daily_moves(events: DataFrame) -> DataFrame:
    return events.groupBy("team", utc_day(F.col("at")).alias("day")).agg(
        F.count(F.when(F.col("kind") == "join", F.lit(1))).alias("n_joined"),
        F.count(F.when(F.col("kind") == "leave", F.lit(1))).alias("n_left"),
    )


def team_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members joining and leaving each team per UTC day, as the feed is applied in event order
    (see :func:`membership_events`)."""
    return _daily_moves(membership_events(spark, data_dir))


def team_size_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each team at the end of every UTC day on which its membership changed: the
    base roster's members plus all joins less all leaves up to that day.

    Moves are counted per team and day first, so the running sum per team spans one row per day
    however many members a team has."""
    daily = _daily_moves(membership_events(spark, data_dir))
    start = _base_teams(spark, data_dir).groupBy(F.col("base_team").alias("team")).agg(F.count(F.lit(1)).alias("_start"))
    upto = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = daily.join(start, "team", "left").withColumn(
        "members", (F.coalesce("_start", F.lit(0)) + F.sum(F.col("n_joined") - F.col("n_left")).over(upto)).cast("bigint")
    )
    return sized.select("team", "day", "members")


# ---------------------------------------------------------------- applying the feed

MERGE_SQL = "WITH " + DEDUP_SQL + "," + LATEST_SQL + """
SELECT Name, AlternateForm, Combiner, allegiance, FirstApperanceSeason, FirstApperanceEpisode
FROM latest WHERE op = 'upsert'
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM roster) r
WHERE r.Name IS NULL OR r.Name NOT IN (SELECT Name FROM latest)"""


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The roster after applying changes to ``base``.

    Per name with a change, its newest change decides: an upsert gives one row of its values, a
    delete none. Names without changes keep their distinct base rows; rows with a null name are
    kept once per distinct row. The feed is read once: its newest changes, one per name, are
    written to the shared folder. Rows without a name skip the join, where they would all meet in
    one task.
    """
    latest = stored(latest_changes(changes), "latest_changes")
    upserts = latest.filter(F.col("op") == "upsert").select(*RAW_ROSTER_COLUMNS)
    rows = base.select(*RAW_ROSTER_COLUMNS)
    unchanged = rows.filter(F.col("Name").isNotNull()).join(latest.select("Name"), "Name", "left_anti")
    return unchanged.unionByName(rows.filter(F.col("Name").isNull())).distinct().unionByName(upserts)


def roster_change_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the base roster, write the current roster table and return it
    read back. Each run adds a version that replaces the previous one for readers, so a re-run on
    the same inputs leaves the same table, and no earlier file is overwritten."""
    path = out_dir or job_dir(spark, "roster_change_merge") + "/roster"
    merged = apply_changes(read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "roster_changes"))
    write_part(merged, path)
    return read_newest(spark, path)


DEFAULT_AS_OF = dt.datetime(2025, 9, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def roster_as_of_sql(moment: dt.datetime = DEFAULT_AS_OF) -> str:
    stamp = moment.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    dedup = DEDUP_SQL.replace("FROM roster_changes", f"FROM roster_changes WHERE changed_at <= TIMESTAMPTZ '{stamp}+00'")
    return "WITH " + dedup + "," + LATEST_SQL + MERGE_SQL.split(LATEST_SQL, 1)[1]


AS_OF_SQL = roster_as_of_sql()


def roster_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The roster as it stood at ``moment``: the base with every change made at or before it
    applied, whenever the change arrived."""
    cutoff = F.lit(moment.astimezone(dt.timezone.utc)).cast("timestamp")
    changes = read_table(spark, data_dir, "roster_changes").filter(F.col("changed_at") <= cutoff)
    return apply_changes(read_table(spark, data_dir, "roster"), changes)
