"""The nightly load of the published character table: everything known about the characters, in one
job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.conform import CHARACTER_CONFORM, first_failure, typed_values
from recordflow.plans.changes import DEDUP_SQL, LATEST_SQL, MERGE_SQL, apply_changes
from recordflow.plans.episodes import TYPED_GUIDE_SQL, typed_guide
from recordflow.plans.exports import RAW_RECORDS_SQL, export_records
from recordflow.plans.roster import CONFORMED_SQL
from recordflow.plans.tables import read_table
from recordflow.schema import CHARACTER_COLUMNS, RAW_ROSTER_COLUMNS
from recordflow.sources.parts import read_newest, write_part
from recordflow.storage import job_dir

NIGHTLY_LOAD_SQL = (
    "WITH exported AS (" + RAW_RECORDS_SQL + "),\nbase AS (SELECT * FROM roster UNION ALL SELECT * FROM exported),"
    + DEDUP_SQL + "," + LATEST_SQL + ",\nmerged AS (" + MERGE_SQL.split(LATEST_SQL, 1)[1].replace("FROM roster", "FROM base") + "),"
    + CONFORMED_SQL.replace("FROM roster", "FROM merged") + "," + TYPED_GUIDE_SQL
    + """
SELECT c.*, g.title, g.air_date FROM conformed c
LEFT JOIN (SELECT * FROM typed_guide QUALIFY row_number() OVER (PARTITION BY season, episode ORDER BY episode_overall) = 1) g
  ON c.firstApperanceSeason = g.season AND c.firstApperanceEpisode = g.episode"""
)

LOADED, QUARANTINED = "loaded", "quarantined"


def first_episodes(guide: DataFrame) -> DataFrame:
    """Title and air date per season and episode of the typed guide, of the first if there are several."""
    first = F.min_by(F.struct("title", "air_date"), "episode_overall").alias("first")
    return guide.groupBy("season", "episode").agg(first).select("season", "episode", "first.*")


def roster_nightly_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the published character table: roster and exported records together, the change feed
    applied, every record checked and conformed, first appearances looked up.

    Returns the published table read back. Records that fail a check go to its folder
    ``outcome=quarantined`` with their raw values and the first failing column, export lines that are
    no record to ``exported``. Both outcomes are written in one pass, and records are counted on the
    way in and out: the load fails if any was lost or doubled. Each run writes a new version of the
    table, so running it again leaves the same one.
    """
    base_dir = out_dir or job_dir(spark, "roster_nightly_load")
    # A folder for each run, as the job may run again into the same table.
    exported = export_records(spark, data_dir, job_dir(spark, "roster_nightly_load") + "/exported")
    base = read_table(spark, data_dir, "roster").select(*RAW_ROSTER_COLUMNS).unionByName(exported)
    merged = apply_changes(base, read_table(spark, data_dir, "roster_changes"))

    came, went = Observation(), Observation()
    checked = merged.observe(came, F.count(F.lit(1)).alias("n")).withColumn("failed_column", first_failure(merged, CHARACTER_CONFORM))
    good = F.col("failed_column").isNull()
    typed = [F.when(good, value).alias(field.target) for field, value in zip(CHARACTER_CONFORM, typed_values(merged, CHARACTER_CONFORM))]
    raw = F.when(~good, F.struct(*RAW_ROSTER_COLUMNS)).alias("record")
    records = checked.select(*typed, raw, "failed_column", F.when(good, LOADED).otherwise(QUARANTINED).alias("outcome"))
    guide = first_episodes(typed_guide(spark, data_dir))
    at = (F.col("firstApperanceSeason") == F.col("season")) & (F.col("firstApperanceEpisode") == F.col("episode"))
    published = records.join(guide, at, "left").drop("season", "episode").observe(went, F.count(F.lit(1)).alias("n"))
    write_part(published, f"{base_dir}/characters", partition_by="outcome", gather=False)
    table = read_newest(spark, f"{base_dir}/characters", published.schema)
    # A task that ran twice is observed twice, so only a count of the rows themselves can tell.
    if came.get["n"] != went.get["n"] and merged.count() != table.count():
        raise RuntimeError(f"{came.get['n']} records were merged, {went.get['n']} loaded or quarantined")
    return table.filter(F.col("outcome") == LOADED).select(*CHARACTER_COLUMNS, "title", "air_date")
