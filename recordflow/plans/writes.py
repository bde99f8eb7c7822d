"""Jobs that write tables and return them read back: a season-partitioned Parquet table, one
folder per faction, and fully quoted CSV files.

A re-run of the partitioned write replaces its table by adding a version; the other writes go to
fresh folders. Reading back restores partition columns to their declared types and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.strings import normalize_key
from recordflow.operators import flow
from recordflow.plans.roster import CONFORMED_SQL
from recordflow.plans.tables import read_table, typed_roster
from recordflow.schema import CHARACTER_COLUMNS, RAW_ROSTER_COLUMNS
from recordflow.sources.csv import scan_csv
from recordflow.sources.parts import read_newest, write_part
from recordflow.sources.sinks import CSV_NULL_MARKER, sink_csv, sink_parquet
from recordflow.storage import job_dir

CHARACTER_DDL = (
    "name STRING, alternateForm STRING, combiner STRING, allegiance STRING, "
    "firstApperanceSeason INT, firstApperanceEpisode INT"
)

PARTITIONED_WRITE_SQL = "WITH " + CONFORMED_SQL + "\nSELECT * FROM conformed"


def write_partitioned_roster(spark: SparkSession, typed: DataFrame, path: str) -> DataFrame:
    """Write typed characters as a new version of the Parquet table at ``path``, one folder per
    first-appearance season, and return the table read back. Each run adds a version that
    replaces the previous one for readers; no earlier file is overwritten or deleted."""
    write_part(typed, path, partition_by="firstApperanceSeason")
    return read_newest(spark, path, CHARACTER_DDL).select(*CHARACTER_COLUMNS)


def roster_partitioned_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed roster partitioned by first-appearance season and return it read back;
    running again with the same ``out_dir`` replaces the table."""
    path = out_dir or job_dir(spark, "roster_partitioned_write") + "/characters"
    return write_partitioned_roster(spark, typed_roster(spark, data_dir), path)


# Factions that get a folder of their own; every other spelling is routed to 'other'.
FACTION_TAGS = ["vanguard", "marauder", "neutral"]

ROUTE_BY_ALLEGIANCE_SQL = "WITH " + CONFORMED_SQL + """
SELECT CASE WHEN lower(regexp_replace(allegiance, '^\\s+|\\s+$', '', 'g')) IN ('vanguard', 'marauder', 'neutral')
            THEN lower(regexp_replace(allegiance, '^\\s+|\\s+$', '', 'g')) ELSE 'other' END AS tag, *
FROM conformed"""


def faction_tag(allegiance) -> F.Column:
    """The routing tag of an allegiance: its normalised form when recognised, else 'other'."""
    key = normalize_key(allegiance)
    return F.when(key.isin(FACTION_TAGS), key).otherwise(F.lit("other"))


def roster_route_by_allegiance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each typed character once, into the folder of its faction tag, and return all
    folders read back with their tag."""
    path = out_dir or job_dir(spark, "roster_route_by_allegiance") + "/by_faction"
    typed = typed_roster(spark, data_dir)
    sink_parquet(flow.route_by_tag(typed, faction_tag("allegiance")), path, partition_by="tag")
    back = spark.read.schema(CHARACTER_DDL + ", tag STRING").parquet(path)
    return back.select("tag", *CHARACTER_COLUMNS)


QUOTED_CSV_EXPORT_SQL = """
SELECT Name, AlternateForm, Combiner, allegiance,
       CAST(FirstApperanceSeason AS VARCHAR) AS FirstApperanceSeason,
       CAST(FirstApperanceEpisode AS VARCHAR) AS FirstApperanceEpisode
FROM roster"""


def roster_quoted_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw roster records as fully quoted CSV files, a header at the top of each, and return
    the files read back as text: null still null, empty still empty."""
    path = out_dir or job_dir(spark, "roster_quoted_csv_export") + "/csv"
    sink_csv(read_table(spark, data_dir, "roster").select(*RAW_ROSTER_COLUMNS), path)
    schema = ", ".join(f"{c} STRING" for c in RAW_ROSTER_COLUMNS)
    return scan_csv(spark, path, schema=schema, null_value=CSV_NULL_MARKER)
