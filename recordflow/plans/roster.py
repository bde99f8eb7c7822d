"""Jobs over the character roster: conforming, validating, keying, grouping and reporting.

Each job takes the Spark session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named after the tables;
the test suite compares each job with its statement.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.render import render_record
from recordflow.functions.strings import concat_values, equals_ignore_case, normalize_key, words
from recordflow.operators import aggregates, flow, records, udx
from recordflow.operators.conform import conform_roster, validation_outcomes
from recordflow.operators.ordered import number_within_key
from recordflow.operators.sql import sql_query
from recordflow.plans.tables import read_table, typed_roster
from recordflow.schema import CHARACTER_COLUMNS, RAW_ROSTER_AVRO
from recordflow.sources.parquet import scan_parquet
from recordflow.sources.sinks import preview_rows, sink_parquet
from recordflow.storage import job_dir

# The conformed roster in DuckDB: valid rows only, typed names, a missing combiner as 'None'.
CONFORMED_SQL = """
conformed AS (
  SELECT Name AS name, AlternateForm AS alternateForm, coalesce(Combiner, 'None') AS combiner,
         allegiance, CAST(FirstApperanceSeason AS INTEGER) AS firstApperanceSeason,
         CAST(FirstApperanceEpisode AS INTEGER) AS firstApperanceEpisode
  FROM roster
  WHERE Name IS NOT NULL AND AlternateForm IS NOT NULL AND allegiance IS NOT NULL
    AND FirstApperanceSeason BETWEEN -2147483648 AND 2147483647
    AND FirstApperanceEpisode BETWEEN -2147483648 AND 2147483647
)"""

# Outer white space removed, then lower-cased.
_NORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def _with(body: str) -> str:
    return "WITH " + CONFORMED_SQL + "\n" + body


# ---------------------------------------------------------------- conforming and validation

TYPED_RECORDS_SQL = _with("SELECT * FROM conformed")


def roster_typed_records(spark: SparkSession, data_dir: str, strict: bool = False, quarantine_dir: str | None = None) -> DataFrame:
    """Conform raw roster rows to typed character records, quarantining the invalid ones.

    Valid rows need a name, an alternate form, an allegiance and both integers within 32 bits; a
    missing combiner becomes ``'None'``. Invalid rows are written to the quarantine folder with the
    first failing column. With ``strict`` the job fails on the first invalid row instead.
    """
    typed, rejects = conform_roster(read_table(spark, data_dir, "roster"), strict=strict)
    if not strict:
        sink_parquet(rejects, quarantine_dir or job_dir(spark, "roster_typed_records") + "/quarantine")
    return typed


VALIDATION_SUMMARY_SQL = """
SELECT CASE
         WHEN Name IS NULL THEN 'Name'
         WHEN AlternateForm IS NULL THEN 'AlternateForm'
         WHEN allegiance IS NULL THEN 'allegiance'
         WHEN FirstApperanceSeason IS NULL OR FirstApperanceSeason NOT BETWEEN -2147483648 AND 2147483647
           THEN 'FirstApperanceSeason'
         WHEN FirstApperanceEpisode IS NULL OR FirstApperanceEpisode NOT BETWEEN -2147483648 AND 2147483647
           THEN 'FirstApperanceEpisode'
         ELSE 'valid' END AS outcome,
       count(*) AS n
FROM roster GROUP BY 1"""


def roster_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw roster rows counted by outcome: ``'valid'`` or the first failing column."""
    outcomes = validation_outcomes(read_table(spark, data_dir, "roster"))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


PARQUET_READ_SQL = """
SELECT Name, AlternateForm, Combiner, allegiance,
       CAST(FirstApperanceSeason AS INTEGER) AS FirstApperanceSeason,
       CAST(FirstApperanceEpisode AS INTEGER) AS FirstApperanceEpisode
FROM roster
WHERE Name IS NOT NULL AND AlternateForm IS NOT NULL AND allegiance IS NOT NULL
  AND FirstApperanceSeason BETWEEN -2147483648 AND 2147483647
  AND FirstApperanceEpisode BETWEEN -2147483648 AND 2147483647"""


def roster_parquet_read(spark: SparkSession, data_dir: str, schema: str = RAW_ROSTER_AVRO, quarantine_dir: str | None = None) -> DataFrame:
    """Read raw roster records under their declared schema (Avro JSON by default).

    A declared column missing from the files fails the job; extra columns are ignored. Rows with
    a null required field or an integer outside 32 bits are quarantined; the rest keep their
    values, with the integers as INT.
    """
    rows, rejects = scan_parquet(spark, f"{data_dir.rstrip('/')}/roster.parquet", schema=schema)
    sink_parquet(rejects, quarantine_dir or job_dir(spark, "roster_parquet_read") + "/quarantine")
    return rows


# ---------------------------------------------------------------- pairs, fills and keys

NAME_PAIRS_SQL = "SELECT Name AS key, coalesce(Combiner, 'None') AS value FROM roster WHERE Name IS NOT NULL"


def combiner_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record with a name as a (name, combiner) pair, a missing combiner shown as 'None'."""
    raw = read_table(spark, data_dir, "roster").filter(F.col("Name").isNotNull())
    return records.project_pair(raw, "Name", "Combiner", null_value="None")


NULL_FILL_SQL = """
SELECT Name, AlternateForm, coalesce(Combiner, 'None') AS Combiner, allegiance,
       FirstApperanceSeason, FirstApperanceEpisode
FROM roster"""


def combiner_null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of every raw record with a null combiner replaced by 'None'; the input is untouched."""
    return records.fill_nulls(read_table(spark, data_dir, "roster"), ["Combiner"], "None")


KEYED_BY_COMBINER_SQL = _with("""
SELECT combiner AS key,
       struct_pack(name := name, alternateForm := alternateForm, combiner := combiner,
                   allegiance := allegiance, firstApperanceSeason := firstApperanceSeason,
                   firstApperanceEpisode := firstApperanceEpisode) AS value
FROM conformed""")


def roster_keyed_by_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed record paired with its combiner as the key."""
    return records.key_by(typed_roster(spark, data_dir), "combiner")


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM roster"


def roster_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw roster with exact repeats removed (null equal to null)."""
    return records.dedup_rows(read_table(spark, data_dir, "roster"))


# ---------------------------------------------------------------- counting per combiner

GROUPED_COUNTS_SQL = _with("SELECT combiner, count(*) AS n FROM conformed GROUP BY 1")


def _count_rows(batch: pd.DataFrame) -> pd.DataFrame:
    return batch.groupby("combiner", sort=False, dropna=False).size().rename("n").reset_index()


def _add_counts(partials: pd.DataFrame) -> pd.DataFrame:
    return partials.groupby("combiner", sort=False, dropna=False)["n"].sum().reset_index()


def combiner_grouped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters per combiner, by gathering each key's records and counting them.

    Records travel to the task of their key, where they are counted batch by batch and the
    partial counts added per key. Each key is spread over sub-groups first, so the hot team is
    counted by all tasks at once.
    """
    typed = typed_roster(spark, data_dir).select("combiner", "name")
    return udx.udf_group_reduce(typed, ["combiner"], _count_rows, _add_counts, "combiner string, n bigint")


COUNT_LABELS_SQL = _with("""
SELECT combiner, count(*) AS n, 'Number of transformers: ' || count(*) AS label
FROM conformed GROUP BY 1""")


def combiner_count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters per combiner with partial counts merged across tasks, and a text label."""
    return aggregates.count_per_key(typed_roster(spark, data_dir), "combiner", label="Number of transformers: ", key_name="combiner")


MEAN_FIRST_EPISODE_SQL = _with("""
SELECT combiner, count(*) AS n, sum(firstApperanceEpisode)::DOUBLE / count(*) AS mean_episode
FROM conformed GROUP BY 1""")


def combiner_mean_first_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean first-appearance episode per combiner, by a mergeable (total, count) accumulator."""
    fn = udx.MeanCombine("firstApperanceEpisode", out="mean_episode", count_out="n")
    return udx.udaf_combine(typed_roster(spark, data_dir), "combiner", ["firstApperanceEpisode"], fn)


MEMBER_LISTS_SQL = _with("""
SELECT combiner, string_agg(name, ',' ORDER BY name) AS members, count(*) AS n_members
FROM conformed GROUP BY 1""")


def combiner_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names of each combiner, sorted by code point and joined with ','."""
    grouped = aggregates.group_by_key(typed_roster(spark, data_dir), "combiner", "name", sort=True, out="names")
    return grouped.select(
        F.col("key").alias("combiner"),
        F.array_join("names", ",").alias("members"),
        F.size("names").cast("bigint").alias("n_members"),
    )


ROW_GROUPS_SQL = _with("""
SELECT combiner,
       list(struct_pack(name := name, alternateForm := alternateForm, combiner := combiner,
                        allegiance := allegiance, firstApperanceSeason := firstApperanceSeason,
                        firstApperanceEpisode := firstApperanceEpisode)
            ORDER BY name, alternateForm, combiner, allegiance, firstApperanceSeason, firstApperanceEpisode) AS members
FROM conformed GROUP BY 1""")


def combiner_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed characters grouped by combiner: the key and the sorted list of whole member records."""
    return aggregates.group_rows(typed_roster(spark, data_dir), ["combiner"], value_field="members")


FACTION_AGGREGATES_SQL = _with("""
SELECT allegiance, combiner, count(name) AS n, sum(firstApperanceEpisode)::BIGINT AS total_episode,
       min(firstApperanceSeason) AS min_season
FROM conformed GROUP BY 1, 2""")


def faction_combiner_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (allegiance, combiner): names counted, first-appearance episodes summed, earliest season."""
    return aggregates.aggregate_fields(
        typed_roster(spark, data_dir),
        ["allegiance", "combiner"],
        {
            "n": F.count("name"),
            "total_episode": F.sum("firstApperanceEpisode").cast("bigint"),
            "min_season": F.min("firstApperanceSeason"),
        },
    )


BRANCH_COUNTS_SQL = _with("""
SELECT combiner, v.n AS n_vanguard, m.n AS n_marauder
FROM (SELECT combiner, count(*) AS n FROM conformed WHERE allegiance = 'Vanguard' GROUP BY 1) v
JOIN (SELECT combiner, count(*) AS n FROM conformed WHERE allegiance = 'Marauder' GROUP BY 1) m
USING (combiner)""")


def faction_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per combiner, rows counted in a 'Vanguard' branch and a 'Marauder' branch of one input
    (combiners present in both branches only)."""
    faction = F.col("allegiance")
    branches = {"n_vanguard": faction == "Vanguard", "n_marauder": faction == "Marauder"}
    return flow.branch_counts(typed_roster(spark, data_dir), "combiner", branches)


# ---------------------------------------------------------------- selections and rewrites

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def named_character_card_sql(target: str = "Omnivrax") -> str:
    return _with(f"""
SELECT name, alternateForm, 'This is new information' AS ExampleField
FROM conformed WHERE name = {_sql_text(target)}""")


NAMED_CHARACTER_CARD_SQL = named_character_card_sql()


def named_character_card(spark: SparkSession, data_dir: str, target: str = "Omnivrax") -> DataFrame:
    """Characters whose name equals ``target`` exactly, with a constant text field added, as
    (name, alternateForm, ExampleField)."""
    typed = typed_roster(spark, data_dir)
    found = records.filter_field(typed, "name", target)
    carded = records.add_field(found, "ExampleField", "string", "This is new information")
    return records.select_fields(carded, "name", "alternateForm", "ExampleField")


def allegiance_messages_sql(faction: str = "Vanguard") -> str:
    f = _sql_text(faction)
    return _with(f"""
SELECT unnest(CASE WHEN lower(allegiance) = lower({f})
                   THEN [name || ' is a ' || {f}, name || ' is awesome']
                   ELSE ['We do not talk about the others'] END) AS message
FROM conformed""")


ALLEGIANCE_MESSAGES_SQL = allegiance_messages_sql()


def allegiance_messages(spark: SparkSession, data_dir: str, faction: str = "Vanguard") -> DataFrame:
    """Two messages per character of ``faction`` (case-insensitive), one constant for all others."""
    typed = typed_roster(spark, data_dir)
    return records.expand_rows(
        typed,
        equals_ignore_case("allegiance", faction),
        [concat_values("name", F.lit(" is a " + faction)), concat_values("name", F.lit(" is awesome"))],
        ["We do not talk about the others"],
        out="message",
    )


DEFAULT_SQUAD = ["omnivrax", "thulkor", "brazzik", "velmora", "krandor"]


def squad_defection_sql(squad=tuple(DEFAULT_SQUAD), new_allegiance: str = "Marauders") -> str:
    names = ", ".join(_sql_text(s) for s in squad)
    return _with(f"""
SELECT name, alternateForm, combiner, {_sql_text(new_allegiance)} AS allegiance,
       firstApperanceSeason, firstApperanceEpisode
FROM conformed WHERE lower(name) IN ({names})""")


SQUAD_DEFECTION_SQL = squad_defection_sql()


def squad_defection(spark: SparkSession, data_dir: str, squad=tuple(DEFAULT_SQUAD), new_allegiance: str = "Marauders") -> DataFrame:
    """Members of a squad (lower-cased names in ``squad``) with their allegiance switched."""
    return records.filter_in_list(typed_roster(spark, data_dir), "name", list(squad), {"allegiance": new_allegiance})


def faction_sql_select_sql(allegiance: str = "Marauder") -> str:
    return _with(f"SELECT name, combiner FROM conformed WHERE allegiance = {_sql_text(allegiance)}")


FACTION_SQL_SELECT_SQL = faction_sql_select_sql()


def faction_sql_select(spark: SparkSession, data_dir: str, allegiance: str = "Marauder") -> DataFrame:
    """Name and combiner of characters whose allegiance equals the literal, as a SQL query over the
    conformed roster bound to the name ``transformers`` for this query only."""
    return sql_query(
        spark,
        "SELECT name, combiner FROM {transformers} WHERE allegiance = :allegiance",
        args={"allegiance": allegiance},
        transformers=typed_roster(spark, data_dir),
    )


# ---------------------------------------------------------------- rendering

RECORD_STRINGS_SQL = _with("""
SELECT 'TransformersRecord(name=' || name || ', alternateForm=' || alternateForm || ', combiner=' || combiner
       || ', allegiance=' || allegiance || ', firstApperanceSeason=' || firstApperanceSeason
       || ', firstApperanceEpisode=' || firstApperanceEpisode || ')' AS line
FROM conformed""")

RECORD_LABEL = "TransformersRecord"


def roster_record_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed record as one display line, ``TransformersRecord(name=..., ...)``."""
    typed = typed_roster(spark, data_dir)
    return typed.select(render_record(RECORD_LABEL, CHARACTER_COLUMNS).alias("line"))


def roster_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A bounded preview: at most ``n`` typed records rendered as display lines."""
    return preview_rows(typed_roster(spark, data_dir), n=n, label=RECORD_LABEL)


# ---------------------------------------------------------------- words and reports

ALTERNATE_FORM_WORDS_SQL = _with("""
SELECT name, CAST(pos AS INTEGER) AS position, word FROM (
  SELECT name, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS pos
  FROM (SELECT name, list_filter(regexp_split_to_array(alternateForm, '\\s+'), lambda x: x <> '') AS w FROM conformed))""")


def alternate_form_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per white-space-separated word of each character's alternate form, with its position."""
    typed = typed_roster(spark, data_dir)
    return typed.select("name", F.posexplode(words("alternateForm")).alias("pos", "word")).select(
        "name", (F.col("pos") + 1).cast("int").alias("position"), "word"
    )


CHARACTERS_PER_SEASON_SQL = _with(f"""
SELECT firstApperanceSeason, {_NORM.format(c='allegiance')} AS allegiance_key, count(*) AS n
FROM conformed GROUP BY 1, 2""")


def characters_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed characters counted by first-appearance season and normalised allegiance."""
    typed = typed_roster(spark, data_dir)
    return typed.groupBy("firstApperanceSeason", normalize_key("allegiance").alias("allegiance_key")).agg(
        F.count(F.lit(1)).alias("n")
    )


NAME_CASE_CONFLICTS_SQL = f"""
SELECT {_NORM.format(c='Name')} AS name_key, count(DISTINCT Name) AS n_spellings, count(*) AS n_rows,
       string_agg(DISTINCT Name, '|' ORDER BY Name) AS spellings
FROM roster WHERE Name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT Name) >= 2"""


def name_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names written in more than one way once case and outer blanks are ignored."""
    raw = read_table(spark, data_dir, "roster").filter(F.col("Name").isNotNull())
    spellings = raw.groupBy(normalize_key("Name").alias("name_key"), "Name").agg(F.count(F.lit(1)).alias("_n"))
    grouped = spellings.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("_n").alias("n_rows"),
        F.array_join(F.array_sort(F.collect_list("Name")), "|").alias("spellings"),
    )
    return grouped.filter(F.col("n_spellings") >= 2)


DUPLICATE_NAME_REPORT_SQL = """
SELECT Name, sum(n)::BIGINT AS n_rows, count(*) AS n_versions FROM (
  SELECT Name, AlternateForm, Combiner, allegiance, FirstApperanceSeason, FirstApperanceEpisode, count(*) AS n
  FROM roster WHERE Name IS NOT NULL GROUP BY ALL)
GROUP BY Name HAVING count(*) >= 2"""


def duplicate_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that appear in at least two different raw records: rows and distinct versions."""
    raw = read_table(spark, data_dir, "roster").filter(F.col("Name").isNotNull())
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_name = versions.groupBy("Name").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_name.filter(F.col("n_versions") >= 2)


MIXED_ALLEGIANCE_SQL = _with(f"""
SELECT combiner, count(DISTINCT {_NORM.format(c='allegiance')}) AS n_factions, count(*) AS n_rows
FROM conformed WHERE combiner NOT IN ('None', '')
GROUP BY 1 HAVING count(DISTINCT {_NORM.format(c='allegiance')}) >= 2""")


def mixed_allegiance_combiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named teams whose members hold at least two distinct (normalised) allegiances."""
    typed = typed_roster(spark, data_dir).filter(~F.col("combiner").isin("None", ""))
    per_faction = typed.groupBy("combiner", normalize_key("allegiance").alias("_a")).agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_faction.groupBy("combiner").agg(F.count(F.lit(1)).alias("n_factions"), F.sum("_n").alias("n_rows"))
    return grouped.filter(F.col("n_factions") >= 2)


TEAM_REPORT_SQL = _with("""
SELECT combiner, count(DISTINCT name) AS n_members,
       string_agg(DISTINCT allegiance, '|' ORDER BY allegiance) AS factions,
       min({'s': firstApperanceSeason, 'e': firstApperanceEpisode}).s AS first_season,
       min({'s': firstApperanceSeason, 'e': firstApperanceEpisode}).e AS first_episode
FROM conformed WHERE combiner NOT IN ('None', '') GROUP BY 1""")


def combiner_team_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named team: distinct members, factions present (joined by '|'), earliest appearance."""
    typed = typed_roster(spark, data_dir).filter(~F.col("combiner").isin("None", ""))
    first = F.min(F.struct("firstApperanceSeason", "firstApperanceEpisode"))
    grouped = typed.groupBy("combiner").agg(
        F.count_distinct("name").alias("n_members"),
        F.array_join(F.array_sort(F.collect_set("allegiance")), "|").alias("factions"),
        first.alias("_first"),
    )
    return grouped.select(
        "combiner",
        "n_members",
        "factions",
        F.col("_first.firstApperanceSeason").alias("first_season"),
        F.col("_first.firstApperanceEpisode").alias("first_episode"),
    )


# ---------------------------------------------------------------- approximate reports

def combiner_distinct_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names per combiner by HyperLogLog++ (relative standard deviation ``rsd``)."""
    return aggregates.approx_distinct(typed_roster(spark, data_dir), ["combiner"], "name", out="approx_names")


def first_episode_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of first-appearance episodes per normalised allegiance, by a quantile sketch whose
    rank error is at most ``n / accuracy``."""
    typed = typed_roster(spark, data_dir).withColumn("allegiance_key", normalize_key("allegiance"))
    out = aggregates.approx_quantiles(
        typed, ["allegiance_key"], "firstApperanceEpisode", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], accuracy=accuracy
    )
    return out.select("allegiance_key", "n", "q25", "q50", "q75")


TEAM_PAGES_SQL = "WITH " + CONFORMED_SQL + """, numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY combiner ORDER BY name, alternateForm, allegiance, firstApperanceSeason, firstApperanceEpisode) - 1) // 1000 + 1 AS page
  FROM conformed)
SELECT combiner, page, list(struct_pack(name, alternateForm, combiner, allegiance, firstApperanceSeason, firstApperanceEpisode)
    ORDER BY name, alternateForm, allegiance, firstApperanceSeason, firstApperanceEpisode) AS members, count(*) AS n_members
FROM numbered GROUP BY combiner, page"""


def team_roster_pages(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """The records of each combiner team in numbered pages of at most ``page_size``, ordered by name.

    A team of any size is cut into pages without being gathered: records are numbered in range slices,
    and only a page's records meet in one cell."""
    typed = typed_roster(spark, data_dir)
    numbered = number_within_key(typed, ["combiner"], [c for c in typed.columns if c != "combiner"])
    page = F.floor((F.col("number") - 1) / page_size) + 1
    members = F.array_sort(F.collect_list(F.struct(*typed.columns)))
    pages = numbered.withColumn("page", page).groupBy("combiner", "page").agg(members.alias("members"))
    return pages.withColumn("n_members", F.size("members").cast("bigint"))
