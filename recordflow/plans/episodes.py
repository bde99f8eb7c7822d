"""Jobs over the episode guide, and joins of typed characters to it.

The guide has a fixed size (about a thousand rows), so Spark's planner broadcasts it from its file
statistics; the roster side is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.strings import words
from recordflow.operators import flow, joins, records
from recordflow.operators.sql import sql_query
from recordflow.plans.roster import CONFORMED_SQL
from recordflow.plans.tables import read_table, typed_roster
from recordflow.schema import CHARACTER_COLUMNS
from recordflow.sources.inline import source_inline
from recordflow.sources.sinks import sink_parquet
from recordflow.storage import job_dir, stored

# Air dates are written like 'September 2, 1990'; anything else ('TBA') has no date.
AIR_DATE_PATTERN = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"
AIR_DATE_FORMAT = "MMMM d, yyyy"

# The typed guide in DuckDB: exact repeats collapsed first, then each row typed.
TYPED_GUIDE_SQL = """
typed_guide AS (
  SELECT CAST(season AS INTEGER) AS season, CAST(no_overall AS INTEGER) AS episode_overall,
         CAST(no_in_season AS INTEGER) AS episode,
         CASE WHEN length(title) >= 2 AND starts_with(title, '"') AND ends_with(title, '"')
              THEN title[2:length(title) - 1] ELSE title END AS title,
         written_by AS writers,
         CAST(try_strptime(original_air_date, '%B %d, %Y') AS DATE) AS air_date,
         prod_code, CAST(broadcast_order AS INTEGER) AS broadcast_order
  FROM (SELECT DISTINCT * FROM episodes)
)"""


def type_guide(episodes: DataFrame) -> DataFrame:
    """The raw guide to typed episodes: repeats collapsed, numbers as INT, one pair of
    surrounding quotes removed from titles, air dates parsed."""
    title = F.col("title")
    quoted = title.startswith('"') & title.endswith('"') & (F.length(title) >= 2)
    air = F.col("original_air_date")
    return episodes.distinct().select(
        F.col("season").cast("int").alias("season"),
        F.col("no_overall").cast("int").alias("episode_overall"),
        F.col("no_in_season").cast("int").alias("episode"),
        F.when(quoted, F.substring(title, F.lit(2), F.length(title) - 2)).otherwise(title).alias("title"),
        F.col("written_by").alias("writers"),
        F.when(air.rlike(AIR_DATE_PATTERN), F.try_to_date(air, AIR_DATE_FORMAT)).alias("air_date"),
        "prod_code",
        F.col("broadcast_order").cast("int").alias("broadcast_order"),
    )


def typed_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed episode guide, as a lazy view of the raw table."""
    return type_guide(read_table(spark, data_dir, "episodes"))


EPISODE_GUIDE_SQL = "WITH " + TYPED_GUIDE_SQL + "\nSELECT * FROM typed_guide"


def episode_guide_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conform the raw guide to typed episodes, write the typed table and return it read back."""
    path = out_dir or job_dir(spark, "episode_guide_ingest") + "/episodes"
    sink_parquet(typed_guide(spark, data_dir), path)
    return spark.read.parquet(path)


EPISODES_PER_SEASON_SQL = "WITH " + TYPED_GUIDE_SQL + """
SELECT season, count(DISTINCT episode) AS n_episodes, min(air_date) AS first_aired,
       max(air_date) AS last_aired, count(*) FILTER (WHERE air_date IS NULL) AS n_undated
FROM typed_guide GROUP BY 1"""


def episodes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: distinct episodes, first and last air dates, and undated rows."""
    return typed_guide(spark, data_dir).groupBy("season").agg(
        F.count_distinct("episode").alias("n_episodes"),
        F.min("air_date").alias("first_aired"),
        F.max("air_date").alias("last_aired"),
        F.count(F.when(F.col("air_date").isNull(), F.lit(1))).alias("n_undated"),
    )


# Writer credits are separated by ', ', ' & ' or ' and '.
WRITER_SEPARATORS = ", | & | and "

WRITER_COUNTS_SQL = f"""
SELECT writer, count(DISTINCT no_overall) AS n_episodes, min(season) AS first_season FROM (
  SELECT no_overall, season,
         regexp_replace(unnest(regexp_split_to_array(written_by, '{WRITER_SEPARATORS}')), '^\\s+|\\s+$', '', 'g') AS writer
  FROM episodes WHERE written_by IS NOT NULL)
WHERE writer <> '' GROUP BY 1"""


def writer_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per writer credited on a row of the guide, with its overall number and season."""
    eps = read_table(spark, data_dir, "episodes").filter(F.col("written_by").isNotNull())
    names = F.transform(F.split("written_by", WRITER_SEPARATORS, -1), lambda w: F.regexp_replace(w, r"^\s+|\s+\z", ""))
    return eps.select("no_overall", "season", F.explode(F.filter(names, lambda w: F.length(w) > 0)).alias("writer"))


def writer_episode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct episodes (by overall number) credited to each writer, and their first season."""
    return writer_credits(spark, data_dir).groupBy("writer").agg(
        F.count_distinct("no_overall").alias("n_episodes"), F.min("season").alias("first_season")
    )


def link_distances(links: DataFrame) -> DataFrame:
    """The number of links in the shortest chain between any two different nodes that have one.

    ``links`` holds pairs ``a, b`` in both directions; the result has each pair of nodes in both, with
    its ``distance``. A breadth-first search from all nodes at once: each round extends the chains
    found last by one link and keeps those that reach a pair for the first time, so there are as many
    rounds as the longest distance, and cycles end by themselves.
    """
    spark = links.sparkSession
    links = stored(links.select("a", "b").filter("a != b").distinct(), "distance_links")
    found = newest = links.withColumn("distance", F.lit(1).cast("long"))
    while not newest.isEmpty():
        further = sql_query(
            spark,
            """SELECT DISTINCT n.a, l.b, n.distance + 1 AS distance FROM {newest} n JOIN {links} l ON n.b = l.a
               WHERE n.a != l.b AND NOT EXISTS (SELECT 1 FROM {found} f WHERE f.a = n.a AND f.b = l.b)""",
            newest=newest,
            links=links,
            found=found,
        )
        newest = stored(further, "distance_round")
        found = found.union(newest)
    return found


def writer_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely writers are connected through episodes they wrote together: for every two with a
    connection, the fewest links between them (1 for writers of the same episode)."""
    credits = writer_credits(spark, data_dir).select("no_overall", "writer").distinct()
    links = credits.withColumnRenamed("writer", "a").join(credits.withColumnRenamed("writer", "b"), "no_overall")
    return link_distances(links).filter("a < b").select(F.col("a").alias("writer_a"), F.col("b").alias("writer_b"), "distance")


# Word routing parameters: words up to this many characters are short; marked words start with it.
TITLE_WORD_CUTOFF = 10
TITLE_WORD_MARKER = "MARKER"

TITLE_WORD_ROUTES_SQL = f"""
WITH w AS (
  SELECT unnest(list_filter(regexp_split_to_array(title, '\\s+'), lambda x: x <> '')) AS word
  FROM episodes WHERE title IS NOT NULL)
SELECT 'short' AS tag, word AS value FROM w WHERE length(word) <= {TITLE_WORD_CUTOFF}
UNION ALL SELECT 'long', CAST(length(word) AS VARCHAR) FROM w WHERE length(word) > {TITLE_WORD_CUTOFF}
UNION ALL SELECT 'marked', word FROM w WHERE starts_with(word, '{TITLE_WORD_MARKER}')"""


def title_word_routes(spark: SparkSession, data_dir: str, cutoff: int = TITLE_WORD_CUTOFF, marker: str = TITLE_WORD_MARKER) -> DataFrame:
    """Words of every title routed to 'short' (the word), 'long' (its length) and 'marked' (the
    word, when it starts with ``marker``). Routes may overlap; every word is short or long."""
    eps = read_table(spark, data_dir, "episodes").filter(F.col("title").isNotNull())
    ws = eps.select(F.explode(words("title")).alias("word"))
    size = F.length("word")
    return flow.route_outputs(
        ws,
        {
            "short": (size <= cutoff, F.col("word")),
            "long": (size > cutoff, size.cast("string")),
            "marked": (F.col("word").startswith(marker), F.col("word")),
        },
    )


def _with_both(body: str) -> str:
    return "WITH " + CONFORMED_SQL + ",\n" + TYPED_GUIDE_SQL + "\n" + body


DEBUTS_PER_AIR_YEAR_SQL = _with_both("""
SELECT CAST(year(g.air_date) AS INTEGER) AS year, count(*) AS n
FROM conformed c LEFT JOIN (SELECT season, episode, min(air_date) AS air_date FROM typed_guide GROUP BY 1, 2) g
  ON c.firstApperanceSeason = g.season AND c.firstApperanceEpisode = g.episode
GROUP BY 1""")


def debuts_per_air_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed characters counted by the air year of their first-appearance episode (null when the
    episode is missing or undated; with several guide rows, the earliest date counts)."""
    dates = typed_guide(spark, data_dir).groupBy("season", "episode").agg(F.min("air_date").alias("air_date"))
    typed = typed_roster(spark, data_dir)
    joined = typed.join(
        dates,
        (typed.firstApperanceSeason == dates.season) & (typed.firstApperanceEpisode == dates.episode),
        "left",
    )
    return joined.groupBy(F.year("air_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))


FIELD_JOIN_SQL = "WITH " + CONFORMED_SQL + """
SELECT c.*, e.season, e.no_in_season AS episode, e.title AS episodeTitle
FROM conformed c JOIN episodes e
  ON c.firstApperanceSeason = e.season AND c.firstApperanceEpisode = e.no_in_season"""


def first_appearance_field_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed characters joined to guide rows on two fields named differently on each side."""
    guide = read_table(spark, data_dir, "episodes").select(
        "season", F.col("no_in_season").alias("episode"), F.col("title").alias("episodeTitle")
    )
    return joins.join_fields(
        typed_roster(spark, data_dir), guide, ["firstApperanceSeason", "firstApperanceEpisode"], ["season", "episode"]
    )


KEY_JOIN_SQL = "WITH " + CONFORMED_SQL + """
SELECT c.key, c.name, c.alternateForm, c.combiner, c.allegiance, g.title AS EpisodeTitle
FROM (SELECT *, firstApperanceSeason || '-' || firstApperanceEpisode AS key FROM conformed) c
JOIN (SELECT DISTINCT season || '-' || no_in_season AS key, title FROM
        (SELECT DISTINCT season, no_in_season, title FROM episodes)
      WHERE season IS NOT NULL AND no_in_season IS NOT NULL) g
  ON c.key = g.key"""


def first_appearance_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed characters joined to distinct (season, episode, title) guide rows on a text key
    'season-episode', built on both sides."""
    typed = records.key_by(typed_roster(spark, data_dir), "firstApperanceSeason", "firstApperanceEpisode", sep="-")
    guide = read_table(spark, data_dir, "episodes").select("season", "no_in_season", "title").distinct()
    keyed_guide = records.key_by(guide, "season", "no_in_season", sep="-")
    joined = joins.join_keyed(typed, keyed_guide)
    return joined.select(
        "key",
        F.col("left.name").alias("name"),
        F.col("left.alternateForm").alias("alternateForm"),
        F.col("left.combiner").alias("combiner"),
        F.col("left.allegiance").alias("allegiance"),
        F.col("right.title").alias("EpisodeTitle"),
    )


ORPHANS_SQL = "WITH " + CONFORMED_SQL + """
SELECT c.* FROM conformed c
WHERE NOT EXISTS (SELECT 1 FROM episodes e
                  WHERE e.season = c.firstApperanceSeason AND e.no_in_season = c.firstApperanceEpisode)"""


def first_appearance_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed characters whose first-appearance episode is missing from the guide."""
    guide = read_table(spark, data_dir, "episodes").select("season", "no_in_season")
    return joins.anti_join_fields(
        typed_roster(spark, data_dir), guide, ["firstApperanceSeason", "firstApperanceEpisode"], ["season", "no_in_season"]
    )


EPISODE_DEBUTS_SQL = _with_both("""
SELECT g.season, g.episode, g.episode_overall, g.title, count(c.name) AS n_debuts
FROM typed_guide g LEFT JOIN conformed c
  ON c.firstApperanceSeason = g.season AND c.firstApperanceEpisode = g.episode
GROUP BY ALL""")


def episode_debut_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters debuting in each episode of the typed guide, zero for episodes with none.

    Debuts are counted per (season, episode) first, with partial aggregation, so the guide is
    joined to one small row per episode rather than to the roster."""
    debuts = typed_roster(spark, data_dir).groupBy(
        F.col("firstApperanceSeason").alias("season"), F.col("firstApperanceEpisode").alias("episode")
    ).agg(F.count(F.lit(1)).alias("n_debuts"))
    guide = typed_guide(spark, data_dir).select("season", "episode", "episode_overall", "title")
    joined = guide.join(debuts, ["season", "episode"], "left")
    return joined.select(
        "season", "episode", "episode_overall", "title", F.coalesce("n_debuts", F.lit(0)).alias("n_debuts")
    )


# The literal episode lookup joined by the SQL job: (Season, Episode, EpisodeTitle).
EPISODE_LOOKUP_ROWS = [(0, 1, "Opening Salvo"), (0, 2, "Second Strike"), (1, 1, "Pilot Night")]
EPISODE_LOOKUP_SCHEMA = "Season INT, Episode INT, EpisodeTitle STRING"

SQL_JOIN_SQL = "WITH " + CONFORMED_SQL + """
SELECT c.*, e.EpisodeTitle FROM conformed c
JOIN (VALUES (0, 1, 'Opening Salvo'), (0, 2, 'Second Strike'), (1, 1, 'Pilot Night')) e(Season, Episode, EpisodeTitle)
  ON c.firstApperanceSeason = e.Season AND c.firstApperanceEpisode = e.Episode"""


def first_appearance_sql_join(spark: SparkSession, data_dir: str, lookup_rows=tuple(EPISODE_LOOKUP_ROWS)) -> DataFrame:
    """Typed characters joined to a literal episode lookup, as a SQL join of two named tables."""
    lookup = source_inline(spark, list(lookup_rows), EPISODE_LOOKUP_SCHEMA)
    return sql_query(
        spark,
        """SELECT t.*, e.EpisodeTitle FROM {transformers} t JOIN {episodes} e
           ON t.firstApperanceSeason = e.Season AND t.firstApperanceEpisode = e.Episode""",
        transformers=typed_roster(spark, data_dir),
        episodes=lookup,
    )


ENRICHED_SQL = _with_both("""
SELECT c.*, g.title, g.air_date FROM conformed c
JOIN typed_guide g ON c.firstApperanceSeason = g.season AND c.firstApperanceEpisode = g.episode""")

ENRICHED_SCHEMA = (
    "name STRING, alternateForm STRING, combiner STRING, allegiance STRING, "
    "firstApperanceSeason INT, firstApperanceEpisode INT, title STRING, air_date DATE"
)


def enrich_first_appearance(typed: DataFrame, guide: DataFrame) -> DataFrame:
    """Typed characters with the title and air date of their first-appearance episode."""
    matched = typed.join(
        guide.select("season", "episode", "title", "air_date"),
        (typed.firstApperanceSeason == guide.season) & (typed.firstApperanceEpisode == guide.episode),
        "inner",
    )
    return matched.select(*CHARACTER_COLUMNS, "title", "air_date")


def first_appearance_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich typed characters with their first episode's title and air date, write the result
    partitioned by first-appearance season, and return the table read back."""
    path = out_dir or job_dir(spark, "first_appearance_enriched") + "/characters"
    enriched = enrich_first_appearance(typed_roster(spark, data_dir), typed_guide(spark, data_dir))
    sink_parquet(enriched, path, partition_by="firstApperanceSeason")
    back = spark.read.schema(ENRICHED_SCHEMA).parquet(path)
    return back.select(*CHARACTER_COLUMNS, "title", "air_date")
