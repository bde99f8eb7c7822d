"""Jobs that reconcile character names: one master record per character, names a typing slip
apart, and spellings that may be renames.

Names are compared by a key in which case, accents and outer white space do not matter. Spark has no
Unicode decomposition, so the key is a vectorised user function; it runs once per exact name, after
the records of each name have been combined.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.strings import trim_white_space
from recordflow.operators import udx
from recordflow.plans.changes import apply_changes
from recordflow.plans.tables import read_table
from recordflow.schema import RAW_ROSTER_COLUMNS
from recordflow.sources.sinks import sink_parquet
from recordflow.storage import job_dir, stored

# Unicode's White_Space characters.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def name_keys(names: pd.Series) -> pd.Series:
    """Names without accents (nonspacing marks), in lower case, without outer white space."""

    def key(name: str | None) -> str | None:
        if name is None:
            return None
        if not name.isascii():
            name = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        return name.lower().strip(WHITE_SPACE)

    return names.map(key)


# ---------------------------------------------------------------- master records

def _null_last(name: str) -> list[Column]:
    return [F.col(name).isNull().alias(f"_no_{name}"), F.col(name)]


def preferred_record() -> Column:
    """Of a group's records, the one that should stand for it, as an aggregate.

    Preferred are, in turn: a name without outer white space, a name in mixed case, fewer nulls, and
    the smaller record, compared column by column with nulls last.
    """
    name = F.col("Name")
    nulls = sum((F.col(c).isNull().cast("int") for c in RAW_ROSTER_COLUMNS[1:]), F.lit(0))
    one_case = (name == F.upper(name)) | (name == F.lower(name))
    rank = [(name != trim_white_space(name)).alias("_padded"), one_case.alias("_one_case"), nulls.alias("_nulls")]
    return F.min(F.struct(*rank, *[part for c in RAW_ROSTER_COLUMNS for part in _null_last(c)]))


def spellings(roster: DataFrame) -> DataFrame:
    """One row per exact name: its key, how many records have it, and the preferred one of them."""
    named = roster.filter(F.col("Name").isNotNull())
    per_name = named.groupBy(F.col("Name").alias("spelling")).agg(F.count(F.lit(1)).alias("n_records"), preferred_record().alias("record"))
    return per_name.select(udx.udf_map(name_keys, "string")("spelling").alias("name_key"), "spelling", "n_records", "record")


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base roster with the change feed applied."""
    return apply_changes(read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "roster_changes"))


def character_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One master record per character of the current roster, whatever the spelling of its name.

    Writes ``master``, returned read back, and ``cross_reference`` with every exact name, its key and
    its number of records. Records without a name belong to no character.
    """
    base = out_dir or job_dir(spark, "character_master")
    found = stored(spellings(current_roster(spark, data_dir)), "character_spellings")
    sink_parquet(found.select(F.col("spelling").alias("Name"), "name_key", "n_records"), f"{base}/cross_reference")
    masters = found.groupBy("name_key").agg(
        F.min("record").alias("record"), F.count(F.lit(1)).alias("n_spellings"), F.sum("n_records").alias("n_records")
    )
    sink_parquet(masters.select("name_key", *[f"record.{c}" for c in RAW_ROSTER_COLUMNS], "n_spellings", "n_records"), f"{base}/master")
    return spark.read.parquet(f"{base}/master")


# ---------------------------------------------------------------- names one slip apart

# Texts whose shortened forms a task compares, about; few enough that they need not spill.
TEXTS_PER_TASK = 50_000


def shortened(batch: pd.DataFrame) -> pd.DataFrame:
    """Every text of ``name_key`` without each of its characters in turn: what is left (``rest``),
    the place of the character taken out (``at``, from 0) and the character (``letter``)."""
    rows = [(key[:i] + key[i + 1 :], i, letter) for key in batch["name_key"] for i, letter in enumerate(key)]
    return pd.DataFrame(rows, columns=["rest", "at", "letter"])


def one_slip_apart(keys: DataFrame) -> DataFrame:
    """Pairs of different texts of ``name_key`` that one typing slip turns into each other.

    All slips show where texts that are equal without one character each meet, and a text with those
    that have one character more. Two texts without a character at the same place differ only there.
    Two without the same character at neighbouring places have two neighbours swapped. So texts are
    shuffled once, and a group never has more members than different characters at each place.
    """
    index = udx.udtf_flat_map(keys, shortened, "rest string, at int, letter string")
    whole = keys.select(F.col("name_key").alias("rest"), F.lit(-1).alias("at"), F.lit("").alias("letter"))
    tasks = keys.count() // TEXTS_PER_TASK + 1
    members = F.array_sort(F.collect_set(F.struct("at", "letter")))
    groups = index.union(whole).repartition(tasks, "rest").groupBy("rest").agg(members.alias("members")).filter(F.size("members") > 1)
    groups = groups.select("*", F.explode("members").alias("member")).select("rest", "members", "member.*").filter("at >= 0")

    def with_letter(letter: Column, at: Column) -> Column:
        return F.concat(F.substring("rest", F.lit(1), at), letter, F.substring(F.col("rest"), at + 1, F.length("rest")))

    def pair(other: Column, slip: str) -> Column:
        return F.struct(other.alias("b"), F.lit(slip).alias("slip"))

    at, letter = F.col("at"), F.col("letter")
    # In a run of equal characters each leaves the same text, so only the last one counts.
    follower = F.substring(F.col("rest"), at + 1, F.lit(1))
    dropped = F.when((F.col("members")[0]["at"] == -1) & (letter != follower), pair(F.col("rest"), "dropped"))
    # Texts with neighbours swapped meet without either of the two; the greater one counts.
    behind = F.exists("members", lambda m: (m["at"] == at + 1) & (m["letter"] == letter))
    swapped = F.when((follower != "") & (letter > follower) & behind, pair(with_letter(letter, at + 1), "swapped"))
    greater = F.filter("members", lambda m: (m["at"] == at) & (m["letter"] > letter))
    replaced = F.transform(greater, lambda m: pair(with_letter(m["letter"], at), "replaced"))
    found = groups.select(with_letter(letter, at).alias("a"), F.inline(F.concat(F.array_compact(F.array(dropped, swapped)), replaced)))
    return found.select(F.least("a", "b").alias("name_key_a"), F.greatest("a", "b").alias("name_key_b"), "slip")


def near_duplicate_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of characters whose names differ by one typing slip: a character 'dropped', 'replaced'
    or 'swapped' with its neighbour. Case, accents and outer white space do not matter."""
    return one_slip_apart(stored(character_master(spark, data_dir).select("name_key"), "character_keys"))


# ---------------------------------------------------------------- renames

RENAMES_SQL = r"""
WITH spans AS (
  SELECT Name, lower(regexp_replace(Name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k,
         min({'t': changed_at, 'id': change_id, 'op': op}) AS f, max({'t': changed_at, 'id': change_id, 'op': op}) AS l
  FROM roster_changes GROUP BY Name)
SELECT o.Name AS old_name, n.Name AS new_name, o.l.t AS old_last_at, n.f.t AS new_first_at,
       o.l.op = 'delete' AND n.f.op = 'upsert' AS delete_insert
FROM spans o JOIN spans n ON o.k = n.k AND o.Name <> n.Name AND o.l < n.f"""


def name_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of spellings of one name where the changes of one all come before those of the other.

    Spellings differ in case and outer white space only. ``delete_insert`` tells whether the old one
    ends with a delete and the new one begins with an upsert, as a rename recorded in two steps does.
    Each spelling's changes are reduced to the first and the last before spellings meet; copies of a
    change do not alter these.
    """
    event = F.struct("changed_at", "change_id", "op")
    spans = read_table(spark, data_dir, "roster_changes").groupBy("Name").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    spans = stored(spans.withColumn("spelling_of", F.lower(trim_white_space("Name"))), "name_spans")
    old = spans.select("spelling_of", F.col("Name").alias("old_name"), F.col("last").alias("old"))
    new = spans.select("spelling_of", F.col("Name").alias("new_name"), F.col("first").alias("new"))
    pairs = old.join(new, "spelling_of").filter((F.col("old") < F.col("new")) & (F.col("old_name") != F.col("new_name")))
    return pairs.select(
        "old_name",
        "new_name",
        F.col("old.changed_at").alias("old_last_at"),
        F.col("new.changed_at").alias("new_first_at"),
        ((F.col("old.op") == "delete") & (F.col("new.op") == "upsert")).alias("delete_insert"),
    )
