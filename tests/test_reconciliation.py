"""Names, snapshots, samples and distances against brute-force statements of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import unicodedata

import pytest
from pyspark.sql import functions as F

from recordflow.plans import names, nightly, orders, snapshots
from recordflow.plans.changes import roster_change_merge
from recordflow.plans.episodes import link_distances, writer_credits, writer_distances
from recordflow.plans.feed_checks import profile_columns
from recordflow.plans.orders import pairs_within
from recordflow.plans.sampling import sample_per_key
from recordflow.plans.tables import typed_roster
from recordflow.schema import RAW_ROSTER_SCHEMA
from recordflow.storage import finished_folders


def name_key(name: str) -> str:
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").lower()
    while bare and bare[0] in names.WHITE_SPACE:
        bare = bare[1:]
    while bare and bare[-1] in names.WHITE_SPACE:
        bare = bare[:-1]
    return bare


def preference(row: tuple) -> tuple:
    name = row[0]
    padded = name != name.strip(names.WHITE_SPACE)
    return padded, name in (name.upper(), name.lower()), sum(v is None for v in row), [(v is None, v or 0) for v in row[4:]], row[:4]


def masters(rows: list[tuple]) -> dict[str, tuple]:
    """The master of each key: the smallest of its records by preference, columns compared in order."""
    groups = collections.defaultdict(list)
    for row in rows:
        if row[0] is not None:
            groups[name_key(row[0])].append(row)
    order = lambda r: (*preference(r)[:3], [(v is None, v if v is not None else 0) for v in r])
    return {key: (*min(group, key=order), len({r[0] for r in group}), len(group)) for key, group in groups.items()}


def test_masters_of_spellings(spark):
    # Made-up records: accents, case, blanks, nulls and ties.
    rows = [
        ("Zoë", "Jet", None, "V", 1, 1), ("ZOE ", "Car", "T", "V", 1, 1), ("zoe", "Car", "T", "V", 1, 1), ("Zoë", "Car", None, "V", 2, 1),
        ("　Ann\xa0", "Van", "T", "V", 1, 1), ("ANN", "Van", "T", "V", 1, 1), ("Bo", None, None, None, None, None), ("Bo", "B", None, None, None, None),
        ("Bo", "A", None, None, None, None), ("Bo", "A", None, None, None, 2), (None, "Ghost", None, None, 1, 1), (" ", "x", None, None, 1, 1), ("", "x", None, None, 1, 1),
    ]
    found = names.spellings(spark.createDataFrame(rows, RAW_ROSTER_SCHEMA).repartition(3))
    assert {r.spelling: r.name_key for r in found.collect()} == {r[0]: name_key(r[0]) for r in rows if r[0] is not None}
    best = found.groupBy("name_key").agg(F.min("record").alias("r")).select("name_key", *[f"r.{c}" for c in RAW_ROSTER_SCHEMA.names])
    assert {r[0]: tuple(r[1:]) for r in best.collect()} == {k: m[:6] for k, m in masters(rows).items()}


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_character_master(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    got = names.character_master(spark, folder, out_dir=str(tmp_path / "m")).collect()
    rows = [tuple(r) for r in roster_change_merge(spark, folder).collect()]
    assert {r[0]: tuple(r[1:]) for r in got} == masters(rows) and len(got) == len(masters(rows))
    crossed = spark.read.parquet(str(tmp_path / "m" / "cross_reference")).collect()
    assert {r.Name: r.name_key for r in crossed} == {r[0]: name_key(r[0]) for r in rows if r[0] is not None} and len({r.Name for r in crossed}) == len(crossed)


def slip(a: str, b: str) -> str | None:
    """The slip that turns one text into another, by trying all of them."""
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return "dropped" if any(long[:i] + long[i + 1 :] == short for i in range(len(long))) else None
    if len(a) != len(b):
        return None
    places = [i for i in range(len(a)) if a[i] != b[i]]
    if len(places) == 1:
        return "replaced"
    swaps = len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]
    return "swapped" if swaps else None


def test_names_one_slip_apart(spark):
    texts = sorted({"".join(t) for n in range(5) for t in itertools.product("ab", repeat=n)} | {"abca", "acba", "bcaa", "abc", "éa", "aé", "a-b c", "a-bc", "a b-c", "𝒳a", "a𝒳"})
    expected = {(*sorted((a, b)), slip(a, b)) for a, b in itertools.combinations(texts, 2) if slip(a, b)}
    got = [tuple(r) for r in names.one_slip_apart(spark.createDataFrame([(t,) for t in texts], "name_key string")).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_slips_are_found_in_one_shuffle(spark):
    found = names.one_slip_apart(spark.createDataFrame([("abc",), ("acb",)], "name_key string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_snapshot_laws(spark, sf001):
    first, second = snapshots.FIRST_MOMENT, snapshots.SECOND_MOMENT
    diff = lambda a, b: {tuple(r) for r in snapshots.roster_snapshot_diff(spark, sf001, a, b).collect()}
    assert not diff(first, first)
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(n, swapped[s], f) for n, s, f in diff(first, second)} == diff(second, first)


def test_rollback_turns_one_roster_into_the_other(spark, sf001, tmp_path):
    moves = snapshots.roster_delivery_rollback(spark, sf001, out_dir=str(tmp_path)).collect()
    current = {tuple(r) for r in roster_change_merge(spark, sf001).collect()}
    corrected = {tuple(r) for r in spark.read.parquet(str(tmp_path / "roster")).collect()}
    removed, added = ({tuple(r[1:]) for r in moves if r.action == a} for a in ("remove", "add"))
    assert removed and current - removed | added == corrected
    quiet = dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)
    assert snapshots.roster_delivery_rollback(spark, sf001, quiet, quiet + dt.timedelta(days=1)).count() == 0


def test_nightly_load_again_leaves_the_same_table(spark, odd, tmp_path):
    rows = lambda: collections.Counter(tuple(r) for r in nightly.roster_nightly_load(spark, odd, out_dir=str(tmp_path)).collect())
    assert rows() == rows()
    versions = finished_folders(spark, str(tmp_path / "characters"))
    assert len(versions) == 2
    rejected = spark.read.parquet(str(tmp_path / "characters" / max(versions))).filter("outcome = 'quarantined'")
    assert rejected.count() > 0 and rejected.filter("failed_column IS NULL OR record IS NULL").count() == 0


def test_sample_does_not_depend_on_partitions(spark, sf001):
    typed = typed_roster(spark, sf001)
    draws = [collections.Counter(tuple(r) for r in sample_per_key(df, "combiner", 5, seed=3).collect()) for df in (typed, typed.repartition(7))]
    assert draws[0] == draws[1]
    everything = collections.Counter(tuple(r) for r in typed.collect())
    sizes = collections.Counter(r[2] for r in everything.elements())
    assert all(everything[row[:-1]] >= n and row[-1] == sizes[row[2]] for row, n in draws[0].items())
    assert collections.Counter(r[2] for r in draws[0].elements()) == {team: min(5, n) for team, n in sizes.items()}


def test_every_record_is_as_likely_to_be_drawn(spark):
    """One record ten times and ten once: half of the draws are copies of the first."""
    rows = spark.range(1, 11).union(spark.range(10).selectExpr("0L")).withColumn("team", F.lit(None).cast("string"))
    teams = rows.crossJoin(spark.range(2000).select(F.col("id").cast("string").alias("t"))).select("id", F.coalesce("team", "t").alias("team"))
    drawn = sample_per_key(teams, "team", 4)
    assert drawn.count() == 8000
    counts = dict(drawn.groupBy("id").count().collect())
    assert abs(counts[0] - 4000) < 200 and all(abs(counts[i] - 400) < 90 for i in range(1, 11))


def shortest(links: set[tuple]) -> dict[tuple, int]:
    """Distances by a plain search from every node."""
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b)
    found = {}
    for start in near:
        seen, edge, d = {start}, {start}, 0
        while edge:
            edge, d = {b for a in edge for b in near[a]} - seen, d + 1
            seen |= edge
            found |= {(start, b): d for b in edge}
    return found


def test_distances(spark, odd):
    # A ring with a tail, and a pair apart.
    ring = {(i, (i + 1) % 7) for i in range(7)} | {(3, 10), (10, 11), (20, 21), (5, 5)}
    ring |= {(b, a) for a, b in ring}
    got = link_distances(spark.createDataFrame(sorted(ring), "a long, b long")).collect()
    assert {(r.a, r.b): r.distance for r in got} == shortest({(a, b) for a, b in ring if a != b})
    episodes = collections.defaultdict(set)
    for r in writer_credits(spark, odd).collect():
        episodes[r.no_overall].add(r.writer)
    expected = shortest({(a, b) for group in episodes.values() for a in group for b in group if a != b})
    assert {(r[0], r[1]): r[2] for r in writer_distances(spark, odd).collect()} == {k: d for k, d in expected.items() if k[0] < k[1]}


def test_large_groups_are_paired_in_blocks(spark):
    rows = [(1, i) for i in range(60)] + [(2, i) for i in range(5)] + [(3, 7)]
    got = pairs_within(spark.createDataFrame(rows, "g long, m long"), "g", "m", block=8).collect()
    assert {(r.a, r.b): r.n for r in got} == {(a, b): 1 + (b < 5) for a, b in itertools.combinations(range(60), 2)}


def test_more_pairs_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(orders, "PAIRS_PER_TASK", 100)
    rows = [(g, i) for g in range(40) for i in range(10)]
    got = pairs_within(spark.createDataFrame(rows, "g long, m long"), "g", "m")
    assert got.rdd.getNumPartitions() == 40 * 45 // 100 + 1
    assert {(r.a, r.b): r.n for r in got.collect()} == {pair: 40 for pair in itertools.combinations(range(10), 2)}


def test_columns_are_profiled_one_by_one(spark):
    """Values of different columns never meet in one task's table of counts, nor do numbers become text."""
    rows = [("x", 1), ("x", 2), (" y", 2), ("", None), (None, 2)]
    profile = profile_columns(spark.createDataFrame(rows, "a string, b int"))
    assert [tuple(r) for r in profile.orderBy("column_name").collect()] == [("a", 5, 1, 1, 1, 3, 2), ("b", 5, 1, None, None, 2, 3)]
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "cast(b" not in plan


def test_profile_of_a_table_without_rows(spark):
    rows = profile_columns(spark.createDataFrame([], "a string, b int")).orderBy("column_name").collect()
    assert [tuple(r) for r in rows] == [("a", 0, 0, 0, 0, 0, 0), ("b", 0, 0, None, None, 0, 0)]
