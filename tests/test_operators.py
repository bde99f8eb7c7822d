"""Operators on small rows built here, against brute-force statements of their rules."""

from __future__ import annotations

import collections
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordflow.operators import aggregates, flow, joins, records, udx
from recordflow.operators.conform import Field, SchemaMismatch, conform, conform_roster
from recordflow.operators.sketches import frequent_items
from recordflow.schema import RAW_ROSTER_AVRO, as_struct, avro_to_struct
from recordflow.sources.inline import source_inline

RAW = "Name string, AlternateForm string, Combiner string, allegiance string, FirstApperanceSeason bigint, FirstApperanceEpisode bigint"


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_conform_names_first_failure(spark):
    rows = [
        ("A", "Tank", None, "Vanguard", 1, 2),
        (None, None, None, None, None, None),
        ("B", None, "", "Vanguard", 1, 2),
        ("C", "Jet", "T", None, 1, 2),
        ("D", "Jet", "T", "X", 2**31, 2),
        ("E", "Jet", "T", "X", 1, None),
        ("None", "Jet", "", "X", -(2**31), 2**31 - 1),
    ]
    typed, rejects = conform_roster(raw_rows(spark, rows))
    assert sorted(tuple(r) for r in typed.collect()) == [
        ("A", "Tank", "None", "Vanguard", 1, 2),
        ("None", "Jet", "", "X", -(2**31), 2**31 - 1),
    ]
    reasons = {r["Name"]: r["failed_column"] for r in rejects.collect()}
    assert reasons == {None: "Name", "B": "AlternateForm", "C": "allegiance", "D": "FirstApperanceSeason", "E": "FirstApperanceEpisode"}


def test_conform_strict_fails_and_missing_column_fails(spark):
    typed, _ = conform_roster(raw_rows(spark, [("A", None, None, "V", 1, 1)]), strict=True)
    with pytest.raises(Exception):
        typed.collect()
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([("a",)], "Name string"), [Field("Name", "name"), Field("Other", "other")])


def test_avro_schema_mapping():
    struct = avro_to_struct(RAW_ROSTER_AVRO)
    assert [(f.name, f.dataType.simpleString(), f.nullable) for f in struct.fields] == [
        ("Name", "string", False),
        ("AlternateForm", "string", False),
        ("Combiner", "string", True),
        ("allegiance", "string", False),
        ("FirstApperanceSeason", "int", False),
        ("FirstApperanceEpisode", "int", False),
    ]
    assert as_struct("a INT, b STRING").names == ["a", "b"]


def test_record_operators(spark):
    df = spark.createDataFrame([("a", None, "X"), ("b", "", "y")], "k string, v string, `odd.name` string")
    assert [tuple(r) for r in records.fill_nulls(df, ["v"]).collect()] == [("a", "None", "X"), ("b", "", "y")]
    assert records.select_fields(df, "odd.name", "k").columns == ["odd.name", "k"]
    with pytest.raises(ValueError):
        records.add_field(df, "K", "string", "x")
    with pytest.raises(ValueError):
        records.update_field(df, {"missing": 1})
    kept = records.filter_in_list(df, "k", ["a"], {"v": "new"})
    assert [tuple(r) for r in kept.collect()] == [("a", "new", "X")]
    pairs = records.project_pair(df, "k", "v", null_value="None")
    assert sorted(tuple(r) for r in pairs.collect()) == [("a", "None"), ("b", "")]
    msgs = records.expand_rows(df, F.col("k") == "a", [F.concat("k", F.lit("!")), "two"], ["other"], out="m")
    assert sorted(r["m"] for r in msgs.collect()) == ["a!", "other", "two"]


def test_keyed_join_drops_null_key_parts(spark):
    left = spark.createDataFrame([("a", 1, "L1"), ("a", None, "L2"), ("a-b", 1, "L3")], "x string, y int, v string")
    right = spark.createDataFrame([("a", 1, "R1"), ("a", None, "R2"), ("a", 1, "R3")], "x string, y int, w string")
    kl, kr = records.key_by(left, "x", "y"), records.key_by(right, "x", "y")
    got = sorted((r["left"]["v"], r["right"]["w"]) for r in joins.join_keyed(kl, kr).collect())
    assert got == [("L1", "R1"), ("L1", "R3")]
    text_left, text_right = records.key_by(left, "x", "y", sep="-"), records.key_by(right, "x", "y", sep="-")
    assert joins.join_keyed(text_left, text_right).count() == 2
    fields = joins.join_fields(left, right, ["x", "y"], ["x", "y"])
    assert fields.count() == 2 and fields.columns == ["x", "y", "v", "x", "y", "w"]


def test_group_by_key_keeps_nulls_and_sorts(spark):
    df = spark.createDataFrame([("k", "b"), ("k", None), ("k", "a"), (None, "z")], "key string, v string")
    got = {r["key"]: r["values"] for r in aggregates.group_by_key(df, "key", "v").collect()}
    assert got == {"k": [None, "a", "b"], None: ["z"]}


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("n", 1, 5, "old"), ("n", 2, 4, "newer ts"), ("n", 2, 7, "same ts, bigger id"), ("m", 1, 1, "only")],
        "Name string, t int, id int, v string",
    )
    got = {r["Name"]: r["v"] for r in aggregates.latest_per_key(df, ["Name"], ["t", "id"]).collect()}
    assert got == {"n": "same ts, bigger id", "m": "only"}


def _random_groups(n=5000, seed=7):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [f"k{rnd.randrange(300)}" for _ in range(n - n // 3)] + [None] * 5
    rnd.shuffle(keys)
    return [(k, rnd.randrange(1, 30)) for k in keys]


@pytest.mark.parametrize("partitions", [1, 7])
def test_combine_and_group_reduce_ignore_partitioning(spark, partitions):
    rows = _random_groups()
    df = spark.createDataFrame(rows, "combiner string, ep int").repartition(partitions)
    exact = collections.defaultdict(list)
    for k, v in rows:
        exact[k].append(v)
    mean = udx.udaf_combine(df, "combiner", ["ep"], udx.MeanCombine("ep", out="mean", count_out="n"), flush_at=50)
    got = {r["combiner"]: (r["n"], r["mean"]) for r in mean.collect()}
    assert got.keys() == exact.keys()
    for k, vs in exact.items():
        assert got[k][0] == len(vs) and got[k][1] == pytest.approx(sum(vs) / len(vs))

    def count_batch(b: pd.DataFrame) -> pd.DataFrame:
        return b.groupby("combiner", dropna=False, sort=False).size().rename("n").reset_index()

    def add(b: pd.DataFrame) -> pd.DataFrame:
        return b.groupby("combiner", dropna=False, sort=False)["n"].sum().reset_index()

    counts = udx.udf_group_reduce(df, ["combiner"], count_batch, add, "combiner string, n bigint", salt=4)
    assert {r["combiner"]: r["n"] for r in counts.collect()} == {k: len(v) for k, v in exact.items()}


def test_map_partitions_hooks_and_flat_map(spark):
    class Tally(udx.PartitionFn):
        def start(self):
            self.n = 0

        def process(self, batch):
            self.n += len(batch)

        def finish(self):
            return pd.DataFrame({"n": [self.n]})

    df = spark.range(1000).repartition(5)
    parts = udx.udf_map_partitions(df, Tally, "n long")
    assert sum(r["n"] for r in parts.collect()) == 1000

    def explode(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": b["id"].repeat(b["id"] % 3)})

    assert udx.udtf_flat_map(df, explode, "id long").count() == sum(i % 3 for i in range(1000))
    upper = udx.udf_map(lambda s: s.str.upper(), "string")
    assert spark.createDataFrame([("ab",)], "s string").select(upper("s")).first()[0] == "AB"


def test_frequent_items_against_exact_counts(spark):
    rnd = random.Random(3)
    items = ["hot"] * 3000 + ["warm"] * 400 + [f"n{rnd.randrange(5000)}" for _ in range(16600)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "Name string").repartition(6)
    n = len(items)
    got = {r["Name"]: r["approx_count"] for r in frequent_items(df, "Name", support=0.01, k=500).collect()}
    exact = collections.Counter(items)
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(0 <= exact[k] - c <= n / 501 for k, c in got.items())


def test_approx_distinct_and_quantiles(spark):
    rows = [(f"g{g}", f"name{i}", i % 97) for g in range(3) for i in range(2000 * (g + 1))]
    df = spark.createDataFrame(rows, "g string, name string, v int")
    est = {r["g"]: r["approx_distinct"] for r in aggregates.approx_distinct(df, ["g"], "name").collect()}
    for g in range(3):
        assert abs(est[f"g{g}"] - 2000 * (g + 1)) <= 0.05 * 2000 * (g + 1)
    qs = aggregates.approx_quantiles(df, ["g"], "v", [0.5], ["q50"]).collect()
    for r in qs:
        values = sorted(v for g, _, v in rows if g == r["g"])
        rank = values.index(r["q50"])
        assert abs(rank - 0.5 * len(values)) <= 0.01 * len(values) + values.count(r["q50"])


def test_inline_source_is_broadcast(spark):
    lookup = source_inline(spark, [(0, 1, "a"), (1, 1, "b")], "Season INT, Episode INT, EpisodeTitle STRING")
    big = spark.range(100000).select((F.col("id") % 3).cast("int").alias("s"))
    plan = big.join(lookup, big.s == lookup.Season)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_route_outputs_overlap(spark):
    df = spark.createDataFrame([("tenletters",), ("MARKERword1",), ("x",)], "w string")
    routed = flow.route_outputs(
        df,
        {
            "short": (F.length("w") <= 10, F.col("w")),
            "long": (F.length("w") > 10, F.length("w").cast("string")),
            "marked": (F.col("w").startswith("MARKER"), F.col("w")),
        },
    )
    got = sorted(tuple(r) for r in routed.collect())
    assert got == [("long", "11"), ("marked", "MARKERword1"), ("short", "tenletters"), ("short", "x")]


def test_branch_counts_keep_keys_of_all_branches(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", None), (None, 1), (None, 2), ("d", 3)]
    df = spark.createDataFrame(rows, "k string, v int")
    counts = flow.branch_counts(df, "k", {"ones": F.col("v") == 1, "twos": F.col("v") == 2})
    assert [tuple(r) for r in counts.collect()] == [("a", 1, 2)]


def test_group_reduce_sends_one_partial_per_key_and_task(spark):
    """However many batches a hot key fills, each of its rows is merged a bounded number of times."""
    merged = spark.sparkContext.accumulator(0)

    def count_batch(b: pd.DataFrame) -> pd.DataFrame:
        return b.groupby("k", dropna=False, sort=False).size().rename("n").reset_index()

    def add(b: pd.DataFrame) -> pd.DataFrame:
        merged.add(len(b))
        return b.groupby("k", dropna=False, sort=False)["n"].sum().reset_index()

    df = spark.range(200_000).select(F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("k"))
    counts = udx.udf_group_reduce(df, ["k"], count_batch, add, "k string, n bigint", salt=4)
    got = {r["k"]: r["n"] for r in counts.filter("n > 1").collect()}
    assert got == {None: 180_000}
    assert merged.value < 200_000


def test_next_within_key_spreads_a_hot_key(spark):
    from recordflow.operators.ordered import next_within_key

    rnd = random.Random(11)
    rows = [("hot", rnd.randrange(10**6), i) for i in range(3000)] + [
        (f"k{rnd.randrange(50)}", rnd.randrange(10**6), 3000 + i) for i in range(1000)
    ]
    df = spark.createDataFrame(rows, "k string, t long, id long").repartition(5)
    got = {r["id"]: (r["next_t"], r["next_id"]) for r in next_within_key(df, ["k"], ["t", "id"], ["t", "id"], partitions=12).collect()}
    by_key = collections.defaultdict(list)
    for k, t, i in rows:
        by_key[k].append((t, i))
    expected = {}
    for items in by_key.values():
        items.sort()
        for (t, i), nxt in zip(items, items[1:] + [None]):
            expected[i] = nxt if nxt is not None else (None, None)
    assert got == expected


def test_prior_max_within_key_spreads_a_hot_key(spark):
    from recordflow.operators.ordered import prior_max_within_key

    rnd = random.Random(5)
    rows = [("hot", i, rnd.randrange(1000)) for i in range(3000)] + [(f"k{rnd.randrange(40)}", 3000 + i, rnd.randrange(1000)) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, pos long, v long").repartition(4)
    out = prior_max_within_key(df, ["k"], ["pos"], F.col("v"), partitions=10)
    got = {r["pos"]: r["prior_max"] for r in out.collect()}
    expected, best = {}, {}
    for k, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[pos] = best.get(k)
        best[k] = v if k not in best else max(best[k], v)
    assert got == expected


def test_user_functions_on_empty_input(spark):
    empty = spark.createDataFrame([], "combiner string, ep int")
    mean = udx.udaf_combine(empty, "combiner", ["ep"], udx.MeanCombine("ep"))
    assert mean.collect() == []

    def count_batch(b: pd.DataFrame) -> pd.DataFrame:
        return b.groupby("combiner", dropna=False).size().rename("n").reset_index()

    def add(b: pd.DataFrame) -> pd.DataFrame:
        return b.groupby("combiner", dropna=False)["n"].sum().reset_index()

    assert udx.udf_group_reduce(empty, ["combiner"], count_batch, add, "combiner string, n bigint", salt=3).collect() == []

    class Finisher(udx.PartitionFn):
        def finish(self):
            return pd.DataFrame({"n": [0]})

    # One row per partition, including partitions that received no rows.
    sparse = spark.range(3).repartition(5)
    assert udx.udf_map_partitions(sparse, Finisher, "n long").count() == 5


def test_partition_teardown_runs_when_a_hook_throws(spark, tmp_path):
    marks = str(tmp_path)

    class Failing(udx.PartitionFn):
        def process(self, batch):
            raise ValueError("made-up failure for the test")

        def teardown(self):
            import os
            import uuid

            open(os.path.join(marks, uuid.uuid4().hex), "w").close()

    with pytest.raises(Exception):
        udx.udf_map_partitions(spark.range(10).repartition(1), Failing, "id long").collect()
    assert len(list(tmp_path.iterdir())) >= 1
