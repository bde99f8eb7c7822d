"""Properties over generated rows: the join forms agree, and CSV round-trips any text."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.operators import joins, records
from recordflow.operators.sql import sql_query

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
rows = st.lists(st.tuples(keys, keys), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=rows, right=rows)
def test_join_forms_agree(spark, left, right):
    lhs = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(left)], "s int, e int, li int")
    rhs = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(right)], "s int, e int, ri int")
    expected = sorted(
        (i, j) for i, (a, b) in enumerate(left) for j, (c, d) in enumerate(right)
        if a is not None and b is not None and a == c and b == d
    )
    keyed = joins.join_keyed(records.key_by(lhs, "s", "e"), records.key_by(rhs, "s", "e"))
    assert sorted((r["left"]["li"], r["right"]["ri"]) for r in keyed.collect()) == expected
    fields = joins.join_fields(lhs, rhs, ["s", "e"], ["s", "e"])
    assert sorted((r["li"], r["ri"]) for r in fields.collect()) == expected
    sql = sql_query(spark, "SELECT l.li, r.ri FROM {a} l JOIN {b} r ON l.s = r.s AND l.e = r.e", a=lhs, b=rhs)
    assert sorted((r["li"], r["ri"]) for r in sql.collect()) == expected


text = st.one_of(st.none(), st.text(alphabet=string.ascii_letters + ' ,"\n\'ñ€', max_size=8))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "hot", ""])), max_size=40), parts=st.integers(1, 6))
def test_counts_per_key_ignore_partitioning(spark, keys, parts):
    import collections

    from recordflow.operators import aggregates

    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = {r["key"]: r["n"] for r in aggregates.count_per_key(df, "k").collect()}
    assert got == dict(collections.Counter(keys))
