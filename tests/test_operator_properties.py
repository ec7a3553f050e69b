"""Operators against brute-force versions on small generated inputs (null and repeated values included)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellnest.operators import snapshots as S

keys = st.sampled_from(["a", "b", "c", None])
members = st.sampled_from(["m1", "m2", "m3", "m4", "m5", "m6", None])
values = st.one_of(st.none(), st.sampled_from(["x", "y", " x", "X"]))
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(keys, values), max_size=20), st.lists(st.tuples(keys, values), max_size=20))
def test_multiset_diff_counts_copies(spark, left, right):
    schema = "k string, v string"
    got = Counter()
    for r in S.multiset_diff(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect():
        got[(r.side, r.k, r.v)] += r.copies
    lc, rc = Counter(left), Counter(right)
    want = Counter()
    for row in set(lc) | set(rc):
        if lc[row] > rc[row]:
            want[("left_only", *row)] += lc[row] - rc[row]
        elif rc[row] > lc[row]:
            want[("right_only", *row)] += rc[row] - lc[row]
    assert got == want


@SLOW
@given(st.lists(st.tuples(keys, values), max_size=20), st.lists(st.tuples(keys, values), max_size=20))
def test_set_changes_are_one_sided_tuples(spark, old, new):
    schema = "k string, v string"
    got = {(r.k, r.v, r.change) for r in S.set_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k", "v"]).collect()}
    want = {(*t, "ADDED") for t in set(new) - set(old)} | {(*t, "REMOVED") for t in set(old) - set(new)}
    assert got == want


@SLOW
@given(st.lists(st.tuples(keys, values, st.integers(min_value=0, max_value=3)), max_size=25))
def test_nest_orders_by_named_fields_nulls_first(spark, rows):
    from pyspark.sql import functions as F

    from cellnest.operators.nesting import nest

    df = spark.createDataFrame(rows, "g string, v string, n int").withColumn("m", F.create_map(F.lit("n"), F.col("n")))
    out = nest(df, "g", F.struct("v", "n", "m"), "items", order=["v", "n"]).collect()
    got = {r.g: [(i.v, i.n) for i in r["items"]] for r in out}
    want: dict = {}
    for g, v, n in rows:
        want.setdefault(g, []).append((v, n))
    for g in want:
        want[g].sort(key=lambda t: (t[0] is not None, t[0] or "", t[1]))
    assert got == want


def union_find_components(edges, nodes):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, p in edges:
        ra, rp = find(("a", a)), find(("p", p))
        if ra != rp:
            parent[ra] = rp
    groups: dict = {}
    for a in nodes:
        groups.setdefault(find(("a", a)), []).append(a)
    return {a: min(g) for g in groups.values() for a in g}
