"""Laws that hold for any input, checked on generated rows."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from codebridge.functions import fold_accents, sentence_case, slug, slug_column
from codebridge.operators import latest_per_key, lookup_join, with_cardinality, with_group_count

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "10", "101"]))
texts = st.text(alphabet="abcÁÉÍÓÚÇÃÕáéíóúçãõ .!?\t(-)12", max_size=30)


@SETTINGS
@given(left=st.lists(keys, max_size=12), right=st.lists(keys, max_size=12))
def test_lookup_never_loses_a_left_row(spark, left, right):
    l_df = spark.createDataFrame([(k, i) for i, k in enumerate(left)], "k string, i int")
    r_df = spark.createDataFrame([(k, j) for j, k in enumerate(right)], "k string, j int")
    out = lookup_join(l_df, r_df, "k").collect()
    counts = collections.Counter(right)
    assert sorted({r.i for r in out}) == list(range(len(left)))
    assert len(out) == sum(max(1, counts[k]) for k in left)


@SETTINGS
@given(pairs=st.lists(st.tuples(keys, keys), max_size=15))
def test_swapping_keys_swaps_one_to_many(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    forward = with_cardinality(df, "a", "b", "n_a", "n_b").collect()
    backward = with_cardinality(df, "b", "a", "n_b", "n_a").collect()
    swap = {"1:n": "n:1", "n:1": "1:n", "1:1": "1:1", "n:n": "n:n"}
    f = collections.Counter((r.a, r.b, r.cardinalidade) for r in forward)
    b = collections.Counter((r.a, r.b, swap[r.cardinalidade]) for r in backward)
    assert f == b


@SETTINGS
@given(values=st.lists(keys, max_size=20), parts=st.integers(min_value=1, max_value=6))
def test_group_counts_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(parts)
    got = collections.Counter((r.k, r.n) for r in with_group_count(df, "k", "n").collect())
    sizes = collections.Counter(values)
    assert got == collections.Counter((v, sizes[v]) for v in values)


@SETTINGS
@given(changes=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 50)), min_size=1, max_size=15))
def test_latest_change_wins(spark, changes):
    rows = [(k, ts, f"v{ts}") for k, ts in changes]
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    got = {r.k: r.ts for r in latest_per_key(df, "k", "ts").collect()}
    expected = {}
    for k, ts in changes:
        expected[k] = max(ts, expected.get(k, ts))
    assert got == expected


@SETTINGS
@given(items=st.lists(texts, min_size=1, max_size=8))
def test_text_functions(spark, items):
    df = spark.createDataFrame([(s,) for s in items], "x string")
    rows = df.select(
        "x", sentence_case("x").alias("s"), fold_accents("x").alias("f"), slug_column("x").alias("g")
    ).collect()
    again = spark.createDataFrame([(r.s,) for r in rows], "x string").select(sentence_case("x")).collect()
    for r, a in zip(rows, again):
        assert a[0] == r.s
        assert len(r.s) == len(r.x) and r.s.lower() == r.x.lower()
        assert len(r.f) == len(r.x) and r.f.isascii() == all(c.isascii() for c in r.f)
        assert r.g == slug(r.x)
