"""Vector operators against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from codebridge.llm import embedding_duplicates, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, node string"


def _rows(n: int = 300, dims: int = 16) -> list[tuple]:
    """Random vectors, near copies, exact copies, and rows that take no part."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(n, dims))
    base[n // 2 :] = base[: n - n // 2] + rng.normal(size=(n - n // 2, dims)) * rng.uniform(0, 0.5, (n - n // 2, 1))
    base[: n // 10] = base[0]
    rows = [(i, v.astype(np.float32).tolist(), "x") for i, v in enumerate(base)]
    odd = [None, [0.0] * dims, [float("nan")] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1), [float("inf")] * dims, [1.0, 2.0], []]
    return rows + [(n + i, v, None) for i, v in enumerate(odd)]


def _cosines(rows: list[tuple], n: int = 300) -> np.ndarray:
    x = np.array([r[1] for r in rows[:n]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_nearest_equals_brute_force(spark, block_rows):
    rows = _rows()
    cosines = _cosines(rows).round(12)
    found = nearest_vectors.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", k=5, block_rows=block_rows).collect()
    for query in range(0, 300, 20):
        others = [i for i in range(300) if i != query]
        want = sorted(others, key=lambda i: (-cosines[query, i], i))[:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert [g[1] for g in got] == want
        assert np.allclose([g[2] for g in got], cosines[query, want])
    assert {r["query_id"] for r in found} == set(range(0, 300, 20))


def test_nearest_with_few_or_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [1.0, 1.0], None), (1, [1.0, 1.0], None)], SCHEMA)
    assert [(r["query_id"], r["vec_id"]) for r in nearest_vectors.nearest(few, "vec_id = 0").collect()] == [(0, 1)]
    assert nearest_vectors.nearest(few.where("false"), "vec_id = 0").collect() == []


@pytest.mark.parametrize("block_rows", [8192, 2])
def test_vectors_that_share_an_id(spark, block_rows):
    rows = [(0, [1.0, 0.0], None), (0, [0.0, 1.0], None), (1, [1.0, 0.1], None), (1, [0.1, 1.0], None), (1, [0.1, 1.0], "again"), (2, [-1.0, -1.0], None)]
    found = nearest_vectors.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id = 0", k=2, block_rows=block_rows).collect()
    answers = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        answers.setdefault(r["query_hash"], []).append((r["query_id"], r["rank"], r["vec_id"], round(r["score"], 3)))
    assert list(answers.values()) == [[(0, 1, 1, 0.995), (0, 2, 1, 0.1)]] * 2


@pytest.mark.parametrize("tile_rows", [8192, 16])
def test_linked_vectors_equal_brute_force(spark, tile_rows):
    rows = _rows()
    close = _cosines(rows) >= 0.95
    component = np.arange(300)
    for _ in range(300):
        component = np.array([component[close[i]].min() for i in range(300)])
    found = embedding_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.95, tile_rows).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found}
    want = {i: (close[i].sum() - 1, component[i], component[i] == i) for i in range(300)}
    assert len(found) == len(rows)
    assert got == want | {i: (0, i, True) for i in range(300, len(rows))}


def test_linked_vectors_of_an_empty_table(spark):
    assert embedding_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_links_at_the_limit_count_for_both_vectors(spark):
    """Made-up pairs of 64 dimensions with cosines just above the limit, where many meet at one home only."""
    rng = np.random.default_rng(3)
    first, other = (rng.normal(size=(4000, 64)) for _ in range(2))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.9501, 0.96, (4000, 1))
    second = cosine * first + np.sqrt(1 - cosine**2) * other
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    found = embedding_duplicates.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    assert all(links[i] == links[i + 4000] and links[i][0] == 1 or links[i][0] == links[i + 4000][0] == 0 for i in range(4000))
    assert sum(links[i][0] for i in range(4000)) >= 0.995 * 4000
