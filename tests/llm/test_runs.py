"""Repeated stretches of words against a search of every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from codebridge.llm import repeated_runs


def _every_run(words, least_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_length, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _words(draw: random.Random) -> list[int]:
    """Few kinds of words, often with a stretch that repeats, and sometimes one odd word within."""
    n = draw.randint(0, 60)
    words = draw.choices(range(draw.randint(1, 3)), k=n)
    for _ in range(draw.randint(0, 2) if n else 0):
        start = draw.randrange(n)
        period = draw.randint(1, max(1, (n - start) // 2))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    if n and draw.random() < 0.5:
        words[draw.randrange(n)] = 9
    return words


@pytest.mark.parametrize("least_length", [2, 5, 12, 20])
def test_runs_equal_a_full_search(least_length):
    draw = random.Random(least_length)
    for _ in range(1500):
        words = _words(draw)
        found = repeated_runs.find_runs(np.array(words, np.int64), least_length)
        assert list(map(tuple, found.tolist())) == _every_run(words, least_length), words


def test_texts_collapse_to_their_first_periods(spark):
    draw = random.Random(1)
    texts = [" ".join(map(str, _words(draw))) for _ in range(60)]
    odd = [None, "", " \n ", "a " * 400_000, "x\ty\n" * 6 + " z", "a b c d e f g h i j k l"]
    rows = list(enumerate(texts + odd + texts[:5]))
    docs = spark.createDataFrame([(i + (1 << 60), t, 1, "x") for i, t in rows] + [(None, "b " * 12, 1, "x")], "doc_id long, text string, runs int, start string")
    found = {r["doc_id"]: r for r in repeated_runs.collapse_runs(docs).collect()}
    assert len(found) == len(rows) + 1
    assert found[None]["collapsed"] == "b"
    for i, text in rows:
        words, r = (text or "").encode().split(), found[i + (1 << 60)]
        runs = _every_run(words, 12) if len(words) < 1000 else [(0, 400_000, 1)]
        assert [tuple(x) for x in r["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_runs.collapse_runs(docs).collect() == []
    with pytest.raises(ValueError, match="least_length"):
        repeated_runs.collapse_runs(docs, least_length=1)
