"""Scores of municipalities and activity groups against a plain recomputation."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from fractions import Fraction

import pytest

import builders
from codebridge import jobs
from codebridge.plans import complexity
from codebridge.plans.derived import Built
from codebridge.sources.tables import SCHEMAS

DAY = datetime(2025, 1, 1)


def registry(spark, *rows):
    """Current establishments from (municipality, code, status)."""
    full = [(i, code, None, "SP", town, None, status, DAY, DAY, DAY) for i, (town, code, status) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["establishments"])


def plain_scores(pairs, rounds=20):
    """``pairs`` has a (municipality, group) for each establishment."""
    both, towns, groups = Counter(pairs), Counter(t for t, _ in pairs), Counter(g for _, g in pairs)
    links = [(t, g) for (t, g), n in both.items() if Fraction(n, towns[t]) >= Fraction(groups[g], len(pairs))]
    town, group = dict.fromkeys(towns, 1.0), dict.fromkeys(groups, 1.0)
    for _ in range(rounds):
        new_town, inverse = dict.fromkeys(towns, 0.0), dict.fromkeys(groups, 0.0)
        for t, g in links:
            new_town[t] += group[g]
            inverse[g] += 1 / town[t]
        new_group = {g: 1 / v for g, v in inverse.items()}
        town, group = ({k: v * len(new) / sum(new.values()) for k, v in new.items()} for new in (new_town, new_group))
    n_town, n_group = Counter(t for t, _ in links), Counter(g for _, g in links)
    return {("municipio", t): (n_town[t], s) for t, s in town.items()} | {("grupo", g): (n_group[g], s) for g, s in group.items()}


def as_dict(df):
    rows = df.collect()
    found = {(r["kind"], r["code"]): (r["n_links"], r["score"]) for r in rows}
    assert len(found) == len(rows)
    return found


def same(found, expected):
    assert found.keys() == expected.keys()
    for key, (n, score) in expected.items():
        assert found[key] == (n, pytest.approx(score, rel=1e-9)), key


def test_equal_shares_count_as_specialisation(spark):
    wide = builders.wide(spark, [("C", "10", "101"), ("C", "10", "102"), ("C", "20", "201")])
    # Town a has each group at exactly the country's share; the code 999 is unknown and "10" has no group.
    towns = [("a", "101"), ("a", "102"), ("a", "102"), ("b", "101"), ("b", "102"), ("b", "102"), ("c", "201")]
    rows = [(t, f"{g}1-2", "ATIVA") for t, g in towns if t != "c"] + [("c", "2011", "ATIVA"), ("c", "9991", "ATIVA"), ("c", "10", "ATIVA"), ("d", "1011", "BAIXADA"), ("c", None, "ATIVA")]
    found = as_dict(complexity.municipality_complexity(registry(spark, *rows), wide))
    same(found, plain_scores(towns))
    assert found["municipio", "a"][0] == 2


def test_whole_registry(spark, odd):
    b = Built(spark, odd)
    known = {r[0].strip() for r in b.t.cnae_wide.select("cnae_grupo").collect()}
    current = b.current.where("situacao = 'ATIVA' AND cnae_fiscal IS NOT NULL").select("municipio", "cnae_fiscal").collect()
    pairs = [(town, "".join(c for c in code if c in "0123456789")[:3]) for town, code in current]
    same(as_dict(jobs.municipality_complexity(spark, odd)), plain_scores([p for p in pairs if p[1] in known]))


def test_no_active_establishments(spark):
    wide = builders.wide(spark, [("C", "10", "101")])
    assert complexity.municipality_complexity(registry(spark, ("a", "1011", "BAIXADA")), wide).count() == 0
