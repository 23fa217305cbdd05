"""Balanced trade, price indices and the statistics table, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

import builders
from codebridge.plans import statistics
from codebridge.sources.tables import SCHEMAS

DAY = datetime(2025, 1, 1)


def flows(spark, *records):
    """Records from (year, product, state, kilograms, value)."""
    rows = [(year, 1, ncm, "10", "105", uf, "01", "0817600", "EXP", 1, kg, value, DAY) for year, ncm, uf, kg, value in records]
    return spark.createDataFrame(rows, SCHEMAS["trade_flows"])


def registry(spark, *rows):
    """Current establishments from (code, state, municipality, status)."""
    full = [(i, code, None, uf, town, None, status, DAY, DAY, DAY) for i, (code, uf, town, status) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["establishments"])


def test_statistics_at_every_level(spark):
    wide = builders.wide(spark, [("C", "10", "101"), ("C", "10", "102"), ("D", "10", "103")])
    current = registry(
        spark, ("1010-1/01", "SP", "1", "ATIVA"), ("101", "SP", "2", "ATIVA"), ("99", "RJ", "3", "ATIVA"), (None, "RJ", "3", "ATIVA"), ("1010101", "SP", "1", "BAIXADA")
    )
    table = statistics.establishment_statistics(current, wide)
    found = Counter({tuple(r)[:4]: r["n_active"] for r in table.collect()})
    assert {k[2:]: n for k, n in found.items() if k[0] == "pais"} == {
        ("total", None): 4, ("secao", "C"): 2, ("secao", "D"): 2, ("divisao", "10"): 2, ("grupo", "101"): 2, ("classe", "1010"): 1, ("subclasse", "1010101"): 1,
    }
    assert {k[1]: n for k, n in found.items() if k[0] == "uf" and k[2] == "total"} == {"SP": 2, "RJ": 2}
    assert {k[1]: n for k, n in found.items() if k[0] == "municipio" and k[3] == "101"} == {"1": 1, "2": 1}
