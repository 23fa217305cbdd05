"""Establishments over time against results worked out by hand, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import builders
from codebridge.operators.state import with_next
from codebridge.plans import proximity
from codebridge.sources.tables import SCHEMAS

START = datetime(2025, 1, 10)


def registry(spark, *changes):
    """Records from (id, day after the start, status, main code, secondary codes)."""
    rows = [
        (est, code, secondary, "SP", "3550308", None, status, START, START + timedelta(days=day), START)
        for est, day, status, code, secondary in changes
    ]
    return spark.createDataFrame(rows, SCHEMAS["establishments"])


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def classes(spark):
    rows = [("101", "Alta"), ("101", "Média"), ("101", "Alta"), ("202", None)]
    return spark.createDataFrame(rows, "cnae_grupo string, ocde_class string")


def test_a_busy_key_is_split_over_tasks(spark):
    """One id holds nearly all rows; each is followed by the next, also across the ends of tasks."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 1000 == 0, F.col("id")).otherwise(7).alias("key"), F.col("id").alias("at"))
    with_ranges = with_next(rows.repartition(4), "key", "at", "next")
    found = dict(with_ranges.where("key = 7").select("at", "next").collect())
    busy = sorted(i for i in range(20_000) if i % 1000)
    assert found == dict(zip(busy, [*busy[1:], None]))
    assert with_ranges.where("key <> 7 AND next IS NULL").count() == 20


def test_groups_held_together(spark):
    wide = builders.wide(spark, [("C", "10", "101"), ("C", "10", "102"), ("C", "20", "201")])
    records = registry(
        spark,
        (1, 0, "ATIVA", "1011-2/01", "102, 1021,1013,555,1"), (2, 0, "BAIXADA", "101", "20.1"), (3, 0, "ATIVA", "101", None), (4, 0, "ATIVA", None, "201,102,101"),
    )
    assert bag(proximity.activity_group_proximity(records, wide)) == Counter([("101", "102", 2, 4, 2, 0.5), ("101", "201", 2, 4, 2, 0.5), ("102", "201", 1, 2, 2, 0.5)])


def test_long_lists_count_in_full(spark):
    groups = [f"{n:03}" for n in range(100, 300)]
    wide = builders.wide(spark, [("C", g[:2], g) for g in groups])
    records = registry(spark, (1, 0, "ATIVA", None, ",".join(groups * 2)))
    assert proximity.activity_group_proximity(records, wide).count() == 200 * 199 // 2
