"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from codebridge import jobs

# Jobs that join the large registry or trade tables with code tables: the
# large side must stream through hash joins, never be shuffled for a lookup.
LOOKUP_JOBS = [
    "establishment_intensity",
    "establishment_isic",
    "establishment_scnt_activity",
    "establishment_crosswalk",
    "establishment_code_digits",
    "code_row_counts",
    "trade_isic_class",
    "trade_intensity_totals",
    "trade_by_isic_division",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LOOKUP_JOBS)
def test_lookups_broadcast_the_code_tables(spark, smallest, name):
    plan = plan_of(getattr(jobs, name)(spark, smallest))
    assert "SortMergeJoin" not in plan
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["establishment_crosswalk", "vertical_crosswalk", "trade_intensity_totals", "code_row_counts", "hot_code_share"])
def test_no_python_in_the_plan(spark, smallest, name):
    plan = plan_of(getattr(jobs, name)(spark, smallest))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_the_columns_used(spark, smallest):
    plan = plan_of(jobs.code_row_counts(spark, smallest))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("uf" not in line and "municipio" not in line for line in read_schema)


def test_counts_aggregate_before_the_shuffle(spark, smallest):
    plan = plan_of(jobs.hot_code_share(spark, smallest))
    assert plan.count("HashAggregate") >= 2
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["establishments_by_intensity", "openings_by_year_intensity", "scnt_activity_counts"])
def test_establishment_counts_need_no_distinct_aggregate(spark, smallest, name):
    plan = plan_of(getattr(jobs, name)(spark, smallest))
    assert "count(distinct" not in plan.lower()
    assert "SortMergeJoin" not in plan
