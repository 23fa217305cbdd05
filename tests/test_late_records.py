"""Records that arrive late or out of order, and queries at a given date. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import UTC, date
from datetime import datetime as t

from codebridge.plans import establishments, trade
from codebridge.sources.tables import SCHEMAS
from codebridge.streaming import jobs as streams
from test_streaming import flow, stream_of, write_batches


def test_trade_totals_count_records_in_any_order(spark, tmp_path):
    """One record per batch, shuffled over a year, with repeats in later batches and a restart in the middle."""
    rows = [flow(2024 + i % 2, ("01012100", "02020000")[i % 3 == 0], i, t(2025, 1 + i % 12, 1 + i % 3)) for i in range(8)]
    rows += rows[:3]
    random.Random(0).shuffle(rows)
    products = spark.createDataFrame([("01012100", "Alta"), ("02020000", None)], "ncm string, ocde_class string")
    source, table, checkpoint = (f"{tmp_path}/{name}" for name in ("in", "table", "checkpoint"))
    for first, part in ((0, rows[:5]), (5, rows[5:])):
        write_batches(spark, source, [[r] for r in part], SCHEMAS["trade_flows"], first=first)
        streams.start_trade_totals(stream_of(spark, source, "trade_flows"), products, table, checkpoint).awaitTermination()
    got = {tuple(r) for r in streams.read_trade_totals(spark, table).collect()}
    every = spark.createDataFrame(rows, SCHEMAS["trade_flows"])
    assert got == {tuple(r) for r in trade.trade_intensity_totals(every, products).collect()}
    assert sum(r[5] for r in got) == 8


RULES = [("101", "Alta"), ("101", "Média"), ("251", "Alta"), ("999", None)]


def _records(spark, rows):
    full = [(i, code, listed, "SP", "1", None, state, t(2000, 1, 1), at, at) for i, code, listed, state, at in rows]
    return spark.createDataFrame(full, SCHEMAS["establishments"])


def test_intensity_as_of_ignores_later_changes(spark):
    rules = spark.createDataFrame(RULES, "cnae_grupo string, ocde_class string")
    last = t(2025, 12, 31, 23, 59, 59, tzinfo=UTC)
    rows = [
        (1, "10.11-2/01", None, "ATIVA", last), (1, "2512300", None, "BAIXADA", t(2026, 1, 1, tzinfo=UTC)),
        (2, "2512300", None, "ATIVA", t(2026, 2, 1, tzinfo=UTC)), (3, "99", None, "NULA", last), (4, None, None, "ATIVA", last),
        (5, "9990000", None, "ATIVA", last),
    ]
    found = establishments.intensity_as_of(_records(spark, rows), rules, date(2025, 12, 31)).collect()
    assert {(r["est_id"], r["situacao"], r["cnae_grupo"], r["ocde_class"]) for r in found} == {
        (1, "ATIVA", "101", "Alta"), (1, "ATIVA", "101", "Média"), (3, "NULA", None, None), (4, "ATIVA", None, None), (5, "ATIVA", "999", None),
    }
    assert len(found) == 5


def test_activity_mix_shares(spark):
    rules = spark.createDataFrame(RULES, "cnae_grupo string, ocde_class string")
    at = t(2025, 1, 1)
    rows = [
        (1, "1011201", "10.11-2/01, 2512300,2512300,9990000,0", "ATIVA", at), (2, None, None, "ATIVA", at),
        (3, "", "0,", "ATIVA", at), (4, None, "2512300", "ATIVA", at),
    ]
    found = establishments.activity_intensity_mix(_records(spark, rows), rules).collect()
    got = {(r["est_id"], r["ocde_class"]): (None if r["share"] is None else round(r["share"], 9), r["n_activities"]) for r in found}
    assert got == {
        (1, "Alta"): (0.5, 3), (1, "Média"): (round(0.5 / 3, 9), 3), (1, None): (round(1 / 3, 9), 3),
        (2, None): (None, 0), (3, None): (None, 0), (4, "Alta"): (1.0, 1),
    }


def test_trade_by_policy_mission(spark):
    day = t(2025, 1, 1)
    rows = [flow(2025, "1012100", 5, day), flow(2025, "1012100", 5, day), flow(2025, "01019999", 2, day), flow(2025, "02020000", 1, day), flow(2025, None, 4, day)]
    missions = spark.createDataFrame(
        [("0101", "M1"), ("0101", "M1"), ("0101", "M2"), ("0202", None), (None, "M3")], "sh4 string, missao string"
    )
    found = trade.trade_by_policy_mission(spark.createDataFrame(rows, SCHEMAS["trade_flows"]), missions).collect()
    assert {tuple(r) for r in found} == {(2025, "EXP", "M1", 7, 2), (2025, "EXP", "M2", 7, 2), (2025, "EXP", None, 5, 2)}
