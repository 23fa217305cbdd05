"""Mappings between code systems against results worked out by hand, on codes made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

import builders
from codebridge.operators.components import connected_components
from codebridge.plans import classification, editions, labels, trade
from codebridge.sources.tables import SCHEMAS

PAIR = "cnae string, isic string, isic_descr string"
MAP = "ncm string, ncm_descr string, isic string"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def bridge(spark, *pairs):
    return editions.bridge_pairs(spark.createDataFrame([(*p, None) for p in pairs], SCHEMAS["cnae_bridge"]))


def flows(spark, *records):
    rows = [(2024, 1, ncm, "10", "105", "SP", "01", "0817600", flow, 1, 10, value, datetime(2025, 1, 1)) for ncm, flow, value in records]
    return spark.createDataFrame(rows, SCHEMAS["trade_flows"])


def test_a_long_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(f"{i:04}", f"{i + 1:04}") for i in range(300)] + [("x", "y"), ("y", "x"), ("z", None)], "a string, b string")
    found = bag(connected_components(links).select("component"))
    assert found == {("0000",): 301, ("x",): 2}


def test_code_families(spark):
    known = bridge(spark, ("10.11-2", "10.12-0"), ("10112", "10.11-2 "), ("10.12-0", "10.12-0"), ("20.20-2", "20.20-2"), ("", "30.30-3"))
    pairs = spark.createDataFrame([("10120", "1010", None), ("20202", "202", None), ("4040", "4040", None), ("50505", "1010", None), ("60606", "20202", None)], PAIR)
    first = ("10112", 6)
    assert bag(editions.comparable_code_families(known, pairs)) == Counter([
        ("cnae20", "10112", *first), ("cnae23", "10120", *first), ("cnae23", "10112", *first), ("cnae20", "10120", *first),
        ("isic", "1010", *first), ("cnae20", "50505", *first), ("cnae20", "20202", "20202", 2), ("cnae23", "20202", "20202", 2),
    ])


def test_bridged_classes_follow_the_bridge_and_not_the_code(spark):
    spine = classification.cnae_spine(builders.long(spark, ["10.11-2", "10.12-0", "10.13-9", "10.1"]))
    scnt = classification.scnt_code_rows(builders.scnt_sheet(spark, [("1011 + 10", "1001"), ("10", "1002"), ("101", "1003")]))
    pairs = spark.createDataFrame([("10112", "1010", None), ("10112", "1020", None), ("10139", "1030", None)], PAIR)
    # 10.12-0 continues the older 10.11-2; 10.13-9 is new, though a mapping lists its code.
    table = editions.bridged_crosswalk(spine, bridge(spark, ("10.11-2", "10.12-0"), ("10.99-9", "10.11-2")), scnt, pairs)
    assert bag(table) == Counter([
        ("10120", "10112", "1010", "1001"), ("10120", "10112", "1020", "1001"), ("10139", None, None, None),
        ("10112", "10999", None, "1001"), ("10112", "10999", None, "1002"),  # at the level of the division
    ])


def test_trade_split_over_activities_keeps_its_total(spark):
    products = spark.createDataFrame([("01012100", "x", "3030"), ("01012100", "y", "3040"), ("02020000", "x", "9900"), ("03030000", "x", None)], MAP)
    pairs = spark.createDataFrame([("30309", "3030", None), ("31", "3040", None), ("30317", "3040", None), (None, "9900", None)], PAIR)
    scnt = classification.scnt_code_rows(builders.scnt_sheet(spark, [("3030", "A"), ("303", "B"), ("30 + 31", "C")]))
    activities = trade.product_activities(products, pairs, scnt)
    records = flows(spark, ("1012100", "EXP", 100), ("1012100", "EXP", 100), ("01012100", "EXP", 50), ("02020000", "EXP", 7), ("03030000", "IMP", 5), ("09", "IMP", 1))
    assert bag(trade.trade_by_scnt_activity(records, activities)) == Counter(
        [(2024, "EXP", a, 50.0) for a in "ABC"] + [(2024, "EXP", None, 7.0), (2024, "IMP", None, 6.0)]
    )


@pytest.mark.parametrize(("ncm", "expected"), [
    ("01012199", (6, "2000", 3, 2)),  # the subheading votes; its neighbours are not asked
    ("01019999", (4, "1000", 5, 3)),
    ("01999999", (2, "1000", 6, 4)),
    ("02020299", (6, "3000", 2, 1)),  # a tie goes to the first code
    ("99999999", (None, None, 0, 0)),
])
def test_suggested_class_comes_from_the_nearest_products(spark, ncm, expected):
    known = [("01012100", "2000"), ("01012111", "2000"), ("01012122", "1000"), ("01013300", "1000"), ("01014400", "1000"), ("01020000", "1000")]
    rows = [(c, "x", isic) for c, isic in known + known[:2] + [("02020200", "3000"), ("02020211", "4000"), ("02020299", None)]]
    votes = trade.product_class_votes(spark.createDataFrame(rows, MAP))
    unmapped = spark.createDataFrame([(ncm, "unknown", 1, 10)], "ncm string, reason string, n_rows long, vl_fob_total long")
    assert tuple(trade.product_class_suggestions(unmapped, votes).first()) == (ncm, 10, *expected)


def test_suggested_isic_codes_have_the_most_similar_labels(spark):
    spine = spark.createDataFrame(
        [("11", "Fabricação de PÃO"), ("11", "Padaria"), ("12", "Pesca"), ("13", "de"), ("14", None), ("15", "Já ligado"), ("", "Pão")], "cnae string, cnae_descr string"
    )
    pairs = spark.createDataFrame([("15", "01", "pao, fabricacao"), ("15", "02", "De pão"), ("15", "03", "Padaria!"), ("15", "04", "padaria"), (None, "05", None)], PAIR)
    assert bag(labels.isic_label_suggestions(spine, pairs)) == Counter([("11", "03", 1.0), ("11", "04", 1.0), ("13", "02", 0.5)])
