"""Record queries and checks against results worked out by hand, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

import builders
from codebridge.plans import classification, establishments, trade
from codebridge.sources.tables import SCHEMAS

DAY = datetime(2025, 1, 1)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def registry(spark, *codes, secondary=None):
    """One record for each main code."""
    rows = [(i, code, secondary, "SP", "3550308", None, "ATIVA", DAY, DAY, DAY) for i, code in enumerate(codes)]
    return spark.createDataFrame(rows, SCHEMAS["establishments"])


@pytest.fixture(scope="module")
def subclasses(spark):
    return spark.createDataFrame([("1011201",)], "cnae_subclasse string")


@pytest.fixture(scope="module")
def products(spark):
    rows = [("01012100", "3030"), ("02020000", "3091"), ("03030000", "2100"), ("04040000", "9900"), ("05050000", None)]
    return spark.createDataFrame([(ncm, "x", isic) for ncm, isic in rows], "ncm string, ncm_descr string, isic string")


@pytest.fixture(scope="module")
def intensities(spark, products):
    return trade.product_intensity(products, builders.ocde(spark, [("303", "Alta"), ("30", "Média Baixa"), ("21", "Média")]))


@pytest.fixture(scope="module")
def flows(spark):
    # The first record is repeated and lost its leading zero; the last product is on no list.
    records = [("1012100", "EXP", 100), ("1012100", "EXP", 100), ("02020000", "EXP", 50), ("05050000", "IMP", 5), ("09090000", "IMP", 7)]
    rows = [(2024, 1, ncm, "10", "105", "SP", "01", "0817600", flow, 1, 10, value, DAY) for ncm, flow, value in records]
    return spark.createDataFrame(rows, SCHEMAS["trade_flows"])


def test_product_intensity_takes_the_group_then_the_division(intensities):
    assert bag(intensities.select("ncm", "ocde_class")) == Counter(
        [("01012100", "Alta"), ("02020000", "Média Baixa"), ("03030000", "Média"), ("04040000", None), ("05050000", None)]
    )


def test_trade_totals_count_repeats_once(flows, products, intensities):
    totals = trade.trade_intensity_totals(flows, intensities)
    assert bag(totals) == Counter(
        [(2024, "EXP", "Alta", 100, 10, 1), (2024, "EXP", "Média Baixa", 50, 10, 1), (2024, "IMP", None, 12, 20, 2)]
    )
    partners = trade.trade_intensity_by_partner(flows, intensities)
    assert bag(partners) == Counter([("105", "EXP", "Alta", 100, 1), ("105", "EXP", "Média Baixa", 50, 1), ("105", "IMP", None, 12, 2)])
    divisions = trade.trade_by_isic_division(flows, trade.product_classes(products))
    assert bag(divisions) == Counter([(2024, "EXP", "30", 150, 2), (2024, "IMP", None, 12, 2)])


def test_every_trade_record_gets_its_isic_class(flows, products):
    rows = trade.trade_isic_class(flows, trade.product_list(products)).select("ncm", "isic")
    assert bag(rows) == Counter({("01012100", "3030"): 2, ("02020000", "3091"): 1, ("05050000", None): 1, ("09090000", None): 1})


def test_unmapped_products_say_why(flows, products):
    found = trade.trade_unmapped_products(flows, trade.product_usability(products))
    assert bag(found) == Counter([("05050000", "no_isic", 1, 5), ("09090000", "unknown", 1, 7)])


def test_main_codes_fail_for_the_first_reason_that_applies(spark, subclasses):
    records = registry(spark, "1011-2/01", None, "", "S/N", "10112", "9999999")
    reasons = {r.cnae_fiscal: r.reason for r in establishments.main_code_reason(records, subclasses).collect()}
    assert reasons == {"1011-2/01": None, None: "missing", "": "missing", "S/N": "missing", "10112": "malformed", "9999999": "unknown"}
    known = establishments.code_digits(registry(spark, "1011-2/01", "10112"), subclasses).select("cnae", "known")
    assert bag(known) == Counter([("1011201", True), ("10112", False)])


def test_secondary_codes_fail_one_by_one(spark, subclasses):
    records = registry(spark, "1011201", secondary="1011-2/01, 10112,9999999")
    reasons = {r.cnae: r.reason for r in establishments.secondary_code_reason(records, subclasses).collect()}
    assert reasons == {"1011-2/01": None, "10112": "malformed", "9999999": "unknown"}


def test_frequent_codes(spark):
    records = registry(spark, "1011-2/01", "1011201", "2512300", "25")
    assert bag(establishments.top_activity_codes(records)) == Counter([(1, "1011201", 2), (2, "2512300", 1)])
    assert bag(establishments.hot_code_share(records, min_share=0.5)) == Counter([("1011201", 0.5)])


def test_activity_comes_from_the_most_specific_level_listed(spark):
    listed = [("10", "1000", None), ("1011", "1011", None), ("85", "8591", "both"), ("85", "8592", "both")]
    sheet = spark.createDataFrame(listed, "cnae string, scnt_ativ string, scnt_ativ_obs string")
    records = establishments.with_clean_code(registry(spark, "1011201", "1099101", "8511200", "9900000"))
    found = establishments.attach_scnt_activity(records, sheet).select("cnae", "scnt_level", "scnt_ativ")
    assert bag(found) == Counter(
        [("1011201", "classe", "1011"), ("1099101", "divisao", "1000"), ("8511200", "divisao", "8591"),
         ("8511200", "divisao", "8592"), ("9900000", None, None)]
    )


def test_isic_pairs_and_missions_match_whole_codes(spark):
    records = establishments.with_clean_code(registry(spark, "1011-2/01", "1011301"))
    pairs = spark.createDataFrame([("10112", "1010", "x"), ("1011", "1011", "y")], "cnae string, isic string, isic_descr string")
    assert bag(establishments.attach_isic(records, pairs).select("est_id", "isic")) == Counter([(0, "1010"), (1, None)])
    missions = spark.createDataFrame([("1011201", "1"), ("1011201", "2")], "cnae_subclasse string, missao string")
    assert bag(establishments.attach_missions(records, missions).select("est_id", "missao")) == Counter([(0, "1"), (0, "2"), (1, None)])


def test_intensity_of_all_activities(spark):
    rules = spark.createDataFrame([("101", "Alta"), ("251", "Média")], "cnae_grupo string, ocde_class string")
    found = establishments.secondary_intensity(registry(spark, "1011201", secondary="2512300, 9900000"), rules)
    assert bag(found) == Counter(
        [(0, "main", "1011201", "Alta"), (0, "secondary", "2512300", "Média"), (0, "secondary", "9900000", None)]
    )


def test_activity_sheet_rows_lacking_a_part(spark):
    sheet = builders.scnt_sheet(spark, [(None, "1000"), ("10", None), ("11", "1100")])
    assert bag(classification.scnt_row_check(sheet).select("_row", "reason")) == Counter([(4, "no_codes"), (5, "no_activity")])


def test_hierarchy_levels_extend_their_parent(spark):
    wide = builders.wide(spark, [("C", "10", "101"), ("C", "11", "201"), ("B", "05", "050"), ("D", "05", "051")])
    found = classification.hierarchy_prefix_check(wide).select("cnae_grupo", "reason")
    assert bag(found) == Counter([("101", None), ("201", "grupo"), ("050", "secao"), ("051", "secao")])
