"""A hand-worked case covering all four cardinalities, each fallback step and both fan-outs."""

from __future__ import annotations

import collections

import pytest

import builders
from codebridge.plans import classification, crosswalk, intensity

WIDE = [
    ("B", "05", "050"), ("C", "10", "101"), ("C", "10", "101"), ("C", "15", "154"), ("C", "19", "193"),
    ("C", "21", "211"), ("C", "25", "252"), ("C", "26", "262"), ("C", "30", "304"), ("C", "31", "310"),
    ("C", "32", "321"),
]
LONG = ["C", "10", "10.1", "25.2", "30.4", "85"]
SCNT = [("10 + 11*", "1000"), ("85*", "8591"), ("85*", "8592"), ("304", "3000")]
ISIC = [
    ("C", "C"), (None, "99"), ("10", "10"), ("21", "21"), ("26", "26"), ("19", "19.1"), ("19", "19.2"),
    ("251", "25.2"), ("252", "25.2"), ("303", "30.4"), ("321", "32.1"), ("321", "32.9"), ("329", "32.9"),
]
OCDE = [
    ("21", "Alta"), ("26", "Alta"), ("303", "Alta"), ("582", "Alta"), ("252", "Média Alta"), ("321", "Média"),
    ("329", "Média"), ("10", "Média Baixa"), ("19", "Média Baixa"), ("251", "Média Baixa"),
]


@pytest.fixture(scope="module")
def tables(spark):
    pairs = classification.isic_cnae_pairs(builders.isic_sheet(spark, ISIC))
    graded = intensity.isic_intensity_cardinality(builders.ocde(spark, OCDE), pairs)
    rules = intensity.intensity_rule_table(builders.wide(spark, WIDE), graded)
    spine = classification.cnae_spine(builders.long(spark, LONG))
    scnt = classification.scnt_code_rows(builders.scnt_sheet(spark, SCNT))
    vertical = crosswalk.vertical_crosswalk(spine, scnt, pairs, rules)
    return {"graded": graded, "rules": rules, "vertical": vertical}


def bag(df, *cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_intensity_cardinality(tables):
    expected = [
        ("10", "Média Baixa", "10", 1, 1, "1:1"),
        ("19", "Média Baixa", "191", 1, 2, "1:n"),
        ("19", "Média Baixa", "192", 1, 2, "1:n"),
        ("21", "Alta", "21", 1, 1, "1:1"),
        ("251", "Média Baixa", "252", 2, 1, "n:1"),
        ("252", "Média Alta", "252", 2, 1, "n:1"),
        ("26", "Alta", "26", 1, 1, "1:1"),
        ("303", "Alta", "304", 1, 1, "1:1"),
        ("321", "Média", "321", 1, 2, "1:n"),
        ("321", "Média", "329", 2, 2, "n:n"),
        ("329", "Média", "329", 2, 1, "n:1"),
        ("582", "Alta", None, 1, 1, "1:1"),
    ]
    got = bag(tables["graded"], "isic", "ocde_class", "cnae", "n_isic_por_cnae", "n_cnae_por_isic", "cardinalidade")
    assert got == collections.Counter(expected)
    status = {(r.isic, r.cnae): r.status for r in tables["graded"].collect()}
    assert status[("10", "10")] == "típica" and status[("19", "191")] == "não típica"


def test_intensity_cardinality_is_ordered_by_isic(tables):
    codes = [r.isic for r in tables["graded"].collect()]
    assert codes == sorted(codes)


def test_rule_table(tables):
    expected = [
        ("101", None, "Média Baixa", None, "Média Baixa"),
        ("154", None, None, "Média", "Média"),
        ("193", None, None, "Média Alta", "Média Alta"),
        ("211", None, "Alta", None, "Alta"),
        ("252", "Média Alta", None, None, "Média Alta"),
        ("252", "Média Baixa", None, None, "Média Baixa"),
        ("262", None, "Alta", None, "Alta"),
        ("304", "Alta", None, None, "Alta"),
        ("310", None, None, None, None),
        ("321", "Média", None, None, "Média"),
    ]
    got = bag(tables["rules"], "cnae_grupo", "regra_tipica_grupo", "regra_tipica_divisao", "regra_atipica", "ocde_class")
    assert got == collections.Counter(expected)


def test_rule_table_aliases(tables):
    aliases = {r.cnae_grupo: (r.alias_1, r.alias_2) for r in tables["rules"].collect()}
    assert aliases["304"] == ("Fabricação de aeronaves", None)
    assert aliases["262"] == ("Complexo eletrônico", "Material de escritório e informática")
    assert aliases["101"] == ("Fab. bens alimentícios, bebida e fumo", None)


def test_vertical_crosswalk(tables):
    expected = [
        ("", None, None, None),
        ("10", "1000", "10", None),
        ("101", None, None, "Média Baixa"),
        ("252", None, "251", "Média Alta"),
        ("252", None, "251", "Média Baixa"),
        ("252", None, "252", "Média Alta"),
        ("252", None, "252", "Média Baixa"),
        ("304", "3000", "303", "Alta"),
        ("85", "8591", None, None),
        ("85", "8592", None, None),
    ]
    assert bag(tables["vertical"], "cnae", "scnt_ativ", "isic", "ocde_class") == collections.Counter(expected)


def test_split_codes_carry_the_note(tables):
    notes = {r.scnt_ativ: r.scnt_ativ_obs for r in tables["vertical"].collect() if r.scnt_ativ}
    assert notes["8591"].startswith("Cnae está decomposta") and notes["1000"] == ""
