"""Edge cases of the column functions and operators, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import builders
from codebridge.functions import (
    clean_cell,
    digits_only,
    first_match,
    fold_accents,
    sentence_case,
    slug,
    slug_column,
    unicode_trim,
)
from codebridge.operators import (
    CNAE_LEVELS,
    body_rows,
    explode_code_list,
    flag_codes,
    lookup_join,
    with_exact_levels,
    with_prefix_levels,
)
from codebridge.plans import classification, establishments, intensity
from codebridge.plans.classification import PLUS_SEPARATOR


def values(df, col=0):
    """The values of one column, by name or position."""
    index = col if isinstance(col, int) else df.columns.index(col)
    return [r[index] for r in df.collect()]


def one_col(spark, items, name="x"):
    return spark.createDataFrame([(v,) for v in items], f"{name} string")


def test_slug_of_headers():
    assert slug("Descr. Ativ. Divulgação (*)") == "descr_ativ_divulgacao"
    assert slug("Resumo CNAE 2.0 (ativ. divisão 2dig)") == "resumo_cnae_2_0_ativ_divisao_2dig"
    assert slug("  Seção ISIC Rev. 4.1 ") == "secao_isic_rev_4_1"


def test_slug_column_matches_slug(spark):
    headers = ["Descr. Ativ. Divulgação (*)", "Ativ. Divulg.", "__Açúcar__ (kg)"]
    df = one_col(spark, headers)
    assert values(df.select(slug_column("x")), 0) == [slug(h) for h in headers]


def test_digits_only(spark):
    df = one_col(spark, ["10.11-2", "C", None, "1011-2/01", " 4780000 "])
    assert values(df.select(digits_only("x")), 0) == ["10112", "", None, "1011201", "4780000"]


def test_sentence_case(spark):
    df = one_col(spark, [
        "ÓLEOS DE MILHO",
        "ÓLEOS NÃO ESPECIFICADOS ANTERIORMENTE. ESCOVAS E REPARAÇÃO",
        "A! B? C.D",
        "TEXTO\t(PARÊNTESE)",
        "FIM. INÍCIO",
        None,
        "",
    ])
    assert values(df.select(sentence_case("x")), 0) == [
        "Óleos de milho",
        "Óleos não especificados anteriormente. Escovas e reparação",
        "A! B? C.d",
        "Texto\t(parêntese)",
        "Fim. Início",
        None,
        "",
    ]


def test_trim_covers_tabs_and_no_break_spaces(spark):
    df = one_col(spark, ["\t a  ", " ", None, "a b"])
    assert values(df.select(unicode_trim("x")), 0) == ["a", "", None, "a b"]
    assert values(df.select(clean_cell("x")), 0) == ["a", None, None, "a b"]


def test_fold_accents_keeps_length_and_case(spark):
    df = one_col(spark, ["AÇÚCAR e pão", "ÓTICA", None])
    assert values(df.select(fold_accents("x")), 0) == ["ACUCAR e pao", "OTICA", None]


def test_code_list_expansion(spark):
    df = one_col(spark, ["10 + 11*", None, "06 + 07 +  08*", "1 + + 2"], "cnae")
    out = values(explode_code_list(df, "cnae", PLUS_SEPARATOR, drop_chars="*"), "cnae")
    assert out == ["10", "11", None, "06", "07", "08", "1", "", "2"]


def test_split_code_note(spark):
    df = one_col(spark, ["85", "851", None], "cnae").withColumn("obs", flag_codes("cnae", ("85",), "nota"))
    assert values(df, "obs") == ["nota", "", ""]


def test_exact_and_prefix_levels(spark):
    df = one_col(spark, ["101", "10112", "1"], "cnae")
    exact = [tuple(r) for r in with_exact_levels(df, "cnae", CNAE_LEVELS).drop("cnae").collect()]
    prefix = [tuple(r) for r in with_prefix_levels(df, "cnae", CNAE_LEVELS).drop("cnae").collect()]
    assert exact == [(None, "101", None), (None, None, None), (None, None, None)]
    assert prefix == [("10", "101", None), ("10", "101", "1011"), (None, None, None)]


def test_section_rows_dropped_but_lower_case_kept(spark):
    sheet = builders.isic_sheet(spark, [("C", "C"), (None, "10"), ("c", "10"), ("10", "10")])
    assert sorted(values(classification.isic_cnae_pairs(sheet), "isic")) == ["10", "c"]


def test_rule_codes_compare_as_text(spark):
    df = spark.createDataFrame([("020", "201"), ("C", "C01"), ("20", "201")], "cnae_divisao string, cnae_grupo string")
    out = values(df.select(first_match(intensity.IMPUTED_CLASS_RULES)), 0)
    assert out == [None, None, "Média Alta"]


def test_first_rule_wins_for_group_304(spark):
    groups = spark.createDataFrame([("30", "304", "x")], "cnae_divisao string, cnae_grupo string, cnae_grupo_descr string")
    assert values(intensity.manufacturing_sector_alias(groups), "alias_1") == ["Fabricação de aeronaves"]


def test_extractive_rule_needs_unpadded_division(spark):
    groups = spark.createDataFrame([("05", "051", "x"), ("5", "051", "x")], "cnae_divisao string, cnae_grupo string, cnae_grupo_descr string")
    assert values(intensity.manufacturing_sector_alias(groups), "alias_1") == [None, "Indústria Extrativista"]


def test_fallback_order(spark):
    """Group lookup wins over the division lookup, which wins over imputation."""
    wide = builders.wide(spark, [("C", "20", "201"), ("C", "20", "202")])
    graded = spark.createDataFrame(
        [("x", "Alta", "201", 1, 1, "1:1", "típica"), ("y", "Média", "20", 1, 1, "1:1", "típica")],
        "isic string, ocde_class string, cnae string, n_isic_por_cnae long, n_cnae_por_isic long, cardinalidade string, status string",
    )
    rules = intensity.intensity_rule_table(wide, graded)
    got = {r.cnae_grupo: (r.regra_tipica_grupo, r.regra_tipica_divisao, r.regra_atipica, r.ocde_class) for r in rules.collect()}
    assert got["201"] == ("Alta", "Média", "Média Alta", "Alta")
    assert got["202"] == (None, "Média", "Média Alta", "Média")


def test_null_keys_match_in_lookups(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, "n"), ("a", "x")], "k string, w string")
    assert sorted((tuple(r) for r in lookup_join(left, right, "k").collect()), key=str) == [("a", 2, "x"), (None, 1, "n")]
    strict = lookup_join(left, right, "k", null_safe=False).collect()
    assert sorted((r.v, r.w) for r in strict) == [(1, None), (2, "x")]


def test_lookup_join_on_one_source(spark):
    """Both sides drawn from one table keep the left key."""
    df = spark.createDataFrame([("1", "10"), ("10", "x")], "a string, b string")
    joined = lookup_join(df, df.select(F.col("a").alias("k"), F.col("b").alias("c")), [("b", "k")])
    assert sorted(tuple(r) for r in joined.collect()) == [("1", "10", "x"), ("10", "x", None)]


def test_footer_rows_dropped_per_file(spark):
    rows = [("a", i, str(i)) for i in range(1, 9)] + [("b", i, str(i)) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "_file string, _row long, c1 string")
    kept = sorted((r._file, r._row) for r in body_rows(df, 3, 2).collect())
    assert kept == [("a", 4), ("a", 5), ("a", 6)]


def test_activity_sheet_needs_its_headers(spark):
    sheet = builders.scnt_sheet(spark, [("10", "1000")]).withColumn(
        "c2", F.when(F.col("_row") == 3, F.lit("Outra coluna")).otherwise(F.col("c2"))
    )
    with pytest.raises(ValueError, match="ativ_divulg"):
        classification.scnt_code_rows(sheet)


def test_sheet_files_each_need_a_header_without_repeats(spark):
    good = builders.scnt_sheet(spark, [("10", "1000")])
    cut = builders.scnt_sheet(spark, [("11", "1100")], file="b.xlsx").where("_row <> 3")
    with pytest.raises(ValueError, match="b.xlsx: expected header"):
        classification.scnt_code_rows(good.union(cut))
    twice = good.withColumn("c4", F.when(F.col("_row") == 3, F.col("c2")).otherwise(F.col("c4")))
    with pytest.raises(ValueError, match="same column name"):
        classification.scnt_code_rows(twice)


def test_fold_accents_beyond_portuguese(spark):
    row = spark.createDataFrame([("Škoda Ő ē Łódź ế ß",)], "x string").select(fold_accents("x")).first()
    assert row[0] == "Skoda O e Lodz e ß"


def test_header_slug_collision_fails(spark):
    from codebridge.operators.positional import assert_unique_slugs

    sheet = builders.scnt_sheet(spark, [("10", "1000")]).withColumn(
        "c2", F.when(F.col("_row") == 3, F.lit("Resumo CNAE 2.0 (ativ. divisão, 2dig)")).otherwise(F.col("c2"))
    )
    with pytest.raises(Exception, match="duplicate column name"):
        assert_unique_slugs(classification.sheet_header_slugs(sheet)).collect()


def test_current_state_prefers_latest_change_not_latest_arrival(spark):
    from datetime import datetime

    from codebridge.sources.tables import SCHEMAS

    t = datetime
    rows = [
        (1, "1011201", None, "SP", "3550308", None, "ATIVA", t(2000, 1, 1), t(2025, 5, 1), t(2025, 5, 1)),
        (1, "1011201", None, "SP", "3550308", None, "BAIXADA", t(2000, 1, 1), t(2025, 6, 1), t(2025, 6, 2)),
        (1, "1011201", None, "SP", "3550308", None, "SUSPENSA", t(2000, 1, 1), t(2025, 4, 1), t(2025, 7, 1)),
        (1, "1011201", None, "SP", "3550308", None, "BAIXADA", t(2000, 1, 1), t(2025, 6, 1), t(2025, 6, 2)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["establishments"])
    current = establishments.current_state(df).collect()
    assert len(current) == 1 and current[0].situacao == "BAIXADA"


def test_scnt_match_prefers_most_specific_level(spark):
    scnt = classification.scnt_code_rows(builders.scnt_sheet(spark, [("10", "1000"), ("101", "1010"), ("1012", "1012")]))
    records = spark.createDataFrame([("1012301",), ("1013301",), ("1020000",), ("10",), ("",), (None,)], "cnae string")
    got = [(r.cnae, r.scnt_level, r.scnt_ativ) for r in establishments.attach_scnt_activity(records, scnt).collect()]
    assert sorted(got, key=str) == sorted(
        [("1012301", "classe", "1012"), ("1013301", "grupo", "1010"), ("1020000", "divisao", "1000"),
         ("10", "divisao", "1000"), ("", None, None), (None, None, None)],
        key=str,
    )


def test_sheet_files_with_different_column_orders(spark):
    first = builders.scnt_sheet(spark, [("10 + 11", "1000")], file="a.xlsx")
    # The second file lists the activity before the code list.
    swapped = builders.scnt_sheet(spark, [("20", "2000")], file="b.xlsx").select(
        "_file", "_row", F.col("c2").alias("c1"), F.col("c1").alias("c2"), "c3", "c4"
    )
    rows = classification.scnt_code_rows(first.unionByName(swapped))
    assert sorted((r.cnae, r.scnt_ativ) for r in rows.collect()) == [("10", "1000"), ("11", "1000"), ("20", "2000")]
