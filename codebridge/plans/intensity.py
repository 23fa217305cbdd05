"""R&D-intensity classes for manufacturing groups.

The class of a group is decided by three candidates, in priority order:

1. the class of an ISIC code paired with the group itself;
2. the class of an ISIC code paired one-to-one with the group's division;
3. an imputation rule on the group or division code.

All three are published beside the result so a reader can audit it. The
rules below are plain data, folded into one ``CASE WHEN`` each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.rules import Rule, first_failed_check, first_match
from codebridge.functions.text import is_digits
from codebridge.operators.counts import one_to_one_status, with_cardinality
from codebridge.operators.joins import lookup_join, natural_lookup
from codebridge.plans.classification import manufacturing_groups
from codebridge.sources.tables import trimmed

D = "cnae_divisao"
G = "cnae_grupo"

# Sector reporting alias (alias_1) of manufacturing groups: first matching
# rule wins; codes are compared as text.
SECTOR_ALIAS_RULES = (
    Rule(D, ("21",), "Indústria farmacêutica"),
    Rule(D, ("26",), "Complexo eletrônico"),
    Rule(G, ("304",), "Fabricação de aeronaves"),
    Rule(D, ("29",), "Fab. veícs. automotores, reboqs. e carrocerias"),
    Rule(G, ("325",), "Fab. I&M uso médico e odontolog., arts. óticos"),
    Rule(D, ("28",), "Fab. M&E"),
    Rule(D, ("20",), "Fab. de químicos (exc. farmacêuticos)"),
    Rule(D, ("27",), "Fab. máqs., apars. e maters. elétricos"),
    Rule(G, ("255",), "Fab. equip. bélicos pesados, armas e munição"),
    Rule(G, ("303", "305", "309"), "Fab. de veícs. ferrov., militares e não espec."),
    Rule(D, ("22",), "Fab. prods. borracha e mat. plástico"),
    Rule(G, ("321", "322", "323", "324", "329"), "Fab. bens diversos (exc. I&M)"),
    Rule(D, ("23",), "Fab. prods. minerais não-metáls."),
    Rule(D, ("24",), "Metalurgia"),
    Rule(G, ("301",), "Fab. de embarcações"),
    Rule(D, ("33",), "Manutenç., reparaç., intalaç. de M&E"),
    Rule(D, ("13", "14", "15"), "Fab. têxteis, arts. vestuário, couro e calçados"),
    Rule(D, ("16", "17", "18", "31"), "Fab. prods. madeira, móveis, papel, celulose, impress."),
    Rule(D, ("10", "11", "12"), "Fab. bens alimentícios, bebida e fumo"),
    Rule(G, ("251", "252", "253", "254", "259"), "Fab. prods. de metal"),
    Rule(D, ("19",), "Fab. coque, prods, derivs. petróleo e biocombs."),
    Rule(D, ("5", "6", "7", "8", "9"), "Indústria Extrativista"),
)

# Information and communication equipment alias (alias_2).
ICT_ALIAS_RULES = (
    Rule(G, ("262", "263"), "Material de escritório e informática"),
    Rule(G, ("264",), "Equipamento de rádio, tv e comunicação"),
    Rule(G, ("265", "266", "267", "268"), "Instrumentos médicos, de ótica e precisão"),
)

# Imputed intensity class (regra_atipica) for groups no ISIC pairing decides.
IMPUTED_CLASS_RULES = (
    Rule(G, ("151", "152", "153"), "Média Baixa"),
    Rule(G, ("154",), "Média"),
    Rule(D, ("16",), "Média Baixa"),
    Rule(G, ("191", "192"), "Média Baixa"),
    Rule(G, ("193",), "Média Alta"),
    Rule(D, ("20",), "Média Alta"),
    Rule(D, ("22",), "Média"),
)

# The R&D-intensity classes, highest first.
INTENSITY_CLASSES = ("Alta", "Média Alta", "Média", "Média Baixa")
TYPICAL = "típica"


def intensity_sheet(ocde_sheet: DataFrame) -> DataFrame:
    """The intensity sheet read as text, cells trimmed and empty cells null."""
    return trimmed(ocde_sheet).select("isic", "ocde_class")


def isic_intensity_cardinality(ocde_sheet: DataFrame, pairs: DataFrame, ordered: bool = True) -> DataFrame:
    """Carry each intensity row to the CNAE codes paired with its ISIC code, and grade the pairs.

    Counts are rows of this result, so a repeated sheet row makes ``n:n``;
    an ISIC code with no pair keeps one row with a null CNAE code.
    """
    carried = lookup_join(intensity_sheet(ocde_sheet), pairs.select("isic", "cnae"), "isic", null_safe=True)
    graded = with_cardinality(carried, "isic", "cnae", "n_cnae_por_isic", "n_isic_por_cnae")
    result = graded.withColumn("status", one_to_one_status("cardinalidade", typical=TYPICAL)).select(
        "isic", "ocde_class", "cnae", "n_isic_por_cnae", "n_cnae_por_isic", "cardinalidade", "status"
    )
    return result.orderBy(F.asc_nulls_last("isic")) if ordered else result


def manufacturing_sector_alias(groups: DataFrame) -> DataFrame:
    return groups.withColumn("alias_1", first_match(SECTOR_ALIAS_RULES))


def manufacturing_ict_alias(groups: DataFrame) -> DataFrame:
    return groups.withColumn("alias_2", first_match(ICT_ALIAS_RULES))


def manufacturing_aliases(cnae_wide: DataFrame) -> DataFrame:
    """Distinct manufacturing groups with both reporting aliases."""
    groups = manufacturing_groups(cnae_wide)
    return groups.withColumns({"alias_1": first_match(SECTOR_ALIAS_RULES), "alias_2": first_match(ICT_ALIAS_RULES)})


def intensity_rule_table(cnae_wide: DataFrame, graded_pairs: DataFrame) -> DataFrame:
    """The intensity class of every manufacturing group with its three candidates and aliases.

    ``graded_pairs`` is the result of ``isic_intensity_cardinality``. A group
    with several ISIC matches keeps one row per match, so groups may repeat.
    """
    base = manufacturing_groups(cnae_wide)
    by_group = graded_pairs.select("cnae", F.col("ocde_class").alias("regra_tipica_grupo"))
    by_division = graded_pairs.where(F.col("status") == TYPICAL).select(
        "cnae", F.col("ocde_class").alias("regra_tipica_divisao")
    )
    with_group = lookup_join(base, by_group, [(G, "cnae")])
    with_division = lookup_join(with_group, by_division, [(D, "cnae")])
    imputed = with_division.withColumn("regra_atipica", first_match(IMPUTED_CLASS_RULES))
    resolved = imputed.withColumn(
        "ocde_class", F.coalesce("regra_tipica_grupo", "regra_tipica_divisao", "regra_atipica")
    )
    # The aliases share only the group code with the resolved rows.
    aliases = manufacturing_aliases(cnae_wide).select(G, "alias_1", "alias_2")
    labelled = natural_lookup(resolved, aliases)
    return labelled.select(
        D, G, "cnae_grupo_descr", "regra_tipica_grupo", "regra_tipica_divisao", "regra_atipica",
        "ocde_class", "alias_1", "alias_2",
    )


def intensity_decision_audit(rule_table: DataFrame) -> DataFrame:
    """Which candidate decided each rule-table row, and whether a lower one disagrees."""
    names = ("regra_tipica_grupo", "regra_tipica_divisao", "regra_atipica", "ocde_class")
    grupo, divisao, atipica, cls = (F.col(c) for c in names)

    def disagrees(candidate):
        return candidate.isNotNull() & ~candidate.eqNullSafe(cls)

    decided_by = F.when(grupo.isNotNull(), "grupo").when(divisao.isNotNull(), "divisao").when(atipica.isNotNull(), "atipica")
    overridden = (
        F.when(grupo.isNotNull(), disagrees(divisao) | disagrees(atipica))
        .when(divisao.isNotNull(), disagrees(atipica))
        .otherwise(F.lit(False))
    )
    return rule_table.select(G, "ocde_class", decided_by.alias("decided_by"), overridden.alias("overridden"))


def group_intensity_conflicts(rule_table: DataFrame) -> DataFrame:
    """Groups listed more than once in the rule table, with their distinct classes."""
    grouped = rule_table.groupBy(G).agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("ocde_class")).alias("classes")
    )
    return grouped.where(F.col("n_rows") > 1)


def unclassified_manufacturing_groups(rule_table: DataFrame) -> DataFrame:
    """Manufacturing groups that no candidate rule gives an intensity class, with their row count."""
    per_group = rule_table.groupBy(D, G).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.col("ocde_class").isNotNull()).alias("__classified")
    )
    return per_group.where(~F.col("__classified")).select(D, G, "n_rows")


def unmatched_ocde_codes(ocde_sheet: DataFrame, pairs: DataFrame) -> DataFrame:
    """Intensity-sheet codes that no ISIC pair carries to a CNAE code, with their row counts."""
    counted = intensity_sheet(ocde_sheet).groupBy("isic", "ocde_class").agg(F.count(F.lit(1)).alias("n_rows"))
    paired = pairs.select("isic").where(F.col("isic").isNotNull()).distinct()
    return lookup_join(counted, paired, "isic", how="left_anti", null_safe=False)


def ocde_sheet_check(ocde_sheet: DataFrame) -> DataFrame:
    """Every intensity-sheet row with the first rule it breaks (null when none)."""
    sheet = intensity_sheet(ocde_sheet)
    per_code = sheet.groupBy("isic").agg(
        F.countDistinct("ocde_class").alias("__n_classes"),
        F.max(F.col("ocde_class").isNull().cast("int")).alias("__any_null_class"),
    )
    with_code = lookup_join(sheet, per_code, "isic")
    single_class = (F.col("__n_classes") <= 1) & ((F.col("__any_null_class") == 0) | (F.col("__n_classes") == 0))
    checks = [
        ("isic", is_digits("isic", 1, 4)),
        ("class", F.col("ocde_class").isin(*INTENSITY_CLASSES)),
        ("conflict", single_class),
    ]
    return with_code.select("isic", "ocde_class", first_failed_check(checks).alias("reason"))
