"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the inputs it needs (``<base_dir>/<table>.parquet``, with
declared schemas), builds its result with the plan functions and returns a
DataFrame. Jobs whose purpose includes publishing or setting rows aside
write their tables and return what they wrote, read back. Publishing jobs add
a version to the table at ``out_dir`` (see ``codebridge.sources.versions``),
which then replaces the earlier one for its readers; without ``out_dir``, and
for rows set aside, the output is a fresh folder of the shared checkpoint
folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codebridge.operators.counts import with_cardinality
from codebridge.operators.positional import assert_unique_slugs
from codebridge.plans import (
    checks,
    classification,
    complexity,
    crosswalk,
    editions,
    establishments,
    history,
    intensity,
    labels,
    proximity,
    publish,
    statistics,
    trade,
    trade_analysis,
)
from codebridge.plans.derived import Built
from codebridge.sources.sinks import QUARANTINED, read_outcome, write_split, write_table
from codebridge.sources.tables import Tables
from codebridge.sources.versions import publish_version, read_version
from codebridge.workspace import new_run_folder

# Tables checked for exact repeats before publishing.
CHECKED_TABLES = (
    "cnae_long", "cnae_wide", "scnt_sheet", "isic_sheet", "ocde_sheet", "nib_sheet", "ncm_list",
    "establishments", "trade_flows",
)


def _published(spark: SparkSession, df: DataFrame, label: str, out_dir: str | None = None) -> DataFrame:
    if out_dir is None:
        return spark.read.parquet(write_table(df, new_run_folder(spark, label)))
    return read_version(spark, out_dir, publish_version(df, out_dir))


def _quarantined(spark: SparkSession, df: DataFrame, label: str, columns: list[str]) -> DataFrame:
    root = new_run_folder(spark, label)
    write_split(df, "reason", root)
    return read_outcome(spark, root, QUARANTINED, df.schema).select(*columns)


# Classification tables --------------------------------------------------------


def cnae_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return Built(spark, base_dir).spine


def spine_parent_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.spine_parent_codes(Built(spark, base_dir).spine)


def label_accent_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.label_accent_fold(Tables(spark, base_dir).cnae_long)


def scnt_code_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return Built(spark, base_dir).scnt_rows


def scnt_row_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.scnt_row_check(Tables(spark, base_dir).scnt_sheet)


def sheet_body_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.sheet_body_rows(Tables(spark, base_dir).scnt_sheet)


def sheet_header_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    return assert_unique_slugs(classification.sheet_header_slugs(Tables(spark, base_dir).scnt_sheet))


def isic_cnae_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Built(spark, base_dir).pairs


def ncm_isic_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return Built(spark, base_dir).ncm_map


def nib_missions(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.nib_missions(Tables(spark, base_dir).nib_sheet)


def manufacturing_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.manufacturing_groups(Tables(spark, base_dir).cnae_wide)


def group_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification.group_label_variants(Tables(spark, base_dir).cnae_wide)


def hierarchy_prefix_check(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = classification.hierarchy_prefix_check(Tables(spark, base_dir).cnae_wide)
    codes = ["cnae_secao", "cnae_divisao", "cnae_grupo", "cnae_classe", "cnae_subclasse", "reason"]
    return _quarantined(spark, checked, "hierarchy_check", codes)


def horizontal_crosswalk(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    wide = classification.horizontal_hierarchy(Tables(spark, base_dir).cnae_wide)
    return _published(spark, wide, "horizontal_crosswalk", out_dir)


# Intensity ----------------------------------------------------------------------


def isic_intensity_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return intensity.isic_intensity_cardinality(b.t.ocde_sheet, b.pairs, ordered=True)


def manufacturing_sector_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    return intensity.manufacturing_sector_alias(classification.manufacturing_groups(Tables(spark, base_dir).cnae_wide))


def manufacturing_ict_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    return intensity.manufacturing_ict_alias(classification.manufacturing_groups(Tables(spark, base_dir).cnae_wide))


def manufacturing_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return intensity.manufacturing_aliases(Tables(spark, base_dir).cnae_wide)


def intensity_rule_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _published(spark, Built(spark, base_dir).rule_table, "intensity_rule_table", out_dir)


def intensity_decision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return intensity.intensity_decision_audit(Built(spark, base_dir).rule_table)


def group_intensity_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return intensity.group_intensity_conflicts(Built(spark, base_dir).rule_table)


def unclassified_manufacturing_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return intensity.unclassified_manufacturing_groups(Built(spark, base_dir).rule_table)


def unmatched_ocde_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return intensity.unmatched_ocde_codes(b.t.ocde_sheet, b.pairs)


def ocde_sheet_check(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = intensity.ocde_sheet_check(Tables(spark, base_dir).ocde_sheet)
    return checked.where(F.col("reason").isNotNull())


# Cardinality of the mappings --------------------------------------------------


def cnae_isic_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = Built(spark, base_dir).pairs.select("cnae", "isic")
    graded = with_cardinality(pairs, "isic", "cnae", "n_cnae_por_isic", "n_isic_por_cnae")
    return graded.select("cnae", "isic", "n_isic_por_cnae", "n_cnae_por_isic", "cardinalidade")


def scnt_cnae_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = Built(spark, base_dir).scnt_rows.select("cnae", "scnt_ativ")
    graded = with_cardinality(rows, "scnt_ativ", "cnae", "n_cnae_por_ativ", "n_ativ_por_cnae")
    return graded.select("cnae", "scnt_ativ", "n_ativ_por_cnae", "n_cnae_por_ativ", "cardinalidade")


def ncm_isic_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = Built(spark, base_dir).ncm_map.select("ncm", "isic")
    graded = with_cardinality(rows, "isic", "ncm", "n_ncm_por_isic", "n_isic_por_ncm")
    return graded.select("ncm", "isic", "n_isic_por_ncm", "n_ncm_por_isic", "cardinalidade")


# Crosswalk ------------------------------------------------------------------------


def vertical_crosswalk(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _published(spark, Built(spark, base_dir).vertical, "vertical_crosswalk", out_dir)


def crosswalk_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return crosswalk.crosswalk_coverage(b.spine, b.scnt_rows, b.pairs, b.rule_table)


def crosswalk_fanout_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return crosswalk.crosswalk_fanout_counts(b.spine, b.scnt_rows, b.pairs, b.rule_table)


def bridged_crosswalk(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    b = Built(spark, base_dir)
    table = editions.bridged_crosswalk(b.spine, b.bridge, b.scnt_rows, b.pairs)
    return _published(spark, table, "bridged_crosswalk", out_dir)


def comparable_code_families(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return editions.comparable_code_families(b.bridge, b.pairs)


def isic_label_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return labels.isic_label_suggestions(b.spine, b.small("pairs"))


# Establishment records ----------------------------------------------------------


def establishment_code_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return establishments.code_digits(b.t.establishments, b.small("subclasses"))


def establishment_code_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return establishments.code_levels(Tables(spark, base_dir).establishments)


def secondary_activity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return establishments.secondary_activity_rows(Tables(spark, base_dir).establishments)


def code_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return establishments.code_row_counts(b.t.establishments, stage=lambda counts: b.stage(counts, "code_counts"))


def code_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    checked = establishments.main_code_reason(b.t.establishments, b.small("subclasses"))
    return _quarantined(spark, checked, "code_quarantine", checked.columns)


def secondary_code_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    checked = establishments.secondary_code_reason(b.t.establishments, b.small("subclasses"))
    return _quarantined(spark, checked, "secondary_code_quarantine", checked.columns)


def establishment_current_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _published(spark, Built(spark, base_dir).current, "establishment_current_state", out_dir)


def establishment_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    rows = establishments.attach_intensity(establishments.with_clean_code(b.t.establishments), b.small("rule_table"))
    return rows.select("est_id", "updated_at", "cnae_grupo", "ocde_class")


def establishment_isic(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    rows = establishments.attach_isic(establishments.with_clean_code(b.t.establishments), b.small("pairs"))
    return rows.select("est_id", "updated_at", "cnae_classe5", "isic", "isic_descr")


def establishment_scnt_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    rows = establishments.attach_scnt_activity(establishments.with_clean_code(b.t.establishments), b.small("scnt_rows"))
    return rows.select("est_id", "updated_at", "scnt_level", "scnt_ativ", "scnt_ativ_obs")


def establishment_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return establishments.establishment_crosswalk(
        b.t.establishments, b.small("scnt_rows"), b.small("pairs"), b.small("rule_table")
    )


def establishments_by_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    current = b.current_of("cnae_fiscal", "uf")
    rows = establishments.attach_intensity(establishments.with_clean_code(current), b.small("rule_classes"))
    return establishments.count_per_group(rows, ["uf", "ocde_class"])


def openings_by_year_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    current = b.current_of("cnae_fiscal", "data_inicio")
    rows = establishments.attach_intensity(establishments.with_clean_code(current), b.small("rule_classes"))
    rows = rows.withColumn("opening_year", establishments.utc_year("data_inicio"))
    return establishments.count_per_group(rows, ["opening_year", "ocde_class"])


def scnt_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    current = b.current_of("cnae_fiscal")
    rows = establishments.attach_scnt_activity(establishments.with_clean_code(current), b.small("scnt_activities"))
    return establishments.count_per_group(rows, ["scnt_ativ"])


def establishment_secondary_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return establishments.secondary_intensity(b.current_of("cnae_fiscal", "cnae_secundaria"), b.small("rule_table"))


def establishment_intensity_as_of(spark: SparkSession, base_dir: str, day: date = date(2025, 12, 31)) -> DataFrame:
    b = Built(spark, base_dir)
    return establishments.intensity_as_of(b.t.establishments, b.small("rule_classes"), day)


def secondary_activity_intensity_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return establishments.activity_intensity_mix(b.current_of("cnae_fiscal", "cnae_secundaria"), b.small("rule_classes"))


def establishment_ied_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    rows = establishments.attach_aliases(establishments.with_clean_code(b.current_of("cnae_fiscal")), b.small("aliases"))
    return rows.select("est_id", "cnae_grupo", "alias_1", "alias_2")


def nib_mission_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    rows = establishments.attach_missions(establishments.with_clean_code(b.current_of("cnae_fiscal")), b.small("missions"))
    return rows.select("est_id", "cnae", "missao")


def hot_code_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return establishments.hot_code_share(Tables(spark, base_dir).establishments)


def top_activity_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return establishments.top_activity_codes(Tables(spark, base_dir).establishments)


def distinct_establishments_by_class_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    rows = establishments.attach_intensity(establishments.with_clean_code(b.t.establishments), b.small("rule_table"))
    return establishments.distinct_ids_approx(rows, "ocde_class")


def establishment_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    versions = history.establishment_history(Tables(spark, base_dir).establishments)
    return _published(spark, versions, "establishment_history", out_dir)


def active_establishments_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return history.active_by_month(b.t.establishments, b.small("rule_classes"))


def establishment_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return history.survival_by_age(b.t.establishments, b.small("rule_classes"))


def activity_group_proximity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return proximity.activity_group_proximity(b.current_of("cnae_fiscal", "cnae_secundaria"), b.t.cnae_wide)


def municipality_complexity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return complexity.municipality_complexity(b.current_of("cnae_fiscal", "municipio", "situacao"), b.t.cnae_wide)


def establishment_statistics_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    b = Built(spark, base_dir)
    table = statistics.establishment_statistics(b.current_of("cnae_fiscal", "uf", "municipio", "situacao"), b.t.cnae_wide)
    return _published(spark, table, "establishment_statistics_table", out_dir)


# Trade --------------------------------------------------------------------------


def ncm_intensity_map(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    products = Built(spark, base_dir).product_intensity.select("ncm", "isic", "ocde_class")
    return _published(spark, products, "ncm_intensity_map", out_dir)


def trade_isic_class(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade.trade_isic_class(b.t.trade_flows, b.small("products"))


def trade_by_isic_division(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade.trade_by_isic_division(b.t.trade_flows, b.small("product_classes"))


def trade_intensity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade.trade_intensity_totals(b.t.trade_flows, b.small("product_intensity"))


def trade_intensity_by_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade.trade_intensity_by_partner(b.t.trade_flows, b.small("product_intensity"))


def trade_by_policy_mission(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade.trade_by_policy_mission(b.t.trade_flows, b.small("missions"))


def trade_value_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade.trade_value_median_approx(b.t.trade_flows, b.small("product_intensity"))


def trade_unmapped_products(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade.trade_unmapped_products(b.t.trade_flows, b.small("product_usability"))


def trade_by_scnt_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade.trade_by_scnt_activity(b.t.trade_flows, b.small("product_activities"))


def trade_balanced_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    active = trade_analysis.active_by_state_activity(b.current_of("cnae_fiscal", "uf", "situacao"), b.small("scnt_activities"))
    return trade_analysis.trade_balanced_by_state(b.t.trade_flows, b.small("product_activities"), active)


def trade_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    current = b.current_of("cnae_fiscal", "uf", "municipio", "situacao")
    return trade_analysis.trade_by_municipality(b.t.trade_flows, b.small("product_makers"), current)


def trade_price_volume_index(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    return trade_analysis.trade_price_volume_index(b.t.trade_flows, b.small("product_intensity"))


def product_class_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Built(spark, base_dir)
    unmapped = trade.trade_unmapped_products(b.t.trade_flows, b.small("product_usability"))
    return trade.product_class_suggestions(unmapped, b.small("product_votes"))


# Load checks --------------------------------------------------------------------


def duplicate_input_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return checks.duplicate_input_rows({name: t[name] for name in CHECKED_TABLES})


# Publishing ---------------------------------------------------------------------


def crosswalk_batch_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return publish.run_crosswalk_batch(spark, base_dir, out_dir or new_run_folder(spark, "crosswalk_batch_run"))


def published_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = publish.export_text_tables(spark, base_dir, out_dir or new_run_folder(spark, "published_csv_export"))
    return publish.read_exported_vertical(spark, paths["vertical_crosswalk"])
