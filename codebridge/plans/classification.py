"""Cleaning the classification inputs into code tables.

Each function takes the raw input DataFrame(s) and returns a cleaned table.
They are DataFrame transformations; only a sheet's header is checked at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.rules import first_failed_check
from codebridge.functions.text import (
    WHITESPACE_CLASS,
    blank_to_null,
    digits_only,
    fold_accents,
    is_digits,
    sentence_case,
)
from codebridge.operators.hierarchy import CNAE_LEVELS, explode_code_list, flag_codes, with_exact_levels, with_prefix_levels
from codebridge.operators.joins import lookup_join
from codebridge.operators.positional import body_rows, header_cells
from codebridge.sources.delimited import LATIN1, read_text_table
from codebridge.sources.sheets import cell_columns, check_headers, rows_below_header, with_named_cells
from codebridge.sources.tables import lower_names, trimmed

# Layout of the national-accounts activity sheet: two preamble rows, the
# header on row 3, data rows, then two footnote rows.
SCNT_HEADER_ROW = 3
SCNT_FOOTER_ROWS = 2
# Header slugs of the columns the crosswalk uses, and their names.
SCNT_COLUMNS = {
    "resumo_cnae_2_0_ativ_divisao_2dig": "cnae",
    "ativ_divulg": "scnt_ativ",
    "descr_ativ_divulgacao": "scnt_ativ_descr",
}
# Codes split between a public and a private national-accounts activity, and
# the note they carry.
SPLIT_CODES = ("85", "86", "87")
SPLIT_NOTE = "Cnae está decomposta em mais de uma atividade do SCN segundo a unidade produtiva pública/privada"

# The ISIC correspondence sheet: 53 preamble rows, the header on row 54.
ISIC_HEADER_ROW = 54
# Names its code columns must have there.
ISIC_HEADERS = ("isic_4_0", "cnae_2_0")
# Its cells by position: ISIC code, ISIC label, CNAE code, level word
# (not used), CNAE label, note.
ISIC_CELLS = {"c1": "isic", "c2": "isic_descr", "c3": "cnae", "c5": "cnae_descr", "c6": "isic_obs"}
ISIC_LEVELS = {"isic_divisao": 2, "isic_grupo": 3, "isic_classe": 4}

# Separators of code lists: '+' in the activity sheet, ',' in the registry.
PLUS_SEPARATOR = rf"{WHITESPACE_CLASS}*\+{WHITESPACE_CLASS}*"
COMMA_SEPARATOR = rf"{WHITESPACE_CLASS}*,{WHITESPACE_CLASS}*"

# Missing-value markers of the product list besides the empty cell.
NCM_MISSING = ("NA",)


def cnae_spine(cnae_long: DataFrame) -> DataFrame:
    """Digit-only codes with sentence-case labels, one row per input row."""
    cells = trimmed(lower_names(cnae_long))
    return cells.select(digits_only("cnae").alias("cnae"), sentence_case("descr_cnae").alias("cnae_descr"))


def spine_parent_codes(spine: DataFrame) -> DataFrame:
    """Each spine code with its division, group and class prefixes."""
    return with_prefix_levels(spine.select("cnae"), "cnae", CNAE_LEVELS)


def label_accent_fold(cnae_long: DataFrame) -> DataFrame:
    """Hierarchy labels with an accent-free form beside them."""
    cells = trimmed(lower_names(cnae_long))
    return cells.select("cnae", "descr_cnae", fold_accents("descr_cnae").alias("descr_ascii"))


def horizontal_hierarchy(cnae_wide: DataFrame) -> DataFrame:
    """The wide hierarchy as loaded: cells trimmed, empty cells null, rows kept."""
    return trimmed(lower_names(cnae_wide))


def manufacturing_groups(cnae_wide: DataFrame, section: str = "C") -> DataFrame:
    """Distinct (division, group, group label) of one section, manufacturing by default."""
    wide = horizontal_hierarchy(cnae_wide)
    return wide.where(F.col("cnae_secao") == section).select("cnae_divisao", "cnae_grupo", "cnae_grupo_descr").distinct()


def group_label_variants(cnae_wide: DataFrame) -> DataFrame:
    """Groups whose label is spelled more than one way, with the spellings sorted."""
    wide = horizontal_hierarchy(cnae_wide)
    labels = wide.groupBy("cnae_grupo").agg(F.array_sort(F.collect_set("cnae_grupo_descr")).alias("labels"))
    return labels.select("cnae_grupo", F.size("labels").alias("n_labels"), "labels").where(F.col("n_labels") > 1)


def hierarchy_prefix_check(cnae_wide: DataFrame) -> DataFrame:
    """Every row of the wide hierarchy, with the first rule it breaks (null when none).

    Each level must be all digits of its width and extend its parent; a
    division must belong to one section only.
    """
    wide = horizontal_hierarchy(cnae_wide)
    sections = wide.groupBy("cnae_divisao").agg(
        F.countDistinct("cnae_secao").alias("__n_sections"),
        F.max(F.col("cnae_secao").isNull().cast("int")).alias("__any_null_section"),
    )
    with_sections = lookup_join(wide, sections, "cnae_divisao")
    one_section = (F.col("__n_sections") <= 1) & ((F.col("__any_null_section") == 0) | (F.col("__n_sections") == 0))
    checks = [
        ("divisao", is_digits("cnae_divisao", 2)),
        ("grupo", is_digits("cnae_grupo", 3) & F.col("cnae_grupo").startswith(F.col("cnae_divisao"))),
        ("classe", is_digits("cnae_classe", 4) & F.col("cnae_classe").startswith(F.col("cnae_grupo"))),
        ("subclasse", is_digits("cnae_subclasse", 7) & F.col("cnae_subclasse").startswith(F.col("cnae_classe"))),
        ("secao", one_section),
    ]
    return with_sections.withColumn("reason", first_failed_check(checks)).select(
        "cnae_secao", "cnae_divisao", "cnae_grupo", "cnae_classe", "cnae_subclasse",
        *[c for c in wide.columns if c not in ("cnae_secao", "cnae_divisao", "cnae_grupo", "cnae_classe", "cnae_subclasse")],
        "reason",
    )


def sheet_body_rows(sheet: DataFrame, header_row: int = SCNT_HEADER_ROW, footer_rows: int = SCNT_FOOTER_ROWS) -> DataFrame:
    """Data rows of each sheet file, cells untouched."""
    return body_rows(sheet, header_row, footer_rows)


def sheet_header_slugs(sheet: DataFrame, header_row: int = SCNT_HEADER_ROW) -> DataFrame:
    """Header cells of each file with their slugged names."""
    cells = trimmed(sheet)
    return header_cells(cells, header_row, cell_columns(cells)).select(
        "_file", F.col("position").cast("int").alias("position"), "header", "slug"
    )


def scnt_code_rows(scnt_sheet: DataFrame) -> DataFrame:
    """One row per code listed by each national-accounts activity.

    The header row names the columns (by slug); the code list is split at
    ``+``, ``*`` markers removed and items trimmed. Level columns hold the
    code at its own level only, and split codes carry the public/private note.
    """
    named = with_named_cells(trimmed(scnt_sheet), SCNT_HEADER_ROW, SCNT_COLUMNS)
    rows = body_rows(named, SCNT_HEADER_ROW, SCNT_FOOTER_ROWS).select(*SCNT_COLUMNS.values())
    exploded = explode_code_list(rows, "cnae", PLUS_SEPARATOR, drop_chars="*")
    levelled = with_exact_levels(exploded, "cnae", CNAE_LEVELS)
    noted = levelled.withColumn("scnt_ativ_obs", flag_codes("cnae", SPLIT_CODES, SPLIT_NOTE))
    return noted.select(
        "cnae", "cnae_divisao", "cnae_grupo", "cnae_classe", "scnt_ativ", "scnt_ativ_descr", "scnt_ativ_obs"
    )


def scnt_row_check(scnt_sheet: DataFrame) -> DataFrame:
    """Data rows of the activity sheet lacking a code list or an activity code."""
    body = body_rows(trimmed(scnt_sheet), SCNT_HEADER_ROW, SCNT_FOOTER_ROWS)
    reason = F.when(F.col("c1").isNull(), "no_codes").when(F.col("c2").isNull(), "no_activity")
    return body.select("_file", "_row", reason.alias("reason")).where(F.col("reason").isNotNull())


def isic_cnae_pairs(isic_sheet: DataFrame) -> DataFrame:
    """CNAE x ISIC code pairs with level columns and sentence-case labels.

    The CNAE code keeps only its digits; the ISIC code is used as written.
    Section rows (one upper-case letter) and rows without an ISIC code go.
    Reading the pairs fails if the sheet's header is not where it should be.
    """
    body = rows_below_header(trimmed(isic_sheet), ISIC_HEADER_ROW, ISIC_HEADERS)
    pairs = body.select(*[F.col(cell).alias(name) for cell, name in ISIC_CELLS.items()])
    cleaned = pairs.withColumn("cnae", digits_only("cnae"))
    levelled = with_prefix_levels(with_prefix_levels(cleaned, "cnae", CNAE_LEVELS), "isic", ISIC_LEVELS)
    labelled = levelled.withColumns(
        {"cnae_descr": sentence_case("cnae_descr"), "isic_descr": sentence_case("isic_descr")}
    )
    nulled = labelled.select(*[blank_to_null(c).alias(c) for c in labelled.columns])
    kept = nulled.where(F.col("isic").isNotNull() & ~F.col("isic").rlike("^[A-Z]$"))
    return kept.select(
        "cnae", "cnae_divisao", "cnae_grupo", "cnae_classe", "cnae_descr",
        "isic", "isic_divisao", "isic_grupo", "isic_classe", "isic_descr", "isic_obs",
    )


def check_isic_header(isic_sheet: DataFrame) -> None:
    """Raise unless every file of the correspondence sheet has its header where the data rows expect it."""
    check_headers(trimmed(isic_sheet), ISIC_HEADER_ROW, ISIC_HEADERS)


def ncm_isic_map(ncm_list: DataFrame) -> DataFrame:
    """Product code to ISIC class with the Portuguese label, all as text."""
    cells = trimmed(lower_names(ncm_list))
    cleaned = cells.withColumns(
        {c: F.when(~F.col(c).isin(*NCM_MISSING), F.col(c)) for c in ("co_ncm", "no_ncm_por", "co_isic_classe")}
    )
    return cleaned.select(
        F.col("co_ncm").alias("ncm"), F.col("no_ncm_por").alias("ncm_descr"), F.col("co_isic_classe").alias("isic")
    )


def ncm_isic_map_from_text(spark, path: str, sep: str = ";", encoding: str = LATIN1) -> DataFrame:
    """The product map read from a delimited text file, every column as text."""
    cells = read_text_table(spark, path, ("co_ncm", "no_ncm_por", "co_isic_classe"), sep=sep, encoding=encoding)
    return ncm_isic_map(cells)


def nib_missions(nib_sheet: DataFrame) -> DataFrame:
    """Policy missions by activity subclass, cells trimmed."""
    return trimmed(lower_names(nib_sheet)).select("cnae_subclasse", "missao", "missao_descr", "sh4")


def known_subclasses(cnae_wide: DataFrame) -> DataFrame:
    """Distinct subclass codes of the wide hierarchy."""
    return horizontal_hierarchy(cnae_wide).select("cnae_subclasse").where(F.col("cnae_subclasse").isNotNull()).distinct()
