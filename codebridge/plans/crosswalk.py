"""The vertical crosswalk and the reports that explain it.

Every spine code (any level) gets its national-accounts activities, ISIC
pairs and group intensity class by exact code: a join with no match keeps
the row once with nulls, and several matches repeat it, so a spine row yields
the product of ``max(1, matches)`` over the three lookups. There is no
inheritance between levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.operators.joins import lookup_join

SCNT_COLUMNS = ("scnt_ativ", "scnt_ativ_descr", "scnt_ativ_obs")
ISIC_COLUMNS = ("isic", "isic_divisao", "isic_grupo", "isic_classe", "isic_descr", "isic_obs")
VERTICAL_COLUMNS = ("cnae", "cnae_descr", *SCNT_COLUMNS, *ISIC_COLUMNS, "ocde_class")


def vertical_crosswalk(spine: DataFrame, scnt_rows: DataFrame, pairs: DataFrame, rule_table: DataFrame) -> DataFrame:
    with_scnt = lookup_join(spine, scnt_rows.select("cnae", *SCNT_COLUMNS), "cnae")
    with_isic = lookup_join(with_scnt, pairs.select("cnae", *ISIC_COLUMNS), "cnae")
    with_class = lookup_join(with_isic, rule_table.select("cnae_grupo", "ocde_class"), [("cnae", "cnae_grupo")])
    return with_class.select(*VERTICAL_COLUMNS)


def _flag(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("cnae")).agg(F.max(F.col(value).isNotNull()).alias(out))


def _count(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("cnae")).agg(F.count(F.lit(1)).alias(out))


def crosswalk_coverage(spine: DataFrame, scnt_rows: DataFrame, pairs: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Per distinct spine code, which classifications the crosswalk finds for it.

    Computed from per-code flags of each mapping rather than from the
    crosswalk itself, which holds the same answer after its fan-out.
    """
    codes = spine.select("cnae").distinct()
    flagged = codes
    for df, key, value, out in (
        (scnt_rows, "cnae", "scnt_ativ", "has_scnt"),
        (pairs, "cnae", "isic", "has_isic"),
        (rule_table, "cnae_grupo", "ocde_class", "has_ocde"),
    ):
        flagged = lookup_join(flagged, _flag(df, key, value, out), "cnae")
    return flagged.select(
        "cnae",
        F.length("cnae").alias("n_levels"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_scnt", "has_isic", "has_ocde")],
    )


def crosswalk_fanout_counts(spine: DataFrame, scnt_rows: DataFrame, pairs: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Per distinct spine code: spine rows, matches in each mapping and crosswalk rows produced."""
    counted = _count(spine, "cnae", "n_spine")
    for df, key, out in ((scnt_rows, "cnae", "n_scnt"), (pairs, "cnae", "n_isic"), (rule_table, "cnae_grupo", "n_ocde")):
        counted = lookup_join(counted, _count(df, key, out), "cnae")
    filled = counted.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_scnt", "n_isic", "n_ocde")})
    n_out = F.col("n_spine")
    for c in ("n_scnt", "n_isic", "n_ocde"):
        n_out = n_out * F.greatest(F.col(c), F.lit(1))
    return filled.select("cnae", "n_spine", "n_scnt", "n_isic", "n_ocde", n_out.cast("long").alias("n_out"))
