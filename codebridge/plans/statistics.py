"""Published statistics of establishments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import digits_only, prefix_if_long
from codebridge.plans.classification import horizontal_hierarchy
from codebridge.plans.establishments import CLASS, DIVISION, GROUP, SUBCLASS
from codebridge.plans.history import ACTIVE
from codebridge.sources.staging import stage

LEVELS = {"divisao": DIVISION, "grupo": GROUP, "classe": CLASS, "subclasse": SUBCLASS}


def known_activities(cnae_wide: DataFrame) -> DataFrame:
    """``prefix, activity_level, activity``: what a code that begins with ``prefix`` counts under.

    A section has no digits of its own, so it is reached through its divisions.
    """
    wide = horizontal_hierarchy(cnae_wide)
    rows = [F.struct(F.col(f"cnae_{name}").alias("prefix"), F.lit(name).alias("activity_level"), F.col(f"cnae_{name}").alias("activity")) for name in LEVELS]
    rows.append(F.struct(F.col("cnae_divisao").alias("prefix"), F.lit("secao").alias("activity_level"), F.col("cnae_secao").alias("activity")))
    return wide.select(F.inline(F.array(*rows))).where("prefix IS NOT NULL AND activity IS NOT NULL").distinct()


def establishment_statistics(current: DataFrame, cnae_wide: DataFrame) -> DataFrame:
    """Active establishments per activity at every level, by municipality, state and country.

    Establishments are counted per municipality and code first; only those
    counts are then added up for the wider areas and activities. A truncated
    code counts at the levels it reaches, an unknown one in the total only.
    """
    code = digits_only("cnae_fiscal").alias("code")
    counts = current.where(F.col("situacao") == ACTIVE).groupBy("uf", "municipio", code).agg(F.count(F.lit(1)).alias("n"))
    counts = stage(counts, "establishment-counts")
    prefixes = F.explode(F.array(*[prefix_if_long("code", width) for width in LEVELS.values()])).alias("prefix")
    by_code = counts.select("uf", "municipio", "n", prefixes).join(known_activities(cnae_wide), "prefix").drop("prefix")
    total = counts.select("uf", "municipio", "n", F.lit("total").alias("activity_level"), F.lit(None).cast("string").alias("activity"))
    areas = [F.struct(F.lit(level).alias("area_level"), F.col(level).alias("area")) for level in ("municipio", "uf")]
    areas.append(F.struct(F.lit("pais").alias("area_level"), F.lit(None).cast("string").alias("area")))
    rows = by_code.unionByName(total).select("activity_level", "activity", "n", F.inline(F.array(*areas)))
    return rows.groupBy("area_level", "area", "activity_level", "activity").agg(F.sum("n").alias("n_active"))
