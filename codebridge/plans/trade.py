"""Classifying foreign-trade records through the product list.

Trade records are the large, skewed table (a few products hold much of the
volume). Everything they are matched with is resolved first on the small
side: the product list gives each product code its ISIC classes, and each
class its intensity classes, so the records meet one small product table in
a single hash join with no shuffle of the records. Exact repeated records
are removed once, before any lookup, by an aggregate over all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import pad_code
from codebridge.operators.joins import lookup_join, mark_membership
from codebridge.plans.establishments import CLASS_WITH_CHECK, attach_scnt_activity
from codebridge.plans.intensity import intensity_sheet

# Product codes have eight digits; shorter codes lost leading zeros.
NCM_WIDTH = 8
# ISIC levels the intensity sheet may list, most specific first.
INTENSITY_LOOKUP_WIDTHS = (3, 2)
# Subheading, heading and chapter: the prefixes that product codes share with their like.
PRODUCT_LEVELS = (6, 4, 2)
# Rank accuracy of approximate percentiles: error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def with_product_code(trade: DataFrame) -> DataFrame:
    """Add ``ncm``: the product code with lost leading zeros restored."""
    return trade.withColumn("ncm", pad_code("co_ncm", NCM_WIDTH))


def product_list(ncm_map: DataFrame) -> DataFrame:
    """Distinct rows of the product map."""
    return ncm_map.distinct()


def product_classes(ncm_map: DataFrame) -> DataFrame:
    """Distinct (product, ISIC class) pairs; a product without a class keeps a null one."""
    return ncm_map.select("ncm", "isic").distinct()


def product_usability(ncm_map: DataFrame) -> DataFrame:
    """Per product code, whether some product-list row gives it an ISIC class."""
    return ncm_map.where(F.col("ncm").isNotNull()).groupBy("ncm").agg(F.max(F.col("isic").isNotNull()).alias("usable"))


def trade_isic_class(trade: DataFrame, products: DataFrame) -> DataFrame:
    """Every trade record with the ISIC class of each product-list row of its code.

    ``products`` is ``product_list`` of the product map.
    """
    records = with_product_code(trade)
    classed = lookup_join(records, products.select("ncm", "isic"), "ncm", null_safe=False)
    return classed.select("co_ano", "co_mes", "fluxo", "ncm", "vl_fob", "isic")


def distinct_records(trade: DataFrame) -> DataFrame:
    """Trade records with exact repeats counted once."""
    return trade.distinct()


def class_intensity(classes: DataFrame, ocde_sheet: DataFrame) -> DataFrame:
    """Add ``ocde_class`` to (product, isic) rows from the most specific level the sheet lists.

    The ISIC code's group prefix is looked up first, then its division
    prefix; a code with several classes at that level gets one row each.
    """
    sheet = intensity_sheet(ocde_sheet).distinct()
    keyed = classes.withColumns({f"__k{w}": F.substring("isic", 1, w) for w in INTENSITY_LOOKUP_WIDTHS})
    for w in INTENSITY_LOOKUP_WIDTHS:
        keyed = mark_membership(keyed, f"__k{w}", sheet, "isic", f"__has{w}")
    key = None
    for w in INTENSITY_LOOKUP_WIDTHS:
        key = F.when(F.col(f"__has{w}"), F.col(f"__k{w}")) if key is None else key.when(F.col(f"__has{w}"), F.col(f"__k{w}"))
    helpers = [f"__{kind}{w}" for w in INTENSITY_LOOKUP_WIDTHS for kind in ("k", "has")]
    chosen = keyed.withColumn("__key", key).drop(*helpers)
    return lookup_join(chosen, sheet.select("isic", "ocde_class"), [("__key", "isic")], null_safe=False).drop("__key")


def product_intensity(ncm_map: DataFrame, ocde_sheet: DataFrame) -> DataFrame:
    """(product, isic, ocde_class) rows: the small table trade records are classed by."""
    return class_intensity(product_classes(ncm_map), ocde_sheet)


def classified_records(trade: DataFrame, intensities: DataFrame) -> DataFrame:
    """Distinct trade records, each once per (ISIC class, intensity class) it gets.

    ``intensities`` is ``product_intensity`` of the product map.
    """
    records = with_product_code(distinct_records(trade))
    return lookup_join(records, intensities.select("ncm", "ocde_class"), "ncm", null_safe=False)


def trade_by_isic_division(trade: DataFrame, classes: DataFrame) -> DataFrame:
    """Trade value and record count per year, flow and ISIC division of the product.

    ``classes`` is ``product_classes`` of the product map.
    """
    records = with_product_code(distinct_records(trade))
    classed = lookup_join(records, classes.select("ncm", "isic"), "ncm", null_safe=False)
    return classed.groupBy("co_ano", "fluxo", F.substring("isic", 1, 2).alias("isic_divisao")).agg(
        F.sum("vl_fob").alias("vl_fob_total"), F.count(F.lit(1)).alias("n_rows")
    )


def totals_by_intensity(classified: DataFrame) -> DataFrame:
    """Value, weight and record totals per year, flow and intensity class."""
    return classified.groupBy("co_ano", "fluxo", "ocde_class").agg(
        F.sum("vl_fob").alias("vl_fob_total"), F.sum("kg_liquido").alias("kg_total"), F.count(F.lit(1)).alias("n_rows")
    )


def trade_intensity_totals(trade: DataFrame, intensities: DataFrame) -> DataFrame:
    return totals_by_intensity(classified_records(trade, intensities))


def trade_intensity_by_partner(trade: DataFrame, intensities: DataFrame) -> DataFrame:
    """Trade value and record count per partner country, flow and intensity class.

    Records are counted as in ``trade_intensity_totals``: exact repeats once,
    each under every (ISIC class, intensity class) its product gets.
    """
    return classified_records(trade, intensities).groupBy("co_pais", "fluxo", "ocde_class").agg(
        F.sum("vl_fob").alias("vl_fob_total"), F.count(F.lit(1)).alias("n_rows")
    )


def trade_by_policy_mission(trade: DataFrame, missions: DataFrame) -> DataFrame:
    """Trade totals per year, flow and policy mission, through the product headings missions list.

    A record counts once under every mission of its heading, the first four
    digits of its product code, and under null if no mission lists it.
    """
    headings = missions.select(F.col("sh4").alias("heading"), "missao").where("heading IS NOT NULL AND missao IS NOT NULL").distinct()
    headed = with_product_code(distinct_records(trade)).withColumn("heading", F.substring("ncm", 1, 4))
    rows = lookup_join(headed, headings, "heading", null_safe=False)
    return rows.groupBy("co_ano", "fluxo", "missao").agg(F.sum("vl_fob").alias("vl_fob_total"), F.count(F.lit(1)).alias("n_rows"))


def trade_value_median_approx(trade: DataFrame, intensities: DataFrame) -> DataFrame:
    """Approximate median record value per flow and intensity class, with exact row counts."""
    classified = classified_records(trade, intensities)
    return classified.groupBy("fluxo", "ocde_class").agg(
        F.percentile_approx("vl_fob", 0.5, PERCENTILE_ACCURACY).alias("vl_fob_median"), F.count(F.lit(1)).alias("n_rows")
    )


def trade_unmapped_products(trade: DataFrame, usability: DataFrame) -> DataFrame:
    """Traded product codes with no usable ISIC class, their record count and value.

    ``usability`` is ``product_usability`` of the product map. Records are
    first aggregated per product code (partially, on each partition), so only
    one row per code meets the product list.
    """
    per_code = with_product_code(trade).groupBy("ncm").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("vl_fob").alias("vl_fob_total")
    )
    joined = lookup_join(per_code, usability.select("ncm", "usable"), "ncm", null_safe=False)
    reason = F.when(F.col("usable").isNull(), "unknown").when(~F.col("usable"), "no_isic")
    return joined.select("ncm", reason.alias("reason"), "n_rows", "vl_fob_total").where(F.col("reason").isNotNull())


def product_activities(ncm_map: DataFrame, pairs: DataFrame, scnt_rows: DataFrame) -> DataFrame:
    """``ncm, scnt_ativ, n_activities``: the distinct activities each product is made by, through its ISIC classes.

    Products that lead to no activity are left out.
    """
    codes = pairs.select("isic", "cnae").where("isic IS NOT NULL AND cnae IS NOT NULL").distinct()
    made_by = product_classes(ncm_map).join(codes, "isic").select("ncm", "cnae").distinct()
    found = attach_scnt_activity(made_by, scnt_rows).where("scnt_ativ IS NOT NULL").select("ncm", "scnt_ativ").distinct()
    return lookup_join(found, found.groupBy("ncm").agg(F.count(F.lit(1)).alias("n_activities")), "ncm")


def product_makers(ncm_map: DataFrame, pairs: DataFrame) -> DataFrame:
    """``ncm, classe5``: the activity classes, check digit included, that share an ISIC class with each product."""
    codes = pairs.where(F.length("cnae") == CLASS_WITH_CHECK).select("isic", F.col("cnae").alias("classe5"))
    return product_classes(ncm_map).join(codes, "isic").select("ncm", "classe5").where("ncm IS NOT NULL").distinct()


def trade_by_scnt_activity(trade: DataFrame, activities: DataFrame) -> DataFrame:
    """Trade value per year, flow and national-accounts activity, adding up to the value of all distinct records.

    A record's value is split equally among the activities of its product, or
    counts under null if there are none. ``activities`` is
    ``product_activities``. Only one row for each year, flow and product meets
    it, so products that carry much of the trade do no harm.
    """
    per_product = with_product_code(distinct_records(trade)).groupBy("co_ano", "fluxo", "ncm").agg(F.sum("vl_fob").alias("value"))
    split = lookup_join(per_product, activities, "ncm", null_safe=False)
    part = F.col("value") / F.coalesce("n_activities", F.lit(1))
    return split.groupBy("co_ano", "fluxo", "scnt_ativ").agg(F.sum(part).alias("vl_fob_total"))


def product_class_votes(ncm_map: DataFrame, levels: Sequence[int] = PRODUCT_LEVELS) -> DataFrame:
    """``prefix, isic, n_pairs, n_agree``: the class that most products of each code prefix have.

    Distinct (product, class) pairs vote; of equally common classes the first
    by code wins.
    """
    known = product_classes(ncm_map).where("ncm IS NOT NULL AND isic IS NOT NULL")
    prefixes = F.explode(F.array(*[F.when(F.length("ncm") >= n, F.substring("ncm", 1, n)) for n in levels]))
    votes = known.select("isic", prefixes.alias("prefix")).where("prefix IS NOT NULL").groupBy("prefix", "isic").agg(F.count(F.lit(1)).alias("n"))
    winner = F.min(F.struct((-F.col("n")).alias("less"), "isic"))
    found = votes.groupBy("prefix").agg(winner.alias("winner"), F.sum("n").alias("n_pairs"))
    return found.select("prefix", "winner.isic", "n_pairs", (-F.col("winner.less")).alias("n_agree"))


def product_class_suggestions(unmapped: DataFrame, votes: DataFrame, levels: Sequence[int] = PRODUCT_LEVELS) -> DataFrame:
    """A class for each traded product without one, by vote of the products nearest to it in the product hierarchy.

    The longest prefix that some classified product shares decides; the others
    are not asked. ``prefix_len`` says how near those products are, ``n_pairs``
    how many voted and ``n_agree`` how many for the class suggested.
    """
    rows = unmapped.select("ncm", "vl_fob_total")
    for n in levels:
        at_level = votes.select("prefix", F.struct(F.lit(n).alias("prefix_len"), "isic", "n_pairs", "n_agree").alias(f"__at{n}"))
        rows = lookup_join(rows.withColumn("__prefix", F.substring("ncm", 1, n)), at_level, [("__prefix", "prefix")], null_safe=False)
    nearest = rows.select("ncm", "vl_fob_total", F.coalesce(*[f"__at{n}" for n in levels]).alias("found"))
    counts = [F.coalesce(f"found.{c}", F.lit(0)).alias(c) for c in ("n_pairs", "n_agree")]
    return nearest.select("ncm", "vl_fob_total", "found.prefix_len", "found.isic", *counts)
