"""Carrying mappings and statistics over from one edition of the classification to the next.

The version bridge lists which classes of the newer edition continue which of
the older one. Most keep their code, but some codes have passed to another
class, so mappings made for the older edition must follow the bridge, not the
code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import digits_only
from codebridge.operators.components import connected_components
from codebridge.operators.joins import lookup_join
from codebridge.plans.establishments import CLASS_WITH_CHECK, attach_scnt_activity
from codebridge.sources.staging import stage

ISIC_CLASS = 4


def bridge_pairs(cnae_bridge: DataFrame) -> DataFrame:
    """Distinct ``cnae_20, cnae_23`` pairs of bare class codes; pairs with an empty code are left out."""
    pairs = cnae_bridge.select(digits_only("cnae_20").alias("cnae_20"), digits_only("cnae_23").alias("cnae_23"))
    return pairs.where("cnae_20 <> '' AND cnae_23 <> ''").distinct()


def bridged_crosswalk(spine: DataFrame, bridge: DataFrame, scnt_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Activities and ISIC classes of every class of the newer edition, through the older class it continues.

    One row for each distinct combination. A class that continues none is new:
    it appears once with nulls, even if a mapping happens to list its code.
    """
    classes = spine.select("cnae").where(F.length("cnae") == CLASS_WITH_CHECK).distinct()
    bridged = lookup_join(classes, bridge.select("cnae_23", "cnae_20"), [("cnae", "cnae_23")], null_safe=False)
    isic = pairs.select(F.col("cnae").alias("code"), "isic").distinct()
    with_isic = lookup_join(bridged, isic, [("cnae_20", "code")], null_safe=False)
    # The activity sheet is searched by the older code.
    activities = attach_scnt_activity(with_isic.withColumnsRenamed({"cnae": "cnae_23", "cnae_20": "cnae"}), scnt_rows)
    return activities.select(F.col("cnae_23").alias("cnae"), F.col("cnae").alias("cnae_20"), "isic", "scnt_ativ").distinct()


def comparable_code_families(bridge: DataFrame, pairs: DataFrame) -> DataFrame:
    """The smallest sets of classes of both editions and of ISIC that map only among themselves.

    Statistics of different editions and countries compare at this level and no
    finer one. Every code of a link gets its family, named after the smallest
    code of the older edition in it, and the number of codes in the family.
    """

    def code(system: str, column: str):
        return F.struct(F.lit(system).alias("system"), F.col(column).alias("code"))

    classes = pairs.where((F.length("cnae") == CLASS_WITH_CHECK) & (F.length("isic") == ISIC_CLASS))
    links = bridge.select(code("cnae20", "cnae_20").alias("a"), code("cnae23", "cnae_23").alias("b"))
    links = links.unionByName(classes.select(code("cnae20", "cnae").alias("a"), code("isic", "isic").alias("b")))
    # Systems sort by name, so the smallest code of a family is one of the older edition, which every link has.
    members = stage(connected_components(links), "code-families")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n_codes"))
    return lookup_join(members, sizes, "component").select("node.system", "node.code", F.col("component.code").alias("family"), "n_codes")
