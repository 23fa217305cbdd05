"""How closely activity groups are related: by how often the same establishments carry out both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import prefix_if_long
from codebridge.operators.joins import lookup_join
from codebridge.plans.classification import horizontal_hierarchy
from codebridge.plans.establishments import GROUP
from codebridge.sources.staging import stage


def groups_held(current: DataFrame, cnae_wide: DataFrame) -> DataFrame:
    """``groups``: the sorted, distinct known groups of each establishment's main and secondary activities."""
    groups = horizontal_hierarchy(cnae_wide).select("cnae_grupo").where("cnae_grupo IS NOT NULL")
    known = groups.select(F.collect_set("cnae_grupo")).scalar()
    listed = F.coalesce(F.split("cnae_secundaria", ","), F.array().cast("array<string>"))
    codes = F.transform(F.concat(F.array("cnae_fiscal"), listed), lambda c: prefix_if_long(F.regexp_replace(c, "[^0-9]", ""), GROUP))
    return current.select(F.sort_array(F.array_intersect(codes, known)).alias("groups"))


def activity_group_proximity(current: DataFrame, cnae_wide: DataFrame) -> DataFrame:
    """Pairs of groups that some establishment holds together, and how closely that ties them.

    ``proximity`` is the number of establishments that hold both, divided by
    that of the commoner group. Pairs come from each establishment's own list
    and are counted before the shuffle, which carries one row for each pair of
    groups and task. A group paired with itself counts its establishments.
    """
    held = groups_held(current, cnae_wide)
    pairs = F.transform("groups", lambda a, i: F.transform(F.slice("groups", i + 1, F.size("groups")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    counts = held.select(F.inline(F.flatten(pairs))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    counts = stage(counts, "group-pairs")
    single = counts.where("a = b")
    both = counts.where("a <> b").select(F.col("a").alias("grupo_a"), F.col("b").alias("grupo_b"), F.col("n").alias("n_both"))
    both = lookup_join(both, single.select("a", F.col("n").alias("n_a")), [("grupo_a", "a")])
    both = lookup_join(both, single.select("b", F.col("n").alias("n_b")), [("grupo_b", "b")])
    return both.withColumn("proximity", F.col("n_both") / F.greatest("n_a", "n_b"))
