"""Which municipalities do much that few others do, and which activities only such municipalities do."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebridge.functions.text import digits_only, prefix_if_long
from codebridge.plans.classification import horizontal_hierarchy
from codebridge.plans.establishments import GROUP, count_per_group
from codebridge.plans.history import ACTIVE
from codebridge.sources.staging import stage

RESULT = "kind string, code string, n_links long, score double"


def group_counts(current: DataFrame, cnae_wide: DataFrame) -> DataFrame:
    """``municipio, grupo, n``: active establishments per municipality and known activity group."""
    known = horizontal_hierarchy(cnae_wide).select(F.col("cnae_grupo").alias("grupo")).distinct()
    group = prefix_if_long(digits_only("cnae_fiscal"), GROUP).alias("grupo")
    counts = count_per_group(current.where(F.col("situacao") == ACTIVE).select("municipio", group), ["municipio", "grupo"], "n")
    return counts.join(known, "grupo", "left_semi").select("municipio", "grupo", "n")


def specialisations(counts: DataFrame) -> DataFrame:
    """The rows whose group has at least the share of the municipality's establishments that it has of all.

    Shares are compared as products of whole numbers, so equal ones are equal.
    """
    def exact(column):
        return column.cast("decimal(19,0)")

    overall = counts.groupBy("grupo").agg(F.sum("n").alias("n_grupo"))
    n_municipio = F.sum("n").over(Window.partitionBy("municipio"))  # one row for each group at most
    rows = counts.join(overall, "grupo").withColumn("n_municipio", n_municipio)
    total = counts.select(F.sum("n")).scalar()
    return rows.where(exact(F.col("n")) * exact(total) >= exact(F.col("n_grupo")) * exact(F.col("n_municipio"))).select("municipio", "grupo")


def municipality_complexity(current: DataFrame, cnae_wide: DataFrame, rounds: int = 20) -> DataFrame:
    """Scores of municipalities and activity groups, each found from the other's.

    A municipality scores the sum of its groups. A group scores one divided by
    the sum of 1/score of the municipalities specialised in it, so one weak
    municipality is enough to show that an activity is not demanding. Both are
    divided by their mean after every round.

    Each round is one pass over the municipalities. Only the scores of the
    groups, a fixed list of a few hundred, pass through the driver.
    """
    spark = current.sparkSession
    links = stage(specialisations(stage(group_counts(current, cnae_wide), "group-counts")), "specialisations")
    sizes = sorted(links.groupBy("grupo").count().collect())
    if not sizes:
        return spark.createDataFrame([], RESULT)
    codes, n_links = [code for code, _ in sizes], np.array([n for _, n in sizes], dtype=float)
    place = F.array_position(F.lit(codes), F.col("grupo")).cast("int")
    held = stage(links.groupBy("municipio").agg(F.sort_array(F.collect_list(place)).alias("places")), "groups-held")

    def summed(scores: np.ndarray):
        # One literal in place of hundreds; texts of floats are exact.
        listed = F.split(F.lit(",".join(map(repr, scores.tolist()))), ",").cast("array<double>")
        return F.aggregate("places", F.lit(0.0), lambda total, i: total + F.element_at(listed, i))

    def next_scores(inverse_sums: np.ndarray) -> np.ndarray:
        scores = 1 / inverse_sums
        return scores / scores.mean()

    # A group's score rests on the municipalities' of the round before, and theirs on the groups' of the round before that.
    before, scores = np.ones(len(codes)), next_scores(n_links)
    for _ in range(rounds - 1):
        inverse = held.select("places", (1 / summed(before)).alias("inverse")).select(F.explode("places").alias("place"), "inverse")
        sums = sorted(inverse.groupBy("place").agg(F.sum("inverse")).collect())
        before, scores = scores, next_scores(np.array([s for _, s in sums]))

    towns = held.select(F.lit("municipio").alias("kind"), F.col("municipio").alias("code"), F.size("places").cast("long").alias("n_links"), summed(before).alias("score"))
    towns = towns.withColumn("score", F.col("score") / towns.select(F.avg("score")).scalar())
    groups = [("grupo", code, int(n), float(score)) for code, n, score in zip(codes, n_links, scores)]
    return towns.unionByName(spark.createDataFrame(groups, RESULT))
