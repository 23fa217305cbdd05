"""Finding counterparts for codes by the likeness of their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import fold_accents
from codebridge.operators.joins import lookup_join
from codebridge.sources.staging import stage


def label_words(label: str) -> Column:
    """A label's distinct words in lower case and without accents, sorted; null has none."""
    plain = F.regexp_replace(fold_accents(label), r"\p{M}", "")  # accents may be characters of their own
    words = F.regexp_extract_all(F.lower(plain), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(words))


def numbered_labels(rows: DataFrame, code: str, label: str) -> tuple[DataFrame, DataFrame]:
    """``code, set`` for every label, and ``set, words`` for every distinct set of words."""
    codes = stage(rows.select(F.col(code).alias("code"), label_words(label).alias("words")).distinct(), "labels")
    sets = stage(codes.where(F.size("words") > 0).select("words").distinct().withColumn("set", F.monotonically_increasing_id()), "word-sets")
    return codes.join(sets, "words").select("code", "set"), sets


def similar_sets(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``set, found, similarity`` for every pair of word sets that share a word.

    Both tables have ``set, words``. Likeness is the number of words in both
    divided by that in either. Sets meet through an index of words, so those
    without a common word are never compared.
    """
    a = ours.select("set", F.size("words").alias("n_set"), F.explode("words").alias("word"))
    b = theirs.select(F.col("set").alias("found"), F.size("words").alias("n_found"), F.explode("words").alias("word"))
    common = a.join(b, "word").groupBy("set", "found", "n_set", "n_found").agg(F.count(F.lit(1)).alias("n"))
    return common.select("set", "found", (F.col("n") / (F.col("n_set") + F.col("n_found") - F.col("n"))).alias("similarity"))


def isic_label_suggestions(spine: DataFrame, pairs: DataFrame) -> DataFrame:
    """ISIC codes for the activity codes that the correspondence sheet does not list.

    Each gets all ISIC codes whose labels are most like one of its own. Codes
    that share no word with any ISIC label are left out.
    """
    known = pairs.select("cnae").where("cnae IS NOT NULL").distinct()
    unlisted = lookup_join(spine.where("cnae <> ''"), known, "cnae", how="left_anti", null_safe=False)
    codes, our_sets = numbered_labels(unlisted, "cnae", "cnae_descr")
    isic, their_sets = numbered_labels(pairs, "isic", "isic_descr")
    matches = stage(codes.join(similar_sets(our_sets, their_sets), "set"), "similar-labels")
    best = matches.groupBy("code").agg(F.max("similarity").alias("best"))
    top = lookup_join(matches, best, "code").where("similarity = best").select(F.col("code").alias("cnae"), F.col("found").alias("set"), "similarity")
    return top.join(isic, "set").select("cnae", F.col("code").alias("isic"), "similarity").distinct()
