"""Change records in the order of their changes: the latest of each key, and what comes next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebridge.sources.staging import stage


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Implemented as ``max(struct(order_col, ...))`` per key, an aggregate Spark
    combines on each partition before shuffling, rather than a sort-based
    window. Rows equal in key and order column must be copies of each other;
    any remaining tie is broken by the other columns, so the result is
    deterministic.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    latest = df.groupBy(key).agg(F.max(packed).alias("__latest"))
    return latest.select(key, *[F.col(f"__latest.{c}").alias(c) for c in [order_col, *others]]).select(*df.columns)


def with_next(df: DataFrame, key: str, order_col: str, out: str) -> DataFrame:
    """Distinct rows with ``out``, the next greater ``order_col`` of the same ``key``, null for the last.

    Rows equal in key and order column must be copies of each other. A busy key
    may hold a large part of all rows, so rows are dealt to tasks by ranges of
    key *and* order column. The next value is then found within each range;
    only a range's last row looks it up in the list of where ranges begin.
    """
    ranged = stage(df.repartitionByRange(key, order_col).withColumn("__range", F.spark_partition_id()), "ranges")
    others = [c for c in df.columns if c not in (key, order_col)]
    rows = ranged.groupBy("__range", key, order_col).agg(F.max(F.struct(*others)).alias("__row")).select("*", "__row.*").drop("__row")
    # One row for each task of the shuffle before.
    begins = ranged.groupBy("__range").agg(F.min(F.struct(key, order_col)).alias("__begin"))
    begins = begins.select("__range", F.lead("__begin").over(Window.orderBy("__range")).alias("__begin"))
    within = F.lead(order_col).over(Window.partitionBy("__range", key).orderBy(order_col))
    beyond = F.when(F.col(f"__begin.{key}").eqNullSafe(F.col(key)), F.col(f"__begin.{order_col}"))
    found = rows.withColumn(out, within).join(F.broadcast(begins), "__range", "left")
    return found.withColumn(out, F.coalesce(out, beyond)).select(*df.columns, out)
