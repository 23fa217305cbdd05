"""Load checks run before publishing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (all columns as stored, nulls equal) and repeats of one table.

    One aggregate over all columns gives both numbers: the sum of the group
    sizes is the row count and the number of groups is the distinct count.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    totals = groups.agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("long").alias("n_repeated"),
    )


def duplicate_input_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``repeated_rows`` of every named table, one row each."""
    parts = [repeated_rows(df, name) for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
