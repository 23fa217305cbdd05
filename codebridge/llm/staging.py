"""Staged tables and evenly dealt rows, for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codebridge.sources.staging import stage

__all__ = ["spread", "stage"]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to the session's full number of shuffle partitions by ``keys``.

    For steps whose work is large for few bytes, where adaptive execution
    would merge the partitions by size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
