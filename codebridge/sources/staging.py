"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage: a task rerun after an executor is lost reads
the table instead of computing everything before it again. Spark also plans
what follows from the table's real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from codebridge.sources.sinks import write_table
from codebridge.workspace import new_run_folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, new_run_folder(spark, label)))
