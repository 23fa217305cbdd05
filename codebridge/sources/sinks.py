"""Writing result tables.

Published tables are written with Spark's overwrite mode, which removes the
earlier copy first. A write that is stopped therefore leaves no table until the
job is run again; the rerun replaces whatever the failed attempt left behind.

Checks that set rows aside write passing and failing rows in one pass, as the
two partitions of one folder (``outcome=passed`` and ``outcome=quarantined``),
so the input is read once and each part is a table on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PASSED = "passed"
QUARANTINED = "quarantined"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` to ``path``, replacing an earlier copy; returns the path."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return path


def write_split(df: DataFrame, reason_col: str, root: str) -> tuple[str, str]:
    """Write rows with a null ``reason_col`` as passed and the others as quarantined.

    Returns the folders of the passed and the quarantined rows.
    """
    outcome = F.when(F.col(reason_col).isNull(), F.lit(PASSED)).otherwise(F.lit(QUARANTINED))
    df.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(root)
    return f"{root}/outcome={PASSED}", f"{root}/outcome={QUARANTINED}"


def read_outcome(spark: SparkSession, root: str, outcome: str, schema: StructType) -> DataFrame:
    """Read back the passed or quarantined rows of a split write.

    ``schema`` is that of the rows written. The filter on the partition
    column prunes the other part, and a part with no rows reads as empty.
    """
    with_outcome = StructType([*schema.fields, StructField("outcome", StringType(), True)])
    return spark.read.schema(with_outcome).parquet(root).where(F.col("outcome") == outcome).drop("outcome")
