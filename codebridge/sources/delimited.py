"""Delimited text: the regional product list in, published tables out.

Reading declares every column as text, so codes keep their leading zeros and
are never parsed as numbers. Quotes follow the usual spreadsheet convention
(a quote inside a quoted value is doubled), so a separator inside a quoted
label does not split it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from codebridge.sources.tables import check_columns, lower_names

LATIN1 = "ISO-8859-1"
# Marker given to the reader as its null text: an unquoted empty field is
# still null and a quoted empty string stays '', which the default (the empty
# string for both) would merge. The control character never occurs in text.
NULL_MARKER = "\u0001"


def read_text_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sep: str = ";",
    encoding: str = LATIN1,
) -> DataFrame:
    """Read a headed delimited file with every column as text.

    Header names match ``columns`` case-insensitively and a missing one is
    an error. Unquoted empty fields and quoted empty strings both come back
    as text to be cleaned by the caller; nothing is parsed.
    """
    header = spark.read.option("header", True).option("sep", sep).option("encoding", encoding).csv(path).columns
    check_columns(header, columns, path)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return lower_names(df)


def write_text_table(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> str:
    """Write ``df`` as headed delimited text, replacing an earlier copy.

    Values are quoted where needed, a quote inside a value is doubled, null
    is an empty field and the empty string is ``""``, so the two stay apart.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_written_text_table(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Read back a file of ``write_text_table`` with every column as text, nulls and '' apart."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
