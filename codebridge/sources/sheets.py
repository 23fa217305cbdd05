"""Naming the cells of positioned sheet rows from their header row.

A sheet arrives as ``_file``, ``_row`` and cells ``c1..cN``. The header row
is found by position, its texts are slugged into safe names, and each file's
header is joined to its rows to pick cells by name, so a file whose columns
come in another order is still read correctly, however many files there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import slug_column


def cell_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("c") and c[1:].isdigit()]


def _file_headers(df: DataFrame, header_row: int) -> DataFrame:
    """``_file, __slugs``: the slugged header texts of every file in the order of its cells."""
    header = F.when(F.col("_row") == header_row, F.array(*cell_columns(df)))
    headers = df.groupBy("_file").agg(F.max(header).alias("header"))
    slugs = F.coalesce(F.transform("header", slug_column), F.array().cast("array<string>"))
    return headers.select("_file", slugs.alias("__slugs"))


def _header_error(slugs: Column, wanted: Iterable[str]) -> Column:
    """What is wrong with a file's header, or null."""
    missing = F.array_except(F.array(*map(F.lit, wanted)), slugs)
    named = F.filter(slugs, lambda s: s.isNotNull())
    return F.when(F.size(missing) > 0, F.concat(F.lit("expected header(s) missing: "), F.array_join(missing, ", "))).when(
        F.size(named) > F.size(F.array_distinct(named)), "two header cells give the same column name"
    )


def check_headers(df: DataFrame, header_row: int, wanted: Iterable[str]) -> None:
    """Raise unless every file has each of the ``wanted`` slugs, and no slug twice, in its header row."""
    error = F.concat(F.coalesce("_file", F.lit("sheet")), F.lit(": "), _header_error(F.col("__slugs"), wanted))
    files = _file_headers(df, header_row).agg(F.count(F.lit(1)).alias("n"), F.min(error).alias("error")).first()
    if files["error"] or not files["n"]:
        raise ValueError(files["error"] or f"no header found at row {header_row}")


def with_named_cells(df: DataFrame, header_row: int, wanted: Mapping[str, str]) -> DataFrame:
    """Add a column for each wanted header, holding that cell of every row.

    ``wanted`` maps a header's slug to the column's name. Raises when a file
    lacks one of the headers, or when two header cells of a file share a slug.
    """
    check_headers(df, header_row, wanted)
    cells = F.array(*cell_columns(df))
    named = {name: F.get(cells, (F.array_position("__slugs", slug) - 1).cast("int")) for slug, name in wanted.items()}
    return df.join(_file_headers(df, header_row), "_file").withColumns(named).drop("__slugs")


def rows_below_header(df: DataFrame, header_row: int, wanted: Iterable[str]) -> DataFrame:
    """Rows after ``header_row``; reading them fails if that row of a file lacks one of the ``wanted`` slugs.

    The header is checked as it is passed over, so this needs no job of its own.
    """
    slugs = F.transform(F.array(*cell_columns(df)), slug_column)
    missing = F.array_except(F.array(*map(F.lit, wanted)), slugs)
    text = F.concat(F.coalesce("_file", F.lit("sheet")), F.lit(f": expected header(s) missing in row {header_row}: "), F.array_join(missing, ", "))
    at_header = F.when(F.size(missing) > 0, F.raise_error(text).cast("boolean")).otherwise(False)
    # One condition, so that the header can't be left out before it is checked.
    return df.where(F.when(F.col("_row") == header_row, at_header).otherwise(F.col("_row") > header_row))
