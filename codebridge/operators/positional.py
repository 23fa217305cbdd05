"""Operators for tables whose meaning depends on row position.

Sheets arrive as positioned cells: ``_file`` names the file and ``_row`` is
its 1-based, gap-free row number. Preambles, headers and footnotes are cut
by position per file, with the file's last row number found by an aggregate
joined back (one small row per file), so files never affect each other and
no row order is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import slug_column


def body_rows(
    df: DataFrame,
    header_row: int,
    footer_rows: int = 0,
    file_col: str = "_file",
    row_col: str = "_row",
) -> DataFrame:
    """Rows after ``header_row`` and before the last ``footer_rows`` rows of each file."""
    if footer_rows == 0:
        return df.where(F.col(row_col) > header_row)
    last = df.groupBy(file_col).agg(F.max(row_col).alias("__last_row"))
    with_last = df.join(last, file_col, "inner")
    kept = with_last.where((F.col(row_col) > header_row) & (F.col(row_col) <= F.col("__last_row") - footer_rows))
    return kept.select(*df.columns)


def header_cells(
    df: DataFrame,
    header_row: int,
    cell_cols: list[str],
    file_col: str = "_file",
    row_col: str = "_row",
) -> DataFrame:
    """One row per non-null cell of each file's header row: file, 1-based position, text, slug."""
    header = df.where(F.col(row_col) == header_row)
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(c).alias("header")) for i, c in enumerate(cell_cols)])
    exploded = header.select(F.col(file_col), F.inline(cells)).where(F.col("header").isNotNull())
    return exploded.withColumn("slug", slug_column("header"))


def assert_unique_slugs(cells: DataFrame, file_col: str = "_file") -> DataFrame:
    """Fail the job when two header cells of one file give the same slug.

    The check runs inside Spark with ``raise_error``, so it needs no collect:
    any action on the result fails on a collision.
    """
    counts = cells.groupBy(file_col, "slug").agg(F.count(F.lit(1)).alias("__n"))
    checked = cells.join(counts, [file_col, "slug"], "inner")
    guard = F.when(
        F.col("__n") > 1,
        F.raise_error(F.concat(F.lit("duplicate column name after slugging: "), F.col("slug"))),
    )
    return checked.withColumn("__guard", guard).where(F.col("__guard").isNull()).select(*cells.columns)
