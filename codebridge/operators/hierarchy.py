"""Operators over prefix-coded hierarchies and code lists.

A hierarchy such as division (2 digits) > group (3) > class (4) is encoded in
code prefixes, so levels come from ``substring`` and lengths: no recursion and
no join. Widths are arguments, so any prefix-coded classification works.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import exact_width, prefix_if_long, remove_chars, split_list

CNAE_LEVELS = {"cnae_divisao": 2, "cnae_grupo": 3, "cnae_classe": 4}


def with_prefix_levels(df: DataFrame, code: str, levels: Mapping[str, int]) -> DataFrame:
    """Fill every level up to the code's length: ``'101'`` gives ``('10', '101', null)``."""
    return df.withColumns({name: prefix_if_long(code, width) for name, width in levels.items()})


def with_exact_levels(df: DataFrame, code: str, levels: Mapping[str, int]) -> DataFrame:
    """Put the code only in the level whose width equals its length: ``'101'`` gives ``(null, '101', null)``."""
    return df.withColumns({name: exact_width(code, width) for name, width in levels.items()})


def explode_code_list(
    df: DataFrame,
    column: str,
    separator_regex: str,
    drop_chars: str = "",
) -> DataFrame:
    """One row per item of a delimited list held in ``column``, other columns repeated.

    ``drop_chars`` are removed first (markers such as ``*``), the list is split
    at ``separator_regex`` and each item is trimmed. A null list keeps its row
    once with a null item; an empty item stays as ``''``.
    """
    cleaned = remove_chars(column, drop_chars) if drop_chars else F.col(column)
    return df.withColumn(column, F.explode_outer(split_list(cleaned, separator_regex)))


def posexplode_list(df: DataFrame, column: str, separator_regex: str, pos_name: str, item_name: str) -> DataFrame:
    """One row per list item with its 1-based position; a null list gives one row of nulls."""
    items = split_list(column, separator_regex)
    exploded = df.select("*", F.posexplode_outer(items).alias("__pos", item_name))
    return exploded.withColumn(pos_name, (F.col("__pos") + 1).cast("int")).drop("__pos")


def flag_codes(code: str, values: Sequence[str], note: str):
    """``note`` when the code is one of ``values``, else ``''`` (also for a null code)."""
    return F.when(F.col(code).isin(*values), F.lit(note)).otherwise(F.lit(""))
