"""Lookup joins that keep every row of the left table.

Keys on the right are renamed before the join and dropped by name after it,
so both sides may come from one source table without Spark confusing their
columns. Matching can be null-safe (null equals null), which is what a
lookup of a missing code against a missing code needs.

No broadcast is forced. Spark plans a broadcast hash join when its size
estimate of the right side is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-checks that against the real shuffle size at run
time; a right side that is not small is sort-merge joined, with skewed
partitions split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KeySpec = str | Sequence[str] | Sequence[tuple[str, str]]


def _key_pairs(on: KeySpec) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    pairs = []
    for k in on:
        pairs.append((k, k) if isinstance(k, str) else (k[0], k[1]))
    return pairs


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: KeySpec,
    how: str = "left",
    null_safe: bool = True,
) -> DataFrame:
    """Join ``right`` to ``left`` on key pairs ``(left_col, right_col)``.

    The right key columns do not appear in the result; every other column of
    ``right`` is added, so callers select the columns they want first.
    A left row with several matches is repeated once per match.
    """
    pairs = _key_pairs(on)
    renamed = {rk: f"__lookup_key_{i}" for i, (_, rk) in enumerate(pairs)}
    right_renamed = right.withColumnsRenamed(renamed)
    cond: Column | None = None
    for lk, rk in pairs:
        lc, rc = left[lk], right_renamed[renamed[rk]]
        term = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = term if cond is None else cond & term
    joined = left.join(right_renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())


def natural_lookup(left: DataFrame, right: DataFrame, how: str = "left", null_safe: bool = True) -> DataFrame:
    """Join on every column name the two tables share."""
    common = [c for c in left.columns if c in set(right.columns)]
    if not common:
        raise ValueError("tables share no column to join on")
    return lookup_join(left, right, common, how=how, null_safe=null_safe)


def mark_membership(
    df: DataFrame,
    column: str | Column,
    values: DataFrame,
    value_col: str,
    out: str,
) -> DataFrame:
    """Add a boolean ``out``: true when ``column`` equals some ``value_col`` of ``values``.

    The value list is made distinct first, so the left table is never
    repeated; a null code is never a member.
    """
    distinct_values = values.select(F.col(value_col).alias("__member")).where(F.col("__member").isNotNull()).distinct()
    probe = F.col(column) if isinstance(column, str) else column
    joined = df.join(distinct_values, probe == F.col("__member"), "left")
    return joined.withColumn(out, F.col("__member").isNotNull()).drop("__member")
