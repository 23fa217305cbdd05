"""Per-key row counts and mapping cardinality.

Counts are computed with ``groupBy().count()``, which Spark aggregates
partially on each input partition before the shuffle, and joined back to the
rows. A window partitioned by the key would give the same numbers but send
every row of a key to one task, which a key holding a third of the table
would turn into a straggler. Null keys form one group, as in a lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebridge.operators.joins import lookup_join


def _row_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_group_count(
    df: DataFrame,
    keys: str | Sequence[str],
    name: str,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append ``name``: the number of rows of ``df`` sharing this row's key.

    ``stage``, when given, materializes the per-key counts (for instance
    writes and reads them back) before the join, so the join is planned from
    their real size: a broadcast when there are few keys, and the rows are
    then never shuffled.
    """
    key_list = [keys] if isinstance(keys, str) else list(keys)
    counts = _row_counts(df, key_list, name)
    if stage is not None:
        counts = stage(counts)
    return lookup_join(df, counts, key_list, null_safe=True)


def grade_cardinality(rows_per_first: Column | str, rows_per_second: Column | str) -> Column:
    """Label a pair as ``first:second`` cardinality.

    ``rows_per_first`` counts rows sharing the first key, ``rows_per_second``
    rows sharing the second key: ``1:1`` when both are one, ``1:n`` when only
    the first key repeats, ``n:1`` when only the second repeats, else ``n:n``.
    """
    a = F.col(rows_per_first) if isinstance(rows_per_first, str) else rows_per_first
    b = F.col(rows_per_second) if isinstance(rows_per_second, str) else rows_per_second
    return (
        F.when((a == 1) & (b == 1), "1:1")
        .when((a > 1) & (b == 1), "1:n")
        .when((a == 1) & (b > 1), "n:1")
        .otherwise("n:n")
    )


def with_cardinality(
    df: DataFrame,
    first_key: str,
    second_key: str,
    rows_per_first: str,
    rows_per_second: str,
    out: str = "cardinalidade",
) -> DataFrame:
    """Append both row counts and the ``first:second`` cardinality label."""
    # Both counts come from the rows themselves, not one from the result of joining the other.
    counted = lookup_join(df, _row_counts(df, [second_key], rows_per_second), [second_key], null_safe=True)
    counted = lookup_join(counted, _row_counts(df, [first_key], rows_per_first), [first_key], null_safe=True)
    return counted.withColumn(out, grade_cardinality(rows_per_first, rows_per_second))


def one_to_one_status(cardinality: Column | str, typical: str = "típica", atypical: str = "não típica") -> Column:
    """``typical`` for a one-to-one pair, ``atypical`` otherwise."""
    c = F.col(cardinality) if isinstance(cardinality, str) else cardinality
    return F.when(c == "1:1", F.lit(typical)).otherwise(F.lit(atypical))
