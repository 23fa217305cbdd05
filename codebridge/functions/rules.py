"""Ordered first-match rules, folded into one ``CASE WHEN`` expression.

A rule says: when the code in ``column`` is one of ``codes`` (compared as
text), the label is ``label``. Rules are tried in order and the first that
matches wins; when none does the result is ``default`` (null by default).
Because the whole list becomes a single expression, applying it needs no join
and no shuffle, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    codes: tuple[str, ...]
    label: str

    def condition(self) -> Column:
        # Codes are compared as text, so '05' never equals '5'.
        return F.col(self.column).isin(*[str(c) for c in self.codes])


def first_match(rules: Sequence[Rule], default: str | None = None) -> Column:
    """The label of the first rule whose condition holds, else ``default``."""
    if not rules:
        return F.lit(default).cast("string")
    expr = F.when(rules[0].condition(), F.lit(rules[0].label))
    for rule in rules[1:]:
        expr = expr.when(rule.condition(), F.lit(rule.label))
    return expr.otherwise(F.lit(default).cast("string"))


def first_failed_check(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose predicate is not true, else null.

    Each check is ``(name, passes)``; a null ``passes`` counts as failing.
    """
    expr = None
    for name, passes in checks:
        failing = ~F.coalesce(passes, F.lit(False))
        expr = F.when(failing, F.lit(name)) if expr is None else expr.when(failing, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")
