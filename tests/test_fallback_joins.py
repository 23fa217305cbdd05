"""With broadcasting off, the lookups fall back to sort-merge joins and give the same rows.

This is the path a lookup table takes once it outgrows the broadcast bound; a hot
code holding half the registry is included, for adaptive execution to split.
"""

from __future__ import annotations

import collections
from datetime import datetime

import pytest

import oracle
from codebridge.operators import with_group_count
from codebridge.plans import establishments
from codebridge.sources.tables import SCHEMAS

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in NO_BROADCAST}
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_code_counts_without_broadcast(no_broadcast):
    # Made-up registry rows: one code holds half of them, some codes are null.
    t = datetime(2025, 1, 1)
    rows = [(i, "1011-2/01" if i % 2 == 0 else (None if i % 7 == 0 else f"{i % 13:07d}"), None, "SP", "1", None, "ATIVA", t, t, t) for i in range(400)]
    records = no_broadcast.createDataFrame(rows, SCHEMAS["establishments"]).repartition(8)
    counted = with_group_count(establishments.with_clean_code(records).select("est_id", "cnae"), "cnae", "n")
    got = collections.Counter((r.cnae, r.n) for r in counted.collect())
    codes = [None if c is None else "".join(ch for ch in c if ch.isdigit()) for c in (r[1] for r in rows)]
    sizes = collections.Counter(codes)
    assert got == collections.Counter((c, sizes[c]) for c in codes)
