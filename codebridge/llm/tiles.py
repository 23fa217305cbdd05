"""Comparing rows that meet at anchors, in tiles of bounded size.

Every row is at home at one anchor and visits others. Rows at home are compared
with all rows at their anchor. An anchor that draws many rows is cut into
chunks, and each pair of chunks is a tile of its own, so the largest group of
similar rows is spread over as many tasks as it needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from codebridge.llm.staging import spread

TILE_ROWS = 8192


def by_tile(sent: DataFrame, key: str, tile_rows: int = TILE_ROWS) -> GroupedData:
    """Group a staged table with an ``anchor`` column into tiles; ``key`` tells rows apart.

    Adds ``chunk``, and ``i`` and ``j``, the chunks a tile compares.
    """
    # At most one row for each anchor, of which there is a fixed number.
    chunks = F.broadcast(sent.groupBy("anchor").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("chunks")))
    tiles = sent.join(chunks, "anchor").withColumn("chunk", F.pmod(F.xxhash64(key), F.col("chunks")).cast("int"))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")
    tiles = tiles.withColumns({"i": F.least("chunk", "other"), "j": F.greatest("chunk", "other")}).drop("other")
    return spread(tiles, "anchor", "i", "j").groupBy("anchor", "i", "j")


def tile_groups(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked row of a tile with the first of those it hangs together with.

    ``close[h, r]`` says whether home ``h`` links with row ``r``; every home links
    with itself. Gives one link for each row, however many pairs there are.
    """
    left = close.sum(axis=1) > 1
    nodes, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while left.any():
        start = int(left.argmax())
        group, fresh = close[start].copy(), np.array([start])
        left[start] = False
        while len(fresh):
            fresh = np.flatnonzero(left)
            fresh = fresh[close[np.ix_(fresh, np.flatnonzero(group))].any(axis=1)]
            left[fresh] = False
            group |= close[fresh].any(axis=0)
        nodes.append(np.flatnonzero(group))
        roots.append(np.full(group.sum(), group.argmax()))
    return np.concatenate(nodes), np.concatenate(roots)
