"""Nearest neighbours by cosine, through products of 8-bit integers.

All vectors are cut into blocks. Each stays where its block is, and only the
queries, which are far fewer, are copied to every block. A block's vectors and a
batch of queries make a tile: both are rounded to 8-bit integers and multiplied
as matrices. The rounding errors bound how far each product can be from the true
cosine, so pairs that cannot be among the nearest are ruled out for certain.
Those left are computed again in double precision, and heaps merge the tiles'
results. The answer is therefore exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.llm.staging import spread, stage
from codebridge.llm.vectors import unit_rows, usable

BLOCK_ROWS = 16_384
PAIRS = "query_id long, query_hash long, vec_id long, score double"


def to_int8(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the scale of each row, and the length of its rounding error."""
    scale = np.abs(rows).max(axis=1, keepdims=True) / 127
    whole = np.rint(rows / scale)
    error = np.linalg.norm(rows - whole * scale, axis=1)
    return whole.astype(np.int8), scale[:, 0], error


class Block(NamedTuple):
    """Vectors of equal length: ids, hashes, unit vectors, and those as integers with their scales and errors."""

    ids: np.ndarray
    hashes: np.ndarray
    units: np.ndarray
    whole: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Block:
        units = unit_rows(rows["embedding"])
        whole, scale, error = to_int8(units)
        # Products of up to 1,040 components are whole numbers that single precision holds exactly.
        kind = np.float32 if units.shape[1] <= 1040 else np.float64
        return cls(rows["vec_id"].to_numpy(np.int64), rows["hash"].to_numpy(np.int64), units, whole.astype(kind), scale, error)


def tile_nearest(queries: Block, rows: Block, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` rows with the largest cosine for each query, ties to smaller ids; the query's own row doesn't count."""
    for i in range(0, len(queries.ids), 256):
        ids, hashes, units, whole, scale, error = (part[i : i + 256] for part in queries)
        near = (whole @ rows.whole.T) * scale[:, None] * rows.scale
        slack = error[:, None] + (1 + error[:, None]) * rows.error + 1e-12
        near[(ids[:, None] == rows.ids) & (hashes[:, None] == rows.hashes)] = -np.inf
        least = np.partition(near - slack, -k, axis=1)[:, -k] if len(rows.ids) > k else np.full(len(near), -2.0)
        row, column = np.nonzero((near + slack >= least[:, None]) & np.isfinite(near))
        # Many equal vectors leave many pairs, so they are computed in portions.
        score = [(units[row[p : p + 65_536]] * rows.units[column[p : p + 65_536]]).sum(axis=1) for p in range(0, len(row), 65_536)]
        score = np.concatenate([np.empty(0), *score])
        order = np.lexsort((rows.ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column, score = row[best], column[best], score[best]
        yield pd.DataFrame({"query_id": ids[row], "query_hash": hashes[row], "vec_id": rows.ids[column], "score": score})


def nearest(vectors: DataFrame, is_query: str, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score, query_hash``: for every query the ``k`` nearest of all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. Vectors that are null, zero or have null or non-finite components
    take no part, nor do rows without an id. Vectors are only compared with those
    of their length. Rows equal in both columns count once. Different vectors may
    share an id: each is found, and asks, on its own, and ``query_hash``, the
    hash of the query's vector, tells their answers apart. A query with fewer
    than ``k`` candidates gets them all.
    """
    known = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
    known = stage(known, "vectors").withColumns({"dims": F.size("embedding"), "hash": F.xxhash64("embedding")})
    n_blocks = max(1, -(-known.count() // block_rows))
    block = F.pmod(F.xxhash64("vec_id", "hash"), F.lit(n_blocks)).cast("int")
    rows = known.select("*", block.alias("block"), F.lit(False).alias("asks"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    queries = known.where(is_query).select("*", every_block.alias("block"), F.lit(True).alias("asks"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A block's own vectors come first and are kept; then its queries pass by in batches."""
        at, parts, held = None, [], None
        for frame in frames:
            for (dims, block, asks), part in frame.groupby(["dims", "block", "asks"]):
                if (dims, block) != at:
                    at, parts, held = (dims, block), [], None
                if not asks:
                    parts.append(part)
                elif parts:
                    held = held or Block.of(pd.concat(parts))
                    yield from tile_nearest(Block.of(part), held, k)

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pairs come in order of their queries, so one heap is enough."""
        def ranked() -> list[tuple]:
            return [(query[0], r + 1, -v, s, query[1]) for r, (s, v) in enumerate(sorted(heap, reverse=True))]

        columns = ["query_id", "rank", "vec_id", "score", "query_hash"]
        query, heap = None, []
        for frame in frames:
            found = []
            for *asking, vec, score in frame.itertuples(index=False):
                if asking != query:
                    found += ranked()
                    query, heap = asking, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec))
            yield pd.DataFrame(found, columns=columns)
        yield pd.DataFrame(ranked(), columns=columns)

    tiles = spread(rows.unionByName(queries), "dims", "block").sortWithinPartitions("dims", "block", "asks")
    pairs = spread(tiles.mapInPandas(compare, PAIRS), "query_id", "query_hash").sortWithinPartitions("query_id", "query_hash")
    return pairs.mapInPandas(merge, "query_id long, rank int, vec_id long, score double, query_hash long")
