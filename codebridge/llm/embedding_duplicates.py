"""Near-duplicate embeddings by randomly rotated binary codes.

Equal vectors are folded into one first. Each vector is then at home at the
nearest of a fixed set of random directions and visits all others that are
nearly as close, so that two linked vectors meet at each other's home.

Visitors send only a code: the signs of their components after a random
rotation, with a factor that corrects for what the signs lose. The factor makes
the inner product with another vector an unbiased estimate, whose error has a
known spread. Pairs whose estimate is too far below the limit are ruled out;
for the few others the full vectors are fetched and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.llm.components import connected_components
from codebridge.llm.staging import spread, stage
from codebridge.llm.tiles import TILE_ROWS, by_tile, tile_groups
from codebridge.llm.vectors import unit_rows, usable

ANCHORS = 1024
SEED = 42
# Spreads allowed for: of pairs right at the limit, 1 in 400 fails to meet at one
# of its two homes, and 1 in 30,000 is ruled out by its estimate there. A pair is
# lost only if that happens at both.
MEETING_SPREADS, ESTIMATE_SPREADS = 3.5, 4.0


def rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(dims, dims)))[0]


def anchor_directions(dims: int) -> np.ndarray:
    rows = np.random.default_rng(SEED + 1).normal(size=(ANCHORS, dims))
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def encode(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated vector, and its correction factor: the cosine between signs and vector."""
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def may_link(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray, least_cosine: float) -> np.ndarray:
    """Which pairs of rotated vectors and codes can reach ``least_cosine``."""
    dims = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    estimate = turned.astype(np.float32) @ signs.T / (np.sqrt(dims) * factors.astype(np.float32))
    # The signs lose a part at right angles to the vector; only the other vector's own part at right angles meets it.
    error = np.sqrt((1 - factors**2).clip(0) / factors**2 * (1 - least_cosine**2) / max(dims - 1, 1))
    return estimate >= (least_cosine - ESTIMATE_SPREADS * error - 1e-5).astype(np.float32)


def visited(near: np.ndarray, dims: int, least_cosine: float) -> np.ndarray:
    """Which anchors each vector visits, given its cosines with all of them."""
    reach = MEETING_SPREADS * np.sqrt((1 - least_cosine**2) / dims)
    return near >= near.max(axis=1, keepdims=True) - np.float32(reach)


def _send(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """Each vector's code at every anchor it visits; the full vector only at its home."""

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dims, part in frame.groupby(frame["embedding"].str.len()):
                turn, directions = rotation(dims), anchor_directions(dims).T
                for i in range(0, len(part), 1024):
                    rows = part.iloc[i : i + 1024]
                    units = unit_rows(rows["embedding"])
                    codes, factors = encode(units @ turn)
                    near = units.astype(np.float32) @ directions
                    home = near.argmax(axis=1)
                    row, anchor = np.nonzero(visited(near, dims, least_cosine))
                    at_home = anchor == home[row]
                    vectors = rows["embedding"].to_numpy()[row]
                    vectors[~at_home] = None
                    packed = np.array([c.tobytes() for c in codes], object)[row]
                    columns = {"anchor": dims * ANCHORS + anchor, "vec_id": rows["vec_id"].to_numpy()[row], "code": packed}
                    yield pd.DataFrame({**columns, "factor": factors[row], "at_home": at_home, "embedding": vectors})

    kind = distinct.schema["embedding"].dataType.simpleString()
    schema = f"anchor long, vec_id long, code binary, factor double, at_home boolean, embedding {kind}"
    return distinct.select("vec_id", "embedding").mapInPandas(send, schema)


def _compare(sent: DataFrame, distinct: DataFrame, least_cosine: float, tile_rows: int) -> DataFrame:
    """``vec_id, linked_to, n_links``: rows that join linked vectors, and rows that count a vector's links."""

    def survivors(tile: pd.DataFrame) -> pd.DataFrame:
        homes = np.flatnonzero(tile["at_home"])
        kept = np.zeros(len(tile), bool)
        if len(homes):
            codes = np.frombuffer(b"".join(tile["code"]), np.uint8).reshape(len(tile), -1)
            turned = unit_rows(tile["embedding"].iloc[homes])
            turned = turned @ rotation(turned.shape[1])
            for i in range(0, len(homes), 256):
                part = homes[i : i + 256]
                close = may_link(turned[i : i + 256], codes, tile["factor"].to_numpy(), least_cosine)
                close[np.arange(len(part)), part] = False
                kept |= close.any(axis=0)
                kept[part] |= close.any(axis=1)
        return tile.loc[kept, ["anchor", "i", "j", "chunk", "vec_id", "at_home"]]

    def exact(tile: pd.DataFrame) -> pd.DataFrame:
        ids, copies, chunk, at_home = (tile[c].to_numpy() for c in ("vec_id", "copies", "chunk", "at_home"))
        units, homes = unit_rows(tile["embedding"]), np.flatnonzero(at_home)
        dims = units.shape[1]
        turned, near = units @ rotation(dims), units.astype(np.float32) @ anchor_directions(dims).T
        codes, factors = encode(turned)
        close = np.empty((len(homes), len(tile)), bool)
        counts = np.zeros(len(tile), np.int64)
        for i in range(0, len(homes), 256):
            part = homes[i : i + 256]
            linked = units[part] @ units.T >= least_cosine
            linked[np.arange(len(part)), part] = True
            close[i : i + 256] = linked
            linked = linked & may_link(turned[part], codes, factors, least_cosine) | linked & at_home
            linked[np.arange(len(part)), part] = False
            if tile["i"].iloc[0] != tile["j"].iloc[0]:  # pairs within a chunk are counted in its own tile
                linked &= chunk[part, None] != chunk
            counts[part] += linked @ copies
            # A visitor counts its links at its own home. Those that are not found there count here for both.
            there = visited(near[part], dims, least_cosine)[:, near.argmax(axis=1)]
            there &= may_link(turned, codes[part], factors[part], least_cosine).T
            counts += copies[part] @ (linked & ~there & ~at_home)
        node, root = tile_groups(close)
        counted = pd.DataFrame({"vec_id": ids, "linked_to": ids, "n_links": counts})
        return pd.concat([counted[counts > 0], pd.DataFrame({"vec_id": ids[node], "linked_to": ids[root], "n_links": 0})])

    few = by_tile(sent, "vec_id", tile_rows).applyInPandas(
        survivors, "anchor long, i int, j int, chunk int, vec_id long, at_home boolean"
    )
    few = stage(few, "vector-candidates").join(distinct, "vec_id")
    tiles = spread(few, "anchor", "i", "j").groupBy("anchor", "i", "j")
    return tiles.applyInPandas(exact, "vec_id long, linked_to long, n_links long")


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.95, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id`` long, ``embedding``).

    Two vectors link if their cosine is ``least_cosine`` or more. ``n_links``
    counts the other rows a vector links with, ``component_id`` is the smallest
    ``vec_id`` it can reach, and ``kept`` marks the row that stands for its
    component. Vectors that are null, zero or have null or non-finite components
    link with nothing, and vectors of different lengths never link. Repeated
    rows link with each other. Other columns are ignored.
    """
    vector = F.when(usable(F.col("embedding")) & F.col("vec_id").isNotNull(), F.col("embedding"))
    own = stage(vectors.select("vec_id", vector.alias("embedding")), "vectors")
    distinct = own.where(F.col("embedding").isNotNull()).groupBy("embedding")
    distinct = stage(distinct.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    # Rows may share an id, so vectors are told apart by a number of their own.
    distinct = stage(distinct.withColumn("vec_id", F.monotonically_increasing_id()), "numbered-vectors")
    found = stage(_compare(stage(_send(distinct, least_cosine), "anchors"), distinct, least_cosine, tile_rows), "vector-links")
    groups = connected_components(found.select("vec_id", "linked_to"))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    known = distinct.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
    known = stage(
        known.select("embedding", "first_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component")),
        "vector-groups",
    )
    least = stage(known.groupBy("component").agg(F.min("first_id").alias("component_id")), "vector-components")
    known = stage(known.join(least, "component").select("embedding", "n_links", "component_id"), "known-vectors")
    named = own.join(known, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
