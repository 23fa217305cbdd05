"""SimHash near-duplicate detection by anchor-point covering.

A text's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it set. Two fingerprints are linked when they differ in
at most ``max_distance`` bits. To find the links without comparing everything
with everything, the words of a covering code serve as anchors. Each
fingerprint is at home at its nearest anchor and is also sent to every anchor
at most ``max_distance`` bits further away than that. Of two linked
fingerprints, the one further from its own home then meets the other at the
other's home (triangle inequality), so no link is missed and each anchor only
compares the fingerprints at home there with those sent to it.

The distance to the nearest anchor never exceeds the code's covering radius,
so this is the covering-radius rule with each fingerprint's own radius: about
38 anchors for each fingerprint instead of several hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.llm.components import connected_components
from codebridge.llm.staging import stage
from codebridge.llm.tiles import TILE_ROWS, by_tile, tile_groups

SEED = 42


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text as an unsigned integer; zero if it has no words."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ones, n = np.zeros(64, np.int64), len(starts)
    ends = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, 65_536):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[i : i + 65_536], ends[i : i + 65_536])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of each document's whole text."""

    # Ids stay in Arrow, as pandas would round large ones beside a null.
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = np.array([text_fingerprint(t, shingle_words) for t in part["text"].to_pylist()], "<u8")
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "fingerprint": prints.view("<i8")})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(batches, f"doc_id {id_type}, fingerprint long")


def anchors() -> np.ndarray:
    """The 4,096 words of a linear code of length 64 with hashed generator words.

    Random linear codes cover space almost as evenly as any code of their size.
    """
    words = np.zeros(1, np.uint64)
    for k in range(12):
        words = np.concatenate([words, words ^ np.uint64(xxhash.xxh64_intdigest(bytes([k]), SEED))])
    return words


def to_anchors(prints: np.ndarray, words: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the fingerprint, anchor, and whether it is at home there, for all that must meet."""
    apart = np.bitwise_count(prints[:, None] ^ words[None, :])
    home = apart.argmin(axis=1)
    row, anchor = np.nonzero(apart <= apart[np.arange(len(prints)), home][:, None] + np.uint8(max_distance))
    return row, anchor, anchor == home[row]


def linked_groups(prints: np.ndarray, at_home: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint linked in this tile, with one that stands for all it hangs together with."""
    unsigned, homes = prints.view(np.uint64), np.flatnonzero(at_home)
    close = np.empty((len(homes), len(prints)), bool)
    for i in range(0, len(homes), 256):
        close[i : i + 256] = np.bitwise_count(unsigned[homes[i : i + 256], None] ^ unsigned[None, :]) <= max_distance
    node, root = tile_groups(close)
    return prints[node], prints[root]


def fingerprint_links(prints: DataFrame, max_distance: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links that join all fingerprints reachable through steps of ``max_distance`` bits.

    ``prints`` has one distinct, non-null ``fingerprint`` a row. An anchor that
    draws more than ``tile_rows`` of them is compared in pairs of chunks, each
    in a task of its own.
    """

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = anchors()
        for frame in frames:
            own = frame["fingerprint"].to_numpy(np.int64)
            for i in range(0, len(own), 1024):
                part = own[i : i + 1024]
                row, anchor, at_home = to_anchors(part.view(np.uint64), words, max_distance)
                yield pd.DataFrame({"anchor": anchor.astype(np.int32), "fingerprint": part[row], "at_home": at_home})

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        node, root = linked_groups(tile["fingerprint"].to_numpy(np.int64), tile["at_home"].to_numpy(bool), max_distance)
        return pd.DataFrame({"fingerprint": node, "linked_to": root})[node != root]

    sent = stage(prints.select("fingerprint").mapInPandas(send, "anchor int, fingerprint long, at_home boolean"), "anchors")
    return by_tile(sent, "fingerprint", tile_rows).applyInPandas(compare, "fingerprint long, linked_to long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (hex) ``, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that can be reached through
    fingerprints at most ``max_distance`` bits apart. Null, empty and blank
    texts have fingerprint zero and link like any other. Repeated rows each get
    a row. Null ids never become a component's id unless it has no other.
    Other columns are ignored.
    """
    own = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(own.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_distance))
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = stage(grouped, "fingerprint-groups")
    least = stage(grouped.groupBy("component").agg(F.min("least_id").alias("component_id")), "components")
    members = stage(grouped.join(least, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return own.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
