"""Packing tokenised documents into training sequences of a fixed capacity.

Documents of equal length are interchangeable, so the packing is planned on
the counts of documents by length: at most ``capacity`` numbers, whatever the
size of the corpus. Planning has two steps:

1. Martello-Toth reduction. For the longest documents left, a small set that
   provably dominates every other way to fill their sequence is fixed for
   good: the document alone where nothing fits beside it, with a document that
   fills the sequence exactly, or with the longest that fits where no two do.
2. Best-fit decreasing for the rest: each length goes where it leaves the
   least room, whole groups of equal sequences at a time.

Spark then ranks the documents within each length and places each by its rank.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebridge.llm.staging import stage
from codebridge.llm.word_encoding import WordEncoder

# Ranks within one length are counted in so many parts, as one length may hold much of the corpus.
RANK_PARTS = 256


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each text's ids plus ``end_id``, cut only beyond ``capacity``."""

    # Ids stay in Arrow, as pandas would round large ones beside a null.
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = WordEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for docs_part in parts:
            rows = []
            for row, text in enumerate(docs_part["text"].to_pylist()):
                ids = encode(text or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, *others = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [docs_part["doc_id"].take(pa.array(row)), piece.astype(np.int32), *others]
            yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), columns)))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(batches, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


class _Lengths:
    """How many documents of each length are left."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: n for length, n in counts.items() if n > 0}
        self.order = sorted(self.left)

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.order.remove(length)

    def longest_within(self, room: int) -> int | None:
        i = bisect.bisect_right(self.order, room)
        return self.order[i - 1] if i else None


def _fix_dominant_sets(lengths: _Lengths, capacity: int) -> list[tuple[int, tuple]]:
    """Take out the sets no other choice can beat; returns (sequences, contents) for them."""
    fixed = []
    for longest in sorted(lengths.left, reverse=True):
        while n := lengths.left.get(longest, 0):
            lengths.take(longest, 1)  # the others it may share a sequence with
            room = capacity - longest
            beside = lengths.longest_within(room)
            if beside is not None and beside != room:
                least = lengths.order[0]
                second = least if lengths.left[least] > 1 else (lengths.order + [capacity + 1])[1]
                if least + second <= room:  # two may fit: nothing is proven
                    lengths.left[longest] = n
                    if n == 1:
                        bisect.insort(lengths.order, longest)
                    break
            lengths.left[longest] = n
            if n == 1:
                bisect.insort(lengths.order, longest)
            if beside is None:
                times, contents = n, ((longest, 1),)
            elif beside == longest:
                times, contents = n // 2, ((longest, 2),)
            else:
                times, contents = min(n, lengths.left[beside]), ((longest, 1), (beside, 1))
            for length, copies in contents:
                lengths.take(length, times * copies)
            fixed.append((times, contents))
    return fixed


def _best_fit(lengths: _Lengths, capacity: int) -> list[tuple[int, tuple]]:
    """Best-fit decreasing over groups of equal sequences."""
    open_groups: dict[int, list[tuple[int, tuple]]] = {}
    rooms: list[int] = []

    def put(room: int, times: int, contents: tuple) -> None:
        if times:
            if room not in open_groups:
                bisect.insort(rooms, room)
            open_groups.setdefault(room, []).append((times, contents))

    for length in reversed(lengths.order):
        n = lengths.left[length]
        while n:
            i = bisect.bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                times, contents = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room], rooms[i]
            else:
                room, times, contents = capacity, n, ()
            each = room // length
            full = min(times, n // each)
            put(room - each * length, full, (*contents, (length, each)))
            n, times = n - full * each, times - full
            if times and n:  # fewer are left than one more sequence would hold
                put(room - n * length, 1, (*contents, (length, n)))
                n, times = 0, times - 1
            if contents:
                put(room, times, contents)
    return [group for groups in open_groups.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple]]:
    """Groups of equal sequences as (how many, ((length, copies), ...)) that hold exactly ``counts``."""
    lengths = _Lengths(counts)
    return _fix_dominant_sets(lengths, capacity) + _best_fit(lengths, capacity)


def _places(plan: list[tuple[int, tuple]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, copies in a sequence, offset), sorted by length and rank."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, contents in plan:
        offset = 0
        for length, copies in contents:
            rows.append((length, used.get(length, 0), sequence, copies, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in parts so that no length is sorted in one task."""
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))
    parts = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return pieces.join(parts, ["length", "part"]).withColumn("rank", F.col("before") + F.row_number().over(within) - 1)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document of ``docs`` (``doc_id, text``) in a sequence of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    one row for each document, or for each piece of one longer than
    ``capacity``. A null, empty or blank text is the end token alone. Repeated
    rows are packed as often as they occur. Other columns are ignored; an
    empty table gives an empty result.
    """
    pieces = stage(token_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces")
    # One row for each length, so at most ``capacity`` rows come to the driver.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))
    keys = (places[:, 0] << 48) + places[:, 1]
    pieces_columns = pieces.columns

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            length, rank = part["length"].to_numpy(), part["rank"].to_numpy()
            _, first, sequence, copies, offset = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            placed = {"sequence_id": sequence + (rank - first) // copies, "offset": offset + (rank - first) % copies * length}
            yield pa.RecordBatch.from_pydict({name: part[name] for name in pieces_columns} | placed)

    ranked = _ranked(pieces).select(*pieces_columns, F.col("rank").cast("long"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
