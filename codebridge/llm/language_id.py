"""Telling a text's language by prediction by partial matching.

For each language a tree of byte contexts holds how often each byte followed
the one, two, ... bytes before it. A byte's cost in bits comes from the longest
context that has been seen; a byte new to that context pays for an escape to
the next shorter one, where bytes already ruled out are left out of the odds.
The language that codes a text in the fewest bits is the answer.

The statistics are counted over all training texts in Spark and then frozen, so
that a text's code length doesn't depend on other texts. Letters only are
coded: all else counts as one space between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebridge.llm.staging import stage

UNKNOWN = "und"
BYTES_AT_ONCE = 1 << 21
# Lower-case letters and the bytes of letters beyond ASCII stay; others become spaces.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else 0x20 for b in range(256))


def _coded(text: bytes, order: int) -> bytes:
    """The text's letters with one space after each word, led by spaces for the first contexts."""
    return b" ".join([b" " * (order - 1), *text.translate(LETTERS).split(), b""]) if text else b" " * order


def _pieces(texts: list[bytes | None], order: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """Groups of about ``BYTES_AT_ONCE`` of coded text, and which text each part comes from.

    A longer text is cut; its parts overlap by the ``order`` bytes that the next byte's context needs.
    """
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        coded = _coded(text or b"", order)
        for start in range(0, max(len(coded) - order, 1), BYTES_AT_ONCE):
            owners.append(i)
            parts.append(coded[start : start + BYTES_AT_ONCE + order])
            size += len(parts[-1])
            if size >= BYTES_AT_ONCE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _grams(parts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it as one number, for all parts in a row, and how many each part has."""
    codes = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    grams = np.zeros(len(codes) - order, np.uint64)
    for i in range(order + 1):
        grams = grams << np.uint64(8) | codes[i : i + len(grams)]
    lengths = np.array([len(p) for p in parts])
    # Numbers that reach from one part into the next mean nothing.
    seams = (np.cumsum(lengths)[:-1, None] - order + np.arange(order)).ravel()
    return np.delete(grams, seams), lengths - order


def _counted(grams: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order, and how often each occurs."""
    if times is None:
        return np.unique(grams, return_counts=True)
    order = np.argsort(grams)
    grams, times = grams[order], times[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else []
    return grams[first], np.add.reduceat(times, first) if len(grams) else times


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """``lang, gram, times``: how often each byte follows each context in all texts of a language."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in parts:
            langs = part["lang"].to_numpy(zero_copy_only=False)
            for lang in set(langs):
                texts = part["text"].filter(pa.array(langs == lang)).to_pylist()
                for _, pieces in _pieces(texts, order):
                    grams, times = _counted(_grams(pieces, order)[0])
                    old = known.get(lang, (grams[:0], times[:0]))
                    known[lang] = _counted(np.concatenate([old[0], grams]), np.concatenate([old[1], times]))
        for lang, (grams, times) in known.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.view(np.int64), "times": times})

    counts = _as_bytes(docs.where("lang IS NOT NULL AND text IS NOT NULL"), "lang").mapInArrow(batches, "lang string, gram long, times long")
    return counts.groupBy("lang", "gram").agg(F.sum("times").alias("times"))


def _as_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.lower("text").cast("binary").alias("text"))


@dataclass
class ContextTree:
    """One language's frozen statistics.

    ``levels[k]`` describes contexts of ``k`` bytes: the numbers of context and
    next byte in order with their counts, then the contexts in order with the
    sum of their counts and how many bytes are known to follow. ``ruled_out``
    is the part of the next shorter context's sum held by those bytes.
    """

    levels: list[dict[str, np.ndarray]]

    @classmethod
    def of(cls, grams: np.ndarray, times: np.ndarray, order: int) -> ContextTree:
        levels: list[dict[str, np.ndarray]] = []
        for k in range(order + 1):
            mask = np.uint64((1 << 8 * (k + 1)) - 1)
            keys, counts = _counted(grams & mask, times)
            contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
            level = {"keys": keys, "counts": counts, "contexts": contexts, "sums": np.add.reduceat(counts, first)}
            level["kinds"] = np.diff(np.append(first, len(keys)))
            if k:
                shorter = levels[-1]
                held = shorter["counts"][np.searchsorted(shorter["keys"], keys & (mask >> np.uint64(8)))]
                level["ruled_out"] = np.add.reduceat(held, first)
            levels.append(level)
        return cls(levels)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The cost of each byte after its context."""
        cost, open_ = np.zeros(len(grams)), np.arange(len(grams))
        kinds, ruled_out = np.zeros(len(grams)), np.zeros(len(grams))  # of the longer context just left
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            keys = grams[open_] & np.uint64((1 << 8 * (k + 1)) - 1)
            context, known = _places(level["contexts"], keys >> np.uint64(8))
            left = np.where(known, level["sums"][context] - ruled_out[open_], 0)
            new = np.where(known, level["kinds"][context] - kinds[open_], 0)
            place, seen = _places(level["keys"], keys)
            odds = np.where(seen, level["counts"][place], new) / np.maximum(left + new, 1)
            cost[open_] -= np.log2(np.where(new > 0, odds, 1))  # with nothing new, there is only the way down
            kinds[open_] = np.where(known, level["kinds"][context], 0)
            ruled_out[open_] = np.where(known, level["ruled_out"][context], 0) if k else 0
            open_ = open_[~seen]
        cost[open_] += np.log2(np.maximum(256 - kinds[open_], 1))
        return cost


def _places(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number is in an ordered list, and whether it is there."""
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return places, ordered[places] == wanted


def train(docs: DataFrame, order: int = 3, most_grams: int = 300_000) -> dict[str, ContextTree]:
    """Context trees by language, from all rows of ``docs`` (``text, lang``) with neither null.

    Contexts have up to ``order`` bytes, 7 at most. All texts are counted; of a
    language's contexts with their next byte, the tree holds the commonest,
    ``most_grams`` at most, so that it fits on every executor. Repeated rows
    count as often as they occur.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7")
    counts = stage(count_grams(docs, order), "gram-counts")
    # Many contexts share a count, so the limit is found among the counts, of which there are few.
    sizes = counts.groupBy(F.col("lang").alias("of"), "times").agg(F.count("*").alias("n"))
    commoner = F.sum("n").over(Window.partitionBy("of").orderBy(F.desc("times")))
    least = sizes.withColumn("commoner", commoner).where(F.col("commoner") <= most_grams).groupBy("of").agg(F.min("times").alias("least"))
    rows = counts.join(least, (F.col("lang") == F.col("of")) & (F.col("times") >= F.col("least"))).select("lang", "gram", "times").toPandas()
    return {
        lang: ContextTree.of(part["gram"].to_numpy().view(np.uint64), part["times"].to_numpy(), order)
        for lang, part in rows.groupby("lang")
    }


def identify(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs`` (with ``text``).

    ``lang_pred`` is the language whose tree codes the whole text in the fewest
    bits, the first by name if several do, and ``score`` its probability if all
    are equally likely beforehand. Texts that are null or have no letter get
    ``und`` and a score of 0, and so do all texts without any tree. Columns of
    these names are replaced; others are kept.
    """
    langs = sorted(trees)
    order = len(trees[langs[0]].levels) - 1 if langs else 1

    def code_lengths(texts: list[bytes | None]) -> np.ndarray:
        """Bits of each text in each language."""
        bits = np.zeros((len(texts), len(langs)))
        for owners, pieces in _pieces(texts, order):
            grams, lengths = _grams(pieces, order)
            kinds, which = np.unique(grams, return_inverse=True)
            owner = np.repeat(owners, lengths)
            for i, lang in enumerate(langs):
                bits[:, i] += np.bincount(owner, trees[lang].bits(kinds)[which], len(texts))
        return bits

    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            bits = code_lengths(part.tolist()) if langs else np.zeros((len(part), 1))
            score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            yield pd.DataFrame({"lang_pred": np.array([*langs, UNKNOWN], object)[bits.argmin(axis=1)], "score": score})

    judge = F.pandas_udf(batches, "lang_pred string, score double")
    judged = docs.withColumn("lang_pred", judge(F.lower("text").cast("binary")))
    legible = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(langs))
    score = F.when(legible, F.col("lang_pred.score")).otherwise(0.0)
    return judged.withColumns({"score": score, "lang_pred": F.when(legible, F.col("lang_pred.lang_pred")).otherwise(UNKNOWN)})
