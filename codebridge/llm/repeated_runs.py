"""Finding stretches of words that repeat themselves over and over.

A run is a longest stretch in which every word equals the one a period later,
and which holds at least two periods. Runs are found through a dictionary of
basic factors: all stretches of 1, 2, 4, 8, ... words get a number each, equal
ones the same, by pairing the numbers of their halves. Stretches that occur
only once in a text drop out at once, so little is left after a few lengths.

Where a stretch occurs again within twice its length, the distance is a
possible period. Occurrences that overlap by half or more follow each other at
one distance, in arithmetic progressions; of every later progression only its
ends are tried, since all others lie within the same runs. Each period found is
extended to both sides through the dictionary, and equal runs are kept once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1 << 19  # words searched together; a longer text is searched on its own
RUNS = "array<struct<start:long,length:long,period:long>>"


def _level(keys: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and next occurrences of the stretches at ``at``: -1 for one that occurs once, or has none after it."""
    order = np.argsort(keys, kind="stable")
    places, ranked = at[order], keys[order]
    same = ranked[1:] == ranked[:-1]
    numbers, following = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    following[places[:-1][same]] = places[1:][same]
    again = np.zeros(len(at), bool)
    again[1:] |= same
    again[:-1] |= same
    numbers[places[again]] = np.cumsum(np.concatenate(([True], ~same)))[again]
    return numbers, following


def _dictionary(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(numbers, next occurrences)`` for stretches of 1, 2, 4, ... words, until none occurs twice."""
    levels = [_level(words, np.arange(len(words)), len(words))] if len(words) else []
    while levels and (levels[-1][0] >= 0).any():
        numbers, half = levels[-1][0], 1 << (len(levels) - 1)
        at = np.flatnonzero((numbers[:-half] >= 0) & (numbers[half:] >= 0))
        keys = numbers[at].astype(np.int64) << 32 | numbers[at + half]
        levels.append(_level(keys, at, len(words)) if len(at) else (np.full(1, -1), np.full(1, -1)))
    return levels[:-1]


def _proposals(following: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(place, distance)`` of equal stretches of ``length`` words less than twice that apart."""
    step = following - np.arange(len(following))
    step[following < 0] = 0
    # The last member of each place's progression, found from the back by doubling.
    dense = (step > 0) & (2 * step <= length)
    last = np.where(dense, following, np.arange(len(following)))
    while not np.array_equal(last, further := last[last]):
        last = further
    places = np.flatnonzero(step)
    found = [(places[dense[places]], step[places[dense[places]]])]
    starts, ends = places, last[places]
    while len(starts):
        heads = following[ends]
        near = (heads >= 0) & (heads - starts < 2 * length)
        starts, heads = starts[near], heads[near]
        ends = last[heads]
        found.append((starts, heads - starts))
        outer = (last[starts] == starts) & (ends != heads)
        found.append((starts[outer], (ends - starts)[outer]))
    starts, distances = map(np.concatenate, zip(*found))
    # Neighbours at one distance lie in the same run.
    order = np.lexsort((starts, distances))
    starts, distances = starts[order], distances[order]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (distances[1:] != distances[:-1]) | (starts[1:] > starts[:-1] + 1)
    return starts[fresh], distances[fresh]


def find_runs(words: np.ndarray, least_length: int) -> np.ndarray:
    """Rows of ``start, length, period`` of all runs of ``least_length`` or more, by start and period.

    ``words`` holds a number for every word. Texts may follow each other if
    they share no numbers.
    """
    levels = _dictionary(words)
    found = [np.empty((0, 3), np.int64)]
    for k in range(max(least_length // 2, 1).bit_length() - 1, len(levels)):
        starts, periods = _proposals(levels[k][1], 1 << k)
        left, right = starts.astype(np.int64), starts.astype(np.int64)
        for j in range(len(levels) - 1, -1, -1):
            numbers, length = levels[j][0], 1 << j
            ahead = right + periods
            same = ahead + length <= len(words)
            a, b = numbers[right[same]], numbers[ahead[same]]
            same[same] = (a >= 0) & (a == b)
            right += length * same
            same = left >= length
            a, b = numbers[left[same] - length], numbers[(left + periods)[same] - length]
            same[same] = (a >= 0) & (a == b)
            left -= length * same
        lengths = right + periods - left
        whole = lengths >= np.maximum(least_length, 2 * periods)
        found.append(np.stack([left, lengths, periods], axis=1)[whole])
    # A run is also found with multiples of its period; the smallest comes first.
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], least_length: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, given as its words, and the text without their repeats."""
    fresh = count()
    numbers = [np.fromiter(map(defaultdict(fresh.__next__).__getitem__, t), np.int64, len(t)) for t in texts]
    begins = np.cumsum([0, *map(len, texts)])
    runs = find_runs(np.concatenate(numbers), least_length)
    # Words after a run's first period are repeats; sums of +1 and -1 tell which words lie in any such part.
    depth = np.zeros(begins[-1] + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(depth) == 0
    parts = np.searchsorted(runs[:, 0], begins)
    for i, text in enumerate(texts):
        own = runs[parts[i] : parts[i + 1]] - [begins[i], 0, 0]
        yield own, b" ".join(compress(text, kept[begins[i] : begins[i + 1]]) if len(own) else text)


def collapse_runs(docs: DataFrame, least_length: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists
    ``start, length, period`` of all runs of at least ``least_length`` words and
    two periods, by start and period; ``period`` is the run's smallest.
    ``collapsed`` is the text with each run cut to its first period and one
    space between words. A null, empty or blank text has no runs and collapses
    to an empty text. Texts are searched whole, whatever their length. Repeated
    rows give equal results; other columns are ignored.
    """
    if least_length < 2:
        raise ValueError("least_length must be at least 2")

    # Ids stay in Arrow, as pandas would round large ones beside a null.
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found, waiting, size = [], [], 0
            for text in part["text"]:
                waiting.append((text.as_py() or b"").split())
                size += len(waiting[-1])
                if size >= WORDS_AT_ONCE:
                    found += _search(waiting, least_length)
                    waiting, size = [], 0
            found += _search(waiting, least_length) if waiting else []
            runs, texts = zip(*found) if found else ((), ())
            table = np.concatenate([np.empty((0, 3), np.int64), *runs])
            fields = [pa.array(np.ascontiguousarray(table[:, i])) for i in range(3)]
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])

    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(batches, f"doc_id {id_type}, runs {RUNS}, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string")
    )
