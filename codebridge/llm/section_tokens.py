"""Token counts for the sections of a document.

A text is encoded once as a whole, since tokens at the seams differ when its
parts are encoded one by one. Every token's span in the text then tells which
section it falls into. A token that crosses a boundary counts for one section
only, chosen by a stated rule, so sections always add up to their document.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.functions.text import WHITESPACE_CHARS

# How the vocabulary's makers split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINES = r"[^\n]*\n|[^\n]+"
# Splitting remembers every character of white space, which takes too much memory for very long stretches.
LONG_SPACE = re.compile(f"[{WHITESPACE_CHARS}]{{10000,}}")


class SpanEncoder:
    """``encoder(text)`` gives the tokens' end positions in the text's UTF-8 bytes."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def __call__(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for space in LONG_SPACE.finditer(text):
            # White space is one piece, but for its last character, which belongs to the word after it.
            end = space.end() - (space.end() < len(text))
            parts += [self.encoding.encode_to_numpy(text[start : space.start()], disallowed_special=())]
            parts += [self.unsplit.encode_to_numpy(text[space.start() : end], disallowed_special=())]
            start = end
        parts.append(self.encoding.encode_to_numpy(text[start:], disallowed_special=()))
        return np.cumsum(self.lengths[np.concatenate(parts)])


def count_by_section(token_ends: np.ndarray, section_ends: np.ndarray, crossing: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of those reach into another one."""
    starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    owner = first if crossing == "first" else last
    n = len(section_ends)
    return np.bincount(owner, minlength=n), np.bincount(owner[first != last], minlength=n)


def token_counts(docs: DataFrame, ranks_file: str, sections: str = LINES, crossing: str = "first") -> DataFrame:
    """``doc_id, section, start, length, tokens, crossing`` for each section of ``docs`` (``doc_id, text``).

    ``sections`` is a pattern whose matches, one after the other, are the
    sections; together they must cover the text. By default they are lines with
    their line ends. ``start`` and ``length`` are in characters. A token that
    crosses a boundary counts for the ``first`` or the ``last`` section it
    touches; ``crossing`` in the result says how many such tokens a section
    was given. A null or empty text has one empty section. Repeated rows are
    counted as often as they occur; other columns are ignored.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing must be 'first' or 'last'")

    # Ids stay in Arrow, as pandas would round large ones beside a null.
    def batches(docs_parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pattern = SpanEncoder(ranks_file), re.compile(sections)
        for docs_part in docs_parts:
            found = []
            for row, text in enumerate(docs_part["text"].to_pylist()):
                parts = pattern.findall(text or "") or [""]
                lengths = np.array([len(p) for p in parts])
                if lengths.sum() != len(text or ""):
                    raise ValueError(f"sections leave out part of document {docs_part['doc_id'][row]}")
                bytes_to = np.cumsum([len(p.encode()) for p in parts])
                tokens, shared = count_by_section(encode(text or ""), bytes_to, crossing)
                found.append((np.full(len(parts), row), np.arange(len(parts), dtype=np.int32), np.cumsum(lengths) - lengths, lengths, tokens, shared))
            rows, *columns = map(np.concatenate, zip(*found))
            joined = dict(zip(("section", "start", "length", "tokens", "crossing"), columns))
            yield pa.RecordBatch.from_pydict({"doc_id": docs_part["doc_id"].take(pa.array(rows)), **joined})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, section int, start long, length long, tokens long, crossing long"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(batches, schema)
