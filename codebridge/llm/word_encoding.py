"""Fast token ids for tokenizers that mark the end of each word.

Such a tokenizer lower-cases text, drops white space, splits the rest into
words and encodes each word by byte-pair merges. Ids of a text are then the
ids of its words in a row. Most words of a corpus repeat, so a worker keeps
their ids, and runs the merges for new words in bulk with ``tiktoken``, which
is several times faster. Words that need more than lower-casing go through the
tokenizer itself, so the ids are always the tokenizer's own.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Words whose ids a worker keeps at hand, and the longest such word in bytes.
KNOWN_WORDS, KNOWN_BYTES = 1_000_000, 64
END = "\x00"  # stands for the end-of-word mark in the merge table


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """``encoder(text)`` gives the ids of a UTF-8 text as little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words_of = regex.compile(split)
        suffix = settings["model"]["end_of_word_suffix"]
        special = {t["content"] for t in settings["added_tokens"]}
        self.apart = regex.compile("|".join([END, "Σ", *map(regex.escape, special)]))
        letters, merges = _byte_letters(), {}
        for token, number in settings["model"]["vocab"].items():
            if token not in special:
                word = bytes(letters[c] for c in token.removesuffix(suffix))
                merges[word + END.encode() * token.endswith(suffix)] = number
        pattern = rf"[^{END}\s]+{END}|\n"
        self.merges = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
        self.line_end = merges[b"\n"]  # no word holds it
        self.known: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        words = text.split()
        new = set(words).difference(self.known)
        if new and len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set(words)
        if new:
            self._learn(list(new))
        ids = b"".join(map(self.known.__getitem__, words))
        if new and len(max(new, key=len)) > KNOWN_BYTES:
            for word in new:
                if len(word) > KNOWN_BYTES:
                    del self.known[word]
        return ids

    def _learn(self, new: list[bytes]) -> None:
        text = b"\n".join([*new, b""]).decode()
        if self.apart.search(text) or not text.isascii() and not unicodedata.is_normalized("NFC", text):
            new = [word for word in new if not self._learn_apart(word)]
            text = b"\n".join([*new, b""]).decode()
        ids = self.merges.encode_to_numpy(self.words_of.sub(rf"\g<0>{END}", text.lower())).astype("<u4")
        ends = np.flatnonzero(ids == self.line_end)
        starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
        flat = ids.tobytes()
        self.known.update(zip(new, map(flat.__getitem__, map(slice, (4 * starts).tolist(), (4 * ends).tolist()))))

    def _learn_apart(self, word: bytes) -> bool:
        """Use the tokenizer for a word that needs more than lower-casing."""
        text = word.decode()
        if unicodedata.is_normalized("NFC", text) and not self.apart.search(text):
            return False
        self.known[word] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return True
