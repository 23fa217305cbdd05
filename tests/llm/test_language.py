"""Language identification against a plain model of its statistics, and on texts held out."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from codebridge.llm import language_id

ORDER = 2


def _letters(text: str) -> str:
    return "".join(c if c.islower() else " " for c in text.lower())


def _contexts(texts) -> dict[str, Counter]:
    """What follows each context of up to two letters."""
    found = defaultdict(Counter)
    for text in texts:
        coded = " " * ORDER + "".join(w + " " for w in _letters(text).split())
        for i in range(ORDER, len(coded)):
            for k in range(ORDER + 1):
                found[coded[i - k : i]][coded[i]] += 1
    return found


def _bits(found: dict[str, Counter], context: str, letter: str) -> float:
    bits, ruled_out = 0.0, set()
    for k in range(len(context), -1, -1):
        left = {c: n for c, n in found[context[len(context) - k :]].items() if c not in ruled_out}
        if not left:
            continue
        total = sum(left.values()) + len(left)
        if letter in left:
            return bits - log2(left[letter] / total)
        bits -= log2(len(left) / total)
        ruled_out |= set(left)
    return bits + log2(256 - len(ruled_out))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of two languages that differ in their commonest letters."""
    draw = random.Random(5)
    kinds = {"aa": "abcdeeeaaa", "bb": "abcdooobbb"}
    return [(i, " ".join("".join(draw.choices(kinds[lang], k=4)) for _ in range(12)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]


def test_costs_equal_the_plain_model(spark, rows):
    trees = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), order=ORDER)
    found = _contexts(text for _, text, lang in rows if lang == "aa")
    for context in ("  ", "ab", "zz", "oz", "ea", " o"):
        grams = np.array([int.from_bytes(context.encode() + bytes([b])) for b in range(256)], np.uint64)
        bits = trees["aa"].bits(grams)
        assert np.exp2(-bits).sum() == pytest.approx(1)
        assert bits == pytest.approx([_bits(found, context, chr(b)) for b in range(256)])


def test_long_texts_are_cut_without_a_change(rows, monkeypatch):
    texts = [text.encode() for _, text, _ in rows] + [None, b"", b"12"]

    def all_grams():
        found = defaultdict(list)
        for owners, parts in language_id._pieces(texts, ORDER):
            grams, lengths = language_id._grams(parts, ORDER)
            for owner, gram in zip(np.repeat(owners, lengths).tolist(), grams.tolist()):
                found[owner].append(gram)
        return found

    whole = all_grams()
    monkeypatch.setattr(language_id, "BYTES_AT_ONCE", 7)
    assert all_grams() == whole


def test_held_out_texts_and_odd_rows(spark, rows):
    schema = "doc_id long, text string, lang string, score string, place int"
    odd = [(100, None, "aa"), (101, "", "bb"), (102, "12 !?", "aa"), (103, "EAE " * 300_000, None), (1 << 60, "OB", None), (None, "ob", None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:3]], schema)
    trees = language_id.train(docs.where("doc_id % 4 <> 1 AND doc_id % 4 <> 2"))
    found = language_id.identify(docs, trees).collect()
    assert len(found) == len(rows) + len(odd) + 3
    assert all(0 <= r["score"] <= 1 and r["place"] == 1 for r in found)
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] is not None and r["doc_id"] < 100)
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [by_id[i] for i in (100, 101, 102, 103, 1 << 60, None)] == ["und", "und", "und", "aa", "bb", "bb"]


def test_empty_tables_and_few_statistics(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    nothing = language_id.train(docs.limit(0))
    assert nothing == {}
    assert {tuple(r) for r in language_id.identify(docs, nothing).select("lang_pred", "score").collect()} == {("und", 0.0)}
    trees = language_id.train(docs, most_grams=20)
    assert all(0 < len(tree.levels[-1]["keys"]) <= 20 for tree in trees.values())
    assert language_id.identify(docs.where(F.lit(False)), trees).collect() == []
