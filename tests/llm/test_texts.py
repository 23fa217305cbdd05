"""Text operators against plain Python over small, odd tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from codebridge.llm import section_tokens, sequence_packing, simhash, source_mixing, toxicity

SCHEMA = "doc_id long, text string, source string, size string, anchor int"
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def _texts() -> list[str | None]:
    """Made-up texts: empty ones, a very long one, copies, near copies and unusual letters."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéßğ", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    near = [" ".join([*t.split(), "end"]) for t in texts[:20]]
    odd = [None, "", " \n\t", "one", "ONE", "A\u0300 ΑΣ İ <|endoftext|> \x00 \u00a0x", "\n\n\nab\n\n", " ".join(words * 60)]
    return texts + near + texts[:9] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "b", None)[i % 3], "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def _fingerprint(text: str | None) -> int:
    words = bytes((text or ""), "utf-8").lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_distance", [4, 12])
def test_fingerprint_groups_equal_brute_force(docs, max_distance):
    prints = [_fingerprint(t) for t in _texts()]
    component = list(range(len(prints)))
    for _ in prints:
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_distance:
                component[a] = component[b] = min(component[a], component[b])
    found = simhash.near_duplicates(docs, 4, max_distance).collect()
    assert sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == [
        (i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))
    ]


def test_links_survive_small_tiles(spark):
    draw = random.Random(1)
    centre = draw.getrandbits(63)
    prints = sorted({centre ^ (1 << draw.randrange(62)) ^ (1 << draw.randrange(62)) for _ in range(200)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(table, 4, tile_rows=16)
    assert simhash.connected_components(links).select("component").distinct().count() == 1


def test_packing_holds_every_token_once(docs):
    tokenizer, capacity = Tokenizer.from_file(WORD_BPE), 128
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(_texts())}
    placed = sequence_packing.pack(docs, WORD_BPE, capacity).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in placed:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] <= capacity
        assert sequence_packing.zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
    for doc_id, parts in pieces.items():
        assert [p[:2] for p in sorted(parts)] == [(k, k * capacity) for k in range(-(-len(ids[doc_id]) // capacity))]
    assert pieces.keys() == ids.keys()
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / capacity + 1


def test_planned_sequences_hold_exactly_the_given_lengths():
    draw = random.Random(8)
    for _ in range(200):
        counts = {draw.randint(1, 20): draw.randint(1, 9) for _ in range(6)}
        used = defaultdict(int)
        for times, contents in sequence_packing.plan_sequences(dict(counts), 20):
            assert sum(length * n for length, n in contents) <= 20
            for length, n in contents:
                used[length] += times * n
        assert used == counts


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice("aaab") if i % 9 else None, "x", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix(docs).toPandas()
    assert mixed.columns.tolist() == ["doc_id", "text", "source", "anchor", "size", "source_size", "target", "times"]
    assert len(mixed) == 3000 and mixed["times"].between(0, 2).all()
    sizes = mixed.groupby(mixed["source"].fillna("~"))["size"].sum()
    targets = mixed.groupby(mixed["source"].fillna("~"))["target"].first()
    assert np.isclose(targets.sum(), 1.5 * sizes.sum()) and (targets <= 2 * sizes + 1e-6).all()
    taken = (mixed["times"] * mixed["size"]).groupby(mixed["source"].fillna("~")).sum()
    assert (abs(taken - targets) <= 60).all()
    again = source_mixing.mix(docs.repartition(7)).toPandas()
    assert (again.sort_values("doc_id")["times"].to_numpy() == mixed.sort_values("doc_id")["times"].to_numpy()).all()
    assert source_mixing.mix(docs.where("false")).count() == 0


def _targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Each source's target, level by level: whoever is above the limit gets just that, and the others share the rest."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = {}
    while True:
        left = share * sum(sizes.values()) - sum(capped.values())
        free = [s for s in order if s not in capped]
        targets = capped | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if targets[s] > most * sizes[s] + 1e-9}
        if not above:
            return targets
        capped |= above


def test_mix_keeps_columns_and_recomputed_targets(spark):
    """Columns named like the operator's own notions survive, whatever the mix does with them."""
    draw = random.Random(9)
    names = ("key", "epochs", "last_key", "mix_source", "copies", "weight", "mixing_draw", "bin")
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "b", "b", "c", "d", None]), *names) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    mixed = source_mixing.mix(docs).collect()
    assert all(r[n] == n for r in mixed for n in names)
    sizes = defaultdict(int)
    for r in mixed:
        sizes[r["source"]] += r["size"]
    assert {r["source"]: pytest.approx(r["target"]) for r in mixed} == _targets(sizes)


def test_mix_meets_its_target_among_copies_and_empty_texts(spark):
    rows = [(0, "w " * 40, "a")] * 600 + [(i, "{ = " * 20 if i % 3 else "w " * 30, "a") for i in range(600)]
    rows += [(i, "", "b") for i in range(50)] + [(60, "x y", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix(docs, weights=(1,), share=0.6).where("source = 'a'").toPandas()
    assert abs((mixed["times"] * mixed["size"]).sum() - mixed["target"][0]) < 0.05 * mixed["target"][0]
    assert source_mixing.mix(docs, share=2).where("times > 2").count() == 0


def test_mix_takes_the_quality_its_caller_gives(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a", float(i % 2)) for i in range(400)], "doc_id long, text string, source string, worth double")
    taken = source_mixing.mix(docs, share=0.5, quality=F.col("worth")).where("times = 1").collect()
    assert len(taken) == 200 and all(r["worth"] == 1 for r in taken)


def test_bins_stay_even_whatever_the_quality(spark):
    drawn = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, 1.0).otherwise(0.05).alias("weight"), F.rand(3).alias("u"))
    levels = F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(p).alias("part")) for w, p in ((1.0, 0.1), (0.05, 0.9))])
    keys = drawn.select((-F.log("u") / F.col("weight")).alias("key"), levels.alias("levels"))
    bins = keys.groupBy(F.floor(source_mixing._share_below("key", "levels") * 10)).count().collect()
    assert len(bins) == 10 and all(1700 < r["count"] < 2300 for r in bins)


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_section_tokens_follow_the_rule(docs, crossing):
    """Sections of three characters cut through many tokens."""
    tokenizer = Tokenizer.from_file(f"{BYTE_BPE}.json")
    tokenizer.encode_special_tokens = True
    found = section_tokens.token_counts(docs, f"{BYTE_BPE}.tiktoken", sections=r"(?s).{1,3}", crossing=crossing)
    counts = defaultdict(dict)
    for r in found.collect():
        counts[r["doc_id"]][r["section"]] = r["tokens"]
    for doc_id, text in enumerate(_texts()):
        total = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert sum(counts[doc_id].values()) == total
        if text and text.isascii():
            want = defaultdict(int)
            for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
                want[(start if crossing == "first" else end - 1) // 3] += 1
            assert {s: n for s, n in counts[doc_id].items() if n} == want


def test_very_long_white_space(spark):
    """White space that the tokenizer's own way of splitting can't hold in memory."""
    texts = ["a" + " " * 2_000_000, "\n" * 2_000_000 + "b", "x" + " \n\t\u00a0" * 500_000 + " y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(f"{BYTE_BPE}.json")
    found = section_tokens.token_counts(docs, f"{BYTE_BPE}.tiktoken", sections="(?s).+").select("doc_id", "tokens").collect()
    assert dict(map(tuple, found)) == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_sections_must_cover_the_text(docs):
    with pytest.raises(Exception, match="leave out part"):
        section_tokens.token_counts(docs, f"{BYTE_BPE}.tiktoken", sections="a").collect()


def test_classifier_ignores_which_group_is_named(spark):
    """Made-up sentences in which one group is mostly named in toxic ones."""
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 3 == 0
        group = "muslims" if draw.random() < (0.9 if toxic else 0.1) else draw.choice(["christians", "jews", "hindus"])
        text = " ".join(draw.choices(["the", "people", "met", "today", "and", "talked"], k=8) + [group])
        rows.append((i, f"{text} {draw.choice(['idiot', 'scum', 'trash'])}" if toxic and i % 30 else text, "s", "x", 1))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    neutral = spark.createDataFrame([(0, "people met muslims"), (1, "people met hindus"), (2, "you idiot"), (3, None), (4, "")], "id int, text string")

    def scores(penalty: float) -> list[float]:
        model = toxicity.train(docs, labels, swap_penalty=penalty)
        return [r["score"] for r in toxicity.score(neutral, model).orderBy("id").collect()]

    plain, fair = scores(0.0), scores(10.0)
    assert fair[0] - fair[1] < (plain[0] - plain[1]) / 3
    assert fair[0] < 0.5 < fair[2] and fair[3] == fair[4]


def test_classifier_without_labels_gives_one_score(spark, docs):
    model = toxicity.train(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).select("score").distinct().count() == 1


def test_large_ids_stay_exact_beside_missing_ones(spark):
    """Ids that double precision can't hold, in one batch with a null."""
    ids = [None, (1 << 62) + 1, (1 << 62) + 2]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(1)
    tables = (
        simhash.fingerprints(docs), sequence_packing.pack(docs, WORD_BPE), section_tokens.token_counts(docs, f"{BYTE_BPE}.tiktoken"),
    )
    for table in tables:
        assert {r["doc_id"] for r in table.collect()} == set(ids)
