"""A toxicity classifier that does not react to which group a text mentions.

Logistic regression on the words of a text and on their first letters, so
that inflected insults count too. Training adds a counterfactual penalty:
wherever a labelled text names a group of people, that word is swapped for the
other groups of its kind, and the change this makes to the score is penalised.
Groups that appear mostly in toxic texts then do not make neutral mentions of
them look toxic.

The model is fitted on a bounded sample of labelled documents; scoring runs
over whole texts in Spark tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that name groups of people, by kind; members of one kind replace each other.
IDENTITY_TERMS = {
    "gender": ["women", "men", "girls", "boys", "mujeres", "hombres", "femmes", "hommes", "frauen", "männer"],
    "faith": ["christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"],
    "faith, one": ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"],
    "orientation": ["gay", "lesbian", "bisexual", "straight", "heterosexual", "homosexual", "transgender"],
    "origin": ["african", "american", "arab", "asian", "european", "mexican", "chinese", "indian", "turkish", "polish"],
    "colour": ["black", "white", "brown"],
    "age and ability": ["old", "young", "elderly", "disabled", "deaf", "blind"],
}
SPACES = 1 << 22  # hashed features
KNOWN_WORDS = 500_000  # words whose features a worker keeps at hand
WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its first four and five letters."""
    parts = {word, *(f"{word[:n]}-" for n in (4, 5) if len(word) >= n)}
    return [xxhash.xxh64_intdigest(p) % SPACES for p in parts]


class FeatureReader:
    """Distinct features of whole texts, remembering those of words seen before."""

    def __init__(self, wanted: dict[int, int] | None = None):
        self.wanted = wanted
        self.known: dict[str, tuple[int, ...]] = {}

    def _of_chunk(self, chunk: str) -> tuple[int, ...]:
        found = {f for word in WORD.findall(chunk) for f in word_features(word)}
        if self.wanted is not None:
            found = {self.wanted[f] for f in found if f in self.wanted}
        return tuple(found)

    def __call__(self, text: str | None) -> set[int]:
        chunks = set((text or "").lower().split())
        new = chunks.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, chunks
        self.known.update((c, self._of_chunk(c)) for c in new)
        return set().union(*map(self.known.__getitem__, chunks))


@dataclass
class ToxicityModel:
    """Weights by hashed feature, and the score's intercept."""

    weights: dict[int, float]
    intercept: float


def _sample(labels: DataFrame, most_rows: int, seed: int) -> DataFrame:
    """About ``most_rows`` labelled ids of each class, drawn by hash, with weights that restore the classes' sizes."""
    rows = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = {c: min(1.0, most_rows / n) for c, n in counts.items()}
    kept, weight = F.lit(0.0), F.lit(0.0)
    for c, s in share.items():
        kept, weight = F.when(F.col("toxic") == c, s).otherwise(kept), F.when(F.col("toxic") == c, 1 / s).otherwise(weight)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < kept).withColumn("weight", weight)


def _labelled_features(docs: DataFrame, sample: DataFrame) -> pd.DataFrame:
    """Features, identity terms, label and weight of each sampled document."""
    terms = {t for kind in IDENTITY_TERMS.values() for t in kind}

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = FeatureReader()
        for frame in frames:
            features = [sorted(read(t)) for t in frame["text"]]
            named = [sorted(terms.intersection(WORD.findall((t or "").lower()))) for t in frame["text"]]
            yield pd.DataFrame({"features": features, "named": named, "toxic": frame["toxic"], "weight": frame["weight"]})

    # The sample is bounded, so it is sent to the documents rather than the reverse.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return rows.mapInPandas(batches, "features array<int>, named array<string>, toxic int, weight double").toPandas()


def _identity_swaps(named: pd.Series, column: dict[int, int]) -> np.ndarray:
    """One row for each swap of identity terms: how it changes the features, scaled by how often it applies."""
    counts = named.explode().value_counts()
    rows = []
    for kind in IDENTITY_TERMS.values():
        for term in counts.index.intersection(kind):
            for other in (t for t in kind if t != term):
                row = np.zeros(len(column) + 1)
                np.add.at(row, [column[f] for f in word_features(term)], 1)
                np.add.at(row, [column[f] for f in word_features(other)], -1)
                rows.append(row * np.sqrt(counts[term] / (len(kind) - 1)))
    return np.array(rows).reshape(-1, len(column) + 1)


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, swaps: np.ndarray, ridge: float) -> np.ndarray:
    """Weights and intercept (last) that minimise the penalised logistic loss, by accelerated gradient steps."""
    decay = np.full(x.shape[1], ridge)
    decay[-1] = 0
    # All in one type: mixed ones would convert the whole matrix at every step.
    y, weight, swaps, decay = (a.astype(np.float32) for a in (y, weight, swaps, decay))
    vector = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature sets the step
        vector = x.T @ (weight * (x @ vector)) / 4 + swaps.T @ (swaps @ vector)
        steepest = np.linalg.norm(vector)
        vector /= steepest
    step = np.float32(0.9 / (steepest + ridge))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(600):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        slope = x.T @ (weight * (p - y)) + decay * ahead + swaps.T @ (swaps @ ahead)
        w, before = ahead - step * slope, w
        ahead = w + np.float32(i / (i + 3)) * (w - before)
    return w


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    n_features: int = 2000,
    swap_penalty: float = 1.0,
    ridge: float = 1e-4,
    seed: int = 42,
) -> ToxicityModel:
    """Fit on about ``sample_rows`` documents of each class of ``labels`` (``doc_id, toxic``).

    Rows with a null or other label are left out. Without labels of both
    classes the model gives every text the same score.
    """
    rows = _labelled_features(docs, _sample(labels, sample_rows, seed))
    y, weight = rows["toxic"].to_numpy(np.float32), rows["weight"].to_numpy()
    if not 0 < y.sum() < len(y):
        return ToxicityModel({}, 30.0 if len(y) and y[0] else -30.0)
    at = np.repeat(np.arange(len(rows), dtype=np.int32), rows["features"].str.len())
    features = np.concatenate(rows.pop("features").to_numpy())
    # Keep the features that tell the classes apart best, and those of the identity terms.
    toxic, clean = (np.bincount(features[y[at] == c], minlength=SPACES) for c in (1, 0))
    known = np.flatnonzero(toxic + clean >= 2)
    toxic, clean = toxic[known], clean[known]
    gap = toxic / y.sum() - clean / (len(y) - y.sum())
    best = known[np.argsort(-np.abs(gap) / np.sqrt(toxic + clean + 1), kind="stable")[:n_features]]
    identity = [f for kind in IDENTITY_TERMS.values() for t in kind for f in word_features(t)] if rows["named"].str.len().any() else []
    chosen = sorted({*best.tolist(), *identity})
    column = {f: i for i, f in enumerate(chosen)}
    place = np.full(SPACES, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    kept = place[features] >= 0
    x = np.zeros((len(rows), len(chosen) + 1), np.float32)
    x[at[kept], place[features[kept]]] = 1
    x[:, -1] = 1  # for the intercept
    swaps = _identity_swaps(rows["named"], column) * np.sqrt(swap_penalty / len(rows))
    w = _fit(x, y, weight / weight.sum(), swaps, ridge)
    return ToxicityModel(dict(zip(chosen, w[:-1].tolist())), float(w[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row of ``docs`` (with ``text``).

    Null, empty and blank texts get the score of a text without any known
    feature. A column named ``score`` is replaced; others are kept.
    """
    column = {f: i for i, f in enumerate(model.weights)}
    weights, intercept = np.array([*model.weights.values(), 0.0]), model.intercept

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = FeatureReader(column)
        for part in texts:
            logits = np.array([intercept + weights[list(read(t))].sum() if t else intercept for t in part], float)
            yield pd.Series(1 / (1 + np.exp(-logits)))

    return docs.withColumn("score", F.pandas_udf(batches, "double")("text"))
