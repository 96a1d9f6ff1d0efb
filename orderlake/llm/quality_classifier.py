"""Text quality by a supervised subword embedding model.

Every word, and every run of three characters in it, has a learned vector (looked up by hash).
A word that repeats the one before it counts as a word of its own kind, so stuttering text shows.
A document is the average of its words' vectors, and a softmax layer turns that into a
probability. Because the layers are linear up to the average, a trained model boils down to one
number per word, so scoring whole documents costs a dictionary lookup per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderlake.llm.learning import WordScores, sigmoid

BUCKETS = 1 << 17


def _features(word: str) -> list[int]:
    """Hash buckets of a word and of the character trigrams in it."""
    raw = f"<{word}>".encode("utf-32-le", "surrogatepass")
    return [crc32(raw) % BUCKETS, *(crc32(raw[i : i + 12]) % BUCKETS for i in range(0, len(raw) - 8, 4))]


#: Stands for a word that repeats the one before it. No text holds it, as it has a space.
REPEAT = "same word again"


def words_of(text: str | None) -> list[str]:
    """The words between white space, with immediate repetitions marked."""
    words = text.split() if text else []
    return words[:1] + [REPEAT if a == b else b for a, b in zip(words, words[1:])]


@dataclass
class QualityModel:
    """What each hash bucket adds to the log-odds of a word, and those of an empty text."""

    effects: np.ndarray
    bias: float

    def word_scores(self) -> WordScores:
        effects = self.effects.tolist()

        def score(word: str) -> float:
            found = [effects[i] for i in _features(word)]
            return sum(found) / len(found)

        return WordScores(score)


def train_quality(
    texts: list[str],
    labels: np.ndarray,
    dim: int = 8,
    epochs: int = 8,
    rate: float = 0.5,
    batch: int = 64,
    seed: int = 7,
) -> QualityModel:
    """Learn the vectors and the softmax layer by stochastic gradient descent (AdaGrad steps)."""
    random = np.random.default_rng(seed)
    features, shares, present, known = [], [], [], {}
    for d, text in enumerate(texts):
        words = words_of(text)
        if not words:
            continue
        own = [known[w] if w in known else known.setdefault(w, _features(w)) for w in words]
        sizes = np.array([len(f) for f in own])
        features.append(np.concatenate(own, dtype=np.int32))
        shares.append(np.repeat(1 / sizes / len(words), sizes).astype(np.float32))
        present.append(d)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not present:
        return QualityModel(np.zeros(BUCKETS), prior)
    wanted = np.eye(2)[labels[present].astype(int)]
    vectors = random.normal(0, 0.1, (BUCKETS, dim))
    layer, bias = random.normal(0, 0.1, (dim, 2)), np.array([0.0, prior])
    seen_vectors, seen_layer, seen_bias = np.full(BUCKETS, 1e-6), np.full((dim, 2), 1e-6), np.full(2, 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(present))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            ids = np.concatenate([features[r] for r in rows])
            share = np.concatenate([shares[r] for r in rows])
            starts = np.cumsum([0, *(len(features[r]) for r in rows[:-1])])
            means = np.add.reduceat(vectors[ids] * share[:, None], starts)
            logits = means @ layer + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True) - wanted[rows]
            used, slot = np.unique(ids, return_inverse=True)
            to_words = np.repeat(error @ layer.T, np.diff(np.append(starts, len(ids))), 0) * share[:, None]
            slope = np.stack([np.bincount(slot, to_words[:, k], len(used)) for k in range(dim)], 1)
            seen_vectors[used] += (slope**2).mean(1)
            vectors[used] -= rate * slope / np.sqrt(seen_vectors[used])[:, None]
            slope = means.T @ error / len(rows)
            seen_layer += slope**2
            layer -= 0.1 * slope / np.sqrt(seen_layer)
            slope = error.mean(0)
            seen_bias += slope**2
            bias -= 0.1 * slope / np.sqrt(seen_bias)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` plus the probability that the whole text is of good quality, as column ``to``.

    NULL texts and texts without words get the model's prior. An existing column ``to`` is
    replaced.
    """

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = model.word_scores()
        for batch in batches:
            totals = []
            for value in batch:
                words = words_of(value)
                totals.append(sum(known.of(words)) / len(words) if words else 0.0)
            known.trim()
            yield pd.Series(sigmoid(np.array(totals) + model.bias))

    return docs.withColumn(to, score(F.col(f"`{text}`")))
