"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet usually a sentence or two makes a document toxic. So
each sentence gets its own probability, from the learned weights of its words, and a document
is toxic unless all of its sentences are harmless (noisy-or). Fitting that combination to the
document labels teaches the sentence model which sentences are to blame.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from orderlake.llm.columns import add_struct_fields
from orderlake.llm.learning import WordScores, sigmoid

#: Words, and the characters that end a sentence.
TOKEN = re.compile(r"\w+|[.!?\n]")
ENDS = frozenset(".!?\n")
BUCKETS = 1 << 18

SCORED = (
    StructType()
    .add("score", DoubleType())
    .add(
        "toxic_sentences",
        ArrayType(StructType().add("sentence", StringType()).add("score", DoubleType())),
    )
)


def _features(word: str) -> list[int]:
    """Hash buckets of a word and of the runs of four characters in it, ends marked."""
    raw = f"<{word}>".encode("utf-32-le", "surrogatepass")
    runs = {raw, *(raw[i : i + 16] for i in range(0, len(raw) - 12, 4))}
    return [crc32(run) % BUCKETS for run in sorted(runs)]


@dataclass
class ToxicityModel:
    """Weights by hash bucket and the log-odds of a sentence without any words.

    The weight of a word is the sum over its buckets.
    """

    weights: np.ndarray
    bias: float

    def word_scores(self) -> WordScores:
        weights = self.weights.tolist()
        return WordScores(lambda word: sum([weights[i] for i in _features(word)]))


def _sentences(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a text and the sentence number of each."""
    tokens = TOKEN.findall(text.lower())
    ends = np.fromiter((t in ENDS for t in tokens), bool, len(tokens))
    return [t for t in tokens if t not in ENDS], np.cumsum(ends)[~ends]


def train_toxicity(
    texts: list[str], labels: np.ndarray, epochs: int = 80, rate: float = 0.08, decay: float = 1e-5
) -> ToxicityModel:
    """Fit the sentence model to document labels by Adam steps over all given texts."""
    vocabulary: dict[str, int] = {}
    ids, sizes, owner = [], [], []
    for d, text in enumerate(texts):
        words, numbers = _sentences(text)
        if words:
            lengths = np.unique(numbers, return_counts=True)[1]
            ids.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int32))
            sizes.append(lengths)
            owner.append(np.full(len(lengths), d))
    w, first, second = np.zeros(BUCKETS + 1), 0.0, 0.0
    w[-1] = -6.0
    if not ids:
        return ToxicityModel(w[:-1], float(w[-1]))
    ids, sizes, owner = np.concatenate(ids), np.concatenate(sizes), np.concatenate(owner)
    starts = np.cumsum(sizes) - sizes
    # Compact arrays, as the driver holds the features of every word of the sample.
    feature, widths = array("i"), array("i")
    for word in vocabulary:
        found = _features(word)
        feature.extend(found)
        widths.append(len(found))
    feature, widths = np.array(feature), np.array(widths)
    firsts = np.cumsum(widths) - widths
    for step in range(1, epochs + 1):
        by_word = np.add.reduceat(w[feature], firsts)
        p = sigmoid(np.add.reduceat(by_word[ids], starts) + w[-1])
        harmless = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts))
        toxic = np.maximum(-np.expm1(harmless), 1e-9)
        blame = np.where(labels > 0, -np.exp(harmless) / toxic, 1.0)[owner] * p
        to_word = np.bincount(ids, np.repeat(blame, sizes), len(vocabulary))
        slope = np.append(np.bincount(feature, np.repeat(to_word, widths), BUCKETS), blame.sum()) / len(texts)
        slope[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(w[:-1], float(w[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", report_from: float = 0.3
) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) of the whole text and ``toxic_sentences``.

    The latter lists, in order, the sentences (lower-cased words) whose own score is at least
    ``report_from``. A NULL text, or one without words, scores 0 and lists none.
    """

    @F.pandas_udf(SCORED)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = model.word_scores()
        for batch in batches:
            scores, found = [], []
            for value in batch:
                words, sentence = _sentences(value or "")
                if not words:
                    scores.append(0.0)
                    found.append([])
                    continue
                starts = np.flatnonzero(np.diff(sentence, prepend=-1))
                p = sigmoid(np.add.reduceat(np.array(known.of(words)), starts) + model.bias)
                scores.append(float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())))
                stops = np.append(starts[1:], len(words))
                found.append(
                    [
                        {"sentence": " ".join(words[starts[i] : stops[i]]), "score": float(p[i])}
                        for i in np.flatnonzero(p >= report_from)
                    ]
                )
            known.trim()
            yield pd.DataFrame({"score": scores, "toxic_sentences": found})

    return add_struct_fields(docs, score(F.col(f"`{text}`")), SCORED)
