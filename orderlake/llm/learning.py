"""What the trained text models share: drawing labelled rows and scoring words once each."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fold(key: Column, folds: int) -> Column:
    """A fold from 0 to ``folds - 1`` by the CRC-32 of the key as text; NULL keys give NULL."""
    return F.crc32(key.cast("string")) % folds


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    usable: Column,
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 6000,
    max_chars: int = 20_000,
) -> tuple[list[str], np.ndarray]:
    """At most ``max_rows`` labelled texts and their labels (0 or 1), for training on the driver.

    Rows are drawn by a hash of the key among those where ``usable`` holds, so a rerun draws
    the same ones. Texts are used whole, as a label is about the whole text; those of more than
    ``max_chars`` characters are left out of the sample. A key with several labels counts with the
    greatest one, a key with several texts with the first in order.
    """
    drawn = (
        labels.where(usable & F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(label).alias("__label"))
        .orderBy(F.xxhash64(key), key)
        .limit(max_rows)
    )
    # The sample has a fixed number of rows, so every executor can hold its keys.
    rows = (
        docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("__text"))
        .where(F.length("__text") <= max_chars)
        .join(F.broadcast(drawn), key)
        .groupBy(key)
        .agg(F.min("__text").alias("__text"), F.first("__label").alias("__label"))
        .orderBy(key)
        .select("__text", "__label")
        .collect()
    )
    return [r[0] for r in rows], np.array([r[1] for r in rows], np.float64)


class WordScores(dict):
    """Scores of words, each computed on first use. ``trim`` bounds the memory held."""

    def __init__(self, score: Callable[[str], float], limit: int = 200_000):
        super().__init__()
        self.score, self.limit = score, limit

    def __missing__(self, word: str) -> float:
        value = self[word] = self.score(word)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()

    def of(self, words: Iterable[str]) -> list[float]:
        return list(map(self.__getitem__, words))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
