"""Drawing documents that resemble a target collection, by importance resampling.

Words, or runs of words, fall into a fixed number of hash buckets. A bucket is worth more the more
often the target collection fills it, compared with the documents. The worth of a document is the
mean over its features. Gumbel noise that depends on the key alone turns taking the best into
drawing without replacement.

Corpora repeat many lines: menus, notices, whole copied paragraphs. So texts are cut at newlines,
the features of each distinct line are counted once and multiplied by how often the line occurs.
Runs of words that go from one line into the next are counted separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from orderlake.llm.columns import add_struct_fields
from orderlake.llm.learning import WordScores
from orderlake.sources.sinks import stored

#: Words are runs of a-z, 0-9 and characters beyond ASCII; A-Z count as a-z.
_PARTS = bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))
_TO_SPACES = bytes.maketrans(_PARTS, b" " * len(_PARTS))

WEIGHED = StructType().add("n_words", LongType()).add("n_features", LongType()).add("weight", LongType())


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased; none for NULL."""
    return text.encode("utf-8", "replace").lower().translate(_TO_SPACES).split() if text else []


def features_of(words: list[bytes], max_words: int) -> list[bytes]:
    """All runs of 1 to ``max_words`` words, joined by a space, repeats included."""
    runs = list(words)
    for n in range(2, max_words + 1):
        runs += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return runs


def features_across_lines(text: str | None, max_words: int) -> list[bytes]:
    """The runs of words that start in one line and end in a later one."""
    lines = [words_of(line) for line in (text or "").split("\n")]
    words = [w for line in lines for w in line]
    line_of = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    runs = []
    for n in range(2, min(max_words, len(words)) + 1):
        across = np.flatnonzero(line_of[: len(words) - n + 1] != line_of[n - 1 :])
        runs += [b" ".join(words[i : i + n]) for i in across]
    return runs


def feature_counts(docs: DataFrame, text: str = "text", max_words: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all whole texts fall into each bucket."""

    def by_bucket(batches: Iterator[pd.DataFrame], find) -> Iterator[pd.DataFrame]:
        totals, bucket = np.zeros(buckets, np.int64), WordScores(lambda run: crc32(run) % buckets)
        for batch in batches:
            for value, times in zip(batch["text"], batch["times"]):
                if found := bucket.of(find(value)):
                    np.add.at(totals, found, times)
            bucket.trim()
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    texts = docs.select(F.col(f"`{text}`").alias("text")).where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    counted = lines.mapInPandas(
        lambda batches: by_bucket(batches, lambda line: features_of(words_of(line), max_words)), "bucket long, n long"
    )
    if max_words > 1:
        across = texts.withColumn("times", F.lit(1)).mapInPandas(
            lambda batches: by_bucket(batches, lambda value: features_across_lines(value, max_words)),
            "bucket long, n long",
        )
        counted = counted.unionByName(across)
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        totals[row.bucket] = row.n
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> list[int]:
    """What a feature of each bucket adds: 1000 times the log of its smoothed rates' ratio, floored."""
    over, under = int(target.sum()) + len(target), int(raw.sum()) + len(raw)
    ratios = [(int(t) + 1) * under / ((int(s) + 1) * over) for s, t in zip(raw, target)]
    return [int(g) for g in np.floor(1000 * np.log(ratios))]


def weigh(docs: DataFrame, gains: list[int], text: str = "text", max_words: int = 1) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features.

    Texts without words, and NULL, have weight 0.
    """

    @F.pandas_udf(WEIGHED)
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gain = WordScores(lambda run: gains[crc32(run) % len(gains)])
        for batch in batches:
            rows = []
            for value in batch:
                words = words_of(value)
                found = gain.of(features_of(words, max_words))
                rows.append((len(words), len(found), sum(found) // len(found) if found else 0))
            gain.trim()
            yield pd.DataFrame(rows, columns=WEIGHED.names, dtype="int64")

    return add_struct_fields(docs, weighed(F.col(f"`{text}`")), WEIGHED)


def draw_similar(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_words: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """``docs`` without their text, plus ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` of a hundred (rounded down) are
    drawn; they have a ``rank`` from 1 by falling score, ties by ``key``. Other documents keep a NULL
    rank. A NULL key counts as an empty one in the noise. Rows that repeat a key get the same noise.
    """
    gains = bucket_gains(*(feature_counts(d, text, max_words, buckets) for d in (docs, target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    names = [c for c in docs.columns if c.lower() not in (text.lower(), *WEIGHED.names, "score", "rank")]
    plain = docs.select(*(F.col(f"`{c}`") for c in names), F.col(f"`{text}`").alias("__text"))
    scored = stored(
        weigh(plain, gains, "__text", max_words)
        .drop("__text")
        .withColumns({"score": F.col("weight") + noise, "__open": F.col("n_words") >= min_words}),
        "importance-sampling",
    )

    # Scores are whole numbers in a range that the gains and the noise bound, so this table is
    # short however many documents there are. The noise also keeps any one score rare.
    places, before = [], 0
    by_score = scored.where("__open").groupBy("score").count().orderBy(F.desc("score")).collect()
    wanted = sum(row["count"] for row in by_score) * percent // 100
    for row in by_score:
        if before < wanted:
            places.append((row.score, before))
            before += row["count"]
    lowest = places[-1][0] if places else None
    reached = F.col("__open") & (F.col("score") >= lowest) if places else F.lit(False)
    offsets = docs.sparkSession.createDataFrame(places, "score long, __before long")
    place = F.row_number().over(Window.partitionBy("score").orderBy(f"`{key}`", "n_features")) + F.col("__before")
    ranked = scored.where(reached).join(F.broadcast(offsets), "score").withColumn("rank", place.cast("long"))
    columns = [*(F.col(f"`{c}`") for c in names), *WEIGHED.names, "score"]
    drawn = ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.where(~reached).select(*columns, F.lit(None).cast("long").alias("rank")))
