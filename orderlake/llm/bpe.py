"""Byte-level byte-pair encoding with a given rank file, and decoding back to bytes.

A text is split into words by the tokenizer's pattern. Each word starts as single bytes, and
the adjacent pair with the lowest rank is merged until no pair has a rank. As texts repeat
their words, every worker merges a distinct word once and looks it up afterwards. Decoding looks
pieces up in a literal array, inside Spark, so that a task needs one Python worker only.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

#: How the byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = 1 << 60
#: Bytes of merged words that a worker remembers, and documents that it hands back at a time.
CACHE_BYTES, DOCS_AT_ONCE = 40_000_000, 500


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: one token per line, as base64 and its rank.

    A plain path is read on the driver; one with a scheme may be in any store Spark reads.
    """
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word."""
    if (whole := ranks.get(word)) is not None:
        return [whole]
    if len(word) > 64:
        return _merge_long(word, ranks)
    pieces = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(a + b, _NEVER) for a, b in zip(pieces, pieces[1:])]
    while pairs and (best := min(pairs)) < _NEVER:
        i = pairs.index(best)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(pieces[i] + pieces[i + 1], _NEVER)
        if i:
            pairs[i - 1] = ranks.get(pieces[i - 1] + pieces[i], _NEVER)
    return [ranks[p] for p in pieces]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for a long word: pairs wait in a heap, so n bytes take n log n steps.

    A piece is known by its first byte; ``end`` and ``left`` link it to its neighbours.
    """
    n = len(word)
    end = list(range(1, n + 1))
    left = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if middle <= i or middle >= n or end[middle] != stop:
            continue  # one of the two pieces has changed since
        end[i], end[middle] = stop, -1
        if stop < n:
            left[stop] = i
            if (r := ranks.get(word[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (before := left[i]) >= 0 and (r := ranks.get(word[before:stop])) is not None:
            heapq.heappush(heap, (r, before, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", to: str = "ids", pattern: str = PATTERN
) -> DataFrame:
    """``docs`` plus the token ids of the whole text, as column ``to`` (array of int).

    No special tokens are added or recognised. A NULL or empty text has no tokens.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)  # as long as the vocabulary

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find, known, merged, held = regex.compile(pattern).findall, table.value, {}, 0
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                found = []
                for value in batch.iloc[at : at + DOCS_AT_ONCE]:
                    ids: list[int] = []
                    for word in find(value or ""):
                        if (own := merged.get(word)) is None:
                            own = merged[word] = merge_word(word.encode("utf-8", "replace"), known)
                            held += 200 + 5 * len(word)  # about what the entry takes
                        ids += own
                    found.append(np.array(ids, np.int32))
                    if held > CACHE_BYTES:
                        merged, held = {}, 0
                yield pd.Series(found, dtype=object)

    return docs.withColumn(to, ids_of(F.col(f"`{text}`")))


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` plus the bytes that the token ids stand for, as column ``to``.

    NULL ids give no bytes; an id that the vocabulary lacks is an error.
    """
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece.hex()
    # One string literal, which the planner splits into an array once.
    table = F.split(F.lit(",".join(pieces)), ",")
    piece_of = lambda i: F.when(F.get(table, i) != "", F.get(table, i)).otherwise(
        F.raise_error(F.concat(F.lit("unknown token "), i))
    )
    joined = F.unhex(F.array_join(F.transform(F.col(f"`{ids}`"), piece_of), ""))
    return docs.withColumn(to, F.coalesce(joined, F.lit(b"")))
