"""Removal of long strings that occur more than once in a corpus, by prefix doubling.

Sorting all suffixes of a corpus brings equal strings together. Prefix doubling does so in rounds:
the rank of a string of 2n bytes is the pair of ranks of its halves, so ranks at growing offsets
soon stand for strings as long as the threshold. Ranks here are 64-bit hashes of those pairs,
which every task can compute for its own texts; only deciding which ranks occur twice needs a
shuffle. Two rounds keep that shuffle small, because a string can only repeat where shorter ones
in it do:

1. A sample of positions, chosen by content (so equal strings choose equal positions), asks whether
   its short string occurs elsewhere. The stretch up to each position also asks whether it occurs as
   a whole; then all of its strings repeat, and only one of its places speaks for them later.
2. Every remaining position asks for its string of full length.

Texts are dealt to chunks of a few megabytes. A chunk sorts its ranks, sends each once, however
often it holds it, and gets the answers back in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

#: Bytes of text in a chunk; a task holds about a hundred times as much.
CHUNK_BYTES = 1_000_000
#: Length of the short strings, and one in how many positions is sampled.
SHORT, SAMPLE = 32, 32

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
ASKED = "chunk long, bucket long, ranks binary, repeated binary, wholes binary"


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of a string from the ranks of two parts that cover it."""
    rank = first * _A
    rank += second
    rank *= _B
    rank ^= rank >> np.uint64(32)
    return rank


class _Chunk:
    """The texts of a chunk as one byte array, with the ranks of its positions."""

    def __init__(self, texts: list[bytes], length: int):
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.length = length
        self.n = int(self.sizes.sum())
        joined = b"".join([*texts, bytes(length + 8)])
        self.room = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(self.n)
        rank = np.ndarray(len(joined) - 7, np.uint64, joined, strides=(1,))
        size = 8
        while True:
            if size == SHORT:
                self.short = rank[: self.n]
            if 2 * size > length:
                break
            rank = _pair(rank[:-size], rank[size:])
            size *= 2
        self.full = _pair(rank[: self.n], rank[length - size :][: self.n])
        sampled = (self.short >> np.uint64(40)) % np.uint64(SAMPLE) == 0
        self.at = np.flatnonzero(sampled & (self.room >= SHORT))

    def stretches(self) -> np.ndarray:
        """For each sampled position the rank of the whole stretch of strings up to it, or 0.

        These are the full-length strings that start after the sampled position before it.
        """
        first = np.concatenate([[0], self.at[:-1] + 1]) if len(self.at) else self.at
        starts = np.cumsum(self.sizes) - self.sizes
        own = starts[np.searchsorted(starts, self.at, "right") - 1]
        first = np.maximum(first, own)
        gap = self.at - first
        rank = _pair(self.full[first], self.full[self.at]) ^ gap.astype(np.uint64)
        return np.where((self.room[self.at] >= self.length) & (gap <= self.length), rank | np.uint64(1), 0)


def _buckets(sorted_ranks: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` equal ranges of ranks starts, and the end."""
    edges = np.array([(i << 64) // n for i in range(n)], np.uint64)
    return np.append(np.searchsorted(sorted_ranks, edges), len(sorted_ranks))


def _ask(chunk: int, ranks: np.ndarray, wholes: np.ndarray | None, n: int) -> pd.DataFrame:
    """Rows that ask for ``ranks``, each distinct one once; flagged if the chunk repeats it."""
    order = np.lexsort((wholes, ranks)) if wholes is not None else None
    ranks = ranks[order] if order is not None else np.sort(ranks)
    wholes = wholes[order] if wholes is not None else np.zeros(0, np.uint64)
    new = np.ones(len(ranks), bool)
    new[1:] = ranks[1:] != ranks[:-1]
    if len(wholes):
        new[1:] |= wholes[1:] != wholes[:-1]
        wholes = wholes[new]
    repeated = np.diff(np.append(np.flatnonzero(new), len(new))) > 1
    ranks = ranks[new]
    edges = _buckets(ranks, n)
    rows = [(int(b), edges[b], edges[b + 1]) for b in np.flatnonzero(np.diff(edges))]
    return pd.DataFrame(
        {
            "chunk": chunk,
            "bucket": [b for b, *_ in rows],
            "ranks": [ranks[i:j].tobytes() for _, i, j in rows],
            "repeated": [repeated[i:j].tobytes() for _, i, j in rows],
            "wholes": [wholes[i:j].tobytes() for _, i, j in rows],
        }
    )


#: Answers: the rank is unique; it repeats; its whole stretch repeats and this place speaks for
#: it; the same, but another place does.
UNIQUE, REPEATED, SPEAKS, SILENT = range(4)


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Answers to all questions about one range of ranks.

    Chunks are sorted, as a rerun must name the same place to speak for a stretch.
    """
    asked = asked.sort_values("chunk")
    ranks = np.concatenate([np.frombuffer(b, np.uint64) for b in asked["ranks"]])
    repeated = np.concatenate([np.frombuffer(b, bool) for b in asked["repeated"]])
    wholes = np.concatenate([np.frombuffer(b, np.uint64) for b in asked["wholes"]])
    order = np.lexsort((wholes, ranks)) if len(wholes) else np.argsort(ranks, kind="stable")
    same = np.diff(ranks[order]) == 0
    found = repeated[order]
    found[1:] |= same
    found[:-1] |= same
    answer = found.astype(np.uint8)
    if len(wholes):
        whole = wholes[order]
        again = np.append(False, same & (whole[1:] == whole[:-1]))
        several = again | np.append(again[1:], False) | repeated[order]
        answer[several & (whole != 0)] = SPEAKS
        answer[again & (whole != 0)] = SILENT
    answers = np.empty_like(answer)
    answers[order] = answer
    ends = np.cumsum([len(b) // 8 for b in asked["ranks"]])
    return pd.DataFrame(
        {
            "chunk": asked["chunk"],
            "bucket": asked["bucket"],
            "answers": [a.tobytes() for a in np.split(answers, ends[:-1])],
        }
    )


def _look_up(ranks: np.ndarray, wholes: np.ndarray | None, answers: pd.DataFrame) -> np.ndarray:
    """The answer to each rank, from the answers a chunk got to its distinct ranks."""
    if not len(ranks):
        return np.zeros(0, np.uint8)
    given = np.frombuffer(b"".join(answers.sort_values("bucket")["answers"]), np.uint8)
    order = np.lexsort((wholes, ranks)) if wholes is not None else np.argsort(ranks)
    new = np.diff(ranks[order], prepend=ranks[order[0]]) != 0
    if wholes is not None:
        new |= np.diff(wholes[order], prepend=wholes[order[0]]) != 0
    found = np.empty(len(ranks), np.uint8)
    found[order] = given[np.cumsum(new)]
    return found


def _open_positions(chunk: _Chunk, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose full-length string must be asked for, and those known to repeat."""
    answer = _look_up(chunk.short[chunk.at], chunk.stretches(), answers)
    unique = np.zeros(chunk.n + 1, np.int32)
    unique[chunk.at[answer == UNIQUE] + 1] = 1
    before = np.cumsum(unique)
    last = np.minimum(np.arange(chunk.n) + chunk.length - SHORT + 1, chunk.n)
    possible = (chunk.room >= chunk.length) & (before[last] == before[: chunk.n])
    # The stretch that a position belongs to is that of the next sampled position.
    following = np.searchsorted(chunk.at, np.arange(chunk.n))
    of_stretch = np.append(answer, UNIQUE)[following]
    reach = np.append(chunk.at, chunk.n + chunk.length)[following] - np.arange(chunk.n)
    known = possible & (of_stretch >= SPEAKS) & (reach < chunk.room)
    return np.flatnonzero(possible & ~(known & (of_stretch == SILENT))), known


def _removed(chunk: _Chunk, first: pd.DataFrame, second: pd.DataFrame) -> np.ndarray:
    """For each byte whether a repeated string covers it."""
    asked, repeats = _open_positions(chunk, first)
    repeats[asked[_look_up(chunk.full[asked], None, second) != UNIQUE]] = True
    starts = np.cumsum(np.append(0, repeats))
    return starts[1:] > starts[np.maximum(np.arange(chunk.n) - chunk.length + 1, 0)]


def _whole_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` without characters that are only covered in part."""
    if not len(text):
        return gone
    starts = np.flatnonzero((text & 0xC0) != 0x80)
    if not len(starts) or starts[0]:
        starts = np.append(0, starts)
    return np.repeat(np.logical_and.reduceat(gone, starts), np.diff(np.append(starts, len(text))))


REPEATS = ArrayType(StructType().add("start", LongType()).add("end", LongType()))


def remove_repeats(
    docs: DataFrame,
    text: str = "text",
    length: int = 200,
    whole_characters: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """``docs`` plus ``kept``, the UTF-8 bytes left of the text, and ``removed``, the cut runs.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, in the same text included. Strings never reach from one text into another and are
    judged on the input. With ``whole_characters``, a character stays unless all of its bytes go,
    so that ``kept`` is valid UTF-8. NULL texts count as empty. ``docs`` must give the same rows in
    the same order when read again, as a stored table does.
    """
    if length < 2 * SHORT:
        raise ValueError(f"length must be at least {2 * SHORT}")
    names = [c for c in docs.columns if c.lower() not in ("kept", "removed", text.lower())]
    rows = docs.select(
        F.monotonically_increasing_id().alias("id"),
        F.struct(*(F.col(f"`{c}`") for c in names), F.lit(0).alias("__")).alias("row"),
        F.col(f"`{text}`").cast("binary").alias("bytes"),
    )
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    chunks = max(1, math.ceil(total / chunk_bytes))
    buckets = max(1, math.ceil(total / (4 * chunk_bytes)))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))

    def opened(group: pd.DataFrame) -> tuple[pd.DataFrame, _Chunk]:
        group = group.sort_values("id")
        return group, _Chunk([b or b"" for b in group["bytes"]], length)

    def ask_short(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        chunk = opened(group)[1]
        return _ask(key[0], chunk.short[chunk.at], chunk.stretches(), buckets)

    def ask_full(key: tuple, group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = opened(group)[1]
        return _ask(key[0], chunk.full[_open_positions(chunk, answers)[0]], None, buckets)

    def cut(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group, chunk = opened(group)
        first, second = answers[answers["round"] == 1], answers[answers["round"] == 2]
        gone = _removed(chunk, first, second)
        kept, removed, at = [], [], 0
        for size, value in zip(chunk.sizes, group["bytes"]):
            own, bytes_ = gone[at : at + size], np.frombuffer(value or b"", np.uint8)
            if whole_characters:
                own = _whole_characters(bytes_, own)
            kept.append(bytes_[~own].tobytes())
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
            removed.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            at += size
        return group[["row", "bytes"]].assign(kept=kept, removed=removed)

    answered = "chunk long, bucket long, answers binary"
    by_chunk = dealt.groupBy("chunk")
    first = by_chunk.applyInPandas(ask_short, ASKED).groupBy("bucket").applyInPandas(_answer, answered)
    second = (
        by_chunk.cogroup(first.groupBy("chunk"))
        .applyInPandas(ask_full, ASKED)
        .groupBy("bucket")
        .applyInPandas(_answer, answered)
    )
    answers = first.withColumn("round", F.lit(1)).unionByName(second.withColumn("round", F.lit(2)))
    schema = dealt.select("row", "bytes").schema.add("kept", BinaryType()).add("removed", REPEATS)
    return (
        by_chunk.cogroup(answers.groupBy("chunk"))
        .applyInPandas(cut, schema)
        .withColumn(text, F.col("bytes").cast("string"))
        .select(*(f"row.`{c}`" if c in names else f"`{c}`" for c in docs.columns if c in (*names, text)), "kept", "removed")
    )
