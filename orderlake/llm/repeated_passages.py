"""Removal of passages of words that occur more than once in a corpus, by compressed text indexes.

A full-text index of a shard answers how often any passage occurs in it: a backward search reads
the passage from its end and narrows down where its matches lie. No index can hold a large corpus,
and searching every shard for every text would take ever longer, so texts are cut into fragments
that only need to be searched for in one shard:

1. Every window of words picks an anchor, the run of a few words in it with the least hash. Equal
   windows pick equal anchors. Windows whose anchor is picked nowhere else cannot repeat.
2. The others are sent, as fragments of successive windows with the same anchor, to the shard of that
   anchor. The shard indexes its fragments, and the same fragments are then searched for in it.

Some anchors occur in so many texts that one shard could not hold their surroundings. Their windows
are told apart by a hash of all words instead, and the shard only counts these hashes.

The symbols of an index are runs of up to eight words rather than single words, and texts are laid out
accordingly: the runs at positions 0, 7, 14 and so on, then those at 1, 8, 15. A window of 35 words
thus takes five steps of search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

#: Bytes of text in a chunk and, before fragments overlap, behind the index of a shard.
CHUNK_BYTES = 2_000_000
#: Occurrences from which the windows of an anchor are told apart by hashes.
CROWDED = 5_000
#: Longest run of words that is one symbol of an index.
MAX_RUN = 8

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: The bits of the first 0 to 8 bytes of a number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longest word that is hashed together with the others.
_SHORT_WORD = 64


class Words:
    """The words between ASCII white space of UTF-8 texts, one after another; none for NULL.

    ``sizes`` are the numbers of words of the texts, and ``hashes`` has a hash for each word.
    """

    def __init__(self, texts: Iterable[bytes | None]):
        texts = [t or b"" for t in texts]
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        space = _SPACE[raw]
        after_word = np.append(False, ~space[:-1])[: len(raw)]
        ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        self.sizes = np.diff(np.searchsorted(np.flatnonzero(space & after_word), ends), prepend=0)
        # Every word is followed by one space.
        kept = ~space | after_word
        data = np.where(space, np.uint8(32), raw)[kept]
        self.starts = np.append(0, np.flatnonzero(space[kept]) + 1)
        self.data = data.tobytes()
        self.hashes = self._hash()

    def __len__(self) -> int:
        return len(self.starts) - 1

    def _hash(self) -> np.ndarray:
        eight = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))
        sizes = np.diff(self.starts) - 1
        found = sizes.astype(np.uint64) * _B
        places = np.flatnonzero(sizes <= _SHORT_WORD)
        for done in range(0, _SHORT_WORD, 8):
            places = places[sizes[places] > done]
            piece = eight[self.starts[places] + done] & _FIRST_BYTES[np.minimum(sizes[places] - done, 8)]
            mixed = (found[places] ^ piece) * _A
            mixed = (mixed ^ mixed >> np.uint64(32)) * _B
            found[places] = mixed ^ mixed >> np.uint64(29)
        for i in np.flatnonzero(sizes > _SHORT_WORD).tolist():
            found[i] = xxhash.xxh3_64_intdigest(self.between(i, i + 1))
        return found

    def between(self, start: int, end: int) -> bytes:
        """The words from ``start`` up to ``end``, joined by spaces."""
        return self.data[self.starts[start] : self.starts[end] - 1] if end > start else b""


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    found = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        found = (found ^ words[i : i + len(found)]) * _A
        found ^= found >> np.uint64(32)
    return found * _B | np.uint64(1)


def _over(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over the ``width`` values from each position on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = choose(values[: len(values) - step], values[step:])
        have += step
    return values


class FullTextIndex:
    """How often strings of symbols occur in sequences, by backward search over a wavelet matrix.

    ``symbols`` are numbers from 1 on; a 0 ends each sequence. Strings of up to ``depth`` symbols
    can be searched for, so suffixes need to be sorted only that far.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        n, rank, have = len(symbols), symbols.astype(np.int64), 1
        while have < depth:
            if have > 1:
                rank = np.unique(rank, return_inverse=True)[1]
            ahead = np.zeros(n, np.int64)
            ahead[: max(n - have, 0)] = rank[have:]
            rank = rank * (int(rank.max(initial=0)) + 1) + ahead
            have *= 2
        # The symbol before each suffix, in the order of suffixes; the first has the last before it.
        left = symbols[np.argsort(rank, kind="stable") - 1]
        self.starts = np.append(0, np.cumsum(np.bincount(symbols, minlength=1)))
        self.levels = []
        for bit in reversed(range(int(symbols.max(initial=0)).bit_length())):
            ones = (left >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before.astype(np.int32), int(n - ones.sum())))
            left = np.concatenate([left[~ones], left[ones]])
        self.bottom = np.zeros(len(self.starts), np.int64)
        self.bottom[left[::-1]] = np.arange(n)[::-1]

    def _occurrences(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol stands before one of the first ``before`` suffixes."""
        at = before
        for bit, packed, ones_before, zeros in self.levels:
            block = at >> 6
            below = packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = ones_before[block] + np.bitwise_count(below)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at - self.bottom[symbols]

    def count(self, strings: np.ndarray, least: int = 1) -> np.ndarray:
        """Occurrences of each row of symbols; 0 for those with fewer than ``least``."""
        found, open_ = np.zeros(len(strings), np.int64), np.arange(len(strings))
        last = strings[:, -1]
        low, high = self.starts[last], self.starts[last + 1]
        for k in reversed(range(strings.shape[1])):
            if k < strings.shape[1] - 1:
                symbols = strings[open_, k]
                low = self.starts[symbols] + self._occurrences(symbols, low)
                high = self.starts[symbols] + self._occurrences(symbols, high)
            enough = high - low >= least
            open_, low, high = open_[enough], low[enough], high[enough]
        found[open_] = high - low
        return found


def repeated_windows(fragments: Iterable[bytes], window: int) -> list[np.ndarray]:
    """For each fragment (words joined by spaces) which of its windows occur twice among all."""
    words = Words(fragments)
    sizes = words.sizes
    run = max(r for r in range(1, MAX_RUN + 1) if window % r == 0)
    # Numbers for the runs of words at each position.
    codes = np.unique(_run_hashes(words.hashes, run), return_inverse=True)[1] + 1
    starts = np.cumsum(sizes) - sizes
    fragment = np.repeat(np.arange(len(sizes)), sizes)[: len(codes)]
    place = np.arange(len(codes)) - starts[fragment]
    inside = np.flatnonzero(place <= sizes[fragment] - run)
    fragment, place = fragment[inside], place[inside]
    line = fragment * run + place % run
    order = np.argsort(line, kind="stable")
    new = np.append(0, np.diff(line[order]) != 0)
    at = np.arange(len(order)) + np.cumsum(new)  # a 0 parts the lines
    symbols = np.zeros(at[-1] + 2, np.int64)
    symbols[at] = codes[inside[order]]

    steps = window // run
    begins = place[order] <= sizes[fragment[order]] - window
    index = FullTextIndex(symbols, steps)
    twice = np.zeros(len(order), bool)
    twice[order[begins]] = index.count(symbols[at[begins][:, None] + np.arange(steps)], least=2) > 0
    return [own[: n - window + 1] for own, n in zip(np.split(twice, np.cumsum(sizes - run + 1)[:-1]), sizes)]


class _Chunk:
    """The words of a chunk of texts, with the anchors of their windows."""

    def __init__(self, texts: Iterable[bytes | None], window: int):
        self.words = Words(texts)
        sizes = self.words.sizes
        self.window, self.run = window, max(1, window // 4)
        room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(self.words))
        n = max(len(self.words) - window + 1, 0)
        self.whole = room[:n] >= window  # windows that end in the text they start in
        self.runs = _run_hashes(self.words.hashes, self.run)
        self.wide = window - self.run + 1
        self.anchor = _over(self.runs, self.wide, np.minimum) if n else np.zeros(0, np.uint64)
        # A run is an anchor if a window around it chose it.
        chosen = np.where(self.whole, self.anchor, np.uint64(0))
        around = np.zeros(self.wide - 1, np.uint64)
        self.chosen = np.zeros(0, np.int64)
        if n:
            self.chosen = np.flatnonzero(
                _over(np.concatenate([around, chosen, around]), self.wide, np.maximum) == self.runs
            )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct anchors and how often each occurs."""
        return np.unique(self.runs[self.chosen], return_counts=True)

    def questions(self, known: np.ndarray, crowded: np.ndarray) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """What must be asked about the windows whose anchors are ``known`` to repeat.

        Rows have an ``anchor`` to be dealt by, a ``mark`` that names the question in this chunk, how
        often its ``words`` occur here (``n``), and the words, or NULL where the mark says it all.
        Further results are the positions of the windows asked about and the row of each.
        """
        # Only a window's own anchor counts: neighbours may have picked others in it that its copies lack.
        new = np.diff(self.anchor, prepend=np.uint64(0)) != 0
        at = np.flatnonzero(self.whole & np.isin(self.anchor[new], known)[np.cumsum(new) - 1])
        many = np.isin(self.anchor[at], crowded)

        full = _run_hashes(self.words.hashes, self.window)[at[many]] if many.any() else self.anchor[:0]
        marks, slot, times = np.unique(full, return_inverse=True, return_counts=True)
        rows = [(int(m), int(m), int(t), None) for m, t in zip(marks.view(np.int64), times)]
        row_of = np.zeros(len(at), np.int64)
        row_of[many] = slot

        few = np.flatnonzero(~many)
        own, anchor = at[few], self.anchor[at[few]]
        new = np.ones(len(few), bool)
        new[1:] = (np.diff(own) != 1) | (anchor[1:] != anchor[:-1])
        first = np.flatnonzero(new)
        last = np.append(first, len(few))[1:]
        fragments: dict[bytes, list[int]] = {}
        for i, (a, b) in enumerate(zip(own[first].tolist(), (own[last - 1] + self.window).tolist())):
            fragments.setdefault(self.words.between(a, b), []).append(i)
        anchors = anchor[first].view(np.int64).tolist()
        for mark, (words, places) in enumerate(fragments.items()):
            for i in places:
                row_of[few[first[i] : last[i]]] = len(rows)
            rows.append((anchors[places[0]], mark, len(places), words))
        return pd.DataFrame(rows, columns=["anchor", "mark", "n", "words"]), at, row_of


#: What an answer to a chunk is about: an anchor, a fragment of its texts, or the hash of a window.
ANCHOR, FRAGMENT, HASH = range(3)


def _judge(asked: pd.DataFrame, window: int) -> pd.DataFrame:
    """Answers of a shard: the questions about repeated words, with a bit for each repeated window.

    Bits are NULL if all windows of the question repeat.
    """
    bare = asked["words"].isna()
    counted = asked[bare]
    repeated = counted[counted.groupby("mark")["n"].transform("sum") > 1]
    found = [(c, HASH, m, None) for c, m in zip(repeated["chunk"], repeated["mark"])]
    texts = asked[~bare]
    if len(texts):
        for chunk, mark, n, own in zip(texts["chunk"], texts["mark"], texts["n"], repeated_windows(texts["words"], window)):
            if n > 1 or own.all():
                found.append((chunk, FRAGMENT, mark, None))
            elif own.any():
                found.append((chunk, FRAGMENT, mark, np.packbits(own).tobytes()))
    return pd.DataFrame(found, columns=["chunk", "kind", "mark", "bits"])


PASSAGES = (
    StructType()
    .add("n_words", LongType())
    .add("kept", BinaryType())
    .add("removed", ArrayType(StructType().add("start", LongType()).add("end", LongType())))
)


def remove_passages(
    docs: DataFrame,
    text: str = "text",
    window: int = 35,
    chunk_bytes: int = CHUNK_BYTES,
    crowded: int = CROWDED,
) -> DataFrame:
    """``docs`` plus ``n_words``, ``kept`` (the words left, joined by spaces) and ``removed``.

    A word goes if ``window`` consecutive words around it also start anywhere else in the corpus, in
    the same text included. Windows never reach from one text into another and are judged on the
    input. ``removed`` lists the runs of words cut, counted from 0. NULL texts have no words.
    ``docs`` must give the same rows in the same order when read again, as a stored table does.
    """
    names = [c for c in docs.columns if c.lower() not in PASSAGES.names]
    rows = docs.select(
        F.monotonically_increasing_id().alias("id"),
        F.struct(*(F.col(f"`{c}`") for c in names if c != text), F.lit(0).alias("__")).alias("row"),
        F.col(f"`{text}`").cast("string").cast("binary").alias("__text"),
    )
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    chunks = max(1, math.ceil(total / chunk_bytes))
    by_chunk = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks))).groupBy("chunk")

    def find_anchors(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found, times = _Chunk(group["__text"], window).anchors()
        return pd.DataFrame({"chunk": key[0], "anchor": found.view(np.int64), "n": times})

    def questions(group: pd.DataFrame, anchors: pd.DataFrame) -> tuple:
        group = group.sort_values("id")
        chunk = _Chunk(group["__text"], window)
        known = anchors["mark"].to_numpy(np.int64).view(np.uint64)
        return group, chunk, *chunk.questions(known, known[anchors["n"].to_numpy() > crowded])

    def ask(key: tuple, group: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        return questions(group, anchors)[2].assign(chunk=key[0])

    def cut(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        about_anchors = answers["kind"] == ANCHOR
        group, chunk, asked, at, row_of = questions(group, answers[about_anchors])
        others = answers[~about_anchors]
        given = {(k, m): bits for k, m, bits in zip(others["kind"], others["mark"], others["bits"])}
        twice = np.zeros(len(chunk.words) + 1, np.int64)
        # Windows of one question follow one another wherever its words stand.
        order = np.argsort(row_of, kind="stable")
        edges = np.searchsorted(row_of[order], np.arange(len(asked) + 1))
        for i, (mark, words) in enumerate(zip(asked["mark"], asked["words"])):
            question = (HASH if words is None else FRAGMENT, mark)
            if question in given:
                own, bits = at[order[edges[i] : edges[i + 1]]], given[question]
                if bits is not None:
                    own = own[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)]
                twice[own + 1] = 1
        twice = np.cumsum(twice)
        places = np.arange(len(chunk.words))
        gone = twice[1:] > twice[np.maximum(places - window + 1, 0)]
        result, start = [], 0
        for size in chunk.words.sizes.tolist():
            own = gone[start : start + size]
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist() if own.any() else []
            borders = [0, *edges, size]
            left = [chunk.words.between(start + a, start + b) for a, b in zip(borders[::2], borders[1::2]) if a < b]
            runs = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
            result.append((size, b" ".join(left), runs))
            start += size
        out = pd.DataFrame(result, columns=PASSAGES.names)
        return pd.concat([group[["row", "__text"]].reset_index(drop=True), out], axis=1)

    asked = by_chunk.applyInPandas(find_anchors, "chunk long, anchor long, n long")
    repeated = asked.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1")
    anchors = asked.join(repeated, "anchor").select(
        "chunk", F.lit(ANCHOR).alias("kind"), F.col("anchor").alias("mark"), F.col("total").alias("n")
    )
    answers = (
        by_chunk.cogroup(anchors.groupBy("chunk"))
        .applyInPandas(ask, "chunk long, anchor long, mark long, n long, words binary")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(chunks)))
        .applyInPandas(lambda shard: _judge(shard, window), "chunk long, kind int, mark long, bits binary")
        .withColumn("n", F.lit(0).cast("long"))
    )
    schema = rows.select("row", "__text").schema
    for field in PASSAGES:
        schema = schema.add(field)
    cleaned = by_chunk.cogroup(anchors.unionByName(answers, allowMissingColumns=True).groupBy("chunk")).applyInPandas(
        cut, schema
    )
    carried = [F.col("__text").cast("string").alias(c) if c == text else F.col("row")[c].alias(c) for c in names]
    return cleaned.select(*carried, "n_words", F.col("kept").cast("string").alias("kept"), "removed")
