"""Phrases whose words keep company more often than chance has it, mined from suffix subtrees.

A suffix tree over the words of a corpus, cut off at the longest phrase wanted, has every phrase as
a path, and the phrase occurs as often as the leaves below it. No task can hold the whole tree, so
it is partitioned vertically: first words (longer prefixes where a word starts too many suffixes)
are grouped so that the subtrees of a group fit a memory budget, and each group builds its subtrees
on its own.

Most words are rare, and so are most pairs of neighbours; neither can be in a frequent phrase. A
first pass counts both in hash buckets, and suffixes are cut where a bucket stays rare. The buckets
only spare work: a bucket is never rarer than what is in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.sinks import new_run_folder

#: Characters that end a piece of text; no phrase goes across them. Tabs and spaces part words.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands for an end between words; no UTF-8 text holds this byte.
_END = b"\xff"
_MARK_ENDS = bytes.maketrans(ENDS + b"\t", _END * len(ENDS) + b" ")
#: Words that a task looks at together.
BLOCK_WORDS = 400_000
#: The table of frequent buckets has two to this power bits, a fixed 4 MB for every task.
BITS = 25
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def words_and_ends(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased, with marks where pieces end."""
    if not text:
        return []
    return text.encode("utf-8", "replace").lower().translate(_MARK_ENDS).replace(_END, b" \xff ").split()


class _Codes(dict):
    """Numbers for words in the order of their appearance."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


@dataclass
class _Block:
    """Successive words as codes (0 for an end), the language of each, and what codes stand for."""

    codes: np.ndarray
    langs: np.ndarray
    words: list[bytes]
    names: list[str]

    def __post_init__(self):
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words], np.uint64)
        self.salts = np.array([xxhash.xxh3_64_intdigest(n) for n in self.names], np.uint64)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions followed by a word of their piece, and the bucket of each such pair."""
        at = np.flatnonzero((self.codes[:-1] > 0) & (self.codes[1:] > 0))
        first, second = self.hashes[self.codes[at]], self.hashes[self.codes[at + 1]]
        return at, _bucket(first * _A + second + self.salts[self.langs[at]])

    def distinct_words(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Language, code, count and bucket of the distinct words at the positions ``at``."""
        keys, times = np.unique(self.langs[at] * len(self.words) + self.codes[at], return_counts=True)
        lang, code = np.divmod(keys, len(self.words))
        return lang, code, times, _bucket(self.hashes[code] + self.salts[lang] * _B)


def _bucket(mixed: np.ndarray) -> np.ndarray:
    mixed = mixed * _B
    return ((mixed ^ (mixed >> np.uint64(32))) * _A >> np.uint64(64 - BITS)).astype(np.int64)


def _marked(bits: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return (bits[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1).astype(bool)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[_Block]:
    """The words of all texts, in blocks that end with a text."""
    codes, names, parts, langs, held = _Codes({_END: 0}), _Codes(), [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            found = words_and_ends(text)
            parts.append(np.fromiter(map(codes.__getitem__, [*found, _END]), np.int64, len(found) + 1))
            langs.append((names[lang], len(found) + 1))
            held += len(found) + 1
            if held >= BLOCK_WORDS:
                yield _Block(np.concatenate(parts), np.repeat(*np.array(langs).T), list(codes), list(names))
                codes, names, parts, langs, held = _Codes({_END: 0}), _Codes(), [], [], 0
    if parts:
        yield _Block(np.concatenate(parts), np.repeat(*np.array(langs).T), list(codes), list(names))


def _frequent_buckets(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each bucket of words and neighbours: whether it is filled ``min_count`` times."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            buckets, counts = np.unique(block.pairs()[1], return_counts=True)
            yield pd.DataFrame({"bucket": buckets, "n": counts})
            _, _, counts, buckets = block.distinct_words(np.flatnonzero(block.codes))
            yield pd.DataFrame({"bucket": buckets, "n": counts})

    bucket = F.col("bucket") + 1
    rows = (
        texts.mapInPandas(fill, "bucket int, n int")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
        .groupBy(F.bitmap_bucket_number(bucket).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bucket)).alias("bits"))
        .collect()  # 4 KB a row, 4 MB in all
    )
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row.bits, np.uint8)
        start = (row.part - 1) * len(part)
        bits[start : start + len(part)] = part
    return bits


def _leaves(block: _Block, bits: np.ndarray, max_words: int) -> pd.DataFrame:
    """The distinct suffixes of a block and their counts.

    They are cut at ``max_words`` words or before a rare pair. Rare words count as an empty suffix.
    """
    at, bucket = block.pairs()
    goes_on = np.zeros(len(block.codes) + max_words, bool)
    goes_on[at] = _marked(bits, bucket)
    starts = np.flatnonzero(block.codes)
    several = goes_on[starts] if max_words > 1 else np.zeros(len(starts), bool)

    lang, code, times, bucket = block.distinct_words(starts[~several])
    known = _marked(bits, bucket)
    rare = np.bincount(lang[~known], times[~known], len(block.names)).astype(np.int64)
    langs = [*lang[known].tolist(), *range(len(block.names))]
    found = [*(block.words[c] for c in code[known].tolist()), *[b""] * len(block.names)]
    times = np.concatenate([times[known], rare])

    starts = starts[several]
    if len(starts):
        codes = np.append(block.codes, np.zeros(max_words, np.int64))
        columns, alive = [block.langs[starts], codes[starts]], np.ones(len(starts), bool)
        for k in range(1, max_words):
            alive &= goes_on[starts + k - 1]
            columns.append(np.where(alive, codes[starts + k], 0))
        rows = np.stack(columns, 1)
        rows = rows[np.lexsort(rows.T)]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1)))
        langs += rows[first, 0].tolist()
        found += [b" ".join([block.words[c] for c in own if c]) for own in rows[first, 1:].tolist()]
        times = np.append(times, np.diff(np.append(first, len(rows))))
    return pd.DataFrame(
        {"lang": [block.names[i] for i in langs], "phrase": [p.decode() for p in found], "n": times}
    )


def _first_words(count: Column | int) -> Column:
    return F.expr("substring_index(phrase, ' ', {})".format(count))


def _subtrees(leaves: pd.DataFrame, max_words: int, min_count: int) -> pd.DataFrame:
    """The nodes of a group's subtrees with the totals of the leaves below them.

    Nodes above the group's prefixes are parts of a whole that other groups add to; of the others
    only those with ``min_count`` occurrences are returned.
    """
    words, langs = _Codes({"": 0}), _Codes()
    rows = np.zeros((len(leaves), max_words + 1), np.int64)
    rows[:, 0] = [langs[name] for name in leaves["lang"]]
    for i, phrase in enumerate(leaves["phrase"]):
        own = [words[w] for w in phrase.split(" ")]
        rows[i, 1 : len(own) + 1] = own
    order = np.lexsort(rows.T[::-1])
    rows, counts, prefix = rows[order], leaves["n"].to_numpy()[order], leaves["prefix_words"].to_numpy()[order]
    new, found = np.zeros(len(rows), bool), []
    new[0] = True
    new[1:] = rows[1:, 0] != rows[:-1, 0]
    names, spelled = list(langs), list(words)
    for depth in range(1, max_words + 1):
        new[1:] |= rows[1:, depth] != rows[:-1, depth]
        first = np.flatnonzero(new)
        totals = np.add.reduceat(counts, first)
        # A leaf that ends above this depth is a row of its own, with no word here.
        wanted = (rows[first, depth] > 0) & ((totals >= min_count) | (prefix[first] > depth))
        for row, total in zip(rows[first[wanted], : depth + 1].tolist(), totals[wanted].tolist()):
            found.append((names[row[0]], " ".join([spelled[w] for w in row[1:]]), depth, total))
    return pd.DataFrame(found, columns=["lang", "phrase", "words", "n"])


def phrase_counts(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_words: int = 5,
    min_count: int = 100,
    budget: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times, and all words' total.

    The first table has ``lang``, ``phrase``, ``words`` and ``n``, the second ``lang`` and ``total``.
    Occurrences may overlap. ``budget`` is the number of distinct suffixes that a group of subtrees
    may hold. A NULL language counts as ``und``, a NULL text as empty.
    """
    folder = new_run_folder(docs.sparkSession, "phrases")
    read = docs.sparkSession.read
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    bits = _frequent_buckets(texts, min_count)

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            yield _leaves(block, bits, max_words)

    schema = "lang string, phrase string, n long"
    texts.mapInPandas(suffixes, schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).write.parquet(
        f"{folder}/leaves"
    )
    leaves = read.schema(schema).parquet(f"{folder}/leaves")

    # Prefixes that start more suffixes than the budget are extended by a word.
    grouped = leaves.withColumn("prefix_words", F.lit(1))
    for size in range(1, max_words):
        heavy = (
            leaves.groupBy("lang", _first_words(size).alias("prefix")).count().where(F.col("count") > budget)
        ).select(F.col("lang").alias("l"), F.col("prefix").alias("p"), F.lit(size).alias("s"))
        if heavy.isEmpty():
            break
        # Each of these prefixes stands for more than ``budget`` leaves, so there are few.
        same = (F.col("lang") == F.col("l")) & (_first_words(size) == F.col("p"))
        grouped = grouped.join(heavy, same, "left").withColumn(
            "prefix_words", F.coalesce(F.col("s") + 1, "prefix_words")
        ).drop("l", "p", "s")
    groups = max(1, math.ceil(leaves.count() / budget))
    nodes = (
        grouped.withColumn("group", F.pmod(F.xxhash64("lang", _first_words("prefix_words")), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(
            lambda group: _subtrees(group, max_words, min_count), "lang string, phrase string, words int, n long"
        )
        .groupBy("lang", "phrase", "words")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )
    nodes.write.parquet(f"{folder}/nodes")
    totals = leaves.groupBy("lang").agg(F.sum("n").alias("total"))
    return read.schema(nodes.schema).parquet(f"{folder}/nodes"), totals


def association(scale: int = 1000) -> Column:
    """floor(scale * a * n / (l * r)) of the columns a, n, l and r.

    Decimals keep the products exact beyond 64 bits, for counts of up to 17 digits.
    """
    a, n, l, r = (f"CAST({name} AS DECIMAL(17, 0))" for name in "anlr")
    return F.expr(f"(CAST({scale} AS DECIMAL(4, 0)) * {a} * {n}) div ({l} * {r})")


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_words: int = 5,
    min_count: int = 100,
    top: int = 2000,
    absorbed_from: int = 100,
    budget: int = 500_000,
) -> DataFrame:
    """The ``top`` phrases of two or more words in each language, by falling score.

    A phrase that occurs a times, among n words of its language, is cut in two where its parts, with
    l and r occurrences, explain it best: the score is the lowest floor(1000 * a * n / (l * r)). A
    phrase goes if a longer one around it has ``absorbed_from`` percent of its occurrences. Columns:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Equal scores are
    ordered by falling a, then by phrase.
    """
    counted, totals = phrase_counts(docs, text, lang, max_words, min_count, budget)
    phrases = counted.where("words > 1").withColumnRenamed("n", "a")

    inside = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"
    )
    longer = (
        phrases.where("words > 2")
        .select("lang", F.col("a").alias("around"), F.explode(inside).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    left = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < absorbed_from * F.col("a"))
    )

    part = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = (
        left.drop("around")
        .withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
        .join(part.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
        .join(part.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
        .withColumn("score", association())
    )
    scored = (
        cuts.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")
    )
    # The best of each of many parts first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (
        best.where(F.col("place") <= top)
        .withColumn("rank", place.cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
