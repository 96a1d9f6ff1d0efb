"""Licence notices in texts, found by an exact set-similarity join.

A template is a notice as a list of words. A text block matches when it holds at least the
given share of the template's distinct words. To find every such block without comparing all
blocks with all templates, the template words are ordered from the rarest in the corpus to
the most common. A block that reaches the threshold must hold one of the first few, so only
blocks around those words are looked at, blocks with too few words are passed over, and counting
stops as soon as the words left cannot reach the threshold any more. As licences share most of their
words, a notice can also name phrases of which the block must hold one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from orderlake.llm.columns import ASCII_UPPER, add_struct_fields

#: Letters, digits and every character beyond ASCII make up words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(ASCII_UPPER, ASCII_UPPER.lower())


@dataclass(frozen=True)
class Template:
    """A notice to find. ``exact`` ones count only where their words stand consecutively.

    Of the phrases in ``needs``, which tell the licence from others, one must stand in the block.
    """

    label: str
    text: str
    exact: bool = False
    needs: tuple[str, ...] = ()


#: Phrases that name a licence outright.
PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

#: Opening or naming sentences of common licences, matched by the words they share.
NOTICES = (
    Template("gpl", "gnu general public license", needs=("gnu general public",)),
    Template("lgpl", "gnu lesser general public license", needs=("lesser general public",)),
    Template("agpl", "gnu affero general public license", needs=("affero general public",)),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy "
        "of the license at http www apache org licenses license 2 0",
        needs=("apache org licenses license 2",),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "mpl-2",
        "subject to the terms of the mozilla public license v 2 0",
        needs=("mozilla public license v 2", "mozilla public license version 2"),
    ),
    Template(
        "cc-by-sa",
        "creative commons attribution sharealike license",
        needs=("attribution sharealike", "attribution share alike"),
    ),
)

PLACES = StructType().add("n_words", LongType()).add(
    "places",
    ArrayType(
        StructType()
        .add("label", StringType())
        .add("start", LongType())
        .add("n_words", LongType())
        .add("score", DoubleType())
        .add("exact", BooleanType())
    ),
)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.translate(_LOWER)) if text else []


class TemplateJoin:
    """Finds the blocks of one text that match any template."""

    def __init__(self, templates: Sequence[Template], frequency: dict[str, int], threshold: float):
        self.templates, self.entries = templates, []
        self.by_rare_word: dict[str, list[int]] = defaultdict(list)
        for k, template in enumerate(templates):
            words = words_of(template.text)
            if not words:
                raise ValueError(f"template {template.label} has no words")
            ranked = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = len(ranked) if template.exact else math.ceil(threshold * len(ranked) - 1e-9)
            needs = [f" {' '.join(words_of(phrase))} " for phrase in template.needs]
            self.entries.append((words, ranked, needed, needs))
            for word in ranked[: len(ranked) - needed + 1]:
                self.by_rare_word[word].append(k)
        self.vocabulary = {w for words, *_ in self.entries for w in words}

    def _share(self, k: int, at: dict[str, list[int]], start: int, end: int) -> float:
        """The share of template words in the block, or 0 when it is below the threshold."""
        _, ranked, needed, _ = self.entries[k]
        if end - start < needed:
            return 0.0
        found = 0
        for seen, word in enumerate(ranked):
            if found + len(ranked) - seen < needed:
                return 0.0
            places = at.get(word, ())
            i = bisect_left(places, start)
            found += i < len(places) and places[i] < end
        return found / len(ranked) if found >= needed else 0.0

    def places(self, words: list[str]) -> list[tuple[str, int, int, float, bool]]:
        """(label, first word, words, share, exact) of every match, by position.

        Blocks are twice as long as their template and overlap by half, so any passage of the
        template's length lies whole in one of them.
        """
        at: dict[str, list[int]] = defaultdict(list)
        vocabulary = self.vocabulary
        for i, word in enumerate(words):
            if word in vocabulary:
                at[word].append(i)
        blocks = set()
        for word in at.keys() & self.by_rare_word.keys():
            for k in self.by_rare_word[word]:
                step = len(self.entries[k][0])
                for i in at[word]:
                    blocks.update({(k, i // step * step), (k, max(0, i // step - 1) * step)})
        found = {}
        for k, start in blocks:
            template, (phrase, ranked, _, needs) = self.templates[k], self.entries[k]
            end = min(len(words), start + 2 * len(phrase))
            if not (share := self._share(k, at, start, end)):
                continue
            if needs and not any(p in f" {' '.join(words[start:end])} " for p in needs):
                continue
            if not template.exact:
                found[template.label, start, end - start, False] = share
                continue
            shift = phrase.index(ranked[0])
            for i in at[ranked[0]][bisect_left(at[ranked[0]], start) :]:
                if i >= end:
                    break
                if i >= shift and words[i - shift : i - shift + len(phrase)] == phrase:
                    found[template.label, i - shift, len(phrase), True] = 1.0
                # A phrase may repeat its rarest word; its other places give other shifts.
                for other in (j for j, w in enumerate(phrase) if w == ranked[0] and j != shift):
                    if i >= other and words[i - other : i - other + len(phrase)] == phrase:
                        found[template.label, i - other, len(phrase), True] = 1.0
        return sorted(
            ((label, s, n, share, exact) for (label, s, n, exact), share in found.items()),
            key=lambda p: (p[1], p[0], p[2], p[4]),
        )


def word_counts(docs: DataFrame, text: str, vocabulary: set[str]) -> dict[str, int]:
    """How often each word of ``vocabulary`` occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for value in batch.iloc[:, 0]:
                total.update(w for w in words_of(value) if w in vocabulary)
        if total:
            yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInPandas(count, "word string, n long")
    return {r.word: r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[Template] = PHRASES + NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """``docs`` plus ``n_words`` and ``places``, the matches in the whole text by position.

    A place has the template's ``label``, its first word (``start``, from 0), its length in
    words, the share of the template's distinct words that it holds (``score``) and whether
    the template had to match word for word (``exact``). A NULL or empty text has no words
    and no places. Only A-Z are lower-cased before comparing.
    """
    vocabulary = {w for t in templates for w in words_of(t.text)}
    join = TemplateJoin(templates, word_counts(docs, text, vocabulary), threshold)

    @F.pandas_udf(PLACES)
    def find(texts: pd.Series) -> pd.DataFrame:
        sizes, places = [], []
        for value in texts:
            words = words_of(value)
            sizes.append(len(words))
            places.append(
                [
                    {"label": a, "start": b, "n_words": c, "score": d, "exact": e}
                    for a, b, c, d, e in join.places(words)
                ]
            )
        return pd.DataFrame({"n_words": sizes, "places": places})

    return add_struct_fields(docs, find(F.col(f"`{text}`")), PLACES)
