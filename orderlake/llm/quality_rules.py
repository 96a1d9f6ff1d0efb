"""Rules that tell running text from junk, computed with SQL functions only.

Besides fixed limits on length and repetition, a document is compared with the reference of its
language: how characters spread over classes, and how often each common word occurs. The
references are the totals over all documents of the language, and the measure is the
Jensen-Shannon distance, from 0 (same shares) to 1 (nothing in common).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import computed, let, without
from orderlake.sources.sinks import new_run_folder

SPACES = "[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]+"
#: Further character classes, with white space, symbols and the rest.
CLASSES = ("[0-9]+", "[.,;:!?'\"()-]+", r"\p{Lu}+")
#: Repeated windows up to this number are looked up one by one, more by sorting.
FEW = 32

#: The most common words of some languages.
COMMON_WORDS = (
    "the of and to in is that it for was with as on are by this be at from or an which not have "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine auch "
    "de la le et les des du un une est en que pour dans qui sur pas au par plus "
    "el los las del se una con no su es lo como y o al más"
).split()


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("long")


def words_of(text: Column) -> Column:
    """The words between white space."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _sorted_places(hashes: Column) -> Column:
    """Places of the hashes that occur twice or more, by sorting hashes with their places."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    return let(
        pairs,
        lambda w: F.transform(
            F.filter(w, lambda x, k: same(x, F.get(w, k - 1)) | same(x, F.get(w, k + 1))),
            lambda x: x["i"],
        ),
    )


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three that the text holds twice or more."""
    windows = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - 3),
            lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)),
        ),
    )
    repeated = lambda w: let(
        F.sort_array(w),
        lambda s: F.array_distinct(F.filter(s, lambda h, k: F.coalesce(h == F.get(s, k + 1), F.lit(False)))),
    )
    looked_up = lambda w, few: F.filter(
        F.transform(w, lambda h, i: F.when(F.array_contains(few, h), i)), lambda i: i.isNotNull()
    )
    places = lambda w: let(
        repeated(w),
        lambda found: F.when(F.size(found) == 0, F.array().cast("array<int>"))
        .when(F.size(found) <= FEW, looked_up(w, found))
        .otherwise(F.sort_array(_sorted_places(w))),
    )
    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
        F.lit(0),
        lambda total, x: total + x,
    )
    count = let(windows, lambda w: let(places(w), covered))
    return F.when(F.size(words) > 3, count).otherwise(0).cast("long")


def _profile(docs: DataFrame, text: str, lang: str, carried: Sequence[str]) -> DataFrame:
    """Counts of every document: the rules' inputs and both histograms."""
    rows = docs.select(
        *(F.col(f"`{c}`") for c in carried),
        F.coalesce(F.col(f"`{lang}`"), F.lit("")).alias("__lang"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"),
    )
    whole, words = F.col("__text"), F.col("__words")
    lines = let(
        F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^ \t-\r]")),
        lambda x: F.size(x) - F.size(F.array_distinct(x)),
    )
    common = F.array(*(F.lit(w) for w in dict.fromkeys(COMMON_WORDS)))
    occurrences = let(
        F.filter(words, lambda w: w.isin(*COMMON_WORDS)),
        lambda found: F.transform(
            common, lambda w: F.size(F.filter(found, lambda x: x == w)).cast("long")
        ),
    )
    return (
        computed(rows, __words=words_of(whole))
        .select(
            *(F.col(f"`{c}`") for c in carried),
            "__lang",
            F.length(whole).cast("long").alias("__chars"),
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count(whole, SYMBOLS).alias("n_symbols"),
            lines.cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.array(*(_count(whole, c) for c in CLASSES)).alias("__classes"),
            occurrences.alias("__common"),
        )
        .withColumn(
            "__classes", F.concat("__classes", F.array(F.col("__chars") - F.col("word_chars"), "n_symbols"))
        )
    )


def _with_rest(counts: Column, total: Column) -> Column:
    """``counts`` plus what they leave of ``total``."""
    return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)))


def js_distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two arrays of counts; NULL if either is all zero."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    share = lambda x: let(total(x), lambda t: F.transform(x, lambda v: v / F.nullif(t, F.lit(0.0))))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.when(x.isNotNull(), 0.0))
    terms = F.zip_with(share(a), share(b), lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(total(terms), F.lit(0.0)))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICTS = ("base_failed", "kept", "char_distance", "word_distance")


def judge_quality(
    docs: DataFrame,
    carried: Sequence[str],
    text: str = "text",
    lang: str = "lang",
    max_char_distance: float = 0.3,
    max_word_distance: float = 0.7,
    min_words: int = 50,
    min_chars: int = 200,
) -> DataFrame:
    """The ``carried`` columns of every document with its counts and verdict.

    Words stand between white space. ``word_chars`` counts the characters in them, ``n_symbols``
    those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words in three-word windows that occur twice or more.
    ``base_failed``: under 50 words, or over half of them in such windows. ``char_distance`` and
    ``word_distance`` compare the text with its language's reference; only texts of at least
    ``min_words`` words and ``min_chars`` characters are judged by them. ``kept``: nothing failed.
    NULL texts count as empty, and NULL languages as a language of their own. A carried column with the
    name of a result column is replaced.
    """
    carried = without(carried, COUNTS + VERDICTS)
    # Stored once, as the references need every document before the first can be judged.
    folder = new_run_folder(docs.sparkSession, "quality-profile")
    _profile(docs, text, lang, carried).write.parquet(folder)
    profile = docs.sparkSession.read.parquet(folder)
    sums = lambda name, n: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n)))
    references = profile.groupBy("__lang").agg(
        sums("__classes", 5).alias("__ref_classes"),
        F.sum("__chars").alias("__ref_chars"),
        sums("__common", len(set(COMMON_WORDS))).alias("__ref_common"),
        F.sum("n_words").alias("__ref_words"),
    )
    long_enough = (F.col("n_words") >= min_words) & (F.col("__chars") >= min_chars)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.col("char_distance") > max_char_distance) | (F.col("word_distance") > max_word_distance)
    return (
        profile.join(references, "__lang")
        .withColumns(
            {
                "base_failed": failed,
                "char_distance": js_distance(
                    _with_rest(F.col("__classes"), F.col("__chars")),
                    _with_rest(F.col("__ref_classes"), F.col("__ref_chars")),
                ),
                "word_distance": js_distance(
                    _with_rest(F.col("__common"), F.col("n_words")),
                    _with_rest(F.col("__ref_common"), F.col("__ref_words")),
                ),
            }
        )
        .select(
            *(F.col(f"`{c}`") for c in carried),
            *COUNTS,
            "base_failed",
            (~F.col("base_failed") & ~F.coalesce(long_enough & far, F.lit(False))).alias("kept"),
            "char_distance",
            "word_distance",
        )
    )
