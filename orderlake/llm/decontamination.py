"""Benchmark items in training texts, also where names and numbers were changed.

Texts and items become templates: numbers, mid-sentence names and units turn into typed
placeholders. As names are known by their capital letter, every text with names is also matched with
the names left as words, so that copies are found whatever their case. Windows of template words are
matched by hash alone; the values behind the placeholders are looked up for the matches only. Matches
that line up (same distance between the place in the text and the place in the item) form one
alignment, which counts if it covers enough of the item and if each value of the item was replaced by
one and the same value. Everything runs as SQL functions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import let, without
from orderlake.sources.sinks import stored

UNITS = tuple(
    "mm cm m km g kg mg l ml s ms min h hr hrs kb mb gb tb hz khz mhz ghz w kw v kv usd eur gbp "
    "inch inches foot feet mile miles pound pounds ounce ounces dollar dollars euro euros cent cents "
    "meter meters metre metres gram grams kilogram kilograms liter liters litre litres second seconds "
    "minute minutes hour hours day days week weeks month months year years percent degrees".split()
)
#: Marks a word as a name until the template is built. Texts cannot hold it as part of a word.
NAME = "\x01"
#: What stands between words.
BETWEEN = rf"(?:[^\p{{L}}\p{{N}}{NAME}.,:/]|[.,:/](?!\p{{N}})|(?<!\p{{N}})[.,:/])+"

def _words(text: Column) -> Column:
    """Lower-cased words. Marked names and numbers with separators, such as 1,204.50, are one word."""
    return F.filter(F.split(F.lower(text), BETWEEN), lambda w: w != "")


def _parts(word: Column) -> Column:
    """How many names or groups of digits a word has; 1 for other words."""
    return F.regexp_count(word, F.lit(r"[\p{L}\p{N}]+"))


def _forms(text: Column) -> Column:
    """The words of a text without marks and, if it has names, also those with names marked.

    Names are capitalised words that follow a word or comma. Several in a row are one name.
    """
    form = lambda t, named: F.struct(F.lit(named).alias("__named"), _words(t).alias("__words"))
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},]\s{1,9})", NAME)
    joined = lambda m: F.regexp_replace(m, rf"({NAME}\p{{L}}+)\s+(?={NAME})", "$1")
    return let(
        marked,
        lambda m: F.when(m.contains(NAME), F.array(form(text, False), form(joined(m), True))).otherwise(
            F.array(form(text, False))
        ),
    )


def _kind(word: Column, before: Column) -> Column:
    """The placeholder of a word, or NULL if it stays as it is. Units follow a number."""
    is_number = lambda w: F.coalesce(w.between("0", ":"), F.lit(False))
    return (
        F.when(word < "0", "<name>")
        .when(is_number(word), "<number>")
        .when(word.isin(*UNITS) & is_number(before), "<unit>")
    )


def _template_kind(i: Column, w: Column) -> Column:
    return _kind(w, F.get("__words", i - 1))


def _windows(sizes: Sequence[int]) -> Column:
    """Every window of ``__words`` with one of these numbers of words: ``at``, ``size`` and ``hash``.

    ``at`` is the first word (from 0), and ``hash`` stands for the window's form and template.
    """
    template = F.transform("__words", lambda w, i: F.xxhash64(F.coalesce(_template_kind(i, w), w)))
    window = lambda t, i, size: F.struct(
        (i - 1).alias("at"), F.lit(size).alias("size"), F.xxhash64(F.slice(t, i, size), "__named").alias("hash")
    )
    none = F.array().cast("array<struct<at:int,size:int,hash:bigint>>")
    of_size = lambda t, size: F.when(
        F.size(t) >= size, F.transform(F.sequence(F.lit(1), F.size(t) - size + 1), lambda i: window(t, i, size))
    ).otherwise(none)
    return let(template, lambda t: F.concat(*(of_size(t, size) for size in sizes)))


def _with_slots(windows: Column) -> Column:
    """``windows`` plus ``slots``: kind and value of each placeholder, NULL for other words."""
    typed = F.transform(
        "__words",
        lambda w, i: let(
            _template_kind(i, w), lambda k: F.when(k.isNotNull(), F.struct(k.alias("kind"), w.alias("value")))
        ),
    )
    slots = lambda t, x: F.slice(t, x["at"] + 1, x["size"]).alias("slots")
    return let(typed, lambda t: F.transform(windows, lambda x: F.struct(x["at"], x["size"], x["hash"], slots(t, x))))


def _item_windows(benchmark: DataFrame, window: int, shortest: int) -> DataFrame:
    """The windows of all items. An item shorter than a window is one window of its own length."""
    items = benchmark.select("item_id", F.inline(_forms(F.col("__text"))))
    n_words = F.aggregate("__words", F.lit(0), lambda n, w: n + _parts(w))
    size = F.least(F.size("__words"), F.lit(window))
    parts = [
        items.where(size == n).select("item_id", n_words.alias("item_words"), F.inline(_with_slots(_windows([n]))))
        for n in range(min(shortest, window), window + 1)
    ]
    return reduce(DataFrame.unionByName, parts).withColumnsRenamed({"at": "item_at", "slots": "item_slots"})


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    carried: Sequence[str],
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 8,
    min_words: int = 13,
    shortest: int = 5,
) -> DataFrame:
    """One row for each document, benchmark item and place where the document holds the item.

    Rows have the ``carried`` columns of the document, the item's ``item_id``, ``first_word`` (the
    word of the document where the item starts or would start, a number counting as one word, and in
    changed copies a name too), ``n_matched`` (its words that were found, each part of a number or
    name counted) and ``verbatim`` (no name, number or unit differs). A place counts from ``min_words``
    matching words on, or all words of a shorter item. Items of fewer than ``window`` words, a number or
    name counting as one, are found only where they are copied word for word, and those of fewer than
    ``shortest`` are not looked for: such phrases stand in any text. NULL texts match nothing; repeated
    documents each get their rows. A carried column with the name of a result column is replaced.
    """
    carried = without(carried, ("item_id", "first_word", "n_matched", "verbatim"))
    items = stored(
        _item_windows(
            benchmark.select(F.col(f"`{item}`").alias("item_id"), F.col(f"`{item_text}`").alias("__text")),
            window,
            shortest,
        ),
        "benchmark-windows",
    )
    sizes = [r.size for r in items.select("size").distinct().collect()] or [window]
    content = F.col(f"`{text}`")
    hits = stored(
        docs.select(F.xxhash64(content).alias("__key"), F.inline(_forms(content)))
        .select("__key", "__named", F.inline(_windows(sizes)))
        .join(items.select("hash").distinct(), "hash", "left_semi")
        .groupBy("__key", "__named")
        .agg(F.collect_set(F.struct("at", "size", "hash")).alias("__hits")),
        "benchmark-hits",
    )
    # The keys alone stay small enough to broadcast for longer, so only texts with hits are shuffled.
    matching = stored(hits.select("__key").distinct(), "benchmark-texts")
    rows = (
        docs.select(
            *(F.col(f"`{c}`").alias(f"__c{i}") for i, c in enumerate(carried)),
            content.alias("__text"),
            F.xxhash64(content).alias("__key"),
            F.monotonically_increasing_id().alias("__row"),
        )
        .join(matching, "__key", "left_semi")
        .join(hits.withColumnRenamed("__named", "named"), "__key")
        .select("*", F.inline(_forms(F.col("__text"))))
        .where("named = __named")
        .select("__row", "named", *(f"__c{i}" for i in range(len(carried))), F.inline(_with_slots(F.col("__hits"))))
    )
    pairs = F.filter(
        F.zip_with(
            "item_slots",
            "slots",
            lambda a, b: F.struct(a["kind"].alias("kind"), a["value"].alias("old"), b["value"].alias("new")),
        ),
        lambda p: p["kind"].isNotNull(),
    )
    # Further parts of the item's names and numbers, by their place.
    further = F.filter(
        F.transform(
            "item_slots",
            lambda s, i: F.struct((F.col("item_at") + i).alias("at"), (_parts(s["value"]) - 1).alias("parts")),
        ),
        lambda p: p["parts"] > 0,
    )
    places = F.sort_array("__places")
    matched = F.aggregate(
        F.transform(
            places,
            lambda x, k: F.least(F.col("size"), F.coalesce(F.get(places, k + 1) - x, F.col("size"))),
        ),
        F.aggregate(F.array_distinct(F.flatten("__further")), F.lit(0), lambda n, p: n + p["parts"]),
        lambda total, x: total + x,
    )
    distinct = F.array_distinct(F.flatten("__pairs"))
    replaced = F.array_distinct(F.transform(distinct, lambda p: F.struct(p["kind"], p["old"])))
    return (
        rows.join(items.drop("size"), "hash")
        .withColumn("first_word", F.col("at") - F.col("item_at"))
        .groupBy("__row", "item_id", "named", "first_word")
        .agg(
            *(F.first(f"__c{i}").alias(f"__c{i}") for i in range(len(carried))),
            F.first("item_words").alias("item_words"),
            F.first("size").alias("size"),
            F.collect_set("item_at").alias("__places"),
            F.collect_set(pairs).alias("__pairs"),
            F.collect_set(further).alias("__further"),
        )
        .withColumns({"n_matched": matched, "__distinct": distinct, "__replaced": replaced})
        .where(F.col("n_matched") >= F.least(F.lit(min_words), F.col("item_words")))
        .where(F.size("__distinct") == F.size("__replaced"))
        .withColumn("verbatim", F.forall("__distinct", lambda p: p["old"] == p["new"]))
        # Unchanged copies are all found with names as words, where the places of words are exact.
        .where("not named or not verbatim")
        .where(F.col("verbatim") | (F.col("size") == window))
        # A place found in both forms counts once, in the form that covers more of the item.
        .groupBy("__row", "item_id", "first_word")
        .agg(
            F.max_by(
                F.struct(*(f"__c{i}" for i in range(len(carried))), "n_matched", "verbatim"),
                F.struct("n_matched", ~F.col("named")),
            ).alias("__best")
        )
        .select(
            *(F.col(f"__best.__c{i}").alias(c) for i, c in enumerate(carried)),
            "item_id",
            "first_word",
            "__best.n_matched",
            "__best.verbatim",
        )
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **settings: object) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item (see ``find_leaks``)."""
    keyed = docs.withColumn("__key", F.xxhash64(F.col(f"`{text}`")))
    leaks = find_leaks(keyed, benchmark, ["__key"], text, **settings).select("__key").distinct()
    return keyed.join(leaks, "__key", "left_anti").drop("__key")
