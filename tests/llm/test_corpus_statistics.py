"""Sampling, phrases and repeated passages on small made-up rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from orderlake.llm import importance_sampling, phrases, repeated_passages


def words(n: int, seed: int, letters: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: NULLs, empty, repeated rows and lines, a long one, columns named like results."""
    passage = " ".join(words(60, 1))
    texts = [
        None,
        "",
        " \n ",
        passage,
        passage,
        "Ünï " + passage + " é",
        "\n".join([" ".join(words(30, 2)), passage, "Shared LINE, twice", "Shared LINE, twice"]),
        " ".join(words(5_000, 3)),
        "x y z " * 60,
        "one",
    ]
    rows = [(i if i != 4 else 3, t, "en" if i % 3 else None, "old", "old") for i, t in enumerate(texts)]
    rows.append((None, "no id " + passage, None, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, rank string").coalesce(3)


def plain_draw(rows, target, max_words, percent, min_words):
    """All steps of the draw over (key, text) rows, one text at a time."""
    found = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = lambda text: [
        crc32(" ".join(w[i : i + n]).encode()) % 10_000
        for w in [found(text)]
        for n in range(1, max_words + 1)
        for i in range(len(w) - n + 1)
    ]
    s, t = (Counter(b for x in texts for b in runs(x)) for texts in ([x for _, x in rows], target))
    gain = lambda b: math.floor(
        1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))
    )
    scored = []
    for key, text in rows:
        own, h = runs(text), int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own)) // len(own) if own else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((key, len(own), weight, score, len(found(text)) >= min_words))
    best = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = {r[0]: i + 1 for i, r in enumerate(best[: len(best) * percent // 100])}
    return {(*r[:4], drawn.get(r[0])) for r in scored}


@pytest.mark.parametrize("max_words", [1, 3])
def test_draw_equals_scoring_every_text_alone(spark, max_words):
    line = lambda i: " ".join(words(6, i % 40))
    rows = [(i, "\n".join(line(i * k) for k in range(1 + i % 7)).title()) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "é.É;\n\n3")]
    target = [" ".join(words(6, i)) for i in range(5)]
    got = importance_sampling.draw_similar(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
        max_words=max_words, percent=30,
    )
    columns = ("doc_id", "n_features", "weight", "score", "rank")
    assert {tuple(r[c] for c in columns) for r in got.collect()} == plain_draw(rows, target, max_words, 30, 20)


def plain_collocations(rows, max_words, min_count, top):
    """All steps of the mining over (text, lang) rows, with every phrase counted in a dictionary."""
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            count.update((lang, *w[i : i + n]) for n in range(1, max_words + 1) for i in range(len(w) - n + 1))
    known = {p: a for p, a in count.items() if len(p) > 2 and a >= min_count}
    absorbed = set()
    for (lang, *p), a in known.items():
        for n in range(2, len(p)):
            absorbed |= {
                (lang, *p[i : i + n]) for i in range(len(p) - n + 1) if a >= count[lang, *p[i : i + n]]
            }
    ranked = {}
    for (lang, *p), a in known.items():
        if (lang, *p) not in absorbed:
            n = total[lang]
            parts = [(count[lang, *p[:k]], count[lang, *p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right, n))
    return {
        (lang, i + 1, p.decode(), -a, left, right, n, -score)
        for lang, found in ranked.items()
        for i, (score, a, p, left, right, n) in enumerate(sorted(found)[:top])
    }


@pytest.mark.parametrize("budget", [30, 500_000])
def test_phrases_equal_counting_all_of_them(spark, budget, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 700)
    rng = random.Random(3)
    known = [*words(12, 5, "abc"), "É", "\x1c", "New York,", "a.b", "\t"]
    rows = [(" ".join(rng.choices(known, k=rng.randint(0, 40))), rng.choice(["en", "de", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("the same phrase again\n" * 50, "fr")]
    df = spark.createDataFrame(rows, "text string, lang string")
    got = phrases.collocations(df, min_count=6, top=40, budget=budget).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, 5, 6, 40)


def test_scores_past_64_bits_are_exact(spark):
    # Counts as large as a web-scale corpus would have; the products have 30 digits.
    a, n, left, right = 7_000_000_000_001, 90_000_000_000_017, 8_000_000_000_003, 7_100_000_000_009
    df = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert df.select(phrases.association(1000)).first()[0] == 1000 * a * n // (left * right)


@pytest.mark.parametrize("crowded", [2, 5_000])
def test_passages_match_brute_force(docs, crowded):
    got = repeated_passages.remove_passages(docs, window=35, chunk_bytes=9_000, crowded=crowded).collect()
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    want = Counter()
    for w in texts:
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        want[len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter((r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in got) == want
    assert {r["rank"] for r in got} == {"old", None}


def test_short_passages_between_other_words_are_found(spark):
    # Made-up passages, hardly longer than a window, that stand between different words each time.
    rng = random.Random(5)
    some_words = lambda n: [f"w{rng.randrange(5_000)}" for _ in range(n)]
    passages = [some_words(rng.randrange(35, 45)) for _ in range(60)]
    texts = [some_words(rng.randrange(30)) + p + some_words(rng.randrange(30)) for p in passages * 3]
    texts.append(["é" * 90, "\x00", "x" * 8, "x" * 9, *passages[0], "é" * 91])
    df = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(texts)], "i long, text string")
    seen = Counter(tuple(t[k : k + 35]) for t in texts for k in range(len(t) - 34))
    for r in repeated_passages.remove_passages(df, window=35, chunk_bytes=9_000).collect():
        words = texts[r.i]
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(35)}
        assert {k for s in r.removed for k in range(s.start, s.end)} == gone
        assert r.kept == " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("window", [1, 6, 7, 16])
def test_windows_are_counted_in_the_index(window):
    # Few different words, so that windows repeat within and between fragments.
    rng = random.Random(window)
    texts = [rng.choices("ab", k=rng.randint(window, 60)) for _ in range(40)]
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    got = repeated_passages.repeated_windows([" ".join(t).encode() for t in texts], window)
    assert [g.tolist() for g in got] == [
        [seen[tuple(t[i : i + window])] > 1 for i in range(len(t) - window + 1)] for t in texts
    ]


def test_index_counts_strings_of_every_length():
    rng = np.random.default_rng(2)
    symbols = np.append(rng.integers(0, 5, 400), 0)
    index = repeated_passages.FullTextIndex(symbols, 4)
    for size in (1, 2, 4):
        strings = np.stack(np.meshgrid(*[np.arange(1, 5)] * size), -1).reshape(-1, size)
        places = np.lib.stride_tricks.sliding_window_view(symbols, size)
        assert index.count(strings).tolist() == [(places == s).all(1).sum() for s in strings]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert importance_sampling.draw_similar(none, docs).count() == 0
    assert importance_sampling.draw_similar(docs, none).count() == docs.count()
    assert phrases.collocations(none).count() == 0
    assert repeated_passages.remove_passages(none).count() == 0
