"""Documents with similar word shingles, by a MinHash LSH forest and exact verification.

Every distinct text gets a signature. The forest has several tries, each over its own part of the
signature; two texts meet in a trie if they share a prefix there. Prefixes start at full depth and
are shortened until texts at the threshold meet in some trie with the wanted recall. Texts whose
signatures agree well enough are linked. If all texts of a prefix agree with its first one, that
settles the prefix, which keeps large groups of copies linear. Otherwise its texts are compared with
each other, in blocks. What hangs together by links forms a cluster.

Within a cluster every pair of texts is compared exactly, in blocks: a cluster of any size is spread
over many tasks, and tasks return counts and a spanning set of links instead of pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.sinks import new_run_folder

WORD = re.compile(r"\w+")
#: Tries in the forest and hashes in the full prefix of each.
TREES, DEPTH = 40, 8
#: Texts in one side of a block of exact comparisons.
BLOCK = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_depth(threshold: float, recall: float) -> int:
    """The longest prefix at which pairs of the threshold's similarity meet with this recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingle_hashes(text: str, words: int, known: dict[str, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` lower-cased words in a text.

    A shorter text has one run, a text without words none.
    """
    found = WORD.findall(text.lower())
    if not found:
        return np.zeros(0, np.uint64)
    codes = np.array([known.get(w) or known.setdefault(w, _hash(w)) for w in found], np.uint64)
    size = min(words, len(codes))
    rank = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        rank = (rank ^ codes[i : i + len(rank)]) * _MIX
        rank ^= rank >> np.uint64(32)
    return np.unique(rank)


def _hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) | 1


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of TREES * DEPTH hashes (16 bits of each minimum) for every set; no set is empty."""
    seeds = np.random.default_rng(1).integers(1, 1 << 63, TREES * DEPTH, np.uint64) | np.uint64(1)
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), len(seeds)), np.uint16)
    for k, seed in enumerate(seeds):
        out[:, k] = np.minimum.reduceat(joined * seed, starts) >> np.uint64(24) & np.uint64(0xFFFF)
    return out


def _spanning_links(signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of rows that connect all rows with a chain of agreements between them.

    Two rows agree if at least the share ``least`` of their values is equal. A row that was reached
    is compared with all rows not yet reached, so no agreement between two groups is overlooked.
    """
    links, reached, left = [], [0], np.arange(1, len(signatures))
    others = signatures[1:]
    while len(left):
        if not reached:
            reached, left, others = [left[0]], left[1:], others[1:]
            continue
        row = reached.pop()
        # Eight comparisons are added up at a time, each in a byte of its own.
        equal = (others == signatures[row]).view(np.uint64).sum(1).view(np.uint8).reshape(-1, 8).sum(1)
        near = equal >= least * signatures.shape[1]
        if near.any():
            links += [(row, other) for other in left[near]]
            reached += list(left[near])
            left, others = left[~near], others[~near]
    return links


def _links_in_groups(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Links (a, b) within each group of rows (group, id, signature); groups come one after another."""

    def linked(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        ids, found = rows["id"].to_numpy(), []
        for start, stop in zip(starts, [*starts[1:], len(rows)]):
            joined = b"".join(rows["signature"].iloc[start:stop])
            signatures = np.frombuffer(joined, np.uint16).reshape(stop - start, -1)
            found += [(ids[start + a], ids[start + b]) for a, b in _spanning_links(signatures, least)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        groups = rows["group"].to_numpy()
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        # The last group may go on in the next batch.
        yield linked(rows.iloc[: starts[-1]], starts[:-1])
        rest = rows.iloc[starts[-1] :]
    if rest is not None:
        yield linked(rest, np.array([0]))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``root`` of everything that ``links`` (columns a, b) connect.

    Roots are the smallest ids. In each round every id hands its smallest neighbour to all others,
    which shortens paths by half or more; rounds are stored in ``folder`` so lineage stays short.
    """
    edges, turn = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0
    while True:
        # Large ids point to the smallest id around them, then each keeps only the smallest.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = edges.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b"))
        lows = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lows, "a").select(F.col("b").alias("x"), "m").where("x <> m")
        new = (
            lows.select("a", F.col("m").alias("b"))
            .unionByName(small.select(F.col("x").alias("a"), F.col("m").alias("b")))
            .distinct()
        )
        new = _stored(new, f"{folder}/{turn}")
        # Done when every id has one parent and no parent has one itself.
        parents = new.select(F.col("b").alias("a")).distinct()
        open_ = new.groupBy("a").count().where("count > 1").select("a").unionByName(new.join(parents, "a", "left_semi").select("a"))
        if open_.isEmpty():
            return new.select(F.col("a").alias("id"), F.col("b").alias("root"))
        edges, turn = new, turn + 1


def _similar(left: pd.DataFrame, right: pd.DataFrame, threshold: float) -> np.ndarray:
    """Which texts of two lists are similar, as a matrix."""
    sets = [np.frombuffer(b, np.uint64) for b in [*left["shingles"], *right["shingles"]]]
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count > 1  # other shingles occur in one text only
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    n = len(left)
    common = np.zeros((n, len(right)), np.float32)
    for at in range(0, int(shared.sum()), 4096):
        inside = (column >= at) & (column < at + 4096)
        table = np.zeros((len(sets), 4096), np.float32)
        table[row[inside], column[inside] - at] = 1
        common += table[:n] @ table[n:].T
    return common >= threshold * (sizes[:n, None] + sizes[None, n:] - common) - 1e-6


def _smallest_linked(similar: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a matrix of links, the smallest id that each is connected to."""
    none = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(similar, b[None, :], none).min(1))
        new_b = np.minimum(b, np.where(similar, new_a[:, None], none).min(0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def join_similar(
    docs: DataFrame, text: str = "text", words: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """``docs`` plus ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word shingles is
    at least ``threshold``. ``n_links`` counts the documents that a document is linked to, copies
    included. Documents connected by links share a ``class_id``, a number without further meaning.
    Equal texts are always linked; NULL texts count as empty.
    """
    folder = new_run_folder(docs.sparkSession, "near-duplicates")
    depth = prefix_depth(threshold, recall)
    key = F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit("")))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = [shingle_hashes(t, words, known) for t in part["text"]]
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    rows = _signatures([sets[i] for i in full])
                    yield pd.DataFrame({"id": part["id"].iloc[full], "signature": [r.tobytes() for r in rows]})
                if len(known) > 300_000:
                    known.clear()

    texts = docs.select(key.alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    signed = _stored(
        texts.mapInPandas(sign, "id long, signature binary").dropDuplicates(["id"]), f"{folder}/signatures"
    )
    copies = _stored(texts.groupBy("id").agg(F.count("*").alias("n")), f"{folder}/copies")

    # Texts below the same node of a trie, each with the first of them.
    nodes = signed.select(
        "id",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(TREES - 1)),
                lambda t: F.xxhash64(t, F.substring("signature", t * DEPTH * 2 + 1, F.lit(depth * 2))),
            )
        ).alias("node"),
    )
    firsts = nodes.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    below = _stored(nodes.join(firsts, "node"), f"{folder}/nodes")
    least = threshold - 0.2

    @F.pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        one, two = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b))
        return pd.Series((one == two).mean(1))

    met = below.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    judged = _stored(
        met.join(signed.select(F.col("id").alias("a"), F.col("signature").alias("sa")), "a")
        .join(signed.select(F.col("id").alias("b"), F.col("signature").alias("sb")), "b")
        .select("a", "b", (agreement("sa", "sb") >= least).alias("near")),
        f"{folder}/judged",
    )

    # A text unlike the first of its node can still be like others there. Such nodes are dealt to
    # blocks, and every two blocks of a node meet in one group.
    unlike = judged.where("not near").select(F.col("a").alias("id"), F.col("b").alias("first"))
    mixed = below.where("size > 2").join(unlike, ["id", "first"]).select("node").distinct()
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    compared = _stored(
        below.join(mixed, "node")
        .withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("id", F.lit(1)), blocks).cast("int")})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("own <> other or blocks = 1")
        .select("id", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("group")),
        f"{folder}/compared",
    )
    others = (
        compared.join(signed, "id")
        .select("group", "id", "signature")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInPandas(lambda batches: _links_in_groups(batches, least), "a long, b long")
    )
    near = _stored(judged.where("near").select("a", "b").unionByName(others).distinct(), f"{folder}/near")
    clusters = components(near, f"{folder}/clusters")
    members = clusters.unionByName(clusters.select(F.col("root").alias("id"), "root").distinct())
    members = _stored(members.join(copies, "id"), f"{folder}/members")

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            sets = [shingle_hashes(t, words, known).tobytes() for t in batch["text"]]
            yield batch.drop(columns="text").assign(shingles=sets)

    # A cluster's texts are dealt to blocks; every two blocks of a cluster meet in one group.
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = (
        texts.groupBy("id").agg(F.first("text").alias("text"))
        .join(members, "id")
        .mapInPandas(shingle, "id long, root long, n long, shingles binary")
        .join(sizes, "root")
        .withColumn("own", F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id", "n", "shingles", "own", "root",
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        )
    )

    def verify(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        left, right = group[group["own"] == low], group[group["own"] == high]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "links": [], "first": []}, dtype="int64")
        similar = _similar(left, right, threshold)
        if low == high:
            np.fill_diagonal(similar, False)
        firsts = _smallest_linked(similar, left["id"].to_numpy(), right["id"].to_numpy())
        sides = [(left, right["n"], similar, firsts[0]), (right, left["n"], similar.T, firsts[1])]
        return pd.concat(
            pd.DataFrame({"id": side["id"], "links": table @ weights.to_numpy(), "first": first})[table.any(1)]
            for side, weights, table, first in sides[: 1 if low == high else 2]
        )

    links = _stored(
        chosen.groupBy("root", "low", "high")
        .applyInPandas(verify, "id long, links long, first long")
        .groupBy("id", "first")
        .agg(F.sum("links").alias("links")),
        f"{folder}/links",
    )
    classes = components(links.select(F.col("id").alias("a"), F.col("first").alias("b")), f"{folder}/classes")
    counts = (
        copies.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(classes, "id", "left")
        .select(
            F.col("id").alias("__key"),
            F.coalesce("root", "id").alias("class_id"),
            (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("class_id", "n_links")]
    return docs.select(*kept, key.alias("__key")).join(counts, "__key").drop("__key")


def keep_one_of_each(docs: DataFrame, order: str, text: str = "text", **settings: object) -> DataFrame:
    """``docs`` with only the first document, by the column ``order``, of each class."""
    first = Window.partitionBy("class_id").orderBy(order, text)
    return (
        join_similar(docs, text, **settings)
        .withColumn("__place", F.row_number().over(first))
        .where("__place = 1")
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
