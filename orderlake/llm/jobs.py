"""The text operators applied, with production settings, to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe,
    decontamination,
    html_text,
    importance_sampling,
    license_scan,
    near_duplicates,
    phrases,
    quality_classifier,
    quality_rules,
    repeated_passages,
    substring_dedup,
    toxicity,
    url_filter,
)
from orderlake.llm.learning import hash_fold, labelled_texts

#: Hosts and path starts that crawled pages are judged by.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page's URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names: places of the fixed phrases and all labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = license_scan.scan_licenses(docs)
    base = F.filter("places", lambda p: p["exact"])
    labels = lambda places: F.concat_ws(
        ",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"])))
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = hash_fold(F.col("doc_id"), 4) == 2
    model = toxicity.train_toxicity(*labelled_texts(docs, labels, "toxic", ~held_out, max_rows=12_000))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """The quality model, learned from labels outside the held-out fifth."""
    usable = hash_fold(F.col("doc_id"), 5) != 0
    return quality_classifier.train_quality(*labelled_texts(docs, labels, "quality", usable, max_rows=3000))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model(docs, _table(spark, data_dir, "labels"))
    return quality_classifier.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(hash_fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def tokenizer_ranks(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.read_ranks(spark, f"{folder}/byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    ranks = tokenizer_ranks(spark)
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_quality(docs, ["doc_id"]).drop("lang")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, copied or with other names and numbers."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, _table(spark, data_dir, "benchmark"), ["doc_id"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of every document, as a digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, and its number of links."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.join_similar(docs).select("doc_id", "class_id", "n_links")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts; ranks of the drawn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return importance_sampling.draw_similar(docs, _table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return phrases.collocations(_table(spark, data_dir, "documents").select("text", "lang"))


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 35 words leaves of every document, as a digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_passages(docs).select(
        "doc_id",
        "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )
