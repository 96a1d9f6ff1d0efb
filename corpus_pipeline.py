"""From raw documents to training tokens: a chain of filters, then the tokenizer.

Every stage gets the documents that the one before it kept, as a stored table, and all but the
last return the same columns. ``run`` applies them to the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe,
    decontamination,
    jobs,
    near_duplicates,
    quality_classifier,
    substring_dedup,
)
from orderlake.sources.sinks import new_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = jobs.quality_model(docs, labels)
    return quality_classifier.score_quality(docs, model, to="__score").where("__score >= 0.3").drop("__score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the first by id, of every group of near-copies."""
    return near_duplicates.keep_one_of_each(docs, "doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur several times.

    Documents of which nothing but white space is left go.
    """
    cut = substring_dedup.remove_repeats(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    return (
        cut.withColumn("text", F.when(F.col("text").isNotNull(), text))
        .where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
        .select(*docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, checked by decoding them again."""
    ranks = jobs.tokenizer_ranks(spark)
    encoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    intact = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each stored in the shared folder before the next one reads it."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
