"""The operators applied to a folder of tables; each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.llm import exact_copies as copies
from innsight.llm import decontamination, language, licenses, mixing, quality, repeated_strings, resampling, sharding, toxicity
from innsight.llm import near_copies as near
from innsight.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix of sources takes each document."""
    return mixing.source_mix(documents(spark, folder))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, of eight shards of near equal bytes, and its place there."""
    return sharding.shard_places(documents(spark, folder), scratch_path(spark, "shard-map"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal texts stays."""
    return copies.exact_copies(documents(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names."""
    return licenses.license_scan(documents(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled three quarters."""
    return language.predict_languages(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    return near.near_copies(documents(spark, folder), shingle_words=3, similarity=0.85)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps after strings of 200 bytes that occur twice are removed."""
    return repeated_strings.remove_repeated_strings(documents(spark, folder))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and whose sources pass them."""
    return quality.document_quality(documents(spark, folder))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    return resampling.importance_ranks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
