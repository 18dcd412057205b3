"""From raw documents to a sharded training mix, one operator after the other.

Each stage is stored as Parquet in the session's shared folder and read again
by the next, so a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.llm.decontamination import without_leaks
from innsight.llm.language import identified_documents
from innsight.llm.mixing import mixed_documents
from innsight.llm.near_copies import without_near_copies
from innsight.llm.sharding import shard_documents
from innsight.session import scratch_path


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text has no recognisable language."""
    return identified_documents(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without_near_copies(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the folder's benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out or repeats documents so that sources reach their target weights."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of each document, of eight with near equal bytes."""
    return shard_documents(docs, scratch_path(spark, "shard-map"))


STAGES = [
    ("language", with_language),
    ("near copies", one_of_near_copies),
    ("decontamination", decontaminated),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
