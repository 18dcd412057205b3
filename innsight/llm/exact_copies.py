"""Exact duplicates by two passes over text hashes and a Bloom filter.

The first pass marks hashes that may occur more than once; in the second only
their rows are shuffled and compared by their full hash, all others pass
straight through.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.bloom import BITS, bloom_filter, may_contain
from innsight.session import shared_folder


def folded(text: Column) -> Column:
    """The text with A to Z, and nothing else, in lower case; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bits: int = BITS) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A to Z. The
    largest id of a group stays. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. Null and empty texts form
    one group. Rows that share an id and a text are copies of one document:
    they count in ``group_size`` and share one decision. A null id is kept
    only if no text equal to its own has an id. An empty table gives no rows.
    """
    shared_folder(docs.sparkSession)
    hashed = docs.select(
        F.col(id_column).alias("doc_id"),
        F.sha2(F.encode(folded(F.col(text_column)), "UTF-8"), 256).alias("text_sha256"),
    ).withColumn("hash", F.xxhash64("text_sha256")).checkpoint()
    marked = hashed.withColumn("maybe", may_contain(hashed, "hash", bloom_filter(hashed, "hash", 2, bits), bits))
    repeated = marked.filter("maybe")
    groups = repeated.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.checkpoint()  # shuffled anew for the join, whose large partitions Spark can then split
    grouped = repeated.join(groups, "text_sha256")
    single = marked.filter("not maybe").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    return single.select(columns).unionByName(grouped.select(columns))
