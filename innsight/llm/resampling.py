"""Draws documents so that their words resemble those of a target corpus.

Runs of one and two words are hashed into buckets by CRC-32, computed for whole
batches at once. How much more frequent a bucket is in the target than in the
documents is its gain; a document's weight is the mean gain of its runs. A
seeded random term per document turns the highest scores into a weighted sample
without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.checksums import SpanChecksums
from innsight.llm.tables import prepare_session
from innsight.llm.texts import ALPHANUMERIC, LOWER, PIECE_BYTES, Slice, slices, words
from innsight.operators.keys import number_rows

BUCKETS = 10_000


def word_runs(part: Slice, checksums: SpanChecksums, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket and the row of every run of one or two words, in pieces.

    The words of a run are joined by one space, with A to Z in lower case.
    """
    found = words(part, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(part.offsets) - 1), np.diff(found.bounds))
    first = 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(found.ends, found.starts[first] + PIECE_BYTES, "right")))
        own, starts, ends = rows[first:last + 1], found.starts[first:last + 1], found.ends[first:last + 1]
        lengths = ends - starts
        new_starts = np.cumsum(lengths + 1) - lengths - 1
        joined = np.full(int((lengths + 1).sum()), ord(" "), np.uint8)
        inside = np.ones(len(joined), bool)
        inside[new_starts + lengths] = False
        joined[inside] = LOWER[part.data[starts[0]:ends[-1]][_covered(starts, ends)]]
        single = slice(0, last - first)
        pairs = np.flatnonzero(own[1:] == own[:-1])
        for begins, stops, of in ((new_starts[single], (new_starts + lengths)[single], own[single]),
                                  (new_starts[pairs], (new_starts + lengths)[pairs + 1], own[pairs])):
            if len(begins):
                yield checksums(joined, begins, stops) % np.uint32(buckets), of
        first = last


def _covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which bytes from the first start to the last end lie within a span."""
    steps = np.zeros(ends[-1] - starts[0] + 1, np.int8)
    steps[starts - starts[0]] += 1
    steps[ends - starts[0]] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).astype(bool)


def run_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums, total = SpanChecksums(), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                for found, _ in word_runs(part, checksums, buckets):
                    total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the documents, one added to every count."""
    all_own, all_target = float(own.sum() + len(own)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_target))) for s, t in zip(own.tolist(), target.tolist(), strict=True)])


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a document's runs."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = SpanChecksums()
        for batch in batches:
            for part in slices(batch.column("text")):
                rows = len(part.offsets) - 1
                total, n = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
                for found, of in word_runs(part, checksums, len(gains)):
                    total += np.bincount(of, gains[found], rows).astype(np.int64)
                    n += np.bincount(of, minlength=rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, rows), *map(pa.array, ((n + 1) // 2, n, total // np.maximum(n, 1)))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its ``weight``, ``score`` and ``rank`` in the draw.

    Of the documents with at least ``least_words`` words, ``percent`` % are
    drawn, those with the highest scores; equal scores go by the smaller id.
    All others have a null rank. Words are runs of letters and digits. Null
    and empty texts have no words and weigh 0; so does every document if both
    tables are empty of words. Rows that repeat an id are ranked one by one. An
    empty table gives no rows. Long texts are read in pieces.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    gains = bucket_gains(run_counts(docs, buckets), run_counts(target.select(F.col(text_column).alias("text")), buckets))
    draw = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10).cast("long")
    luck = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = weigh_documents(docs, gains).withColumn("score", (F.col("weight") + luck).cast("long")).checkpoint()
    long_enough = scored.filter(F.col("n_words") >= least_words)
    drawn = long_enough.count() * percent // 100
    place = number_rows(long_enough.withColumn("below", -F.col("score")), "below", "rank", tie_break=("doc_id",))
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return place.select(*columns, rank.alias("rank")).unionByName(
        scored.filter(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int = 25, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The drawn documents with all their columns; rows that repeat an id come together."""
    ranks = importance_ranks(docs, target, percent, id_column=id_column, text_column=text_column, **options)
    drawn = ranks.filter("rank is not null").select(F.col("doc_id").alias(id_column))
    return docs.join(drawn, id_column, "left_semi").select(docs.columns)
