"""Near-duplicate documents by one-permutation hashing.

Each document's set of word shingles is hashed once; the smallest hash of each
of a fixed number of bins is its sketch, and empty bins borrow from others
(optimal densification). Documents that agree in a whole band of bins meet in a
bucket. Instead of all pairs, a bucket yields a star: its members are compared
with its hub, on their full sets. Only buckets that still hold several
components get further hubs, until all their likely pairs are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.bloom import bloom_filter, may_contain
from innsight.llm.tables import prepare_session, stored
from innsight.llm.texts import NON_SPACE, grams, mix, slices, word_hashes, words

BINS = 196
MISSED = 1e-4  # chance that two documents just similar enough meet in no bucket
MORE_HUBS = 64
PARITY_BITS = 1024  # of each set, to tell unlike pairs before reading their sets


def band_rows(similarity: float) -> int:
    """The most bins a band may have so that similar documents meet in one."""
    return max(r for r in range(1, BINS) if (1 - similarity ** r) ** (BINS // r) <= MISSED or r == 1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Per slice, its first row and each row's sorted distinct shingle hashes.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    for part in slices(texts):
        found = words(part, NON_SPACE)
        hashes = word_hashes(part, found)
        whole, at = grams(hashes, found.bounds, size)
        cuts = np.searchsorted(at, found.bounds)
        sets = []
        for row, n in enumerate(np.diff(found.bounds)):
            if 0 < n < size:
                sets.append(grams(hashes[found.bounds[row]:found.bounds[row + 1]], np.array([0, n]), n)[0])
            else:
                sets.append(np.unique(whole[cuts[row]:cuts[row + 1]]))
        yield part.first, sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash in each bin; an empty bin takes that of the first filled bin in its own random order."""
    least, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    for row, own in enumerate(sets):
        bins = ((own >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        least[row, bins[first]], filled[row, bins[first]] = own[first], True
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    tries = 0
    while len(rows):
        tries += 1
        donors = (mix(bins.astype(np.uint64) + np.uint64(tries * BINS)) % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, donors]
        least[rows[found], bins[found]] = least[rows[found], donors[found]]
        rows, bins = rows[~found], bins[~found]
    return least


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """Whether an odd number of a set's hashes fall into each of 1,024 places, as 16 words of bits.

    Two sets' bits differ in at most as many places as the sets have members
    that the other lacks.
    """
    odd = np.zeros((len(sets), PARITY_BITS), np.uint8)
    for row, own in enumerate(sets):
        odd[row] = np.bincount((own & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd, axis=1).view(np.uint64)


def sketch_documents(docs: DataFrame, size: int, rows: int) -> DataFrame:
    """``doc_id``, the set's size, its identity (two sums of hashes), band keys and parity bits."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), size):
                least = sketches(sets)
                keys = np.empty((len(sets), BINS // rows), np.uint64)
                for band in range(keys.shape[1]):
                    key = np.full(len(sets), band + 1, np.uint64)
                    for k in range(band * rows, (band + 1) * rows):
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least[:, k])
                    keys[:, band] = key
                bits = parities(sets)
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (np.asarray, mix)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                     *(pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel().view(np.int64))) for x in (keys, bits))],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "bits"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {id_type}, n_shingles long, sum_a long, sum_b long, bands array<long>, bits array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingle hashes of the wanted documents; a Bloom filter keeps other texts from being shuffled."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), size):
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(sets)), pa.ListArray.from_arrays(offsets, values)], ["id", "shingles"])

    hashed = docs.withColumn("id_hash", F.xxhash64("doc_id"))
    filled = bloom_filter(wanted.select(F.xxhash64("id").alias("id_hash")), "id_hash")
    texts = hashed.withColumn("maybe", may_contain(hashed, "id_hash", filled)).filter("maybe").select(F.col("doc_id").alias("id"), "text")
    return texts.mapInArrow(collect, f"id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>").join(wanted, "id", "left_semi").dropDuplicates(["id"])


def may_link(similarity: float) -> Column:
    """Whether sizes and parity bits of a pair allow the similarity; true for every similar pair."""
    differing = sum((F.bit_count(F.col("a.bits")[k].bitwiseXOR(F.col("b.bits")[k])) for k in range(PARITY_BITS // 64)), F.lit(0))
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    allowed = (1 - similarity) / (1 + similarity) * (small + large)
    return (small >= similarity * large - 1e-6) & (differing <= allowed + 1e-6)


def linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a`` and ``b`` whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    united = F.size("of_a") + F.size("of_b") - common
    return both.filter(common * 1000 >= round(similarity * 1000) * united).select("a", "b")


def with_components(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return members.withColumn("component", F.col("id"))
    return members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))


def several_components(members: DataFrame) -> DataFrame:
    """The members of buckets whose members are not all linked yet."""
    split = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most")
    return members.join(split.select("key"), "key", "left_semi")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as ``id`` and ``component``.

    Every id takes the smallest label among its neighbours, then its label's
    own label, until nothing changes.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("other")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(F.min("component").alias("near"))
        stepped = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = stepped.join(jump, "next", "left").select("id", "component", F.least("next", F.coalesce("far", "next")).alias("next")).checkpoint()
        labels = moved.select("id", F.col("next").alias("component"))
        if moved.filter("next != component").isEmpty():
            return labels


def near_copies(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the group of near copies it belongs to.

    Words lie between ASCII white space, A to Z count as a to z. Documents are
    linked if their sets of word shingles have at least this Jaccard
    similarity; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that has it. Texts without words are linked
    with nothing. Rows that share an id are one document: they share its group.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    identity = ["n_shingles", "sum_a", "sum_b"]
    sketched = sketch_documents(docs, shingle_words, band_rows(similarity)).checkpoint()
    distinct = (sketched.filter("n_shingles > 0 and doc_id is not null").groupBy(identity)
                .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")).checkpoint())
    # Sets this small are similar only if they are equal.
    banded = distinct.filter(F.col("n_shingles") >= int(similarity / (1 - similarity))).select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    met = stored(banded.join(shared, "key"), "buckets")
    sets, links, labels = full_sets(docs, met.select("id").distinct(), shingle_words).checkpoint(), None, None
    traits = distinct.select("id", "n_shingles", "bits")
    central = met.groupBy("id").agg(F.sum("size").alias("met"))
    first = met.join(central, "id").groupBy("key").agg(F.max_by("id", F.struct("met", F.xxhash64("id"))).alias("hub"))
    first = first.join(traits.withColumnRenamed("id", "hub"), "hub").withColumnRenamed("hub", "id")
    pairs = met.join(traits, "id").alias("b").join(first.alias("a"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") != F.col("b.id")) & may_link(similarity))
    members, high = None, 0
    while True:
        pairs = pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
        found = linked(pairs, sets, similarity).checkpoint()
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = components(links)
        if members is None:
            # A place drawn from the bucket's size stands for a rank, so no bucket is ever sorted.
            place = F.pmod(F.xxhash64("id", "key"), F.lit(1 << 30)) / float(1 << 30) * F.col("size")
            members = with_components(met.filter("size > 2"), labels).withColumn("rank", F.struct(place.alias("place"), "id"))
            members = stored(several_components(members).drop("component"), "open-buckets")
        low, high = high, max(1, high) * MORE_HUBS
        still_open = several_components(with_components(members.filter(F.col("size") > low), labels)).checkpoint()
        if still_open.isEmpty():
            break
        compared = still_open.join(traits, "id")
        hubs = compared.filter((F.col("rank.place") >= low) & (F.col("rank.place") < high))
        pairs = compared.alias("b").join(hubs.alias("a"), (F.col("a.key") == F.col("b.key")) & (F.col("a.rank") < F.col("b.rank"))
                                         & (F.col("a.component") != F.col("b.component")) & may_link(similarity))
    grouped = distinct.select(*identity, "id")
    if labels is not None:
        grouped = grouped.join(labels, "id", "left").withColumn("id", F.coalesce("component", "id"))
    result = sketched.select("doc_id", *identity).join(grouped.select(*identity, "id"), identity, "left")
    return result.select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns; rows without an id stay."""
    dropped = near_copies(docs, shingle_words, similarity, id_column, text_column).filter("not kept").select(F.col("doc_id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
