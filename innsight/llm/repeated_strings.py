"""Removal of long strings that occur more than once in a corpus.

Every string of the given length (a window) is assigned to the anchor with the
smallest hash inside it, so equal windows always have equal anchors. Anchors
that occur once settle all their windows without moving any text. For the
others, the short stretches around them meet by anchor, and their suffixes are
merge-sorted by polynomial prefix hashes: suffixes that agree in a whole window
become neighbours, which are then compared byte by byte.

Equal stretches settle each other wherever they meet, before and after the
shuffle, and one of them goes on. Stretches around frequent anchors are cut in
four and meet by the longer string that all windows of such a part share, so
no task gets everything around a common passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.bloom import bloom_filter, may_contain
from innsight.llm.tables import stored
from innsight.llm.texts import Slice, mix, prefix_hashes, slices, span_hashes
from innsight.session import shared_folder

LENGTH = 200
ANCHOR = 32  # bytes of an anchor
CHUNK = 2 << 20  # bytes of stretches gathered before whole anchors are compared
TOGETHER = 1_000  # stretches whose suffixes are sorted at once, or more if they share an anchor
OFTEN = 500  # occurrences from which an anchor counts as frequent
PARTS = 4  # of a stretch around a frequent anchor
STRETCHES = "anchor long, text_id long, place long, size long, stretch binary"
PLACE_BITS = np.uint64(28)  # of a place within one slice of text


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from minima within blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def anchored_stretches(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, first and last window start and anchor place of each run of windows with one anchor."""
    none = np.zeros(0, np.int64)
    if len(part.data) < length:
        return none, none.view(np.uint64), none, none, none
    at = np.arange(len(part.data) - ANCHOR + 1)
    hashes = span_hashes(prefix_hashes(part.data), at, at + ANCHOR)
    ranked = (hashes >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)  # of equal anchors the first counts
    chosen = (smallest_in_windows(ranked, length - ANCHOR + 1) & np.uint64((1 << 28) - 1)).astype(np.int64)
    rows = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))[:len(chosen)]
    inside = np.arange(len(chosen)) + length <= part.offsets[1:][rows]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none.view(np.uint64), none, none, none
    begins = np.flatnonzero(np.diff(chosen[starts], prepend=-1) | (np.diff(rows[starts], prepend=-1) != 0))
    lasts = starts[np.append(begins[1:], len(starts)) - 1]
    firsts = starts[begins]
    return rows[firsts], hashes[chosen[firsts]], firsts, lasts, chosen[firsts]


def cut_frequent(part: Slice, frequent: np.ndarray, runs: tuple[np.ndarray, ...], length: int) -> tuple[np.ndarray, ...]:
    """The runs of windows, those of frequent anchors cut by how far the window starts before its anchor.

    Equal windows start equally far before it. The windows of a part share all
    but a few of their bytes; the hash of these takes the anchor's place.
    """
    rows, anchors, firsts, lasts, places = runs
    if not frequent.any():
        return rows, anchors, firsts, lasts
    pieces = [[x[~frequent] for x in (rows, anchors, firsts, lasts)]]
    rows, firsts, lasts, places = (x[frequent] for x in (rows, firsts, lasts, places))
    prefixes, width = prefix_hashes(part.data), (length - ANCHOR) // PARTS + 1
    for k in range(PARTS):
        latest, earliest = places - k * width, places - (k + 1) * width + 1
        first, last = np.maximum(firsts, earliest), np.minimum(lasts, latest)
        some = first <= last
        shared = span_hashes(prefixes, latest[some], earliest[some] + length)
        pieces.append([rows[some], mix(shared + np.uint64(k)), first[some], last[some]])
    return tuple(np.concatenate(x) for x in zip(*pieces, strict=True))


def settle_equal(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """(one of each different stretch, rows settled by an equal stretch at the same anchor).

    The size of a row is the number of bytes it stands for: 0 if they are
    settled and the stretch only serves to compare others with it.
    """
    anchors, sizes = rows.column("anchor").to_numpy(), rows.column("size").to_numpy()
    forms = rows.column("stretch").combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((forms, anchors))
    heads = np.flatnonzero((np.diff(anchors[order], prepend=0) != 0) | (np.diff(forms[order], prepend=-1) != 0))
    times = np.diff(np.append(heads, len(order)))
    settled = np.zeros(len(order), bool)
    settled[order] = np.repeat(times > 1, times)
    kept = order[heads]
    left = rows.take(kept).set_column(3, "size", pa.array(np.where(settled[kept], 0, sizes[kept])))
    return left, rows.filter(pa.array(settled & (sizes > 0)))


def as_ranges(rows: pa.Table) -> pa.RecordBatch:
    low = rows.column("place").to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (rows.column("text_id").to_numpy(), low, low + rows.column("size").to_numpy())],
                                      ["text_id", "low", "high"])


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes of ``data`` share their first ``length`` bytes with another one.

    Suffixes are merge-sorted by the hash of those bytes. A neighbour counts
    only if its bytes are equal: all of them, or the last one if the suffixes
    one place before are neighbours already found equal.
    """
    order = np.argsort(hashes := span_hashes(prefix_hashes(data), starts, starts + length), kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    one, other = order[same + 1], order[same]
    ranked = np.argsort(one)
    one, other = one[ranked], other[ranked]
    follows = np.zeros(len(one), bool)
    if len(one) > 1:
        follows[1:] = (starts[one[1:]] == starts[one[:-1]] + 1) & (starts[other[1:]] == starts[other[:-1]] + 1)
    equal = data[starts[one] + length - 1] == data[starts[other] + length - 1]
    heads = np.flatnonzero(~follows)
    for first in range(0, len(heads), 4_000):
        some = heads[first:first + 4_000]
        places = np.arange(length)
        equal[some] = (data[starts[one[some]][:, None] + places] == data[starts[other[some]][:, None] + places]).all(axis=1)
    found = np.zeros(len(starts), bool)
    found[one[equal]] = found[other[equal]] = True
    return found


def compare_stretches(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The repeated byte ranges of each stretch, as places in its text."""
    ids, lows, ends = [], [], []
    if len(rows):
        stretch = rows.column("stretch").combine_chunks()
        (part,) = slices(stretch, 1 << 62)
        sizes = np.diff(part.offsets) - length + 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        starts = part.offsets[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hit = np.flatnonzero(repeated_windows(part.data, starts, length) & (rows.column("size").to_numpy() > 0)[owner])
        if len(hit):
            breaks = np.flatnonzero((np.diff(starts[hit]) > length) | (np.diff(owner[hit]) != 0)) + 1
            first, last = hit[np.append(0, breaks)], hit[np.append(breaks, len(hit)) - 1]
            base = rows.column("place").to_numpy()[owner[first]] - part.offsets[owner[first]]
            ids, lows, ends = rows.column("text_id").to_numpy()[owner[first]], base + starts[first], base + starts[last] + length
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, lows, ends)], ["text_id", "low", "high"])


def distinct_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per different text; only texts that may repeat are shuffled."""
    marked = docs.withColumn("maybe", may_contain(docs, "text_id", bloom_filter(ids, "text_id", 2)))
    return marked.filter("not maybe").drop("maybe").unionByName(marked.filter("maybe").drop("maybe").dropDuplicates(["text_id"]))


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchors of each text that occur anywhere else too, and which of them are frequent, as arrays."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("text_id").to_numpy()
            for part in slices(batch.column("text")):
                rows, anchors, *_ = anchored_stretches(part, length)
                order = np.lexsort((anchors, rows))
                rows, anchors = rows[order], anchors[order]
                first = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(anchors, prepend=0) != 0))
                times = np.diff(np.append(first, len(rows)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[part.first + rows[first]]), pa.array(anchors[first].view(np.int64)), pa.array(times)], ["text_id", "anchor", "times"])

    found = stored(texts.mapInArrow(find, "text_id long, anchor long, times long"), "anchors")
    often = found.groupBy("anchor").agg(F.sum("times").alias("times")).filter("times > 1")
    joined = found.drop("times").join(often, "anchor")
    return joined.groupBy("text_id").agg(F.collect_list("anchor").alias("anchors"), F.collect_list(F.when(F.col("times") >= OFTEN, F.col("anchor"))).alias("frequent"))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Byte ranges covered by repeated windows, from texts with their ``anchors``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted, frequent = batch.column("text_id").to_numpy(), batch.column("anchors"), batch.column("frequent")
            for part in slices(batch.column("text")):
                runs = anchored_stretches(part, length)
                rows, anchors = runs[0], runs[1].view(np.int64)
                keep, often = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
                for row in np.unique(rows):
                    own = slice(*np.searchsorted(rows, [row, row + 1]))
                    keep[own] = np.isin(anchors[own], wanted[part.first + int(row)].values.to_numpy())
                    often[own] = np.isin(anchors[own], frequent[part.first + int(row)].values.to_numpy())
                rows, anchors, firsts, lasts = cut_frequent(part, often[keep], tuple(x[keep] for x in runs), length)
                stretches = pa.array([part.data[a:b + length].tobytes() for a, b in zip(firsts, lasts, strict=True)], pa.binary())
                left, settled = settle_equal(pa.table({
                    "anchor": anchors.view(np.int64), "text_id": ids[part.first + rows], "place": firsts - part.offsets[rows],
                    "size": lasts - firsts + length, "stretch": stretches}))
                yield from left.to_batches()
                # settled rows carry no text and go anywhere
                yield from settled.set_column(0, "anchor", settled.column("text_id")).set_column(4, "stretch", pa.nulls(len(settled), pa.binary())).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, limit = pa.table({}), CHUNK
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            open_rows = pc.is_valid(rows.column("stretch"))
            yield as_ranges(rows.filter(pc.invert(open_rows)))
            rows = rows.filter(open_rows)
            held = pa.concat_tables([held, rows]) if len(held) else rows
            if held.nbytes < limit:
                continue
            held, settled = settle_equal(held)
            yield as_ranges(settled)
            anchors = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            yield from pieces(held.slice(0, whole))
            held = held.take(np.arange(whole, len(held)))
            limit = max(CHUNK, 2 * held.nbytes)
        if len(held):
            held, settled = settle_equal(held)
            yield as_ranges(settled)
            yield from pieces(held)

    def pieces(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        anchors, first = rows.column("anchor").to_numpy(), 0
        while first < len(rows):
            last = int(np.searchsorted(anchors, anchors[min(first + TOGETHER, len(rows)) - 1], "right"))
            yield compare_stretches(rows.slice(first, last - first), length)
            first = last

    stretches = texts.mapInArrow(cut, STRETCHES)
    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "text_id long, low long, high long")


def remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, digests = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            data, kept, at, runs = text.encode(), [], 0, 0
            for span in sorted(ranges, key=lambda r: r["low"]):
                if span["low"] > at or runs == 0:
                    kept.append(data[at:span["low"]])
                    runs += 1
                at = max(at, span["high"])
            kept = b"".join([*kept, data[at:]])
            removed.append(len(data) - len(kept))
            spans.append(runs)
            digests.append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests)],
                                         ["text_id", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with what is left after removing repeated strings.

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else, in the same or another document, is removed. Texts are UTF-8; null is
    empty. A text that occurs in several rows, whatever their ids, is removed
    whole if it is long enough. Texts are told apart by a 64-bit hash.
    """
    shared_folder(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_id"))
    whole = docs.select("doc_id", "text_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.encode("text", "UTF-8"), 256).alias("whole_sha256")).checkpoint()
    long = docs.filter(F.octet_length("text") >= length).select("text_id", "text")
    texts = distinct_texts(long, whole.filter(F.col("n_bytes") >= length))
    anchors = repeated_anchors(texts, length).checkpoint()
    met = texts.withColumn("maybe", may_contain(texts, "text_id", bloom_filter(anchors, "text_id"))).filter("maybe").drop("maybe")
    met = stored(met.join(anchors, "text_id"), "texts-with-repeats")
    ranges = repeated_ranges(met, length).groupBy("text_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    cleaned = met.select("text_id", "text").join(ranges, "text_id").mapInArrow(remove_ranges, "text_id long, n_removed long, n_spans long, kept_sha256 string")
    copied = whole.groupBy("text_id").agg(F.count("*").alias("copies")).filter("copies > 1")
    joined = whole.join(copied, "text_id", "left").join(cleaned, "text_id", "left")
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return joined.select(
        "doc_id", "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"))
