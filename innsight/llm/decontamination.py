"""Benchmark passages found in documents, also when a few words were changed.

Windows as long as a benchmark item are embedded by a random walk over their
words (the CGK embedding), after which few edits are few differing places.
Windows and items that agree at randomly sampled places, in any of several
repetitions, are compared by their exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from innsight.llm.tables import prepare_session
from innsight.llm.texts import ALPHANUMERIC, grams, mix, slices, word_hashes, words

SIMILARITY = 0.8
ITEMS = 20_000  # searched at once; more items are searched block by block
STEP = 4  # window lengths are multiples of this
SAMPLED = 3  # places of the embedding that make a key
RECALL = 0.99  # target for items of which the embedding keeps half the places
REPETITIONS = int(np.ceil(np.log(1 - RECALL) / np.log(1 - 0.5 ** SAMPLED)))
SAMPLES = 6  # repetitions that share one random walk
SLICE_BYTES = 1 << 20  # larger than usual: few windows of a slice are embedded


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]
    runs: dict[int, np.ndarray]  # which hashes of two and of three words occur; see ``leading_bits``
    keys: dict[int, np.ndarray]  # keys of the items of each window length


def window_length(n: int) -> int:
    return n if n < STEP else n - n % STEP


def sample_keys(windows: np.ndarray, length: int) -> np.ndarray:
    """A key of each window (a row of word hashes, 0 past the end) for each repetition.

    A walk goes through a window's words and either stays or moves on at each
    step, as a random bit of the step and the word decides.
    """
    n = len(windows)
    padded = np.column_stack([windows, np.zeros(n, np.uint64)]).ravel()
    rows = np.arange(n) * (length + 1)
    keys = np.tile(np.arange(1, REPETITIONS + 1, dtype=np.uint64), (n, 1))
    steps = max(SAMPLED, int(1.6 * length))
    for first in range(0, REPETITIONS, SAMPLES):
        random = np.random.default_rng([first, length])
        own = range(first, min(first + SAMPLES, REPETITIONS))
        places = {r: set(random.choice(steps, SAMPLED, replace=False).tolist()) for r in own}
        salts = random.integers(1, 1 << 63, steps, np.uint64) | np.uint64(1)
        at = np.zeros(n, np.int64)
        for step in range(max(map(max, places.values())) + 1):
            word = padded[rows + at]
            for r in own:
                if step in places[r]:
                    keys[:, r] = mix(keys[:, r] * np.uint64(0x9E3779B97F4A7C15) + word)
            at += ((word * salts[step]) >> np.uint64(63)).astype(np.int64)
            np.minimum(at, length, out=at)
    return keys.view(np.int64)


def leading_bits(hashes: np.ndarray, places: int) -> np.ndarray:
    """The place of each hash in a table of a power of two places."""
    return hashes >> np.uint64(65 - places.bit_length())


def occurring(hashes: np.ndarray) -> np.ndarray:
    """A truth table of the leading bits that occur, with over 16 places for each hash."""
    table = np.zeros(16 << len(hashes).bit_length(), bool)
    table[leading_bits(hashes, len(table))] = True
    return table


def read_items(rows: list) -> Items:
    """Hashes of a block's items. Items of fewer than two words match nothing."""
    ids, hashed, by_length, runs = [], [], defaultdict(list), {2: [], 3: []}
    for part in slices(pa.array([r.text for r in rows], pa.string())):
        found = words(part, ALPHANUMERIC)
        hashes = word_hashes(part, found)
        for k, seen in runs.items():
            seen.append(grams(hashes, found.bounds, k)[0])
        for k, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
            if b - a >= 2:
                ids.append(rows[part.first + k].item_id)
                hashed.append(hashes[a:b])
                by_length[window_length(b - a)].append(hashes[a:a + window_length(b - a)])
    tables = {k: occurring(np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]))) for k, seen in runs.items()}
    return Items(ids, hashed, tables, {n: sample_keys(np.array(w), n) for n, w in by_length.items()})


def runs_before(hashes: np.ndarray, bounds: np.ndarray, k: int, seen: np.ndarray) -> np.ndarray:
    """How many of the items' runs of k words start before each word."""
    found, at = grams(hashes, bounds, k)
    shared = np.zeros(len(hashes) + 1, np.int64)
    shared[at + 1] = seen[leading_bits(found, len(seen))]
    return np.cumsum(shared)


def candidate_windows(part, runs: dict[int, np.ndarray], keys: dict[int, np.ndarray], similarity: float) -> Iterator[tuple]:
    """(row, first word, surrounding words, keys) of windows that share a key with an item.

    A word edit breaks at most k runs of k neighbouring words, so only windows
    with enough of the items' pairs and triples are embedded. Of windows one or
    two words apart, those that agree in fewer keys are left out.
    """
    found = words(part, ALPHANUMERIC)
    hashes = word_hashes(part, found)
    shared = {k: runs_before(hashes, found.bounds, k, seen) for k, seen in runs.items()}
    ends = np.repeat(found.bounds[1:], np.diff(found.bounds))
    starts = np.arange(len(hashes))

    def edits_of(length: int) -> int:
        return int((1 - similarity) * (length + STEP - 1) + 1e-9)

    def least(length: int, k: int) -> int:
        return max(1 if k == 2 else 0, length - k + 1 - k * edits_of(length))

    for k, before in shared.items():
        fewest = min(least(length, k) for length in keys)
        starts = starts[before[np.minimum(starts + max(keys) - k + 1, len(hashes))] - before[starts] >= fewest]
    ends = ends[starts]
    for length, wanted in keys.items():
        edits = edits_of(length)
        stops = np.minimum(starts + length, ends)
        enough = stops - starts >= length - edits
        for k, before in shared.items():
            enough &= before[np.maximum(stops - k + 1, starts)] - before[starts] >= least(length, k)
        near = np.flatnonzero(enough)
        for first in range(0, len(near), 20_000):
            chosen = near[first:first + 20_000]
            some = starts[chosen]
            places = some[:, None] + np.arange(length)
            windows = np.where(places < stops[chosen][:, None], hashes[np.minimum(places, len(hashes) - 1)], 0)
            own = sample_keys(windows, length)
            agreeing = np.isin(own, wanted)
            agreed = agreeing.sum(axis=1)
            keep = agreed > 0
            for apart in (1, 2):
                close = some[apart:] - some[:-apart] <= 2
                keep[:-apart] &= ~(close & (agreed[:-apart] < agreed[apart:]))
                keep[apart:] &= ~(close & (agreed[apart:] < agreed[:-apart]))
            for k in np.flatnonzero(keep):
                start = some[k]
                row = np.searchsorted(found.bounds, start, "right") - 1
                around = hashes[max(found.bounds[row], start - edits):min(ends[chosen[k]], start + length + STEP + edits)]
                yield part.first + row, start - found.bounds[row], around, own[k][agreeing[k]]


def edits_within(items: list, texts: list) -> np.ndarray:
    """For each pair, the edit distance of the item to the nearest part of the text."""
    n, m = np.array([len(x) for x in items]), max(map(len, texts))
    item, text = np.zeros((len(items), n.max()), np.int64), np.zeros((len(items), m), np.int64)
    for k, (a, b) in enumerate(zip(items, texts, strict=True)):
        item[k, :len(a)], text[k, :len(b)] = a, b
    across = np.arange(m + 1)
    costs, best = np.zeros((len(items), m + 1), np.int64), np.zeros(len(items), np.int64)
    for i in range(n.max()):
        following = costs + 1
        following[:, 1:] = np.minimum(following[:, 1:], costs[:, :-1] + (text != item[:, i:i + 1]))
        costs = np.minimum.accumulate(following - across, axis=1) + across
        best = np.where(n == i + 1, costs.min(axis=1), best)
    return best


@F.arrow_udf(IntegerType())
def edit_distance(items: pa.Array, texts: pa.Array) -> pa.Array:
    found = []
    for first in range(0, len(items), 1000):
        found.append(edits_within(items.slice(first, 1000).to_pylist(), texts.slice(first, 1000).to_pylist()))
    return pa.array(np.concatenate(found or [np.zeros(0)]).astype(np.int32))


def search_block(docs: DataFrame, items: Items, similarity: float) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tuple(items)[2:])  # bounded by the block's size
    kind = "struct<first_word: long, around: array<long>, keys: array<long>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, keys = shared.value
        for batch in batches:
            rows, found = [], []
            for part in slices(batch.column("text"), SLICE_BYTES):
                for row, start, around, own in candidate_windows(part, runs, keys, similarity):
                    rows.append(row)
                    found.append({"first_word": int(start), "around": around.view(np.int64), "keys": own})
            struct = pa.struct([("first_word", pa.int64()), ("around", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(found, struct)], ["doc_id", "window"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    windows = docs.mapInArrow(search, f"doc_id {id_type}, window {kind}").select("doc_id", "window.*")
    item_keys, counters = [], dict.fromkeys(items.keys, 0)
    for k, own in enumerate(items.words):
        length = window_length(len(own))
        item_keys.append((k, own.view(np.int64).tolist(), items.keys[length][counters[length]].tolist()))
        counters[length] += 1
    table = spark.createDataFrame(item_keys, "item int, words array<long>, item_keys array<long>")
    pairs = (windows.select("doc_id", "first_word", "around", F.explode("keys").alias("key"))
             .join(table.select("item", F.explode("item_keys").alias("key")), "key")
             .groupBy("doc_id", "item", "first_word").agg(F.first("around").alias("around"))
             .join(table.select("item", "words"), "item"))
    checked = pairs.withColumns({"edits": edit_distance("words", "around"), "n_words": F.size("words")})
    near = checked.filter(F.col("edits") <= F.floor((1 - similarity) * F.col("n_words") + 1e-9))
    best = near.groupBy("doc_id", "item").agg(F.min(F.struct("edits", "first_word")).alias("best"), F.first("n_words").alias("n_words"))
    item_type = "long" if all(isinstance(x, int) for x in items.ids) else "string"
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {item_type}")
    return best.join(names, "item").select("doc_id", "item_id", F.col("best.first_word").alias("first_word"), "n_words",
                                           F.col("best.edits").alias("edits"), (1 - F.col("best.edits") / F.col("n_words")).alias("similarity"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                    text_column: str = "text", items_per_block: int = ITEMS) -> DataFrame:
    """One row per document and benchmark item it contains.

    An item is contained if one word in five at most has to be changed, added
    or left out to find it in the text; case and punctuation do not matter.
    ``first_word`` is about where it starts. Null texts and items have no
    words. Rows that repeat a document id are searched as one document.
    """
    prepare_session(docs.sparkSession)
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    blocks = max(1, -(-items.count() // items_per_block))
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        read = read_items(rows)
        if read.ids:
            found.append(search_block(narrow, read, similarity))
    if not found:
        id_type = narrow.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"doc_id {id_type}, item_id long, first_word long, n_words int, edits int, similarity double")
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; rows without an id stay."""
    leaks = benchmark_leaks(docs, benchmark, similarity, id_column, text_column).select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(leaks, id_column, "left_anti").select(docs.columns)
