"""Toxicity scores from a learned lexicon, matched with misspellings.

Terms that tell toxic texts from clean ones are learned from labelled rows and
kept in a trie. Each word runs through the trie together with a Levenshtein
automaton, which finds terms one edit away. Terms inside quotation marks count
apart from those used as abuse, and terms close to each other count more. A
logistic regression on these counts gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.texts import ALPHANUMERIC, LOWER, grams, slices, word_hashes, words

LABELLED_ROWS = 4_000  # of each class
TERMS = 400
SUPPORT = 0.01  # least share of the toxic texts that hold a term
WINDOW = 6  # words on either side of a term
QUOTES = np.isin(np.arange(256), list(b"\"`"))
FUZZY_LENGTH = 5  # shorter terms must match exactly
KNOWN_WORDS = 200_000


def build_trie(terms: list[str]) -> dict:
    """Nested dictionaries by character; the key "" holds the term that ends there."""
    root: dict = {}
    for term in terms:
        node = root
        for char in term:
            node = node.setdefault(char, {})
        node[""] = term
    return root


def closest_term(trie: dict, word: str, edits: int = 1) -> tuple[str, int] | None:
    """The trie's term nearest to the word, at most ``edits`` away.

    The states of the word's Levenshtein automaton are pairs of a place in the
    word and the edits spent. Each state walks the trie at its own node, and
    dies where neither the next character nor a further edit leads on.
    """
    best, size = None, len(word)
    states = [(0, 0, trie)]
    while states:
        at, spent, node = states.pop()
        term = node.get("")
        if term is not None and at == size and (spent == 0 or len(term) >= FUZZY_LENGTH) and (best is None or (spent, term) < best[::-1]):
            best = (term, spent)
        own = word[at:at + 1]
        if own and own in node:
            states.append((at + 1, spent, node[own]))
        if spent == edits:
            continue
        last = spent + 1 == edits  # then the next character must lead on, or the word end with a term
        following = word[at + 1:at + 2]
        if own and (not last or following in node):
            states.append((at + 1, spent + 1, node))
        for char, child in node.items():
            if char:
                if not last or own in child:
                    states.append((at, spent + 1, child))
                if own and char != own and (not last or following in child):
                    states.append((at + 1, spent + 1, child))
    return best


def shapes(firsts: np.ndarray, lasts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Three keys of each word; one edit of a word of five or more bytes leaves one of them as it is.

    They are the first three bytes, the last three, and the two at either end,
    each with the word's length.
    """
    a, b, c = (firsts[:, k].astype(np.int64) for k in range(3))
    x, y, z = (lasts[:, k].astype(np.int64) for k in range(3))
    keys = ((1 << 32) + (a << 16) + (b << 8) + c, (2 << 32) + (x << 16) + (y << 8) + z, (3 << 32) + (a << 24) + (b << 16) + (y << 8) + z)
    return [(key << 8) + np.minimum(lengths, 255) for key in keys]


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longer: int = 0) -> list[np.ndarray]:
    """The shapes of words, as if they were ``longer`` bytes longer."""
    last = len(data) - 1
    firsts = np.stack([data[np.minimum(starts + k, last)] for k in range(3)], axis=1)
    lasts = np.stack([data[np.maximum(ends - 3 + k, 0)] for k in range(3)], axis=1)
    return shapes(firsts, lasts, ends - starts + longer)


def term_features(texts: pa.Array, terms: list[str], trie: dict, known: dict[int, int]) -> np.ndarray:
    """Per text: exact and misspelled terms used as abuse, quoted terms, and terms near others.

    ``known`` remembers the distance of words already looked up, -1 for none.
    """
    counts = np.zeros((len(texts), 4))
    if not terms:
        return counts
    encoded = b" ".join(t.encode() for t in terms)
    (part,) = slices(pa.array([encoded], pa.binary()))
    found = words(part, ALPHANUMERIC)
    likely = np.unique(np.concatenate([key for n in range(-3, 4) for key in word_shapes(part.data, found.starts, found.ends, n)]))
    lengths = found.ends - found.starts
    for part in slices(texts):
        found = words(part, ALPHANUMERIC)
        if not len(found.starts):
            continue
        data = LOWER[part.data]
        sizes = found.ends - found.starts
        near = np.flatnonzero((sizes >= lengths.min() - 3) & (sizes <= lengths.max() + 3))
        keep = np.zeros(len(near), bool)
        for keys in word_shapes(data, found.starts[near], found.ends[near]):
            at = np.minimum(np.searchsorted(likely, keys), len(likely) - 1)
            keep |= likely[at] == keys
        near = near[keep]
        hashes, first, which = np.unique(word_hashes(part, found)[near], return_index=True, return_inverse=True)
        distance = np.empty(len(hashes), int)
        for k, h in enumerate(hashes.tolist()):
            if h not in known:
                i = near[first[k]]
                match = closest_term(trie, data[found.starts[i]:found.ends[i]].tobytes().decode())
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                known[h] = match[1] if match else -1
            distance[k] = known[h]
        distance = distance[which]
        hits, distance = near[distance >= 0], distance[distance >= 0]
        if not len(hits):
            continue
        rows = np.searchsorted(found.bounds, hits, "right") - 1
        low = np.maximum(hits - WINDOW, found.bounds[rows])
        high = np.minimum(hits + WINDOW, found.bounds[rows + 1] - 1)
        marks = np.concatenate([[0], np.cumsum(QUOTES[data])])
        quoted = (marks[found.starts[hits]] > marks[found.starts[low]]) & (marks[found.ends[high]] > marks[found.ends[hits]])
        close = np.searchsorted(hits, high, "right") - np.searchsorted(hits, low) - 1 > 0
        for k, kind in enumerate((~quoted & (distance == 0), ~quoted & (distance > 0), quoted, ~quoted & close)):
            counts[part.first:part.first + len(part.offsets) - 1, k] += np.bincount(rows[kind], minlength=len(part.offsets) - 1)
    return np.log1p(counts)


def learn_terms(sample: DataFrame, terms: int = TERMS) -> list[str]:
    """Words typical of toxic texts, from rows of ``text`` and ``toxic``.

    A word's support is the number of different texts it occurs in; texts whose
    smallest hash of five words is the same are taken for copies of one text.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                found = words(part, ALPHANUMERIC)
                hashes = word_hashes(part, found)
                runs, at = grams(hashes, found.bounds, 5)
                data, texts, flags, sketches = LOWER[part.data], [], [], []
                for row in range(len(part.offsets) - 1):
                    a, b = found.bounds[row:row + 2]
                    own = runs[np.searchsorted(at, a):np.searchsorted(at, b)]
                    _, first = np.unique(hashes[a:b], return_index=True)
                    texts += [data[found.starts[i]:found.ends[i]].tobytes().decode() for i in a + first]
                    sketch = int((own if len(own) else hashes[a:b]).min().view(np.int64)) if b > a else 0
                    flags += [int(toxic[part.first + row])] * len(first)
                    sketches += [sketch] * len(first)
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(flags, pa.int32()), pa.array(sketches, pa.int64())], ["word", "toxic", "sketch"])

    seen = sample.mapInArrow(emit, "word string, toxic int, sketch long").distinct()
    support = seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    n = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    typical = support.filter((F.length("word") >= 3) & (F.col("toxic") >= max(2, SUPPORT * n.get(1, 0)))).withColumn(
        "lift", F.col("toxic") / n.get(1, 1) / ((F.col("clean") + 0.2) / n.get(0, 1)))
    return [r.word for r in typical.filter("lift >= 8").orderBy(F.desc("toxic"), F.desc("lift"), "word").limit(terms).collect()]


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weights, the constant last, by Newton's method with a small penalty."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def feature_column(df: DataFrame, text: Column, terms: list[str]) -> Column:
    shared = df.sparkSession.sparkContext.broadcast({"terms": terms, "trie": build_trie(terms), "known": {}})

    @F.arrow_udf("array<double>")
    def count(texts: pa.Array) -> pa.Array:
        held = shared.value
        found = term_features(texts, held["terms"], held["trie"], held["known"])
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * 4, pa.array(found.ravel()))

    return count(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, threshold: float = 0.7,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The toxicity of every document, learned from labelled ones.

    A third of the documents, chosen by a checksum of their ids, is held out of
    training, which uses about ``labelled_rows`` rows of each class. Null and
    empty texts score as texts without any term. Without labels of both classes
    every score is 0. A null id is never held out and never learned from.
    """
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter((rest != 1) & F.col("toxic").isin(0, 1))
    sizes = {r.toxic: r.n for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) / (1 << 20)
    chosen = usable.filter(order < F.when(F.col("toxic") == 1, labelled_rows / sizes.get(1, 1)).otherwise(labelled_rows / sizes.get(0, 1)))
    score = F.lit(0.0)
    if len(sizes) == 2:
        sample = docs.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").checkpoint()  # bounded by labelled_rows
        terms = learn_terms(sample)
        rows = sample.select("toxic", feature_column(docs, F.col("text"), terms).alias("x")).collect()
        weights = fit_logistic(np.array([r.x for r in rows]).reshape(-1, 4), np.array([r.toxic for r in rows]))
        x = F.col("x")
        total = sum((x[k] * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
        score = 1 / (1 + F.exp(-total))
        docs = docs.withColumn("x", feature_column(docs, F.col("text"), terms))
    return (docs.select("doc_id", F.coalesce(rest == 1, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
