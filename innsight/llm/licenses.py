"""Licence phrases and notices, notices also when a few words were changed.

Short phrases must occur as they are: their runs of words are hashed and joined
to the places of the same runs in a document. A notice is found by votes: each
pair of neighbouring words that document and notice share votes for the offset
between their places. Votes of neighbouring offsets are added up, since a word
too many or too few shifts what follows. Where they suffice, notice and text are
aligned word by word, and the notice counts when enough of it is covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.texts import ALPHANUMERIC, grams, slices, word_hashes, words
from innsight.session import shared_folder

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Customary notices of common licences, and the more exact labels they give.
# Some words tell a licence from others: one after "!" must be there unchanged,
# of those after "~" one may differ, and nothing may stand between marked neighbours.
NOTICES = {
    "this work is licensed under the ~gnu ~general ~public license ~version !3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the ~gnu ~general ~public license": "gpl",
    "licensed under the !apache license ~version !2.0": "apache-2.0",
    "released under the !mit license": "mit",
    "permission is hereby granted free of charge to any ~person ~obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc ~by !nc !4.0": "cc-by-nc-4.0",
    "licensed under cc ~by !sa !4.0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons !attribution license": "cc-by",
}
RUN = 4  # words hashed together; a shorter phrase is one run
COVERED = 0.75
SHIFT = 3  # most words added at one place of a notice


class Notice(NamedTuple):
    label: str
    places: dict[int, list[int]]  # of each word hash
    pairs: np.ndarray  # hashes of neighbouring words
    size: int
    changes: int  # changed or missing words, and places with added ones, that are allowed
    costs: list[int]  # of leaving out all words before each place, and at last all
    joined: list[bool]  # whether nothing may be added before a word

    @property
    def fewest(self) -> int:
        """Pairs that the allowed changes leave; a change breaks at most two."""
        return max(1, self.size - 1 - 2 * self.changes)

    @property
    def drift(self) -> int:
        """How far the allowed changes can shift the rest of the notice."""
        return max(SHIFT, 1) * self.changes

    @property
    def reach(self) -> int:
        return self.size + self.drift


def read_notice(text: str, label: str) -> Notice:
    (part,) = slices(pa.array([text]))
    found = words(part, ALPHANUMERIC)
    hashes = word_hashes(part, found)
    places: dict[int, list[int]] = {}
    for place, word in enumerate(hashes.view(np.int64).tolist()):
        places.setdefault(word, []).append(place)
    changes = int((1 - COVERED) * len(hashes) + 1e-9)
    marks = [chr(part.data[max(start - 1, 0)]) for start in found.starts]
    weights = [{"!": changes + 1, "~": changes // 2 + 1}.get(mark, 1) for mark in marks]
    joined = [k > 0 and marks[k] in "!~" and marks[k - 1] in "!~" for k in range(len(marks))]
    return Notice(label, places, grams(hashes, found.bounds, 2)[0], len(hashes), changes, [0, *accumulate(weights)], joined)


def coverage(notice: Notice, text: list[int]) -> float:
    """The share of the notice that the best alignment with the text's word hashes covers, 0 if too little."""
    best, aligned = 0.0, []  # places in text and notice that match, with the cost and the changes up to there
    costs = notice.costs
    for at, word in enumerate(text):
        for place in notice.places.get(word, ()):
            least = (costs[place], place)
            for at_before, place_before, cost, changes in reversed(aligned):
                if at - at_before > notice.size + SHIFT:
                    break
                left_out, between = place - place_before - 1, at - at_before - 1
                added = between > left_out
                if left_out >= 0 and 0 <= between <= left_out + SHIFT and not (added and notice.joined[place]):
                    least = min(least, (cost + costs[place] - costs[place_before + 1] + added, changes + left_out + added))
            if least[0] <= notice.changes:
                aligned.append((at, place, *least))
                if least[0] + costs[-1] - costs[place + 1] <= notice.changes:
                    best = max(best, 1 - (least[1] + notice.size - place - 1) / notice.size)
    return best


def areas(notice: Notice, hashes: np.ndarray, bounds: np.ndarray, pairs: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, dict]]:
    """(row, area) of places where enough pairs of the notice lie close together.

    An area holds the hashes of its words, and of the pairs in it with their places.
    """
    own = np.isin(pairs, notice.pairs)
    pairs, at = pairs[own], at[own]
    if len(at) < notice.fewest:
        return
    first, last = at[:len(at) - notice.fewest + 1], at[notice.fewest - 1:]
    near = last - first <= notice.reach
    first, last = first[near], last[near]
    rows = np.searchsorted(bounds, first, "right") - 1
    cuts = np.flatnonzero((np.diff(first) > 2 * notice.reach) | (np.diff(rows) > 0)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(first)], strict=True):
        if a < b:
            row = rows[a]
            start, end = max(bounds[row], first[a] - notice.reach), min(bounds[row + 1], last[b - 1] + notice.reach + 2)
            inside = slice(*np.searchsorted(at, [start, end - 1]))
            yield row, {"area": hashes[start:end].view(np.int64), "pairs": pairs[inside].view(np.int64), "places": at[inside] - start}


def voted_spans(found: DataFrame, templates: list[Notice]) -> DataFrame:
    """Parts of areas that may hold their notice, by the offsets that shared pairs vote for."""
    spark = found.sparkSession
    places = [(number, int(pair), place) for number, t in enumerate(templates) for place, pair in enumerate(t.pairs.view(np.int64))]
    limits = [(number, t.fewest, t.drift) for number, t in enumerate(templates)]
    known = spark.createDataFrame(places, "notice int, pair long, in_notice int").join(
        F.broadcast(spark.createDataFrame(limits, "notice int, fewest int, drift int")), "notice")
    shared = found.select("row", "number", "notice", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("places").alias("at"))))
    one = ["row", "number", "fewest", "drift"]
    votes = shared.join(F.broadcast(known), ["notice", "pair"]).groupBy(*one, (F.col("at") - F.col("in_notice")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    ordered = Window.partitionBy("row", "number").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > F.col("drift"), F.lit(False)).cast("int")
    merged = votes.withColumn("apart", apart).withColumn("band", F.sum("apart").over(ordered)).groupBy(*one, "band").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.where("votes >= fewest").select("row", "number", "first", "last")


def noticed(scanned: DataFrame, templates: list[Notice]) -> DataFrame:
    """The labels and the best coverage of the notices that each row holds."""
    found = scanned.select("row", F.posexplode("areas").alias("number", "found")).select("row", "number", "found.*")
    spans = found.select("row", "number", "notice", "area").join(voted_spans(found, templates), ["row", "number"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for row, number, text, first, last in zip(*(batch.column(c) for c in ("row", "notice", "area", "first", "last")), strict=True):
                template = templates[number.as_py()]
                begin = max(0, first.as_py() - template.reach)
                words = text.values[begin:last.as_py() + template.reach + 2].to_pylist()
                held.append((row.as_py(), template.label, coverage(template, words)))
            yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in held], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.float64()))],
                                             ["row", "label", "covered"])

    return spans.mapInArrow(verified, "row long, label string, covered double").where("covered > 0").groupBy("row").agg(
        F.collect_set("label").alias("notices"), F.max("covered").alias("covered"))


def runs(texts: pa.Array, sizes: set[int]) -> Iterator[tuple]:
    """Per slice: its first row, bytes, words, word hashes, and (size, hashes, first words) of all runs."""
    for part in slices(texts):
        found = words(part, ALPHANUMERIC)
        hashes = word_hashes(part, found)
        yield part, found, hashes, [(k, *grams(hashes, found.bounds, k)) for k in sorted(sizes)]


def phrase(part, found, first: int, size: int) -> str:
    return b" ".join(part.data[found.starts[i]:found.ends[i]].tobytes().lower() for i in range(first, first + size)).decode()


def phrase_places(phrases: dict[str, str]) -> list[tuple]:
    """Rows of (run, words, size, place, runs of the phrase, phrase, label)."""
    rows = []
    for number, (text, label) in enumerate(phrases.items()):
        size = min(RUN, len(text.replace(".", " ").split()))
        for part, found, _, ((k, hashes, at),) in runs(pa.array([text]), {size}):
            rows += [(int(h), phrase(part, found, i, k), k, int(i), len(at), number, label)
                     for h, i in zip(hashes.view(np.int64), at, strict=True)]
    return rows


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the licences it names.

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start; ``labels`` adds those
    of notices covered to three quarters; ``score`` is the best coverage.
    Null and empty texts have no words, no labels and score 0. Each row is
    judged alone, also if its id repeats.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    places = phrase_places(phrases)
    templates = [read_notice(text, label) for text, label in notices.items()]
    wanted = np.unique(np.array([p[0] for p in places], np.int64).view(np.uint64))
    pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.pairs for t in templates)]))
    maybe = np.zeros(1 << 20, bool)
    maybe[np.concatenate([wanted, pairs]) >> np.uint64(44)] = True
    sizes = {2} | {p[2] for p in places}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            found_runs, found_areas = ([[] for _ in range(batch.num_rows)] for _ in range(2))
            for part, found, word, all_runs in runs(batch.column("text"), sizes):
                n_words[part.first:part.first + len(part.offsets) - 1] = np.diff(found.bounds)
                for size, hashes, at in all_runs:
                    near = np.flatnonzero(maybe[hashes >> np.uint64(44)])
                    for i in near[np.isin(hashes[near], wanted)]:
                        row = np.searchsorted(found.bounds, at[i], "right") - 1
                        found_runs[part.first + row].append({
                            "run": int(hashes[i].view(np.int64)), "words": phrase(part, found, at[i], size),
                            "start": int(at[i] - found.bounds[row])})
                    if size == 2:
                        near = near[np.isin(hashes[near], pairs)]
                        for number, template in enumerate(templates):
                            for row, area in areas(template, word, found.bounds, hashes[near], at[near]):
                                found_areas[part.first + row].append({"notice": number, **area})
            kind = pa.list_(pa.struct([("run", pa.int64()), ("words", pa.string()), ("start", pa.int64())]))
            area_kind = pa.list_(pa.struct([("notice", pa.int32()), ("area", pa.list_(pa.int64())), ("pairs", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(found_runs, kind), pa.array(found_areas, area_kind)],
                                             ["doc_id", "n_words", "hits", "areas"])

    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    kinds = "hits array<struct<run: long, words: string, start: long>>, areas array<struct<notice: int, area: array<long>, pairs: array<long>, places: array<int>>>"
    scanned = (narrow.mapInArrow(hits, f"doc_id {id_type}, n_words long, {kinds}")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    table = spark.createDataFrame(places, "run long, words string, size int, place int, runs int, phrase int, label string")
    whole = (scanned.select("row", F.inline("hits")).join(F.broadcast(table), ["run", "words"])  # the phrases' runs
             .groupBy("row", "phrase", "label", "runs", (F.col("start") - F.col("place")).alias("start"))
             .agg(F.count_distinct("place").alias("covered")).filter("covered = runs"))
    found = whole.groupBy("row").agg(
        F.count("*").alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"), F.collect_set("label").alias("named"))
    named = F.coalesce("named", F.array().cast("array<string>"))

    def joined(labels):
        return F.array_join(F.array_sort(labels), ",")

    return scanned.drop("hits", "areas").join(found, "row", "left").join(noticed(scanned, templates), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word", joined(named).alias("base_labels"),
        joined(F.array_union(named, F.coalesce("notices", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("covered", F.lit(0.0))).alias("score"))
