"""Mixing overlapping sources to target amounts of words.

Documents are grouped by the set of sources they belong to. A minimum-cost flow
sends the words of each group to the sources' quotas; every further repetition
of a group costs more than the one before, so nothing repeats while fresh words
are left. Documents are then chosen by a seeded hash, size class by size class,
which keeps the taken words close to the flow.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import shared_folder

BINS = 64  # hash bins of each size class of each group
WORD = r"[^\x20\x09-\x0D]+"
ROUTES = "pattern string, size_class int, routes array<struct<source: string, rounds: int, low: int, high: int>>"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, total: float, cap: float) -> dict:
    """Shares of ``total`` by weight, none above ``cap`` times its source's size.

    What lies above is shared among the others by weight, until none is above.
    """
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if weights[s] * unit > cap * sizes[s]}
        if not over:
            return targets | {s: weights[s] * unit for s in open_sources}
        for s in over:
            targets[s] = float(cap * sizes[s])
            left -= targets[s]
        open_sources -= over
    return targets


def cheapest_flow(supply: dict[str, int], members: dict[str, list], quotas: dict, rounds: int) -> dict[str, dict]:
    """Words that each group of documents sends to each source.

    A group offers its words once for each round, at the round's number as
    price. Paths of least price are filled one after the other.
    """
    graph: dict = defaultdict(dict)  # (from, to) arcs: [capacity, price]; parallel rounds have nodes of their own

    def arc(a, b, capacity: int, price: int) -> None:
        graph[a][b] = [capacity, price]
        graph[b].setdefault(a, [0, -price])

    for group, words in supply.items():
        for k in range(rounds):
            arc("all", ("round", group, k), words, k)
            arc(("round", group, k), ("group", group), words, 0)
        for source in members[group]:
            arc(("group", group), ("source", source), words * rounds, 0)
    for source, quota in quotas.items():
        arc(("source", source), "mix", quota, 0)
    while True:
        price, came, queue = {"all": 0}, {}, deque(["all"])
        while queue:
            a = queue.popleft()
            for b, (capacity, cost) in graph[a].items():
                if capacity > 0 and price[a] + cost < price.get(b, float("inf")):
                    price[b], came[b] = price[a] + cost, a
                    queue.append(b)
        if "mix" not in came:
            break
        path, b = [], "mix"
        while b != "all":
            path.append((came[b], b))
            b = came[b]
        amount = min(graph[a][b][0] for a, b in path)
        for a, b in path:
            graph[a][b][0] -= amount
            graph[b][a][0] += amount
    return {g: {s: sent for s in members[g] if (sent := graph[("source", s)][("group", g)][0])} for g in supply}


def cut_points(histogram: dict[int, list[int]], words: int) -> dict[int, int]:
    """How many leading hash bins of each size class to take for so many words.

    Large documents are settled first; what their bins miss or exceed is made
    up for by the next smaller class.
    """
    whole, owed, cuts = sum(map(sum, histogram.values())), 0.0, {}
    for size_class in sorted(histogram, reverse=True):
        sums = [0, *accumulate(histogram[size_class])]
        want = words / whole * sums[-1] + owed
        cuts[size_class] = min(range(BINS + 1), key=lambda n: (abs(sums[n] - want), n))
        owed = want - sums[cuts[size_class]]
    return cuts


def route_table(histograms: dict[str, dict[int, list[int]]], flow: dict[str, dict]) -> list[tuple]:
    """For each group and size class, the bins and full rounds each source takes."""
    rows = []
    for group, histogram in histograms.items():
        whole = sum(map(sum, histogram.values()))
        routes = defaultdict(list)
        at, low_rounds, low = 0, 0, dict.fromkeys(histogram, 0)
        for source, words in flow[group].items():
            at += words
            high_rounds, rest = divmod(at, whole)
            high = cut_points(histogram, rest) if rest else dict.fromkeys(histogram, 0)
            for c in histogram:
                if high_rounds == low_rounds:
                    high[c] = max(high[c], low[c])
                routes[c].append((source, high_rounds - low_rounds, low[c], high[c]))
            low_rounds, low = high_rounds, high
        rows += [(group, c, taken) for c, taken in routes.items()]
    return rows


def mix_sources(docs: DataFrame, sources: Column, size: Column, quotas: dict[str | None, int], rounds: int = 2, seed: int = 17,
                id_column: str = "doc_id") -> DataFrame:
    """The documents with ``mix_repeats``, the times the mix takes them, and ``mix_sources``, for which sources.

    ``sources`` is the array of sources a document belongs to; a null in it is
    a source like any other. ``quotas`` are words per source, ``rounds`` the
    most times one document may be taken. The same seed and documents give the
    same mix. The driver holds at most 64 numbers for each size class of each
    set of sources. Empty documents are never taken; rows that share an id and
    size are taken together.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("mix_sources", "mix_repeats")]
    placed = docs.select(  # the document is packed, so its columns may have any names
        F.struct(*own).alias("document"),
        F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array())))).alias("pattern"),
        F.when(size > 0, F.floor(F.log2(size))).cast("int").alias("size_class"),
        F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(BINS)).cast("int").alias("mix_bin"),
        size.alias("words"))
    histograms: dict = defaultdict(lambda: defaultdict(lambda: [0] * BINS))
    for r in placed.filter("size_class is not null").groupBy("pattern", "size_class", "mix_bin").agg(F.sum("words").alias("words")).collect():
        histograms[r.pattern][r.size_class][r.mix_bin] = r.words
    histograms = dict(sorted(histograms.items()))
    supply = {g: sum(map(sum, h.values())) for g, h in histograms.items()}
    flow = cheapest_flow(supply, {g: json.loads(g) for g in supply}, quotas, rounds)
    table = spark.createDataFrame(route_table(histograms, flow), ROUTES)  # as large as the histograms at most
    copies = F.transform("routes", lambda r: F.struct(r["source"].alias("source"), (
        r["rounds"] + (F.col("mix_bin") < r["high"]).cast("int") - (F.col("mix_bin") < r["low"]).cast("int")).alias("copies")))
    taken = F.coalesce(F.filter(copies, lambda r: r["copies"] > 0), F.array().cast("array<struct<source: string, copies: int>>"))
    return (placed.join(F.broadcast(table), ["pattern", "size_class"], "left").withColumn("mix_sources", taken)
            .withColumn("mix_repeats", F.aggregate("mix_sources", F.lit(0), lambda n, r: n + r["copies"]))
            .select("document.*", "mix_sources", "mix_repeats"))


def weighted_quotas(sizes: dict[str | None, int], weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> dict:
    """Target words per source: ``share`` of all words, by repeating weights.

    Sources are ordered by code point, null last. No target exceeds ``cap``
    times its source's size.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    by_source = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    return capped_targets(sizes, by_source, share * sum(sizes.values()), cap)


def source_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: its words, its source's words and target, and the words the mix takes.

    Null sources form one source. An empty table gives no rows.
    """
    shared_folder(docs.sparkSession)
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        word_count(F.col(text_column)).alias("size")).checkpoint()
    sizes = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = weighted_quotas(sizes)
    mixed = mix_sources(sized, F.array("source"), F.col("size"), {s: round(t) for s, t in targets.items()})
    table = docs.sparkSession.createDataFrame(  # one row per source
        [(s, n, targets[s]) for s, n in sizes.items()], "source string, source_size long, target double")
    return (mixed.alias("d").join(F.broadcast(table).alias("t"), F.expr("d.source <=> t.source"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("mix_repeats")).alias("taken"),
                    "d.source", "mix_repeats"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents as the weighted mix takes them: left out, once, or repeated as further rows."""
    sizes = {r.source: r.words for r in docs.select(F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
             .groupBy("source").agg(F.sum("size").alias("words")).collect()}
    quotas = {s: round(t) for s, t in weighted_quotas(sizes).items()}
    mixed = mix_sources(docs, F.array(source_column), word_count(F.col(text_column)), quotas, id_column=id_column)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix_repeats")))
    return mixed.withColumn("mix_sources", copies).select([c for c in docs.columns if c not in ("mix_sources", "mix_repeats")])
