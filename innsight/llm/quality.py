"""Quality rules for documents and for the hosts they come from.

Each document is measured and held against a few rules. Hosts where a rule
fails too often are rejected as a whole, including those of their documents
that pass. A host's failure rate is shrunk towards that of all hosts by a beta
prior fitted to them, so a host with few documents is not judged by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import prepare_session
from innsight.llm.texts import NON_SPACE, Slice, byte_table, grams, mix, slices, word_hashes, words

WINDOW = 8  # words
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = byte_table(b"#*$%&|<>")
# Every byte of a word but those that continue a character.
WORD_CHARS = NON_SPACE & ~byte_table(bytes(range(0x80, 0xC0)))

DOCUMENT_FAILS = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
# A short text says nothing about its host, so length is no rule here.
HOST_RULES = {
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
}
HOST_LIMIT = 0.5
LARGE_HOSTS = 1_000  # a host with more than this part of all documents is joined by broadcast


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds; 0 where there are none."""
    sums, filled = np.zeros(len(bounds) - 1, np.int64), np.diff(bounds) > 0
    if filled.any():
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.int64)
    return sums


def repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many words of each row lie in a run of eight words that the row holds twice or more."""
    runs, at = grams(hashes, bounds, WINDOW)
    # A run counts as another one in another row.
    runs = runs ^ mix(np.searchsorted(bounds, at, "right").astype(np.uint64))
    order = np.argsort(runs)
    equal = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    first = at[twice]
    open_runs = np.cumsum(np.bincount(first, minlength=len(hashes) + 1) - np.bincount(first + WINDOW, minlength=len(hashes) + 1))
    return _row_sums(open_runs[:-1] > 0, bounds)


def line_counts(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    if b"\n" not in text:
        return int(bool(text.strip())), 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def measure_slice(part: Slice) -> list[np.ndarray]:
    """The measures of a slice's rows, in the order of ``MEASURES``."""
    found = words(part, NON_SPACE)
    lines = np.array([line_counts(part.data[a:b].tobytes()) for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)])
    return [np.diff(found.bounds), _row_sums(WORD_CHARS[part.data], part.offsets), _row_sums(SYMBOLS[part.data], part.offsets),
            lines[:, 0], lines[:, 1], repeated_words(word_hashes(part, found, lower=False), found.bounds)]


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``host`` with the measures of ``text``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                kept = [batch.column(c).slice(part.first, len(part.offsets) - 1) for c in ("doc_id", "host")]
                yield pa.RecordBatch.from_arrays(kept + [pa.array(m, pa.int64()) for m in measure_slice(part)], ["doc_id", "host", *MEASURES])

    types = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "host")}
    return docs.select("doc_id", "host", "text").mapInArrow(measure, ", ".join([*(f"{c} {t}" for c, t in types.items()), *(f"{m} long" for m in MEASURES)]))


def beta_prior(hosts: int, docs: float, squares: float, fails: float, rates: float) -> tuple[float, float]:
    """The beta distribution of the hosts' failure rates, by moments.

    ``squares`` sums the squared numbers of documents, ``rates`` the squared
    failures by document. Hosts that differ no more than by chance give a
    narrow distribution.
    """
    mean = fails / docs
    spread, chance = rates - docs * mean * mean, mean * (1 - mean)
    room = docs - squares / docs - (hosts - 1)
    alike = (spread - (hosts - 1) * chance) / (room * chance) if chance > 0 and room > 0 else 0.0
    strength = 1 / min(max(alike, 1e-6), 1.0) - 1 + 1e-6
    return mean * strength, (1 - mean) * strength


def host_verdicts(measured: DataFrame, rules: dict[str, str] = HOST_RULES, limit: float = HOST_LIMIT) -> DataFrame:
    """``host``, its number of documents ``n``, its shrunk failure rate by rule and whether it is ``rejected``."""
    names = list(rules)
    hosts = measured.filter("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]).checkpoint()
    sums = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").cast("double").alias("docs"), F.sum(F.col("n").cast("double") ** 2).alias("squares"),
        *[F.sum(F.col(x)).cast("double").alias(x) for x in names], *[F.sum(F.col(x).cast("double") ** 2 / F.col("n")).alias(f"{x}_rates") for x in names]).first()
    if not sums.hosts:
        return hosts.withColumn("rejected", F.lit(False))
    priors = {x: beta_prior(sums.hosts, sums.docs, sums.squares, sums[x], sums[f"{x}_rates"]) for x in names}
    rates = {x: (F.col(x) + a) / (F.col("n") + a + b) for x, (a, b) in priors.items()}
    return hosts.withColumns(rates).withColumn("rejected", F.greatest(F.lit(0.0), F.lit(0.0), *names) > limit)


def document_quality(docs: DataFrame, rules: dict[str, str] = HOST_RULES, limit: float = HOST_LIMIT, fails: str = DOCUMENT_FAILS,
                     id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per document with its measures, whether it fails by itself, whether its host is rejected and whether it is kept.

    ``fails`` and the ``rules`` for hosts are SQL conditions on the measures.
    Words lie between ASCII white space; lines and words are compared as they
    are. Null and empty texts have no words and fail. A null host is no host:
    its documents are judged by themselves. Rows that repeat an id are measured
    one by one. An empty table gives no rows. Memory follows the words of the
    longest text.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(host_column).alias("host"))
    measured = measure_documents(docs).checkpoint()
    verdicts = host_verdicts(measured, rules, limit).select("host", "n", F.col("rejected").alias("host_rejected"))
    # The few hosts that may hold a large part of all rows never meet in one task.
    large = F.col("n") * LARGE_HOSTS > measured.count()
    of_large = F.broadcast(verdicts.filter(large).drop("n"))
    judged = measured.join(of_large, "host").unionByName(
        measured.join(of_large, "host", "left_anti").join(verdicts.filter(~large & F.col("host_rejected")).drop("n"), "host", "left"))
    failed = F.expr(fails)
    rejected = F.coalesce("host_rejected", F.lit(False))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"), rejected.alias("host_rejected"))


def good_documents(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents to keep, with all their columns; one that is repeated with another text goes if any of them goes."""
    dropped = document_quality(docs, id_column=id_column, **options).filter("not kept").select(F.col("doc_id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
