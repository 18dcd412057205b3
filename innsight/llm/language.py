"""Language identification by multinomial naive Bayes over character n-grams.

Runs of one to three characters are hashed into a fixed number of features.
Spark adds up their counts by language; the matrix of log probabilities, whose
size is fixed, is broadcast and scores whole batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import prepare_session

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
SLICE_CHARS = 1 << 19
LEAST_SPREAD = 0.2  # of the texts' means; long texts alone would differ less than texts with foreign passages do
TOLERANCE = 8  # standard deviations by which a text may fit its language worse than usual


class LanguageModel(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray  # languages x features
    total: np.ndarray  # n-grams learned from, of each language


class Fit(NamedTuple):
    """The mean log-likelihood of an n-gram, for each language."""

    usual: np.ndarray
    between: np.ndarray  # standard deviation of the texts' means
    within: np.ndarray  # standard deviation of a text's n-grams


def features(texts: list[str | None]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of the texts with their n-grams' features and each text's first one.

    Case is ignored, and every ASCII character that is not a letter reads as a space.
    """
    plain = np.arange(128, dtype=np.uint32)
    plain[[not chr(c).isalpha() for c in range(128)]] = 32
    first = 0
    while first < len(texts):
        last, chars, lowered = first, 0, []
        while last < len(texts) and (not lowered or chars < SLICE_CHARS):
            lowered.append((texts[last] or "").lower())
            chars += len(lowered[-1])
            last += 1
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < 128, plain[np.minimum(codes, 127)], codes)
        ends = np.cumsum([len(t) for t in lowered])
        found, owners = [], []
        owner = np.repeat(np.arange(len(lowered)), np.diff(ends, prepend=0))
        running = np.zeros(len(codes), np.uint32)
        for n in ORDERS:
            shifted = codes[n - 1:]
            running = running[:len(shifted)] * np.uint32(0x01000193) + (shifted + np.uint32(n)) * np.uint32(0x9E3779B1)
            whole = owner[:len(shifted)] == owner[n - 1:]
            found.append(((running ^ (running >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16))[whole])
            owners.append(owner[:len(shifted)][whole])
        yield slice(first, last), found, owners
        first = last


def labelled_rows(labelled: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    """The text and language of every row that has both."""
    return labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).filter("text is not null and lang is not null")


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learns from every row that has a text and a language.

    The languages are assumed to be few, as the model holds 65,536 numbers for
    each.
    """
    prepare_session(labelled.sparkSession)
    rows = labelled_rows(labelled, text_column, lang_column)
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, FEATURES)), np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            names = sorted(set(langs))
            codes = np.array([names.index(x) for x in langs])
            for part, found, owners in features(texts):
                for grams, owner in zip(found, owners, strict=True):
                    code = codes[part][owner]
                    for k, name in enumerate(names):
                        counts[name] = counts.get(name, 0) + np.bincount(grams[code == k], minlength=FEATURES)
        for name, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at.astype(np.int32)), pa.array(total[at])], ["lang", "feature", "n"])

    summed = rows.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = summed.toArrow()
    languages = sorted(sizes)
    index = {x: k for k, x in enumerate(languages)}
    counts = np.full((len(languages), FEATURES), 0.5)
    counts[[index[x] for x in found["lang"].to_pylist()], found["feature"].to_numpy()] += found["n"].to_numpy()
    prior = np.log([sizes[x] + 1.0 for x in languages])
    total = counts.sum(axis=1)
    return LanguageModel(languages, prior - np.log(np.exp(prior).sum()), np.log(counts / total[:, None]), total)


def usual_fit(labelled: DataFrame, model: LanguageModel, text_column: str = "text", lang_column: str = "lang") -> Fit:
    """How well texts fit their own language, each as if the model had not learned from it."""
    shared = labelled.sparkSession.sparkContext.broadcast(tuple(model))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, _, likelihood, total = shared.value
        for batch in batches:
            codes = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for part, found, owners in features(batch.column("text").to_pylist()):
                keys, own = np.unique(np.concatenate(owners) * FEATURES + np.concatenate(found), return_counts=True)
                text, gram = keys // FEATURES, keys % FEATURES
                code, n = codes[part], np.bincount(text, own, part.stop - part.start)
                others = np.maximum(np.exp(likelihood[code[text], gram]) * total[code[text]] - own, 0.5)
                value = np.log(others / (total[code] - n)[text])
                mean, square = (np.bincount(text, own * x, len(n)) / np.maximum(n, 1) for x in (value, value ** 2))
                some = n > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (code, mean, np.maximum(square - mean ** 2, 0))], ["code", "mean", "variance"])

    fits = labelled_rows(labelled, text_column, lang_column).mapInArrow(fit, "code long, mean double, variance double")
    found = fits.groupBy("code").agg(  # a few wrong labels do not matter to quantiles
        F.percentile_approx("mean", [0.05, 0.5]).alias("means"), F.percentile_approx("variance", 0.5).alias("variance")).collect()
    result = Fit(*np.zeros((3, len(model.languages))))
    result.usual[:] = -np.inf
    for r in found:
        low, result.usual[r.code] = r.means
        result.between[r.code], result.within[r.code] = max(LEAST_SPREAD, (r.means[1] - low) / 1.645), np.sqrt(r.variance)
    return result


def identify(df: DataFrame, text: Column, model: LanguageModel, fit: Fit | None = None) -> Column:
    """A struct of the likeliest language and its probability.

    Texts that are null or have no letter are ``und`` with probability 1; if
    the model knows no language, all others are ``und`` with probability 0.
    The n-grams of the three lengths overlap, so their evidence is averaged.
    With ``fit``, texts that fit even their likeliest language far worse than
    its own texts do are ``und`` too, as it is only the likeliest of those known.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))
    kind = "lang string, score double"

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        languages, prior, likelihood, _ = shared.value
        best, sure = np.zeros(len(texts), int), np.zeros(len(texts))
        for part, found, owners in features(texts.to_pylist()) if languages else ():
            rows = part.stop - part.start
            scores = np.stack([
                prior[k] + sum(np.bincount(o, likelihood[k][g], rows) for g, o in zip(found, owners, strict=True)) / len(ORDERS)
                for k in range(len(languages))])
            best[part] = scores.argmax(axis=0)
            sure[part] = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
            if fit:
                k, n = best[part], np.maximum(sum(np.bincount(o, minlength=rows) for o in owners), 1)
                mean = (scores.max(axis=0) - prior[k]) * len(ORDERS) / n
                spread = fit.between[k] + fit.within[k] * np.sqrt(len(ORDERS) / n)
                best[part] = np.where(mean < fit.usual[k] - TOLERANCE * spread, len(languages), k)
        names = pa.array([*languages, UNKNOWN], pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(sure)], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(1.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def predict_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a checksum of their ids, is held out
    of training. Rows that share an id fall on the same side; a null id is
    never held out and never learned from.
    """
    rest = F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(4))
    model = train(docs.filter(rest != 2), text_column, lang_column)
    found = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(rest == 2, F.lit(False)).alias("held_out"),
                        identify(docs, F.col(text_column), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def identified_documents(docs: DataFrame, least: float = 0.5, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The documents whose text has a language.

    Texts without letters go, those for which no language reaches the least
    probability, and those unlike the texts of every language known. If no row has a language to learn from, all stay that
    have letters.
    """
    model = train(docs, text_column, lang_column)
    if not model.languages:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    found = identify(docs, F.col(text_column), model, usual_fit(docs, model, text_column, lang_column))
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= least))
