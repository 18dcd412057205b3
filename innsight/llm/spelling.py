"""Groups spelling variants: words that differ by one letter from a more frequent one.

Of two words one edit apart, the shorter is cut into two chunks, of which the
edit leaves one as it is. The longer word contributes the strings that such a
chunk can equal, moved by one place at most. Words that share one are compared
exactly. Where very many words share a chunk, what the words hold beside it is
cut again, so no pair of them is compared needlessly and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import prepare_session
from innsight.llm.texts import LOWER, Slice, byte_table, slices, words

SLICE_BYTES = 1 << 22
CROWDED = 1_000  # words that may share a chunk before it is cut again
LATIN_LEAD = 0xC3  # first byte of the letters from U+00C0 to U+00FF
LETTERS = byte_table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes([LATIN_LEAD]) + bytes(range(0x80, 0xC0)))


def letter_runs(part: Slice) -> pa.Array:
    """All runs of letters, A to Z in lower case."""
    data = part.data.copy()
    stray = (data >= 0x80) & (data < 0xC0)
    stray[1:] &= data[:-1] != LATIN_LEAD
    data[stray] = 0
    found = words(Slice(part.first, data, part.offsets), LETTERS)
    offsets = np.concatenate([[0], np.cumsum(found.ends - found.starts)]).astype(np.int64)
    letters = LOWER[data[LETTERS[data]]]
    return pa.LargeStringArray.from_buffers(len(found.starts), pa.py_buffer(offsets), pa.py_buffer(letters)).cast(pa.string())


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text_column: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words of enough letters and occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                counts = pc.value_counts(letter_runs(part))
                long_enough = pc.greater_equal(pc.utf8_length(counts.field("values")), least_letters)
                yield pa.RecordBatch.from_arrays([x.filter(long_enough) for x in counts.flatten()], ["word", "n"])

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _piece(place: str, length: Column, chunk: Column, rest: Column) -> Column:
    return F.struct(F.xxhash64("key", F.lit(place), length, chunk).alias("key"), rest.alias("rest"))


def _chunks(rest: Column, length: Column) -> list[Column]:
    """Both halves of the string, each with what remains beside it."""
    half = F.floor(length / 2).cast("int")
    return [_piece("front", length, F.left(rest, half), F.substring(rest, half + 1, length)),
            _piece("back", length, F.substring(rest, half + 1, length), F.left(rest, half))]


def _equals(rest: Column, length: Column, longer: Column) -> list[Column]:
    """What either half of a string of this length would equal here, in one that is ``longer`` by 0 or 1."""
    half = F.floor(length / 2).cast("int")
    return [_piece("front", length, F.left(rest, half), F.substring(rest, half + 1, length + 1)),
            _piece("back", length, F.right(rest, length - half), F.left(rest, half + longer))]


def near_words(counts: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """All pairs of words (column ``word``) one inserted, deleted or replaced letter apart.

    ``a`` and ``b`` with their occurrences ``n_a`` and ``n_b``; each pair once.
    """
    rest = F.col("rest")
    start = counts.select("word", "n", F.lit(0).cast("long").alias("key"), F.col("word").alias("rest"))
    short, long = start, start.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1))))
    pairs = None
    while True:
        short = short.select("word", "n", F.explode(F.array(*_chunks(rest, F.char_length(rest)))).alias("piece")).select("word", "n", "piece.*")
        of_long = F.array(*_equals(rest, F.char_length(rest) - F.col("longer"), F.col("longer")))
        long = long.select("word", "n", "longer", F.explode(of_long).alias("piece")).select("word", "n", "longer", "piece.*").checkpoint()
        # Strings of one letter cannot be cut again; an alphabet bounds how many there are.
        full = long.filter(F.char_length(rest) - F.col("longer") > 1).groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > crowded)
        full = full.select("key").checkpoint()
        more = not full.isEmpty()
        few_short, few_long = (x.join(full, "key", "left_anti") if more else x for x in (short, long))
        near = few_short.alias("s").join(few_long.alias("l"), (F.col("s.key") == F.col("l.key")) & ((F.col("l.longer") == 1) | (F.col("s.word") < F.col("l.word")))
                                         & (F.levenshtein("s.rest", "l.rest", 1) == 1))
        near = near.select(F.col("s.word").alias("a"), F.col("s.n").alias("n_a"), F.col("l.word").alias("b"), F.col("l.n").alias("n_b"))
        pairs = near if pairs is None else pairs.unionByName(near)
        if not more:
            return pairs.distinct()  # an insertion between the chunks leaves both
        short, long = (x.join(full, "key", "left_semi").checkpoint() for x in (short, long))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to; the length of the way doubles with every round."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2, text_column: str = "text", crowded: int = CROWDED) -> DataFrame:
    """One row per frequent word of all texts, with the word it is probably a variant of.

    Words are runs of letters from A to Z and U+00C0 to U+00FF. ``form`` is the
    most frequent word one edit away (of equally frequent ones the smallest),
    if it occurs at least ``times`` as often; ``root`` is where forms lead in
    the end, the word itself if it has none. ``n_near`` counts the words one
    edit away, ``form_n`` the occurrences of the form. Null and empty texts
    have no words; documents that are repeated count repeatedly; a table
    without frequent words gives no rows.
    """
    prepare_session(docs.sparkSession)
    counts = word_counts(docs, least_letters, least_count, text_column).checkpoint()
    pairs = near_words(counts, crowded).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word")).alias("other")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("n"), F.col("a").alias("word")).alias("other")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    often = -F.col("best.n") >= times * F.col("n")
    known = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(often, F.col("best.word")).alias("form"), F.when(often, -F.col("best.n")).alias("form_n"))
    known = known.checkpoint()
    roots = last_forms(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
