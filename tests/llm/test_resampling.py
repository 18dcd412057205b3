"""Checksums, weights and ranks against their definitions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from innsight.llm import resampling, texts
from innsight.llm.checksums import SpanChecksums

SCHEMA = "doc_id long, text string, source string, score string, bucket string"  # the last two clash with names used inside


@pytest.mark.parametrize("longest", [5, 129, 5_000])
def test_checksums_of_spans(longest):
    random = np.random.default_rng(longest)
    data = random.integers(0, 256, 20_000).astype(np.uint8)
    starts = random.integers(0, 15_000, 300)
    ends = starts + random.integers(1, longest, 300)
    assert SpanChecksums()(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def runs(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(x.encode()) % 10_000 for x in found + [f"{a} {b}" for a, b in zip(found, found[1:])]], len(found)


def test_ranks_follow_the_definition(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(texts, "PIECE_BYTES", 400)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 400)
    like = ["the river house", "the river", None]
    got = resampling.importance_ranks(spark.createDataFrame([(*r, "x", "y") for r in odd_rows], SCHEMA), spark.createDataFrame([(x,) for x in like], "text string")).collect()
    own, target = (Counter(b for t in all_texts for b in runs(t)[0]) for all_texts in ([r[1] for r in odd_rows], like))
    all_own, all_target = (sum(c.values()) + 10_000 for c in (own, target))
    want, long_enough = [], []
    for doc_id, text, _ in odd_rows:
        found, n_words = runs(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * all_own / ((own[b] + 1) * all_target))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        want.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        long_enough += [want[-1]] if n_words >= 20 else []
    for k, row in enumerate(sorted(long_enough, key=lambda r: (-r[3], r[0]))[:25 * len(long_enough) // 100]):
        row[4] = k + 1
    order = lambda r: (r[0], r[4] or 0)
    assert sorted(map(tuple, got), key=order) == sorted(map(tuple, want), key=order)


def test_the_draw_prefers_texts_like_the_target(spark):
    rows = [(i, " ".join(f"{'river' if i % 4 == 0 else 'stone'}{k % 12}" for k in range(40))) for i in range(200)]
    docs, target = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(rows[0][1],)], "text string")
    drawn = resampling.resampled_documents(docs, target)
    assert drawn.columns == docs.columns and drawn.count() == 50
    assert drawn.filter("doc_id % 4 = 0").count() > 25  # twice their share in the documents
    assert resampling.importance_ranks(docs.limit(0), target).count() == 0 and resampling.importance_ranks(docs, target.limit(0)).count() == 200
