"""Measures against a plain count, and verdicts on hosts made up for the tests."""

import re

import pytest

from innsight.llm import quality, texts

SCHEMA = "doc_id long, text string, source string, n_words string, host string"  # the last two clash with names used inside


def measures(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows, repeated = {}, set()
    for i in range(len(found) - 7):
        windows.setdefault(tuple(found[i:i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            repeated.update(i + k for i in places for k in range(8))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("piece", [1 << 20, 37])
def test_measures_equal_a_plain_count(odd_rows, monkeypatch, piece):
    monkeypatch.setattr(texts, "PIECE_BYTES", piece)
    import pyarrow as pa
    got = [row for part in texts.slices(pa.array([r[1] for r in odd_rows]), 500) for row in zip(*(m.tolist() for m in quality.measure_slice(part)), strict=True)]
    assert got == [measures(r[1]) for r in odd_rows]


def test_documents_and_hosts(spark, odd_rows):
    got = quality.document_quality(spark.createDataFrame([(*r, "x", "y") for r in odd_rows], SCHEMA)).collect()
    want = {r[0]: measures(r[1]) for r in odd_rows}
    assert len(got) == len(odd_rows)
    for r in got:
        n_words, repeated = want[r.doc_id][0], want[r.doc_id][5]
        assert tuple(r[m] for m in quality.MEASURES) == want[r.doc_id]
        assert r.base_failed == (n_words < 20 or 100 * repeated > 30 * n_words) and r.kept == (not r.base_failed and not r.host_rejected)
    assert quality.document_quality(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("large", [1_000, 1])
def test_a_host_is_judged_by_its_documents_and_by_all_hosts(spark, monkeypatch, large):
    monkeypatch.setattr(quality, "LARGE_HOSTS", large)
    good = " ".join(f"word{i}" for i in range(30))
    bad = f"{good} {good}"
    rows = [(good, f"good{k}") for k in range(40) for _ in range(20)] + [(bad, "farm")] * 30 + [(good, "farm")] * 3
    rows += [(bad, "new"), (good, "new"), (bad, None), (good, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.good_documents(docs).collect()}
    assert kept == {i for i, (text, host) in enumerate(rows) if text == good and host != "farm"}
    rates = {r.host: r.repeated_words for r in quality.host_verdicts(quality.measure_documents(docs.withColumnRenamed("source", "host"))).collect()}
    assert 0 < rates["good1"] < 0.05 < rates["new"] < 0.5 < rates["farm"] < 30 / 33 + 0.01
