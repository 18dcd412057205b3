"""Whole tables worked out row by row in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from innsight.llm import exact_copies, licenses, mixing, near_copies

UPPER = {c: c + 32 for c in range(65, 91)}  # A to Z only


def lower(text: str | None) -> str:
    return (text or "").translate(UPPER)


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "source")
    # made-up additions: changed case, no words, phrases side by side, and a notice twice with a word changed
    notice = "Licensed under the Apache License, Version 2.0"
    more = [(-1, "CC BY cc-by MIT license", None), (-2, None, "x"), (-3, " \n", "x"), (-4, "cc by Mit License", "x"),
            (-5, f"{notice}; {notice.replace('under', 'by')}", "x"), (-6, "CC BY cc-by mit LICENSE", "x")]
    table = table.unionByName(spark.createDataFrame(more, table.schema)).cache()
    yield table
    table.unpersist()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_licence_phrases(docs, texts):
    found = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None)), doc_id
        assert r.base_labels == ",".join(sorted({label for _, label in places})), doc_id
    assert found[-5].labels == "apache,apache-2.0"


def test_equal_texts(docs, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[lower(text)].append(doc_id)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(docs).collect()} == expected


def test_similar_texts(docs, texts):
    shingles, holders = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
        for shingle in shingles[doc_id]:
            holders[shingle].add(doc_id)
    component = {i: i for i in texts}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, own in shingles.items():
        for j, both in Counter(j for s in own for j in holders[s] if j < i).items():
            if 100 * both >= 85 * (len(own) + len(shingles[j]) - both):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, shingle_words=3, similarity=0.85).collect()}
    assert found == {i: (len(shingles[i]), root(i)) for i in texts}


def test_mix_reaches_its_targets(docs, texts):
    rows = mixing.source_mix(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    taken, target = Counter(), {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    longest = max(sizes.values())
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= longest for s in target)
