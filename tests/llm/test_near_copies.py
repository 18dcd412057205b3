"""Groups of near copies against comparing all pairs."""

import re

import numpy as np

from innsight.llm.near_copies import near_copies


def groups(rows, size, similarity):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    label = {d: d for d in sets}
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d]) for d in ids}


def test_groups_equal_comparing_all_pairs(spark, odd_rows):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(80)]
    rows = {d: t for d, t, _ in odd_rows}
    # Variants of one text, most of which are linked through others only.
    for k in range(250):
        words = list(base)
        for at in random.integers(0, 80, k % 5):
            words[at] = f"new{random.integers(0, 6)}"
        rows[1_000 + k] = " ".join(words)
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for size, similarity in ((3, 0.85), (5, 0.8)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, size, similarity).collect()}
        assert got == groups(rows.items(), size, similarity)
        assert len({c for _, c in got.values()}) > 20
