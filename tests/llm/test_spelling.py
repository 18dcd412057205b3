"""Spelling variants against comparing all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from innsight.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def variants(texts):
    found = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    others = {w: [x for x in counts if near(w, x)] for w in counts}
    forms = {w: min(others[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    forms = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in forms.items()}
    out = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, counts[word], len(others[word]), counts.get(form)))
    return out


@pytest.mark.parametrize("crowded", [1_000, 3])
def test_variants_equal_comparing_all_pairs(spark, odd_rows, crowded):
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("abé"), random.integers(4, 9))) for _ in range(400)] + [f"commonstart{x}{y}" for x in "abcdef" for y in ("", *"abcdef")]
    texts = [" ".join(words[int(k)] for k in random.zipf(1.3, 200) if k < len(words)) + "1" for _ in range(60)] + [" ".join(words)] * 3 + [r[1] for r in odd_rows]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long")  # names that are used inside
    got = [tuple(r) for r in spelling.spelling_variants(docs, crowded=crowded).collect()]
    assert len(got) == len(set(got)) and set(got) == variants(texts)
    assert len({r[2] for r in got}) > 20 and any(r[1] not in (None, r[2]) for r in got)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",), ("one two",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
