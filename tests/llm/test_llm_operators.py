"""Each operator on small texts made up for the tests, against brute force or known answers."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from innsight.llm import chat, exact_copies, language, licenses, mixing, near_copies, repeated_strings, sharding, toxicity
from innsight.llm.decontamination import benchmark_leaks

SCHEMA = "doc_id long, text string, lang string, source string, slot string"  # slot: an extra column with a clashing name
PASSAGE = " ".join(f"word{i}" for i in range(60))
LONG = " ".join(f"other{i * i}" for i in range(300))
ROWS = [
    (1, PASSAGE, "en", "a", "x"), (2, PASSAGE.upper(), "en", "a", "x"), (3, f"{PASSAGE} end", "en", None, "x"), (4, None, "en", "b", "x"),
    (5, "", None, "b", None), (6, LONG, "de", "b", "x"), (7, f"start {PASSAGE}\nunder the MIT License", "de", "c", "x"), (8, "été", "fr", "c", "x"),
    (8, "été", "fr", "c", "x"), (None, "123 !", None, "c", "x"),
]



@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(docs).collect()}
    assert got[1] == (2, 2, False) and got[2] == (2, 2, True) and got[4] == (5, 2, False) and got[8] == (8, 2, True)
    assert exact_copies.exact_copies(empty).count() == 0


def test_near_copies(docs, empty):
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, 3, 0.85).collect()}
    assert got[1] == got[2] == got[3] == got[7] == 1 and got[4] == 4 and got[5] == 5 and got[6] == 6
    assert near_copies.near_copies(empty).count() == 0


@pytest.mark.parametrize("often", [2, 500])
def test_repeated_strings(docs, empty, monkeypatch, often):
    monkeypatch.setattr(repeated_strings, "OFTEN", often)
    got = Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in repeated_strings.remove_repeated_strings(docs).collect())
    texts, starts = [(r[0], (r[1] or "").encode()) for r in ROWS], Counter()
    for _, text in texts:
        starts.update(text[i:i + 200] for i in range(len(text) - 199))
    want = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            gone[i:i + 200] |= starts[text[i:i + 200]] > 1
        want[doc_id, int(gone.sum()), hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    assert got == want and repeated_strings.remove_repeated_strings(empty).count() == 0


def test_licenses(docs, empty):
    got = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    assert (got[7].n_base, got[7].first_word, got[7].base_labels) == (1, 63, "mit") and got[4].n_words == 0 and got[1].labels == ""
    assert licenses.license_scan(empty).count() == 0


def test_notices_with_a_changed_word(spark):
    texts = []
    for notice, label in licenses.NOTICES.items():
        said = notice.replace("~", "").split()
        texts += [(label, "some text " + " ".join([*said[:i], "new", *said[i + 1:]]) + " and more") for i in range(len(said)) if said[i][0] != "!"]
    found = licenses.license_scan(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(found) == len(texts) and [r for r in found if r.doc_id not in r.labels.split(",")] == []


@pytest.mark.parametrize(("text", "labels"), [
    ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "gpl"),
    ("This work is licensed under the GNU General Public License.", "gpl"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", ""),
    ("Licensed under the Apache License, Version 1.1.", "apache"),
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "cc-by"),
    ("Licensed under CC BY 4.0.", "cc-by"),
])
def test_notices_need_the_words_that_tell_them_apart(spark, text, labels):
    assert licenses.license_scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == labels


def test_languages(docs, empty):
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs).collect()}
    assert got[4] == got[5] == got[None] == "und" and got[1] in ("en", "de", "fr")
    assert language.predict_languages(empty).count() == 0


def test_languages_are_learned_from_every_row(spark):
    rows = spark.range(25_000).selectExpr("'ab' as text", "'en' as lang")  # two letters and one pair in each
    model = language.train(rows)
    assert model.total.tolist() == [3 * 25_000 + language.FEATURES / 2]
    assert np.isfinite(language.usual_fit(rows, model).usual).all()


def test_texts_of_no_known_language_go(spark):
    known = {"en": "this morning we walked along the river and talked about new books which the others had read there",
             "de": "heute morgen gingen wir am ufer entlang und sprachen lange von den neuen büchern die andere gelesen hatten"}
    random = np.random.default_rng(1)
    rows = [(k, " ".join(random.choice(text.split(), 40)), lang) for lang, text in known.items() for k in range(100 * len(lang + text), 100 * len(lang + text) + 60)]
    clean = {r[0] for r in rows} | {1}
    rows += [(1, "we had talked about the books this morning and the others walked there", None),
             (2, "сегодня утром мы долго гуляли по набережной и говорили о новых книгах", None),
             (3, "今天早上我们沿着河边散步谈论新书和天气", None),
             (4, "xq zvkj wpqr tthx bnmz qqwv lkjh zxcv pwoq vbnm kjxq zzpw qvxk jjwq xkcd pqzm", None)]  # made-up junk
    assert {r.doc_id for r in language.identified_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()} == clean


def test_leaks_with_changed_words(spark, docs):
    changed = " ".join("new" if i in (10, 30, 45) else w for i, w in enumerate(PASSAGE.split()))
    items = spark.createDataFrame([(1, changed), (2, "nothing of this occurs in any text here"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks(docs, items).collect()} == {(d, 1, 3) for d in (1, 2, 3, 7)}


def test_leaks_with_a_fifth_of_the_words_changed(spark):
    passages = [[f"term{k}x{i}" for i in range(15)] for k in range(20)]
    changed = [" ".join("new" if i in (4, 7, 10) else w for i, w in enumerate(p)) for p in passages]
    texts = spark.createDataFrame([(k, f"start {t} end") for k, t in enumerate(changed)], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(p)) for k, p in enumerate(passages)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks(texts, items).collect()} == {(k, k, 3) for k in range(20)}


def test_mix_and_shards(docs, tmp_path):
    mix = mixing.source_mix(docs).collect()
    assert len(mix) == len(ROWS) and all(0 <= r.taken <= 2 * r["size"] for r in mix)
    assert mixing.capped_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 100, 2) == {"a": 20.0, "b": 80.0}
    places = {}
    for r in sharding.shard_places(docs, str(tmp_path / "map"), shards=2).collect():
        places.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_closest_term():
    trie = toxicity.build_trie(["stupid", "scum"])
    assert toxicity.closest_term(trie, "stupid") == ("stupid", 0) and toxicity.closest_term(trie, "stupd") == ("stupid", 1)
    assert toxicity.closest_term(trie, "scam") is None and toxicity.closest_term(trie, "studip") is None


def test_chat_round_trip(spark):
    said = "a <|end|> b \\<| \\\\ c"  # made-up control strings within a text
    turns = spark.createDataFrame([(1, 0, "user", said), (1, 1, "assistant", said), (2, 0, None, None)], "conv_id long, turn long, role string, text string")
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    got = {r.conv_id: r for r in chat.conversation_digests(turns, ranks).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(f"user\n{said}\nassistant\n{said}\n".encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[2].loss_chars == 0
