"""Corpus operators on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import time
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlake.llm import language_id, toxicity
from marketlake.llm.byte_pair import BytePairCoder, encode_documents
from marketlake.llm.common import connected_components, in_sample
from marketlake.llm.exact_dedup import DigestIndex
from marketlake.llm.html_text import extract_text, main_text
from marketlake.llm.language_model import CAUSAL, WINDOW, arrays_of, encode_words, ids_of_words, learn, score_texts, times, untrained
from marketlake.llm.license_scan import scan_licenses
from marketlake.llm.near_dedup import near_duplicates
from marketlake.llm.packing import Capacity, best_fit, cut_documents, pack, encoder
from marketlake.llm.quality_rules import judge_quality
from marketlake.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, kept string, digest string"
PROSE = " ".join(f"word{i} goes{i % 7} on" for i in range(60))
#: Made up for the tests: ids, texts, and columns whose names clash with results.
ROWS = [(1, None), (2, ""), (3, "One two."), (4, "ONE two."), (5, PROSE), (6, PROSE + " and more"), (7, "É é"),
        (8, "x" * 5000), (9, "Released under the MIT License. Apache License, Version 2.0; CC BY-NC"), (10, "a b c " * 40)]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "k", "d") for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_and_later_batches(spark, docs, empty):
    index = DigestIndex(spark, "digests_test", new_work_dir(spark, "digests"), buckets=4)
    first = by_id(index.add(docs))
    assert {i for i, r in first.items() if not r["kept"]} == {1, 3}
    assert first[3]["keep_id"] == 4 and first[3]["group_size"] == 2
    assert first[7]["text_sha256"] == hashlib.sha256("É é".encode()).hexdigest()
    assert by_id(index.add(docs)) == first
    later = by_id(index.add(spark.createDataFrame([(20, "one TWO."), (21, "new")], "doc_id long, text string")))
    assert (later[20]["keep_id"], later[20]["kept"], later[21]["kept"]) == (4, False, True)
    assert index.add(empty).count() == 0


def test_near_copies(docs, empty):
    groups = by_id(near_duplicates(docs))
    assert groups[6]["component_id"] == 5 and not groups[6]["kept"]
    assert groups[4]["component_id"] == 3
    assert groups[1]["n_shingles"] == 0 and groups[1]["kept"] and groups[2]["kept"]
    assert near_duplicates(empty).count() == 0


def test_components_of_several_parts(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain, part_rows=10).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_licence_places(docs, empty):
    found = by_id(scan_licenses(docs))
    assert (found[9]["n_base"], found[9]["first_word"], found[9]["last_word"]) == (3, 1, 10)
    assert found[9]["base_labels"] == "apache-2,cc-by-nc,mit"
    assert found[1]["n_words"] == 0 and found[5]["labels"] == "" and found[5]["first_word"] is None
    assert scan_licenses(empty).count() == 0


def test_quality_counts(docs, empty):
    judged = by_id(judge_quality(docs))
    assert judged[10]["n_repeat_words"] == 120 and judged[10]["base_failed"]
    assert judged[5]["kept"] and not judged[1]["kept"]
    assert judged[7]["word_chars"] == 2
    assert judge_quality(empty).count() == 0


def test_byte_pairs_match_the_library(docs):
    path = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), BytePairCoder(path)
    for text in [t or "" for _, t in ROWS] + ["<|endoftext|> a\x1fb  c\n\n", "don't 12½ 日本"]:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    coded = by_id(encode_documents(docs, path))
    assert all(coded[i]["decoded"] == (t or "") for i, t in ROWS)


def test_packing_has_no_gaps(docs, empty):
    pieces = cut_documents(docs, vocabulary("word_bpe_49k.json"), longest=64).drop("ids")
    rows = pack(pieces, Capacity(64, 64, 64 ** 2)).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 64
    assert pack(cut_documents(empty, vocabulary("word_bpe_49k.json")).drop("ids")).count() == 0
    sequence, _ = best_fit(np.array([5, 5, 5, 5]), Capacity(100, 2, 10_000), by="dot")
    assert np.bincount(sequence).tolist() == [2, 2]


def test_word_count_scores(docs):
    scores = by_id(score_texts(docs, docs, vocabulary("word_bpe_49k.json"), frequent=3))
    words = [w for _, t in ROWS for w in (t or "").encode().lower().split()]
    total, distinct = len(words) + len(ROWS), len(set(words)) + 1
    expected = np.log10([words.count(b"one") + 1, words.count(b"two.") + 1, len(ROWS) + 1]).sum()
    assert scores[3]["base_score"] == pytest.approx(expected - 3 * np.log10(total + distinct + 1))
    assert (scores[1]["n_tokens"], scores[1]["n_known"], scores[1]["train_tokens"]) == (1, 1, total)


def test_training_on_a_part_of_the_texts_encodes_them_once(spark, docs):
    path, part = vocabulary("word_bpe_49k.json"), docs["doc_id"] < 8
    encoded = by_id(score_texts(docs, part, path, frequent=3))
    apart = by_id(score_texts(docs, docs.where(part), path, frequent=3))
    for i, row in apart.items():
        assert [encoded[i][c] for c in ("n_tokens", "n_known", "train_tokens")] == [row[c] for c in ("n_tokens", "n_known", "train_tokens")]
        assert encoded[i]["base_score"] == pytest.approx(row["base_score"])
        assert encoded[i]["score"] == pytest.approx(row["score"], rel=0.05)


def test_encoded_words_have_the_ids_of_whole_texts():
    path = vocabulary("word_bpe_49k.json")
    texts = ["", " One two.\n", "  ", PROSE, "É é \x02a don't ONE\t<s> 12ab", "x" * 300]  # made up
    n_tokens, n_known, logs, rare, ids = encode_words(pa.array(texts, pa.string()), {b"one": 2.0}, encoder(path))
    tokenizer = Tokenizer.from_file(path)
    assert [x.tolist() for x in arrays_of(ids, encoder(path).size)] == [
        [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert n_tokens.to_pylist() == [len(t.encode().split()) + 1 for t in texts]
    assert (n_known.to_pylist(), logs.to_pylist()) == ([0, 1, 0, 0, 1, 0], [0, 2, 0, 0, 2, 0])
    assert rare.to_pylist()[:3] == [[], ["two."], []] and rare.to_pylist()[4] == ["É", "é", "\x02a", "don't", "<s>", "12ab"]


def test_matrix_products_start_no_threads(monkeypatch):
    sizes, product = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b, **kept: sizes.append(a.shape[-2] * b.size) or product(a, b, **kept))
    places, matrix = np.random.default_rng(1).normal(size=(150, 31, 16)).astype("float32"), np.ones((16, 64), "float32")
    assert times(places, matrix) == pytest.approx(places @ matrix, abs=1e-4)
    assert sizes and max(sizes) <= 2 ** 17  # numpy's library uses threads from 2 ** 18 multiplications on


def test_attention_model_equals_a_plain_version_and_follows_its_gradient():
    model = untrained(np.arange(1.0, 41), units=24, groups=8, own=4)
    ids = np.random.default_rng(3).integers(0, 40, (5, WINDOW))  # made up
    previous = np.concatenate([np.full((5, 1), 40), ids[:, :-1]], axis=1)

    def plain(w: dict) -> np.ndarray:
        x = w["unit"][model.unit[previous]] + w["place"]
        q, k, v = np.split(x @ w["look"], 3, axis=2)
        attention = np.exp(q @ k.transpose(0, 2, 1)) * CAUSAL
        state = np.tanh(x + attention / attention.sum(axis=2, keepdims=True) @ v @ w["mix"])
        scores = state @ w["out"] + w["bias"]
        return np.take_along_axis(scores, model.group[ids][:, :, None], 2)[:, :, 0] - np.log(np.exp(scores).sum(axis=2))

    before = {k: v.astype(float) for k, v in model.weights.items()}
    assert model.score(list(ids)) == pytest.approx((plain(before) + model.within[ids]).sum(axis=1) / np.log(10), rel=1e-5)
    assert learn(model, [np.stack([ids, previous])], 0.01) == 5
    checked = Counter()
    for name, weights in before.items():
        for at in np.random.default_rng(5).integers(0, weights.size, 40):
            step = np.zeros(weights.size)
            step[at] = 1e-5
            up, down = (plain(before | {name: weights + sign * step.reshape(weights.shape)}).mean() for sign in (1, -1))
            if abs(slope := (up - down) / 2e-5) > 1e-5:
                assert model.weights[name].flat[at] - weights.flat[at] == pytest.approx(0.01 * np.sign(slope), rel=0.01)
                checked[name] += 1
    assert min(checked[name] for name in before) >= 10


def test_counting_ids_of_words_leaves_no_cache():
    path = vocabulary("word_bpe_49k.json")
    words = pd.DataFrame({"word": [f"word{k}x" for k in range(500)], "n": 2})
    counted, = ids_of_words(iter([words]), path)
    ids = Tokenizer.from_file(path).encode(" ".join(words["word"]), add_special_tokens=False).ids
    assert dict(zip(counted["id"], counted["n"])) == {i: 2 * n for i, n in Counter(ids).items()}
    assert len(encoder(path)) == encoder(path).part.cache_info().currsize == 0


def test_languages():
    counts = pd.DataFrame([("en", "the", 9), ("en", "house", 3), ("de", "das", 9), ("de", "haus", 3)], columns=["lang", "word", "n"])
    model = language_id.fit(counts, ["the", "hou", "se", "das", "haus", "h", "a", "s"])
    chances = list(language_id.WordScores(model).score(["The house", "das Haus", "123", ""]))
    assert [model.languages[int(np.argmax(c))] for c in chances[:2]] == ["en", "de"]
    assert chances[2] is None and chances[3] is None
    # All segmentations of a word, added up by hand.
    p = dict(zip(model.pieces, model.chance[:, 0]))
    assert np.exp(model.log_chance(["has"])[0, 0]) == pytest.approx(p["h"] * p["a"] * p["s"])


def test_toxicity_separates_held_out_texts():
    texts = [f"calm words number{i} here" for i in range(40)] + [f"you nasty{i % 3} fool number{i}" for i in range(40)]
    model = toxicity.fit(texts, np.repeat([0, 1], 40))
    reach = model.reach(["more calm words", "what a nasty9 fool", ""])
    assert reach[1, 0] > 0.5 > reach[0, 0] and (reach[:, 0] >= reach[:, 1]).all()
    assert toxicity.fit([], np.array([])).reach(["x"])[0, 0] < 0.01


def test_toxicity_fit_keeps_features_as_plain_numbers():
    # Made-up words; each text has 2,000 of them, and most texts share them.
    texts = [" ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}abc" for k in range(i, i + 2000))
             for i in range(100)]
    features = sum(len(toxicity.features(w)) for text in texts for w in toxicity.distinct_words(text))
    tracemalloc.start()
    try:
        toxicity.fit(texts, np.arange(100) % 2, rounds=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 25 * features


def test_page_text(spark):
    page = "<nav>menu</nav><article><h1>A &amp; b</h1><div>Join our list</div><p>Text {}<br>goes on<p>End</article><footer>f"
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(6)] + [(9, None, None)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "A & b\nText 2 goes on\nEnd" and found[9] == ""
    assert main_text("<p>only", set()) == "only"


def page_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, "https://a.example/x", page) for i, page in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_template_on_a_small_share_of_a_large_host(spark):
    block = "<div>Our offices are closed</div>"
    pages = [f"<article><h1>Page {i}</h1>{block if i < 6 else ''}<ul><li>Yes</li><li>{i}</li></ul></article>" for i in range(200)]
    assert page_texts(spark, pages) == [f"Page {i}\nYes\n{i}" for i in range(200)]


def test_copies_of_a_page_keep_their_text(spark):
    copy = "<script>track({})</script><article><h1>Title</h1><div class='entry'><p>Its own text</p></div></article>"
    assert page_texts(spark, [copy.format(i) for i in range(8)]) == ["Title\nIts own text"] * 8


@pytest.mark.parametrize("page", [
    "<div class='page has-sidebar'>{}<div class='sidebar'>Links</div></div>",
    "<body><form action='x'><div id='logo'>{}</div><footer>Terms</footer></form>",
    "<form><main>{}</main></form>",
    "<main><div class='with-nav'>{}<nav>Menu</nav></div></main>",
])
def test_wrappers_that_look_like_asides_keep_the_article(page):
    for article in ("<article><h1>Title</h1><p>Text</p></article>", "<h1>Title</h1><p>Text</p>", "<article><h2>Title</h2>Text</article>"):
        assert main_text(page.format(article), set()).split() == ["Title", "Text"]


def test_other_articles_stay_out():
    other = "<aside><article>Teaser</article></aside><div class='related'><article><h2>More</h2></article></div>"
    assert main_text(f"<h1>Title</h1><p>Text</p>{other}", set()) == "Title\nText"
    assert main_text(f"<article><h1>Title</h1>Text{other}</article>{other}", set()) == "Title\nText"


def test_repeated_tables_of_articles_stay(spark):
    table = "<table><tr><td>Flour</td><td>500 g</td></tr></table>"
    pages = [f"<article><h1>Bread {i}</h1>{table}<div>Rate this recipe</div></article>" for i in range(7)]
    assert page_texts(spark, pages) == [f"Bread {i}\nFlour\n500 g" for i in range(7)]


def test_unnamed_frame_around_pages_without_an_article(spark):
    pages = [f"<div>Acme Ltd, since 1990</div><div><p>Story {i}</p></div><div>Call us <p>now</p></div>" for i in range(6)]
    assert page_texts(spark, pages) == [f"Story {i}" for i in range(6)]
    assert page_texts(spark, pages[:4])[0] == "Acme Ltd, since 1990\nStory 0\nCall us\nnow"


def test_names_with_other_words_stay():
    kept = "<h2 class='notice-period'>A</h2><div class='search-results'>B</div><p id='social-history'>C</p><table class='menu'><td>D</table>"
    gone = "<div class='ad-banner-2'>x</div><p class='cookie_notice'>x</p><div class='share'>x</div><div class='post-comments'>x</div>"
    assert main_text(f"<article><h1>T</h1>{kept}{gone}</article>", set()) == "T\nA\nB\nC\nD"


def test_quotes_in_broken_tags():
    assert main_text("<p data-x=don't>One<p>Two<p title='a > b'>Three", set()) == "One\nTwo\nThree"
    started = time.process_time()
    assert main_text("<p class=\"x>word " * 20_000, set()).count("word")
    assert time.process_time() - started < 20  # quadratic time would take minutes


def test_pages_in_an_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0


def test_licences_that_share_wording(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "",
        "Subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2", "The Mozilla Public License Version 1.1": "",
        "under the GNU Affero General Public License, version 3": "agpl-3", "under the Affero General Public License, version 1": "",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2"}
    found = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[k]["labels"] for k in range(len(texts))] == list(texts.values())


def test_number_signs_are_no_letters():
    assert language_id.LETTERS.findall("½ ² ① Ⅳ 3 _ é") == ["é"]


def test_small_shares_keep_some_rows(spark):
    ids = spark.range(20_000)
    assert ids.where(in_sample("id", 1.0)).count() == ids.where(in_sample("id", 7.0)).count() == 20_000
    assert 120 < ids.where(in_sample("id", 0.01)).count() < 280
    limit = in_sample("id", 1e-12)._jc.toString()  # billions of rows can't be made here, so the limit itself is read
    assert int(limit.rstrip(")").split()[-1]) > 10 ** 6


def test_usual_gpl_notices(spark):
    published = "under the terms of the GNU {}General Public License as published by the Free Software Foundation{} of the License"
    texts = {published.format("", ", either version 3"): "gpl-3", published.format("", "; either version 2"): "gpl-2",
             published.format("", "; version 2"): "gpl-2", "GNU General Public License v3.0": "gpl-3",
             "GNU General Public License v2": "gpl-2", "GNU General Public License, version 2": "gpl-2",
             "Version 3 of the GNU General Public License": "gpl-3", "the GNU GPLv3 or later": "gpl-3",
             "SPDX-License-Identifier: GPL-2.0-only": "gpl-2", "GNU GPL, version 3": "gpl-3",
             published.format("Lesser ", ", either version 3"): "lgpl", "LGPL-3.0 and General Public License": ""}
    found = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(len(texts))] == list(texts.values())
    assert all(r["n_base"] == 0 for r in found.values())


def test_attention_model_learns_from_all_documents(spark):
    texts = ["river stone meadow"] * 300 + ["window garden letter", "meadow stone river"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = by_id(score_texts(docs, docs.where("doc_id < 300"), vocabulary("word_bpe_49k.json"), sample=0))
    assert scores[0]["score"] > scores[300]["score"] + 6
    assert scores[0]["score"] > scores[301]["score"]
