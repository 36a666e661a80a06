import math
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import contamination, languages, mixing, toxicity, vectors
from quayside.llm.contamination import benchmark_hits
from quayside.llm.licences import licence_notices
from quayside.llm.mixing import highest_quotients, mix_sources, mixed_texts
from quayside.llm.pages import extract_main_text, fit_pages, main_texts, marginals
from quayside.llm.labelled_pages import labelled_pages
from quayside.llm.toxicity import block_index, fit_toxicity, nearest, score_toxicity, vector
from quayside.llm.vectors import similar_vectors


@pytest.mark.parametrize("automaton_bytes", [1 << 22, 300])
def test_benchmark_words_match_a_search_of_all_windows(spark, documents, nothing, monkeypatch, automaton_bytes):
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", automaton_bytes)
    items = [(1, "W205é, w206é w207é w208é w209é w210é w211é w212é w213é w214é w215é"), (2, "one"), (3, ""), (4, None), (None, "no id"), (2, "one")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in benchmark_hits(documents, benchmark, carry=True).collect():
        text, hit, found = row["document"]["text"], set(), set()
        words = split(text)
        for item, passage in items:
            wanted = split(passage)
            for part in {tuple(wanted[i:i + 10]) for i in range(max(len(wanted) - 10, 0) + 1) if wanted}:
                for i in range(len(words)):
                    if tuple(words[i:i + len(part)]) == part:
                        hit |= set(range(i, i + len(part)))
                        found |= {str(item)} if item is not None else set()
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))
        assert sum(len(split(text[s["start"]:s["end"]])) for s in row["spans"]) == len(hit)
    assert benchmark_hits(nothing, benchmark).count() == 0


def test_quotients_give_seats_one_by_one():
    votes = np.array([53.0, 24.0, 23.0, 0.0, 23.0])
    for seats in (0, 1, 7, 50):
        held = np.zeros(5, int)
        for _ in range(seats):
            held[np.argmax(votes / (2 * held + 1))] += 1
        assert highest_quotients(votes, seats).tolist() == held.tolist()


def test_mix_meets_its_targets(documents, nothing):
    rows = mix_sources(documents).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    sources = {r["source"] for r in rows}
    for source in sources:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 16
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    texts = mixed_texts(documents).collect()
    assert sum(r["n_words"] for r in texts) == sum(r["taken"] for r in rows)
    assert all(len(r["text"].split()) == r["n_words"] for r in texts)
    assert mix_sources(nothing).count() == 0


def test_thinly_spread_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 40)
    rows = [(i, "word", "thin") for i in range(100)] + [(i, "some more words " * 10, f"s{i % 9}") for i in range(100, 200)]
    taken = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert len(taken) == 10 and all(abs(r["taken"] - r["target"]) <= 8 for r in taken)


def test_toxic_words_are_learned(spark, documents, nothing):
    # Made-up texts: "vile" and "foul" stand for insults.
    rows = [(i, f"a calm note {i % 7} " + ("you vile foul thing" if i % 4 == 0 else "with kind words"), int(i % 4 == 0)) for i in range(300)]
    train = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "label"))
    test = spark.createDataFrame([(1, "Vile!"), (2, "kind words"), (3, None), (4, "")], "doc_id bigint, text string")
    assert [r["predicted"] for r in score_toxicity(test, model).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    empty = fit_toxicity(nothing, train.select("doc_id", "label").where("false"))
    assert {r["score"] for r in score_toxicity(documents, empty).collect()} == {0.0}


def test_neighbours_match_cosines_of_all_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_BLOCK", 4)
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in random.zipf(1.4, random.integers(1, 60)) if n < 500) for _ in range(120)] + ["w1 w2", "w1 w2", "", None]
    rows = [(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)]
    train = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    examples = fit_toxicity(train, train).examples
    index = block_index(examples)
    counts = [Counter((t or "").split()) for t in texts]
    rarity = {w: math.log(1 + len(texts) / sum(w in c for c in counts)) for c in counts for w in c}
    assert {w.decode() for w in examples.terms} == set(rarity)

    def weights(bag):
        found = {w: (1 + math.log(n)) * rarity[w] * link[w] for w, n in bag.items()}
        length = math.sqrt(sum(v * v for v in found.values()))
        return {w: v / length for w, v in found.items()}

    link = {w.decode(): examples.scale[k] / rarity[w.decode()] for w, k in examples.terms.items()}
    assert min(link.values()) >= 1 - 1e-9
    vectors = [weights(c) for c in counts]
    for own, text in enumerate(texts[:122]):
        cosines = {i: sum(v * other.get(w, 0) for w, v in vectors[own].items()) for i, other in enumerate(vectors) if i != own}
        found, cosine = nearest(index, *vector(text, examples.terms, examples.scale), 7, own)
        assert cosine == pytest.approx(sorted((c for c in cosines.values() if c > 0), reverse=True)[:7], abs=1e-5)
        assert [cosines[i] for i in index.doc_id[found]] == pytest.approx(cosine, abs=1e-5)


def test_scores_leave_a_task_in_pieces(spark, monkeypatch):
    """A batch of many texts is not held a second time as one large result, and its texts go in once."""
    monkeypatch.setattr(toxicity, "PIECE", 3)
    documents = spark.createDataFrame([(i, f"word{i % 4} text") for i in range(10)], "doc_id bigint, text string")
    model = toxicity.fit_toxicity(documents, documents.selectExpr("doc_id", "int(doc_id % 4 = 0) as label"))
    batch = documents.selectExpr("doc_id", "struct(doc_id, text) as document").toArrow().combine_chunks().to_batches()[0]
    pieces = list(toxicity._score(SimpleNamespace(value=toxicity._lookup(model)))(iter([batch])))
    assert [p.num_rows for p in pieces] == [3, 3, 3, 1]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents, model).collect()}
    assert {i: s for p in pieces for i, s in zip(p["doc_id"].to_pylist(), p["score"].to_pylist(), strict=True)} == scores


def test_rare_insults_count(spark):
    # Made-up texts: "slur0" to "slur49" stand for insults, each in five toxic texts and "once" in a single one.
    def text(i):
        return " ".join(f"n{(i * k) % 97}" for k in range(1, 12)) + (f" slur{i // 8 % 50}" if i % 8 == 0 else "")

    rows = [(i, text(i), int(i % 8 == 0)) for i in range(2000)] + [(2000, "once seen here among others", 1)]
    train = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    scores = {r["doc_id"]: r["predicted"] for r in score_toxicity(train, fit_toxicity(train, train)).collect()}
    assert scores == {i: label for i, _, label in rows}


def test_network_gradients_match_differences():
    random = np.random.default_rng(1)
    network = {k: v.astype(np.float64) for k, v in languages.new_network(3).items()}
    codes, labels = random.integers(0, 256, (6, 5)), np.array([0, 1, 2, 0, 1])

    def loss(changed):
        return -np.log(languages.probabilities(codes, changed)[:, np.arange(5), labels]).mean()

    for name, slope in languages.gradients(codes, labels, network).items():
        place = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        up, down = ({k: v.copy() for k, v in network.items()} for _ in range(2))
        up[name][place] += 0.01
        down[name][place] -= 0.01
        assert slope[place] == pytest.approx((loss(up) - loss(down)) / 0.02, rel=0.02)


def test_languages_of_new_texts(spark, documents):
    random = np.random.default_rng(2)
    kinds = {"aa": ["the", "ing", "wh"], "bb": ["über", "sch", "ei"]}
    rows = [(i, " ".join(random.choice(kinds[k], 30)), k) for i, k in enumerate(["aa", "bb"] * 100)]
    learned = languages.fit_languages(spark.createDataFrame(rows[:150], "doc_id bigint, text string, lang string"))
    test = spark.createDataFrame([*rows[150:], (900, None, "und"), (901, "12 !", "und"), (902, "", "und")], "doc_id bigint, text string, lang string")
    want = {r["doc_id"]: r["lang"] for r in test.collect()}
    assert {r["doc_id"]: r["lang_pred"] for r in languages.label_languages(test, *learned).collect()} == want
    assert {r["lang_pred"] for r in languages.label_languages(documents, [], {}).collect()} == {"und"}


def test_rare_languages_are_learned(spark, monkeypatch):
    random = np.random.default_rng(2)
    kinds = {"aa": ["the", "ing", "wh"], "bb": ["über", "sch", "ei"], "cc": ["ωμέ", "γα", "ξι"]}
    rows = [(i, " ".join(random.choice(kinds[k], 30)), k) for i, k in enumerate(["aa", "bb"] * 200 + ["cc"] * 2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    monkeypatch.setattr(languages, "BATCH", 2)
    names, network = languages.fit_languages(documents, 20)
    assert names == ["aa", "bb", "cc"]
    rare = languages.label_languages(documents.where("lang = 'cc'"), names, network).collect()
    assert [r["lang_pred"] for r in rare] == ["cc", "cc"]


def test_marginals_match_all_labellings():
    parent, own = np.array([-1, 0, 0, 1]), np.array([0.3, -1.0, 0.7, 0.2])
    pair = np.array([[0.5, -0.2], [-0.4, 0.9]])
    weight = {}
    for code in range(16):
        state = [(code >> k) & 1 for k in range(4)]
        weight[code] = np.exp(own @ state + sum(pair[state[p], state[k]] for k, p in enumerate(parent) if p >= 0))
    total = sum(weight.values())
    want = [sum(w for code, w in weight.items() if (code >> k) & 1) / total for k in range(4)]
    assert np.allclose(marginals(parent, own, pair)[0], want)


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><div id="cookie-banner">We use cookies</div>
        <nav><a href="/">Home</a></nav><div class="post-content"><h1>Fish &amp; chips</h1><p>First   one<p>Second <i>o</i>ne &#8211; &pound;5</p>
        <div class="advert">Buy now</div></div><div class="comments"><p>A reader writes</p></div><footer>&copy; us</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id bigint, url string, html string")
    got = [(r["text"], r["n_chars"]) for r in extract_main_text(pages).orderBy("page_id").collect()]
    text = "Fish & chips\nFirst one\nSecond one – £5"
    assert got == [(text, len(text)), ("", 0), ("", 0)]


def test_main_text_of_held_out_layouts():
    model = fit_pages(labelled_pages(300, seed=1))
    pages = [f'<body><div class="menu"><a>M{i}</a></div><article><p>Text {i}</p></article><aside><p>S</p></aside></body>' for i in range(5)]
    assert main_texts(pages, model) == [f"Text {i}" for i in range(5)]


def test_text_deep_inside_silent_elements_stays_out():
    silent = "".join(f"<{tag}><div><b><i>Label</i></b></div></{tag}>" for tag in ("template", "noscript", "button", "object"))
    page = f"<head><title>T</title><body><article><p>Before</p><svg><g><g><text>Label</text></g></g></svg>{silent}<p>After</p></article></body>"
    assert main_texts([page], fit_pages(labelled_pages())) == ["Before\nAfter"]


def test_licence_notices_are_placed(spark, documents, nothing):
    text = "é start. released UNDER the MIT licence License!\nThen: Licensed under CC BY-NC 4.0."
    rows = licence_notices(spark.createDataFrame([(1, text), (2, "under the licence of the day")], "doc_id bigint, text string")).orderBy("start").collect()
    assert [(r["licence"], text[r["start"]:r["end"]]) for r in rows] == [
        ("MIT", "released UNDER the MIT licence License"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]
    assert licence_notices(documents).count() == licence_notices(nothing).count() == 0


def test_related_licences_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
           "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
           "following disclaimer in the documentation and/or other materials provided with the distribution. ")
    neither = ("3. Neither the name of Quay Inc. nor the names of its contributors may be used to endorse or promote products derived from this "
               "software without specific prior written permission. ")
    provided = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
    common = "This work is licensed under a Creative Commons {} International License."
    notices = [
        ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-NC-4.0", common.format("Attribution-NonCommercial 4.0")),
        ("CC-BY-NC-ND-4.0", common.format("Attribution-NonCommercial-NoDerivatives 4.0")), ("CC-BY-4.0", common.format("Attribution 4.0")),
        ("AGPL-3.0-or-later", gnu.format("Affero General", "3")), ("LGPL-2.1-or-later", gnu.format("Lesser General", "2.1")),
        ("GPL-3.0-or-later", gnu.format("General", "3")), ("GPL-2.0-or-later", gnu.format("General", "2")),
        ("GPL-2.0-or-later", "Licensed under the GNU General Public License, version 2 or later."), ("BSD", "Released under the BSD License"),
        ("BSD-2-Clause", bsd + provided), ("BSD-3-Clause", bsd + neither + provided), ("MPL-2.0", "Licensed under the Mozilla Public License 2.0"),
        ("ISC", "Released under the ISC License"),
    ]
    texts = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(notices)], "doc_id bigint, text string")
    assert [(r["doc_id"], r["licence"]) for r in licence_notices(texts).orderBy("doc_id").collect()] == [(i, n) for i, (n, _) in enumerate(notices)]


@pytest.mark.parametrize(("block_rows", "cell_rows"), [(2048, 1024), (16, 20)])
def test_vector_links_match_all_pairs(spark, monkeypatch, block_rows, cell_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    random = np.random.default_rng(4)
    centres = random.standard_normal((12, 8))
    matrix = centres[random.integers(0, 12, 150)] + 0.25 * random.standard_normal((150, 8))
    label = random.integers(0, 2, 150)
    odd = [(200, None, 1), (201, [0.0] * 8, 1), (202, [None, 1.0], 1), (203, [float("nan")] * 8, 1), (204, [float("inf")] * 8, 1),
           (205, matrix[0].tolist(), None), (206, [], 0), (207, [1.0], 0)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(matrix, label, strict=True))]
    got = {r["vec_id"]: tuple(r)[1:] for r in similar_vectors(spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(150, dtype=bool)
    group = np.arange(150)
    for _ in range(150):
        group = np.array([min(group[i], *group[linked[i]]) if linked[i].any() else group[i] for i in range(150)])
    assert all(got[i] == (linked[i].sum(), group[i], group[i] == i) for i in range(150))
    assert all(got[i] == (0, i, True) for i, _, _ in odd)


def test_vectors_without_clusters_move_once_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    moved = spark.sparkContext.accumulator(0)
    join = vectors._join

    def counted(cosine):
        inner = join(cosine)

        def run(key, rows):
            moved.add(rows.num_rows)
            return inner(key, rows)

        return run

    monkeypatch.setattr(vectors, "_join", counted)
    random = np.random.default_rng(6).standard_normal((600, 32))
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*random, random[7] * 2])]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).where("n_links > 0").collect()
    assert sorted(tuple(r) for r in got) == [(7, 1, 7, True), (600, 1, 7, False)]
    assert moved.value == 601
