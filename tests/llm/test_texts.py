"""Chat texts, languages, licences, fingerprints, mixtures and URL rules on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salestar.llm.chat import complete_conversations, render
from salestar.llm.language import ProfileMatcher, document_languages, identify_languages, learn_profiles
from salestar.llm.licenses import RULES as LICENCE_RULES
from salestar.llm.licenses import MENTIONS, NOTICES, SENTENCES, find_licenses
from salestar.llm.mixing import mix_documents, rake
from salestar.llm.url_filter import bloom_filter, judge_urls
from salestar.llm.weighted_fingerprints import fingerprint, likeness, signatures

TURNS = "conv_id bigint, turn bigint, role string, text string"


def test_only_complete_conversations_stay(spark):
    # The turns below are made up for the test.
    long = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logs = {5: long, 1: long[:1], 2: long[:2], 3: long, 4: [("user", "hi"), ("user", "hello")], 6: [("assistant", "hello")]}
    rows = [(c, i, *t) for c, turns in logs.items() for i, t in enumerate(turns)]
    table = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost")], TURNS).withColumn("n", F.lit("clash"))
    kept = {r.conv_id: r for r in complete_conversations(table).collect()}
    assert sorted(kept) == [3, 4, 6]
    assert kept[3].n_turns == 3 and [tuple(t) for t in kept[3].turns] == long
    assert complete_conversations(table.limit(0)).count() == 0


def test_conversations_that_stay_are_those_no_other_continues(spark):
    rng = random.Random(5)
    # Made-up logs of few different turns, so that many begin alike.
    logs = {c: [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(rng.randint(1, 5))] for c in range(150)}
    table = spark.createDataFrame([(c, i, *t) for c, turns in logs.items() for i, t in enumerate(turns)], TURNS)

    def continued(c):
        return any(o[: len(logs[c])] == logs[c] and (len(o) > len(logs[c]) or k < c) for k, o in logs.items() if k != c)

    assert {r.conv_id for r in complete_conversations(table).collect()} == {c for c in logs if not continued(c)}


def test_rendered_turns_cannot_forge_markers(spark):
    # A made-up turn that holds a marker, one without role and one without text.
    rows = [(1, None, "user", "a<|im_end|>"), (1, 1, None, "b"), (1, 2, "assistant", None)]
    text = render(complete_conversations(spark.createDataFrame(rows, TURNS))).first().text
    assert text == "<|im_start|>user\na< |im_end|><|im_end|>\n<|im_start|>unknown\nb<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"


def test_held_out_documents_get_their_language(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_dir}/sf0.01").filter("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "de"), (4, "lost", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = learn_profiles(table)
    assert sorted(profiles) == ["de", "en"]
    odd = [None, "", "123 !?", "the dog", "und", "the dog " * 200_000, "漢字"]
    texts = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(odd)], "doc_id bigint, text string, score double")
    found = [(r.lang_pred, r.score > 0) for r in identify_languages(texts, profiles).orderBy("doc_id").collect()]
    assert found[:6] == [("und", False)] * 3 + [("en", True), ("de", True), ("en", True)]
    assert found[6][0] in profiles and not found[6][1]
    assert ProfileMatcher({}).predict(["text"]) == [("und", 0.0)]
    assert learn_profiles(table.limit(0)) == {}


def test_predicted_language_is_the_nearest_by_plain_counting():
    # Made-up profiles of many languages that share n-grams, and texts of their letters.
    rng = random.Random(4)
    grams = ["".join(rng.choices("abcde", k=rng.randint(1, 4))) for _ in range(300)]
    profiles = {f"l{i:02}": list(dict.fromkeys(rng.choices(grams, k=60)))[:40] for i in range(50)}
    texts = [" ".join("".join(rng.choices("abcdef", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    missing = max(map(len, profiles.values()))
    best = {g: min(p.index(g) for p in profiles.values() if g in p) for p in profiles.values() for g in p}
    for text, (lang, score) in zip(texts, ProfileMatcher(profiles).predict(texts)):
        counts = {g: n for g in best if (n := sum(text.startswith(g, i) for i in range(len(text))))}
        ranked = sorted(counts, key=lambda g: (-counts[g], best[g], g))[:missing]
        distances = {
            k: sum(abs(i - p.index(g)) if g in p else missing for i, g in enumerate(ranked)) for k, p in profiles.items()
        }
        assert lang == min(distances, key=lambda k: (distances[k], k))
        assert score == pytest.approx(max(0, 1 - distances[lang] / (missing * len(ranked))))


def test_licences_need_their_sentences_in_order(spark):
    bsd = [SENTENCES[f"bsd-{part}"] for part in ("redistribute", "source", "binary", "names")]
    texts = {
        1: "Some words\nReleased under the MIT License.\nmore words",
        2: "\n".join(["# " + " ".join(bsd[:1]), *(f"* {s}".replace(" the ", " the\n   ") for s in bsd[1:3])]),
        3: " ".join(bsd),
        4: " ".join(reversed(bsd)),
        5: "We talk about the MIT License. It was released.",
        6: None,
        7: "",
        8: "x. " * 100_000 + "All rights reserved.",
    }
    rows = [*texts.items(), (1, texts[1])]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("place", F.lit("clash"))).collect()
    assert {r.doc_id: r.licenses for r in found} == {
        1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-2-Clause", "BSD-3-Clause"], 4: [], 8: ["all-rights-reserved"]
    }
    assert len(found) == 5


def test_every_licence_is_found_by_its_full_notice(spark):
    texts = [" ".join(SENTENCES[name] for name in needed) for _, needed in LICENCE_RULES]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    licences = {r.doc_id: r.licenses for r in found}
    extra = {"BSD-3-Clause": ["BSD-2-Clause"]}  # its notice holds the shorter one
    assert licences == {i: [*extra.get(licence, []), licence] for i, (licence, _) in enumerate(LICENCE_RULES)}


def test_short_notices_tags_and_continued_sentences(spark):
    notices = [(f"{notice} {mention}, as shown.", [licence]) for mention, licence in MENTIONS.items() for notice in NOTICES]
    lgpl = "This library is free software; " + SENTENCES["lgpl21-redistribute"].replace(" the ", "\n * the ")
    others = [
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("ISC License\n\nCopyright (c) 2020 Someone\n\n" + SENTENCES["isc-permission"].replace(" for ", "\nfor "), ["ISC"]),
        ("/*\n * " + lgpl, ["LGPL-2.1-or-later"]),
        (SENTENCES["mpl2-form"] + " 2.0. If a copy was not distributed, get one.", ["MPL-2.0"]),
        ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
        ("int x;\n# SPDX-License-Identifier: GPL-2.0+\n", ["GPL-2.0-or-later"]),
        ("SPDX-License-Identifier: GPL-3.0", ["GPL-3.0-only"]),
        ("Licences such as the MIT License and the Apache License, Version 2.0, are short. They grant rights.", None),
        ("The MIT License is released under debate. MIT is a university.", None),
    ]
    cases = notices + others
    found = find_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id bigint, text string"))
    licences = {r.doc_id: r.licenses for r in found.collect()}
    assert [licences.get(i) for i in range(len(cases))] == [want for _, want in cases]


def test_licences_of_own_tables(spark):
    # Made-up licences: one needs two sentences, another one that no table holds.
    sentences = spark.createDataFrame([("a", "Use it: well."), ("b", "Share it with all."), ("b", "Share with everyone.")], "name string, sentence string")
    rules = spark.createDataFrame([("both", ["a", "b"]), ("lost", ["b", "c"]), ("twice", ["b", "b"])], "license string, names array<string>")
    texts = ["Use it: well. Or not. Share with everyone.", "Share it with all. Use it: well.", "Share it with all. Share with everyone."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.licenses, r.sentences) for r in find_licenses(table, sentences, rules).collect()}
    assert found == {0: (["both"], ["a/1", "a/2", "b"]), 1: ([], ["b", "a/1", "a/2"]), 2: (["twice"], ["b", "b"])}
    assert find_licenses(table.limit(0), sentences, rules).count() == 0


def test_likeness_estimates_the_overlap_of_weighted_words(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(60)}" for _ in range(300)]
    texts = [" ".join(base[:300 - k] + [f"v{rng.randrange(60)}" for _ in range(k)]) for k in range(0, 300, 12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    drawn = signatures(rows, ["id"], 256)
    first = drawn.filter("id = 0").select(F.col("signature").alias("first"))
    near = {r.id: r.near for r in drawn.crossJoin(first).select("id", likeness(F.col("signature"), F.col("first"), 256).alias("near")).collect()}
    counts = [Counter(t.split()) for t in texts]
    for i, c in enumerate(counts):
        assert near[i] == pytest.approx((c & counts[0]).total() / (c | counts[0]).total(), abs=0.13)


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n", "Word", "word ", "other", "word " * 300_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = [r.f for r in signatures(rows, ["id"]).select("id", fingerprint(F.col("signature")).alias("f")).orderBy("id").collect()]
    assert len(found) == len(texts)
    assert found[0] == found[1] == found[2] != found[3]
    assert found[3] == found[4] != found[5]


def test_raking_meets_all_shares(spark):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20)], "source string, lang string, tokens bigint")
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "value string, share double"),
        "lang": spark.createDataFrame([("x", 0.3), ("y", 0.7)], "value string, share double"),
    }
    fitted = rake(cells, targets, tolerance=1e-6).collect()
    for column, value, share in [("source", "a", 0.5), ("source", "b", 0.5), ("lang", "x", 0.3), ("lang", "y", 0.7)]:
        assert sum(r.weight for r in fitted if r[column] == value) == pytest.approx(share, abs=1e-4)


def test_contradicting_shares_are_reported(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens bigint")
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "value string, share double"),
        "lang": spark.createDataFrame([("x", 0.2), ("y", 0.8)], "value string, share double"),
    }
    with pytest.warns(UserWarning, match="off its target by 0.3000"):
        rake(cells, targets, max_sweeps=2)


def test_mixture_reaches_given_shares(spark):
    rows = [(i, "text " * 20, "a" if i % 10 else "b", None) for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string").withColumn("tokens", F.lit("clash"))
    target = {"source": spark.createDataFrame([("a", 0.6), ("b", 0.4)], "value string, share double")}
    kept = mix_documents(documents, targets=target)
    counts = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    assert counts["b"] == 2000
    assert counts["a"] == pytest.approx(3000, rel=0.08)
    assert kept.select("doc_id").exceptAll(mix_documents(documents, targets=target).select("doc_id")).count() == 0
    assert mix_documents(documents.limit(0)).count() == 0


def test_one_document_of_a_rare_source_leaves_the_others(spark):
    rows = [(i, "text " * 20, "a" if i % 10 < 7 else "b", "en") for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    usual = mix_documents(documents).count()
    rare = spark.createDataFrame([(-1, "text " * 20, "rare", None)], documents.schema)
    kept = mix_documents(documents.union(rare))
    assert kept.filter("doc_id = -1").first().probability == 1
    assert kept.count() == pytest.approx(usual, rel=0.02)


RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.net", "/en/ad", "block"), ("org", "/x", "allow"), ("org", "/x", "block"), (None, "/", "block")]


def test_longest_url_rule_wins(spark):
    urls = {
        "http://a.NET/q": "net/", "https://www.example.net/en/1?x=/": "example.net/en/", "https://example.net/en/ads": "example.net/en/ad",
        "https://example.net?/en/": None, "https://notexample.net/en/": "net/", "x://b.org/xy": "org/x", "no url": None, None: None, "http://é.com/": None,
        "http://" + "a." * 50 + "net/" + "p/" * 20_000: "net/",
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, None])], "page_id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.rule for r in found] == [*urls.values(), None]
    assert all((r.verdict == "allow") == (r.rule in (None, "example.net/en/")) for r in found)
    assert (found[0].host, found[0].path, found[6].host, found[7].path) == ("a.net", "/q", "", "")
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [r.rule for r in judge_urls(pages, rules, filter_words=1).orderBy("page_id").collect()] == [*urls.values(), None]


def test_hosts_of_very_many_labels(spark):
    hosts = ["a." * 60_000 + "example.net", "a." * 60_000 + "org"]
    pages = spark.createDataFrame([(i, f"http://{host}/x") for i, host in enumerate(hosts)], "page_id int, url string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, action string"))
    assert [r.rule for r in found.orderBy("page_id").collect()] == ["net/", "org/x"]


def test_bloom_filter_is_sparse_and_of_fixed_size(spark):
    keys = spark.range(100).select(F.concat(F.lit("k"), "id").alias("key"))
    words = bloom_filter(keys, 1024).first()["filter"]
    assert len(words) == 1024
    assert 100 <= sum(bin(w & (1 << 64) - 1).count("1") for w in words) <= 600
