"""The audit of sources against a plain count in Python, on invented rows and on a table of documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from salestar.llm import source_divergence
from salestar.llm.source_divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def audited(rows, least=10, top=10):
    """The same result by counting one text after the other."""
    texts, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [t.translate(CAPITALS) for t in TERM.findall(text or "")]
        texts[lang or ""].update(set(found))
        used[lang or "", source or ""].update(found)
    result = set()
    for lang in texts:
        kept = sorted((t for t, n in texts[lang].items() if n >= least), key=str.encode)
        groups = {s: [c[t] for t in kept] for (g, s), c in used.items() if g == lang}

        def shares(counts):
            return [1 + 10**9 * (c + 2) // (sum(counts) + 2 * len(kept)) for c in counts]

        own = {s: shares(c) for s, c in groups.items()}
        whole = shares([sum(c) for c in zip(*groups.values())])
        for source, p in own.items():
            pairs = [(o, sum((a - b) ** 2 // (a + b) for a, b in zip(p, q))) for o, q in own.items() if o != source]
            terms = [(t, (a - b) ** 2 // (a + b)) for t, a, b, n in zip(kept, p, whole, groups[source]) if n and a > b]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)}
    return result


def rows_of(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, count int, term string")
    found = [tuple(r) for r in audit_sources(table, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def invented(seed=1, size=150):
    rng = random.Random(seed)
    words = ["The", "the", "straße", "ÉTÉ", "été", "x" * 40, "x" * 39 + "y", "漢字", "don't", "a1b", "z", "[", "tie", "eit"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", None, ""]), rng.choice("abc")) for _ in range(size)]
    return rows + rows[:20] + [(None, "en", None), ("", "xx", "a"), ("rare words", "xx", "b"), ("long " * 30_000, "en", "a")]


def test_equals_a_plain_count(spark):
    rows = invented()
    assert rows_of(spark, rows) == audited(rows)


def test_many_shards_and_rounds_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", 3)
    monkeypatch.setattr(source_divergence, "ROUND_TERMS", 5)
    rows = invented(2)
    assert rows_of(spark, rows, min_documents=2, top=3) == audited(rows, 2, 3)


@pytest.mark.parametrize("rows", [[], [("few words", "en", "a"), ("other", "en", "b")]])
def test_nothing_in_common(spark, rows):
    assert rows_of(spark, rows) == audited(rows)


def test_table_of_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [tuple(r) for r in table.select("text", "lang", "source").collect()]
    assert {tuple(r) for r in audit_sources(table).collect()} == audited(rows)
