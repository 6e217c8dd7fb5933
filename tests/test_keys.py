"""Dense keys are exactly 1..n in the given order."""

from __future__ import annotations

import random

from salestar.operators.keys import assign_dense_keys


def test_dense_keys_follow_order(spark):
    rng = random.Random(3)
    stamps = rng.sample(range(1_000_000), 5000)
    rows = [(s // 1000, f"file-{s % 7}", s, f"v{s}") for s in stamps]
    df = spark.createDataFrame(rows, "day long, file string, line long, value string").repartition(7)
    keyed = assign_dense_keys(df, ["day", "file", "line"], "k", start=11).collect()
    expected = sorted(rows)
    got = sorted(keyed, key=lambda r: r["k"])
    assert [r["k"] for r in got] == list(range(11, 11 + len(rows)))
    assert [(r["day"], r["file"], r["line"], r["value"]) for r in got] == expected
