"""Clusters against a plain k-means in Python integers, on invented vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from salestar.llm.centroids import CellBounds, cluster_vectors, clustered_embeddings, scaled_vectors


def plain_clusters(vectors, centroids, rounds=10):
    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for x in vectors:
            members[nearest(x)[1]].append(x)
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    return [nearest(x) for x in vectors], centroids


def invented(rng, size, spread):
    middles = [[rng.randint(-900, 900) for _ in range(6)] for _ in range(5)]
    vectors = [[v + rng.randint(-spread, spread) for v in rng.choice(middles)] for _ in range(size)]
    return vectors + vectors[:40] + [[0] * 6] * 60


@pytest.mark.parametrize("spread", [3, 200, 3000])
def test_equals_plain_clustering(spark, spread):
    rng = random.Random(spread)
    vectors = invented(rng, 300, spread)
    starts = [*rng.sample(vectors, 4), vectors[0], vectors[0], [10**7] * 6]  # a tie and a centroid that stays empty
    want, centroids = plain_clusters(vectors, starts)
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id bigint, x array<int>, cluster string")
    found, middles = cluster_vectors(table, starts)
    assert sorted(map(tuple, found.collect())) == [(i, c, d) for i, (d, c) in enumerate(want)]
    assert [r["centroid"] for r in middles.orderBy("cluster").collect()] == centroids


def test_bounds_name_the_nearest_or_none():
    rng = np.random.default_rng(5)
    x, centroids = rng.integers(-1000, 1000, (2000, 8)), rng.integers(-1000, 1000, (5, 8))
    least, width = x.min(axis=0), np.ptp(x, axis=0) // 256 + 1
    found = CellBounds(centroids, least, width).nearest((x - least) // width)
    nearest = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((found == nearest) | (found < 0)).all()
    assert (found >= 0).mean() > 0.9


def test_which_vectors_count(spark):
    rows = [
        (1, [0.5, -0.0001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [1.0, math.nan]), (6, [math.inf, 1.0]),
        (None, [1.0, 2.0]), (1, [0.5, -0.0001]), (7, [-math.inf, 0.0]), (8, []),
    ]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = scaled_vectors(table, 2).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, [512, -1]), (1, [512, -1]), (None, [1024, 2048])], key=str)


def test_table_of_embeddings(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: [math.floor(1024 * x) for x in r["embedding"]] for r in rows}
    starts = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    want, centroids = plain_clusters(list(vectors.values()), [vectors[i] for i in starts])
    sums = [sum(d for d, c in want if c == i) for i in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = {(i, c, d, sums[c], sum(sums), digests[c]) for i, (d, c) in zip(vectors, want)}
    assert set(map(tuple, clustered_embeddings(spark, folder).collect())) == expected
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert clustered_embeddings(spark, str(tmp_path)).collect() == []
