"""SimHash and vector near-duplicates against brute force, and connected components."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salestar.llm.components import connected_components
from salestar.llm.simhash import _with_close_half, close_links, near_duplicates, one_of_each, text_fingerprint
from salestar.llm.vectors import encode, estimates, marks_of, near_duplicate_vectors, rotations, sign_groups

DOCUMENTS = "doc_id bigint, text string, n int"


def smallest_reachable(nodes, links):
    """Component of each node by repeated relabelling."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    table = spark.createDataFrame([*links, (None, 3), (500, None)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(table).collect()}
    assert found == smallest_reachable({n for a, b in links for n in (a, b)}, links)
    assert connected_components(table.limit(0)).count() == 0


def test_fingerprint_matches_a_bit_by_bit_majority():
    text = "One two  three\tfour two three four One two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert text_fingerprint(text, 3) == signed(expected)
    assert text_fingerprint("Two words", 3) == signed(xxhash.xxh64_intdigest(b"two words", 42))
    assert text_fingerprint(None, 3) == text_fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_what_brute_force_connects(spark, distance):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    prints = sorted(map(signed, values))
    near = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if bin((a ^ b) & (1 << 64) - 1).count("1") <= distance]
    links = close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), distance).collect()
    assert {tuple(sorted(link)) for link in links} <= set(near)
    assert smallest_reachable(prints, links) == smallest_reachable(prints, near)


def test_groups_of_odd_documents(spark):
    rows = [(1, "a b c d", 1), (1, "a b c d", 1), (None, "a b c d", 3), (None, "x y z w", 3), (2, None, 0), (3, "", 0), (2, "q r s t u", 9)]
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumn("fingerprint", F.lit("clash"))
    found = near_duplicates(documents)
    assert found.count() == len(rows)
    by_text = {(r.doc_id, r.fingerprint == "0" * 16): r.component_id for r in found.collect() if r.doc_id}
    assert by_text == {(1, False): 1, (2, True): 2, (3, True): 2, (2, False): 2}
    kept = one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == [(0, "x y z w"), (1, "a b c d"), (2, ""), (2, "q r s t u")]
    assert near_duplicates(documents.limit(0)).count() == 0


def test_very_long_text_keeps_its_small_edit(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(5000)}" for _ in range(150_000)]
    edited = [*words[:-1], "changed"]
    documents = spark.createDataFrame([(7, " ".join(words), 0), (9, " ".join(edited), 0)], DOCUMENTS)
    assert {r.component_id for r in near_duplicates(documents).collect()} == {7}


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(2)
    units = rng.standard_normal((400, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    code, factor, signs = encode(units, rotations(64, 14), 16, 50)
    marks = marks_of(signs)
    about, error = estimates(units @ rotations(64, 1)[0], code, factor)
    off = (about - units @ units.T)[~np.eye(400, dtype=bool)]
    assert abs(off.mean()) < 0.002
    assert (np.abs(about - units @ units.T) <= 4 * error + 1e-9).mean() > 0.999
    assert marks.min() >= 0 and marks.max() < 1 << 16


@pytest.mark.parametrize("label_vectors", [100, 10_000, 1_000_000])
def test_pairs_at_the_threshold_share_a_sign_group(label_vectors):
    rng = np.random.default_rng(4)
    first, other = rng.standard_normal((2, 20_000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.93 * first + np.sqrt(1 - 0.93**2) * other
    bits, groups = sign_groups(label_vectors)
    turns = rotations(64, 1 + -(-groups * bits // 64))
    marks = [np.concatenate([marks_of(encode(part, turns, bits, groups)[2]) for part in np.array_split(v, 20)]) for v in (first, second)]
    assert marks[0].shape == (20_000, groups)
    assert (marks[0] == marks[1]).any(1).mean() > 0.998


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.93, 1.0])
def test_chance_meetings_stay_few_as_labels_grow(threshold):
    shapes = {n: sign_groups(n, threshold) for n in [1, 1000, 10**6, 10**9]}
    assert all(bits >= 1 and groups >= 1 for bits, groups in shapes.values())
    assert all(n / 2**bits <= 2.1 for n, (bits, _) in shapes.items())


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 32))
    near = np.repeat(centres, 20, axis=0) + 0.2 * rng.standard_normal((600, 32))
    large = centres[0] + 0.05 * rng.standard_normal((700, 32))  # more than one piece of a bucket
    vectors = np.concatenate([near, large])
    labels = np.r_[np.arange(600) % 2, np.zeros(700, int)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.triu((units @ units.T >= 0.93) & (labels[:, None] == labels), 1)
    pairs = list(zip(*map(np.ndarray.tolist, np.nonzero(linked))))
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    degrees = linked.sum(0) + linked.sum(1)
    assert all(found[i].n_links <= d for i, d in enumerate(degrees))
    assert sum(r.n_links for r in found.values()) >= 0.98 * degrees.sum()
    components = smallest_reachable(range(len(rows)), pairs)
    assert np.mean([found[i].component_id == c for i, c in components.items()]) > 0.98


def test_no_vectors_and_columns_with_clashing_names(spark):
    schema = "vec_id bigint, embedding array<float>, label int, vector_key string, code int, marks int, component_id string"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = [(i, v, 1, "own", 0, 0, "own") for i, v in [(3, [1.0, 0.0]), (4, [1.0, 0.01]), (5, [0.0, 1.0])]]
    found = near_duplicate_vectors(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == [(3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(20, [1.0, 0.0], None), (None, [1.0, 0.0], 1), (30, [1.0, 0.0], 1), (31, [2e200, 0.0], 1), (31, [2e200, 0.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    got = sorted((r.vec_id if r.vec_id is not None else -1, r.n_links, r.component_id, r.kept) for r in found.collect())
    alone = [(i, 0, i, True) for i in [*range(len(odd)), 20]]
    assert got == sorted([*alone, (-1, 0, None, True), (30, 1, 30, True), (31, 1, 30, False), (31, 1, 30, False)])


def test_copies_of_a_vector_link_with_each_other_and_with_what_it_links(spark):
    rows = [(i, [1.0, 0.0], 1) for i in range(10, 3010)] + [(5, [1.0, 0.1], 1), (6, [0.0, 1.0], 1), (7, [1.0, 0.0], 2), (8, [0.0, 1.0], 1)]
    rows += [(8, [1.0, 0.1], 1), (8, [1.0, 0.1], 1)]  # an id with two vectors, one of them repeated
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    counts = {tuple(r)[:3]: r["count"] for r in found.groupBy("n_links", "component_id", "kept").count().collect()}
    assert counts == {(3001, 5, False): 3002, (3001, 5, True): 1, (1, 6, True): 1, (1, 6, False): 1, (0, 7, True): 1}


def joins_in(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {kind for kind in ("SortMergeJoin", "BroadcastHashJoin") if kind in plan}


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    rows = spark.range(50).selectExpr("id doc_id", "concat('text number ', id) text", "1 n")
    prints = rows.selectExpr("xxhash64(doc_id) fingerprint")
    assert joins_in(_with_close_half(prints)) == {"SortMergeJoin"}
    assert joins_in(near_duplicates(rows)) == {"SortMergeJoin"}
    assert joins_in(one_of_each(rows)) == {"SortMergeJoin"}
