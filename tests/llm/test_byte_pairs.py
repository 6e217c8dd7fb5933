"""Byte-pair ids against tiktoken with the same ranks, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from salestar.llm.byte_pairs import PairEncoder, decode_ids, encode_texts, encoded_documents, read_ranks
from salestar.llm.perfect_hash import PerfectHash, Strings

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = [
    " ", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "'s", "'", "'re", "a", "b", "the", "ing", "é", "漢", "🙂",
    "1", "२", "!", "..", "<|endoftext|>", "​", "́", "A", "ab", "aaaa", "\x00",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("max_chunks", [5, 100_000])
def test_equals_tiktoken(ranks, reference, max_chunks):
    encoder, rng = PairEncoder(ranks, max_chunks), random.Random(7)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(3000)]
    for text in [*texts, "qzxv" * 20_000, "word " * 20_000, " " * 5000]:
        ids = np.frombuffer(encoder.encode(text), "<u4")
        assert ids.tolist() == reference.encode_ordinary(text), repr(text[:80])
        assert encoder.decode(ids) == text.encode()


def test_rows_of_a_table(spark, ranks, reference):
    texts = [None, "", "One text", "One text", "Ünïcode 漢字 🙂\n\n", "long " * 30_000]
    table = spark.createDataFrame([(i // 2 or None, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    rows = decode_ids(encode_texts(table, ranks), ranks).collect()
    want = [(i // 2 or None, reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)]
    assert sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in rows), key=str) == sorted(want, key=str)
    assert encode_texts(table.limit(0), ranks).collect() == []


def test_table_of_documents(spark, data_dir, reference):
    from hashlib import sha256

    folder = f"{data_dir}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = {i: reference.encode_ordinary(t) for i, t in texts.items()}
    want = {(i, len(x), sha256(" ".join(map(str, x)).encode()).hexdigest(), sha256(texts[i].encode()).hexdigest()) for i, x in ids.items()}
    assert {tuple(r) for r in encoded_documents(spark, folder).collect()} == want


def test_perfect_hash_has_a_slot_for_each_key():
    rng = random.Random(3)
    keys = list({rng.randbytes(rng.randint(0, 20)) for _ in range(20_000)})
    made = PerfectHash(keys)
    assert len(made.left) == 0 and made.size == len(keys)
    for hashes in (made, PerfectHash.of_parts(*made.parts())):
        strings = Strings.of(keys)
        slots = hashes.find(strings, strings.hashes())
        assert sorted(slots) == list(range(len(keys)))
        others = Strings.of([key + b"\x00" for key in keys if len(key) == 20] + [b"x" * 30])
        assert (hashes.find(others, others.hashes()) == -1).all()
    assert PerfectHash([]).find(strings, strings.hashes()).max() == -1
