"""Token ids, packed sequences and token files: exact round trips against the tokenizer."""

from __future__ import annotations

import itertools
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salestar.llm.packing import choose_cuts, pack_documents, with_checksum
from salestar.llm.token_files import read_token_files, write_token_files
from salestar.llm.tokenizing import TextEncoder, read_tokenizer

TEXTS = [
    None, "", " ", "\n", "a", "a ", " a", "a  b", "a\n b", "a \nb", "a\n\nb", "Ends. Starts!\nAgain? yes", "é ñ ß 漢字 🙂",
    "it's don't we'll", "x <|endoftext|> y", "tab\tand\x1cseparator", "word " * 5000, "unbroken" * 3000,
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer()


@pytest.fixture(scope="module")
def expected(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, length string")


@pytest.mark.parametrize("max_words", [3, 1000])
def test_encoder_equals_the_tokenizer(tokenizer_json, expected, max_words):
    encoder = TextEncoder(tokenizer_json, max_words)
    for _ in range(2):
        assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in TEXTS] == expected


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(150):
        gaps = [rng.randint(1, 9) for _ in range(rng.randint(1, 9))]
        places, costs = list(itertools.accumulate(gaps)), [rng.choice([0, 3]) for _ in gaps]

        def cost(cuts):
            lengths = np.diff([0, *cuts])
            if lengths.max() > 12:
                return 10**9
            return sum(12 - n for n in lengths if n not in (4, 8)) + sum(costs[places.index(c)] for c in cuts)

        inner = places[:-1]
        best = min(cost([*c, places[-1]]) for k in range(len(inner) + 1) for c in itertools.combinations(inner, k))
        assert cost(choose_cuts(places, costs, 12)) == best


def test_every_id_lies_in_one_piece(documents, expected, tokenizer_json):
    pieces = pack_documents(documents, tokenizer_json, capacity=256).collect()
    for i, ids in enumerate(expected):
        own = sorted((p for p in pieces if p.doc_id == i * 3), key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == ids
        assert all(p.length == len(p.ids) and p.doc_tokens == len(ids) for p in own)
        assert [p.start for p in own] == list(itertools.accumulate([0, *(p.length for p in own[:-1])]))
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for p in group:
            assert p.offset == end
            end += p.length
        assert end <= 256


def test_packing_repeated_and_missing_rows(spark, tokenizer_json):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "x")], "doc_id bigint, text string")
    assert sorted(p.doc_id or 0 for p in pack_documents(rows, tokenizer_json).collect()) == [0, 1, 1]
    assert pack_documents(rows.limit(0), tokenizer_json).count() == 0


def test_token_files_round_trip(spark, documents, expected, tokenizer_json):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/tokens"
    write_token_files(documents.repartition(5), path, tokenizer_json)
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == expected
    assert [r.start for r in rows] == list(itertools.accumulate([0, *map(len, expected[:-1])]))
    sums = with_checksum(read_token_files(spark, path)).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in sums] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected]
    plan = read_token_files(spark, path).filter("doc_id = 6").select("start")._jdf.queryExecution().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "EqualTo(doc_id,6)" in scan and "ids:" not in scan


def test_token_files_of_an_empty_table(spark, documents, tokenizer_json):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/tokens"
    write_token_files(documents.limit(0), path, tokenizer_json)
    assert read_token_files(spark, path).count() == 0
