"""Byte-level BPE token ids from a table of ranks, and the way back.

A text is cut into words by the vocabulary's split pattern. A minimal perfect
hash of the vocabulary resolves the words that are tokens themselves. All other
words are merged pair by pair: their bytes form a linked list, and a heap holds
the ranks of neighbouring pieces that may join.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm.perfect_hash import PerfectHash, Strings
from salestar.llm.tokenizing import share, shared

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: English contractions, letters, numbers and other marks with a space before them, and white space.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: White space and what follows up to the next; no word reaches over such an edge.
_CHUNKS = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_ROWS = 500


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Rank of every token; by default from ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairEncoder:
    """Encodes texts by the ranks of a vocabulary that holds all single bytes.

    Remembers up to ``max_chunks`` stretches of text and then starts afresh, which never changes a result.
    """

    def __init__(self, ranks: dict[bytes, int], max_chunks: int = 700_000) -> None:
        self.ranks, self.max_chunks = ranks, max_chunks
        tokens = list(ranks)
        whole = PerfectHash(tokens)
        self.whole = whole.parts()
        self.id_of_slot = np.array([ranks[tokens[i]] for i in whole.order])
        self.rare = {tokens[i]: ranks[tokens[i]] for i in whole.left}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def merged(self, word: bytes) -> list[int]:
        """Ids of a word by joining neighbours, lowest rank first and from the left among equals."""
        rank_of, size = self.ranks.get, len(word)
        bits = size.bit_length()
        place = (1 << bits) - 1
        after, before = list(range(1, size + 2)), list(range(-1, size))
        joins = [rank_of(word[i : i + 2]) for i in range(size - 1)]  # rank of each piece with the next, if they may join
        joins.append(None)
        heap = [rank << bits | i for i, rank in enumerate(joins) if rank is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & place
            if joins[i] != entry >> bits:
                continue  # one of the two has joined another piece meanwhile
            gone = after[i]
            end = after[i] = after[gone]
            joins[gone] = joins[i] = None
            if end < size:
                before[end] = i
                joins[i] = rank = rank_of(word[i : after[end]])
                if rank is not None:
                    heappush(heap, rank << bits | i)
            if i:
                left = before[i]
                joins[left] = rank = rank_of(word[left:end])
                if rank is not None:
                    heappush(heap, rank << bits | left)
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[word[i : after[i]]])
            i = after[i]
        return ids

    def _learn(self, chunks: list[str]) -> None:
        parts = [[chunk] if chunk[0] == " " and chunk[1:].isalpha() else WORDS.findall(chunk) for chunk in chunks]
        new = list({word for words in parts for word in words}.difference(self.known))
        words = [word.encode() for word in new]
        strings = Strings.of(words)
        slots = PerfectHash.of_parts(*self.whole).find(strings, strings.hashes())
        found = [
            [rank] if slot >= 0 else [self.rare[word]] if word in self.rare else self.merged(word)
            for word, slot, rank in zip(words, slots.tolist(), self.id_of_slot[slots].tolist())
        ]
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = list(accumulate(4 * len(ids) for ids in found))
        self.known.update(zip(new, map(data.__getitem__, map(slice, [0, *ends], ends))))
        for chunk, words_of_chunk in zip(chunks, parts):
            if chunk not in self.known:
                self.known[chunk] = b"".join(map(self.known.__getitem__, words_of_chunk))

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers. NULL counts as empty."""
        chunks = _CHUNKS.findall(text or "")
        missing = set(filterfalse(self.known.__contains__, chunks))
        if missing:
            if len(self.known) + len(missing) > self.max_chunks:
                self.known.clear()
                missing = set(chunks)
            self._learn(list(missing))
        return b"".join(map(self.known.__getitem__, chunks))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text).

    A NULL or empty text has no ids. Repeated rows are encoded as often as they
    occur, other columns are ignored, and an empty table gives an empty result.
    The ranks of one vocabulary are sent to all tasks; they do not grow with the texts.
    """
    known = share(documents.sparkSession, PairEncoder(ranks))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared(PairEncoder, known.value[0])
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                rows = batch.slice(begin, _ROWS)
                found = [encoder.encode(text.as_py()) for text in rows["text"]]
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], ["doc_id", "ids"])

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(encoded, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the UTF-8 bytes that ``ids`` stand for, to (doc_id, ids). NULL ids give no bytes."""
    known = share(encoded.sparkSession, PairEncoder(ranks))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared(PairEncoder, known.value[0])
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                rows = batch.slice(begin, _ROWS)
                texts = [encoder.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in rows["ids"]]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids of every text of ``documents``, with digests of the ids and of the text decoded from them."""
    ranks = read_ranks()
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
