"""Packing token ids into training sequences of bounded length.

Documents keep their order. Sequences end where a document or a sentence ends;
a dynamic program over those places chooses the ends that make padding plus
the charge for interrupted documents smallest. The best start of a sequence
is the cheapest place within reach, kept in a monotone queue, so the work
grows with the number of places only.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from salestar.llm.tokenizing import TextEncoder, read_tokenizer, share, shared

SEQUENCE_TOKENS = 1024
SENTENCE_CUT_COST = 4
#: A stretch of so many ids without the end of a sentence may be cut all the same.
LONGEST_STRETCH = 64
_BLOCK_TOKENS = 1 << 20
_SEQUENCE_BITS = 33

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.list_(pa.int32())),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def choose_cuts(places: list[int], costs: list[int], capacity: int) -> list[int]:
    """The ends of sequences that cover ids 0 to ``places[-1]`` at least cost.

    ``places`` are the ascending positions at which a sequence may end, no two
    neighbours (nor 0 and the first) over ``capacity`` apart; ``costs`` says
    what an end there costs. A sequence of length n adds ``capacity - n``, or
    nothing if n is a power of two and at least a quarter of ``capacity``.

    The least total of a prefix that ends at place p is the least of
    ``total(q) - padding saved`` over all q within reach; since the padding is
    linear in q, one queue in ascending order of ``total(q) + q`` has the best q
    in front. Sequences that fill up a power of two exactly are looked up apart.
    """
    at, total, came = [0, *places], [0], [-1]
    index = {0: 0}
    queue = deque([0])
    powers = [1 << k for k in range(capacity.bit_length()) if capacity <= 4 << k and 1 << k < capacity]
    for j, (place, cost) in enumerate(zip(places, costs), 1):
        while place - at[queue[0]] > capacity:
            queue.popleft()
        i = queue[0]
        best = total[i] + capacity - (place - at[i])
        for power in powers:
            k = index.get(place - power)
            if k is not None and total[k] < best:
                best, i = total[k], k
        total.append(best + cost)
        came.append(i)
        index[place] = j
        key = best + cost + place
        while queue and total[queue[-1]] + at[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places)
    while j > 0:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


class SentenceEnds:
    """Finds the ends of sentences in token ids: a stop mark before white space."""

    def __init__(self, tokenizer_json: str) -> None:
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        size = max(vocabulary.values()) + 2
        self.stops, self.opens = np.zeros(size, bool), np.zeros(size, bool)
        for token, i in vocabulary.items():
            self.stops[i] = token[-1] in ".!?"
            self.opens[i] = token[0] in "ĠĊ"  # how the vocabulary writes a space and a line break

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Positions after which a new sentence starts."""
        known = np.minimum(ids, len(self.stops) - 1)
        return np.flatnonzero(self.stops[known[:-1]] & self.opens[known[1:]]) + 1


def with_extra_places(places: np.ndarray, longest: int = LONGEST_STRETCH) -> np.ndarray:
    """Ascending places with more between those (and 0) that are over ``longest`` apart."""
    edges = np.concatenate([[0], places])
    gaps = np.diff(edges)
    wide = np.flatnonzero(gaps > longest)
    extra = [np.arange(edges[i] + longest, edges[i + 1], longest) for i in wide]
    return np.union1d(places, np.concatenate(extra)) if extra else places


def pack_documents(
    documents: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, checksums: bool = False
) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text), each in one sequence of at most ``capacity`` ids.

    A document is the ids of its whole text and the end id; a NULL or empty
    text is the end id alone. Every id lies in exactly one piece. Returns
    doc_id, start (ids of the document before the piece), length, ids,
    doc_tokens (ids of the whole document), sequence_id and offset (the
    piece's place in its sequence). With ``checksums``, ids_crc32 stands in
    place of the ids: the CRC-32 of the ids as little-endian unsigned 32-bit
    integers. Repeated rows are packed as often as they
    occur. Other columns are ignored; an empty table gives no pieces.

    Each task packs the documents that it reads, in their order, so nothing is
    shuffled, and holds about a million ids at a time besides one document.
    """

    known = share(documents.sparkSession, TextEncoder(tokenizer_json), SentenceEnds(tokenizer_json))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sentences = shared(TextEncoder, known.value[0]), shared(SentenceEnds, known.value[1])
        first = TaskContext.get().partitionId() << _SEQUENCE_BITS
        block: list[tuple[int | None, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                block.append((doc_id, ids))
                size += len(ids)
                if size >= _BLOCK_TOKENS:
                    pieces, used = _pack_block(block, sentences, capacity, first)
                    yield shown(pieces)
                    first, block, size = first + used, [], 0
        if block:
            yield shown(_pack_block(block, sentences, capacity, first)[0])

    shown = _summed if checksums else lambda pieces: pieces
    ids = "ids_crc32 bigint" if checksums else "ids array<int>"
    schema = f"doc_id bigint, start bigint, length bigint, {ids}, doc_tokens bigint, sequence_id bigint, offset bigint"
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(packed, schema)


def _pack_block(
    block: list[tuple[int | None, np.ndarray]], sentences: SentenceEnds, capacity: int, first: int
) -> tuple[pa.RecordBatch, int]:
    """The pieces of a block of documents, and how many sequences they fill."""
    lengths = np.array([len(ids) for _, ids in block])
    ends = np.cumsum(lengths)
    all_ids = np.concatenate([ids for _, ids in block])
    places = with_extra_places(np.union1d(sentences.find(all_ids), ends))
    costs = np.full(ends[-1] + 1, SENTENCE_CUT_COST)
    costs[ends] = 0
    costs = costs[places]
    cuts = np.array(choose_cuts(places.tolist(), costs.tolist(), capacity))
    stops = np.union1d(cuts, ends)
    starts = np.concatenate([[0], stops[:-1]])
    document = np.searchsorted(ends, starts, side="right")
    sequence = np.searchsorted(cuts, starts, side="right")
    columns = [
        pa.array([block[d][0] for d in document], pa.int64()),
        starts - (ends - lengths)[document],
        stops - starts,
        pa.ListArray.from_arrays(np.append(starts, stops[-1]).astype(np.int32), all_ids.astype(np.int32)),
        lengths[document],
        first + sequence,
        starts - np.concatenate([[0], cuts])[sequence],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=PIECES), len(cuts)


def _summed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit integers, in place of ids."""
    lists, place = batch["ids"], batch.schema.names.index("ids")
    offsets, flat = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<i4", copy=False))
    sums = [zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return batch.set_column(place, "ids_crc32", pa.array(sums, pa.int64()))


def with_checksum(rows: DataFrame) -> DataFrame:
    """``rows`` with the list column ``ids`` last, and its checksum ids_crc32 (see ``pack_documents``) in its place."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_summed, batches)

    ordered = rows.select(*[c for c in rows.columns if c != "ids"], "ids")
    schema = ", ".join(f"{name} {kind}" for name, kind in ordered.dtypes[:-1])
    return ordered.mapInArrow(summed, f"{schema}, ids_crc32 bigint")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the packed ``documents`` table, with a checksum instead of its ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(documents, read_tokenizer(), checksums=True)
