"""Token ids as Parquet list columns that training jobs can read in parts.

A folder holds one file for each range of doc_id. Ids are dictionary-encoded,
or delta-encoded where a dictionary would not pay; row groups and pages are
small, and page indexes let a reader skip to the rows it asks for. The columns
beside the ids tell where each document starts, so counts and positions can be
read without touching an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestar.llm.packing import with_checksum
from salestar.llm.tokenizing import TextEncoder, read_tokenizer, share, shared
from salestar.session import scratch_path

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
WRITER_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": "1000",
    "compression": "lz4_raw",
}
SCHEMA = "doc_id bigint, part bigint, start_in_part bigint, n_tokens bigint, ids array<int>"


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str) -> None:
    """Write the ids of every whole text of ``documents`` (doc_id, text) to a new folder ``path``.

    Files and rows are in ascending order of doc_id, rows without one first,
    and rows of one id in a fixed order. Each document ends with the end id; a
    NULL or empty text is that id alone. Other columns are not written.
    """

    known = share(documents.sparkSession, TextEncoder(tokenizer_json))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = shared(TextEncoder, known.value[0]), TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows = batch.slice(begin, 500)
                found = [encoder.encode(text.as_py()) for text in rows["text"]]
                lengths = np.array([len(x) // 4 for x in found], np.int64)
                ends = np.cumsum(lengths)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), np.frombuffer(b"".join(found), "<i4"))
                columns = [rows["doc_id"], np.full(len(rows), part), start + ends - lengths, lengths, lists]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "text", "xxhash64(text) text_hash")
    ordered = rows.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    ordered.mapInArrow(encoded, SCHEMA).write.options(**WRITER_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (ids of all documents before), n_tokens, ids.

    Only the columns that are used, and only the row groups and pages that a
    filter on doc_id can match, are read.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each file
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files, read them back and sum up each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, read_tokenizer())
    return with_checksum(read_token_files(spark, path))
