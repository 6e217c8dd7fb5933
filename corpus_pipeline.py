"""From raw documents to packed training sequences, in four stages.

Every stage gets the documents that the one before it kept, and all but the
last return the columns of the documents table. ``run`` stores the result of
each stage in the shared folder of ``spark.checkpoint.dir`` and reads it back,
so a lost executor never sends a run back to the beginning.

The documents' own columns pass all stages but the last as they are, whatever
their names. A NULL text counts as empty; a text without a letter is dropped by
the first stage. Texts may be of any length. Of repeated rows and other
near-duplicates one stays. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm.language import UNDETERMINED, identify_languages, learn_profiles, with_held_out
from salestar.llm.mixing import mix_documents
from salestar.llm.packing import pack_documents
from salestar.llm.simhash import one_of_each
from salestar.llm.tokenizing import read_tokenizer
from salestar.session import materialize


def carried(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and the whole row as ``document``, which the stage passes on."""
    return docs.select(*used, F.struct(*docs.columns).alias("document"))


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter of any language that the labelled documents teach."""
    profiles = learn_profiles(with_held_out(docs).filter("not held_out"))
    found = identify_languages(carried(docs, "text"), profiles)
    return found.filter((found["lang_pred"] != UNDETERMINED) & (found["score"] > 0)).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return one_of_each(docs, shingle_words=3, max_distance=3)


def in_balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics get nearer to equal shares."""
    used = [c for c in ("doc_id", "text", "source", "lang", "topic") if c in docs.columns]
    return mix_documents(carried(docs, *used)).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences for training."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("mixture", in_balance),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
