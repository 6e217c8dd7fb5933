"""The corpus pipeline keeps clean documents, one of each group, and packs what is left."""

from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_stages_hand_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    (_, language), (_, near_duplicates), (_, mixture), _ = STAGES
    odd = spark.createDataFrame([(10**9, None, None, None, 0), (10**9 + 1, "123", None, None, 3)], documents.schema)
    known = language(spark, documents.union(odd), folder)
    assert known.schema == documents.schema
    assert known.count() == documents.count()
    single = near_duplicates(spark, known.union(known), folder)
    assert single.columns == documents.columns
    assert single.count() == single.select("doc_id").distinct().count() < documents.count()
    assert mixture(spark, single, folder).columns == documents.columns


def test_run_packs_every_document_it_keeps(spark, data_dir):
    pieces = run(spark, f"{data_dir}/sf0.001")
    whole = pieces.groupBy("doc_id", "doc_tokens").agg({"length": "sum"}).collect()
    assert whole and all(r.doc_tokens == r["sum(length)"] for r in whole)


def test_documents_keep_their_own_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    long_text = documents.where("lang = 'en'").select("text").first()[0] + " the and of" * 100_000  # made up
    long_row = spark.createDataFrame([(10**9, long_text, "en", "src0", len(long_text))], documents.schema)
    own = documents.union(long_row).selectExpr(
        "*", "if(doc_id % 2 = 0, 'sport', 'news') topic", "'mine' lang_pred", "1.5D score", "'own' tokens", "doc_id probability",
        "'d' document", "'f' fingerprint", "-doc_id component_id", "'h' text_hash", "true held_out",
    )
    given = {row["doc_id"]: row for row in own.collect()}
    kept = own
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.schema == own.schema
    rows = kept.collect()
    assert rows and all(row == given[row["doc_id"]] for row in rows)
    assert {row["topic"] for row in rows} == {"sport", "news"}
    for name, stage in STAGES:
        assert stage(spark, own.limit(0), folder).collect() == [], name
