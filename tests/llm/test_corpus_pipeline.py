"""All stages on a small folder of tables that the test writes."""

import corpus_pipeline
from made_rows import documents

from quadsift.llm.byte_bpe import read_vocabulary, token_bytes


def test_stages_keep_clean_documents(spark, scratch_dir):
    documents(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i % 11 == 3)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    named = corpus_pipeline.name_languages(spark, docs, scratch_dir)
    assert named.columns == docs.columns
    gone = {r["text"] for r in docs.exceptAll(named.select(*docs.columns)).collect()} - {r["text"] for r in named.collect()}
    assert gone == {None, "", " ", "\n\t \n", "12 34 !!"}
    single = corpus_pipeline.drop_near_copies(spark, docs, scratch_dir)
    assert single.columns == docs.columns and 0 < single.count() < docs.count()
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert pieces.count() > 0 and "sequence_id" in pieces.columns
    assert len(token_bytes(read_vocabulary())) == 50257


def test_no_documents(spark, scratch_dir):
    documents(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
