import corpus_pipeline

from .helpers import documents, prose


def test_stages_keep_clean_documents(spark, scratch):
    question = prose(77, 40)
    texts = [prose(i, 80) for i in range(60)] + [prose(3, 80), prose(500, 30) + " " + question, None, ""]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in rows} == {*range(60), 62}
    assert {"doc_id", "text", "lang", "source", "n_chars", "shard"} <= set(rows[0].asDict())
