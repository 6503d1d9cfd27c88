"""The whole corpus pipeline on a small table with planted cases."""

import corpus_pipeline


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, left = docs.schema, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.simpleString() == schema.simpleString(), name
        assert 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 0


def test_rows_loaded_twice_stay_once(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "another text"), (3, "one text"), (4, None), (4, None), (None, "x"), (None, "x")]
    docs = spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id long")
    left = corpus_pipeline.near_dedup(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in left.collect()))) == sorted(
        map(str, [(1, "one text"), (2, "another text"), (4, None), (4, None), (None, "x"), (None, "x")]))
