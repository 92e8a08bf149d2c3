"""The pipeline over the smallest tables: every stage's decisions take effect."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.collect()}
    result = corpus_pipeline.run(spark, folder)
    left = {r.doc_id: r for r in result.collect()}
    assert set(columns) < set(result.columns) and 0.3 * len(before) < len(left) < len(before) and set(left) <= before
    assert all(r.piece_ids and r.text.strip() for r in left.values())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == columns
