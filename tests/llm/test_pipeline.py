"""The corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality long").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
