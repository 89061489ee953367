"""The corpus pipeline over tables with nulls and repeated rows."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_adds_pieces(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "pieces", "decoded"]
    rows = result.collect()
    assert 0 < len(rows) <= docs.count()
    assert all(r["decoded"] == r["text"] for r in rows)
