"""The pipeline's stages on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_copies_and_leaks_go_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    item, article = text(40), text(200)
    rows = [(1, article), (2, article + " end"), (3, f"{text(50)} {item} {text(50)}"), (4, text(120)), (5, text(3))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert single.columns == docs.columns and sorted(r.doc_id for r in single.collect()) == [1, 3, 4, 5]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [1, 2, 4, 5]
