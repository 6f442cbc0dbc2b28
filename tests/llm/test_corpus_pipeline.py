"""The stages of the corpus pipeline on documents with null and repeated ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_rows_with_null_and_repeated_ids(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = docs.where("text IS NOT NULL AND lang = 'en'").orderBy("doc_id").limit(1)
    # A credential made up for the test.
    secret = first.withColumn("text", F.concat("text", F.lit(" password = 'hunter2hunter2'")))
    nameless = secret.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    few = secret.union(secret).union(secret).union(nameless)

    clean = corpus_pipeline.without_secrets(spark, few, folder)
    assert clean.columns == docs.columns
    assert [("hunter2" in r.text, "[SECRET]" in r.text) for r in clean.collect()] == [(False, True)] * 4
    assert [r.doc_id for r in corpus_pipeline.without_near_copies(spark, few, folder).collect()] == [first.first().doc_id]
    assert corpus_pipeline.known_language(spark, few, folder).count() == 4

    both = docs.union(docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType)))
    kept = corpus_pipeline.good_quality(spark, both, folder)
    assert kept.where("doc_id IS NULL").count() == kept.where("doc_id IS NOT NULL").count() > 0


def test_stages_return_columns_of_any_name(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars")
    names = ("row", "secrets", "document", "kept", "score", "id")
    extra = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, extra, folder)
        assert out.columns == extra.columns
        rows = out.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert corpus_pipeline.packed(spark, extra.limit(20), folder).count() >= 20
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, extra.limit(0), folder).count() == 0
