"""The whole pipeline on small made-up tables, odd ones included."""

import corpus_pipeline
from pyspark.sql import functions as F

from wayline.llm import queries

CLASHES = ("rule", "kept", "base_failed", "statistics", "document", "found", "row", "hits", "key", "code")


def _corpus(spark, given, folder, edit):
    for table in ("documents", "labels", "benchmark"):
        frame = queries.read(spark, given, table)
        (edit(frame) if table == "documents" else frame).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_columns_with_the_names_of_stages_keep_their_values(spark, sf0001, tmp_path):
    names = {c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHES}
    folder = _corpus(spark, sf0001, tmp_path, lambda docs: docs.limit(150).withColumns(names))
    docs = queries.read(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHES)


def test_empty_and_unlabelled_corpora_give_no_tokens(spark, sf0001, tmp_path):
    assert corpus_pipeline.run(spark, _corpus(spark, sf0001, tmp_path / "empty", lambda docs: docs.limit(0))).count() == 0
    unlabelled = _corpus(spark, sf0001, tmp_path / "plain", lambda docs: docs.limit(20).withColumn("lang", F.lit(None).cast("string")))
    assert corpus_pipeline.run(spark, unlabelled).count() == 0
