"""From raw documents to token ids in five stages, each written before the next one reads it.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import byte_bpe, decontamination, language_id, quality_rules, queries, simhash
from wayline.llm.text_statistics import text_statistics
from wayline.session import run_folder


def unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have yet."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognisable language; texts without letters go."""
    found = docs.select(F.struct("*").alias("document"), language_id.language_of(queries.language_model(docs), "text", docs).alias("found"))
    return found.where((F.col("found.language") != language_id.UNDETERMINED) & (F.col("found.score") >= 0.5)).select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base checks and no learned rule rejects.

    The statistics are written once with the documents, since learning reads them for every rule.
    """
    folder = run_folder(spark, "text_statistics")
    docs.select(F.struct("*").alias("document"), text_statistics("text").alias("statistics")).write.parquet(folder)
    measured = spark.read.parquet(folder)
    labels = queries.read(spark, sf_dir, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(measured.select("document.doc_id", "statistics").join(labels, "doc_id"))
    return quality_rules.judged(measured, rules).where("kept").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A row is told from others by its id and its text, so different texts may share an id or have none. Rows without
    an id come last in a group. Of rows that repeat both id and text one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    name = unused(docs, "row")
    rows = docs.withColumn(name, row)
    gone = simhash.near_duplicates(rows, key=name).where(F.col(name) != F.col("component_id")).select(name).distinct()
    return rows.join(gone, name, "left_anti").dropDuplicates([name]).select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items, hits = queries.read(spark, sf_dir, "benchmark"), unused(docs, "hits")
    return decontamination.with_contained_items(docs, items, hits).where(F.size(hits) == 0).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document as little-endian unsigned 32-bit integers, and their number."""
    ids = docs.select("doc_id", "lang", "source", byte_bpe.encoded(queries.byte_encoder(), "text", docs).alias("ids"))
    return ids.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", free_of_benchmarks),
    ("byte_bpe", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written below the shared checkpoint folder."""
    folder, docs = run_folder(spark, "corpus_pipeline"), queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
