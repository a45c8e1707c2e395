"""The operators applied to a corpus folder: one function per result, each ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet datasets. Vocabulary files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import (byte_bpe, cross_polytope, decontamination, language_id, periodic_runs, quality_rules, sharding, simhash,
                         token_count, toxicity, url_filter, whitening)
from wayline.session import run_folder

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(key: str, divisor: int) -> Column:
    """Rows are held out from learning by a checksum of their key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(-1))


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Learned from three quarters of the documents; the others are held out."""
    pieces = language_id.read_pieces(vocabulary("piece_bpe_32k.model"))
    return language_id.fit_language_model(docs.where(remainder("doc_id", 4) != 2), pieces)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", language_id.language_of(language_model(docs), "text", docs).alias("found"))
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), F.col("found.language").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    docs = read(spark, folder, "documents")
    pieces = token_count.read_vocabulary(vocabulary("piece_bpe_32k.model"))
    return docs.select("doc_id", token_count.token_count(pieces, "text", docs).alias("n_tokens"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_encoder() -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text decoded from them."""
    docs = read(spark, folder, "documents")
    both = docs.select("doc_id", byte_bpe.round_trip(byte_encoder(), "text", docs).alias("both")).select("doc_id", "both.*")
    return both.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(remainder("doc_id", 5) != 0))
    scored = docs.select("doc_id", toxicity.toxicity(model, "text", docs).alias("score"))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of a decision list learned from the labels."""
    docs = quality_rules.with_statistics(read(spark, folder, "documents")).select("doc_id", "statistics").checkpoint()
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(docs.join(labels, "doc_id"))
    counts = [f"statistics.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality_rules.judged(docs, rules).select("doc_id", *counts, "base_failed", "kept", "rule")


def document_shards(spark: SparkSession, folder: str, maps: str | None = None) -> DataFrame:
    """A shard from 0 to 7 and a place in it for every document; shards have nearly the same size in bytes.

    The latest slot map in the folder ``maps`` is rebalanced and saved there as the next version, so that few documents
    move between runs. An absent folder is begun; if none is named, the map goes to a new one under the shared folder.
    """
    docs = read(spark, folder, "documents").select(
        "doc_id", sharding.text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.slot_of("doc_id", "text").alias("virtual_slot")).checkpoint()
    maps = maps or run_folder(spark, "slot_map")
    try:
        earlier = sharding.SlotMap.load(spark, maps)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        earlier = sharding.SlotMap.first(8)
    earlier.rebalanced(sharding.slot_sizes(docs), 8).save(spark, maps)
    slots = sharding.SlotMap.load(spark, maps)
    found = sharding.placed(docs, slots, order=("doc_id", "text_crc32", "size"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    docs, items = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    hits = decontamination.with_contained_items(docs.select("doc_id", "text"), items)
    return hits.select("doc_id", F.explode("hits").alias("hit")).select(
        "doc_id", F.col("hit.item").alias("item_id"), F.col("hit.containment").alias("containment"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read(spark, folder, "pages"), rules)


def document_runs(docs: DataFrame) -> DataFrame:
    """Runs of words of every document: their number, the one that repeats most often, and checksums of all runs and of the text without repetitions.

    Of runs that repeat alike the first counts, then the one with the shorter phrase.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest components of every embedding, uncorrelated and of unit variance.

    ``deviation`` is null where it exceeds a long integer; ``exact_deviation`` has it there too.
    """
    rows = read(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(rows)
    found = rows.select("vec_id", whitening.whitened(model, rows).alias("found")).where("found is not null").select("vec_id", "found.*").checkpoint()
    error = whitening.identity_error(found, "whitened", len(model.variances))
    explained = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
                       F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", F.get(explained, "place").alias("explained"),
                       F.lit(error).alias("identity_error"), F.col("deviation").alias("exact_deviation"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near duplicates of every embedding."""
    return cross_polytope.near_duplicate_vectors(read(spark, folder, "embeddings"))
