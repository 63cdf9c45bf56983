"""Jobs over whole tables: each reads its table below a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import (
    boilerplate, bpe, centroids, credentials, exact_search, language_model, languages, packing, quality, repetition,
    sharding, similarity, token_counts,
)
from foldwise.session import job_dir

TOKEN_LIMIT = 1024
PACKING_END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = credentials.scan_secrets(_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s.kind != "novel")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_documents(_table(spark, folder, "documents"), held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, fixed limits and robust-outlier verdict of every document."""
    report = quality.quality_report(_table(spark, folder, "documents"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def page_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the lines that its host repeats."""
    pages = _table(spark, folder, "pages").select(
        "page_id", F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
        .alias("host"), boilerplate.page_text(F.col("html")).alias("text"))
    # Lines are counted first and cut later; markup is costly to take off, so texts are kept for both.
    path = job_dir(spark, "page-texts")
    pages.write.parquet(path)
    pages = spark.read.schema(pages.schema).parquet(path)
    return boilerplate.remove_frequent_lines(pages, "text", "host", removed="n_removed")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, read from shards that were stored within their byte limit."""
    docs, path = _table(spark, folder, "documents"), job_dir(spark, "document-shards")
    name = sharding.write_shards(docs, path)
    return sharding.shard_report(sharding.read_shards(spark, path, docs.schema, name), name)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.code_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 1,024."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                       job_dir(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), PACKING_END_ID)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return exact_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 percent or more common four-word shingles."""
    return similarity.similar_documents(_table(spark, folder, "documents"), words=4, percent=85)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of repeating stretches of every document, the longest of them, and digests of
    all stretches and of the words left without the repeats."""
    found = repetition.collapse_repeats(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    model = languages.learn_languages(docs.where(~F.col("held_out")))
    return languages.predict_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids of every embedding, after three rounds."""
    found = centroids.cluster_vectors(_table(spark, folder, "embeddings"), clusters=16, rounds=3, size=64, scale=64)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
