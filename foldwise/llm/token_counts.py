"""Token counts from a cache of digests.

A document is known by the digest of its text as the tokenizer normalises it, and
a tokenizer by the digest of its file, so a changed tokenizer never meets old
counts.  Documents join the stored counts; of the rest, one document per digest
is encoded and its count appended to the cache.

The cache is a folder of Parquet files.  It may be missing at first, and a digest
stored twice (by jobs that ran side by side) counts once.  Null texts are empty.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.pieces import read_model, spaced_ids
from foldwise.session import materialize, ship_package

STORED = "tokenizer string, digest binary, n_tokens long"


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """The counts that ``cache`` holds for a tokenizer digest; none if there is no cache yet."""
    try:
        stored = spark.read.schema(STORED).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], STORED)
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def normaliser(model: str):
    """The text that the tokenizer sees; it differs from the input for few tokenizers."""
    kind = (json.loads(model).get("normalizer") or {}).get("type")
    return (lambda text: unicodedata.normalize(kind, text)) if kind in ("NFC", "NFD", "NFKC", "NFKD") else None


def text_digest(text: Column, model: str) -> Column:
    body = F.coalesce(text, F.lit(""))
    normal = normaliser(model)
    if normal:
        @F.pandas_udf("string")
        def normalised(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield batch.map(normal)

        body = normalised(body)
    return F.unhex(F.sha2(body, 256))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_bytes and n_tokens.

    ``tokenizer`` is the path of a byte-level tokenizer.json, ``cache`` the folder
    of stored counts, which gains the counts of texts not seen before.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = read_model(tokenizer)
    version = hashlib.sha256(model.encode()).hexdigest()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = spaced_ids(model)
        for batch in batches:
            yield pd.Series([len(ids) // 4 for ids in pieces(batch)], dtype="int64")

    body = F.col(f"`{text}`")
    texts = docs.select(F.col(f"`{key}`").alias("key"), body.alias("text"))
    digests = materialize(texts.select("key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                       text_digest(F.col("text"), model).alias("digest")))
    # The smallest key stands for all documents of a digest.  Rows that repeat a key are
    # told apart by their digest, so the text that is encoded is always one of that digest.
    misses = digests.join(stored_counts(spark, cache, version), "digest", "left_anti").groupBy("digest").agg(
        F.min(F.coalesce(F.col("key").cast("string"), F.lit(""))).alias("chosen"))
    found = texts.join(misses, F.coalesce(F.col("key").cast("string"), F.lit("")) == F.col("chosen")).where(
        text_digest(F.col("text"), model) == F.col("digest"))
    found.select(F.lit(version).alias("tokenizer"), "digest", tokens("text").alias("n_tokens")).write.mode(
        "append").parquet(cache)
    return digests.join(stored_counts(spark, cache, version), "digest").select(
        F.col("key").alias(key), "n_bytes", "n_tokens")
