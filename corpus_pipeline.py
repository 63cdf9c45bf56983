"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and
read again as the ``docs`` of the next.  All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import boilerplate, credentials, packing, quality, similarity
from foldwise.session import job_dir

# Near-duplicates share this percentage of their five-word shingles.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
END_ID = 49407  # the end-of-text token of the vocabulary that packing uses


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a fixed limit or are outliers of their language and source."""
    return quality.keep_good(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the lines that a source repeats on a large share of its documents."""
    return _with_length(boilerplate.remove_frequent_lines(docs, "text", "source"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates.

    Documents without an id or without words are no one's duplicates and stay.
    """
    groups = similarity.similar_documents(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    extra = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark."""
    return _with_length(credentials.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", cut_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for position, (_, stage) in enumerate(STAGES):
        path = job_dir(spark, f"corpus-stage-{position}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
