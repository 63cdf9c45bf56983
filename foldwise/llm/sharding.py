"""Shards of bounded size by extendible hashing.

A row's shard is a prefix of its hash.  The directory starts with one shard;
only shards above the byte limit split, on one more bit of the hash, until each
fits.  Sizes are summed once per fine prefix and added up for every shorter
prefix, so the splits need no further pass over the rows; should a fine prefix
itself exceed the limit, its rows alone are summed again with more bits.

``write_shards`` stores whole rows, one folder per shard.

A null text has no bytes, and null keys are hashed like any other value.  Rows
that agree in key and text cannot be told apart by bits: if together they exceed
the limit, or one row does, they stay in one shard with ``fits`` false.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from foldwise.session import materialize

SHARD_BYTES = 64 << 20
# Fine prefixes are so many bits longer than an even split would need.
SPARE_BITS = 6
MAX_BITS = 62


def _prefix(bits: int | Column) -> Column:
    """The leading ``bits`` of the 62-bit hash."""
    return F.expr(f"shiftright(hash, {MAX_BITS - bits})") if isinstance(bits, int) else F.call_function(
        "shiftright", F.col("hash"), (MAX_BITS - bits).cast("int"))


def shard_directory(rows: DataFrame, limit: int) -> DataFrame:
    """From (hash, bytes): the shards as (depth, prefix, shard_bytes, shard_rows, fits)."""
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    known, bits, parts = 0, min(MAX_BITS, max(0, math.ceil(math.log2(total / limit + 1))) + SPARE_BITS), []
    pending = rows
    while True:
        fine = materialize(pending.groupBy(_prefix(bits).alias("fine")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"), F.count_distinct("hash").alias("hashes")))
        ladder = fine.select("*", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("depth")).withColumn(
            "prefix", F.call_function("shiftright", F.col("fine"), (bits - F.col("depth")).cast("int")))
        sums = ladder.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"), F.sum("hashes").alias("hashes"))
        # A prefix is a shard if it fits (or cannot split) and the prefix one bit shorter does not.
        sums = sums.withColumn("done", (F.col("shard_bytes") <= limit) | (F.col("hashes") == 1))
        above = sums.where("not done").select((F.col("depth") + 1).alias("depth"), F.explode(
            F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        top = sums.where(F.col("done") & (F.col("depth") == known))
        leaves = sums.where("done").join(above, ["depth", "prefix"], "left_semi").unionByName(top)
        parts.append(leaves.select("depth", "prefix", "shard_bytes", "shard_rows",
                                   (F.col("shard_bytes") <= limit).alias("fits")))
        large = fine.where((F.col("bytes") > limit) & (F.col("hashes") > 1)).select("fine")
        if bits == MAX_BITS or large.isEmpty():
            break
        pending = pending.join(large, _prefix(bits) == F.col("fine"), "left_semi")
        known, bits = bits + 1, min(MAX_BITS, bits + SPARE_BITS)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return materialize(out)


def _hash(key: str, text: str) -> Column:
    return F.expr(f"shiftrightunsigned(xxhash64(`{key}`, `{text}`), 2)")


def _bytes(text: str) -> Column:
    return F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long")


def _digits(depth: Column, prefix: Column) -> Column:
    return F.when(depth == 0, "").otherwise(F.lpad(F.bin(prefix), depth, F.lit("0")))


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> str:
    """Store the rows of ``docs`` below the new folder ``path``, one folder per shard, and
    return the name of the column that holds the shard (``shard``, or with underscores
    behind it where ``docs`` has such a column).

    The shortest prefix of any shard is what rows are shuffled by, once: all rows of a
    shard meet in one task, next to the few shards that share this prefix.
    """
    name = "shard"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    directory = shard_directory(docs.select(_bytes(text).alias("bytes"), _hash(key, text).alias("hash")), limit)
    least = directory.agg(F.min("depth")).first()[0] or 0
    near = directory.groupBy(F.call_function("shiftright", "prefix", (F.col("depth") - least).cast("int")).alias("near")).agg(
        F.collect_list(F.struct("depth", "prefix")).alias("shards"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _hash(key, text).alias("hash"))
    own = F.filter("shards", lambda s: _prefix(s.depth) == s.prefix)[0]
    placed = rows.withColumn("near", _prefix(least)).join(near.hint("merge"), "near").withColumn("own", own)
    placed.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns],
                  _digits(F.col("own.depth"), F.col("own.prefix")).alias(name)).write.partitionBy(name).parquet(path)
    return name


def read_shards(spark: SparkSession, path: str, schema: StructType, name: str = "shard") -> DataFrame:
    """The stored rows, of the given schema, with their shard in column ``name``."""
    stored = spark.read.schema(StructType([*schema.fields, StructField(name, StringType())])).parquet(path)
    return stored.withColumn(name, F.coalesce(name, F.lit("")))  # a single shard has no digits


def shard_report(stored: DataFrame, name: str = "shard", key: str = "doc_id", text: str = "text",
                 limit: int = SHARD_BYTES) -> DataFrame:
    """One row per stored document: key, n_bytes, shard, shard_bytes and fits, as ``assign_shards`` gives them."""
    rows = stored.select(F.col(f"`{key}`").alias("key"), _bytes(text).alias("n_bytes"), F.col(name).alias("shard"))
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return rows.join(sizes, "shard").select(F.col("key").alias(key), "n_bytes", "shard", "shard_bytes",
                                            (F.col("shard_bytes") <= limit).alias("fits"))


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """One row per document: key, n_bytes, and its shard as ``shard`` (the hash
    prefix in binary digits, empty for a single shard), shard_bytes and fits."""
    rows = materialize(docs.select(
        F.col(f"`{key}`").alias("key"), _bytes(text).alias("bytes"), _hash(key, text).alias("hash")))
    directory = shard_directory(rows, limit)
    depths = [r[0] for r in directory.select("depth").distinct().collect()]
    # At most one of a row's prefixes is in the directory.
    tries = rows.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in sorted(depths)]))) if depths else \
        rows.withColumn("depth", F.lit(0))
    tries = tries.withColumn("prefix", _prefix(F.col("depth")))
    return tries.join(directory, ["depth", "prefix"]).select(
        F.col("key").alias(key), F.col("bytes").alias("n_bytes"), _digits(F.col("depth"), F.col("prefix")).alias("shard"), "shard_bytes", "fits")
