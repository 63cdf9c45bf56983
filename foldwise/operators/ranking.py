"""Distributed global ranking and consecutive fold cuts.

A plain ``row_number()`` over an un-partitioned window moves every row into a
single task.  ``global_rank`` instead

1. maps each row to an order-preserving bucket (top bits of a hash key, or a
   range of the id),
2. counts rows per bucket (a small partial/final aggregate),
3. turns the counts into running offsets with a window over the count table
   (at most ``buckets`` rows per group, so bounded),
4. joins the offsets back and numbers rows inside each bucket.

Each bucket is a separate window partition, so a group (a class, a fold) that
holds a third of all rows is still spread over many tasks.

Folds need no ranks, only the first row of each.  ``cut`` finds it by its key: bucket counts
tell in which buckets the folds begin, and only the keys in those are sorted.  Rows are then
compared with the few cut keys, so their other columns are neither shuffled nor sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.hashing import HASH_BITS, fold_hash
from foldwise.session import join_rows, materialize, task_slots

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# id-range buckets: coarse ranges of a group, each cut again into fine ranges
COARSE_BUCKETS = 1 << 12
FINE_BUCKETS = 1 << 12
# Cut keys that are sent to every task; where there are more, both sides are shuffled.
SENT_KEYS = 20_000
# Rows that one task sorts for their ranks.
TASK_ROWS = 1 << 19


def _offsets(df: DataFrame, by: Sequence[str], bucket: str) -> DataFrame:
    """Rows of each bucket, of the buckets before it, and of its group."""
    keys = list(by) + [bucket]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    running = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    return counts.select(
        *keys, "_bucket_rows",
        F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(whole).alias("_group_rows"),
    )


def _with_offsets(df: DataFrame, by: Sequence[str], bucket: str, task_rows: int) -> DataFrame:
    """``df`` with the offsets of its buckets, dealt by bucket to tasks of about ``task_rows`` rows at most."""
    spark = df.sparkSession
    offsets = materialize(_offsets(df, by, bucket))
    tasks = -(-(offsets.agg(F.sum("_bucket_rows")).first()[0] or 0) // task_rows)
    if tasks > task_slots(spark):
        # Spark would merge small partitions until there is one for each core, however many rows that is.
        df = df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *by, bucket)
    return join_rows(df, offsets.drop("_bucket_rows"), [*by, bucket])


def global_rank(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    by: Sequence[str] = (),
    rank_col: str = "rank",
    count_col: str = "n_rows",
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add a 0-based rank in ``order`` within ``by`` groups, and the group size.

    ``bucket`` must be non-decreasing in ``order`` (it is the leading part of
    the sort key), so that numbering inside buckets plus bucket offsets equals
    the global rank.
    """
    staged = df.withColumn("_bucket", bucket)
    staged = _with_offsets(staged, by, "_bucket", task_rows)
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return staged.withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long")
    ).withColumnRenamed("_group_rows", count_col).drop("_bucket", "_offset")


def rank_by_hash(
    df: DataFrame,
    id_col: str,
    seed,
    by: Sequence[str] = (),
    rank_col: str = "rank",
    count_col: str = "n_rows",
    hash_col: str = "_h",
) -> DataFrame:
    """Rank rows by ``(fold_hash(seed, id), id)``, from 0, within ``by``.

    The input is read twice, for the bucket counts with its id only; write it
    first if it is costly to compute.
    """
    hashed = df.withColumn(hash_col, fold_hash(seed, id_col))
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - BUCKET_BITS)
    ranked = global_rank(hashed, [hash_col, id_col], bucket, by, rank_col, count_col)
    return ranked.drop(hash_col) if hash_col.startswith("_") else ranked


def _range_bucket(value: Column, lo: Column, hi: Column, n: int) -> Column:
    """Equal-width bucket of ``value`` in ``[lo, hi]``: monotone in ``value``."""
    span = (hi.cast("double") - lo.cast("double")) + F.lit(1.0)
    pos = (value.cast("double") - lo.cast("double")) / span
    return F.least(F.floor(pos * F.lit(float(n))), F.lit(n - 1)).cast("long")


def _with_key_buckets(df: DataFrame, id_col: str, by: Sequence[str], bucket: str) -> DataFrame:
    """``df`` with a bucket that does not fall as the id rises.

    Buckets come from two levels of equal-width id ranges: the group's
    [min, max] is cut into coarse ranges, and each coarse range is cut again
    between its own smallest and largest id.  Both levels are monotone in the
    id, and the second one spreads clustered or widely gapped ids (which a
    single equal-width cut would pile into a few buckets) over many window
    partitions.
    """
    keys = list(by)
    ident = F.col(id_col)
    if keys:
        bounds = materialize(df.groupBy(*keys).agg(F.min(id_col).alias("_id_min"), F.max(id_col).alias("_id_max")))
        # A few groups hold many rows each, which a shuffle by group would gather in a few tasks.
        staged = df.join(F.broadcast(bounds), keys) if bounds.count() <= SENT_KEYS else join_rows(df, bounds, keys)
    else:
        # a single group: its two bounds are plain numbers
        lo, hi = df.agg(F.min(id_col), F.max(id_col)).first()
        staged = df.withColumn("_id_min", F.lit(lo).cast("long")).withColumn("_id_max", F.lit(hi).cast("long"))
    staged = staged.withColumn("_coarse", _range_bucket(ident, F.col("_id_min"), F.col("_id_max"), COARSE_BUCKETS))
    inner = staged.groupBy(*keys, "_coarse").agg(F.min(id_col).alias("_c_min"), F.max(id_col).alias("_c_max"))
    staged = join_rows(staged, inner, keys + ["_coarse"])
    fine = F.col("_coarse") * F.lit(FINE_BUCKETS) + _range_bucket(ident, F.col("_c_min"), F.col("_c_max"), FINE_BUCKETS)
    return staged.withColumn(bucket, fine).drop("_id_min", "_id_max", "_coarse", "_c_min", "_c_max")


def rank_by_key(
    df: DataFrame,
    id_col: str,
    by: Sequence[str] = (),
    rank_col: str = "rank",
    count_col: str = "n_rows",
) -> DataFrame:
    """Rank rows by ``id_col`` ascending, from 0, within ``by``."""
    staged = _with_key_buckets(df, id_col, by, "_place")
    return global_rank(staged, [id_col], F.col("_place"), by, rank_col, count_col).drop("_place")


def cut(df: DataFrame, id_col: str, starts: Callable[[Column], Column], seed=None, by: Sequence[str] = (),
        part_col: str = "part") -> DataFrame:
    """Cut each ``by`` group into consecutive parts, numbered from 0 in ``part_col``.

    Rows are ordered by ``(fold_hash(seed, id), id)``, or by id alone without a seed.
    ``starts`` maps the number of rows of a group to an array of the ranks, from 0, at which
    parts after the first begin.  Rows that share an id share a part.  The input is read
    twice, the first time for its ids alone.
    """
    keys = list(by)
    hashed = [] if seed is None else [fold_hash(seed, id_col).alias("_hash")]
    order = ["_hash", "_id"] if hashed else ["_id"]
    staged = df.select(*keys, F.col(id_col).alias("_id"), *hashed)
    staged = materialize(_with_key_buckets(staged, "_id", keys, "_bucket")) if seed is None else staged.withColumn(
        "_bucket", F.shiftright("_hash", HASH_BITS - BUCKET_BITS))
    counts = _offsets(staged, keys, "_bucket").withColumn("_starts", F.filter(
        starts(F.col("_group_rows")), lambda s: (s > 0) & (s >= F.col("_offset")) & (
            s < F.col("_offset") + F.col("_bucket_rows")))).where(F.size("_starts") > 0)
    rank = F.col("_offset") + F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)) - 1
    first = join_rows(staged, counts, [*keys, "_bucket"]).withColumn("_rank", rank).where(
        F.array_contains("_starts", F.col("_rank").cast("long"))).select(*keys, *order)
    own = F.struct(*([fold_hash(seed, id_col).alias("_hash")] if hashed else []), F.col(id_col).alias("_id"))
    part = lambda cuts: F.size(F.filter(cuts, lambda c: c <= own)).cast("int")
    if not keys:
        cuts = [F.struct(*[F.lit(row[c]).cast(first.schema[c].dataType).alias(c) for c in order]) for row in first.collect()]
        return df.withColumn(part_col, part(F.array(*cuts)) if cuts else F.lit(0))
    found = first.limit(SENT_KEYS + 1).collect()
    if len(found) <= SENT_KEYS:
        groups: dict = {}
        for row in found:
            name = tuple("NaN" if row[c] != row[c] else row[c] for c in keys)  # NaN is one group
            groups.setdefault(name, (*[row[c] for c in keys], []))[-1].append(tuple(row[c] for c in order))
        cuts = T.ArrayType(T.StructType([first.schema[c] for c in order]))
        first = F.broadcast(df.sparkSession.createDataFrame(
            list(groups.values()), T.StructType([first.schema[c] for c in keys] + [T.StructField("_cuts", cuts)])))
    else:
        first = first.groupBy(*keys).agg(F.collect_list(F.struct(*order)).alias("_cuts"))
    # Rows without a group belong nowhere; a group of one row has no cut.
    grouped = reduce(lambda rows, c: rows.where(F.col(c).isNotNull()), keys, df)
    return grouped.join(first, keys, "left").withColumn(part_col, F.when(
        F.col("_cuts").isNull(), 0).otherwise(part(F.col("_cuts")))).drop("_cuts")


def _fold_starts(k: int) -> Callable[[Column], Column]:
    """First ranks of ``k`` consecutive folds, of which the first ``n mod k`` are one row longer."""
    return lambda n: F.array(*[(F.floor(n / k) * f + F.least(F.lit(f), n % k)).cast("long") for f in range(1, k)])


def fold_of_rank(rank: Column, n: Column, k: int | Column) -> Column:
    """Fold number when ``n`` ranked rows are cut into ``k`` consecutive folds
    and the first ``n mod k`` folds are one row longer."""
    kk = k if isinstance(k, Column) else F.lit(k)
    base = F.floor(n / kk).cast("long")
    rem = (n - base * kk).cast("long")
    big = rem * (base + 1)
    return (
        F.when(rank < big, F.floor(rank / (base + 1)))
        .otherwise(rem + F.floor((rank - big) / F.greatest(base, F.lit(1))))
        .cast("int")
    )


def kfold_by_hash(df: DataFrame, id_col: str, k: int, seed=42, by: Sequence[str] = (),
                  fold_col: str = "fold_id") -> DataFrame:
    """Seeded pseudo-random folds of near-equal size (``by`` groups cut apart)."""
    return cut(df, id_col, _fold_starts(k), seed, by, fold_col)


def kfold_by_key(df: DataFrame, id_col: str, k: int, by: Sequence[str] = (),
                 fold_col: str = "fold_id") -> DataFrame:
    """Folds of consecutive rows in id order (``by`` groups cut apart)."""
    return cut(df, id_col, _fold_starts(k), None, by, fold_col)
