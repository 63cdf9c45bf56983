"""Delimited text readers.

* ``read_matrix``: headerless numeric text, every column double.  A line
  that ends with a separator yields one more, empty (null) column.  Row ids
  are line numbers from 0, assigned once from the read order (partition
  offsets plus positions, all in the JVM) and then written with the rows, so
  every later read sees the same ids.  Gzip files read the same way; being
  unsplittable they arrive as one partition per file and are repartitioned
  after numbering.
* ``read_headed``: text with a header line and inferred column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _first_line(spark: SparkSession, path: str) -> str:
    row = spark.read.text(path).first()
    if row is None:
        raise ValueError(f"{path} holds no lines")
    return row[0]


def number_lines(df: DataFrame, col: str = "row_id") -> DataFrame:
    """Consecutive numbers from 0 in the order of file names and lines.

    ``monotonically_increasing_id`` grows along each split of a file, but
    splits are read in the order of their sizes.  Row counts per split (one
    small row each), added up by file name and position, give each split's
    offset.  ``df`` must come straight from a file read.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_mid"))
    splits = tagged.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_file", "_start", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_off"))
    # one row per file split: a bounded table, broadcast to every task
    numbered = tagged.join(F.broadcast(offsets), ["_file", "_start"]).withColumn(
        col, (F.col("_off") + F.col("_mid")).cast("long"))
    return numbered.drop("_mid", "_file", "_start", "_off")


def read_matrix(spark: SparkSession, path: str, sep: str = " ", n_columns: int | None = None,
                numbered_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Read headerless numeric text as ``row_id, _c0, _c1, ...`` (all double).

    With ``numbered_dir`` the numbered rows are written there (parquet) and
    read back, so the line-order ids are fixed once for all later use.
    """
    width = n_columns or len(_first_line(spark, path).split(sep))
    schema = T.StructType([T.StructField(f"_c{i}", T.DoubleType()) for i in range(width)])
    raw = spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    df = number_lines(raw).select("row_id", *schema.names)
    if partitions:
        df = df.repartition(partitions, "row_id")
    if numbered_dir:
        df.write.mode("overwrite").parquet(numbered_dir)
        return spark.read.parquet(numbered_dir)
    return df


def read_headed(spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0) -> DataFrame:
    """Read text with a header line; column types are inferred (empty fields
    are null).  Column names are kept as written, dots included; refer to
    them with backticks."""
    return (spark.read.option("header", True).option("inferSchema", True).option("sep", sep)
            .option("samplingRatio", sampling_ratio).csv(path))
