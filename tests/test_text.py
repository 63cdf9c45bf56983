import gzip
import os

from foldwise.operators.prepare import missing_counts
from foldwise.sources.text import read_headed, read_matrix


def test_trailing_separator_gives_an_empty_column(spark, scratch):
    path = os.path.join(scratch, "m.txt")
    with open(path, "w") as fh:
        fh.write("6.0000 -1.0 0.5 \n1 2 3 \n")
    df = read_matrix(spark, path)
    assert df.columns == ["row_id", "_c0", "_c1", "_c2", "_c3"]
    rows = df.orderBy("row_id").collect()
    assert rows[0]["_c0"] == 6.0 and rows[0]["_c3"] is None and rows[1]["row_id"] == 1
    kept = [r["column_name"] for r in missing_counts(df.drop("row_id")).collect() if r["kept"]]
    assert sorted(kept) == ["_c0", "_c1", "_c2"]


def test_gzip_reads_like_plain_text(spark, scratch):
    plain, packed = os.path.join(scratch, "a.txt"), os.path.join(scratch, "a.txt.gz")
    text = "".join(f"{i} {i * 0.5}  \n" for i in range(50))
    with open(plain, "w") as fh:
        fh.write(text)
    with gzip.open(packed, "wt") as fh:
        fh.write(text)
    a = read_matrix(spark, plain, numbered_dir=os.path.join(scratch, "na")).orderBy("row_id").collect()
    b = read_matrix(spark, packed, partitions=3).orderBy("row_id").collect()
    assert a == b and a[7]["_c0"] == 7.0 and a[7]["_c2"] is None


def test_header_with_a_dot_resolves_as_one_column(spark, scratch):
    path = os.path.join(scratch, "h.tsv")
    with open(path, "w") as fh:
        fh.write("a\tScaled.level\n1\t2.5\n2\t\n")
    df = read_headed(spark, path, "\t")
    assert df.columns == ["a", "Scaled.level"]
    assert [r[0] for r in df.select("`Scaled.level`").collect()] == [2.5, None]


def test_line_numbers_follow_file_order_across_splits(spark, scratch):
    path = os.path.join(scratch, "many.txt")
    with open(path, "w") as fh:
        fh.write("".join(f"{i} {i * 2} \n" for i in range(500)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        df = read_matrix(spark, path)
        assert df.rdd.getNumPartitions() > 1
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r["row_id"], r["_c0"]) for r in rows) == [(i, float(i)) for i in range(500)]


def test_lines_are_numbered_by_file_name(spark, scratch):
    import os

    from foldwise.sources.text import read_matrix

    os.mkdir(f"{scratch}/lines")
    for name, first, count in (("a.txt", 0, 3), ("b.txt", 3, 500), ("c.txt", 503, 40)):
        with open(f"{scratch}/lines/{name}", "w") as file:
            file.writelines(f"{i} 1\n" for i in range(first, first + count))
    rows = read_matrix(spark, f"{scratch}/lines").collect()
    assert len(rows) == 543 and all(r["row_id"] == r["_c0"] for r in rows)
