from pyspark.sql import functions as F

from tablesync.sources.tables import read_source, write_snapshot


def test_read_source_applies_columns_and_predicate(spark):
    spark.createDataFrame([(1, "a", 104), (2, "b", None), (3, "c", 104)], "id bigint, v string, t int") \
        .createOrReplaceTempView("source_rows")
    df = read_source(spark, "source_rows", columns=["id", "t"], where=F.col("t") == 104, fmt="table")
    assert df.columns == ["id", "t"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 104), (3, 104)]


def test_each_snapshot_is_a_fresh_folder_with_its_row_count(spark, scratch):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    first, rows = write_snapshot(df, f"{scratch}/t")
    second, _ = write_snapshot(df.where("id < 2"), f"{scratch}/t")
    assert rows == 5 and first != second
    assert spark.read.parquet(first).count() == 5 and spark.read.parquet(second).count() == 2
