"""Distributed ranking: cutting a table into consecutive ranges of N rows.

An unpartitioned window (``row_number() over (order by key)``) moves every
row to a single task. Instead the rows are written in order, once: range-partitioned,
and sorted within each file. Parquet knows every row's position in its file, so a
row's rank is that position plus the rows of the files before. Only a summary with
one row per file is put in order and broadcast; its size is bounded by the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.session import default_parallelism, new_run_folder

# Rows per range partition when the number of partitions is not given: a
# key column of this many rows is tens of megabytes, far below executor memory.
ROWS_PER_PARTITION = 5_000_000

def range_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """How many range partitions keep each one near ``rows_per_partition`` rows.

    At least the session's default parallelism. The row count of a Parquet
    scan reads only row-group metadata.
    """
    return max(default_parallelism(df.sparkSession), -(-df.count() // rows_per_partition))


def in_order(df: DataFrame, order_col: str, num_partitions: int) -> DataFrame:
    """``df`` laid out for writing: each file sorted, and all of its values before those of the next."""
    return df.repartitionByRange(num_partitions, F.col(order_col)).sortWithinPartitions(order_col)


def file_ranges(written: DataFrame, order_col: str, size: int) -> DataFrame:
    """Consecutive ranges of ``size`` ranks in a table written by :func:`in_order`.

    Returns ``(batch_no, min_key, max_key, row_count)``. Only non-empty ranges appear, numbered
    from 1; counts sum to the row count. ``written`` is read straight from its Parquet files; only the ordering
    column is, and nothing but the ranges is shuffled.
    """
    if size <= 0:
        raise ValueError("size must be positive")
    rows = written.select(F.col(order_col).alias("_key"), F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_at"))
    files = rows.groupBy("_file").agg(F.min("_key").alias("_min"), F.max("_key").alias("_max"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_min", "_max", "_file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("_file", F.coalesce(before, F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(offsets), "_file")
                .groupBy(F.floor((F.col("_before") + F.col("_at")) / size).cast("int").alias("_range"))
                .agg(F.min("_key").alias("min_key"), F.max("_key").alias("max_key"), F.count("*").alias("row_count"))
                .select((F.col("_range") + 1).alias("batch_no"), "min_key", "max_key", "row_count"))


def rank_ranges(df: DataFrame, order_col: str, size: int, num_partitions: int | None = None,
                folder: str | None = None) -> DataFrame:
    """:func:`file_ranges` of any table: its ordering column is written in order first.

    It goes to ``folder``, which the result still reads, or to a fresh one.
    """
    folder = folder or new_run_folder(df.sparkSession, "in-order")
    in_order(df.select(order_col), order_col, num_partitions or range_partitions(df)).write.parquet(folder)
    return file_ranges(df.sparkSession.read.schema(df.select(order_col).schema).parquet(folder), order_col, size)


def version_slices(pending: DataFrame, version: str, low: int | None, size: int,
                   num_partitions: int | None = None, folder: str | None = None) -> DataFrame:
    """Cut pending changes into version ranges of ``size`` rows.

    Returns ``(slice_no, low, high, row_count)``: ``high`` is the largest
    version of a full slice, and NULL (open) for a final partial slice; each
    ``low`` is the previous slice's ``high``, the first is ``low``. The window
    runs over the small slice table only. ``folder`` is that of :func:`rank_ranges`.
    """
    stats = rank_ranges(pending, version, size, num_partitions, folder)
    w = Window.orderBy("slice_no")
    high = F.when(F.col("row_count") == size, F.col("max_key"))
    return (stats.select(F.col("batch_no").alias("slice_no"), high.cast("bigint").alias("high"),
                         "row_count")
                 .select("slice_no",
                         F.coalesce(F.lag("high").over(w), F.lit(low).cast("bigint")).alias("low"),
                         "high", "row_count"))


def running_max_before(df: DataFrame, order_cols: list[str], value: str, keys: list[str] = (),
                       num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``_before``: the largest ``value`` among earlier rows of the same keys.

    "Earlier" follows ``order_cols``; (keys, order) must be unique, so earlier
    means strictly earlier. NULL when there is no earlier row.

    Distributed without a single-partition window and without one task per
    key: rows are range-partitioned by (keys, order) and checkpointed, so each
    partition holds a contiguous stretch of the order and a key with a huge
    number of rows spans several partitions. A window inside each
    (partition, keys) stretch gives the local maximum before each row; the
    carry-in from earlier stretches comes from a summary with one row per
    (partition, keys), which holds at most one row per partition for any key.
    """
    keys = list(keys)
    n = num_partitions or range_partitions(df)
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in [*keys, *order_cols]])
                .select("*", F.spark_partition_id().alias("_part"))
                .checkpoint(eager=True))
    stretch = (Window.partitionBy("_part", *keys).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select("*", F.max(value).over(stretch).alias("_local"))
    summary = ranged.groupBy("_part", *keys).agg(F.max(value).alias("_pmax"))
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_part", *keys, F.max("_pmax").over(earlier).alias("_carry"))
    return (local.join(carry, ["_part", *keys], "inner")
                 .select(*df.columns, F.greatest("_local", "_carry").alias("_before")))
