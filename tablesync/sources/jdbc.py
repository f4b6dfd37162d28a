"""Relational targets over JDBC: full loads only.

Spark's JDBC writer has no upsert, so a relational target is replaced as a
whole. ``truncate`` keeps the existing table (its definition, grants and
indexes) instead of dropping and re-creating it. Its rows are removed first and
the new ones inserted in transactions of their own, so a load that fails leaves
a partial table: run it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def full_load_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                   num_partitions: int | None = None) -> int:
    """Replace every row of an existing JDBC table with ``df``; returns the rows written.

    ``num_partitions`` bounds the number of concurrent connections.
    """
    obs = Observation("jdbc_rows")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if num_partitions:
        out = out.coalesce(num_partitions)
    (out.write.format("jdbc").mode("overwrite").option("truncate", "true")
        .option("url", url).option("dbtable", table).options(**(properties or {})).save())
    return int(obs.get["rows"])


def read_jdbc(spark, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a JDBC table, split into ``num_partitions`` ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                        .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()
