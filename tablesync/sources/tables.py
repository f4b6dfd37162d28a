"""Reading sources and publishing replica snapshots.

A replica on plain Parquet is never rewritten in place: overwriting a path
while reading it fails and leaves the folder empty. Every write goes to a
new snapshot folder, and the hub's control row records which folder is
current only after the write has committed. Readers of the old snapshot are
never disturbed, and a failed write publishes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.session import own_folder, remove_run_folder


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    recursive: bool = False) -> DataFrame | None:
    """A Parquet table, or None if its path does not exist.

    The path is looked up with Spark's own file systems, so this holds for any storage that it can read.
    """
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found):
        return None
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given.

    A declared schema means the job sees exactly the columns and types it was
    written for, and reads no footer to infer them.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_source(spark: SparkSession, ref: str | DataFrame, columns: list[str] | None = None,
                where: str | F.Column | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read a source with a column list and a predicate applied at the source.

    ``ref`` is a path, a catalog table name (``fmt='table'``), a JDBC table
    (``fmt='jdbc'`` with ``url`` and ``dbtable`` in ``options``) or an existing
    DataFrame. The projection and filter are declared on the DataFrame, so
    Catalyst pushes them into the Parquet scan or the JDBC query.
    """
    if isinstance(ref, DataFrame):
        df = ref
    elif fmt == "table":
        df = spark.table(ref)
    elif fmt == "jdbc":
        df = spark.read.format("jdbc").options(**(options or {})).load()
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(ref)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def write_snapshot(df: DataFrame, table_root: str, count: bool = True) -> tuple[str, int | None]:
    """Write ``df`` as a new snapshot folder under ``table_root``.

    Returns the folder and the number of rows written, counted while writing
    (``observe``), so the data is read once. The folder name is fresh, so a
    concurrent reader of the previous snapshot is never affected. What a failed write leaves is removed.
    """
    location = own_folder(f"{table_root.rstrip('/')}/snapshot-{uuid.uuid4().hex}")
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    try:
        rows = df.observe(obs, F.count(F.lit(1)).alias("rows")) if count else df
        rows.write.mode("errorifexists").parquet(location)
    except Exception:
        remove_run_folder(df.sparkSession, location)
        raise
    return location, int(obs.get["rows"]) if count else None
