"""Jobs over the shared star-schema tables (orders, customer, lineitem, ...).

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write do so
under a fresh folder of the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.operators import compare, integrity
from tablesync.operators.columns import conform_types, stringify_columns
from tablesync.plans import jobs
from tablesync.session import new_run_folder
from tablesync.sources.state import SyncState
from tablesync.sources.tables import read_if_present
from tablesync.streaming.feed_sync import FeedTarget, run_feed

# Declared single-column keys of the shared tables; lineitem's declared key
# (l_orderkey, l_linenumber) is composite.
DECLARED_KEYS = {"region": ("r_regionkey",), "nation": ("n_nationkey",), "customer": ("c_custkey",),
                 "supplier": ("s_suppkey",), "part": ("p_partkey",), "orders": ("o_orderkey",),
                 "lineitem": ("l_orderkey", "l_linenumber")}
SHARED_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")

# Narrower target types for a copy of part.
PART_TARGET_TYPES = {"p_partkey": "bigint", "p_name": "varchar(55)", "p_brand": "varchar(10)",
                     "p_type": "varchar(25)", "p_size": "smallint", "p_retailprice": "decimal(12,2)"}

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("props", T.StringType())])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lineitem_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated values of lineitem's declared composite key."""
    return compare.key_violations(read(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


def conform_part_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """part converted to narrower target types; any misfit fails the copy."""
    return conform_types(read(spark, data_dir, "part"), PART_TARGET_TYPES)


def stringify_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """embeddings with the vector rendered as a JSON array string."""
    return stringify_columns(read(spark, data_dir, "embeddings"), ["embedding"])


def _spec(spark, data_dir, state: SyncState, name: str, keys=()) -> jobs.TableSpec:
    source = read(spark, data_dir, name)
    return jobs.TableSpec(target=f"[replica].[dbo].[{name}]", source_name=f"[dbo].[{name}]", source=source,
                          target_schema=source.schema, target_root=f"{state.folder}/data/{name}",
                          keys=tuple(keys))


def _listed(spark: SparkSession, path: str) -> bool:
    """Whether the path exists, readable or not."""
    return read_if_present(spark, path, T.StructType()) is not None


class _SharedTable:
    """Reads a table when its own sync runs, so an unreadable one fails alone."""

    def __init__(self, spark: SparkSession, data_dir: str, state: SyncState, name: str):
        self.target, self.source_name = f"[replica].[dbo].[{name}]", f"[dbo].[{name}]"
        self._inputs = (spark, data_dir, state, name, DECLARED_KEYS.get(name, ()))

    def __call__(self) -> jobs.TableSpec:
        return _spec(*self._inputs)


def _state(spark: SparkSession, purpose: str) -> SyncState:
    return SyncState(spark, f"{new_run_folder(spark, purpose)}/state")


def full_refresh_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIMPLE-mode copy of the keyless lineitem table; returns the new target."""
    state = _state(spark, "lineitem")
    spec = _spec(spark, data_dir, state, "lineitem")
    result = jobs.full_refresh(spec, state)
    return spark.read.schema(spec.target_schema).parquet(result.location)


def orders_batched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """BATCH-mode load of orders in key ranges of 200,000 rows; returns the ranges."""
    state = _state(spark, "orders")
    result = jobs.batched_load(_spec(spark, data_dir, state, "orders", ("o_orderkey",)), state, 200_000)
    return spark.read.parquet(result.batches_location)


def sync_shared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full sync of the shared tables into new replicas, then a foreign-key check.

    Tables with a single declared key load in BATCH mode, lineitem in SIMPLE
    mode. One failure does not stop the others.
    """
    state = _state(spark, "shared")
    present = [n for n in SHARED_TABLES if _listed(spark, f"{data_dir}/{n}.parquet")]
    results = jobs.sync_tables([_SharedTable(spark, data_dir, state, n) for n in present], state)
    targets = {n: spark.read.parquet(r.location) for n, r in zip(present, results) if r.is_ok}
    declared = read_if_present(spark, f"{data_dir}/fk_decl.parquet")
    if declared is not None and targets:
        decls = [r.asDict() for r in declared.collect()]
        integrity.check_foreign_keys(targets, decls).write.mode("errorifexists") \
            .parquet(f"{state.folder}/foreign_key_check")
    rows = [(n, r.mode, r.rows_affected, r.is_ok) for n, r in zip(present, results)]
    return spark.createDataFrame(rows, "table_name string, mode string, rows_written bigint, is_ok boolean")


def events_stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """events applied as a change stream keyed by user: the latest event per user wins."""
    run = new_run_folder(spark, "events")
    schema = T.StructType([EVENTS["user_id"], EVENTS["event_id"], EVENTS["ts"], EVENTS["event_type"],
                           EVENTS["value"], EVENTS["props"]])
    spec = jobs.TableSpec(target="[replica].[dbo].[last_event]", source_name="[dbo].[events]", source=None,
                          target_schema=schema, target_root=f"{run}/data", keys=("user_id",), version="event_id",
                          applied="event_id")
    target = FeedTarget(spec, SyncState(spark, f"{run}/state"))
    run_feed(spark, f"{data_dir}/{{events.parquet}}", EVENTS, target, f"{run}/checkpoint")
    return target.published()
