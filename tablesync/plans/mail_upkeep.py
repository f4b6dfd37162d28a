"""Upkeep of the mail hub's replicas: repair, discovery of tables, columns of their own, and history.

Like the jobs in ``mail_hub``, each takes ``(spark, data_dir)``, only reads that folder, and writes under the
shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.names import HUB_DATABASE, name_parts, split_name_text
from tablesync.functions.times import ntz_literal
from tablesync.operators import drift, integrity
from tablesync.plans import jobs, mail_hub
from tablesync.plans.merge import net_changes
from tablesync.session import new_run_folder
from tablesync.sources import hub_tables as H
from tablesync.sources.state import SyncState
from tablesync.sources.tables import read_if_present, write_snapshot
from tablesync.streaming.history import append_versions, version_history

# The replica with two computed columns of its own.
REPLICA_WITH_COMPUTED = T.StructType(H.MAIL_LOG_REPLICA.fields + [
    T.StructField("sent_on", T.DateType()), T.StructField("status_note", T.StringType())])
COMPUTED = {"sent_on": "CAST(sent_at AS DATE)", "status_note": "concat(delivery_status, ': ', local_note)"}

# The states of a mail that has not reached its recipient.
UNDELIVERED = ("queued", "bounced", "failed")


def sync_with_defaults_and_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental mail log sync into a replica with column defaults and computed columns; returns the replica."""
    state = mail_hub._seeded_state(spark, data_dir)
    spec = replace(mail_hub._mail_log_spec(spark, data_dir, state), target_schema=REPLICA_WITH_COMPUTED,
                   defaults={"local_note": "new", "copied_at": ntz_literal(mail_hub.REPORT_TIME)}, computed=COMPUTED)
    result = jobs.incremental_sync(spec, state, deletes=True)
    return spark.read.schema(REPLICA_WITH_COMPUTED).parquet(result.location)


def sync_filtered_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental sync of a replica of undelivered mail only; returns the replica.

    The source is a view with a filter, and the replica starts from the complete one. A mail that gets delivered leaves
    the view, and so the replica, like a deleted one.
    """
    state = mail_hub._seeded_state(spark, data_dir)
    spec, undelivered = mail_hub._mail_log_spec(spark, data_dir, state), F.col("delivery_status").isin(*UNDELIVERED)
    start, _ = write_snapshot(mail_hub.table(spark, data_dir, "mail_log_replica").where(undelivered), spec.target_root)
    state.record(mail_hub.MAIL_TARGET, location=start)
    result = jobs.incremental_sync(replace(spec, source=spec.source.where(undelivered)), state, deletes=True)
    return spark.read.schema(H.MAIL_LOG_REPLICA).parquet(result.location)


def replica_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that an incremental sync of the mail log really changed, as saved for consumers of the replica."""
    state = mail_hub._seeded_state(spark, data_dir)
    spec = mail_hub._mail_log_spec(spark, data_dir, state)
    spec = replace(spec, change_batches=f"{state.folder}/changes")
    result = jobs.incremental_sync(spec, state, deletes=True)
    if result.changes_location is None:  # the replica was current
        none = mail_hub.table(spark, data_dir, "mail_log_replica").where("false")
        return net_changes(none, none, none.select("log_id", F.lit("").alias("_action")), ["log_id"],
                           [c for c in mail_hub.COPIED_MAIL_COLUMNS if c != "log_id"])
    return spark.read.parquet(result.changes_location)


def adopt_source_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the mail log replica the source's workflow_id, also for old rows, then sync it; returns the replica."""
    return _adopt_workflow(spark, data_dir)[0]


def _adopt_workflow(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The replica with the adopted column, and the column catalog that lists it."""
    state = mail_hub._seeded_state(spark, data_dir)
    spec = jobs.adopt_columns(mail_hub._mail_log_spec(spark, data_dir, state), state, ["workflow_id"])
    drift.with_adopted_columns(mail_hub.table(spark, data_dir, "column_catalog"), split_name_text(mail_hub.MAIL_SOURCE),
                               {**split_name_text(mail_hub.MAIL_TARGET), "server": None}, ["workflow_id"]) \
        .write.mode("errorifexists").parquet(f"{state.folder}/column_catalog")
    result = jobs.incremental_sync(spec, state)
    return (spark.read.schema(spec.target_schema).parquet(result.location),
            spark.read.schema(H.COLUMN_CATALOG).parquet(f"{state.folder}/column_catalog"))


def repair_mail_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the mail log replica from its source; returns the replica with what was done to each row."""
    state = mail_hub._seeded_state(spark, data_dir)
    result, actions = jobs.repair_table(mail_hub._mail_log_spec(spark, data_dir, state), state)
    done = actions.where("_action <> 'delete'").select(
        "log_id", F.when(F.col("_action") == "insert", "inserted").otherwise("corrected").alias("action"))
    return (spark.read.schema(H.MAIL_LOG_REPLICA).parquet(result.location).join(done, "log_id", "left")
                 .withColumn("action", F.coalesce("action", F.lit("untouched"))))


def stream_mail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every mail row in the change feed, read as a stream; returns the history table."""
    run = new_run_folder(spark, "history")
    feed = spark.readStream.schema(H.MAIL_FEED).parquet(mail_hub.feed_path(data_dir))
    append_versions(feed, f"{run}/versions", f"{run}/checkpoint")
    history = version_history(spark.read.schema(H.MAIL_FEED).parquet(f"{run}/versions"),
                              mail_hub.table(spark, data_dir, "mail_log"), "log_id", "row_version")
    history.write.mode("errorifexists").parquet(f"{run}/history")
    return spark.read.schema(history.schema).parquet(f"{run}/history")


def discovered_tables(catalog: DataFrame) -> DataFrame:
    """Replica tables with a same-named source table on the mail server: both names, and the lower-case ones."""
    def named(rows: DataFrame, column: str, prefix: str) -> DataFrame:
        quoted = [F.concat(F.lit("["), F.replace(c, F.lit("]"), F.lit("]]")), F.lit("]"))
                  for c in (F.col("schema_name"), F.col("table_name"))]
        return rows.groupBy(F.lower("schema_name").alias("schema"), F.lower("table_name").alias("table")) \
            .agg(F.min(F.concat(F.lit(prefix), quoted[0], F.lit("."), quoted[1])).alias(column))

    database, server = F.lower("database"), F.lower("server")
    targets = named(catalog.where(server.isNull() & (database == HUB_DATABASE)), "target_table", f"[{HUB_DATABASE}].")
    sources = named(catalog.where((server == mail_hub.MAIL_SERVER.lower()) & (database == "mailhub")),
                    "source_table", f"[{mail_hub.MAIL_SERVER}].[mailhub].")
    return targets.join(sources, ["schema", "table"]).where(F.col("table") != "sysdiagrams")


def sync_discovered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every replica table that has a same-named source table, then check foreign keys on the new replicas.

    Registered targets go on from their control row, others are registered. One failure stops no other table.
    """
    found = discovered_tables(mail_hub.table(spark, data_dir, "column_catalog"))
    tables = found.collect()
    control = mail_hub.table(spark, data_dir, "copy_control")
    name = name_parts(F.col("target_table"))
    registered = control.where(name["server"].isNull() & (F.lower(name["database"]) == HUB_DATABASE)) \
        .withColumns({"schema": F.lower(name["schema"]), "table": F.lower(name["table"])}) \
        .drop("target_table").join(found.drop("source_table"), ["schema", "table"]).dropDuplicates(["target_table"])
    state = SyncState(spark, f"{new_run_folder(spark, 'discovered')}/state")
    state.seed(registered, {t["target_table"]: f"{data_dir}/{mail_hub.REPLICA_TABLES[t['table']]}.parquet"
                            for t in tables if t["table"] in mail_hub.REPLICA_TABLES})
    results = jobs.sync_tables([_discovered_spec(spark, data_dir, state, t) for t in tables], state)
    done = {t["table"]: spark.read.parquet(r.location) for t, r in zip(tables, results) if r.is_ok}
    orphans: dict[str, int] = {}
    if done:
        keys = [k.asDict() for k in mail_hub.table(spark, data_dir, "fk_decl").collect()]
        for key in integrity.check_foreign_keys(done, keys).collect():
            child = key["child_table"].lower()
            orphans[child] = orphans.get(child, 0) + key["orphan_rows"]
    rows = [(r.target, r.mode, r.rows_affected, orphans.get(t["table"], 0), True) if r.is_ok
            else (r.target, None, None, None, False) for t, r in zip(tables, results)]
    return spark.createDataFrame(rows, "target_table string, mode string, rows_affected bigint, "
                                       "orphan_rows bigint, is_ok boolean")


def _discovered_spec(spark: SparkSession, data_dir: str, state: SyncState, found: Row) -> mail_hub._DeferredSpec:
    name, target, source_name = found["table"], found["target_table"], found["source_table"]

    def build() -> jobs.TableSpec:
        source = read_if_present(spark, f"{data_dir}/{name}.parquet", H.HUB_SCHEMAS.get(name))
        if source is None:
            raise FileNotFoundError(f"source table {source_name} does not exist")
        schema = H.HUB_SCHEMAS[mail_hub.REPLICA_TABLES[name]] if name in mail_hub.REPLICA_TABLES else source.schema
        row, root = state.current_row(target), f"{state.folder}/data/{found['schema']}.{name}"
        if row and row["location"] is None:  # registered, but without data so far
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(f"{root}/empty")
            state.record(target, location=f"{root}/empty")
        keys, version, text_key = mail_hub._catalog_facts(spark, data_dir, source_name)
        version = mail_hub._match_names((version,), source.schema)[0] if version else None
        return jobs.TableSpec(target=target, source_name=source_name, source=source, target_schema=schema,
                              target_root=root, keys=mail_hub._match_names(keys, source.schema), version=version,
                              not_writable=(version,) if version else (), key_is_text_moved=text_key)
    return mail_hub._DeferredSpec(build, target, source_name)
