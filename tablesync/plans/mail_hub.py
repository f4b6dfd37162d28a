"""Jobs and reports of a mail replication hub, run over its folder of tables.

The hub folder holds, as Parquet: the source tables (``mail_log``,
``registration``, ``mail_template``), the replica of the e-mail log
(``mail_log_replica``), its change feed (``mail_feed``) and the hub's state
(``copy_control``, ``copy_log``, ``column_catalog``, ``drift_ignore``,
``fk_decl``). Every function takes ``(spark, data_dir)`` and returns a
DataFrame. Jobs that write (syncs, stream applies, state updates) write into
a fresh folder under the shared checkpoint folder and return what they read
back from it; the hub folder itself is only read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.names import name_parts, split_name_text
from tablesync.functions.times import ntz_literal
from tablesync.functions.versions import above, parse_watermark, watermark_hex
from tablesync.operators import audit, compare, drift, integrity, reconcile
from tablesync.operators.catalog import column_catalog
from tablesync.operators.columns import align_columns
from tablesync.operators.incremental import changes_since, deleted_rows, high_water_marks, upsert
from tablesync.operators.ranking import version_slices as slice_versions
from tablesync.plans import jobs
from tablesync.session import new_run_folder
from tablesync.sources import hub_tables as H
from tablesync.sources.state import DEL_INCR, MERGE, SyncState
from tablesync.sources.tables import read_if_present, read_table
from tablesync.streaming.feed_sync import FeedTarget, run_feed

MAIL_TARGET = "[replica].[dbo].[mail_log]"
MAIL_SOURCE = "[MAILSRV01].[mailhub].[dbo].[mail_log]"
MAIL_SERVER = "MAILSRV01"
# The hub's report time for reconciliation and staleness.
REPORT_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)
SLICE_SIZE = 10_000
BATCH_SIZE = 200_000
# The replica of each source table, where the hub keeps one.
REPLICA_TABLES = {"mail_log": "mail_log_replica"}
COPIED_MAIL_COLUMNS = ("log_id", "template_id", "registration_id", "country_code", "sender_address",
                       "recipient_address", "subject", "sent_at", "delivery_status")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A hub table, read with its declared schema when it has one."""
    return read_table(spark, f"{data_dir}/{name}.parquet", H.HUB_SCHEMAS.get(name))


def _exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return read_if_present(spark, f"{data_dir}/{name}.parquet", H.HUB_SCHEMAS.get(name)) is not None


def stored_watermark(spark: SparkSession, data_dir: str, target: str = MAIL_TARGET) -> int | None:
    """The stored watermark of one target as an unsigned number (one control row)."""
    rows = table(spark, data_dir, "copy_control").where(F.col("target_table") == target) \
        .select("watermark").limit(1).collect()
    return parse_watermark(rows[0]["watermark"]) if rows else None


def _mail_source(spark, data_dir):
    return table(spark, data_dir, "mail_log")


def _replica(spark, data_dir):
    return table(spark, data_dir, "mail_log_replica")


# -- catalog, drift and planning --------------------------------------------------

def choose_sync_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIMPLE, BATCH or INCREMENTAL for every registered target's next sync."""
    return drift.choose_sync_modes(table(spark, data_dir, "copy_control"),
                                   table(spark, data_dir, "column_catalog"))


# Declared keys, identity and computed columns of the hub's stored tables.
DECLARED_KEYS = {"mail_log": ["log_id"], "mail_log_replica": ["log_id"],
                 "registration": ["registration_id"], "mail_template": ["template_id"], "mail_feed": []}
DECLARED_IDENTITY = {"mail_log": ["log_id"], "registration": ["registration_id"]}
DECLARED_COMPUTED = {"mail_log": ["row_version"]}


def build_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the hub's stored tables, with declared flags.

    Describes the tables as stored: the types are those of the files.
    """
    names = ("mail_log", "mail_log_replica", "mail_feed", "registration", "mail_template")
    schemas = {n: spark.read.parquet(f"{data_dir}/{n}.parquet").schema for n in names}
    return column_catalog(spark, schemas, DECLARED_KEYS, DECLARED_IDENTITY, DECLARED_COMPUTED)


def _drift_inputs(spark, data_dir):
    return (table(spark, data_dir, "copy_control"), table(spark, data_dir, "column_catalog"),
            table(spark, data_dir, "drift_ignore"))


def table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables on only one side of each registered database pair."""
    control, catalog, _ = _drift_inputs(spark, data_dir)
    return drift.table_drift(control, catalog)


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns on only one side, for tables on both sides of a pair."""
    control, catalog, _ = _drift_inputs(spark, data_dir)
    return drift.column_drift(control, catalog)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table and column drift minus the accepted differences."""
    return drift.schema_drift(*_drift_inputs(spark, data_dir))


def unused_drift_ignores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted differences that match no current drift."""
    return drift.unused_ignores(*_drift_inputs(spark, data_dir))


def drift_summary_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unaccepted drift counted per database pair and kind."""
    return drift.drift_summary(schema_drift(spark, data_dir))


def accept_current_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new ignore list (old rows, then current drift) and return it."""
    control, catalog, ignore = _drift_inputs(spark, data_dir)
    path = f"{new_run_folder(spark, 'drift-ignore')}/drift_ignore"
    drift.accept_drift(control, catalog, ignore).write.mode("errorifexists").parquet(path)
    return spark.read.schema(H.DRIFT_IGNORE).parquet(path)


def copy_column_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns each registered copy moves or leaves out, with both types."""
    control, catalog, _ = _drift_inputs(spark, data_dir)
    return drift.copy_column_plan(control, catalog)


def sync_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target tables with a same-named source, and whether they are registered."""
    control, catalog, _ = _drift_inputs(spark, data_dir)
    return drift.sync_candidates(control, catalog)


# -- state reports --------------------------------------------------------------

def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target's state, with names split into their parts."""
    return audit.sync_status(table(spark, data_dir, "copy_control"))


def last_error_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest logged error of every target that has one."""
    return audit.last_error_per_target(table(spark, data_dir, "copy_log"))


def daily_sync_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and rows per day and operation."""
    return audit.daily_sync_volume(table(spark, data_dir, "copy_log"))


def sync_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, rows and first/last time per target and operation."""
    return audit.sync_history_summary(table(spark, data_dir, "copy_log"))


def error_rate_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: steps logged, errors, the failing share and the last error time."""
    return audit.error_rate_by_target(table(spark, data_dir, "copy_log"))


def log_time_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-log rows whose time runs behind a row inserted before them."""
    return audit.log_time_regressions(table(spark, data_dir, "copy_log"))


def replica_lag_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replication lag per registered target, at the hub's report time.

    ``hours_since_copy`` counts from the last copy; ``pending_rows`` counts
    source rows above the stored watermark where the hub folder holds the
    source table and the watermark is set (NULL otherwise). One count per
    source, as one job.
    """
    control = table(spark, data_dir, "copy_control")
    marks = {r["target_table"]: (r["source_table"], parse_watermark(r["watermark"])) for r in
             control.where(F.col("watermark").isNotNull() & F.col("source_table").isNotNull())
                    .select("target_table", "source_table", "watermark").collect()
             if _local_source(spark, r["source_table"], data_dir)}
    parts = []
    for target, (source_name, w) in marks.items():
        name = _local_source(spark, source_name, data_dir)
        src = table(spark, data_dir, name)
        version = _catalog_facts(spark, data_dir, source_name)[1]
        if version is None:
            continue
        col = _match_names((version,), src.schema)[0]
        parts.append(src.agg(F.count_if(above(F.col(col), w)).cast("bigint").alias("pending_rows"))
                        .select(F.lit(target).alias("target_table"), "pending_rows"))
    pending = None
    for p in parts:
        pending = p if pending is None else pending.unionByName(p)
    hours = (F.timestamp_diff("MICROSECOND", F.col("last_copy_at"), ntz_literal(REPORT_TIME))
             / F.lit(3_600_000_000.0))
    base = control.select("target_table", "last_copy_at", hours.alias("hours_since_copy"), "watermark")
    if pending is None:
        return base.withColumn("pending_rows", F.lit(None).cast("bigint"))
    return base.join(pending, "target_table", "left")


def _local_source(spark: SparkSession, source_name: str | None, data_dir: str) -> str | None:
    """The hub-folder table holding a source, when the source is one of the hub's own."""
    if not source_name:
        return None
    for name in ("mail_log", "registration", "mail_template"):
        if source_name.lower() == f"[{MAIL_SERVER}].[mailhub].[dbo].[{name}]".lower() and _exists(spark, data_dir, name):
            return name
    return None


def count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered pairs whose stored counts disagree beyond 0.2%."""
    return reconcile.count_drift(table(spark, data_dir, "copy_control"))


def stale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest copy and count times, when either is over two days old."""
    return reconcile.stale_dates(table(spark, data_dir, "copy_control"), REPORT_TIME)


def stale_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered targets not copied in the two days before the report time, or never."""
    return reconcile.stale_targets(table(spark, data_dir, "copy_control"), REPORT_TIME)


def _hub_tables_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The hub's data tables under their object names, where present."""
    tables = {}
    for name in ("mail_log", "registration", "mail_template"):
        if _exists(spark, data_dir, name):
            tables[f"[{MAIL_SERVER}].[mailhub].[dbo].[{name}]"] = table(spark, data_dir, name)
    for source, replica in REPLICA_TABLES.items():
        if _exists(spark, data_dir, replica):
            tables[f"[replica].[dbo].[{source}]"] = table(spark, data_dir, replica)
    return tables


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, staleness and schema findings, one row each; nothing when healthy.

    The mail server's pairs are counted first and their counts stored, so the
    findings rest on fresh counts; other pairs are judged by their stored ones.
    """
    control, catalog, ignore = _drift_inputs(spark, data_dir)
    return reconcile.alert_report(_counted_state(spark, data_dir).current(), drift.schema_drift(control, catalog, ignore), REPORT_TIME)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One digest line per alert section with findings."""
    return reconcile.alert_digest(alert_report(spark, data_dir))


def retry_failed_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets a retry-only run attempts again: last status false or never finished.

    The retry run itself syncs each selected target whose source and target
    data the hub folder holds and records every outcome in a fresh state; the
    selection is returned as stored.
    """
    control = table(spark, data_dir, "copy_control")
    selected = audit.retry_candidates(control)
    state = _seeded_state(spark, data_dir)
    targets = [(r["target_table"], r["source_table"]) for r in
               selected.select("target_table", "source_table").collect()]
    jobs.sync_tables([_spec_builder(spark, data_dir, state, t, s) for t, s in targets], state,
                     only_failed=True)
    return selected


# -- counts and reconciliation -----------------------------------------------

def _counted_state(spark: SparkSession, data_dir: str) -> SyncState:
    """The hub's control rows, with the mail server's pairs counted and stored anew."""
    control = table(spark, data_dir, "copy_control")
    counted = reconcile.reconcile_counts(control, _hub_tables_by_name(spark, data_dir), REPORT_TIME,
                                         source_server=MAIL_SERVER)
    state = SyncState(spark, f"{new_run_folder(spark, 'reconcile')}/state")
    state.seed(control)
    state.append_rows(counted)
    return state


def reconcile_mail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source and target rows of the mail server's pairs and store them."""
    state = _counted_state(spark, data_dir)
    return state.current().where("seq > 0").select(  # the rows just stored; the first ones have 0
        "target_table", "source_table", "source_count", "target_count", "last_count_at")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts and estimated distinct key values, before keyed copies."""
    return compare.key_health({
        "mail_feed": (table(spark, data_dir, "mail_feed"), "log_id"),
        "mail_log": (table(spark, data_dir, "mail_log"), "registration_id"),
        "copy_log": (table(spark, data_dir, "copy_log"), "target_table"),
        "lineitem": (spark.read.parquet(f"{data_dir}/lineitem.parquet"), "l_orderkey"),
    })


# -- source and replica comparisons -------------------------------------------------

def replica_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys present in only one of the mail source and its replica."""
    return compare.key_diff(_mail_source(spark, data_dir), _replica(spark, data_dir), "log_id")


def replica_value_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copied columns whose values differ between source and replica, per key."""
    return compare.value_diff(_mail_source(spark, data_dir), _replica(spark, data_dir), "log_id",
                              list(COPIED_MAIL_COLUMNS[1:]))


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed versions that arrived after a newer version of the same row."""
    return compare.feed_late_arrivals(table(spark, data_dir, "mail_feed"), "log_id", "row_version",
                                      "captured_at")


def feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed versions delivered more than once."""
    return compare.feed_replays(table(spark, data_dir, "mail_feed"), "log_id", "row_version")


def orphan_mail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """mail_log rows breaking a trusted foreign key, per constraint."""
    tables = {n: table(spark, data_dir, n) for n in ("mail_log", "mail_template", "registration")}
    decls = [r.asDict() for r in table(spark, data_dir, "fk_decl")
             .where(F.col("trusted") & (F.lower("child_table") == "mail_log")).collect()]
    parts = []
    for d in decls:
        parent = tables.get(d["parent_table"].lower())
        if parent is None:
            continue
        cols = list(d["child_cols"])
        rows = integrity.orphan_rows(tables["mail_log"], parent, cols, list(d["parent_cols"]))
        parts.append(rows.select(F.lit(d["constraint_name"]).alias("constraint_name"), "log_id",
                                 F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("child_value")))
    if not parts:
        return spark.createDataFrame([], "constraint_name string, log_id bigint, child_value string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts for every trusted declared foreign key whose tables are present."""
    return _orphan_counts(spark, data_dir, {})


def _orphan_counts(spark: SparkSession, data_dir: str, replicas: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts per declared key, with replicas in place of the folder's tables of their names."""
    decls = [r.asDict() for r in table(spark, data_dir, "fk_decl").collect()]
    names = {d[side] for d in decls for side in ("child_table", "parent_table") if d["trusted"]}
    found = {n: replicas[n] if n in replicas else read_if_present(spark, f"{data_dir}/{n}.parquet", H.HUB_SCHEMAS.get(n))
             for n in sorted(names)}
    return integrity.check_foreign_keys({n: t for n, t in found.items() if t is not None}, decls)


# -- change capture ---------------------------------------------------------------

def read_source_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The password-reset mails: three columns, filtered at the scan."""
    from tablesync.sources.tables import read_source
    return read_source(spark, _mail_source(spark, data_dir), ["log_id", "template_id", "sent_at"],
                       F.col("template_id") == 104)


def align_columns_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows shaped to the replica's columns, order and types."""
    return align_columns(_mail_source(spark, data_dir), H.MAIL_LOG_REPLICA, not_writable=("row_version",))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current high version of each versioned source, as a number and as stored text."""
    marks = high_water_marks({
        "mail_log": (table(spark, data_dir, "mail_log"), "row_version"),
        "mail_feed": (table(spark, data_dir, "mail_feed"), "row_version"),
        "events": (spark.read.parquet(f"{data_dir}/events.parquet"), "event_id"),
    })
    return marks.select("*", watermark_hex(F.col("high_mark")).alias("watermark_hex"))


def changes_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows changed after the replica's stored watermark."""
    return changes_since(_mail_source(spark, data_dir), "row_version", stored_watermark(spark, data_dir))


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the replica lags: pending rows, the source's high mark and slices needed."""
    rows = table(spark, data_dir, "copy_control").where(F.col("target_table") == MAIL_TARGET) \
        .select("watermark").limit(1).collect()
    if not rows:
        return spark.createDataFrame([], "target_table string, watermark string, pending_rows bigint, "
                                         "high_mark bigint, slices bigint")
    text = rows[0]["watermark"]
    w = parse_watermark(text)
    stats = _mail_source(spark, data_dir).agg(
        F.count_if(above(F.col("row_version"), w)).cast("bigint").alias("pending_rows"),
        F.max("row_version").alias("high_mark"))
    return stats.select(
        F.lit(MAIL_TARGET).alias("target_table"), F.lit(text).cast("string").alias("watermark"),
        "pending_rows", "high_mark",
        F.ceil(F.col("pending_rows") / F.lit(SLICE_SIZE)).cast("bigint").alias("slices"))


def version_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending changes cut into consecutive version ranges of 10,000 rows."""
    w = stored_watermark(spark, data_dir)
    pending = changes_since(_mail_source(spark, data_dir), "row_version", w).select("row_version")
    return slice_versions(pending, "row_version", w, SLICE_SIZE)


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica after merging the changed rows, each row marked with its action."""
    w = stored_watermark(spark, data_dir)
    changes = align_columns(changes_since(_mail_source(spark, data_dir), "row_version", w),
                            H.MAIL_LOG_REPLICA, not_writable=("row_version",))
    return upsert(_replica(spark, data_dir), changes, ["log_id"], COPIED_MAIL_COLUMNS, with_action=True)


def propagate_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica rows whose key no longer exists in the source."""
    return deleted_rows(_replica(spark, data_dir), _mail_source(spark, data_dir), ["log_id"]) \
        .select("log_id", "copied_at")


# -- sync jobs ----------------------------------------------------------------

def _seeded_state(spark: SparkSession, data_dir: str) -> SyncState:
    """A fresh hub state started from the stored control rows.

    The mail log target's data is the stored replica.
    """
    state = SyncState(spark, f"{new_run_folder(spark, 'hub')}/state")
    state.seed(table(spark, data_dir, "copy_control"),
               {MAIL_TARGET: f"{data_dir}/mail_log_replica.parquet"})
    return state


def _catalog_facts(spark, data_dir, source_name: str) -> tuple[tuple[str, ...], str | None, bool]:
    """Key columns, row-version column and whether the key is a text-moved type."""
    want = split_name_text(source_name)
    cat = table(spark, data_dir, "column_catalog")
    cond = (F.lower("database") == (want["database"] or "").lower()) \
        & (F.lower("table_name") == (want["table"] or "").lower())
    cond &= (F.lower("server") == want["server"].lower()) if want["server"] else F.col("server").isNull()
    if want["schema"]:
        cond &= F.lower("schema_name") == want["schema"].lower()
    rows = cat.where(cond).select("column_name", "data_type", "is_key").distinct().collect()
    keys = tuple(sorted({r["column_name"] for r in rows if r["is_key"]}))
    versions = [r["column_name"] for r in rows if (r["data_type"] or "").lower() == drift.ROW_VERSION_TYPE]
    text_key = any(r["is_key"] and (r["data_type"] or "").lower() in drift.TEXT_MOVED_TYPES for r in rows)
    return keys, (versions[0] if versions else None), text_key


def _match_names(names: tuple[str, ...], schema: T.StructType) -> tuple[str, ...]:
    by_lower = {f.name.lower(): f.name for f in schema.fields}
    return tuple(by_lower.get(n.lower(), n) for n in names)


def _mail_spec(spark, data_dir, state: SyncState, target: str, source_name: str,
               source_table: str, use_catalog: bool = True) -> jobs.TableSpec:
    """The spec of one hub target; fails when its source or target data is missing."""
    if not _exists(spark, data_dir, source_table):
        raise FileNotFoundError(f"source table {source_name} does not exist")
    row = state.current_row(target)
    location = row.get("location") if row else None
    if location is None:
        raise FileNotFoundError(f"target table {target} does not exist")
    source = table(spark, data_dir, source_table)
    replica = REPLICA_TABLES.get(source_table, source_table)
    target_schema = H.HUB_SCHEMAS[replica] if replica in H.HUB_SCHEMAS else spark.read.parquet(location).schema
    keys, version, text_key = _catalog_facts(spark, data_dir, source_name) if use_catalog else ((), None, False)
    keys = _match_names(keys, source.schema)
    version = _match_names((version,), source.schema)[0] if version else None
    not_writable = (version,) if version else ()
    return jobs.TableSpec(target=target, source_name=source_name, source=source, target_schema=target_schema,
                          target_root=f"{state.folder}/data/{source_table}", keys=keys, version=version,
                          not_writable=not_writable, key_is_text_moved=text_key)


class _DeferredSpec:
    """Builds a target's spec when the sync runs, so a missing table fails on its own."""

    def __init__(self, build, target: str, source_name: str | None):
        self._build, self.target, self.source_name = build, target, source_name

    def __call__(self):
        return self._build()


def _spec_builder(spark, data_dir, state, target: str, source_name: str | None) -> _DeferredSpec:
    def build():
        if source_name is None:
            raise ValueError(f"target {target} has no source")
        src_table = split_name_text(source_name)["table"]
        return _mail_spec(spark, data_dir, state, target, source_name, src_table)
    return _DeferredSpec(build, target, source_name)


def _mail_log_spec(spark, data_dir, state) -> jobs.TableSpec:
    return _mail_spec(spark, data_dir, state, MAIL_TARGET, MAIL_SOURCE, "mail_log")


def _run_incremental(spark, data_dir, deletes: bool, slice_size=None):
    state = _seeded_state(spark, data_dir)
    result = jobs.incremental_sync(_mail_log_spec(spark, data_dir, state), state, deletes=deletes,
                                   slice_size=slice_size)
    return state, result


def sync_mail_log_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental sync of the e-mail log replica with deletes; returns the new replica."""
    _, result = _run_incremental(spark, data_dir, deletes=True)
    return spark.read.schema(H.MAIL_LOG_REPLICA).parquet(result.location)


def sync_mail_log_incremental_keep_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental sync without delete propagation; returns the new replica."""
    _, result = _run_incremental(spark, data_dir, deletes=False)
    return spark.read.schema(H.MAIL_LOG_REPLICA).parquet(result.location)


def sync_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step-log rows one incremental sync with deletes appends."""
    state, _ = _run_incremental(spark, data_dir, deletes=True)
    return state.log_table().where(F.col("operation").isin(DEL_INCR, MERGE)) \
        .select("operation", "source_table", "target_table", "rows_affected")


def sync_mail_log_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliced sync stopped after its first slice, restarted from the saved state, run once more.

    Each run opens the state folder anew, as a restarted process does.
    """
    state = _seeded_state(spark, data_dir)
    spec = _mail_log_spec(spark, data_dir, state)
    jobs.incremental_sync(spec, state, deletes=True, slice_size=SLICE_SIZE, max_slices=1)
    state = SyncState(spark, state.folder)
    jobs.incremental_sync(_mail_log_spec(spark, data_dir, state), state, deletes=True, slice_size=SLICE_SIZE)
    state = SyncState(spark, state.folder)
    final = jobs.incremental_sync(_mail_log_spec(spark, data_dir, state), state, deletes=True,
                                  slice_size=SLICE_SIZE)
    return spark.read.schema(H.MAIL_LOG_REPLICA).parquet(final.location)


def sync_then_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental sync with deletes, then source and replica counts stored in control."""
    state, result = _run_incremental(spark, data_dir, deletes=True)
    tables = {MAIL_SOURCE: _mail_source(spark, data_dir),
              MAIL_TARGET: spark.read.schema(H.MAIL_LOG_REPLICA).parquet(result.location)}
    counted = reconcile.reconcile_counts(state.current().where(F.col("target_table") == MAIL_TARGET)
                                         .select(*H.COPY_CONTROL.fieldNames()), tables, REPORT_TIME)
    row = counted.collect()[0]
    state.record(MAIL_TARGET, source_count=row["source_count"], target_count=row["target_count"],
                 last_count_at=row["last_count_at"])
    return state.current().where(F.col("target_table") == MAIL_TARGET).select(
        "target_table", "source_count", "target_count",
        (F.col("source_count") - F.col("target_count")).alias("difference"))


def sync_table_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main entry point for the e-mail log target: choose the mode, run it, report."""
    state = _seeded_state(spark, data_dir)
    result = jobs.sync_table(_mail_log_spec(spark, data_dir, state), state, deletes=True)
    row = (result.target, result.mode, result.rows_deleted, result.rows_affected, result.new_watermark,
           result.is_ok)
    return spark.createDataFrame([row], "target_table string, mode string, rows_deleted bigint, "
                                        "rows_affected bigint, new_watermark string, is_ok boolean")


def sync_all_mail_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every target of the mail server, past failures; then check foreign keys."""
    control = table(spark, data_dir, "copy_control")
    targets = [(r["target_table"], r["source_table"]) for r in control.where(
        F.lower(name_parts(F.col("source_table"))["server"]) == MAIL_SERVER.lower())
        .select("target_table", "source_table").collect()]
    state = _seeded_state(spark, data_dir)
    results = jobs.sync_tables([_spec_builder(spark, data_dir, state, t, s) for t, s in targets], state)
    fk_report = f"{state.folder}/foreign_key_check"
    replicas = {split_name_text(r.target)["table"]: spark.read.parquet(r.location) for r in results if r.is_ok}
    _orphan_counts(spark, data_dir, replicas).write.mode("errorifexists").parquet(fk_report)
    rows = [(r.target, r.mode if r.is_ok else None, r.rows_affected if r.is_ok else None, r.is_ok,
             None if r.is_ok else r.message) for r in results]
    return spark.createDataFrame(rows, "target_table string, mode string, rows_affected bigint, "
                                       "is_ok boolean, message string")


def full_refresh_mail_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIMPLE-mode reload of the e-mail log replica; returns the new replica."""
    state = _seeded_state(spark, data_dir)
    spec = _mail_log_spec(spark, data_dir, state)
    result = jobs.full_refresh(spec, state)
    return spark.read.schema(H.MAIL_LOG_REPLICA).parquet(result.location)


def batched_load_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """BATCH-mode full load of registration into a new copy; returns its key ranges."""
    state = _seeded_state(spark, data_dir)
    source = table(spark, data_dir, "registration")
    spec = jobs.TableSpec(target="[replica].[dbo].[registration]",
                          source_name="[MAILSRV01].[mailhub].[dbo].[registration]", source=source,
                          target_schema=H.REGISTRATION, target_root=f"{state.folder}/data/registration",
                          keys=("registration_id",))
    result = jobs.batched_load(spec, state, BATCH_SIZE)
    return spark.read.parquet(result.batches_location)


# -- change feed ------------------------------------------------------------

def feed_path(data_dir: str, name: str = "mail_feed") -> str:
    """A stream path naming exactly one feed table file (a glob of one name)."""
    return f"{data_dir}/{{{name}.parquet}}"


def _feed_target(spark: SparkSession, root: str) -> FeedTarget:
    """An empty replica with the mail log's own columns, kept from its feed."""
    spec = jobs.TableSpec(target=MAIL_TARGET, source_name=MAIL_SOURCE, source=None, target_schema=H.MAIL_LOG,
                          target_root=f"{root}/data", keys=("log_id",), version="row_version", applied="row_version")
    return FeedTarget(spec, SyncState(spark, f"{root}/state"))


def stream_sync_mail_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mail feed, read as a stream, to an empty keyed target."""
    run = new_run_folder(spark, "feed")
    target = _feed_target(spark, run)
    run_feed(spark, feed_path(data_dir), H.MAIL_FEED, target, f"{run}/checkpoint")
    return target.published()


def stream_sync_then_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream-synced target, then hard deletes from the source snapshot.

    Deletions never reach the feed, so target keys missing from the source
    snapshot are removed afterwards and the result is committed as the
    target's new snapshot.
    """
    run = new_run_folder(spark, "feed-deletes")
    target = _feed_target(spark, run)
    run_feed(spark, feed_path(data_dir), H.MAIL_FEED, target, f"{run}/checkpoint")
    jobs.remove_deleted(replace(target.spec, source=_mail_source(spark, data_dir)), SyncState(spark, target.state.folder))
    return target.published()


def stream_sync_replica_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the existing replica current from the feed, starting at its stored watermark.

    The feed saves its own mark with the changes of each batch; the watermark, from which syncs
    start, stays.
    """
    state = _seeded_state(spark, data_dir)
    target = FeedTarget(_mail_log_spec(spark, data_dir, state), state)
    run_feed(spark, feed_path(data_dir), H.MAIL_FEED, target, f"{new_run_folder(spark, 'replica-feed')}/checkpoint")
    return target.published()
