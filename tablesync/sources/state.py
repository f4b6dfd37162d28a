"""The hub's state: control rows per target and an append-only step log.

Both are Parquet tables in one state folder and only ever appended to; every
append is a folder of its own, so concurrent table jobs never share an output
folder (and its temporary commit files). The
current control row of a target is the one with the highest ``seq``; it
holds the switch for incremental copies, the last watermark, the status and
the location of the published replica snapshot. Writing the data snapshot
first and the control row second means a target moves to a new snapshot and
a new watermark together, or not at all.

Two marks are kept apart. The ``watermark`` is the version up to which a copy or sync has
read the whole source, or saved its changes in ``staged`` folders; syncs start there. The
``feed_watermark`` is the highest version that a change feed has brought; lower versions of
other rows may still be on their way, so no sync relies on it.
"""

from __future__ import annotations

import datetime as dt
import threading
import time

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablesync.sources.hub_tables import COPY_CONTROL, ORPHAN_COUNTS, SYNC_CONTROL, SYNC_LOG
from tablesync.sources.tables import read_if_present

# Step-log operation codes: clearing a target, loading rows, merging changes,
# removing rows deleted at the source, and a failure.
TRUNCATE, INSERT, MERGE, DEL_INCR, ERROR = "Truncate", "Insert", "Merge", "Del Incr", "Error"

_CONTROL_FIELDS = [f.name for f in SYNC_CONTROL.fields]
_HUB_FIELDS = [f.name for f in COPY_CONTROL.fields]
_KEPT_FIELDS = [c for c in _CONTROL_FIELDS if c not in (*_HUB_FIELDS, "seq")]
_seq_lock = threading.Lock()
_seq_state = {"last": 0}


def next_seq() -> int:
    """A strictly increasing sequence number (nanosecond clock based)."""
    with _seq_lock:
        value = max(time.time_ns(), _seq_state["last"] + 1)
        _seq_state["last"] = value
        return value


def reserve_seq(count: int) -> int:
    """Reserve ``count`` consecutive sequence numbers; returns the one before the first."""
    with _seq_lock:
        base = max(time.time_ns(), _seq_state["last"] + 1)
        _seq_state["last"] = base + count
        return base


def local_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as a DataFrame, by way of Arrow: no Python worker has to start for them."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class SyncState:
    """Control rows and step log of one hub, kept under ``folder``.

    One writer per target is assumed (as for any replica): the latest control
    row a process wrote for a target is remembered, so a job does not re-read
    the control table between its own steps. Log steps are buffered and
    written together with the next control row, or by :meth:`flush`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.control_path = f"{self.folder}/sync_control"
        self.log_path = f"{self.folder}/sync_log"
        self._latest: dict[str, dict] = {}
        self._pending: list[tuple] = []
        self._lock = threading.Lock()

    # -- control ---------------------------------------------------------
    def seed(self, copy_control: DataFrame, locations: dict[str, str] | None = None) -> None:
        """Start the state from a control table (one row per target).

        ``locations`` maps target names to the folders that hold their data
        today; targets not named there have no data yet.
        """
        loc = F.lit(None).cast("string")
        for target, path in (locations or {}).items():
            loc = F.when(F.col("target_table") == target, F.lit(path)).otherwise(loc)
        seeded = copy_control.select(*_HUB_FIELDS, F.lit(0).cast("bigint").alias("seq"), loc.alias("location"))
        seeded.write.mode("errorifexists").parquet(f"{self.control_path}/append-{next_seq()}")

    def append_rows(self, rows: DataFrame) -> None:
        """Append many control rows at once (the hub's columns; the library's own are
        carried over from each target's current row)."""
        self.flush()
        seq = next_seq()
        out = (rows.select(*_HUB_FIELDS).join(self.current().select("target_table", *_KEPT_FIELDS), "target_table", "left")
                   .select(*_HUB_FIELDS, F.lit(seq).cast("bigint").alias("seq"), *_KEPT_FIELDS))
        out.write.mode("errorifexists").parquet(f"{self.control_path}/append-{seq}")
        with self._lock:
            self._latest.clear()

    def record_failures(self, failures: list[tuple[str, str | None, str]]) -> None:
        """Record many failed targets at once: status false and the message, one
        control append and one log append, other control values unchanged."""
        if not failures:
            return
        self.log_many([(source, target, ERROR, None, message) for target, source, message in failures])
        updates = self.spark.createDataFrame([(t, s, m) for t, s, m in failures],
                                             "target_table string, _source string, _message string")
        current = self.current().select(*_HUB_FIELDS)
        rows = updates.join(current, "target_table", "left").select(
            "target_table", F.coalesce("use_incremental", F.lit(True)).alias("use_incremental"),
            F.coalesce("source_table", "_source").alias("source_table"), "last_copy_at", "watermark",
            F.lit(False).alias("is_ok"), F.col("_message").alias("message"), "source_count", "target_count",
            "last_count_at")
        self.append_rows(rows)

    def control(self) -> DataFrame:
        """Every control row ever appended, by this process or an earlier one."""
        return self._saved(self.control_path, SYNC_CONTROL)

    def _saved(self, path: str, schema: T.StructType) -> DataFrame:
        rows = read_if_present(self.spark, path, schema, recursive=True)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def current(self) -> DataFrame:
        """The latest control row per target, as a grouped ``max_by`` on ``seq``."""
        rows = self.control()
        payload = [c for c in _CONTROL_FIELDS if c != "target_table"]
        return (rows.groupBy("target_table")
                    .agg(F.max_by(F.struct(*payload), "seq").alias("_r"))
                    .select("target_table", *[F.col("_r")[c].alias(c) for c in payload]))

    def current_row(self, target: str) -> dict | None:
        """The latest control row of one target, or None if it has none."""
        with self._lock:
            if target in self._latest:
                return dict(self._latest[target])
        rows = (self.control().where(F.col("target_table") == target)
                    .orderBy(F.col("seq").desc()).limit(1).collect())
        return rows[0].asDict() if rows else None

    def forget(self, target: str) -> None:
        """Read the target's row anew next time: another job may have written it."""
        with self._lock:
            self._latest.pop(target, None)

    def record(self, target: str, **changes) -> dict:
        """Append a control row for ``target``: the current row with ``changes``.

        Buffered log steps are written first, so the log never trails the
        status it explains.
        """
        return self.record_together({target: changes})[target]

    def record_together(self, changes: dict[str, dict]) -> dict[str, dict]:
        """Append the control rows of several targets as one file: readers see all of them or none."""
        rows = {}
        for target, values in changes.items():
            row = {**(self.current_row(target) or dict.fromkeys(_CONTROL_FIELDS)), **values,
                   "target_table": target, "seq": next_seq()}
            if row["use_incremental"] is None:
                row["use_incremental"] = True
            rows[target] = row
        self.flush()
        local_rows(self.spark, [tuple(row[c] for c in _CONTROL_FIELDS) for row in rows.values()], SYNC_CONTROL) \
            .coalesce(1).write.mode("errorifexists").parquet(f"{self.control_path}/append-{row['seq']}")
        with self._lock:
            self._latest.update({target: dict(row) for target, row in rows.items()})
        return rows

    # -- log -------------------------------------------------------------
    def log(self, source: str | None, target: str, operation: str,
            rows_affected: int | None = None, message: str | None = None) -> None:
        """Append one step to the log."""
        self.log_many([(source, target, operation, rows_affected, message)])

    def log_many(self, steps: list[tuple]) -> None:
        """Buffer steps, each stamped with its own time and sequence number."""
        now = utc_now()
        with self._lock:
            self._pending.extend((next_seq(), now, s, t, op, None if n is None else int(n), msg)
                                 for s, t, op, n, msg in steps)

    def log_frame(self, steps: DataFrame, order: str) -> None:
        """Append one log row per row of ``steps``, in the order of ``order`` (1, 2, ...).

        ``steps`` has source_table, target_table, operation, rows_affected and
        message columns. The rows go from the executors to the log table; the
        Spark driver only reserves their sequence numbers.
        """
        self.flush()
        count = steps.count()
        if count == 0:
            return
        base = reserve_seq(count)
        now = utc_now()
        out = steps.select((F.lit(base) + F.col(order).cast("bigint")).alias("seq"),
                           F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("logged_at"),
                           F.col("source_table").cast("string"), F.col("target_table").cast("string"),
                           F.col("operation").cast("string"), F.col("rows_affected").cast("bigint"),
                           F.col("message").cast("string"))
        out.write.mode("errorifexists").parquet(f"{self.log_path}/append-{base}")

    def flush(self) -> None:
        """Write the buffered log steps as one append."""
        with self._lock:
            rows, self._pending = self._pending, []
        if not rows:
            return
        local_rows(self.spark, rows, SYNC_LOG).coalesce(1).write.mode("errorifexists") \
            .parquet(f"{self.log_path}/append-{rows[0][0]}")

    def log_table(self) -> DataFrame:
        """Every step ever logged, by this process or an earlier one."""
        self.flush()
        return self._saved(self.log_path, SYNC_LOG)

    # -- foreign keys ------------------------------------------------------
    def orphan_counts(self) -> DataFrame:
        """The orphan counts saved after each sync, by this process or an earlier one."""
        return self._saved(f"{self.folder}/orphan_counts", ORPHAN_COUNTS)

    def save_orphan_counts(self, counts: DataFrame) -> DataFrame:
        """Append the counts after one sync (all but ``seq``); returns them as stored."""
        path = f"{self.folder}/orphan_counts/append-{(seq := next_seq())}"
        counts.select(F.lit(seq).cast("bigint").alias("seq"), *ORPHAN_COUNTS.fieldNames()[1:]).write.parquet(path)
        return self.spark.read.schema(ORPHAN_COUNTS).parquet(path)
