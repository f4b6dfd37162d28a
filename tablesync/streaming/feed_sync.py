"""Applying a change feed to a keyed replica with Structured Streaming.

The feed is reduced while it streams: a ``max_by`` per key in Spark's state store keeps the newest row
of every key that the feed has brought, so late and replayed rows never win, also after a restart. Each
micro-batch saves the keys that it touched as staged changes and names them in the replica's control row.
The replica itself is written only once per interval, from all changes saved since; a run that breaks off
in between leaves them to the next run or sync.

A feed shares its replica with syncs through the control row. It keeps a mark of its own, the highest
version it has brought, and never moves the watermark: lower versions of other rows may still be on
their way, and only a sync reads everything up to a version. Deletions never appear in a feed; a
sync applies them, or :func:`tablesync.plans.jobs.remove_deleted`.

The state store holds one row per key of the feed. For feeds with very many keys, let it keep them on disk:
``spark.sql.streaming.stateStore.providerClass`` names Spark's RocksDB provider.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.versions import above, format_watermark, parse_watermark
from tablesync.operators.columns import plan_columns
from tablesync.operators.incremental import latest_per_key
from tablesync.plans.merge import TableSpec, merge_staged, read_replica, stage_changes
from tablesync.session import new_run_folder, remove_run_folder
from tablesync.sources.state import MERGE, SyncState, utc_now

# Holds each row's applied version in replicas that declare no such column themselves.
APPLIED = "_applied_version"


class FeedTarget:
    """A keyed replica kept current from a change feed.

    ``spec`` describes the replica; its ``source`` is not read. ``batches_per_merge`` micro-batches are
    collected before the replica is written; None collects all of a run. Feed rows at or below the version
    that the replica was loaded at are ignored, and so are rows without a key or version. A feed has to
    bring every column that syncs copy into the same replica.
    """

    def __init__(self, spec: TableSpec, state: SyncState, batches_per_merge: int | None = None):
        self.spec = spec if spec.applied else replace(spec, source=None, applied=APPLIED)
        self.state, self.batches_per_merge = state, batches_per_merge
        self.batches: list[int] = []
        self._copied: tuple[str, ...] = ()

    def _row(self) -> dict:
        """The control row as it stands for everyone who writes the replica."""
        state = SyncState(self.state.spark, self.state.folder)
        return state.current_row(self.spec.target) or state.record(self.spec.target, source_table=self.spec.source_name)

    def published(self) -> DataFrame:
        """The replica in its own schema."""
        return read_replica(self.spec, self.state.spark, self._row()["location"]) \
            .select(*self.spec.target_schema.fieldNames())

    def newest(self, changes: DataFrame) -> DataFrame:
        """The feed's newest row per key: only columns that the replica takes, and the version."""
        spec, row = self.spec, self._row()
        base = parse_watermark(row["base_watermark"] or row["watermark"])
        plan = plan_columns(changes.schema, spec.target_schema, spec.exclude, spec.never_copied)
        self._copied = spec.copied(changes)
        rows = changes.select(*dict.fromkeys([*(source for _, source in plan.copied), spec.version]))
        return latest_per_key(rows.where(F.col(spec.version).isNotNull() & above(F.col(spec.version), base)),
                              list(spec.keys), spec.version)

    def collect_batch(self, newest: DataFrame, epoch: int) -> None:
        """The ``foreachBatch`` step: save the batch's changes, and merge when enough have gathered.

        A replayed batch is saved again, which changes nothing.
        """
        self.batches.append(int(epoch))
        folder, rows, top = stage_changes(self.spec, newest, from_source=False)
        row = self._row()
        if rows:
            mark = max(x for x in (top, parse_watermark(row["feed_watermark"])) if x is not None)
            row = self._record(feed_watermark=format_watermark(mark), staged=[*(row["staged"] or []), folder])
        if self.batches_per_merge and len(row["staged"] or []) >= self.batches_per_merge:
            self.merge()

    def merge(self) -> None:
        """Write the replica from all saved changes; nothing is written if none is newer than its rows."""
        row = self._row()
        if not row["staged"]:
            return
        spark, work = self.state.spark, new_run_folder(self.state.spark, "feed-merge")
        location, counts = merge_staged(self.spec, spark, row, row["staged"], work, self._copied)
        self.state.log(self.spec.source_name, self.spec.target, MERGE, sum(counts.values()))
        self._record(location=location, base_watermark=row["base_watermark"] or row["watermark"], staged=None,
                     is_ok=True, message=None, last_copy_at=utc_now())
        for folder in (work, *row["staged"]):
            remove_run_folder(spark, folder)

    def _record(self, **changes) -> dict:
        self.state.forget(self.spec.target)
        return self.state.record(self.spec.target, **changes)


def apply_stream(changes: DataFrame, target: FeedTarget, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Apply a streaming DataFrame of changes (files, Kafka, ...) to ``target``.

    With ``available_now`` the query processes what is there, merges it and stops, and
    this call waits for it; otherwise it runs every ``processing_time`` and the
    started query is returned for the caller to manage (``target.merge()`` writes what it
    has saved last).
    """
    writer = (target.newest(changes).writeStream.outputMode("update").foreachBatch(target.collect_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        target.merge()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def run_feed(spark: SparkSession, feed_path: str, feed_schema: T.StructType, target: FeedTarget,
             checkpoint: str, max_files_per_trigger: int | None = None) -> list[int]:
    """Process every feed file present now (``availableNow``) and stop.

    The feed is a folder (or a glob) of Parquet files read with a declared
    schema. Restarting with the same checkpoint continues after the last
    committed batch; a run with nothing new processes nothing and writes
    nothing. Returns the epochs applied by this run.
    """
    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    before = len(target.batches)
    apply_stream(reader.parquet(feed_path), target, checkpoint)
    return target.batches[before:]
