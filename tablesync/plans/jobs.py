"""Sync jobs: full refresh, batched load, incremental sync and the mode choice.

A job reads a source, shapes it to the target (column plan and type
conformance), writes a complete new snapshot of the target and only then
appends the control row that publishes it, together with the new watermark.
Every step is logged with its row count. The jobs differ in how the new
snapshot is computed:

* SIMPLE (``full_refresh``): the aligned source, no key needed, repeated rows kept.
* BATCH (``batched_load``): the same rows, laid out in ascending key ranges,
  with one log row per range of ``batch_size`` keys.
* INCREMENTAL (``incremental_sync``): the current target with deleted keys
  removed and rows changed since the watermark merged in by key.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.names import split_name_text
from tablesync.functions.versions import above, at_most, format_watermark, parse_watermark
from tablesync.operators.columns import align_columns, plan_columns
from tablesync.operators.compare import repair_actions
from tablesync.operators.incremental import deleted_keys, propagate_deletes, upsert
from tablesync.operators.ranking import file_ranges, in_order, range_partitions, version_slices
from tablesync.plans.merge import (ROW_VERSION, TableSpec, aligned, apply_actions, changes_folder, merge_staged,
                                   read_replica, stage_changes, staged_rows)
from tablesync.session import new_run_folder, own_pool, remove_run_folder
from tablesync.sources.state import DEL_INCR, ERROR, INSERT, MERGE, TRUNCATE, SyncState, utc_now
from tablesync.sources.tables import read_if_present, write_snapshot

# Copy modes, and the status message of a full load under way.
SIMPLE, BATCH, INCREMENTAL = "SIMPLE", "BATCH", "INCREMENTAL"
IN_PROGRESS = "In Progress"
# How often a sliced sync reads its source at most, however many slices there are.
SLICE_READS = 16


@dataclass
class SyncResult:
    target: str
    mode: str | None
    is_ok: bool
    rows_affected: int | None = None
    rows_deleted: int | None = None
    new_watermark: str | None = None
    location: str | None = None
    message: str | None = None
    batches_location: str | None = None
    changes_location: str | None = None


def choose_mode(keys: tuple[str, ...] | list[str], version: str | None, use_incremental: bool | None,
                watermark: str | None, key_is_text_moved: bool = False,
                source_changed: bool = False) -> str:
    """INCREMENTAL with a single usable key, a version, the switch on and a stored
    watermark (and the same source as last time); BATCH with a single usable
    key; SIMPLE otherwise. A watermark belongs to one source, so a target
    whose source changed is reloaded in full."""
    single_key = len(keys) == 1 and not key_is_text_moved
    if single_key and version and use_incremental and watermark is not None and not source_changed:
        return INCREMENTAL
    if single_key:
        return BATCH
    return SIMPLE


def validate(spec: TableSpec) -> None:
    """Reject specs a keyed copy cannot honour: an excluded key column."""
    excluded = {e.strip().lower() for e in spec.exclude}
    clash = [k for k in spec.keys if k.lower() in excluded]
    if clash:
        raise ValueError(f"key column(s) {clash} cannot be excluded from a keyed copy of {spec.target}")


def _observed_source(spec: TableSpec) -> tuple[DataFrame, Observation]:
    """The source with its row count observed while it is read."""
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    return spec.source.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _high_mark(spec: TableSpec) -> int | None:
    if not spec.version:
        return None
    value = spec.source.agg(F.max(F.col(spec.version))).collect()[0][0]
    return None if value is None else int(value)


def same_source(one: str | None, other: str | None) -> bool:
    """Whether two object names mean the same table; brackets and case do not matter."""
    def parts(name: str | None) -> list[str]:
        return [(part or "").strip().lower() for part in split_name_text(name).values()]
    return parts(one) == parts(other)


def _publish_load(spec: TableSpec, state: SyncState, mark: str | None, location: str) -> None:
    """Point the control row at a completed full load.

    The source's name is stored only now, together with its watermark: after a failed
    load the row still names the old source, so the next run loads everything again.
    Changes that were saved but not merged before are part of what was loaded.
    """
    row = state.current_row(spec.target) or {}
    if mark is None and same_source(row.get("source_table"), spec.source_name):
        mark = row.get("watermark")
    state.record(spec.target, source_table=spec.source_name, last_copy_at=utc_now(), is_ok=True, message=None,
                 location=location, watermark=mark, base_watermark=None, staged=None)
    remove_old_copies(spec, state)


def stored_copies(spec: TableSpec, state: SyncState) -> list[str]:
    """The folders of the replica's complete copies that can still be read, the oldest first."""
    published = state.control().where((F.col("target_table") == spec.target) & F.col("location").isNotNull()) \
        .groupBy("location").agg(F.min("seq").alias("seq")).orderBy("seq").collect()
    return [r["location"] for r in published if read_if_present(state.spark, r["location"], spec.stored_schema) is not None]


def remove_old_copies(spec: TableSpec, state: SyncState) -> None:
    """Keep the last ``spec.keep_copies`` copies; only copies that this process has written are removed."""
    if spec.keep_copies is not None:
        for location in stored_copies(spec, state)[:-max(1, spec.keep_copies)]:
            remove_run_folder(state.spark, location)


def full_refresh(spec: TableSpec, state: SyncState) -> SyncResult:
    """SIMPLE mode: replace every target row with the aligned source rows.

    The old snapshot stays readable until the new one is complete; the
    control row then points at the new one. The high-water mark is read before
    the rows, so changes committed during the copy are picked up next time. Logs
    Truncate (no count) and Insert (rows written).
    """
    high = _high_mark(spec)
    state.record(spec.target, is_ok=None, message=IN_PROGRESS)
    state.log(spec.source_name, spec.target, TRUNCATE)
    source, obs = _observed_source(spec)
    location, _ = write_snapshot(aligned(spec, source), spec.target_root, count=False)
    rows = int(obs.get["rows"])
    state.log(spec.source_name, spec.target, INSERT, rows)
    mark = format_watermark(high) if high is not None else None
    _publish_load(spec, state, mark, location)
    return SyncResult(spec.target, SIMPLE, True, rows_affected=rows, new_watermark=mark, location=location)


def batched_load(spec: TableSpec, state: SyncState, batch_size: int = 200_000,
                 rows_per_partition: int = 1_000_000) -> SyncResult:
    """BATCH mode: a full load laid out in ascending key ranges.

    The aligned source is range-partitioned and sorted by the key and written
    once; the ranges of ``batch_size`` ranks, with their counts, follow
    from the positions of the keys in the written files. They are written as a table
    (``batches_location``, unless ``keep_copies`` bounds the storage) and logged as one Insert row each, straight from
    that table. Status is In Progress until the snapshot is published.
    The number of range partitions follows the row count
    (``rows_per_partition`` full rows each), so files stay a bounded size.
    """
    if len(spec.keys) != 1:
        raise ValueError("a batched load needs a single key column")
    validate(spec)
    key = spec.keys[0]
    # The range partitioner samples its input in a job of its own, so metrics
    # observed below the shuffle would count twice: the mark is read first and
    # the rows are counted above the shuffle, where only the write runs.
    high = _high_mark(spec)
    state.record(spec.target, is_ok=None, message=IN_PROGRESS)
    state.log(spec.source_name, spec.target, TRUNCATE)
    rows = aligned(spec, spec.source)
    n = range_partitions(spec.source, rows_per_partition)
    location, loaded = write_snapshot(in_order(rows, key, n), spec.target_root)
    spark = rows.sparkSession
    written = spark.read.schema(spec.target_schema).parquet(location)
    batches_location = new_run_folder(spark, "batches")
    file_ranges(written, key, batch_size).write.mode("errorifexists").parquet(batches_location)
    batches = spark.read.parquet(batches_location)
    state.log_frame(batches.select(F.lit(spec.source_name).alias("source_table"),
                                   F.lit(spec.target).alias("target_table"), F.lit(INSERT).alias("operation"),
                                   F.col("row_count").alias("rows_affected"),
                                   F.lit(None).cast("string").alias("message"), "batch_no"), "batch_no")
    if spec.keep_copies is not None:  # the log has the ranges
        remove_run_folder(spark, batches_location)
        batches_location = None
    mark = format_watermark(high) if high is not None else None
    _publish_load(spec, state, mark, location)
    return SyncResult(spec.target, BATCH, True, rows_affected=loaded, new_watermark=mark,
                      location=location, batches_location=batches_location)


def _slice_bounds(spec: TableSpec, low: int | None, high: int | None, size: int) -> list[int]:
    """The highest version of each slice of ``size`` pending changes: one number per slice."""
    pending = spec.source.where(above(F.col(spec.version), low) & at_most(F.col(spec.version), high)).select(spec.version)
    folder = new_run_folder(pending.sparkSession, "versions")
    slices = version_slices(pending, spec.version, low, size, folder=folder).orderBy("slice_no").collect()
    remove_run_folder(pending.sparkSession, folder)
    return [high if r["high"] is None else r["high"] for r in slices]


def _slice_number(version: Column, bounds: list[int], first: int = 0) -> Column:
    """Which of the slices with these highest versions a version belongs to, found by halving."""
    if len(bounds) == 1:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(version <= bounds[half - 1], _slice_number(version, bounds[:half], first)) \
        .otherwise(_slice_number(version, bounds[half:], first + half))


def _stage_slices(spec: TableSpec, low: int | None, bounds: list[int]) -> tuple[str, list[int]]:
    """Save the changes of consecutive slices with one read of the source; returns their folder and each slice's rows.

    If the read fails, only the first half of the slices is read again, and so on: every slice before the failure is saved.
    """
    version, spark = F.col(spec.version), spec.source.sparkSession
    try:
        folder, rows, _ = stage_changes(spec, spec.source.where(above(version, low) & at_most(version, bounds[-1])), from_source=True)
    except Exception:
        if len(bounds) == 1:
            raise
        return _stage_slices(spec, low, bounds[:len(bounds) // 2])
    if len(bounds) == 1:
        return folder, [rows]
    found = spark.read.schema(T.StructType([T.StructField(ROW_VERSION, T.LongType())])).parquet(folder) \
        .groupBy(_slice_number(F.col(ROW_VERSION), bounds).alias("slice")).count().collect()
    counts = {r["slice"]: r["count"] for r in found}
    return folder, [counts.get(n, 0) for n in range(len(bounds))]


def incremental_sync(spec: TableSpec, state: SyncState, deletes: bool = False,
                     slice_size: int | None = None, max_slices: int | None = None) -> SyncResult:
    """INCREMENTAL mode: remove deleted keys (optional), then upsert changed rows.

    The source's high-water mark is read first, so changes committed during
    the copy are picked up next time; changes are read in ``(watermark, high]``.

    With ``slice_size``, changes are merged in consecutive version slices of that many rows. Once a slice's rows are
    saved and logged as a merge step, its watermark is saved, one slice after the other. Up to ``SLICE_READS``
    slices are read one by one; of more, several at a time, so the source is not scanned for each. The replica
    is written once, when all are saved. A run that broke off, or that ``max_slices`` ended, is recorded as failed, keeps the
    watermark of its last saved slice, and is continued by the next run from there. A saved watermark is never lowered.
    """
    if max_slices is not None and max_slices < 1:
        raise ValueError("max_slices must be positive")
    if len(spec.keys) < 1 or not spec.version:
        raise ValueError("an incremental sync needs a key and a version column")
    validate(spec)
    spark = spec.source.sparkSession
    row = state.current_row(spec.target)
    if row is None or row.get("location") is None:
        raise RuntimeError(f"target {spec.target} has no data to merge into")
    low = parse_watermark(row.get("watermark"))
    captured = _high_mark(spec)
    high = captured if captured is not None and (low is None or captured > low) else low
    base, staged = row.get("base_watermark") or row.get("watermark"), list(row.get("staged") or [])
    bounds = _slice_bounds(spec, low, high, slice_size) if slice_size else [high]
    todo = bounds[:max_slices]
    at_once = -(-len(todo) // SLICE_READS) if slice_size else 1
    while todo:
        folder, counts = _stage_slices(spec, low, todo[:at_once])
        staged.append(folder)
        if slice_size:
            state.log_many([(spec.source_name, spec.target, MERGE, rows, None) for rows in counts])
        for upper in todo[:len(counts)] if slice_size else []:
            row = state.record(spec.target, watermark=format_watermark(upper), base_watermark=base, staged=staged,
                               is_ok=None, message=IN_PROGRESS)
        low, todo = todo[len(counts) - 1], todo[len(counts):]
    if slice_size and max_slices is not None and len(bounds) > max_slices:
        stopped = f"stopped after {max_slices} of {len(bounds)} slices; the next run goes on from the saved watermark"
        state.log(spec.source_name, spec.target, ERROR, None, stopped)
        state.record(spec.target, is_ok=False, message=stopped)
        return SyncResult(spec.target, INCREMENTAL, False, new_watermark=row["watermark"], location=row["location"],
                          message="stopped")
    return _merge_and_publish(spec, state, row, staged, high, deletes, log_merge=not (slice_size and bounds))


def _merge_and_publish(spec: TableSpec, state: SyncState, row: dict, staged: list[str], high: int | None,
                       deletes: bool, log_merge: bool) -> SyncResult:
    spark = spec.source.sparkSession
    work = new_run_folder(spark, "merge")
    if not staged:  # nothing pending: only deletions are left to apply
        staged = [stage_changes(spec, spec.source.where(F.lit(False)), from_source=True)[0]]
    try:
        location, counts = merge_staged(spec, spark, row, staged, work, spec.copied(spec.source), spec.source, deletes)
        batch = changes_folder(spec, location) if spec.change_batches and location != row["location"] else None
        deleted, merged = counts.get("delete", 0), counts.get("insert", 0) + counts.get("update", 0)
        if deletes:
            state.log(spec.source_name, spec.target, DEL_INCR, deleted)
        if log_merge:
            state.log(spec.source_name, spec.target, MERGE, merged)
        mark = format_watermark(high)
        base = row.get("base_watermark") or row.get("watermark")
        row = state.record(spec.target, source_table=spec.source_name, last_copy_at=utc_now(), is_ok=True, message=None,
                           watermark=mark, location=location, base_watermark=base if spec.applied else None, staged=None)
    finally:
        # After a failure, changes that the control row names stay for the next run.
        for folder in {work, *staged} - {*(row.get("staged") or [])}:
            remove_run_folder(spark, folder)
    remove_old_copies(spec, state)
    return SyncResult(spec.target, INCREMENTAL, True, merged, deleted, mark, location, changes_location=batch)


def remove_deleted(spec: TableSpec, state: SyncState) -> SyncResult:
    """Remove the replica's rows whose key no longer occurs in the source, and nothing else."""
    row, keys = state.current_row(spec.target), list(spec.keys)
    target = read_replica(spec, state.spark, row["location"])
    gone = deleted_keys(target, spec.source, keys).count()
    location = row["location"]
    if gone:
        location, _ = write_snapshot(propagate_deletes(target, spec.source, keys), spec.target_root, count=False)
    state.log(spec.source_name, spec.target, DEL_INCR, gone)
    state.record(spec.target, last_copy_at=utc_now(), is_ok=True, message=None, location=location)
    return SyncResult(spec.target, None, True, 0, gone, row.get("watermark"), location)


def repair_table(spec: TableSpec, state: SyncState) -> tuple[SyncResult, DataFrame]:
    """Make a replica agree with its source again, whatever the rows' versions.

    All keys and copied values of both sides are compared, so local edits and lost
    rows are found that lie below the watermark. Only keys and fingerprints are
    shuffled for that; rows that differ are then merged as in an incremental sync.
    The watermark stays; changes that were saved but not merged are covered by the comparison. Also returns the repaired keys with their actions:
    'delete', 'insert' or 'update'.
    """
    validate(spec)
    spark = spec.source.sparkSession
    row = state.current_row(spec.target)
    target = read_replica(spec, spark, row["location"])
    work, keys = new_run_folder(spark, "repair"), list(spec.keys)
    copied, rows = spec.copied(spec.source), staged_rows(spec, spec.source, from_source=True)
    repair_actions(target, rows, keys, [c for c in copied if c not in (*keys, spec.applied)]) \
        .write.mode("errorifexists").parquet(f"{work}/key_actions")
    actions = spark.read.parquet(f"{work}/key_actions")
    rows.join(actions, keys, "left_semi").write.mode("errorifexists").parquet(f"{work}/changes")
    location, counts = apply_actions(spec, target, row["location"], spark.read.parquet(f"{work}/changes"), actions,
                                     copied)
    removed, inserted, corrected = (counts.get(a, 0) for a in ("delete", "insert", "update"))
    state.log_many([(spec.source_name, spec.target, DEL_INCR, removed, None),
                    (spec.source_name, spec.target, INSERT, inserted, None),
                    (spec.source_name, spec.target, MERGE, corrected, None)])
    state.record(spec.target, last_copy_at=utc_now(), is_ok=True, message=None, location=location, staged=None)
    return SyncResult(spec.target, None, True, inserted + corrected, removed, row.get("watermark"), location), actions


def adopt_columns(spec: TableSpec, state: SyncState, names: list[str]) -> TableSpec:
    """Give a replica columns that only its source has so far, filled for old rows too.

    A new copy of the replica takes their values from the source row of the same key, whatever its version; rows that
    have left the source get NULL. Nothing else changes, nor does the watermark. Returns the spec for further syncs, which
    copy the columns as well. Columns that the replica has already are left as they are. A repeated source key fails the job.
    """
    row, keys = state.current_row(spec.target), list(spec.keys)
    known = {f.name.lower() for f in spec.target_schema}
    fields = [T.StructField(f.name, f.dataType) for f in spec.source.schema if f.name in names and f.name.lower() not in known]
    wider = replace(spec, target_schema=T.StructType(spec.target_schema.fields + fields))
    stored = {c.lower() for c in state.spark.read.parquet(row["location"]).columns}
    missing = [f.name for f in fields if f.name.lower() not in stored]
    if missing:
        value = F.when(F.count("*") > 1, F.raise_error(F.lit("repeated source key"))).otherwise(F.any_value(F.struct(*missing)))
        found = spec.source.groupBy(*keys).agg(value.alias("_found"))
        filled = read_replica(wider, state.spark, row["location"]).drop(*missing).join(found, keys, "left") \
            .withColumns({name: F.col("_found")[name] for name in missing}).select(*wider.stored_schema.fieldNames())
        location, rows = write_snapshot(filled, spec.target_root)
        state.log(spec.source_name, spec.target, INSERT, rows, f"added columns: {', '.join(missing)}")
        state.record(spec.target, location=location)
    return wider


def refresh_together(specs: list[TableSpec], state: SyncState, max_parallel: int = 8) -> list[SyncResult]:
    """Reload related tables, and publish all of them at once or none.

    The new copies become readable by a single append of control rows, after the last one is complete. So readers that
    take all locations from one look at the control table never see new orders beside old customers. If a load
    fails, all targets are recorded as failed and keep their copies and watermarks.
    """
    def load(spec: TableSpec) -> SyncResult:
        try:
            with own_pool(spec.source.sparkSession, spec.target, spec.time_limit):
                high = _high_mark(spec)
                location, rows = write_snapshot(aligned(spec, spec.source), spec.target_root)
            return SyncResult(spec.target, SIMPLE, True, rows, location=location,
                              new_watermark=None if high is None else format_watermark(high))
        except Exception as exc:  # recorded for the whole group
            return SyncResult(spec.target, SIMPLE, False, message=(str(exc).strip() or type(exc).__name__)[:4000])

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        results = list(pool.map(load, specs))
    broken = [r for r in results if not r.is_ok]
    if not broken:
        state.log_many([(s.source_name, s.target, INSERT, r.rows_affected, None) for s, r in zip(specs, results)])
        state.record_together({s.target: {
            "source_table": s.source_name, "last_copy_at": utc_now(), "is_ok": True, "message": None, "location": r.location,
            "watermark": r.new_watermark, "base_watermark": None, "staged": None} for s, r in zip(specs, results)})
        for spec in specs:
            remove_old_copies(spec, state)
        return results
    for result in results:
        if result.is_ok:
            remove_run_folder(state.spark, result.location)
    reason = f"not published, since {', '.join(r.target for r in broken)} failed"
    failed = [SyncResult(r.target, SIMPLE, False, message=r.message or reason) for r in results]
    state.log_many([(s.source_name, s.target, ERROR, None, r.message) for s, r in zip(specs, failed)])
    state.record_together({r.target: {"is_ok": False, "message": r.message} for r in failed})
    return failed


def sync_table(spec: TableSpec, state: SyncState, deletes: bool = False,
               batch_size: int = 200_000, slice_size: int | None = None) -> SyncResult:
    """The main entry point for one target: choose the mode, run it, record the outcome.

    A failure is recorded in the control row (status false, the error text)
    and the step log, keeping the old watermark and the old snapshot.
    """
    row = state.current_row(spec.target)
    if row is None:
        state.record(spec.target, use_incremental=True, source_table=spec.source_name)
        row = state.current_row(spec.target)
    changed = not same_source(row.get("source_table"), spec.source_name)
    mode = choose_mode(spec.keys, spec.version, row.get("use_incremental"), row.get("watermark"),
                       spec.key_is_text_moved, source_changed=changed)
    try:
        validate(spec)
        if spec.answer_limit is not None:
            with own_pool(state.spark, spec.target, spec.answer_limit):
                spec.source.take(1)
        with own_pool(state.spark, spec.target, spec.time_limit):
            if mode == INCREMENTAL:
                return incremental_sync(spec, state, deletes=deletes, slice_size=slice_size)
            if mode == BATCH:
                return batched_load(spec, state, batch_size)
            return full_refresh(spec, state)
    except Exception as exc:  # the failure is recorded, then reported to the caller
        message = str(exc).strip() or type(exc).__name__
        state.record(spec.target, is_ok=False, message=message[:4000])
        state.log(spec.source_name, spec.target, ERROR, None, message[:4000])
        return SyncResult(spec.target, mode, False, message=message)


def sync_tables(specs: list, state: SyncState, deletes: bool = False, only_failed: bool = False,
                max_parallel: int = 8, **kwargs) -> list[SyncResult]:
    """Sync many targets; one failure does not stop the others.

    ``specs`` holds ``TableSpec`` objects, or callables with a ``target``
    attribute that build one (so a target whose source or data is missing fails
    on its own). With
    ``only_failed``, targets whose current status is true, and targets that
    have no control row at all, are skipped. Independent tables run as
    concurrent Spark jobs, each in a scheduler pool of its own.
    """
    if only_failed:
        current = {r["target_table"]: r["is_ok"] for r in
                   state.current().select("target_table", "is_ok").collect()}

    not_started = []

    def run(item):
        target = getattr(item, "target", None)
        if only_failed and (target not in current or current[target] is True):
            return None
        try:
            spec = item() if callable(item) and not isinstance(item, TableSpec) else item
        except Exception as exc:
            message = (str(exc).strip() or type(exc).__name__)[:4000]
            not_started.append((target, getattr(item, "source_name", None), message))
            return SyncResult(target, None, False, message=message)
        return sync_table(spec, state, deletes=deletes, **kwargs)

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        results = list(pool.map(run, specs))
    # Targets that could not start are recorded together: one control and one log append.
    state.record_failures(not_started)
    return [r for r in results if r is not None]


def incremental_merge(target: DataFrame, source: DataFrame, keys: list[str], version: str,
                      low: int | None, high: int | None = None, deletes: bool = True,
                      exclude: tuple[str, ...] = (), not_writable: tuple[str, ...] = (),
                      identity: tuple[str, ...] = ()) -> DataFrame:
    """The replica an incremental sync produces, as one lazy plan (no state, no write).

    Source columns are matched to the target by name (minus exclusions and
    the version column), rows with ``low < version <= high`` are merged by
    key, and with ``deletes`` target rows whose key is missing from the whole
    source are removed first.
    """
    blocked = tuple(dict.fromkeys((*not_writable, version)))
    plan = plan_columns(source.schema, target.schema, exclude, blocked)
    changes = align_columns(source.where(above(F.col(version), low) & at_most(F.col(version), high)),
                            target.schema, exclude, blocked)
    kept = propagate_deletes(target, source, list(keys)) if deletes else target
    return upsert(kept, changes, list(keys), plan.copied_targets, identity)
