"""Changed rows on their way into a replica: saved in folders of their own, then merged in one write.

Syncs and change feeds both save what they read as staged changes: rows in the replica's own
columns, with the source's row version. The control row names the folders, so a run that breaks off
repeats nothing that it had saved. :func:`merge_staged` applies all saved folders at once, the
highest version of each key, and writes the replica a single time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.versions import BIGINT_MAX, parse_watermark
from tablesync.operators.columns import align_columns, plan_columns
from tablesync.operators.incremental import BROADCAST_KEY_LIMIT, latest_per_key, merge_by_key_actions
from tablesync.session import new_run_folder, remove_run_folder
from tablesync.sources.tables import write_snapshot

# Added to staged rows: the row's version, and whether a sync read it from the source itself.
ROW_VERSION, FROM_SOURCE = "_row_version", "_from_source"
# Groups whose keys are compared by count and digest before any key is looked at.
KEY_GROUPS = 16_384


@dataclass
class TableSpec:
    """One replicated table: where its source and target are and how they are keyed.

    ``target_schema`` is authoritative: the copy converts to it. ``target_root``
    is the folder under which new snapshots of the target are written. New rows
    take ``defaults`` (values or expressions) in columns the source does not fill;
    existing rows never do. ``computed`` maps target columns to SQL expressions
    over the row's other columns; they are never copied and always follow the row.

    ``applied`` names the replica column that holds each row's applied version, in the target
    schema or beside it. With it, no merge ever puts an older version in place of a newer one;
    a replica that both a change feed and syncs keep current should have it. Rows copied by a
    full load have NULL there.

    ``keep_copies`` bounds the storage of a replica that one process syncs again and again: after each good run,
    only so many copies stay of those that this process has written, the current one included. Readers of older
    copies have to be done by then. None keeps all.

    ``change_batches`` names a folder in which every merge saves the rows that it really changed, for consumers
    that follow the replica without reading it again (see :func:`net_changes`). Full loads save none.

    A source must give its first row within ``answer_limit`` seconds, and a sync must end within ``time_limit``;
    otherwise it is cancelled and recorded as failed.
    """

    target: str
    source_name: str
    source: DataFrame | None
    target_schema: T.StructType
    target_root: str
    keys: tuple[str, ...] = ()
    version: str | None = None
    identity: tuple[str, ...] = ()
    not_writable: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()
    key_is_text_moved: bool = False
    defaults: dict[str, object] = field(default_factory=dict)
    computed: dict[str, str] = field(default_factory=dict)
    applied: str | None = None
    keep_copies: int | None = None
    change_batches: str | None = None
    answer_limit: float | None = None
    time_limit: float | None = None

    @property
    def never_copied(self) -> tuple[str, ...]:
        return (*self.not_writable, *self.computed)

    @property
    def stored_schema(self) -> T.StructType:
        """The schema of the replica's files: the target's, and the applied version."""
        if self.applied is None or self.applied in self.target_schema.fieldNames():
            return self.target_schema
        return T.StructType(self.target_schema.fields + [T.StructField(self.applied, T.LongType())])

    def copied(self, source: DataFrame) -> tuple[str, ...]:
        """The replica's columns that a change writes."""
        names = plan_columns(source.schema, self.target_schema, self.exclude, self.never_copied).copied_targets
        return tuple(dict.fromkeys((*names, self.applied) if self.applied else names))


def with_computed(spec: TableSpec, rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.expr(text).cast(spec.target_schema[name].dataType)
                             for name, text in spec.computed.items()}) if spec.computed else rows


def aligned(spec: TableSpec, source: DataFrame) -> DataFrame:
    """Source rows as new target rows, with defaults and computed columns."""
    return with_computed(spec, align_columns(source, spec.target_schema, spec.exclude, spec.never_copied, spec.defaults))


def read_replica(spec: TableSpec, spark: SparkSession, location: str | None) -> DataFrame:
    """The replica as stored; a column that its files lack is NULL. Empty before the first load."""
    if location is None:
        return spark.createDataFrame([], spec.stored_schema)
    return spark.read.schema(spec.stored_schema).parquet(location)


def staged_rows(spec: TableSpec, changes: DataFrame, from_source: bool) -> DataFrame:
    """Changed source rows as new target rows, with their version."""
    schema = T.StructType(spec.target_schema.fields + [T.StructField(ROW_VERSION, T.LongType())])
    version = F.col(spec.version) if spec.version else F.lit(None)
    rows = with_computed(spec, align_columns(changes.withColumn(ROW_VERSION, version.cast("long")), schema, spec.exclude,
                                             spec.never_copied, spec.defaults)).withColumn(FROM_SOURCE, F.lit(from_source))
    if spec.applied:
        rows = rows.withColumn(spec.applied, F.col(ROW_VERSION).cast(spec.stored_schema[spec.applied].dataType))
    return rows


def stage_changes(spec: TableSpec, changes: DataFrame, from_source: bool) -> tuple[str, int, int | None]:
    """Save changed source rows as new target rows; returns their folder, number and highest version."""
    folder, seen = new_run_folder(changes.sparkSession, "changes"), Observation()
    try:
        staged_rows(spec, changes, from_source).observe(seen, F.count("*").alias("n"), F.max(ROW_VERSION).alias("top")) \
            .write.mode("errorifexists").parquet(folder)
    except Exception:
        remove_run_folder(changes.sparkSession, folder)
        raise
    return folder, int(seen.get["n"]), seen.get["top"]


def staged_changes(spec: TableSpec, spark: SparkSession, folders: list[str]) -> DataFrame:
    """The newest saved change of every key; of equal versions, the one read from the source."""
    schema = T.StructType(spec.stored_schema.fields + [T.StructField(ROW_VERSION, T.LongType()),
                                                       T.StructField(FROM_SOURCE, T.BooleanType())])
    rows = spark.read.schema(schema).parquet(*folders)
    if len(folders) == 1:  # the keys of one folder are unique
        return rows
    return latest_per_key(rows.withColumn("_order", F.struct(ROW_VERSION, FROM_SOURCE)), list(spec.keys), "_order") \
        .drop("_order")


def key_actions(target: DataFrame, source: DataFrame | None, changes: DataFrame, keys: list[str],
                deletes: bool = False, applied: str | None = None, base: int | None = None) -> DataFrame:
    """What a merge of staged changes must do per key: ``(keys..., _action)``.

    'insert' for changed keys that the target lacks, 'update' for those it holds, and with ``deletes`` 'delete'
    for keys that the source no longer has. Changes at or below ``base`` are known to the target already. With
    ``applied``, so are those below a target row's own version, and those at it that no sync has read
    from the source. With ``deletes``, a change whose key has left the source meanwhile is not applied. Without a
    source, only the changes and the target are looked at.

    The keys of both sides are read once and summed up: one row per changed key, and for all other keys only a count and a
    digest for each of ``KEY_GROUPS`` groups. Groups that agree on both sides hold no deletion. The keys of the others are
    read again, and only they are shuffled. A NULL source key fails the job, and so does a repeated one among changed
    keys; with ``deletes``, anywhere.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    repeated = F.raise_error(F.concat(F.lit("repeated source key: "), F.concat_ws(",", *[F.col(k).cast("string") for k in keys])))
    both = target.select(*keys, F.lit(1).alias("_t"), F.lit(0).alias("_s"),
                         (F.col(applied) if applied else F.lit(None)).cast("long").alias("_own"))
    if source is not None:
        checked = F.when(null_key, F.raise_error(F.lit("NULL source key")).cast("int")).otherwise(1)
        both = both.unionByName(source.select(*keys, F.lit(0).alias("_t"), checked.alias("_s"),
                                              F.lit(None).cast("long").alias("_own")))
    both = both.withColumns({"_print": F.xxhash64(*keys), "_group": F.expr(f"pmod(xxhash64({', '.join(f'`{k}`' for k in keys)}), {KEY_GROUPS})")})
    changed = changes.groupBy(*keys).agg(F.max(ROW_VERSION).alias("_new"),
                                         F.max(F.when(F.col(FROM_SOURCE), F.col(ROW_VERSION))).alias("_sure"))
    size = changes.agg(F.sum(sum((F.octet_length(F.col(k).cast("string")) + 16 for k in keys), F.lit(0)))).first()[0] or 0
    names = changed.select(*keys, F.lit(True).alias("_changed"))
    flagged = both.join(F.broadcast(names) if size <= BROADCAST_KEY_LIMIT else names, keys, "left")
    is_changed = F.col("_changed").isNotNull()
    sums = flagged.groupBy(*[F.when(is_changed, F.col(k)).alias(k) for k in keys],
                           F.when(~is_changed, F.col("_group")).alias("_group")).agg(
        F.sum("_t").alias("_t"), F.sum("_s").alias("_s"), F.bit_xor("_print").alias("_print"), F.max("_own").alias("_own"))

    stands = F.coalesce("_own", F.lit(None if base is None else min(base, BIGINT_MAX)).cast("long"))
    newer = F.coalesce(F.col("_new") > stands, F.lit(True)) | F.coalesce(F.col("_sure") == stands, F.lit(False))
    held, gone = F.coalesce("_t", F.lit(0)) > 0, F.lit(deletes and source is not None) & (F.coalesce("_s", F.lit(0)) == 0)
    action = (F.when(F.col("_s") > 1, repeated).when(gone, F.when(held, F.lit("delete")))
               .when(newer, F.when(held, F.lit("update")).otherwise(F.lit("insert"))))
    actions = changed.join(sums.where("_group IS NULL").drop("_group", "_print"), keys, "left") \
        .select(*keys, action.alias("_action")).where("_action IS NOT NULL")
    if not deletes or source is None:
        return actions
    differing = sums.where("_group IS NOT NULL AND (_t <> _s OR _print <> 0)").select("_group")
    opened = both.join(F.broadcast(differing), "_group", "left_semi")  # at most KEY_GROUPS numbers
    removed = opened.groupBy(*keys).agg(F.sum("_t").alias("_t"), F.sum("_s").alias("_s")) \
        .select(*keys, F.when(F.col("_s") > 1, repeated).when(F.col("_s") == 0, F.lit("delete")).alias("_action")) \
        .where("_action IS NOT NULL")
    return actions.unionByName(removed.join(names, keys, "left_anti"))


def changes_folder(spec: TableSpec, location: str) -> str:
    """The folder of the changes that led to a copy of the replica."""
    return f"{spec.change_batches.rstrip('/')}/{location.rstrip('/').rsplit('/', 1)[-1]}"


def net_changes(target: DataFrame, changes: DataFrame, actions: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """What a merge really changes: ``(keys..., change, changed_columns, values...)``.

    ``change`` is 'insert', 'update' or 'delete'. Values are those after the merge, NULL for a delete. An update names the
    columns that differ (NULL equals NULL); one without any difference gives no row. Of the target, only rows
    that an action names are moved.
    """
    old = target.join(actions, keys, "left_semi").select(*keys, F.struct(*values).alias("_old"))
    new = changes.select(*keys, F.struct(*values).alias("_new"))
    rows = actions.join(old, keys, "left").join(new, keys, "left")
    differing = F.filter(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in values]),
                         lambda name: name.isNotNull())
    return (rows.withColumn("changed_columns", F.when(F.col("_action") == "update", differing))
                .where("changed_columns IS NULL OR size(changed_columns) > 0")
                .select(*keys, F.col("_action").alias("change"), "changed_columns",
                        *[F.when(F.col("_action") != "delete", F.col("_new")[c]).alias(c) for c in values]))


def merge_staged(spec: TableSpec, spark: SparkSession, row: dict, folders: list[str], work: str,
                 copied: tuple[str, ...], source: DataFrame | None = None, deletes: bool = False) -> tuple[str | None, dict[str, int]]:
    """Apply all saved changes to the replica of a control row in one write.

    Returns the replica's folder and the keys per action. A replica that nothing changes is not written anew.
    """
    target = read_replica(spec, spark, row["location"])
    changes = staged_changes(spec, spark, folders)
    if row["location"] is None and source is None:  # the first rows of a replica
        location, rows = write_snapshot(changes.select(*spec.stored_schema.fieldNames()), spec.target_root)
        return location, {"insert": rows}
    base = parse_watermark(row.get("base_watermark") or row.get("watermark"))
    key_actions(target, source, changes, list(spec.keys), deletes, spec.applied, base) \
        .write.mode("errorifexists").parquet(f"{work}/key_actions")
    return apply_actions(spec, target, row["location"], changes, spark.read.parquet(f"{work}/key_actions"), copied)


def apply_actions(spec: TableSpec, target: DataFrame, location: str | None, changes: DataFrame,
                  actions: DataFrame, copied: tuple[str, ...]) -> tuple[str | None, dict[str, int]]:
    """Write the target with each key's action applied; returns the snapshot and the keys per action.

    When no key needs deleting, inserting or updating, the current snapshot stays published,
    unless it was written before a computed column was declared.
    """
    keys = list(spec.keys)
    size = sum((F.octet_length(F.col(k).cast("string")) + 16 for k in keys), F.lit(0))
    sets = actions.groupBy("_action").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).collect()
    counts = {r["_action"]: int(r["n"]) for r in sets}
    stored = {c.lower() for c in target.sparkSession.read.parquet(location).columns} if spec.computed else set()
    if not counts and all(name.lower() in stored for name in spec.computed):
        return location, counts
    merged = merge_by_key_actions(target, changes, actions, counts, keys, copied, spec.identity,
                                  key_bytes={r["_action"]: int(r["bytes"]) for r in sets})
    written = write_snapshot(with_computed(spec, merged), spec.target_root, count=False)[0]
    if spec.change_batches:
        values = [c for c in copied if c not in (*keys, spec.applied)]
        net_changes(target, changes, actions, keys, values).write.mode("errorifexists").parquet(changes_folder(spec, written))
    return written, counts
