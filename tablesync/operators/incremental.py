"""Incremental replication: change capture, upsert and delete propagation.

All functions are lazy DataFrame -> DataFrame steps. Joins are plain equi
joins on the key; adaptive execution broadcasts the change set or the deleted
keys when their measured size is small, so the large target is then merged
without being shuffled, and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.versions import above, at_most

MATCH_FLAG = "_ts_matched"
ACTION = "action"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def high_water_mark(source: DataFrame, version: str) -> DataFrame:
    """One row with the source's current maximum version (NULL when empty)."""
    return source.agg(F.max(_c(version)).alias("high_mark"))


def high_water_marks(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``(table_name, version_column, high_mark)`` for several sources at once.

    Each source contributes a global ``max`` (partial aggregation on every
    executor, one row shuffled per task); the union runs as one job.
    """
    parts = [df.agg(F.max(_c(col)).cast("bigint").alias("high_mark"))
               .select(F.lit(name).alias("table_name"), F.lit(col).alias("version_column"),
                       "high_mark")
             for name, (df, col) in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def changes_since(source: DataFrame, version: str, low: int | None,
                  high: int | None = None) -> DataFrame:
    """Rows with ``low < version <= high``; no upper bound when ``high`` is None.

    The bounds are literals, so the predicate reaches the Parquet scan and
    row groups outside the range are skipped.
    """
    return source.where(above(_c(version), low) & at_most(_c(version), high))


def deleted_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target keys that occur nowhere in the (whole) source; only key columns move.

    Both sides are shuffled: by the size of well compressed files, Spark may take millions of source keys for few, and
    a broadcast would put all of them into the memory of every task.
    """
    return target.select(*keys).join(source.select(*keys).hint("merge"), on=keys, how="left_anti")


def deleted_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key occurs nowhere in the (whole) source."""
    return target.join(deleted_keys(target, source, keys), on=keys, how="left_semi")


def propagate_deletes(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows that survive a delete-propagating sync.

    The deleted keys are found first from the key columns of both sides;
    the target rows then meet only that key set, which adaptive execution
    broadcasts when it is small, so the target is scanned rather than
    shuffled. An empty source empties the target.
    """
    return target.join(deleted_keys(target, source, keys), on=keys, how="left_anti")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str],
           copied: list[str] | tuple[str, ...], identity: tuple[str, ...] | list[str] = (),
           with_action: bool = False, insert_keys: DataFrame | None = None) -> DataFrame:
    """Merge ``changes`` into ``target`` by key.

    On a key match every copied column other than the key and identity
    columns takes the change's value, NULLs included, whether or not it
    differs. Unmatched changes are inserted with their own key and identity
    values; other columns take what ``changes`` holds for them (a default),
    or NULL. Target rows without a change stay as they are. ``changes`` must already have the target's column names and
    types for the copied columns and hold at most one row per key.

    Plan: target LEFT JOIN changes (update in place) UNION ALL the changes
    whose key the target lacks (inserts). The keys the target has are found
    as target keys LEFT SEMI change keys, whose small side can be broadcast,
    so the target's key column is not shuffled. When the keys to insert are
    already known (``insert_keys``), a semi join against them is used.
    """
    copied_set = {c.lower() for c in copied}
    protected = {c.lower() for c in (*keys, *identity)}
    renamed = changes.select(*[_c(c).alias(f"_new_{c}") for c in copied],
                             F.lit(True).alias(MATCH_FLAG))
    joined = target.join(renamed, on=[target[k] == renamed[f"_new_{k}"] for k in keys], how="left")
    matched = F.col(MATCH_FLAG).isNotNull()
    updated_cols = []
    for fld in target.schema.fields:
        name = fld.name
        if name.lower() in copied_set and name.lower() not in protected:
            updated_cols.append(F.when(matched, F.col(f"`_new_{name}`")).otherwise(target[f"`{name}`"])
                                .alias(name))
        else:
            updated_cols.append(target[f"`{name}`"].alias(name))
    if with_action:
        updated_cols.append(F.when(matched, F.lit("updated")).otherwise(F.lit("unchanged")).alias(ACTION))
    updated = joined.select(*updated_cols)

    if insert_keys is not None:
        inserts = changes.join(insert_keys.select(*keys), on=keys, how="left_semi")
    else:
        inserts = changes.join(matched_keys(target, changes, keys), on=keys, how="left_anti")
    insert_cols = _insert_columns(target, changes)
    if with_action:
        insert_cols.append(F.lit("inserted").alias(ACTION))
    return updated.unionByName(inserts.select(*insert_cols))


def _insert_columns(target: DataFrame, changes: DataFrame) -> list[Column]:
    """A changed row as a new target row: columns that ``changes`` lacks are NULL."""
    held = {c.lower() for c in changes.columns}
    return [(_c(f.name) if f.name.lower() in held else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields]


def matched_keys(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of ``changes`` that ``target`` holds.

    Written as target keys LEFT SEMI change keys: the change keys are the
    side that can be broadcast, so a large target is only scanned, not
    shuffled, when the change set is small.
    """
    return target.select(*keys).join(changes.select(*keys).distinct(), keys, "left_semi")


def latest_per_key(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The row with the highest version for every key.

    A grouped ``max_by`` rather than a ranking window: the aggregate is
    computed partially on every executor before the shuffle, so a key with a
    huge number of versions still sends one row per task, never all its rows
    to one task. Rows with a NULL key part are dropped; they cannot be applied.
    """
    payload = [c for c in rows.columns if c not in keys]
    not_null = reduce(lambda a, b: a & b, [_c(k).isNotNull() for k in keys])
    best = (rows.where(not_null)
                .groupBy(*[_c(k) for k in keys])
                .agg(F.max_by(F.struct(*[_c(c) for c in payload]), _c(version)).alias("_best")))
    return best.select(*[_c(k) for k in keys], *[F.col("_best")[c].alias(c) for c in payload]) \
               .select(*rows.columns)


# Bytes a broadcast key set may take, estimated per key column and row.
BROADCAST_KEY_LIMIT = 64 * 1024 * 1024
_BYTES_PER_KEY = 32


def merge_by_key_actions(target: DataFrame, changes: DataFrame, actions: DataFrame, counts: dict[str, int],
                         keys: list[str], copied: list[str] | tuple[str, ...],
                         identity: tuple[str, ...] | list[str] = (),
                         broadcast_limit: int = BROADCAST_KEY_LIMIT,
                         key_bytes: dict[str, int] | None = None) -> DataFrame:
    """Apply a key action table (``keys..., _action``) to a target.

    ``counts`` holds the number of keys per action, so the size of each key
    set is known before planning. Key sets within ``broadcast_limit`` are
    broadcast (their size is proven by the count): deleted keys leave the
    target through a broadcast anti join, rows not being updated pass through
    untouched, and only the rows being updated meet the changed rows, so the
    target itself is never shuffled. Larger key sets fall back to shuffle
    joins on the key. ``key_bytes`` holds the measured size of each key set;
    without it, a fixed size per key column is assumed.
    """
    def fits(action: str) -> bool:
        assumed = counts.get(action, 0) * _BYTES_PER_KEY * len(keys)
        return (key_bytes.get(action, 0) if key_bytes is not None else assumed) <= broadcast_limit

    def key_set(action: str) -> DataFrame:
        ks = actions.where(F.col("_action") == action).select(*keys)
        if fits(action):
            return F.broadcast(ks)
        return ks

    kept = target
    if counts.get("delete"):
        kept = kept.join(key_set("delete"), keys, "left_anti")
    inserts = key_set("insert")
    new_rows = changes.join(inserts, keys, "left_semi").select(*_insert_columns(target, changes))
    if not counts.get("update"):
        return kept.unionByName(new_rows)
    if not fits("update"):
        return upsert(kept, changes, keys, copied, identity, insert_keys=inserts)
    updates = key_set("update")
    untouched = kept.join(updates, keys, "left_anti")
    touched = kept.join(updates, keys, "left_semi")
    return untouched.unionByName(_updated(touched, changes.join(updates, keys, "left_semi"), keys, copied,
                                          identity)).unionByName(new_rows)


def _updated(touched: DataFrame, changes: DataFrame, keys: list[str], copied: list[str] | tuple[str, ...],
             identity: tuple[str, ...] | list[str]) -> DataFrame:
    """Target rows with their change's copied values (keys and identity kept); rows without a change stay."""
    copied_set = {c.lower() for c in copied}
    protected = {c.lower() for c in (*keys, *identity)}
    renamed = changes.select(*[_c(c).alias(f"_new_{c}") for c in copied], F.lit(True).alias(MATCH_FLAG))
    joined = touched.join(renamed, on=[touched[k] == renamed[f"_new_{k}"] for k in keys], how="left")
    return joined.select(*[(F.when(F.col(MATCH_FLAG), F.col(f"`_new_{f.name}`").cast(f.dataType))
                            .otherwise(touched[f"`{f.name}`"])
                            if f.name.lower() in copied_set and f.name.lower() not in protected
                            else touched[f"`{f.name}`"]).alias(f.name) for f in touched.schema.fields])
