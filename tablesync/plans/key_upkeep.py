"""Orphan counts of a replicated database, kept current from what each sync changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.integrity import check_foreign_keys, orphan_changes, turned_keys
from tablesync.session import new_run_folder, remove_run_folder
from tablesync.sources.state import SyncState


def update_orphan_counts(state: SyncState, before: dict[str, DataFrame], after: dict[str, DataFrame],
                         declarations: list[dict]) -> DataFrame:
    """Bring the saved orphan counts to the state after a sync: ``(constraint_name, appeared, resolved, orphan_rows)``.

    ``before`` and ``after`` hold the replicas by table name; a table that the sync left alone has the same DataFrame in
    both. Declarations are those of :func:`check_foreign_keys`. A constraint without saved counts is checked in full,
    and all its orphans have appeared. For the others, the keys of both states are compared, and rows only
    where orphans may have stayed. The new counts are saved, so that the next sync starts from them.
    """
    before, after = ({name.lower(): rows for name, rows in tables.items()} for tables in (before, after))
    spark, work = state.spark, new_run_folder(state.spark, "row-changes")
    saved = {r["constraint_name"]: r["n"] for r in state.orphan_counts().groupBy("constraint_name")
             .agg(F.max_by("orphan_rows", "seq").alias("n")).collect()}
    keys = [d for d in declarations if d["trusted"] is True and {d["child_table"].lower(), d["parent_table"].lower()} <= after.keys()]
    known = [d for d in keys if d["constraint_name"] in saved]
    parts = [check_foreign_keys(after, [d]).select("constraint_name", F.col("orphan_rows").alias("appeared"),
                                                   F.lit(0).cast("long").alias("resolved"), "orphan_rows")
             for d in keys if d not in known]
    for number, d in enumerate(known):
        child, parent, name = d["child_table"].lower(), d["parent_table"].lower(), d["constraint_name"]
        columns, tables = list(d["child_cols"]), (before[child], after[child])
        turned_keys(tables, (before[parent], after[parent]), columns, list(d["parent_cols"])).write.parquet(f"{work}/{number}")
        found = orphan_changes(spark.read.parquet(f"{work}/{number}"), tables, columns)
        parts.append(found.select(F.lit(name).alias("constraint_name"), "appeared", "resolved",
                                  (saved[name] + F.col("appeared") - F.col("resolved")).alias("orphan_rows")))
    if not parts:
        return state.orphan_counts().where("false").drop("seq")
    counts = state.save_orphan_counts(reduce(DataFrame.unionByName, parts))
    remove_run_folder(spark, work)
    return counts.drop("seq")
