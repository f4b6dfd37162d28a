"""Syncs of many tables: time limits, group publishing, change batches and adopted columns."""

import glob
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablesync.plans import jobs, mail_hub, mail_upkeep
from tablesync.operators import drift
from tablesync.sources.state import SyncState

ROWS = "id bigint, v string, ver bigint"


def spec_for(scratch, name, source, **more):
    schema = source.select("id", "v").schema
    return jobs.TableSpec(target=f"[replica].[dbo].[{name}]", source_name=f"[s].[d].[dbo].[{name}]", source=source,
                          target_schema=schema, target_root=f"{scratch}/data/{name}", keys=("id",), version="ver",
                          not_writable=("ver",), **more)


def stuck(batches):
    time.sleep(600)
    yield from batches


@pytest.mark.parametrize("limit", ["answer_limit", "time_limit"])
def test_a_stuck_table_is_given_up_while_others_finish(spark, scratch, limit):
    rows = spark.createDataFrame([(1, "a", 1)], ROWS)
    state, began = SyncState(spark, f"{scratch}/state"), time.monotonic()
    bad, good = jobs.sync_tables([spec_for(scratch, "bad", rows.mapInArrow(stuck, ROWS), **{limit: 3}),
                                  spec_for(scratch, "good", rows, **{limit: 60})], state)
    assert time.monotonic() - began < 60
    assert good.is_ok and not bad.is_ok and bad.message == "given up after 3 seconds"
    assert state.current_row(bad.target)["is_ok"] is False
    assert spark.range(10).count() == 10  # later jobs of this thread run


def test_related_tables_are_published_together_or_not_at_all(spark, scratch):
    old, new = (spark.createDataFrame([(1, v, 1)], ROWS) for v in ("old", "new"))
    broken = new.withColumn("v", F.raise_error(F.lit("connection lost")).cast("string"))
    state = SyncState(spark, f"{scratch}/state")

    def values():
        current = SyncState(spark, f"{scratch}/state").current().collect()
        return {spark.read.parquet(r["location"]).first()["v"] for r in current}, {r["is_ok"] for r in current}

    for parent, child, found in ((old, old, ({"old"}, {True})), (new, broken, ({"old"}, {False})), (new, new, ({"new"}, {True}))):
        jobs.refresh_together([spec_for(scratch, "parent", parent), spec_for(scratch, "child", child)], state)
        assert values() == found
    assert len(glob.glob(f"{scratch}/data/parent/*")) == 2  # the unpublished copy is gone


def test_change_batches_hold_real_changes_only(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")

    def sync(rows):
        spec = spec_for(scratch, "t", spark.createDataFrame(rows, ROWS), change_batches=f"{scratch}/changes")
        return jobs.sync_table(spec, state, deletes=True).changes_location

    assert sync([(1, "a", 1), (2, "b", 2), (3, None, 3), (4, "d", 4)]) is None  # a full load
    again = [(1, "a", 5), (3, "c", 6), (4, None, 7), (5, "e", 8)]
    assert sorted(map(tuple, spark.read.parquet(sync(again)).collect())) == [
        (2, "delete", None, None), (3, "update", ["v"], "c"), (4, "update", ["v"], None), (5, "insert", None, "e")]
    assert sync(again) is None


def test_an_adopted_column_fills_old_rows_once(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    spec = spec_for(scratch, "t", spark.createDataFrame([(1, "a", 1), (2, "b", 2)], ROWS))
    jobs.sync_table(spec, state)
    source = spark.createDataFrame([(1, "changed", 1, "x"), (3, "c", 3, None)], f"{ROWS}, extra string")
    wider = jobs.adopt_columns(replace(spec, source=source), state, ["extra"])
    location = state.current_row(spec.target)["location"]
    read = spark.read.schema(wider.target_schema)
    assert {tuple(r) for r in read.parquet(location).collect()} == {(1, "a", "x"), (2, "b", None)}
    assert jobs.adopt_columns(replace(spec, source=source), state, ["extra"]).target_schema == wider.target_schema
    assert state.current_row(spec.target)["location"] == location
    done = jobs.incremental_sync(wider, state)
    assert {tuple(r) for r in read.parquet(done.location).collect()} == {(1, "a", "x"), (2, "b", None), (3, "c", None)}


def test_an_adopted_column_leaves_the_drift_report(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    _, catalog = mail_upkeep._adopt_workflow(spark, data_dir)
    control, before, ignore = (mail_hub.table(spark, data_dir, n) for n in ("copy_control", "column_catalog", "drift_ignore"))

    def listed(columns):
        found = drift.schema_drift(control, columns, ignore.where("false"))
        return found.where("lower(source_table) = 'dbo.mail_log' AND lower(source_col) = 'workflow_id'").count()

    assert listed(before) == 1 and listed(catalog) == 0
    assert catalog.count() == before.count() + 1
