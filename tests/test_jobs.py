import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.versions import format_watermark
from tablesync.plans import jobs
from tablesync.sources.state import SyncState

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


def spec(spark, scratch, source, keys=("id",), version="ver"):
    return jobs.TableSpec(target="[replica].[dbo].[t]", source_name="[src].[db].[dbo].[t]", source=source,
                          target_schema=SCHEMA, target_root=f"{scratch}/data", keys=keys, version=version,
                          not_writable=(version,) if version else ())


def test_mode_choice_table():
    assert jobs.choose_mode(["k"], "rv", True, "0x01") == jobs.INCREMENTAL
    assert jobs.choose_mode(["k"], "rv", True, None) == jobs.BATCH
    assert jobs.choose_mode(["k"], "rv", False, "0x01") == jobs.BATCH
    assert jobs.choose_mode(["k"], None, True, "0x01") == jobs.BATCH
    assert jobs.choose_mode([], "rv", True, "0x01") == jobs.SIMPLE
    assert jobs.choose_mode(["a", "b"], "rv", True, "0x01") == jobs.SIMPLE
    assert jobs.choose_mode(["k"], "rv", True, "0x01", key_is_text_moved=True) == jobs.SIMPLE


def test_first_run_batch_then_incremental_then_nothing_new(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    src1 = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "id bigint, v string, ver bigint")
    first = jobs.sync_table(spec(spark, scratch, src1), state)
    assert (first.mode, first.is_ok, first.new_watermark) == (jobs.BATCH, True, format_watermark(2))
    src2 = spark.createDataFrame([(1, "A", 3), (3, "c", 4)], "id bigint, v string, ver bigint")
    second = jobs.sync_table(spec(spark, scratch, src2), state, deletes=True)
    assert (second.mode, second.rows_affected, second.rows_deleted) == (jobs.INCREMENTAL, 2, 1)
    rows = sorted(tuple(r) for r in spark.read.parquet(second.location).collect())
    assert rows == [(1, "A"), (3, "c")]
    third = jobs.sync_table(spec(spark, scratch, src2), state, deletes=True)
    assert third.rows_affected == 0
    assert sorted(tuple(r) for r in spark.read.parquet(third.location).collect()) == rows
    ops = [r["operation"] for r in state.log_table().orderBy("seq").collect()]
    assert ops[:2] == ["Truncate", "Insert"] and ops.count("Merge") == 2


def test_repeated_source_key_fails_and_keeps_watermark(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    src = spark.createDataFrame([(1, "a", 1)], "id bigint, v string, ver bigint")
    jobs.sync_table(spec(spark, scratch, src), state)
    before = state.current_row("[replica].[dbo].[t]")
    bad = spark.createDataFrame([(1, "a", 5), (1, "b", 6)], "id bigint, v string, ver bigint")
    result = jobs.sync_table(spec(spark, scratch, bad), state)
    assert not result.is_ok and "repeated source key" in result.message
    after = state.current_row("[replica].[dbo].[t]")
    assert after["watermark"] == before["watermark"] and after["location"] == before["location"]
    assert after["is_ok"] is False


def test_sliced_run_stopped_and_resumed_equals_one_run(spark, scratch):
    base = [(i, f"v{i}", i) for i in range(1, 11)]
    src0 = spark.createDataFrame(base, "id bigint, v string, ver bigint")
    changed = [(i, f"w{i}", 100 + i) for i in range(1, 8)] + [(i, f"v{i}", i) for i in range(8, 10)] + \
              [(20 + i, "new", 200 + i) for i in range(5)]
    src1 = spark.createDataFrame(changed, "id bigint, v string, ver bigint")

    def fresh(name):
        state = SyncState(spark, f"{scratch}/{name}")
        jobs.sync_table(spec(spark, f"{scratch}/{name}", src0), state)
        return state

    whole = fresh("whole")
    one = jobs.incremental_sync(spec(spark, f"{scratch}/whole", src1), whole, deletes=True)
    sliced = fresh("sliced")
    stopped = jobs.incremental_sync(spec(spark, f"{scratch}/sliced", src1), sliced, deletes=True,
                                    slice_size=3, max_slices=1)
    assert not stopped.is_ok
    saved = sliced.current_row("[replica].[dbo].[t]")
    assert saved["is_ok"] is False and saved["watermark"] == format_watermark(103)
    done = jobs.incremental_sync(spec(spark, f"{scratch}/sliced", src1), sliced, deletes=True, slice_size=3)
    want = sorted(tuple(r) for r in spark.read.parquet(one.location).collect())
    assert sorted(tuple(r) for r in spark.read.parquet(done.location).collect()) == want
    assert done.new_watermark == format_watermark(204)


def test_full_refresh_keeps_repeated_rows_and_old_snapshot(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    src = spark.createDataFrame([(1, "a"), (1, "a"), (None, "n")], "id bigint, v string")
    first = jobs.full_refresh(spec(spark, scratch, src, keys=(), version=None), state)
    assert first.rows_affected == 3
    src2 = spark.createDataFrame([(2, "b")], "id bigint, v string")
    second = jobs.full_refresh(spec(spark, scratch, src2, keys=(), version=None), state)
    assert spark.read.parquet(first.location).count() == 3
    assert [tuple(r) for r in spark.read.parquet(second.location).collect()] == [(2, "b")]
    log = [(r["operation"], r["rows_affected"]) for r in state.log_table().orderBy("seq").collect()]
    assert log == [("Truncate", None), ("Insert", 3), ("Truncate", None), ("Insert", 1)]


def test_sync_tables_isolates_failures_and_retries_only_failed(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    good = spark.createDataFrame([(1, "a", 1)], "id bigint, v string, ver bigint")

    def missing():
        raise FileNotFoundError("source table is missing")
    missing.target, missing.source_name = "[replica].[dbo].[gone]", "[src].[db].[dbo].[gone]"
    results = jobs.sync_tables([spec(spark, scratch, good), missing], state)
    by_target = {r.target: r for r in results}
    assert by_target["[replica].[dbo].[t]"].is_ok and not by_target["[replica].[dbo].[gone]"].is_ok
    retried = jobs.sync_tables([spec(spark, scratch, good), missing], state, only_failed=True)
    assert [r.target for r in retried] == ["[replica].[dbo].[gone]"]


def test_batched_load_logs_one_insert_per_range(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    src = spark.range(1, 8).select(F.col("id"), F.lit("x").alias("v"))
    result = jobs.batched_load(spec(spark, scratch, src, version=None), state, batch_size=3)
    assert result.rows_affected == 7
    batches = spark.read.parquet(result.batches_location).orderBy("batch_no").collect()
    assert [(b["min_key"], b["max_key"], b["row_count"]) for b in batches] == [(1, 3, 3), (4, 6, 3), (7, 7, 1)]
    inserts = [r["rows_affected"] for r in state.log_table().where(F.col("operation") == "Insert")
               .orderBy("seq").collect()]
    assert inserts == [3, 3, 1]
    with pytest.raises(ValueError):
        jobs.batched_load(spec(spark, scratch, src, keys=(), version=None), state)


def test_failure_between_write_and_publish_then_rerun(spark, scratch, monkeypatch):
    state = SyncState(spark, f"{scratch}/state")
    src0 = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "id bigint, v string, ver bigint")
    jobs.sync_table(spec(spark, scratch, src0), state)
    before = state.current_row("[replica].[dbo].[t]")
    src1 = spark.createDataFrame([(1, "A", 3), (2, "b", 2), (3, "c", 4)], "id bigint, v string, ver bigint")
    real_record = SyncState.record
    calls = {"n": 0}

    def failing_record(self, target, **changes):
        if changes.get("is_ok") is True and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("lost the executor while publishing")
        return real_record(self, target, **changes)

    monkeypatch.setattr(SyncState, "record", failing_record)
    with pytest.raises(RuntimeError):
        jobs.incremental_sync(spec(spark, scratch, src1), state)
    monkeypatch.setattr(SyncState, "record", real_record)
    assert state.current_row("[replica].[dbo].[t]")["location"] == before["location"]
    rerun = jobs.incremental_sync(spec(spark, scratch, src1), state)
    assert sorted(tuple(r) for r in spark.read.parquet(rerun.location).collect()) == [(1, "A"), (2, "b"), (3, "c")]
    assert rerun.new_watermark == format_watermark(4)


def test_changed_source_forces_a_full_load(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    src = spark.createDataFrame([(1, "a", 1)], "id bigint, v string, ver bigint")
    jobs.sync_table(spec(spark, scratch, src), state)
    moved = spec(spark, scratch, src)
    moved.source_name = "[other].[db].[dbo].[t]"
    assert jobs.sync_table(moved, state).mode == jobs.BATCH
    assert jobs.sync_table(moved, SyncState(spark, state.folder)).mode == jobs.INCREMENTAL


def test_excluding_a_key_is_an_error(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    src = spark.createDataFrame([(1, "a", 1)], "id bigint, v string, ver bigint")
    bad = spec(spark, scratch, src)
    bad.exclude = ("ID",)
    result = jobs.sync_table(bad, state)
    assert not result.is_ok and "cannot be excluded" in result.message


def test_empty_source_keeps_the_watermark_and_null_keys_are_rejected(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    src = spark.createDataFrame([(1, "a", 7)], "id bigint, v string, ver bigint")
    jobs.sync_table(spec(spark, scratch, src), state)
    empty = spark.createDataFrame([], "id bigint, v string, ver bigint")
    kept = jobs.incremental_sync(spec(spark, scratch, empty), state, deletes=False)
    assert kept.new_watermark == format_watermark(7)
    null_key = spark.createDataFrame([(None, "x", 9)], "id bigint, v string, ver bigint")
    result = jobs.sync_table(spec(spark, scratch, null_key), state)
    assert not result.is_ok and "NULL source key" in result.message
    assert state.current_row("[replica].[dbo].[t]")["watermark"] == format_watermark(7)


def test_full_refresh_records_the_copied_high_mark(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    src = spark.createDataFrame([(1, "a", 40), (2, "b", 7), (3, None, None)], "id bigint, v string, ver bigint")
    result = jobs.full_refresh(spec(spark, scratch, src), state)
    assert (result.rows_affected, result.new_watermark) == (3, format_watermark(40))
    row = state.current_row("[replica].[dbo].[t]")
    assert row["watermark"] == format_watermark(40) and row["is_ok"] is True and row["message"] is None


@pytest.mark.parametrize("slice_size", [2, 5])
def test_slice_size_does_not_change_the_result(spark, scratch, slice_size):
    base = spark.createDataFrame([(i, f"v{i}", i) for i in range(1, 7)], "id bigint, v string, ver bigint")
    changed = spark.createDataFrame([(i, f"w{i}", 10 + i) for i in range(1, 5)] + [(5, "v5", 5)] +
                                    [(30 + i, "n", 20 + i) for i in range(3)], "id bigint, v string, ver bigint")
    results = []
    for name, size in (("whole", None), ("sliced", slice_size)):
        state = SyncState(spark, f"{scratch}/{name}")
        jobs.sync_table(spec(spark, f"{scratch}/{name}", base), state)
        done = jobs.incremental_sync(spec(spark, f"{scratch}/{name}", changed), state, deletes=True,
                                     slice_size=size)
        results.append((sorted(tuple(r) for r in spark.read.parquet(done.location).collect()), done.new_watermark))
        # The first load and the sync wrote one snapshot each, however many slices there were.
        assert len(glob.glob(f"{scratch}/{name}/data/snapshot-*")) == 2
    assert results[0] == results[1]


def test_several_null_source_keys_are_reported_as_null(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    jobs.sync_table(spec(spark, scratch, spark.createDataFrame([(1, "a", 1)], "id bigint, v string, ver bigint")),
                    state)
    nulls = spark.createDataFrame([(None, "x", 5), (None, "y", 6)], "id bigint, v string, ver bigint")
    result = jobs.sync_table(spec(spark, scratch, nulls), state)
    assert not result.is_ok and "NULL source key" in result.message


def test_failed_reload_from_a_new_source_is_repeated_in_full(spark, scratch, monkeypatch):
    state = SyncState(spark, f"{scratch}/state")
    old = spark.createDataFrame([(1, "old", 9)], "id bigint, v string, ver bigint")
    first = spec(spark, scratch, old)
    jobs.sync_table(first, state)
    moved = spec(spark, scratch, spark.createDataFrame([(2, "new", 3)], old.schema))
    moved.source_name = "[other].[db].[dbo].[t]"
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "write_snapshot", lambda *a, **k: 1 / 0)
        assert not jobs.sync_table(moved, state).is_ok
    again = jobs.sync_table(moved, SyncState(spark, state.folder))
    assert again.mode == jobs.BATCH and again.new_watermark == format_watermark(3)
    assert [tuple(r) for r in spark.read.parquet(again.location).collect()] == [(2, "new")]
    moved.source_name = "OTHER.db.[dbo].t"
    assert jobs.sync_table(moved, SyncState(spark, state.folder)).mode == jobs.INCREMENTAL


def test_restarted_process_resumes_from_saved_state(spark, scratch):
    source = spark.createDataFrame([(i, "a", i) for i in range(1, 4)], "id bigint, v string, ver bigint")
    folder = f"{scratch}/state"
    jobs.sync_table(spec(spark, scratch, source), SyncState(spark, folder))
    changed = source.union(spark.createDataFrame([(i, "b", i) for i in range(4, 10)], source.schema))
    stopped = jobs.incremental_sync(spec(spark, scratch, changed), SyncState(spark, folder), slice_size=2, max_slices=1)
    assert not stopped.is_ok and stopped.new_watermark == format_watermark(5)
    done = jobs.incremental_sync(spec(spark, scratch, changed), SyncState(spark, folder), slice_size=2)
    assert spark.read.parquet(done.location).count() == 9
    assert SyncState(spark, folder).log_table().where("operation = 'Merge'").count() == 3


def test_a_sync_that_breaks_off_goes_on_at_the_next_slice(spark, scratch):
    name, columns = "[replica].[dbo].[t]", "id bigint, v string, ver bigint"
    jobs.sync_table(spec(spark, scratch, spark.createDataFrame([(0, "a", 1)], columns)), SyncState(spark, f"{scratch}/state"))
    source = spark.createDataFrame([(0, "a", 1)] + [(i, f"v{i}", 10 + i) for i in range(1, 17)], columns)
    broken = source.withColumn("v", F.when(F.col("ver") == 18, F.raise_error(F.lit("connection lost"))).otherwise(F.col("v")))

    def run(rows, **options):
        before = SyncState(spark, f"{scratch}/state").control().count()
        result = jobs.sync_table(spec(spark, scratch, rows), SyncState(spark, f"{scratch}/state"), slice_size=2, **options)
        control = SyncState(spark, f"{scratch}/state").control().orderBy("seq").collect()[before:]
        return result, [(int(r["watermark"], 16), r["is_ok"]) for r in control]

    result, control = run(broken)
    assert not result.is_ok and control == [(12, None), (14, None), (16, None), (16, False)]
    result, control = run(source)
    assert result.is_ok and control == [(18, None), (20, None), (22, None), (24, None), (26, None), (26, True)]
    assert spark.read.parquet(result.location).count() == 17
    # The first load wrote one snapshot, and both runs together another.
    assert len(glob.glob(f"{scratch}/data/snapshot-*")) == 2
    merges = SyncState(spark, f"{scratch}/state").log_table().where("operation = 'Merge'").collect()
    assert [m["rows_affected"] for m in merges] == [2] * 8
    assert not SyncState(spark, f"{scratch}/state").current_row(name)["staged"]


def test_a_row_that_changes_between_two_runs_ends_with_its_newest_values(spark, scratch):
    columns = "id bigint, v string, ver bigint"

    def run(rows, **options):
        return jobs.incremental_sync(spec(spark, scratch, spark.createDataFrame(rows, columns)),
                                     SyncState(spark, f"{scratch}/state"), slice_size=1, **options)

    jobs.sync_table(spec(spark, scratch, spark.createDataFrame([(1, "a", 1), (2, "b", 2)], columns)),
                    SyncState(spark, f"{scratch}/state"))
    assert not run([(1, "A", 3), (2, "b", 2), (3, "c", 4), (4, "d", 5)], max_slices=2, deletes=True).is_ok
    # Row 3 was saved and has left the source since; row 1 was saved and has changed again.
    done = run([(1, "AA", 6), (2, "b", 2), (4, "d", 5)], deletes=True)
    assert sorted(tuple(r) for r in spark.read.parquet(done.location).collect()) == [(1, "AA"), (2, "b"), (4, "d")]


def test_many_slices_take_few_reads_of_the_source_and_save_each_watermark(spark, scratch, monkeypatch):
    columns, reads, stage = "id bigint, v string, ver bigint", [], jobs.stage_changes
    jobs.sync_table(spec(spark, scratch, spark.createDataFrame([(0, "a", 1)], columns)), SyncState(spark, f"{scratch}/state"))
    source = spark.createDataFrame([(0, "a", 1)] + [(i, f"v{i}", 10 + i) for i in range(1, 40)], columns)
    broken = source.withColumn("v", F.when(F.col("ver") == 30, F.raise_error(F.lit("connection lost"))).otherwise(F.col("v")))
    monkeypatch.setattr(jobs, "stage_changes", lambda *a, **k: reads.append(1) or stage(*a, **k))

    def run(rows):
        before = SyncState(spark, f"{scratch}/state").control().count()
        result = jobs.sync_table(spec(spark, scratch, rows), SyncState(spark, f"{scratch}/state"), slice_size=1)
        control = SyncState(spark, f"{scratch}/state").control().orderBy("seq").collect()[before:]
        return result, [int(r["watermark"], 16) for r in control]

    # 39 slices are read three at a time; those before the failure are saved, also within the group that failed.
    assert not (first := run(broken))[0].is_ok and first[1] == [*range(11, 30), 29]
    reads.clear()
    result, marks = run(source)
    assert result.is_ok and marks == [*range(30, 50), 49] and len(reads) <= jobs.SLICE_READS
    assert sorted(r["id"] for r in spark.read.parquet(result.location).collect()) == [*range(40)]
    merges = SyncState(spark, f"{scratch}/state").log_table().where("operation = 'Merge'").collect()
    assert [m["rows_affected"] for m in merges] == [1] * 39
