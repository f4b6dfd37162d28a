import datetime as dt

from pyspark.sql import functions as F

from tablesync.sources.state import SyncState

CONTROL = ("target_table string, use_incremental boolean, source_table string, last_copy_at timestamp_ntz, "
           "watermark string, is_ok boolean, message string, source_count bigint, target_count bigint, "
           "last_count_at timestamp_ntz")


def seeded(spark, scratch):
    state = SyncState(spark, f"{scratch}/state")
    control = spark.createDataFrame(
        [("a", True, "sa", dt.datetime(2026, 1, 1), "0x01", True, None, 5, 5, None),
         ("b", False, "sb", None, None, None, "In Progress", None, None, None)], CONTROL)
    state.seed(control, {"a": "/data/a"})
    return state


def test_latest_row_per_target_wins(spark, scratch):
    state = seeded(spark, scratch)
    assert state.current_row("a")["location"] == "/data/a"
    state.record("a", watermark="0x02", is_ok=False, message="boom")
    fresh = SyncState(spark, state.folder)
    row = fresh.current_row("a")
    assert (row["watermark"], row["is_ok"], row["message"], row["location"]) == ("0x02", False, "boom", "/data/a")
    current = {r["target_table"]: r for r in fresh.current().collect()}
    assert set(current) == {"a", "b"} and current["b"]["message"] == "In Progress"


def test_log_keeps_step_order_and_flushes_with_control(spark, scratch):
    state = seeded(spark, scratch)
    state.log("sa", "a", "Truncate")
    state.log("sa", "a", "Insert", 10)
    state.record("a", is_ok=True)
    ops = [(r["operation"], r["rows_affected"]) for r in state.log_table().orderBy("seq").collect()]
    assert ops == [("Truncate", None), ("Insert", 10)]


def test_bulk_appends_and_failures(spark, scratch):
    state = seeded(spark, scratch)
    counted = state.current().select(*[c for c in state.current().columns if c not in ("seq", "location")]) \
        .withColumn("source_count", F.lit(99).cast("bigint"))
    state.append_rows(counted)
    rows = {r["target_table"]: r for r in state.current().collect()}
    assert rows["a"]["source_count"] == 99 and rows["a"]["location"] == "/data/a"
    state.record_failures([("b", "sb", "source missing"), ("c", "sc", "target missing")])
    rows = {r["target_table"]: r for r in state.current().collect()}
    assert rows["b"]["is_ok"] is False and rows["b"]["message"] == "source missing"
    assert rows["c"]["source_table"] == "sc" and rows["c"]["use_incremental"] is True
    errors = state.log_table().where(F.col("operation") == "Error").count()
    assert errors == 2
