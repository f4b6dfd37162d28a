"""The plans keep their scale properties: pushdown, pruning, no Python in the hot path."""

import io
from contextlib import redirect_stdout

from tablesync.plans import mail_hub
from tablesync.operators.incremental import changes_since, deleted_keys


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_version_filter_reaches_the_scan(spark, data_root):
    src = mail_hub.table(spark, f"{data_root}/sf0.01", "mail_log")
    text = plan_text(changes_since(src, "row_version", 5))
    assert "PushedFilters" in text and "GreaterThan(row_version,5)" in text


def test_projection_prunes_the_scan(spark, data_root):
    text = plan_text(mail_hub.read_source_projection(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<log_id:bigint,template_id:int,sent_at:timestamp_ntz>" in text
    assert "EqualTo(template_id,104)" in text


def test_no_python_udfs_in_hub_plans(spark, data_root):
    d = f"{data_root}/sf0.01"
    for df in (mail_hub.upsert_changes(spark, d), mail_hub.schema_drift(spark, d),
               mail_hub.replica_value_diff(spark, d), mail_hub.sync_status(spark, d)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_per_key_is_a_partial_aggregate(spark, data_root):
    from tablesync.operators.incremental import latest_per_key
    feed = mail_hub.table(spark, f"{data_root}/sf0.01", "mail_feed").drop("captured_at")
    text = plan_text(latest_per_key(feed, ["log_id"], "row_version"))
    assert "partial_max_by" in text and "Window" not in text


def test_source_keys_are_not_broadcast_to_find_deleted_ones(spark):
    text = plan_text(deleted_keys(spark.range(9), spark.range(5), ["id"]))
    assert "SortMergeJoin" in text and "Broadcast" not in text
