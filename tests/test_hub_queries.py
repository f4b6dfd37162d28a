"""Hub jobs and reports compared with SQL statements of their results."""

import pytest

from tablesync.plans import mail_hub, mail_upkeep, star_tables
from tablesync.plans import oracle_sql as sql
from tablesync.testing import compare, duckdb_views

CASES = [
    (mail_hub.choose_sync_mode, sql.CONTROL_SYNC_MODES),
    (mail_hub.table_drift, sql.DRIFT_TABLES),
    (mail_hub.column_drift, sql.DRIFT_COLUMNS),
    (mail_hub.copy_column_plan, sql.CONTROL_COPY_COLUMN_PLAN),
    (mail_hub.sync_candidates, sql.DRIFT_SYNC_CANDIDATES),
    (star_tables.lineitem_key_check, sql.LINEITEM_KEY_VIOLATIONS),
    (mail_hub.orphan_mail_rows, sql.MAIL_ORPHAN_ROWS),
    (mail_hub.pending_changes, sql.MAIL_LOG_PENDING_CHANGES),
    (mail_hub.unused_drift_ignores, sql.DRIFT_IGNORES_UNUSED),
    (mail_hub.read_source_projection, sql.PASSWORD_RESET_MAILS),
    (mail_hub.align_columns_to_replica, sql.MAIL_LOG_ALIGNED_TO_REPLICA),
    (star_tables.conform_part_types, sql.PART_CONFORMED),
    (mail_hub.high_water_mark, sql.SOURCE_HIGH_WATER_MARKS),
    (mail_hub.changes_since_watermark, sql.MAIL_LOG_CHANGES_SINCE_WATERMARK),
    (mail_hub.version_slices, sql.MAIL_LOG_VERSION_SLICES),
    (mail_hub.upsert_changes, sql.MAIL_LOG_UPSERT_WITH_ACTION),
    (mail_hub.propagate_deletes, sql.MAIL_LOG_DELETED_FROM_SOURCE),
    (star_tables.orders_batched_load, sql.ORDERS_KEY_RANGES),
    (star_tables.events_stream_sync, sql.EVENTS_LATEST_PER_USER),
    (mail_hub.full_refresh_mail_replica, sql.MAIL_LOG_ALIGNED_TO_REPLICA),
    (mail_hub.sync_then_reconcile, sql.MAIL_LOG_SYNC_THEN_COUNTS),
    (mail_hub.last_error_per_target, sql.COPY_LOG_LAST_ERROR),
    (mail_hub.daily_sync_volume, sql.COPY_LOG_DAILY_VOLUME),
    (mail_hub.drift_summary_by_pair, sql.DRIFT_SUMMARY),
    (mail_hub.feed_late_arrivals, sql.MAIL_FEED_LATE_ARRIVALS),
    (mail_hub.feed_replays, sql.MAIL_FEED_REPLAYS),
    (mail_hub.replica_key_diff, sql.MAIL_REPLICA_KEY_DIFF),
    (mail_hub.replica_value_diff, sql.MAIL_REPLICA_VALUE_DIFF),
    (mail_hub.stream_sync_then_deletes, sql.MAIL_FEED_LATEST_STILL_IN_SOURCE),
    (mail_hub.alert_digest, sql.ALERT_DIGEST_SUBJECTS),
    (mail_hub.reconcile_mail_counts, sql.RECONCILED_MAIL_COUNTS),
    (mail_hub.count_drift, sql.CONTROL_COUNT_DRIFT),
    (mail_hub.stale_dates, sql.CONTROL_STALE_DATES),
    (mail_hub.schema_drift, sql.DRIFT_UNACCEPTED),
    (mail_hub.accept_current_drift, sql.DRIFT_IGNORE_ACCEPTED),
    (mail_hub.sync_status, sql.CONTROL_STATUS),
    (mail_hub.sync_audit_rows, sql.MAIL_LOG_SYNC_AUDIT_ROWS),
    (mail_hub.sync_history_summary, sql.COPY_LOG_HISTORY),
    (mail_hub.stream_sync_replica_from_feed, sql.MAIL_REPLICA_FROM_FEED),
    (mail_hub.sync_mail_log_incremental, sql.MAIL_LOG_INCREMENTAL_SYNC),
    (mail_hub.sync_mail_log_incremental_keep_deletes, sql.MAIL_LOG_INCREMENTAL_SYNC_KEEP_DELETES),
    (mail_hub.sync_mail_log_resume, sql.MAIL_LOG_INCREMENTAL_SYNC),
    (mail_hub.sync_table_auto, sql.MAIL_LOG_SYNC_OUTCOME),
    (mail_hub.retry_failed_syncs, sql.CONTROL_RETRY_CANDIDATES),
    (star_tables.full_refresh_lineitem, sql.LINEITEM_COPY),
    (mail_hub.batched_load_registration, sql.REGISTRATION_KEY_RANGES),
    (mail_hub.stream_sync_mail_feed, sql.MAIL_FEED_LATEST_PER_KEY),
    (mail_hub.check_foreign_keys, sql.FOREIGN_KEY_ORPHAN_COUNTS),
    (mail_hub.error_rate_by_target, sql.COPY_LOG_ERROR_RATES),
    (mail_hub.log_time_regressions, sql.COPY_LOG_TIME_REGRESSIONS),
    (mail_hub.replica_lag_by_target, sql.REPLICA_LAG_BY_TARGET),
    (mail_hub.stale_targets, sql.CONTROL_STALE_TARGETS),
    (mail_upkeep.sync_with_defaults_and_computed, sql.MAIL_LOG_SYNC_WITH_DEFAULTS),
    (mail_upkeep.repair_mail_replica, sql.MAIL_REPLICA_REPAIRED),
    (mail_upkeep.stream_mail_history, sql.MAIL_FEED_HISTORY),
    (mail_upkeep.sync_filtered_replica, sql.UNDELIVERED_MAIL_SYNC),
    (mail_upkeep.replica_change_feed, sql.MAIL_REPLICA_CHANGES),
    (mail_upkeep.adopt_source_column, sql.MAIL_REPLICA_WITH_WORKFLOW),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, statement):
    data_dir = f"{data_root}/{folder}"
    ok, detail = compare(query(spark, data_dir), duckdb_views(data_dir), statement)
    assert ok, detail


def test_sync_all_mail_targets_isolates_missing_targets(spark, data_root):
    rows = {r["target_table"]: r for r in mail_hub.sync_all_mail_targets(spark, f"{data_root}/sf0.01").collect()}
    assert rows["[replica].[dbo].[mail_log]"]["mode"] == "INCREMENTAL"
    assert rows["[replica].[dbo].[mail_log]"]["is_ok"] is True
    failed = [r for t, r in rows.items() if t != "[replica].[dbo].[mail_log]"]
    assert failed and all(r["is_ok"] is False and r["message"] and r["mode"] is None for r in failed)


def test_shared_tables_sync_every_table(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    con = duckdb_views(data_dir)
    rows = {r["table_name"]: r for r in star_tables.sync_shared_tables(spark, data_dir).collect()}
    for name, row in rows.items():
        assert row["is_ok"]
        assert row["rows_written"] == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
    assert rows["lineitem"]["mode"] == "SIMPLE" and rows["orders"]["mode"] == "BATCH"


def test_approximate_distinct_is_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duckdb_views(data_dir)
    for r in mail_hub.approx_distinct_keys(spark, data_dir).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r['column_name']}), count(*) FROM {r['table_name']}").fetchall()[0]
        assert r["row_count"] == exact[1]
        assert abs(r["approx_distinct"] - exact[0]) <= 0.05 * exact[0]


def test_column_catalog_describes_stored_tables(spark, data_root):
    rows = {(r["table_name"], r["column_name"]): r for r in
            mail_hub.build_column_catalog(spark, f"{data_root}/sf0.01").collect()}
    assert rows[("mail_log", "log_id")]["is_key"] and rows[("mail_log", "log_id")]["is_identity"]
    assert rows[("mail_log", "row_version")]["is_computed"]
    assert rows[("registration", "credit_limit")]["data_type"] == "decimal(19,4)"
    assert rows[("mail_log_replica", "template_id")]["data_type"] == "bigint"
    assert rows[("mail_log", "log_id")]["ordinal"] == 1
    assert not any(r["is_key"] for (t, _), r in rows.items() if t == "mail_feed")
