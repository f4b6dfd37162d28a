import datetime as dt

from tablesync.operators.reconcile import alert_report, count_drift, reconcile_counts, stale_dates

CONTROL = ("target_table string, use_incremental boolean, source_table string, last_copy_at timestamp_ntz, "
           "watermark string, is_ok boolean, message string, source_count bigint, target_count bigint, "
           "last_count_at timestamp_ntz")


def control(spark, rows):
    return spark.createDataFrame(rows, CONTROL)


def test_count_drift_boundaries(spark):
    pairs = {"a": (1000, 997), "b": (499, 498), "c": (0, 1), "d": (None, 5), "e": (5, None),
             "f": (1000, 1000), "g": (1000, 998), "h": (500, 499), "i": (None, 0), "j": (None, None)}
    rows = [(k, True, "s", None, None, True, None, s, t, None) for k, (s, t) in pairs.items()]
    got = {r["target_table"]: r["difference"] for r in count_drift(control(spark, rows)).collect()}
    assert got == {"a": 3, "b": 1, "c": -1, "d": -5, "e": 5}


def test_stale_dates_boundaries(spark):
    now = dt.datetime(2024, 2, 1)
    edge = dt.datetime(2024, 1, 30)
    fresh = [("a", True, "s", edge, None, True, None, 1, 1, edge)]
    assert stale_dates(control(spark, fresh), now).count() == 0
    older = edge - dt.timedelta(seconds=1)
    old_copy = [("a", True, "s", older, None, True, None, 1, 1, edge)]
    assert stale_dates(control(spark, old_copy), now).count() == 2
    old_count = [("a", True, "s", edge, None, True, None, 1, 1, older)]
    assert stale_dates(control(spark, old_count), now).count() == 2
    ignored = [("a", True, "s", older, None, True, None, None, 1, edge)]
    assert stale_dates(control(spark, ignored), now).count() == 0


def test_alert_report_keeps_every_finding_despite_nulls(spark):
    rows = [("t1", True, "s", None, None, True, None, None, 5, None),
            ("t2", True, "s", None, None, True, None, 10, 2, None)]
    drift = spark.createDataFrame([(".r <= s.d", None, None, "dbo.c", None)],
                                  "database_pair string, source_table string, source_col string, "
                                  "target_table string, target_col string")
    report = alert_report(control(spark, rows), drift, dt.datetime(2024, 2, 1)).collect()
    subjects = sorted((r["section"], r["subject"]) for r in report)
    assert subjects == [("counts", "t1"), ("counts", "t2"), ("schema", ".r <= s.d dbo.c")]
    assert all(r["message"] for r in report)


def test_counts_are_matched_by_full_name(spark):
    rows = [("[replica].[dbo].[a]", True, "[S].[d1].[dbo].[a]", None, None, True, None, None, None, None),
            ("[replica].[dbo].[b]", True, "[S].[d2].[dbo].[a]", None, None, True, None, None, None, None)]
    tables = {"[S].[d1].[dbo].[a]": spark.range(3), "[replica].[dbo].[a]": spark.range(2)}
    out = {r["target_table"]: (r["source_count"], r["target_count"])
           for r in reconcile_counts(control(spark, rows), tables, dt.datetime(2024, 1, 1)).collect()}
    assert out == {"[replica].[dbo].[a]": (3, 2), "[replica].[dbo].[b]": (None, None)}
