import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tablesync.operators.compare import repair_actions
from tablesync.plans import jobs, mail_upkeep
from tablesync.sources.copies import ReplicaCopies
from tablesync.sources.state import SyncState
from tablesync.sources.tables import read_if_present
from tablesync.streaming.history import version_history

ROWS = "id bigint, v string, n int"


def test_repair_finds_edits_losses_and_leftovers(spark):
    target = spark.createDataFrame([(1, "a", None), (2, None, 2), (3, "c ", 3), (4, "left", 4)], ROWS)
    source = spark.createDataFrame([(1, "a", None), (2, "b", 2), (3, "c", 3), (5, "new", 5)], ROWS)
    got = {tuple(r) for r in repair_actions(target, source, ["id"], ["v", "n"]).collect()}
    assert got == {(2, "update"), (3, "update"), (4, "delete"), (5, "insert")}
    assert repair_actions(source, source, ["id"], ["v", "n"]).count() == 0


@pytest.mark.parametrize("bad", [[(1, "a", 1), (1, "b", 1)], [(None, "a", 1)]])
def test_repair_rejects_null_and_repeated_keys(spark, bad):
    good, bad = spark.createDataFrame([(1, "a", 1)], ROWS), spark.createDataFrame(bad, ROWS)
    for pair in ((good, bad), (bad, good)):
        with pytest.raises(PySparkException, match="key"):
            repair_actions(*pair, ["id"], ["v", "n"]).collect()


def test_defaults_fill_new_rows_only_and_computed_columns_follow(spark, scratch):
    schema = spark.createDataFrame([], "id bigint, v string, note string, twice string").schema
    state = SyncState(spark, f"{scratch}/state")

    def sync(rows, note):
        source = spark.createDataFrame(rows, "id bigint, v string, twice string, ver bigint")
        result = jobs.sync_table(jobs.TableSpec(
            target="[replica].[dbo].[t]", source_name="[s].[d].[dbo].[t]", source=source, target_schema=schema,
            target_root=f"{scratch}/data", keys=("id",), version="ver", not_writable=("ver",),
            defaults={"note": note}, computed={"twice": "concat(v, v, note)"}), state)
        return sorted(tuple(r) for r in spark.read.schema(schema).parquet(result.location).collect())

    assert sync([(1, "a", "x", 1), (2, "b", "x", 2)], "old") == [(1, "a", "old", "aaold"), (2, "b", "old", "bbold")]
    assert sync([(1, "c", "x", 3), (2, "b", "x", 2), (3, None, "x", 4)], "new") == [
        (1, "c", "old", "ccold"), (2, "b", "old", "bbold"), (3, None, "new", None)]


def test_history_orders_late_and_repeated_versions(spark):
    versions = spark.createDataFrame([(1, 5, "e"), (1, 9, "i"), (1, 7, "g"), (1, 5, "e"), (2, 1, "a")],
                                     "id bigint, ver bigint, v string")
    got = {tuple(r) for r in version_history(versions, spark.range(1, 2), "id", "ver")
           .select("id", "ver", "next_version", "state", "v").collect()}
    assert got == {(1, 5, 7, "superseded", "e"), (1, 7, 9, "superseded", "g"), (1, 9, None, "current", "i"),
                   (2, 1, None, "deleted", "a")}


def test_clean_up_keeps_copies_of_the_last_days_and_the_current_one(spark, scratch):
    copies, day = ReplicaCopies(spark, scratch), dt.timedelta(days=1)
    start = dt.datetime(2026, 1, 1)
    for n in range(3):
        copies.load(spark.range(n + 1), start + n * day)
    with pytest.raises(PySparkException):
        copies.load(spark.range(3).selectExpr("raise_error('stopped')"), start + 2 * day)
    removed = copies.prune(start + 100 * day, 99 * day)
    assert removed == [copies.loads[0]] and read_if_present(spark, removed[0].folder) is None
    assert copies.prune(start + 100 * day, day) == [copies.loads[1], copies.loads[3]]
    assert copies.prune(start + 100 * day, day) == []
    assert spark.read.parquet(copies.current.copy).count() == 3


def test_discovery_ignores_case_and_other_databases(spark):
    catalog = spark.createDataFrame([
        ("replica", None, "dbo", "Mail_Log"), ("MailHub", "mailsrv01", "DBO", "mail_log"), ("replica", None, "dbo", "own"),
        ("other", None, "dbo", "mail_feed"), ("mailhub", "MAILSRV01", "dbo", "mail_feed"),
        ("replica", None, "dbo", "sysdiagrams"), ("mailhub", "MAILSRV01", "dbo", "sysdiagrams")],
        "database string, server string, schema_name string, table_name string")
    assert [r["target_table"] for r in mail_upkeep.discovered_tables(catalog).collect()] == ["[replica].[dbo].[Mail_Log]"]


def test_discovered_tables_are_synced_and_checked(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = {r["target_table"]: r for r in mail_upkeep.sync_discovered_tables(spark, folder).collect()}
    assert rows["[replica].[dbo].[mail_log]"]["mode"] == "INCREMENTAL" and all(r["is_ok"] for r in rows.values())
    whole = rows["[replica].[dbo].[registration]"]
    assert (whole["mode"], whole["rows_affected"]) == ("BATCH", spark.read.parquet(f"{folder}/registration.parquet").count())
