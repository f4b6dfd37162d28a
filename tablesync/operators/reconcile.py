"""Reconciliation and alerts over the control rows.

Counts are recorded first (``reconcile_counts``) and judged separately:
``count_drift`` flags pairs whose counts disagree beyond a relative
tolerance, ``stale_dates`` reports old copy and count times, and
``alert_report`` gathers every finding as one row, so one missing value never
hides another finding.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.names import name_parts
from tablesync.functions.times import ntz_literal

SECTION_COUNTS, SECTION_STALE, SECTION_SCHEMA = "counts", "stale", "schema"
OLDEST_COPY, OLDEST_COUNT = "Oldest Copy Date", "Oldest Count Date"


def name_key(name: Column) -> Column:
    """A case-insensitive key for an object name: its four parts, lower-cased.

    The parts are joined by a character that no name can hold, since names may hold dots.
    """
    p = name_parts(name)
    return F.lower(F.concat_ws("\0", F.coalesce(p["server"], F.lit("")), p["database"],
                               F.coalesce(p["schema"], F.lit("")), p["table"]))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(name_key, row_count)`` for named tables, exact, as one job.

    ``count(*)`` reads no column data from Parquet; each table contributes
    one partial count per task.
    """
    if not tables:
        raise ValueError("no tables to count")
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(name_key(F.lit(name)).alias("name_key"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def reconcile_counts(control: DataFrame, tables: dict[str, DataFrame], now: dt.datetime,
                     source_server: str | None = None, source_database: str | None = None,
                     target_database: str | None = None) -> DataFrame:
    """Current source and target row counts for the registered pairs.

    ``tables`` maps object names to their data; a name that is not there has a
    NULL count. A NULL filter means all. The rows come back with
    ``source_count``, ``target_count`` and ``last_count_at = now`` and every other
    control column as it was; they record counts, they do not judge them.
    Counts are matched by full name, so one pair's count never leaks into another.
    """
    s = name_parts(F.col("source_table"))
    t = name_parts(F.col("target_table"))
    rows = control.where(F.col("source_table").isNotNull())
    if source_server is not None:
        rows = rows.where(F.lower(s["server"]) == source_server.lower())
    if source_database is not None:
        rows = rows.where(F.lower(s["database"]) == source_database.lower())
    if target_database is not None:
        rows = rows.where(F.lower(t["database"]) == target_database.lower())
    counts = table_counts(tables) if tables else None
    rows = rows.withColumn("_s_key", name_key(F.col("source_table"))) \
               .withColumn("_t_key", name_key(F.col("target_table")))
    if counts is None:
        with_counts = rows.select("*", F.lit(None).cast("bigint").alias("_sc"), F.lit(None).cast("bigint").alias("_tc"))
    else:
        sc = counts.select(F.col("name_key").alias("_s_key"), F.col("row_count").alias("_sc"))
        tc = counts.select(F.col("name_key").alias("_t_key"), F.col("row_count").alias("_tc"))
        with_counts = rows.join(sc, "_s_key", "left").join(tc, "_t_key", "left")
    out = [F.col(c) for c in control.columns if c not in ("source_count", "target_count", "last_count_at")]
    return with_counts.select(*out, F.col("_sc").alias("source_count"), F.col("_tc").alias("target_count"),
                              ntz_literal(now).alias("last_count_at")) \
                      .select(*control.columns)


def count_drift(control: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Pairs whose stored counts differ by more than ``tolerance`` relative to the source.

    With NULL read as 0: ``s <> t`` and ``|s - t| / (s + 0.1) > tolerance``.
    """
    s = F.coalesce(F.col("source_count"), F.lit(0))
    t = F.coalesce(F.col("target_count"), F.lit(0))
    rel = F.abs(s - t).cast("double") / (s.cast("double") + F.lit(0.1))
    return control.where((s != t) & (rel > F.lit(tolerance))).select(
        "target_table", "source_count", "target_count", (s - t).cast("bigint").alias("difference"))


def stale_dates(control: DataFrame, now: dt.datetime, max_days: int = 2) -> DataFrame:
    """Oldest copy time and oldest count time, both, when either is too old.

    The oldest copy time looks only at rows with a source count. A minimum
    over no values is NULL and never triggers.
    """
    limit = ntz_literal(now - dt.timedelta(days=max_days))
    agg = control.agg(
        F.min(F.when(F.col("source_count").isNotNull(), F.col("last_copy_at"))).alias("_copy"),
        F.min("last_count_at").alias("_count"))
    flagged = agg.where((F.col("_copy") < limit) | (F.col("_count") < limit))
    return flagged.select(F.explode(F.array(
        F.struct(F.lit(OLDEST_COPY).alias("date_name"), F.col("_copy").alias("oldest_at")),
        F.struct(F.lit(OLDEST_COUNT).alias("date_name"), F.col("_count").alias("oldest_at")))).alias("r")) \
        .select("r.date_name", "r.oldest_at")


def stale_targets(control: DataFrame, now: dt.datetime, max_days: int = 2) -> DataFrame:
    """Registered targets whose last copy is older than ``max_days`` before ``now``, or missing.

    The per-target view behind :func:`stale_dates`: ``days_since_copy`` is
    NULL for a target never copied.
    """
    limit = ntz_literal(now - dt.timedelta(days=max_days))
    days = F.timestamp_diff("MICROSECOND", F.col("last_copy_at"), ntz_literal(now)) / F.lit(86_400_000_000.0)
    return (control.where(F.col("source_table").isNotNull()
                          & (F.col("last_copy_at").isNull() | (F.col("last_copy_at") < limit)))
                   .select("target_table", "source_table", "last_copy_at", days.alias("days_since_copy"),
                           "is_ok"))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def alert_report(control: DataFrame, drift: DataFrame, now: dt.datetime,
                 tolerance: float = 0.002, max_days: int = 2) -> DataFrame:
    """All findings as ``(section, subject, message)``; no rows when healthy."""
    counts = count_drift(control, tolerance).select(
        F.lit(SECTION_COUNTS).alias("section"), F.col("target_table").alias("subject"),
        F.concat(F.lit("Row counts differ: source "), _text(F.col("source_count")),
                 F.lit(", target "), _text(F.col("target_count")),
                 F.lit(", difference "), _text(F.col("difference")), F.lit(".")).alias("message"))
    stale = stale_dates(control, now, max_days).select(
        F.lit(SECTION_STALE).alias("section"), F.col("date_name").alias("subject"),
        F.concat(F.col("date_name"), F.lit(" is "),
                 F.coalesce(F.date_format("oldest_at", "MMM dd, yyyy"), F.lit("unknown")),
                 F.lit(".")).alias("message"))
    on_source = F.col("target_table").isNull()
    subject = F.concat(F.col("database_pair"), F.lit(" "),
                       F.when(on_source, F.concat_ws(".", "source_table", "source_col"))
                        .otherwise(F.concat_ws(".", "target_table", "target_col")))
    schema = drift.select(
        F.lit(SECTION_SCHEMA).alias("section"), subject.alias("subject"),
        F.concat(subject, F.when(on_source, F.lit(" exists on source but not on target database"))
                 .otherwise(F.lit(" exists on target but not on source database"))).alias("message"))
    return counts.unionByName(stale).unionByName(schema)


def alert_digest(report: DataFrame) -> DataFrame:
    """One line per section with findings: their subjects in code-point order."""
    return report.groupBy("section").agg(
        F.count(F.lit(1)).alias("findings"),
        F.expr("listagg(subject, '; ') WITHIN GROUP (ORDER BY subject)").alias("digest"))
