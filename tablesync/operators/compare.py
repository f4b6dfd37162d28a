"""Comparing a source with its replica, and checking a change feed.

Key comparisons tag the keys of both sides and group them, so each side's key
column is shuffled once and no row payload moves. Per-key aggregates are
computed partially before the shuffle, so a key repeated many times still
sends one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.ranking import running_max_before


def key_diff(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Keys found on exactly one side: ``(key, side)`` with side source_only / replica_only."""
    tagged = (source.select(F.col(key), F.lit(1).alias("_s"), F.lit(0).alias("_r"))
              .unionByName(replica.select(F.col(key), F.lit(0).alias("_s"), F.lit(1).alias("_r"))))
    per_key = tagged.groupBy(key).agg(F.max("_s").alias("_s"), F.max("_r").alias("_r"))
    return per_key.where(F.col("_s") != F.col("_r")).select(
        key, F.when(F.col("_s") == 1, F.lit("source_only")).otherwise(F.lit("replica_only")).alias("side"))


def fingerprint(cols: list[Column]) -> Column:
    """96 bits for a row's values: two hashes over the values and their NULL markers."""
    parts = [part for c in cols for part in (c.isNull(), c)]
    return F.struct(F.xxhash64(*parts).alias("x"), F.hash(*parts).alias("m"))


def row_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that only one of two copies of a table holds, counted per value of ``columns``.

    Returns ``(columns..., added, removed)``. Rows are told apart by all their columns, and repeated rows each
    count. Only ``columns`` and a fingerprint of each row are shuffled, as partial sums.
    """
    def side(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*columns, fingerprint([F.col(f"`{c}`") for c in after.columns]).alias("_print"),
                           F.lit(sign).alias("_more"))

    more = F.sum("_more")
    return (side(before, -1).unionByName(side(after, 1)).groupBy(*columns, "_print").agg(more.alias("_more"))
            .where("_more <> 0").groupBy(*columns).agg(F.sum(F.greatest("_more", F.lit(0))).alias("added"),
                                                       F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("removed")))


def repair_actions(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """What each key of ``target`` needs to agree with ``source``: ``(keys..., _action)``.

    'delete' for keys that the source lacks, 'insert' for keys that the target lacks and
    'update' where any of ``columns`` differs; keys that agree are left out. Both sides have
    the same column types. Each row is reduced to its key and a fingerprint before the one
    shuffle. A NULL or repeated key on either side fails the job.
    """
    def side(df: DataFrame, own: str, other: str) -> DataFrame:
        values = fingerprint([F.col(c) for c in columns]) if columns else F.struct(F.lit(0).alias("x"))
        return df.select(*keys, F.lit(1).alias(own), F.lit(0).alias(other), values.alias("_print"))

    both = side(target, "_t", "_s").unionByName(side(source, "_s", "_t"))
    per_key = both.groupBy(*keys).agg(F.sum("_t").alias("_t"), F.sum("_s").alias("_s"),
                                      F.min("_print").alias("_low"), F.max("_print").alias("_high"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    action = (F.when(null_key, F.raise_error(F.lit("NULL key")))
               .when((F.col("_t") > 1) | (F.col("_s") > 1), F.raise_error(F.concat(
                   F.lit("repeated key: "), F.concat_ws(",", *[F.col(k).cast("string") for k in keys]))))
               .when(F.col("_s") == 0, F.lit("delete"))
               .when(F.col("_t") == 0, F.lit("insert"))
               .when(F.col("_low") != F.col("_high"), F.lit("update")))
    return per_key.select(*keys, action.alias("_action")).where(F.col("_action").isNotNull())


def value_diff(source: DataFrame, replica: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``(key, column_name)`` for every copied column whose values differ.

    Rows are paired by key; NULL equals NULL and differs from any value.
    Values compare after casting the source to the replica's type, so
    numbers compare by value and strings exactly.

    Two passes keep wide rows (long texts) out of the shuffle: first each
    side's row is reduced to its key and a 96-bit fingerprint of the
    compared values (xxhash64 and murmur3 over the values interleaved with
    NULL markers, so NULL positions count), and only the fingerprints are
    joined; then the full rows of the keys whose fingerprints differ --
    usually a small set that can be broadcast -- are compared column by
    column. A difference could hide only if both hashes collided at once
    (about 1 in 2**96 per differing row).
    """
    rtypes = {f.name.lower(): f.dataType for f in replica.schema.fields}
    s_cols = [F.col(c).cast(rtypes[c.lower()]).alias(c) for c in columns]
    r_cols = [F.col(c).alias(c) for c in columns]

    s_fp = source.select(F.col(key), fingerprint(s_cols).alias("_s_fp"))
    r_fp = replica.select(F.col(key), fingerprint(r_cols).alias("_r_fp"))
    differing = s_fp.join(r_fp, key, "inner").where(F.col("_s_fp") != F.col("_r_fp")).select(key)
    s = source.join(differing, key, "left_semi").select(
        F.col(key), *[F.col(c).cast(rtypes[c.lower()]).alias(f"_s_{c}") for c in columns])
    r = replica.join(differing, key, "left_semi").select(F.col(key), *[F.col(c).alias(f"_r_{c}") for c in columns])
    joined = s.join(r, key, "inner")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_r_{c}")), F.lit(c.lower())) for c in columns]))
    return joined.select(key, F.explode(diffs).alias("column_name"))


def feed_replays(feed: DataFrame, key: str, version: str) -> DataFrame:
    """(key, version) pairs delivered more than once, with their number of deliveries."""
    return (feed.groupBy(key, version).agg(F.count(F.lit(1)).alias("deliveries"))
                .where(F.col("deliveries") > 1))


def feed_late_arrivals(feed: DataFrame, key: str, version: str, arrival: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Feed rows that arrived after a newer version of the same key.

    For each distinct (key, version, arrival), ``newer_version`` is the largest
    version of that key that arrived strictly earlier; the row is late when that
    is higher than its own. The feed is first reduced to one row per (key,
    arrival) with its top version (a partial aggregate, where replays
    collapse); the maximum over earlier arrivals is then a distributed running
    maximum that spreads a hot key over several tasks.
    """
    per_arrival = feed.groupBy(key, arrival).agg(F.max(version).alias("_top"))
    prior = running_max_before(per_arrival, [arrival], "_top", [key], num_partitions) \
        .select(key, arrival, F.col("_before").alias("newer_version"))
    rows = feed.select(key, version, arrival).distinct()
    return (rows.join(prior, [key, arrival], "inner")
                .where(F.col("newer_version") > F.col(version))
                .select(key, version, arrival, "newer_version"))


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL in any part or occur on more than one row.

    NULLs group as equal. ``problem`` is 'null' when any part is NULL, else
    'duplicate'. No rows means the key is valid.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    with_null = counted.select(*keys, "occurrences",
                               reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]).alias("_null"))
    return with_null.where(F.col("_null") | (F.col("occurrences") > 1)).select(
        *keys, "occurrences", F.when(F.col("_null"), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"))


def key_health(tables: dict[str, tuple[DataFrame, str]], rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate distinct count of a key column per table.

    The estimate uses HyperLogLog++ sketches merged across executors, so it
    costs one pass and a fixed amount of memory however many keys there are.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.approx_count_distinct(F.col(col), rsd).cast("double").alias("approx_distinct"))
               .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                       "row_count", "approx_distinct")
             for name, (df, col) in tables.items()]
    return reduce(DataFrame.unionByName, parts)
