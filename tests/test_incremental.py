from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.operators.incremental import latest_per_key, propagate_deletes, upsert
from tablesync.plans.jobs import incremental_merge

TARGET = "k bigint, a string, b int, note string"


def test_upsert_overwrites_with_null_and_inserts(spark):
    target = spark.createDataFrame([(1, "x", 1, "kept"), (2, "y", 2, "kept")], TARGET)
    changes = spark.createDataFrame([(1, None, 10), (3, "z", 30)], "k bigint, a string, b int")
    out = {r["k"]: tuple(r) for r in upsert(target, changes, ["k"], ["k", "a", "b"]).collect()}
    assert out == {1: (1, None, 10, "kept"), 2: (2, "y", 2, "kept"), 3: (3, "z", 30, None)}


def test_identity_columns_are_never_updated(spark):
    target = spark.createDataFrame([(1, 100, "old")], "k bigint, ident int, v string")
    changes = spark.createDataFrame([(1, 999, "new"), (2, 200, "ins")], "k bigint, ident int, v string")
    out = {r["k"]: tuple(r) for r in upsert(target, changes, ["k"], ["k", "ident", "v"], identity=("ident",)).collect()}
    assert out == {1: (1, 100, "new"), 2: (2, 200, "ins")}


def test_insert_only_merge_when_nothing_is_updatable(spark):
    target = spark.createDataFrame([(1, "kept")], "k bigint, note string")
    changes = spark.createDataFrame([(1,), (2,)], "k bigint")
    out = sorted(tuple(r) for r in upsert(target, changes, ["k"], ["k"]).collect())
    assert out == [(1, "kept"), (2, None)]


def test_empty_source_empties_target_when_deleting(spark):
    target = spark.createDataFrame([(1, "a", 1, "n")], TARGET)
    source = spark.createDataFrame([], "k bigint, a string, b int")
    assert propagate_deletes(target, source, ["k"]).count() == 0


def test_latest_per_key_survives_one_hot_key(spark):
    # One key holds most rows; the winner is its highest version, NULL keys are dropped.
    rows = [(7, v, f"v{v}") for v in range(500)] + [(8, 1, "one"), (None, 999, "none")]
    df = spark.createDataFrame(rows, "k bigint, ver bigint, payload string")
    out = {r["k"]: (r["ver"], r["payload"]) for r in latest_per_key(df, ["k"], "ver").collect()}
    assert out == {7: (499, "v499"), 8: (1, "one")}


rows_strategy = st.dictionaries(st.integers(0, 30), st.tuples(st.sampled_from(["a", "b", None]),
                                                               st.integers(0, 5)), max_size=15)


@settings(max_examples=12, deadline=None)
@given(rows_strategy, rows_strategy)
def test_incremental_with_deletes_equals_full_refresh(spark, old, new):
    # Target holds an old snapshot (all versions 1); the source's rows all changed (version 2).
    target = spark.createDataFrame([(k, a, b, "kept") for k, (a, b) in old.items()], TARGET)
    source = spark.createDataFrame([(k, a, b, 2) for k, (a, b) in new.items()],
                                   "k bigint, a string, b int, ver bigint")
    merged = incremental_merge(target, source, ["k"], "ver", 1, deletes=True)
    got = sorted((r["k"], r["a"], r["b"]) for r in merged.collect())
    assert got == sorted((k, a, b) for k, (a, b) in new.items())
    again = incremental_merge(merged, source, ["k"], "ver", 2, deletes=True)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_late_arrivals_with_one_hot_key_match_brute_force(spark):
    import datetime as dt
    import random
    from tablesync.operators.compare import feed_late_arrivals
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    # Key 1 holds most rows and spreads over every partition; arrival times repeat.
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 6), rng.randint(1, 50),
             base + dt.timedelta(minutes=rng.randint(0, 80))) for _ in range(400)]
    df = spark.createDataFrame(rows, "k bigint, v bigint, at timestamp_ntz")
    got = {tuple(r) for r in feed_late_arrivals(df, "k", "v", "at", num_partitions=6).collect()}
    want = set()
    for k, v, at in set(rows):
        earlier = [v2 for k2, v2, at2 in rows if k2 == k and at2 < at]
        if earlier and max(earlier) > v:
            want.add((k, v, at, max(earlier)))
    assert got == want


def test_composite_key_upsert_and_deletes(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "o bigint, l int, v string")
    source = spark.createDataFrame([(1, 2, "B", 5), (2, 2, "new", 5)], "o bigint, l int, v string, ver bigint")
    merged = incremental_merge(target, source, ["o", "l"], "ver", 1, deletes=True)
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 2, "B"), (2, 2, "new")]


def test_no_trusted_declarations_give_an_empty_report(spark):
    from tablesync.operators.integrity import check_foreign_keys
    tables = {"a": spark.createDataFrame([(1,)], "x int"), "b": spark.createDataFrame([(2,)], "y int")}
    untrusted = [{"constraint_name": "fk", "child_table": "a", "child_cols": ["x"], "parent_table": "b",
                  "parent_cols": ["y"], "trusted": False}]
    assert check_foreign_keys(tables, untrusted).count() == 0
    trusted = [dict(untrusted[0], trusted=True)]
    assert [tuple(r) for r in check_foreign_keys(tables, trusted).collect()] == [("fk", "a", "b", 1)]


@settings(max_examples=6, deadline=None)
@given(rows_strategy, rows_strategy, st.booleans())
def test_merge_by_key_actions_equals_upsert_on_both_paths(spark, old, new, deletes):
    from tablesync.operators.incremental import merge_by_key_actions
    from tablesync.plans.merge import FROM_SOURCE, ROW_VERSION, key_actions
    target = spark.createDataFrame([(k, a, b, "kept") for k, (a, b) in old.items()], TARGET)
    source = spark.createDataFrame([(k, a, b, 2 if k % 2 else 1) for k, (a, b) in new.items()],
                                   "k bigint, a string, b int, ver bigint")
    changes = source.where("ver > 1").drop("ver")
    # A small key action table, built here from the lazy key pass.
    staged = source.where("ver > 1").withColumnRenamed("ver", ROW_VERSION).withColumn(FROM_SOURCE, F.lit(True))
    actions = spark.createDataFrame(key_actions(target, source, staged, ["k"], deletes).collect(),
                                    "k bigint, _action string")
    counts = {r["_action"]: r["n"] for r in actions.groupBy("_action").count().withColumnRenamed("count", "n").collect()}
    kept = propagate_deletes(target, source, ["k"]) if deletes else target
    want = sorted(tuple(r) for r in upsert(kept, changes, ["k"], ["k", "a", "b"]).collect())
    for limit in (0, 1 << 30):
        got = merge_by_key_actions(target, changes, actions, counts, ["k"], ["k", "a", "b"], broadcast_limit=limit)
        assert sorted(tuple(r) for r in got.collect()) == want


def test_value_diff_sees_null_positions_and_compares_numbers_by_value(spark):
    from tablesync.operators.compare import value_diff
    source = spark.createDataFrame([(1, None, "x", 5), (2, "a", "b", 7), (3, "", None, 1)],
                                   "k bigint, a string, b string, n int")
    replica = spark.createDataFrame([(1, "x", None, 5), (2, "a", "b", 7), (3, None, None, 2), (4, "z", "z", 0)],
                                    "k bigint, a string, b string, n bigint")
    got = sorted(tuple(r) for r in value_diff(source, replica, "k", ["a", "b", "n"]).collect())
    assert got == [(1, "a"), (1, "b"), (3, "a"), (3, "n")]


def test_updated_row_without_a_change_row_stays(spark):
    from tablesync.operators.incremental import merge_by_key_actions
    target = spark.createDataFrame([(1, "a", 1, "kept"), (2, "b", 2, "kept")], TARGET)
    changes = spark.createDataFrame([(1, "A", 9)], "k bigint, a string, b int")
    actions = spark.createDataFrame([(1, "update"), (2, "update")], "k bigint, _action string")
    for limit in (0, 1 << 30):
        got = merge_by_key_actions(target, changes, actions, {"update": 2}, ["k"], ["k", "a", "b"], broadcast_limit=limit)
        assert sorted(tuple(r) for r in got.collect()) == [(1, "A", 9, "kept"), (2, "b", 2, "kept")]


def test_only_keys_of_groups_that_differ_are_shuffled(spark):
    from tablesync.plans.merge import FROM_SOURCE, KEY_GROUPS, ROW_VERSION, key_actions
    target = spark.range(200_000).selectExpr("id AS k", "'v' AS v")
    source = target.where("k % 20000 <> 3").union(spark.sql("SELECT 300000L, 'new'"))
    staged = source.where("k >= 199990").select("k", "v", F.lit(5).alias(ROW_VERSION), F.lit(True).alias(FROM_SOURCE))
    actions = key_actions(target, source, staged, ["k"], deletes=True)
    found = {(r.k, r._action) for r in actions.collect()}
    assert found == {(k, "delete") for k in range(3, 200_000, 20_000)} | {(k, "update") for k in range(199_990, 200_000)} \
        | {(300_000, "insert")}
    # The plan reads all keys twice, but shuffles sums of groups first and then the keys of the ten groups that differ.
    plan, shuffled = actions._jdf.queryExecution().executedPlan(), []

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if "QueryStage" in node.nodeName():
            return walk(node.plan())
        if node.nodeName() == "Exchange":
            shuffled.append(node.metrics().apply("shuffleRecordsWritten").value())
        for i in range(node.children().size()):
            walk(node.children().apply(i))
    walk(plan)
    *others, sums = sorted(shuffled)
    assert sums <= 10 * KEY_GROUPS and max(others) < 500
