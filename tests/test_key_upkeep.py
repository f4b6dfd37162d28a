import random

from tablesync.operators import integrity
from tablesync.operators.integrity import check_foreign_keys
from tablesync.plans.key_upkeep import update_orphan_counts
from tablesync.sources.state import SyncState

KEYS = [{"constraint_name": "one", "child_table": "Child", "child_cols": ["a"], "parent_table": "parent",
         "parent_cols": ["x"], "trusted": True},
        {"constraint_name": "two", "child_table": "child", "child_cols": ["a", "b"], "parent_table": "parent",
         "parent_cols": ["x", "y"], "trusted": True},
        {"constraint_name": "no", "child_table": "child", "child_cols": ["b"], "parent_table": "parent",
         "parent_cols": ["y"], "trusted": False}]


def test_counts_stay_equal_to_a_full_check_over_random_changes(spark, scratch):
    draw = random.Random(3)

    def value(top):
        return draw.choice([None, *range(top)])

    def tables(child, parent):
        return {"child": spark.createDataFrame(child, "id int, a int, b int"), "parent": spark.createDataFrame(parent, "x int, y int")}

    child = [(i, value(9), value(3)) for i in range(40)] + [(99, 8, 1)] * 5
    parent = [(value(9), value(3)) for _ in range(12)]
    before = tables(child, parent)
    counts = update_orphan_counts(SyncState(spark, scratch), {}, before, KEYS)
    for _ in range(4):
        was = {r.constraint_name: r.orphan_rows for r in counts.collect()}
        child = [r for r in child if draw.random() < 0.8] + [(draw.randint(100, 200), value(9), value(3)) for _ in range(8)]
        parent = [r for r in parent if draw.random() < 0.7] + [(value(9), value(3)) for _ in range(3)]
        after = tables(child, parent)
        counts = update_orphan_counts(SyncState(spark, scratch), before, after, KEYS)
        full = {r.constraint_name: r.orphan_rows for r in check_foreign_keys(after, KEYS).collect()}
        for r in counts.collect():
            assert r.orphan_rows == full.pop(r.constraint_name) == was[r.constraint_name] + r.appeared - r.resolved
        assert not full
        before = after


def test_a_replaced_row_is_told_from_one_that_stays(spark, scratch):
    state = SyncState(spark, scratch)
    parent = spark.createDataFrame([(1, 1)], "x int, y int")
    before = {"child": spark.createDataFrame([(1, 7, 0), (2, 7, 0)], "id int, a int, b int"), "parent": parent}
    update_orphan_counts(state, {}, before, KEYS[:1])
    after = {"child": spark.createDataFrame([(2, 7, 0), (3, 7, 0), (3, 7, 0)], "id int, a int, b int"), "parent": parent}
    assert [tuple(r) for r in update_orphan_counts(state, before, after, KEYS[:1]).collect()] == [("one", 2, 1, 3)]


def test_only_rows_of_lasting_orphans_are_compared(spark, scratch, monkeypatch):
    seen, compare = [], integrity.row_changes

    def counted(before, after, columns):
        seen.append((before.count(), after.count()))
        return compare(before, after, columns)

    monkeypatch.setattr(integrity, "row_changes", counted)
    parent = spark.range(50).selectExpr("id AS x", "id AS y")
    before = {"parent": parent, "child": spark.range(200).selectExpr("id", "id % 52 AS a", "0 AS b")}
    after = {"parent": parent, "child": spark.range(10, 210).selectExpr("id", "id % 52 AS a", "0 AS b")}
    update_orphan_counts(SyncState(spark, scratch), {}, before, KEYS[:1])
    found = update_orphan_counts(SyncState(spark, scratch), before, after, KEYS[:1]).first()
    # Orphans are the rows with a = 50 or 51: six at first (50, 51, 102, 103, 154, 155), then 206 and 207 as well.
    assert (found["appeared"], found["resolved"], found["orphan_rows"]) == (2, 0, 8)
    assert seen == [(6, 8)]
