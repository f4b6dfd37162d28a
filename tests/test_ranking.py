from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.operators.ranking import rank_ranges, version_slices


def ranges(spark, values, size):
    df = spark.createDataFrame([(v,) for v in values], "k bigint")
    return sorted(tuple(r) for r in rank_ranges(df, "k", size).collect())


def test_batches_of_three(spark):
    assert ranges(spark, range(1, 8), 3) == [(1, 1, 3, 3), (2, 4, 6, 3), (3, 7, 7, 1)]
    assert ranges(spark, range(1, 7), 3) == [(1, 1, 3, 3), (2, 4, 6, 3)]
    assert ranges(spark, [], 3) == []


def test_slices_from_zero(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 8)], "v bigint")
    got = sorted(tuple(r) for r in version_slices(df, "v", 0, 3).collect())
    assert got == [(1, 0, 3, 3), (2, 3, 6, 3), (3, 6, None, 1)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-1000, 1000), unique=True, max_size=60), st.integers(1, 9),
       st.integers(1, 6))
def test_ranges_match_a_brute_force_rank(spark, values, size, partitions):
    df = spark.createDataFrame([(v,) for v in values], "k bigint")
    got = sorted(tuple(r) for r in rank_ranges(df, "k", size, partitions).collect())
    ordered = sorted(values)
    want = []
    for i in range(0, len(ordered), size):
        chunk = ordered[i:i + size]
        want.append((i // size + 1, chunk[0], chunk[-1], len(chunk)))
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), max_size=80), st.integers(1, 5))
def test_running_max_before_matches_brute_force(spark, pairs, partitions):
    from tablesync.operators.ranking import running_max_before
    rows = [(k, i, v) for i, (k, v) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "k bigint, pos bigint, v bigint")
    keyed = {(r["k"], r["pos"]): r["_before"]
             for r in running_max_before(df, ["pos"], "v", ["k"], partitions).collect()}
    plain = {r["pos"]: r["_before"] for r in running_max_before(df, ["pos"], "v", [], partitions).collect()}
    for k, pos, _ in rows:
        same = [v for k2, p2, v in rows if k2 == k and p2 < pos]
        assert keyed[(k, pos)] == (max(same) if same else None)
        anyk = [v for _, p2, v in rows if p2 < pos]
        assert plain[pos] == (max(anyk) if anyk else None)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(1, 500), unique=True, max_size=40), st.integers(1, 7), st.integers(0, 3))
def test_version_slices_match_a_brute_force_cut(spark, versions, size, low):
    pending = sorted(v for v in versions if v > low)
    df = spark.createDataFrame([(v,) for v in pending], "v bigint")
    got = sorted(tuple(r) for r in version_slices(df, "v", low, size).collect())
    want, prev = [], low
    for i in range(0, len(pending), size):
        chunk = pending[i:i + size]
        high = chunk[-1] if len(chunk) == size else None
        want.append((i // size + 1, prev, high, len(chunk)))
        prev = high
    assert got == want


def test_ranges_follow_file_positions_without_a_second_shuffle(spark, scratch):
    import io
    from contextlib import redirect_stdout
    from tablesync.operators.ranking import file_ranges, in_order
    rows = spark.range(5000).selectExpr("IF(id % 100 = 7, NULL, id * 37 % 5000) AS k", "repeat('x', 50) AS payload")
    in_order(rows, "k", 6).write.option("maxRecordsPerFile", 300).parquet(f"{scratch}/t")
    found = file_ranges(spark.read.parquet(f"{scratch}/t"), "k", 1000)
    keys = sorted((-1 if r.k is None else r.k) for r in rows.collect())
    want = [(n + 1, min(k for k in keys[n * 1000:][:1000] if k >= 0), keys[n * 1000 + 999], 1000) for n in range(5)]
    assert sorted(tuple(r) for r in found.collect()) == want
    with redirect_stdout(plan := io.StringIO()):
        found.explain("formatted")
    text = plan.getvalue()
    assert "rangepartitioning" not in text and "payload" not in text
