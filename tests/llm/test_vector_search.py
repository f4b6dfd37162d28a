import numpy as np

from tablesync.llm import vector_search
from tablesync.llm.vector_search import Codes, nearest_vectors


def brute_force(ids, x, queries, k):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for i in np.flatnonzero(np.isin(ids, queries)):
        scores = np.round(unit @ unit[i], 12)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        found[int(ids[i])] = [int(ids[j]) for j in order]
    return found


def results(df):
    found = {}
    for r in sorted(df.collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_on_stored_vectors(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = table.toPandas()
    ids, x = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(np.float64)
    want = brute_force(ids, x, ids[ids % 50 == 0], 5)
    got = results(nearest_vectors(table.where("vec_id % 50 = 0"), table))
    assert got.keys() == want.keys()
    assert np.mean([len({*got[q]} & {*want[q]}) / 5 for q in want]) > 0.99


def test_blocks_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 20)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(90, 10)).astype(np.float32)
    x[40:60] = x[40]
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)]
    odd = [(100, None), (110, []), (120, [0.0] * 10), (130, [None] + [1.0] * 9), (140, [float("nan")] * 10),
           (150, [float("inf")] * 10), (None, [1.0] * 10), (160, [1.0, 2.0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows + [(*r, None) for r in odd], "vec_id long, embedding array<float>, score int")
    got = results(nearest_vectors(table.where("vec_id % 10 = 0"), table))
    assert got == brute_force(np.arange(90), x.astype(np.float64), np.arange(0, 90, 10), 5)
    few = table.where("vec_id < 3")
    assert results(nearest_vectors(few, few)).keys() == {0, 1, 2}
    assert nearest_vectors(table.limit(0), table).count() == nearest_vectors(table, table.limit(0)).count() == 0


def test_error_bounds_hold():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(3000, 100))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    estimate, error = Codes(x).estimate(x[0])
    assert np.mean(np.abs(estimate - x @ x[0]) <= error) > 0.995
