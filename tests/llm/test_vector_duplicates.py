import numpy as np
import pytest

from tablesync.llm import vector_duplicates
from tablesync.llm.small_world import SmallWorld
from tablesync.llm.vector_duplicates import near_duplicate_vectors

COLUMNS = "vec_id long, label int, embedding array<float>, kept string"


def brute_force(ids, labels, x, least):
    """Links and smallest reachable id of every vector; all-zero vectors are linked to nothing."""
    norms = np.linalg.norm(x, axis=1)
    units = x / np.where(norms > 0, norms, 1)[:, None]
    linked = (units @ units.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = ids.copy()
    while True:
        least_id = np.where(linked, group, ids.max() + 1).min(1)
        if (least_id >= group).all():
            return {int(i): (int(n), int(g)) for i, n, g in zip(ids, linked.sum(1), group)}
        group = np.minimum(group, least_id)


@pytest.mark.parametrize("shard", [4_000, 70])
def test_equals_brute_force_with_copies_chains_and_odd_rows(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_duplicates, "SHARD", shard)
    draw = np.random.default_rng(4)
    x = draw.normal(size=(500, 16))
    x[50:150] = x[0] + draw.normal(size=(100, 16)) * 0.05  # a dense group
    for i in range(200, 230):  # a chain whose ends are far apart
        x[i] = x[i - 1] / np.linalg.norm(x[i - 1]) + draw.normal(size=16) * 0.07
    x[300:400], x[450] = x[300], 0
    x = x.astype(np.float32)
    ids, labels = np.arange(500) + 10, np.arange(500) % 3
    rows = [(int(i), int(n), v.tolist(), None) for i, n, v in zip(ids, labels, x)]
    odd = [(1000, 1, None), (1001, None, rows[0][2]), (1002, 1, [None] + [1.0] * 15), (1003, 1, [float("nan")] * 16),
           (1004, 1, [float("inf")] * 16), (None, 1, rows[0][2]), (1005, 1, []), (1006, 1, [1.0, 2.0]), (1007, 1, [2.0, 4.0])]
    table = spark.createDataFrame(rows + [(*r, None) for r in odd], COLUMNS)
    found = near_duplicate_vectors(table).collect()
    want = brute_force(ids, labels, x.astype(float), 0.93) | {i: (0, i) for i in range(1000, 1006)} \
        | {1006: (1, 1006), 1007: (1, 1006)}
    assert len(found) == len(want) and {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_searches_find_the_nearest_vectors():
    x = np.random.default_rng(8).normal(size=(3000, 24))
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    world = SmallWorld.from_bytes(SmallWorld.build(units).to_bytes())
    ids, _ = world.search(units[:200].astype(np.float32), 64)
    nearest = np.argsort(-(units[:200] @ units.T), axis=1)[:, :10]
    assert np.mean([len({*a} & {*b}) / 10 for a, b in zip(ids, nearest)]) > 0.95


def test_recall_on_stored_vectors(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = table.toPandas()
    x = np.stack(rows.embedding).astype(np.float64)
    for least in (0.3, 0.93):
        want = brute_force(rows.vec_id.to_numpy(), rows.label.to_numpy(), x, least)
        found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table, least).collect()}
        assert found.keys() == want.keys()
        assert sum(found.values()) >= 0.97 * sum(n for n, _ in want.values())
        assert all(found[i] <= n for i, (n, _) in want.items())
