import numpy as np
import pytest

from tablesync.llm import hard_negatives
from tablesync.llm.hard_negatives import CoverTree, mine_hard_negatives

COLUMNS = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows, anchors, positives, negatives, percent):
    ids = np.array([r[0] for r in rows])
    labels, x = np.array([r[1] for r in rows]), np.floor(256 * np.array([r[2] for r in rows], np.float64)).astype(int)
    found = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fits = [i for i in order if labels[i] != labels[a]
                    and percent[0] * scores[p] <= 100 * scores[i] <= percent[1] * scores[p]]
            found |= {(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("shard", [8_000, 90])
def test_equals_brute_force_with_groups_ties_and_odd_rows(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 12)) * draw.uniform(0.2, 2, (400, 1))
    x[100:220] = x[0] + draw.normal(size=(120, 12)) * 0.05  # a dense group under several labels
    x[300:340], x[350] = x[1], 0
    x = x.astype(np.float32)
    rows = [(i, int(draw.integers(0, 4)), v.tolist(), None) for i, v in enumerate(x)]
    odd = [(1000, 1, None), (1010, None, [1.0] * 12), (1020, 1, [None] + [1.0] * 11), (1030, 1, [float("nan")] * 12),
           (1040, 2, [float("inf")] * 12), (None, 1, [1.0] * 12), (1050, 1, [1.0, 2.0]), (1060, 2, [])]
    table = spark.createDataFrame(rows + [(*r, None) for r in odd], COLUMNS)
    found = mine_hard_negatives(table.where("vec_id % 10 = 0"), table, 3, 4).collect()
    assert len(found) == len({*map(tuple, found)})
    assert {*map(tuple, found)} == brute_force(rows, np.arange(0, 400, 10), 3, 4, (30, 90))
    assert mine_hard_negatives(table.limit(0), table).count() == mine_hard_negatives(table, table.limit(0)).count() == 0


def test_descents_skip_most_of_a_clustered_shard():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 16))
    x = np.floor(256 * (centres[np.arange(4000) % 40] + draw.normal(size=(4000, 16)) * 0.02))
    tree = CoverTree.from_bytes(CoverTree.build(x, np.arange(4000), np.zeros(4000, int)).to_bytes())
    seen = []

    def allowed(labels, ids):
        if ids is not None:
            seen.extend(ids)
        return labels == 0

    (scores, ids), = tree.best(x[7], 5, np.array([-np.inf]), np.array([np.inf]), allowed)
    assert scores.tolist() == sorted(x @ x[7])[:-6:-1] and len(seen) < 1000
