"""Hard negatives for training embeddings: vectors of other labels that score just below an anchor's positives.

Scores are inner products of whole numbers, so they are exact and ties are real. The candidates are dealt into shards,
and each shard gets a cover tree. One more coordinate gives all its vectors the same length, so that inner products
become angles: every node covers the vectors below it within an angle of its centre, which bounds their scores with an
anchor from both sides. A descent opens the nodes with the highest bounds first, skips those that lie outside every
wanted range of scores or cannot improve on what was found, and scores the vectors in the leaves exactly.

Trees are written once to the shared checkpoint folder. Each task compares one tree with one block of anchors.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.session import shared_work_root

SHARD, ANCHOR_BLOCK = 8_000, 16_000
#: Vectors in a leaf; how much narrower each level covers; centres compared at once; nodes opened at once.
LEAF, NARROWER, TOGETHER, OPENED = 16, 1.3, 64, 256


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class CoverTree:
    """Nodes with a centre, the angle that covers all vectors below it, and a range of children or, in leaves, of vectors."""

    FIELDS = ("points", "ids", "labels", "centres", "angles", "first", "count", "is_leaf", "node_labels", "length")

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> CoverTree:
        squares = (points * points).sum(1)
        length = max(np.sqrt(squares.max()), 1.0)
        units = np.column_stack([points, np.sqrt(np.maximum(length ** 2 - squares, 0))]) / length
        nodes, order, waiting = [], [], [(0, np.arange(len(points)))]
        begun = 1
        for centre, members in waiting:  # grows while it is read: level by level
            angle = _angle(units[members] @ units[centre]).max()
            if len(members) <= LEAF or angle < 1e-6:
                nodes.append((centre, angle, len(order), len(members), True))
                order.extend(members)
            else:
                parts = cls._covers(units, centre, members, angle / NARROWER)
                nodes.append((centre, angle, begun, len(parts), False))
                begun += len(parts)
                waiting.extend(parts)
        centre, angle, first, count, is_leaf = (np.array(c) for c in zip(*nodes))
        labels, order = labels[order], np.array(order)
        same = np.array([leaf and (labels[f:f + n] == labels[f]).all() for f, n, leaf in zip(first, count, is_leaf)])
        return cls(points=points[order], ids=ids[order], labels=labels, centres=units[centre], angles=angle, first=first,
                   count=count, is_leaf=is_leaf, length=np.array(length),
                   # A leaf's label if all its vectors share it; masked elsewhere.
                   node_labels=np.column_stack([same, np.where(same, labels[np.where(is_leaf, first, 0)], 0)]))

    @staticmethod
    def _covers(units: np.ndarray, centre: int, members: np.ndarray, angle: float) -> list[tuple[int, np.ndarray]]:
        """Split members among centres that are more than ``angle`` apart; each goes to the first that covers it."""
        members = np.concatenate([[centre], members[members != centre]])
        left, within, parts = np.ones(len(members), bool), np.cos(angle), []
        while left.any():
            heads = np.flatnonzero(left)[:TOGETHER]
            near = units[members] @ units[members[heads]].T >= within
            for head, covered in zip(heads, near.T):
                if left[head]:
                    covered = covered & left
                    covered[head] = True
                    parts.append((members[head], members[covered]))
                    left &= ~covered
        return parts

    def to_bytes(self) -> bytes:
        np.savez(out := io.BytesIO(), **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(data)))

    def best(self, anchor: np.ndarray, k: int, lowest: np.ndarray, highest: np.ndarray,
             allowed: Callable[[np.ndarray, np.ndarray | None], np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores, the k best vectors in it: their scores and ids, ties to the smaller id.

        ``allowed(labels, ids)`` says which vectors count; with ids None it is asked about labels alone.
        """
        norm = np.sqrt((anchor * anchor).sum())
        reach = norm * self.length
        slack = 1e-7 * reach + 1e-3
        toward = np.append(anchor / max(norm, 1e-300), 0)
        found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in lowest]
        least = lowest.astype(float)
        nodes, above, below = np.array([0]), np.array([np.inf]), np.array([-np.inf])
        while len(nodes):
            wanted = ((below[:, None] <= highest + slack) & (above[:, None] >= least - slack)).any(1)
            nodes, above, below = nodes[wanted], above[wanted], below[wanted]
            now = np.argsort(-above, kind="stable")[:OPENED]
            opened, rest = nodes[now], np.ones(len(nodes), bool)
            rest[now] = False
            nodes, above, below = nodes[rest], above[rest], below[rest]
            leaf = self.is_leaf[opened]
            rows = self._below(opened[leaf])
            rows = rows[allowed(self.labels[rows], self.ids[rows])]
            scores, ids = self.points[rows] @ anchor, self.ids[rows]
            for i, (old, old_ids) in enumerate(found):
                fits = (scores >= least[i]) & (scores <= highest[i])
                if fits.any():
                    both, both_ids = np.concatenate([old, scores[fits]]), np.concatenate([old_ids, ids[fits]])
                    first = np.lexsort((both_ids, -both))[:k]
                    found[i] = both[first], both_ids[first]
                    if len(first) == k:
                        least[i] = max(least[i], both[first[-1]])
            children = self._below(opened[~leaf])
            one_label, label = self.node_labels[children].T
            children = children[(one_label == 0) | allowed(label, None)]
            angles, covered = _angle(self.centres[children] @ toward), self.angles[children] + 1e-9
            nodes = np.concatenate([nodes, children])
            above = np.concatenate([above, reach * np.cos(np.maximum(angles - covered, 0))])
            below = np.concatenate([below, reach * np.cos(np.minimum(angles + covered, np.pi))])
        return found

    def _below(self, nodes: np.ndarray) -> np.ndarray:
        """What the ranges of these nodes hold, one after the other."""
        count = self.count[nodes]
        return np.repeat(self.first[nodes] - np.cumsum(count) + count, count) + np.arange(count.sum())


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


def _plant(key: tuple, rows: pa.Table) -> pa.Table:
    tree = CoverTree.build(_matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy())
    return pa.table({"size": pa.array([key[0]], pa.int32()), "shard": [key[1]], "tree": [tree.to_bytes()]})


OUTPUT = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _compare(k: int, percent: tuple[int, int] | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search a tree for each anchor: its positives, or with percentages the negatives of each of its positives."""
    def run(anchors: pa.Table, trees: pa.Table) -> pa.Table:
        rows = []
        if len(anchors) and len(trees):
            tree = CoverTree.from_bytes(trees["tree"][0].as_py())
            positives = anchors["positives"].to_pylist() if percent else [[{"vec_id": None, "score": None}]] * len(anchors)
            for own, label, vector, wanted in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                                  _matrix(anchors["vector"]), positives):
                if percent:
                    scores = np.array([p["score"] for p in wanted])
                    low, high = -(-percent[0] * scores // 100), percent[1] * scores // 100
                    found = tree.best(vector, k, low, high, lambda labels, ids: labels != label)
                else:
                    found = tree.best(vector, k, np.array([-np.inf]), np.array([np.inf]), lambda labels, ids: (
                        labels == label if ids is None else (labels == label) & (ids != own)))
                rows += [(own, p["vec_id"], p["score"], int(i), int(s)) for p, (scores, ids) in zip(wanted, found)
                         for s, i in zip(scores, ids)]
        names = [f.split()[0] for f in OUTPUT.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names=names)
    return run


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best vectors of other labels that score in a range below the positive.

    Both tables have vec_id, label (a whole number) and embedding; other columns are ignored. Components become
    floor(scale * x), and scores are inner products of these. An anchor's positives are the ``positives`` best other
    vectors of its label, and a negative scores between the two percentages of the positive, both included. Returns
    anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score; ties go to the smaller id, and
    pairs without a negative have no rows. Rows without id or label, and vectors that are null or hold null or
    non-finite components, take no part. Vectors of different lengths are not compared. Rows that repeat an id
    each take part as candidates. Scores have to stay below 2**53.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            F.col("embedding").alias("vector")).where(
            "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
            " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))").select(
            "vec_id", "label", F.size("vector").alias("size"),
            F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))

    shared_work_root(vectors.sparkSession)
    candidates = usable(vectors)
    shards = max(1, -(-candidates.count() // SHARD))
    trees = candidates.withColumn("shard", F.expr(f"pmod(xxhash64(vec_id), {shards})")).groupBy("size", "shard") \
        .applyInArrow(_plant, "size int, shard long, tree binary").checkpoint()
    anchors = usable(anchors).dropDuplicates(["vec_id"]).checkpoint()
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    def against_all(rows: DataFrame, k: int, within: tuple[int, int] | None) -> DataFrame:
        keys = ["size", "shard", "block"]
        rows = rows.withColumn("block", F.expr(f"pmod(xxhash64(vec_id), {blocks})")) \
            .withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
        each = trees.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return (rows.groupBy(*keys).cogroup(each.groupBy(*keys)).applyInArrow(_compare(k, within), OUTPUT)
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    near = against_all(anchors, positives, None).groupBy(F.col("anchor_id").alias("vec_id")) \
        .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    return against_all(anchors.join(near, "vec_id"), negatives, percent).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
