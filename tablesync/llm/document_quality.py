"""A quality score for documents, learned from labelled ones.

Statistics of a document's characters and words are mapped to random Fourier features, whose
inner products approximate a Gaussian kernel. Ridge regression on them needs only the sums of the
normal equations, which every partition computes for itself. Scores become probabilities by
isotonic calibration on labelled rows that the regression has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablesync.llm.word_hashes import hash_words, slices, window_hashes
from tablesync.session import shared_work_root

FEATURES = 256
#: Kernel width in standard deviations of a statistic, and the ridge penalty per training row.
WIDTH, PENALTY = 4.0, 1e-4
#: Steps of raw score that calibration tells apart.
SCORE_STEPS = 200

_GROUPS = np.full(256, 6, np.uint8)  # other signs
_GROUPS[128:] = 5
for _group, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789",
                                 ".,;:'\"()?-", " \t\r\v\f\n")):
    _GROUPS[[ord(c) for c in _chars]] = _group


def _shares(hits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of hits between each pair of neighbouring bounds."""
    total = np.concatenate(([0], np.cumsum(hits, dtype=np.int64)))
    return np.diff(total[first])


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text: lengths, shares of character groups, and repetition."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    groups = _GROUPS[data]
    bounds = offsets - offsets[0]
    upper, lower, digits, marks, blanks, foreign, signs = (_shares(groups == g, bounds) for g in range(7))
    lines = _shares(data == 10, bounds)

    words = hash_words(texts)
    text = words.text_of()
    counts = np.diff(words.first)
    distinct = np.bincount(text[np.unique(words.hashes ^ (text.astype(np.uint64) << np.uint64(40)),
                                          return_index=True)[1]], minlength=len(texts))
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    at, triples = window_hashes(words, 3)
    new = np.zeros(len(text), bool)
    new[at[np.unique(triples ^ text[at].astype(np.uint64), return_index=True)[1]]] = True
    size, n = np.maximum(np.diff(bounds), 1), np.maximum(counts, 1)
    return np.stack([
        np.log1p(counts), np.log1p(np.diff(bounds) / n), upper / np.maximum(upper + lower, 1), digits / size,
        np.log1p(marks / n), np.log1p(signs / n), np.log1p(lines / n), blanks / size, foreign / size,
        distinct / n, _shares(again, words.first) / n,
        _shares(new, words.first) / np.maximum(counts - 2, 1)], axis=1)


N_STATISTICS = 12


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: a few kilobytes, sent along with the tasks."""
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.centre) / self.spread) @ self.weights

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.scores, self.probabilities)


def fourier_features(scaled: np.ndarray) -> np.ndarray:
    """Random cosines of the scaled statistics, and a constant."""
    draw = np.random.default_rng(7)
    directions = draw.normal(0, 1 / WIDTH, (scaled.shape[1], FEATURES))
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    cosines = np.sqrt(2 / FEATURES) * np.cos(np.clip(scaled, -8, 8) @ directions + phases)
    return np.hstack([cosines, np.ones((len(scaled), 1))])


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values = document_statistics(part.column("text"))
            rows = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * N_STATISTICS, values.ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), rows], names=["doc_id", "label", "statistics"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def _normal_equations(centre: np.ndarray, spread: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = fourier_features((_matrix(batch) - centre) / spread)
            y = batch.column("label").to_numpy(zero_copy_only=False)
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(FEATURES + 1), pa.int32()), pa.array([row.tobytes() for row in total])],
            names=["row", "sums"])
    return run


def _add_rows(group: pa.Table) -> pa.Table:
    rows = [np.frombuffer(x.as_py()) for x in group.column("sums")]
    return pa.table({"row": group.column("row").slice(0, 1), "sums": [np.sum(rows, axis=0).tobytes()]})


def isotonic(scores: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing probabilities for ascending scores, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for s, n, p in zip(scores * counts, counts, positives):
        pools.append([s, n, p])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools)
    return total[:, 0] / total[:, 1], total[:, 2] / total[:, 1]


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> QualityModel:
    """Learn from documents (doc_id, text) whose id has a label (doc_id, label 0 or 1).

    Uses at most about ``max_rows`` labelled ids, chosen by a hash of the id; where an id is
    labelled twice, the higher label holds. Rows without id or label are left out. Without any
    labelled document every score is 0.5.
    """
    shared_work_root(docs.sparkSession)
    labels = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label"))
              .dropna().groupBy("doc_id").agg(F.max("label").alias("label")))
    share = min(1.0, max_rows / max(labels.count(), 1))
    chosen = labels.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {round(share * 1_000_000)}"))
    # the sample is bounded by max_rows, so it can go to every executor
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .join(F.broadcast(chosen), "doc_id"))
    rows = texts.mapInArrow(_statistics_rows, "doc_id long, label double, statistics array<double>").checkpoint()

    moments = rows.agg(F.count("*").alias("n"), *[f(F.col("statistics")[i]).alias(f"{name}{i}") for i in range(N_STATISTICS)
                                                for name, f in (("mean", F.mean), ("dev", F.stddev_pop))]).first()
    if not moments.n:
        none = np.zeros(N_STATISTICS)
        return QualityModel(none, none + 1, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    centre = np.array([moments[f"mean{i}"] for i in range(N_STATISTICS)])
    spread = np.maximum([moments[f"dev{i}"] for i in range(N_STATISTICS)], 1e-6)

    calibrates = F.expr("pmod(xxhash64(doc_id, 1), 4) = 0")
    sums = (rows.where(~calibrates).mapInArrow(_normal_equations(centre, spread), "row int, sums binary")
            .groupBy("row").applyInArrow(_add_rows, "row int, sums binary").collect())
    system = np.stack([np.frombuffer(r.sums) for r in sorted(sums)]) if sums else np.zeros((FEATURES + 1, FEATURES + 2))
    penalty = PENALTY * max(system[-1, -2], 1)
    weights = np.linalg.solve(system[:, :-1] + penalty * np.eye(FEATURES + 1), system[:, -1])
    model = QualityModel(centre, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch))), batch.column("label")],
                                             names=["score", "label"])

    steps = (rows.where(calibrates).mapInArrow(raw_scores, "score double, label double")
             .withColumn("step", F.expr(f"CAST(round(least(greatest(score, -1), 2) * {SCORE_STEPS}) AS INT)"))
             .groupBy("step").agg(F.avg("score").alias("score"), F.count("*").alias("n"), F.sum("label").alias("positive"))
             .orderBy("step").collect())
    if not steps:
        return model
    # one imagined row of each label at the ends keeps probabilities off 0 and 1
    table = np.array([(r.score, r.n, r.positive) for r in steps])
    table = np.vstack([(min(0.0, table[0, 0]), 1, 0), table, (max(1.0, table[-1, 0]), 1, 1)])
    return QualityModel(centre, spread, weights, *isotonic(*table.T))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of docs with quality_score, the probability of label 1, from its whole text.

    A column of that name is replaced; all others stay. Null and empty texts are scored by their
    statistics, which are zeros.
    """
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.probability(document_statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)],
                                                 names=[*part.schema.names, "quality_score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))
