import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablesync.llm.document_quality import document_statistics, fit_quality, isotonic, score_quality


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 5 = 0")
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model).join(labels.where(held_out), "doc_id")
    rows = scored.select("label", "quality_score").collect()
    good = [r.quality_score for r in rows if r.label]
    bad = [r.quality_score for r in rows if not r.label]
    assert len(bad) > 50 and np.mean([s >= 0.3 for s in good]) > 0.99 and np.mean([s < 0.3 for s in bad]) > 0.95


def test_odd_rows(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice("abcde") * 4 for _ in range(30)) if i % 2 else "### " * (i + 1), None)
            for i in range(80)]
    rows += [(None, "no id", 1.5), (90, None, None), (91, "", 0.5), (1, rows[1][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (3, None)], "doc_id long, label int")
    scored = score_quality(docs, fit_quality(docs, labels))
    got = scored.collect()
    assert scored.columns == docs.columns and len(got) == len(rows)
    assert all(0 <= r.quality_score <= 1 for r in got)
    assert all((r.quality_score > 0.5) == bool(r.doc_id % 2) for r in got if r.doc_id is not None and r.doc_id < 80)
    assert {r.quality_score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    texts = ["a b c a b c", None, "", "ÉA!! x\ny", "word " * 50]
    together = document_statistics(pa.array(texts))
    for text, row in zip(texts, together):
        assert np.allclose(document_statistics(pa.array([text], pa.string()))[0], row)


def test_isotonic_pools_violators():
    scores, values = isotonic(np.array([0.0, 1, 2, 3]), np.ones(4), np.array([0.0, 1, 0, 1]))
    assert scores.tolist() == [0, 1.5, 3] and values.tolist() == [0, 0.5, 1]
