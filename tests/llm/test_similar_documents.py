import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablesync.llm.components import connected_components
from tablesync.llm.similar_documents import fewest_matches, shingle_sets, signature, similar_documents


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
    return words


def brute_force(rows, threshold=0.8):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(sets)
    links, least = dict.fromkeys(ids, 0), {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = sorted((least[i], least[j]), reverse=True)
                least = {k: new if v == old else v for k, v in least.items()}
    return {i: (least[i], links[i]) for i in ids}


def result(df):
    return {r.doc_id: (r.class_id, r.n_links) for r in df.collect()}


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    rows, doc_id = [], 0
    for size, copies in ((200, 60), (120, 25), (40, 6), (9, 4), (3, 3), (1, 2), (300, 1), (80, 1)):
        words = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        for n in range(copies):
            doc_id += 1
            rows.append((doc_id * 31 % 997, " ".join(edited(draw, words, n % 5 if size > 40 else n % 2))))
    rows += [(1001, ""), (1002, None), (1003, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(similar_documents(docs)) == brute_force(rows)


def test_component_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("tablesync.llm.similar_documents.BLOCK", 15)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(edited(draw, words, i % 6))) for i in range(70)]
    assert result(similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_odd_rows(spark):
    text = "a b c d e f g"
    rows = [(None, text, 1), (3, text, 2), (3, text, 2), (2, text, 3), (5, "other words", 4), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted(tuple(r) for r in similar_documents(docs).where("doc_id IS NOT NULL").collect())
    assert got == [(2, 2, 2), (3, 2, 2), (3, 2, 2), (5, 5, 0), (6, 6, 0)]
    assert [tuple(r) for r in similar_documents(docs).where("doc_id IS NULL").collect()] == [(None, None, 0)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    draw = random.Random(7)
    errors = []
    for _ in range(60):
        words = [f"w{draw.randrange(10**6)}" for _ in range(300)]
        a, b = shingle_sets(pa.array([" ".join(words), " ".join(edited(draw, words, 8))]))
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        errors.append((signature(a) == signature(b)).mean() - true)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_posterior_bound():
    assert fewest_matches(100, 0.8, 1e-6) < 70
    assert fewest_matches(100, 0.8, 0.5) in (80, 81)


def test_components_of_a_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = edges.union(spark.createDataFrame([(101, 100), (100, 103), (7, 7)], edges.schema))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 103: 100}
