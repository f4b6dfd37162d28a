import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tablesync.llm import benchmark_overlap
from tablesync.llm.benchmark_overlap import Items, find_benchmark_overlaps, tile
from tablesync.llm.word_hashes import hash_words


def plain_tiling(doc, item, length):
    """Greedy string tiling as defined: search all starts for the longest free run each time."""
    in_doc, in_item, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for j in range(len(item)):
            for i in range(len(doc)):
                n = 0
                while (i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]
                       and i + n not in in_doc and j + n not in in_item):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < length:
            return covered
        in_doc.update(range(i, i + n))
        in_item.update(range(j, j + n))
        covered += n


def test_tiling_equals_exhaustive_search():
    draw = random.Random(4)
    for _ in range(150):
        doc = [draw.choice("abc") for _ in range(draw.randrange(30))]
        item = [draw.choice("abc") for _ in range(draw.randrange(20))]
        hashes = [np.array([ord(w) for w in words], np.uint64) for words in (doc, item)]
        assert sum(n for *_, n in tile(*hashes, 3)) == plain_tiling(doc, item, 3)


def test_repetitive_texts_take_little_memory():
    words = {n: " ".join(["again"] * n) for n in (300, 200_000)}
    known = Items([7], [words[300]], 5)
    tracemalloc.start()
    found = known.overlaps(hash_words(pa.array([words[200_000], words[300][:-6]])), 0.6)
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
    assert found == [[{"item_id": 7, "coverage": 1.0, "tiles": 1}], [{"item_id": 7, "coverage": 299 / 300, "tiles": 1}]]


def test_finds_whole_and_reordered_items(spark, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_CHARS", 600)  # several blocks
    draw = random.Random(5)
    noise = lambda n: [f"n{draw.randrange(10**6)}" for _ in range(n)]
    items = [[f"q{i}w{k}" for k in range(30)] for i in range(12)]
    docs = [(1, noise(50) + items[3] + noise(9)), (2, items[4][20:] + noise(5) + items[4][:20]),
            (3, noise(30) + items[5][:10]), (4, noise(80)), (5, items[6] * 3 + items[7]),
            (6, [w.upper() for w in items[8]])]
    rows = [(i, " ".join(words), "x") for i, words in docs] + [(7, None, None), (8, "", None), (None, " ".join(items[9]), None)]
    benchmark = [(i, " ".join(words)) for i, words in enumerate(items)] + [(50, None), (51, "n1"), (None, "a b c d e f"), (13, " ".join(items[3]))]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    got = find_benchmark_overlaps(table, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {r.doc_id: sorted((o.item_id, round(o.coverage, 2)) for o in r.benchmark_overlaps) for r in got} == {
        1: [(3, 1.0), (13, 1.0)], 2: [(4, 1.0)], 3: [], 4: [], 5: [(6, 1.0), (7, 1.0)], 6: [(8, 1.0)], 7: [], 8: [],
        None: [(9, 1.0)]}
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(r.benchmark_overlaps == [] for r in find_benchmark_overlaps(table, none).collect())
