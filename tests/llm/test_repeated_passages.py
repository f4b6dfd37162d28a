import random
import re

from tablesync.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window):
    """Words kept of each document, judged by comparing the windows themselves."""
    first, split = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = split[doc_id] = re.findall("[^\x20\x09-\x0d]+", text or "")
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), (doc_id, i))
    kept = {}
    for doc_id, words in split.items():
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] != (doc_id, i):
                gone.update(range(i, i + window))
        kept[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


def test_equals_comparing_all_windows(spark):
    draw = random.Random(3)
    words = ["ab", "ba", "é", "x y", "no", "so,", "to", "go"]
    passages = [[draw.choice(words) for _ in range(n)] for n in (6, 7, 12, 30)]
    rows = []
    for doc_id in range(120):
        text = []
        for _ in range(draw.randrange(5)):
            text += draw.choice(passages) if draw.random() < 0.5 else [
                f"{draw.choice(words)}{draw.randrange(40)}" for _ in range(draw.randrange(15))]
        rows.append((doc_id * 7 % 120, draw.choice([" ", "\n", " \t ", "\x0b"]).join(text)))
    rows += [(500, ""), (501, None), (502, "one " * 40), (503, "\x1c a b \x85"), (504, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(remove_repeated_passages(docs, window=6)) == brute_force(rows, 6)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 1), (4, text, 2), (4, text, 3), (9, text, 4), (2, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 30, 0), (2, 0, 0), (4, 30, 0), (4, 30, 0), (9, 30, 30)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_hot_passage_over_many_batches(spark):
    """A passage in every document is seen again however the rows are cut into batches."""
    passage = " ".join(f"p{i}" for i in range(25))
    docs = spark.range(3000).selectExpr("id AS doc_id", f"concat('a', id, ' {passage} z', id) AS text").repartition(16)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = result(remove_repeated_passages(docs))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got.pop(0) == (27, 0, f"a0 {passage} z0")
    assert all(v == (27, 25, f"a{k} z{k}") for k, v in got.items())
