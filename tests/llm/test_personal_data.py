import random
import re

import numpy as np

from tablesync.llm.personal_data import KINDS, boosted_trees, find_personal_data, redact, spans_text, tree_value

# All addresses and numbers here are made up for the tests.


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def brute_force(text):
    spans = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS)
             for m in re.finditer(PATTERNS[kind][0], text or "") if PATTERNS[kind][1](m[0])]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_base_spans_equal_the_plain_patterns(spark):
    draw = random.Random(8)
    pieces = ["a@b.com", "x.y@", "@c.de", ".", "..", "-", " ", "  ", "_q", "é", "4539578763621486", "4539 5787-6362 1486",
              "10.0.0.255", "300.1.1.1", "0001.2.3.4", "7", "12", "+1 (269) 555-1234", "+", "(", "\x01", "𝒳", "word", "\n", "%"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(12))) for _ in range(3000)]
    texts += ["", None, "a@b" + ".c" * 30000, "1 2" * 9000, "a" * 8000, "1." * 9000, "0" * 8000, "a@b.co " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base_spans string")
    for row in find_personal_data(docs).select("doc_id", spans_text("base_spans").alias("spans")).collect():
        assert row.spans == brute_force(texts[row.doc_id]), texts[row.doc_id][:300]


def test_adds_known_formats_and_redacts(spark):
    draw = random.Random(9)
    number = lambda: f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"word {i} {('call', 'at')[i % 2]} +1 {number()} now" for i in range(200)] + [f"code {i}x{draw.randrange(10**9, 10**10)}ab" for i in range(200)]
    texts += ["ask at (212) 555-0100 today", "mail a@b.com or +1 (212) 555-0100.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in redact(find_personal_data(docs)).collect()}
    assert got[400] == "ask at [PHONE] today" and got[401] == "mail [EMAIL] or [PHONE]."
    assert got[402] is None and got[403] == "" and got[0] == "word 0 call [PHONE] now"
    assert all(got[i] == texts[i] for i in range(200, 400))
    assert find_personal_data(docs.limit(0)).count() == 0


def test_common_national_numbers_are_found(spark):
    draw = random.Random(10)
    number = lambda: f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"word {i} at +1 {number()} now" for i in range(200)] + [f"word {i} at {number()} now" for i in range(300)]
    others = [f"code {i}x{draw.randrange(10**9, 10**10)}ab" for i in range(100)]
    others += [f"from {1900 + i}-{1910 + i} on" for i in range(100)] + [f"on 2019-{1 + i % 12:02}-{10 + i % 19} then" for i in range(100)]
    others += [f"ISBN 0-{draw.randrange(100, 999)}-{draw.randrange(10000, 99999)}-{i % 10} is" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in redact(find_personal_data(docs)).collect()}
    assert all(got[i] == f"word {i % 200 if i < 200 else i - 200} at [PHONE] now" for i in range(500))
    assert [got[500 + i] for i in range(400)] == others


def test_a_single_national_number_in_a_small_collection_is_found(spark):
    draw = random.Random(12)
    number = lambda: f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"word {i} at {'+1 ' + number() if i % 12 == 0 else 'home'} now" for i in range(170)]
    texts += [f"code {i}x{draw.randrange(10**9, 10**10)}ab" for i in range(15)] + [f"from {1900 + i}-{1910 + i} on" for i in range(14)]
    docs = spark.createDataFrame(list(enumerate([*texts, "ask at (212) 555-0100 today"])), "doc_id long, text string")
    got = {r.doc_id: r.text for r in redact(find_personal_data(docs)).collect()}
    assert got[199] == "ask at [PHONE] today" and [got[i] for i in range(170, 199)] == texts[170:]


def test_trees_learn_an_interaction():
    x = np.array([[a, b] for a in range(4) for b in range(4)])
    truth = (x[:, 0] > 1) & (x[:, 1] <= 2)
    trees = boosted_trees(x, np.full(16, 10.0), truth * 10.0)
    assert [sum(tree_value(t, row) for t in trees) > 0 for row in x] == truth.tolist()
