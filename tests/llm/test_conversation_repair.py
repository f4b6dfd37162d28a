import hashlib
import itertools
import random
import re

from tablesync.llm.conversation_repair import cheapest_edits, find_conversation_faults, repair_conversations

# All conversations here are made up for the tests.
COLUMNS = "conv_id long, turn long, role string, text string, digest int"


def brute_force(turns, most=2):
    """The least (cost, edits) over every choice of edits, with up to `most` insertions in each place."""
    sound, found = re.compile("(s?(ua)+)?"), []
    places = [[list(p) for n in range(most + 1) for p in itertools.product("ua", repeat=n)]] * (len(turns) + 1)
    options = []
    for initial, fault in turns:
        extra = 3 if fault == "truncated" else 0
        options.append([("D", "", 4)] if fault in ("blank", "duplicate") else
                       [("D", "", 4), ("K", initial, extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)])
    for chosen in itertools.product(*options):
        for inserted in itertools.product(*places):
            roles = edits = ""
            cost = sum(c[2] for c in chosen) + 3 * sum(map(len, inserted))
            for new, edit in itertools.zip_longest(inserted, chosen, fillvalue=("", "", 0)):
                roles += "".join(new) + edit[1]
                edits += "I" * len(new) + edit[0]
            if sound.fullmatch(roles):
                found.append((cost, edits))
    return min(found)


def test_edits_are_the_cheapest_and_first_ones():
    draw = random.Random(5)
    for _ in range(120):
        turns = [(draw.choice("suat"), draw.choice([None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(draw.randint(0, 3))]
        assert cheapest_edits(turns) == brute_force(turns), turns
    assert cheapest_edits([("u", None), ("a", None)] * 1500) == (0, "K" * 3000)


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
            (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 8, "assistant", "cut off "), (2, 9, "user", " \t"),
            (3, None, "user", None), (4, None, None, "No role."), (4, 1, "assistant", "Yes."), (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], COLUMNS)
    faults = find_conversation_faults(turns)
    assert sorted(tuple(r) for r in faults.collect()) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 1, 1, 1, 1, 11, "KDKD"), (3, 0, 1, 0, 0, 0, 4, "D"), (4, 0, 0, 0, 0, 1, 3, "RK")]
    repaired = sorted(tuple(r) for r in repair_conversations(turns, faults).collect())
    assert [r[:5] for r in repaired] == [
        (1, 1, "system", "Be brief.", "K"), (1, 2, "user", "Hi?", "K"), (1, 3, "assistant", "Hello!", "K"),
        (2, 1, "user", "One.", "K"), (2, 2, "assistant", "cut off ", "K"),
        (4, 1, "user", "No role.", "R"), (4, 2, "assistant", "Yes.", "K")]
    assert repaired[2][5] == sha("system:Be brief.", "user:Hi?", "assistant:Hello!")
    assert repaired[-1][5] == sha("user:No role.", "assistant:Yes.")
    again = find_conversation_faults(repair_conversations(turns, faults).withColumnRenamed("position", "turn"))
    assert again.where("illegal > 0 OR blank > 0 OR duplicate > 0").count() == 0


def test_empty_and_long_conversations(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert repair_conversations(none, find_conversation_faults(none)).count() == 0
    long = spark.range(3000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                        "concat(id, repeat(' word', 20), '.') AS text")
    faults = find_conversation_faults(long)
    assert faults.first()["audit"] == "K" * 3000 and repair_conversations(long, faults).count() == 3000
