"""Conversations whose turns are missing, repeated, cut off or out of order, and their cheapest repair.

A sound conversation is empty, or an optional system turn and then user and assistant turns in alternation. Four
edits lead there: keep a turn, give it another role, delete it, or insert an empty one. All choices of one
conversation form an acyclic graph over (turns left, role expected next). The weight of a path is a single
integer: its high digits hold the cost, its low digits the initials of the edits in order, one digit each,
with zeros at the end. The smallest integer is therefore the cheapest repair and, among equally cheap ones, the
one whose initials come first in the alphabet, and its digits spell out the edits.

Both steps walk over turns that Spark has sorted by conversation, so they hold a few bytes per turn of one
conversation and never its texts. The integers have as many digits as a conversation has turns; the time for
one conversation therefore grows with the square of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
RETITLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}

# Digits of the edits, in the order of their initials: Delete, Insert, Keep, Rerole.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
DIGIT_BITS = 3
# What may follow at the start, after the system turn, after a user's and after an assistant's.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = ({"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})
MAY_END = (START, AFTER_ASSISTANT)


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for turns given as (role's initial, fault)."""
    width = DIGIT_BITS * 4 * (len(turns) + 1)  # a turn's edit and at most three insertions before the next one
    digits = (1 << width) - 1

    def then(edit: str, cost: int, rest: int) -> int:
        return ((rest >> width) + cost << width) | DIGITS[edit] << width - DIGIT_BITS | (rest & digits) >> DIGIT_BITS

    def with_insertions(best: list[int | None]) -> list[int | None]:
        for _ in range(3):
            for state, follows in enumerate(FOLLOWS):
                best[state] = min((w for w in (best[state], *(then("I", INSERT_COST, best[follows[r]]) for r in ROLES
                                                             if r in follows and best[follows[r]] is not None))
                                   if w is not None), default=None)
        return best

    best = with_insertions([0 if state in MAY_END else None for state in range(4)])
    for initial, fault in reversed(turns):
        extra, found = CUT_OFF_COST if fault == TRUNCATED else 0, []
        for state, follows in enumerate(FOLLOWS):
            ways = [then("D", DELETE_COST, best[state])]
            if fault not in (BLANK, DUPLICATE):
                if initial in follows:
                    ways.append(then("K", extra, best[follows[initial]]))
                ways += [then("R", RETITLE_COST + extra, best[follows[r]]) for r in ROLES if r in follows]
            found.append(min(ways))
        best = with_insertions(found)
    letters = {digit: edit for edit, digit in DIGITS.items()}
    edits, rest = [], best[START] & digits
    while rest:
        edits.append(letters[rest >> width - DIGIT_BITS])
        rest = rest << DIGIT_BITS & digits
    return best[START] >> width, "".join(edits)


def _by_conversation(rows: Iterable[tuple]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Consecutive rows of equal first value, without holding them."""
    from itertools import groupby
    return groupby(rows, key=lambda row: row[0])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    from itertools import batched
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _report(rows: Iterator[tuple]) -> tuple:
    seen, turns, faults = set(), [], {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
    illegal, numbers, before, low, high = 0, 0, None, None, None
    last = None
    for _, turn, initial, end, digest in rows:
        if turn is not None and turn != last:  # turns come in order
            low, high, numbers, last = turn if low is None else low, turn, numbers + 1, turn
        fault = BLANK if not end else DUPLICATE if digest in seen else TRUNCATED if end not in ".!?" else None
        seen.add(digest)
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        turns.append((initial, fault))
    return 0 if low is None else high - low + 1 - numbers, *faults.values(), illegal, *cheapest_edits(turns)


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with a conversation; a missing role or text counts as empty."""
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def find_conversation_faults(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation: one row per conv_id.

    Takes conv_id, turn, role and text; other columns are ignored. Turns stand in the order of ``turn``, those
    without a number first, and equal numbers by role and text. ``gaps`` counts missing turn numbers. Each turn
    counts for its first fault: ``blank``, ``duplicate`` (role and text have occurred before) or ``truncated`` (does not
    end with a sentence). ``illegal`` counts neighbours whose roles do not follow each other. ``cost`` and ``audit``
    describe the cheapest edits by initial: Keep, Rerole, Delete, Insert. Rows without conv_id are left out.
    """
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    ordered = _prepared(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), digest.alias("digest"))
    schema = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
                       + [("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(((key, *_report(rows)) for key, rows in _by_conversation(_rows(batches))), schema)

    return ordered.mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that one conversation's edits leave; its first row brings the edits."""
    conversation, *_, audit = next(rows)
    state, position, digest = START, 0, hashlib.sha256()
    for edit in audit:
        role, text = "", ""
        if edit != "I":
            _, _, _, role, text, _ = next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[next(r for r in FOLLOWS[state] if r in ROLES)]
        state = FOLLOWS[state][role[0]]
        digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        position += 1
        yield conversation, position, role, text, edit, digest.hexdigest()


def repair_conversations(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position from 1, role, text, the edit's initial, and digest.

    ``faults`` comes from :func:`find_conversation_faults` over the same turns. ``digest`` is the SHA-256 of the
    conversation up to this turn, as lines of ``role:text``; the last one stands for all of it. Conversations of which
    nothing is left have no rows.
    """
    rows = _prepared(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", F.lit("").alias("audit"))
    edits = faults.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64())]
                       + [(c, pa.string()) for c in ("role", "text", "edit", "digest")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((r for _, rows in _by_conversation(_rows(batches)) for r in _repaired(rows)), schema)

    return (edits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, position long, role string, text string, edit string, digest string"))
