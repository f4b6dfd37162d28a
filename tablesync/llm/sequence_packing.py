"""Packing of documents into training sequences of several permitted lengths.

Pieces are packed in shards of bounded size: longest first, each into the open sequence it fills
best. Where none has room, a new one opens with the capacity that costs least for each token that the
remaining pieces would put into it. Attention makes long sequences cost more for each token, so they open only for long
pieces, or where shorter ones would stay half empty. In the end every sequence shrinks to the smallest permitted length
that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.session import shared_work_root

#: Fixed cost of a sequence, in tokens.
SEQUENCE_COST = 64
#: The length at which attention costs as much as the rest of a model (about six times its width).
ATTENTION_LENGTH = 6144
#: Pieces packed together in one task.
SHARD_PIECES = 20_000


def sequence_cost(capacity: int) -> float:
    """The cost of training on one sequence, in tokens of a short one."""
    return SEQUENCE_COST + capacity + capacity * capacity / ATTENTION_LENGTH


def _filled(room: int, after: int, falling: list[int], sums: list[int]) -> int:
    """The tokens that pieces behind ``after`` would put into this room, the largest that fits first."""
    left = room
    while left > 0 and (after := bisect_left(falling, -left, after)) < len(falling):
        stop = bisect_right(sums, sums[after] + left, after) - 1  # these pieces fit one after the other
        left -= sums[stop] - sums[after]
        after = stop
    return room - left


def pack(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence, the offset in it, and the sequence's capacity for each length.

    No length may exceed the largest capacity.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable").tolist()
    sizes = lengths.tolist()
    falling = (-lengths[order]).tolist()
    sums = [0, *np.cumsum(lengths[order]).tolist()]
    free: list[tuple[int, int]] = []  # room and number of each open sequence, ascending
    capacity: list[int] = []
    used: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for place, i in enumerate(order, 1):
        size = sizes[i]
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, number = free.pop(at)
        else:
            room = min((c for c in capacities if c >= size),
                       key=lambda c: (sequence_cost(c) / (size + _filled(c - size, place, falling, sums)), c))
            number = len(capacity)
            capacity.append(room)
            used.append(0)
        sequence[i], offset[i] = number, used[number]
        used[number] += size
        if room > size:
            insort(free, (room - size, number))
    fitted = np.array([capacities[bisect_left(capacities, n)] for n in used], np.int64)
    return sequence, offset, fitted[sequence] if len(lengths) else fitted


def pack_sequences(lengths: DataFrame, capacities: Sequence[int] = (1024, 2048, 4096)) -> DataFrame:
    """Place every document in sequences: one row per piece of at most the largest capacity.

    Takes doc_id and length (in tokens, words or any other unit); other columns are ignored. Returns
    doc_id, start and length of the piece in the document, sequence, its capacity, and the piece's
    offset in it. Longer documents are cut, nothing is dropped. Documents of null or no length get a
    row without a sequence. Repeated rows are packed as often as they occur.
    """
    shared_work_root(lengths.sparkSession)
    most = max(capacities)
    pieces = (lengths.select("doc_id", F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0)).alias("total"))
              .withColumn("start", F.explode(F.expr(f"sequence(0L, greatest(total - 1, 0L), {most}L)")))
              .select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(most)).alias("length"))
              .withColumn("piece", F.monotonically_increasing_id()).checkpoint())
    shards = max(1, -(-pieces.count() // SHARD_PIECES))

    def packed(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("piece")
        sequence, offset, capacity = pack(shard.column("length").to_numpy(), capacities)
        number = shard.column("shard")[0].as_py()
        return (shard.select(["doc_id", "start", "length"])
                .append_column("sequence", pa.array(sequence * shards + number))
                .append_column("capacity", pa.array(capacity)).append_column("offset", pa.array(offset)))

    schema = (f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, start long, length long, "
              "sequence long, capacity long, offset long")
    # ids count up within each partition; dealing them out by a hash keeps shards even
    dealt = pieces.where("length > 0").withColumn("shard", F.expr(f"pmod(xxhash64(piece), {shards})"))
    none = F.lit(None).cast("long")
    return (dealt.groupBy("shard").applyInArrow(packed, schema)
            .union(pieces.where("length = 0").select("doc_id", "start", "length", none, none, none)))
