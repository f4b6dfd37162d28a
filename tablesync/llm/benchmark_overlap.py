"""Documents that hold passages of benchmark items, whole or in another order.

Runs of words that a document shares with an item are found from Rabin-Karp hashes of short word
windows. Greedy string tiling then covers the item: the longest shared run whose words are all free
is marked in both texts, again and again, until only runs below the minimum are left. The share of the
item's words under tiles is its coverage, which does not depend on the passages' order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablesync.llm.word_hashes import Words, hash_words, slices, window_hashes

#: Characters of benchmark text that are sent to the executors at once.
BLOCK_CHARS = 16_000_000
_OVERLAPS = "struct<item_id:bigint,coverage:double,tiles:int>"


def tile(doc: np.ndarray, item: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two texts, given as the hashes of their words.

    Returns tiles of at least ``length`` words as document start, item start and size. Among
    runs of one size, the first in the item and then in the document is marked. The longest shared run is
    sought by its size, with the hashes of all free windows of that size, so memory grows with the sum of both lengths,
    however often their words repeat.
    """
    free_doc, free_item, tiles = np.ones(len(doc), bool), np.ones(len(item), bool), []
    longest = min(len(doc), len(item))
    while longest >= length:
        low = length - 1
        while low < longest:
            middle = (low + longest + 1) // 2
            if np.isin(_free_windows(item, free_item, middle)[1], _free_windows(doc, free_doc, middle)[1]).any():
                low = middle
            else:
                longest = middle - 1
        if longest < length:
            break
        at, hashes = _free_windows(doc, free_doc, longest)
        order = np.argsort(hashes, kind="stable")
        at, hashes = at[order], hashes[order]
        places, wanted = _free_windows(item, free_item, longest)
        begin, end = (np.searchsorted(hashes, wanted, side) for side in ("left", "right"))
        following: dict[int, int] = {}  # for equal windows, the first that may still be free
        for place, first, stop in zip(places.tolist(), begin.tolist(), end.tolist()):
            if first == stop or not (free_item[place] and free_item[place + longest - 1]):
                continue
            k = following.get(first, first)
            while k < stop and not (free_doc[at[k]] and free_doc[at[k] + longest - 1]):
                k += 1
            following[first] = k
            if k < stop:
                tiles.append((int(at[k]), place, longest))
                free_doc[at[k]: at[k] + longest] = free_item[place: place + longest] = False
        longest -= 1
    return tiles


def _free_windows(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and hashes of all windows without a marked word."""
    at, hashes = window_hashes(Words(words, np.array([0, len(words)])), size)
    taken = np.concatenate([[0], np.cumsum(~free)])
    open_ = taken[at + size] == taken[at]
    return at[open_], hashes[open_]


class Items:
    """The windows of benchmark items, sorted by hash."""

    def __init__(self, ids: list[int], texts: list[str], length: int):
        words = hash_words(pc.utf8_lower(pa.array(texts, pa.large_string())))
        at, hashes = window_hashes(words, length)
        order = np.argsort(hashes, kind="stable")
        self.ids, self.words, self.sizes, self.length = ids, words, np.diff(words.first), length
        self.hashes, at = hashes[order], at[order]
        self.item = words.text_of()[at]
        self.place = at - words.first[self.item]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.hashes >> np.uint64(44)] = True

    def overlaps(self, words: Words, coverage: float) -> list[list[dict]]:
        """For each text, the items of which at least this share is covered."""
        found: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
        at, hashes = window_hashes(words, self.length)
        maybe = self.filter[hashes >> np.uint64(44)]
        at, hashes = at[maybe], hashes[maybe]
        begin, end = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        at, begin, end = at[end > begin], begin[end > begin], end[end > begin]
        text = np.searchsorted(words.first, at, side="right") - 1
        texts, edges = np.unique(text, return_index=True)
        for t, a, b in zip(texts.tolist(), edges.tolist(), [*edges[1:].tolist(), len(text)]):
            begins, one = np.unique(begin[a:b], return_index=True)  # equal windows count once
            counts = end[a:b][one] - begins
            rows = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            rows = rows[np.lexsort((self.place[rows], self.item[rows]))]
            item, place = self.item[rows], self.place[rows]
            heads = np.flatnonzero(np.diff(item, prepend=-1))
            reach = np.minimum(np.diff(place, append=0), self.length)
            reach[np.append(heads[1:], len(rows)) - 1] = self.length  # the last window of each item
            reachable = np.add.reduceat(reach, heads)
            for i in item[heads][reachable >= coverage * self.sizes[item[heads]]].tolist():
                tiles = tile(words.hashes[words.first[t]: words.first[t + 1]],
                             self.words.hashes[self.words.first[i]: self.words.first[i + 1]], self.length)
                covered = sum(n for *_, n in tiles) / int(self.sizes[i])
                if covered >= coverage:
                    found[t].append({"item_id": self.ids[i], "coverage": covered, "tiles": len(tiles)})
        return found


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6,
                            shortest_tile: int = 5) -> DataFrame:
    """Every row of docs with benchmark_overlaps: the items it covers, with coverage and tile count.

    Whole texts are compared word by word, in lower case. Takes text from docs, and item_id and text
    from benchmark; a docs column named benchmark_overlaps is replaced, all others stay. Items without
    id or text, or of fewer words than ``shortest_tile``, match nothing; so do null and empty documents.
    Repeated items are each reported. A benchmark of any size is compared, in blocks of bounded size.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    docs = docs.drop("benchmark_overlaps").withColumn("benchmark_overlaps", F.array().cast(f"array<{_OVERLAPS}>"))
    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema])
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))

    def compare(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(*block.value, shortest_tile)
            for batch in batches:
                for part in slices(batch, "text"):
                    words = hash_words(pc.utf8_lower(part.column("text")))
                    found = known.overlaps(words, coverage)
                    before = part.column("benchmark_overlaps").to_pylist()
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:-1], pa.array([a + b for a, b in zip(before, found)], kind)],
                        names=part.schema.names)
        return run

    for number in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {number}")).collect()
        block = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))
        docs = docs.mapInArrow(compare(block), schema)
    return docs
