"""Links between documents whose word shingles overlap, and the classes they form.

1. Every document becomes its set of five-word shingles and a MinHash signature. Documents with
   equal sets are copies; one node stands for all of them.
2. Signatures are cut into bands. Each node is linked to the smallest node that shares a band, one
   row per node and band, and connected components of these links hold all candidate pairs.
3. Within a component, signatures are compared a few values at a time. A pair is dropped once the
   posterior probability that its similarity reaches the threshold falls below the tolerance;
   the similarity of the others is computed exactly on the shingle sets. A large component is
   dealt out as pairs of blocks, so that no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.components import connected_components
from tablesync.llm.word_hashes import hash_words, mix, slices, window_hashes
from tablesync.session import shared_work_root

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
#: Signature values compared between two looks at the posterior.
STEP = 25
#: Documents of one component that a task holds, twice at most.
BLOCK = 500

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; shorter texts are one shingle, empty ones none."""
    words = hash_words(texts)
    at, hashes = window_hashes(words, SHINGLE_WORDS)
    edges = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(edges, edges[1:])]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(edges) == 0)):
        few = words.hashes[words.first[i]: words.first[i + 1]]
        sets[i] = mix(np.bitwise_xor.reduce(mix(few + np.arange(len(few), dtype=np.uint64)), keepdims=True))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(_FACTORS * x[i:i + 4096] + _SHIFTS).min(1) for i in range(0, len(x), 4096)]
    return np.minimum.reduce(parts)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            digests = np.array([(np.bitwise_xor.reduce(mix(s)), s.sum()) for s in sets], np.uint64).reshape(-1, 2)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            for i, s in enumerate(sets):
                if len(s):
                    for column in signature(s).astype(np.uint64).reshape(BANDS, ROWS).T:
                        bands[i] = mix(bands[i] + column)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            full = np.array([len(s) > 0 for s in sets], bool)
            offsets = np.concatenate(([0], np.cumsum(full * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, digests.astype(np.int64).T),
                 pa.ListArray.from_arrays(offsets, bands[full].ravel())],
                names=["doc_id", "set_xor", "set_sum", "bands"])


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The least number of equal values among those compared that keeps a pair.

    With a uniform prior, the posterior probability that the similarity reaches the threshold
    after m matches is that of at most m successes in ``compared`` + 1 draws at the threshold.
    """
    n, total = compared + 1, 0.0
    for m in range(n):
        total += comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if total >= tolerance:
            return m
    return compared


def _linked(threshold: float, tolerance: float):
    steps = [(k, min(k + STEP, BANDS * ROWS)) for k in range(0, BANDS * ROWS, STEP)]
    needed = [fewest_matches(stop, threshold, tolerance) for _, stop in steps]

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, copies, block = (group.column(c).to_numpy() for c in ("node", "copies", "block"))
        sets = [s for part in group.to_batches() for piece in slices(part, "text")
                for s in shingle_sets(piece.column("text"))]
        signatures = np.stack([signature(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        here = np.zeros(sizes.sum(), bool)
        links, parent = np.zeros(len(node), np.int64), np.arange(len(node))
        apart = block.min() != block.max()
        for a in range(len(node) - 1):
            others = np.arange(a + 1, len(node))
            if apart:  # pairs within a block have a task of their own
                others = others[block[others] != block[a]]
            matches = np.zeros(len(others), np.int64)
            for (begin, stop), least in zip(steps, needed):
                matches += (signatures[others, begin:stop] == signatures[a, begin:stop]).sum(1)
                others, matches = others[matches >= least], matches[matches >= least]
            if not len(others):
                continue
            here[numbers[a]] = True
            common = np.array([np.count_nonzero(here[numbers[b]]) for b in others])
            here[numbers[a]] = False
            others = others[common >= threshold * (sizes[a] + sizes[others] - common)]
            links[a] += copies[others].sum()
            links[others] += copies[a]
            joined = np.unique(parent[np.append(others, a)])
            parent[np.isin(parent, joined)] = joined[0]
        least = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(least, parent, node)
        found = links > 0
        return pa.table({"node": node[found], "links": links[found], "least": least[parent][found]})
    return run


def similar_documents(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """For each document, its class and how many documents it is linked to.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at
    least ``threshold``; classes are the connected components of these links. Takes doc_id and
    text, ignores other columns, and returns one row per input row: doc_id, class_id (the
    smallest doc_id of the class) and n_links (copies included). Texts of fewer than five words are
    one shingle. Empty and null texts are alone in their class. Rows without a doc_id have no class
    and no links. Rows that repeat a doc_id are copies of each other if their texts are equal, and
    belong to one class in any case.
    """
    shared_work_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = docs.mapInArrow(
        _sketches, "doc_id long, set_xor long, set_sum long, bands array<long>").checkpoint()
    same_set = ["set_xor", "set_sum"]
    nodes = (sketches.where("doc_id IS NOT NULL AND size(bands) > 0").groupBy(*same_set)
             .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
             .checkpoint())

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most")
    candidates = connected_components(
        banded.join(shared, "band").select("a", F.col("node").alias("b")))
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (candidates.join(blocks, "component").join(nodes.select("node", "copies"), "node")
               .withColumn("block", F.expr("CAST(pmod(xxhash64(node), blocks) AS INT)"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    texts = docs.join(members, docs.doc_id == members.node).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", "copies", "block", "text")
    linked = texts.groupBy("component", "low", "high").applyInArrow(
        _linked(threshold, tolerance), "node long, links long, least long").checkpoint()

    classes = connected_components(linked.select(F.col("least").alias("a"), F.col("node").alias("b")))
    found = (nodes.drop("bands")
             .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(classes, "node", "left"))
    return sketches.drop("bands").join(found, same_set, "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNull() | F.col("node").isNull(), 0)
        .otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"))
