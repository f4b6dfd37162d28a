"""Removal of passages that already stand earlier in the corpus, down to single word windows.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Windows with the same words
share their smallest inner word group, so that group's hash (the anchor) routes them to the same
task, and neighbouring windows with one anchor travel as one row of a few bytes per window. A task
reads its rows in document order and marks each window whose words it has met before. Marked
windows merge into maximal intervals, which leave the document.

Each slice of text sends a window once, however often it holds it, so a passage that stands in a
third of all documents reaches its task as a few rows per slice, and the task remembers only
distinct windows of the anchor at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.word_hashes import hash_words, mix, slices, window_hashes

#: Bytes of each window's hash that travel beside the eight of its anchor.
_KEPT_BYTES = 5
_ROUTED = "anchor long, doc_id long, start long, hashes binary"


def _smallest_inside(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of each run of ``length`` consecutive values."""
    span = 1
    while span * 2 <= length:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(*parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run in which every part stays the same."""
    if not len(parts[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.logical_or.reduce([p[1:] != p[:-1] for p in parts])
    begins = np.concatenate(([0], np.flatnonzero(change) + 1))
    return begins, np.append(begins[1:], len(parts[0]))


def _seen_before(keys: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Which keys occur earlier in the array, at another place."""
    _, first, back = np.unique(keys, return_index=True, return_inverse=True)
    first = first[back]
    return np.logical_or.reduce([p[first] != p for p in place])


def _routed_windows(window: int, group: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.take(pc.sort_indices(part.column("doc_id")))
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                words = hash_words(part.column("text"))
                at, hashes = window_hashes(words, window)
                if not len(at):
                    continue
                text = words.text_of()[at]
                doc, start = ids[text], at - words.first[text]
                inner = np.full(len(words.hashes) - group + 1, np.iinfo(np.uint64).max, np.uint64)
                where, values = window_hashes(words, group)
                inner[where] = values
                anchor = _smallest_inside(inner, window - group + 1)[at]
                known = _seen_before(hashes, doc, start)
                # marked windows carry no hashes: they pass through to their document
                begin, end = _runs(known, text, anchor, at - np.arange(len(at)))
                short = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :_KEPT_BYTES]
                lengths = np.where(known[begin], 0, end - begin) * _KEPT_BYTES
                kept = np.ascontiguousarray(short[~known]).tobytes()
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                payload = pa.Array.from_buffers(
                    pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
                # a marked run keeps its length in place of the anchor, below zero
                route = np.where(known[begin], begin - end, (anchor[begin] >> np.uint64(1)).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(route), pa.array(doc[begin]), pa.array(start[begin]), payload],
                    names=["anchor", "doc_id", "start", "hashes"])
    return run


def _marked_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows met before; rows come sorted by anchor, document and start."""
    open_anchor, seen = -1, np.zeros((3, 0), np.uint64)  # distinct windows: key, document, start
    for batch in batches:
        route, doc, start = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        done = route < 0
        out = [(doc[done], start[done], start[done] - route[done] - 1)]
        rows = batch.filter(pa.array(~done))
        if rows.num_rows:
            route, doc, start = route[~done], doc[~done], start[~done]
            data = pc.cast(rows.column(3), pa.large_binary())
            offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset: data.offset + len(data) + 1]
            raw = np.frombuffer(data.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
            full = np.zeros((len(raw) // _KEPT_BYTES, 8), np.uint8)
            full[:, :_KEPT_BYTES] = raw.reshape(-1, _KEPT_BYTES)
            counts = np.diff(offsets) // _KEPT_BYTES
            row = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = mix(full.view(np.uint64)[:, 0] ^ mix(route[row].astype(np.uint64)))
            place = start[row] + within
            table = np.stack([keys, doc[row].astype(np.uint64), place.astype(np.uint64)])
            known = _seen_before(*table)
            if route[0] == open_anchor and seen.shape[1]:
                match = np.minimum(np.searchsorted(seen[0], keys), seen.shape[1] - 1)
                known |= ((route[row] == open_anchor) & (seen[0, match] == keys)
                          & (seen[1:, match] != table[1:]).any(0))
            if route[-1] != open_anchor:
                open_anchor, seen = route[-1], np.zeros((3, 0), np.uint64)
            seen = np.concatenate([seen, table[:, route[row] == open_anchor]], axis=1)
            seen = seen[:, np.unique(seen[0], return_index=True)[1]]
            row, place = row[known], place[known]
            begin, end = _runs(row, place - np.arange(len(place)))
            out.append((doc[row[begin]], place[begin], place[end - 1]))
        columns = [pa.array(np.concatenate(x)) for x in zip(*out)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "last"])


def repeated_runs(docs: DataFrame, window: int = 20, group: int = 5) -> DataFrame:
    """Runs of windows whose words also start earlier: doc_id, first and last window start.

    Earlier means a smaller doc_id, or an earlier start in the same document. Documents without
    a doc_id or text take no part.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routed = known.mapInArrow(_routed_windows(window, group), _ROUTED)
    # marked runs are spread by their document, the others meet by anchor
    target = F.when(F.col("anchor") < 0, F.col("doc_id")).otherwise(F.col("anchor"))
    return (routed.repartition(partitions, target).sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(_marked_runs, "doc_id long, first long, last long"))


def _kept_words(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                total, removed, texts = [], [], []
                runs = part.column("runs").to_pylist()
                for text, found in zip(part.column("text").cast(pa.large_binary()), runs):
                    words = (text.as_py() or b"").split()
                    total.append(len(words))
                    if found:
                        edges = np.zeros(len(words) + 1, np.int64)
                        # a start past the end belongs to another text with this doc_id
                        np.add.at(edges, np.minimum([r["first"] for r in found], len(words)), 1)
                        np.add.at(edges, np.minimum([r["last"] + window for r in found], len(words)), -1)
                        words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                    removed.append(total[-1] - len(words))
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each document without the words of any window that also starts earlier in the corpus.

    Takes doc_id and text; other columns are ignored. Returns one row per input row: doc_id,
    n_words, n_removed and kept_text, the remaining words joined by one space. A null or empty
    text has no words. A row without a doc_id stays whole and removes nothing elsewhere. Rows that
    repeat both doc_id and text count as one document and are treated alike. Different texts with
    one doc_id are not told apart, so give each document its own.
    """
    runs = (repeated_runs(docs, window).groupBy("doc_id")
            .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _kept_words(window), "doc_id long, n_words long, n_removed long, kept_text string")
