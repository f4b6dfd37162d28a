"""Token counts of documents and of their sections, from one encoding of the whole text.

A byte-level encoding splits the text's bytes among its tokens in order, so the tokens' lengths
give every token's span. Spans are joined to the sections' intervals by binary search. A token
that lies in several sections counts for the one that holds most of its bytes, and for the
earliest of these if they are equal. So the sections' counts always add up to the document's.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How the vocabulary's tokenizer splits text before it merges bytes.
WORD_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
#: Long runs of blanks up to their last one, where the tokenizer's pattern ends a piece of its own.
_LONG_BLANKS = regex.compile(r"\p{White_Space}{1000,}(?=\p{White_Space}\P{White_Space})")
_encoders: dict[int, tuple] = {}


def encoder(vocabulary: bytes) -> tuple:
    """The tokenizer of a rank file's contents, and the bytes in each token; kept by the process."""
    key = hash(vocabulary)
    if key not in _encoders:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        _encoders[key] = tiktoken.Encoding(
            "documents", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encoders[key]


def encode(encoding, text: str) -> list[int]:
    """The text's tokens. Long runs of blanks are encoded apart, since the tokenizer's stack does not bear them."""
    tokens, at = [], 0
    for run in _LONG_BLANKS.finditer(text):
        tokens += encoding.encode_ordinary(text[at:run.end()])
        at = run.end()
    return tokens + encoding.encode_ordinary(text[at:])


def attribute(ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens per section, given the end of each token and of each section in bytes."""
    starts = np.concatenate(([0], ends[:-1]))
    section = np.searchsorted(bounds, starts, side="right")
    last = np.searchsorted(bounds, ends - 1, side="right")
    for i in np.flatnonzero(section != last):
        edges = np.concatenate(([starts[i]], bounds[section[i]:last[i]], [ends[i]]))
        section[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(section, minlength=len(bounds))


def token_lengths(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id and length, the tokens of the whole text; null and empty texts have none.

    The vocabulary is read as in count_tokens. Other columns are ignored; repeated rows stay.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = encoder(vocabulary.value)
        for batch in batches:
            lengths = [len(encode(encoding, text.as_py() or "")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64())], names=["doc_id", "length"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, length long")


def count_tokens(docs: DataFrame, vocabulary_path: str, separator: str = "\n") -> DataFrame:
    """One row per document: doc_id, n_tokens and section_tokens, the tokens of each section.

    Sections end with the separator, which belongs to the section before it. The vocabulary is a
    file of base64 tokens and ranks, read once by the caller and sent to the executors. Null and
    empty texts have no sections and no tokens. Other columns are ignored; repeated rows stay.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    mark = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = encoder(vocabulary.value)
        for batch in batches:
            total, sections = [], []
            for text in batch.column("text"):
                raw = (text.as_py() or "").encode()
                ends = np.cumsum(lengths[encode(encoding, raw.decode())]) if raw else np.zeros(0, np.int64)
                parts = raw.split(mark)
                bounds = np.cumsum([len(part) + len(mark) for part in parts])
                bounds = bounds[:-1] if not parts[-1] else np.append(bounds[:-1], len(raw))
                total.append(len(ends))
                sections.append(attribute(ends, bounds) if raw else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(sections, pa.list_(pa.int64()))],
                names=["doc_id", "n_tokens", "section_tokens"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                "section_tokens array<long>")
