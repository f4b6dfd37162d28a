from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from tablesync.llm import sequence_packing
from tablesync.llm.queries import packed_sequences, vocabulary_file
from tablesync.llm.sequence_packing import pack, pack_sequences, sequence_cost
from tablesync.llm.token_counts import encoder


@given(st.lists(st.integers(1, 100), max_size=60))
def test_sequences_hold_their_pieces(sizes):
    lengths = np.array(sizes, np.int64)
    sequence, offset, capacity = pack(lengths, (100, 25, 50))
    used = defaultdict(list)
    for piece in zip(sequence, offset, lengths, capacity):
        used[piece[0]].append(piece[1:])
    for pieces in used.values():
        end = 0
        for at, size, _ in sorted(pieces):
            assert at == end
            end += size
        assert {int(c) for *_, c in pieces} == {min(c for c in (25, 50, 100) if c >= end)}


def test_little_room_is_left():
    lengths = np.random.default_rng(2).integers(1, 1500, 5000)
    sequence, _, capacity = pack(lengths, (1024, 2048, 4096))
    assert lengths.sum() / capacity[np.unique(sequence, return_index=True)[1]].sum() > 0.99


def test_several_sizes_cost_less_than_one():
    lengths = np.minimum(np.random.default_rng(3).lognormal(6, 1.2, 5000).astype(np.int64) + 1, 4096)

    def cost(capacities):
        sequence, _, capacity = pack(lengths, capacities)
        sizes = capacity[np.unique(sequence, return_index=True)[1]]
        return sum(map(sequence_cost, sizes.tolist())), {*sizes.tolist()}

    (several, used), (single, _) = cost((1024, 2048, 4096)), cost((4096,))
    assert used == {1024, 2048, 4096} and several < 0.95 * single


def test_every_token_is_placed_once(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "SHARD_PIECES", 50)
    rows = [(i, i * 37 % 900, 0) for i in range(300)] + [(None, 50, 0), (7, 5000, 0), (7, 5000, 0), (8, None, 0), (9, 0, 0)]
    got = pack_sequences(spark.createDataFrame(rows, "doc_id long, length int, sequence int"), (256, 512)).collect()
    total = defaultdict(int)
    room, used = {}, defaultdict(int)
    for r in got:
        total[r.doc_id] += r.length
        assert (r.sequence is None) == (r.length == 0)
        if r.length:
            room[r.sequence] = r.capacity
            used[r.sequence] += r.length
    want = defaultdict(int)
    for doc_id, length, _ in rows:
        want[doc_id] += length or 0
    assert total == want and all(used[s] <= room[s] for s in used)
    assert pack_sequences(spark.createDataFrame([], "doc_id long, length int")).count() == 0


def test_documents_are_measured_in_tokens(spark, scratch):
    texts = ["Unbelievably long-winded words, counted in tokens. " * 300, "日本語の文章には空白がありません。" * 200, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    with open(vocabulary_file(), "rb") as file:
        encoding, _ = encoder(file.read())
    want = {i: len(encoding.encode_ordinary(text or "")) for i, text in enumerate(texts)}
    for packed in (packed_sequences(spark, scratch), corpus_pipeline.pack_documents(spark, docs, scratch)):
        assert {r.doc_id: r.total for r in packed.groupBy("doc_id").agg({"length": "sum"}).toDF("doc_id", "total").collect()} == want
