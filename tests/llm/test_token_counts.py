import os

import numpy as np

from tablesync.llm.token_counts import attribute, count_tokens, encode, encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_boundary_tokens_go_to_the_largest_part():
    # tokens of 3, 4 and 2 bytes; sections end after 5, 6 and 9 bytes
    assert attribute(np.array([3, 7, 9]), np.array([5, 6, 9])).tolist() == [2, 0, 1]
    # one byte in each of two sections: the earlier one
    assert attribute(np.array([2]), np.array([1, 2])).tolist() == [1, 0]


def test_counts_add_up_and_match_whole_encoding(spark):
    import tokenizers

    texts = ["Hello world.\nSecond line, it's here.\n", "\n\n\n a\n\nb", "é ü \n ñ" * 20, "", None,
             "x" * 5000, " " * 300 + "\n", "don't  stop\r\n  now 123"]
    whole = tokenizers.Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for row in count_tokens(docs, VOCABULARY).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == sum(row.section_tokens) == len(whole.encode(text, add_special_tokens=False).ids)
        assert len(row.section_tokens) == len(text.splitlines() if "\r" not in text else text.split("\n"))
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0


def test_spans_are_exact():
    with open(VOCABULARY, "rb") as file:
        encoding, lengths = encoder(file.read())
    text = "Ça va? naïve 日本語 text"
    tokens = encoding.encode_ordinary(text)
    assert lengths[tokens].sum() == len(text.encode())


def test_long_blanks_keep_their_tokens_and_do_not_break():
    encoding, _ = encoder(open(VOCABULARY, "rb").read())
    for text in ("a" + " " * 5000 + "b\n" + "\n" * 3000, " " * 4000 + "\u00a0" * 900 + "x", "\t" * 2500 + ".", "a" + " " * 1000 + "b"):
        assert encode(encoding, text) == encoding.encode_ordinary(text)
    assert encoding.decode(encode(encoding, text := "a" + " " * 3_000_000 + "b")) == text
