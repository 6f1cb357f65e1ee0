"""Token ids against the tokenizer library that defines them, and back to the bytes."""

import hashlib
import os
import random

import pytest
import tiktoken

from kgmill.llm import byte_pairs, queries
from kgmill.llm.token_counts import SPLIT_PATTERN, read_vocabulary


@pytest.fixture(scope="module")
def lines(spark):
    return read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(lines):
    ranks = {token.encode("latin-1"): rank for token, rank in byte_pairs.Vocabulary(lines).ids.items()}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up(count):
    """Texts of few letters, where many merges compete, and of all kinds of characters."""
    draw = random.Random(5)
    kinds = ["ab", "etaoin shr", "0123456789", " \n\t", "aé漢😀ж́", "\x00\x01~=-", "'s'll"]
    return ["".join(draw.choices(draw.choice(kinds), k=draw.choice([1, 3, 9, 40, 300]))) for _ in range(count)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts, lines, library):
    every = [t for _, t in texts] + made_up(800) + ["<|endoftext|> is text here"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(every)], "doc_id long, text string, decoded string").repartition(3)
    found = byte_pairs.decode(byte_pairs.encode(docs, lines), lines).collect()
    assert len(found) == len(every)
    for row in found:
        text = every[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text), text
        assert bytes(row["decoded"]) == text.encode()


def test_very_long_words_take_linear_time(lines):
    vocabulary = byte_pairs.Vocabulary(lines)
    for word in ("a" * 500_000, " " * 500_000, "the" * 200_000):
        tokens = vocabulary.cut(word)
        assert "".join(tokens) == word
        assert all(vocabulary.fits(*pair) for pair in set(zip(tokens, tokens[1:])))


def test_empty_table_and_unknown_ids(spark, lines):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(none, lines), lines).collect() == []
    ids = spark.createDataFrame([(1, None), (2, []), (3, [0, 1])], "doc_id long, ids array<int>")
    assert [len(r["decoded"]) for r in byte_pairs.decode(ids, lines).orderBy("doc_id").collect()] == [0, 0, 2]
    with pytest.raises(Exception, match="out of bounds"):
        byte_pairs.decode(spark.createDataFrame([(1, [10**8])], "doc_id long, ids array<int>"), lines).collect()


def test_digests_of_all_documents(spark, folder, library):
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read(spark, folder, "documents").collect()}
    found = queries.token_ids(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
