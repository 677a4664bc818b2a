"""Encoding against the tiktoken library, and exact round trips."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelake.llm import bpe

TEXTS = [
    None, "", " ", "\n\n \t x", "don't stop, we'll see", "aaaa" * 700, "aba abab" * 40, "naïve café 漢字かな交じり 🙂🙂",
    "x" + " " * 5000 + "y", "1234567890" * 30, "ñ" * 999, "\x1c\x1d\x85　 end ", "<|endoftext|>", "the same text", "the same text",
]


@pytest.fixture(scope="module")
def rank_file():
    return bpe.read_rank_file()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = bpe.read_ranks(rank_file).by_bytes
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file, library):
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").withColumn("note", F.lit(1))
    done = bpe.decode(bpe.encode(documents, rank_file), rank_file).collect()
    assert len(done) == len(TEXTS)
    for row in done:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.note == 1


def test_empty_table(spark, rank_file):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(documents, rank_file), rank_file).count() == 0


def test_pieces_are_learnt_anew_from_batch_to_batch(monkeypatch, rank_file, library):
    monkeypatch.setattr(bpe, "REMEMBERED_IDS", 100)
    encoder = bpe.Encoder(bpe.read_ranks(rank_file))
    for batch in (["one two  three\nfour 5 " * 40, "unbroken" * 60], [None, "don't  stop " * 30], ["one two " * 9] * 3):
        assert encoder.encode(pa.array(batch)).to_pylist() == [library.encode_ordinary(text or "") for text in batch]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("'sretvmlld S1٣é_-. \n\t　\x1c\x85字"), max_size=14), max_size=5))
def test_pieces_are_those_of_the_pattern(texts):
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    start, end = bpe.split_pieces(np.frombuffer(data, np.uint8), offsets)
    found = [data[a:b].decode() for a, b in zip(start, end)]
    assert found == [piece for text in texts for piece in regex.findall(bpe.PATTERN, text)]


def test_unknown_ids_raise(rank_file):
    with pytest.raises((ValueError, IndexError, pa.ArrowInvalid)):
        bpe.decoded_bytes(pa.array([[10_000_000]], pa.list_(pa.int32())), bpe.read_ranks(rank_file))


def test_merge_order_with_ranks_that_go_backward():
    """A made-up rank file in which a merge enables one of lower rank."""
    import base64
    import random

    base = [bytes([value]) for value in range(256)]
    tokens = [*base, b"bca", b"ab", b"bc", b"ca", b"abab", b"aa", b"aba", b"ba"]
    file = b"\n".join(base64.b64encode(token) + b" " + str(rank).encode() for rank, token in enumerate(tokens))
    ranks = bpe.read_ranks(file)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks.by_bytes, special_tokens={})
    draw = random.Random(7)
    texts = ["".join(draw.choice("abc") for _ in range(draw.randint(1, 30))) for _ in range(2000)]
    assert bpe.Encoder(ranks).encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_digests_cover_every_document(spark, small_root, library):
    found = {row.doc_id: row for row in bpe.token_round_trip(spark, small_root).collect()}
    documents = spark.read.parquet(f"{small_root}/documents.parquet").collect()
    assert len(found) == len(documents)
    for document in documents:
        ids, text = library.encode_ordinary(document.text or ""), (document.text or "").encode()
        row = found[document.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text).hexdigest()
