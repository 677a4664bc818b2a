"""Token files against the tokenizers library, and their code against the values it was given."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidelake.llm import token_files

TEXTS = [
    (5, "It's  the\n\n miller's   barrel, isn't it? ''s 12,345 £9"), (3, None), (9, ""), (1, "naïve café 東京    x"), (7, "word " * 3000),
    (4, "<|endoftext|> stays text"), (2, "same"), (2, "same"), (6, "z" * 20_000), (None, "no id"), (8, " \t "),
]


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1001])
def test_code_returns_every_rank(count):
    draw = np.random.default_rng(count)
    ranks = (draw.integers(0, 1 << 32, count) >> draw.integers(0, 32, count)).astype(np.uint32)
    packed = token_files.packed(ranks)
    assert (token_files.unpacked(np.frombuffer(packed, np.uint8), count) == ranks).all()
    assert len(packed) == -(-count // 4) + sum(max(1, -(-int(rank).bit_length() // 8)) for rank in ranks)


@pytest.mark.parametrize("file_ids", [40, token_files.FILE_IDS])
def test_files_hold_every_document_in_order(spark, tmp_path, file_ids):
    documents = spark.createDataFrame(TEXTS, "doc_id int, text string").selectExpr("*", "'own' as start", "1 as part")
    tokenizer = token_files.read_tokenizer()
    token_files.write_token_files(documents, tokenizer, str(tmp_path / "ids"), file_ids=file_ids)
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    start, expected = 0, []
    for doc, text in sorted(TEXTS, key=lambda row: (row[0] is not None, row[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((doc, start, ids))
        start += len(ids)
    found = [(row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
             for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()]
    assert found == expected


def test_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), token_files.read_tokenizer(), str(tmp_path / "ids"))
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).collect() == []


def test_every_document_of_a_table(spark, odd_root):
    documents = spark.read.parquet(f"{odd_root}/documents.parquet").orderBy("doc_id", "text").collect()
    found = token_files.documents_in_token_files(spark, odd_root).orderBy("start").collect()
    library, start = Tokenizer.from_str(token_files.read_tokenizer()), 0
    assert len(found) == len(documents)
    for row, document in zip(found, documents):
        ids = np.array([*library.encode(document.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (document.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
