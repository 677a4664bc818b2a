"""Benchmark passages against a search of every window in every document."""

import hashlib
import random
import re

import numpy as np
import pytest

from tidelake.llm import decontamination as clean
from tidelake.llm.fm_index import FMIndex


def words_of(text: str | None) -> list[tuple[str, int, int]]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [(m[0], *m.span()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)]


def searched(text, items) -> tuple[int, set[int], list[str]]:
    """Word count, matched words and item ids, by comparing windows one by one."""
    words = [word for word, _, _ in words_of(text)]
    hit, ids = set(), set()
    for item, passage in items:
        own = [word for word, _, _ in words_of(passage)]
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                if item is not None:
                    ids.add(str(item))
    return len(words), hit, sorted(ids)


def made_up_tables(seed: int):
    draw = random.Random(seed)
    speak = lambda n: " ".join(draw.choice(["Ab", "ba", "ça", "7", "AB", "x-y"]) for _ in range(n))
    items = [(i, speak(draw.choice([0, 1, 3, 9, 10, 14, 25]))) for i in range(25)] + [(30, None), (None, speak(12)), (3, speak(11)), (4, "")]
    texts = [None, "", "?!", speak(400), *(speak(draw.randint(1, 40)) for _ in range(30))]
    texts += ["é " + items[i % 25][1].replace(" ", ",\n") + " end " + speak(4) for i in range(30)]
    return list(enumerate(texts)), items


@pytest.mark.parametrize("part_bytes", [clean.BENCHMARK_BYTES, 300])
def test_matches_equal_a_plain_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(clean, "BENCHMARK_BYTES", part_bytes)
    rows, items = made_up_tables(part_bytes)
    documents = spark.createDataFrame([(i, text, "kept") for i, text in rows], "doc_id long, text string, items string")
    found = clean.find_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        count, hit, ids = searched(rows[row.doc_id][1], items)
        places = {i for span in row["hits"] for i in range(span.first_word, span.end_word)}
        assert (row.n_words, row.n_hit, row["items"], places) == (count, len(hit), ids, hit)
        words = words_of(row.text)
        assert all((span.start, span.end) == (words[span.first_word][1], words[span.end_word - 1][2]) for span in row["hits"])


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    documents = spark.createDataFrame([(1, f"Keep é this. {passage.title()}! And this."), (2, "clean text"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cut = clean.without_passages(documents, benchmark)
    assert cut.columns == documents.columns
    assert {row.doc_id: row.text for row in cut.collect()} == {1: "Keep é this. ! And this.", 2: "clean text", 3: None}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [(row.n_words, row.n_hit) for row in clean.find_passages(documents, nothing).collect()] == [(2, 0)]
    assert clean.find_passages(documents.limit(0), nothing).count() == 0


def test_every_document_of_a_table(spark, small_root):
    items = [tuple(row) for row in spark.read.parquet(f"{small_root}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    found = clean.contaminated_documents(spark, small_root).collect()
    assert len(found) == len(texts) and any(row.contaminated for row in found)
    for row in found:
        count, hit, ids = searched(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (count, len(hit), len(ids), bool(hit))
        assert row.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(5)
    symbols = draw.integers(0, 4, 3000)
    symbols[[0, 1, 500]] = 0
    index = FMIndex(symbols)
    phrases = draw.integers(1, 6, (200, 4))
    lengths = draw.integers(1, 5, 200)
    phrase, place = index.locate(*index.search(phrases, lengths))
    found = {(int(a), int(b)) for a, b in zip(phrase, place)}
    assert found == {(i, at) for i, n in enumerate(lengths) for at in range(len(symbols) - n + 1) if (symbols[at:at + n] == phrases[i, :n]).all()}
