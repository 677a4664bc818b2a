"""Repeated passages against a search of every window in reading order."""

import hashlib
import random
import re

from tidelake.llm import repeated_passages as repeats


def searched(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """Word count, removed words and kept words of each document, window by window."""
    seen, found = set(), {}
    for doc in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc] or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        found[doc] = (len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone))
    return found


def made_up_texts() -> dict[int, str | None]:
    draw = random.Random(3)
    speak = lambda n: " ".join(draw.choice("aé b c dd Ee".split()) + str(draw.randint(0, 40)) for _ in range(n))
    passages = [speak(n) for n in (19, 20, 21, 25, 60, 300)]
    texts = [None, "", "  ", speak(5), "x " * 19, "x " * 20, "x " * 21, "x\n" * 100, passages[4], passages[4], passages[4] + " "]
    for _ in range(150):
        parts = [speak(draw.randint(0, 50))]
        for _ in range(draw.randint(0, 3)):
            parts += [draw.choice(passages), speak(draw.randint(0, 30))]
        texts.append(draw.choice([" ", "\n", " \t"]).join(parts))
    draw.shuffle(texts)
    return {7 * i - 300: text for i, text in enumerate(texts)}


def test_cuts_equal_a_plain_search(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, text, "old") for i, text in texts.items()], "doc_id long, text string, n_removed string").repartition(5)
    found = repeats.cut_repeats(documents).collect()
    assert len(found) == len(texts)
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in found} == searched(texts)


def test_every_document_of_a_table(spark, small_root):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    expected = searched(texts)
    found = repeats.documents_without_repeats(spark, small_root).collect()
    assert len(found) == len(texts)
    for row in found:
        n_words, n_removed, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest())


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(1, long), (1, long), (2, long), (None, long), (3, None), (4, long), (4, "short")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((row.doc_id or 0), row.n_words, row.n_removed) for row in repeats.cut_repeats(documents).collect())
    assert found == [(0, 30, 0), (1, 30, 0), (1, 30, 0), (2, 30, 30), (3, 0, 0), (4, 1, 0), (4, 30, 30)]
    assert repeats.cut_repeats(documents.limit(0)).count() == 0
