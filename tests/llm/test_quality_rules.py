"""Text statistics against a plain count, and verdicts of the likelihood ratio."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidelake.llm import quality_rules as rules

TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c", "x x x x x", "same line\nsame line\n\n\nother\nsame line", "end\nend\n", " lead\nlead",
    "é # | <b> ñ*ñ wide", "w " * 300, "\n".join(["row one two three four"] * 40), " ".join(f"w{i}" for i in range(60)), "one", "trail\n\ntrail \ntrail",
]


def counted(text: str | None) -> tuple:
    """The statistics by their definitions, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeats = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats))


def test_statistics_equal_a_plain_count(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_words", F.lit("old"))
    for row in rules.judge(documents, rules.np.zeros(rules.BUCKETS)).collect():
        expected = counted(TEXTS[row.doc_id])
        assert tuple(row[name] for name in rules.STATISTICS) == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert row.kept == (not row.base_failed)


def test_every_document_of_a_table(spark, small_root):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    found = rules.judged_documents(spark, small_root).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row[name] for name in rules.STATISTICS) == counted(texts[row.doc_id])


def test_text_unlike_the_trusted_is_rejected(spark):
    """Made-up documents: half speak plainly, half are strings of symbols."""
    plain = "the river runs past the old mill and the people of the town walk along it in the evening "
    noise = "%%x1 ##q9 @@zz ~~k0 ^^v3 ==p7 "
    rows = [(i, (plain * 4 if i % 2 else noise * 15) + " ".join(f"n{i * k}" for k in range(60))) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = documents.where("doc_id % 4 = 1").select("doc_id")
    counts = rules.ngram_counts(documents, trusted)
    total = counts.agg(F.sum("corpus"), F.sum("target")).first()
    assert total[0] == sum(2 * len(text.split()) - 1 for _, text in rows)
    assert total[1] == sum(2 * len(text.split()) - 1 for i, text in rows if i % 4 == 1)
    scores = {row.doc_id: row.score for row in rules.judge(documents, rules.log_ratios(counts)).collect()}
    assert min(scores[i] for i in range(1, 80, 2)) > max(scores[i] for i in range(0, 80, 2))


def test_a_harmful_passage_in_good_text_is_rejected(spark):
    """Made-up documents: every tenth has one passage full of words that no trusted document has."""
    draw = random.Random(3)
    vocabulary, harmful = [f"word{i}" for i in range(60)], [f"harm{i}" for i in range(10)]
    rows = []
    for i in range(300):
        words = draw.choices(vocabulary, k=800)
        if i % 10 == 0:
            words[200:220:2] = draw.choices(harmful, k=10)
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = documents.where("doc_id % 10 in (1, 3, 5, 7)").select("doc_id")
    ratios = rules.log_ratios(rules.ngram_counts(documents, trusted))
    assert all(row.kept for row in rules.judge(documents, ratios).collect())
    judged = rules.judge(documents, ratios, word_ratios=rules.word_log_ratios(documents, trusted)).collect()
    assert {row.doc_id for row in judged if not row.kept} == set(range(0, 300, 10))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_tables_and_no_trusted_documents(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    counts = rules.ngram_counts(documents, documents.select("doc_id").limit(0))
    assert [row.kept for row in rules.judge(documents, rules.log_ratios(counts)).collect()] == [False] * len(rows)
