"""Source distances and typical terms against counts made one word at a time."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidelake.llm import source_divergence


def plain_report(rows, least, most=50):
    """Both reports by their definitions. rows: (text, lang, source)."""
    found = defaultdict(Counter)
    documents = defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        found[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    report = set()
    for lang in documents:
        kept = [term for term, count in documents[lang].items() if count >= least]

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 1_000_000_000 * (counts[term] + 5) // (total + 5 * len(kept)) for term in kept}

        sources = {source: shares(counts) for (of, source), counts in found.items() if of == lang}
        whole = shares(sum((counts for (of, _), counts in found.items() if of == lang), Counter()))
        for source, p in sources.items():
            parts = {
                "pair": [(sum(abs(p[term] - q[term]) for term in kept), other) for other, q in sources.items() if other != source],
                "term": [(p[term] - whole[term], term) for term in kept if found[lang, source][term] and p[term] > whole[term]],
            }
            for part, items in parts.items():
                items.sort(key=lambda item: (-item[0], item[1].encode()))
                report |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)
                           if part == "pair" or rank <= most}
    return report


@pytest.fixture
def small_steps(monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_ROWS", 50)
    monkeypatch.setattr(source_divergence, "_HELD_ROWS", 100)
    monkeypatch.setattr(source_divergence, "_CELLS", 30)


def test_reports_equal_plain_counts(spark, small_steps):
    draw = random.Random(2)
    words = ["Été", "straße", "東京", "the", "The", "THE", "o'clock", "x-y", "ÀB", "a1b", "🙂"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(" ".join(draw.choices(words[k % 9:], k=draw.randrange(40))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "é", None]))
            for k in range(300)]
    rows += [(None, "en", "silent"), ("", "xx", "one"), ("rare", "xx", "two"), (" 12 ", None, "")]
    documents = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "2 as term", "3 as value")
    found = source_divergence.divergences(documents.repartition(3), min_documents=5, top_terms=7).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_report(rows, 5, 7)


def test_no_documents(spark):
    assert source_divergence.divergences(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_every_document_of_a_table(spark, odd_root):
    rows = [tuple(row) for row in spark.read.parquet(f"{odd_root}/documents.parquet").select("text", "lang", "source").collect()]
    assert set(map(tuple, source_divergence.document_source_divergence(spark, odd_root).collect())) == plain_report(rows, 30)
