"""Quality rules: text statistics, and a likelihood ratio between trusted text and the whole corpus.

Two multinomials over hashed words and word pairs are counted: one over every document, one over a
sample of trusted documents. A document's score is the mean log ratio of its n-grams, so long and
short texts compare alike; documents below a fixed threshold are rejected, as are texts that are
too short or that mostly repeat themselves. A few harmful words hardly move the mean of a good text,
so its worst stretch of 20 words is tested too, with a table of single words that grows with the
corpus and ratios that stay near 0 for words too rare to tell. Both counts are summed inside each task before the
shuffle, and what reaches the driver has one row per bucket at any corpus size.

Words stand between spaces, tabs and line ends. A null text has no words. A document's verdict
depends on its text and on the counts alone, so equal texts are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.words import BYTE_KEYS, UNSPACED, Words, byte_mask, mixed, span_keys, split_words, text_blocks

BUCKETS = 1 << 14  # hashed n-grams
TRUSTED_ROWS = 20_000  # trusted documents that the target is counted from, at most
PRIOR = 20_000  # n-grams' worth of corpus frequencies mixed into the target
MIN_SCORE = -0.05  # mean log ratio that a document needs: at most five percent less likely, an n-gram, than in the corpus
WORD_BUCKETS = 1 << 20  # hashed words of up to a million documents; twice as many for four times the documents
STRETCH = 20  # words
EVIDENCE = 5  # occurrences added to a word's expected and found ones among trusted documents
MIN_STRETCH = -0.22  # mean log ratio that the worst stretch needs; 1 % of held-out trusted documents have less

_SYMBOLS = byte_mask(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_CHAR_STARTS = ~byte_mask((0x80, 0xBF))
_LINE_END = 0x0A

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def buckets_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the text that it comes from."""
    first, pairs = words.windows(2)
    keys = np.concatenate([words.keys, pairs])
    return (keys >> np.uint64(50)).astype(np.int64), np.concatenate([words.text, words.text[first]])


def repeated(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of keys that occur again in their text: all places, and the places after the first."""
    keys = keys ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[1:] = before[:-1] = keys[order[1:]] == keys[order[:-1]]
    return order[again | before], order[again]


def sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are in the mask."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def statistics(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[np.ndarray]:
    """The columns of STATISTICS for a block of texts."""
    texts = len(offsets) - 1
    inside = UNSPACED[data]
    starts = np.union1d(offsets[:-1], np.flatnonzero(data == _LINE_END) + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == _LINE_END)
    with_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_text = np.searchsorted(offsets, starts, "right") - 1
    _, later = repeated(line_text, span_keys(BYTE_KEYS[data], starts, ends))
    first, windows = words.windows(3)
    places, _ = repeated(words.text[first], windows)
    covered = np.zeros(len(words.keys), bool)
    for step in range(3):
        covered[first[places] + step] = True
    return [
        words.counts,
        sums(inside & _CHAR_STARTS[data], offsets),
        sums(_SYMBOLS[data], offsets),
        np.bincount(line_text[later], minlength=texts),
        np.bincount(words.text[covered], minlength=texts),
    ]


def word_buckets_of(words: Words, buckets: int) -> np.ndarray:
    """The bucket of every word, among a power of two."""
    return (words.keys >> np.uint64(65 - buckets.bit_length())).astype(np.int64)


def ngram_counts(documents: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id", word_buckets: int = 0) -> DataFrame:
    """How often each bucket occurs in all documents and in the trusted ones: (bucket, corpus, target).

    With word_buckets, single words are counted in so many buckets, and no pairs.

    `trusted` has the keys of trusted documents; of more than TRUSTED_ROWS, those with the lowest
    hashes are taken, so the sample is the same in every run and small enough to broadcast.
    """
    sample = (trusted.select(F.col(key).alias("trusted_key")).where("trusted_key is not null").distinct()
              .orderBy(F.xxhash64("trusted_key"), "trusted_key").limit(TRUSTED_ROWS))
    marked = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(sample), F.col("key") == F.col("trusted_key"), "left",
    ).select("text", F.col("trusted_key").isNotNull().alias("is_trusted"))

    buckets = word_buckets or BUCKETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False).astype(bool)
            for row, end, data, offsets in text_blocks(batch["text"]):
                words = split_words(data, offsets, UNSPACED)
                bucket, of_text = (word_buckets_of(words, buckets), words.text) if word_buckets else buckets_of(words)
                corpus += np.bincount(bucket, minlength=buckets)
                target += np.bincount(bucket[is_trusted[row:end][of_text]], minlength=buckets)
        seen = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(corpus[seen]), pa.array(target[seen])], ["bucket", "corpus", "target"])

    counted = marked.mapInArrow(count, "bucket long, corpus long, target long")
    return counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """The log ratio of each bucket's share in the target and in the corpus; all 0 without a target."""
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts.collect():  # BUCKETS rows at most
        corpus[row.bucket], target[row.bucket] = row.corpus, row.target
    if not target.sum():
        return np.zeros(BUCKETS)
    share = (corpus + 1) / (corpus.sum() + BUCKETS)
    return np.log((target + PRIOR * share) / (target.sum() + PRIOR) / share)


def word_log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log ratio of each word bucket's found and expected occurrences in the target; all 0 without a target."""
    buckets, covered = WORD_BUCKETS, 1_000_000
    rows = documents.count()
    while covered < rows:
        buckets, covered = 2 * buckets, 4 * covered
    counts = ngram_counts(documents, trusted, word_buckets=buckets).toArrow()  # a row per bucket at most
    bucket, corpus, target = (counts[name].to_numpy() for name in ("bucket", "corpus", "target"))
    ratios = np.zeros(buckets, np.float32)
    if target.sum():
        ratios[bucket] = np.log((target + EVIDENCE) / (corpus * (target.sum() / corpus.sum()) + EVIDENCE))
    return ratios


def worst_stretches(words: Words, ratios: np.ndarray) -> np.ndarray:
    """The least mean ratio of STRETCH words in a row of each text; 0 for shorter texts."""
    total = np.concatenate([[0.0], np.cumsum(ratios[word_buckets_of(words, len(ratios))], dtype=np.float64)])
    first, _ = words.windows(STRETCH)
    worst = np.full(len(words.counts), np.inf)
    np.minimum.at(worst, words.text[first], (total[first + STRETCH] - total[first]) / STRETCH)
    return np.where(np.isinf(worst), 0.0, worst)


def judge(documents: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE, text: str = "text",
          word_ratios: np.ndarray | None = None) -> DataFrame:
    """Add the columns of STATISTICS, `score`, `worst_stretch`, `base_failed` and `kept` to each document.

    base_failed: under 50 words, or more than half of the words in repeated three-word windows.
    kept: not base_failed, a score of at least min_score, and a worst stretch of at least MIN_STRETCH,
    which is 0 without word_ratios. A text without words scores 0.
    Columns that already have one of these names are replaced.
    """
    fields = [T.StructField(name, T.LongType()) for name in STATISTICS] + [
        T.StructField("score", T.DoubleType()), T.StructField("worst_stretch", T.DoubleType())]

    @F.arrow_udf(T.StructType(fields))
    def measured(texts: pa.Array) -> pa.Array:
        blocks = []
        for _, _, data, offsets in text_blocks(texts):
            words = split_words(data, offsets, UNSPACED)
            bucket, of_text = buckets_of(words)
            total = np.bincount(of_text, ratios[bucket], len(offsets) - 1)
            grams = np.bincount(of_text, minlength=len(offsets) - 1)
            worst = np.zeros(len(grams)) if word_ratios is None else worst_stretches(words, word_ratios)
            blocks.append([*statistics(data, offsets, words), total / np.maximum(grams, 1), worst])
        columns = [np.concatenate(parts) for parts in zip(*blocks)] or [np.zeros(0)] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(column, pa.int64() if i < len(STATISTICS) else pa.float64()) for i, column in enumerate(columns)],
            [field.name for field in fields])

    found = documents.withColumn("_measured", measured(F.col(text)))
    found = found.withColumns({field.name: F.col("_measured")[field.name] for field in fields}).drop("_measured")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = (F.col("score") >= min_score) & (F.col("worst_stretch") >= MIN_STRETCH)
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The documents that reviewers found good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text statistics, likelihood ratio and verdict."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    trusted = trusted_documents(spark.read.parquet(f"{root}/labels.parquet"))
    ratios = log_ratios(ngram_counts(documents, trusted))
    return judge(documents, ratios, word_ratios=word_log_ratios(documents, trusted)).select("doc_id", *STATISTICS, "base_failed", "kept", "score")
