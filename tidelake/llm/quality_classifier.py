"""Quality classifier by co-training: a text view and a metadata view teach each other.

One classifier sees a document's text (hashed words and word pairs, and shares of repetition,
symbols and repeated lines), the other its metadata (language, source, length). Both start from
reviewed documents. In each round each one labels a pool of unreviewed documents, and those of which
it is nearly sure become training rows of the other. At the end both are calibrated on reviewed
documents that neither was trained on, and every document gets their combined score.

The classifiers are fitted on samples of bounded size, LABELLED_ROWS reviewed and POOL_ROWS
unreviewed documents, chosen by hash and so the same in every run. Scoring covers every document
whole. A null text has no words; null metadata is a value of its own. Without reviewed documents
of both kinds every score is the share of good ones, or 0.5 without any.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.quality_rules import BUCKETS, buckets_of, statistics
from tidelake.llm.words import UNSPACED, split_words, text_blocks

LABELLED_ROWS = 6_000
POOL_ROWS = 4_000
ROUNDS = 3
SURE = 0.98  # calibrated chance at which a classifier passes a label on
METADATA = ("lang", "source", "n_chars")
META_BUCKETS = 1 << 10
TEXT_SIZE = BUCKETS + 5  # n-grams, then repeated words, symbols, repeated lines, word length, and a constant


def text_statistics(data: np.ndarray, offsets: np.ndarray, words) -> np.ndarray:
    """The features after the n-grams, one row per text."""
    n_words, chars, symbols, lines, repeats = (column.astype(float) for column in statistics(data, offsets, words))
    some = np.maximum(n_words, 1)
    return np.stack([repeats / some, np.minimum(symbols / some, 2), np.minimum(lines / some * 10, 2), np.minimum(chars / some, 20) / 10, np.ones(len(some))], axis=1)


def text_features(texts: pa.Array) -> pa.Array:
    """(feature, value) lists: the share of each n-gram bucket in its text, and the text's statistics."""
    rows, features, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for row, end, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, UNSPACED)
        bucket, text = buckets_of(words)
        pairs, count = np.unique(text * BUCKETS + bucket, return_counts=True)
        rest = text_statistics(data, offsets, words)
        rows += [pairs // BUCKETS + row, np.repeat(np.arange(row, end), rest.shape[1])]
        features += [pairs % BUCKETS, np.tile(np.arange(BUCKETS, TEXT_SIZE), end - row)]
        values += [count / np.bincount(text, minlength=end - row)[pairs // BUCKETS], rest.ravel()]
    rows, features, values = map(np.concatenate, (rows, features, values))
    order = np.argsort(rows, kind="stable")
    pairs = pa.StructArray.from_arrays([pa.array(features[order], pa.int32()), pa.array(values[order], pa.float32())], ["feature", "value"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[order], np.arange(len(texts) + 1)), pa.int32()), pairs)


@dataclass
class Rows:
    """Sparse rows: row i has features[bounds[i]:bounds[i + 1]] with their values."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.bounds)[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes) + np.repeat(self.bounds[rows], sizes)
        return Rows(self.features[at], self.values[at], ends)

    def times(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(self.values * weights[self.features])])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(rows: Rows, good: np.ndarray, size: int, turns: int = 150) -> np.ndarray:
    """Weights of a logistic regression, by gradient steps that shrink for each feature."""
    weights, squares = np.zeros(size), np.zeros(size)
    owner = np.repeat(np.arange(len(good)), np.diff(rows.bounds))
    for _ in range(turns):
        error = good - chance(rows.times(weights))
        slope = np.bincount(rows.features, rows.values * error[owner], size) - 1e-3 * weights
        squares += slope ** 2
        weights += slope / np.sqrt(squares + 1e-9)
    return weights


def calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn scores into log odds, fitted with Newton steps."""
    inputs, line = np.stack([scores, np.ones(len(scores))], axis=1), np.array([0.5, 0.0])
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    for _ in range(50):
        guess = chance(inputs @ line)
        slope = inputs.T @ (target - guess) - 1e-3 * line
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        line = line + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(line[0]), float(line[1])


@dataclass
class View:
    """One classifier: log odds are scale * (features . weights) + shift."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def odds(self, scores: np.ndarray) -> np.ndarray:
        return self.scale * scores + self.shift


def co_train(views: list[tuple[Rows, int]], good: np.ndarray, rounds: int = ROUNDS) -> tuple[list[View], float]:
    """Train a classifier per view; good is 1 or 0 for reviewed rows and -1 for the pool.

    Every fourth reviewed row is kept for calibration. Returns the views and the log odds of a good row.
    """
    reviewed, pool = np.flatnonzero(good >= 0), np.flatnonzero(good < 0)
    held = reviewed[::4]
    taught = np.setdiff1d(reviewed, held)
    labels = [np.where(np.isin(np.arange(len(good)), taught), good, -1) for _ in views]
    for turn in range(rounds + 1):
        trained = []
        for (rows, size), own in zip(views, labels):
            used = np.flatnonzero(own >= 0)
            weights = fit(rows.take(used), own[used], size)
            trained.append(View(weights, *calibrate(rows.take(held).times(weights), good[held])))
        if turn < rounds:
            for i, ((rows, _), view) in enumerate(zip(views, trained)):
                sure = chance(view.odds(rows.take(pool).times(view.weights)))
                other = labels[1 - i]
                other[pool[(sure >= SURE) & (other[pool] < 0)]] = 1
                other[pool[(sure <= 1 - SURE) & (other[pool] < 0)]] = 0
    share = np.clip(good[reviewed].mean(), 1e-3, 1 - 1e-3)
    return trained, float(np.log(share / (1 - share)))


def _sample(keys: DataFrame, rows: int) -> DataFrame:
    return keys.orderBy(F.xxhash64("key"), "key").limit(rows)


def _with_metadata(documents: DataFrame) -> DataFrame:
    """Add `_meta`: a feature for each metadata value, lengths by their power of two, and a constant."""
    length = F.floor(F.log2(F.greatest(F.col("n_chars"), F.lit(1)))).cast("string")
    values = [F.col("lang").cast("string"), F.col("source").cast("string"), length]
    features = [F.pmod(F.xxhash64(F.lit(i), F.coalesce(value, F.lit(""))), F.lit(META_BUCKETS - 1)).cast("int") for i, value in enumerate(values)]
    return documents.withColumn("_meta", F.array(*features, F.lit(META_BUCKETS - 1)))


def train(documents: DataFrame, labels: DataFrame) -> tuple[list[View], float]:
    """Fit both views from reviewed documents, labels (doc_id, quality), and a pool of others."""
    labels = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("key")).agg(F.max("quality").alias("quality"))
    others = documents.select(F.col("doc_id").alias("key")).where("key is not null").distinct().join(labels, "key", "left_anti")
    chosen = _sample(labels, LABELLED_ROWS).unionByName(_sample(others, POOL_ROWS).withColumn("quality", F.lit(-1)))
    features = F.arrow_udf(text_features, T.ArrayType(T.StructType([
        T.StructField("feature", T.IntegerType()), T.StructField("value", T.FloatType())]), False))
    sampled = _with_metadata(documents).join(F.broadcast(chosen), F.col("doc_id") == F.col("key"))
    table = sampled.select("key", F.col("quality").cast("int").alias("quality"), "_meta", features("text").alias("features")).toArrow()
    table = table.sort_by("key").combine_chunks()
    good = table["quality"].to_numpy().astype(float)
    if not {0.0, 1.0} <= set(good):
        known = good[good >= 0]
        share = np.clip(known.mean(), 1e-3, 1 - 1e-3) if len(known) else 0.5
        return [View(np.zeros(TEXT_SIZE)), View(np.zeros(META_BUCKETS))], -float(np.log(share / (1 - share)))
    pairs = table["features"].combine_chunks()
    values = pairs.flatten()
    text = Rows(values.field("feature").to_numpy(), values.field("value").to_numpy().astype(float), np.append(0, np.cumsum(pairs.value_lengths().to_numpy())))
    meta = table["_meta"].combine_chunks().flatten().to_numpy()
    return co_train([(text, TEXT_SIZE), (Rows(meta, np.ones(len(meta)), np.arange(0, len(meta) + 1, len(METADATA) + 1)), META_BUCKETS)], good)


def score(documents: DataFrame, views: list[View], prior: float) -> DataFrame:
    """Add `text_score`, `metadata_score` and their combination `quality_score`, each from 0 to 1.

    Columns that already have one of these names are replaced.
    """
    by_text, by_meta = views
    names = ("text_score", "metadata_score", "quality_score")

    def judge(texts: pa.Array, meta: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for _, _, data, offsets in text_blocks(texts):
            words = split_words(data, offsets, UNSPACED)
            bucket, text = buckets_of(words)
            total = np.bincount(text, by_text.weights[bucket], len(offsets) - 1)
            grams = np.maximum(np.bincount(text, minlength=len(offsets) - 1), 1)
            scores.append(total / grams + text_statistics(data, offsets, words) @ by_text.weights[BUCKETS:])
        text_odds = by_text.odds(np.concatenate(scores))
        meta_odds = by_meta.odds(by_meta.weights[meta.flatten().to_numpy()].reshape(len(texts), -1).sum(axis=1))
        columns = [text_odds, meta_odds, text_odds + meta_odds - prior]
        return pa.StructArray.from_arrays([pa.array(chance(column)) for column in columns], names)

    judged = F.arrow_udf(judge, T.StructType([T.StructField(name, T.DoubleType()) for name in names]))
    scored = _with_metadata(documents).withColumn("_scores", judged("text", "_meta"))
    return scored.withColumns({name: F.col("_scores")[name] for name in names}).drop("_scores", "_meta")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether it is more likely good than not."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", *METADATA)
    scored = score(documents, *train(documents, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"), "text_score", "metadata_score")
