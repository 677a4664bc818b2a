"""Held-out accuracy of the co-trained classifier, and its defined edge cases."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidelake.llm import quality_classifier as quality


def test_held_out_accuracy(spark, small_root):
    """Four in five labels train; the rest judge."""
    root = small_root.replace("sf0.001", "sf0.01")
    documents, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    views, prior = quality.train(documents, labels.where("doc_id % 5 <> 0"))
    scored = quality.score(documents.withColumn("text_score", F.lit("old")), views, prior)
    assert scored.count() == documents.count()
    held = scored.join(labels.where("doc_id % 5 = 0"), "doc_id").select("quality", "quality_score").collect()
    right = np.mean([(row.quality_score >= 0.5) == (row.quality == 1) for row in held])
    assert len(held) > 50 and right >= 0.93


def test_sure_labels_teach_the_other_view():
    """Made-up rows whose views agree; the second view starts with few reviewed rows it can learn from."""
    draw = np.random.default_rng(1)
    truth = draw.integers(0, 2, 3000)
    def view(strength):
        noise = draw.random(3000) < strength
        return quality.Rows(np.where(noise, truth, draw.integers(0, 2, 3000)) + 2 * draw.integers(0, 50, 3000), np.ones(3000), np.arange(3001))
    views = [(view(1.0), 100), (view(0.9), 100)]
    good = np.where(np.arange(3000) < 600, truth, -1).astype(float)
    trained = {rounds: quality.co_train(views, good, rounds)[0][1] for rounds in (0, 3)}
    correct = {rounds: ((views[1][0].times(own.weights) * own.scale + own.shift > 0) == (truth == 1))[600:].mean() for rounds, own in trained.items()}
    assert correct[3] >= correct[0] and correct[3] > 0.9


def test_nulls_empty_tables_and_missing_labels(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0), (None, "some text", "en", None, 9)], schema)
    for rows, expected in (([], 0.5), ([(1, 1), (2, None), (None, 0)], 0.999)):
        views, prior = quality.train(documents, spark.createDataFrame(rows, "doc_id long, quality int"))
        scores = [row.quality_score for row in quality.score(documents, views, prior).collect()]
        assert np.allclose(scores, expected)
        assert quality.score(documents.limit(0), views, prior).count() == 0


def test_features_of_a_text():
    pairs = quality.text_features(pa.array(["a b a b", None])).to_pylist()
    assert abs(sum(pair["value"] for pair in pairs[0] if pair["feature"] < quality.BUCKETS) - 1) < 1e-6
    assert [pair["feature"] for pair in pairs[1]] == list(range(quality.BUCKETS, quality.TEXT_SIZE))
