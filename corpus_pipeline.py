"""Turn a table of raw documents into token ids for language-model training.

Five stages, each over all documents that the one before it kept: reject low quality, keep one of
each class of near duplicates, cut out benchmark passages, replace personal data, and encode.
STAGES lists them as (name, function of (spark, docs, sf_dir)); `run` applies them in order and
writes what each returns under the shared work folder, so a failed stage does not repeat the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import bpe, decontamination, near_duplicates, personal_data, quality_rules
from tidelake.llm.stages import limit_batches, stored


def _with_length(documents: DataFrame) -> DataFrame:
    """The documents with n_chars counted again, if they have it."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep, compared with those that reviewers trust."""
    limit_batches(spark)
    trusted = quality_rules.trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(docs, trusted))
    word_ratios = quality_rules.word_log_ratios(docs, trusted)
    judged = quality_rules.judge(docs.select(F.struct("*").alias("doc")), ratios, text="doc.text", word_ratios=word_ratios)
    return judged.where("kept").select("doc.*")


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without benchmark passages."""
    return _with_length(decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return _with_length(personal_data.without_personal_data(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with its id, language and source."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_rank_file())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("benchmark decontamination", benchmark),
    ("personal data", personal),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
