"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.session import run_folder

BATCH_ROWS = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write the rows under the shared work folder and read them back.

    Later steps then start from the files: they neither repeat the work nor depend on an executor.
    So the shuffle files of the write are of no further use, and Spark is told to drop them at once.
    """
    spark = frame.sparkSession
    path = run_folder(spark, label)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python at most BATCH_ROWS at a time from now on.

    Its own default suits short values. With whole documents, a batch and what is computed from it
    are held by the executor and by each Python worker, and memory that was needed once is kept.
    """
    rows = int(spark.conf.get(_BATCH_ROWS))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(_BATCH_ROWS, BATCH_ROWS)
