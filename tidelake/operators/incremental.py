"""High-water marks and control-table driven extraction.

A mark is a batch high-water mark: the largest value of a column already loaded. Extraction lands
``mark < column <= run_start`` (a range filter that reaches the Parquet scan) into a folder for the
run, and the mark advances to the run start only after that table's write has succeeded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.sources.files import current_path, publish

FIRST_MARK = "1900-01-01 00:00:00"


def high_watermark(df: DataFrame, col: str) -> DataFrame:
    """Largest non-NULL value (NULL if none) and the row count, in one aggregate."""
    return df.agg(F.max(col).alias("high_watermark"), F.count(F.lit(1)).alias("rows"))


def rows_after(df: DataFrame, col: str, watermark: str | None) -> DataFrame:
    """Rows strictly newer than the mark; NULLs never pass. A NULL mark means all non-NULL rows."""
    if watermark is None:
        return df.where(F.col(col).isNotNull())
    return df.where(F.col(col) > F.lit(watermark).cast("timestamp_ntz"))


def window_rows(df: DataFrame, col: str, after: str, upto: str) -> DataFrame:
    """Rows with after < col <= upto."""
    c = F.col(col)
    return df.where((c > F.lit(after).cast("timestamp_ntz")) & (c <= F.lit(upto).cast("timestamp_ntz")))


def extract_by_control(spark: SparkSession, control: DataFrame, sources: Mapping[str, DataFrame],
                       run_start: str, bronze_root: str) -> tuple[DataFrame, dict[str, str]]:
    """Land every table the control table names.

    Returns one summary row per control row and the folder each table landed in. Full tables are
    published whole as a new state of ``<bronze>/<table>/full``. Incremental tables land their
    watermark window under ``<bronze>/<table>/run_date=<run date>/run_id=<id>``, so earlier
    batches, and earlier runs of the same day, are never touched. The control table is a
    handful of rows, so the loop over it runs on the driver; each table is one distributed write.
    """
    run_date = run_start[:10]
    run_id = uuid.uuid4().hex[:12]
    summary = []
    landed_at: dict[str, str] = {}
    for row in control.collect():  # control rows only: one per source table
        name, load_type = row["table_name"], row["load_type"]
        src = sources.get(name)
        prev = row["last_loaded_at"]
        if src is None:
            summary.append((name, load_type, 0, prev, prev))
            continue
        if load_type == "incremental":
            landed = window_rows(src, row["watermark_column"], str(prev), run_start)
            path = f"{bronze_root}/{name}/run_date={run_date}/run_id={run_id}"
            landed.write.mode("errorifexists").parquet(path)
            n = spark.read.parquet(path).count()
        else:
            out = publish(src, f"{bronze_root}/{name}/full")
            path = current_path(spark, f"{bronze_root}/{name}/full")
            n = out.count()
        landed_at[name] = path
        summary.append((name, load_type, n, prev, dt.datetime.fromisoformat(run_start)))
    out = spark.createDataFrame(
        summary, "table_name string, load_type string, rows_landed long, "
                 "previous_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz")
    return out, landed_at


def advance_watermark(control: DataFrame, loaded: DataFrame, run_start: str) -> DataFrame:
    """Set the mark of every successfully loaded table to the run start (not the data maximum)."""
    done = loaded.select("table_name").withColumn("_done", F.lit(True))
    return (control.join(done, "table_name", "left")
            .withColumn("last_loaded_at", F.when(F.col("_done"), F.lit(run_start).cast("timestamp_ntz"))
                        .otherwise(F.col("last_loaded_at")))
            .drop("_done").select(*control.columns))
