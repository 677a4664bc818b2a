"""Structured Streaming forms of the incremental jobs.

Landed batches arrive as files in a folder partitioned by ``ingest_date``. Streams run with
``availableNow`` (process everything present, then stop) and keep their progress in a checkpoint
folder, so a restart resumes where the last committed micro-batch ended.

* ``stream_upsert`` merges micro-batches into a silver table inside ``foreachBatch``: each
  micro-batch writes only its own newest rows per key, in a folder named by its batch id, and
  reads fold those folders. The merge is idempotent and order-independent (newest version wins,
  earliest batch on ties, a fixed tie-break after that), so a replayed micro-batch or
  out-of-order files give the same table.
* ``stream_revenue`` keeps one running aggregate row per category in Spark's state store and
  publishes the small result table as a new state on each micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.windows import latest_per_key
from tidelake.plans import commerce as c
from tidelake.session import run_folder
from tidelake.sources.files import publish, read_if_present, read_published, read_table


def land_batches(df: DataFrame, landing: str, batch_col: str = "ingest_date") -> str:
    """Lay a table out as one folder per batch value, the way a nightly extract lands it."""
    df.hint("rebalance", batch_col).write.mode("errorifexists").partitionBy(batch_col).parquet(landing)
    return landing


def _order(version: str, batch_col: str, tiebreak: Sequence[str]) -> list:
    return [F.col(version).desc_nulls_last(), F.col(batch_col).asc()] + [F.col(x).desc_nulls_last() for x in tiebreak]


def read_state(spark: SparkSession, state_root: str, keys: Sequence[str], version: str, batch_col: str,
               tiebreak: Sequence[str]) -> DataFrame | None:
    """The merged table: per key, the newest row over every committed micro-batch's changes."""
    changes = read_if_present(spark, f"{state_root}/changes")
    if changes is None:  # nothing committed yet
        return None
    return latest_per_key(changes, keys, _order(version, batch_col, tiebreak)).drop("batch_id")


def stream_upsert(spark: SparkSession, landing: str, state_root: str, checkpoint: str, keys: Sequence[str],
                  version: str, batch_col: str, tiebreak: Sequence[str], files_per_trigger: int = 50) -> None:
    """Merge every landed file into ``state_root`` until the folder is drained, then stop.

    Each micro-batch keeps its newest row per key and writes them, and only them, under
    ``changes/batch_id=N``: its cost is the size of the batch, not of the table. A replayed
    micro-batch appends the same rows again, which the fold reads as one. Because the merge rule is
    associative and commutative (newest version first, then earliest batch, then a fixed
    tie-break), folding all change folders at read time gives the table that applying the
    batches in order would give.
    """
    schema = spark.read.parquet(landing).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    order = _order(version, batch_col, tiebreak)

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch.where(F.col(keys[0]).isNotNull()), keys, order)
        newest.write.mode("append").parquet(f"{state_root}/changes/batch_id={batch_id}")

    (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def orders_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed order batches into silver orders; the final table equals the batch merge."""
    wh = run_folder(spark, "stream-orders")
    landing = land_batches(read_table(spark, root, "shop_orders"), f"{wh}/landing/shop_orders")
    args = (["order_id"], "updated_at", "ingest_date", c.ORDER_TIEBREAK)
    stream_upsert(spark, landing, f"{wh}/silver/orders", f"{wh}/checkpoints/orders", *args)
    return read_state(spark, f"{wh}/silver/orders", *args).select(*c.ORDER_COLUMNS)


def stream_revenue(spark: SparkSession, landing: str, products: DataFrame, out: str, checkpoint: str,
                   files_per_trigger: int = 50) -> None:
    """Running revenue and line count per category, joined to a static product lookup."""
    schema = spark.read.parquet(landing).schema
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    lookup = products.where(F.col("category").isNotNull()).select("product_id", "category")
    totals = (lines.join(lookup, "product_id")
              .groupBy("category")
              .agg(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("item_price")).alias("revenue"),
                   F.count(F.lit(1)).alias("lines")))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out)

    (totals.writeStream.outputMode("complete").foreachBatch(write_totals)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def category_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    wh = run_folder(spark, "stream-revenue")
    landing = land_batches(read_table(spark, root, "order_lines"), f"{wh}/landing/order_lines")
    products = c.silver_products(read_table(spark, root, "shop_products"))
    stream_revenue(spark, landing, products, f"{wh}/gold/category_revenue", f"{wh}/checkpoints/revenue")
    return read_published(spark, f"{wh}/gold/category_revenue").select(
        "category", F.col("revenue").cast("decimal(38,2)"), "lines")
