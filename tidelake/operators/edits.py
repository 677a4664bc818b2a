"""Changes of a stored table in place: rows updated or deleted, columns added and filled.

Every change writes the table's next state to a folder of its own and leaves the earlier ones as
they were, each with its own columns, so any version can be read back. The log has one row per
version: version, operation, rows it touched, rows left, path. What a change touches is counted
while it is written, and a change that touches nothing makes no version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.merges import backfill_column, delete_where, update_where
from tidelake.sources.files import publish_state, read_if_present, read_published, write_state

_LOG = "version int, operation string, rows_touched long, rows_left long, path string"


def edit_log(spark: SparkSession, root: str) -> DataFrame:
    return read_if_present(spark, f"{root}/_edits") or spark.createDataFrame([], _LOG)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The table as one of its versions left it."""
    row = edit_log(spark, root).where(F.col("version") == version).first()  # one row per version
    if row is None:
        raise ValueError(f"{root} has no version {version}")
    return spark.read.parquet(row["path"])


def _commit(spark: SparkSession, root: str, operation: str, path: str, touched: int, left: int) -> DataFrame:
    version = (edit_log(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    row = spark.createDataFrame([(version, operation, touched, left, path)], _LOG)
    row.coalesce(1).write.mode("append").parquet(f"{root}/_edits")
    publish_state(spark, root, path)
    return spark.read.parquet(path)


def create_table(rows: DataFrame, root: str) -> DataFrame:
    """Store the first version of a table; one that exists is left as it is."""
    spark = rows.sparkSession
    stored = read_published(spark, root)
    if stored is not None:
        return stored
    path = write_state(rows, root)
    count = spark.read.parquet(path).count()
    return _commit(spark, root, "create", path, count, count)


def _edit(spark: SparkSession, root: str, operation: str, changed: DataFrame, touched: Column, deletes: bool = False) -> DataFrame:
    """Write the changed rows, counting those that ``touched`` names, and commit them if there are any."""
    current = read_published(spark, root)
    seen = Observation()
    rows = changed.withColumn("_touched", F.coalesce(touched, F.lit(False)))
    rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("_touched").alias("touched"))
    if deletes:
        rows = delete_where(rows, F.col("_touched"))
    rows = rows.drop("_touched", "_before")
    path = write_state(rows, root)
    count, hits = seen.get["rows"], seen.get["touched"]
    if not hits and rows.columns == current.columns:
        return current
    return _commit(spark, root, operation, path, hits, count - hits if deletes else count)


def update_rows(spark: SparkSession, root: str, condition: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns where the condition is TRUE; a row for which it is NULL stays as it is."""
    rows = read_published(spark, root).withColumn("_before", condition)
    return _edit(spark, root, "update", update_where(rows, F.col("_before"), values), F.col("_before"))


def delete_rows(spark: SparkSession, root: str, condition: Column) -> DataFrame:
    """Delete the rows for which the condition is TRUE; a row for which it is NULL stays."""
    return _edit(spark, root, "delete", read_published(spark, root), condition, deletes=True)


def fill_column(spark: SparkSession, root: str, lookup: DataFrame, on: list[str], column: str) -> DataFrame:
    """Add a column, if the table lacks it, and fill it from a lookup with one row per key; other rows keep their value."""
    rows = read_published(spark, root)
    kind = lookup.schema[column].dataType
    before = F.col(column) if column in rows.columns else F.lit(None).cast(kind)
    filled = backfill_column(rows.withColumn(column, before).withColumn("_before", before), lookup, on, column)
    return _edit(spark, root, f"fill {column}", filled, ~F.col(column).eqNullSafe(F.col("_before")))
