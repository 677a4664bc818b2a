"""Versioned tables on plain Parquet: numbered versions, time travel and restore.

Layout under a table folder:

``changes``  the rows each version added or replaced, with ``version`` and ``_deleted`` (a key
             removed in that version); files are range-partitioned and sorted by version, so
             Parquet statistics let a read of version v skip files of later versions;
``log``      one row per version: version, operation, committed_at, a note and counts.

The rows of version v are, per key, the change with the greatest version <= v, unless it is a
deletion. Earlier versions stay readable unchanged: a new version only appends files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.operators.windows import latest_per_key


def _changes(root: str) -> str:
    return f"{root.rstrip('/')}/changes"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/log"


def write_changes(changes: DataFrame, root: str, keys: Sequence[str], append: bool = False) -> None:
    """Write change rows carrying ``version`` and ``_deleted``, clustered by version.

    The keys are part of the ranges, so one large version is written by many tasks; adaptive
    execution fits their number to the data.
    """
    (changes.repartitionByRange("version", *keys).sortWithinPartitions("version")
     .write.mode("append" if append else "errorifexists").parquet(_changes(root)))


def write_log(log: DataFrame, root: str) -> None:
    """Append log rows (version, operation, committed_at, note, counts); the log is small."""
    log.coalesce(1).write.mode("append").parquet(_log(root))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_log(root))


def latest_version(spark: SparkSession, root: str) -> int:
    """The newest version number (a single value)."""
    return read_log(spark, root).agg(F.max("version")).first()[0] or 0


def read_as_of(spark: SparkSession, root: str, keys: Sequence[str], version: int) -> DataFrame:
    """The full rows of ``version``: per key the newest change at or before it, deletions dropped."""
    changes = spark.read.parquet(_changes(root)).where(F.col("version") <= version)
    live = latest_per_key(changes, keys, [F.col("version").desc()])
    return live.where(~F.col("_deleted")).drop("version", "_deleted", "_added")


def build_history(batches: DataFrame, keys: Sequence[str], version_col: str, batch_col: str,
                  tiebreak: Sequence[str], columns: Sequence[str], root: str, committed_at: str,
                  operation: str = "MERGE") -> DataFrame:
    """Replay a backlog of batches as one version per distinct batch value, in one pass.

    Each batch's newest row per key is a candidate; it becomes a change of its version only when
    strictly newer than everything the key saw in earlier batches (the merge rule), so the changes
    written equal those of applying the batches one at a time. Returns the history report:
    version, batch, operation, row_count, rows_added, rows_changed, rows_removed.
    """
    spark = batches.sparkSession
    rows = batches.where(F.col(keys[0]).isNotNull())
    # One number per distinct batch value: bounded by the number of batches, not the data.
    versions = (rows.select(batch_col).distinct()
                .withColumn("version", F.row_number().over(Window.orderBy(batch_col)).cast("int")))
    per_batch = latest_per_key(rows, [*keys, batch_col], [F.col(version_col).desc_nulls_last()]
                               + [F.col(c).desc_nulls_last() for c in tiebreak])
    prior = Window.partitionBy(*keys).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    first = Window.partitionBy(*keys).orderBy(batch_col)
    flagged = (per_batch
               .withColumn("_prev_max", F.max(version_col).over(prior))
               .withColumn("_first", F.row_number().over(first) == 1)
               .where(F.col("_first") | (F.col(version_col) > F.col("_prev_max")))
               .join(F.broadcast(versions), batch_col))
    changes = flagged.select(*columns, "version", F.lit(False).alias("_deleted"),
                             F.col("_first").alias("_added"))
    write_changes(changes, root, keys)
    stats = (spark.read.parquet(_changes(root)).groupBy("version")
             .agg(F.count_if("_added").alias("rows_added"), F.count_if(~F.col("_added")).alias("rows_changed")))
    report = (versions.join(stats, "version", "left")
              .select("version", batch_col, F.lit(operation).alias("operation"),
                      F.coalesce("rows_added", F.lit(0)).alias("rows_added"),
                      F.coalesce("rows_changed", F.lit(0)).alias("rows_changed"),
                      F.lit(0).cast("bigint").alias("rows_removed"))
              .withColumn("row_count", F.sum("rows_added").over(
                  Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    log = report.select("version", F.lit(operation).alias("operation"),
                        F.lit(committed_at).cast("timestamp_ntz").alias("committed_at"),
                        F.col(batch_col).cast("string").alias("note"),
                        "row_count", "rows_added", "rows_changed", "rows_removed")
    write_log(log, root)
    return read_log(spark, root)


def restore(spark: SparkSession, root: str, keys: Sequence[str], version: int, committed_at: str) -> int:
    """Publish the rows of ``version`` as a new latest version stamped RESTORE; history is kept.

    Only differences are written: keys whose live row differs from the restored one get that row,
    and keys that did not exist then get a deletion marker.
    """
    latest = latest_version(spark, root)
    new = latest + 1
    old = read_as_of(spark, root, keys, version)
    cur = read_as_of(spark, root, keys, latest)
    cols = old.columns
    changed = old.exceptAll(cur)  # restored rows that differ from (or are absent in) the current
    removed = cur.join(old.select(*keys), list(keys), "left_anti")
    changes = (changed.withColumn("_deleted", F.lit(False))
               .unionByName(removed.select(*cols).withColumn("_deleted", F.lit(True)))
               .withColumn("_added", F.lit(False))
               .withColumn("version", F.lit(new)))
    write_changes(changes, root, keys, append=True)
    count = old.count()
    log = spark.createDataFrame(
        [(new, "RESTORE", committed_at, f"restored version {version}", count)],
        "version int, operation string, committed_at string, note string, row_count long",
    ).withColumn("committed_at", F.col("committed_at").cast("timestamp_ntz"))
    log = log.withColumns({"rows_added": F.lit(None).cast("bigint"), "rows_changed": F.lit(None).cast("bigint"),
                           "rows_removed": F.lit(None).cast("bigint")})
    write_log(log, root)
    return new
