"""Physical layout jobs: compaction, Z-order clustering and range partitioning.

Each rewrites a table into a new folder (which must not exist yet); rows are unchanged. These are ordinary Spark writes, so
a lost executor only re-runs its tasks, and the final commit of the output folder is atomic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact(df: DataFrame, dst: str, files: int | None = None) -> DataFrame:
    """Rewrite as evenly sized files: ``files`` of them, or as many as the data's size asks for.

    Without a number, adaptive execution merges and splits partitions to its advisory size.
    """
    even = df.repartition(files) if files else df.hint("rebalance")
    even.write.mode("errorifexists").parquet(dst)
    return df.sparkSession.read.parquet(dst)


def _bucket(col: Column, bounds: Sequence) -> Column:
    """Number of quantile bounds at or below the value: 0 .. len(bounds); NULL is bucket 0."""
    expr = F.lit(0)
    for b in bounds:
        expr = expr + F.when(col >= F.lit(b), 1).otherwise(0)
    return expr


def _interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Morton (Z-order) code: bit i of column j goes to position i * len(buckets) + j."""
    z = F.lit(0).cast("long")
    n = len(buckets)
    for i in range(bits):
        for j, b in enumerate(buckets):
            bit = F.shiftright(b.cast("long"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * n + j))
    return z


QUANTILE_ROWS = 20_000  # rows sampled for quantiles, which only decide the layout


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 6) -> Column:
    """A Z-order value over ``columns`` from the quantiles of a sample of rows.

    Each column is cut into 2**bits quantile buckets of whole values, text included, so skewed ranges
    and text with a long common beginning still spread over the whole curve.
    """
    levels = 2 ** bits
    rows = df.select(*columns).orderBy(F.rand(7)).limit(QUANTILE_ROWS).collect()
    buckets = []
    for c in columns:
        values = sorted(row[c] for row in rows if row[c] is not None)
        bounds = {values[len(values) * i // levels] for i in range(1, levels)} if values else set()
        buckets.append(_bucket(F.col(c), sorted(bounds)))
    return _interleave(buckets, bits)


def cluster_by(df: DataFrame, dst: str, columns: Sequence[str], files: int | None = None, bits: int = 6) -> DataFrame:
    """Rewrite clustered on the Z-order of ``columns``: each file covers a narrow range of every
    column, so Parquet min/max statistics let filters on any of them skip files. Without a number of
    files, the data's size decides."""
    keyed = df.withColumn("_z", zorder_key(df, columns, bits))
    ranged = keyed.repartitionByRange(files, "_z") if files else keyed.repartitionByRange("_z")
    ranged.sortWithinPartitions("_z", *columns).drop("_z").write.mode("errorifexists").parquet(dst)
    return df.sparkSession.read.parquet(dst)


def range_id(col: Column | str, bounds: Sequence[str], dtype: str = "date") -> Column:
    """Number of bounds at or below the value (a bound belongs to the range above); NULL is 0."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(0)
    for b in bounds:
        expr = expr + F.when(c >= F.lit(b).cast(dtype), 1).otherwise(0)
    return expr.cast("int")


def partition_by_range(df: DataFrame, col: str, bounds: Sequence[str], dst: str,
                       id_col: str = "range_id") -> DataFrame:
    """Write one folder per range of ``col``; returns the written table read back.

    Rows are first brought together by range, in partitions of even size, so a folder gets few files.
    """
    df.withColumn(id_col, range_id(col, bounds)).hint("rebalance", id_col).write.mode("errorifexists").partitionBy(id_col).parquet(dst)
    return df.sparkSession.read.parquet(dst)


def read_range(spark, dst: str, col: str, bounds: Sequence[str], lo: str, hi: str,
               id_col: str = "range_id") -> DataFrame:
    """Rows with lo <= col < hi, reading only the ranges that can hold them (partition pruning
    on the range id, plus the value filter pushed to the scan)."""
    first = sum(1 for b in bounds if b <= lo)
    last = sum(1 for b in bounds if b < hi)
    return (spark.read.parquet(dst)
            .where(F.col(id_col).between(first, last))
            .where((F.col(col) >= F.lit(lo).cast("date")) & (F.col(col) < F.lit(hi).cast("date"))))


def month_starts(first: str, count: int) -> list[str]:
    """``count`` consecutive first-of-month dates from ``first`` (yyyy-MM-01)."""
    y, m = int(first[:4]), int(first[5:7])
    out = []
    for _ in range(count):
        out.append(f"{y:04d}-{m:02d}-01")
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out
