"""Ranking, running totals, tiles and latest-row selection.

Every window here is partitioned by a group key, or runs on a small aggregate. A window over a
whole fact table without ``partitionBy`` would pull every row into one task, so global positions
(tiles, surrogate keys) come from ``global_positions``: a range-partitioned sort, per-partition
counts and offsets, with no single-task step over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.measures import half_up_quotient
from tidelake.session import shared_root

OrderSpec = Sequence[Column | str]


def _cols(spec: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def top_n_with_ties(df: DataFrame, by: Sequence[str], measure: str, n: int = 3,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly greater measure in the group) is at most n."""
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def top_n_exact(df: DataFrame, by: Sequence[str], order: OrderSpec, n: int = 3,
                position_col: str = "position") -> DataFrame:
    """At most n rows per group in a full order (include a unique tie-break in ``order``)."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= n)


def top_k(df: DataFrame, order: OrderSpec, k: int, position_col: str = "rank") -> DataFrame:
    """The first k rows of a full order with positions 1..k (a top-k report).

    ``limit`` after ``orderBy`` plans as TakeOrderedAndProject: each task keeps its best k,
    so only k rows per task reach the final merge.
    """
    best = df.orderBy(*_cols(order)).limit(k)
    return best.withColumn(position_col, F.row_number().over(Window.orderBy(*_cols(order))))


def running_total(df: DataFrame, order: OrderSpec, measure: str, out: str) -> DataFrame:
    """Cumulative sum in order. Meant for small per-period aggregates (one row per month)."""
    w = Window.orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(measure).over(w))


def period_change(df: DataFrame, order: OrderSpec, measure: str, out: str, scale: int = 2) -> DataFrame:
    """Percent change from the previous row, half-up to ``scale`` places; NULL if missing or 0."""
    prev = F.lag(measure).over(Window.orderBy(*_cols(order)))
    return df.withColumn(out, half_up_quotient((F.col(measure) - prev) * 100, prev, scale).cast("double"))


def share_of_total(df: DataFrame, count_col: str, out: str, scale: int = 1) -> DataFrame:
    """Each row's share of the column total in percent, on an already aggregated frame."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, half_up_quotient(F.col(count_col) * 100, total, scale).cast("double"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """One row per key: the first in ``order`` (newest first). Planned as a window group limit,
    which already drops losing rows before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def global_positions(df: DataFrame, order: OrderSpec, out: str = "position") -> DataFrame:
    """1-based position of every row in a full order, computed without a single-task window.

    The frame is range-partitioned and sorted; each row gets its partition id and its index in
    the partition; partition sizes (one row per partition) give cumulative offsets, which join
    back by broadcast. The sorted frame is checkpointed so both uses see the same partitioning.
    """
    shared_root(df.sparkSession)
    ordered = (df.orderBy(*_cols(order))
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_pid", F.shiftright("_mid", 33))
               .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
               .drop("_mid")
               .checkpoint())
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, never by the data.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_offset")
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def equal_tiles(df: DataFrame, order: OrderSpec, n: int = 4, out: str = "tile") -> DataFrame:
    """Cut rows into n tiles of consecutive rows in order: each holds floor(N/n), and the first
    N mod n tiles one more (the NTILE rule), without a single-partition window."""
    positioned = global_positions(df, order, "_pos")
    total = positioned.count()  # a single number; the positioned frame is checkpointed
    q, r = divmod(total, n)
    big = r * (q + 1)
    pos = F.col("_pos")
    tile = F.when(pos <= big, F.floor((pos - 1) / F.lit(q + 1)) + 1)
    if q > 0:
        tile = tile.otherwise(F.lit(r) + F.floor((pos - big - 1) / F.lit(q)) + 1)
    return positioned.withColumn(out, tile.cast("int")).drop("_pos")
