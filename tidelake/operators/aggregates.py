"""Small generic aggregates: extents, value frequencies and per-file profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_extent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Global row count plus minimum and maximum of each column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each exact value, NULL included as a value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def file_profile(df: DataFrame, key: str, file_col: str = "source_file") -> DataFrame:
    """Rows and distinct non-NULL keys per source file."""
    return df.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_keys"))


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of each column, as doubles, in one pass."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns]))
    return wide.select(stacked.alias("s")).select("s.*")
