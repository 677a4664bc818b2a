"""Projections, filters and the quarantine split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stage(df: DataFrame, columns: Mapping[str, str] | Sequence[str] | None = None) -> DataFrame:
    """Select, rename or pass through columns (None keeps every column)."""
    if columns is None:
        return df
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def filter_period(df: DataFrame, col: str, start: str, end: str, dtype: str = "date") -> DataFrame:
    """Keep start <= col < end as a plain range, so the bounds reach the Parquet scan (a
    year() test would not be pushed down)."""
    c = F.col(col)
    return df.where((c >= F.lit(start).cast(dtype)) & (c < F.lit(end).cast(dtype)))


def filter_contains(df: DataFrame, col: str, text: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose column contains the text (for example, lines from one source file)."""
    c = F.lower(F.col(col)) if ignore_case else F.col(col)
    return df.where(c.contains(text.lower() if ignore_case else text))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def split_quarantine(df: DataFrame, bad: Column, reason: str,
                     reason_col: str = "quarantine_reason") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): a row is rejected only when ``bad`` is TRUE; NULL stays valid."""
    hit = F.coalesce(bad, F.lit(False))
    return df.where(~hit), df.where(hit).withColumn(reason_col, F.lit(reason))
