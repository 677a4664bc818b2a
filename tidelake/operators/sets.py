"""Set operations and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out.distinct()


def multiset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of a not in b and of b not in a, counting duplicates, tagged by side."""
    return (a.exceptAll(b).withColumn("side", F.lit("only_left"))
            .unionByName(b.exceptAll(a).withColumn("side", F.lit("only_right"))))


def key_overlap(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present on both sides (a semi-join, so b's rows never multiply a's)."""
    return a.select(*keys).distinct().join(b.select(*keys), list(keys), "left_semi")


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key; use ``latest_per_key`` when the copies differ."""
    return df.dropDuplicates(list(keys))
