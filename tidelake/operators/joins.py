"""Equi-joins for enrichment, anti-joins and matched/unmatched splits.

The join strategy is left to Catalyst and adaptive execution, which broadcasts a side only when
its measured size in bytes is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _project(dim: DataFrame, on: Sequence[str], columns: Mapping[str, str] | Sequence[str] | None) -> DataFrame:
    if columns is None:
        return dim
    if isinstance(columns, Mapping):
        return dim.select(*on, *[F.col(src).alias(dst) for src, dst in columns.items()])
    return dim.select(*on, *columns)


def enrich_inner(fact: DataFrame, dim: DataFrame, on: Sequence[str],
                 columns: Mapping[str, str] | Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join; ``columns`` picks and renames dimension columns to avoid clashes."""
    return fact.join(_project(dim, on, columns), list(on), "inner")


def enrich_left(fact: DataFrame, dim: DataFrame, on: Sequence[str],
                columns: Mapping[str, str] | Sequence[str] | None = None) -> DataFrame:
    """Left equi-join keeping unmatched facts."""
    return fact.join(_project(dim, on, columns), list(on), "left")


def enrich_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str], Mapping[str, str]]]) -> DataFrame:
    """Join several dimensions to a fact; each (dim, keys, renames) keeps clashing attributes
    apart, for example booking city, hotel city and customer city."""
    out = fact
    for dim, on, columns in dims:
        out = enrich_inner(out, dim, on, columns)
    return out


def enrich_broadcast(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with a small dimension, without moving the fact.

    No hint is given: Spark broadcasts the dimension while its measured size allows, and turns to a
    shuffle join when it has grown beyond that.
    """
    return fact.join(dim, list(on), "inner")


def without_match(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows with no right row on the keys; a NULL key never matches, so it is kept."""
    return left.join(right.select(*on).distinct(), list(on), "left_anti")


def split_matched(df: DataFrame, ref: DataFrame, on: Sequence[str], columns: Sequence[str],
                  reason: str, reason_col: str = "unmatched_reason") -> tuple[DataFrame, DataFrame]:
    """(rows enriched from ref, rows without a ref row plus a reason column).

    ``ref`` must be unique on ``on``; one left join with a marker feeds both outputs.
    """
    marked = ref.select(*on, *columns).withColumn("_matched", F.lit(True))
    joined = df.join(marked, list(on), "left")
    matched = joined.where(F.col("_matched")).select(*df.columns, *[c for c in columns if c not in df.columns])
    unmatched = (joined.where(F.col("_matched").isNull()).select(*df.columns)
                 .withColumn(reason_col, F.lit(reason)))
    return matched, unmatched


def flatten_snowflake(leaf: DataFrame, parents: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Rejoin a snowflaked dimension: each (parent, leaf-side key, parent key) by inner join."""
    out = leaf
    for parent, fk, pk in parents:
        out = out.join(parent, out[fk] == parent[pk], "inner")
    return out
