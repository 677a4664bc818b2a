"""Data-quality checks and reconciliations. Each returns its findings as a DataFrame; the caller
decides whether a finding fails the run. Checks fold into single aggregate passes where they can."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys(df: DataFrame, keys: Sequence[str], file_col: str | None = None) -> DataFrame:
    """Keys seen more than once: rows, distinct files (when given) and excess rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if file_col:
        aggs.append(F.countDistinct(file_col).alias("files"))
    return (df.groupBy(*keys).agg(*aggs).where("rows > 1")
            .withColumn("excess", F.col("rows") - 1))


def null_counts(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows and NULLs per column from one aggregate pass; blank text is not NULL."""
    cols = list(columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                                  for i, c in enumerate(cols)]))
    return wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), stacked.alias("s")) \
        .select("table_name", "s.column_name", "rows", "s.nulls")


def accepted_values(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Values outside the list with their counts (NULL passes)."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str,
                count_nulls: bool = True) -> DataFrame:
    """Child rows whose non-NULL key has no parent; NULL keys counted apart."""
    keys = parent.select(F.col(parent_key).alias(key)).distinct().withColumn("_p", F.lit(True))
    flagged = child.select(key).join(keys, key, "left")
    out = flagged.agg(F.count(F.lit(1)).alias("child_rows"),
                      F.count_if(F.col(key).isNotNull() & F.col("_p").isNull()).alias("orphans"),
                      F.count_if(F.col(key).isNull()).alias("null_keys"))
    if not count_nulls:
        out = out.withColumn("null_keys", F.lit(0).cast("bigint"))
    return out.select(F.lit(name).alias("relationship"), "*")


def rule_violations(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Breaches per rule in one pass; a NULL rule result is not a breach."""
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    return wide.unpivot([], [name for name, _ in rules], "rule", "violations")


def scd2_violations(dim: DataFrame, keys: Sequence[str], current: str = "is_current") -> DataFrame:
    """Keys without exactly one current row, including keys with none."""
    return (dim.groupBy(*keys)
            .agg(F.count_if(F.col(current)).alias("current_rows"), F.count(F.lit(1)).alias("total_rows"))
            .where("current_rows <> 1"))


def reconcile(sides: Mapping[str, DataFrame], measure: str, scale: int = 2) -> DataFrame:
    """Row count and exact sum of ``measure`` per named side (0 when empty)."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows"),
                          F.coalesce(F.sum(measure), F.lit(0)).cast(f"decimal(38,{scale})").alias("amount"))
                   .select(F.lit(name).alias("side"), "rows", "amount")
                   for name, df in sides.items()])


def table_contract(tables: Mapping[str, DataFrame], expected: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per table: row count, column count, documented columns missing (case-insensitive)
    and present documented columns of another type. Schemas are metadata; counts are one job."""
    spark = next(iter(tables.values())).sparkSession
    meta = []
    for name, df in tables.items():
        actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        doc = {k.lower(): v for k, v in expected.get(name, {}).items()}
        missing = sum(1 for c in doc if c not in actual)
        mismatched = sum(1 for c, t in doc.items() if c in actual and actual[c] != t)
        meta.append((name, len(df.columns), missing, mismatched))
    meta_df = spark.createDataFrame(meta, "table_name string, columns int, missing_columns int, type_mismatches int")
    counts = _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                     for name, df in tables.items()])
    return (counts.join(meta_df, "table_name")
            .select("table_name", "rows", "columns", "missing_columns", "type_mismatches",
                    ((F.col("missing_columns") == 0) & (F.col("type_mismatches") == 0)).alias("schema_ok")))


def rerun_diff(before: DataFrame, after: DataFrame, keys: Sequence[str], step: str) -> DataFrame:
    """Keys before and after, added, removed, and changed (same key, some column differs)."""
    cols = [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, list(keys), "full_outer")
    both = F.col("_in_b").isNotNull() & F.col("_in_a").isNotNull()
    return j.agg(F.count_if(F.col("_in_b").isNotNull()).alias("ids_before"),
                 F.count_if(F.col("_in_a").isNotNull()).alias("ids_after"),
                 F.count_if(F.col("_in_b").isNull()).alias("ids_added"),
                 F.count_if(F.col("_in_a").isNull()).alias("ids_removed"),
                 F.count_if(both & ~F.col("_b").eqNullSafe(F.col("_a"))).alias("ids_changed")) \
        .select(F.lit(step).alias("step"), "*")

