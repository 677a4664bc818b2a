"""Dimensional modelling: calendars, surrogate keys, snowflaked dimensions and fact key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.text import date_key
from tidelake.operators.windows import global_positions
from tidelake.sources.files import read_if_present, stored_once

SMALL_DIMENSION = 100_000


def calendar_columns(d: Column) -> list[Column]:
    """Calendar attributes of a date column: key, parts, full English names, ISO week, weekend."""
    dow = F.dayofweek(d)  # 1 = Sunday .. 7 = Saturday
    return [date_key(d).alias("date_key"), d.alias("full_date"), F.year(d).alias("year"),
            F.quarter(d).alias("quarter"), F.month(d).alias("month"),
            F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
            F.date_format(d, "EEEE").alias("day_name"), F.weekofyear(d).alias("iso_week"),
            dow.isin(1, 7).alias("is_weekend")]


def calendar_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from start to end, both included, generated in parallel by ``range``."""
    days = spark.sql(f"SELECT datediff(DATE'{end}', DATE'{start}') AS n").first()["n"]
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(0, days + 1).select(*calendar_columns(d))


def observed_date_dimension(dates: Sequence[DataFrame]) -> DataFrame:
    """Calendar rows only for the distinct non-NULL dates found in the given one-column frames."""
    out = None
    for df in dates:
        one = df.select(F.col(df.columns[0]).cast("date").alias("d")).where("d IS NOT NULL").distinct()
        out = one if out is None else out.unionByName(one)
    return out.distinct().select(*calendar_columns(F.col("d")))


def assign_surrogate_keys(members: DataFrame, business_key: Sequence[str], key_col: str,
                          start_after: int = 0) -> DataFrame:
    """Integer surrogate keys from ``start_after + 1`` in business-key order, numbered in parallel."""
    positioned = global_positions(members, [F.col(c).asc_nulls_last() for c in business_key], "_pos")
    return positioned.withColumn(key_col, (F.col("_pos") + F.lit(start_after)).cast("int")).drop("_pos")


def load_dimension(source: DataFrame, business_key: Sequence[str], key_col: str,
                   existing: DataFrame | None = None) -> DataFrame:
    """Add unseen members of ``source`` to ``existing`` with new surrogate keys after its maximum."""
    members = source.dropDuplicates(list(business_key))
    if existing is None:
        return assign_surrogate_keys(members, business_key, key_col)
    new = members.join(existing.select(*business_key), list(business_key), "left_anti")
    top = existing.agg(F.max(key_col)).first()[0] or 0  # a single value
    return existing.unionByName(assign_surrogate_keys(new, business_key, key_col, top), allowMissingColumns=True)


def append_unseen(rows: DataFrame, business_key: Sequence[str], path: str, key_col: str | None = None) -> DataFrame:
    """Append the members of ``rows`` that a stored dimension lacks, and return the dimension.

    Stored rows are never rewritten, so their surrogate keys (``key_col``) stay for good and a load
    costs what it adds. New members are numbered on from the largest stored key, in business-key
    order. Members with a NULL in their business key are left out. Loading the same rows again, also
    after a load that failed half-way, adds nothing; two loads must not run at the same time.
    """
    spark = rows.sparkSession
    stored = read_if_present(spark, path)
    new = rows.dropna(subset=list(business_key)).dropDuplicates(list(business_key))
    if stored is not None:
        new = new.join(stored.select(*business_key), list(business_key), "left_anti")
    if key_col is not None:
        new = stored_once(new, "new-members")
        count = new.count()
        if stored is not None and not count:
            return stored
        top = 0 if stored is None else stored.agg(F.max(key_col)).first()[0] or 0  # a single value
        if count <= SMALL_DIMENSION:  # one task numbers them sooner than a parallel sort
            new = new.withColumn(key_col, F.row_number().over(Window.orderBy(*business_key)) + F.lit(top))
        else:
            new = assign_surrogate_keys(new, business_key, key_col, top)
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)
