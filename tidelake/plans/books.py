"""Book sales and book search: genre metrics, chunk-independent revenue, search-page flattening.

Sales rows carry genre, price, quantity and rating. Search pages are JSON documents with
``numFound`` and a ``docs`` array of {title, author_name[], first_publish_year, ratings_average}.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DOC_SCHEMA = ("struct<numFound: bigint, docs: array<struct<title: string, author_name: array<string>, "
              "first_publish_year: int, ratings_average: double>>>")


def genre_weighted_rating(sales: DataFrame) -> DataFrame:
    """Per genre: revenue, quantity, revenue-weighted rating (0 at zero revenue) and a score."""
    rows = sales.where(F.col("genre").isNotNull())
    line = F.col("price") * F.col("quantity")
    per = rows.groupBy("genre").agg(F.sum(line).alias("revenue"), F.sum("quantity").alias("quantity"),
                                    F.sum(F.col("rating") * line).alias("_weighted"))
    wr = F.coalesce(F.try_divide("_weighted", F.nullif(F.col("revenue"), F.lit(0.0))), F.lit(0.0))
    score = F.lit(0.001) * F.col("revenue") + F.lit(100) * wr + F.lit(0.1) * F.col("quantity")
    return per.select("genre", F.round("revenue", 2).alias("revenue"), F.col("quantity").cast("bigint"),
                      F.round(wr, 4).alias("weighted_rating"), F.round(score, 2).alias("score"))


def genre_revenue_ranking(sales: DataFrame) -> DataFrame:
    """Revenue per genre, highest first. Sums are partial per task and merged, so the result does
    not depend on how the input is split; the ranking runs on one row per genre."""
    per = (sales.where(F.col("genre").isNotNull()).groupBy("genre")
           .agg(F.round(F.sum(F.col("price") * F.col("quantity")), 2).alias("revenue")))
    pos = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("genre").asc()))
    return per.select(pos.cast("int").alias("position"), "genre", "revenue")


def flatten_search_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """One row per ``docs`` element; authors joined with ', '; defaults for a missing title or
    author (also for an empty author list); year and rating stay nullable."""
    parsed = pages.withColumn("_doc", F.from_json(F.col(body), DOC_SCHEMA))
    keep = [c for c in pages.columns if c != body]
    docs = parsed.select(*keep, F.explode("_doc.docs").alias("d"))
    authors = F.array_join("d.author_name", ", ")
    return docs.select(
        *keep,
        F.coalesce(F.col("d.title"), F.lit("Unknown title")).alias("title"),
        F.when(F.coalesce(F.size("d.author_name"), F.lit(0)) > 0, authors).otherwise(F.lit("Unknown author"))
        .alias("author"),
        F.col("d.first_publish_year").alias("first_publish_year"),
        F.col("d.ratings_average").alias("rating"))
