"""Hotel bookings: filters, enrichment, revenue aggregates, rankings, upserts and the revenue job.

Inputs are a bookings table (booking_id, customer_id, hotel_id, booking_date, amount decimal,
status completed/pending/cancelled) and a hotels table (hotel_id, hotel_name, city, category,
star_rating). A booking's city is its hotel's city. Hotels are a small dimension: adaptive
execution broadcasts it after measuring it, and ``enrich_broadcast`` forces that only under a
checked row bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.measures import half_up_mean
from tidelake.operators.edits import create_table, delete_rows, fill_column, update_rows
from tidelake.operators.merges import merge_report, upsert
from tidelake.operators.quality import reconcile
from tidelake.operators.windows import top_k, top_n_exact
from tidelake.sources.files import add_lineage, replace_table

COMPLETED = "completed"


def completed(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("status") == COMPLETED)


def with_hotel(bookings: DataFrame, hotels: DataFrame, columns: Sequence[str]) -> DataFrame:
    return bookings.join(hotels.select("hotel_id", *columns), "hotel_id", "inner")


def high_value_bookings(bookings: DataFrame, hotels: DataFrame, above: str = "300000.00",
                        cities: Sequence[str] = ("NATION_1", "NATION_2", "NATION_3")) -> DataFrame:
    """Completed bookings strictly above an amount, in a list of cities (exact match)."""
    rows = completed(bookings).where(F.col("amount") > F.lit(above).cast("decimal(18,2)"))
    return (with_hotel(rows, hotels.where(F.col("city").isin(*cities)), ["city"])
            .select("booking_id", "customer_id", "hotel_id", "city", "booking_date", "amount"))


def city_revenue_summary(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    return (with_hotel(completed(bookings), hotels, ["city"]).groupBy("city").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
        half_up_mean("amount", 2).cast("decimal(22,2)").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.countDistinct("customer_id").alias("customers")))


def revenue_by_category(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    return (with_hotel(completed(bookings), hotels, ["category"]).groupBy("category").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.round(F.sum("amount"), 2).cast("decimal(28,2)").alias("revenue"),
        half_up_mean("amount", 2).cast("decimal(22,2)").alias("avg_amount")))


def top_hotels_per_city(bookings: DataFrame, hotels: DataFrame, n: int = 3) -> DataFrame:
    """At most n hotels per city by completed revenue; ties broken by hotel id. Revenue is summed
    per hotel first, so the window only sees one row per hotel."""
    per_hotel = completed(bookings).groupBy("hotel_id").agg(
        F.round(F.sum("amount"), 2).cast("decimal(28,2)").alias("revenue"))
    named = with_hotel(per_hotel, hotels, ["hotel_name", "city"])
    ranked = top_n_exact(named, ["city"], [F.col("revenue").desc(), F.col("hotel_id").asc()], n)
    return ranked.select("city", "hotel_id", "hotel_name", "revenue", F.col("position").cast("int"))


def top_rated_categories(bookings: DataFrame, hotels: DataFrame, min_stars: float = 4.0, k: int = 5) -> DataFrame:
    """Top categories by completed revenue among hotels at or above a rating (filter before join)."""
    rated = hotels.where(F.col("star_rating") >= F.lit(min_stars))
    per = with_hotel(completed(bookings), rated, ["category"]).groupBy("category").agg(
        F.sum("amount").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("bookings"))
    best = top_k(per, [F.col("revenue").desc(), F.col("category").asc()], k, "position")
    return best.select(F.col("position").cast("int"), "category", "revenue", "bookings")


def upsert_bookings(target: DataFrame, source: DataFrame, warehouse: str, version: int = 2) -> DataFrame:
    """Matches replaced whole, new keys inserted; the next state is written as a new version
    folder beside the old one, which stays readable."""
    old = f"{warehouse}/bookings/version={version - 1}"
    target.write.mode("ignore").parquet(old)
    nxt = upsert(target.sparkSession.read.parquet(old), source, ["booking_id"])
    return replace_table(nxt, f"{warehouse}/bookings/version={version}")


def bookings_merge_report(target: DataFrame, source: DataFrame) -> DataFrame:
    return merge_report(target, source, ["booking_id"], ["amount", "status"])


def bookings_revenue_job(raw_bookings: DataFrame, hotels: DataFrame, warehouse: str, run_ts: str,
                         source_file: str) -> DataFrame:
    """Land raw bookings with lineage, write completed bookings enriched with their hotel, write
    revenue per hotel city, and fail if city revenues do not add up to the enriched total."""
    raw = replace_table(add_lineage(raw_bookings, run_ts, source_file), f"{warehouse}/bronze/bookings")
    enriched = replace_table(with_hotel(completed(raw), hotels, ["hotel_name", "city", "category"]),
                             f"{warehouse}/silver/bookings_enriched")
    by_city = replace_table(enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("amount").cast("decimal(28,2)").alias("revenue")),
        f"{warehouse}/gold/city_revenue")
    check = {r["side"]: r for r in reconcile({"enriched": enriched, "by_city": by_city.withColumnRenamed(
        "revenue", "amount")}, "amount").collect()}  # two rows
    if check["enriched"]["amount"] != check["by_city"]["amount"]:
        raise RuntimeError("city revenue does not reconcile with enriched completed bookings")
    return by_city


def correct_bookings(bookings: DataFrame, hotels: DataFrame, table_root: str) -> DataFrame:
    """Correct the stored booking table: complete pending bookings, delete cancelled ones, add each hotel's city.

    The table is stored first if it is missing. Each step is a version of it, and its log counts the
    rows that each step touched. Bookings whose hotel is unknown or has no city stay, without one.
    """
    spark = bookings.sparkSession
    create_table(bookings, table_root)
    update_rows(spark, table_root, F.col("status") == "pending", {"status": F.lit(COMPLETED)})
    delete_rows(spark, table_root, F.col("status") == "cancelled")
    cities = hotels.select("hotel_id", F.col("city").alias("hotel_city"))
    return fill_column(spark, table_root, cities, ["hotel_id"], "hotel_city")


def bookings_without_city(bookings: DataFrame) -> DataFrame:
    """Bookings that no hotel gave a city, per hotel."""
    return bookings.where("hotel_city IS NULL").groupBy("hotel_id").agg(F.count("*").alias("bookings"))
