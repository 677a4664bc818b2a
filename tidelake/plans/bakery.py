"""Bakery orders: raw item lines (text) grouped into priced orders, then delivered.

Lines: order_id, line_no, customer, item_name, item_price (text, may be padded, have thousands
commas or be blank). Row order is explicit: the customer is the one on the lowest line_no.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.sources.http import Send, deliver_with_retry


def readable_price(c: str = "item_price"):
    """Commas removed and trimmed text as an exact decimal; blank or non-numeric is NULL."""
    return F.trim(F.regexp_replace(F.col(c), ",", "")).try_cast("decimal(28,2)")


def build_orders(lines: DataFrame, discount_pct: float = 10) -> DataFrame:
    """One row per order with lines: first-seen customer, readable items, total and discounted total.
    An order with no readable price keeps total 0."""
    price = readable_price()
    per = lines.groupBy("order_id").agg(
        F.min_by("customer", F.struct("line_no", "customer")).alias("customer"),
        F.count(price).alias("items"),
        F.coalesce(F.sum(price), F.lit(0)).cast("decimal(28,2)").alias("total"))
    disc = F.col("total") - F.col("total") * F.lit(discount_pct).cast("decimal(10,4)") / F.lit(100)
    return per.withColumn("discounted_total", F.round(disc, 2).cast("decimal(28,2)"))


def deliver_orders(orders: DataFrame, send: Send, attempts: int = 3, wait: float = 1.0) -> DataFrame:
    """Send each order's discounted total; one outcome row per order."""
    return deliver_with_retry(orders, "order_id", "discounted_total", send, attempts, wait)
