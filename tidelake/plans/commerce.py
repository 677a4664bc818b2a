"""Commerce warehouse: silver refreshes and merges, the gold star, and business reports.

Sources are an order database landed nightly as raw Parquet batches (``ingest_date`` per row)
plus two CSV exports. Silver keeps one current row per business key; gold is a four-table star
(customers, products, calendar, sales fact). Every report is a function of DataFrames, and each
``*_query(spark, root)`` function runs it over the tables under ``root``.

Where a rule says "any one row" of several, we pick one with a full, stated order, so reruns and
tests see the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.measures import delivery_fee, half_up_mean, loyalty_points, member_price, taxed_price
from tidelake.functions.text import month_label, title_words, trim_ws
from tidelake.operators.aggregates import numeric_profile
from tidelake.operators.incremental import high_watermark, rows_after
from tidelake.operators.merges import newest_per_key, upsert_changed
from tidelake.operators.windows import (equal_tiles, latest_per_key, period_change, running_total,
                                        top_k, top_n_with_ties)
from tidelake.sources.files import read_table

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "order_amount", "created_at", "updated_at"]
PAYMENT_COLUMNS = ["payment_id", "order_id", "amount", "method", "paid_at", "updated_at"]
ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "item_price", "created_at"]

# Of rows that tie, the one with the greatest of these values counts, so every run picks the same row.
ORDER_TIEBREAK = ["status", "order_amount", "customer_id", "order_date", "created_at"]
PAYMENT_TIEBREAK = ["amount", "method", "paid_at", "order_id"]
ITEM_TIEBREAK = ["order_id", "product_id", "quantity", "item_price"]

DELIVERED = "Delivered"


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


# ---------------------------------------------------------------- silver


def silver_customers(raw: DataFrame) -> DataFrame:
    """One row per non-NULL customer_id (newest updated_at first); city trimmed and title-cased."""
    rows = raw.where(F.col("customer_id").isNotNull())
    one = latest_per_key(rows, ["customer_id"], [F.col("updated_at").desc_nulls_last()]
                         + _asc(["customer_name", "email", "city", "signup_date"]))
    return one.withColumn("city", title_words("city")).select(*raw.columns)


def silver_products(raw: DataFrame) -> DataFrame:
    """One row per non-NULL product_id; name trimmed; category trimmed and title-cased.

    The latest updated_at counts; among ties the greatest tidy category."""
    rows = raw.where(F.col("product_id").isNotNull())
    one = latest_per_key(rows, ["product_id"], [F.col("updated_at").desc_nulls_last(), title_words("category").desc_nulls_last()]
                         + _asc(["product_name", "category", "unit_price"]))
    return (one.withColumn("product_name", trim_ws("product_name"))
            .withColumn("category", title_words("category")).select(*raw.columns))


def silver_supplier_prices(raw: DataFrame) -> DataFrame:
    """One supplier row per product: the latest effective_date."""
    rows = raw.where(F.col("product_id").isNotNull())
    return latest_per_key(rows, ["product_id"], [F.col("effective_date").desc_nulls_last()]
                          + _asc(["supplier_cost", "supplier_name", "product_name"])).select(*raw.columns)


def silver_marketing_spend(raw: DataFrame) -> DataFrame:
    """Marketing spend passes through unchanged, repeats and NULLs included."""
    return raw


def silver_orders(landed: DataFrame) -> DataFrame:
    """Every landed order batch merged oldest first; a row changes only for a strictly newer
    updated_at (see ``newest_per_key``)."""
    return newest_per_key(landed, ["order_id"], "updated_at", "ingest_date", ORDER_TIEBREAK) \
        .select(*ORDER_COLUMNS)


def silver_payments(landed: DataFrame) -> DataFrame:
    """Every landed payment batch merged oldest first; only strictly newer versions replace."""
    return newest_per_key(landed, ["payment_id"], "updated_at", "ingest_date", PAYMENT_TIEBREAK) \
        .select(*PAYMENT_COLUMNS)


def silver_order_items(landed: DataFrame) -> DataFrame:
    """Insert-only lines: each id's row from the earliest batch holding it (newest created_at
    within that batch); re-sent lines add nothing."""
    rows = landed.where(F.col("order_item_id").isNotNull())
    order = [F.col("ingest_date").asc(), F.col("created_at").desc_nulls_last()] + _asc(ITEM_TIEBREAK)
    return latest_per_key(rows, ["order_item_id"], order).select(*ITEM_COLUMNS)


# ---------------------------------------------------------------- gold


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension with the signup cohort (first day of the signup month)."""
    return customers.select("customer_id", "customer_name", "email", "city", "signup_date",
                            F.trunc("signup_date", "month").alias("signup_cohort"))


def dim_product(products: DataFrame, supplier_prices: DataFrame) -> DataFrame:
    """Product dimension with supplier cost and unit margin (NULL without a cost)."""
    costs = supplier_prices.select("product_id", "supplier_cost")
    return (products.join(costs, "product_id", "left")
            .select("product_id", "product_name", "category", "unit_price", "supplier_cost",
                    (F.col("unit_price").cast("double") - F.col("supplier_cost")).alias("unit_margin")))


def fact_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order line with a known order; gross revenue = quantity * item_price.
    Every status is kept."""
    o = orders.select("order_id", "customer_id", "order_date", "status")
    return (items.join(o, "order_id", "inner")
            .select("order_item_id", "order_id", "customer_id", "product_id", "order_date", "quantity",
                    "item_price",
                    (F.col("quantity").cast("decimal(10,0)") * F.col("item_price"))
                    .cast("decimal(21,2)").alias("gross_revenue"),
                    "status"))


def star_tests(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Four data tests of the star; failures counted as fact rows; NULL foreign keys pass.

    The fact is counted per id first, so a pass moves one row per id and task, however often an id occurs."""
    def rows_per(key: str) -> DataFrame:
        return fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    def failures(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    line = F.col("order_item_id")
    lines = rows_per("order_item_id").agg(failures(line.isNotNull() & (F.col("n") > 1)).alias("repeated"),
                                          failures(line.isNull()).alias("missing"))
    out = lines.selectExpr("stack(2, 'unique_order_item_id', repeated, 'not_null_order_item_id', missing) AS (test_name, failures)")
    for test, key, dimension in (("customer_in_dim_customer", "customer_id", customers), ("product_in_dim_product", "product_id", products)):
        orphans = rows_per(key).join(dimension.select(key), key, "left_anti").agg(failures(F.col(key).isNotNull()).alias("failures"))
        out = out.unionByName(orphans.withColumn("test_name", F.lit(test)))
    return out.select("test_name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


# ---------------------------------------------------------------- reports


def top_products_per_category(fact: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Products ranked within their category by delivered revenue; ties share a rank."""
    revenue = (fact.where(F.col("status") == DELIVERED)
               .groupBy("product_id").agg(F.sum("gross_revenue").alias("revenue")))
    named = revenue.join(products.select("product_id", "product_name", "category"), "product_id")
    ranked = top_n_with_ties(named, ["category"], "revenue", n)
    return ranked.select("category", "product_id", "product_name",
                         F.col("revenue").cast("decimal(38,2)"), F.col("rank").cast("int"))


def monthly_running_revenue(fact: DataFrame) -> DataFrame:
    """Delivered revenue per listed month, running total and percent change from the prior month."""
    monthly = (fact.where((F.col("status") == DELIVERED) & F.col("order_date").isNotNull())
               .groupBy(month_label("order_date").alias("month"))
               .agg(F.sum("gross_revenue").cast("decimal(38,2)").alias("revenue")))
    with_total = running_total(monthly, ["month"], "revenue", "running_revenue")
    return period_change(with_total, ["month"], "revenue", "pct_change").select(
        "month", "revenue", F.col("running_revenue").cast("decimal(38,2)"), "pct_change")


def customer_lifetime_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with delivered order count and spend (0 without); aggregated before the join."""
    per_customer = (orders.where(F.col("status") == DELIVERED).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("delivered_orders"),
                         F.sum("order_amount").alias("spend")))
    return (customers.select("customer_id", "customer_name").join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_name",
                    F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
                    F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(38,2)").alias("lifetime_spend")))


def customer_spend_quartiles(spend: DataFrame, tiles: int = 4) -> DataFrame:
    """Equal-count tiles of customers by spend, highest first; count, mean, min, max per tile."""
    tiled = equal_tiles(spend, [F.col("lifetime_spend").desc(), F.col("customer_id").asc()], tiles)
    return tiled.groupBy("tile").agg(
        F.count(F.lit(1)).alias("customers"),
        half_up_mean("lifetime_spend", 2).cast("decimal(38,2)").alias("avg_spend"),
        F.min("lifetime_spend").cast("decimal(38,2)").alias("min_spend"),
        F.max("lifetime_spend").cast("decimal(38,2)").alias("max_spend"))


def customers_without_orders(customers: DataFrame, landed_orders: DataFrame) -> DataFrame:
    """Customers whose id appears on no landed order row at all. Order customer ids are made
    distinct first (combined map-side), so the anti-join shuffles one row per buyer."""
    buyers = landed_orders.select("customer_id").distinct()
    return (customers.join(buyers, "customer_id", "left_anti")
            .select("customer_id", "customer_name", "signup_date"))


def yearly_orders_with_lifetime_value(orders: DataFrame, items: DataFrame, year: int = 2026) -> DataFrame:
    """Customers with orders in ``year``: that year's orders and all-time item value (NULL if none).

    Item value is summed per order before joining. Orders of every year are read, as each counts
    towards the all-time value.
    """
    order_value = items.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("item_price")).alias("value"))
    in_year = (F.col("order_date") >= F.lit(f"{year}-01-01").cast("date")) & \
              (F.col("order_date") < F.lit(f"{year + 1}-01-01").cast("date"))
    per_customer = (orders.select("order_id", "customer_id", in_year.alias("in_year"))
                    .join(order_value, "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count_if("in_year").alias("orders_in_year"),
                         F.sum("value").cast("decimal(38,2)").alias("lifetime_item_value")))
    return per_customer.where("orders_in_year > 0")


def top_orders(orders: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """The k largest delivered orders with the customer's name; top-k first, then the lookup."""
    delivered = orders.where((F.col("status") == DELIVERED) & F.col("order_amount").isNotNull())
    best = top_k(delivered.select("order_id", "order_date", "order_amount", "customer_id"),
                 [F.col("order_amount").desc(), F.col("order_id").asc()], k)
    return (best.join(customers.select("customer_id", "customer_name"), "customer_id", "left")
            .select(F.col("rank").cast("int"), "order_id", "order_date", "order_amount", "customer_id",
                    "customer_name"))


def order_pricing(orders: DataFrame, discount_pct: float = 10, tax_pct: float = 5,
                  free_above: float = 500, flat: float = 40) -> DataFrame:
    """Member price, taxed price, delivery fee and points, each from the original amount."""
    a = F.col("order_amount")
    return orders.where(a.isNotNull()).select(
        "order_id", "order_amount",
        member_price(a, discount_pct).cast("decimal(14,2)").alias("member_price"),
        taxed_price(a, tax_pct).cast("decimal(14,2)").alias("taxed_price"),
        delivery_fee(a, free_above, flat).cast("decimal(12,2)").alias("delivery_fee"),
        loyalty_points(a).alias("points"))


def approx_buyers_by_city(orders: DataFrame, customers: DataFrame, rsd: float = 0.01,
                          sketch: bool = False) -> DataFrame:
    """Orders and distinct buyers per customer city.

    Orders are first counted per customer (combined map-side), so the join to customers carries
    one row per buyer and the distinct count per city is exact at no extra cost. With
    ``sketch=True`` the orders join customers row by row and buyers come from a HyperLogLog++
    sketch (relative error ``rsd``), merged across tasks.
    """
    c = customers.select("customer_id", "city")
    if sketch:
        joined = orders.select("customer_id").join(c, "customer_id")
        return joined.groupBy("city").agg(F.count(F.lit(1)).alias("orders"),
                                          F.approx_count_distinct("customer_id", rsd).alias("buyers"))
    per_buyer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_buyer.join(c, "customer_id").groupBy("city")
            .agg(F.sum("_n").cast("bigint").alias("orders"), F.count(F.lit(1)).alias("buyers")))


def payments_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order status: orders, order amount, paid amount, paid orders and the difference.
    Payments of unknown orders form one row with a NULL status."""
    paid = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"),
                                            F.count(F.lit(1)).alias("payments"))
    o = orders.select("order_id", "status", "order_amount").withColumn("_order", F.lit(True))
    joined = o.join(paid, "order_id", "full_outer")
    per_status = joined.groupBy(F.when(F.col("_order"), F.col("status")).alias("status")).agg(
        F.count_if(F.col("_order")).alias("orders"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_amount"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,2)").alias("paid_amount"),
        F.count_if(F.col("_order") & F.col("payments").isNotNull()).alias("paid_orders"))
    return per_status.withColumn("difference",
                                 (F.col("order_amount") - F.col("paid_amount")).cast("decimal(38,2)"))


def order_status_upsert_changed(landed: DataFrame) -> DataFrame:
    """Apply the newest batch to silver orders built from all earlier batches: update status and
    amount only where one differs (NULL as '' or 0), insert new orders, tag each row's action."""
    last = landed.agg(F.max("ingest_date").alias("d")).first()["d"]  # one value
    target = silver_orders(landed.where(F.col("ingest_date") < F.lit(last)))
    batch = landed.where(F.col("ingest_date") == F.lit(last))
    source = newest_per_key(batch, ["order_id"], "updated_at", None, ORDER_TIEBREAK).select(*ORDER_COLUMNS)
    tracked = {"status": F.lit(""), "order_amount": F.lit(0).cast("decimal(12,2)")}
    return upsert_changed(target, source, ["order_id"], tracked, carry=["updated_at"])


def batch_inventory(batches: dict[str, DataFrame], date_col: str = "ingest_date") -> DataFrame:
    """Rows per table and batch date over the whole date span, with missing days flagged."""
    counts = None
    for name, df in batches.items():
        c = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    span = counts.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    grid = (span.select(F.explode(F.sequence("lo", "hi")).alias(date_col))
            .withColumn("table_name", F.explode(F.array(*[F.lit(n) for n in batches]))))
    return (grid.join(counts, ["table_name", date_col], "left")
            .select("table_name", date_col, F.coalesce("rows", F.lit(0)).alias("rows"))
            .withColumn("missing", F.col("rows") == 0))


# ---------------------------------------------------------------- queries over a source root


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Silver views of every commerce source, computed lazily from the landed tables."""
    return {
        "customers": silver_customers(_t(spark, root, "shop_customers")),
        "products": silver_products(_t(spark, root, "shop_products")),
        "supplier_prices": silver_supplier_prices(_t(spark, root, "supplier_prices")),
        "orders": silver_orders(_t(spark, root, "shop_orders")),
        "payments": silver_payments(_t(spark, root, "payments")),
        "items": silver_order_items(_t(spark, root, "order_lines")),
    }


def gold_fact_sales_query(spark: SparkSession, root: str) -> DataFrame:
    s = silver_tables(spark, root)
    return fact_sales(s["items"], s["orders"])


def gold_dim_customer_query(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer(silver_customers(_t(spark, root, "shop_customers")))


def gold_dim_product_query(spark: SparkSession, root: str) -> DataFrame:
    return dim_product(silver_products(_t(spark, root, "shop_products")),
                       silver_supplier_prices(_t(spark, root, "supplier_prices")))


def gold_star_tests_query(spark: SparkSession, root: str) -> DataFrame:
    s = silver_tables(spark, root)
    return star_tests(fact_sales(s["items"], s["orders"]), dim_customer(s["customers"]),
                      dim_product(s["products"], s["supplier_prices"]))


def top_products_per_category_query(spark: SparkSession, root: str) -> DataFrame:
    # The product dimension has exactly the silver product rows (its cost lookup is a left join
    # on a unique key), and only name and category are needed here, so silver products suffice.
    s = silver_tables(spark, root)
    return top_products_per_category(fact_sales(s["items"], s["orders"]), s["products"])


def monthly_running_revenue_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_running_revenue(gold_fact_sales_query(spark, root))


def customer_lifetime_spend_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime_spend(silver_customers(_t(spark, root, "shop_customers")),
                                   silver_orders(_t(spark, root, "shop_orders")))


def customer_spend_quartiles_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend_quartiles(customer_lifetime_spend_query(spark, root))


def customers_without_orders_query(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_orders(silver_customers(_t(spark, root, "shop_customers")),
                                    _t(spark, root, "shop_orders"))


def yearly_orders_with_lifetime_value_query(spark: SparkSession, root: str) -> DataFrame:
    return yearly_orders_with_lifetime_value(silver_orders(_t(spark, root, "shop_orders")),
                                             silver_order_items(_t(spark, root, "order_lines")))


def top_orders_query(spark: SparkSession, root: str) -> DataFrame:
    return top_orders(silver_orders(_t(spark, root, "shop_orders")),
                      silver_customers(_t(spark, root, "shop_customers")))


def order_pricing_query(spark: SparkSession, root: str) -> DataFrame:
    return order_pricing(silver_orders(_t(spark, root, "shop_orders")))


def approx_buyers_by_city_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_buyers_by_city(silver_orders(_t(spark, root, "shop_orders")),
                                 silver_customers(_t(spark, root, "shop_customers")))


def payments_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    return payments_reconciliation(silver_orders(_t(spark, root, "shop_orders")),
                                   silver_payments(_t(spark, root, "payments")))


def order_status_upsert_changed_query(spark: SparkSession, root: str) -> DataFrame:
    return order_status_upsert_changed(_t(spark, root, "shop_orders"))


def orders_high_watermark_query(spark: SparkSession, root: str) -> DataFrame:
    return high_watermark(_t(spark, root, "shop_orders"), "updated_at")


def orders_after_watermark_query(spark: SparkSession, root: str,
                                 watermark: str = "2026-06-15 00:00:00") -> DataFrame:
    return rows_after(_t(spark, root, "shop_orders"), "updated_at", watermark)


def batch_inventory_query(spark: SparkSession, root: str) -> DataFrame:
    return batch_inventory({n: _t(spark, root, n).select("ingest_date")
                            for n in ("shop_orders", "order_lines", "payments")})


def order_lines_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return numeric_profile(_t(spark, root, "order_lines"), ["quantity", "item_price"])


def commerce_calendar_query(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension over the span of silver order dates, one row per day, ends included."""
    from tidelake.operators.dimensions import calendar_dimension

    span = silver_orders(_t(spark, root, "shop_orders")).agg(F.min("order_date"), F.max("order_date")).first()
    return calendar_dimension(spark, str(span[0]), str(span[1]))
