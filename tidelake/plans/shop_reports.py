"""Shop reports across orders, deliveries and costs.

Each ``*_query(spark, root)`` reads the landed commerce tables under ``root``; the functions beside
them take DataFrames, so they also run over tables that a nightly run published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.measures import half_up_quotient
from tidelake.operators.windows import latest_per_key, top_n_exact
from tidelake.plans.commerce import gold_fact_sales_query, silver_order_items, silver_orders
from tidelake.sources.files import read_table


def order_milestones(landed: DataFrame) -> DataFrame:
    """When each order was placed and reached each later status, and the days to ship and deliver."""
    def reached(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("updated_at")))

    times = landed.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min("created_at").alias("placed_at"), reached("Shipped").alias("shipped_at"), reached("Delivered").alias("delivered_at"),
        reached("Cancelled").alias("cancelled_at"), reached("Returned").alias("returned_at"))

    def days(until: str) -> Column:
        seconds = F.timestamp_diff("SECOND", F.col("placed_at"), F.col(until))
        return half_up_quotient(seconds, F.lit(86400), 2).cast("decimal(10,2)")

    return times.withColumns({"days_to_ship": days("shipped_at"), "days_to_deliver": days("delivered_at")})


def purchase_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first delivered purchase and months since: customers who bought, orders and amount.

    Orders are summed per customer and month first, so no step holds a customer's single orders.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = orders.where("status = 'Delivered'").groupBy("customer_id", month.alias("_month")).agg(
        F.count("*").alias("_orders"), F.sum("order_amount").alias("_amount"))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    cells = monthly.withColumn("_first", first).groupBy("_first", (F.col("_month") - F.col("_first")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("_orders").alias("orders"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_amount"))
    # Everyone is active in the month of the first purchase; cells are few, one per pair of months.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_first"))
    label = F.concat_ws("-", F.lpad(F.floor(F.col("_first") / 12).cast("string"), 4, "0"), F.lpad((F.col("_first") % 12 + 1).cast("string"), 2, "0"))
    return cells.withColumn("cohort_customers", size).select(
        label.alias("cohort_month"), F.col("months_since").cast("int"), "cohort_customers", "active_customers",
        half_up_quotient(F.col("active_customers") * 100, F.col("cohort_customers"), 2).cast("decimal(5,2)").alias("retention_pct"),
        "orders", "order_amount")


def monthly_profit_and_loss(sales: DataFrame, supplier_prices: DataFrame, spend: DataFrame) -> DataFrame:
    """Per month: delivered revenue, the part without a known cost, cost of goods, margin, marketing and result."""
    costs = latest_per_key(supplier_prices, ["product_id"], [F.col("effective_date").desc(), F.col("supplier_cost").asc_nulls_last()])
    costs = costs.select("product_id", F.col("supplier_cost").cast("decimal(18,2)").alias("_cost"))
    sold = sales.where("status = 'Delivered'").groupBy("product_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.sum("gross_revenue").alias("_revenue"), F.sum("quantity").alias("_quantity"))
    zero = F.lit(0)
    goods = sold.join(costs, "product_id", "left").select(
        "month", F.col("_revenue").alias("revenue"), F.when(F.col("_cost").isNull(), F.col("_revenue")).alias("uncosted_revenue"),
        (F.col("_quantity") * F.col("_cost")).alias("cost_of_goods"), F.lit(None).cast("decimal(18,2)").alias("marketing_spend"))
    marketing = spend.select(F.date_format("spend_date", "yyyy-MM").alias("month"), F.col("spend_amount").cast("decimal(18,2)").alias("marketing_spend"))
    money = ("revenue", "uncosted_revenue", "cost_of_goods", "marketing_spend")
    totals = goods.unionByName(marketing, allowMissingColumns=True).groupBy("month").agg(
        *(F.coalesce(F.sum(name), zero).cast("decimal(38,2)").alias(name) for name in money))
    margin = F.col("revenue") - F.col("uncosted_revenue") - F.col("cost_of_goods")
    return totals.select(
        "month", "revenue", "uncosted_revenue", "cost_of_goods", margin.cast("decimal(38,2)").alias("gross_margin"),
        "marketing_spend", (margin - F.col("marketing_spend")).cast("decimal(38,2)").alias("result"))


def delivery_overlap(table: DataFrame, name: str) -> DataFrame:
    """Per landed batch of one table: rows re-sent from earlier batches, and new, changed and repeated ids."""
    key, values = table.columns[0], [column for column in table.columns if column != "ingest_date"]
    rows = table.groupBy(*values, "ingest_date").agg(F.count("*").alias("_n"))
    # Each distinct row, and each id, has one row per batch at most from here on.
    resent = F.col("ingest_date") > F.min("ingest_date").over(Window.partitionBy(*values))
    ids = rows.withColumn("_resent", resent).groupBy(F.col(key).alias("_id"), "ingest_date").agg(
        F.sum("_n").alias("_n"), F.sum(F.when(F.col("_resent"), F.col("_n")).otherwise(0)).alias("_resent"))
    new = F.col("ingest_date") == F.min("ingest_date").over(Window.partitionBy("_id"))
    known, all_resent = F.col("_id").isNotNull(), F.col("_resent") == F.col("_n")
    return ids.withColumn("_new", new).groupBy("ingest_date").agg(
        F.sum("_n").alias("rows"), F.sum("_resent").alias("resent_rows"), F.count("_id").alias("ids"),
        F.count_if(known & F.col("_new")).alias("new_ids"), F.count_if(known & ~F.col("_new") & ~all_resent).alias("changed_ids"),
        F.count_if(known & ~F.col("_new") & all_resent).alias("repeated_ids"),
    ).select(F.lit(name).alias("table_name"), "*")


def order_milestones_query(spark: SparkSession, root: str) -> DataFrame:
    return order_milestones(read_table(spark, root, "shop_orders"))


def purchase_cohort_retention_query(spark: SparkSession, root: str) -> DataFrame:
    return purchase_cohort_retention(silver_orders(read_table(spark, root, "shop_orders")))


def monthly_profit_and_loss_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_profit_and_loss(
        gold_fact_sales_query(spark, root), read_table(spark, root, "supplier_prices"), read_table(spark, root, "marketing_spend"))


def batch_delivery_overlap_query(spark: SparkSession, root: str) -> DataFrame:
    """The overlap of every landed batch of orders, lines and payments with the batches before it."""
    tables = [delivery_overlap(read_table(spark, root, name), name) for name in ("shop_orders", "order_lines", "payments")]
    return reduce(DataFrame.unionByName, tables)


def product_companions(items: DataFrame, top: int = 5, block: int = 500) -> DataFrame:
    """For each product, the products most often bought in the same order.

    Products of an order are paired in blocks of about ``block``, so even an order of very many
    products is spread over tasks, and pairs are counted before they are shuffled.
    """
    bought = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    blocks = bought.groupBy("order_id").agg((F.floor(F.count("*") / block) + 1).cast("int").alias("blocks")).where("blocks > 0")
    sized = bought.join(blocks, "order_id")
    companions = sized.select("order_id", F.col("product_id").alias("companion_id"), F.pmod(F.hash("product_id"), "blocks").alias("block"))
    pairs = (sized.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .join(companions, ["order_id", "block"]).where("product_id <> companion_id")
             .groupBy("product_id", "companion_id").agg(F.count("*").alias("orders_together")))
    best = top_n_exact(pairs, ["product_id"], [F.col("orders_together").desc(), F.col("companion_id").asc()], top)
    orders = bought.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    return best.join(orders, "product_id").select(
        "product_id", F.col("position").cast("int"), "companion_id", "orders_together", "product_orders")


def product_companions_query(spark: SparkSession, root: str) -> DataFrame:
    return product_companions(silver_order_items(read_table(spark, root, "order_lines")))
