"""Commerce jobs that write: silver refreshes, the control-table extract, the nightly run,
version history, layouts and the run audit.

Each job writes under a warehouse folder given by the caller (``*_query`` functions take a fresh
folder under the cluster's shared work folder) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.text import conform_types, unconverted_counts
from tidelake.operators.dimensions import calendar_dimension
from tidelake.operators.incremental import FIRST_MARK, advance_watermark, extract_by_control, window_rows
from tidelake.operators.layout import compact, month_starts, partition_by_range
from tidelake.operators.merges import upsert_newer
from tidelake.operators.quality import duplicate_keys, null_counts, table_contract
from tidelake.operators.snapshots import build_history, latest_version, read_as_of, restore
from tidelake.operators.windows import equal_tiles, latest_per_key
from tidelake.plans import commerce as c
from tidelake.session import run_folder
from tidelake.sources.files import (publish, publish_buckets, publish_state, read_buckets, read_csv_strings,
                                    read_published, read_table, replace_table, write_state)

RUN_START = "2026-07-01 02:00:00"
INCREMENTAL = {"shop_orders": "orders", "payments": "payments", "order_lines": "items"}
FULL = {"shop_customers": "customers", "shop_products": "products"}
# Each incremental silver table: key, version column (none: insert-only) and the newest row per key of a batch.
MERGES = {"orders": ("order_id", "updated_at", c.silver_orders), "payments": ("payment_id", "updated_at", c.silver_payments),
          "items": ("order_item_id", None, c.silver_order_items)}
LEAST_BUCKETS, BUCKET_ROWS = 8, 1_000_000  # silver tables have a bucket for so many rows
# Months laid out by order date: 13 month starts make 14 ranges.
ORDER_MONTH_BOUNDS = month_starts("2025-07-01", 13)

# Documented schemas of the raw tables (timestamps without time zone; rental columns text).
RAW_SCHEMAS: dict[str, dict[str, str]] = {
    "shop_customers": {"customer_id": "bigint", "customer_name": "string", "email": "string", "city": "string",
                       "signup_date": "date", "updated_at": "timestamp_ntz"},
    "shop_products": {"product_id": "bigint", "product_name": "string", "category": "string",
                      "unit_price": "decimal(10,2)", "updated_at": "timestamp_ntz"},
    "shop_orders": {"order_id": "bigint", "customer_id": "bigint", "order_date": "date", "status": "string",
                    "order_amount": "decimal(12,2)", "created_at": "timestamp_ntz", "updated_at": "timestamp_ntz",
                    "ingest_date": "date"},
    "order_lines": {"order_item_id": "bigint", "order_id": "bigint", "product_id": "bigint", "quantity": "int",
                    "item_price": "decimal(10,2)", "created_at": "timestamp_ntz", "ingest_date": "date"},
    "payments": {"payment_id": "bigint", "order_id": "bigint", "amount": "decimal(12,2)", "method": "string",
                 "paid_at": "timestamp_ntz", "updated_at": "timestamp_ntz", "ingest_date": "date"},
    "supplier_prices": {"product_id": "bigint", "product_name": "string", "supplier_name": "string",
                        "supplier_cost": "double", "effective_date": "date"},
    "marketing_spend": {"spend_date": "date", "channel": "string", "campaign": "string", "spend_amount": "double",
                        "clicks": "int"},
    "load_control": {"table_name": "string", "source_schema": "string", "load_type": "string",
                     "watermark_column": "string", "last_loaded_at": "timestamp_ntz"},
    "rental_log": {c_: "string" for c_ in ["rental_id", "customer_id", "depot_code", "asset_id", "checkout_ts",
                                           "checkin_ts", "rental_type", "source_file"]},
    "rental_bills": {c_: "string" for c_ in ["bill_id", "rental_id", "bill_date", "amount_inr", "payer_type",
                                             "source_file"]},
    "rental_customers": {c_: "string" for c_ in ["customer_id", "customer_name", "registered_on",
                                                 "kyc_verified_on", "customer_type", "city", "source_file"]},
    "depots": {c_: "string" for c_ in ["depot_code", "depot_name", "zone", "fleet_size", "source_file"]},
}
RAW_TABLES = list(RAW_SCHEMAS)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- silver refreshes


def refresh(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Replace a silver table (rows and schema) and read it back."""
    return replace_table(df, f"{warehouse}/silver/{name}")


def silver_customers_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse or run_folder(spark, "commerce")
    return refresh(c.silver_customers(_t(spark, root, "shop_customers")), wh, "customers")


def silver_products_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse or run_folder(spark, "commerce")
    return refresh(c.silver_products(_t(spark, root, "shop_products")), wh, "products")


def silver_supplier_prices_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse or run_folder(spark, "commerce")
    return refresh(c.silver_supplier_prices(_t(spark, root, "supplier_prices")), wh, "supplier_prices")


def silver_marketing_spend_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse or run_folder(spark, "commerce")
    return refresh(c.silver_marketing_spend(_t(spark, root, "marketing_spend")), wh, "marketing_spend")


# ---------------------------------------------------------------- text exports


def load_order_export(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Load an order export that arrives as text into a table with the documented types.

    Every line becomes a row; a value that does not convert becomes NULL. How many filled values did
    not, per column, is counted during the write and stored beside the table.
    """
    schema = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in RAW_SCHEMAS["shop_orders"].items()))
    seen = Observation()
    text = read_csv_strings(spark, path, schema.names).observe(seen, *unconverted_counts(schema))
    orders = replace_table(conform_types(text, schema), f"{warehouse}/bronze/order_export")
    report = spark.createDataFrame(list(seen.get.items()), "column_name string, unconverted long")
    replace_table(report.coalesce(1), f"{warehouse}/checks/order_export")
    return orders


# ---------------------------------------------------------------- incremental silver


def merge_into_silver(spark: SparkSession, warehouse: str, name: str, batch: DataFrame) -> DataFrame:
    """Merge landed rows into a stored silver table and publish the next state.

    The table is created when missing. Orders and payments replace a stored row only with a strictly
    newer ``updated_at``; order lines are insert-only. The batch may hold several ingest dates (a
    backlog); the merge rule is associative, so one pass equals applying them date by date. Tables
    are stored in buckets of their key: a night shuffles its own batch, not the table, and an empty
    batch leaves the table as it is. A failed run leaves the previous state intact.
    """
    key, version, newest = MERGES[name]
    table = f"{warehouse}/silver/{name}"
    current, buckets = read_buckets(spark, table, key)
    if current is not None and batch.isEmpty():
        return current
    rows = newest(batch)
    needed = max(LEAST_BUCKETS, (batch if current is None else current).count() // BUCKET_ROWS)
    if current is not None:  # with other partitions than the table has buckets, Spark would shuffle the table
        rows = upsert_newer(current, rows.repartition(buckets, key), key, version)
    if needed > 2 * buckets:  # a new table, or one that has outgrown its buckets
        rows, buckets = rows.repartition(needed, key), needed
    return publish_buckets(rows, table, key, buckets)


def merge_day_by_day(spark: SparkSession, warehouse: str, name: str, landed: DataFrame) -> DataFrame:
    """Apply landed batches one run date at a time, oldest first, each as its own merge.

    Gives the same table as one ``merge_into_silver`` over the whole backlog (the merge rule is
    associative); it is the form a nightly schedule runs, one date per night. The dates are
    one value per day, collected to drive the loop.
    """
    dates = [r[0] for r in landed.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    out = None
    for d in dates:
        out = merge_into_silver(spark, warehouse, name, landed.where(F.col("ingest_date") == F.lit(d)))
    return out


def merge_history_query(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Merge every landed batch of one incremental table into a new silver table, then check
    that no key is duplicated (the report must be empty)."""
    wh = run_folder(spark, "commerce")
    source = {"orders": "shop_orders", "payments": "payments", "items": "order_lines"}[name]
    out = merge_into_silver(spark, wh, name, _t(spark, root, source))
    key = {"orders": "order_id", "payments": "payment_id", "items": "order_item_id"}[name]
    if not duplicate_keys(out, [key]).isEmpty():
        raise RuntimeError(f"silver {name} holds duplicate {key} values after the merge")
    return out


def silver_orders_merge(spark: SparkSession, root: str) -> DataFrame:
    return merge_history_query(spark, root, "orders")


def silver_payments_merge(spark: SparkSession, root: str) -> DataFrame:
    return merge_history_query(spark, root, "payments")


def silver_order_items_insert(spark: SparkSession, root: str) -> DataFrame:
    return merge_history_query(spark, root, "items")


# ---------------------------------------------------------------- extract and nightly run


def source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: _t(spark, root, n) for n in [*FULL, *INCREMENTAL]}


def extract(spark: SparkSession, root: str, warehouse: str, run_start: str = RUN_START,
            control: DataFrame | None = None) -> DataFrame:
    """Land bronze by the control table, then write the advanced control table; returns the summary."""
    ctl = control if control is not None else _current_control(spark, root, warehouse)
    summary, landed = extract_by_control(spark, ctl, source_tables(spark, root), run_start, f"{warehouse}/bronze")
    publish(advance_watermark(ctl, summary.where(F.col("table_name").isin(list(landed))), run_start).coalesce(1),
            f"{warehouse}/control")
    return summary


def _current_control(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """The control table as of the last successful run (the source copy on a first run).

    It holds one row per source table, so it is held on the driver: later writes of the
    advanced table then never read the folder they replace.
    """
    stored = read_published(spark, f"{warehouse}/control")
    if stored is None:  # first run of this warehouse: start from the source control table
        stored = _t(spark, root, "load_control")
    return spark.createDataFrame(stored.collect(), stored.schema)


def commerce_extract_by_control(spark: SparkSession, root: str, run_start: str = RUN_START) -> DataFrame:
    return extract(spark, root, run_folder(spark, "commerce"), run_start)


def nightly_run(spark: SparkSession, root: str, warehouse: str, run_start: str = RUN_START) -> DataFrame:
    """The nightly commerce run; returns the sales fact read back.

    Order: record the run start; land bronze by control table; replace full silver tables; merge
    the incremental batches; write gold dimensions, calendar and fact; run the star tests (a
    duplicate or NULL line id fails the run; relationship findings are recorded); publish gold;
    advance the watermarks of the tables that were landed. A run that stops for any reason leaves
    an audit row, and gold and watermarks as they were.
    """
    started = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    done: dict = {"counts": {}, "findings": []}
    try:
        fact = _nightly_steps(spark, root, warehouse, run_start, done)
    except Exception as error:
        findings = done["findings"] or [f"{type(error).__name__}: {str(error)[:200]}"]
        _append_audit(spark, warehouse, run_start, started, "failed", done["counts"], findings)
        raise
    _append_audit(spark, warehouse, run_start, started, "succeeded", done["counts"], done["findings"])
    return fact


def _nightly_steps(spark: SparkSession, root: str, warehouse: str, run_start: str, done: dict) -> DataFrame:
    """The run's steps; notes source row counts and test findings in ``done`` as they come."""
    ctl = _current_control(spark, root, warehouse)
    summary, landed = extract_by_control(spark, ctl, source_tables(spark, root), run_start, f"{warehouse}/bronze")
    done["counts"] = {row["table_name"]: row["rows_landed"] for row in summary.collect()}  # one row per source table
    customers = refresh(c.silver_customers(spark.read.parquet(landed["shop_customers"])), warehouse, "customers")
    products = refresh(c.silver_products(spark.read.parquet(landed["shop_products"])), warehouse, "products")
    suppliers = refresh(c.silver_supplier_prices(_t(spark, root, "supplier_prices")), warehouse, "supplier_prices")
    refresh(c.silver_marketing_spend(_t(spark, root, "marketing_spend")), warehouse, "marketing_spend")
    load_missing_history(spark, root, warehouse, ctl)
    silver = {name: merge_into_silver(spark, warehouse, name, spark.read.parquet(landed[source]))
              for source, name in INCREMENTAL.items()}

    gold = {"dim_customer": c.dim_customer(customers), "dim_product": c.dim_product(products, suppliers),
            "fact_sales": c.fact_sales(silver["items"], silver["orders"])}
    span = silver["orders"].agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if span["lo"] is not None:
        gold["dim_date"] = calendar_dimension(spark, str(span["lo"]), str(span["hi"]))
    written = {name: write_state(df, f"{warehouse}/gold/{name}") for name, df in gold.items()}
    tested = [spark.read.parquet(written[name]) for name in ("fact_sales", "dim_customer", "dim_product")]
    failed = [test["test_name"] for test in c.star_tests(*tested).collect() if not test["passed"]]  # four rows
    done["findings"] = failed
    if hard := [name for name in failed if name in ("unique_order_item_id", "not_null_order_item_id")]:
        raise RuntimeError("star tests failed: " + ", ".join(hard))
    for name, path in written.items():
        publish_state(spark, f"{warehouse}/gold/{name}", path)
    loaded = summary.where(F.col("table_name").isin(list(landed)))
    publish(advance_watermark(ctl, loaded, run_start).coalesce(1), f"{warehouse}/control")
    return tested[0]


def load_missing_history(spark: SparkSession, root: str, warehouse: str, control: DataFrame) -> None:
    """Load each silver table that does not exist yet up to its last watermark, as earlier runs would have."""
    for row in control.where("load_type = 'incremental'").collect():  # one row per source table
        name = INCREMENTAL.get(row["table_name"])
        if name is not None and read_published(spark, f"{warehouse}/silver/{name}") is None:
            rows = window_rows(_t(spark, root, row["table_name"]), row["watermark_column"], FIRST_MARK, str(row["last_loaded_at"]))
            merge_into_silver(spark, warehouse, name, rows)


def _append_audit(spark: SparkSession, warehouse: str, run_start: str, started: dt.datetime, status: str,
                  counts: dict[str, int], findings: list[str]) -> None:
    ended = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    run_id = f"{run_start[:10]}-{uuid.uuid4().hex[:8]}"
    row = [(run_id, dt.datetime.fromisoformat(run_start), started, ended, status,
            counts, ",".join(findings) or None)]
    df = spark.createDataFrame(row, "run_id string, run_start timestamp_ntz, started_at timestamp_ntz, "
                                    "ended_at timestamp_ntz, status string, source_rows map<string,bigint>, "
                                    "warnings string")
    df.write.mode("append").parquet(f"{warehouse}/audit/runs")


def read_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse}/audit/runs")


def commerce_nightly_run(spark: SparkSession, root: str, run_start: str = RUN_START) -> DataFrame:
    return nightly_run(spark, root, run_folder(spark, "commerce"), run_start)


def nightly_run_audit(spark: SparkSession, root: str, run_start: str = RUN_START) -> DataFrame:
    """Run the nightly job once and return its audit row, one source-count column per table."""
    wh = run_folder(spark, "commerce")
    nightly_run(spark, root, wh, run_start)
    audit = read_audit(spark, wh)
    return audit.select("run_id", "run_start", "started_at", "ended_at", "status",
                        *[F.col("source_rows")[n].alias(f"{n}_rows") for n in [*FULL, *INCREMENTAL]],
                        "warnings")


def commerce_rerun_check(spark: SparkSession, root: str, run_start: str = RUN_START) -> DataFrame:
    """Run the nightly job twice with the same run start and compare the two sales facts.

    The job only publishes facts whose line ids are filled and unique, so one join by line id meets
    every row of both facts once and gives all counts and totals.
    """
    wh = run_folder(spark, "commerce")
    first = nightly_run(spark, root, wh, run_start)
    first = replace_table(first, f"{wh}/check/fact_run1")
    second = nightly_run(spark, root, wh, run_start)
    key = "order_item_id"
    cols = [x for x in first.columns if x != key]
    a = first.select(key, F.struct(*cols).alias("_v1"))
    b = second.select(key, F.struct(*cols).alias("_v2"))
    before, after = F.col("_v1").isNotNull(), F.col("_v2").isNotNull()
    compared = a.join(b, key, "full_outer").agg(
        F.count_if(before).alias("rows_1"), F.sum("_v1.gross_revenue").cast("decimal(38,2)").alias("revenue_1"),
        F.count_if(after).alias("rows_2"), F.sum("_v2.gross_revenue").cast("decimal(38,2)").alias("revenue_2"),
        F.count_if(~before).alias("added"),
        F.count_if(before & after & ~F.col("_v1").eqNullSafe(F.col("_v2"))).alias("changed"))
    return compared.selectExpr("""stack(2, 1, rows_1, revenue_1, rows_1, 0L,
                                           2, rows_2, revenue_2, added, changed)
                                  AS (run_number, fact_rows, gross_revenue, rows_added, rows_changed)""")


# ---------------------------------------------------------------- versions


def order_versions(spark: SparkSession, root: str, warehouse: str) -> str:
    """Build the version history of silver orders, one version per landed batch; returns its folder."""
    path = f"{warehouse}/versions/orders"
    build_history(_t(spark, root, "shop_orders"), ["order_id"], "updated_at", "ingest_date",
                  c.ORDER_TIEBREAK, c.ORDER_COLUMNS, path,
                  dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(sep=" ", timespec="seconds"))
    return path


def order_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    path = order_versions(spark, root, run_folder(spark, "commerce"))
    log = spark.read.parquet(f"{path}/log")
    return log.select(F.col("version").cast("int"), F.col("note").cast("date").alias("ingest_date"), "operation",
                      F.col("row_count").cast("bigint"), F.col("rows_added").cast("bigint"),
                      F.col("rows_changed").cast("bigint"), F.col("rows_removed").cast("bigint"))


def orders_read_as_of(spark: SparkSession, root: str, version: int = 100) -> DataFrame:
    path = order_versions(spark, root, run_folder(spark, "commerce"))
    return read_as_of(spark, path, ["order_id"], version).select(*c.ORDER_COLUMNS)


def orders_restore_version(spark: SparkSession, root: str, version: int = 100) -> DataFrame:
    path = order_versions(spark, root, run_folder(spark, "commerce"))
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")
    new = restore(spark, path, ["order_id"], version, now)
    assert new == latest_version(spark, path)
    return read_as_of(spark, path, ["order_id"], new).select(*c.ORDER_COLUMNS)


# ---------------------------------------------------------------- layout and checks


def orders_partitioned_by_month(spark: SparkSession, root: str) -> DataFrame:
    dst = f"{run_folder(spark, 'commerce')}/layout/orders_by_month"
    out = partition_by_range(_t(spark, root, "shop_orders"), "order_date", ORDER_MONTH_BOUNDS, dst)
    return out.select(*RAW_SCHEMAS["shop_orders"], F.col("range_id").cast("int"))


def order_lines_compaction(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    dst = f"{run_folder(spark, 'commerce')}/layout/order_lines_compacted"
    return compact(_t(spark, root, "order_lines"), dst, files)


def raw_null_counts(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name in RAW_TABLES:
        part = null_counts(_t(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def raw_table_contract(spark: SparkSession, root: str) -> DataFrame:
    return table_contract({n: _t(spark, root, n) for n in RAW_TABLES}, RAW_SCHEMAS)



def published_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The current silver and gold tables a nightly run published, for reports to run over
    instead of recomputing silver from the landed batches."""
    names = {"customers": "silver/customers", "products": "silver/products",
             "supplier_prices": "silver/supplier_prices", "orders": "silver/orders",
             "payments": "silver/payments", "items": "silver/items",
             "dim_customer": "gold/dim_customer", "dim_product": "gold/dim_product",
             "dim_date": "gold/dim_date", "fact_sales": "gold/fact_sales"}
    out = {}
    for key, rel in names.items():
        df = read_published(spark, f"{warehouse}/{rel}")
        if df is not None:
            out[key] = df
    return out


# ---------------------------------------------------------------- reports over published tables

REPORT_COLUMNS = {"category": "string", "product_id": "bigint", "month": "string", "customer_id": "bigint", "tile": "int",
                  "revenue": "decimal(38,2)", "rank": "int", "running_revenue": "decimal(38,2)", "pct_change": "double",
                  "customers": "bigint", "orders": "bigint"}


def sales_reports(fact: DataFrame, customers: DataFrame, products: DataFrame, year: int = 2026) -> DataFrame:
    """Five sales reports from the gold star in one table; columns that a report lacks are NULL.

    Best products per category and revenue by month; every customer's delivered revenue, and its
    quartiles; and for customers with orders in ``year``, those orders and their all-time revenue.
    """
    revenue = F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(38,2)")
    delivered = fact.where(F.col("status") == c.DELIVERED).groupBy("customer_id").agg(revenue.alias("spend"))
    lifetime = customers.select("customer_id").join(delivered, "customer_id", "left").select(
        "customer_id", F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    quartiles = equal_tiles(lifetime, [F.col("revenue").desc(), F.col("customer_id").asc()], 4)
    per_order = fact.groupBy("customer_id", "order_id").agg(
        F.max(F.year("order_date") == year).alias("in_year"), F.sum("gross_revenue").alias("gross_revenue"))
    reports = {
        "top_products_per_category": c.top_products_per_category(fact, products),
        "monthly_running_revenue": c.monthly_running_revenue(fact),
        "customer_lifetime_spend": lifetime,
        "customer_spend_quartiles": quartiles.groupBy("tile").agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue")),
        "yearly_orders_with_lifetime_value": per_order.groupBy("customer_id").agg(
            F.count_if("in_year").alias("orders"), revenue.alias("revenue")).where("orders > 0"),
    }
    out = None
    for name, report in reports.items():
        columns = [(F.col(x) if x in report.columns else F.lit(None)).cast(kind).alias(x) for x, kind in REPORT_COLUMNS.items()]
        report = report.select(F.lit(name).alias("report"), *columns)
        out = report if out is None else out.unionByName(report)
    return out


def sales_reports_after_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly job once, then all sales reports over the gold tables that it published."""
    warehouse = run_folder(spark, "commerce")
    nightly_run(spark, root, warehouse)
    gold = published_tables(spark, warehouse)
    return sales_reports(gold["fact_sales"], gold["dim_customer"], gold["dim_product"])
