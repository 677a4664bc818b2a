"""Laws for the jobs whose output has no single SQL statement: round trips, reruns, restarts."""

from pyspark.sql import functions as F

from tidelake.plans import commerce, commerce_sql, rental_jobs, rentals
from tidelake.session import run_folder
from tidelake.sources.files import read_table
from tidelake.streaming import streams
from tests.oracle import assert_same


def _blank_to_null(df):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])


def test_bronze_csv_round_trip_keeps_odd_values(spark, odd_root):
    src = _blank_to_null(read_table(spark, odd_root, "rental_log"))
    back = _blank_to_null(rental_jobs.raw_files_to_bronze_csv(spark, odd_root))
    assert src.exceptAll(back).isEmpty() and back.exceptAll(src).isEmpty()


def test_bronze_landing_counts_every_line(spark, odd_root):
    report = {r["table_name"]: r["rows"] for r in
              rental_jobs.rental_bronze_landing(spark, odd_root).groupBy("table_name").sum("rows")
              .withColumnRenamed("sum(rows)", "rows").collect()}
    for name in rentals.RAW_TABLES:
        assert report[name] == read_table(spark, odd_root, name).count()


def test_rental_rerun_is_stable(spark, small_root):
    rows = {r["step"]: r for r in rental_jobs.rental_rerun_check(spark, small_root).collect()}
    rerun = rows["rerun"]
    assert rerun["ids_added"] == rerun["ids_removed"] == rerun["ids_changed"] == 0
    assert rows["new_file"]["ids_removed"] == 0


def test_clustered_fact_keeps_rows(spark, small_root):
    fact = rentals.rental_gold_fact_query(spark, small_root)
    out = rental_jobs.rental_fact_clustered(spark, small_root, files=3)
    assert fact.exceptAll(out).isEmpty() and out.exceptAll(fact).isEmpty()


def test_stream_upsert_matches_merge_and_survives_restart(spark, small_root):
    wh = run_folder(spark, "test-stream")
    landing = streams.land_batches(read_table(spark, small_root, "shop_orders"), f"{wh}/landing")
    args = (["order_id"], "updated_at", "ingest_date", commerce.ORDER_TIEBREAK)
    streams.stream_upsert(spark, landing, f"{wh}/state", f"{wh}/ckpt", *args, files_per_trigger=40)
    first = streams.read_state(spark, f"{wh}/state", *args).select(*commerce.ORDER_COLUMNS)
    assert_same(first, small_root, commerce_sql.SILVER_ORDERS_SQL)
    # a restart on the same checkpoint finds nothing new and leaves the table as it was
    streams.stream_upsert(spark, landing, f"{wh}/state", f"{wh}/ckpt", *args, files_per_trigger=40)
    again = streams.read_state(spark, f"{wh}/state", *args).select(*commerce.ORDER_COLUMNS)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_category_stream_equals_batch_total(spark, small_root):
    assert_same(streams.category_revenue_stream(spark, small_root), small_root, commerce_sql.CATEGORY_REVENUE_SQL)


def test_approx_buyers_within_error(spark, small_root):
    orders = commerce.silver_orders(read_table(spark, small_root, "shop_orders"))
    customers = commerce.silver_customers(read_table(spark, small_root, "shop_customers"))
    approx = {r["city"]: r["buyers"] for r in commerce.approx_buyers_by_city(orders, customers).collect()}
    exact = {r["city"]: r["n"] for r in orders.join(customers.select("customer_id", "city"), "customer_id")
             .groupBy("city").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(approx[city] - n) <= (0.05 if n >= 1000 else 0.10) * n


def test_sketch_buyers_within_error(spark, small_root):
    orders = commerce.silver_orders(read_table(spark, small_root, "shop_orders"))
    customers = commerce.silver_customers(read_table(spark, small_root, "shop_customers"))
    exact = {r["city"]: (r["orders"], r["buyers"]) for r in commerce.approx_buyers_by_city(orders, customers).collect()}
    approx = {r["city"]: (r["orders"], r["buyers"])
              for r in commerce.approx_buyers_by_city(orders, customers, sketch=True).collect()}
    assert exact.keys() == approx.keys()
    for city, (n_orders, n_buyers) in exact.items():
        assert approx[city][0] == n_orders
        assert abs(approx[city][1] - n_buyers) <= 0.10 * n_buyers
