import pytest
from pyspark.sql import functions as F

from tidelake.plans import commerce_jobs as j
from tidelake.plans import commerce_sql as q
from tests.oracle import assert_same


def test_silver_orders_merge_matches_sql(spark, odd_root):
    assert_same(j.silver_orders_merge(spark, odd_root), odd_root, q.SILVER_ORDERS_SQL)


def test_silver_payments_merge_matches_sql(spark, odd_root):
    assert_same(j.silver_payments_merge(spark, odd_root), odd_root, q.SILVER_PAYMENTS_SQL)


def test_silver_items_insert_matches_sql(spark, odd_root):
    assert_same(j.silver_order_items_insert(spark, odd_root), odd_root, q.SILVER_ORDER_ITEMS_SQL)


def test_snapshot_history_matches_sql(spark, small_root):
    assert_same(j.order_snapshot_history(spark, small_root), small_root, q.ORDER_SNAPSHOT_HISTORY_SQL)


def test_read_as_of_and_restore(spark, small_root):
    assert_same(j.orders_read_as_of(spark, small_root, 100), small_root, q.ORDERS_READ_AS_OF_SQL)
    assert_same(j.orders_restore_version(spark, small_root, 100), small_root, q.ORDERS_READ_AS_OF_SQL)


def test_month_layout_keeps_rows_and_prunes(spark, small_root):
    src = spark.read.parquet(f"{small_root}/shop_orders.parquet")
    out = j.orders_partitioned_by_month(spark, small_root)
    assert out.drop("range_id").exceptAll(src).isEmpty() and src.exceptAll(out.drop("range_id")).isEmpty()
    # bound dates belong to the range above them
    row = out.where(F.col("order_date") == F.lit("2025-08-01").cast("date")).select("range_id").first()
    assert row is None or row[0] == 2


def test_compaction_keeps_multiset(spark, odd_root):
    src = spark.read.parquet(f"{odd_root}/order_lines.parquet")
    out = j.order_lines_compaction(spark, odd_root, 2)
    assert out.exceptAll(src).isEmpty() and src.exceptAll(out).isEmpty()
    assert len(out.inputFiles()) <= 2


def test_rerun_changes_nothing(spark, small_root):
    check = j.commerce_rerun_check(spark, small_root)
    assert check._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2  # each fact once
    rows = {r["run_number"]: r for r in check.collect()}
    assert rows[1]["rows_added"] == rows[1]["fact_rows"] > 0 and rows[1]["rows_changed"] == 0
    assert rows[1]["fact_rows"] == rows[2]["fact_rows"]
    assert rows[1]["gross_revenue"] == rows[2]["gross_revenue"]
    assert rows[2]["rows_added"] == 0 and rows[2]["rows_changed"] == 0


def test_extract_advances_marks(spark, small_root):
    out = {r["table_name"]: r for r in j.commerce_extract_by_control(spark, small_root).collect()}
    assert str(out["shop_orders"]["last_loaded_at"]) == "2026-07-01 02:00:00"
    assert out["shop_customers"]["rows_landed"] == spark.read.parquet(f"{small_root}/shop_customers.parquet").count()


def test_day_by_day_merge_equals_backlog_fold(spark, odd_root):
    from tidelake.session import run_folder
    landed = spark.read.parquet(f"{odd_root}/shop_orders.parquet")
    first_days = [r[0] for r in landed.select("ingest_date").distinct().orderBy("ingest_date").limit(6).collect()]
    sample = landed.where(F.col("ingest_date").isin(*first_days))
    daily = j.merge_day_by_day(spark, run_folder(spark, "daily"), "orders", sample)
    folded = j.merge_into_silver(spark, run_folder(spark, "folded"), "orders", sample)
    assert daily.exceptAll(folded).isEmpty() and folded.exceptAll(daily).isEmpty()


def test_reports_over_published_gold(spark, small_root):
    from tidelake.plans import commerce
    from tidelake.session import run_folder
    wh = run_folder(spark, "gold-reports")
    j.nightly_run(spark, small_root, wh)
    tables = j.published_tables(spark, wh)
    over_gold = commerce.top_products_per_category(tables["fact_sales"], tables["dim_product"])
    recomputed = commerce.top_products_per_category(
        commerce.fact_sales(tables["items"], tables["orders"]), tables["products"])
    assert over_gold.exceptAll(recomputed).isEmpty() and recomputed.exceptAll(over_gold).isEmpty()


def test_nightly_run_returns_the_whole_fact(spark, small_root):
    found = j.commerce_nightly_run(spark, small_root)
    assert_same(found, small_root, q.COMMERCE_NIGHTLY_RUN_SQL)
    landed = spark.read.parquet(f"{small_root}/order_lines.parquet").where("created_at <= '2026-07-01 02:00:00'")
    known = spark.read.parquet(f"{small_root}/shop_orders.parquet").where("updated_at <= '2026-07-01 02:00:00'").select("order_id").distinct()
    assert found.count() == landed.join(known, "order_id").where("order_item_id is not null").select("order_item_id").distinct().count()


def test_of_tied_rows_the_greatest_counts(spark, tmp_path):
    at = "timestamp_ntz'2026-01-02 00:00:00'"
    rows = spark.sql(f"""SELECT o.*, date'2026-01-02' AS ingest_date FROM VALUES
        (1L, 5L, date'2026-01-01', 'Placed', 9.00BD, {at}, {at}), (1L, 5L, date'2026-01-01', 'Shipped', NULL, {at}, {at}),
        (1L, 5L, date'2026-01-01', 'Shipped', 7.00BD, {at}, {at}) AS o(order_id, customer_id, order_date, status, order_amount, created_at, updated_at)""")
    for _ in range(2):
        merged = j.merge_into_silver(spark, str(tmp_path), "orders", rows)
        assert [(row.status, str(row.order_amount)) for row in merged.collect()] == [("Shipped", "7.00")]


def test_a_merge_reads_the_stored_table_where_it_lies(spark, tmp_path, small_root):
    """Only the batch is shuffled."""
    from tidelake.operators.merges import upsert_newer
    from tidelake.plans import commerce
    from tidelake.sources.files import read_buckets
    landed = spark.read.parquet(f"{small_root}/shop_orders.parquet")
    stored = j.merge_into_silver(spark, str(tmp_path), "orders", landed)
    name = stored.select("_metadata.file_path").first()[0].split("/")[-2].replace("-", "_")
    spark.sql(f"DROP TABLE {name}")  # as in a session that has not met it
    stored, _ = read_buckets(spark, f"{tmp_path}/silver/orders", "order_id")
    batch = commerce.silver_orders(landed.where("ingest_date > '2026-06-01'"))
    plan = upsert_newer(stored, batch.hint("merge"), "order_id", "updated_at")._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("SortMergeJoin"):].split("FileScan")[0]
    assert "Exchange" not in stored_side


def test_a_merge_shuffles_no_stored_rows_with_any_number_of_partitions(spark, tmp_path, small_root, monkeypatch):
    landed = spark.read.parquet(f"{small_root}/payments.parquet")
    stored = j.merge_into_silver(spark, str(tmp_path), "payments", landed)
    monkeypatch.setattr(j, "publish_buckets", lambda rows, *_: rows)
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        merged = j.merge_into_silver(spark, str(tmp_path), "payments", landed)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "Exchange" not in plan[plan.index("Join"):].split("FileScan")[0]
    assert merged.exceptAll(stored).isEmpty() and stored.exceptAll(merged).isEmpty()


def test_an_empty_batch_leaves_the_stored_table(spark, tmp_path, odd_root):
    landed = spark.read.parquet(f"{odd_root}/order_lines.parquet")
    nothing = landed.where("order_item_id < 0")
    assert j.merge_into_silver(spark, f"{tmp_path}/new", "items", nothing).isEmpty()  # the table is made all the same
    stored = j.merge_into_silver(spark, str(tmp_path), "items", landed)
    again = j.merge_into_silver(spark, str(tmp_path), "items", nothing)
    assert sorted(again.inputFiles()) == sorted(stored.inputFiles())
    assert again.exceptAll(stored).isEmpty() and again.count() == stored.count()
    assert spark.read.parquet(f"{tmp_path}/silver/items/_published").count() == 1


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_sales_reports_over_published_gold(spark, request, which):
    root = request.getfixturevalue(which)
    found = j.sales_reports_after_run(spark, root)
    assert_same(found, root, q.SALES_REPORTS_SQL)
    total = {row.report: row.revenue for row in found.groupBy("report").agg(F.sum("revenue").alias("revenue")).collect()}
    assert total["customer_spend_quartiles"] == total["customer_lifetime_spend"]


def test_null_counts_and_table_contract_match_the_tables(spark, odd_root):
    counts = {(row.table_name, row.column_name): row.nulls for row in j.raw_null_counts(spark, odd_root).collect()}
    for name, schema in j.RAW_SCHEMAS.items():
        table = spark.read.parquet(f"{odd_root}/{name}.parquet").toPandas()
        assert {column: counts[name, column] for column in schema} == {column: int(table[column].isna().sum()) for column in schema}
    contract = {row.table_name: row for row in j.raw_table_contract(spark, odd_root).collect()}
    assert set(contract) == set(j.RAW_SCHEMAS)
    assert all(row.schema_ok and row.rows == spark.read.parquet(f"{odd_root}/{name}.parquet").count() for name, row in contract.items())
