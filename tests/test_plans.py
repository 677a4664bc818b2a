"""Plan checks: filters reach the scan, small dimensions broadcast behind a row bound."""

from pyspark.sql import functions as F

from tidelake.operators.filters import filter_period
from tidelake.operators.joins import enrich_broadcast
from tidelake.plans import commerce


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_is_pushed_to_the_scan(spark, small_root):
    plan = _plan(commerce.orders_after_watermark_query(spark, small_root))
    assert "PushedFilters" in plan and "GreaterThan(updated_at" in plan


def test_period_filter_is_a_pushed_range(spark, small_root):
    df = filter_period(spark.read.parquet(f"{small_root}/shop_orders.parquet"), "order_date",
                       "2026-01-01", "2027-01-01")
    plan = _plan(df)
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_broadcast_only_under_the_size_threshold(spark, small_root):
    fact = spark.read.parquet(f"{small_root}/order_lines.parquet")
    dim = spark.read.parquet(f"{small_root}/shop_products.parquet").dropDuplicates(["product_id"])
    assert "BroadcastHashJoin" in _plan(enrich_broadcast(fact, dim, ["product_id"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(enrich_broadcast(fact, dim.withColumn("x", F.lit(1)), ["product_id"]))
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
