"""Hand-built cases for the generic operators: NULLs, ties, empty input, cycles, idempotency."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidelake.functions.measures import clip_days, days_between, loyalty_points, whole_years
from tidelake.functions.text import parse_amount, parse_date, parse_timestamp_ntz, title_words
from tidelake.operators.hierarchy import HierarchyCycleError, closure, subtree
from tidelake.operators.merges import apply_cdc, insert_new, upsert, upsert_changed, upsert_newer
from tidelake.operators.scd2 import scd2_apply, scd2_init
from tidelake.operators.windows import equal_tiles, global_positions, top_n_with_ties


def test_text_parsing(spark):
    # made-up dirty values for the test
    rows = [(" Rs. 1,234.50 ", "31-02-2026", "2026-05-01 10:00:00", "  new\tdelhi  "),
            ("rs.980.5", "2026/01/05", " 2026-05-01 25:00:00 ", None),
            ("abc", "", "", "\tO'NEIL  bay")]
    df = spark.createDataFrame(rows, "a string, d string, t string, c string")
    out = df.select(parse_amount("a").alias("a"), parse_date("d", ["dd-MM-yyyy", "yyyy/MM/dd"]).alias("d"),
                    parse_timestamp_ntz("t").alias("t"), title_words("c").alias("c")).collect()
    assert [r.a for r in out] == [Decimal("1234.50"), Decimal("980.50"), None]
    assert [r.d for r in out] == [None, dt.date(2026, 1, 5), None]
    assert [r.t for r in out] == [dt.datetime(2026, 5, 1, 10), None, None]
    assert [r.c for r in out] == ["New\tdelhi", None, "O'neil  Bay"]


def test_interval_measures(spark):
    df = spark.createDataFrame([
        (dt.datetime(2026, 5, 30), dt.datetime(2026, 6, 2, 12)),
        (dt.datetime(2026, 6, 10), None),
        (None, dt.datetime(2026, 6, 3)),
        (dt.datetime(2026, 6, 5), dt.datetime(2026, 6, 4))], "s timestamp_ntz, e timestamp_ntz")
    out = df.select(days_between("s", "e").alias("d"),
                    clip_days("s", "e", "2026-06-01 00:00:00", "2026-07-01 00:00:00").alias("w")).collect()
    assert [r.d for r in out] == [Decimal("3.50"), None, None, Decimal("-1.00")]
    assert [r.w for r in out] == [Decimal("1.50"), Decimal("21.00"), Decimal("2.00"), Decimal("0.00")]


def test_tenure_and_points(spark):
    df = spark.createDataFrame([(dt.date(2021, 7, 1), -150.0), (None, 99.0), (dt.date(2027, 1, 1), 1000.0)],
                               "r date, a double")
    out = df.select(whole_years("r", "2026-06-30").alias("y"), loyalty_points("a").alias("p")).collect()
    assert [r.y for r in out] == [4, 0, 0]
    assert [r.p for r in out] == [-2, 0, 10]


def test_top_n_ties(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 3, 5), ("a", 4, 1), ("b", 5, 1)],
                               "g string, k int, v int")
    got = sorted((r.g, r.k, r.rank) for r in top_n_with_ties(df, ["g"], "v", 2).collect())
    assert got == [("a", 1, 1), ("a", 2, 1), ("b", 5, 1)]


@pytest.mark.parametrize("n_rows", [0, 1, 5, 7, 103])
def test_equal_tiles_match_ntile(spark, n_rows):
    df = spark.range(n_rows).withColumn("v", F.pmod(F.col("id") * 7, F.lit(11))).repartition(5)
    ours = {r.id: r.tile for r in equal_tiles(df, [F.col("v").desc(), F.col("id")], 4).collect()}
    from pyspark.sql import Window
    ref = {r.id: r.t for r in df.withColumn("t", F.ntile(4).over(Window.orderBy(F.col("v").desc(), "id"))).collect()}
    assert ours == ref


def test_global_positions_are_dense(spark):
    df = spark.range(50).repartition(7)
    pos = sorted(r.position for r in global_positions(df, ["id"]).collect())
    assert pos == list(range(1, 51))


def test_merges(spark):
    t = spark.createDataFrame([(1, "a", 5), (2, "b", 5), (3, None, 5)], "k int, s string, u int")
    s = spark.createDataFrame([(2, "B", 6), (3, "c", 4), (4, "d", 1), (None, "x", 9)], "k int, s string, u int")
    assert sorted(tuple(r) for r in upsert(t, s.where("k IS NOT NULL"), ["k"]).collect()) == \
        [(1, "a", 5), (2, "B", 6), (3, "c", 4), (4, "d", 1)]
    newer = sorted(tuple(r) for r in upsert_newer(t, s.where("k IS NOT NULL"), "k", "u").collect())
    assert newer == [(1, "a", 5), (2, "B", 6), (3, None, 5), (4, "d", 1)]
    assert sorted(tuple(r) for r in upsert_newer(t, s.where("k = 2"), "k").collect()) == [(1, "a", 5), (2, "b", 5), (3, None, 5)]
    assert sorted(tuple(r) for r in insert_new(t, s, ["k"]).collect()) == \
        [(1, "a", 5), (2, "b", 5), (3, None, 5), (4, "d", 1)]
    changed = {r.k: (r.s, r.u, r.action) for r in
               upsert_changed(t, s, ["k"], {"s": F.lit("")}, carry=["u"]).collect()}
    assert changed == {1: ("a", 5, "unchanged"), 2: ("B", 6, "updated"), 3: ("c", 4, "updated"),
                       4: ("d", 1, "inserted")}


def test_cdc_cases(spark):
    t = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k int, v int")
    # last change per key wins: 1 U (match), 2 D (match), 3 I (match: ignored), 4 I, 5 U (no match), 6 D
    c = spark.createDataFrame([(1, "D", 0, 1), (1, "U", 11, 2), (2, "D", None, 3), (3, "I", 33, 4),
                               (4, "I", 44, 5), (5, "U", 55, 6), (6, "D", None, 7)],
                              "k int, op string, v int, seq int")
    out = sorted(tuple(r) for r in apply_cdc(t, c, ["k"], "op", [F.col("seq").desc()]).collect())
    assert out == [(1, 11), (3, 30), (4, 44)]


def test_scd2(spark):
    h = scd2_init(spark.createDataFrame([(1, "x", "A"), (2, "y", "B"), (3, "z", None)], "id int, n string, t string"),
                  "2024-01-01 00:00:00")
    u = spark.createDataFrame([(1, "x2", "A"), (2, "y", "C"), (3, "z", None), (9, "q", "A")], "id int, n string, t string")
    out = scd2_apply(h, u, ["id"], ["t"], "2024-06-01 00:00:00")
    rows = sorted((r.id, r.t, r.is_current, r.effective_to is None) for r in out.collect())
    assert rows == [(1, "A", True, True), (2, "B", False, False), (2, "C", True, True), (3, None, True, True)]
    again = scd2_apply(out, u, ["id"], ["t"], "2024-07-01 00:00:00")
    assert again.count() == out.count()


def test_hierarchy_and_cycles(spark):
    nodes = spark.createDataFrame([("r", None, "R"), ("a", "r", "A"), ("b", "a", "B"), ("c", "r", "C")],
                                  "id string, p string, n string")
    paths = sorted((r.path, r.depth) for r in subtree(nodes, "id", "p", "n", "R").collect())
    assert paths == [("R", 0), ("R > A", 1), ("R > A > B", 2), ("R > C", 1)]
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 2)], "e long, m long")
    assert closure(emp, "e", "m").count() == 6
    loop = spark.createDataFrame([(1, 3), (2, 1), (3, 2)], "e long, m long")
    with pytest.raises(HierarchyCycleError):
        closure(loop, "e", "m")


def test_filters_and_split(spark):
    from tidelake.operators.filters import drop_null_keys, filter_period, split_quarantine
    df = spark.createDataFrame([(1, dt.date(2026, 1, 1), 5), (2, dt.date(2026, 12, 31), None),
                                (None, dt.date(2027, 1, 1), 1)], "k int, d date, v int")
    assert filter_period(df, "d", "2026-01-01", "2027-01-01").count() == 2
    assert drop_null_keys(df, ["k"]).count() == 2
    ok, bad = split_quarantine(df, F.col("v") > 3, "too_big")
    assert ok.count() == 2 and bad.count() == 1 and bad.first()["quarantine_reason"] == "too_big"


def test_month_layout_prunes(spark, small_root):
    from tidelake.operators.layout import month_starts, partition_by_range, read_range
    from tidelake.session import run_folder
    bounds = month_starts("2025-07-01", 13)
    dst = run_folder(spark, "test-layout")
    partition_by_range(spark.read.parquet(f"{small_root}/shop_orders.parquet"), "order_date", bounds, dst)
    month = read_range(spark, dst, "order_date", bounds, "2025-09-01", "2025-10-01")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "range_id" in plan
    assert month.select("range_id").distinct().collect()[0][0] == 3


def test_named_tables_and_star(spark):
    from tidelake.operators.joins import enrich_star
    from tidelake.sources.files import ensure_named_table, replace_named_table
    fact = spark.createDataFrame([(1, 10, 20)], "id int, hotel_id int, customer_id int")
    hotels = spark.createDataFrame([(10, "Pune")], "hotel_id int, city string")
    customers = spark.createDataFrame([(20, "Goa")], "customer_id int, city string")
    row = enrich_star(fact, [(hotels, ["hotel_id"], {"city": "hotel_city"}),
                             (customers, ["customer_id"], {"city": "customer_city"})]).first()
    assert (row.hotel_city, row.customer_city) == ("Pune", "Goa")
    from tidelake.session import run_folder
    out = replace_named_table(fact, "tidelake_test_fact", run_folder(spark, "named"))
    assert replace_named_table(fact.union(fact), "tidelake_test_fact", run_folder(spark, "named")).count() == 2
    assert out.count() == 1
    assert ensure_named_table(spark, "tidelake_test_fact", fact.schema).count() == 2


def test_surrogate_keys_follow_the_business_key(spark):
    from tidelake.operators import dimensions
    df = spark.range(40).select((F.col("id") * 7 % 40).alias("code")).repartition(3)
    keys = sorted((r.code, r.k) for r in dimensions.assign_surrogate_keys(df, ["code"], "k", 10).collect())
    assert keys == [(i, i + 11) for i in range(40)]
