"""Results that must hold at the edges: single rounding, failed runs, damaged tables, calls made once."""

import json
import os
import subprocess
import sys
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import functions as F

from tidelake.functions.measures import half_up_mean, half_up_quotient
from tidelake.operators.hierarchy import HierarchyCycleError, subtree, tree_totals
from tidelake.operators.layout import cluster_by
from tidelake.operators.snapshots import write_changes
from tidelake.plans import commerce_jobs
from tidelake.sources.files import read_published
from tidelake.sources.http import deliver_with_retry, fetch_counts, ingest_pages


def test_means_are_rounded_once(spark):
    rows = [("a", Decimal("0.0049996")), ("b", Decimal("0.005")), ("c", Decimal("-0.005")), ("d", None)]
    means = spark.createDataFrame(rows, "k string, v decimal(12,7)").groupBy("k").agg(half_up_mean("v", 2).alias("m"))
    assert {row.k: row.m for row in means.collect()} == {"a": 0, "b": Decimal("0.01"), "c": Decimal("-0.01"), "d": None}
    pairs = spark.createDataFrame([(2, 3), (1, 8), (-1, 8), (5, 0)], "a long, b long")
    found = [row[0] for row in pairs.select(half_up_quotient(F.col("a"), F.col("b"), 2)).collect()]
    assert found == [Decimal("0.67"), Decimal("0.13"), Decimal("-0.13"), None]


def test_tree_totals_of_a_deep_tree(spark):
    nodes = spark.createDataFrame([(i, i - 1 if i else None) for i in range(70)] + [(500, 10), (501, 999)], "id long, up long")
    facts = spark.createDataFrame([(i, 1) for i in range(70)] + [(500, 5), (500, 5), (1234, 9)], "id long, v long")
    totals = {row.id: (row.own, row.team) for row in tree_totals(nodes, "id", "up", facts, "id", "v", "own", "team").collect()}
    assert totals == {i: (1, 70 - i + (10 if i <= 10 else 0)) for i in range(70)} | {500: (10, 10), 501: (0, 0)}
    with pytest.raises(HierarchyCycleError):
        tree_totals(spark.createDataFrame([(1, 2), (2, 1)], "id long, up long"), "id", "up", facts, "id", "v", "own", "team")


def test_subtree_of_any_depth(spark):
    nodes = spark.createDataFrame([(i, i - 1 if i else None, f"n{i}") for i in range(25)], "id long, up long, name string")
    assert subtree(nodes, "id", "up", "name", "n0").agg(F.max("depth")).first()[0] == 24


def test_text_keys_with_a_long_common_beginning_are_clustered(spark, tmp_path):
    rows = spark.range(4000).select(F.concat(F.lit("depot-of-the-north-"), F.lpad(F.pmod(F.hash("id"), F.lit(5000)), 5, "0")).alias("k"), "id")
    written = cluster_by(rows, f"{tmp_path}/clustered", ["k"], files=8)
    spans = written.groupBy(F.input_file_name()).agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect()
    assert len(spans) > 4 and all(a.hi <= b.lo for a, b in zip(spans, spans[1:]))


def test_one_large_version_is_written_by_several_tasks(spark, tmp_path):
    changes = spark.range(20_000).select("id", F.lit(3).alias("version"), F.lit(False).alias("_deleted"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_changes(changes, str(tmp_path), ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{tmp_path}/changes").select(F.input_file_name()).distinct().count() > 1


def test_a_damaged_publication_log_is_not_an_empty_table(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_published(spark, root) is None
    log = tmp_path / "table" / "_published"
    log.mkdir(parents=True)
    (log / "part-0.parquet").write_bytes(b"made-up damage")
    with pytest.raises(Py4JJavaError, match="CANNOT_READ_FILE_FOOTER"):
        commerce_jobs.merge_into_silver(spark, str(tmp_path / "warehouse"), "items", read_published(spark, root))
    assert not (tmp_path / "warehouse").exists()


def test_external_calls_are_made_once(spark, tmp_path):
    """Made-up services that note each call in a file."""
    calls = str(tmp_path / "calls")

    def send(key, payload):
        with open(calls, "a") as file:
            file.write(f"{key}\n")

    def fetch(subject, page, limit):
        send(f"{subject}-{page}", "")
        return 200, '{"docs": ["x"]}' if page < 3 else '{"docs": []}'

    outcomes = deliver_with_retry(spark.range(20).withColumn("body", F.lit("{}")), "id", "body", send, wait=0)
    assert outcomes.where("status = 'delivered'").count() == outcomes.count() == 20
    pages = ingest_pages(spark.createDataFrame([("a",), ("b",)], "subject string"), fetch)
    assert pages.count() == len(pages.collect()) == 4
    with open(calls) as file:
        made = file.read().split()
    assert len(made) == len(set(made)) == 20 + 2 * 5


def test_search_requests_are_spread_over_tasks(spark):
    """Made-up search service that answers with the task which asked."""
    def fetch(subject, page, limit):
        return 200, json.dumps({"numFound": TaskContext.get().partitionId(), "docs": [{"title": "t"}]})
    subjects = spark.range(40).selectExpr("concat('subject ', id) AS subject")
    assert fetch_counts(subjects, fetch).select("num_found").distinct().count() > 1
    assert ingest_pages(subjects, fetch).select(F.get_json_object("body", "$.numFound")).distinct().count() > 1


def test_failed_deliveries_of_a_batch_wait_together(spark, tmp_path):
    """Made-up service that refuses each key's first attempt, and key 2 always."""
    calls = str(tmp_path / "calls")

    def send(key, payload):
        with open(calls, "a+") as file:
            file.seek(0)
            known = file.read().split()
            file.write(f"{key}\n")
        if key == 2 or str(key) not in known:
            raise ConnectionError("busy")

    rows = spark.range(0, 4, 1, 1).withColumn("body", F.lit("{}"))
    outcomes = deliver_with_retry(rows, "id", "body", send, attempts=3, wait=0).orderBy("key").collect()
    assert [tuple(row) for row in outcomes] == [
        (0, 2, "delivered", None), (1, 2, "delivered", None), (2, 3, "failed", "busy"), (3, 2, "delivered", None)]
    with open(calls) as file:
        assert file.read().split() == ["0", "1", "2", "3", "0", "1", "2", "3", "2"]


def test_a_failed_night_leaves_gold_and_an_audit_row(spark, small_root, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "warehouse")
    monkeypatch.setattr(commerce_jobs.c, "star_tests", lambda *tables: spark.createDataFrame(
        [("unique_order_item_id", False)], "test_name string, passed boolean"))
    with pytest.raises(RuntimeError, match="unique_order_item_id"):
        commerce_jobs.nightly_run(spark, small_root, warehouse)
    assert read_published(spark, f"{warehouse}/gold/fact_sales") is None
    assert read_published(spark, f"{warehouse}/control") is None
    monkeypatch.setattr(commerce_jobs, "source_tables", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        commerce_jobs.nightly_run(spark, small_root, warehouse)
    audit = commerce_jobs.read_audit(spark, warehouse)
    assert sorted(row.status for row in audit.collect()) == ["failed", "failed"]


def test_only_landed_tables_advance(spark, small_root, tmp_path):
    control = spark.read.parquet(f"{small_root}/load_control.parquet")
    extra = control.limit(1).withColumn("table_name", F.lit("no_such_table"))
    commerce_jobs.extract(spark, small_root, str(tmp_path), control=control.union(extra))
    marks = {row.table_name: row.last_loaded_at for row in read_published(spark, f"{tmp_path}/control").collect()}
    assert str(marks.pop("no_such_table")) == str(extra.first().last_loaded_at)
    assert {str(mark) for mark in marks.values()} == {commerce_jobs.RUN_START}


def test_a_fresh_session_runs_its_first_job(small_root):
    code = ("from tidelake.session import build_session\n"
            "from tidelake.plans.commerce_jobs import silver_products_refresh\n"
            f"print('rows', silver_products_refresh(build_session(master='local[2]'), {small_root!r}).count() > 0)")
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code], cwd=home, capture_output=True, text=True, timeout=300)
    assert "rows True" in run.stdout, run.stderr[-2000:]
