"""Rental jobs that write: bronze landing, the whole lakehouse build, rerun checks and layouts.

Silver is rebuilt from all of bronze on every run and every table is replaced, so a rerun with the
same files yields the same rows, and a new file changes only the rentals it carries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.operators.dimensions import calendar_dimension
from tidelake.operators.layout import cluster_by
from tidelake.operators.quality import null_counts, orphan_keys
from tidelake.plans import rentals as r
from tidelake.plans.commerce_jobs import RAW_SCHEMAS
from tidelake.session import run_folder
from tidelake.sources.files import (add_lineage, copy_datasets, list_landing_files, read_bronze_csv, read_csv_glob,
                                    read_table, replace_table)

# First column of each raw table: its key for per-file distinct counts.
RAW_KEYS = {"rental_log": "rental_id", "rental_bills": "bill_id", "rental_customers": "customer_id",
            "depots": "depot_code"}
RUN_TS = "2026-07-11 06:00:00"


def land_bronze(raw: dict[str, DataFrame], warehouse: str, run_ts: str = RUN_TS) -> dict[str, DataFrame]:
    """One bronze table per source with ``ingested_at`` and ``source_file``; replaced on rerun."""
    return {name: replace_table(add_lineage(df, run_ts), f"{warehouse}/bronze/{name}") for name, df in raw.items()}


def landing_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct non-NULL keys per table and source file."""
    out = None
    for name, df in bronze.items():
        part = (df.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(RAW_KEYS[name]).alias("distinct_keys"))
                .select(F.lit(name).alias("table_name"), "source_file", "rows", "distinct_keys"))
        out = part if out is None else out.unionByName(part)
    return out


def rental_bronze_landing(spark: SparkSession, root: str, run_ts: str = RUN_TS) -> DataFrame:
    wh = run_folder(spark, "rentals")
    bronze = land_bronze({n: read_table(spark, root, n) for n in r.RAW_TABLES}, wh, run_ts)
    return landing_report(bronze)


def write_silver_rentals(log: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Replace the valid and the quarantined rentals; together they must hold every rental id once."""
    valid, quarantined = r.split_rentals(r.parsed_rentals(log))
    out = {"silver_rentals": replace_table(valid, f"{warehouse}/silver/rentals"),
           "silver_quarantine": replace_table(quarantined, f"{warehouse}/silver/quarantine")}
    if sum(df.count() for df in out.values()) != log.select("rental_id").distinct().count():
        raise RuntimeError("valid plus quarantined rentals differ from the distinct rental ids")
    return out


def write_silver_billing(bill_lines: DataFrame, valid: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Replace the bills with a valid rental and those without one; together they must hold every line."""
    matched, unmatched = r.split_bills(r.parsed_bills(bill_lines), valid)
    out = {"silver_billing": replace_table(matched, f"{warehouse}/silver/billing"),
           "silver_unmatched_bills": replace_table(unmatched, f"{warehouse}/silver/unmatched_bills")}
    if sum(df.count() for df in out.values()) != bill_lines.count():
        raise RuntimeError("matched plus unmatched bills differ from the bill lines")
    return out


def write_silver_customers(lines: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Replace the clean customers, with reports of unread dates and of customer types that map to nothing."""
    out = {"silver_customers": r.silver_customers(lines), "checks_customer_dates": r.unread_customer_dates(lines),
           "checks_customer_types": r.unmapped_types(lines, "customer_type", "customer_id", r.CUSTOMER_TYPE_RULES)}
    return {name: replace_table(df, f"{warehouse}/{name.replace('_', '/', 1)}") for name, df in out.items()}


def rental_silver_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Write clean rentals and their quarantine; returns the valid ones."""
    written = write_silver_rentals(read_table(spark, root, "rental_log"), run_folder(spark, "rentals"))
    return written["silver_rentals"].select(*r.RENTAL_COLUMNS)


def rental_silver_billing(spark: SparkSession, root: str) -> DataFrame:
    """Write clean bills of valid rentals and the unmatched ones; returns the matched ones."""
    warehouse = run_folder(spark, "rentals")
    valid = write_silver_rentals(read_table(spark, root, "rental_log"), warehouse)["silver_rentals"]
    return write_silver_billing(read_table(spark, root, "rental_bills"), valid, warehouse)["silver_billing"]


def rental_silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write clean customers and the reports on their raw values; returns the customers."""
    return write_silver_customers(read_table(spark, root, "rental_customers"), run_folder(spark, "rentals"))["silver_customers"]


def build(raw: dict[str, DataFrame], warehouse: str, run_ts: str = RUN_TS) -> dict[str, DataFrame]:
    """Bronze, six silver and five gold tables with checks at each layer; returns them all.

    Checks: bronze keeps every raw line; valid plus quarantined rentals equal the distinct rental
    ids; matched plus unmatched bills equal the bill lines; NULL counts of silver and gold and
    orphan counts of gold are written beside the tables.
    """
    spark = next(iter(raw.values())).sparkSession
    bronze = land_bronze(raw, warehouse, run_ts)
    out: dict[str, DataFrame] = {f"bronze_{k}": v for k, v in bronze.items()}
    for name, df in bronze.items():  # bronze keeps every landed line
        if df.count() != raw[name].count():
            raise RuntimeError(f"bronze {name} lost lines on landing")

    def put(name: str, df: DataFrame) -> DataFrame:
        out[name] = replace_table(df, f"{warehouse}/{name.replace('_', '/', 1)}")
        return out[name]

    out |= write_silver_customers(bronze["rental_customers"].drop("ingested_at"), warehouse)
    out |= write_silver_rentals(bronze["rental_log"].drop("ingested_at"), warehouse)
    customers, valid = out["silver_customers"], out["silver_rentals"]
    out |= write_silver_billing(bronze["rental_bills"].drop("ingested_at"), valid, warehouse)
    matched = out["silver_billing"]
    depots = put("silver_depots", r.silver_depots(bronze["depots"].drop("ingested_at")))
    put("gold_dim_customer", r.customer_dimension(customers))
    put("gold_dim_depot", depots)
    days = valid.select(F.explode(F.array(F.to_date("checkout_ts"), F.to_date("checkin_ts"))).alias("day"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is not None:
        put("gold_dim_date", calendar_dimension(spark, str(span["first"]), str(span["last"])))
    fact = put("gold_fact_rental", r.rental_fact(valid))
    billing = put("gold_fact_billing", r.billing_fact(matched))
    checks = (null_counts(valid, "silver_rentals", ["rental_id", "checkout_ts", "checkin_ts", "rental_type"])
              .unionByName(null_counts(customers, "silver_customers", ["customer_id", "registered_on", "customer_type"]))
              .unionByName(null_counts(matched, "silver_billing", ["bill_id", "bill_date", "amount_inr"]))
              .unionByName(null_counts(fact, "gold_fact_rental", ["rental_id", "customer_id", "depot_code", "checkout_ts"]))
              .unionByName(null_counts(billing, "gold_fact_billing", ["bill_id", "rental_id", "amount_inr"])))
    put("checks_nulls", checks)
    put("checks_orphans", orphan_keys(fact, "customer_id", customers, "customer_id", "rental.customer_id")
        .unionByName(orphan_keys(fact, "depot_code", depots, "depot_code", "rental.depot_code"))
        .unionByName(orphan_keys(billing, "rental_id", fact, "rental_id", "billing.rental_id")))
    return out


def file_contributions(lines: DataFrame, files: DataFrame, key: str) -> DataFrame:
    """What each daily file of a source contributed: its lines and ids, and the ids that no later file sent again.

    ``files`` is the listing; a file without lines has a row of zeros.
    """
    per_id = lines.groupBy(F.col("source_file").alias("file_name"), key).agg(F.count("*").alias("lines"))
    newest = F.max("file_name").over(Window.partitionBy(key))
    counts = per_id.withColumn("is_latest", F.col("file_name") == newest).groupBy("file_name").agg(
        F.sum("lines").alias("lines"), F.count(key).alias("ids"), F.count_if(F.col("is_latest") & F.col(key).isNotNull()).alias("latest_ids"))
    found = files.select(F.col("name").alias("file_name")).join(counts, "file_name", "left").fillna(0)
    return found.withColumn("superseded_ids", F.col("ids") - F.col("latest_ids"))


def load_daily_files(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Build the rental lakehouse from a landing folder with one sub-folder of daily CSV files per source.

    Each source's files are read in one scan, whatever their number, and every table is replaced, so
    loading again changes nothing. Returns a row per file with what it contributed.
    """
    raw = {name: read_csv_glob(spark, f"{landing}/{name}/*.csv", [column for column in RAW_SCHEMAS[name] if column != "source_file"])
           for name in r.RAW_TABLES}
    tables = build(raw, warehouse)
    reports = [file_contributions(tables[f"bronze_{name}"], list_landing_files(spark, f"{landing}/{name}", "*.csv"), RAW_KEYS[name])
               .select(F.lit(name).alias("table_name"), "*") for name in r.RAW_TABLES]
    return replace_table(reduce(DataFrame.unionByName, reports), f"{warehouse}/checks/files")


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in r.RAW_TABLES}


def rental_lakehouse_build(spark: SparkSession, root: str) -> DataFrame:
    return build(_raw(spark, root), run_folder(spark, "rentals"))["gold_fact_rental"]


def silver_rental_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Valid and quarantined silver rentals together, one row per rental id."""
    return tables["silver_rentals"].unionByName(tables["silver_quarantine"].drop("quarantine_reason"))


def rental_rerun_check(spark: SparkSession, root: str) -> DataFrame:
    """Run A (all files but the newest), B (A again) and C (all files); compare silver rentals."""
    from tidelake.operators.quality import rerun_diff

    raw = _raw(spark, root)
    log = raw["rental_log"]
    newest = log.agg(F.max("source_file")).first()[0]  # a single value
    without_newest = dict(raw, rental_log=log.where(F.col("source_file") != F.lit(newest)))
    warehouse = run_folder(spark, "rentals")  # one for all runs, so a run that appended would show
    a, b, c = (silver_rental_ids(build(files, warehouse)) for files in (without_newest, without_newest, raw))
    return rerun_diff(a, b, ["rental_id"], "rerun").unionByName(rerun_diff(a, c, ["rental_id"], "new_file"))


def rental_fact_clustered(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    wh = run_folder(spark, "rentals")
    fact = r.rental_fact(r.split_rentals(r.parsed_rentals(read_table(spark, root, "rental_log")))[0])
    return cluster_by(fact, f"{wh}/gold/fact_rental_clustered", ["depot_code", "checkout_date_key"], files)


def raw_files_to_bronze_csv(spark: SparkSession, root: str) -> DataFrame:
    """Copy every raw dataset to bronze as quoted CSV under its own name; read back rental_log."""
    wh = run_folder(spark, "rentals")
    written = copy_datasets(_raw(spark, root), f"{wh}/bronze_csv")
    return read_bronze_csv(spark, written["rental_log"])

