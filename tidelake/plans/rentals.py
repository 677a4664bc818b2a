"""Equipment-rental lakehouse: raw daily CSV lines to bronze, silver and gold, plus reports.

Raw tables hold one text row per CSV line with the file it came from. Silver keeps each key's row
from its latest file (file names carry the date, so text order is time order), parses text with
the ``try_*`` rules, and splits off rows that break a rule (quarantine, unmatched bills) into side
tables instead of dropping them. Gold is a rental fact, a billing fact and small dimensions.

Hot keys: one depot holds about a third of all rentals. Depots are a 12-row dimension, so joins to
them broadcast (adaptive execution picks it from the measured size), and per-depot aggregates are
combined map-side before the shuffle, so the hot depot never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.measures import add_duration, band, clip_days, half_up_mean, half_up_quotient, whole_years
from tidelake.functions.text import (date_key, extract_token, first_match, is_blank, letters_upper,
                                     parse_amount, parse_date, parse_timestamp_ntz, title_words, trim_ws)
from tidelake.operators.joins import split_matched
from tidelake.operators.windows import latest_per_key, share_of_total, top_k
from tidelake.sources.files import read_table

RAW_TABLES = ["rental_log", "rental_bills", "rental_customers", "depots"]

# Ordered (pattern, label) rules over the upper-cased letters of a spelling; first match wins.
CUSTOMER_TYPE_RULES = [
    (r"^IND", "individual"),
    (r"^(CONTR|CONTRACT|CNTR|CTR)", "contractor"),
    (r"^(COMP|CORP|CO$)", "company"),
]
RENTAL_TYPE_RULES = [
    (r"^(STANDARD|STD)", "standard"),
    (r"^(PRIORITY|PRIO|PRI)", "priority"),
]
# Accepted payer types after trimming and lower-casing.
PAYER_TYPES = ["direct", "contract", "corporate", "prepaid"]
# Tenure bands: below 1, 3 and 5 whole years, else the last.
TENURE_BOUNDS = [1, 3, 5]
TENURE_LABELS = ["Less than 1 year", "1-2 years", "3-4 years", "5+ years"]

REGISTERED_FORMATS = ["dd-MM-yyyy", "yyyy/MM/dd"]
ISO_DATE = "yyyy-MM-dd"
WINDOW_LO = "2026-06-01 00:00:00"
WINDOW_HI = "2026-07-01 00:00:00"
TENURE_AS_OF = "2026-06-30"
QUARANTINE_REASON = "checkin_before_checkout"
UNMATCHED_REASON = "rental_not_found"

RENTAL_COLUMNS = ["rental_id", "customer_id", "depot_code", "asset_id", "checkout_ts", "checkin_ts",
                  "rental_type", "source_file"]


def _latest_file(df: DataFrame, key: Column | str, tiebreak: list[str]) -> DataFrame:
    """Each key's row from the greatest source_file; of several within a file, the greatest ``tiebreak`` values."""
    k = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn("_k", k)
    order = [F.col("source_file").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    return latest_per_key(keyed, ["_k"], order).drop("_k")


# ---------------------------------------------------------------- silver


def silver_customers(raw: DataFrame) -> DataFrame:
    """Latest file's row per customer; tidy names and cities; two date formats; mapped type."""
    one = _latest_file(raw, "customer_id", ["customer_name", "registered_on", "kyc_verified_on",
                                            "customer_type", "city"])
    return one.select(
        "customer_id",
        title_words("customer_name").alias("customer_name"),
        parse_date("registered_on", REGISTERED_FORMATS).alias("registered_on"),
        parse_date("kyc_verified_on", [ISO_DATE]).alias("kyc_verified_on"),
        first_match(letters_upper("customer_type"), CUSTOMER_TYPE_RULES).alias("customer_type"),
        title_words("city").alias("city"),
        "source_file")


def unread_customer_dates(raw: DataFrame) -> DataFrame:
    """Per date column of the raw customer lines: filled values that each format, and all, fail to read."""
    out = None
    for column, formats in (("registered_on", REGISTERED_FORMATS), ("kyc_verified_on", [ISO_DATE])):
        filled = ~is_blank(column)
        failed = [F.count_if(filled & parse_date(column, [one]).isNull()) for one in formats]
        part = raw.agg(F.count_if(filled).alias("filled"), F.array(*failed).alias("unread_by_format"),
                       F.count_if(filled & parse_date(column, formats).isNull()).alias("unread"))
        part = part.select(F.lit(column).alias("column_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def unmapped_types(raw: DataFrame, column: str, key: str, rules) -> DataFrame:
    """Raw spellings that the type rules map to nothing, NULL and blank ones too, with their lines and ids."""
    unmapped = raw.where(first_match(letters_upper(column), rules).isNull())
    return unmapped.groupBy(F.col(column).alias("raw_value")).agg(
        F.count("*").alias("lines"), F.countDistinct(key).alias("ids")).select(F.lit(column).alias("column_name"), "*")


def rental_unmapped_types_query(spark: SparkSession, root: str) -> DataFrame:
    """Customer and rental type spellings that silver maps to no standard value."""
    return unmapped_types(_t(spark, root, "rental_customers"), "customer_type", "customer_id", CUSTOMER_TYPE_RULES).unionByName(
        unmapped_types(_t(spark, root, "rental_log"), "rental_type", "rental_id", RENTAL_TYPE_RULES))


def parsed_rentals(raw: DataFrame) -> DataFrame:
    """Latest file's row per rental, timestamps parsed and rental type mapped (before the split)."""
    one = _latest_file(raw, "rental_id", ["customer_id", "depot_code", "asset_id", "checkout_ts",
                                          "checkin_ts", "rental_type"])
    return one.select(
        "rental_id", "customer_id", "depot_code", "asset_id",
        parse_timestamp_ntz("checkout_ts").alias("checkout_ts"),
        parse_timestamp_ntz("checkin_ts").alias("checkin_ts"),
        first_match(letters_upper("rental_type"), RENTAL_TYPE_RULES).alias("rental_type"),
        "source_file")


def checkin_before_checkout(df: DataFrame) -> Column:
    """TRUE only when both timestamps exist and check-in is earlier; NULL otherwise."""
    return F.col("checkin_ts") < F.col("checkout_ts")


def split_rentals(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined). Only a TRUE rule result quarantines, so open rentals stay valid."""
    bad = F.coalesce(checkin_before_checkout(parsed), F.lit(False))
    valid = parsed.where(~bad)
    quarantined = parsed.where(bad).withColumn("quarantine_reason", F.lit(QUARANTINE_REASON))
    return valid, quarantined


def parsed_bills(raw: DataFrame) -> DataFrame:
    """Every bill line, date and rupee amount parsed, payer type trimmed and lower-cased."""
    return raw.select(
        "bill_id", "rental_id",
        parse_date("bill_date", [ISO_DATE]).alias("bill_date"),
        parse_amount("amount_inr").alias("amount_inr"),
        F.lower(F.trim("payer_type")).alias("payer_type"),
        "source_file")


def split_bills(bills: DataFrame, valid_rentals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched bills enriched from their valid rental, unmatched bills with a reason)."""
    return split_matched(bills, valid_rentals, ["rental_id"],
                         ["customer_id", "depot_code", "asset_id", "checkout_ts", "checkin_ts", "rental_type"],
                         UNMATCHED_REASON)


def silver_depots(raw: DataFrame) -> DataFrame:
    """Trimmed codes, names and zones; fleet size as an integer; latest file's row per trimmed code."""
    one = _latest_file(raw, trim_ws("depot_code"), ["depot_code", "depot_name", "zone", "fleet_size"])
    return one.select(trim_ws("depot_code").alias("depot_code"), trim_ws("depot_name").alias("depot_name"),
                      trim_ws("zone").alias("zone"), trim_ws("fleet_size").try_cast("int").alias("fleet_size"))


# ---------------------------------------------------------------- gold


def customer_dimension(customers: DataFrame, as_of: str = TENURE_AS_OF) -> DataFrame:
    """Customers with whole years of tenure as of a date and a tenure band."""
    years = whole_years("registered_on", as_of)
    return customers.select("customer_id", "customer_name", "registered_on", "kyc_verified_on",
                            "customer_type", "city", years.alias("tenure_years"),
                            band(years, TENURE_BOUNDS, TENURE_LABELS).alias("tenure_band"))


def rental_fact(valid: DataFrame, lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """One row per valid rental: date keys, asset type, duration, returned flag, days in window."""
    duration, returned = add_duration("checkout_ts", "checkin_ts")
    return valid.select(
        "rental_id", "customer_id", "depot_code", "asset_id",
        F.coalesce(extract_token("asset_id", r"^([A-Za-z]+)"), F.lit("")).alias("asset_type"),
        date_key("checkout_ts").alias("checkout_date_key"),
        date_key("checkin_ts").alias("checkin_date_key"),
        "checkout_ts", "checkin_ts", "rental_type",
        duration.alias("rental_duration_days"),
        returned.alias("is_returned"),
        clip_days("checkout_ts", "checkin_ts", lo, hi).alias("asset_days_in_window"))


def billing_fact(matched: DataFrame) -> DataFrame:
    """One row per matched bill with a date key and the rental's customer and depot."""
    return matched.select("bill_id", "rental_id", "customer_id", "depot_code",
                          date_key("bill_date").alias("bill_date_key"), "bill_date", "amount_inr",
                          "payer_type")


# ---------------------------------------------------------------- reports


def avg_duration_by_asset(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("is_returned") == 1).groupBy("asset_type")
            .agg(half_up_mean("rental_duration_days", 2).cast("double").alias("avg_duration_days"),
                 F.count(F.lit(1)).alias("rentals")))


def depot_utilisation(fact: DataFrame, depots: DataFrame, days: int = 30) -> DataFrame:
    """Asset-days inside the window over fleet size x days, per depot with rentals."""
    used = fact.groupBy("depot_code").agg(F.sum("asset_days_in_window").alias("_used"))
    joined = used.join(depots.select("depot_code", "depot_name", "fleet_size"), "depot_code")
    per = joined.groupBy("depot_name", "fleet_size").agg(F.sum("_used").alias("_used"))
    capacity = F.col("fleet_size").cast("decimal(20,0)") * F.lit(days)
    pct = F.when(F.coalesce(F.col("fleet_size"), F.lit(0)) != 0,
                 half_up_quotient(F.col("_used") * 100, capacity, 1)).cast("double")
    return per.select("depot_name", "fleet_size",
                      F.round("_used", 1).cast("double").alias("asset_days_used"),
                      pct.alias("utilisation_pct"))


def revenue_by_payer(bills: DataFrame) -> DataFrame:
    return bills.groupBy("payer_type").agg(
        F.count(F.lit(1)).alias("bills"),
        F.round(F.sum("amount_inr"), 0).cast("decimal(28,0)").alias("revenue"),
        half_up_mean("amount_inr", 0).cast("decimal(28,0)").alias("avg_bill"))


def revenue_per_rental_by_depot(bills: DataFrame, fact: DataFrame, depots: DataFrame) -> DataFrame:
    joined = (bills.select("rental_id", "amount_inr")
              .join(fact.select("rental_id", "depot_code"), "rental_id")
              .join(depots.select("depot_code", "depot_name"), "depot_code"))
    per = joined.groupBy("depot_name").agg(F.count(F.lit(1)).alias("bills"),
                                           F.sum("amount_inr").alias("_rev"),
                                           F.countDistinct("rental_id").alias("_rentals"))
    return per.select("depot_name", "bills",
                      F.round("_rev", 0).cast("decimal(28,0)").alias("revenue"),
                      half_up_quotient(F.col("_rev"), F.col("_rentals"), 0).cast("decimal(28,0)")
                      .alias("revenue_per_rental"))


def open_rentals_by_depot(fact: DataFrame, depots: DataFrame) -> DataFrame:
    open_ = fact.where(F.col("is_returned") == 0).groupBy("depot_code").agg(F.count(F.lit(1)).alias("open_rentals"))
    return open_.join(depots.select("depot_code", "depot_name"), "depot_code") \
        .select("depot_code", "depot_name", "open_rentals")


def rental_type_mix(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy("rental_type").agg(F.count(F.lit(1)).alias("rentals"))
    return share_of_total(counts, "rentals", "share_pct", 1)


def oldest_open_rentals(fact: DataFrame, k: int = 20) -> DataFrame:
    open_ = fact.where((F.col("is_returned") == 0) & F.col("checkout_ts").isNotNull()) \
        .select("rental_id", "customer_id", "depot_code", "asset_id", "checkout_ts")
    best = top_k(open_, [F.col("checkout_ts").asc(), F.col("rental_id").asc()], k)
    return best.select(F.col("rank").cast("int"), "rental_id", "customer_id", "depot_code", "asset_id",
                       "checkout_ts")


def null_filter_impact(parsed: DataFrame) -> DataFrame:
    """Rows a naive check-in filter keeps against the null-safe quarantine, in one pass."""
    bad = checkin_before_checkout(parsed)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("checkin_ts") >= F.col("checkout_ts")).alias("naive_kept"),
        F.count_if(~F.coalesce(bad, F.lit(False))).alias("safe_kept"),
        F.count_if(bad).alias("quarantined"))
    return counts.withColumn("saved", F.col("safe_kept") - F.col("naive_kept"))


def duplicate_rentals(raw: DataFrame) -> DataFrame:
    per = raw.groupBy("rental_id").agg(F.count(F.lit(1)).alias("rows"),
                                       F.countDistinct("source_file").alias("files"))
    return per.where("rows > 1").withColumn("excess", F.col("rows") - 1)


def _failure_counts(df: DataFrame, table: str, column: str, parsed: Column,
                    first: Column | None = None) -> DataFrame:
    non_blank = ~is_blank(column)
    aggs = [F.count_if(non_blank).alias("non_blank"),
            F.count_if(non_blank & parsed.isNull()).alias("failures"),
            (F.count_if(non_blank & first.isNull()) if first is not None
             else F.lit(None).cast("bigint")).alias("first_format_failures")]
    return df.agg(*aggs).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def parse_failures(log: DataFrame, bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Non-blank values that parse to NULL under the silver rules, per checked column."""
    parts = [
        _failure_counts(customers, "rental_customers", "registered_on",
                        parse_date("registered_on", REGISTERED_FORMATS),
                        parse_date("registered_on", REGISTERED_FORMATS[:1])),
        _failure_counts(customers, "rental_customers", "kyc_verified_on", parse_date("kyc_verified_on", [ISO_DATE])),
        _failure_counts(log, "rental_log", "checkout_ts", parse_timestamp_ntz("checkout_ts")),
        _failure_counts(log, "rental_log", "checkin_ts", parse_timestamp_ntz("checkin_ts")),
        _failure_counts(bills, "rental_bills", "bill_date", parse_date("bill_date", [ISO_DATE])),
        _failure_counts(bills, "rental_bills", "amount_inr", parse_amount("amount_inr")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payer_type_values(raw_bills: DataFrame) -> DataFrame:
    per = raw_bills.groupBy("payer_type").agg(F.count(F.lit(1)).alias("rows"))
    cleaned = F.lower(F.trim("payer_type"))
    return per.select("payer_type", "rows", cleaned.alias("cleaned"),
                      (cleaned.isNull() | cleaned.isin(*PAYER_TYPES)).alias("accepted"))


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(key)).distinct()
    flagged = child.select(key).join(keys.withColumn("_p", F.lit(True)), key, "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col(key).isNotNull() & F.col("_p").isNull()).alias("orphans"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).select(F.lit(name).alias("relationship"), "*")


def orphan_keys(fact: DataFrame, bills: DataFrame, customers: DataFrame, depots: DataFrame) -> DataFrame:
    return (_orphans(fact, "customer_id", customers, "customer_id", "rental.customer_id")
            .unionByName(_orphans(fact, "depot_code", depots, "depot_code", "rental.depot_code"))
            .unionByName(_orphans(bills, "rental_id", fact, "rental_id", "billing.rental_id")))


def fact_rules() -> list[tuple[str, Column]]:
    """Range and cross-column rules over the rental fact; a NULL comparison is not a breach."""
    return [
        ("returned_without_duration", (F.col("is_returned") == 1) & F.col("rental_duration_days").isNull()),
        ("open_with_duration", (F.col("is_returned") == 0) & F.col("rental_duration_days").isNotNull()),
        ("negative_duration", F.col("rental_duration_days") < 0),
        ("window_days_out_of_range", (F.col("asset_days_in_window") < 0) | (F.col("asset_days_in_window") > 30)),
        ("checkin_key_mismatch", F.col("checkin_date_key").isNull() != F.col("checkin_ts").isNull()),
        ("missing_checkout", F.col("checkout_ts").isNull()),
        ("unmapped_rental_type", F.col("rental_type").isNull()),
    ]


def rule_violations(fact: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Violations per rule from one aggregate pass, unpivoted to one row per rule."""
    rules = rules if rules is not None else fact_rules()
    wide = fact.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    return wide.unpivot([], [name for name, _ in rules], "rule", "violations")


def billing_reconciliation(all_bills: DataFrame, matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("bills"),
                      F.coalesce(F.sum("amount_inr"), F.lit(0)).cast("decimal(28,2)").alias("amount")) \
            .select(F.lit(name).alias("side"), "bills", "amount")
    return side(all_bills, "all").unionByName(side(matched, "matched")).unionByName(side(unmatched, "unmatched"))


# ---------------------------------------------------------------- queries over a source root


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return split_rentals(parsed_rentals(_t(spark, root, "rental_log")))[0]


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return rental_fact(_valid(spark, root))


def _billing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return split_bills(parsed_bills(_t(spark, root, "rental_bills")), _valid(spark, root))


def rental_silver_customers_query(spark: SparkSession, root: str) -> DataFrame:
    return silver_customers(_t(spark, root, "rental_customers"))


def rental_silver_rentals_query(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root).select(*RENTAL_COLUMNS)


def rental_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    return split_rentals(parsed_rentals(_t(spark, root, "rental_log")))[1]


def rental_silver_billing_query(spark: SparkSession, root: str) -> DataFrame:
    return _billing(spark, root)[0]


def rental_silver_depots_query(spark: SparkSession, root: str) -> DataFrame:
    return silver_depots(_t(spark, root, "depots"))


def rental_customer_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_dimension(silver_customers(_t(spark, root, "rental_customers")))


def rental_gold_fact_query(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root)


def rental_billing_fact_query(spark: SparkSession, root: str) -> DataFrame:
    return billing_fact(_billing(spark, root)[0])


def rental_avg_duration_by_asset_query(spark: SparkSession, root: str) -> DataFrame:
    return avg_duration_by_asset(_fact(spark, root))


def depot_utilisation_query(spark: SparkSession, root: str) -> DataFrame:
    return depot_utilisation(_fact(spark, root), silver_depots(_t(spark, root, "depots")))


def revenue_by_payer_query(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_payer(billing_fact(_billing(spark, root)[0]))


def revenue_per_rental_by_depot_query(spark: SparkSession, root: str) -> DataFrame:
    return revenue_per_rental_by_depot(billing_fact(_billing(spark, root)[0]), _fact(spark, root),
                                       silver_depots(_t(spark, root, "depots")))


def open_rentals_by_depot_query(spark: SparkSession, root: str) -> DataFrame:
    return open_rentals_by_depot(_fact(spark, root), silver_depots(_t(spark, root, "depots")))


def rental_type_mix_query(spark: SparkSession, root: str) -> DataFrame:
    return rental_type_mix(_fact(spark, root))


def oldest_open_rentals_query(spark: SparkSession, root: str) -> DataFrame:
    return oldest_open_rentals(_fact(spark, root))


def null_filter_impact_query(spark: SparkSession, root: str) -> DataFrame:
    return null_filter_impact(parsed_rentals(_t(spark, root, "rental_log")))


def rental_duplicate_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rentals(_t(spark, root, "rental_log"))


def rental_parse_failures_query(spark: SparkSession, root: str) -> DataFrame:
    return parse_failures(_t(spark, root, "rental_log"), _t(spark, root, "rental_bills"),
                          _t(spark, root, "rental_customers"))


def payer_type_values_query(spark: SparkSession, root: str) -> DataFrame:
    return payer_type_values(_t(spark, root, "rental_bills"))


def rental_orphan_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return orphan_keys(_fact(spark, root), billing_fact(_billing(spark, root)[0]),
                       silver_customers(_t(spark, root, "rental_customers")),
                       silver_depots(_t(spark, root, "depots")))


def rental_rule_violations_query(spark: SparkSession, root: str) -> DataFrame:
    return rule_violations(_fact(spark, root))


def billing_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    bills = parsed_bills(_t(spark, root, "rental_bills"))
    matched, unmatched = split_bills(bills, _valid(spark, root))
    return billing_reconciliation(bills, matched, unmatched)


def rental_unmatched_bills_query(spark: SparkSession, root: str) -> DataFrame:
    """Bills without a valid rental (unknown or quarantined), with the reason, repeats kept."""
    return _billing(spark, root)[1]


def rental_depot_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    """Depot dimension: one row per trimmed depot code with name, zone and fleet size."""
    return silver_depots(_t(spark, root, "depots"))


# ---------------------------------------------------------------- demand


def depot_peak_demand(rentals: DataFrame, depots: DataFrame) -> DataFrame:
    """The most assets each depot had out at once, since when, and whether that exceeds its fleet.

    An asset is out from checkout until just before check-in, or for good without one. Checkouts
    count +1 and returns -1; the assets out are the running sum. It is taken day by day on top of
    each day's opening count, so a busy depot is spread over many tasks.
    """
    out = rentals.where("checkout_ts IS NOT NULL AND NOT checkin_ts <=> checkout_ts")
    moves = (out.select("depot_code", F.col("checkout_ts").alias("at"), F.lit(1).alias("move"))
             .unionByName(out.where("checkin_ts IS NOT NULL").select("depot_code", F.col("checkin_ts").alias("at"), F.lit(-1).alias("move")))
             .groupBy("depot_code", F.to_date("at").alias("day"), "at").agg(F.sum("move").alias("move")))
    earlier = Window.partitionBy("depot_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (moves.groupBy("depot_code", "day").agg(F.sum("move").alias("move"))  # one row per depot and day
               .select("depot_code", "day", F.coalesce(F.sum("move").over(earlier), F.lit(0)).alias("opening")))
    so_far = Window.partitionBy("depot_code", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = moves.join(opening, ["depot_code", "day"]).select(
        "depot_code", "at", (F.col("opening") + F.sum("move").over(so_far)).alias("assets_out"))
    # The smallest (-assets, time) is the greatest number of assets at its first instant.
    peaks = counts.groupBy("depot_code").agg(F.min(F.struct((-F.col("assets_out")).alias("negated"), "at")).alias("peak"))
    peak_out = -F.col("peak.negated")
    return peaks.join(depots, "depot_code").select(
        "depot_code", "depot_name", "fleet_size", peak_out.alias("peak_out"), F.col("peak.at").alias("peak_from"),
        (peak_out > F.col("fleet_size")).alias("over_fleet"))


def depot_peak_demand_query(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = split_rentals(parsed_rentals(_t(spark, root, "rental_log")))
    return depot_peak_demand(valid, silver_depots(_t(spark, root, "depots")))
