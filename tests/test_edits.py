"""Updates, deletes and new columns of a stored table, and loads of text with types."""

import pytest
from pyspark.sql import functions as F

from tidelake.operators import edits
from tidelake.plans import commerce_jobs, hotels, rental_jobs
from tidelake.sources.files import list_landing_files, read_csv_glob, read_published


def test_corrections_are_versions(spark, tmp_path):
    rows = [(1, 5, "pending"), (2, 5, "cancelled"), (3, 6, None), (4, 9, "completed"), (5, None, "pending")]
    bookings = spark.createDataFrame(rows, "booking_id int, hotel_id int, status string")
    places = spark.createDataFrame([(5, "Oslo"), (6, None)], "hotel_id int, city string")
    table = f"{tmp_path}/bookings"
    expected = [(1, 5, "completed", "Oslo"), (3, 6, None, None), (4, 9, "completed", None), (5, None, "completed", None)]
    for _ in range(2):  # a second run finds nothing to correct and makes no version
        final = hotels.correct_bookings(bookings, places, table)
        assert sorted(map(tuple, final.select("booking_id", "hotel_id", "status", "hotel_city").collect())) == expected
        log = edits.edit_log(spark, table).drop("path").orderBy("version").collect()
        assert list(map(tuple, log)) == [(1, "create", 5, 5), (2, "update", 2, 5), (3, "delete", 1, 4), (4, "fill hotel_city", 1, 4)]
    assert sorted(map(tuple, edits.read_version(spark, table, 1).collect()), key=str) == sorted(rows, key=str)
    assert edits.read_version(spark, table, 3).columns == ["booking_id", "hotel_id", "status"]
    assert {row.hotel_id: row.bookings for row in hotels.bookings_without_city(final).collect()} == {6: 1, 9: 1, None: 1}
    with pytest.raises(ValueError):
        edits.read_version(spark, table, 9)


def test_daily_files_keep_their_names_and_values(spark, tmp_path):
    """Made-up files whose names have signs that Spark writes in code."""
    names = ["rentals 2026-05-01.csv", "rentals 100%+é.csv", "rentals none.csv"]
    (tmp_path / names[0]).write_text('id,note\n1," a ""b"", c"\n2,\t\n2,x\n')
    (tmp_path / names[1]).write_text("id,note\n2,straße\n")
    (tmp_path / names[2]).write_text("id,note\n")
    lines = read_csv_glob(spark, f"{tmp_path}/*.csv", ["id", "note"])
    assert {tuple(row) for row in lines.collect()} == {
        ("1", ' a "b", c', names[0]), ("2", "\t", names[0]), ("2", "x", names[0]), ("2", "straße", names[1])}
    report = rental_jobs.file_contributions(lines, list_landing_files(spark, str(tmp_path), "*.csv"), "id").collect()
    assert {tuple(row) for row in report} == {(names[0], 3, 2, 2, 0), (names[1], 1, 1, 0, 1), (names[2], 0, 0, 0, 0)}


def test_an_export_gets_its_types_and_a_report(spark, tmp_path):
    head = "order_id,customer_id,order_date,status,order_amount,created_at,updated_at,ingest_date"
    good = "2026-01-02 03:04:05,2026-01-02 03:04:05,2026-01-03"
    (tmp_path / "export.csv").write_text(f"{head}\n1, 7 ,2026-01-02,Placed, 5.50 ,{good}\nx,,02/01/2026,,5.50 INR,,nonsense,2026-02-30\n")
    orders = commerce_jobs.load_order_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "wh"))
    assert dict(orders.dtypes) == commerce_jobs.RAW_SCHEMAS["shop_orders"]
    found = {row[0]: tuple(map(str, row)) for row in orders.collect()}
    assert found[1] == ("1", "7", "2026-01-02", "Placed", "5.50", "2026-01-02 03:04:05", "2026-01-02 03:04:05", "2026-01-03")
    assert set(found[None]) == {"None"}
    report = read_published(spark, f"{tmp_path}/wh/checks/order_export").where(F.col("unconverted") > 0).collect()
    assert {tuple(row) for row in report} == {("order_id", 1), ("order_date", 1), ("order_amount", 1), ("updated_at", 1), ("ingest_date", 1)}
