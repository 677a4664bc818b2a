"""Loads of the ticketing warehouse: keys stay, only new members and tickets are added."""

import datetime as dt

from tidelake.plans import airline


def delivery(spark, passengers, bookings, airports=("AMS", "OSL")):
    """Made-up airports, one flight from the first to the second airport, passengers by id, and bookings."""
    places = [(code, code, f"city of {code}", "north") for code in airports]
    day = dt.date(2024, 5, 1)
    return {
        "passengers": spark.createDataFrame([(i, f"p{i}", "AMS") for i in passengers], "passenger_id int, name string, home_airport_code string"),
        "airports": spark.createDataFrame(places, "airport_code string, airport_name string, city string, country string"),
        "aircraft": spark.createDataFrame([("A1",), ("A1",), (None,)], "aircraft_code string"),
        "flights": spark.createDataFrame([(7, "A1", "AMS", "OSL"), (8, "A1", "AMS", "ROM")],
                                         "flight_id int, aircraft_code string, origin_airport_code string, dest_airport_code string"),
        "bookings": spark.createDataFrame([(i, p, f, day if f else None, day, 10) for i, p, f in bookings],
                                          "booking_id int, passenger_id int, flight_id int, booking_date date, travel_date date, fare int"),
    }


def test_a_second_load_adds_only_what_is_new(spark, tmp_path):
    first = delivery(spark, [3, 1], [(10, 1, 7), (11, 2, 7), (12, 3, 8), (13, 1, None)])
    second = delivery(spark, [2, 3, 1], [(10, 1, 7), (11, 2, 7), (12, 3, 8), (14, 3, 7), (14, 3, 7)], ("OSL", "AMS", "ROM"))
    tables = airline.load_tickets(1, str(tmp_path), **first)
    keys = {row.passenger_id: row.passenger_key for row in tables["dim_passenger"].collect()}
    assert keys == {1: 1, 3: 2}
    assert [row.booking_id for row in tables["fact_ticket"].collect()] == [10]

    for _ in range(2):  # the same delivery again changes nothing
        tables = airline.load_tickets(2, str(tmp_path), **second)
        assert {row.passenger_id: row.passenger_key for row in tables["dim_passenger"].collect()} == keys | {2: 3}
        assert {row.airport_code: row.airport_key for row in tables["dim_airport"].collect()} == {"AMS": 1, "OSL": 2, "ROM": 3}
        assert tables["dim_country"].count() == 1 and tables["dim_city"].count() == 3 and tables["dim_date"].count() == 1
        found = airline.tickets_with_names(tables).collect()
        assert {(row.booking_id, row.load_number, row.passenger_name, row.origin, row.destination) for row in found} == {
            (10, 1, "p1", "AMS", "OSL"), (11, 2, "p2", "AMS", "OSL"), (12, 2, "p3", "AMS", "ROM"), (14, 2, "p3", "AMS", "OSL")}
        assert len(found) == 4
    loads = tables["loads"].orderBy("load_number", "tickets_added").collect()
    assert [tuple(row) for row in loads] == [(1, 4, 1), (2, 5, 0), (2, 5, 3)]


def test_a_load_reads_its_bookings_twice(spark, tmp_path):
    """Once for their dates and number, once for the tickets."""
    first = delivery(spark, [1, 2], [(10, 1, 7), (11, 2, 7), (12, 1, 7), (13, 1, None)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    bookings = first["bookings"]
    tables = airline.load_tickets(1, str(tmp_path), **first | {"bookings": bookings.mapInPandas(counted, bookings.schema)})
    assert [tuple(row) for row in tables["loads"].collect()] == [(1, 4, 3)]
    assert read.value == 2 * 4


def test_tickets_are_not_shuffled_to_look_up_their_airports(spark, tmp_path):
    tables = airline.load_tickets(1, str(tmp_path), **delivery(spark, [1, 2], [(10, 1, 7), (11, 2, 7), (12, 1, None)]))
    tables["dim_airport"] = tables["dim_airport"].union(spark.createDataFrame([("BGO", "BGO", None, 3)], tables["dim_airport"].schema))
    named = airline.tickets_with_names(tables)
    assert "hashpartitioning" not in named._jdf.queryExecution().executedPlan().toString()
    assert sorted((row.booking_id, row.origin, row.origin_country, row.destination) for row in named.collect()) == [
        (10, "AMS", "north", "OSL"), (11, "AMS", "north", "OSL")]
