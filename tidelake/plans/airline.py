"""Airline ticketing warehouse: dimensions with surrogate keys, snowflaked geography, the ticket
fact through key lookups, and passenger history (type-2).

Inputs are bronze tables: passengers, airports (code, name, city, country), aircraft, flights and
bookings, plus a batch of passenger updates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.dimensions import append_unseen, load_dimension, observed_date_dimension
from tidelake.operators.joins import flatten_snowflake
from tidelake.operators.quality import scd2_violations
from tidelake.operators.scd2 import scd2_apply, scd2_init
from tidelake.sources.files import read_if_present, stored_once, write_parquet

PASSENGER_TRACKED = ["home", "tier"]
TICKETING_TABLES = ["dim_country", "dim_city", "dim_airport", "dim_aircraft", "dim_passenger", "dim_flight", "dim_date",
                    "fact_ticket", "loads"]


def passenger_history(passengers: DataFrame, updates: DataFrame, start_ts: str, load_ts: str) -> DataFrame:
    """Version passengers: a changed home or tier closes the current row and opens a new one."""
    history = scd2_init(passengers, start_ts)
    out = scd2_apply(history, updates, ["passenger_id"], PASSENGER_TRACKED, load_ts)
    if not scd2_violations(out, ["passenger_id"]).isEmpty():
        raise RuntimeError("passenger history has keys without exactly one current row")
    return out


def current_row_violations(history: DataFrame) -> DataFrame:
    return scd2_violations(history, ["passenger_id"]).select("passenger_id", "current_rows", "total_rows")


def observed_dates(date_columns: Sequence[DataFrame]) -> DataFrame:
    """Calendar rows for the dates that occur in the given columns."""
    out = observed_date_dimension(date_columns)
    return out.select(F.col("date_key").cast("int"), "full_date", F.col("year").cast("int"),
                      F.col("quarter").cast("int"), F.col("month").cast("int"), "month_name",
                      F.col("day").cast("int"), "day_name", F.col("iso_week").cast("int"), "is_weekend")


def snowflake_geography(flat: DataFrame, existing_countries: DataFrame | None = None,
                        existing_cities: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split (city, country) into a country table and a city table keyed to its country; only
    unseen members get new surrogate keys. A city is unique within its country."""
    countries = load_dimension(flat.select(F.col("country").alias("country_name")).distinct(),
                               ["country_name"], "country_key", existing_countries)
    city_rows = (flat.select(F.col("city").alias("city_name"), F.col("country").alias("country_name")).distinct()
                 .join(countries.select("country_name", "country_key"), "country_name")
                 .select("city_name", "country_key"))
    cities = load_dimension(city_rows, ["country_key", "city_name"], "city_key", existing_cities)
    return countries, cities


def flatten_geography(leaf: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Rejoin leaf rows, cities and countries into one flat row (inner joins)."""
    return flatten_snowflake(leaf, [(cities, "city_key", "city_key"), (countries, "country_key", "country_key")])


def load_geography(airports: DataFrame, warehouse: str) -> DataFrame:
    """Add unseen countries, cities and airports to their stored tables; returns the airports.

    ``airports``: airport_code, airport_name, city, country. Each table points to the one above it.
    """
    countries = append_unseen(airports.select(F.col("country").alias("country_name")), ["country_name"],
                              f"{warehouse}/dim_country", "country_key")
    placed = airports.join(countries, F.col("country") == F.col("country_name"))
    cities = append_unseen(placed.select("country_key", F.col("city").alias("city_name")), ["country_key", "city_name"],
                           f"{warehouse}/dim_city", "city_key")
    placed = placed.join(cities, [placed["country_key"] == cities["country_key"], F.col("city") == F.col("city_name")])
    return append_unseen(placed.select("airport_code", "airport_name", "city_key"), ["airport_code"],
                         f"{warehouse}/dim_airport", "airport_key")


def load_tickets(load_number: int, warehouse: str, passengers: DataFrame, airports: DataFrame, aircraft: DataFrame,
                 flights: DataFrame, bookings: DataFrame) -> dict[str, DataFrame]:
    """Add what is new in one delivery to the stored ticketing warehouse; returns its tables.

    Dimensions gain their unseen members, and the ticket fact the bookings that it lacks. Facts hold
    surrogate keys, measures and the load that added them. A booking without a date, or whose
    passenger, flight or airports are not in the warehouse, stays out; a later load that delivers it
    again, with what it lacked, adds it. ``loads`` has one row per load: bookings delivered, tickets added.

    Inputs: airports as in ``load_geography``; passengers with passenger_id and home_airport_code;
    aircraft with aircraft_code; flights with flight_id, aircraft_code, origin_airport_code and
    dest_airport_code; bookings with booking_id, passenger_id, flight_id, booking_date and travel_date.
    All other columns are kept, as attributes or measures.
    """
    spark = bookings.sparkSession
    dim_airport = load_geography(airports, warehouse)

    def airport_key(role: str) -> DataFrame:
        return dim_airport.select(F.col("airport_code").alias(f"{role}_airport_code"), F.col("airport_key").alias(f"{role}_airport_key"))

    dim_aircraft = append_unseen(aircraft, ["aircraft_code"], f"{warehouse}/dim_aircraft", "aircraft_key")
    at_home = passengers.join(airport_key("home"), "home_airport_code", "left").drop("home_airport_code")
    dim_passenger = append_unseen(at_home, ["passenger_id"], f"{warehouse}/dim_passenger", "passenger_key")
    routes = (flights.join(airport_key("origin"), "origin_airport_code").join(airport_key("dest"), "dest_airport_code")
              .join(dim_aircraft.select("aircraft_code", "aircraft_key"), "aircraft_code")
              .drop("origin_airport_code", "dest_airport_code", "aircraft_code"))
    dim_flight = append_unseen(routes, ["flight_id"], f"{warehouse}/dim_flight", "flight_key")
    # One pass over the bookings gives both their dates and their number.
    days = stored_once(bookings.groupBy(F.col("booking_date").cast("date"), F.col("travel_date").cast("date"))
                       .agg(F.count(F.lit(1)).alias("bookings")).toDF("booking_date", "travel_date", "bookings"), "booking-days")
    dates = observed_dates([days.select("booking_date"), days.select("travel_date")])
    dim_date = append_unseen(dates, ["date_key"], f"{warehouse}/dim_date")

    def date_key(role: str) -> DataFrame:
        return dim_date.select(F.col("full_date").alias(f"{role}_date"), F.col("date_key").alias(f"{role}_date_key"))

    tickets = (
        bookings.join(dim_flight.select("flight_id", "flight_key", "aircraft_key", "origin_airport_key", "dest_airport_key"), "flight_id")
        .join(dim_passenger.select("passenger_id", "passenger_key", "home_airport_key"), "passenger_id")
        .join(date_key("booking"), "booking_date").join(date_key("travel"), "travel_date")
        .drop("passenger_id", "flight_id", "booking_date", "travel_date")
        .withColumns({"ticket_count": F.lit(1), "load_number": F.lit(load_number)})
    )
    known = read_if_present(spark, f"{warehouse}/fact_ticket")
    before = 0 if known is None else known.count()
    fact_ticket = append_unseen(tickets, ["booking_id"], f"{warehouse}/fact_ticket")
    delivered = days.agg(F.sum("bookings")).first()[0] or 0  # a single value
    log = [(load_number, delivered, fact_ticket.count() - before)]
    spark.createDataFrame(log, "load_number int, bookings long, tickets_added long").coalesce(1).write.mode("append").parquet(f"{warehouse}/loads")
    return {name: spark.read.parquet(f"{warehouse}/{name}") for name in TICKETING_TABLES}


def tickets_with_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored ticket with its business keys, names and dates, read back through its surrogate keys."""
    cities = tables["dim_city"].join(tables["dim_country"], "country_key")
    # Stored, airports have a known size. Spark takes unstored joins for far larger than they are, and would shuffle the tickets by airport.
    places = stored_once(tables["dim_airport"].join(cities, "city_key").select("airport_key", "airport_name", "country_name"), "airport-places")
    origins = places.select(F.col("airport_key").alias("origin_airport_key"), F.col("airport_name").alias("origin"),
                            F.col("country_name").alias("origin_country"))
    destinations = places.select(F.col("airport_key").alias("dest_airport_key"), F.col("airport_name").alias("destination"))
    dates = tables["dim_date"].select("date_key", "full_date")
    return (
        tables["fact_ticket"]
        .join(tables["dim_passenger"].select("passenger_key", "passenger_id", F.col("name").alias("passenger_name")), "passenger_key")
        .join(tables["dim_flight"].select("flight_key", "flight_id"), "flight_key")
        .join(tables["dim_aircraft"].select("aircraft_key", "aircraft_code"), "aircraft_key")
        .join(origins, "origin_airport_key").join(destinations, "dest_airport_key")
        .join(dates.toDF("booking_date_key", "booking_date"), "booking_date_key")
        .join(dates.toDF("travel_date_key", "travel_date"), "travel_date_key")
    )


def load_warehouse(warehouse: str, passengers: DataFrame, airports: DataFrame, aircraft: DataFrame, flights: DataFrame,
                   bookings: DataFrame, updates: DataFrame, start_ts: str, load_ts: str) -> dict[str, DataFrame]:
    """The first load of a warehouse: dimensions, ticket fact and passenger history, all stored."""
    tables = load_tickets(1, warehouse, passengers, airports, aircraft, flights, bookings)
    history = passenger_history(passengers.select("passenger_id", "name", "home", "tier"), updates, start_ts, load_ts)
    return tables | {"passenger_history": write_parquet(history, f"{warehouse}/passenger_history")}
