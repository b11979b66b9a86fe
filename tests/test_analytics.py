import datetime as dt

import pytest

from farebox import jobs
from farebox.plans import analytics, checks
from tests.oracle import assert_matches, duck

ORDERED = {"max_distance_by_day", "max_tip_by_destination", "longest_ride_by_day", "busiest_pickup_zones"}


@pytest.mark.parametrize(
    "name,sql",
    [
        ("trips_within_day", analytics.TRIPS_WITHIN_DAY_SQL),
        ("max_distance_by_day", analytics.MAX_DISTANCE_BY_DAY_SQL),
        ("trips_by_passenger_count", analytics.TRIPS_BY_PASSENGER_COUNT_SQL),
        ("max_tip_by_destination", analytics.MAX_TIP_BY_DESTINATION_SQL),
        ("trips_missing_locations", analytics.TRIPS_MISSING_LOCATIONS_SQL),
        ("rides_on_day_of_month", analytics.RIDES_ON_DAY_OF_MONTH_SQL),
        ("longest_ride_by_day", analytics.LONGEST_RIDE_BY_DAY_SQL),
        ("busiest_pickup_zones", analytics.BUSIEST_PICKUP_ZONES_SQL),
        ("row_counts_per_month", checks.ROW_COUNTS_PER_MONTH_SQL),
        ("late_rows_per_file", checks.LATE_ROWS_PER_FILE_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queries_match_duckdb_statements(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_matches(getattr(jobs, name)(spark, base), base, sql, ordered=name in ORDERED)


def test_distinct_bases_on_both_layouts(spark, sf001):
    assert_matches(jobs.distinct_bases(spark, sf001), sf001, analytics.DISTINCT_BASES_SQL)
    assert_matches(jobs.distinct_bases_in_range(spark, sf001), sf001, analytics.DISTINCT_BASES_IN_RANGE_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_bases_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = duck(base).execute(analytics.DISTINCT_BASES_SQL).fetchone()[0]
    est = jobs.approx_distinct_bases(spark, base).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    exact_r = duck(base).execute(analytics.DISTINCT_BASES_IN_RANGE_SQL).fetchone()[0]
    est_r = jobs.approx_distinct_bases_in_range(spark, base).first()[0]
    assert abs(est_r - exact_r) <= 0.05 * exact_r


# Hand-built frames below hold made-up trips for the edge cases.


def test_range_end_is_midnight(spark):
    fhv = spark.createDataFrame(
        [("a", dt.datetime(2019, 3, 31, 0, 0, 0)), ("b", dt.datetime(2019, 3, 31, 0, 0, 1))],
        "affiliated_base_number string, pickup_datetime timestamp_ntz",
    )
    assert analytics.distinct_bases_in_range(fhv).first()[0] == 1


def test_distinct_bases_text_is_exact(spark):
    fhv = spark.createDataFrame([("B1",), ("b1",), ("B1 ",), (None,), ("B1",)], "affiliated_base_number string")
    assert analytics.distinct_bases(fhv).first()[0] == 3


def test_top_k_ties_take_lower_key(spark):
    rides = spark.createDataFrame([(2,), (1,), (3,), (3,), (2,), (1,)], "pulocationid int")
    zones = spark.createDataFrame(
        [(i, "B", f"Z{i}", "Yellow Zone") for i in (1, 2, 3)], "locationid int, borough string, zone string, service_zone string"
    )
    out = analytics.busiest_pickup_zones(rides, zones, k=2).collect()
    assert [r["pulocationid"] for r in out] == [1, 2]


def test_empty_input_counts_zero(spark):
    green = spark.createDataFrame(
        [], "lpep_pickup_datetime string, lpep_dropoff_datetime string, passenger_count double, trip_distance double"
    )
    assert analytics.trips_within_day(green).first()[0] == 0
    assert analytics.trips_by_passenger_count(green).count() == 0
    fhv = spark.createDataFrame([], "pulocationid double, dolocationid double")
    assert analytics.trips_missing_locations(fhv).first()[0] == 0


def test_passenger_nan_never_matches(spark):
    green = spark.createDataFrame(
        [("2019-01-01 10:00:00", float("nan")), ("2019-01-01 11:00:00", 2.0), ("2019-01-01 12:00:00", None)],
        "lpep_pickup_datetime string, passenger_count double",
    )
    assert [tuple(r) for r in analytics.trips_by_passenger_count(green).collect()] == [(2, 1)]


def test_negative_durations_count(spark):
    rides = spark.createDataFrame(
        [(dt.datetime(2021, 6, 3, 10), dt.datetime(2021, 6, 3, 9)), (dt.datetime(2021, 6, 4, 10), None)],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
    )
    out = analytics.longest_ride_by_day(rides).collect()
    assert [tuple(r) for r in out] == [(3, -1.0)]


def test_preview_is_sub_multiset(spark, sf001):
    rows = jobs.preview_rows(spark, sf001, 25)
    assert rows.count() == 25
    assert rows.exceptAll(spark.read.parquet(f"{sf001}/green_trips.parquet")).count() == 0


def test_day_parameter_accepts_unpadded_dates(spark, sf001):
    green = spark.read.parquet(f"{sf001}/green_trips.parquet")
    assert (
        analytics.trips_within_day(green, "2019-1-15").first()[0]
        == analytics.trips_within_day(green, dt.date(2019, 1, 15)).first()[0]
        == jobs.trips_within_day(spark, sf001).first()[0]
    )
