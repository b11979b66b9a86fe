"""Parameterised questions about trips.

Each function takes the raw tables it reads and returns a DataFrame. Literal
defaults are the usual examples; every one is a parameter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.trips import date_of, day_of_month, duration_hours, parse_trip_time
from farebox.operators.relational import attach_zone, sort_desc, top_k, within_time_range

DEFAULT_RANGE = ("2019-03-01 00:00:00", "2019-03-31 00:00:00")


def _iso_day(day: str | dt.date) -> str:
    """``day`` as ``yyyy-MM-dd``; fails on text that is not a calendar date."""
    if isinstance(day, dt.date):
        return day.isoformat()
    parts = [int(p) for p in str(day).split("-")]
    return dt.date(*parts).isoformat()


def _day(day: str | dt.date) -> F.Column:
    return F.lit(_iso_day(day)).cast(T.DateType())


def _on_day_text(text_col: str, day: str | dt.date) -> F.Column:
    """Prefix test on trip-time text that Parquet can use to skip row groups."""
    return F.col(text_col).startswith(_iso_day(day))


def trips_within_day(green: DataFrame, day: str | dt.date = "2019-01-15") -> DataFrame:
    """Count trips whose pickup and dropoff both fall on ``day``; rows without dropoff never count."""
    pickup = parse_trip_time("lpep_pickup_datetime")
    dropoff = parse_trip_time("lpep_dropoff_datetime")
    return green.where(
        _on_day_text("lpep_pickup_datetime", day)
        & (date_of(pickup) == _day(day))
        & (date_of(dropoff) == _day(day))
    ).agg(F.count(F.lit(1)).alias("trip_count"))


def max_distance_by_day(green: DataFrame) -> DataFrame:
    """Longest trip distance per pickup date, largest first, ties by earlier date."""
    out = green.groupBy(date_of(parse_trip_time("lpep_pickup_datetime")).alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_distance")
    )
    return sort_desc(out, "max_distance", ["pickup_date"], nulls_first=True)


def trips_by_passenger_count(
    green: DataFrame, day: str | dt.date = "2019-01-01", sizes: Sequence[int] = (2, 3)
) -> DataFrame:
    """Trips per chosen party size picked up on ``day``; sizes with no trips give no row."""
    pickup = parse_trip_time("lpep_pickup_datetime")
    return (
        green.where(
            _on_day_text("lpep_pickup_datetime", day)
            & (date_of(pickup) == _day(day))
            & F.col("passenger_count").isin([float(s) for s in sizes])
        )
        .groupBy(F.col("passenger_count").cast(T.LongType()).alias("passenger_count"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def max_tip_by_destination(green: DataFrame, zones: DataFrame, zone: str = "Astoria") -> DataFrame:
    """Largest tip per (pickup id, dropoff id) for trips picked up in zones named ``zone``.

    Trips are narrowed to the named pickup zones with a broadcast semi-join and
    aggregated before the dropoff names are attached, so only one row per id
    pair meets the lookup. Null and unmatched dropoffs keep a null name.
    """
    named = zones.where(F.col("zone") == F.lit(zone)).select(
        F.col("locationid").cast(T.LongType()).alias("pulocationid"), F.col("zone").alias("pickup_zone")
    )
    picked = green.select("pulocationid", "dolocationid", "tip_amount").join(
        named, "pulocationid", "inner"
    )
    agg = picked.groupBy(
        F.col("pulocationid").alias("pickup_locationid"),
        "pickup_zone",
        F.col("dolocationid").alias("dropoff_locationid"),
    ).agg(F.max("tip_amount").alias("max_tip_amount"))
    out = attach_zone(agg, zones, "dropoff_locationid", {"zone": "dropoff_zone"}, how="left")
    out = out.select("pickup_locationid", "pickup_zone", "dropoff_locationid", "dropoff_zone", "max_tip_amount")
    return sort_desc(out, "max_tip_amount", ["pickup_locationid", "dropoff_locationid"], nulls_first=True)


def distinct_bases(fhv: DataFrame) -> DataFrame:
    """Number of distinct non-null affiliated base numbers, compared as exact text."""
    return fhv.agg(F.count_distinct("affiliated_base_number").alias("distinct_bases"))


def approx_distinct_bases(fhv: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of :func:`distinct_bases` in one pass with fixed-size state per task.

    Uses Spark's DataSketches HLL sketch with ``2**lg_config_k`` buckets
    (relative standard error about ``1.04 / sqrt(2**lg_config_k)``, 0.8% at
    the default). Small cardinalities are counted in the sketch's exact sparse
    mode. The sketches of partitions merge, so estimates can also be kept per
    month and combined later.
    """
    sketch = F.hll_sketch_agg("affiliated_base_number", lg_config_k)
    return fhv.agg(F.hll_sketch_estimate(sketch).cast(T.DoubleType()).alias("distinct_bases_estimate"))


def in_pickup_range(
    fhv: DataFrame, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1], date_partition: str | None = None
) -> DataFrame:
    """For-hire trips picked up in the inclusive range; ``date_partition`` enables partition pruning."""
    return fhv.where(within_time_range("pickup_datetime", start, end, date_partition))


def distinct_bases_in_range(
    fhv: DataFrame, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1], date_partition: str | None = None
) -> DataFrame:
    """Distinct affiliated bases among trips with ``start <= pickup <= end``."""
    return distinct_bases(in_pickup_range(fhv, start, end, date_partition))


def approx_distinct_bases_in_range(
    fhv: DataFrame, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1], lg_config_k: int = 14
) -> DataFrame:
    """Estimate of :func:`distinct_bases_in_range`."""
    return approx_distinct_bases(in_pickup_range(fhv, start, end), lg_config_k)


def trips_missing_locations(fhv: DataFrame) -> DataFrame:
    """Trips with neither a pickup nor a dropoff location; 0 when none."""
    return fhv.where(F.col("pulocationid").isNull() & F.col("dolocationid").isNull()).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def rides_on_day_of_month(rides: DataFrame, day: int = 15) -> DataFrame:
    """Rides picked up on day ``day`` of any month; null pickups never count."""
    return rides.where(day_of_month("pickup_datetime") == F.lit(day)).agg(
        F.lit(day).cast(T.IntegerType()).alias("day"), F.count(F.lit(1)).alias("total_rides")
    )


def longest_ride_by_day(rides: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` days of the month with the longest rides in hours, ties by smaller day."""
    out = (
        rides.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
        .groupBy(day_of_month("pickup_datetime").alias("pickup_day"))
        .agg(F.max(duration_hours("pickup_datetime", "dropoff_datetime")).alias("duration_longest_hours"))
    )
    return top_k(out, "duration_longest_hours", ["pickup_day"], k)


def busiest_pickup_zones(rides: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup ids with most rides, with all zone columns.

    Rides are counted per id first (partial aggregation absorbs a hot id), then
    the small result meets the broadcast lookup; ids not in it are dropped and
    ``Unknown`` zones stay eligible.
    """
    counts = (
        rides.where(F.col("pulocationid").isNotNull())
        .groupBy("pulocationid")
        .agg(F.count("pulocationid").alias("location_count"))
    )
    lookup = zones.select(
        F.col("locationid").alias("__id"), "locationid", "borough", "zone", "service_zone"
    )
    joined = counts.join(lookup, F.col("pulocationid") == F.col("__id"), "inner")
    out = joined.select(
        "location_count",
        F.col("pulocationid").cast(T.IntegerType()).alias("pulocationid"),
        F.col("locationid").cast(T.IntegerType()).alias("locationid"),
        "borough",
        "zone",
        "service_zone",
    )
    return top_k(out, "location_count", ["pulocationid"], k)


def preview_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """A small preview: at most ``n`` rows, each an input row with all its columns."""
    return df.limit(n)


# DuckDB statements of what the queries return, over views named like the tables.
TRIPS_WITHIN_DAY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM green_trips
WHERE CAST(strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) = DATE '2019-01-15'
  AND CAST(strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) = DATE '2019-01-15'
"""
MAX_DISTANCE_BY_DAY_SQL = """
SELECT CAST(strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date,
       max(trip_distance) AS max_distance
FROM green_trips GROUP BY 1 ORDER BY max_distance DESC NULLS FIRST, pickup_date
"""
TRIPS_BY_PASSENGER_COUNT_SQL = """
SELECT CAST(passenger_count AS BIGINT) AS passenger_count, CAST(count(*) AS BIGINT) AS trip_count
FROM green_trips
WHERE CAST(strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) = DATE '2019-01-01'
  AND passenger_count IN (2, 3)
GROUP BY 1
"""
MAX_TIP_BY_DESTINATION_SQL = """
SELECT g.pulocationid AS pickup_locationid, p.zone AS pickup_zone,
       g.dolocationid AS dropoff_locationid, d.zone AS dropoff_zone,
       max(g.tip_amount) AS max_tip_amount
FROM green_trips g
JOIN taxi_zones p ON g.pulocationid = p.locationid
LEFT JOIN taxi_zones d ON g.dolocationid = d.locationid
WHERE p.zone = 'Astoria'
GROUP BY 1, 2, 3, 4
ORDER BY max_tip_amount DESC NULLS FIRST, pickup_locationid, dropoff_locationid
"""
DISTINCT_BASES_SQL = """
SELECT CAST(count(DISTINCT affiliated_base_number) AS BIGINT) AS distinct_bases FROM fhv_trips
"""
DISTINCT_BASES_IN_RANGE_SQL = """
SELECT CAST(count(DISTINCT affiliated_base_number) AS BIGINT) AS distinct_bases FROM fhv_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'
"""
TRIPS_MISSING_LOCATIONS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM fhv_trips
WHERE pulocationid IS NULL AND dolocationid IS NULL
"""
RIDES_ON_DAY_OF_MONTH_SQL = """
SELECT CAST(15 AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS total_rides FROM hvfhv_trips
WHERE extract(day FROM pickup_datetime) = 15
"""
LONGEST_RIDE_BY_DAY_SQL = """
SELECT CAST(extract(day FROM pickup_datetime) AS INTEGER) AS pickup_day,
       max(CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE) / 3600) AS duration_longest_hours
FROM hvfhv_trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
GROUP BY 1 ORDER BY duration_longest_hours DESC, pickup_day LIMIT 4
"""
BUSIEST_PICKUP_ZONES_SQL = """
WITH counts AS (
  SELECT pulocationid, CAST(count(pulocationid) AS BIGINT) AS location_count
  FROM hvfhv_trips WHERE pulocationid IS NOT NULL GROUP BY 1
)
SELECT c.location_count, CAST(c.pulocationid AS INTEGER) AS pulocationid,
       CAST(z.locationid AS INTEGER) AS locationid, z.borough, z.zone, z.service_zone
FROM counts c JOIN taxi_zones z ON c.pulocationid = z.locationid
ORDER BY location_count DESC, pulocationid LIMIT 5
"""
