"""Core models: the zone dimension, trip facts and the monthly revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.trips import month_start, replace_text
from farebox.operators.relational import join_both_ends, union_services
from farebox.plans.staging import AMOUNTS, FHV_COLUMNS, STREET_COLUMNS

ZONE_END_COLUMNS = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
FACT_COLUMNS = (*STREET_COLUMNS, "service_type", *ZONE_END_COLUMNS)
FACT_FHV_COLUMNS = (*FHV_COLUMNS, *ZONE_END_COLUMNS)

# Mart sum names: revenue_monthly_ followed by the amount, with fare_amount shortened to fare.
MART_SUMS = {a: "revenue_monthly_" + ("fare" if a == "fare_amount" else a) for a in AMOUNTS}
MART_COLUMNS = (
    "revenue_zone",
    "revenue_month",
    "service_type",
    *MART_SUMS.values(),
    "total_monthly_trips",
    "avg_monthly_passenger_count",
    "avg_monthly_trip_distance",
)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: the lookup with the service zone text ``Boro`` renamed ``Green``.

    Every lookup row is kept, including the ``Unknown`` boroughs and zones that
    share a name.
    """
    return zones.select(
        F.col("locationid").cast(T.IntegerType()).alias("locationid"),
        "borough",
        "zone",
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones whose borough is known; trips at any other zone leave the facts."""
    return dim.where(F.col("borough") != F.lit("Unknown"))


def place_trips(staged: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Staged trips of metered services, stacked under their labels and placed at known zones at both ends.

    A null, unmatched or ``Unknown`` zone at either end drops the trip. Spark broadcasts the
    zone dimension if its size allows, and the trips then don't shuffle for the joins.
    """
    trips = union_services({label: frame.select(*STREET_COLUMNS) for label, frame in staged.items()})
    return join_both_ends(trips, known_zones(dim)).select(*FACT_COLUMNS)


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Trip facts of both street-hail services; see :func:`place_trips`."""
    return place_trips({"Green": green_staged, "Yellow": yellow_staged}, dim)


def fact_fhv_trips(fhv_staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged for-hire trips placed at known zones at both ends; repeats stay repeated."""
    return join_both_ends(fhv_staged.select(*FHV_COLUMNS), known_zones(dim)).select(*FACT_FHV_COLUMNS)


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month and service.

    Zone ids that share a name fall into one group. Money sums stay exact
    decimals and an all-null group sums to null, never 0. Spark aggregates
    partially before the shuffle, so a zone holding a large share of the trips
    does not concentrate rows in one task.
    """
    sums = [F.sum(a).alias(name) for a, name in MART_SUMS.items()]
    return (
        facts.groupBy(
            F.col("pickup_zone").alias("revenue_zone"),
            month_start("pickup_datetime").alias("revenue_month"),
            F.col("service_type"),
        )
        .agg(
            *sums,
            F.count(F.lit(1)).alias("total_monthly_trips"),
            F.avg("passenger_count").cast(T.DoubleType()).alias("avg_monthly_passenger_count"),
            F.avg("trip_distance").cast(T.DoubleType()).alias("avg_monthly_trip_distance"),
        )
        .select(*MART_COLUMNS)
    )


def with_pickup_date(df: DataFrame) -> DataFrame:
    """Add ``pickup_date``, the partition column of the fact tables."""
    return df.withColumn("pickup_date", F.to_date("pickup_datetime"))


def monthly_trips_by_service(facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Fact trips per service and pickup month, for-hire trips included as service ``FHV``.

    Each fact table is counted on its own (partial counts before one small
    shuffle each) and the two small results are stacked.
    """
    street = facts.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    fhv = fhv_facts.groupBy(
        F.lit("FHV").alias("service_type"), month_start("pickup_datetime").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return street.unionByName(fhv)


def fhv_monthly_zone_trips(fhv_facts: DataFrame) -> DataFrame:
    """For-hire trips per pickup zone name and month: trips, shared rides and distinct dispatching bases.

    The for-hire counterpart of the revenue mart (for-hire records carry no
    fares). Zone ids sharing a name fall into one group.
    """
    return fhv_facts.groupBy(
        F.col("pickup_zone"), month_start("pickup_datetime").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr_flag") == F.lit(1)).alias("shared_ride_trips"),
        F.count_distinct("dispatching_base_num").alias("dispatching_bases"),
    )
