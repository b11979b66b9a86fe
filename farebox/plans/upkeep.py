"""Upkeep of the trip facts and the revenue mart as monthly files arrive, in place of full rebuilds.

Staging keeps one row of those that share vendor and pickup time, whichever file holds it,
so a new file can replace a trip counted long ago. All rows that ever won such a choice are
therefore kept in one table per service. The least of them wins again whatever the order of
arrival, so that table only grows, and an interrupted run is repeated by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.trips import month_start, parse_trip_time
from farebox.operators.relational import dedupe_by_key
from farebox.plans import models, staging
from farebox.schemas import time_columns
from farebox.sinks.tables import materialize
from farebox.workspace import create_namespace, passing_folder

FACTS, MART = "fact_trips", "monthly_zone_revenue"
SERVICES = ("green", "yellow")


def chosen_table(namespace: str, service: str) -> str:
    """Name of the table of raw rows that staging chose at some time."""
    return f"{namespace}.chosen_{service}"


def _among(column: str, values: Iterable[dt.date | None]) -> Column:
    """Whether the column holds one of the dates or, if None is among them, null."""
    values = list(values)
    known = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(None in values))


def _dates(df: DataFrame, column: str) -> set[dt.date | None]:
    """The different dates of a column, of which a calendar bounds the number."""
    return {r[0] for r in df.select(column).distinct().collect()}


def _first_of_month(dates: Iterable[dt.date | None]) -> set[dt.date | None]:
    return {d and d.replace(day=1) for d in dates}


def replace_partitions(df: DataFrame, name: str, by: str, values: Iterable[dt.date | None]) -> None:
    """Make ``df`` the whole content of the partitions ``by`` in ``values`` of table ``name``, created if missing.

    Other partitions keep their files. A partition left without rows is dropped. Running it
    again after a failure gives the same table.
    """
    spark, seen = df.sparkSession, Observation("partitions")
    ordered = df.select(*[c for c in df.columns if c != by], by).hint("rebalance", by).observe(seen, F.collect_set(F.coalesce(F.col(by).cast("string"), F.lit(""))).alias("written"))
    if not spark.catalog.tableExists(name):
        ordered.write.format("parquet").partitionBy(by).saveAsTable(name)
        return
    mode = "spark.sql.sources.partitionOverwriteMode"  # tables don't heed it as an option of the write
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        ordered.write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(mode, before)
    for value in values:
        if str(value or "") not in seen.get["written"]:
            spec = f"DATE'{value}'" if value else "null"
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({by} = {spec})")


def add_trips(spark: SparkSession, arrived: Mapping[str, DataFrame], zones: DataFrame, namespace: str) -> set[dt.date | None]:
    """Bring ``fact_trips`` and ``monthly_zone_revenue`` in ``namespace`` up to date with newly arrived raw rows.

    ``arrived`` holds raw rows of ``green`` and ``yellow`` trips, of one file or many; the first call builds
    the tables. Afterwards both tables equal a full build from all rows that ever arrived, in
    any order. Only pickup dates on which a chosen trip changed are written again, and only
    the mart months that hold such dates. Rows that arrived before change nothing. Returns
    the changed pickup dates, with None for trips without a pickup time.

    Of the earlier rows, only those picked up on the arrived rows' dates are read. Trips are
    placed by the given zone lookup; after a change to the lookup, build anew. One call at a
    time may work on a namespace.
    """
    create_namespace(spark, namespace)
    with passing_folder(spark, "upkeep") as folder:
        return _add_trips(spark, arrived, zones, namespace, folder)


def _add_trips(spark: SparkSession, arrived: Mapping[str, DataFrame], zones: DataFrame, namespace: str, folder: str) -> set[dt.date | None]:
    """:func:`add_trips`, with intermediate rows in ``folder``."""
    winners: dict[str, DataFrame] = {}
    touched: dict[str, set] = {}
    changed: set[dt.date | None] = set()

    def earlier(service: str, dates: Iterable[dt.date | None]) -> DataFrame:
        dates = list(dates)
        rows = spark.table(chosen_table(namespace, service))
        return rows.where(_among("pickup_month", _first_of_month(dates)) & _among("pickup_date", dates))

    def choose(rows: DataFrame, service: str) -> DataFrame:
        keys = [staging.REPORTED_BY[service], time_columns(service)[0]]
        return dedupe_by_key(rows, keys, [c for c in rows.columns if not c.startswith("pickup_")])

    for service, rows in arrived.items():
        pickup = F.to_date(parse_trip_time(time_columns(service)[0]))
        new = rows.where(F.col(staging.REPORTED_BY[service]).isNotNull()).withColumn("is_new", F.lit(1)).withColumn("pickup_date", pickup)
        new = new.withColumn("pickup_month", month_start("pickup_date"))
        touched[service] = _dates(new, "pickup_date")
        if spark.catalog.tableExists(chosen_table(namespace, service)):
            new = earlier(service, touched[service]).withColumn("is_new", F.lit(0)).unionByName(new, allowMissingColumns=True)
        winners[service] = materialize(choose(new, service), f"{folder}/{service}")  # of equal rows the earlier one wins
        changed |= _dates(winners[service].where("is_new = 1"), "pickup_date")
    if not changed:
        return changed

    staged = {}
    for service in SERVICES:
        now = []
        if service in winners:
            now.append(winners[service].where(_among("pickup_date", changed)).drop("is_new"))
        if spark.catalog.tableExists(chosen_table(namespace, service)) and (rest := changed - touched.get(service, set())):
            now.append(choose(earlier(service, rest), service))
        if now:
            staged[service.capitalize()] = staging.stage(reduce(DataFrame.unionByName, now), service, chosen=True)
    facts = models.with_pickup_date(models.place_trips(staged, models.dim_zones(zones)))
    replace_partitions(facts, f"{namespace}.{FACTS}", "pickup_date", changed)

    months = _first_of_month(changed)
    facts = spark.table(f"{namespace}.{FACTS}").withColumn("month", month_start("pickup_date")).where(_among("month", months))
    replace_partitions(models.monthly_zone_revenue(facts), f"{namespace}.{MART}", "revenue_month", months)

    for service, rows in winners.items():  # last, so that a run that failed before finds the same changes again
        rows.where("is_new = 1").drop("is_new").hint("rebalance", "pickup_month").write.mode("append").format("parquet").partitionBy("pickup_month").saveAsTable(chosen_table(namespace, service))
    return changed
