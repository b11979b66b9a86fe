"""Incremental upkeep of facts and mart against full builds. All trips are made up for the tests."""

import datetime as dt
from itertools import permutations

import pytest

from farebox.plans import models, staging
from farebox.plans.upkeep import FACTS, MART, add_trips
from farebox.schemas import GREEN_RAW, YELLOW_RAW, ZONES
from farebox.workspace import new_namespace

ZONE_ROWS = [(1, "Queens", "Astoria", "Boro Zone"), (2, "Bronx", "Soundview", "Boro Zone"), (264, "Unknown", "NA", "N/A")]


def _trips(spark, service, rows):
    """Raw trips of (vendor, pickup, pickup zone, amount, file)."""
    schema = {"green": GREEN_RAW, "yellow": YELLOW_RAW}[service]
    times = [f.name for f in schema.fields if f.name.endswith("_datetime")]
    known = lambda v, at, zone, amount: {"vendorid": v, times[0]: at, times[1]: at, "pulocationid": zone, "dolocationid": 2, "total_amount": amount, "trip_distance": 1.0}
    data = [tuple(known(*row[:4]).get(name) for name in schema.names) + (row[4],) for row in rows]
    return spark.createDataFrame(data, schema.simpleString()[7:-1] + ",source_file:string")


GREEN = [
    (1, "2019-01-05 10:00:00", 1, 9.0, "january"),
    (1, "2019-01-06 10:00:00", 1, 8.0, "january"),
    (None, "2019-01-07 10:00:00", 1, 8.0, "january"),
    (1, "2019-02-01 10:00:00", 2, 7.0, "february"),
    (1, "2019-01-05 10:00:00", 1, 3.0, "february"),  # cheaper, so it replaces January's
    (1, "2019-01-06 10:00:00", 264, 8.0, "march"),  # loses to January's smaller zone
    (2, "2019-01-08 10:00:00", 2, 8.0, "march"),
]
YELLOW = [
    (1, "2019-01-05 11:00:00", 1, 5.0, "january"),
    (2, "2019-03-09 11:00:00", 2, 5.0, "january"),
    (2, "2019-03-09 11:00:00", 264, 5.0, "february"),
    (2, "2019-03-10 11:00:00", 264, 5.0, "march"),
    (2, "2019-03-10 11:00:00", 264, 5.0, "march"),
]


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONE_ROWS, ZONES)


def _same(found, wanted):
    found = found.select(*wanted.columns)
    return found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0


@pytest.mark.parametrize("order", list(permutations(("january", "february", "march")))[::2])
def test_any_order_of_arrival_gives_the_full_build(spark, zones, order):
    namespace, green, yellow = new_namespace(spark, "upkeep"), _trips(spark, "green", GREEN), _trips(spark, "yellow", YELLOW)
    for file in order:
        add_trips(spark, {s: df.where(df.source_file == file) for s, df in (("green", green), ("yellow", yellow))}, zones, namespace)
    facts = models.fact_trips(staging.stage_green(green), staging.stage_yellow(yellow), models.dim_zones(zones))
    assert facts.count() == 6
    assert _same(spark.table(f"{namespace}.{FACTS}"), facts)
    assert _same(spark.table(f"{namespace}.{MART}"), models.monthly_zone_revenue(facts))


def test_only_changed_dates_and_months_are_written(spark, zones):
    namespace = new_namespace(spark, "upkeep")
    files = lambda name: set(spark.table(f"{namespace}.{name}").inputFiles())
    green = _trips(spark, "green", GREEN)
    assert len(add_trips(spark, {"green": green.where("source_file != 'february'")}, zones, namespace)) == 3
    facts, mart = files(FACTS), files(MART)
    february = {"green": green.where("source_file = 'february'")}
    assert add_trips(spark, february, zones, namespace) == {dt.date(2019, 1, 5), dt.date(2019, 2, 1)}
    spark.catalog.refreshTable(f"{namespace}.{FACTS}")
    kept = {f for f in facts if "2019-01-05" not in f}
    assert kept and kept < files(FACTS) and len(files(FACTS) - facts) == 2
    assert all("2019-01-01" in f for f in mart)

    facts, mart = files(FACTS), files(MART)
    assert add_trips(spark, february, zones, namespace) == set()  # arrived before
    assert (files(FACTS), files(MART)) == (facts, mart)


def test_a_date_whose_last_trip_leaves_the_facts_is_dropped(spark, zones):
    namespace = new_namespace(spark, "upkeep")
    add_trips(spark, {"yellow": _trips(spark, "yellow", [(1, "2019-01-05 11:00:00", 2, 5.0, "a"), (1, "2019-02-05 11:00:00", 2, 5.0, "a")])}, zones, namespace)
    add_trips(spark, {"yellow": _trips(spark, "yellow", [(1, "2019-01-05 11:00:00", 0, 5.0, "b")])}, zones, namespace)
    assert [r.revenue_month for r in spark.table(f"{namespace}.{MART}").collect()] == [dt.date(2019, 2, 1)]
    assert spark.table(f"{namespace}.{FACTS}").count() == 1


def test_an_interrupted_run_is_repeated(spark, zones, monkeypatch):
    namespace, trips = new_namespace(spark, "upkeep"), _trips(spark, "green", GREEN)
    add_trips(spark, {"green": trips.where("source_file = 'january'")}, zones, namespace)
    rest = {"green": trips.where("source_file != 'january'")}
    with monkeypatch.context() as broken:
        broken.setattr(models, "monthly_zone_revenue", lambda facts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            add_trips(spark, rest, zones, namespace)
    add_trips(spark, rest, zones, namespace)
    whole = new_namespace(spark, "upkeep")
    add_trips(spark, {"green": trips}, zones, whole)
    assert all(_same(spark.table(f"{namespace}.{t}"), spark.table(f"{whole}.{t}")) for t in (FACTS, MART))
