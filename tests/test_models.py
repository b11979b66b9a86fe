import datetime as dt
import uuid
from decimal import Decimal

import pytest

from farebox import jobs
from farebox.plans import models, staging
from farebox.plans import duckdb_sql as R
from farebox.schemas import GREEN_RAW, YELLOW_RAW
from farebox.workspace import create_namespace
from tests.oracle import assert_matches


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stage_green, R.STAGE_GREEN_SQL),
        (jobs.stage_yellow, R.STAGE_YELLOW_SQL),
        (jobs.stage_fhv, R.STAGE_FHV_SQL),
        (jobs.fact_trips_frame, R.FACT_TRIPS_SQL),
        (jobs.monthly_zone_revenue_frame, R.MONTHLY_ZONE_REVENUE_SQL),
        (jobs.monthly_trips_by_service, R.MONTHLY_TRIPS_BY_SERVICE_SQL),
        (jobs.fhv_monthly_zone_trips, R.FHV_MONTHLY_ZONE_TRIPS_SQL),
        (jobs.trip_rejection_counts, R.TRIP_REJECTION_COUNTS_SQL),
        (jobs.reconcile_mart_to_facts, R.RECONCILE_MART_TO_FACTS_SQL),
    ],
)
def test_models_match_duckdb_statements(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_models_on_odd_rows(spark, odd):
    assert_matches(jobs.stage_green(spark, odd), odd, R.STAGE_GREEN_SQL)
    assert_matches(jobs.monthly_zone_revenue_frame(spark, odd), odd, R.MONTHLY_ZONE_REVENUE_SQL)


def test_dim_and_fhv_facts_written_as_tables(spark, sf001):
    assert_matches(jobs.dim_zones(spark, sf001), sf001, R.DIM_ZONES_SQL)
    assert_matches(jobs.fact_fhv_trips(spark, sf001), sf001, R.FACT_FHV_TRIPS_SQL)


def _green(spark, rows):
    """Raw green rows from partial dicts; all trip values in this file are made up for the tests."""
    full = []
    for r in rows:
        base = {f.name: None for f in GREEN_RAW.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in GREEN_RAW.fields))
    return spark.createDataFrame(full, GREEN_RAW)


def test_dedupe_survivor_does_not_depend_on_order(spark):
    a = {"vendorid": 1, "lpep_pickup_datetime": "2019-01-01 10:00:00", "fare_amount": 9.0, "pulocationid": 5}
    b = {"vendorid": 1, "lpep_pickup_datetime": "2019-01-01 10:00:00", "fare_amount": 7.0, "pulocationid": 5}
    first = staging.stage_green(_green(spark, [a, b])).collect()
    second = staging.stage_green(_green(spark, [b, a])).collect()
    assert first == second and len(first) == 1
    assert first[0]["fare_amount"] == Decimal("7.000000000")


def test_dedupe_nulls_last_and_nan_above_numbers(spark):
    common = {"vendorid": 2, "lpep_pickup_datetime": "2019-02-01 00:00:00"}
    rows = [
        {**common, "lpep_dropoff_datetime": None, "trip_distance": 1.0},
        {**common, "lpep_dropoff_datetime": "2019-02-01 00:10:00", "trip_distance": float("nan")},
        {**common, "lpep_dropoff_datetime": "2019-02-01 00:10:00", "trip_distance": 3.0},
    ]
    out = staging.stage_green(_green(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["dropoff_datetime"] == dt.datetime(2019, 2, 1, 0, 10)
    assert out[0]["trip_distance"] == Decimal("3.000000000")


def test_null_vendor_dropped_and_key_text(spark):
    rows = [
        {"vendorid": None, "lpep_pickup_datetime": "2019-01-01 00:00:00"},
        {"vendorid": 1, "lpep_pickup_datetime": "2019-01-01 00:00:00"},
    ]
    out = staging.stage_green(_green(spark, rows)).collect()
    assert len(out) == 1
    import hashlib

    assert out[0]["tripid"] == hashlib.md5(b"1-2019-01-01 00:00:00").hexdigest()


def test_passenger_count_rounds_half_away_and_nan_is_null(spark):
    rows = [
        {"vendorid": 1, "lpep_pickup_datetime": f"2019-01-01 00:00:0{i}", "passenger_count": v}
        for i, v in enumerate([1.7, 2.5, float("nan"), None])
    ]
    out = staging.stage_green(_green(spark, rows)).orderBy("pickup_datetime").collect()
    assert [r["passenger_count"] for r in out] == [2, 3, None, None]


def test_payment_labels(spark):
    rows = [{"vendorid": 1, "lpep_pickup_datetime": f"2019-01-01 00:00:0{p}", "payment_type": p} for p in range(0, 8)]
    out = staging.stage_green(_green(spark, rows)).orderBy("payment_type").collect()
    labels = [r["payment_type_description"] for r in out]
    assert labels == [None, "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", None]


def test_yellow_defaults_and_fhv_key_nulls(spark):
    y = spark.createDataFrame([(1, "2019-01-01 00:00:00") + (None,) * 16], YELLOW_RAW)
    row = staging.stage_yellow(y).first()
    assert row["trip_type"] == 1 and row["ehail_fee"] == Decimal("0E-9")
    fhv = spark.createDataFrame(
        [("x", None), (None, dt.datetime(2019, 1, 1))], "dispatching_base_num string, pickup_datetime timestamp_ntz"
    )
    keys = [r["tripid"] for r in staging.stage_fhv(fhv).collect()]
    assert len(set(keys)) == 2


def test_same_trip_in_both_services_keeps_one_key_per_service(spark):
    green = _green(spark, [{"vendorid": 1, "lpep_pickup_datetime": "2019-01-01 00:00:00", "pulocationid": 1, "dolocationid": 2}])
    yellow = spark.createDataFrame([(1, "2019-01-01 00:00:00", None, None, None, 1, 2) + (None,) * 11], YELLOW_RAW)
    zones = spark.createDataFrame(
        [(1, "Queens", "A", "Boro Zone"), (2, "Queens", "B", "Yellow Zone")],
        "locationid int, borough string, zone string, service_zone string",
    )
    facts = models.fact_trips(staging.stage_green(green), staging.stage_yellow(yellow), models.dim_zones(zones)).collect()
    assert sorted(r["service_type"] for r in facts) == ["Green", "Yellow"]
    assert len({r["tripid"] for r in facts}) == 1


def test_unknown_and_unmatched_zones_leave_facts(spark):
    rows = [
        {"vendorid": 1, "lpep_pickup_datetime": f"2019-01-01 00:00:0{i}", "pulocationid": pu, "dolocationid": do}
        for i, (pu, do) in enumerate([(1, 1), (1, 3), (None, 1), (1, 99)])
    ]
    zones = spark.createDataFrame(
        [(1, "Queens", "A", "Boro Zone"), (3, "Unknown", "NA", "N/A")],
        "locationid int, borough string, zone string, service_zone string",
    )
    empty_yellow = spark.createDataFrame([], YELLOW_RAW)
    facts = models.fact_trips(staging.stage_green(_green(spark, rows)), staging.stage_yellow(empty_yellow), models.dim_zones(zones))
    assert facts.count() == 1


def test_mart_keeps_null_sums_and_merges_shared_names(spark):
    rows = [
        {"vendorid": 1, "lpep_pickup_datetime": "2019-01-01 00:00:00", "pulocationid": 1, "dolocationid": 1, "total_amount": 5.0},
        {"vendorid": 1, "lpep_pickup_datetime": "2019-01-01 00:00:01", "pulocationid": 2, "dolocationid": 1, "total_amount": 7.0},
    ]
    zones = spark.createDataFrame(
        [(1, "Queens", "Twin", "Boro Zone"), (2, "Queens", "Twin", "Boro Zone")],
        "locationid int, borough string, zone string, service_zone string",
    )
    facts = models.fact_trips(
        staging.stage_green(_green(spark, rows)), staging.stage_yellow(spark.createDataFrame([], YELLOW_RAW)), models.dim_zones(zones)
    )
    mart = models.monthly_zone_revenue(facts).collect()
    assert len(mart) == 1
    assert mart[0]["total_monthly_trips"] == 2
    assert mart[0]["revenue_monthly_total_amount"] == Decimal("12.000000000")
    assert mart[0]["revenue_monthly_ehail_fee"] is None
    assert mart[0]["revenue_month"] == dt.date(2019, 1, 1)


def test_dim_renames_only_exact_boro(spark):
    zones = spark.createDataFrame(
        [(1, "Q", "NA", "Boro Zone"), (2, "Q", "x ", "boro zone"), (3, "Unknown", "NA", "N/A")],
        "locationid int, borough string, zone string, service_zone string",
    )
    out = {r["locationid"]: r for r in models.dim_zones(zones).collect()}
    assert out[1]["service_zone"] == "Green Zone"
    assert out[2]["service_zone"] == "boro zone" and out[2]["zone"] == "x "
    assert out[3]["zone"] == "NA"


def test_reconcile_and_rejections_add_up(spark, sf001):
    rec = jobs.reconcile_mart_to_facts(spark, sf001).collect()
    assert rec and all(r["matches"] for r in rec)
    rej = jobs.trip_rejection_counts(spark, sf001).collect()
    facts = jobs.fact_trips_frame(spark, sf001).groupBy("service_type").count().collect()
    per_service = {r["service_type"]: r["count"] for r in facts}
    for r in rej:
        assert r["raw_rows"] == r["null_vendor_rows"] + r["duplicate_rows"] + r["zone_dropped_rows"] + r["fact_rows"]
        assert r["fact_rows"] == per_service[r["service_type"]]


def test_test_run_returns_distinct_staged_rows(spark, sf001):
    capped = jobs.stage_test_run(spark, sf001)
    full = jobs.stage_green(spark, sf001)
    assert capped.count() == min(10, full.count())
    assert capped.distinct().count() == capped.count()
    assert capped.exceptAll(full).count() == 0


def test_nested_declaration_records_types_comments_and_labels(spark, sf0001):
    table = jobs.declare_nested_trip_table(spark, sf0001)
    assert table.count() == 0
    types = dict(table.dtypes)
    assert types["pickup"].startswith("struct<") and types["flags"] == "array<string>"
    assert types["amounts"].startswith("struct<fare_amount:double")
    namespaces = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("farebox_nested_")]
    assert namespaces
    for ns in namespaces:
        described = {
            r["col_name"]: r["data_type"]
            for r in spark.sql(f"DESCRIBE TABLE EXTENDED {ns}.green_trips_nested").collect()
        }
        assert "expiration_days" in described.get("Table Properties", "")
        assert described.get("Comment") == "Green trips, nested layout"


def test_rerun_into_a_named_namespace_leaves_one_copy(spark, sf0001, scratch):
    namespace = create_namespace(spark, f"rerun_{uuid.uuid4().hex[:8]}", scratch)
    first, second = (jobs.monthly_zone_revenue(spark, sf0001, namespace).count() for _ in range(2))
    assert first == second > 0
    staged = [jobs.stage_green(spark, sf0001, namespace).count() for _ in range(2)]
    assert staged[0] == staged[1] > 0
    assert {t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary} == {"monthly_zone_revenue", "green_trips", "stage_green"}
