"""Reports over all trips against DuckDB statements, and odd cases made up for the tests."""

import datetime as dt

import pytest

from farebox import jobs
from farebox.plans import checks, duckdb_sql
from tests.oracle import duck


def test_model_tests_report_every_failure(spark):
    street = "tripid string, pickup_locationid long, dropoff_locationid long, payment_type long"
    staged = spark.createDataFrame([("a", 1, 9, 1), ("a", None, 9, 7), ("a", 1, 1, None), ("b", 8, 1, 0)], street)
    sound = spark.createDataFrame([("a", 1, 1, 6), ("b", None, None, None)], street)
    built = {"stage_green": staged, "stage_yellow": sound, "stage_fhv": staged, "fact_trips": staged.limit(0), "fact_fhv_trips": sound}
    rows = checks.check_models(built, spark.createDataFrame([(1,), (264,)], "locationid int")).collect()
    failed = {(r.model, r.test, r.column_name): r.failed_rows for r in rows}
    assert len(rows) == len(failed) == 13
    bad = {("unique", "tripid"): 3, ("relationship", "pickup_locationid"): 1, ("relationship", "dropoff_locationid"): 2}
    assert {k: n for k, n in failed.items() if n} == {
        **{("stage_green", *k): n for k, n in bad.items()}, **{("stage_fhv", *k): n for k, n in bad.items()}, ("stage_green", "accepted_values", "payment_type"): 2
    }


def test_built_models_are_tested(spark, sf0001):
    found = {(r.model, r.column_name): r.failed_rows for r in jobs.check_models(spark, sf0001).where("test = 'unique'").collect()}
    for model, sql in (("stage_green", duckdb_sql.STAGE_GREEN_SQL), ("stage_fhv", duckdb_sql.STAGE_FHV_SQL), ("fact_fhv_trips", duckdb_sql.FACT_FHV_TRIPS_SQL)):
        repeated = f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ({sql}) GROUP BY tripid HAVING count(*) > 1)"
        assert found[model, "tripid"] == duck(sf0001).execute(repeated).fetchone()[0]
