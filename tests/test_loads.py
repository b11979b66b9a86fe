import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import loads
from farebox.schemas import FHV_RAW, ZONES
from farebox.sinks.tables import external_table, replace_table
from farebox.sources.csv import scan_csv_declared, scan_csv_pinned
from farebox.workspace import new_namespace

GREEN_HEADER = (
    "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,RatecodeID,PULocationID,DOLocationID,"
    "passenger_count,trip_distance,fare_amount,extra,mta_tax,tip_amount,tolls_amount,ehail_fee,improvement_surcharge,"
    "total_amount,payment_type,trip_type,congestion_surcharge"
)


def _write(path: str, lines: list[str], gz: bool = True) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode()
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return path


def _green_month(landing: str, year: int, month: int, rows: list[str]) -> str:
    return _write(os.path.join(landing, f"green_tripdata_{year}-{month:02d}.csv.gz"), [GREEN_HEADER, *rows])


def _row(pickup: str, pu: str = "74", passengers: str = "1.0") -> str:
    """One CSV trip line; the values, including the unparsable ones, are made up for the tests."""
    return f"2,{pickup},2019-01-01 00:10:00,N,1,{pu},42,{passengers},1.5,7.0,0.5,0.5,1.0,0,,0.3,9.3,1,1,0"


def test_pinned_read_conforms_float_ids_and_header_case(spark, scratch):
    path = _green_month(scratch, 2019, 1, [_row("2019-01-01 00:00:00", "74.0"), _row("2019-01-01 00:01:00", "")])
    df = scan_csv_pinned(spark, "green", path)
    assert dict(df.dtypes)["pulocationid"] == "bigint"
    assert dict(df.dtypes)["lpep_pickup_datetime"] == "timestamp_ntz"
    assert sorted((r["pulocationid"] is None, r["pulocationid"]) for r in df.collect()) == [(False, 74), (True, None)]


def test_bad_time_text_fails_the_load(spark, scratch):
    path = _green_month(scratch, 2019, 1, [_row("not a time")])
    with pytest.raises(Exception):
        scan_csv_pinned(spark, "green", path).collect()


def test_declared_schema_rejects_swapped_header(spark, scratch):
    good = _write(os.path.join(scratch, "z.csv"), ['"LocationID","Borough","Zone","service_zone"', '264,"Unknown","NA","N/A"'], gz=False)
    bad = _write(os.path.join(scratch, "swapped.csv"), ["Borough,LocationID,Zone,service_zone", "Unknown,264,NA,N/A"], gz=False)
    row = scan_csv_declared(spark, ZONES, good).first()
    assert row["zone"] == "NA" and row["locationid"] == 264
    with pytest.raises(Exception):
        scan_csv_declared(spark, ZONES, bad).collect()


def test_month_reload_replaces_only_that_month(spark, scratch):
    landing = os.path.join(scratch, "landing")
    lake = os.path.join(scratch, "lake")
    _green_month(landing, 2019, 1, [_row("2019-01-01 00:00:00"), _row("2019-01-01 00:00:00")])
    _green_month(landing, 2019, 2, [_row("2019-01-31 23:59:00")])
    assert loads.load_months_to_lake(spark, landing, "green", [2019], lake, skip_missing=True) == 3
    assert loads.load_month_to_lake(spark, landing, "green", 2019, 1, lake) == 2
    counts = {(r["year"], r["month"]): r["count"] for r in loads.read_lake(spark, lake, "green").groupBy("year", "month").count().collect()}
    assert counts == {(2019, 1): 2, (2019, 2): 1}
    files = [f for _, _, fs in os.walk(os.path.join(lake, "green", "year=2019", "month=1")) for f in fs if f.endswith(".parquet")]
    assert len(files) == 1 and files[0].endswith(".gz.parquet")


def test_lake_to_table_appends_and_reports(spark, scratch):
    landing = os.path.join(scratch, "landing")
    lake = os.path.join(scratch, "lake")
    _green_month(landing, 2019, 2, [_row("2019-02-01 00:00:00")] * 3)
    _green_month(landing, 2019, 3, [_row("2019-03-01 00:00:00")])
    loads.load_months_to_lake(spark, landing, "green", [2019], lake, skip_missing=True)
    table = new_namespace(spark, "wh") + ".green_tripdata"
    report = loads.load_lake_to_table(spark, lake, "green", 2019, [2, 3], table)
    assert sorted((r["month"], r["rows_loaded"]) for r in report.collect()) == [(2, 3), (3, 1)]
    loads.load_lake_to_table(spark, lake, "green", 2019, [2, 3], table)
    assert spark.table(table).count() == 8


def test_drifted_months_conform(spark, scratch):
    a = os.path.join(scratch, "m1")
    b = os.path.join(scratch, "m2")
    spark.createDataFrame([("B1", 161.0, None)], "dispatching_base_num string, pulocationid double, dolocationid double").write.parquet(a)
    spark.createDataFrame([("B2", 7, 8)], "dispatching_base_num string, pulocationid bigint, dolocationid bigint").write.parquet(b)
    out = loads.conform_months(spark, [a, b])
    assert out.schema == FHV_RAW
    assert sorted((r["dispatching_base_num"], r["pulocationid"], r["dolocationid"]) for r in out.collect()) == [
        ("B1", 161, None),
        ("B2", 7, 8),
    ]


def test_backfill_rejects_unknown_service_before_writing(spark, scratch):
    lake = os.path.join(scratch, "lake")
    with pytest.raises(ValueError):
        loads.backfill_service(spark, scratch, "purple", [2019], lake, "nowhere")
    assert not os.path.exists(lake)


def test_backfill_builds_external_and_managed_tables(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _green_month(landing, 2019, 1, [_row("2019-01-01 00:00:00", "74.0")])
    _green_month(landing, 2020, 12, [_row("2020-12-01 00:00:00")])
    ns = new_namespace(spark, "bf")
    out = loads.backfill_service(spark, landing, "green", [2019, 2020], os.path.join(scratch, "lake"), ns, skip_missing=True)
    assert out.count() == 2
    assert dict(out.dtypes)["pulocationid"] == "bigint" and dict(out.dtypes)["lpep_pickup_datetime"] == "string"
    assert spark.table(f"{ns}.green_all_external").where(F.col("year") == 2020).count() == 1


def test_external_table_never_drops_managed_data(spark, scratch):
    ns = new_namespace(spark, "guard")
    path = os.path.join(scratch, "zones")
    spark.createDataFrame([(1, "a")], "locationid int, zone string").write.parquet(path)
    assert external_table(spark, f"{ns}.ext", path, "parquet").count() == 1
    assert external_table(spark, f"{ns}.ext", path, "parquet").count() == 1
    replace_table(spark.read.parquet(path), f"{ns}.managed")
    with pytest.raises(ValueError):
        external_table(spark, f"{ns}.managed", path, "parquet")
    assert spark.table(f"{ns}.managed").count() == 1
