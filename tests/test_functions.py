import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from farebox.functions import trips as fn
from farebox.plans import staging
from farebox.schemas import to_integer


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_trip_keys_ignore_the_session_zone(new_york):
    # 02:30 on 2019-03-10 does not exist in New York (clocks jump forward); the trip is made up.
    fhv = new_york.createDataFrame(
        [("B00001", dt.datetime(2019, 3, 10, 2, 30, 0))], "dispatching_base_num string, pickup_datetime timestamp_ntz"
    )
    row = staging.stage_fhv(fhv).first()
    assert row["tripid"] == hashlib.md5(b"B00001-2019-03-10 02:30:00").hexdigest()
    assert row["pickup_datetime"] == dt.datetime(2019, 3, 10, 2, 30, 0)


def test_wall_clock_parsing_ignores_the_session_zone(new_york):
    df = new_york.createDataFrame([("2019-03-10 02:30:00",), ("2019-11-03 01:30:00",)], "t string")
    out = [r[0] for r in df.select(fn.parse_trip_time("t")).collect()]
    assert out == [dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 11, 3, 1, 30)]
    assert [r[0] for r in df.select(fn.text_of_time(fn.parse_trip_time("t"))).collect()] == [
        "2019-03-10 02:30:00",
        "2019-11-03 01:30:00",
    ]


def test_durations_are_wall_clock_differences(new_york):
    df = new_york.createDataFrame(
        [(dt.datetime(2019, 3, 10, 1, 30), dt.datetime(2019, 3, 10, 3, 30))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(fn.duration_hours("a", "b")).first()[0] == 2.0


def test_to_integer_accepts_text_and_float_ids(spark):
    df = spark.createDataFrame([("161",), ("161.0",), ("",), ("NaN",), (None,), ("x",)], "v string")
    assert [r[0] for r in df.select(to_integer(F.col("v"))).collect()] == [161, 161, None, None, None, None]
    d = spark.createDataFrame([(161.0,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in d.select(to_integer(F.col("v"))).collect()] == [161, None, None]


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    keys = [r[0] for r in df.select(fn.surrogate_key("a", "b")).collect()]
    assert keys[0] != keys[1]
    assert keys[0] == hashlib.md5(b"x-_null_").hexdigest()


def test_csv_round_trip_keeps_commas_quotes_and_blanks(spark):
    # Made-up base names with a comma, a quote and a trailing blank.
    df = spark.createDataFrame([("B,1", 'say "hi"', "B2 ")], "a string, b string, c string")
    enc = df.select(fn.encode_csv_column("a", "b", "c").alias("v"))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("a", "b", "c")])
    dec = enc.select(fn.decode_csv_column("v", schema).alias("r")).select("r.*").first()
    assert tuple(dec) == ("B,1", 'say "hi"', "B2 ")


def test_month_start_and_day_of_month(spark):
    df = spark.createDataFrame([(dt.datetime(2088, 2, 29, 23, 59, 59),)], "t timestamp_ntz")
    row = df.select(fn.month_start("t"), fn.day_of_month("t"), fn.date_of("t")).first()
    assert tuple(row) == (dt.date(2088, 2, 1), 29, dt.date(2088, 2, 29))
