"""Each building block of the library applied to the trip tables, one job per block.

These jobs show a single scan, sink, projection, filter, join, aggregate,
function or stream step at work on real data; the model, load and question
jobs in :mod:`farebox.jobs` compose the same blocks. Every job takes a
SparkSession and the folder that holds the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import trips as fn
from farebox.operators.relational import attach_zone, dedupe_by_key, join_both_ends, sort_desc, top_k, union_services, within_time_range
from farebox.plans import models, staging
from farebox.plans.analytics import DEFAULT_RANGE
from farebox.plans.loads import lake_folder, write_lake
from farebox.plans.marts import register_raw_tables
from farebox.schemas import GREEN_RAW, conform
from farebox.sinks import database
from farebox.sinks.tables import append_table, external_table, partitioned_by_day
from farebox.sources.tables import read_table, table_path
from farebox.streaming import rides as R
from farebox.streaming.jobs import start_metrics
from farebox.streaming.topics import stream_path, read_topic_batches, read_topic_stream
from farebox.workspace import create_namespace, local_path, new_folder, new_namespace


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _loaded_green(spark: SparkSession, base: str) -> DataFrame:
    """Green trips with the file columns only and times parsed, as a load produces them."""
    return fn.parse_trip_timestamps(conform(_t(spark, base, "green_trips"), GREEN_RAW))


# Scans ---------------------------------------------------------------------------------


def scan_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Green trips read straight from Parquet."""
    return _t(spark, base, "green_trips")


def external_table_parquet(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips named as an external table over their Parquet file; nothing is copied."""
    ns = new_namespace(spark, "external")
    return external_table(spark, f"{ns}.fhv_tripdata", table_path(base, "fhv_trips"), "parquet")


def scan_catalog_table(spark: SparkSession, base: str) -> DataFrame:
    """The zone lookup read by name from a catalog namespace."""
    ns = new_namespace(spark, "raw")
    names = register_raw_tables(spark, base, ns)
    return spark.table(names["zones"])


RIDES_PER_BOROUGH_VIEW_SQL = """
SELECT z.borough, count(*) AS rides
FROM fhvhv_tripdata f JOIN zone_lookup z ON f.pulocationid = z.locationid
GROUP BY z.borough
"""


def register_temp_view(spark: SparkSession, base: str) -> DataFrame:
    """High-volume rides and zones exposed to SQL as views, then rides counted per borough."""
    _t(spark, base, "hvfhv_trips").createOrReplaceTempView("fhvhv_tripdata")
    _t(spark, base, "taxi_zones").createOrReplaceTempView("zone_lookup")
    return spark.sql(RIDES_PER_BOROUGH_VIEW_SQL)


# Sinks ---------------------------------------------------------------------------------


def sink_jdbc(spark: SparkSession, base: str) -> DataFrame:
    """Loaded green trips written to a database table (replaced, then appended in batches) and read back."""
    url = database.derby_url(local_path(new_folder(spark, "db")))
    database.replace_then_append(database.nan_to_null(_loaded_green(spark, base)), url, "green_taxi_trips")
    return database.read_table(spark, url, "green_taxi_trips")


def sink_empty_table(spark: SparkSession, base: str) -> DataFrame:
    """A database table recreated with the loaded green schema and no rows."""
    url = database.derby_url(local_path(new_folder(spark, "db")))
    database.create_empty_table(_loaded_green(spark, base), url, "green_taxi_trips")
    return database.read_table(spark, url, "green_taxi_trips")


def sink_parquet_gzip(spark: SparkSession, base: str) -> DataFrame:
    """Green trips written to a gzip Parquet lake under the year and month of their file, read back."""
    raw = _t(spark, base, "green_trips")
    loaded = fn.parse_trip_timestamps(conform(raw, GREEN_RAW, keep_extra=True)).withColumns(
        {
            "year": F.regexp_extract("source_file", r"(\d{4})-(\d{2})", 1).cast(T.IntegerType()),
            "month": F.regexp_extract("source_file", r"(\d{4})-(\d{2})", 2).cast(T.IntegerType()),
        }
    ).drop("source_file")
    lake = new_folder(spark, "lake")
    write_lake(loaded, lake, "green")
    return spark.read.parquet(lake_folder(lake, "green"))


def sink_parquet_repartitioned(spark: SparkSession, base: str, files: int = 12) -> DataFrame:
    """High-volume rides rewritten as exactly ``files`` Parquet files, overwriting the folder."""
    out = new_folder(spark, "parquet")
    _t(spark, base, "hvfhv_trips").repartition(files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sink_table_append(spark: SparkSession, base: str) -> DataFrame:
    """Green trips appended twice to one table; each append reports its own row count."""
    table = new_namespace(spark, "append") + ".green_tripdata"
    loaded = _loaded_green(spark, base)
    counts = [append_table(loaded, table) for _ in range(2)]
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(counts)], "append_number int, rows_appended bigint"
    ).withColumn("table_rows", F.lit(spark.table(table).count()).cast(T.LongType()))


def table_partition_by_day(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips as a table partitioned by pickup date."""
    return partitioned_by_day(_t(spark, base, "fhv_trips"), new_namespace(spark, "days") + ".fhv_by_day")


def table_partition_cluster(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips partitioned by pickup date and bucketed by affiliated base within each date."""
    return partitioned_by_day(
        _t(spark, base, "fhv_trips"), new_namespace(spark, "cluster") + ".fhv_clustered", cluster_by=["affiliated_base_number"]
    )


def model_as_view(spark: SparkSession, base: str) -> DataFrame:
    """The for-hire staging model published as a persistent view over the raw catalog table."""
    raw = new_namespace(spark, "raw")
    names = register_raw_tables(spark, base, raw)
    view = f"{raw}.stage_fhv"
    staging.publish_staging_view(spark, "fhv", view, names["fhv"])
    return spark.table(view)


def create_namespace_job(spark: SparkSession, base: str) -> DataFrame:
    """Create a namespace if missing (twice, harmlessly), place the zone dimension in it and list its tables."""
    ns = f"trips_{uuid.uuid4().hex[:10]}"
    location = new_folder(spark, "ns") + "/warehouse"
    for _ in range(2):
        create_namespace(spark, ns, location)
    models.dim_zones(_t(spark, base, "taxi_zones")).write.mode("overwrite").saveAsTable(f"{ns}.dim_zones")
    return spark.sql(f"SHOW TABLES IN {ns}").where("NOT isTemporary").select("namespace", "tableName")


# Projections, filters, joins -----------------------------------------------------------


def project_rename(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips with location ids renamed after their meaning and every other column kept."""
    fhv = _t(spark, base, "fhv_trips").alias("t")
    return fhv.select(
        F.col("t.pulocationid").alias("pickup_locationid"), F.col("t.dolocationid").alias("dropoff_locationid"), "t.*"
    ).drop("pulocationid", "dolocationid")


def project_constants(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips tagged with their service and given the green-only columns as constants."""
    return _t(spark, base, "yellow_trips").select(
        F.lit("Yellow").alias("service_type"),
        F.lit(1).cast(T.LongType()).alias("trip_type"),
        F.lit(0).cast(T.DecimalType(38, 9)).alias("ehail_fee"),
        "vendorid",
        "tpep_pickup_datetime",
    )


def cast_columns(spark: SparkSession, base: str) -> DataFrame:
    """For-hire columns cast: float ids and flags to integers, base numbers to text, times kept."""
    fhv = _t(spark, base, "fhv_trips")
    return fhv.select(
        F.col("dispatching_base_num").cast(T.StringType()),
        F.col("pickup_datetime").cast(T.TimestampNTZType()),
        F.col("pulocationid").try_cast(T.LongType()).alias("pulocationid"),
        F.col("dolocationid").try_cast(T.LongType()).alias("dolocationid"),
        F.col("sr_flag").try_cast(T.LongType()).alias("sr_flag"),
    )


def filter_compare(spark: SparkSession, base: str) -> DataFrame:
    """Zones whose borough is known: inequality drops 'Unknown' and would drop null boroughs too."""
    return _t(spark, base, "taxi_zones").where(F.col("borough") != F.lit("Unknown"))


def filter_in_list(spark: SparkSession, base: str) -> DataFrame:
    """Green trips carrying two or three passengers."""
    return _t(spark, base, "green_trips").where(F.col("passenger_count").isin([2.0, 3.0]))


def filter_nulls(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips with neither location id."""
    return _t(spark, base, "fhv_trips").where(F.col("pulocationid").isNull() & F.col("dolocationid").isNull())


def filter_time_range(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips picked up in the inclusive default range (the end is midnight of its day)."""
    return _t(spark, base, "fhv_trips").where(within_time_range("pickup_datetime", *DEFAULT_RANGE))


def filter_calendar_day(spark: SparkSession, base: str, day: str = "2019-01-15") -> DataFrame:
    """Green trips picked up on a calendar date."""
    green = _t(spark, base, "green_trips")
    return green.where(
        F.col("lpep_pickup_datetime").startswith(day)
        & (fn.date_of(fn.parse_trip_time("lpep_pickup_datetime")) == F.lit(day).cast(T.DateType()))
    )


NAMED_SUBQUERIES_SQL = """
WITH named_zone AS (
  SELECT locationid FROM {zones} WHERE zone = 'Astoria'
), picked AS (
  SELECT pulocationid, dolocationid, tip_amount FROM {green}
  WHERE pulocationid IN (SELECT locationid FROM named_zone)
)
SELECT pulocationid, dolocationid, max(tip_amount) AS max_tip_amount
FROM picked GROUP BY pulocationid, dolocationid
"""


def named_subqueries(spark: SparkSession, base: str) -> DataFrame:
    """Largest tip per id pair from a named zone, written as chained common table expressions."""
    return spark.sql(NAMED_SUBQUERIES_SQL, zones=_t(spark, base, "taxi_zones"), green=_t(spark, base, "green_trips"))


def join_inner_lookup(spark: SparkSession, base: str) -> DataFrame:
    """High-volume rides with their pickup borough and zone; null and unmatched ids drop out."""
    return attach_zone(
        _t(spark, base, "hvfhv_trips"), _t(spark, base, "taxi_zones"), "pulocationid", {"borough": "pickup_borough", "zone": "pickup_zone"}
    )


def join_left_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Green trips with their dropoff zone name; unmatched and null ids stay with a null name."""
    return attach_zone(_t(spark, base, "green_trips"), _t(spark, base, "taxi_zones"), "dolocationid", {"zone": "dropoff_zone"}, "left")


def join_both_ends_job(spark: SparkSession, base: str) -> DataFrame:
    """Staged for-hire trips placed at known zones at both ends (the fact rows, not written)."""
    known = models.known_zones(models.dim_zones(_t(spark, base, "taxi_zones")))
    return join_both_ends(staging.stage_fhv(_t(spark, base, "fhv_trips")), known)


# Aggregates, windows, ordering, unions ------------------------------------------------------


def agg_count_rows(spark: SparkSession, base: str) -> DataFrame:
    """Number of for-hire trips; one row even when the table is empty."""
    return _t(spark, base, "fhv_trips").agg(F.count(F.lit(1)).alias("row_count"))


def agg_group_count(spark: SparkSession, base: str) -> DataFrame:
    """Green trips per passenger count."""
    return _t(spark, base, "green_trips").groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trip_count"))


def agg_count_non_null(spark: SparkSession, base: str) -> DataFrame:
    """Non-null pickup ids per pickup id; the null group counts 0."""
    return _t(spark, base, "hvfhv_trips").groupBy("pulocationid").agg(F.count("pulocationid").alias("location_count"))


def agg_count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct affiliated bases per dispatching base."""
    return _t(spark, base, "fhv_trips").groupBy("dispatching_base_num").agg(
        F.count_distinct("affiliated_base_number").alias("distinct_bases")
    )


def agg_max(spark: SparkSession, base: str) -> DataFrame:
    """Largest tip and largest non-fare charge per payment type."""
    return _t(spark, base, "green_trips").groupBy("payment_type").agg(
        F.max("tip_amount").alias("max_tip_amount"), F.max(F.col("total_amount") - F.col("fare_amount")).alias("max_extras")
    )


def agg_sum_decimal(spark: SparkSession, base: str) -> DataFrame:
    """Exact decimal sums of the staged yellow amounts per payment type; all-null sums stay null."""
    staged = staging.stage_yellow(_t(spark, base, "yellow_trips"))
    return staged.groupBy("payment_type").agg(*[F.sum(a).alias(f"sum_{a}") for a in staging.AMOUNTS])


def agg_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean passengers (integer) and mean distance (decimal) of staged green trips per vendor, as doubles."""
    staged = staging.stage_green(_t(spark, base, "green_trips"))
    return staged.groupBy("vendorid").agg(
        F.avg("passenger_count").cast(T.DoubleType()).alias("avg_passenger_count"),
        F.avg("trip_distance").cast(T.DoubleType()).alias("avg_trip_distance"),
    )


def agg_multi_key(spark: SparkSession, base: str) -> DataFrame:
    """High-volume rides per pickup day of month and dispatching base."""
    rides = _t(spark, base, "hvfhv_trips")
    return rides.groupBy(fn.day_of_month("pickup_datetime").alias("pickup_day"), "dispatching_base_num").agg(
        F.count(F.lit(1)).alias("rides")
    )


def dedupe_by_key_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw yellow rows with a vendor, one per vendor and pickup text, the smallest by the other columns."""
    raw = _t(spark, base, "yellow_trips").where(F.col("vendorid").isNotNull())
    return dedupe_by_key(raw, ["vendorid", "tpep_pickup_datetime"])


def _rides_per_pickup(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "hvfhv_trips").groupBy("pulocationid").agg(F.count(F.lit(1)).alias("rides"))


def sort_desc_job(spark: SparkSession, base: str) -> DataFrame:
    """Rides per pickup id, most first, ties by smaller id."""
    return sort_desc(_rides_per_pickup(spark, base), "rides", ["pulocationid"])


def top_k_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` pickup ids with the most rides, ties by smaller id."""
    return top_k(_rides_per_pickup(spark, base), "rides", ["pulocationid"], k)


def union_services_job(spark: SparkSession, base: str) -> DataFrame:
    """Staged green and yellow trips stacked by column name and tagged; repeats kept."""
    return union_services(
        {
            "Green": staging.stage_green(_t(spark, base, "green_trips")),
            "Yellow": staging.stage_yellow(_t(spark, base, "yellow_trips")),
        }
    )


# Functions -----------------------------------------------------------------------------


def parse_trip_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Green trips with both time columns parsed as wall-clock timestamps."""
    return fn.parse_trip_timestamps(_t(spark, base, "green_trips"))


def date_of(spark: SparkSession, base: str) -> DataFrame:
    """Pickup text and pickup date of every green trip."""
    green = _t(spark, base, "green_trips")
    return green.select("lpep_pickup_datetime", fn.date_of(fn.parse_trip_time("lpep_pickup_datetime")).alias("pickup_date"))


def day_of_month(spark: SparkSession, base: str) -> DataFrame:
    """Pickup time and day of month of every high-volume ride."""
    return _t(spark, base, "hvfhv_trips").select("pickup_datetime", fn.day_of_month("pickup_datetime").alias("pickup_day"))


def month_start(spark: SparkSession, base: str) -> DataFrame:
    """Pickup time and first day of its month for every for-hire trip."""
    return _t(spark, base, "fhv_trips").select("pickup_datetime", fn.month_start("pickup_datetime").alias("pickup_month"))


def duration_hours(spark: SparkSession, base: str) -> DataFrame:
    """Duration in fractional hours of every high-volume ride with both times."""
    rides = _t(spark, base, "hvfhv_trips").where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    return rides.select("pickup_datetime", "dropoff_datetime", fn.duration_hours("pickup_datetime", "dropoff_datetime").alias("hours"))


def payment_description(spark: SparkSession, base: str) -> DataFrame:
    """Every payment type code of the yellow trips with its label."""
    return _t(spark, base, "yellow_trips").select("payment_type").distinct().select(
        "payment_type", fn.payment_description("payment_type").alias("payment_type_description")
    )


def surrogate_key(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips with the trip key built from base and pickup time."""
    fhv = _t(spark, base, "fhv_trips")
    return fhv.select(
        fn.surrogate_key("dispatching_base_num", fn.text_of_time("pickup_datetime")).alias("tripid"),
        "dispatching_base_num",
        "pickup_datetime",
    )


def encode_csv_column(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips packed into keyed CSV records, location ids as integers."""
    return R.ride_records(_t(spark, base, "fhv_trips"))


# Streams -------------------------------------------------------------------------------



def _run_to_end(df: DataFrame, out: str, checkpoint: str) -> None:
    df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).format("parquet").start(out).awaitTermination()


def stream_source(spark: SparkSession, base: str) -> DataFrame:
    """The rides topic subscribed as a stream, copied to its end and read back as envelope rows."""
    work = new_folder(spark, "source")
    env = read_topic_stream(spark, stream_path(table_path(base, "ride_messages")), R.RIDES_TOPIC)
    _run_to_end(env, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_decode_rides(spark: SparkSession, base: str) -> DataFrame:
    """Ride messages decoded on the stream and copied to their end."""
    work = new_folder(spark, "decode")
    env = read_topic_stream(spark, stream_path(table_path(base, "ride_messages")), R.RIDES_TOPIC)
    _run_to_end(R.decode_rides(env), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_sink_keyed(spark: SparkSession, base: str) -> DataFrame:
    """The keyed CSV records the metrics stream writes to its topic, per micro-batch."""
    work = new_folder(spark, "keyed")
    start_metrics(
        spark, stream_path(table_path(base, "ride_messages")), f"{work}/checkpoint", topic_root=f"{work}/topics", available_now=True
    ).awaitTermination()
    records = read_topic_batches(spark, f"{work}/topics", R.METRICS_TOPIC)
    return records.select(R.text_key("key").alias("key"), F.col("value").cast("string").alias("value"), "topic", "batch_id")


# DuckDB statements of what the jobs above return, over views named like the tables.
_GREEN_LOADED_COLUMNS = (
    "vendorid, strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime, "
    "strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, "
    "pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge"
)
_YELLOW_TIEBREAK = (
    "tpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, "
    "trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "payment_type, congestion_surcharge, source_file"
)
SCAN_PARQUET_SQL = "SELECT * FROM green_trips"
EXTERNAL_TABLE_PARQUET_SQL = "SELECT * FROM fhv_trips"
SCAN_CATALOG_TABLE_SQL = "SELECT * FROM taxi_zones"
REGISTER_TEMP_VIEW_SQL = """
SELECT z.borough, CAST(count(*) AS BIGINT) AS rides
FROM hvfhv_trips f JOIN taxi_zones z ON f.pulocationid = z.locationid GROUP BY z.borough
"""
SINK_PARQUET_REPARTITIONED_SQL = "SELECT * FROM hvfhv_trips"
TABLE_PARTITION_BY_DAY_SQL = "SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM fhv_trips"
PROJECT_RENAME_SQL = """
SELECT pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid, dispatching_base_num,
       pickup_datetime, dropoff_datetime, sr_flag, affiliated_base_number, source_file
FROM fhv_trips
"""
PROJECT_CONSTANTS_SQL = """
SELECT 'Yellow' AS service_type, CAST(1 AS BIGINT) AS trip_type, CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
       vendorid, tpep_pickup_datetime
FROM yellow_trips
"""
CAST_COLUMNS_SQL = """
SELECT dispatching_base_num, pickup_datetime, CAST(pulocationid AS BIGINT) AS pulocationid,
       CAST(dolocationid AS BIGINT) AS dolocationid, CAST(sr_flag AS BIGINT) AS sr_flag
FROM fhv_trips
"""
FILTER_COMPARE_SQL = "SELECT * FROM taxi_zones WHERE borough <> 'Unknown'"
FILTER_IN_LIST_SQL = "SELECT * FROM green_trips WHERE passenger_count IN (2, 3)"
FILTER_NULLS_SQL = "SELECT * FROM fhv_trips WHERE pulocationid IS NULL AND dolocationid IS NULL"
FILTER_TIME_RANGE_SQL = """
SELECT * FROM fhv_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'
"""
FILTER_CALENDAR_DAY_SQL = """
SELECT * FROM green_trips
WHERE CAST(strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) = DATE '2019-01-15'
"""
NAMED_SUBQUERIES_DUCKDB_SQL = NAMED_SUBQUERIES_SQL.format(zones="taxi_zones", green="green_trips")
JOIN_INNER_LOOKUP_SQL = """
SELECT h.*, z.borough AS pickup_borough, z.zone AS pickup_zone
FROM hvfhv_trips h JOIN taxi_zones z ON h.pulocationid = z.locationid
"""
JOIN_LEFT_LOOKUP_SQL = """
SELECT g.*, z.zone AS dropoff_zone FROM green_trips g LEFT JOIN taxi_zones z ON g.dolocationid = z.locationid
"""
AGG_COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM fhv_trips"
AGG_GROUP_COUNT_SQL = "SELECT passenger_count, CAST(count(*) AS BIGINT) AS trip_count FROM green_trips GROUP BY 1"
AGG_COUNT_NON_NULL_SQL = """
SELECT pulocationid, CAST(count(pulocationid) AS BIGINT) AS location_count FROM hvfhv_trips GROUP BY 1
"""
AGG_COUNT_DISTINCT_SQL = """
SELECT dispatching_base_num, CAST(count(DISTINCT affiliated_base_number) AS BIGINT) AS distinct_bases
FROM fhv_trips GROUP BY 1
"""
AGG_MAX_SQL = """
SELECT payment_type, max(tip_amount) AS max_tip_amount, max(total_amount - fare_amount) AS max_extras
FROM green_trips GROUP BY 1
"""
AGG_MULTI_KEY_SQL = """
SELECT CAST(extract(day FROM pickup_datetime) AS INTEGER) AS pickup_day, dispatching_base_num,
       CAST(count(*) AS BIGINT) AS rides
FROM hvfhv_trips GROUP BY 1, 2
"""
DEDUPE_BY_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vendorid, tpep_pickup_datetime
    ORDER BY {", ".join(c.strip() + " ASC NULLS LAST" for c in _YELLOW_TIEBREAK.split(","))}) AS rn
  FROM yellow_trips WHERE vendorid IS NOT NULL
) WHERE rn = 1
"""
SORT_DESC_SQL = """
SELECT pulocationid, CAST(count(*) AS BIGINT) AS rides FROM hvfhv_trips GROUP BY 1
ORDER BY rides DESC, pulocationid ASC NULLS LAST
"""
TOP_K_SQL = SORT_DESC_SQL + " LIMIT 5"
PARSE_TRIP_TIMESTAMPS_SQL = f"SELECT {_GREEN_LOADED_COLUMNS}, source_file FROM green_trips"
DATE_OF_SQL = """
SELECT lpep_pickup_datetime, CAST(strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date
FROM green_trips
"""
DAY_OF_MONTH_SQL = """
SELECT pickup_datetime, CAST(extract(day FROM pickup_datetime) AS INTEGER) AS pickup_day FROM hvfhv_trips
"""
MONTH_START_SQL = """
SELECT pickup_datetime, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month FROM fhv_trips
"""
DURATION_HOURS_SQL = """
SELECT pickup_datetime, dropoff_datetime,
       CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE) / 3600 AS hours
FROM hvfhv_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
"""
PAYMENT_DESCRIPTION_SQL = """
SELECT DISTINCT payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
       WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description
FROM yellow_trips
"""
SURROGATE_KEY_SQL = """
SELECT md5(coalesce(dispatching_base_num, '_null_') || '-' ||
           coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_null_')) AS tripid,
       dispatching_base_num, pickup_datetime
FROM fhv_trips
"""

_GREEN_DOUBLES = (
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge",
)
SINK_JDBC_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _GREEN_DOUBLES
    else (f"strptime({c}, '%Y-%m-%d %H:%M:%S') AS {c}" if c.endswith("_datetime") else c)
    for c in (
        "vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "ratecodeid",
        "pulocationid", "dolocationid", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
        "trip_type", "congestion_surcharge",
    )
) + " FROM green_trips"
SINK_PARQUET_GZIP_SQL = f"""
SELECT {_GREEN_LOADED_COLUMNS},
       CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER) AS month
FROM green_trips
"""

SINK_TABLE_APPEND_SQL = """
WITH n AS (SELECT CAST(count(*) AS BIGINT) AS rows FROM green_trips)
SELECT 1 AS append_number, rows AS rows_appended, 2 * rows AS table_rows FROM n
UNION ALL SELECT 2, rows, 2 * rows FROM n
"""
EMPTY_GREEN_TABLE_SQL = f"SELECT {_GREEN_LOADED_COLUMNS} FROM green_trips WHERE false"
STREAM_SOURCE_SQL = "SELECT * FROM ride_messages WHERE topic = 'rides'"
