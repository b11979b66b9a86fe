"""Runnable jobs over a folder of trip tables.

Every job takes a SparkSession and the folder holding the tables
(``green_trips.parquet``, ``yellow_trips.parquet``, ``fhv_trips.parquet``,
``hvfhv_trips.parquet``, ``taxi_zones.parquet``, ``ride_messages.parquet``) and
returns a DataFrame. Jobs that materialise tables return what they wrote, read
back. The models go into the ``namespace`` the caller names, where a rerun replaces
them; without a name, and for all other jobs, it is a fresh one under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.trips import parse_trip_timestamps
from farebox.plans import analytics, checks, marts, models, staging, trip_reports
from farebox.plans.staging import AMOUNTS
from farebox.schemas import GREEN_RAW, conform
from farebox.sinks.tables import external_table, materialize, partitioned_by_day, replace_table
from farebox.sources.tables import read_table, table_path
from farebox.streaming import rides as R
from farebox.streaming.jobs import RIDE_FACT_COLUMNS, start_metrics, start_mirror, start_quarantine, start_ride_facts
from farebox.streaming.topics import read_topic_batch, read_topic_batches, stream_path, topic_folder, write_topic
from farebox.workspace import new_folder, new_namespace, target_namespace


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# Staging and core models -------------------------------------------------------------


def stage_green(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """Staged green trips, all rows."""
    return marts.publish_stage(spark, base, "green", target_namespace(spark, "staging", namespace))


def stage_yellow(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """Staged yellow trips, all rows."""
    return marts.publish_stage(spark, base, "yellow", target_namespace(spark, "staging", namespace))


def stage_fhv(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """Staged for-hire trips, all rows."""
    return marts.publish_stage(spark, base, "fhv", target_namespace(spark, "staging", namespace))


def stage_test_run(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Development build of the green staging model, capped at ``n`` rows after deduplication."""
    return staging.stage_green(_t(spark, base, "green_trips"), limit=n)


def dim_zones(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """Zone dimension written as a table."""
    ns = target_namespace(spark, "dim", namespace)
    return replace_table(models.dim_zones(_t(spark, base, "taxi_zones")), f"{ns}.dim_zones")


def fact_trips_frame(spark: SparkSession, base: str) -> DataFrame:
    """Trip facts as a plan, without writing them."""
    dim = models.dim_zones(_t(spark, base, "taxi_zones"))
    return models.fact_trips(
        staging.stage_green(_t(spark, base, "green_trips")),
        staging.stage_yellow(_t(spark, base, "yellow_trips")),
        dim,
    )


def fact_trips(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """Trip facts written as a table partitioned by pickup date."""
    ns = target_namespace(spark, "facts", namespace)
    marts.write_fact_table(fact_trips_frame(spark, base), f"{ns}.fact_trips")
    return spark.table(f"{ns}.fact_trips").select(*models.FACT_COLUMNS)


def fact_fhv_trips(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """For-hire trip facts written as a table partitioned by pickup date."""
    ns = target_namespace(spark, "facts", namespace)
    dim = models.dim_zones(_t(spark, base, "taxi_zones"))
    facts = models.fact_fhv_trips(staging.stage_fhv(_t(spark, base, "fhv_trips")), dim)
    marts.write_fact_table(facts, f"{ns}.fact_fhv_trips")
    return spark.table(f"{ns}.fact_fhv_trips").select(*models.FACT_FHV_COLUMNS)


def monthly_zone_revenue_frame(spark: SparkSession, base: str) -> DataFrame:
    """The revenue mart as a plan, without writing it."""
    return models.monthly_zone_revenue(fact_trips_frame(spark, base))


def monthly_zone_revenue(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """The monthly revenue mart written as a table, replacing any earlier one."""
    ns = target_namespace(spark, "mart", namespace)
    return replace_table(monthly_zone_revenue_frame(spark, base), f"{ns}.monthly_zone_revenue")


def build_marts(spark: SparkSession, base: str, selection: str = "all", namespace: str | None = None) -> DataFrame:
    """Register the raw tables, then build every model (or the for-hire branch) into one schema."""
    raw = target_namespace(spark, "raw", namespace and f"{namespace}_raw")
    marts.register_raw_tables(spark, base, raw)
    target = target_namespace(spark, "marts", namespace)
    return marts.build_marts(spark, raw, target, selection)


def reconcile_mart_to_facts(spark: SparkSession, base: str) -> DataFrame:
    """Trip counts and totals of the stored mart against the stored facts, per service and month."""
    facts = materialize(fact_trips_frame(spark, base), new_folder(spark, "facts"))
    mart = replace_table(models.monthly_zone_revenue(facts), f"{new_namespace(spark, 'mart')}.monthly_zone_revenue")
    return checks.reconcile_mart_to_facts(facts, mart)


def check_models(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """Build all models, then count the rows of each that fail its tests."""
    target = target_namespace(spark, "tested", namespace)
    build_marts(spark, base, namespace=target)
    return checks.check_models({m: spark.table(f"{target}.{m}") for m in checks.MODEL_TESTS}, spark.table(f"{target}.dim_zones"))


def typical_trips_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Trips, median minutes and median amount between every two zones."""
    return trip_reports.typical_trips_by_route(fact_trips_frame(spark, base))


def profile_monthly_files(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls, different values and range of every column of every monthly file."""
    return trip_reports.profile_files({s: _t(spark, base, f"{s}_trips") for s in ("green", "yellow", "fhv")})


def peak_rides_by_base(spark: SparkSession, base: str) -> DataFrame:
    """The most high-volume rides that each base had on the road at once, per day."""
    return trip_reports.peak_rides_by_base(_t(spark, base, "hvfhv_trips"))


def trip_rejection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Where green and yellow trips are lost between raw rows and facts."""
    return checks.trip_rejection_counts(
        _t(spark, base, "green_trips"), _t(spark, base, "yellow_trips"), _t(spark, base, "taxi_zones")
    )


def row_counts_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Rows per monthly source file and service."""
    return checks.row_counts_per_month(
        {s: _t(spark, base, f"{s}_trips") for s in ("green", "yellow", "fhv")}
    )


def monthly_trips_by_service(spark: SparkSession, base: str) -> DataFrame:
    """Fact trips per service (Green, Yellow, FHV) and pickup month."""
    dim = models.dim_zones(_t(spark, base, "taxi_zones"))
    fhv = models.fact_fhv_trips(staging.stage_fhv(_t(spark, base, "fhv_trips")), dim)
    return models.monthly_trips_by_service(fact_trips_frame(spark, base), fhv)


def fhv_monthly_zone_trips(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips, shared rides and dispatching bases per pickup zone name and month."""
    dim = models.dim_zones(_t(spark, base, "taxi_zones"))
    return models.fhv_monthly_zone_trips(models.fact_fhv_trips(staging.stage_fhv(_t(spark, base, "fhv_trips")), dim))


def late_rows_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Rows per monthly file and how many were picked up outside the file's month."""
    return checks.late_rows_per_file({s: _t(spark, base, f"{s}_trips") for s in ("green", "yellow", "fhv")})


# Questions -----------------------------------------------------------------------------


def trips_within_day(spark: SparkSession, base: str, day: str = "2019-01-15") -> DataFrame:
    """Green trips that start and end on a day."""
    return analytics.trips_within_day(_t(spark, base, "green_trips"), day)


def max_distance_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Longest green trip distance per pickup date, largest first."""
    return analytics.max_distance_by_day(_t(spark, base, "green_trips"))


def trips_by_passenger_count(spark: SparkSession, base: str, day: str = "2019-01-01", sizes: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Green trips on a day per party size."""
    return analytics.trips_by_passenger_count(_t(spark, base, "green_trips"), day, sizes)


def max_tip_by_destination(spark: SparkSession, base: str, zone: str = "Astoria") -> DataFrame:
    """Largest tip per dropoff zone for green trips picked up in a zone."""
    return analytics.max_tip_by_destination(_t(spark, base, "green_trips"), _t(spark, base, "taxi_zones"), zone)


def trips_missing_locations(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips with neither a pickup nor a dropoff location."""
    return analytics.trips_missing_locations(_t(spark, base, "fhv_trips"))


def approx_distinct_bases(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct affiliated bases of the for-hire trips."""
    return analytics.approx_distinct_bases(_t(spark, base, "fhv_trips"))


def approx_distinct_bases_in_range(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct affiliated bases among for-hire pickups in March 2019."""
    return analytics.approx_distinct_bases_in_range(_t(spark, base, "fhv_trips"))


def rides_on_day_of_month(spark: SparkSession, base: str, day: int = 15) -> DataFrame:
    """High-volume rides picked up on a day of the month."""
    return analytics.rides_on_day_of_month(_t(spark, base, "hvfhv_trips"), day)


def longest_ride_by_day(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """The ``k`` days of the month with the longest high-volume rides."""
    return analytics.longest_ride_by_day(_t(spark, base, "hvfhv_trips"), k)


def busiest_pickup_zones(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest high-volume pickup zones with their zone columns."""
    return analytics.busiest_pickup_zones(_t(spark, base, "hvfhv_trips"), _t(spark, base, "taxi_zones"), k)


def preview_rows(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """A preview of up to ``n`` green trip rows."""
    return analytics.preview_rows(_t(spark, base, "green_trips"), n)


def distinct_bases(spark: SparkSession, base: str) -> DataFrame:
    """Distinct bases on the file-backed table and on its managed copy; both must agree."""
    ns = new_namespace(spark, "bases")
    files = external_table(spark, f"{ns}.fhv_trips_external", table_path(base, "fhv_trips"), "parquet")
    managed = replace_table(files, f"{ns}.fhv_trips")
    return checks.agree(
        {"external": analytics.distinct_bases(files), "managed": analytics.distinct_bases(managed)}
    )


def distinct_bases_in_range(spark: SparkSession, base: str) -> DataFrame:
    """Distinct bases in the default range on the plain table and on the day-partitioned one."""
    ns = new_namespace(spark, "range")
    plain = _t(spark, base, "fhv_trips")
    by_day = partitioned_by_day(plain, f"{ns}.fhv_trips_by_day")
    return checks.agree(
        {
            "plain": analytics.distinct_bases_in_range(plain),
            "partitioned": analytics.distinct_bases_in_range(by_day, date_partition="pickup_date"),
        }
    )


# Messages and streams --------------------------------------------------------------------



def _rides_topic(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "ride_messages").where(F.col("topic") == R.RIDES_TOPIC)


def read_topics(spark: SparkSession, base: str, topics: tuple[str, ...] = ("rides",)) -> DataFrame:
    """Messages of the listed topics as text rows."""
    return R.read_topics(_t(spark, base, "ride_messages"), topics)


def decode_ride_messages(spark: SparkSession, base: str) -> DataFrame:
    """Ride messages decoded into key, broker time and the seven trip fields."""
    return R.decode_rides(_rides_topic(spark, base))


def batch_ride_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Rides per 10-second broker-time window and pickup location over the whole topic."""
    return R.ride_metrics(R.decode_rides(_rides_topic(spark, base), keep_position=False))


def ride_metrics_by_pickup_time(spark: SparkSession, base: str) -> DataFrame:
    """Rides per 10-second window of decoded pickup time and pickup location."""
    return R.ride_metrics_by_pickup_time(R.decode_rides(_rides_topic(spark, base), keep_position=False))


def publish_rides(spark: SparkSession, base: str) -> DataFrame:
    """Publish for-hire trips to the rides topic in one distributed write; return what was written."""
    root = new_folder(spark, "topics")
    write_topic(R.ride_records(_t(spark, base, "fhv_trips")), root, R.RIDES_TOPIC)
    written = spark.read.parquet(topic_folder(root, R.RIDES_TOPIC))
    return written.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def stream_ride_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Run the metrics stream over the rides topic to its end and return the final counts."""
    work = new_folder(spark, "metrics")
    q = start_metrics(
        spark, stream_path(table_path(base, "ride_messages")), f"{work}/checkpoint", topic_root=f"{work}/topics", available_now=True
    )
    q.awaitTermination()
    return R.latest_metrics(read_topic_batches(spark, f"{work}/topics", R.METRICS_TOPIC))


def stream_ride_mirror(spark: SparkSession, base: str) -> DataFrame:
    """Run the mirror stream over the rides topic to its end and return the mirrored rows."""
    work = new_folder(spark, "mirror")
    q = start_mirror(
        spark, stream_path(table_path(base, "ride_messages")), f"{work}/checkpoint", topic_root=f"{work}/topics", available_now=True
    )
    q.awaitTermination()
    return R.decode_mirror_records(read_topic_batches(spark, f"{work}/topics", R.MIRROR_TOPIC))


def quarantine_ride_messages(spark: SparkSession, base: str) -> DataFrame:
    """Stream the ride messages that don't decode in full to a topic of their own and return them with the reason."""
    work = new_folder(spark, "quarantine")
    q = start_quarantine(
        spark, stream_path(table_path(base, "ride_messages")), f"{work}/checkpoint", topic_root=f"{work}/topics", available_now=True
    )
    q.awaitTermination()
    return R.decode_quarantine_records(read_topic_batches(spark, f"{work}/topics", R.QUARANTINE_TOPIC))


def stream_rides_to_facts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the rides topic into a fact table by pickup date and return its rows."""
    work = new_folder(spark, "ride-facts")
    q = start_ride_facts(
        spark, stream_path(table_path(base, "ride_messages")), f"{work}/checkpoint", _t(spark, base, "taxi_zones"), f"{work}/facts", available_now=True
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/facts").select(*RIDE_FACT_COLUMNS)


def ride_topic_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Publish for-hire trips file by file, mirror and count them as streams, and compare the three topics per pickup location."""
    work, fhv = new_folder(spark, "round-trip"), _t(spark, base, "fhv_trips")
    root = f"{work}/topics"
    for (file,) in sorted(fhv.select("source_file").distinct().collect()):  # monthly files, few at any size
        write_topic(R.ride_records(fhv.where(F.col("source_file") == file)), root, R.RIDES_TOPIC)
    for name, start in (("mirror", start_mirror), ("metrics", start_metrics)):
        start(spark, topic_folder(root, R.RIDES_TOPIC), f"{work}/checkpoint-{name}", topic_root=root, available_now=True).awaitTermination()
    return R.rides_per_topic(
        read_topic_batch(spark, [R.RIDES_TOPIC], root), *(read_topic_batches(spark, root, t) for t in (R.MIRROR_TOPIC, R.METRICS_TOPIC))
    )


# Table declarations ----------------------------------------------------------------------


def create_empty_trip_table(spark: SparkSession, base: str) -> DataFrame:
    """Create, then recreate, a green trip table with the loaded schema and no rows."""
    ns = new_namespace(spark, "empty")
    loaded = parse_trip_timestamps(conform(_t(spark, base, "green_trips"), GREEN_RAW))
    for _ in range(2):
        replace_table(loaded.limit(0), f"{ns}.green_taxi_trips")
    return spark.table(f"{ns}.green_taxi_trips")


def declare_nested_trip_table(spark: SparkSession, base: str) -> DataFrame:
    """Declare an empty green trip table with struct and array columns, descriptions, labels and an expiry.

    Columns are grouped from the green table's own schema: a struct per trip
    end, a struct of amounts and an array of flags. Spark stores the expiry as
    a table property; it does not enforce it.
    """

    green = _t(spark, base, "green_trips").schema
    money = ", ".join(f"{a}: {green[a].dataType.simpleString()}" for a in AMOUNTS if a in green.names)
    ns = new_namespace(spark, "nested")
    spark.sql(
        f"""
        CREATE TABLE {ns}.green_trips_nested (
          vendorid BIGINT COMMENT 'Vendor that recorded the trip',
          pickup STRUCT<at: TIMESTAMP_NTZ, locationid: BIGINT> COMMENT 'Where and when the trip started',
          dropoff STRUCT<at: TIMESTAMP_NTZ, locationid: BIGINT> COMMENT 'Where and when the trip ended',
          passenger_count BIGINT COMMENT 'Passengers reported by the driver',
          trip_distance DOUBLE COMMENT 'Miles',
          amounts STRUCT<{money}> COMMENT 'Fare parts in dollars',
          flags ARRAY<STRING> COMMENT 'Store-and-forward and other trip flags'
        )
        USING parquet
        COMMENT 'Green trips, nested layout'
        TBLPROPERTIES ('label.service' = 'green', 'label.layer' = 'raw', 'expiration_days' = '7')
        """
    )
    return spark.table(f"{ns}.green_trips_nested")
