"""Monthly files as they arrive: odd headers, odd folders, missing months, quotes, and topics in several files."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.functions.trips import decode_csv_column, encode_csv_column
from farebox.operators.relational import dedupe_by_key
from farebox.plans import checks, loads, models
from farebox.sources.csv import file_headers
from farebox.streaming.topics import read_topic_batch, write_topic

HEADER = ["dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID", "SR_Flag", "Affiliated_base_number"]


def _month(folder, month, header, pickup=7, dropoff=9, base="B00001"):
    """A made-up for-hire month of one trip, with its columns in the order of ``header``."""
    values = dict(zip(HEADER, [base, f"2019-{month:02d}-01 00:00:00", f"2019-{month:02d}-01 00:10:00", pickup, dropoff, "", "B00002"], strict=True))
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/fhv_tripdata_2019-{month:02d}.csv.gz", "wt") as out:
        out.write(",".join(header) + "\n" + ",".join(str(values[c]) for c in header) + "\n")


@pytest.fixture
def swapped(scratch):
    """Two months whose location columns are in opposite order, in a folder that has a date in its name."""
    landing = f"{scratch}/landing_2020-05"
    _month(landing, 1, HEADER)
    _month(landing, 2, [*HEADER[:3], HEADER[4], HEADER[3], *HEADER[5:]])
    return landing


def test_files_bind_by_their_own_header_and_month(spark, swapped, scratch):
    loads.load_months_to_lake(spark, swapped, "fhv", [2019], f"{scratch}/lake", months=[1, 2])
    rows = loads.read_lake(spark, f"{scratch}/lake", "fhv").orderBy("month").select("year", "month", "pulocationid", "dolocationid").collect()
    assert [tuple(r) for r in rows] == [(2019, 1, 7, 9), (2019, 2, 7, 9)]


def test_headers_of_all_files_are_read_in_one_job(spark, swapped):
    paths = [f"{swapped}/fhv_tripdata_2019-{m:02d}.csv.gz" for m in (1, 2)]
    spark.sparkContext.setJobGroup("headers", "headers")
    headers = file_headers(spark, paths)
    jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs_run) == 1 and headers[paths[0]] == tuple(map(str.lower, HEADER)) and headers[paths[1]][3:5] == ("dolocationid", "pulocationid")
    gzip.open(f"{swapped}/empty.csv.gz", "wt").close()
    with pytest.raises(ValueError, match="empty.csv.gz"):
        file_headers(spark, [*paths, f"{swapped}/empty.csv.gz"])


def test_backfill_binds_by_header_and_names_missing_months(spark, swapped, scratch):
    with pytest.raises(FileNotFoundError, match="2019-03"):
        loads.backfill_service(spark, swapped, "fhv", [2019], f"{scratch}/lake", "landed_backfill")
    with pytest.warns(UserWarning, match="2019-12"):
        done = loads.backfill_service(spark, swapped, "fhv", [2019], f"{scratch}/lake", "landed_backfill", skip_missing=True)
    assert done.select("pulocationid", "dolocationid").distinct().collect() == [(7, 9)]


def test_quotes_and_commas_survive_files_and_messages(spark, scratch):
    name = 'B "x", 1'
    _month(scratch, 1, HEADER, base='"B ""x"", 1"')
    assert loads.scan_csv_pinned(spark, "fhv", f"{scratch}/fhv_tripdata_2019-01.csv.gz").first().dispatching_base_num == name
    one = spark.createDataFrame([(name, 5)], "a string, b int")
    text = one.select(encode_csv_column("a", "b").alias("t"))
    assert text.select(decode_csv_column("t", one.schema).alias("x")).select("x.*").collect() == [(name, 5)]


def test_streams_read_topics_of_several_files(spark, sf0001, scratch):
    messages = spark.read.parquet(f"{sf0001}/ride_messages.parquet")
    messages.repartition(4).write.parquet(f"{scratch}/ride_messages.parquet")
    for job in (jobs.stream_ride_mirror, jobs.stream_ride_metrics):
        assert job(spark, scratch).exceptAll(job(spark, sf0001)).isEmpty()
    assert jobs.stream_ride_mirror(spark, scratch).count() == messages.where("topic = 'rides'").count()


def test_message_positions_stay_unique(spark, scratch):
    records = spark.range(100).select(F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    for _ in range(2):
        write_topic(records, scratch, "t")
    written = read_topic_batch(spark, ["t"], scratch)
    assert written.count() == written.select("partition", "offset").distinct().count() == 200


def test_reconciliation_finds_a_missing_mart_row(spark, sf0001):
    facts = jobs.fact_trips_frame(spark, sf0001).cache()
    mart = models.monthly_zone_revenue(facts).cache()
    assert checks.reconcile_mart_to_facts(facts, mart).where("not matches").isEmpty()
    lost = mart.orderBy(*mart.columns[:3]).limit(1)
    assert checks.reconcile_mart_to_facts(facts, mart.exceptAll(lost)).where("not matches").count() == 1


def test_dedupe_keeps_the_smallest_row(spark):
    rows = spark.createDataFrame([(1, None, 3), (1, 2, 9), (2, 5, 5), (None, 1, 1)], "k int, a int, b int")
    assert sorted(map(tuple, dedupe_by_key(rows, ["k"]).collect()), key=str) == [(1, 2, 9), (2, 5, 5), (None, 1, 1)]


def test_headers_are_read_from_one_part_of_each_file(spark, scratch):
    rows = spark.range(4000).selectExpr("id AS VendorID", "'x' AS flag")
    paths = [f"{scratch}/{month}.csv.gz" for month in (1, 2)]
    for path in paths:
        rows.repartition(20).write.option("header", True).option("compression", "gzip").csv(path)
    context = spark.sparkContext
    context.setJobGroup("headers", "headers")
    try:
        assert file_headers(spark, paths) == dict.fromkeys(paths, ("vendorid", "flag"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("headers") for stage in tracker.getJobInfo(job).stageIds]
    assert sum(stage.numTasks for stage in stages) == len(paths)
