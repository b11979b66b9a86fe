"""Physical-plan properties: broadcasts, pushed filters, partition pruning and no Python UDFs."""

from pyspark.sql import functions as F

from farebox import jobs
from farebox.plans import analytics, staging
from farebox.plans.loads import read_lake, write_lake
from farebox.sinks.tables import partitioned_by_day
from farebox.workspace import new_namespace


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_broadcast_the_zones_and_push_filters(spark, sf001):
    p = plan(jobs.monthly_zone_revenue_frame(spark, sf001))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p
    assert "PushedFilters: [IsNotNull(vendorid)]" in p
    assert "WindowGroupLimit" in p


def test_no_python_runs_per_row(spark, sf001):
    for name in ("monthly_zone_revenue_frame", "batch_ride_metrics", "decode_ride_messages", "max_tip_by_destination"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_column_pruning_reaches_the_scan(spark, sf001):
    p = plan(jobs.trips_missing_locations(spark, sf001))
    assert "ReadSchema: struct<pulocationid:double,dolocationid:double>" in p


def test_counts_per_base_of_the_clustered_table_need_no_shuffle(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/fhv_trips.parquet")
    table = partitioned_by_day(trips, f"{new_namespace(spark, 'cluster')}.fhv", cluster_by=["affiliated_base_number"])
    counts = table.groupBy("affiliated_base_number").count()
    assert "Exchange" not in plan(counts) and "Exchange" in plan(trips.groupBy("affiliated_base_number").count())
    assert counts.exceptAll(trips.groupBy("affiliated_base_number").count()).isEmpty() and table.count() == trips.count()


def test_range_query_prunes_day_partitions(spark, sf001):
    ns = new_namespace(spark, "prune")
    by_day = partitioned_by_day(spark.read.parquet(f"{sf001}/fhv_trips.parquet"), f"{ns}.fhv_by_day")
    q = analytics.distinct_bases_in_range(by_day, date_partition="pickup_date")
    p = plan(q)
    assert "PartitionFilters: [isnotnull(pickup_date" in p
    q.collect()
    files = q._jdf.queryExecution().executedPlan().toString()
    assert "pickup_date" in files


def test_day_filter_reaches_parquet_as_prefix(spark, sf001):
    p = plan(jobs.trips_within_day(spark, sf001))
    assert "StringStartsWith(lpep_pickup_datetime,2019-01-15)" in p


def test_top_k_never_sorts_the_full_input(spark, sf001):
    for name in ("busiest_pickup_zones", "longest_ride_by_day"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert "TakeOrderedAndProject" in p


def test_question_lookups_are_broadcast(spark, sf001):
    for name in ("max_tip_by_destination", "busiest_pickup_zones"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_mart_aggregates_partially_before_its_shuffle(spark, sf001):
    p = plan(jobs.monthly_zone_revenue_frame(spark, sf001))
    assert p.count("HashAggregate") >= 2


def test_hot_copy_group_is_trimmed_before_the_shuffle(spark, sf001):
    # A made-up trip copied so that it holds a third of all rows.
    green = spark.read.parquet(f"{sf001}/green_trips.parquet").where("vendorid IS NOT NULL")
    n = green.count()
    hot = green.limit(1)
    for _ in range(int(n / 2).bit_length()):
        hot = hot.unionByName(hot)
    skewed = green.unionByName(hot)
    staged = staging.stage_green(skewed)
    assert staged.count() == staging.stage_green(green).count()
    p = plan(staged)
    assert "WindowGroupLimit" in p and "Partial" in p


def test_lake_reads_prune_year_and_month(spark, scratch):
    rows = spark.range(40).select(
        (F.lit(2019) + F.col("id") % 2).cast("int").alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month"), "id"
    )
    write_lake(rows, scratch, "green")
    q = read_lake(spark, scratch, "green").where((F.col("year") == 2019) & F.col("month").isin([1, 3]))
    assert "PartitionFilters: [isnotnull(year" in plan(q)
    assert q.count() == len([i for i in range(40) if i % 2 == 0 and i % 12 + 1 in (1, 3)])
