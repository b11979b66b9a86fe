import pytest

from farebox.plans import duckdb_sql as M
from farebox.plans import primitives as P
from tests.oracle import assert_matches

CASES = [
    (P.scan_parquet, P.SCAN_PARQUET_SQL),
    (P.external_table_parquet, P.EXTERNAL_TABLE_PARQUET_SQL),
    (P.scan_catalog_table, P.SCAN_CATALOG_TABLE_SQL),
    (P.register_temp_view, P.REGISTER_TEMP_VIEW_SQL),
    (P.sink_parquet_repartitioned, P.SINK_PARQUET_REPARTITIONED_SQL),
    (P.sink_jdbc, P.SINK_JDBC_SQL),
    (P.sink_parquet_gzip, P.SINK_PARQUET_GZIP_SQL),
    (P.model_as_view, M.STAGE_FHV_SQL),
    (P.project_rename, P.PROJECT_RENAME_SQL),
    (P.project_constants, P.PROJECT_CONSTANTS_SQL),
    (P.cast_columns, P.CAST_COLUMNS_SQL),
    (P.filter_compare, P.FILTER_COMPARE_SQL),
    (P.filter_in_list, P.FILTER_IN_LIST_SQL),
    (P.filter_nulls, P.FILTER_NULLS_SQL),
    (P.filter_time_range, P.FILTER_TIME_RANGE_SQL),
    (P.filter_calendar_day, P.FILTER_CALENDAR_DAY_SQL),
    (P.named_subqueries, P.NAMED_SUBQUERIES_DUCKDB_SQL),
    (P.join_inner_lookup, P.JOIN_INNER_LOOKUP_SQL),
    (P.join_left_lookup, P.JOIN_LEFT_LOOKUP_SQL),
    (P.join_both_ends_job, M.FACT_FHV_TRIPS_SQL),
    (P.agg_count_rows, P.AGG_COUNT_ROWS_SQL),
    (P.agg_group_count, P.AGG_GROUP_COUNT_SQL),
    (P.agg_count_non_null, P.AGG_COUNT_NON_NULL_SQL),
    (P.agg_count_distinct, P.AGG_COUNT_DISTINCT_SQL),
    (P.agg_max, P.AGG_MAX_SQL),
    (P.agg_sum_decimal, M.AGG_SUM_DECIMAL_SQL),
    (P.agg_avg, M.AGG_AVG_SQL),
    (P.agg_multi_key, P.AGG_MULTI_KEY_SQL),
    (P.dedupe_by_key_job, P.DEDUPE_BY_KEY_SQL),
    (P.union_services_job, M.UNION_SERVICES_SQL),
    (P.parse_trip_timestamps, P.PARSE_TRIP_TIMESTAMPS_SQL),
    (P.date_of, P.DATE_OF_SQL),
    (P.day_of_month, P.DAY_OF_MONTH_SQL),
    (P.month_start, P.MONTH_START_SQL),
    (P.duration_hours, P.DURATION_HOURS_SQL),
    (P.payment_description, P.PAYMENT_DESCRIPTION_SQL),
    (P.surrogate_key, P.SURROGATE_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_building_blocks_match_duckdb_statements(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_ordering_blocks(spark, odd):
    assert_matches(P.sort_desc_job(spark, odd), odd, P.SORT_DESC_SQL, ordered=True)
    assert_matches(P.top_k_job(spark, odd), odd, P.TOP_K_SQL, ordered=True)


def test_appends_report_and_double(spark, sf0001):
    rows = P.sink_table_append(spark, sf0001).orderBy("append_number").collect()
    assert rows[0]["rows_appended"] == rows[1]["rows_appended"]
    assert rows[1]["table_rows"] == 2 * rows[0]["rows_appended"]


def test_database_and_lake_sinks_keep_rows(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/green_trips.parquet").count()
    assert P.sink_jdbc(spark, sf0001).count() == n
    assert P.sink_empty_table(spark, sf0001).count() == 0
    lake = P.sink_parquet_gzip(spark, sf0001)
    assert lake.count() == n and {"year", "month"} <= set(lake.columns)


def test_stream_building_blocks(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/ride_messages.parquet").where("topic = 'rides'").count()
    assert P.stream_source(spark, sf0001).count() == n
    assert P.stream_decode_rides(spark, sf0001).count() == n
    keyed = P.stream_sink_keyed(spark, sf0001)
    assert keyed.where("value IS NULL").count() == 0


def test_namespace_is_idempotent(spark, sf0001):
    assert [r["tableName"] for r in P.create_namespace_job(spark, sf0001).collect()] == ["dim_zones"]
