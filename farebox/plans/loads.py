"""Load jobs: landed CSV to database, lake, warehouse tables and backfills.

Paths go in as arguments. Many monthly files are read in one scan so that
they spread over the cluster (a gzip file is one task each), and rows never
pass through the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.plans import analytics
from farebox.schemas import FHV_RAW, ZONES, conform, raw_schema
from farebox.sinks import database
from farebox.sinks.tables import append_table, external_table, partitioned_by_day, replace_table
from farebox.sources.csv import (
    MONTH_FILE,
    check_csv_path,
    landed_paths,
    month_paths,
    scan_csv_declared,
    scan_csv_pinned,
    scan_csv_text,
    with_file_month,
)
from farebox.workspace import create_namespace

log = logging.getLogger(__name__)

LAKE_WRITE_OPTIONS = {"compression": "gzip", "partitionOverwriteMode": "dynamic"}


# Database ------------------------------------------------------------------------------


def load_csv_to_database(
    spark: SparkSession,
    path: str,
    url: str,
    table: str,
    service: str = "green",
    batch_rows: int = database.DEFAULT_BATCH_ROWS,
    properties: dict[str, str] | None = None,
    max_connections: int | None = None,
) -> database.LoadReport:
    """Load one trip CSV into a database table with parsed times, replacing the table.

    Only ``.csv`` and ``.csv.gz`` paths are accepted, and time text that does
    not parse fails the load. NaN amounts and counts are stored as null.
    """
    df = database.nan_to_null(scan_csv_pinned(spark, service, check_csv_path(path)))
    return database.replace_then_append(df, url, table, batch_rows, properties, max_connections)


def load_zones_to_database(
    spark: SparkSession, path: str, url: str, table: str, properties: dict[str, str] | None = None
) -> database.LoadReport:
    """Load the zone lookup CSV into a database table, replacing it. ``NA`` stays text."""
    df = scan_csv_declared(spark, ZONES, check_csv_path(path))
    return database.replace_then_append(df, url, table, properties=properties)


# Lake ----------------------------------------------------------------------------------


def lake_folder(lake: str, service: str) -> str:
    return f"{lake.rstrip('/')}/{service}"


def write_lake(df: DataFrame, lake: str, service: str, files_per_month: int | None = None) -> int:
    """Write rows carrying ``year`` and ``month`` into the service's lake as gzip Parquet.

    Only the months present in ``df`` are replaced (dynamic partition
    overwrite), so reloading a month leaves the others untouched and never
    doubles it. By default rows are rebalanced on (year, month): a month of
    ordinary size lands in one task and so in one file, while adaptive
    execution splits a very large month over several tasks instead of
    funnelling it through one writer. ``files_per_month`` fixes the number of
    files per month instead. Returns the rows written, observed during the write.
    """
    obs = Observation("lake_write")
    if files_per_month is None:
        grouped = df.hint("rebalance", "year", "month")
    elif files_per_month > 1:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_month))
        grouped = df.repartition("year", "month", salt)
    else:
        grouped = df.repartition("year", "month")
    (
        grouped.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .options(**LAKE_WRITE_OPTIONS)
        .partitionBy("year", "month")
        .parquet(lake_folder(lake, service))
    )
    return int(obs.get["rows"])


def load_month_to_lake(
    spark: SparkSession,
    landing: str,
    service: str,
    year: int,
    month: int,
    lake: str,
    file_name: str = MONTH_FILE,
) -> int:
    """Convert one landed month of a service to gzip Parquet in the lake, replacing that month.

    Rows stay in the month of the file they arrived in, whatever their pickup
    time. Time text that does not parse fails the load. Returns rows written.
    """
    path = check_csv_path(month_paths(landing, service, year, [month], file_name)[0])
    df = scan_csv_pinned(spark, service, path).withColumns(
        {"year": F.lit(year).cast(T.IntegerType()), "month": F.lit(month).cast(T.IntegerType())}
    )
    return write_lake(df, lake, service)


def load_months_to_lake(
    spark: SparkSession,
    landing: str,
    service: str,
    years: Iterable[int],
    lake: str,
    months: Iterable[int] = range(1, 13),
    file_name: str = MONTH_FILE,
    files_per_month: int | None = None,
    skip_missing: bool = False,
) -> int:
    """Convert every chosen month of the chosen years in one go; each row keeps its file's month.

    A month without a file fails the load before anything is written, unless ``skip_missing`` is set.
    """
    months = list(months)
    paths = [p for y in years for p in month_paths(landing, service, y, months, file_name)]
    found = landed_paths(spark, paths, skip_missing)
    df = with_file_month(scan_csv_pinned(spark, service, *found))
    return write_lake(df, lake, service, files_per_month)


def read_lake(spark: SparkSession, lake: str, service: str) -> DataFrame:
    """The service's lake table; filters on year and month prune folders."""
    return spark.read.parquet(lake_folder(lake, service))


def load_lake_to_table(
    spark: SparkSession, lake: str, service: str, year: int, months: Sequence[int], dest_table: str
) -> DataFrame:
    """Append lake months of a service to a warehouse table and report rows per month.

    The report counts the lake rows per month from Parquet footers only; the
    append observes its own total, which must agree and is logged. Rerunning appends
    again.
    """
    lake_df = read_lake(spark, lake, service).where(
        (F.col("year") == F.lit(year)) & F.col("month").isin(list(months))
    )
    per_month = lake_df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows_loaded"))
    # At most one row per requested month reaches the driver.
    report = spark.createDataFrame(
        [(service, r["year"], r["month"], r["rows_loaded"]) for r in per_month.collect()],
        "service string, year int, month int, rows_loaded bigint",
    )
    appended = append_table(lake_df.drop("year", "month"), dest_table)
    expected = sum(r["rows_loaded"] for r in report.collect())
    if appended != expected:
        raise RuntimeError(f"appended {appended} rows but the lake months hold {expected}")
    log.info("appended %d rows of %s to %s", appended, service, dest_table)
    return report


# Backfill ------------------------------------------------------------------------------


def stable_schema(service: str) -> T.StructType:
    """Backfill types: integers as bigint, money as double; street-hail times stay text."""
    return raw_schema(service)


def backfill_service(
    spark: SparkSession,
    landing: str,
    service: str,
    years: Iterable[int],
    lake: str,
    namespace: str,
    file_name: str = MONTH_FILE,
    files_per_month: int | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Convert all monthly files of a service for the chosen years, then build its tables.

    Every month gets the same column types (float ids convert exactly to
    bigint). Writes one gzip Parquet file per month of ordinary size (see
    :func:`write_lake`), names the lake files as ``{service}_all_external``
    without copying, and copies them into the managed ``{service}_all``.
    An unknown service, or a month without a file, is rejected before anything is
    written; ``skip_missing`` leaves such months out instead.
    """
    schema = stable_schema(service)
    years = list(years)
    paths = landed_paths(spark, [p for y in years for p in month_paths(landing, service, y, range(1, 13), file_name)], skip_missing)
    df = with_file_month(conform(scan_csv_text(spark, *paths), schema))
    write_lake(df, lake, service, files_per_month)
    create_namespace(spark, namespace)
    ext = external_table(spark, f"{namespace}.{service}_all_external", lake_folder(lake, service), "parquet")
    ext = ext.where(F.col("year").isin(years))
    return replace_table(ext.select(*schema.names), f"{namespace}.{service}_all")


def conform_months(spark: SparkSession, paths: Sequence[str], schema: T.StructType = FHV_RAW) -> DataFrame:
    """Read monthly Parquet files whose column types drifted into one table of ``schema``.

    Spark cannot read files that store a column as bigint in some months and
    as double in others under one schema, so each month is read on its own,
    cast by name, and the months are stacked.
    """
    out = None
    for p in paths:
        part = conform(spark.read.parquet(p), schema)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no files given")
    return out


# Declared CSV to Parquet --------------------------------------------------------------


def csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    out: str,
    schema: T.StructType,
    files: int = 12,
    views: dict[str, DataFrame] | None = None,
    trips_view: str = "fhvhv",
) -> DataFrame:
    """Read CSV under a declared schema (bound by position) and rewrite it as ``files`` Parquet files.

    The trips and any extra frames in ``views`` are registered as named views
    for SQL. The output folder is overwritten; the result is read back.
    """
    trips = scan_csv_declared(spark, schema, csv_path)
    trips.createOrReplaceTempView(trips_view)
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    spark.table(trips_view).repartition(files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Table layouts -------------------------------------------------------------------------

FHV_CSV_SCHEMA = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pulocationid", T.DoubleType()),
        T.StructField("dolocationid", T.DoubleType()),
        T.StructField("sr_flag", T.DoubleType()),
        T.StructField("affiliated_base_number", T.StringType()),
    ]
)


def fhv_layout_tables(spark: SparkSession, csv_path: str, parquet_path: str, namespace: str) -> dict[str, str]:
    """Lay out for-hire trips four ways in ``namespace`` (created if missing).

    ``external_csv`` and ``external_parquet`` name the files without copying;
    ``managed`` is a copy; ``partitioned_clustered`` is partitioned by pickup
    date and bucketed by affiliated base within each date, so date filters skip
    partitions and counts per base need no shuffle.
    """
    create_namespace(spark, namespace)
    names = {k: f"{namespace}.fhv_{k}" for k in ("external_csv", "external_parquet", "managed", "partitioned_clustered")}
    external_table(
        spark,
        names["external_csv"],
        csv_path,
        "csv",
        schema=FHV_CSV_SCHEMA,
        header="true",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        escape='"',
    )
    ext = external_table(spark, names["external_parquet"], parquet_path, "parquet")
    replace_table(ext, names["managed"])
    partitioned_by_day(ext, names["partitioned_clustered"], cluster_by=["affiliated_base_number"])
    return names


def layout_row_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Row count of each laid-out table."""
    rows = [(k, spark.table(v).count()) for k, v in names.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def compare_layouts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Distinct bases, overall and in the default range, on every layout; all must agree.

    On the partitioned layout the range query also bounds ``pickup_date`` so
    only partitions in range are read.
    """
    out = None
    for label, table in names.items():
        df = spark.table(table)
        part = "pickup_date" if "pickup_date" in df.columns else None
        total = analytics.distinct_bases(df)
        ranged = analytics.distinct_bases_in_range(df, date_partition=part).withColumnRenamed(
            "distinct_bases", "distinct_bases_in_range"
        )
        row = total.select(F.lit(label).alias("table_name"), "distinct_bases").join(
            ranged.select(F.lit(label).alias("table_name"), "distinct_bases_in_range"), "table_name"
        )
        out = row if out is None else out.unionByName(row)
    # One row per layout reaches the driver.
    result = [tuple(r) for r in out.collect()]
    if len({(r[1], r[2]) for r in result}) > 1:
        raise ValueError(f"layouts disagree: {result}")
    return spark.createDataFrame(result, "table_name string, distinct_bases bigint, distinct_bases_in_range bigint")
