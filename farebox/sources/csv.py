"""Readers for landed monthly CSV files (plain or gzip, with a header).

Gzip files cannot be split, so each file is one task: reading many months in
one scan spreads them over the cluster.
"""

from __future__ import annotations

import csv
import warnings
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.trips import parse_trip_timestamps
from farebox.schemas import conform, raw_schema

# Name of a landed monthly file: service, four-digit year and two-digit month.
MONTH_FILE = "{service}_tripdata_{year:04d}-{month:02d}.csv.gz"

# The same in a path, where the file may be a folder of parts.
MONTH_IN_NAME = r"_tripdata_(\d{4})-(\d{2})\.csv[^/]*(?:/[^/]*)?$"


def check_csv_path(path: str) -> str:
    """Accept only ``.csv`` and ``.csv.gz`` paths."""
    if not (path.endswith(".csv") or path.endswith(".csv.gz")):
        raise ValueError(f"expected a .csv or .csv.gz file, got {path!r}")
    return path


def month_paths(
    landing: str,
    service: str,
    year: int,
    months: Iterable[int],
    file_name: str = MONTH_FILE,
) -> list[str]:
    """Paths of the monthly files of a service for the chosen months."""
    raw_schema(service)
    return [f"{landing.rstrip('/')}/" + file_name.format(service=service, year=year, month=m) for m in months]


def scan_csv_inferred(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV with a header and infer column types, for exploration.

    Inference reads the data an extra time; production loads use
    :func:`scan_csv_pinned` instead.
    """
    return spark.read.csv(list(paths), header=True, inferSchema=True, escape='"')


def file_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """The column names in the first line of each CSV file, in lower case, read by one job with a task a file."""
    # One task goes through a file's parts and stops at the first line; of the parts any will do.
    first = [spark.read.text(path).coalesce(1).limit(1).select(F.lit(path).alias("path"), "value") for path in paths]
    lines = dict(map(tuple, reduce(DataFrame.union, first).collect()))
    if empty := [path for path in paths if path not in lines]:
        raise ValueError(f"no header in {', '.join(empty)}")
    names = {path: next(csv.reader([line.removeprefix("\ufeff")])) for path, line in lines.items()}
    return {path: tuple(name.strip().lower() or f"_c{i}" for i, name in enumerate(header)) for path, header in names.items()}


def scan_csv_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV as all-text columns with lower-case names, each file bound by its own header.

    Files with the same header are read in one scan; a column that some files lack is null
    for their rows.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, paths).items():
        by_header.setdefault(header, []).append(path)
    text = lambda header: T.StructType([T.StructField(name, T.StringType()) for name in header])
    scans = [spark.read.csv(same, schema=text(header), header=True, escape='"') for header, same in by_header.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def scan_csv_pinned(spark: SparkSession, service: str, *paths: str, parse_times: bool = True) -> DataFrame:
    """Read CSV as text and cast each column by name to the service schema.

    Every month gets the same types whatever its file held: integer columns
    written as floats (``161.0``) load as 64-bit integers, and column order and
    case in the header do not matter. With ``parse_times`` the trip times become
    wall-clock timestamps and text that does not parse fails the read.
    """
    df = conform(scan_csv_text(spark, *paths), raw_schema(service))
    return parse_trip_timestamps(df) if parse_times else df


def scan_csv_declared(
    spark: SparkSession,
    schema: T.StructType,
    *paths: str,
    enforce_header: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read CSV against a declared schema, binding fields by position.

    With ``enforce_header`` the header names must match the schema (ignoring
    case), so files with swapped columns fail instead of loading silently.
    ``mode`` is Spark's parse mode: ``FAILFAST`` raises on text that does not
    fit its type, ``PERMISSIVE`` turns it into null.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not enforce_header)
        .option("mode", mode)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(list(paths))
    )


def with_file_month(df: DataFrame, year_col: str = "year", month_col: str = "month") -> DataFrame:
    """Add the year and month in the name of each row's monthly file; dates in parent folders don't count."""
    name = F.input_file_name()
    return df.withColumns(
        {
            year_col: F.regexp_extract(name, MONTH_IN_NAME, 1).cast("int"),
            month_col: F.regexp_extract(name, MONTH_IN_NAME, 2).cast("int"),
        }
    )


def existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Keep the paths that exist, using the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            out.append(p)
    return out


def landed_paths(spark: SparkSession, paths: Sequence[str], skip_missing: bool = False) -> list[str]:
    """The paths if all exist. Missing ones fail the load by name, or are named in a warning with ``skip_missing``."""
    found = existing_paths(spark, paths)
    missing = [p for p in paths if p not in found]
    if missing and not (skip_missing and found):
        raise FileNotFoundError(f"not landed: {', '.join(missing)}")
    if missing:
        warnings.warn(f"skipped, not landed: {', '.join(missing)}", stacklevel=3)
    return found
