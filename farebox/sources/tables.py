"""Trip tables stored as one Parquet dataset per entity under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("green_trips", "yellow_trips", "fhv_trips", "hvfhv_trips", "taxi_zones", "ride_messages")


def table_path(base: str, name: str) -> str:
    """Path of the Parquet dataset ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet files or folders, local or remote URIs alike."""
    return spark.read.parquet(*paths)
