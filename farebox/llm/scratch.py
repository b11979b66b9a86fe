"""Intermediate tables in the shared folder, none of which outlives the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.workspace import new_folder


def _located(spark: SparkSession, folder: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def scratch(spark: SparkSession, label: str) -> str:
    """A new folder under the shared root, deleted when the session's process ends if not before."""
    folder = new_folder(spark, label)
    store, path = _located(spark, folder)
    store.mkdirs(path)
    store.deleteOnExit(path)
    return folder


def discard(spark: SparkSession, folder: str, *names: str) -> None:
    """Delete a folder made by :func:`scratch`, or only the tables named below it."""
    for name in names or ("",):
        store, path = _located(spark, f"{folder}/{name}".rstrip("/"))
        store.delete(path, True)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and read it back, which cuts its lineage."""
    df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
