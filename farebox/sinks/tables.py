"""Catalog table writers and layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Materialise ``df`` as the managed table ``name``, replacing any earlier one.

    With ``partition_by`` rows are first rebalanced on those columns: adaptive
    execution groups each partition value into few tasks but splits a value
    that holds a large share of the rows, so one hot day cannot become one
    huge task. ``df`` must not read the table it replaces.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``path`` and read it back.

    Cuts the lineage so that several consumers of an expensive plan (a
    deduplicating shuffle, say) read its result instead of recomputing it;
    ``path`` belongs in shared storage such as ``spark.checkpoint.dir``.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, name: str) -> int:
    """Append ``df`` to table ``name`` (created if missing) and return the rows appended.

    The row count is observed during the write itself, so the data is read once.
    Appending the same rows twice stores them twice.
    """
    obs = Observation("append")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format("parquet").saveAsTable(name)
    return int(obs.get["rows"])


def partitioned_by_day(
    df: DataFrame,
    name: str,
    ts_col: str = "pickup_datetime",
    date_col: str = "pickup_date",
    cluster_by: Sequence[str] = (),
    buckets: int = 8,
) -> DataFrame:
    """Write ``df`` as a table partitioned by the date of ``ts_col``.

    ``cluster_by`` deals the rows of each date into ``buckets`` files by a hash of those
    columns and sorts them within. Counts and joins on the columns then need no shuffle, and
    filters on them read one file a date. A table of many TB wants more buckets.
    """
    out = df.withColumn(date_col, F.to_date(ts_col))
    if not cluster_by:
        writer = out.hint("rebalance", date_col).write
    else:  # a writing task gets whole buckets of a date, unless they are so large that Spark splits them
        out = out.withColumn("__bucket", F.pmod(F.hash(*cluster_by), F.lit(buckets))).hint("rebalance", date_col, "__bucket").drop("__bucket")
        writer = out.write.bucketBy(buckets, *cluster_by).sortBy(*cluster_by)
    writer.mode("overwrite").format("parquet").partitionBy(date_col).saveAsTable(name)
    return df.sparkSession.table(name)


def external_table(spark: SparkSession, name: str, path: str, fmt: str, schema=None, **options: str) -> DataFrame:
    """Name files as a table without copying them; dropping the table keeps the files.

    Folders laid out as ``key=value`` become partitions, registered in the
    catalog so that filters on them prune folders. An existing external table
    of that name is replaced; a managed one is refused, since dropping it would
    delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    if spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Partition Provider'").count():
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> str:
    """Expose a DataFrame to SQL as a session view; no rows are stored."""
    df.createOrReplaceTempView(name)
    return name


def row_count(spark: SparkSession, name: str) -> int:
    """Rows of a table or view."""
    return spark.table(name).count()
