"""Topic sources and sinks.

A topic is either a Kafka topic (when ``bootstrap_servers`` is given) or a
folder of Parquet files holding the broker envelope. Folder sinks write each
micro-batch into its own ``batch_id=N`` sub-folder with overwrite, so a
retried batch replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.schemas import MESSAGE_ENVELOPE
from farebox.sources.csv import existing_paths


def topic_folder(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}"


def stream_path(table: str) -> str:
    """A pattern that only ``table`` fits: a stream takes it whether the table is one file or a folder of files."""
    return f"{table[:-1]}[{table[-1]}]"


def read_topic_stream(
    spark: SparkSession,
    source: str,
    topic: str,
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the envelope of ``topic``.

    From Kafka when ``bootstrap_servers`` is set (no starting offset is chosen,
    so a new query starts at the latest offset). Otherwise ``source`` is a
    folder of envelope Parquet files, or a pattern such as :func:`stream_path` gives.
    """
    if bootstrap_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .load()
        )
    reader = spark.readStream.schema(MESSAGE_ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).where(F.col("topic") == F.lit(topic))


#: Offsets that one write may use in each partition: as many as ids of a task.
WRITE_OFFSETS = 1 << 33


def _envelope(records: DataFrame, topic: str, write: int) -> DataFrame:
    """Records in the broker envelope: the writing task stands for the partition, and the
    offset counts up in it from where write number ``write`` begins (gaps allowed, as in a broker)."""
    key = F.col("key").cast("binary") if "key" in records.columns else F.lit(None).cast("binary")
    return records.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() % WRITE_OFFSETS + write * WRITE_OFFSETS).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic(records: DataFrame, root: str, topic: str, bootstrap_servers: str | None = None) -> None:
    """Write key/value records to a topic in one distributed write; offsets go on from earlier writes."""
    if bootstrap_servers:
        records.select("key", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).option("topic", topic).save()
        return
    folder, write = topic_folder(root, topic), 0
    if existing_paths(records.sparkSession, [folder]):
        last = records.sparkSession.read.schema(MESSAGE_ENVELOPE).parquet(folder).agg(F.max("offset")).first()[0]
        write = 0 if last is None else last // WRITE_OFFSETS + 1
    _envelope(records, topic, write).write.mode("append").parquet(folder)


def batch_writer(root: str, topic: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch to its own folder, replacing a retried batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _envelope(batch, topic, batch_id).write.mode("overwrite").parquet(f"{topic_folder(root, topic)}/batch_id={batch_id}")

    return write


def start_topic_sink(
    records: DataFrame,
    topic: str,
    output_mode: str,
    checkpoint_location: str,
    root: str | None = None,
    bootstrap_servers: str | None = None,
    query_name: str | None = None,
    available_now: bool = False,
    extra_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming sink of key/value records; the query name defaults to the topic.

    Offsets and state live in ``checkpoint_location``, so a restarted query
    resumes where it stopped.
    """
    writer = records.writeStream.queryName(query_name or topic).outputMode(output_mode).option(
        "checkpointLocation", checkpoint_location
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    if bootstrap_servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
        for k, v in (extra_options or {}).items():
            writer = writer.option(k, v)
        return writer.start()
    if root is None:
        raise ValueError("give a topic folder root or Kafka bootstrap servers")
    return writer.foreachBatch(batch_writer(root, topic)).start()


def read_topic_batch(
    spark: SparkSession, topics: list[str], root: str | None = None, bootstrap_servers: str | None = None
) -> DataFrame:
    """Everything currently in the listed topics, read once as a batch in the broker envelope.

    From Kafka (earliest to latest offsets) when ``bootstrap_servers`` is set,
    otherwise from the topic folders under ``root``.
    """
    if bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    if root is None:
        raise ValueError("give a topic folder root or Kafka bootstrap servers")
    return spark.read.option("recursiveFileLookup", "true").parquet(*[topic_folder(root, t) for t in topics])


def read_topic_batches(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All records written to a folder topic, with the ``batch_id`` they were written in."""
    return spark.read.parquet(topic_folder(root, topic))
