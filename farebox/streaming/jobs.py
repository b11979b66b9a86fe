"""Streaming jobs over the rides topic: metrics, mirror and the late-ride side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.relational import join_both_ends
from farebox.plans import models, staging
from farebox.sources.csv import existing_paths
from farebox.streaming import rides as R
from farebox.streaming.topics import read_topic_stream, start_topic_sink


#: The for-hire facts' columns behind the message's own place.
RIDE_FACT_COLUMNS = ("partition", "offset", *models.FACT_FHV_COLUMNS)


def _decoded_stream(spark, source, bootstrap_servers, max_files_per_trigger) -> DataFrame:
    env = read_topic_stream(spark, source, R.RIDES_TOPIC, bootstrap_servers, max_files_per_trigger)
    return R.decode_rides(env, keep_position=False)


def start_metrics(
    spark: SparkSession,
    source: str,
    checkpoint_location: str,
    topic_root: str | None = None,
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    window: str = R.WINDOW,
    watermark: str = R.WATERMARK_DELAY,
    sink_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Count rides per broker-time window and pickup location, emitting changed counts (update mode).

    The watermark bounds the window state: once a window has closed its state
    is dropped and later rows for it are discarded.
    """
    rides = _decoded_stream(spark, source, bootstrap_servers, max_files_per_trigger)
    metrics = R.ride_metrics(rides, "timestamp", window, watermark)
    return start_topic_sink(
        R.metrics_records(metrics),
        R.METRICS_TOPIC,
        "update",
        checkpoint_location,
        root=topic_root,
        bootstrap_servers=bootstrap_servers,
        available_now=available_now,
        extra_options=sink_options,
    )


def start_mirror(
    spark: SparkSession,
    source: str,
    checkpoint_location: str,
    topic_root: str | None = None,
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    sink_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Copy decoded rides to the mirror topic re-keyed by pickup location (append mode)."""
    rides = _decoded_stream(spark, source, bootstrap_servers, max_files_per_trigger)
    return start_topic_sink(
        R.mirror_records(rides),
        R.MIRROR_TOPIC,
        "append",
        checkpoint_location,
        root=topic_root,
        bootstrap_servers=bootstrap_servers,
        available_now=available_now,
        extra_options=sink_options,
    )


def start_quarantine(
    spark: SparkSession,
    source: str,
    checkpoint_location: str,
    topic_root: str | None = None,
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    sink_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Copy ride messages that don't decode in full to a topic of their own, with the reason (append mode)."""
    messages = read_topic_stream(spark, source, R.RIDES_TOPIC, bootstrap_servers, max_files_per_trigger)
    return start_topic_sink(
        R.quarantine_records(messages),
        R.QUARANTINE_TOPIC,
        "append",
        checkpoint_location,
        root=topic_root,
        bootstrap_servers=bootstrap_servers,
        available_now=available_now,
        extra_options=sink_options,
    )


def start_ride_facts(
    spark: SparkSession,
    source: str,
    checkpoint_location: str,
    zones: DataFrame,
    out: str,
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Write rides between two known zones to ``out``, Parquet partitioned by pickup date, as they come.

    Rows are those of the for-hire facts, with the message's partition and offset. Spark lists
    the files of finished micro-batches in ``out``, so that readers of the folder see each ride once, also
    after a restart. ``zones`` is the zone lookup, read anew for each micro-batch.
    """
    messages = read_topic_stream(spark, source, R.RIDES_TOPIC, bootstrap_servers, max_files_per_trigger)
    staged = staging.stage(R.decode_rides(messages), "fhv", keep=["partition", "offset"])
    facts = join_both_ends(staged, models.known_zones(models.dim_zones(zones))).select(*RIDE_FACT_COLUMNS)
    writer = models.with_pickup_date(facts).writeStream.queryName("ride_facts").format("parquet").option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.partitionBy("pickup_date").start(out)


def late_rides_writer(out: str, window: str = R.WINDOW, delay_seconds: int = 15):
    """``foreachBatch`` function that keeps the rides a watermarked window count would discard.

    The watermark of a micro-batch is the largest broker time of all earlier
    micro-batches minus the delay; a ride whose window ends at or before it is
    late. Each batch records the largest broker time so far under ``out/_max_event``
    and reads only the record of the batch before, so a restarted query continues from
    the same watermark; a retried batch rewrites only its own folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        marks, prev = f"{out}/_max_event", None
        if batch_id and existing_paths(spark, [before := f"{marks}/batch_id={batch_id - 1}"]):
            prev = spark.read.parquet(before).first()[0]
        so_far = F.greatest(F.unix_micros(F.max("timestamp")), F.lit(prev).cast("long")).alias("max_micros")
        batch.agg(so_far).write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")
        if prev is None:
            late = batch.limit(0)
        else:
            limit = prev - delay_seconds * 1_000_000
            late = batch.where(F.unix_micros(R.window_end("timestamp", window)) <= F.lit(limit))
        late.write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
        batch.unpersist()

    return write


def start_late_rides(
    spark: SparkSession,
    source: str,
    checkpoint_location: str,
    out: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Side output of ride messages that the metrics stream discards as late."""
    env = read_topic_stream(spark, source, R.RIDES_TOPIC, None, max_files_per_trigger)
    rides = R.decode_rides(env, keep_position=True)
    writer = rides.writeStream.queryName("late_rides").option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(late_rides_writer(out)).start()
