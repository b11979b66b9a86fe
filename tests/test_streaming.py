import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.schemas import MESSAGE_ENVELOPE
from farebox.streaming import rides as R
from farebox.streaming.__main__ import main
from tests.oracle import assert_matches
from farebox.streaming.jobs import start_late_rides, start_metrics, start_mirror
from farebox.streaming.topics import read_topic_batch, read_topic_batches, write_topic

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    """Envelope rows (key, value, seconds after 2024-01-01 UTC, offset); made up for the test."""
    data = [
        (
            None if k is None else k.encode(),
            None if v is None else v.encode(),
            "rides",
            0,
            off,
            EPOCH + dt.timedelta(seconds=s),
            0,
        )
        for k, v, s, off in rows
    ]
    return spark.createDataFrame(data, MESSAGE_ENVELOPE)


def test_decode_dirty_values(spark):
    msgs = _messages(
        spark,
        [
            ("B1", '"B,1",2019-01-01 00:00:00,2019-01-01 00:10:00,161,2,1.0,B1', 0, 0),
            ("", "B2,2019-01-01 00:00:00,,161.0", 1, 1),
            (None, None, 2, 2),
            ("B3", "B3,2019-01-01 00:00:00,2019-01-01 00:01:00,1,2,,B3,extra", 3, 3),
        ],
    )
    out = {r["offset"]: r for r in R.decode_rides(msgs).collect()}
    assert out[0]["dispatching_base_num"] == "B,1" and out[0]["pulocationid"] == 161
    assert out[1]["key"] is None and out[1]["pulocationid"] is None and out[1]["dropoff_datetime"] is None
    assert out[2]["dispatching_base_num"] is None and out[2]["timestamp"] is not None
    assert out[3]["affiliated_base_number"] == "B3" and out[3]["sr_flag"] is None


def test_read_topics_filters_and_decodes(spark):
    msgs = _messages(spark, [("", "x", 0, 0), ("k", None, 1, 1)]).unionByName(
        _messages(spark, [("z", "y", 2, 5)]).withColumn("topic", F.lit("other"))
    )
    rows = {r["offset"]: r for r in R.read_topics(msgs).collect()}
    assert set(rows) == {0, 1}
    assert rows[0]["key"] is None and rows[1]["value"] is None
    assert R.read_topics(msgs, ["rides", "other"]).count() == 3


def test_stream_counts_equal_batch(spark, sf001):
    batch = jobs.batch_ride_metrics(spark, sf001)
    stream = jobs.stream_ride_metrics(spark, sf001)
    assert batch.count() == stream.count()
    assert batch.exceptAll(stream).count() == 0


def test_mirror_keeps_every_message_once(spark, sf001):
    mirror = jobs.stream_ride_mirror(spark, sf001)
    expected = R.mirror_rows(jobs.decode_ride_messages(spark, sf001).drop("partition", "offset"))
    assert mirror.count() == expected.count()
    assert mirror.exceptAll(expected).count() == 0 and expected.exceptAll(mirror).count() == 0


def test_publish_round_trips(spark, sf001):
    published = jobs.publish_rides(spark, sf001)
    decoded = published.select(R.decode_csv_column(F.col("value"), R.RIDE_FIELDS).alias("r")).select("r.*")
    fhv = spark.read.parquet(f"{sf001}/fhv_trips.parquet").select(
        "dispatching_base_num",
        F.col("pickup_datetime").cast("timestamp"),
        F.col("dropoff_datetime").cast("timestamp"),
        F.col("pulocationid").cast("int"),
        F.col("dolocationid").cast("int"),
        "sr_flag",
        "affiliated_base_number",
    )
    assert decoded.exceptAll(fhv).count() == 0 and fhv.exceptAll(decoded).count() == 0


def test_late_rows_trace(spark, scratch):
    """One key, 10 s windows, 15 s watermark, one file per run of the stream."""
    source = os.path.join(scratch, "source")
    ckpt = os.path.join(scratch, "ckpt")
    topics = os.path.join(scratch, "topics")
    batches = [[1, 2, 12], [40], [4], [3, 21, 42]]
    offset = 0
    for seconds in batches:
        rows = []
        for s in seconds:
            rows.append(("B1", "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,7,8,,B1", s, offset))
            offset += 1
        _messages(spark, rows).write.mode("append").parquet(source)
        start_metrics(spark, source, ckpt, topic_root=topics, available_now=True).awaitTermination()
    metrics = R.latest_metrics(read_topic_batches(spark, topics, R.METRICS_TOPIC))
    epoch = int(EPOCH.timestamp())
    final = {
        r["at"] - epoch: r["count"] for r in metrics.select(F.unix_seconds("start").alias("at"), "count").collect()
    }
    # Each run resumes with the watermark of all earlier batches (40 - 15 = 25):
    # 4 and 3 fall in the window ending at 10 and are dropped; 21 stays (window ends at 30).
    assert final == {0: 2, 10: 1, 20: 1, 40: 2}


def test_late_side_output_rule(spark, scratch):
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "late")
    for i, seconds in enumerate([[1, 2, 12], [40], [4, 30]]):
        rows = [("B1", "B1,2019-01-01 00:00:00,,7,8,,B1", s, 10 * i + j) for j, s in enumerate(seconds)]
        _messages(spark, rows).write.mode("append").parquet(source)
        start_late_rides(spark, source, os.path.join(scratch, "ckpt"), out, available_now=True).awaitTermination()
    late = spark.read.parquet(f"{out}/late").collect()
    assert [r["offset"] for r in late] == [20]


def test_mirror_restart_no_loss_or_repeat(spark, scratch):
    source = os.path.join(scratch, "source")
    ckpt = os.path.join(scratch, "ckpt")
    topics = os.path.join(scratch, "topics")
    for part in ([("a", "A,2019-01-01 00:00:00,,1,2,,A", 1, 0)], [("b", "B,2019-01-01 00:00:00,,3,4,,B", 2, 1)]):
        _messages(spark, part).write.mode("append").parquet(source)
        start_mirror(spark, source, ckpt, topic_root=topics, available_now=True).awaitTermination()
    rows = R.decode_mirror_records(read_topic_batches(spark, topics, R.MIRROR_TOPIC)).collect()
    assert sorted((r["key"], r["source_key"]) for r in rows) == [("1", "a"), ("3", "b")]


def test_command_line_runs_exactly_one_job(spark, scratch):
    source = os.path.join(scratch, "source")
    _messages(spark, [("B1", "B1,2019-01-01 00:00:00,,7,8,,B1", 1, 0)]).write.parquet(source)
    topics = os.path.join(scratch, "topics")
    main(["--metrics", "--checkpoint-location", os.path.join(scratch, "m"), "--source", source, "--topic-root", topics, "--available-now"])
    main(["--checkpoint-location", os.path.join(scratch, "r"), "--source", source, "--topic-root", topics, "--available-now"])
    assert sorted(os.listdir(topics)) == [R.METRICS_TOPIC, R.MIRROR_TOPIC]
    with pytest.raises(SystemExit):
        main(["--metrics", "--mirror", "--checkpoint-location", os.path.join(scratch, "x")])


def test_published_topic_reads_back_as_text(spark, scratch):
    records = spark.createDataFrame([("B1", "B1,2019-01-01 00:00:00,,1,2,,B1"), (None, "x")], "key string, value string")
    write_topic(records, scratch, R.RIDES_TOPIC)
    text = R.read_topics(read_topic_batch(spark, [R.RIDES_TOPIC], root=scratch)).collect()
    assert sorted((r["key"] or "", r["value"]) for r in text) == [("", "x"), ("B1", "B1,2019-01-01 00:00:00,,1,2,,B1")]


def test_late_rows_in_one_continuous_run(spark, scratch):
    """The same trace in one query, one file per micro-batch: Spark drops one batch later."""
    source = os.path.join(scratch, "source")
    offset = 0
    for seconds in [[1, 2, 12], [40], [4], [3, 21, 42]]:
        rows = []
        for s in seconds:
            rows.append(("B1", "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,7,8,,B1", s, offset))
            offset += 1
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(source)
    topics = os.path.join(scratch, "topics")
    start_metrics(
        spark, source, os.path.join(scratch, "ckpt"), topic_root=topics, max_files_per_trigger=1, available_now=True
    ).awaitTermination()
    metrics = R.latest_metrics(read_topic_batches(spark, topics, R.METRICS_TOPIC))
    epoch = int(EPOCH.timestamp())
    final = {r["at"] - epoch: r["count"] for r in metrics.select(F.unix_seconds("start").alias("at"), "count").collect()}
    # 4 arrives right after the watermark moved to 25 and is still counted; 3 arrives a batch later and is dropped.
    assert final == {0: 3, 10: 1, 20: 1, 40: 2}


def test_decoding_matches_duckdb_statements(spark, odd):
    assert_matches(jobs.decode_ride_messages(spark, odd), odd, R.DECODE_RIDE_MESSAGES_SQL)
    assert_matches(jobs.batch_ride_metrics(spark, odd), odd, R.BATCH_RIDE_METRICS_SQL)
    assert_matches(jobs.ride_metrics_by_pickup_time(spark, odd), odd, R.RIDE_METRICS_BY_PICKUP_TIME_SQL)
    assert_matches(jobs.stream_ride_mirror(spark, odd), odd, R.MIRROR_ROWS_SQL)
