"""Ride messages: decode, count per window, mirror, publish."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.trips import decode_csv_column, encode_csv_column
from farebox.schemas import RIDE_FIELDS, to_integer

RIDES_TOPIC = "rides"
METRICS_TOPIC = "rides_metrics"
MIRROR_TOPIC = "rides_mirror"
QUARANTINE_TOPIC = "rides_quarantine"
WINDOW = "10 seconds"
WATERMARK_DELAY = "15 seconds"

# Times inside metrics and mirror values carry their offset, so decoding is exact in any zone.
TOPIC_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

METRICS_FIELDS = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)
MIRROR_FIELDS = T.StructType(
    [T.StructField("source_key", T.StringType()), T.StructField("timestamp", T.TimestampType()), *RIDE_FIELDS.fields]
)
RIDE_COLUMNS = [f.name for f in RIDE_FIELDS.fields]
#: Where a quarantined message stood and why it is there; the key of its record.
QUARANTINE_KEY = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType())]
)


def text_key(c: Column | str) -> Column:
    """UTF-8 text of a message key; an empty key becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col.cast(T.StringType()), F.lit(""))


def read_topics(messages: DataFrame, topics: Sequence[str] = (RIDES_TOPIC,)) -> DataFrame:
    """Messages of the listed topics as text: topic, partition, offset, key, timestamp, value."""
    return messages.where(F.col("topic").isin(list(topics))).select(
        "topic",
        "partition",
        "offset",
        text_key("key").alias("key"),
        "timestamp",
        F.col("value").cast(T.StringType()).alias("value"),
    )


def decode_rides(messages: DataFrame, keep_position: bool = True) -> DataFrame:
    """Decode ride messages into key, broker time and the seven trip fields.

    Values are CSV bound by position; an empty, missing or unparsable field is
    null and the message is kept. Times are read in the session time zone.
    """
    position = ["partition", "offset"] if keep_position else []
    return messages.select(
        *position,
        text_key("key").alias("key"),
        "timestamp",
        decode_csv_column(F.col("value").cast(T.StringType()), RIDE_FIELDS).alias("__ride"),
    ).select(*position, "key", "timestamp", *[F.col(f"__ride.{c}").alias(c) for c in RIDE_COLUMNS])


def ride_metrics(
    rides: DataFrame,
    time_col: str = "timestamp",
    window: str = WINDOW,
    watermark: str | None = None,
) -> DataFrame:
    """Rides per tumbling window of ``time_col`` and pickup location; null locations form a group.

    With ``watermark`` the count keeps bounded state on a stream and drops rows
    whose window has closed. Partial counts are combined before the shuffle, so
    a hot pickup zone adds no skew.
    """
    src = rides.withWatermark(time_col, watermark) if watermark else rides
    return (
        src.groupBy(F.window(time_col, window).alias("__w"), "pulocationid")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("__w.start").alias("start"), F.col("__w.end").alias("end"), "pulocationid", "count")
    )


def ride_metrics_by_pickup_time(rides: DataFrame, window: str = WINDOW) -> DataFrame:
    """Rides per tumbling window of the decoded pickup time; rides without pickup are left out."""
    return ride_metrics(rides.where(F.col("pickup_datetime").isNotNull()), "pickup_datetime", window)


def mirror_rows(rides: DataFrame) -> DataFrame:
    """Decoded rides re-keyed by pickup location: key, source_key, timestamp and the seven fields."""
    return rides.select(
        F.col("pulocationid").cast(T.StringType()).alias("key"),
        F.col("key").alias("source_key"),
        "timestamp",
        *RIDE_COLUMNS,
    )


def to_records(df: DataFrame, key_col: str | None, value_cols: Sequence[str], options: dict | None = None) -> DataFrame:
    """The Kafka record shape: optional string key and a CSV value of ``value_cols``."""
    value = encode_csv_column(*value_cols, options=options).alias("value")
    if key_col is None:
        return df.select(value)
    return df.select(F.col(key_col).cast(T.StringType()).alias("key"), value)


def metrics_records(metrics: DataFrame) -> DataFrame:
    """Metrics rows as records keyed by pickup location with a CSV value of all four columns."""
    return to_records(metrics, "pulocationid", ["start", "end", "pulocationid", "count"], TOPIC_TIME_OPTIONS)


def mirror_records(rides: DataFrame) -> DataFrame:
    """Decoded rides as records keyed by pickup location with a CSV value of the nine fields."""
    return to_records(rides, "pulocationid", ["key", "timestamp", *RIDE_COLUMNS], TOPIC_TIME_OPTIONS)


def decode_metrics_records(records: DataFrame) -> DataFrame:
    """Metrics records back to start, end, pulocationid, count, keeping other columns."""
    others = [c for c in records.columns if c not in ("key", "value")]
    return records.select(
        *others, decode_csv_column(F.col("value").cast(T.StringType()), METRICS_FIELDS, TOPIC_TIME_OPTIONS).alias("__m")
    ).select(*others, "__m.*")


def latest_metrics(records: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Final counts of an update-mode metrics topic: the last value per window and location.

    Update mode re-emits running counts, so the latest batch wins; counts are
    never added across batches.
    """
    m = decode_metrics_records(records)
    return m.groupBy("start", "pulocationid").agg(
        F.max_by("end", batch_col).alias("end"), F.max_by("count", batch_col).alias("count")
    ).select("start", "end", "pulocationid", "count")


def decode_mirror_records(records: DataFrame) -> DataFrame:
    """Mirror records back to key, source_key, timestamp and the seven ride fields."""
    return records.select(
        text_key("key").alias("key"),
        decode_csv_column(F.col("value").cast(T.StringType()), MIRROR_FIELDS, TOPIC_TIME_OPTIONS).alias("__m"),
    ).select("key", *[F.col(f"__m.{f.name}").alias(f.name) for f in MIRROR_FIELDS.fields])


def undecoded_rides(messages: DataFrame) -> DataFrame:
    """Messages that :func:`decode_rides` can't decode in full: partition, offset, reason and the value as it came.

    The reason is the first that applies: ``no value``; ``field count``, unless there are
    seven fields between the commas outside double quotes; or ``bad field``, if a field that
    isn't empty decodes to null. Empty fields are good, and the key doesn't matter.
    """
    text = F.col("value").cast(T.StringType())
    commas = F.length(F.regexp_replace(F.regexp_replace("__text", r'"[^"]*("|\z)', ""), "[^,]", ""))
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in RIDE_COLUMNS])
    bad = F.lit(False)
    for c in RIDE_COLUMNS:
        bad = bad | ((F.coalesce(F.col(f"__raw.{c}"), F.lit("")) != "") & F.col(f"__ride.{c}").isNull())
    reason = (
        F.when(F.col("value").isNull(), "no value").when(commas != len(RIDE_COLUMNS) - 1, "field count").when(bad, "bad field")
    )
    return (
        messages.select("partition", "offset", "value", text.alias("__text"))
        .select("*", decode_csv_column("__text", RIDE_FIELDS).alias("__ride"), decode_csv_column("__text", as_text).alias("__raw"))
        .select("partition", "offset", reason.alias("reason"), "value")
        .where(F.col("reason").isNotNull())
    )


def quarantine_records(messages: DataFrame) -> DataFrame:
    """Undecoded messages as records: the value unchanged, under a key that tells its origin and the reason."""
    return undecoded_rides(messages).select(encode_csv_column(*QUARANTINE_KEY.names).alias("key"), "value")


def decode_quarantine_records(records: DataFrame) -> DataFrame:
    """Quarantine records back to partition, offset, reason and value."""
    key = decode_csv_column(F.col("key").cast(T.StringType()), QUARANTINE_KEY).alias("__k")
    return records.select(key, "value").select("__k.*", "value")


def rides_per_topic(rides: DataFrame, mirror: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per pickup location, the rides in the rides topic, in its mirror and in the counts per window.

    Each topic is counted on its own before the counts are brought together, so a hot
    location adds no skew. The three agree if no stream lost or doubled a ride.
    """
    names = ("published_rides", "mirrored_rides", "counted_rides")
    ones = (decode_rides(rides, keep_position=False), decode_mirror_records(mirror))
    parts = [df.groupBy("pulocationid").agg(F.count(F.lit(1)).alias(name)) for df, name in zip(ones, names)]
    parts.append(latest_metrics(metrics).groupBy("pulocationid").agg(F.sum("count").alias(names[2])))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy("pulocationid").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])


def ride_records(fhv: DataFrame) -> DataFrame:
    """For-hire trips as ride records keyed by affiliated base, ids cast to integers."""
    typed = fhv.select(
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        to_integer(F.col("pulocationid")).cast(T.IntegerType()).alias("pulocationid"),
        to_integer(F.col("dolocationid")).cast(T.IntegerType()).alias("dolocationid"),
        "sr_flag",
        "affiliated_base_number",
    )
    return to_records(typed, "affiliated_base_number", RIDE_COLUMNS)


def window_end(ts: Column | str, window: str = WINDOW) -> Column:
    """End of the tumbling window holding ``ts``."""
    return F.window(F.col(ts) if isinstance(ts, str) else ts, window).getField("end")


# DuckDB statement of the rides topic read as text, over a view named like the table.
READ_TOPICS_SQL = """
SELECT topic, partition, "offset", nullif(decode(key), '') AS key, "timestamp", decode(value) AS value
FROM ride_messages WHERE topic IN ('rides')
"""

# DuckDB statement of the decoded rides topic. Values are split on commas, with an optional
# leading double-quoted field; fields that do not parse as their type become NULL (integers
# must be plain digits, as the CSV reader requires).
_SPLIT_RIDES = """
WITH m AS (
  SELECT "partition", "offset", nullif(decode(key), '') AS key, "timestamp", decode(value) AS v
  FROM ride_messages WHERE topic = 'rides'
), s AS (
  SELECT *,
    CASE WHEN v LIKE '"%' THEN regexp_extract(v, '^"([^"]*)"', 1) ELSE split_part(v, ',', 1) END AS f1,
    string_split(CASE WHEN v LIKE '"%' THEN regexp_replace(v, '^"[^"]*"', '')
                      ELSE substr(v, length(split_part(v, ',', 1)) + 1) END, ',') AS rest
  FROM m
)
SELECT "partition", "offset", key, "timestamp",
  nullif(f1, '') AS dispatching_base_num,
  try_strptime(rest[2], '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
  try_strptime(rest[3], '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
  CASE WHEN regexp_full_match(rest[4], '[+-]?[0-9]+') THEN TRY_CAST(rest[4] AS INTEGER) END AS pulocationid,
  CASE WHEN regexp_full_match(rest[5], '[+-]?[0-9]+') THEN TRY_CAST(rest[5] AS INTEGER) END AS dolocationid,
  TRY_CAST(nullif(rest[6], '') AS DOUBLE) AS sr_flag,
  nullif(rest[7], '') AS affiliated_base_number
FROM s
"""
DECODE_RIDE_MESSAGES_SQL = _SPLIT_RIDES
BATCH_RIDE_METRICS_SQL = f"""
SELECT to_timestamp(floor(epoch("timestamp") / 10) * 10) AS start,
       to_timestamp(floor(epoch("timestamp") / 10) * 10 + 10) AS "end",
       pulocationid, CAST(count(*) AS BIGINT) AS count
FROM ({_SPLIT_RIDES}) GROUP BY 1, 2, 3
"""
RIDE_METRICS_BY_PICKUP_TIME_SQL = f"""
SELECT to_timestamp(floor(epoch(pickup_datetime) / 10) * 10) AS start,
       to_timestamp(floor(epoch(pickup_datetime) / 10) * 10 + 10) AS "end",
       pulocationid, CAST(count(*) AS BIGINT) AS count
FROM ({_SPLIT_RIDES}) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""
# Quotes are taken to enclose whole fields, and a comma in them to part none.
UNDECODED_RIDES_SQL = f"""
SELECT r."partition", r."offset",
       CASE WHEN m.value IS NULL THEN 'no value'
            WHEN length(regexp_replace(regexp_replace(decode(m.value), '"[^"]*("|$)', '', 'g'), '[^,]', '', 'g')) <> 6 THEN 'field count'
            ELSE 'bad field' END AS reason, m.value
FROM ({_SPLIT_RIDES.replace("FROM s", ", rest FROM s")}) r JOIN ride_messages m USING ("partition", "offset")
WHERE m.topic = 'rides' AND (m.value IS NULL
  OR length(regexp_replace(regexp_replace(decode(m.value), '"[^"]*("|$)', '', 'g'), '[^,]', '', 'g')) <> 6
  OR rest[2] <> '' AND pickup_datetime IS NULL OR rest[3] <> '' AND dropoff_datetime IS NULL
  OR rest[4] <> '' AND pulocationid IS NULL OR rest[5] <> '' AND dolocationid IS NULL OR rest[6] <> '' AND sr_flag IS NULL)
"""
MIRROR_ROWS_SQL = f"""
SELECT CAST(pulocationid AS VARCHAR) AS key, key AS source_key, "timestamp", dispatching_base_num, pickup_datetime,
       dropoff_datetime, pulocationid, dolocationid, sr_flag, affiliated_base_number
FROM ({_SPLIT_RIDES})
"""


def _csv_text_sql(expr: str) -> str:
    """DuckDB rendering of one CSV field as the CSV writer renders it (null is an empty field)."""
    return (
        f"CASE WHEN {expr} IS NULL THEN '' WHEN {expr} = '' THEN '\"\"' "
        f"WHEN {expr} LIKE '%,%' OR {expr} LIKE '%\"%' THEN '\"' || replace({expr}, '\"', '\\\"') || '\"' "
        f"ELSE {expr} END"
    )


# DuckDB statement of the ride records published from the for-hire trips.
PUBLISHED_RIDES_SQL = f"""
SELECT affiliated_base_number AS key,
  {_csv_text_sql("dispatching_base_num")} || ',' ||
  coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '') || ',' ||
  coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '') || ',' ||
  coalesce(CAST(CAST(pulocationid AS INTEGER) AS VARCHAR), '') || ',' ||
  coalesce(CAST(CAST(dolocationid AS INTEGER) AS VARCHAR), '') || ',' ||
  coalesce(CAST(sr_flag AS VARCHAR), '') || ',' ||
  {_csv_text_sql("affiliated_base_number")} AS value
FROM fhv_trips
"""
