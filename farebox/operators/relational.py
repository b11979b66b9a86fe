"""Relational operators over DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def place_in_key(keys: Sequence[str], columns: Sequence[str]) -> str:
    """SQL that numbers the rows of each key, smallest first by ``columns`` in order, nulls last.

    A hash leads the partition key: it settles nearly every comparison of the sort, where
    a first key with few values would not.
    """
    names = ", ".join(f"`{k}`" for k in keys)
    order = ", ".join(f"`{c}` ASC NULLS LAST" for c in columns if c not in keys) or "1"
    return f"row_number() OVER (PARTITION BY xxhash64({names}), {names} ORDER BY {order})"


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the smallest by ``tiebreak`` columns, ascending with nulls last.

    By default every other column breaks ties in frame order, so the survivor
    does not depend on input order; exact repeats are interchangeable. Spark
    plans ``row_number() == 1`` as a window group limit that trims each key to
    one row on the map side before the shuffle.
    """
    place = place_in_key(keys, tiebreak if tiebreak is not None else df.columns)
    return df.withColumn("__rn", F.expr(place)).where(F.col("__rn") == 1).drop("__rn")


def attach_zone(
    df: DataFrame,
    zones: DataFrame,
    id_col: str,
    columns: dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a zone lookup on ``df[id_col] = zones.locationid``.

    ``columns`` maps lookup columns to the names they get in the result.
    ``how='inner'`` drops null and unmatched ids; ``how='left'`` keeps them with
    null zone columns. Spark broadcasts the lookup if its size allows.
    """
    side = zones.select(F.col("locationid").alias("__zone_id"), *[F.col(k).alias(v) for k, v in columns.items()])
    joined = df.join(side, F.col(id_col) == F.col("__zone_id"), how)
    return joined.drop("__zone_id")


def join_both_ends(
    df: DataFrame,
    zones: DataFrame,
    pickup_col: str = "pickup_locationid",
    dropoff_col: str = "dropoff_locationid",
) -> DataFrame:
    """Attach borough and zone at both ends, keeping trips whose two ids are in ``zones``."""
    out = attach_zone(df, zones, pickup_col, {"borough": "pickup_borough", "zone": "pickup_zone"}, "inner")
    return attach_zone(out, zones, dropoff_col, {"borough": "dropoff_borough", "zone": "dropoff_zone"}, "inner")


def union_services(frames: dict[str, DataFrame], tag_col: str = "service_type") -> DataFrame:
    """Stack frames by column name, tagging each with its service label; repeats are kept."""
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def within_time_range(
    ts: Column | str,
    start: str | dt.datetime,
    end: str | dt.datetime,
    date_partition: Column | str | None = None,
) -> Column:
    """Inclusive wall-clock range ``start <= ts <= end``.

    An end of ``'2019-03-31'`` means midnight and so excludes the rest of that
    day. When the table is partitioned by the date of ``ts``, pass that column
    as ``date_partition``: the added date bound lets Spark skip partitions,
    which it cannot derive from the timestamp predicate alone.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    cond = ts_col.between(lo, hi)
    if date_partition is not None:
        part = F.col(date_partition) if isinstance(date_partition, str) else date_partition
        cond = cond & part.between(F.to_date(lo), F.to_date(hi))
    return cond


def sort_desc(df: DataFrame, measure: str, keys: Sequence[str], nulls_first: bool = False) -> DataFrame:
    """Sort by ``measure`` descending, breaking ties by ``keys`` ascending."""
    m = F.col(measure).desc_nulls_first() if nulls_first else F.col(measure).desc_nulls_last()
    return df.orderBy(m, *[F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by smaller ``keys``.

    Spark plans sort-then-limit as a per-partition top-k followed by one small
    merge, so the full input is never sorted.
    """
    return sort_desc(df, measure, keys).limit(k)
