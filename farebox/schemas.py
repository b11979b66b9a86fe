"""Declared schemas of the trip services, the zone lookup and the message envelope.

Column names are lower case. Readers match file columns to these names without
regard to case, so `PULocationID`, `PUlocationID` and `pulocationid` all bind to
`pulocationid`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERVICES = ("green", "yellow", "fhv")

MONEY = T.DecimalType(38, 9)

# Raw street-hail trip columns in file order. Times stay text until parsed.
GREEN_RAW = T.StructType(
    [
        T.StructField("vendorid", T.LongType()),
        T.StructField("lpep_pickup_datetime", T.StringType()),
        T.StructField("lpep_dropoff_datetime", T.StringType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("ratecodeid", T.LongType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("trip_type", T.LongType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

YELLOW_RAW = T.StructType(
    [
        T.StructField("vendorid", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("tpep_dropoff_datetime", T.StringType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("ratecodeid", T.LongType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

# For-hire trips: seven positional columns. Lake files carry 64-bit ids.
FHV_RAW = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("sr_flag", T.DoubleType()),
        T.StructField("affiliated_base_number", T.StringType()),
    ]
)

# High-volume for-hire trips as declared for the CSV reader (bound by position).
HVFHV_DECLARED = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("sr_flag", T.IntegerType()),
        T.StructField("affiliated_base_number", T.StringType()),
    ]
)

ZONES = T.StructType(
    [
        T.StructField("locationid", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Ride message fields carried in the CSV value of the rides topic, by position.
RIDE_FIELDS = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("sr_flag", T.DoubleType()),
        T.StructField("affiliated_base_number", T.StringType()),
    ]
)

# The broker envelope of a topic, as a Kafka source returns it.
MESSAGE_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RAW_SCHEMAS = {"green": GREEN_RAW, "yellow": YELLOW_RAW, "fhv": FHV_RAW}

# Integer-valued columns that monthly files may store as float when they held nulls.
INTEGER_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "payment_type",
    "trip_type",
    "pulocationid",
    "dolocationid",
)


def raw_schema(service: str) -> T.StructType:
    """Return the raw schema of a service, rejecting unknown services."""
    try:
        return RAW_SCHEMAS[service]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; expected one of {SERVICES}") from None


def time_columns(service: str) -> tuple[str, str]:
    """Pickup and dropoff column names of a service's raw files."""
    prefix = {"green": "lpep_", "yellow": "tpep_", "fhv": ""}[service]
    return f"{prefix}pickup_datetime", f"{prefix}dropoff_datetime"


def to_integer(col: F.Column) -> F.Column:
    """Cast text, float or integer values to bigint; whole floats convert exactly.

    Text such as ``'161'`` and ``'161.0'`` both give 161, NaN and unparsable
    text give null instead of failing the job.
    """
    return F.coalesce(
        col.try_cast(T.LongType()),
        F.nanvl(col.try_cast(T.DoubleType()), F.lit(None).cast(T.DoubleType())).try_cast(T.LongType()),
    )


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, ignoring case.

    Integer targets go through :func:`to_integer` so that months whose ids were
    written as float load as the same 64-bit integers as the others. Missing
    columns become typed nulls.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src}`")
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            c = to_integer(c).cast(field.dataType)
        elif isinstance(field.dataType, T.TimestampNTZType):
            c = c if isinstance(df.schema[src].dataType, T.TimestampNTZType) else F.to_timestamp_ntz(
                c.cast(T.StringType()), F.lit("yyyy-MM-dd HH:mm:ss")
            )
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    if keep_extra:
        wanted = {f.name.lower() for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted]
    return df.select(*cols)
