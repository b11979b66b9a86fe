"""Staging models: typed, keyed and deduplicated trips.

:data:`MODELS` describes every model as data: each output column, the raw column it
comes from and the kind of value it holds. The Spark SQL text is generated from that, so
the same definition runs on a DataFrame (``spark.sql(text, raw=df)``) and backs a
persistent view over a catalog table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.functions.trips import NULL_KEY_PART, PAYMENT_TYPES, TRIP_TIME_FORMAT
from farebox.operators.relational import place_in_key
from farebox.schemas import time_columns


def _street_columns(service: str, **own: tuple[str, str]) -> dict[str, tuple[str, str]]:
    """Output column: (raw column, kind) of a metered service; ``own`` states what only this service does its way."""
    pickup, dropoff = time_columns(service)
    same = lambda kind, *names: {n: (n, kind) for n in names}
    return {
        "tripid": (pickup, "key"),
        **same("int", "vendorid", "ratecodeid"),
        "pickup_locationid": ("pulocationid", "int"),
        "dropoff_locationid": ("dolocationid", "int"),
        "pickup_datetime": (pickup, "time"),
        "dropoff_datetime": (dropoff, "time"),
        "store_and_fwd_flag": ("store_and_fwd_flag", "text"),
        "passenger_count": ("passenger_count", "count"),
        "trip_distance": ("trip_distance", "money"),
        "trip_type": own["trip_type"],
        **same("money", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"),
        "ehail_fee": own["ehail_fee"],
        **same("money", "improvement_surcharge", "total_amount"),
        "payment_type": ("payment_type", "int"),
        "payment_type_description": ("payment_type", "payment"),
        "congestion_surcharge": ("congestion_surcharge", "money"),
    }


MODELS = {
    "green": _street_columns("green", trip_type=("trip_type", "int"), ehail_fee=("ehail_fee", "money")),
    "yellow": _street_columns("yellow", trip_type=("1", "always int"), ehail_fee=("0", "always money")),
    "fhv": {
        "tripid": ("pickup_datetime", "key"),
        "affiliated_base_number": ("affiliated_base_number", "text"),
        "dispatching_base_num": ("dispatching_base_num", "text"),
        "dropoff_locationid": ("dolocationid", "int"),
        "pickup_locationid": ("pulocationid", "int"),
        "dropoff_datetime": ("dropoff_datetime", "time"),
        "pickup_datetime": ("pickup_datetime", "time"),
        "sr_flag": ("sr_flag", "int"),
    },
}

STREET_COLUMNS, FHV_COLUMNS = tuple(MODELS["green"]), tuple(MODELS["fhv"])

#: Who reported the trip: with the pickup time it makes up the trip's key.
REPORTED_BY = {"green": "vendorid", "yellow": "vendorid", "fhv": "dispatching_base_num"}

#: Money columns of a metered trip.
AMOUNTS = tuple(name for name, (_, kind) in MODELS["yellow"].items() if kind.endswith("money") and name != "trip_distance")

SQL_TYPES = {"int": "BIGINT", "count": "BIGINT", "money": "DECIMAL(38,9)", "text": "STRING", "time": "TIMESTAMP_NTZ", "payment": "STRING"}


def _find(schema: T.StructType, name: str) -> T.StructField | None:
    """The field of that name in any letter case."""
    return next((f for f in schema.fields if f.name.lower() == name.lower()), None)


def _as_time(field: T.StructField) -> str:
    if isinstance(field.dataType, T.StringType):
        return f"to_timestamp_ntz(`{field.name}`, '{TRIP_TIME_FORMAT}')"
    return f"CAST(`{field.name}` AS TIMESTAMP_NTZ)"


def _as_key_text(field: T.StructField | None) -> str:
    """Text of a key part: times as ``yyyy-MM-dd HH:mm:ss``, missing parts by their placeholder."""
    if field is None:
        return f"'{NULL_KEY_PART}'"
    text = f"CAST(`{field.name}` AS STRING)"
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        text = f"substring(CAST({_as_time(field)} AS STRING), 1, 19)"
    return f"coalesce({text}, '{NULL_KEY_PART}')"


def _value(schema: T.StructType, raw: str, kind: str) -> str:
    """SQL of one output value; a raw column that is not there gives null."""
    if kind.startswith("always "):
        return f"CAST({raw} AS {SQL_TYPES[kind.removeprefix('always ')]})"
    field = _find(schema, raw)
    if field is None:
        return f"CAST(NULL AS {SQL_TYPES[kind]})"
    name = f"`{field.name}`"
    if kind == "time":
        return _as_time(field)
    if kind == "text":
        return name
    if kind == "count":  # fractions are rounded, NaN is unknown
        return f"try_cast(round(nanvl(try_cast({name} AS DOUBLE), CAST(NULL AS DOUBLE)), 0) AS BIGINT)"
    whole = f"try_cast({name} AS {SQL_TYPES['money' if kind == 'money' else 'int']})"
    if kind != "money" and isinstance(field.dataType, T.StringType):  # ids written as 161.0
        whole = f"coalesce({whole}, try_cast(try_cast({name} AS DOUBLE) AS BIGINT))"
    if kind == "payment":
        return f"CASE {whole} " + " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPES.items()) + " END"
    return whole


def staging_sql(model: str, source: str, schema: T.StructType, limit: int | None = None, chosen: bool = False, keep: Sequence[str] = ()) -> str:
    """SQL of staging model ``green``, ``yellow`` or ``fhv`` over ``source``.

    Metered trips without a vendor are dropped, and of those that share vendor and pickup
    text one is kept, by the rule of :func:`~farebox.operators.relational.dedupe_by_key`.
    For-hire trips are all kept. ``limit`` caps the output of development builds. With
    ``chosen`` the source holds only the trips to keep, and is typed and keyed alone. Raw
    columns named in ``keep`` come first, unchanged.
    """
    by, at = _find(schema, REPORTED_BY[model]), _find(schema, MODELS[model]["tripid"][0])
    key = f"md5(concat_ws('-', {_as_key_text(by)}, {_as_key_text(at)}))"
    values = ",\n  ".join(f"{key if kind == 'key' else _value(schema, raw, kind)} AS {name}" for name, (raw, kind) in MODELS[model].items())
    values = "".join(f"`{name}`,\n  " for name in keep) + values
    if model != "fhv" and not chosen:
        if by is None or at is None:
            raise ValueError(f"{model} staging needs {REPORTED_BY[model]} and {MODELS[model]['tripid'][0]}")
        place = place_in_key([by.name, at.name], schema.names)
        source = f"(SELECT *, {place} AS __place FROM {source} WHERE `{by.name}` IS NOT NULL) WHERE __place = 1"
    return f"SELECT\n  {values}\nFROM {source}" + (f"\nLIMIT {int(limit)}" if limit is not None else "")


def stage(raw: DataFrame, model: str, limit: int | None = None, chosen: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Run staging model ``model`` on a raw DataFrame; see :func:`staging_sql`."""
    spark: SparkSession = raw.sparkSession
    return spark.sql(staging_sql(model, "{raw}", raw.schema, limit, chosen, keep), raw=raw)


def stage_green(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Stage raw green trips; ``limit`` is the optional development cap, off by default."""
    return stage(raw, "green", limit)


def stage_yellow(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Stage raw yellow trips with trip_type 1 and ehail_fee 0."""
    return stage(raw, "yellow", limit)


def stage_fhv(raw: DataFrame, limit: int | None = None) -> DataFrame:
    """Stage raw for-hire trips."""
    return stage(raw, "fhv", limit)


def publish_staging_view(spark: SparkSession, model: str, view: str, source_table: str, limit: int | None = None) -> str:
    """Create or replace a persistent view ``view`` of a staging model over a catalog table."""
    schema = spark.table(source_table).schema
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {staging_sql(model, source_table, schema, limit)}")
    return view


def staged_row_count(raw: DataFrame, model: str) -> int:
    """Rows the staging model returns for ``raw``, counted without running the model.

    Street-hail staging keeps exactly one row per (vendor, pickup text) among
    rows with a vendor, so counting those keys (two narrow columns, deduplicated
    before the shuffle) gives its size; for-hire staging keeps every row.
    """
    if model == "fhv":
        return raw.count()
    pickup = _find(raw.schema, time_columns(model)[0])
    vendor = _find(raw.schema, "vendorid")
    keys = raw.where(raw[vendor.name].isNotNull()).select(vendor.name, pickup.name)
    return keys.distinct().count()
