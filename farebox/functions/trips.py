"""Scalar functions over trip columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import MONEY

# Wall-clock text format of trip times in the monthly files.
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Payment type codes and their labels.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Placeholder for a null part of a surrogate key, so (x, null) and (null, x) differ.
NULL_KEY_PART = "_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a wall-clock timestamp_ntz.

    Under ANSI mode text that does not parse fails the job rather than loading
    as null, so a bad file is noticed. Null stays null.
    """
    return F.to_timestamp_ntz(_col(c), F.lit(TRIP_TIME_FORMAT))


def parse_trip_timestamps(df: DataFrame) -> DataFrame:
    """Parse whichever of the green and yellow time columns the frame has."""
    names = {"lpep_pickup_datetime", "lpep_dropoff_datetime", "tpep_pickup_datetime", "tpep_dropoff_datetime"}
    present = [c for c in df.columns if c.lower() in names and isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: parse_trip_time(c) for c in present}) if present else df


def text_of_time(c: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` text independent of the session zone."""
    return F.substring(_col(c).cast(T.StringType()), 1, 19)


def date_of(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def day_of_month(c: Column | str) -> Column:
    """Day number 1 to 31 of a timestamp; months are not distinguished."""
    return F.dayofmonth(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``; negative when end precedes start."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast(T.DoubleType()) / F.lit(3600.0)


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of a literal, case-sensitive substring."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def payment_description(c: Column | str) -> Column:
    """Label a payment type code; codes outside 1 to 6 and null give null."""
    col = _col(c)
    expr = None
    for code, label in PAYMENT_TYPES.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(code), F.lit(label))
    return expr


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``; a null part becomes ``_null_``."""
    texts = [F.coalesce(_col(p).cast(T.StringType()), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def round_count(c: Column | str) -> Column:
    """Round a float count half away from zero to bigint; NaN becomes null."""
    return F.round(F.nanvl(_col(c), F.lit(None).cast(T.DoubleType())), 0).try_cast(T.LongType())


def money(c: Column | str) -> Column:
    """Exact decimal(38,9) of a float amount; null, NaN and overflow give null."""
    return _col(c).try_cast(MONEY)


# CSV text options for message values: keep blanks, quote fields with commas or quotes.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
CSV_READ_OPTIONS = {"escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss", "mode": "PERMISSIVE"}


def encode_csv_column(*cols: Column | str, options: dict[str, str] | None = None) -> Column:
    """Pack columns, in order, into one CSV text line; nulls become empty fields."""
    return F.to_csv(F.struct(*[_col(c) for c in cols]), {**CSV_WRITE_OPTIONS, **(options or {})})


def decode_csv_column(c: Column | str, schema: T.StructType, options: dict[str, str] | None = None) -> Column:
    """Parse CSV text into a struct by position.

    An empty, missing or unparsable field is null and the row is kept; extra
    fields are ignored; null text gives a struct of nulls.
    """
    return F.from_csv(_col(c), schema.simpleString(), {**CSV_READ_OPTIONS, **(options or {})})
