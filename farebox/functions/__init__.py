"""Column expressions used by the models, queries and streams.

Every function maps Columns to a Column built from Spark's own functions, so
the expressions stay inside whole-stage code generation; no Python runs per row.
"""

from farebox.functions.trips import (
    TRIP_TIME_FORMAT,
    date_of,
    day_of_month,
    decode_csv_column,
    duration_hours,
    encode_csv_column,
    month_start,
    money,
    parse_trip_time,
    parse_trip_timestamps,
    payment_description,
    replace_text,
    round_count,
    surrogate_key,
    text_of_time,
)

__all__ = [
    "TRIP_TIME_FORMAT",
    "date_of",
    "day_of_month",
    "decode_csv_column",
    "duration_hours",
    "encode_csv_column",
    "month_start",
    "money",
    "parse_trip_time",
    "parse_trip_timestamps",
    "payment_description",
    "replace_text",
    "round_count",
    "surrogate_key",
    "text_of_time",
]
