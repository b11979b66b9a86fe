"""Data-quality reports: reconciliation, rejection accounting, row counts and layout agreement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.trips import PAYMENT_TYPES, month_start
from farebox.operators.relational import attach_zone
from farebox.plans import models, staging


def reconcile_mart_to_facts(facts: DataFrame, mart: DataFrame) -> DataFrame:
    """Compare trip counts and total amounts of facts and mart per service and month.

    Both sides are reduced to one row per (service, month) before a full outer
    join, so the join is tiny whatever the data size.
    """
    keys = ["service_type", "revenue_month"]
    f = facts.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("fact_trips"), F.sum("total_amount").alias("fact_total")
    )
    m = mart.groupBy(*keys).agg(
        F.sum("total_monthly_trips").alias("mart_trips"), F.sum("revenue_monthly_total_amount").alias("mart_total")
    )
    j = f.join(m, keys, "full")
    fact_trips = F.coalesce(F.col("fact_trips"), F.lit(0)).cast(T.LongType())
    mart_trips = F.coalesce(F.col("mart_trips"), F.lit(0)).cast(T.LongType())
    return j.select(
        *keys,
        fact_trips.alias("fact_trips"),
        mart_trips.alias("mart_trips"),
        F.col("fact_total").cast(T.DecimalType(38, 9)).alias("fact_total"),
        F.col("mart_total").cast(T.DecimalType(38, 9)).alias("mart_total"),
        ((fact_trips == mart_trips) & F.col("fact_total").eqNullSafe(F.col("mart_total"))).alias("matches"),
    )


def _service_losses(raw: DataFrame, label: str, stage_fn, known: DataFrame) -> DataFrame:
    raw_stats = raw.groupBy(F.lit(label).alias("service_type")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("vendorid").isNull()).alias("null_vendor_rows"),
    )
    staged = stage_fn(raw)
    marker = known.select("locationid", "borough")
    flagged = attach_zone(staged, marker, "pickup_locationid", {"locationid": "__pu"}, how="left")
    flagged = attach_zone(flagged, marker, "dropoff_locationid", {"locationid": "__do"}, how="left")
    staged_stats = flagged.groupBy(F.lit(label).alias("service_type")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("__pu").isNotNull() & F.col("__do").isNotNull()).alias("fact_rows"),
    )
    j = raw_stats.join(staged_stats, "service_type", "left")
    staged_rows = F.coalesce(F.col("staged_rows"), F.lit(0))
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0))
    return j.select(
        "service_type",
        "raw_rows",
        "null_vendor_rows",
        (F.col("raw_rows") - F.col("null_vendor_rows") - staged_rows).cast(T.LongType()).alias("duplicate_rows"),
        (staged_rows - fact_rows).cast(T.LongType()).alias("zone_dropped_rows"),
        fact_rows.cast(T.LongType()).alias("fact_rows"),
    )


def trip_rejection_counts(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Account for every raw street-hail row: null vendor, duplicate, zone-dropped or fact.

    ``raw_rows = null_vendor_rows + duplicate_rows + zone_dropped_rows + fact_rows``
    holds per service by construction of the staging and fact rules.
    """
    known = models.known_zones(models.dim_zones(zones))
    return _service_losses(green, "Green", staging.stage_green, known).unionByName(
        _service_losses(yellow, "Yellow", staging.stage_yellow, known)
    )


#: Tests of each built model by the columns they look at.
MODEL_TESTS = {
    **{
        model: {"unique": ["tripid"], "relationship": ["pickup_locationid", "dropoff_locationid"], "accepted_values": accepted}
        for model, accepted in (("stage_green", ["payment_type"]), ("stage_yellow", ["payment_type"]), ("stage_fhv", []))
    },
    "fact_trips": {"unique": ["tripid"]},
    "fact_fhv_trips": {"unique": ["tripid"]},
}


def check_models(built: dict[str, DataFrame], dim: DataFrame, tests: dict[str, dict[str, list[str]]] = MODEL_TESTS) -> DataFrame:
    """Rows of the built models that fail each test, also where none does.

    ``unique`` counts every row whose value stands in several rows, ``relationship`` rows whose
    id is not in the zone dimension, and ``accepted_values`` rows whose payment type is unknown;
    nulls fail only the first. All tests of a model share one pass over it, in which rows
    are counted per trip key before the shuffle.
    """
    out = []
    for model, wanted in tests.items():
        df, failed = built[model], {}
        for column in wanted.get("relationship", []):
            df = attach_zone(df, dim, column, {"locationid": f"known_{column}"}, how="left")
            failed["relationship", column] = F.col(column).isNotNull() & F.col(f"known_{column}").isNull()
        for column in wanted.get("accepted_values", []):
            failed["accepted_values", column] = F.col(column).isNotNull() & ~F.col(column).isin(list(PAYMENT_TYPES))
        (key,) = wanted["unique"]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(bad).alias(f"n{i}") for i, bad in enumerate(failed.values())])
        sums = [F.sum(F.when(F.col("n") > 1, F.col("n"))), *[F.sum(f"n{i}") for i in range(len(failed))]]
        rows = [
            F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), F.coalesce(F.col(f"s{i}"), F.lit(0)).alias("failed_rows"))
            for i, (test, column) in enumerate([("unique", key), *failed])
        ]
        out.append(counts.agg(*[total.alias(f"s{i}") for i, total in enumerate(sums)]).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, out)


def row_counts_per_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (service, year, month) of the monthly source file each row arrived in.

    Rows are counted per file name first; the year and month are parsed from
    the few resulting names.
    """
    out = None
    for service, df in tables.items():
        per_file = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
        part = per_file.select(
            F.lit(service).alias("service"),
            F.regexp_extract("source_file", r"(\d{4})-(\d{2})", 1).cast(T.IntegerType()).alias("year"),
            F.regexp_extract("source_file", r"(\d{4})-(\d{2})", 2).cast(T.IntegerType()).alias("month"),
            "n",
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy("service", "year", "month").agg(F.sum("n").cast(T.LongType()).alias("row_count"))


def agree(results: dict[str, DataFrame]) -> DataFrame:
    """Run one-row queries on several layouts and return the common answer.

    Raises ``ValueError`` when the layouts disagree.
    """
    # Each query returns one row, so only one row per layout reaches the driver.
    answers = {name: [tuple(r) for r in df.collect()] for name, df in results.items()}
    distinct = {tuple(v) for v in answers.values()}
    if len(distinct) != 1:
        raise ValueError(f"layouts disagree: {answers}")
    first = next(iter(results.values()))
    return first.sparkSession.createDataFrame(next(iter(answers.values())), first.schema)


ROW_COUNTS_PER_MONTH_SQL = """
WITH files AS (
  SELECT 'green' AS service, source_file FROM green_trips
  UNION ALL SELECT 'yellow', source_file FROM yellow_trips
  UNION ALL SELECT 'fhv', source_file FROM fhv_trips
)
SELECT service,
       CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS row_count
FROM files GROUP BY 1, 2, 3
"""


def late_rows_per_file(tables: dict[str, DataFrame]) -> DataFrame:
    """Per service and monthly source file: rows, and rows picked up outside the file's month.

    Files may carry late rows of the previous month and rows with clock
    faults. Loads keep such rows in their file's month; this report shows how
    many there are. Rows are reduced per (file, pickup month) before the few
    resulting groups are compared, so a hot file adds no skew.
    """
    out = None
    for service, df in tables.items():
        pickup = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}.get(service, "pickup_datetime")
        month = F.substring(F.col(pickup).cast(T.StringType()), 1, 7)
        per = df.groupBy("source_file", month.alias("pickup_month")).agg(F.count(F.lit(1)).alias("n"))
        file_month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
        part = per.select(
            F.lit(service).alias("service"),
            "source_file",
            "n",
            (F.col("pickup_month").isNull() | (F.col("pickup_month") != file_month)).alias("outside"),
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy("service", "source_file").agg(
        F.sum("n").cast(T.LongType()).alias("row_count"),
        F.sum(F.when(F.col("outside"), F.col("n")).otherwise(F.lit(0))).cast(T.LongType()).alias("rows_outside_month"),
    )


LATE_ROWS_PER_FILE_SQL = """
WITH rows AS (
  SELECT 'green' AS service, source_file, substr(lpep_pickup_datetime, 1, 7) AS m FROM green_trips
  UNION ALL SELECT 'yellow', source_file, substr(tpep_pickup_datetime, 1, 7) FROM yellow_trips
  UNION ALL SELECT 'fhv', source_file, strftime(pickup_datetime, '%Y-%m') FROM fhv_trips
)
SELECT service, source_file, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE m IS NULL OR m <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) AS BIGINT)
         AS rows_outside_month
FROM rows GROUP BY 1, 2
"""
