"""DuckDB SQL stating what the staging, dimension, fact and mart models return.

Each constant runs over views named like the trip tables (``green_trips``,
``yellow_trips``, ``fhv_trips``, ``taxi_zones``); tests compare the Spark models
with these statements row for row.
"""

# Other raw green columns in file order: the deduplication tie-break.
GREEN_TIEBREAK = (
    "lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, "
    "trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, "
    "total_amount, payment_type, trip_type, congestion_surcharge, source_file"
)
YELLOW_TIEBREAK = (
    "tpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, "
    "trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
    "total_amount, payment_type, congestion_surcharge, source_file"
)

PAYMENT_CASE = (
    "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END"
)


def _order(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


def _street_sql(table: str, prefix: str, tiebreak: str, trip_type: str, ehail: str) -> str:
    return f"""
WITH rides AS (
  SELECT *, row_number() OVER (PARTITION BY vendorid, {prefix}pickup_datetime ORDER BY {_order(tiebreak)}) AS rn
  FROM {table} WHERE vendorid IS NOT NULL
)
SELECT
  md5(CAST(vendorid AS VARCHAR) || '-' || coalesce({prefix}pickup_datetime, '_null_')) AS tripid,
  CAST(vendorid AS BIGINT) AS vendorid,
  CAST(ratecodeid AS BIGINT) AS ratecodeid,
  CAST(pulocationid AS BIGINT) AS pickup_locationid,
  CAST(dolocationid AS BIGINT) AS dropoff_locationid,
  strptime({prefix}pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
  strptime({prefix}dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(round(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END, 0) AS BIGINT) AS passenger_count,
  CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
  {trip_type} AS trip_type,
  CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
  CAST(extra AS DECIMAL(38,9)) AS extra,
  CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
  CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
  {ehail} AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
  CAST(payment_type AS BIGINT) AS payment_type,
  {PAYMENT_CASE} AS payment_type_description,
  CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
FROM rides WHERE rn = 1
"""


STAGE_GREEN_SQL = _street_sql(
    "green_trips", "lpep_", GREEN_TIEBREAK, "CAST(trip_type AS BIGINT)", "CAST(ehail_fee AS DECIMAL(38,9))"
)
STAGE_YELLOW_SQL = _street_sql(
    "yellow_trips", "tpep_", YELLOW_TIEBREAK, "CAST(1 AS BIGINT)", "CAST(0 AS DECIMAL(38,9))"
)
STAGE_FHV_SQL = """
SELECT
  md5(coalesce(dispatching_base_num, '_null_') || '-' ||
      coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_null_')) AS tripid,
  affiliated_base_number,
  dispatching_base_num,
  CAST(dolocationid AS BIGINT) AS dropoff_locationid,
  CAST(pulocationid AS BIGINT) AS pickup_locationid,
  dropoff_datetime,
  pickup_datetime,
  CAST(sr_flag AS BIGINT) AS sr_flag
FROM fhv_trips
"""
DIM_ZONES_SQL = """
SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""
_KNOWN = f"SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown'"
FACT_TRIPS_SQL = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_SQL})
), zones AS ({_KNOWN})
SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM trips t
JOIN zones p ON t.pickup_locationid = p.locationid
JOIN zones d ON t.dropoff_locationid = d.locationid
"""
FACT_FHV_TRIPS_SQL = f"""
WITH zones AS ({_KNOWN})
SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM ({STAGE_FHV_SQL}) t
JOIN zones p ON t.pickup_locationid = p.locationid
JOIN zones d ON t.dropoff_locationid = d.locationid
"""
MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT
  pickup_zone AS revenue_zone,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
  service_type,
  CAST(sum(fare_amount) AS DECIMAL(38,9)) AS revenue_monthly_fare,
  CAST(sum(extra) AS DECIMAL(38,9)) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS DECIMAL(38,9)) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(38,9)) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(38,9)) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS DECIMAL(38,9)) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
  CAST(sum(congestion_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_congestion_surcharge,
  CAST(count(*) AS BIGINT) AS total_monthly_trips,
  CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
  CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

_STREET_RAW = """
SELECT 'Green' AS service_type, vendorid, lpep_pickup_datetime AS pickup_text FROM green_trips
UNION ALL
SELECT 'Yellow', vendorid, tpep_pickup_datetime FROM yellow_trips
"""
TRIP_REJECTION_COUNTS_SQL = f"""
WITH raw AS (
  SELECT service_type, count(*) AS raw_rows, count(*) FILTER (WHERE vendorid IS NULL) AS null_vendor_rows,
         count(DISTINCT CASE WHEN vendorid IS NOT NULL THEN vendorid || '|' || pickup_text END) AS staged_rows
  FROM ({_STREET_RAW}) GROUP BY 1
), facts AS (
  SELECT service_type, count(*) AS fact_rows FROM ({FACT_TRIPS_SQL}) GROUP BY 1
)
SELECT r.service_type, CAST(r.raw_rows AS BIGINT) AS raw_rows, CAST(r.null_vendor_rows AS BIGINT) AS null_vendor_rows,
       CAST(r.raw_rows - r.null_vendor_rows - r.staged_rows AS BIGINT) AS duplicate_rows,
       CAST(r.staged_rows - coalesce(f.fact_rows, 0) AS BIGINT) AS zone_dropped_rows,
       CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows
FROM raw r LEFT JOIN facts f USING (service_type)
"""
RECONCILE_MART_TO_FACTS_SQL = f"""
WITH f AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
         count(*) AS fact_trips, sum(total_amount) AS fact_total
  FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2
), m AS (
  SELECT service_type, revenue_month, sum(total_monthly_trips) AS mart_trips,
         sum(revenue_monthly_total_amount) AS mart_total
  FROM ({MONTHLY_ZONE_REVENUE_SQL}) GROUP BY 1, 2
)
SELECT service_type, revenue_month,
       CAST(coalesce(f.fact_trips, 0) AS BIGINT) AS fact_trips,
       CAST(coalesce(m.mart_trips, 0) AS BIGINT) AS mart_trips,
       CAST(f.fact_total AS DECIMAL(38,9)) AS fact_total,
       CAST(m.mart_total AS DECIMAL(38,9)) AS mart_total,
       coalesce(f.fact_trips, 0) = coalesce(m.mart_trips, 0) AND f.fact_total IS NOT DISTINCT FROM m.mart_total AS matches
FROM f FULL OUTER JOIN m USING (service_type, revenue_month)
"""

MONTHLY_TRIPS_BY_SERVICE_SQL = f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, CAST(count(*) AS BIGINT) AS trips
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2
UNION ALL
SELECT 'FHV', CAST(date_trunc('month', pickup_datetime) AS DATE), CAST(count(*) AS BIGINT)
FROM ({FACT_FHV_TRIPS_SQL}) GROUP BY 2
"""

AGG_SUM_DECIMAL_SQL = f"""
SELECT payment_type,
  CAST(sum(fare_amount) AS DECIMAL(38,9)) AS sum_fare_amount, CAST(sum(extra) AS DECIMAL(38,9)) AS sum_extra,
  CAST(sum(mta_tax) AS DECIMAL(38,9)) AS sum_mta_tax, CAST(sum(tip_amount) AS DECIMAL(38,9)) AS sum_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(38,9)) AS sum_tolls_amount, CAST(sum(ehail_fee) AS DECIMAL(38,9)) AS sum_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(38,9)) AS sum_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(38,9)) AS sum_total_amount,
  CAST(sum(congestion_surcharge) AS DECIMAL(38,9)) AS sum_congestion_surcharge
FROM ({STAGE_YELLOW_SQL}) GROUP BY 1
"""
AGG_AVG_SQL = f"""
SELECT vendorid, CAST(avg(passenger_count) AS DOUBLE) AS avg_passenger_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_trip_distance
FROM ({STAGE_GREEN_SQL}) GROUP BY 1
"""
UNION_SERVICES_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL})
UNION ALL
SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_SQL})
"""

FHV_MONTHLY_ZONE_TRIPS_SQL = f"""
SELECT pickup_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE sr_flag = 1) AS BIGINT) AS shared_ride_trips,
       CAST(count(DISTINCT dispatching_base_num) AS BIGINT) AS dispatching_bases
FROM ({FACT_FHV_TRIPS_SQL}) GROUP BY 1, 2
"""

BUILD_MARTS_SQL = f"""
SELECT 'stage_green' AS model, 'view' AS kind, CAST((SELECT count(*) FROM ({STAGE_GREEN_SQL})) AS BIGINT) AS row_count
UNION ALL SELECT 'stage_yellow', 'view', (SELECT count(*) FROM ({STAGE_YELLOW_SQL}))
UNION ALL SELECT 'stage_fhv', 'view', (SELECT count(*) FROM ({STAGE_FHV_SQL}))
UNION ALL SELECT 'dim_zones', 'table', (SELECT count(*) FROM ({DIM_ZONES_SQL}))
UNION ALL SELECT 'fact_trips', 'table', (SELECT count(*) FROM ({FACT_TRIPS_SQL}))
UNION ALL SELECT 'fact_fhv_trips', 'table', (SELECT count(*) FROM ({FACT_FHV_TRIPS_SQL}))
UNION ALL SELECT 'monthly_zone_revenue', 'table', (SELECT count(*) FROM ({MONTHLY_ZONE_REVENUE_SQL}))
"""
