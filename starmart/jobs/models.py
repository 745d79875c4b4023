"""Jobs building the silver and gold models and the keyed upsert.

Table models are full builds over the source tables.  The lookup models
that are views or rebuilt dimensions are published in a fresh warehouse
under the cluster's shared folder and read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import functions as fn
from starmart.jobs.common import scratch_warehouse
from starmart.jobs.oracle_sql import FACTS_CTE, normalized_time
from starmart.operators import incremental
from starmart.plans.rides import models, pipelines
from starmart.plans.rides.schema import BRONZE_BOOKING_COLUMNS, LOOKUPS, SILVER_RENAMES
from starmart.plans.rides.star import RideSources, full_build


def _star(spark: SparkSession, tables_dir: str):
    return full_build(RideSources.load(spark, tables_dir))


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.bronze_bookings(RideSources.load(spark, tables_dir).bookings)


def silver_ride_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every booking under silver names, with its key."""
    return _star(spark, tables_dir).silver_bookings


def silver_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per booking date, with calendar parts and key."""
    return models.silver_date(_bronze(spark, tables_dir))


def silver_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per second of the day seen in bookings, with parts and key."""
    return models.silver_time(_bronze(spark, tables_dir))


def silver_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per booking status text, with key."""
    return models.silver_status(_bronze(spark, tables_dir))


def _published_lookups(spark: SparkSession, tables_dir: str, label: str):
    """A warehouse whose bronze holds the lookups and whose silver has the views."""
    src = RideSources.load(spark, tables_dir)
    wh = scratch_warehouse(spark, label)
    for name, df in {"locations": src.locations, "payments": src.payments, "vehicles": src.vehicles}.items():
        wh.overwrite(df, "bronze", name)
    pipelines.publish_silver_lookups(wh)
    return wh


def silver_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location lookup with its hash key, published as a view."""
    return _published_lookups(spark, tables_dir, "silver_locations").read("silver", "locations")


def silver_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment lookup with its hash key, published as a view."""
    return _published_lookups(spark, tables_dir, "silver_payments").read("silver", "payments")


def silver_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle lookup with its hash key, published as a view."""
    return _published_lookups(spark, tables_dir, "silver_vehicles").read("silver", "vehicles")


def _rebuilt_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wh = _published_lookups(spark, tables_dir, f"gold_{name}")
    _src, _nk, key_col, dim = LOOKUPS[name]
    wh.overwrite(models.key_first(wh.read("silver", name), key_col), "gold", dim)
    return wh.read("gold", dim)


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold location dimension, rebuilt, key first."""
    return _rebuilt_dimension(spark, tables_dir, "locations")


def dim_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold payment dimension, rebuilt, key first."""
    return _rebuilt_dimension(spark, tables_dir, "payments")


def dim_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold vehicle dimension, rebuilt, key first."""
    return _rebuilt_dimension(spark, tables_dir, "vehicles")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold date dimension, key first."""
    return _star(spark, tables_dir).dim_date


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold time dimension, key first."""
    return _star(spark, tables_dir).dim_time


def dim_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold status dimension, key first."""
    return _star(spark, tables_dir).dim_status


def fact_ride_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold booking fact of a full build, seven keys resolved."""
    return _star(spark, tables_dir).fact


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the versions of batches 13+ into a target built from batches 1-12.

    Target and delta each hold the latest version per clean id; the delta
    replaces the target's row for every id it carries, even an older one.
    """
    src = RideSources.load(spark, tables_dir)
    rows = src.bookings.select(
        fn.clean_id("booking_id").alias("booking_id"), "event_timestamp", "booking_status", "load_batch",
        *[c for c in BRONZE_BOOKING_COLUMNS if c not in ("booking_id", "event_timestamp", "booking_status")],
    )
    order = models.version_order("load_batch")
    keep = ["booking_id", "event_timestamp", "booking_status", "load_batch"]
    target = incremental.latest_per_key(rows.where(F.col("load_batch") <= 12), ["booking_id"], order).select(*keep)
    delta = incremental.latest_per_key(rows.where(F.col("load_batch") > 12), ["booking_id"], order).select(*keep)
    wh = scratch_warehouse(spark, "merge_upsert")
    wh.overwrite(target, "silver", "bookings")
    wh.upsert(delta, "silver", "bookings", ["booking_id"])
    return wh.read("silver", "bookings")


# Expected-result SQL (DuckDB) over the source tables.
_SILVER_COLS = ", ".join(f'"{c}" AS "{SILVER_RENAMES.get(c, c)}"' for c in BRONZE_BOOKING_COLUMNS)

SILVER_RIDE_BOOKINGS_SQL = f"""WITH {FACTS_CTE}
SELECT {_SILVER_COLS}, sha256(booking_id) AS booking_key FROM facts"""

SILVER_DATE_SQL = """SELECT DISTINCT "date" AS full_date, CAST(year("date") AS INT) AS year,
  CAST(month("date") AS INT) AS month, CAST(day("date") AS INT) AS day, CAST(quarter("date") AS INT) AS quarter,
  sha256(strftime("date", '%Y-%m-%d')) AS date_key FROM ride_bookings WHERE "date" IS NOT NULL"""

SILVER_TIME_SQL = f"""SELECT DISTINCT t AS "time", CAST(substr(t, 1, 2) AS INT) AS hour,
  CAST(substr(t, 4, 2) AS INT) AS minute, CAST(substr(t, 7, 2) AS INT) AS second,
  CASE WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 5 AND 11 THEN 'Morning'
       WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day,
  sha256(t) AS time_key
FROM (SELECT {normalized_time('"time"')} AS t FROM ride_bookings) WHERE t IS NOT NULL"""

SILVER_STATUS_SQL = """SELECT DISTINCT booking_status AS status_name, sha256(booking_status) AS status_key
FROM ride_bookings WHERE booking_status IS NOT NULL"""

SILVER_LOCATIONS_SQL = "SELECT location, city, zone, sha256(location) AS location_key FROM location_zones"
SILVER_PAYMENTS_SQL = "SELECT payment_method, category, sha256(payment_method) AS payment_key FROM payment_methods"
SILVER_VEHICLES_SQL = """SELECT vehicle_type, category, capacity, segment, sha256(vehicle_type) AS vehicle_key
FROM vehicle_types"""

DIM_LOCATION_SQL = "SELECT sha256(location) AS location_key, location, city, zone FROM location_zones"
DIM_PAYMENT_SQL = "SELECT sha256(payment_method) AS payment_key, payment_method, category FROM payment_methods"
DIM_VEHICLE_SQL = """SELECT sha256(vehicle_type) AS vehicle_key, vehicle_type, category, capacity, segment
FROM vehicle_types"""

DIM_DATE_SQL = """SELECT DISTINCT sha256(strftime("date", '%Y-%m-%d')) AS date_key, "date" AS full_date,
  CAST(year("date") AS INT) AS year, CAST(month("date") AS INT) AS month, CAST(day("date") AS INT) AS day,
  CAST(quarter("date") AS INT) AS quarter FROM ride_bookings WHERE "date" IS NOT NULL"""

DIM_TIME_SQL = f"""SELECT time_key, "time", hour, minute, second, time_of_day FROM ({SILVER_TIME_SQL})"""

DIM_STATUS_SQL = """SELECT DISTINCT sha256(booking_status) AS status_key, booking_status AS status_name
FROM ride_bookings WHERE booking_status IS NOT NULL"""

FACT_RIDE_BOOKING_SQL = f"""WITH {FACTS_CTE}
SELECT sha256(f.booking_id) AS booking_key, sha256(strftime(f."date", '%Y-%m-%d')) AS date_key,
  sha256(f."time") AS time_key, sha256(p.location) AS pickup_key, sha256(d.location) AS drop_key,
  sha256(v.vehicle_type) AS vehicle_key, sha256(m.payment_method) AS payment_key,
  sha256(f.booking_status) AS status_key,
  f.cancelled_rides_by_customer AS cust_cancel, f.reason_for_cancelling_by_customer AS cust_cancel_reason,
  f.cancelled_rides_by_driver AS driver_cancel, f.driver_cancellation_reason AS driver_cancel_reason,
  f.avg_vtat, f.avg_ctat, f.booking_value, f.ride_distance, f.driver_ratings AS driver_rating,
  f.customer_rating, f.event_timestamp
FROM facts f
LEFT JOIN location_zones p ON f.pickup_location = p.location
LEFT JOIN location_zones d ON f.drop_location = d.location
LEFT JOIN vehicle_types v ON f.vehicle_type = v.vehicle_type
LEFT JOIN payment_methods m ON f.payment_method = m.payment_method"""

MERGE_UPSERT_SQL = """WITH r AS (SELECT replace(booking_id, '"', '') AS booking_id, event_timestamp, booking_status,
  load_batch FROM ride_bookings),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
        ORDER BY event_timestamp DESC NULLS LAST, load_batch DESC) AS rn FROM r WHERE load_batch <= 12) WHERE rn = 1),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
        ORDER BY event_timestamp DESC NULLS LAST, load_batch DESC) AS rn FROM r WHERE load_batch > 12) WHERE rn = 1)
SELECT booking_id, event_timestamp, booking_status, load_batch FROM t
WHERE booking_id NOT IN (SELECT booking_id FROM d)
UNION ALL SELECT booking_id, event_timestamp, booking_status, load_batch FROM d"""
