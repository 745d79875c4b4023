"""Data-quality jobs over the booking source and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import clean_id
from starmart.jobs.common import scratch_warehouse
from starmart.operators import quality
from starmart.plans.rides.pipelines import append_valid_loads
from starmart.plans.rides.schema import (
    ACCEPTED_STATUSES,
    LENGTH_LIMITS,
    REQUIRED_COLUMNS,
)
from starmart.sources.csv import data_lines, first_field
from starmart.sources.tables import read_source


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "ride_bookings")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (booking row, required column that is NULL in it).

    A single scan: each row yields the names of its NULL required columns.
    """
    b = _bookings(spark, tables_dir)
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return b.select(F.explode(nulls).alias("column_name"), "booking_id", "load_batch")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean booking ids on more than one row, with their row counts."""
    b = _bookings(spark, tables_dir)
    return quality.check_unique(b, clean_id("booking_id"), "booking_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking statuses outside the five accepted names, with row counts."""
    return quality.check_accepted_values(_bookings(spark, tables_dir), "booking_status", ACCEPTED_STATUSES)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup locations missing from the location lookup, with row counts."""
    orphans = quality.check_relationships(
        _bookings(spark, tables_dir).select("pickup_location"),
        "pickup_location",
        read_source(spark, tables_dir, "location_zones"),
        "location",
    )
    return orphans.groupBy("pickup_location").agg(F.count(F.lit(1)).alias("n"))


def check_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking CSV date texts that are not real zero-padded dates, with line counts."""
    lines = data_lines(read_source(spark, tables_dir, "booking_csv_lines"), split=False)
    dates = lines.select(first_field("text").alias("date_text"))
    return quality.check_date_format(dates, "date_text")


def check_time_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking times outside zero-padded 00:00:00-23:59:59, with row counts."""
    return quality.check_time_format(_bookings(spark, tables_dir).select("time"), "time")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of every declared check in ``check_rules``."""
    tables = {
        name: read_source(spark, tables_dir, name)
        for name in ("ride_bookings", "location_zones", "payment_methods", "vehicle_types")
    }
    return quality.quality_report(tables, read_source(spark, tables_dir, "check_rules"))


def enforce_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the arrival batches that keep all constraints; returns the violations for which the others are refused."""
    wh = scratch_warehouse(spark, "constraints")
    return append_valid_loads(wh, _bookings(spark, tables_dir), "bronze", "booking_source")


# Expected-result SQL (DuckDB) over the source tables.
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, booking_id, load_batch FROM ride_bookings WHERE \"{c}\" IS NULL"
    for c in REQUIRED_COLUMNS
)

CHECK_UNIQUE_SQL = """SELECT replace(booking_id, '"', '') AS booking_id, count(*) AS n
FROM ride_bookings WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = """SELECT booking_status, count(*) AS n FROM ride_bookings
WHERE booking_status IS NOT NULL AND booking_status NOT IN
  ('Cancelled by Customer', 'Cancelled by Driver', 'Completed', 'Incomplete', 'No Driver Found')
GROUP BY booking_status"""

CHECK_RELATIONSHIPS_SQL = """SELECT pickup_location, count(*) AS n FROM ride_bookings b
WHERE pickup_location IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM location_zones z WHERE z.location = b.pickup_location)
GROUP BY pickup_location"""

CHECK_TIME_FORMAT_SQL = """SELECT "time", count(*) AS n FROM ride_bookings
WHERE "time" IS NOT NULL AND NOT regexp_full_match("time", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY "time\""""

ENFORCE_CONSTRAINTS_SQL = (
    "SELECT * FROM (\n"
    + " UNION ALL ".join(
        f"SELECT load_batch, 'not_null' AS constraint_type, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS violations FROM ride_bookings GROUP BY load_batch"
        for c in REQUIRED_COLUMNS
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT load_batch, 'max_length', '{c}', count(*) FILTER (WHERE length(\"{c}\") > {n}) "
        f"FROM ride_bookings GROUP BY load_batch"
        for c, n in LENGTH_LIMITS.items()
    )
    + """ UNION ALL SELECT load_batch, 'primary_key', 'booking_id', sum(n) FROM (
      SELECT load_batch, replace(booking_id, '"', '') AS k, count(*) AS n FROM ride_bookings
      WHERE booking_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY load_batch
) WHERE violations > 0"""
)
