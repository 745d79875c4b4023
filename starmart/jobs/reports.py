"""Jobs answering the seven analytical questions from the source tables.

Each job builds the star schema lazily (a full build, see
:func:`starmart.plans.rides.star.full_build`) and runs one report over it.
The fact is built with only the columns the report reads, so the source
scan reads only those and only the lookups they need are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.oracle_sql import FACTS_CTE, normalized_time
from starmart.plans.rides import cohorts, models, reports
from starmart.plans.rides.schema import BRONZE_BOOKING_COLUMNS
from starmart.plans.rides.star import RideSources, full_build


def _star(spark: SparkSession, tables_dir: str):
    return full_build(RideSources.load(spark, tables_dir))


def payment_method_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payment methods the payment dimension lists."""
    return reports.payment_method_count(_star(spark, tables_dir).dim_payment)


def top_vehicle_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vehicle types with the most bookings."""
    s = _star(spark, tables_dir)
    return reports.top_vehicle_types(s.fact_columns(["vehicle_key"]), s.dim_vehicle)


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking value per pickup city, largest first."""
    s = _star(spark, tables_dir)
    return reports.revenue_by_city(s.fact_columns(["pickup_key", "booking_value"]), s.dim_location)


def bookings_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per status."""
    s = _star(spark, tables_dir)
    return reports.bookings_by_status(s.fact_columns(["status_key"]), s.dim_status)


def driver_rating_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters whose mean driver rating is above 4.0."""
    s = _star(spark, tables_dir)
    return reports.driver_rating_by_quarter(s.fact_columns(["date_key", "driver_rating"]), s.dim_date)


def value_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking value per payment method, largest first."""
    s = _star(spark, tables_dir)
    return reports.value_by_payment_method(s.fact_columns(["payment_key", "booking_value"]), s.dim_payment)


def distance_by_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ride distance per part of the day, largest first."""
    s = _star(spark, tables_dir)
    return reports.distance_by_time_of_day(s.fact_columns(["time_key", "ride_distance"]), s.dim_time)


# A question as the front end would send it: Spark SQL over the star schema
# with a named parameter.
QUARTERS_ABOVE_RATING = """
SELECT d.year, d.quarter, CAST(sum(f.driver_rating) AS DOUBLE) / count(f.driver_rating) AS avg_driver_rating
FROM {fact} f JOIN {dim_date} d ON f.date_key = d.date_key
GROUP BY d.year, d.quarter
HAVING count(f.driver_rating) > 0 AND CAST(sum(f.driver_rating) AS DOUBLE) / count(f.driver_rating) > :threshold
"""


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first month book again in later months, and what they spend."""
    bronze = _star(spark, tables_dir).bronze
    return cohorts.retention_cohorts(models.current_bookings(bronze, "load_batch", BRONZE_BOOKING_COLUMNS))


def adhoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A parameterised SQL question over the star: quarters rated above 4.0."""
    s = _star(spark, tables_dir)
    return reports.adhoc_sql(
        spark,
        QUARTERS_ABOVE_RATING,
        {"fact": s.fact_columns(["date_key", "driver_rating"]), "dim_date": s.dim_date},
        {"threshold": 4.0},
    )


# Expected-result SQL (DuckDB) of each report, over the source tables.
PAYMENT_METHOD_COUNT_SQL = "SELECT count(*) AS num_payments FROM payment_methods"

TOP_VEHICLE_TYPES_SQL = f"""WITH {FACTS_CTE}
SELECT v.vehicle_type, count(*) AS num_rides
FROM facts f JOIN vehicle_types v ON f.vehicle_type = v.vehicle_type
GROUP BY v.vehicle_type ORDER BY num_rides DESC, v.vehicle_type LIMIT 5"""

REVENUE_BY_CITY_SQL = f"""WITH {FACTS_CTE}
SELECT z.city, CAST(sum(f.booking_value) AS DECIMAL(15,1)) AS total_revenue
FROM facts f JOIN location_zones z ON f.pickup_location = z.location
GROUP BY z.city ORDER BY total_revenue DESC NULLS FIRST, z.city"""

BOOKINGS_BY_STATUS_SQL = f"""WITH {FACTS_CTE}
SELECT booking_status AS status_name, count(*) AS num_bookings
FROM facts WHERE booking_status IS NOT NULL GROUP BY booking_status"""

DRIVER_RATING_BY_QUARTER_SQL = f"""WITH {FACTS_CTE}
SELECT CAST(year("date") AS INT) AS year, CAST(quarter("date") AS INT) AS quarter,
       CAST(sum(driver_ratings) AS DOUBLE) / count(driver_ratings) AS avg_driver_rating
FROM facts GROUP BY 1, 2
HAVING count(driver_ratings) > 0 AND CAST(sum(driver_ratings) AS DOUBLE) / count(driver_ratings) > 4.0"""

VALUE_BY_PAYMENT_METHOD_SQL = f"""WITH {FACTS_CTE}
SELECT p.payment_method, CAST(sum(f.booking_value) AS DECIMAL(15,1)) AS total_value
FROM facts f JOIN payment_methods p ON f.payment_method = p.payment_method
GROUP BY p.payment_method ORDER BY total_value DESC NULLS FIRST, p.payment_method"""

DISTANCE_BY_TIME_OF_DAY_SQL = f"""WITH {FACTS_CTE}
SELECT CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day,
       CASE WHEN count(ride_distance) > 0 THEN CAST(sum(ride_distance) AS DOUBLE) / count(ride_distance) END
         AS avg_distance
FROM (SELECT *, CAST(substr("time", 1, 2) AS INT) AS h FROM facts WHERE "time" IS NOT NULL)
GROUP BY 1 ORDER BY avg_distance DESC NULLS FIRST, time_of_day"""

ADHOC_SQL_SQL = DRIVER_RATING_BY_QUARTER_SQL

__all__ = [
    "adhoc_sql",
    "bookings_by_status",
    "distance_by_time_of_day",
    "driver_rating_by_quarter",
    "normalized_time",
    "payment_method_count",
    "revenue_by_city",
    "top_vehicle_types",
    "value_by_payment_method",
]

# Rows still tied for a booking's latest version: the greatest values count, column by column.
_TIES = "".join(f', "{c}" DESC NULLS LAST' for c in BRONZE_BOOKING_COLUMNS)
CUSTOMER_RETENTION_COHORTS_SQL = f"""WITH {FACTS_CTE.replace("load_batch DESC NULLS LAST", "load_batch DESC NULLS LAST" + _TIES)},
booked AS (SELECT customer_id, date_trunc('month', "date") AS month, booking_value FROM facts
           WHERE customer_id IS NOT NULL AND "date" IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM booked GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since, cohort_size,
  count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / cohort_size AS share,
  CAST(coalesce(sum(booking_value), 0) AS DECIMAL(15,1)) AS total_value
FROM booked JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size"""
