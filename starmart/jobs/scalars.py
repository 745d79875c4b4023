"""Jobs applying the scalar cleaning and derivation rules to the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import functions as fn
from starmart.jobs.oracle_sql import normalized_time
from starmart.plans.rides.schema import BOOKING_CSV_COLUMNS
from starmart.sources.csv import data_lines, field
from starmart.sources.tables import read_source


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "ride_bookings")


def _csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "booking_csv_lines")


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 9-21 of every 21-field booking CSV line, NULL spellings as NULL."""
    lines = data_lines(_csv_lines(spark, tables_dir)).where(F.size("fields") == 21)
    return lines.select(
        "file_name",
        "line_no",
        *[field(i).alias(BOOKING_CSV_COLUMNS[i - 1]) for i in range(9, 22)],
    )


def trim_line_ending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw CSV line without leading or trailing CR/LF characters."""
    return _csv_lines(spark, tables_dir).select("file_name", "line_no", fn.trim_line_ending("line").alias("text"))


def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct booking and customer ids with every double quote removed.

    One scan yields both columns' values as (column_name, value) pairs.
    """
    b = _bookings(spark, tables_dir)
    pairs = F.explode(
        F.array(
            F.struct(F.lit("booking_id").alias("column_name"), F.col("booking_id").alias("value")),
            F.struct(F.lit("customer_id").alias("column_name"), F.col("customer_id").alias("value")),
        )
    )
    values = b.select(pairs.alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull()).distinct()
    return values.select("column_name", "value", fn.clean_id("value").alias("cleaned"))


_COERCED = {
    "avg_vtat": (9, (3, 1)),
    "avg_ctat": (10, (3, 1)),
    "cancelled_rides_by_customer": (11, None),
    "cancelled_rides_by_driver": (13, None),
    "incomplete_rides": (15, None),
    "booking_value": (17, (5, 1)),
    "ride_distance": (18, (4, 2)),
    "driver_ratings": (19, (2, 1)),
    "customer_rating": (20, (2, 1)),
}


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric and flag fields of 21-field CSV lines converted to their types.

    Lines where any of them fails to convert (not a number, overflow after
    rounding, an unknown flag text) are left out.
    """
    lines = data_lines(_csv_lines(spark, tables_dir)).where(F.size("fields") == 21)
    values, failed = {}, []
    for name, (i, dec) in _COERCED.items():
        raw = field(i)
        v = fn.coerce_decimal(raw, *dec) if dec else fn.coerce_flag(raw)
        values[name] = v
        failed.append(fn.conversion_failed(raw, v))
    ok = ~F.greatest(*[f.cast("int") for f in failed]).cast("boolean")
    return lines.where(ok).select("file_name", "line_no", *[v.alias(k) for k, v in values.items()])


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CSV date texts with the date each names (NULL if none)."""
    lines = data_lines(_csv_lines(spark, tables_dir), split=False)
    texts = lines.select(fn.first_csv_field("text").alias("date_text")).distinct()
    return texts.select("date_text", fn.parse_date("date_text").alias("parsed"))


def normalize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct booking times with their zero-padded ``HH:mm:ss`` form."""
    times = _bookings(spark, tables_dir).select("time").where(F.col("time").isNotNull()).distinct()
    return times.select("time", fn.normalize_time("time").alias("time_norm"))


def event_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (date, time) pairs combined into one zone-less timestamp."""
    pairs = _bookings(spark, tables_dir).select("date", "time").where(F.col("time").isNotNull()).distinct()
    return pairs.select("date", "time", fn.event_timestamp("date", fn.normalize_time("time")).alias("event_ts"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every distinct booking date."""
    dates = _bookings(spark, tables_dir).select("date").distinct()
    return dates.select("date", *[v.alias(k) for k, v in fn.date_parts("date").items()])


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, minute and second of every distinct normalized booking time."""
    times = (
        _bookings(spark, tables_dir)
        .select(fn.normalize_time("time").alias("time"))
        .where(F.col("time").isNotNull())
        .distinct()
    )
    return times.select("time", *[v.alias(k) for k, v in fn.time_parts("time").items()])


def time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per hour of day (NULL for invalid times) with the day part."""
    hours = _bookings(spark, tables_dir).select(
        fn.time_parts(fn.normalize_time("time"))["hour"].alias("hour")
    )
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("hour", fn.time_of_day("hour").alias("time_of_day"), "n")


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash surrogate key of every distinct clean booking id."""
    ids = _bookings(spark, tables_dir).select(fn.clean_id("booking_id").alias("booking_id")).where(
        F.col("booking_id").isNotNull()
    ).distinct()
    return ids.select("booking_id", fn.surrogate_key("booking_id").alias("booking_key"))


# Expected-result SQL (DuckDB) over the source tables.
STRIP_QUOTES_SQL = """SELECT DISTINCT 'booking_id' AS column_name, booking_id AS value,
  replace(booking_id, '"', '') AS cleaned FROM ride_bookings WHERE booking_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'customer_id', customer_id, replace(customer_id, '"', '') FROM ride_bookings
WHERE customer_id IS NOT NULL"""

NORMALIZE_TIME_SQL = f"""SELECT DISTINCT "time", {normalized_time('"time"')} AS time_norm
FROM ride_bookings WHERE "time" IS NOT NULL"""

EVENT_TIMESTAMP_SQL = f"""SELECT DISTINCT "date", "time",
  CAST("date" AS TIMESTAMP) + CAST({normalized_time('"time"')} AS INTERVAL) AS event_ts
FROM ride_bookings WHERE "time" IS NOT NULL"""

DATE_PARTS_SQL = """SELECT DISTINCT "date", CAST(year("date") AS INT) AS year, CAST(month("date") AS INT) AS month,
  CAST(day("date") AS INT) AS day, CAST(quarter("date") AS INT) AS quarter FROM ride_bookings"""

TIME_PARTS_SQL = f"""SELECT DISTINCT t AS "time", CAST(substr(t, 1, 2) AS INT) AS hour,
  CAST(substr(t, 4, 2) AS INT) AS minute, CAST(substr(t, 7, 2) AS INT) AS second
FROM (SELECT {normalized_time('"time"')} AS t FROM ride_bookings) WHERE t IS NOT NULL"""

TIME_OF_DAY_SQL = f"""SELECT hour, CASE WHEN hour BETWEEN 5 AND 11 THEN 'Morning'
  WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon' WHEN hour BETWEEN 17 AND 20 THEN 'Evening'
  ELSE 'Night' END AS time_of_day, count(*) AS n
FROM (SELECT CAST(substr({normalized_time('"time"')}, 1, 2) AS INT) AS hour FROM ride_bookings)
GROUP BY hour"""

SURROGATE_KEY_SQL = """SELECT DISTINCT replace(booking_id, '"', '') AS booking_id,
  sha256(replace(booking_id, '"', '')) AS booking_key FROM ride_bookings WHERE booking_id IS NOT NULL"""

TRIM_LINE_ENDING_SQL = r"""SELECT file_name, line_no,
  regexp_replace(line, '^[\r\n]+|[\r\n]+$', '', 'g') AS text FROM booking_csv_lines"""
