"""Jobs exercising projections, filters, joins, aggregates, sorts and marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import functions as fn
from starmart.jobs.oracle_sql import FACTS_CTE
from starmart.operators import aggregates, incremental, joins
from starmart.plans.rides import models
from starmart.plans.rides.schema import BRONZE_BOOKING_COLUMNS, SILVER_RENAMES
from starmart.plans.rides.star import RideSources
from starmart.sources.tables import read_source


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "ride_bookings")


# ------------------------------------------------------- projections/filters
def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking row under the silver column names, without the batch."""
    b = _bookings(spark, tables_dir)
    return b.select(*[F.col(c).alias(SILVER_RENAMES.get(c, c)) for c in BRONZE_BOOKING_COLUMNS])


def null_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that carry a fare but no payment method."""
    b = _bookings(spark, tables_dir)
    return b.where(F.col("booking_value").isNotNull() & F.col("payment_method").isNull()).select(
        "booking_id", "booking_status", "load_batch"
    )


def regex_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking times whose whole text is not a zero-padded time of day, with counts."""
    t = F.col("time")
    return (
        _bookings(spark, tables_dir)
        .where(t.isNotNull() & ~fn.time_format_ok(t))
        .groupBy("time")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# --------------------------------------------------------------------- joins
def lookup_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking with the vehicle dimension's key for its vehicle type."""
    src = RideSources.load(spark, tables_dir)
    dim = models.silver_lookup(src.vehicles, "vehicle_type", "vehicle_key")
    b = _bookings(spark, tables_dir).select("booking_id", "vehicle_type")
    return joins.lookup_left_join(b, dim, "vehicle_type", "vehicle_type", "vehicle_key")


def role_playing_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking with the city and zone of its pickup and of its drop."""
    loc = read_source(spark, tables_dir, "location_zones")
    b = _bookings(spark, tables_dir).select("booking_id", "pickup_location", "drop_location")
    out = joins.role_playing_join(
        b, loc, "location", {"pickup_location": "pickup_", "drop_location": "drop_"}, ["city", "zone"]
    )
    return out.select("booking_id", "pickup_city", "pickup_zone", "drop_city", "drop_zone")


def star_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bookings joined to the location of their pickup; misses drop out."""
    src = RideSources.load(spark, tables_dir)
    bronze = models.bronze_bookings(src.bookings, keep=("load_batch",))
    silver = models.silver_ride_bookings(bronze, batch_col="load_batch")
    out = joins.star_inner_join(
        silver.select("booking_key", "pickup_location"),
        src.locations.select("location", "city", "zone"),
        "pickup_location",
        "location",
    )
    return out.select("booking_key", "city", "zone")


# ---------------------------------------------------------------- aggregates
def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct booking status values, exact text."""
    return _bookings(spark, tables_dir).select("booking_status").distinct()


def group_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum and mean of booking value per vehicle type and status."""
    return _bookings(spark, tables_dir).groupBy("vehicle_type", "booking_status").agg(
        F.count("booking_value").alias("n_values"),
        F.sum("booking_value").alias("total_value"),
        aggregates.mean_as_double("booking_value").alias("mean_value"),
    )


def having_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup locations whose mean driver rating is strictly above 4.0."""
    means = _bookings(spark, tables_dir).groupBy("pickup_location").agg(
        aggregates.mean_as_double("driver_ratings").alias("avg_driver_rating")
    )
    return means.where(F.col("avg_driver_rating") > 4.0)


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup locations numbered by total booking value, largest first, NULL first."""
    sums = _bookings(spark, tables_dir).groupBy("pickup_location").agg(F.sum("booking_value").alias("total_value"))
    return aggregates.numbered(
        sums, [F.col("total_value").desc_nulls_first(), F.col("pickup_location").asc_nulls_first()]
    )


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five drop locations with the most bookings."""
    counts = (
        _bookings(spark, tables_dir)
        .where(F.col("drop_location").isNotNull())
        .groupBy("drop_location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return aggregates.top_k(counts, [F.col("n").desc(), F.col("drop_location").asc()], 5)


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any five booking rows, unchanged."""
    return _bookings(spark, tables_dir).limit(5)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each arrival batch delivered."""
    return _bookings(spark, tables_dir).groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------- marks
def high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark after each arrival batch 1..last: latest timestamp loaded so far."""
    b = _bookings(spark, tables_dir)
    numbers = b.agg(F.max("load_batch").alias("_last")).select(
        F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("load_batch")
    )
    present = b.groupBy("load_batch").agg(F.max("event_timestamp").alias("_m"))
    all_batches = numbers.join(present, "load_batch", "left")
    marks = incremental.batch_marks(
        all_batches.withColumnRenamed("_m", "event_timestamp"), "load_batch", "event_timestamp", inclusive=True
    )
    return marks.select(F.col("load_batch").cast("int"), "mark")


def _with_batch_marks(b: DataFrame) -> DataFrame:
    marks = incremental.batch_marks(b, "load_batch", "event_timestamp")
    # One row per arrival batch: a bounded side, broadcast.
    return b.join(F.broadcast(marks), "load_batch")


def watermark_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each batch strictly newer than everything earlier batches held."""
    b = _bookings(spark, tables_dir)
    kept = _with_batch_marks(b).where(F.col("event_timestamp") > F.col("mark"))
    return kept.select(*b.columns)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a strict batch-by-batch high-water mark drops, and why."""
    b = _bookings(spark, tables_dir)
    ts = F.col("event_timestamp")
    reason = (
        F.when(ts.isNull(), F.lit("no_timestamp"))
        .when(ts < F.col("mark"), F.lit("late"))
        .when(ts == F.col("mark"), F.lit("tied"))
    )
    return (
        _with_batch_marks(b)
        .select(fn.clean_id("booking_id").alias("booking_id"), "load_batch", "event_timestamp", "mark", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def anti_join_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking dates with the first arrival batch that delivered them.

    Equal to taking, batch after batch, the dates absent from every earlier
    batch, but done as one partially aggregated pass.
    """
    return _bookings(spark, tables_dir).groupBy("date").agg(F.min("load_batch").alias("load_batch"))


def not_in_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop locations of the last batch NOT IN those of earlier batches (null-aware)."""
    b = _bookings(spark, tables_dir)
    last = b.agg(F.max("load_batch")).first()[0]
    source = b.where(F.col("load_batch") == last).select("drop_location").where(
        F.col("drop_location").isNotNull()
    ).distinct()
    target = b.where(F.col("load_batch") < last).select("drop_location")
    return incremental.not_in_anti_join(source, target, "drop_location")


# Expected-result SQL (DuckDB) over the source tables.
PROJECT_RENAME_SQL = "SELECT " + ", ".join(
    f'"{c}" AS "{SILVER_RENAMES.get(c, c)}"' for c in BRONZE_BOOKING_COLUMNS
) + " FROM ride_bookings"

NULL_FILTER_SQL = """SELECT booking_id, booking_status, load_batch FROM ride_bookings
WHERE booking_value IS NOT NULL AND payment_method IS NULL"""

REGEX_FILTER_SQL = """SELECT "time", count(*) AS n FROM ride_bookings
WHERE "time" IS NOT NULL AND NOT regexp_full_match("time", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY "time\""""

LOOKUP_LEFT_JOIN_SQL = """SELECT b.booking_id, b.vehicle_type, sha256(v.vehicle_type) AS vehicle_key
FROM ride_bookings b LEFT JOIN vehicle_types v ON b.vehicle_type = v.vehicle_type"""

ROLE_PLAYING_JOIN_SQL = """SELECT b.booking_id, p.city AS pickup_city, p.zone AS pickup_zone,
  d.city AS drop_city, d.zone AS drop_zone
FROM ride_bookings b LEFT JOIN location_zones p ON b.pickup_location = p.location
LEFT JOIN location_zones d ON b.drop_location = d.location"""

STAR_INNER_JOIN_SQL = f"""WITH {FACTS_CTE}
SELECT sha256(f.booking_id) AS booking_key, z.city, z.zone
FROM facts f JOIN location_zones z ON f.pickup_location = z.location"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT booking_status FROM ride_bookings"

GROUP_AGGREGATE_SQL = """SELECT vehicle_type, booking_status, count(booking_value) AS n_values,
  CAST(sum(booking_value) AS DECIMAL(15,1)) AS total_value,
  CASE WHEN count(booking_value) > 0 THEN CAST(sum(booking_value) AS DOUBLE) / count(booking_value) END
    AS mean_value
FROM ride_bookings GROUP BY vehicle_type, booking_status"""

HAVING_FILTER_SQL = """SELECT pickup_location, CAST(sum(driver_ratings) AS DOUBLE) / count(driver_ratings)
  AS avg_driver_rating
FROM ride_bookings GROUP BY pickup_location
HAVING count(driver_ratings) > 0 AND CAST(sum(driver_ratings) AS DOUBLE) / count(driver_ratings) > 4.0"""

SORT_DESC_SQL = """SELECT CAST(row_number() OVER (ORDER BY total_value DESC NULLS FIRST,
  pickup_location ASC NULLS FIRST) AS INT) AS position, pickup_location, total_value
FROM (SELECT pickup_location, CAST(sum(booking_value) AS DECIMAL(15,1)) AS total_value
      FROM ride_bookings GROUP BY pickup_location)"""

TOP_K_SQL = """SELECT drop_location, count(*) AS n FROM ride_bookings WHERE drop_location IS NOT NULL
GROUP BY drop_location ORDER BY n DESC, drop_location LIMIT 5"""

ROW_COUNT_SQL = "SELECT load_batch, count(*) AS rows FROM ride_bookings GROUP BY load_batch"

HIGH_WATERMARK_SQL = """SELECT CAST(n.b AS INT) AS load_batch,
  coalesce((SELECT max(event_timestamp) FROM ride_bookings r WHERE r.load_batch <= n.b),
           TIMESTAMP '1900-01-01 00:00:00') AS mark
FROM (SELECT unnest(range(1, (SELECT max(load_batch) FROM ride_bookings) + 1)) AS b) n"""

_MARKS_CTE = """marks AS (
  SELECT b.load_batch, coalesce((SELECT max(event_timestamp) FROM ride_bookings r
      WHERE r.load_batch < b.load_batch), TIMESTAMP '1900-01-01 00:00:00') AS mark
  FROM (SELECT DISTINCT load_batch FROM ride_bookings) b)"""

WATERMARK_FILTER_SQL = f"""WITH {_MARKS_CTE}
SELECT r.* FROM ride_bookings r JOIN marks m USING (load_batch) WHERE r.event_timestamp > m.mark"""

LATE_ROW_REPORT_SQL = f"""WITH {_MARKS_CTE}
SELECT replace(r.booking_id, '"', '') AS booking_id, r.load_batch, r.event_timestamp, m.mark,
  CASE WHEN r.event_timestamp IS NULL THEN 'no_timestamp' WHEN r.event_timestamp < m.mark THEN 'late'
       ELSE 'tied' END AS reason
FROM ride_bookings r JOIN marks m USING (load_batch)
WHERE r.event_timestamp IS NULL OR r.event_timestamp <= m.mark"""

ANTI_JOIN_NEW_KEYS_SQL = """SELECT "date", min(load_batch) AS load_batch FROM ride_bookings GROUP BY "date\""""

NOT_IN_ANTI_JOIN_SQL = """SELECT DISTINCT drop_location FROM ride_bookings
WHERE load_batch = (SELECT max(load_batch) FROM ride_bookings) AND drop_location IS NOT NULL
  AND drop_location NOT IN (SELECT drop_location FROM ride_bookings
                            WHERE load_batch < (SELECT max(load_batch) FROM ride_bookings))"""
