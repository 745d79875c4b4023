"""Jobs that describe the bookings: drift between batches, rules among columns, and a layout for two filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import scratch_warehouse
from starmart.operators.clustering import along_curve, file_index
from starmart.operators.dependencies import column_dependencies
from starmart.operators.drift import column_summaries, described, summaries_before
from starmart.plans.rides.schema import SOURCE_TABLES
from starmart.plans.rides.star import RideSources

#: Columns whose values are watched from batch to batch.
WATCHED = [
    "customer_id",
    "vehicle_type",
    "pickup_location",
    "drop_location",
    "payment_method",
    "avg_vtat",
    "avg_ctat",
    "booking_value",
    "ride_distance",
    "driver_ratings",
    "customer_rating",
]
#: Booking columns with few values, among which rules are looked for.
PROFILED = [
    "booking_status",
    "vehicle_type",
    "pickup_location",
    "payment_method",
    "cancelled_rides_by_customer",
    "cancelled_rides_by_driver",
    "incomplete_rides",
]
#: Files of a clustered table: at least so many, and more once they would hold too many rows.
LEAST_FILES, ROWS_PER_FILE = 32, 4_000_000


def batch_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, distinct values and typical sizes of each arrival batch, beside all that came before it.

    The bookings are read once, into ``bronze.booking_summaries``; the report
    is made from these summaries alone.
    """
    wh = scratch_warehouse(spark, "drift")
    wh.overwrite(column_summaries(RideSources.load(spark, tables_dir).bookings, "load_batch", WATCHED), "bronze", "booking_summaries")
    summaries = wh.read("bronze", "booking_summaries")
    spans = summaries.withColumn("span", F.lit("batch")).unionByName(summaries_before(summaries, "load_batch").withColumn("span", F.lit("earlier")))
    return described(spans).select("load_batch", "span", "column_name", "filled", "empty", "distinct_values", "median", "p95")


def discovered_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the bookings and their lookups determine which others, as proposals for data checks."""
    src = RideSources.load(spark, tables_dir)
    counted = src.bookings.groupBy(*PROFILED).agg(F.count(F.lit(1)).alias("rows"))
    locations = src.locations.withColumnRenamed("location", "pickup_location")
    vehicles = src.vehicles.withColumnRenamed("category", "vehicle_category")
    payments = src.payments.withColumnRenamed("category", "payment_category")
    for lookup, key in ((locations, "pickup_location"), (vehicles, "vehicle_type"), (payments, "payment_method")):
        counted = counted.join(lookup, key, "left")
    return column_dependencies(counted, [c for c in counted.columns if c != "rows"], "rows")


def bookings_clustered_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the bookings so that filters on month and on pickup location open few files; the files each filter opens."""
    wh = scratch_warehouse(spark, "clustered")
    bookings = RideSources.load(spark, tables_dir).bookings
    files = max(LEAST_FILES, bookings.count() // ROWS_PER_FILE)
    wh.overwrite(along_curve(bookings, "date", "pickup_location", files), "bronze", SOURCE_TABLES["bookings"])
    table = wh.read("bronze", SOURCE_TABLES["bookings"])
    wh.overwrite(file_index(table, date=F.date_format("date", "yyyy-MM"), pickup_location=F.col("pickup_location")), "bronze", "booking_files")
    index = wh.read("bronze", "booking_files")
    return index.groupBy("filter_column", "filter_value").agg(
        F.sum("rows").alias("rows"), F.lit(len(table.inputFiles())).cast("bigint").alias("files"), F.count(F.lit(1)).alias("files_read")
    )
