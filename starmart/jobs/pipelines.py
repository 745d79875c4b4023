"""Jobs that load and refresh a whole warehouse.

Each job builds its warehouse in a fresh location under the cluster's shared
folder (``spark.checkpoint.dir``) and returns what it wrote, read back.
Batch-by-batch jobs take the arrival batches recorded in the source extract
(``load_batch``) in order, as successive extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import scratch_warehouse
from starmart.operators.incremental import high_watermark
from starmart.plans.rides import pipelines
from starmart.plans.rides.schema import BRONZE_BOOKING_COLUMNS
from starmart.plans.rides.star import RideSources
from starmart.plans.warehouse import Warehouse

_COUNTS_SCHEMA = "table_name string, row_count bigint"


def _batches(src: RideSources) -> list[int]:
    """Arrival batch numbers present, in order (one row per batch reaches the driver)."""
    return [r[0] for r in src.bookings.select("load_batch").distinct().orderBy("load_batch").collect()]


def _lookups(src: RideSources) -> dict[str, DataFrame]:
    return {"locations": src.locations, "payments": src.payments, "vehicles": src.vehicles}


def _bronze_bookings(wh: Warehouse) -> DataFrame:
    return wh.read("bronze", "ride_bookings").select(*BRONZE_BOOKING_COLUMNS)


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), _COUNTS_SCHEMA)


def bronze_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace bronze with cleaned copies of the sources; returns bronze bookings."""
    wh = scratch_warehouse(spark, "bronze_full")
    pipelines.bronze_full_load(wh, RideSources.load(spark, tables_dir))
    return _bronze_bookings(wh)


def bronze_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each arrival batch's bookings above bronze's mark, batch by batch."""
    src = RideSources.load(spark, tables_dir)
    wh = scratch_warehouse(spark, "bronze_incr")
    for b in _batches(src):
        pipelines.bronze_incremental_load(wh, src.bookings.where(F.col("load_batch") == b), _lookups(src))
    return _bronze_bookings(wh)


def warehouse_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all 18 tables from the sources; returns each table's row count."""
    wh = scratch_warehouse(spark, "full_build")
    return _counts_frame(spark, pipelines.full_build(wh, RideSources.load(spark, tables_dir)))


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of silver and gold over a fresh bronze, then an incremental no-op rerun."""
    wh = scratch_warehouse(spark, "medallion")
    pipelines.bronze_full_load(wh, RideSources.load(spark, tables_dir))
    pipelines.medallion_refresh(wh, full_refresh=True)
    return _counts_frame(spark, pipelines.medallion_refresh(wh, full_refresh=False))


_REPLAY_TABLES = [("bronze", "ride_bookings"), ("silver", "ride_bookings"), ("gold", "fact_ride_booking")]


def warehouse_incremental_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry each arrival batch through all layers; table sizes after each batch."""
    src = RideSources.load(spark, tables_dir)
    wh = scratch_warehouse(spark, "replay")
    rows = []
    for b in range(1, max([b for b in _batches(src) if b is not None], default=0) + 1):
        pipelines.apply_batch(wh, src.bookings.where(F.col("load_batch") == b), _lookups(src))
        for layer, table in _REPLAY_TABLES:
            rows.append((b, f"{layer}.{table}", wh.row_count(layer, table)))
    return spark.createDataFrame(rows, "load_batch int, table_name string, row_count bigint")


_RESTART_TABLES = _REPLAY_TABLES + [("gold", "dim_date"), ("gold", "dim_time"), ("gold", "dim_status")]


def batch_restart_after_stop(spark: SparkSession, tables_dir: str, stopped_batch: int = 13) -> DataFrame:
    """Replay the batches, stopping one after bronze and rerunning it whole."""
    src = RideSources.load(spark, tables_dir)
    wh = scratch_warehouse(spark, "restart")
    for b in _batches(src):
        extract = src.bookings.where(F.col("load_batch") == b)
        if b == stopped_batch:
            pipelines.apply_batch(wh, extract, _lookups(src), stop_after_bronze=True)
        pipelines.apply_batch(wh, extract, _lookups(src))
    return _counts_frame(spark, pipelines.table_counts(wh, _RESTART_TABLES))


def layer_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build, then reset twice; rows left per layer (all zero)."""
    wh = scratch_warehouse(spark, "reset")
    pipelines.full_build(wh, RideSources.load(spark, tables_dir))
    wh.reset()
    wh.reset()
    rows = [(layer, sum(wh.row_count(layer, t) for t, _ in wh.tables(layer))) for layer in wh.layers]
    return spark.createDataFrame(rows, "layer string, rows bigint")


def write_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each arrival batch in order to a table created by the first append."""
    src = RideSources.load(spark, tables_dir)
    wh = scratch_warehouse(spark, "append")
    for b in _batches(src):
        wh.append(src.bookings.where(F.col("load_batch") == b), "bronze", "booking_log")
    return wh.read("bronze", "booking_log")


def time_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bookings partitioned by date, then read only what lies above a mark.

    The mark is the latest timestamp of batches 1-12.  The read filters on
    the timestamp and on ``date >= date(mark)``, so partitions before the
    mark's date are never listed or opened.
    """
    src = RideSources.load(spark, tables_dir)
    wh = scratch_warehouse(spark, "partitioned")
    pipelines.time_partitioned_write(wh, src.bookings, "bronze", "ride_bookings")
    mark = high_watermark(src.bookings.where(F.col("load_batch") <= 12), "event_timestamp")
    above = pipelines.newer_than_mark(wh.read("bronze", "ride_bookings"), mark)
    return above.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


# Expected-result SQL (DuckDB) over the source tables.
_CLEAN_BRONZE = """SELECT "date", {time} AS "time", replace(booking_id, '"', '') AS booking_id, booking_status,
  replace(customer_id, '"', '') AS customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat,
  cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver,
  driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance,
  driver_ratings, customer_rating, payment_method, event_timestamp FROM ride_bookings"""


def _clean_bronze_sql() -> str:
    from starmart.jobs.oracle_sql import normalized_time

    return _CLEAN_BRONZE.format(time=normalized_time('"time"'))


BRONZE_FULL_LOAD_SQL = _clean_bronze_sql()

BRONZE_INCREMENTAL_LOAD_SQL = (
    _clean_bronze_sql()
    + """ r WHERE event_timestamp > coalesce((SELECT max(event_timestamp) FROM ride_bookings e
      WHERE e.load_batch < r.load_batch), TIMESTAMP '1900-01-01 00:00:00')"""
)

WRITE_APPEND_SQL = "SELECT * FROM ride_bookings"

TIME_PARTITIONED_WRITE_SQL = """SELECT "date", count(*) AS rows FROM ride_bookings
WHERE event_timestamp > (SELECT max(event_timestamp) FROM ride_bookings WHERE load_batch <= 12)
GROUP BY "date\""""
