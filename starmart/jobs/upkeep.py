"""Jobs that keep a warehouse right as bookings arrive, are corrected, come late or change their columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import scratch_warehouse
from starmart.plans.rides import history, models, pipelines, reports, restatement, table_checks
from starmart.plans.rides.schema import FACT_COLUMNS, LENGTH_LIMITS, REQUIRED_COLUMNS
from starmart.plans.rides.star import RideSources, Star
from starmart.plans.warehouse import Change, Warehouse


def _arrivals(wh: Warehouse, src: RideSources) -> Iterator[int | None]:
    """Load the lookups, then append each arrival batch to bronze and yield its number."""
    for name, df in (("locations", src.locations), ("payments", src.payments), ("vehicles", src.vehicles)):
        wh.overwrite(df, "bronze", name)
    pipelines.publish_silver_lookups(wh)
    for row in src.bookings.select("load_batch").distinct().orderBy("load_batch").collect():
        batch = row["load_batch"]
        pipelines.bronze_incremental_load(wh, src.bookings.where(F.col("load_batch").eqNullSafe(F.lit(batch))), {})
        yield batch


def booking_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each booking held a status."""
    return history.status_periods(Star(RideSources.load(spark, tables_dir)).bronze)


def guarded_source_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bookings into the keyed source table; rows loaded and refused per arrival batch."""
    wh = scratch_warehouse(spark, "guarded")
    outcomes = pipelines.guarded_load(wh, RideSources.load(spark, tables_dir).bookings, "bronze", "booking_source")
    return outcomes.groupBy("load_batch", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def warehouse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, then count the failures of every check declared for its tables."""
    wh = scratch_warehouse(spark, "checked")
    pipelines.full_build(wh, RideSources.load(spark, tables_dir))
    return table_checks.warehouse_quality_report(wh)


def warehouse_partitioned_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry each batch into tables laid out by day; what every upsert held and rewrote."""
    wh = scratch_warehouse(spark, "by_day")
    rows, held = [], dict.fromkeys(("ride_bookings", "fact_ride_booking"), 0)
    steps: dict[tuple[str, str], Callable[..., Change]] = {
        ("silver", "ride_bookings"): pipelines.refresh_silver_bookings,
        ("gold", "fact_ride_booking"): pipelines.refresh_fact,
    }
    for batch in _arrivals(wh, RideSources.load(spark, tables_dir)):
        for (layer, table), refresh in steps.items():
            days, added = refresh(wh, partition=pipelines.BY_DAY)
            held[table] += added
            files = wh.file_count(layer, table, pipelines.BY_DAY, days) if days else 0
            rows.append((batch, f"{layer}.{table}", held[table], len(days), files))
    return spark.createDataFrame(
        rows, "load_batch int, table_name string, row_count bigint, partitions_rewritten bigint, files_rewritten bigint"
    )


def revenue_by_city_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per city from gold as maintained batch by batch, beside that of all bookings delivered so far.

    They part where a booking came too late to pass the mark.
    """
    src = RideSources.load(spark, tables_dir)
    wh = scratch_warehouse(spark, "revenue")
    batches = []
    for batch in _arrivals(wh, src):
        pipelines.refresh_silver_bookings(wh, ties=("booking_value", "pickup_location"))
        pipelines.refresh_fact(wh)
        revenue = reports.revenue_by_city(wh.read("gold", "fact_ride_booking"), wh.read("silver", "locations"))
        wh.append(revenue.select(F.lit(batch).cast("int").alias("load_batch"), "city", "total_revenue"), "gold", "revenue_log")
        batches.append(batch)
    full = history.revenue_as_delivered(Star(src).bronze, src.locations, batches)
    both = wh.read("gold", "revenue_log").join(full, ["load_batch", "city"], "full")
    return both.withColumn("agrees", F.col("total_revenue").eqNullSafe(F.col("full_revenue")))


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each arrival batch changed the revenue of every month, by new bookings and by corrections."""
    bookings = RideSources.load(spark, tables_dir).bookings
    wh = scratch_warehouse(spark, "restated")
    for (batch,) in bookings.select("load_batch").distinct().orderBy("load_batch").collect():
        restatement.load_batch(wh, bookings.where(F.col("load_batch") == batch), batch)
    return restatement.monthly_restatements(wh)


def late_booking_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all batches by their marks, then bring in what the marks dropped; the bookings that changed."""
    src = RideSources.load(spark, tables_dir)
    wh = scratch_warehouse(spark, "backfill")
    for _ in _arrivals(wh, src):
        pipelines.refresh_silver_bookings(wh)
    pipelines.refresh_silver(wh)
    pipelines.refresh_gold(wh)
    return pipelines.backfill_late_bookings(wh, src.bookings)


def _fact_with_incomplete_rides(silver: DataFrame, lookups: list[DataFrame], partition: str) -> DataFrame:
    """The fact with reasons for incomplete rides, wider booking values and no ``avg_ctat``."""
    columns = [c for c in FACT_COLUMNS if c != "avg_ctat"] + ["incomplete_ride", "incomplete_ride_reason"]
    fact = models.fact_ride_booking(silver, *lookups, columns=columns, carry=(partition,))
    return fact.withColumn("booking_value", F.col("booking_value").cast("decimal(10,2)"))


def gold_schema_change_load(spark: SparkSession, tables_dir: str, last_before: int = 12) -> DataFrame:
    """Load the fact batch by batch while its model changes after batch ``last_before``; returns the stored fact."""
    wh = scratch_warehouse(spark, "new_columns")
    for batch in _arrivals(wh, RideSources.load(spark, tables_dir)):
        pipelines.refresh_silver_bookings(wh)
        changed = batch is not None and batch > last_before
        pipelines.refresh_fact(wh, model=_fact_with_incomplete_rides if changed else pipelines.fact_model)
    pipelines.refresh_fact(wh, model=_fact_with_incomplete_rides)
    return wh.read("gold", "fact_ride_booking").drop(pipelines.PARTITION)


# Expected-result SQL (DuckDB) over the source tables.
BOOKING_STATUS_HISTORY_SQL = """WITH moments AS (
  SELECT replace(booking_id, '"', '') AS booking_id, event_timestamp, booking_status FROM ride_bookings
  WHERE event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY replace(booking_id, '"', ''), event_timestamp
    ORDER BY load_batch DESC NULLS LAST, booking_status DESC NULLS LAST) = 1),
marked AS (
  SELECT *, CAST(row_number() OVER w = 1 OR booking_status IS DISTINCT FROM lag(booking_status) OVER w AS INT) AS begins
  FROM moments WINDOW w AS (PARTITION BY booking_id ORDER BY event_timestamp)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY booking_id ORDER BY event_timestamp) AS period FROM marked)
SELECT booking_id, min(event_timestamp) AS valid_from,
  lead(min(event_timestamp)) OVER (PARTITION BY booking_id ORDER BY period) AS valid_to,
  any_value(booking_status) AS booking_status, count(*) AS versions FROM numbered GROUP BY booking_id, period"""

GUARDED_SOURCE_LOAD_SQL = f"""WITH judged AS (SELECT load_batch, replace(booking_id, '"', '') AS id, CASE
    WHEN {" OR ".join(f'"{c}" IS NULL' for c in REQUIRED_COLUMNS)} THEN 'not_null'
    WHEN {" OR ".join(f'coalesce(length("{c}") > {n}, false)' for c, n in LENGTH_LIMITS.items())} THEN 'max_length' END AS refused
  FROM ride_bookings),
outcomes AS (SELECT load_batch, coalesce(refused, CASE WHEN row_number() OVER (PARTITION BY refused, id ORDER BY load_batch) = 1
    THEN 'loaded' ELSE 'primary_key' END) AS outcome FROM judged)
SELECT load_batch, outcome, count(*) AS rows FROM outcomes GROUP BY ALL"""

# Rows newer than everything that earlier batches brought.
_PASSING = """passing AS (SELECT r.*, replace(booking_id, '"', '') AS id FROM ride_bookings r WHERE event_timestamp >
  coalesce((SELECT max(event_timestamp) FROM ride_bookings e WHERE e.load_batch < r.load_batch), TIMESTAMP '1900-01-01'))"""

WAREHOUSE_PARTITIONED_UPSERT_SQL = f"""WITH {_PASSING},
written AS (SELECT id, load_batch, "date" FROM passing
  QUALIFY row_number() OVER (PARTITION BY id, load_batch ORDER BY event_timestamp DESC, "date" DESC) = 1),
touched AS (SELECT load_batch, "date" AS day FROM written UNION
  SELECT load_batch, lag("date") OVER (PARTITION BY id ORDER BY load_batch) FROM written),
batches AS (SELECT DISTINCT load_batch FROM ride_bookings)
SELECT load_batch, table_name, (SELECT count(DISTINCT id) FROM written w WHERE w.load_batch <= b.load_batch) AS row_count,
  (SELECT count(DISTINCT day) FROM touched t WHERE t.load_batch = b.load_batch) AS partitions_rewritten
FROM batches b, (VALUES ('silver.ride_bookings'), ('gold.fact_ride_booking')) t(table_name)"""

_REVENUE = """SELECT b.load_batch, z.city, sum(booking_value) AS revenue FROM (
    SELECT b.load_batch, r.booking_value, r.pickup_location FROM batches b JOIN {rows} r ON r.load_batch <= b.load_batch
    QUALIFY row_number() OVER (PARTITION BY b.load_batch, r.id ORDER BY r.event_timestamp DESC NULLS LAST,
      r.load_batch DESC, r.booking_value DESC NULLS LAST, r.pickup_location DESC NULLS LAST) = 1) b
  JOIN location_zones z ON z.location = b.pickup_location GROUP BY ALL"""
REVENUE_BY_CITY_INCREMENTAL_SQL = f"""WITH {_PASSING},
delivered AS (SELECT *, replace(booking_id, '"', '') AS id FROM ride_bookings),
batches AS (SELECT DISTINCT load_batch FROM ride_bookings),
loaded AS ({_REVENUE.format(rows="passing")}), complete AS ({_REVENUE.format(rows="delivered")})
SELECT load_batch, city, CAST(l.revenue AS DECIMAL(15, 1)) AS total_revenue, CAST(c.revenue AS DECIMAL(15, 1)) AS full_revenue,
  l.revenue IS NOT DISTINCT FROM c.revenue AS agrees FROM loaded l FULL JOIN complete c USING (load_batch, city)"""

LATE_BOOKING_BACKFILL_SQL = f"""WITH {_PASSING},
held AS (SELECT id, max(event_timestamp) AS old FROM passing GROUP BY id),
latest AS (SELECT replace(booking_id, '"', '') AS id, max(event_timestamp) AS new FROM ride_bookings GROUP BY 1)
SELECT sha256(id) AS booking_key, CASE WHEN old IS NULL THEN 'added' ELSE 'replaced' END AS change,
  old AS old_event_timestamp, new AS new_event_timestamp FROM latest LEFT JOIN held USING (id)
WHERE id IS NOT NULL AND (old IS NULL OR new > old)"""

REVENUE_RESTATEMENT_SQL = f"""WITH delivered AS (SELECT *, replace(booking_id, '"', '') AS id, replace(customer_id, '"', '') AS customer,
    CAST(date_trunc('month', "date") AS DATE) AS month FROM ride_bookings),
batches AS (SELECT DISTINCT load_batch AS b FROM ride_bookings),
standing AS (SELECT b, id, month, coalesce(booking_value, 0) AS v, min(load_batch) OVER (PARTITION BY b, id) AS first
  FROM batches JOIN delivered ON load_batch <= b QUALIFY row_number() OVER (PARTITION BY b, id ORDER BY event_timestamp DESC NULLS LAST,
    load_batch DESC, {", ".join(f'{c} DESC NULLS LAST' for c in ['"date"', "lpad(time, 8, '0')", "booking_status", "customer", "vehicle_type", "pickup_location",
    "drop_location", "avg_vtat", "avg_ctat", "cancelled_rides_by_customer", "reason_for_cancelling_by_customer", "cancelled_rides_by_driver",
    "driver_cancellation_reason", "incomplete_rides", "incomplete_rides_reason", "booking_value"])}) = 1),
totals AS (SELECT b, month, sum(v) AS total, coalesce(sum(v) FILTER (first = b), 0) AS new FROM standing GROUP BY ALL),
grid AS (SELECT DISTINCT b, month FROM batches JOIN delivered ON load_batch <= b)
SELECT b AS load_batch, month, CAST(coalesce(new, 0) AS DECIMAL(15, 1)) AS new_value,
  CAST(coalesce(total, 0) - coalesce(new, 0) - lag(coalesce(total, 0), 1, 0) OVER (PARTITION BY month ORDER BY b) AS DECIMAL(15, 1)) AS corrected_value,
  CAST(coalesce(total, 0) AS DECIMAL(15, 1)) AS total_value FROM grid LEFT JOIN totals USING (b, month)"""
