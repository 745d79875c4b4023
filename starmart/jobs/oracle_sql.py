"""Shared fragments of the expected-result SQL that tests run in DuckDB.

The jobs' expected-result SQL is written over the source tables registered as
views under their own names.  These fragments restate, in plain SQL, the
rules the Spark code implements with DataFrame expressions.
"""

# Zero-padded HH:mm:ss of a one-or-two-digit h:m:s text, NULL otherwise.
NORMALIZED_TIME = """(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
      AND TRY_CAST(split_part({c}, ':', 1) AS INT) <= 23
      AND TRY_CAST(split_part({c}, ':', 2) AS INT) <= 59
      AND TRY_CAST(split_part({c}, ':', 3) AS INT) <= 59
 THEN lpad(split_part({c}, ':', 1), 2, '0') || ':' || lpad(split_part({c}, ':', 2), 2, '0')
      || ':' || lpad(split_part({c}, ':', 3), 2, '0') END)"""


def normalized_time(column: str) -> str:
    return NORMALIZED_TIME.format(c=column)


# Current version per clean booking id: latest event_timestamp (NULL lowest),
# then highest load_batch; rows still tied may be any one of them.
FACTS_CTE = f"""
cleaned AS (
  SELECT "date", {normalized_time('"time"')} AS "time", replace(booking_id, '"', '') AS booking_id,
         booking_status, replace(customer_id, '"', '') AS customer_id, vehicle_type, pickup_location,
         drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer,
         cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason,
         booking_value, ride_distance, driver_ratings, customer_rating, payment_method, event_timestamp,
         load_batch
  FROM ride_bookings
),
facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY booking_id
      ORDER BY event_timestamp DESC NULLS LAST, load_batch DESC NULLS LAST) AS rn
    FROM cleaned) WHERE rn = 1
)"""
