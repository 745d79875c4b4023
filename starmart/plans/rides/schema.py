"""Declared schemas and constants of the ride-booking warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Source columns of a booking, in file order (the CSV binds them by position).
BOOKING_FIELDS: list[tuple[str, T.DataType]] = [
    ("date", T.DateType()),
    ("time", T.StringType()),
    ("booking_id", T.StringType()),
    ("booking_status", T.StringType()),
    ("customer_id", T.StringType()),
    ("vehicle_type", T.StringType()),
    ("pickup_location", T.StringType()),
    ("drop_location", T.StringType()),
    ("avg_vtat", T.DecimalType(3, 1)),
    ("avg_ctat", T.DecimalType(3, 1)),
    ("cancelled_rides_by_customer", T.BooleanType()),
    ("reason_for_cancelling_by_customer", T.StringType()),
    ("cancelled_rides_by_driver", T.BooleanType()),
    ("driver_cancellation_reason", T.StringType()),
    ("incomplete_rides", T.BooleanType()),
    ("incomplete_rides_reason", T.StringType()),
    ("booking_value", T.DecimalType(5, 1)),
    ("ride_distance", T.DecimalType(4, 2)),
    ("driver_ratings", T.DecimalType(2, 1)),
    ("customer_rating", T.DecimalType(2, 1)),
    ("payment_method", T.StringType()),
]
BOOKING_CSV_COLUMNS = [name for name, _ in BOOKING_FIELDS]
# Bronze keeps the 21 source columns plus the generated event timestamp.
BRONZE_BOOKING_COLUMNS = BOOKING_CSV_COLUMNS + ["event_timestamp"]

BOOKING_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in BOOKING_FIELDS]
    + [T.StructField("event_timestamp", T.TimestampNTZType(), True)]
)
# The source extract also records the arrival batch of each row version.
BOOKING_SOURCE_SCHEMA = T.StructType(
    BOOKING_SCHEMA.fields + [T.StructField("load_batch", T.IntegerType(), True)]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
    ]
)
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)
VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("capacity", T.IntegerType(), True),
        T.StructField("segment", T.StringType(), True),
    ]
)

# Silver names of the renamed booking columns.
SILVER_RENAMES = {
    "cancelled_rides_by_customer": "cust_cancel",
    "reason_for_cancelling_by_customer": "cust_cancel_reason",
    "cancelled_rides_by_driver": "driver_cancel",
    "driver_cancellation_reason": "driver_cancel_reason",
    "incomplete_rides": "incomplete_ride",
    "incomplete_rides_reason": "incomplete_ride_reason",
    "driver_ratings": "driver_rating",
}
SILVER_BOOKING_COLUMNS = [SILVER_RENAMES.get(c, c) for c in BRONZE_BOOKING_COLUMNS]

# The five booking statuses the source system accepts.
ACCEPTED_STATUSES = [
    "Cancelled by Customer",
    "Cancelled by Driver",
    "Completed",
    "Incomplete",
    "No Driver Found",
]

# Columns that the source table declares NOT NULL.
REQUIRED_COLUMNS = [
    "date",
    "time",
    "booking_id",
    "booking_status",
    "customer_id",
    "vehicle_type",
    "pickup_location",
    "drop_location",
]

# VARCHAR lengths declared by the source table, in characters.
LENGTH_LIMITS = {
    "booking_id": 20,
    "booking_status": 25,
    "customer_id": 20,
    "vehicle_type": 50,
    "pickup_location": 30,
    "drop_location": 30,
    "reason_for_cancelling_by_customer": 50,
    "driver_cancellation_reason": 50,
    "incomplete_rides_reason": 50,
    "payment_method": 15,
}

# Gold fact columns, in order.
FACT_COLUMNS = [
    "booking_key",
    "date_key",
    "time_key",
    "pickup_key",
    "drop_key",
    "vehicle_key",
    "payment_key",
    "status_key",
    "cust_cancel",
    "cust_cancel_reason",
    "driver_cancel",
    "driver_cancel_reason",
    "avg_vtat",
    "avg_ctat",
    "booking_value",
    "ride_distance",
    "driver_rating",
    "customer_rating",
    "event_timestamp",
]

# Source table names inside a tables folder, and bronze/silver/gold names.
SOURCE_TABLES = {
    "bookings": "ride_bookings",
    "locations": "location_zones",
    "payments": "payment_methods",
    "vehicles": "vehicle_types",
}
LOOKUPS = {
    # bronze/silver name: (source table, natural key, surrogate key, gold dimension)
    "locations": ("location_zones", "location", "location_key", "dim_location"),
    "payments": ("payment_methods", "payment_method", "payment_key", "dim_payment"),
    "vehicles": ("vehicle_types", "vehicle_type", "vehicle_key", "dim_vehicle"),
}
LOOKUP_SCHEMAS = {
    "locations": LOCATION_SCHEMA,
    "payments": PAYMENT_SCHEMA,
    "vehicles": VEHICLE_SCHEMA,
}

# Floor of the high-water mark when a target holds nothing yet.
FLOOR_MARK = "1900-01-01 00:00:00"
