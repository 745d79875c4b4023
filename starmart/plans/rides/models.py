"""The ride-booking models: pure functions from DataFrames to DataFrames.

Bronze cleans the source, silver keeps one current version per booking and
derives the date, time and status tables, and gold holds the star schema.
I/O (which table is read or written, and how) lives in
:mod:`starmart.plans.rides.pipelines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    clean_id,
    date_parts,
    normalize_time,
    surrogate_key,
    time_of_day,
    time_parts,
)
from starmart.operators.incremental import latest_per_key, latest_per_rarely_repeated_key
from starmart.operators.joins import lookup_left_join
from starmart.plans.rides.schema import (
    BRONZE_BOOKING_COLUMNS,
    FACT_COLUMNS,
    SILVER_BOOKING_COLUMNS,
    SILVER_RENAMES,
)


# ------------------------------------------------------------------ bronze
def bronze_bookings(source: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean a booking extract for bronze.

    ``booking_id`` and ``customer_id`` lose every double quote and ``time``
    becomes zero-padded ``HH:mm:ss`` (NULL when not a time of day); the rest,
    ``event_timestamp`` included, is kept as it is.  ``keep`` names extra
    source columns to carry along (such as the arrival batch).
    """
    cleaned = {
        "booking_id": clean_id("booking_id"),
        "customer_id": clean_id("customer_id"),
        "time": normalize_time("time"),
    }
    return source.select(
        *[cleaned.get(c, F.col(c)).alias(c) for c in BRONZE_BOOKING_COLUMNS],
        *[F.col(c) for c in keep],
    )


# ------------------------------------------------------------------ silver
def version_order(batch_col: str | None = None, ties: Sequence[str] = ()) -> list[Column]:
    """Order in which booking versions compete: latest first.

    Latest ``event_timestamp`` (NULL lowest), then the highest arrival batch
    when known.  Rows still tied are copies in practice, and any one of them
    is kept whole; not ordering by the other columns lets Spark read only
    the columns a query needs.  ``ties`` names columns whose greatest values
    win among them, so that repeated runs keep the same row.
    """
    order = [F.col("event_timestamp").desc_nulls_last()]
    if batch_col:
        order.append(F.col(batch_col).desc_nulls_last())
    return order + [F.col(c).desc_nulls_last() for c in ties]


def current_bookings(
    bronze: DataFrame, batch_col: str | None = None, ties: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """One row per clean booking id: its current version (bronze columns).

    Bookings that are ``stored``, and so cheap to read again, are shuffled only
    where they may have several versions.
    """
    latest = latest_per_rarely_repeated_key if stored else latest_per_key
    return latest(bronze, ["booking_id"], version_order(batch_col, ties)).select(*BRONZE_BOOKING_COLUMNS)


def silver_ride_bookings(bronze: DataFrame, batch_col: str | None = None, ties: Sequence[str] = ()) -> DataFrame:
    """Silver bookings: current versions, silver column names and ``booking_key``."""
    return keyed_bookings(current_bookings(bronze, batch_col, ties))


def keyed_bookings(current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Current bookings under their silver names, with ``booking_key`` and the columns in ``carry``."""
    return current.select(
        *[F.col(c).alias(SILVER_RENAMES.get(c, c)) for c in BRONZE_BOOKING_COLUMNS],
        surrogate_key("booking_id").alias("booking_key"),
        *carry,
    )


def silver_date(bronze: DataFrame) -> DataFrame:
    """One row per observed booking date, with calendar parts and ``date_key``."""
    dates = bronze.select(F.col("date").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    parts = date_parts("full_date")
    return dates.select(
        "full_date",
        *[v.alias(k) for k, v in parts.items()],
        surrogate_key("full_date").alias("date_key"),
    )


def silver_time(bronze: DataFrame) -> DataFrame:
    """One row per observed second of the day, with parts, day part and ``time_key``.

    The input's ``time`` must already be normalized (bronze is).
    """
    times = bronze.select("time").where(F.col("time").isNotNull()).distinct()
    parts = time_parts("time")
    return times.select(
        "time",
        *[v.alias(k) for k, v in parts.items()],
        time_of_day(parts["hour"]).alias("time_of_day"),
        surrogate_key("time").alias("time_key"),
    )


def silver_status(bronze: DataFrame) -> DataFrame:
    """One row per observed status text (exact), with ``status_key``."""
    statuses = bronze.select(F.col("booking_status").alias("status_name")).where(
        F.col("status_name").isNotNull()
    ).distinct()
    return statuses.select("status_name", surrogate_key("status_name").alias("status_key"))


def silver_lookup(lookup: DataFrame, natural_key: str, key_col: str) -> DataFrame:
    """A lookup with its hash key appended."""
    return lookup.select(*lookup.columns, surrogate_key(natural_key).alias(key_col))


def silver_lookup_sql(source_table: str, columns: list[str], natural_key: str, key_col: str) -> str:
    """SELECT text of a silver lookup view over its bronze table."""
    cols = ", ".join(f"`{c}`" for c in columns)
    return f"SELECT {cols}, sha2(CAST(`{natural_key}` AS STRING), 256) AS `{key_col}` FROM {source_table}"


# -------------------------------------------------------------------- gold
def dim_date(silver: DataFrame) -> DataFrame:
    return silver.select("date_key", "full_date", "year", "month", "day", "quarter")


def dim_time(silver: DataFrame) -> DataFrame:
    return silver.select("time_key", "time", "hour", "minute", "second", "time_of_day")


def dim_status(silver: DataFrame) -> DataFrame:
    return silver.select("status_key", "status_name")


def key_first(silver_lookup_df: DataFrame, key_col: str) -> DataFrame:
    """A lookup dimension with its key moved to the front."""
    return silver_lookup_df.select(key_col, *[c for c in silver_lookup_df.columns if c != key_col])


# Lookup-backed fact keys: (fact column, lookup name, lookup column, lookup key).
FACT_LOOKUPS = {
    "pickup_key": ("pickup_location", "locations", "location", "location_key"),
    "drop_key": ("drop_location", "locations", "location", "location_key"),
    "vehicle_key": ("vehicle_type", "vehicles", "vehicle_type", "vehicle_key"),
    "payment_key": ("payment_method", "payments", "payment_method", "payment_key"),
}


def fact_ride_booking(
    silver_bookings: DataFrame,
    locations: DataFrame,
    payments: DataFrame,
    vehicles: DataFrame,
    columns: list[str] | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The booking fact at booking grain.

    The date, time and status keys are hashes of the booking's own values:
    the derived dimensions are built from every booking, so the lookup the
    hash would replace always finds its row.  Location (twice, for pickup
    and drop), vehicle and payment keys come from left joins
    with the silver lookups and stay NULL when the value has no
    exact match; the fact row is kept either way.

    ``columns`` chooses the output (and with it the lookups performed): keys
    and silver columns; by default the 19 fact columns are built.  ``carry`` names
    silver columns passed through unchanged (such as a partition column).
    """
    columns = columns or FACT_COLUMNS
    lookups = {"locations": locations, "payments": payments, "vehicles": vehicles}
    wanted = [k for k in FACT_LOOKUPS if k in columns]
    f = silver_bookings.select(
        "booking_key",
        surrogate_key("date").alias("date_key"),
        surrogate_key("time").alias("time_key"),
        surrogate_key("booking_status").alias("status_key"),
        *sorted({FACT_LOOKUPS[k][0] for k in wanted}),
        *[c for c in columns if c not in FACT_COLUMNS[:8]],
        *carry,
    )
    for key in wanted:
        fact_col, name, dim_col, dim_key = FACT_LOOKUPS[key]
        f = lookup_left_join(f, lookups[name], fact_col, dim_col, dim_key, key)
    return f.select(*columns, *carry)


def silver_columns() -> list[str]:
    return SILVER_BOOKING_COLUMNS + ["booking_key"]
