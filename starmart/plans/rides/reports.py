"""The seven analytical questions over the gold star schema.

Each report joins the fact to one dimension on its surrogate key (a fact
without a match drops out), aggregates with partial (map-side) aggregation
and, where the answer is a listing, orders it with every tie broken.
Spark broadcasts dimensions that are small in bytes, so a hot key in the
fact - a city with a large share of the bookings, say - does not concentrate
in one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.aggregates import mean_as_double, top_k
from starmart.operators.joins import star_inner_join


def payment_method_count(dim_payment: DataFrame) -> DataFrame:
    """Number of payment methods (dimension rows, not payments made)."""
    return dim_payment.agg(F.count(F.lit(1)).alias("num_payments"))


def top_vehicle_types(fact: DataFrame, dim_vehicle: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vehicle types with the most bookings, of any status."""
    joined = star_inner_join(
        fact.select("vehicle_key"), dim_vehicle.select("vehicle_key", "vehicle_type"), "vehicle_key", "vehicle_key"
    )
    counts = joined.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("num_rides"))
    return top_k(counts, [F.col("num_rides").desc(), F.col("vehicle_type").asc()], k)


def revenue_by_city(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Booking value summed by pickup city, largest first (NULL totals first)."""
    joined = star_inner_join(
        fact.select("pickup_key", "booking_value"),
        dim_location.select("location_key", "city"),
        "pickup_key",
        "location_key",
    )
    sums = joined.groupBy("city").agg(F.sum("booking_value").alias("total_revenue"))
    return sums.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("city").asc())


def bookings_by_status(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Bookings per status (unordered)."""
    joined = star_inner_join(
        fact.select("status_key"), dim_status.select("status_key", "status_name"), "status_key", "status_key"
    )
    return joined.groupBy("status_name").agg(F.count(F.lit(1)).alias("num_bookings"))


def driver_rating_by_quarter(fact: DataFrame, dim_date: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Calendar quarters whose mean driver rating is strictly above ``threshold``."""
    joined = star_inner_join(
        fact.select("date_key", "driver_rating"),
        dim_date.select("date_key", "year", "quarter"),
        "date_key",
        "date_key",
    )
    means = joined.groupBy("year", "quarter").agg(mean_as_double("driver_rating").alias("avg_driver_rating"))
    return means.where(F.col("avg_driver_rating") > F.lit(threshold))


def value_by_payment_method(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Booking value per payment method, largest first; unmatched bookings drop out."""
    joined = star_inner_join(
        fact.select("payment_key", "booking_value"),
        dim_payment.select("payment_key", "payment_method"),
        "payment_key",
        "payment_key",
    )
    sums = joined.groupBy("payment_method").agg(F.sum("booking_value").alias("total_value"))
    return sums.orderBy(F.col("total_value").desc_nulls_first(), F.col("payment_method").asc())


def distance_by_time_of_day(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Mean ride distance per part of the day, largest first (NULL first)."""
    joined = star_inner_join(
        fact.select("time_key", "ride_distance"),
        dim_time.select("time_key", "time_of_day"),
        "time_key",
        "time_key",
    )
    means = joined.groupBy("time_of_day").agg(mean_as_double("ride_distance").alias("avg_distance"))
    return means.orderBy(F.col("avg_distance").desc_nulls_first(), F.col("time_of_day").asc())


def adhoc_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL text over named DataFrames, with named parameters.

    ``tables`` maps the names the text uses in braces (``{fact}``) to
    DataFrames, and ``args`` binds ``:name`` parameter markers, so values
    never need to be spliced into the text.  The statement is planned with
    the rest of the query, so filters and column pruning reach the scans.
    """
    return spark.sql(sql, args=dict(args or {}), **dict(tables))
