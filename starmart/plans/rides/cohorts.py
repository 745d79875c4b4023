"""How customers stay: bookings of later months by the month of a customer's first one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retention_cohorts(bookings: DataFrame) -> DataFrame:
    """Customers and spending per cohort and month since its first.

    ``bookings`` holds one row per booking with ``customer_id``, ``date`` and
    ``booking_value``; rows without a customer or date are left out.  Every
    customer books in the cohort's first month, so that month's count is its
    size.  Months without bookings have no row.
    """
    month = F.trunc("date", "month").alias("month")
    monthly = bookings.where("customer_id is not null and date is not null").groupBy("customer_id", month).agg(F.sum("booking_value").alias("value"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    groups = (
        monthly.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(15,1)").alias("total_value"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return groups.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("share"), "total_value"
    )
