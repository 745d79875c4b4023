"""What the bookings looked like over time: status periods, and revenue as of each arrival batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def status_periods(bronze: DataFrame) -> DataFrame:
    """From when to when each booking had which status.

    ``bronze`` holds every version with its ``load_batch``.  Versions without
    a timestamp have no place in time and are left out; of several at one
    moment the latest delivery counts.  The last period of a booking is open.
    """
    moments = (
        bronze.where(F.col("event_timestamp").isNotNull())
        .groupBy("booking_id", "event_timestamp")
        .agg(F.max(F.struct("load_batch", "booking_status"))["booking_status"].alias("booking_status"))
    )
    own = Window.partitionBy("booking_id").orderBy("event_timestamp")
    begins = (F.row_number().over(own) == 1) | ~F.col("booking_status").eqNullSafe(F.lag("booking_status").over(own))
    numbered = moments.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(own))
    periods = numbered.groupBy("booking_id", "period").agg(
        F.min("event_timestamp").alias("valid_from"),
        F.min("booking_status").alias("booking_status"),
        F.count(F.lit(1)).alias("versions"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("booking_id").orderBy("period"))
    return periods.select("booking_id", "valid_from", valid_to.alias("valid_to"), "booking_status", "versions")


def revenue_as_delivered(bronze: DataFrame, locations: DataFrame, batches: Sequence[int]) -> DataFrame:
    """Revenue per pickup city over all bookings delivered up to each batch.

    The same as a full build after every batch, in one pass: a booking adds
    its value to a city in the batch that brings its new version, and takes
    away that of the version before.
    """
    version = F.struct("event_timestamp", "load_batch", "booking_value", "pickup_location")
    delivered = bronze.groupBy("booking_id", "load_batch").agg(F.max(version).alias("version"))
    own = Window.partitionBy("booking_id").orderBy("load_batch")
    held = delivered.withColumn("new", F.max("version").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    moves = held.withColumn("old", F.lag("new").over(own)).select(
        "load_batch",
        F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))).alias("m"),
    )
    moves = moves.where("m.v is not null").select("load_batch", "m.sign", "m.v.booking_value", F.col("m.v.pickup_location").alias("location"))
    changes = (
        moves.join(locations.select("location", "city"), "location")
        .groupBy("load_batch", "city")
        .agg(
            F.sum("sign").alias("bookings"),
            F.sum(F.when(F.col("booking_value").isNotNull(), F.col("sign"))).alias("valued"),
            F.sum(F.when(F.col("sign") > 0, F.col("booking_value")).otherwise(-F.col("booking_value"))).alias("revenue"),
        )
    )
    later = F.explode(F.filter(F.array(*[F.lit(b) for b in batches]), lambda b: b >= F.col("load_batch")))
    totals = changes.withColumn("load_batch", later).groupBy("load_batch", "city").agg(
        F.sum("bookings").alias("bookings"), F.sum("valued").alias("valued"), F.sum("revenue").alias("revenue")
    )
    return totals.where("bookings > 0").select("load_batch", "city", F.when(F.col("valued") > 0, F.col("revenue")).cast("decimal(15,1)").alias("full_revenue"))
