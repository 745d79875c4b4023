"""Booking locations that the lookup lacks, with the rows they most likely mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.spelling import closest_spellings


def orphan_locations(bookings: DataFrame, locations: DataFrame) -> DataFrame:
    """Each unknown pickup or drop location with its suggestions and the number of bookings that hold it.

    An orphan without a suggestion keeps one row with nulls; a booking with
    the same orphan at both ends counts once.
    """
    ends = F.explode(F.array_distinct(F.array("pickup_location", "drop_location"))).alias("text")
    held = bookings.select(ends).where("text is not null").groupBy("text").agg(F.count(F.lit(1)).alias("bookings"))
    known = locations.select(F.col("location").alias("text"))
    # Few texts are left of all bookings; cached, since finding suggestions reads them several times.
    orphans = held.join(known, "text", "left_anti").persist()
    return orphans.join(closest_spellings(orphans.select("text"), known), "text", "left").select(
        F.col("text").alias("orphan"), "suggestion", "distance", "bookings"
    )
