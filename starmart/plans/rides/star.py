"""The ride-booking star schema as lazy DataFrames over the source tables.

A full build expressed without writes: the gold tables are plans that
Catalyst optimises together with whatever reads them, so a report over the
fact reads only the source columns it needs.  The pipelines in
:mod:`starmart.plans.rides.pipelines` write the same models layer by layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.rides import models
from starmart.plans.rides.schema import (
    BOOKING_SOURCE_SCHEMA,
    FACT_COLUMNS,
    LOCATION_SCHEMA,
    PAYMENT_SCHEMA,
    VEHICLE_SCHEMA,
)
from starmart.sources.tables import read_source


@dataclass
class RideSources:
    """The four source tables: bookings extract and three lookups."""

    bookings: DataFrame
    locations: DataFrame
    payments: DataFrame
    vehicles: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "RideSources":
        """Read the sources from ``tables_dir`` with their declared schemas."""
        return cls(
            bookings=read_source(spark, tables_dir, "ride_bookings", BOOKING_SOURCE_SCHEMA),
            locations=read_source(spark, tables_dir, "location_zones", LOCATION_SCHEMA),
            payments=read_source(spark, tables_dir, "payment_methods", PAYMENT_SCHEMA),
            vehicles=read_source(spark, tables_dir, "vehicle_types", VEHICLE_SCHEMA),
        )


class Star:
    """Silver and gold tables of one full build, each built when first used."""

    def __init__(self, src: RideSources):
        self.src = src

    @cached_property
    def bronze(self) -> DataFrame:
        return models.bronze_bookings(self.src.bookings, keep=("load_batch",))

    @cached_property
    def silver_bookings(self) -> DataFrame:
        # Versions compete by latest event_timestamp, then highest arrival batch.
        return models.silver_ride_bookings(self.bronze, batch_col="load_batch")

    @cached_property
    def silver_locations(self) -> DataFrame:
        return models.silver_lookup(self.src.locations, "location", "location_key")

    @cached_property
    def silver_payments(self) -> DataFrame:
        return models.silver_lookup(self.src.payments, "payment_method", "payment_key")

    @cached_property
    def silver_vehicles(self) -> DataFrame:
        return models.silver_lookup(self.src.vehicles, "vehicle_type", "vehicle_key")

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_columns(FACT_COLUMNS)

    def fact_columns(self, columns: list[str]) -> DataFrame:
        """The fact restricted to ``columns``, doing only the lookups they need."""
        return models.fact_ride_booking(
            self.silver_bookings, self.silver_locations, self.silver_payments, self.silver_vehicles, columns
        )

    @cached_property
    def dim_location(self) -> DataFrame:
        return models.key_first(self.silver_locations, "location_key")

    @cached_property
    def dim_payment(self) -> DataFrame:
        return models.key_first(self.silver_payments, "payment_key")

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return models.key_first(self.silver_vehicles, "vehicle_key")

    @cached_property
    def dim_date(self) -> DataFrame:
        return models.dim_date(models.silver_date(self.bronze))

    @cached_property
    def dim_time(self) -> DataFrame:
        return models.dim_time(models.silver_time(self.bronze))

    @cached_property
    def dim_status(self) -> DataFrame:
        return models.dim_status(models.silver_status(self.bronze))


def full_build(src: RideSources) -> Star:
    """Every silver and gold model of a full build over the sources, lazily."""
    return Star(src)
