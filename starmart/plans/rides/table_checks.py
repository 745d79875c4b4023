"""The data checks declared for the warehouse's own tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.quality import quality_report
from starmart.plans.rides.schema import ACCEPTED_STATUSES, LOOKUP_SCHEMAS, LOOKUPS, REQUIRED_COLUMNS
from starmart.plans.warehouse import Warehouse

RULE_SCHEMA = (
    "rule_id int, table_name string, column_name string, check_type string, accepted array<string>, "
    "parent_table string, parent_column string, max_length int"
)
# Derived tables: their natural key, surrogate key and other columns.
DERIVED = {
    "date": ("full_date", "date_key", ["year", "month", "day", "quarter"]),
    "time": ("time", "time_key", ["hour", "minute", "second", "time_of_day"]),
    "status": ("status_name", "status_key", []),
}
# Booking columns that hold the natural key of another table.
LOOKED_UP = {
    "pickup_location": ("locations", "location"),
    "drop_location": ("locations", "location"),
    "vehicle_type": ("vehicles", "vehicle_type"),
    "payment_method": ("payments", "payment_method"),
}
OBSERVED = {"date": ("date", "full_date"), "time": ("time", "time"), "booking_status": ("status", "status_name")}
# Fact keys and the dimension columns they refer to.
FACT_KEYS = {
    "date_key": ("dim_date", "date_key"),
    "time_key": ("dim_time", "time_key"),
    "status_key": ("dim_status", "status_key"),
    "pickup_key": ("dim_location", "location_key"),
    "drop_key": ("dim_location", "location_key"),
    "vehicle_key": ("dim_vehicle", "vehicle_key"),
    "payment_key": ("dim_payment", "payment_key"),
}


def table_rules() -> list[tuple]:
    """Every check as ``(table, column, check_type, accepted, parent table, parent column)``."""
    rules: list[tuple] = []

    def add(table: str, column: str, *kinds: str) -> None:
        rules.extend((table, column, kind, ACCEPTED_STATUSES if kind == "accepted_values" else None, None, None) for kind in kinds)

    def refer(layer: str, table: str, parents: dict[str, tuple[str, str]]) -> None:
        rules.extend((f"{layer}.{table}", c, "relationships", None, f"{layer}.{parent}", field) for c, (parent, field) in parents.items())

    for layer in ("bronze", "silver"):
        bookings = f"{layer}.ride_bookings"
        for column in REQUIRED_COLUMNS:
            add(bookings, column, "not_null")
        add(bookings, "booking_id", "unique")
        add(bookings, "date", "date_format")
        add(bookings, "time", "time_format")
        refer(layer, "ride_bookings", LOOKED_UP if layer == "bronze" else LOOKED_UP | OBSERVED)
    add("bronze.ride_bookings", "booking_status", "accepted_values")
    add("silver.ride_bookings", "booking_key", "not_null", "unique")
    add("gold.fact_ride_booking", "booking_key", "not_null", "unique")
    for key in FACT_KEYS:
        if key != "payment_key":  # a ride that did not take place has no payment
            add("gold.fact_ride_booking", key, "not_null")
    refer("gold", "fact_ride_booking", FACT_KEYS)

    for name, (natural, key, others) in DERIVED.items():
        for table in (f"silver.{name}", f"gold.dim_{name}"):
            for column in (natural, key):
                add(table, column, "not_null", "unique")
            for column in others:
                add(table, column, "not_null")
            extra = {"date": "date_format", "time": "time_format", "status": "accepted_values"}[name]
            add(table, natural, extra)
    for name, (_source, natural, key, dim) in LOOKUPS.items():
        for table in (f"bronze.{name}", f"silver.{name}", f"gold.{dim}"):
            for field in LOOKUP_SCHEMAS[name].names:
                add(table, field, "not_null")
            add(table, natural, "unique")
            if not table.startswith("bronze"):
                add(table, key, "not_null", "unique")
    return rules


def warehouse_quality_report(wh: Warehouse) -> DataFrame:
    """Failures of each declared check on the stored tables of all three layers."""
    rules = table_rules()
    declared = wh.spark.createDataFrame([(i, *rule, None) for i, rule in enumerate(rules)], RULE_SCHEMA)
    tables = {name: wh.read(*name.split(".")) for name in {rule[0] for rule in rules}}
    return quality_report(tables, declared).drop("rule_id")
