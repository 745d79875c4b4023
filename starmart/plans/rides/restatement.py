"""Monthly revenue kept up to date by what each arrival changes.

Two tables hold the state: the version that each booking stands with, and one
row of totals for each batch and month.  A batch replaces some versions; every
replacement is a change row with the old and the new version, and the totals
take the signed difference.  Bookings that a batch does not touch are never
read again for the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import possible_matches
from starmart.plans.rides import models
from starmart.plans.rides.schema import BRONZE_BOOKING_COLUMNS
from starmart.plans.warehouse import Warehouse

AMOUNT = "decimal(15,1)"


def standing_versions(rows: DataFrame, batch: int) -> DataFrame:
    """The latest version of each booking among ``rows``: ``booking_id``, ``version``, ``month``, ``booking_value``.

    Versions compare by timestamp, batch and then all values in source order;
    null is lowest.  Only these decide, so that equal deliveries always leave
    the same version standing, in whatever order rows are read.
    """
    order = F.struct("event_timestamp", F.lit(batch).alias("load_batch"), *[c for c in BRONZE_BOOKING_COLUMNS if c not in ("booking_id", "event_timestamp")])
    latest = models.bronze_bookings(rows).where("booking_id IS NOT NULL").groupBy("booking_id").agg(F.max(order).alias("version"))
    return latest.select("booking_id", "version", F.trunc("version.date", "month").alias("month"), F.coalesce("version.booking_value", F.lit(0)).cast(AMOUNT).alias("booking_value"))


def apply_changes(wh: Warehouse, rows: DataFrame, batch: int) -> DataFrame:
    """Load one batch into ``gold.standing_bookings``; returns one row for each booking whose version changes.

    Change rows hold the new version with its month and value, and the same
    with ``old_`` in front for the one it replaces (null for a new booking).
    They are stored before any table changes, under the batch's own name, and
    a rerun after a stop reads them from there.
    """
    name = f"changes_{batch}"
    if not wh.exists("gold", name):
        arrived = standing_versions(rows, batch)
        held = wh.read_if_exists("gold", "standing_bookings")
        if held is None:
            joined = arrived.select("*", *[F.lit(None).cast(arrived.schema[c].dataType).alias(f"old_{c}") for c in ("version", "month", "booking_value")])
        else:
            # Only what the batch may replace is shuffled, not all that stands.
            held = possible_matches(held, models.bronze_bookings(rows), ["booking_id"])
            held = held.select("booking_id", *[F.col(c).alias(f"old_{c}") for c in ("version", "month", "booking_value")])
            joined = arrived.join(held, "booking_id", "left").where(F.col("old_version").isNull() | (F.col("version") > F.col("old_version")))
        wh.overwrite(joined, "gold", name)
    changes = wh.read("gold", name)
    wh.upsert(changes.select("booking_id", "version", "booking_value", "month"), "gold", "standing_bookings", ["booking_id"], partition_by="month")
    return changes


def batch_movements(changes: DataFrame, months: DataFrame) -> DataFrame:
    """What a batch adds to each month: ``new_value`` by new bookings, ``corrected_value`` by changed ones.

    ``months`` are those that the batch delivered, whether or not they change.
    """
    known = F.col("old_version").isNotNull()
    arrives = F.struct(F.col("month"), F.when(~known, F.col("booking_value")).alias("new"), F.when(known, F.col("booking_value")).alias("corrected"))
    leaves = F.struct(F.col("old_month").alias("month"), F.lit(None).cast(AMOUNT).alias("new"), F.when(known, -F.col("old_booking_value")).alias("corrected"))
    moves = changes.select(F.explode(F.array(arrives, leaves)).alias("m")).select("m.*").where("month IS NOT NULL")
    moves = moves.unionByName(months.select("month"), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(f"{c}_value") for c in ("new", "corrected")]
    return moves.groupBy("month").agg(*sums)


def load_batch(wh: Warehouse, rows: DataFrame, batch: int) -> None:
    """Bring ``gold.revenue_movements`` up to date with one more batch; batches load in order."""
    done = wh.read_if_exists("gold", "revenue_movements")
    if done is not None and not done.where(F.col("load_batch") == batch).isEmpty():
        return
    months = rows.select(F.trunc("date", "month").alias("month")).where("month IS NOT NULL").distinct()
    moved = batch_movements(apply_changes(wh, rows, batch), months)
    wh.append(moved.select(F.lit(batch).cast("int").alias("load_batch"), "month", "new_value", "corrected_value"), "gold", "revenue_movements")


def monthly_restatements(wh: Warehouse) -> DataFrame:
    """For each batch and each month delivered up to it, how its revenue changed and what it came to.

    Works on the stored movements alone, a row for each batch and month.
    """
    moved = wh.read("gold", "revenue_movements")
    months = moved.groupBy("month").agg(F.min("load_batch").alias("first"))
    batches = moved.select("load_batch").distinct()
    grid = batches.join(months, F.col("load_batch") >= F.col("first")).select("load_batch", "month")
    filled = grid.join(moved, ["load_batch", "month"], "left").na.fill(0, ["new_value", "corrected_value"])
    so_far = Window.partitionBy("month").orderBy("load_batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(F.col("new_value") + F.col("corrected_value")).over(so_far).cast(AMOUNT)
    return filled.select("load_batch", "month", *[F.col(c).cast(AMOUNT).alias(c) for c in ("new_value", "corrected_value")], total.alias("total_value"))
