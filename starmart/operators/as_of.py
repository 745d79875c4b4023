"""Versions of a lookup over time, and the version valid at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_versions(deliveries: DataFrame, key: str, values: Sequence[str], at: str) -> DataFrame:
    """When each state of a lookup row began and ended: ``key``, ``values``, ``valid_from``, ``valid_to``.

    ``deliveries`` holds whole copies of the lookup, each with its time ``at``.
    A version begins with the delivery that adds a key or changes its values,
    and ends with the next one that changes or lacks it; the last one stays
    open (null).  A delivery that comes twice adds no version.
    """
    # One row for each delivery, however large the lookup.
    order = Window.orderBy(at)
    times = deliveries.select(at).distinct().select(at, F.lead(at).over(order).alias("next_at"), F.row_number().over(order).alias("no"))
    states = deliveries.groupBy(key, at).agg(F.max(F.struct(*values)).alias("state")).join(times, at)
    own = Window.partitionBy(key).orderBy("no")
    same = (F.lag("no").over(own) == F.col("no") - 1) & F.lag("state").over(own).eqNullSafe(F.col("state"))
    runs = states.withColumn("begins", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("begins").over(own))
    versions = runs.groupBy(key, "version").agg(
        F.min(at).alias("valid_from"), F.max(F.struct("no", "next_at"))["next_at"].alias("valid_to"), F.first("state").alias("state")
    )
    return versions.select(key, "state.*", "valid_from", "valid_to")


def join_as_of(rows: DataFrame, versions: DataFrame, row_key: str, key: str, at: str, values: Sequence[str], period: str = "month") -> DataFrame:
    """``rows`` with ``values`` and ``valid_from`` of the version of their key that is valid at their time.

    Rows and versions of a key are merged in time order, and each row takes
    the version that began last; no row is paired with several versions.  A
    key is merged period by period, so that one with very many rows spreads
    over tasks, and a version takes part in every period it reaches into.
    Rows with no key, time or valid version keep nulls; repeated rows stay.
    """
    span = rows.agg(F.min(at).cast("string").alias("low"), F.max(at).cast("string").alias("high")).first()
    low, high = (F.lit(v).cast("timestamp_ntz") for v in span)

    def periods(moment: Column) -> Column:
        return F.date_trunc(period, moment).cast("timestamp_ntz")

    reached = F.sequence(periods(F.greatest("valid_from", low)), periods(F.least(F.coalesce("valid_to", high), high)), F.expr(f"INTERVAL 1 {period}"))
    within = (F.col("valid_from") <= high) & (F.coalesce("valid_to", high) >= low)
    state = F.struct(*values, "valid_from", "valid_to")
    begins = versions.where(within).select(F.col(key).alias("of"), F.explode(reached).alias("period"), F.col("valid_from").alias("moment"), state.alias("version"))
    asked = rows.select(F.struct("*").alias("row"), F.col(row_key).alias("of"), periods(F.col(at)).alias("period"), F.col(at).alias("moment"))

    known = F.col("of").isNotNull() & F.col("moment").isNotNull()
    merged = asked.where(known).unionByName(begins, allowMissingColumns=True)
    # At one moment a version comes before the rows that it is valid for.
    order = Window.partitionBy("of", "period").orderBy("moment", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("version", F.last("version", ignorenulls=True).over(order)).where("row IS NOT NULL")
    found = found.unionByName(asked.where(~known), allowMissingColumns=True)
    valid = F.col("version.valid_to").isNull() | (F.col("moment") < F.col("version.valid_to"))
    return found.select("row.*", *[F.when(valid, F.col("version")[c]).alias(c) for c in (*values, "valid_from")])
