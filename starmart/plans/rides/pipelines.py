"""Loading and refreshing the ride-booking warehouse, layer by layer.

Bronze receives cleaned copies of the sources: a full load replaces it, an
incremental load appends only bookings strictly newer than bronze's own
high-water mark.  Silver and gold are then brought up to date either by
full rebuilds or incrementally, each table from its own mark or key set:

* silver bookings and the gold fact upsert the versions above their mark;
* silver date, time and status append values they have not seen, and so do
  the gold date and time dimensions; the gold status dimension merges keys
  ``NOT IN`` its current keys;
* the silver lookups are views and the gold lookup dimensions are rebuilt.

Each write is one Spark job whose files are committed per task, and every
mark is read from the target just before the write, so rerunning a batch
after a stop part way through adds nothing twice: bronze finds nothing above
its mark and the later layers catch up from bronze.

Bronze bookings are written sorted by ``event_timestamp`` within each file,
so Parquet row-group statistics let the mark filter skip old data.  Because
``event_timestamp`` is the booking's date at its time of day, the filter also
carries ``date >= date(mark)``; a bronze laid out by
:func:`time_partitioned_write` (partitioned by date) prunes whole partitions
with it.  A bronze that is loaded incrementally is partitioned by month.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clean_id
from starmart.operators.incremental import (
    above_mark,
    high_watermark,
    new_keys,
    not_in_anti_join,
    ntz,
)
from starmart.operators.joins import possible_matches
from starmart.operators.quality import constraint_violations
from starmart.plans.rides import models
from starmart.plans.rides.schema import BRONZE_BOOKING_COLUMNS, LENGTH_LIMITS, LOOKUP_SCHEMAS, LOOKUPS, REQUIRED_COLUMNS
from starmart.plans.rides.star import RideSources
from starmart.plans.warehouse import Change, Warehouse

BRONZE_TABLES = ["ride_bookings", "locations", "payments", "vehicles"]

# Silver bookings and the fact are laid out by booking month, so an upsert
# rewrites only the months a batch touches.  Month keeps the partition count
# small; a much larger warehouse passes BY_DAY instead.
PARTITION = "booking_month"
BY_DAY = "booking_date"

# Bronze keeps the arrival batch where the source has one: it decides between
# versions of a booking with the same timestamp.
ARRIVAL = "load_batch"


def run_together(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure.

    Small tables (lookups, derived dimensions) each need only a few tasks,
    so submitting them together keeps the cluster busy instead of paying
    each job's start-up in turn.
    """
    if len(tasks) < 2:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def with_partition(df: DataFrame, partition: str = PARTITION) -> DataFrame:
    """Add the partition column, the booking's month or day."""
    return df.withColumn(partition, F.trunc("date", "month") if partition == PARTITION else F.col("date"))


def by_partition(df: DataFrame, column: str = PARTITION) -> DataFrame:
    """Rows brought together by partition before a write: few files for a small one, several tasks for a large one."""
    return df.hint("rebalance", column)


SILVER_TABLES = ["ride_bookings", "date", "time", "status", "locations", "payments", "vehicles"]
GOLD_TABLES = ["dim_date", "dim_time", "dim_status", "dim_location", "dim_payment", "dim_vehicle", "fact_ride_booking"]


def _lookup_frames(src: RideSources) -> dict[str, DataFrame]:
    return {"locations": src.locations, "payments": src.payments, "vehicles": src.vehicles}


def time_partitioned_write(wh: Warehouse, df: DataFrame, layer: str, table: str, date_col: str = "date") -> int:
    """Lay a booking table out by date, one directory per day.

    Rows are brought together by date before the write so that each day's
    partition gets few files, a very large day several, and sorted by timestamp inside them.  Reads
    with a date bound (see :func:`newer_than_mark`) skip earlier days
    without listing their files.
    """
    laid_out = by_partition(df, date_col).sortWithinPartitions(date_col, "event_timestamp")
    return wh.overwrite(laid_out, layer, table, partition_by=[date_col])


def newer_than_mark(df: DataFrame, mark: str) -> DataFrame:
    """Bookings strictly above the mark, with the partition-pruning date bound."""
    day = F.to_date(ntz(mark))
    newer = above_mark(df, "event_timestamp", mark).where(F.col("date") >= day)
    return newer.where(F.col(PARTITION) >= F.trunc(day, "month")) if PARTITION in df.columns else newer


# -------------------------------------------------------------------- bronze
def bronze_rows(source: DataFrame) -> DataFrame:
    """Cleaned bookings, sorted by timestamp within each file to be written."""
    keep = (ARRIVAL,) if ARRIVAL in source.columns else ()
    return models.bronze_bookings(source, keep).sortWithinPartitions("event_timestamp")


def bronze_full_load(wh: Warehouse, src: RideSources) -> dict[str, int]:
    """Replace bronze with cleaned copies of the four sources; rows written per table."""
    counts = {"bronze.ride_bookings": wh.overwrite(bronze_rows(src.bookings), "bronze", "ride_bookings")}
    for name, df in _lookup_frames(src).items():
        counts[f"bronze.{name}"] = wh.overwrite(df, "bronze", name)
    return counts


def bronze_incremental_load(wh: Warehouse, extract: DataFrame, lookups: dict[str, DataFrame]) -> dict[str, int]:
    """Append the extract's bookings above bronze's mark and reload non-empty lookups.

    Late rows, rows tied with the mark and rows without a timestamp never
    pass.  Returns rows appended or reloaded per table.
    """
    target = wh.read_if_exists("bronze", "ride_bookings")
    mark = high_watermark(target, "event_timestamp")
    delta = bronze_rows(above_mark(extract, "event_timestamp", mark))
    # By month, so that Spark deals out only the new files to the tasks that refresh silver.
    delta = with_partition(delta)
    if target is None:
        appended = wh.overwrite(delta, "bronze", "ride_bookings", [PARTITION])
    elif delta.isEmpty():
        appended = 0
    else:
        appended = wh.append(delta, "bronze", "ride_bookings")
    counts = {"bronze.ride_bookings": appended}
    names = list(lookups)
    reloaded = run_together([lambda n=n: wh.truncate_reload(lookups[n], "bronze", n) for n in names])
    counts.update({f"bronze.{n}": r for n, r in zip(names, reloaded)})
    return counts


class ConstraintViolation(ValueError):
    """A load breaks a key, NOT NULL or length rule of the booking source."""


def append_valid_loads(wh: Warehouse, loads: DataFrame, layer: str, table: str, strict: bool = False) -> DataFrame:
    """Append the loads (by ``load_batch``) that keep all constraints; returns the violations of the others.

    A load is taken whole or not at all.  With ``strict``, any violation
    raises :class:`ConstraintViolation` and the target stays unchanged.
    """
    found = constraint_violations(loads, "load_batch", clean_id("booking_id"), REQUIRED_COLUMNS, LENGTH_LIMITS)
    wh.overwrite(found, layer, f"{table}_violations")
    violations = wh.read(layer, f"{table}_violations")
    if strict and (first := violations.orderBy("load_batch", "constraint_type", "column_name").head(5)):
        named = ", ".join(f"{v.constraint_type} {v.column_name} ({v.violations} in load {v.load_batch})" for v in first)
        raise ConstraintViolation(f"{layer}.{table} is unchanged: {named}")
    bad = violations.select(F.col("load_batch").alias("bad_load")).distinct()
    valid = loads.join(bad, F.col("load_batch").eqNullSafe(F.col("bad_load")), "left_anti")
    if not valid.isEmpty():
        wh.append(valid, layer, table)
    return violations


def guarded_load(wh: Warehouse, arrivals: DataFrame, layer: str, table: str) -> DataFrame:
    """Load the arriving bookings that keep all constraints into a table keyed by clean id; returns every row's ``outcome``.

    Unlike :func:`append_valid_loads` this refuses single rows.  A row with a
    NULL or an overlong text is refused for that; of the others, the first to
    arrive under an id that the table lacks is loaded, and the rest are
    refused as ``primary_key``.  Refused rows go to ``<table>_quarantine``
    with their outcome.
    """
    null = reduce(or_, [F.col(c).isNull() for c in REQUIRED_COLUMNS])
    long = reduce(or_, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in LENGTH_LIMITS.items()])
    judged = arrivals.withColumns(
        {
            "clean_id": clean_id("booking_id"),
            "row_no": F.monotonically_increasing_id(),
            "refused": F.when(null, "not_null").when(long, "max_length"),
        }
    )
    # Stored, so that every reader sees the same row numbers.
    wh.overwrite(judged, layer, f"{table}_arrivals")
    judged = wh.read(layer, f"{table}_arrivals")
    first = judged.where("refused is null").groupBy("clean_id").agg(F.min(F.struct(ARRIVAL, "row_no"))["row_no"].alias("row_no"))
    first = new_keys(first, wh.read_if_exists(layer, table), ["clean_id"])
    chosen = first.select("row_no", F.lit("loaded").alias("chosen"))
    outcome = F.coalesce("refused", "chosen", F.lit("primary_key")).alias("outcome")
    wh.overwrite(judged.join(chosen, "row_no", "left").select(*arrivals.columns, "clean_id", outcome), layer, f"{table}_outcomes")
    outcomes = wh.read(layer, f"{table}_outcomes")
    wh.append(outcomes.where("outcome != 'loaded'"), layer, f"{table}_quarantine")
    wh.append(outcomes.where("outcome = 'loaded'").drop("outcome"), layer, table)
    return outcomes


# -------------------------------------------------------------------- silver
def publish_silver_lookups(wh: Warehouse) -> None:
    """(Re)create the three silver lookup views over their bronze tables."""
    for name, (_src, natural_key, key_col, _dim) in LOOKUPS.items():
        cols = [f.name for f in LOOKUP_SCHEMAS[name].fields]
        wh.create_view("silver", name, models.silver_lookup_sql(wh.qualified("bronze", name), cols, natural_key, key_col))


def silver_rows(
    bronze: DataFrame, partition: str = PARTITION, ties: Sequence[str] = BRONZE_BOOKING_COLUMNS, together: bool = False
) -> DataFrame:
    """Current bookings with their partition; among tied versions the greatest values of ``ties`` win.

    ``bronze`` is a stored table, or a part of one: it is read several times, so
    that only bookings with several versions are shuffled.  With ``together``,
    rows are brought together by partition, before they get their long keys.
    """
    batch = ARRIVAL if ARRIVAL in bronze.columns else None
    current = with_partition(models.current_bookings(bronze, batch, ties, stored=True), partition)
    return models.keyed_bookings(by_partition(current, partition) if together else current, (partition,))


def mark_of(wh: Warehouse, layer: str, table: str, partition: str) -> str | None:
    """The latest timestamp of a bookings table, or None if it holds no rows.

    Partitions follow the booking's date, so that the newest one has it; the
    others are read only where all rows in that one lack a timestamp.
    """
    newest = wh.newest(layer, table, partition)
    if newest is not None and (mark := newest.agg(F.max("event_timestamp").cast("string")).first()[0]):
        return mark
    existing = wh.read_filled(layer, table)
    return None if existing is None else high_watermark(existing, "event_timestamp")


def refresh_silver_bookings(
    wh: Warehouse, full_refresh: bool = False, partition: str = PARTITION, ties: Sequence[str] = BRONZE_BOOKING_COLUMNS
) -> Change:
    """Bring silver bookings up to date from bronze."""
    bronze = wh.read("bronze", "ride_bookings")
    mark = None if full_refresh else mark_of(wh, "silver", "ride_bookings", partition)
    if mark is None:
        return wh.rebuild(silver_rows(bronze, partition, ties, together=True), "silver", "ride_bookings", partition)
    # What is newer than the mark lies in few months, but in many days.
    delta = silver_rows(newer_than_mark(bronze, mark), partition, ties, together=partition != PARTITION)
    return wh.upsert(delta, "silver", "ride_bookings", ["booking_id"], partition_by=partition)


def refresh_silver(wh: Warehouse, full_refresh: bool = False) -> None:
    """Bring the seven silver models up to date from bronze."""
    bronze = wh.read("bronze", "ride_bookings")
    refresh_silver_bookings(wh, full_refresh)

    # Derived tables scan one column of all of bronze and keep unseen values.
    derived = {
        "date": (models.silver_date(bronze), ["full_date"]),
        "time": (models.silver_time(bronze), ["time"]),
        "status": (models.silver_status(bronze), ["status_name"]),
    }
    def refresh_derived(name: str, df: DataFrame, keys: list[str]) -> None:
        if full_refresh or not wh.exists("silver", name):
            wh.overwrite(df, "silver", name)
        else:
            wh.append_new_keys(df, "silver", name, keys)

    run_together([lambda n=n, d=d, k=k: refresh_derived(n, d, k) for n, (d, k) in derived.items()])
    publish_silver_lookups(wh)


# ---------------------------------------------------------------------- gold
def refresh_gold(wh: Warehouse, full_refresh: bool = False) -> None:
    """Bring the seven gold models up to date from silver."""
    appended = {
        "dim_date": (models.dim_date(wh.read("silver", "date")), ["date_key"]),
        "dim_time": (models.dim_time(wh.read("silver", "time")), ["time_key"]),
    }
    def refresh_appended(name: str, df: DataFrame, keys: list[str]) -> None:
        if full_refresh or not wh.exists("gold", name):
            wh.overwrite(df, "gold", name)
        else:
            wh.sync_schema("gold", name, df.schema)
            wh.append_new_keys(df, "gold", name, keys)

    def refresh_status() -> None:
        statuses = models.dim_status(wh.read("silver", "status"))
        current = None if full_refresh else wh.read_if_exists("gold", "dim_status")
        if current is None:
            wh.overwrite(statuses, "gold", "dim_status")
        else:
            wh.sync_schema("gold", "dim_status", statuses.schema)
            wh.append_new_keys(statuses, "gold", "dim_status", ["status_key"], anti_join=not_in_anti_join)

    def rebuild_lookup(name: str, key_col: str, dim: str) -> None:
        wh.overwrite(models.key_first(wh.read("silver", name), key_col), "gold", dim)

    # The six dimensions are independent tables: refresh them together.
    run_together(
        [lambda n=n, d=d, k=k: refresh_appended(n, d, k) for n, (d, k) in appended.items()]
        + [refresh_status]
        + [lambda n=n, kc=kc, dm=dm: rebuild_lookup(n, kc, dm) for n, (_s, _nk, kc, dm) in LOOKUPS.items()]
    )

    refresh_fact(wh, full_refresh)


def fact_model(silver: DataFrame, lookups: list[DataFrame], partition: str = PARTITION) -> DataFrame:
    """The fact of silver bookings, carrying its partition."""
    return models.fact_ride_booking(silver, *lookups, carry=(partition,))


def silver_lookups(wh: Warehouse) -> list[DataFrame]:
    """The lookups that the fact takes its keys from."""
    return [wh.read("silver", n) for n in ("locations", "payments", "vehicles")]


def refresh_fact(
    wh: Warehouse,
    full_refresh: bool = False,
    partition: str = PARTITION,
    model: Callable[[DataFrame, list[DataFrame], str], DataFrame] = fact_model,
) -> Change:
    """Bring the fact up to date from silver.

    If ``model`` has other columns than the stored fact, the fact follows it
    first, without backfill.
    """
    silver, lookups = wh.read("silver", "ride_bookings"), silver_lookups(wh)
    mark = None if full_refresh else mark_of(wh, "gold", "fact_ride_booking", partition)
    if mark is None:
        # Silver's files are laid out by partition already.
        return wh.rebuild(model(silver, lookups, partition), "gold", "fact_ride_booking", partition)
    first = F.trunc(F.to_date(ntz(mark)), "month") if partition == PARTITION else F.to_date(ntz(mark))
    delta = model(above_mark(silver, "event_timestamp", mark).where(F.col(partition) >= first), lookups, partition)
    wh.sync_schema("gold", "fact_ride_booking", delta.schema)
    return wh.upsert(delta, "gold", "fact_ride_booking", ["booking_key"], partition_by=partition)


def medallion_refresh(wh: Warehouse, full_refresh: bool = False) -> dict[str, int]:
    """Silver, then gold; returns the row count of each of the 14 tables."""
    wh.create_layers()
    refresh_silver(wh, full_refresh)
    refresh_gold(wh, full_refresh)
    return table_counts(wh, [("silver", t) for t in SILVER_TABLES] + [("gold", t) for t in GOLD_TABLES])


def table_counts(wh: Warehouse, tables: list[tuple[str, str]]) -> dict[str, int]:
    """``layer.table -> rows`` for the given tables (0 when missing)."""
    return {f"{layer}.{t}": wh.row_count(layer, t) for layer, t in tables}


def full_build(wh: Warehouse, src: RideSources) -> dict[str, int]:
    """Bronze full load, then full silver and gold builds; counts of all 18 tables."""
    wh.create_layers()
    bronze_full_load(wh, src)
    counts = table_counts(wh, [("bronze", t) for t in BRONZE_TABLES])
    counts.update(medallion_refresh(wh, full_refresh=True))
    return counts


def apply_batch(wh: Warehouse, extract: DataFrame, lookups: dict[str, DataFrame], stop_after_bronze: bool = False) -> None:
    """One arrival batch through bronze, silver and gold.

    All three layers run even when the bronze delta is empty, so a batch
    rerun after a stop lets silver and gold catch up.
    """
    wh.create_layers()
    bronze_incremental_load(wh, extract, lookups)
    if stop_after_bronze:
        return
    refresh_silver(wh)
    refresh_gold(wh)


# -------------------------------------------------------------------- repair
def backfill_late_bookings(wh: Warehouse, delivered: DataFrame) -> DataFrame:
    """Bring in bookings that the marks dropped; returns one row for each booking that changed.

    A booking is added if silver lacks it and replaced if ``delivered`` holds a
    later version.  Only these are written, together with dates, times and
    statuses not seen before; a second run finds nothing.
    """
    keep = (ARRIVAL,) if ARRIVAL in delivered.columns else ()
    bronze = models.bronze_bookings(delivered.where(F.col("booking_id").isNotNull()), keep)
    held = wh.read("silver", "ride_bookings").select("booking_id", F.col("event_timestamp").alias("held_timestamp"), F.lit(True).alias("held"))
    # Ids and timestamps tell which bookings change; only these are looked up whole.
    newest = bronze.groupBy("booking_id").agg(F.max("event_timestamp").alias("newest"))
    changed = newest.join(held, "booking_id", "left").where(
        F.col("held").isNull()
        | (F.col("newest") > F.col("held_timestamp"))
        | (F.col("newest").isNotNull() & F.col("held_timestamp").isNull())
    )
    changed = wh.stored(changed.drop("newest"), "changed-bookings")
    latest = silver_rows(wh.stored(possible_matches(bronze, changed, ["booking_id"]), "changed-versions"))
    # Stored before silver changes, since it is defined by what silver lacks.
    wh.overwrite(latest.join(changed, "booking_id"), "silver", "late_bookings")
    late = wh.read("silver", "late_bookings")
    rows = late.drop("held", "held_timestamp")
    wh.upsert(fact_model(rows, silver_lookups(wh)), "gold", "fact_ride_booking", ["booking_key"], partition_by=PARTITION)
    late_bronze = rows.select("date", "time", "booking_status")
    for name, seen, key, dim in (
        ("date", models.silver_date(late_bronze), "date_key", models.dim_date),
        ("time", models.silver_time(late_bronze), "time_key", models.dim_time),
        ("status", models.silver_status(late_bronze), "status_key", models.dim_status),
    ):
        wh.append_new_keys(seen, "silver", name, [key])
        wh.append_new_keys(dim(seen), "gold", f"dim_{name}", [key])
    # Silver comes last: until then it tells a rerun after a stop what is missing everywhere else.
    wh.upsert(rows, "silver", "ride_bookings", ["booking_id"], partition_by=PARTITION)
    return late.select(
        "booking_key",
        F.when(F.col("held"), "replaced").otherwise("added").alias("change"),
        F.col("held_timestamp").alias("old_event_timestamp"),
        F.col("event_timestamp").alias("new_event_timestamp"),
    )
