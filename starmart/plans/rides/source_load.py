"""Loading raw booking part files into the typed booking source table.

Each part file is one load and loads whole or not at all, as a transactional
``LOAD DATA`` into a table with NOT NULL, length and primary-key constraints
would.  Files are taken in file-name order; a file is rejected when any of
its lines

* does not have 21 fields or fails a conversion (see
  :func:`starmart.sources.csv.typed_booking_lines`),
* has a NULL in one of the eight required columns,
* exceeds a declared length, or
* repeats a ``booking_id`` of the same file or of an earlier accepted file.

Lines are parsed once and stored.  Whether a file repeats an id of an earlier
file that was itself accepted is settled in rounds of joins (see
:func:`starmart.operators.selection.earliest_disjoint`), so that no list of
files, ids or pairs ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.selection import earliest_disjoint
from starmart.plans.rides.schema import BOOKING_CSV_COLUMNS, LENGTH_LIMITS, REQUIRED_COLUMNS
from starmart.plans.warehouse import Warehouse
from starmart.sources.csv import typed_booking_lines


def typed_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed booking rows of every data line, with ``reject_reason``."""
    return typed_booking_lines(lines, BOOKING_CSV_COLUMNS, keep_text=keep_text)


def file_verdicts(typed: DataFrame, wh: Warehouse) -> DataFrame:
    """One row for each file with data lines: ``file_name``, ``accepted`` and the ``reason`` if it is not."""
    long = F.greatest(*[F.length(F.col(c)) > n for c, n in LENGTH_LIMITS.items()])
    null = F.greatest(*[F.col(c).isNull() for c in REQUIRED_COLUMNS])
    own = typed.groupBy("file_name").agg(
        F.count_if(F.col("reject_reason").isNotNull()).alias("conversion"), F.count_if(null).alias("not_null"), F.count_if(long).alias("max_length")
    )
    ids = typed.where(F.col("booking_id").isNotNull()).groupBy("file_name", "booking_id").count()
    repeats = ids.where("count > 1").select("file_name", F.lit(1).alias("primary_key")).distinct()
    own = own.join(repeats, "file_name", "left")
    faults = [F.when(F.col(c) > 0, c) for c in ("conversion", "not_null", "max_length", "primary_key")]
    own = wh.stored(own.select("file_name", F.nullif(F.concat_ws(",", *faults), F.lit("")).alias("fault")), "files")
    # Only files without a fault of their own can be loaded and so get in the way of later ones.
    candidates = own.where("fault IS NULL").select("file_name")
    members = ids.join(candidates, "file_name").select(F.col("file_name").alias("owner"), F.col("booking_id").alias("member"))
    chosen = earliest_disjoint(members, wh.stored)
    reason = F.coalesce("fault", F.when(~F.col("taken"), "primary_key"))
    judged = own.join(chosen, own.file_name == chosen.owner, "left")
    return judged.select("file_name", reason.isNull().alias("accepted"), reason.alias("reason"))


def load_booking_files(lines: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the accepted files, and the verdict on every file."""
    typed = wh.stored(typed_lines(lines), "lines")
    verdicts = wh.stored(file_verdicts(typed, wh), "verdicts")
    accepted = verdicts.where("accepted").select("file_name")
    return typed.join(accepted, "file_name", "left_semi").select(*typed.columns).drop("reject_reason"), verdicts
