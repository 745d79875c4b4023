"""Bookings in a stream that wait too long for their next status.

Keyed state holds the bookings that wait and since when.  Each key stands for a
share of all bookings, so that one call follows thousands of them at once.  A
timer in event time wakes it when its first wait is over, also if none of its
bookings occurs again.  State, timers and the stream's progress live in the checkpoint, and
the reports go to a table that takes each micro-batch once, so that a restart
neither loses nor repeats a report.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.functions import clean_id

REPORT_SCHEMA = "booking_id string, waiting_since timestamp_ntz, overdue_at timestamp_ntz"


#: Bookings are dealt by id over so many states.  Checkpoints depend on this number.
SHARES = 256


def _follow(limit_ms: int):
    """The function that Spark calls for each share of the bookings with new rows or an expired timer."""

    def follow(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        passed = state.getCurrentWatermarkMs()
        ids, since = state.get if state.exists else ([], [])
        waiting = pd.DataFrame({"booking_id": pd.Series(ids, dtype=object), "at_ms": np.array(since, np.int64), "waits": True})
        if not state.hasTimedOut:
            rows = pd.concat(frames)[list(waiting.columns)]
            # As in every incremental load, rows not newer than all earlier arrivals don't count.
            rows = rows[rows["at_ms"] > passed]
            passed = max(passed, int(rows["at_ms"].max())) if len(rows) else passed
            # Of equal times one that waits comes first and stands for all.
            times = pd.concat([waiting, rows]).sort_values(["booking_id", "at_ms", "waits"], ascending=[True, True, False])
            times = times.drop_duplicates(["booking_id", "at_ms"])
            booking, at = times["booking_id"].to_numpy(), times["at_ms"].to_numpy()
            followed = np.zeros(len(times), bool)
            followed[:-1] = (booking[1:] == booking[:-1]) & (np.diff(at) <= limit_ms)
            waiting = times[times["waits"].to_numpy(bool) & ~followed]
        over = waiting["at_ms"] + limit_ms <= passed
        late, waiting = waiting[over], waiting[~over]
        if len(waiting):
            state.update((waiting["booking_id"].tolist(), waiting["at_ms"].tolist()))
            state.setTimeoutTimestamp(int(waiting["at_ms"].min()) + limit_ms - 1)
        elif state.exists:
            state.remove()
        if len(late):
            yield pd.DataFrame({"booking_id": late["booking_id"], "waiting_ms": late["at_ms"]})

    return follow


def overdue_bookings(arrivals: DataFrame, status: str = "Incomplete", hours: int = 72) -> DataFrame:
    """A stream of bookings that held ``status`` for ``hours`` without a further row: ``REPORT_SCHEMA``.

    ``arrivals`` is a stream of booking rows whose micro-batches are whole
    arrivals, in order.  Rows without a timestamp or id, and those not newer
    than everything that arrived before, are passed over.  A wait is over once
    any row that counts is ``hours`` newer; rows of one booking with the same
    time count once.
    """
    at = F.col("event_timestamp").cast("string")
    rows = arrivals.where("event_timestamp IS NOT NULL AND booking_id IS NOT NULL").select(
        clean_id("booking_id").alias("booking_id"),
        F.to_timestamp(F.concat(at, F.lit("+00:00"))).alias("at"),
        F.coalesce(F.col("booking_status") == status, F.lit(False)).alias("waits"),
    )
    rows = rows.withColumn("at_ms", F.unix_millis("at")).withWatermark("at", "0 seconds")
    rows = rows.withColumn("share", F.pmod(F.xxhash64("booking_id"), F.lit(SHARES)))
    found = rows.groupBy("share").applyInPandasWithState(
        _follow(hours * 3_600_000), "booking_id string, waiting_ms long", "ids array<string>, since array<long>", "append", GroupStateTimeout.EventTimeTimeout
    )

    def moment(ms):
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(ms / 1000).cast("decimal(18,6)"))

    since = F.col("waiting_ms")
    return found.select("booking_id", moment(since).alias("waiting_since"), moment(since + hours * 3_600_000).alias("overdue_at"))


def start_overdue_reports(arrivals: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write the reports on what has arrived to Parquet files in ``path``, then stop; start again to go on."""
    writer = overdue_bookings(arrivals).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start()
