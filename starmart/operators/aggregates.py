"""Aggregation helpers: exact means, ranked listings and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_as_double(c: Column | str) -> Column:
    """Sum of the non-NULL values over their count, in double precision.

    NULL when there is no value.  Unlike ``avg`` on decimals, which keeps
    only four extra digits of scale, the exact decimal sum is converted once
    and divided.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Prefix ``name``: 1, 2, … in ``order`` (which must break every tie).

    Meant for aggregated listings (one row per group).  A global numbering
    needs one ordered pass, so the listing is brought to one task; keep it to
    results whose size is bounded by a dimension, never raw rows.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).alias(name), *df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best
    ``k`` rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)
