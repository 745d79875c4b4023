"""Choosing, in order, sets that have no member in common."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_disjoint(members: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Which sets a pass in ascending order would take, if it skips those that share a member with one taken.

    ``members`` has a row for each ``owner`` (the set) and ``member``; repeats
    are fine and nulls are no members.  Returns ``owner`` and ``taken`` for
    every owner that shares a member with another; all other sets are taken.

    Every round takes the undecided sets that come first for all of their
    members and skips those that share a member with them.  The earliest
    undecided set is always decided, and sets far apart are decided together.
    Only one number a round reaches the caller: how many are undecided.
    ``store`` writes a table and reads it back.
    """
    members = members.where("member IS NOT NULL").select("owner", "member").distinct()
    several = members.groupBy("member").agg(F.min("owner").alias("low"), F.max("owner").alias("high")).where("low != high")
    undecided = store(members.join(several.select("member"), "member"), "shared")
    decided = None
    while True:
        first = undecided.groupBy("member").agg(F.min("owner").alias("first"))
        ranked = store(undecided.join(first, "member"), "ranked")
        taken = ranked.groupBy("owner").agg(F.every(F.col("owner") == F.col("first")).alias("taken")).where("taken")
        taken = store(taken, "taken")
        beaten = ranked.where("owner != first").join(taken.select(F.col("owner").alias("first")), "first", "left_semi")
        skipped = beaten.select("owner", F.lit(False).alias("taken")).distinct()
        verdicts = store(taken.unionByName(skipped), "verdicts")
        decided = verdicts if decided is None else decided.unionByName(verdicts)
        undecided = store(undecided.join(verdicts, "owner", "left_anti"), "undecided")
        if undecided.isEmpty():
            return decided
