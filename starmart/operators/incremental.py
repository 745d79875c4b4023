"""Incremental-maintenance operators: marks, mark filters, upserts, anti joins.

A high-water mark is the latest timestamp a target already holds.  It is
resolved to a literal *before* the delta is defined: a delta defined lazily by
the target's own maximum would turn empty as soon as the target is written.
Marks travel as ``timestamp_ntz`` text, so no session time zone can shift
them, and a literal comparison lets Spark push the filter into the Parquet or
JDBC scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.joins import possible_matches

# Mark used when the target is missing or holds no timestamp yet.
FLOOR_MARK = "1900-01-01 00:00:00"


def ntz(value: str) -> Column:
    """Zone-less timestamp literal from its text."""
    return F.lit(value).cast(T.TimestampNTZType())


def high_watermark(df: DataFrame | None, ts_col: str, floor: str = FLOOR_MARK) -> str:
    """Latest non-NULL ``ts_col`` of ``df`` as text, or ``floor`` when none.

    ``None`` stands for a missing target.  Only one value reaches the driver:
    the aggregate is computed by Spark (partial maxima per task, then one
    final maximum).
    """
    if df is None:
        return floor
    value = df.agg(F.max(F.col(ts_col)).cast("string").alias("m")).first()["m"]
    return floor if value is None else value


def above_mark(df: DataFrame, ts_col: str, mark: str) -> DataFrame:
    """Rows strictly newer than the mark; ties, older rows and NULLs drop out."""
    return df.where(F.col(ts_col) > ntz(mark))


def batch_marks(
    df: DataFrame,
    batch_col: str,
    ts_col: str,
    *,
    inclusive: bool = False,
    floor: str = FLOOR_MARK,
) -> DataFrame:
    """Mark of every arrival batch: the latest timestamp of earlier batches.

    Returns ``(batch_col, mark)`` with one row per batch present.  With
    ``inclusive`` the batch's own rows count too (the mark *after* loading
    it).  Batches are few (one per load), so the running maximum is taken
    over the small per-batch aggregate, never over the rows themselves.
    """
    per_batch = df.groupBy(batch_col).agg(F.max(ts_col).alias("_batch_max"))
    end = Window.currentRow if inclusive else -1
    running = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, end)
    return per_batch.select(
        batch_col,
        F.coalesce(F.max("_batch_max").over(running), ntz(floor)).alias("mark"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``.

    Planned as a window ``row_number() = 1``; Spark adds a partial
    ``WindowGroupLimit`` before the shuffle, so each map task already keeps
    only its best row per key and a key with many versions cannot flood one
    reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_per_rarely_repeated_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The same as :func:`latest_per_key`, for a large ``df`` in which most keys have one row.

    Keys are counted first, so that whole rows are shuffled and sorted only
    where a key may have several.  ``df`` is read three times.
    """
    repeated = df.groupBy(*keys).count().where("count > 1")
    several = possible_matches(df, repeated, keys)
    return latest_per_key(several, keys, order).unionByName(possible_matches(df, repeated, keys, matching=False))


def merge_upsert(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``delta`` and insert the rest.

    Nothing is deleted.  With no target (first run) the result is the delta.
    A NULL key never matches, as in SQL ``MERGE``.
    """
    if target is None:
        return delta
    keys = list(keys)
    kept = target.join(delta.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(delta.select(*target.columns))


def new_keys(source: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (``LEFT JOIN … IS NULL``)."""
    if target is None:
        return source
    keys = list(keys)
    return source.join(target.select(*keys), on=keys, how="left_anti")


def not_in_anti_join(source: DataFrame, target: DataFrame | None, source_col: str, target_col: str | None = None) -> DataFrame:
    """SQL ``source_col NOT IN (SELECT target_col FROM target)``.

    Null-aware: one NULL among the target values empties the result, and a
    NULL source value survives only against an empty target.  The two
    decisions that depend on the whole target come from one aggregate over
    it (a scalar reaches the driver); the anti join itself is an ordinary
    equi-join that Spark can broadcast or shuffle.
    """
    target_col = target_col or source_col
    if target is None:
        return source
    t = target.select(F.col(target_col).alias("_nv"))
    probe = t.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_nv").isNull()).alias("nulls")).first()
    if probe["rows"] == 0:
        return source
    if probe["nulls"] > 0:
        return source.limit(0)
    return source.where(F.col(source_col).isNotNull()).join(
        t, F.col(source_col) == F.col("_nv"), "left_anti"
    )


def schemas_differ(current: T.StructType, model: T.StructType) -> bool:
    """True when column names, order or types differ."""
    return [(f.name, f.dataType) for f in current.fields] != [
        (f.name, f.dataType) for f in model.fields
    ]


def schema_sync(current: DataFrame, model: T.StructType) -> DataFrame:
    """Project ``current`` onto the model's schema without backfill.

    Columns the model lacks are dropped, new model columns are NULL, and
    existing ones are cast to the model's type.
    """
    have = set(current.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in model.fields
    ]
    return current.select(*cols)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name of several frames."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
