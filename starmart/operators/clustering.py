"""One stored copy of a table that filters on either of two columns read in part.

Rows are ordered along a Z-shaped curve through the grid of both columns, and
each file takes a stretch of it: a narrow range of both.  An index says which
files hold which values, so that a filter opens only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The grid has 2**5 cells on each side.
CELL_BITS = 5


def _cells(df: DataFrame, column: str, cell: str) -> DataFrame:
    """For each value of a column its cell: the values in order, cut into stretches of about equally many rows.

    The window sees one row for each distinct value, never the rows themselves.
    """
    counts = df.groupBy(F.col(column).alias(f"{cell}_value")).agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.orderBy(f"{cell}_value").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(Window.partitionBy())
    middle = (up_to - F.col("n") / 2) / total
    return counts.select(f"{cell}_value", F.floor(middle * 2**CELL_BITS).cast("int").alias(cell))


def _interleaved(x: str, y: str) -> Column:
    """The place of a cell on the curve: the bits of both numbers in turn."""
    place = F.lit(0)
    for bit in range(CELL_BITS):
        for shift, side in ((2 * bit + 1, x), (2 * bit, y)):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(side, bit).bitwiseAND(1), shift))
    return place


def along_curve(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``df`` cut into ``files`` partitions, each a narrow range of both columns.

    A combination of values that is too large for one partition is cut by its
    other columns.
    """
    placed = df
    for column, cell in ((first, "_cell_x"), (second, "_cell_y")):
        cells = _cells(df, column, cell)
        placed = placed.join(cells, F.col(column).eqNullSafe(F.col(f"{cell}_value")), "left")
    placed = placed.withColumn("_place", _interleaved("_cell_x", "_cell_y"))
    cut = placed.repartitionByRange(files, "_place", first, second, F.xxhash64(*df.columns))
    return cut.sortWithinPartitions("_place", first, second).select(*df.columns)


def file_index(table: DataFrame, **filters: Column) -> DataFrame:
    """Which files of a stored table hold which values: ``filter_column``, ``filter_value``, ``file``, ``rows``.

    ``filters`` gives the text to look up for each filter.
    """
    held = table.groupBy(F.input_file_name().alias("file"), *[value.alias(name) for name, value in filters.items()]).agg(F.count(F.lit(1)).alias("n"))
    entries = F.inline(F.array(*[F.struct(F.lit(name).alias("filter_column"), F.col(name).alias("filter_value")) for name in filters]))
    return held.select("file", "n", entries).groupBy("filter_column", "filter_value", "file").agg(F.sum("n").alias("rows"))


def indexed_read(table: DataFrame, index: DataFrame, column: str, value: str) -> DataFrame:
    """The files of ``table`` that hold a value by its index; rows of other values in them still need the filter."""
    files = [r["file"] for r in index.where((F.col("filter_column") == column) & (F.col("filter_value") == value)).select("file").collect()]
    return table.sparkSession.read.schema(table.schema).parquet(*files) if files else table.limit(0)
