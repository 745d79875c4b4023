"""Summaries of columns that merge: any range of batches is described without its rows.

A summary counts filled and empty values exactly and holds two sketches, one
for the number of distinct values and one for quantiles.  Its size does not
depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Distinct counts use 2**14 cells: a standard error below 1%.
LOG_CELLS = 14
#: Items that a quantile sketch keeps on each level: ranks are right to about 0.2%.
LEVEL_ITEMS = 2048


def column_summaries(rows: DataFrame, batch: str, columns: Sequence[str]) -> DataFrame:
    """One row for each batch and column: ``column_name``, ``filled``, ``empty``, ``values`` and ``sizes``.

    ``values`` sketches the distinct values, ``sizes`` the quantiles; it is
    NULL for columns that are not numbers.
    """

    def summary(name: str) -> Column:
        number = isinstance(rows.schema[name].dataType, T.NumericType)
        # Sketches skip empty text, so every value gets a mark in front.
        marked = F.concat(F.lit("="), F.col(name).cast("string"))
        sizes = F.kll_sketch_agg_double(F.col(name).cast("double"), LEVEL_ITEMS) if number else F.lit(None).cast("binary")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            F.count_if(F.col(name).isNull()).alias("empty"),
            F.hll_sketch_agg(marked, LOG_CELLS).alias("values"),
            sizes.alias("sizes"),
        )

    return rows.groupBy(batch).agg(F.array(*map(summary, columns)).alias("columns")).select(batch, F.inline("columns"))


def _merged() -> dict[str, Column]:
    return {
        "filled": F.sum("filled"),
        "empty": F.sum("empty"),
        "values": F.hll_union_agg("values"),
        "sizes": F.kll_merge_agg_double("sizes"),
    }


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary for each column over all batches in ``summaries``."""
    return summaries.groupBy("column_name").agg(*[merge.alias(name) for name, merge in _merged().items()])


def summaries_before(summaries: DataFrame, batch: str) -> DataFrame:
    """For each batch but the first, the merged summaries of all lower ones."""
    lower = Window.partitionBy("column_name").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    merged = summaries.select(batch, "column_name", *[merge.over(lower).alias(name) for name, merge in _merged().items()])
    return merged.where(F.col("filled").isNotNull())


def described(summaries: DataFrame) -> DataFrame:
    """Summaries with their sketches read out: ``distinct_values``, ``median`` and ``p95``."""
    held = F.kll_sketch_get_n_double("sizes") > 0
    return summaries.withColumns(
        {
            "distinct_values": F.hll_sketch_estimate("values"),
            "median": F.when(held, F.kll_sketch_get_quantile_double("sizes", F.lit(0.5))),
            "p95": F.when(held, F.kll_sketch_get_quantile_double("sizes", F.lit(0.95))),
        }
    ).drop("values", "sizes")
