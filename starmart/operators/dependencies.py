"""Which columns determine which others, up to a few broken rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_dependencies(counted: DataFrame, columns: Sequence[str], rows: str, per_mille: int = 1) -> DataFrame:
    """Rules "these one or two columns determine that one" which at most ``per_mille`` thousandths of the rows break.

    ``counted`` holds combinations of values with their number of rows in
    column ``rows``.  Returns ``determinant`` (names in alphabetical order),
    ``dependent`` and ``violations``, the fewest rows to remove so that the
    rule holds.  NULL equals NULL.  Pairs of which one column alone has a rule
    for the same dependent are left out.

    Counting the values of three columns serves all three rules among them.
    Rows are therefore counted once for each set of two or three columns, and
    only these counts are grouped again by determinant.
    """
    names = sorted(columns)
    sets = [list(s) for size in (2, 3) for s in combinations(range(len(names)), size)]
    row = F.array(*[F.col(c).cast("string") for c in names]).alias("row")
    spread = counted.select(row, F.col(rows).alias("n")).select("row", "n", F.explode(F.lit(sets)).alias("members"))
    found = spread.groupBy("members", F.transform("members", lambda i: F.get("row", i)).alias("held")).agg(F.sum("n").alias("n"))

    one_out = found.select("members", "held", "n", F.posexplode("members").alias("place", "dependent"))
    groups = one_out.groupBy(
        F.filter("members", lambda _, i: i != F.col("place")).alias("determinant"),
        "dependent",
        F.filter("held", lambda _, i: i != F.col("place")).alias("given"),
    ).agg(F.sum("n").alias("n"), F.max("n").alias("kept"))
    rules = groups.groupBy("determinant", "dependent").agg(F.sum(F.col("n") - F.col("kept")).alias("violations"), F.sum("n").alias("n"))
    rules = rules.where(F.col("violations") * 1000 <= F.col("n") * per_mille)

    single = F.size("determinant") == 1
    enough = F.collect_set(F.when(single, F.get("determinant", F.lit(0)))).over(Window.partitionBy("dependent"))
    rules = rules.withColumn("enough", enough).where(single | ~F.arrays_overlap("determinant", "enough"))
    named = F.transform("determinant", lambda i: F.get(F.lit(names), i))
    return rules.select(named.alias("determinant"), F.get(F.lit(names), F.col("dependent")).alias("dependent"), "violations")
