"""Known texts that an unknown one may be a misspelling of."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Largest number of characters inserted, deleted or replaced.
MAX_DISTANCE = 2


@F.pandas_udf(StringType())
def _compared(texts: pd.Series) -> pd.Series:
    """Composed characters, in lower case, without spaces around them."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).lower().strip(" "))


def _shortened(texts: str) -> Column:
    """The texts of an array column, and each of them without any one of its characters."""
    return F.expr(
        f"array_distinct(concat({texts}, flatten(transform({texts}, t -> if(length(t) = 0, array(), "
        "transform(sequence(1, length(t)), i -> concat(left(t, i - 1), substr(t, i + 1))))))))"
    )


def closest_spellings(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """All known texts at the smallest distance from each unknown one, if that is at most two.

    Both inputs have a column ``text``; nulls and repeats don't count.  Returns
    ``text``, ``suggestion`` and ``distance``.  Texts within two edits of each
    other are equal after at most two deletions on either side, so an ordinary
    join on the shortened forms finds them without comparing all pairs.
    """
    known = known.where("text is not null").distinct().select(F.col("text").alias("suggestion"), _compared("text").alias("theirs"))
    unknown = unknown.where("text is not null").distinct().select("text", _compared("text").alias("ours"))
    longest = known.agg(F.max(F.length("theirs"))).first()[0] or 0
    unknown = unknown.where(F.length("ours") <= longest + MAX_DISTANCE)

    def forms(df: DataFrame, column: str) -> DataFrame:
        df = df.withColumn("forms", F.array(column))
        for _ in range(MAX_DISTANCE):
            df = df.withColumn("forms", _shortened("forms"))
        return df.withColumn("form", F.explode("forms")).drop("forms")

    pairs = forms(unknown, "ours").join(forms(known, "theirs"), "form").drop("form").distinct()
    near = pairs.withColumn("distance", F.levenshtein("ours", "theirs")).where(F.col("distance") <= MAX_DISTANCE)
    best = near.groupBy("text").agg(F.min("distance").alias("distance"))
    return near.join(best, ["text", "distance"]).select("text", "suggestion", "distance")
