"""Key lookups against dimensions.

No side is forced to be broadcast: Spark does so where a side is small in
bytes, by its statistics or once adaptive execution has measured it, and
splits skewed keys of the joins that remain shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_left_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    key_col: str,
    out_col: str | None = None,
) -> DataFrame:
    """Add ``dim.key_col`` for the dimension row whose ``dim_col`` equals ``fact_col``.

    Matching is exact (case, spaces and Unicode form count).  Unmatched and
    NULL values keep their fact row with a NULL key; a repeated dimension
    value would multiply fact rows, as any left join does.
    """
    out_col = out_col or key_col
    d = dim.select(F.col(dim_col).alias("_lookup_value"), F.col(key_col).alias(out_col))
    return fact.join(d, F.col(fact_col) == F.col("_lookup_value"), "left").drop("_lookup_value")


def role_playing_join(
    fact: DataFrame,
    dim: DataFrame,
    dim_col: str,
    roles: Mapping[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a fact column to the prefix its dimension columns get, for
    example ``{"pickup_location": "pickup_", "drop_location": "drop_"}``.
    Each role is an independent left join, so a miss in one role leaves only
    that role's columns NULL.
    """
    out = fact
    for fact_col, prefix in roles.items():
        d = dim.select(
            F.col(dim_col).alias(f"_{prefix}value"),
            *[F.col(c).alias(f"{prefix}{c}") for c in columns],
        )
        out = out.join(d, F.col(fact_col) == F.col(f"_{prefix}value"), "left").drop(f"_{prefix}value")
    return out


def star_inner_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
) -> DataFrame:
    """Inner join of a fact to a dimension; facts without a match drop out."""
    d = dim.withColumnRenamed(dim_col, "_dim_value")
    return fact.join(d, F.col(fact_col) == F.col("_dim_value"), "inner").drop("_dim_value")


#: Words of 64 bits in the map of :func:`possible_matches`.
MAP_WORDS = 1 << 20


def possible_matches(df: DataFrame, other: DataFrame, keys: Sequence[str], matching: bool = True) -> DataFrame:
    """The rows of ``df`` whose keys may occur in ``other``: all that do, and few of the rest.

    Without ``matching``, exactly the other rows of ``df``: none of their keys occurs.

    The keys of ``other`` set bits in a map of fixed size that every task gets
    (a Bloom filter), so that a join afterwards shuffles little of a large
    ``df``.  Where ``other`` fills the map, more rows pass.
    """
    hashed = F.xxhash64(*keys).alias("_hash")
    word = f"pmod(_hash, {MAP_WORDS}L)"
    bits = " | ".join(f"shiftleft(1L, cast(shiftright(_hash, {n}) & 63 AS int))" for n in (24, 32, 40, 48))
    words = other.select(hashed).groupBy(F.expr(word).alias("_word")).agg(F.expr(f"bit_or({bits})").alias("_set"))
    found = F.expr(f"{word} = _word AND (_set & ({bits})) = ({bits})")
    return df.select("*", hashed).join(F.broadcast(words), found, "left_semi" if matching else "left_anti").drop("_hash")
