"""Multivariate outliers by the minimum covariance determinant, with Spark SQL functions alone.

For each stratum of rows, the estimator looks for the three quarters of the
rows whose covariance matrix has the smallest determinant, so that junk does
not widen the estimate that is to expose it.  Starting from simple robust
distances, every step estimates centre and covariance from the nearest rows
and measures all rows anew; only sums and quantiles per stratum are gathered.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Share of the rows from which centre and covariance are estimated.
CORE = 0.75
STEPS = 3
#: Strata with fewer rows are judged by wider ones, which are estimated from all their rows.
LEAST_ROWS = 200
#: Rank accuracy of the quantiles: one row in so many.
_ACCURACY = 10_000


def strata(rows: DataFrame, keys: list[str], least_rows: int) -> DataFrame:
    """The stratum of each combination of keys: as many leading keys as hold enough rows.

    Columns: the keys, null as empty text, and ``stratum``, an array of the keys that count.
    """
    counts = rows.groupBy(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in keys]).count()
    levels = counts
    for n in range(1, len(keys)):
        wider = counts.groupBy(*keys[:n]).agg(F.sum("count").alias(f"count_{n}"))
        levels = levels.join(wider, keys[:n])
    choice = F.when(F.col("count") >= least_rows, F.array(*keys))
    for n in range(len(keys) - 1, 0, -1):
        choice = choice.when(F.col(f"count_{n}") >= least_rows, F.array(*keys[:n]))
    return levels.select(*keys, choice.otherwise(F.array().cast("array<string>")).alias("stratum"))


def members(groups: DataFrame, keys: list[str]) -> DataFrame:
    """All combinations of keys that belong to each stratum in use: a wide one also takes in those with a stratum of their own."""
    wider = F.explode(F.array(*[F.array(*keys[:n]).cast("array<string>") for n in range(len(keys) + 1)]))
    return groups.select(*keys, wider.alias("stratum")).join(groups.select("stratum").distinct(), "stratum", "left_semi")


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def _factor(moments: DataFrame, features: list[str], floor: float) -> DataFrame:
    """``moments`` with the Cholesky factor ``l_i_j`` of its covariance, whose variances are at least ``floor`` squared, and the determinant's logarithm."""
    size = len(features)
    for j in range(size):
        for i in range(j, size):
            rest = F.col(f"c_{j}_{i}") - _sum([F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)])
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + floor**2) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    return moments.withColumn("log_det", _sum([2 * F.log(f"l_{i}_{i}") for i in range(size)]))


def _distance(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows``, joined with centre and factor, with the squared Mahalanobis ``distance``."""
    size = len(features)
    for i, name in enumerate(features):
        rest = F.col(name) - F.col(f"m_{i}") - _sum([F.col(f"l_{i}_{k}") * F.col(f"u_{k}") for k in range(i)])
        rows = rows.withColumn(f"u_{i}", rest / F.col(f"l_{i}_{i}"))
    return rows.withColumn("distance", _sum([F.col(f"u_{i}") * F.col(f"u_{i}") for i in range(size)]))


def covariance_estimates(rows: DataFrame, features: list[str], floor: float) -> DataFrame:
    """Centre, Cholesky factor and scale for each ``stratum`` of ``rows``.

    Two searches run side by side, from the rows nearest to the median by sum
    and by maximum of their standardised values; the smaller determinant wins.
    """
    rows = rows.select("stratum", *features)
    middle = rows.groupBy("stratum").agg(*[F.percentile_approx(f, 0.5, _ACCURACY).alias(f"m_{i}") for i, f in enumerate(features)])
    middle = stored(middle, "medians")
    off = rows.join(middle, "stratum")
    spread = off.groupBy("stratum").agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"m_{i}")), 0.5, _ACCURACY).alias(f"s_{i}") for i, f in enumerate(features)]
    )
    spread = stored(spread, "deviations")
    z = [F.abs((F.col(f) - F.col(f"m_{i}")) / F.greatest(1.4826 * F.col(f"s_{i}"), F.lit(floor))) for i, f in enumerate(features)]
    starts = F.array(
        F.struct(F.lit("sum").alias("search"), _sum([v * v for v in z]).alias("distance")),
        F.struct(F.lit("maximum").alias("search"), F.greatest(*z).alias("distance")),
    )
    near = off.join(spread, "stratum").select("stratum", *features, F.explode(starts).alias("s")).select("stratum", *features, "s.*")
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    for _ in range(STEPS):
        limit = stored(near.groupBy("stratum", "search").agg(F.percentile_approx("distance", CORE, _ACCURACY).alias("limit")), "limits")
        core = near.join(limit, ["stratum", "search"]).where("distance <= limit")
        moments = core.groupBy("stratum", "search").agg(
            *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
            *[F.covar_pop(features[i], features[j]).alias(f"c_{i}_{j}") for i, j in pairs],
        )
        estimate = stored(_factor(moments, features, floor), "covariances")
        near = _distance(rows.join(estimate, "stratum"), features).select("stratum", "search", *features, "distance")
    scale = near.groupBy("stratum", "search").agg(F.percentile_approx("distance", 0.5, _ACCURACY).alias("median"))
    found = estimate.join(scale, ["stratum", "search"])
    best = found.groupBy("stratum").agg(F.min_by(F.struct(*[c for c in found.columns if c != "stratum"]), "log_det").alias("e"))
    return stored(best.select("stratum", "e.*"), "estimates")


def with_distances(rows: DataFrame, features: list[str], keys: list[str], name: str, floor: float, least_rows: int = LEAST_ROWS) -> DataFrame:
    """``rows`` with the robust squared distance of their features in column ``name``.

    In units in which the median over the stratum is that of a chi-squared
    variable with as many degrees of freedom as there are features.  ``floor``
    is the least standard deviation of a feature.  Rows with a null feature
    take no part and get null.  ``rows`` should be stored: they are read
    several times.
    """
    plain = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    names = [f"x_{i}" for i in range(len(features))]
    values = rows.select(*[p.alias(k) for p, k in zip(plain, keys)], *[F.col(f).alias(n) for f, n in zip(features, names)]).dropna()
    groups = stored(strata(values, keys, least_rows), "strata")
    estimates = covariance_estimates(values.join(stored(members(groups, keys), "members"), keys), names, floor)
    known = groups.join(estimates, "stratum").select(F.struct(*keys).alias("k"), F.struct(*estimates.columns).alias("e"))
    known = stored(known, "estimates")
    p = len(features)
    joined = rows.select(F.struct(*rows.columns).alias("row"), F.struct(*[v.alias(k) for v, k in zip(plain, keys)]).alias("k"), *[F.col(f).alias(n) for f, n in zip(features, names)])
    joined = joined.join(known, "k", "left").select("row", *names, "e.*")
    median = p * (1 - 2 / (9 * p)) ** 3
    scaled = F.col("distance") * median / F.greatest("median", F.lit(median))
    return _distance(joined, names).select("row.*", scaled.alias(name))
