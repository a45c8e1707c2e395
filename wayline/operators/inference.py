"""Closed-form tests computed as Spark aggregations.

Each test reduces its rows with one conditional aggregation (grouped when a
segment column is given) and finishes with column arithmetic, so the rows
never leave the executors. The exact Fisher p-value needs log-factorials,
which Spark SQL lacks; it is a pandas UDF over the four cell counts of each
segment (one call per segment, not per row). The bootstrap draws Poisson(1)
weights from a hash of (seed, group of rows, replicate), so the same arguments give
the same interval however the rows are partitioned.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from wayline.operators.models import Z95
from wayline.operators.running import running


def _group(by: list[str] | None) -> tuple[list[Column], Column]:
    if not by:
        return [], F.lit("ALL")
    return [F.col(c) for c in by], F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in by])


def risk_difference(frame: DataFrame, outcome: str, exposure: str, by: list[str] | None = None) -> DataFrame:
    """p1 - p0 of a 0/1 outcome between exposed and unexposed rows, with a normal 95% interval."""
    rows = frame.where(F.col(outcome).isNotNull() & F.col(exposure).isNotNull())
    keys, label = _group(by)
    y, x = F.col(outcome).cast("double"), F.col(exposure).cast("int")
    agg = rows.groupBy(*keys).agg(
        F.count(F.when(x == 1, 1)).cast("bigint").alias("n1"),
        F.count(F.when(x == 0, 1)).cast("bigint").alias("n0"),
        F.avg(F.when(x == 1, y)).alias("p1"),
        F.avg(F.when(x == 0, y)).alias("p0"),
    )
    if not by:
        agg = agg.select(F.lit("ALL").alias("group_key"), "*")
    else:
        agg = agg.select(label.alias("group_key"), "n1", "n0", "p1", "p0")
    p1, p0, n1, n0 = F.col("p1"), F.col("p0"), F.col("n1"), F.col("n0")
    rd = p1 - p0
    se = F.sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0)
    return agg.select(
        "group_key", "n1", "n0", "p1", "p0", rd.alias("risk_difference"),
        (rd - F.lit(Z95) * se).alias("ci_low"), (rd + F.lit(Z95) * se).alias("ci_high"),
    )


def rate_ratio(frame: DataFrame, factor: str, count: str, exposure: str) -> DataFrame:
    """(events / exposure) of exposed units over that of unexposed units."""
    rows = frame.where(F.col(factor).isNotNull() & F.col(count).isNotNull() & F.col(exposure).isNotNull())
    f = F.col(factor).cast("int")
    e, t = F.col(count), F.col(exposure).cast("double")
    agg = rows.agg(
        F.coalesce(F.sum(F.when(f == 1, e)), F.lit(0)).cast("bigint").alias("exposed_events"),
        F.coalesce(F.sum(F.when(f == 1, t)), F.lit(0.0)).alias("exposed_exposure"),
        F.coalesce(F.sum(F.when(f == 0, e)), F.lit(0)).cast("bigint").alias("unexposed_events"),
        F.coalesce(F.sum(F.when(f == 0, t)), F.lit(0.0)).alias("unexposed_exposure"),
    )
    r1 = F.when(F.col("exposed_exposure") != 0, F.col("exposed_events") / F.col("exposed_exposure"))
    r0 = F.when(F.col("unexposed_exposure") != 0, F.col("unexposed_events") / F.col("unexposed_exposure"))
    agg = agg.select("*", r1.alias("rate_exposed"), r0.alias("rate_unexposed"))
    return agg.withColumn("rate_ratio", F.when(F.col("rate_unexposed") != 0,
                                               F.col("rate_exposed") / F.col("rate_unexposed")))


def fisher_p_value(a: int, b: int, c: int, d: int, tolerance: float = 1e-7) -> float:
    """Two-sided exact p of a 2x2 table: all tables with the same margins that
    are no more probable than the observed one.

    The walk starts at the mode and stops in each direction once terms
    underflow the double range, so large margins cost O(sqrt(n)) terms.
    """
    r1, r2, c1 = a + b, c + d, a + c
    n = r1 + r2
    lo, hi = max(0, c1 - r2), min(r1, c1)

    def logp(x: int) -> float:
        return (math.lgamma(r1 + 1) - math.lgamma(x + 1) - math.lgamma(r1 - x + 1)
                + math.lgamma(r2 + 1) - math.lgamma(c1 - x + 1) - math.lgamma(r2 - c1 + x + 1)
                - math.lgamma(n + 1) + math.lgamma(c1 + 1) + math.lgamma(n - c1 + 1))

    observed = logp(a)
    mode = min(max(int((r1 + 1) * (c1 + 1) / (n + 2)), lo), hi)
    peak = logp(mode)
    limit = observed + math.log1p(tolerance)
    total = 0.0
    for start, step in ((mode, 1), (mode - 1, -1)):
        x = start
        while lo <= x <= hi:
            lp = logp(x)
            if lp <= limit:
                total += math.exp(lp)
            if lp < peak - 745:  # the rest of this tail is below double precision
                break
            x += step
    return min(1.0, total)


@pandas_udf(DoubleType())
def _fisher_udf(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    return pd.Series([fisher_p_value(int(w), int(x), int(y), int(z)) for w, x, y, z in zip(a, b, c, d)])


def fisher_exact(frame: DataFrame, outcome: str, exposure: str, segment: str | None = None) -> DataFrame:
    """Zero-filled 2x2 counts, odds ratio and two-sided exact p, overall or per segment."""
    rows = frame.where(F.col(outcome).isNotNull() & F.col(exposure).isNotNull())
    y, x = F.col(outcome).cast("int"), F.col(exposure).cast("int")
    cells = (
        F.count(F.when((x == 1) & (y == 1), 1)).cast("bigint").alias("a"),
        F.count(F.when((x == 1) & (y == 0), 1)).cast("bigint").alias("b"),
        F.count(F.when((x == 0) & (y == 1), 1)).cast("bigint").alias("c"),
        F.count(F.when((x == 0) & (y == 0), 1)).cast("bigint").alias("d"),
    )
    if segment is None:
        counts = rows.agg(*cells).select(F.lit("ALL").alias("group_key"), "a", "b", "c", "d")
    else:
        counts = rows.groupBy(F.coalesce(F.col(segment).cast("string"), F.lit("NULL")).alias("group_key")).agg(*cells)
    odds = F.when(F.col("b") * F.col("c") != 0,
                  (F.col("a") * F.col("d")).cast("double") / (F.col("b") * F.col("c")).cast("double"))
    return counts.select("group_key", "a", "b", "c", "d", odds.alias("odds_ratio"),
                         _fisher_udf("a", "b", "c", "d").alias("p_value"))


# Cumulative Poisson(1) probabilities P(K <= k) for k = 0..17; a uniform draw u
# gives the weight k = number of entries below u.
_POISSON1_CDF = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(18)]


def _poisson_weight(u: Column) -> Column:
    w = F.lit(0)
    for p in _POISSON1_CDF:
        w = w + F.when(u > F.lit(p), 1).otherwise(0)
    return w


#: Groups of rows that are resampled instead of single rows, per arm. The interval's width errs by about 1 / sqrt(2 * groups), or 1.6%.
BOOTSTRAP_GROUPS = 2_048


def bootstrap_mean_difference(frame: DataFrame, outcome: str, exposure: str, key: str,
                              seed: int = 42, iterations: int = 500) -> DataFrame:
    """Poisson-bootstrap 95% interval of mean(exposed) - mean(unexposed).

    Rows are summed once, in groups chosen by a hash of ``key``, so small tables are resampled row by row and large ones
    cost no more than one aggregation. Each group gets a Poisson(1) weight per replicate from a hash of the seed. Replicates come in
    opposite pairs (a high draw in one is a low one in the other), which centres the interval.
    """
    # Exact decimal sums make the result independent of summation order, hence of partitioning.
    rows = frame.where(F.col(outcome).isNotNull() & F.col(exposure).isNotNull()).select(
        F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BOOTSTRAP_GROUPS)).alias("_g"),
        F.col(outcome).cast("decimal(28,8)").alias("_y"), F.col(exposure).cast("int").alias("_x"))
    # At most two rows per group, so that both uses below are cheap.
    groups = rows.groupBy("_x", "_g").agg(F.count("*").alias("_n"), F.sum("_y").alias("_s")).checkpoint()

    def mean(arm: int, weight: Column) -> Column:
        inside = F.col("_x") == arm
        return F.try_divide(F.sum(F.when(inside, F.col("_s") * weight)).cast("double"), F.sum(F.when(inside, F.col("_n") * weight)))

    one = F.lit(1)
    exact = groups.agg(
        F.coalesce(F.sum(F.when(F.col("_x") == 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.sum(F.when(F.col("_x") == 0, F.col("_n"))), F.lit(0)).cast("bigint").alias("n0"),
        (mean(1, one) - mean(0, one)).alias("mean_difference"))
    draws = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("_b"))
    bits = F.xxhash64(F.lit(seed), F.col("_x"), F.col("_g"), F.floor(F.col("_b") / 2))
    u = (F.pmod(bits, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    weighted = draws.withColumn("_w", _poisson_weight(F.when(F.col("_b") % 2 == 0, u).otherwise(1 - u)))
    diffs = weighted.groupBy("_b").agg((mean(1, F.col("_w")) - mean(0, F.col("_w"))).alias("_d"))
    interval = diffs.agg(F.percentile("_d", [0.025, 0.975]).alias("_q"))
    enough = (F.col("n1") >= 2) & (F.col("n0") >= 2)
    return exact.crossJoin(interval).select(
        "n1", "n0", "mean_difference",
        F.when(enough, F.col("_q")[0]).alias("ci_low"), F.when(enough, F.col("_q")[1]).alias("ci_high"),
        F.lit(iterations).cast("int").alias("iterations"),
    )


def benjamini_hochberg(tests: DataFrame, p_column: str = "p_value", family: list[str] | None = None,
                       out: str = "p_adjusted") -> DataFrame:
    """min(1, p * m / rank), made monotone from the largest p down; NULL p stays NULL.

    ``m`` counts the non-NULL p-values of each family. Ranks and minima run over the sorted tests task by task, so a family can be of any size.
    """
    p, family = F.col(p_column), family or []
    placed = running(tests, family, [p.desc_nulls_last()], {"_above": F.when(p.isNotNull(), 1).otherwise(0)})
    raw = F.when(p.isNotNull(), F.least(F.lit(1.0), p * F.col("_above_all") / (F.col("_above_all") - F.col("_above") + 1)))
    adjusted = running(placed, family, [p.desc_nulls_last(), F.asc("_above")], {"_least": raw}, "min", again=True)
    return adjusted.withColumn(out, F.when(p.isNotNull(), F.col("_least"))).select(*tests.columns, out)
