"""Exact percentiles of any number of groups without one task holding a whole group.

Equal values are counted first. The distinct values are sorted over all tasks, and a value's position follows
from the counts before it: those of earlier tasks, one small row each, and a running sum within its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sorted_counts(counts: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``counts`` sorted by ``group`` and ``order``, with the task that holds each row in ``_part``.

    Checkpointed, because a second sort could cut its partitions elsewhere.
    """
    return counts.orderBy(*group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()


def percentiles_of(counts: DataFrame, group: list[str], value: str, probabilities: list[float]) -> DataFrame:
    """``(group, percentiles)`` from ``sorted_counts`` with a number of equal rows in ``n``.

    Percentiles are interpolated between neighbours. NULL values don't count; a group without others has no row.
    """
    known = counts.where(F.col(value).isNotNull())
    tasks = known.groupBy(*group, "_part").agg(F.sum("n").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select(*group, "_part", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_n").over(Window.partitionBy(*group)).alias("_total"))
    # Only tasks that hold one of the places need positions.
    places = [f((F.col("_total") - 1) * F.lit(float(p))) for p in probabilities for f in (F.floor, F.ceil)]
    tasks = tasks.where(F.exists(F.array(*places), lambda place: (place >= F.col("_before")) & (place < F.col("_before") + F.col("_n")))).drop("_n")
    known = known.join(F.broadcast(tasks.select(*group, "_part")), [*group, "_part"], "left_semi")
    running = Window.partitionBy(*group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = known.withColumn("_end", F.sum("n").over(running)).join(tasks, [*group, "_part"]).withColumn(
        "_end", F.col("_end") + F.col("_before"))

    def at(position):
        return F.max(F.when((position < F.col("_end")) & (position >= F.col("_end") - F.col("n")), F.col(value)))

    found, results = [F.max("_total").alias("_total")], []
    for i, p in enumerate(probabilities):
        place = (F.col("_total") - 1) * F.lit(float(p))
        found += [at(F.floor(place)).alias(f"_lo{i}"), at(F.ceil(place)).alias(f"_hi{i}")]
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        results.append(F.when(lo == hi, lo).otherwise(
            (F.ceil(place) - place) * lo + (place - F.floor(place)) * hi))
    return placed.groupBy(*group).agg(*found).select(*group, F.array(*results).alias("percentiles"))


def percentiles(frame: DataFrame, value: str, probabilities: list[float]) -> DataFrame:
    """One row with the ``percentiles`` of a column as doubles; no row if it has no value."""
    counts = frame.select(F.lit(0).alias("_all"), F.col(value).cast("double").alias("_v")).where("_v is not null").groupBy(
        "_all", "_v").agg(F.count(F.lit(1)).alias("n"))
    return percentiles_of(sorted_counts(counts, ["_all"], ["_v"]), ["_all"], "_v", probabilities).select("percentiles")
