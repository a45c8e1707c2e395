"""Top-N rankings that leave out groups with too small a sample.

The order is total (measure, then sample descending, then id), so the result
does not depend on input order or partitioning. ``orderBy().limit()`` plans as
``TakeOrderedAndProject``: every task keeps only its own top N before the
final merge. An unlimited ranking is numbered without moving all rows into
one task: the range-partitioned sort is tagged with a per-partition row
position, and each partition's offset comes from a table of partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, ascending: bool, sample: str, id_column: str) -> list[Column]:
    m = F.col(measure)
    return [
        m.asc_nulls_last() if ascending else m.desc_nulls_last(),
        F.col(sample).desc_nulls_last(),
        F.col(id_column).asc_nulls_last(),
    ]


def number_sorted(ordered: DataFrame, name: str = "rank") -> DataFrame:
    """Attach 1-based positions to a globally sorted DataFrame, distributed.

    ``monotonically_increasing_id`` encodes (partition, position) and grows
    along the sort; the offsets of the partitions are a running sum over one
    row per partition. The tagged rows are checkpointed, because a second sort
    could cut its partitions elsewhere than the one that was counted.
    """
    tagged = ordered.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_row"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(
        name,
        (F.col("_offset") + F.col("_row") - F.shiftleft(F.col("_part"), 33) + 1).cast("int"),
    )
    return numbered.drop("_row", "_part", "_offset")


def ranked(frame: DataFrame, order: list[Column], top_n: int | None) -> DataFrame:
    """Rows in ``order`` with a 1-based ``rank``; only the first ``top_n`` if given."""
    if top_n is None:
        return number_sorted(frame.orderBy(*order))
    head = frame.orderBy(*order).limit(top_n)
    # At most top_n rows reach this single-partition window.
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_with_min_sample(frame: DataFrame, measure: str, top_n: int | None, ascending: bool = False,
                         min_group_size: int = 0, sample_column: str = "deliveries_count",
                         id_column: str | None = None) -> DataFrame:
    """Rank, id, sample and measure of the first ``top_n`` rows (all if None)."""
    id_column = id_column or frame.columns[0]
    kept = frame.where(F.col(sample_column) >= min_group_size)
    out = ranked(kept, ranking_order(measure, ascending, sample_column, id_column), top_n)
    return out.select(
        "rank",
        F.col(id_column).cast("bigint").alias("id"),
        F.col(sample_column).cast("bigint").alias("sample"),
        F.col(measure).cast("double").alias("measure"),
    )
