"""Running sums, minima and maxima along a sorted table, without one task holding a whole family of rows.

Rows are sorted over all tasks. Each task's values run by themselves; what earlier tasks add is one small row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.operators.percentiles import sorted_counts

_BOTH = {"sum": lambda a, b: a + F.coalesce(b, F.lit(0)), "min": F.least, "max": F.greatest}
_ONE = {"sum": F.sum, "min": F.min, "max": F.max}


def running(rows: DataFrame, family: list[str], order: list[Column], values: dict[str, Column], how: str = "sum",
            again: bool = False) -> DataFrame:
    """Add ``values`` accumulated over a family's rows up to each row in ``order``, and over all its rows as ``<name>_all``.

    ``how`` is sum, min or max. ``order`` must tell all rows of a family apart; a null in ``family`` is a family of its own. With ``again``, ``rows`` come from
    an earlier call with the same family and order, and are not sorted anew. The column ``_part`` stays for that; drop it in the end.
    """
    sorted_rows = rows if again else sorted_counts(rows, family, order)
    named = sorted_rows.withColumns({f"_v_{name}": value for name, value in values.items()})
    by_task, earlier = Window.partitionBy(*family), Window.partitionBy(*family).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = named.groupBy(*family, "_part").agg(*[_ONE[how](f"_v_{name}").alias(f"_t_{name}") for name in values])
    tasks = tasks.select(
        *[F.col(c).alias(f"_f_{c}") for c in family], F.col("_part").alias("_task"),
        *[_ONE[how](f"_t_{name}").over(earlier).alias(f"_before_{name}") for name in values],
        *[_ONE[how](f"_t_{name}").over(by_task).alias(f"{name}_all") for name in values])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in family], F.col("_part") == F.col("_task"))
    within = Window.partitionBy(*family, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = named.withColumns({name: _ONE[how](f"_v_{name}").over(within) for name in values}).join(tasks, same)
    found = found.withColumns({name: _BOTH[how](F.col(name), F.col(f"_before_{name}")) for name in values})
    return found.drop("_task", *[f"_f_{c}" for c in family], *[f"{kind}_{name}" for kind in ("_v", "_before") for name in values])
