"""Column profiles, frequent values and filled-cell shares of any table.

Counts and ranges are one aggregation per table, turned into one row per column with
``inline``. Exact distinct counts and frequent values come from the counts of each column's values, compared in their own type, which both can share. Those of
numeric columns are also sorted over all tasks, which gives exact quantiles. The top values per
column are kept with a ``row_number`` filter that Spark applies before the shuffle. Approximate profiles keep a sketch per column instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, LongType, NumericType, StringType, StructField, TimestampNTZType, TimestampType,
)

from wayline.operators.percentiles import percentiles_of, sorted_counts

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
PROFILE_COLUMNS = (
    "table_name", "column_name", "data_type", "row_count", "distinct_count", "null_count",
    "null_share", "min_value", "max_value", "p01", "p25", "p50", "p75", "p99",
)


def as_text(column: str | Column, data_type) -> Column:
    """A value as text: timestamps in ISO form, decimals at their stored scale."""
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.replace(c.cast("string"), F.lit(" "), F.lit("T"))
    if isinstance(data_type, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def _orderable(data_type) -> bool:
    return isinstance(data_type, (NumericType, StringType, DateType, TimestampNTZType, TimestampType,
                                  BooleanType))


def profile_table(frame: DataFrame, table: str) -> DataFrame:
    """Type, counts and range of each column of ``frame``, from a single aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, field in enumerate(frame.schema.fields):
        c, t = F.col(field.name), field.dataType
        aggs.append(F.count(c).alias(f"_n{i}"))
        if _orderable(t):
            aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
            lo, hi = as_text(F.col(f"_lo{i}"), t), as_text(F.col(f"_hi{i}"), t)
        else:
            lo = hi = F.lit(None).cast("string")
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(t.simpleString()).alias("data_type"),
            F.col("_rows").cast("bigint").alias("row_count"),
            (F.col("_rows") - F.col(f"_n{i}")).cast("bigint").alias("null_count"),
            F.when(F.col("_rows") > 0, (F.col("_rows") - F.col(f"_n{i}")) / F.col("_rows")).alias("null_share"),
            lo.alias("min_value"), hi.alias("max_value"),
        ))
    wide = frame.agg(*aggs)
    return wide.select(F.inline(F.array(*entries))).select(F.lit(table).alias("table_name"), "*")


def column_values(frames: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, value, number)`` of every filled cell; ``number`` for numeric columns only."""
    return reduce(DataFrame.unionByName, [frame.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 as_text(f.name, f.dataType).alias("value"),
                 (F.col(f.name) if isinstance(f.dataType, NumericType) else F.lit(None)).cast("double").alias("number"))
        for f in frame.schema.fields]))) for name, frame in frames.items()]).where("value is not null")


def profile_tables(frames: dict[str, DataFrame], approximate: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Profiles of all columns of the named tables.

    If ``approximate``, distinct counts from 100 up and quantiles come from sketches of fixed size, one for each column.
    ``counts`` are the stored ``value_counts`` of the same tables, if there are any.
    """
    key = ["table_name", "column_name"]
    found = _sketched(frames, key) if approximate else _counted(frames, key, counts)
    profiles = reduce(DataFrame.unionByName, [profile_table(f, name) for name, f in frames.items()])
    names = PROFILE_COLUMNS[-len(QUANTILES):]
    return profiles.join(found, key, "left").withColumns({
        "distinct_count": F.coalesce("_distinct", F.lit(0).cast("bigint")),
        **{name: F.get("percentiles", F.lit(i)) for i, name in enumerate(names)}}).select(*PROFILE_COLUMNS)


def typed_values(columns: list[tuple[int, DataFrame, StructField]]) -> DataFrame:
    """``(column, number, whole, moment, text)`` of every filled cell of the numbered columns.

    Two cells of a column differ if any of the last four does. ``number`` is filled for numeric columns only; where it can't tell all values
    apart, ``whole`` or ``text`` does.
    """
    def cell(number: int, name: str, kind: DataType) -> Column:
        value, empty = F.col(name), F.lit(None)
        digits = kind.precision if isinstance(kind, DecimalType) else 0
        fields = {
            "number": (value if isinstance(kind, NumericType) else empty).cast("double"),
            "whole": (value if isinstance(kind, (LongType, BooleanType)) else empty).cast("bigint"),
            "moment": (value if isinstance(kind, (DateType, TimestampNTZType)) else empty).cast("timestamp_ntz"),
            # A double holds 15 decimal digits.
            "text": empty.cast("string") if isinstance(kind, (NumericType, BooleanType, DateType, TimestampNTZType)) and digits <= 15 else as_text(name, kind)}
        return F.when(value.isNotNull(), F.struct(F.lit(number).alias("column"), *[v.alias(k) for k, v in fields.items()]))

    frames: dict[int, tuple[DataFrame, list[Column]]] = {}
    for number, frame, field in columns:
        frames.setdefault(id(frame), (frame, []))[1].append(cell(number, field.name, field.dataType))
    return reduce(DataFrame.unionByName, [frame.select(F.inline(F.array(*cells))) for frame, cells in frames.values()]).where("column is not null")


def _named(frames: dict[str, DataFrame]) -> list[tuple[str, DataFrame, StructField]]:
    """All columns of the tables; their places in this list number them."""
    return [(table, frame, field) for table, frame in frames.items() for field in frame.schema.fields]


def value_counts(frames: dict[str, DataFrame], numeric: bool | None = None) -> DataFrame:
    """How often each value of each column occurs, in ``n`` beside the columns of ``typed_values``; of numeric or other columns only if so asked."""
    chosen = [(i, frame, field) for i, (_, frame, field) in enumerate(_named(frames)) if numeric in (None, isinstance(field.dataType, NumericType))]
    return typed_values(chosen).groupBy("column", "number", "whole", "moment", "text").agg(F.count(F.lit(1)).alias("n"))


def _counted(frames: dict[str, DataFrame], key: list[str], counts: DataFrame | None) -> DataFrame:
    named = _named(frames)
    found = []
    for numeric in (True, False):
        places = [i for i, (_, _, field) in enumerate(named) if isinstance(field.dataType, NumericType) == numeric]
        if not places:
            continue
        values = value_counts(frames, numeric) if counts is None else counts.where(F.col("column").isin(places))
        if numeric:
            values = sorted_counts(values.select("column", "number", "whole", "text", "n"), ["column"], ["number", "whole", "text"])
        distinct = values.groupBy("column").agg(F.count(F.lit(1)).alias("_distinct"))
        found.append(distinct.join(percentiles_of(values, ["column"], "number", list(QUANTILES)), "column", "left") if numeric
                     else distinct.withColumn("percentiles", F.lit(None).cast("array<double>")))
    names = F.array(*[F.struct(F.lit(table).alias(key[0]), F.lit(field.name).alias(key[1])) for table, _, field in named])
    return reduce(DataFrame.unionByName, found).select(F.get(names, "column").alias("_name"), "_distinct", "percentiles").select(
        "_name.*", "_distinct", "percentiles")


def _sketched(frames: dict[str, DataFrame], key: list[str], few: int = 100, accuracy: int = 1_000, error: float = 0.01) -> DataFrame:
    """Sketches of each column, and a second pass over the columns with about ``few`` values or less, which counts those exactly."""
    sketches = column_values(frames).groupBy(*key).agg(
        F.approx_count_distinct("value", error).alias("_about"), F.percentile_approx("number", list(QUANTILES), accuracy).alias("percentiles")).checkpoint()
    # One row per column of the named tables.
    small: dict[str, list[str]] = {}
    for row in sketches.where(F.col("_about") < few * (1 + 10 * error)).select(*key).collect():
        small.setdefault(row.table_name, []).append(row.column_name)
    if not small:
        return sketches.withColumnRenamed("_about", "_distinct")
    exact = column_values({name: frames[name].select(*columns) for name, columns in small.items()}).distinct().groupBy(*key).agg(
        F.count("*").alias("_exact"))
    return sketches.join(exact, key, "left").withColumn("_distinct", F.coalesce("_exact", "_about")).drop("_exact", "_about")


def _text_of_counted(named: list[tuple[str, DataFrame, StructField]]) -> Column:
    """The text of a value in ``value_counts``, written as its column's type writes it."""
    places: dict[DataType, list[int]] = {}
    for i, (_, _, field) in enumerate(named):
        places.setdefault(field.dataType, []).append(i)
    text = F.lit(None).cast("string")
    for kind, columns in places.items():
        held = ("whole" if isinstance(kind, (LongType, BooleanType)) else "number" if isinstance(kind, NumericType)
                else "moment" if isinstance(kind, (DateType, TimestampNTZType)) else None)
        if held is not None:
            text = F.when(F.col("column").isin(columns), as_text(F.col(held).cast(kind), kind)).otherwise(text)
    return F.coalesce("text", text)


def frequent_counts(counts: DataFrame, top_n: int) -> DataFrame:
    """The counts without values that occur less often than ``top_n`` others of their column, so that few are left to write as text and sort."""
    more = Window.partitionBy("column").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per column and number of occurrences.
    least = counts.groupBy("column", "n").agg(F.count(F.lit(1)).alias("_values")).withColumn("_more", F.coalesce(F.sum("_values").over(more), F.lit(0))).where(
        F.col("_more") < top_n).groupBy("column").agg(F.min("n").alias("_least"))
    return counts.join(F.broadcast(least), "column").where(F.col("n") >= F.col("_least")).drop("_least")


def top_values(frames: dict[str, DataFrame], top_n: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """The ``top_n`` most frequent non-NULL values per column of the named tables, plus each table's surplus of repeated rows.

    ``counts`` are the stored ``value_counts`` of the same tables, if there are any.
    """
    named = _named(frames)
    counts = value_counts(frames) if counts is None else counts
    order = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = frequent_counts(counts, top_n).select("column", _text_of_counted(named).alias("value"), F.col("n").alias("count")).withColumn(
        "rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top_n)
    names = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name")) for table, _, field in named])
    found = [ranked.withColumn("_name", F.get(names, "column")).select("_name.*", "rank", "value", "count")]
    for table, frame in frames.items():
        rows = frame.agg(F.count(F.lit(1)).alias("_n")).crossJoin(frame.distinct().agg(F.count(F.lit(1)).alias("_d")))
        found.append(rows.select(
            F.lit(table).alias("table_name"), F.lit("__rows__").alias("column_name"), F.lit(0).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("value"), (F.col("_n") - F.col("_d")).cast("bigint").alias("count")))
    return reduce(DataFrame.unionByName, found)


def filled_cells(frame: DataFrame, columns: list[str], where: Column | None = None) -> DataFrame:
    """One row: required cells (rows x columns) and how many of them hold a value."""
    rows = frame if where is None else frame.where(where)
    present = [c for c in columns if c in rows.columns]
    filled = sum((F.count(F.col(c)).cast("bigint") for c in present), F.lit(0).cast("bigint"))
    return rows.agg(
        (F.count(F.lit(1)) * F.lit(len(columns))).cast("bigint").alias("required_cells"),
        filled.alias("filled_cells"),
    )


def share(required: str = "required_cells", filled: str = "filled_cells", digits: int = 6) -> Column:
    """filled / required rounded; an empty scope scores 1."""
    return F.when(F.col(required) > 0, F.round(F.col(filled) / F.col(required), digits)).otherwise(F.lit(1.0))


def decimal_type(data_type) -> bool:
    return isinstance(data_type, DecimalType)
