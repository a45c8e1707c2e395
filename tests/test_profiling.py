"""Distributed percentiles and column profiles against Spark's single-task aggregates."""

import pytest
from pyspark.sql import functions as F

from wayline.operators.percentiles import percentiles, percentiles_of, sorted_counts
from wayline.operators.profiling import QUANTILES, frequent_counts, profile_tables, top_values, typed_values, value_counts
from wayline.sources.tables import Sources


def test_percentiles_of_groups_with_ties_and_missing_values(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 3 * F.col("id") % 2).alias("g"),
        F.when(F.col("id") % 7 != 0, F.pmod(F.xxhash64("id"), F.lit(5_000)) / 8).alias("v"))
    rows = rows.unionByName(spark.createDataFrame([(8, 2.5), (9, None)], "g bigint, v double"))
    chosen = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    counts = rows.groupBy("g", "v").agg(F.count("*").alias("n"))
    found = {r.g: r.percentiles for r in percentiles_of(sorted_counts(counts, ["g"], ["v"]), ["g"], "v", chosen).collect()}
    expected = {r.g: r.q for r in rows.groupBy("g").agg(F.percentile("v", chosen).alias("q")).collect() if r.q}
    assert found.keys() == expected.keys()
    for group, values in expected.items():
        assert found[group] == pytest.approx(values, rel=1e-12)


def test_percentiles_of_nothing_are_no_row(spark):
    assert percentiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]).collect() == []


def test_profiles_have_exact_distinct_counts_and_quantiles(spark, sf0001):
    sources = Sources(spark, sf0001)
    frames = {t: sources[t] for t in ("deliveries", "customer_accounts", "maintenance_log")}
    found = {(r.table_name, r.column_name): r for r in profile_tables(frames).collect()}
    assert len(found) == sum(len(f.columns) for f in frames.values())
    for table, frame in frames.items():
        distinct = frame.agg(*(F.count_distinct(c).alias(c) for c in frame.columns)).first()
        assert {c: found[table, c].distinct_count for c in frame.columns} == distinct.asDict()
    costs = frames["deliveries"].agg(F.percentile(F.col("fuel_cost").cast("double"), list(QUANTILES))).first()[0]
    row = found["deliveries", "fuel_cost"]
    assert [row.p01, row.p25, row.p50, row.p75, row.p99] == pytest.approx(costs, rel=1e-12)


def test_sketched_profiles_count_few_values_exactly(spark):
    columns = {f"c{n}": F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)) for n in (1, 20, 40, 60, 80, 99, 2_000)}
    frame = spark.range(30_000).withColumns({**columns, "t": F.lit("x"), "none": F.lit(None).cast("int")})
    found = {r.column_name: r for r in profile_tables({"made_up": frame}, approximate=True).collect()}
    exact = frame.agg(*(F.count_distinct(c).alias(c) for c in frame.columns)).first().asDict()
    for name, count in exact.items():
        assert found[name].distinct_count == count if count < 100 else abs(found[name].distinct_count - count) <= 0.05 * count
    values = sorted(r.c2000 for r in frame.select("c2000").collect())
    for share, value in zip(QUANTILES, (found["c2000"][p] for p in ("p01", "p25", "p50", "p75", "p99"))):
        assert values[max(0, int((share - 0.01) * len(values)))] <= value <= values[min(len(values) - 1, int((share + 0.01) * len(values)))]
    assert found["none"].distinct_count == 0 and found["t"].p50 is None


def test_values_are_counted_in_their_own_type(spark):
    frame = spark.sql("""select * from values
        (9007199254740992L, 1234567890123456.78BD, 1.5BD, timestamp_ntz'2024-01-01 00:00:00', 'a', true),
        (9007199254740993L, 1234567890123456.79BD, 1.5BD, timestamp_ntz'2024-01-01 00:00:00.000001', 'A', false),
        (null, null, null, null, null, null) as t(id, amount, short, at, name, flag)""")
    cells = typed_values([(i, frame, field) for i, field in enumerate(frame.schema.fields)])
    assert {r.column for r in cells.where("text is not null").collect()} == {1, 4}
    found = {r.column_name: r.distinct_count for r in profile_tables({"made_up": frame}).collect()}
    assert found == {"id": 2, "amount": 2, "short": 1, "at": 2, "name": 2, "flag": 2}


def test_profiles_and_frequent_values_share_their_counts(spark):
    frame = spark.sql("""select * from values
        (9007199254740993L, 5, 1.50BD, 1234567890123456.78BD, 0.1D, timestamp_ntz'2024-01-01 00:00:00.5', date'2024-02-01', 'a', true),
        (9007199254740993L, 5, 1.50BD, 1234567890123456.78BD, 0.1D, timestamp_ntz'2024-01-01 00:00:00.5', date'2024-02-01', 'a', true),
        (10L, 10, 2.00BD, 1.00BD, 2.0D, timestamp_ntz'2023-01-01 00:00:00', date'2023-02-01', 'b', false),
        (9L, 9, 3.00BD, 2.00BD, 3.0D, timestamp_ntz'2022-01-01 00:00:00', date'2022-02-01', 'c', null) as t(id, few, short, amount, share, at, day, name, flag)""")
    frames = {"made_up": frame}
    counts = value_counts(frames).persist()
    top = {(r.column_name, r["rank"]): (r.value, r["count"]) for r in top_values(frames, 2, counts).collect()}
    first = {"id": "9007199254740993", "few": "5", "short": "1.50", "amount": "1234567890123456.78", "share": "0.1", "at": "2024-01-01T00:00:00.5",
             "day": "2024-02-01", "name": "a", "flag": "true"}
    assert {c: top[c, 1] for c in first} == {c: (value, 2) for c, value in first.items()}
    # Ties are in the order of text.
    assert top["id", 2] == ("10", 1) and top["few", 2] == ("10", 1) and top["__rows__", 0] == (None, 1)
    shared, own = ({tuple(r) for r in profile_tables(frames, counts=given).collect()} for given in (counts, None))
    assert shared == own
    counts.unpersist()


def test_only_values_that_can_be_among_the_most_frequent_are_ranked(spark):
    often = [(0, value, n) for value, n in zip("abcde", [9, 7, 7, 4, 4])]
    rare = [(0, f"r{i}", 1) for i in range(50)]
    unique = [(1, f"u{i}", 1) for i in range(8)]
    few = [(2, "x", 3), (2, "y", 1)]
    counts = spark.createDataFrame(often + rare + unique + few, "column int, text string, n bigint")
    kept = lambda top: sorted(tuple(r) for r in frequent_counts(counts, top).select("column", "text", "n").collect())
    assert kept(5) == sorted(often + unique + few)
    assert kept(2) == sorted(often[:3] + unique + few)  # the second place is shared
