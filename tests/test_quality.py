"""Quality rules: set rules against brute-force SQL, and row rules on small edited inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from compare import compare
from pyspark.sql import functions as F

from wayline import catalog
from wayline.plans.quality import QualityRules, blocked_intervals, overlapping_pairs
from wayline.plans.sql_checks import load_sql
from wayline.sources.tables import FrameSources, Sources

SQL_CHECKED = [
    "check_interval_conflict", "check_resource_overlap", "check_event_window", "check_prior_history",
    "check_follow_up", "check_capacity", "check_status_matrix", "check_monotonic", "check_foreign_key",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_rule_matches_sql(spark, sf001, name):
    assert compare(getattr(catalog, name)(spark, sf001), sf001, load_sql(name)) == []


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_rule_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert compare(getattr(catalog, name)(spark, odd), odd, load_sql(name)) == []


def _edited(spark, folder, table, edit):
    sources = Sources(spark, folder)
    frames = {t: sources.get(t) for t in sources.expected}
    frames[table] = edit(frames[table])
    return QualityRules(spark, FrameSources(spark, frames))


def _ids(report):
    return {r.check_id: r for r in report.collect()}


def test_single_edits_raise_their_findings(spark, sf0001):
    from pyspark.sql import functions as F
    base = _ids(QualityRules(spark, Sources(spark, sf0001)).report())
    first = F.col("customer_id") == F.lit(spark.read.parquet(f"{sf0001}/customer_accounts.parquet")
                                          .agg(F.min("customer_id")).first()[0])
    edits = {
        "integrity.category.drivers.license_class": (
            "drivers", lambda d: d.withColumn("license_class", F.lit("x"))),
        "integrity.required.customer_accounts.customer_name": (
            "customer_accounts", lambda c: c.withColumn(
                "customer_name", F.when(first, F.lit("   ")).otherwise(F.col("customer_name")))),
        "business.build_year.vehicles.manufacture_year": (
            "vehicles", lambda v: v.withColumn("manufacture_year", F.lit(1975).cast("smallint"))),
    }
    for check_id, (table, edit) in edits.items():
        found = _ids(_edited(spark, sf0001, table, edit).report())
        assert check_id in found, check_id
        before = base[check_id].failed_count if check_id in base else 0
        assert found[check_id].failed_count > before


def test_missing_table_and_gate(spark, sf0001):
    sources = Sources(spark, sf0001)
    frames = {t: sources.get(t) for t in sources.expected if t != "drivers"}
    rules = QualityRules(spark, FrameSources(spark, frames))
    report = _ids(rules.report())
    assert report["schema.missing_table.drivers"].severity == "critical"
    gate = {r.table_name: r for r in rules.gate("critical").collect()}
    assert gate["ALL"].status == "failed"
    assert gate["ALL"].critical_count >= 1


def test_gate_statuses(spark):
    from wayline.operators.findings import FINDING_SCHEMA, gate
    empty = spark.createDataFrame([], FINDING_SCHEMA)
    assert [tuple(r) for r in gate(empty).collect()] == [("ALL", 0, 0, 0, "passed")]
    warn = spark.createDataFrame([("w", "warning", "t", None, "x", 3, [])], FINDING_SCHEMA)
    assert gate(warn, "error").where("table_name = 'ALL'").first().status == "passed_with_warnings"
    assert gate(warn, "warning").where("table_name = 'ALL'").first().status == "failed"


def test_overlapping_pairs_counts_each_pair_once_across_days(spark):
    t = dt.datetime
    visits = spark.createDataFrame(
        [(1, 7, t(2024, 1, 1, 20), t(2024, 1, 3, 4)), (2, 7, t(2024, 1, 5), t(2024, 1, 5))],
        "maintenance_id long, vehicle_id long, v_start timestamp_ntz, v_end timestamp_ntz")
    trips = spark.createDataFrame(
        [(7, t(2024, 1, 1, 10), t(2024, 1, 2, 10)),   # overlaps visit 1 over two days
         (7, t(2024, 1, 3, 4), t(2024, 1, 3, 9)),     # touches the end only: no overlap
         (7, t(2024, 1, 4, 23), t(2024, 1, 5, 1)),    # contains the point visit 2
         (8, t(2024, 1, 1), t(2024, 1, 9))],          # another vehicle
        "vehicle_id long, trip_start timestamp_ntz, trip_end timestamp_ntz")
    pairs = overlapping_pairs(visits, "v_start", "v_end", trips, "trip_start", "trip_end", "vehicle_id")
    assert sorted(r.maintenance_id for r in pairs.collect()) == [1, 2]


def test_long_intervals_keep_all_their_pairs_in_few_rows(spark):
    t = dt.datetime
    spans = [(1, t(2024, 1, 5), t(9999, 12, 31)), (2, t(2024, 1, 5), t(2024, 1, 6)), (3, t(1969, 12, 30), t(1970, 1, 2)), (4, t(2024, 3, 1), t(2024, 6, 1)),
             (5, t(2024, 1, 1), t(2024, 2, 1)), (6, t(2024, 1, 1), t(2024, 2, 2)), (7, t(2024, 1, 5), t(2024, 1, 5))]
    left = spark.createDataFrame([(i, 7, a, b) for i, a, b in spans], "i long, v long, a timestamp_ntz, b timestamp_ntz")
    right = left.select("v", F.col("i").alias("j"), F.col("a").alias("c"), F.col("b").alias("d"))
    found = sorted((r.i, r._r_j) for r in overlapping_pairs(left, "a", "b", right, "c", "d", "v").collect())
    assert found == sorted((i, j) for i, a, b in spans for j, c, d in spans if c < b and d > a)


def test_blocked_intervals_names_first_latest_blocker(spark):
    t = dt.datetime
    trips = spark.createDataFrame(
        [(1, 10, t(2024, 1, 1, 8), t(2024, 1, 1, 12)),
         (1, 11, t(2024, 1, 1, 9), t(2024, 1, 1, 12)),
         (1, 12, t(2024, 1, 1, 11), t(2024, 1, 1, 13)),
         (1, 13, t(2024, 1, 1, 13), t(2024, 1, 1, 14))],
        "vehicle_id long, delivery_id long, trip_start timestamp_ntz, trip_end timestamp_ntz")
    out = {r.delivery_id: r.blocking_id for r in
           blocked_intervals(trips, "vehicle_id", "delivery_id", "trip_start", "trip_end").collect()}
    assert out == {11: 10, 12: 10}


def test_capacity_boundaries_are_exact(spark):
    frames = {
        "deliveries": spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 3, 1)],
                                            "delivery_id long, order_id long, vehicle_id long"),
        "transport_orders": spark.createDataFrame(
            [(1, Decimal("1000.00")), (2, Decimal("1050.00")), (3, Decimal("1050.01"))],
            "order_id long, cargo_weight_kg decimal(10,2)"),
        "vehicles": spark.createDataFrame([(1, Decimal("1000.00"))], "vehicle_id long, capacity_kg decimal(10,2)"),
    }
    rules = QualityRules(spark, FrameSources(spark, frames))
    found = {r.check_id: r for r in rules.findings(rules.capacity()).collect()}
    assert found["business.operational_overload"].sample_keys == ["2"]
    assert found["business.artificial_overload"].sample_keys == ["3"]
