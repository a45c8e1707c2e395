"""Scans, loads, rules and profiles against plain loops over the stored rows of a table with odd rows."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from measures import differences

from wayline import catalog
from wayline.plans import hypotheses
from wayline.plans.contracts import DATA_TABLES, required_columns
from wayline.sources.maintenance import coerce_maintenance

COSTS = ("fuel_cost", "driver_cost", "toll_cost", "maintenance_allocated_cost", "other_cost", "penalty_amount")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def tables(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in (*DATA_TABLES, "export_batches")}


def findings(failing):
    """Count and first keys of the failing rows of each check."""
    return {check: {"failed_count": len(keys), "sample_keys": [str(k) for k in sorted(keys)[:5]]} for check, keys in failing.items() if keys}


#: What describes a check is fixed; counts and samples are worked out here.
COUNTED = ("check_id", "failed_count", "sample_keys")


def test_scan_and_load_manifest_count_all_rows(spark, folder, tables):
    scan = {r.table_name: r for r in catalog.source_scan(spark, folder).collect()}
    declared = Counter()
    for b in tables["export_batches"]:
        declared[b.table_name] += b.declared_rows
    for table, rows in tables.items():
        assert (scan[table].present, scan[table].row_count, scan[table]["columns"]) == (True, len(rows), list(rows[0].__fields__))
    loads = {r.table_name: r for r in catalog.load_manifest(spark, folder).collect()}
    assert loads.keys() == tables.keys()
    currencies = {b.currency_code for b in tables["export_batches"]}
    currency = min(currencies) if len(currencies) == 1 else None
    for table, row in loads.items():
        assert (row.row_count, row.declared_rows) == (len(tables[table]), declared.get(table))
        assert row.period_start == min(b.period_start for b in tables["export_batches"])
        assert row.months == max(b.months for b in tables["export_batches"])
        assert row.currency_code == currency
    absent = {r.table_name: tuple(r)[1:] for r in catalog.source_scan(spark, f"{folder}/nothing").collect()}
    assert absent == dict.fromkeys(tables, (False, None, None, None))


def test_manifest_rule(spark, folder, tables):
    batches, failing = tables["export_batches"], defaultdict(list)
    common = Counter((b.period_start, b.months) for b in batches).most_common(1)[0][0]
    declared = Counter()
    for b in batches:
        declared[b.table_name] += b.declared_rows
        if (b.currency_code or "").strip(" ") != "RUB":
            failing["manifest.currency"].append(b.batch_id)
        if (b.period_start, b.months) != common:
            failing["manifest.period"].append(b.batch_id)
    expected = findings(failing)
    for table in DATA_TABLES:
        if declared.get(table) != len(tables[table]):
            expected[f"manifest.row_count.{table}"] = {"failed_count": 1, "sample_keys": [str(declared.get(table, "NULL")), str(len(tables[table]))]}
    assert differences(catalog.check_manifest(spark, folder).select(*COUNTED).collect(), expected, ["check_id"]) == []


def test_business_keys(spark, folder, tables):
    keys = [("customer_accounts", "customer_name"), ("routes", "route_code"), ("routes", "origin_region", "destination_region", "route_class"), ("drivers", "driver_code"),
            ("vehicles", "vehicle_code"), ("deliveries", "order_id"), ("route_events", "delivery_id", "event_at", "event_type")]
    failing = {}
    for table, *columns in keys:
        rows = [r for r in tables[table] if all(r[c] is not None for c in columns)]
        often = Counter(tuple(r[c] for c in columns) for r in rows)
        failing[f"integrity.business_key.{table}.{'+'.join(columns)}"] = [r[0] for r in rows if often[tuple(r[c] for c in columns)] > 1]
    assert differences(catalog.check_business_key(spark, folder).select(*COUNTED).collect(), findings(failing), ["check_id"]) == []


def test_fields_and_events_that_a_status_requires(spark, folder, tables):
    needed = ("actual_departure_at", "actual_delivery_at", "distance_actual_km", *COSTS)
    rows = tables["deliveries"]
    explained = {e.delivery_id for e in tables["route_events"] if e.event_type is not None}
    assert differences(catalog.check_conditional_fields(spark, folder).select(*COUNTED).collect(), findings({
        "business.delivered_required_fields": [r.delivery_id for r in rows if r.delivery_status == "delivered" and any(r[c] is None for c in needed)],
        "business.unfinished_without_completion": [r.delivery_id for r in rows if r.delivery_status != "delivered" and r.actual_delivery_at is not None],
    }), ["check_id"]) == []
    failed = [r.delivery_id for r in rows if r.delivery_status == "failed" and r.delivery_id not in explained]
    assert differences(catalog.check_required_child(spark, folder).select(*COUNTED).collect(), findings({"business.failed_reason": failed}), ["check_id"]) == []


def test_completeness(spark, folder, tables):
    rows = {**tables, "maintenance_log": coerce_maintenance(spark.read.parquet(f"{folder}/maintenance_log.parquet")).collect()}
    delivered = [r for r in rows["deliveries"] if r.delivery_status == "delivered"]
    scopes = {t: (rows[t], required_columns(t)) for t in DATA_TABLES}
    expected = {}
    for scope, (own, columns) in {**scopes, "delivered_rows": (delivered, ("actual_departure_at", "actual_delivery_at", "distance_actual_km", *COSTS))}.items():
        filled, cells = sum(r[c] is not None for r in own for c in columns), len(own) * len(columns)
        expected[scope] = {"required_cells": cells, "filled_cells": filled, "completeness": round(filled / cells, 6)}
    overall = sum(expected[t]["completeness"] for t in DATA_TABLES) / len(DATA_TABLES)
    expected["overall"] = {"required_cells": None, "filled_cells": None, "completeness": round(overall, 6)}
    assert differences(catalog.completeness(spark, folder).collect(), expected, ["scope"]) == []


def test_most_frequent_values(spark, folder, tables):
    found = catalog.profile_top_values(spark, folder).collect()
    text = {int: str, str: str, Decimal: str, bool: lambda v: str(v).lower()}
    for table in ("drivers", "routes", "maintenance_log"):
        rows = tables[table]
        own = {(r.column_name, r["rank"]): (r.value, r["count"]) for r in found if r.table_name == table}
        assert own.pop(("__rows__", 0)) == (None, len(rows) - len(set(rows)))
        for column in rows[0].__fields__:
            often = Counter(text.get(type(r[column]), str)(r[column]) for r in rows if r[column] is not None)
            best = sorted(often.items(), key=lambda x: (-x[1], x[0]))[:5]
            assert [own.pop((column, i + 1)) for i in range(len(best))] == best
        assert not own


def test_workshop_texts_become_types(spark):
    columns = ("maintenance_id", "vehicle_id", "maintenance_type", "started_at", "completed_at", "odometer_km", "cost_amount", "downtime_hours", "issue_category", "maintenance_status")
    rows = [("1", "7", "Repair ", "2024-03-05T10:00:00Z", "2024-03-05T13:00:00+03:00", "100.50", "12,5", "n/a", None, "completed"),
            ("x", "8", None, "05.03.2024 13:00", "", "-3", "", None, "engine", None)]
    found = [tuple(r) for r in coerce_maintenance(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))).orderBy("vehicle_id").collect()]
    at = datetime(2024, 3, 5, 10)
    assert found == [
        (1, 7, "Repair ", at, at, Decimal("100.50"), None, None, None, "completed", ["cost_amount", "downtime_hours"]),
        (None, 8, None, None, None, Decimal("-3.00"), None, None, "engine", None, ["maintenance_id", "started_at"])]


def test_studies_are_supported_only_if_everything_agrees(spark):
    # Made-up results: estimate, p-value, feasible, diagnostics, practical effect.
    given = {"H1": ("logit", 2.0, 0.001, True, True, True), "H2": ("logit", 1.1, 0.04, True, True, True), "H3": ("logit", 3.0, 0.001, True, False, True),
             "H4": ("poisson", 0.9, 0.002, True, True, False), "H5": ("fixed_effects", 5.0, 0.003, False, True, True), "H6": ("fisher", 4.0, 0.9, True, True, True)}
    metric = {"H4": "rate_ratio"}
    rows = [(s, a, metric.get(s, "odds_ratio"), e, None, None, p, 100, f, d, w) for s, (a, e, p, f, d, w) in given.items()]
    found = {r.study: (r.verdict, r.p_adjusted) for r in hypotheses.verdicts(spark.createDataFrame(rows, hypotheses.RESULT_SCHEMA)).collect()}
    assert {s: v for s, (v, _) in found.items()} == {
        "H1": "supported", "H2": "supported", "H3": "inconclusive", "H4": "not_supported", "H5": "inconclusive", "H6": "inconclusive"}
    assert found["H2"][1] == pytest.approx(0.04 * 6 / 5) and found["H1"][1] == pytest.approx(0.003)
