"""Slices, efficiency and loss concentration against plain loops over the marts' rows."""

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wayline import catalog
from wayline.operators.running import running
from wayline.plans import slices


@pytest.fixture(scope="module")
def trips(spark, data_root):
    """Deliveries with a known vehicle, joined with their money, of a table with odd rows."""
    folder = f"{data_root}/odd"
    money = {r.delivery_id: r for r in catalog.delivery_financial(spark, folder).collect()}
    return folder, [(r, money[r.delivery_id]) for r in catalog.delivery_performance(spark, folder).collect()]


def percentile(values, share):
    values = sorted(values)
    if not values:
        return None
    at = (len(values) - 1) * share
    low = math.floor(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def close(found, expected):
    return found is expected is None or (found is not None and expected is not None and math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12))


def test_slices_equal_loops_over_deliveries(spark, trips):
    folder, rows = trips
    regions = {}
    for r in spark.read.parquet(f"{folder}/routes.parquet").collect():
        regions.setdefault(r.route_id, set()).add((r.origin_region, r.destination_region))
    groups = defaultdict(list)
    for trip, money in rows:
        local = trip.planned_departure_at + timedelta(hours=3)
        groups["driver_id", str(trip.driver_id)].append((trip, money))
        groups["weekday", str(local.isoweekday())].append((trip, money))
        groups["cargo_type", trip.cargo_type].append((trip, money))
        if len(regions.get(trip.route_id, ())) == 1:
            for name, value in zip(("origin_region", "destination_region"), next(iter(regions[trip.route_id]))):
                groups[name, value].append((trip, money))
    found = {(r.dimension, r.value): r for r in catalog.service_slices(spark, folder).collect()}
    exact_regions = all(len(v) == 1 for v in regions.values())
    assert found.keys() >= groups.keys()
    for key, members in groups.items():
        if not exact_regions and key[0].endswith("region"):
            continue
        row, delivered = found[key], [t for t, _ in members if t.delivery_status == "delivered"]
        profits = [m for _, m in members if m.financial_data_complete]
        rate = sum(t.is_on_time is True for t in delivered) / len(delivered) if delivered else None
        assert (row.deliveries_count, row.delivered_count) == (len(members), len(delivered))
        assert close(row.on_time_delivery_rate, rate)
        if delivered:
            half = 1.96 * math.sqrt(rate * (1 - rate) / len(delivered))
            assert close(row.ci_low, rate - half) and close(row.ci_high, rate + half)
        assert close(row.p90_delay_minutes, percentile([t.delay_minutes for t in delivered if t.delay_minutes], 0.9))
        assert row.loss_amount == (sum((max(-m.delivery_profit, Decimal(0)) for m in profits), Decimal(0)) if profits else None)
        revenue = sum(m.net_revenue for m in profits)
        assert close(row.group_margin_pct, float(sum(m.delivery_profit for m in profits)) / float(revenue) if revenue else None)


def test_deliveries_on_unknown_routes_have_no_region(spark, sf0001):
    joined = catalog._analysis(spark, sf0001).joined
    routes = spark.read.parquet(f"{sf0001}/routes.parquet").where("route_id is null")
    found = slices.service_slices(joined, routes).groupBy("dimension").agg(F.sum("deliveries_count").alias("n")).collect()
    assert {r.dimension: r.n for r in found} == dict.fromkeys(("driver_id", "weekday", "cargo_type"), joined.count())


def test_efficiency_is_made_of_ratios_of_sums(spark, trips):
    folder, rows = trips
    types = {r.vehicle_id: r.vehicle_type for r in spark.read.parquet(f"{folder}/vehicles.parquet").collect()}
    groups = defaultdict(list)
    for trip, money in rows:
        if trip.delivery_status == "delivered":
            groups[trip.route_id, types[trip.vehicle_id]].append((trip, money))
    found = {(r.route_id, r.vehicle_type): r for r in catalog.trip_efficiency(spark, folder).collect()}
    assert found.keys() == groups.keys()

    def ratio(top, bottom):
        return float(top) / float(bottom) if bottom else None

    for key, members in groups.items():
        row = found[key]
        costed = [(t, m) for t, m in members if m.financial_data_complete and t.distance_actual_km and t.distance_actual_km > 0]
        hours = [t.delivery_cycle_hours for t, _ in members if t.delivery_cycle_hours is not None]
        detours = [t.distance_deviation_pct > 0.1 for t, _ in members if t.distance_deviation_pct is not None]
        late = [t for t, _ in members if t.delay_minutes and t.delay_minutes > 0]
        assert (row.delivered_count, row.costed_deliveries) == (len(members), len(costed))
        assert close(row.cost_per_actual_km, ratio(sum(m.total_delivery_cost for _, m in costed), sum(t.distance_actual_km for t, _ in costed)))
        assert close(row.median_cycle_hours, percentile(hours, 0.5)) and close(row.p90_cycle_hours, percentile(hours, 0.9))
        assert close(row.route_deviation_rate, ratio(sum(detours), len(detours)))
        assert close(row.event_attributed_delay_share, ratio(sum(t.event_delay_minutes for t in late), sum(t.delay_minutes for t in late)))


def test_losses_add_up_from_the_greatest_down(spark):
    rows = [(1, 7, True, "-30.00"), (1, 8, True, "-10.00"), (2, 7, False, "50.00"), (3, 9, True, "-40.00"), (4, 9, False, "0.00"), (5, 9, None, None)]
    money = spark.createDataFrame([(r, c, loss, p and Decimal(p), p is not None) for r, c, loss, p in rows],
                                  "route_id long, customer_id long, is_loss_making boolean, delivery_profit decimal(18,2), financial_data_complete boolean")
    found = [tuple(r) for r in slices.loss_concentration(money).orderBy("entity_type", "loss_rank").collect()]
    assert found == [
        ("customer", 9, 1, 2, 1, Decimal("40.00"), 0.5, 0.4, 0.5, 0.4), ("customer", 7, 2, 2, 1, Decimal("30.00"), 0.375, 0.4, 0.875, 0.8),
        ("customer", 8, 3, 1, 1, Decimal("10.00"), 0.125, 0.2, 1.0, 1.0),
        ("route", 1, 1, 2, 2, Decimal("40.00"), 0.5, 0.4, 0.5, 0.4), ("route", 3, 2, 1, 1, Decimal("40.00"), 0.5, 0.2, 1.0, 0.6),
        ("route", 2, 3, 1, 0, Decimal("0.00"), 0.0, 0.2, 1.0, 0.8), ("route", 4, 4, 1, 0, Decimal("0.00"), 0.0, 0.2, 1.0, 1.0)]
    harmless = slices.loss_concentration(money.where("delivery_profit >= 0")).collect()
    assert {(r.loss_share, r.cumulative_loss_share) for r in harmless} == {(None, None)}


def test_running_values_span_tasks_and_keep_null_families(spark):
    rows = [(None if i % 3 == 0 else i % 3, i * 37 % 101, i * 53 % 97) for i in range(101)]
    frame = spark.createDataFrame(rows, "family int, at int, x long").repartition(7)
    summed = running(frame, ["family"], [F.desc("at")], {"total": F.col("x")})
    both = running(summed, ["family"], [F.desc("at")], {"least": F.col("x")}, "min", again=True)
    for r in both.collect():
        before = [x for f, at, x in rows if f == r.family and at >= r.at]
        assert (r.total, r.least) == (sum(before), min(before))
        assert (r.total_all, r.least_all) == tuple(f(x for g, _, x in rows if g == r.family) for f in (sum, min))
    assert running(frame.limit(0), ["family"], [F.asc("at")], {"total": F.col("x")}).count() == 0
