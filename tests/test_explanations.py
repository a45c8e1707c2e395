"""Profit between months, unexplained lateness and the pilot review, against plain loops and hand-made rows."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from measures import differences, grouped, month, ratio

from wayline import catalog
from wayline.plans.explanations import pilot_evaluation, profit_bridge, route_residual_lateness
from wayline.plans.warehouse import Warehouse

PARTS = {"quoted_revenue": 1, "penalty_amount": -1, "fuel_cost": -1, "driver_cost": -1, "toll_cost": -1, "maintenance_allocated_cost": -1,
         "other_cost": -1, "event_extra_cost": -1}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    """The joined deliveries of a small export with damaged rows, and its folder."""
    wh = Warehouse(spark, f"{data_root}/odd")
    return wh.base.collect(), wh.table("routes").collect(), f"{data_root}/odd"


def test_effects_add_up_to_the_change_in_profit(spark, odd):
    months = grouped([r for r in odd[0] if r.financial_data_complete], lambda r: month(r.planned_departure_at))
    expected = {}
    for this, rows in months.items():
        past = months.get((this - timedelta(days=1)).replace(day=1))
        if past:
            now, before = (grouped(side, lambda r: (r.route_id, r.priority)) for side in (rows, past))

            def mean(side, name="delivery_profit"):
                return float(sum(r[name] for r in side)) / len(side)

            effects = {"volume": (len(rows) - len(past)) * mean(past),
                       "mix": sum((len(now.get(s, ())) - len(rows) * len(before.get(s, ())) / len(past)) * mean(before.get(s) or now[s]) for s in now.keys() | before.keys())}
            effects |= {p: sign * sum(len(now[s]) * (mean(now[s], p) - mean(before[s], p)) for s in now.keys() & before.keys()) for p, sign in PARTS.items()}
            assert math.isclose(sum(effects.values()), len(rows) * mean(rows) - len(past) * mean(past), rel_tol=1e-9, abs_tol=1e-3)
            expected |= {(this, name): {"amount": amount} for name, amount in effects.items()}
    found = catalog.profit_bridge(spark, odd[2]).collect()
    assert expected and {(r.calendar_month, r.effect) for r in found} == set(expected)
    for r in found:
        assert math.isclose(r.amount, expected[r.calendar_month, r.effect]["amount"], rel_tol=1e-9, abs_tol=1e-4)


def test_months_after_a_gap_have_no_effects(spark):
    names = ["route_id", "priority", "planned_departure_at", "financial_data_complete", "delivery_profit", *PARTS]
    rows = [(1, "express", datetime(2024, m, 5), True, Decimal(p), Decimal(p), *[Decimal(0)] * 7) for m, p in ((1, 10), (3, 20), (4, 50), (4, 50))]
    kinds = ["bigint", "string", "timestamp_ntz", "boolean", *["decimal(18,2)"] * 9]
    base = spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    found = {(r.calendar_month, r.effect): r.amount for r in profit_bridge(base).collect() if r.amount}
    assert found == {(date(2024, 4, 1), "volume"): 20.0, (date(2024, 4, 1), "quoted_revenue"): 60.0}


def test_lateness_beyond_conditions(spark, odd):
    delivered = [r for r in odd[0] if r.vehicle_found and r.delivery_status == "delivered"]

    def stratum(r):
        return r.traffic_delay_minutes > 0, r.weather_delay_minutes > 0, r.route_deviation_event_count > 0, r.priority == "express"

    shares = {s: sum(r.is_on_time is False for r in rows) / len(rows) for s, rows in grouped(delivered, stratum).items()}
    expected = {}
    for route, rows in grouped(delivered, lambda r: r.route_id).items():
        late, wanted = sum(r.is_on_time is False for r in rows), sum(shares[stratum(r)] for r in rows)
        excess = late / wanted if wanted else None
        low, high = (excess * math.exp(s * 1.96 / math.sqrt(late)) for s in (-1, 1)) if late else (None, None)
        expected[route] = {"delivered_count": len(rows), "late_count": late, "expected_late": wanted, "late_ratio": excess, "ci_low": low, "ci_high": high,
                           "needs_review": low is not None and low > 1}
    assert not differences(catalog.route_residual_lateness(spark, odd[2]).collect(), expected, ("route_id",))


def test_a_route_that_is_always_late_needs_a_review(spark):
    rows = [(route, "delivered", number >= late, 0, 0, None, "standard") for route, late in ((1, 50), (2, 5), (3, 0)) for number in range(50)]
    joined = spark.createDataFrame(rows, "route_id long, delivery_status string, is_on_time boolean, traffic_delay_minutes long, weather_delay_minutes long, "
                                         "route_deviation_event_count long, priority string")
    found = {r.route_id: r for r in route_residual_lateness(joined).collect()}
    assert [found[r].needs_review for r in (1, 2, 3)] == [True, False, False]
    assert found[3].late_ratio == 0 and found[3].ci_low is None


def test_pilot_review_equals_plain_sums(spark, odd):
    rows, routes, folder = odd
    first, length = date(2024, 9, 2), timedelta(weeks=12)

    def period(r):
        day = (r.planned_departure_at + timedelta(hours=3)).date()
        return "before" if first - length <= day < first else "during" if first <= day < first + length else None

    def served(r, priority):
        return r.vehicle_found and r.delivery_status == "delivered" and r.priority == priority

    late = defaultdict(int)
    for r in rows:
        late[r.route_id] += period(r) == "before" and served(r, "express") and r.is_on_time is False
    pilots = {r for r in sorted(late, key=lambda r: (-late[r], r))[:10] if late[r]}
    classes = {r.route_class for r in routes if r.route_id in pilots}
    others = {r.route_id for r in routes if r.route_class in classes} - pilots
    expected = {m: {} for m in ("express_otd", "standard_otd", "group_margin")}
    for side, members in (("pilot", pilots), ("comparison", others)):
        for when in ("before", "during"):
            part = [r for r in rows if r.route_id in members and period(r) == when]
            for priority in ("express", "standard"):
                mine = [r for r in part if served(r, priority)]
                expected[f"{priority}_otd"][f"{side}_{when}"] = ratio(sum(r.is_on_time is True for r in mine), len(mine))
            complete = [r for r in part if r.financial_data_complete]
            expected["group_margin"][f"{side}_{when}"] = ratio(sum(r.delivery_profit for r in complete), sum(r.net_revenue for r in complete))
    found = {r.metric: r for r in catalog.pilot_evaluation(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for metric, groups in expected.items():
        for group, value in groups.items():
            assert found[metric][group] == (value if value is None else pytest.approx(value)), (metric, group)


def deliveries(spark, express, standard=(90, 90), profit=10):
    """Made-up deliveries on pilot route 1 and comparison route 2: express and standard ones on time of 100, before and during."""
    rows = []
    for route in (1, 2):
        for when, day in enumerate((datetime(2024, 1, 1), datetime(2024, 1, 10))):
            for priority, on_time in (("express", express), ("standard", standard)):
                kept = on_time[when] if route == 1 else 90
                earned = Decimal(profit if route == 1 and when else 10)
                rows += [(route, day, True, "delivered", priority, i < kept, True, earned, Decimal(100)) for i in range(100)]
    base = spark.createDataFrame(rows, "route_id long, planned_departure_at timestamp_ntz, vehicle_found boolean, delivery_status string, priority string, "
                                       "is_on_time boolean, financial_data_complete boolean, delivery_profit decimal(18,2), net_revenue decimal(18,2)")
    routes = spark.createDataFrame([(1, "long"), (2, "long"), (3, "short")], "route_id long, route_class string")

    def review(least=100):
        return {r.metric: r for r in pilot_evaluation(base, routes, date(2024, 1, 8), [1], weeks=1, least_express=least).collect()}

    return review


def test_pilot_decisions(spark):
    better = deliveries(spark, (60, 90))
    found = better()
    assert {r.decision for r in found.values()} == {"scale"}
    reach = 1.96 * math.sqrt((0.6 * 0.4 + 3 * 0.9 * 0.1) / 100)
    assert (found["express_otd"].effect, found["express_otd"].ci_low) == (pytest.approx(0.3), pytest.approx(0.3 - reach))
    assert found["group_margin"].ci_low is None
    assert {r.decision for r in better(101).values()} == {"modify"}
    assert {r.decision for r in deliveries(spark, (88, 90))().values()} == {"modify"}
    assert {r.decision for r in deliveries(spark, (60, 90), standard=(90, 87))().values()} == {"stop"}
    assert {r.decision for r in deliveries(spark, (60, 90), profit=7)().values()} == {"stop"}
