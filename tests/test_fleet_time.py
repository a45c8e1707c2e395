"""Hours of vehicles and days to their next breakdown, on hand-made rows and against plain loops."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from measures import differences, month

from wayline import catalog
from wayline.plans.fleet_time import fleet_availability, time_to_breakdown
from wayline.plans.warehouse import Warehouse

BEGAN = datetime(2023, 12, 31, 21)  # local midnight
ENDLESS = datetime(9999, 12, 31, 23)


def at(day, hour=0):
    return BEGAN + timedelta(days=day, hours=hour)


def batches(spark, months=2):
    return spark.createDataFrame([(date(2024, 1, 1), months), (date(2024, 2, 1), 1)], "period_start date, months int")


def log(spark, rows):
    return spark.createDataFrame([(i, v, k, s, e, h and Decimal(h), status) for i, v, k, s, e, h, status in rows],
                                 "maintenance_id long, vehicle_id long, maintenance_type string, started_at timestamp_ntz, completed_at timestamp_ntz, "
                                 "downtime_hours decimal(10,2), maintenance_status string")


def trips(spark, rows):
    return spark.createDataFrame(rows, "delivery_id long, vehicle_id long, driver_id long, actual_departure_at timestamp_ntz, actual_delivery_at timestamp_ntz")


def test_hours_are_split_by_month_and_overlaps_count_once(spark):
    vehicles = spark.createDataFrame([(1,), (2,), (3,)], "vehicle_id long")
    driven = trips(spark, [
        (1, 1, 1, at(-1), at(0, 10)),            # began before the period
        (2, 1, 1, at(0, 5), at(0, 12)),          # overlaps the first
        (3, 1, 1, at(30, 12), at(31, 12)),       # across the end of January
        (4, 1, 1, at(40), None),                 # open trips last 12 hours
        (5, 1, 1, at(50), at(49)),               # ends before it starts
        (6, 9, 1, at(1), at(2)),                 # unknown vehicle
        (7, 2, 1, at(59), ENDLESS)])
    visits = log(spark, [
        (1, 1, "repair", at(0, 11), at(0, 14), "6.00", "completed"), (2, 1, "repair", at(0, 13), at(0, 16), None, "planned"),
        (3, 1, "repair", at(45), None, None, "planned"), (1, 1, "repair", at(0, 11), at(0, 14), "6.00", "completed")])
    found = {(r.vehicle_id, r.calendar_month.month): tuple(r)[2:] for r in fleet_availability(vehicles, driven, visits, batches(spark)).collect()}
    assert found == {
        (1, 1): (744.0, 23.0, 5.0, 716.0, 6 / 744), (1, 2): (696.0, 24.0, 0.0, 672.0, None),
        (2, 1): (744.0, 0.0, 0.0, 744.0, 0.0), (2, 2): (696.0, 24.0, 0.0, 672.0, 0.0),
        (3, 1): (744.0, 0.0, 0.0, 744.0, 0.0), (3, 2): (696.0, 0.0, 0.0, 696.0, 0.0)}
    assert fleet_availability(vehicles, driven, visits, batches(spark).limit(0)).collect() == []


def test_hours_equal_a_union_of_intervals(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/odd")
    busy, downtime = defaultdict(lambda: ([], [])), defaultdict(list)
    for v in wh.maintenance.dropDuplicates(["maintenance_id"]).collect():
        if v.vehicle_id is not None and v.started_at:
            busy[v.vehicle_id][0].append((v.started_at, v.completed_at or v.started_at))
            downtime[v.vehicle_id, month(v.started_at)].append(v.downtime_hours)
    for t in wh.clean_deliveries.where("actual_departure_at is not null").collect():
        busy[t.vehicle_id][1].append((t.actual_departure_at, t.actual_delivery_at or t.actual_departure_at + timedelta(hours=12)))

    def covered(intervals, opens, closes):
        total, reached = timedelta(0), opens
        for start, end in sorted(intervals):
            start, end = max(start, reached), min(end, closes)
            if start < end:
                total, reached = total + (end - start), end
        return total / timedelta(hours=1)

    declared = wh.table("export_batches").collect()
    began, months = min(r.period_start for r in declared), max(r.months for r in declared)
    firsts = [date(began.year + (began.month - 1 + i) // 12, (began.month - 1 + i) % 12 + 1, 1) for i in range(months + 1)]
    expected = {}
    for vehicle in {r.vehicle_id for r in wh.table("vehicles").collect()}:
        visits, driven = busy[vehicle]
        for first, following in zip(firsts, firsts[1:]):
            opens, closes = (datetime.combine(d, datetime.min.time()) - timedelta(hours=3) for d in (first, following))
            period, serviced = (closes - opens) / timedelta(hours=1), covered(visits, opens, closes)
            both, known = covered(visits + driven, opens, closes), [d for d in downtime[vehicle, first] if d is not None]
            rate = (float(sum(known)) / period if known else None) if downtime[vehicle, first] else 0.0
            expected[vehicle, first] = {"period_hours": period, "maintenance_hours": serviced, "trip_hours": both - serviced, "idle_hours": period - both,
                                        "maintenance_downtime_rate": rate}
    assert not differences(catalog.fleet_availability(spark, f"{data_root}/odd").collect(), expected, ("vehicle_id", "calendar_month"))


def test_survival_after_services(spark):
    visits = log(spark, [(i, v, k, None, done, None, status) for i, v, k, done, status in (
        (1, 1, "repair", at(1), "completed"), (2, 1, "repair", at(5), "completed"), (3, 2, "repair", at(0), "completed"), (4, 3, "repair", at(-1), "completed"),
        (5, 4, "repair", at(1), "planned"), (6, 5, "tyres", at(10), "completed"), (7, 5, "tyres", at(10), "completed"), (8, 6, "tyres", at(58), "completed"))])
    events = spark.createDataFrame([(i, d, t, kind) for i, d, t, kind in (
        (1, 1, at(1), "breakdown"),             # not after the service
        (2, 1, at(5), "breakdown"),             # at the moment of the next service, so it ends the time before
        (3, 2, at(40, 23), "breakdown"), (3, 2, at(40, 23), "breakdown"), (4, 2, at(41), "breakdown"), (5, 2, at(3), "traffic"),
        (6, 3, at(4), "breakdown"), (7, 99, at(4), "breakdown"),
        (8, 5, at(60), "breakdown"), (9, 6, at(61), "breakdown"))], "event_id long, delivery_id long, event_at timestamp_ntz, event_type string")
    driven = trips(spark, [(d, d, 1, None, None) for d in range(1, 7)])
    found = sorted(tuple(r) for r in time_to_breakdown(driven, events, visits, batches(spark)).collect())
    # Repairs last 4 days (broken), 55 (still running at the end) and 40 (broken); tyres 0 and 50 (broken as the period ends) and 2.
    assert found == [("repair", 4, 3, 1, pytest.approx(2 / 3)), ("repair", 40, 2, 1, pytest.approx(1 / 3)), ("tyres", 50, 1, 1, 0.0)]


def test_survival_equals_a_search_over_all_breakdowns(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    declared = wh.table("export_batches").collect()
    began, months = min(r.period_start for r in declared), max(r.months for r in declared)
    opens = datetime.combine(began, datetime.min.time()) - timedelta(hours=3)
    closes = datetime(began.year + (began.month - 1 + months) // 12, (began.month - 1 + months) % 12 + 1, began.day) - timedelta(hours=3)
    owner = {t.delivery_id: t.vehicle_id for t in wh.clean_deliveries.collect()}
    broken, services = defaultdict(list), defaultdict(list)
    for e in wh.table("route_events").where("event_type = 'breakdown'").collect():
        broken[owner.get(e.delivery_id)].append(e.event_at)
    for s in wh.maintenance.dropDuplicates(["maintenance_id"]).collect():
        if s.maintenance_status == "completed" and s.vehicle_id is not None and s.completed_at and opens <= s.completed_at < closes:
            services[s.vehicle_id].append((s.completed_at, s.maintenance_id, s.maintenance_type))
    episodes = defaultdict(list)
    for vehicle, done in services.items():
        done.sort()
        for (start, _, kind), end in zip(done, [d[0] for d in done[1:]] + [closes]):
            first = min((b for b in broken[vehicle] if start < b <= end), default=None)
            episodes[kind].append((((first or end) - start).days, first is not None))
    expected = {}
    for kind, ended in episodes.items():
        survival = 1.0
        for day in sorted({d for d, broke in ended if broke}):
            risk, count = sum(d >= day for d, _ in ended), sum(broke and d == day for d, broke in ended)
            survival *= 1 - count / risk
            expected[kind, day] = {"at_risk": risk, "breakdowns": count, "survival": survival}
    assert expected and not differences(catalog.time_to_breakdown(spark, sf0001).collect(), expected, ("maintenance_type", "day"))
