"""Summaries, dashboards, rankings and modelling tables against plain loops over the delivery marts, on a table with odd rows."""

from collections import defaultdict

import pytest
from measures import differences, grouped, mean, money, month, local, percentile, ratio, service, total

from wayline import catalog


class Given:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.trips, self.books = (getattr(catalog, n)(spark, folder).collect() for n in ("delivery_performance", "delivery_financial"))
        self.months, self.vehicle_months = (getattr(catalog, n)(spark, folder).collect() for n in ("customer_monthly", "vehicle_reliability"))
        self.book = {b.delivery_id: b for b in self.books}
        self.customers, self.vehicles = self.table("customer_accounts", "customer_id"), self.table("vehicles", "vehicle_id")

    def table(self, name, key):
        return {r[key]: r for r in self.spark.read.parquet(f"{self.folder}/{name}.parquet").collect()}

    def result(self, name):
        return getattr(catalog, name)(self.spark, self.folder).collect()

    def both(self, trips):
        return {**service(trips), **money([self.book[t.delivery_id] for t in trips])}


@pytest.fixture(scope="module")
def given(spark, data_root):
    return Given(spark, f"{data_root}/odd")


def slight_overload(trip):
    return trip.capacity_utilization is not None and 1 < trip.capacity_utilization <= 1.05


@pytest.mark.parametrize("name, column, key", [
    ("monthly_summary", "calendar_month", lambda t: month(t.planned_departure_at)),
    ("daily_summary", "calendar_date", lambda t: local(t.planned_departure_at).date()),
    ("priority_summary", "priority", lambda t: t.priority)])
def test_summaries_of_deliveries(given, name, column, key):
    assert differences(given.result(name), {k: given.both(trips) for k, trips in grouped(given.trips, key).items()}, [column]) == []


def test_route_summary_and_rankings(given):
    found = given.result("route_summary")
    routes, trips, books = given.table("routes", "route_id"), grouped(given.trips, lambda t: t.route_id), grouped(given.books, lambda b: b.route_id)
    expected = {r: {**service(trips[r]), **money(books[r])} for r in trips if r in routes}
    labels = {r.route_id: {c: r[c] for c in ("route_code", "origin_region", "destination_region")} for r in found}
    assert differences(found, {r: {**m, **labels.get(r, {})} for r, m in expected.items()}, ["route_id"]) == []
    stored = {tuple(r[c] for c in ("route_id", "route_code", "origin_region", "destination_region"))
              for r in given.spark.read.parquet(f"{given.folder}/routes.parquet").collect()}
    assert {(r, *row.values()) for r, row in labels.items()} <= stored
    lists = {"highest_loss": ("loss_amount", -1, "deliveries_count", 0), "lowest_margin": ("group_margin_pct", 1, "deliveries_count", 30),
             "lowest_otd": ("on_time_delivery_rate", 1, "delivered_count", 30), "highest_p90": ("p90_delay_minutes", -1, "delivered_count", 30),
             "most_breakdowns": ("breakdown_deliveries", -1, "deliveries_count", 30)}
    assert ranked(given.result("route_rankings"), "route_id", "sample_size") == {
        name: top(found, "route_id", measure, sign, sample, floor) for name, (measure, sign, sample, floor) in lists.items()}


def top(rows, key, measure, sign, sample, floor=0, limit=10):
    kept = [r for r in rows if r[sample] is not None and r[sample] >= floor]
    kept.sort(key=lambda r: (r[measure] is None, sign * float(r[measure] or 0), -float(r[sample]), r[key]))
    return [(i + 1, r[key], None if r[measure] is None else float(r[measure]), float(r[sample])) for i, r in enumerate(kept[:limit])]


def ranked(rows, key, sample):
    lists = grouped(sorted(rows, key=lambda r: r.rank), lambda r: r.list_name)
    return {name: [(r.rank, r[key], r.measure_value, float(r[sample])) for r in own] for name, own in lists.items()}


def test_customer_summary_and_watchlists(given):
    trips, expected = grouped(given.trips, lambda t: t.customer_id), {}
    for customer, rows in grouped(given.months, lambda m: m.customer_id).items():
        if customer in given.customers:
            sums = {c: total(rows, c) for c in ("orders_count", "deliveries_count", "delivered_count", "failed_count", "cancelled_count", "total_net_revenue",
                                                "total_delivery_profit", "loss_making_deliveries", "loss_amount")}
            n, own = sums["deliveries_count"], given.customers[customer]
            expected[customer] = {
                **sums, "customer_name": own.customer_name, "customer_segment": own.customer_segment, "failed_rate": ratio(sums["failed_count"], n),
                "group_margin_pct": ratio(sums["total_delivery_profit"], sums["total_net_revenue"]),
                "express_share": ratio(sum(r.orders_count * r.express_order_share for r in rows), sums["orders_count"]),
                "loading_delay_count": total(rows, "loading_delay_delivery_count"), "breakdown_count": total(rows, "breakdown_delivery_count"),
                "on_time_delivery_rate": service(trips[customer])["on_time_delivery_rate"],
                "volume_band": "small_sample" if n < 30 else "medium_sample" if n < 90 else "large_sample"}
    found = given.result("customer_summary")
    assert differences(found, expected, ["customer_id"]) == []
    large, negative = [r for r in found if r.volume_band == "large_sample"], [r for r in found if (r.group_margin_pct or 0) < 0]
    small = sorted((r for r in found if r.volume_band == "small_sample"), key=lambda r: (r.deliveries_count, r.customer_id))
    lists = {"highest_loss": top(found, "customer_id", "loss_amount", -1, "deliveries_count"),
             "negative_margin": top(negative, "customer_id", "group_margin_pct", 1, "deliveries_count"),
             "large_low_margin": top(large, "customer_id", "group_margin_pct", 1, "deliveries_count"),
             "high_express": top(found, "customer_id", "express_share", -1, "deliveries_count"),
             "small_sample": [(i + 1, r.customer_id, float(r.deliveries_count), float(r.deliveries_count)) for i, r in enumerate(small)]}
    assert ranked(given.result("customer_watchlists"), "customer_id", "deliveries_count") == {k: v for k, v in lists.items() if v}


def test_headline_figures(given):
    complete = money(given.books)
    expected = {**service(given.trips), **complete, "orders_count": total(given.months, "orders_count"),
                "operational_overload_count": sum(map(slight_overload, given.trips)), "breakdown_count": total(given.vehicle_months, "breakdown_count")}
    kpis = given.result("baseline_kpis")
    assert len(kpis) == 1 and differences(kpis, {kpis[0].orders_count: expected}, ["orders_count"]) == []
    pairs = [(t, given.book[t.delivery_id]) for t in given.trips]
    books = [b for _, b in pairs]
    overview = given.result("executive_overview")
    assert differences(overview, {len(pairs): {
        **service(given.trips), "total_net_revenue": total(books, "net_revenue"), "total_delivery_profit": total(books, "delivery_profit"),
        "group_margin_pct": ratio(total(books, "delivery_profit"), total(books, "net_revenue")), "loss_making_rate": mean(b.is_loss_making for b in books),
        "on_time_delivery_rate": mean(t.is_on_time for t in given.trips if t.delivery_status == "delivered")}}, ["deliveries_count"]) == []

    def on_time(priority):
        return mean(t.is_on_time for t in given.trips if t.delivery_status == "delivered" and t.priority == priority)

    loading, heavy = [t for t in given.trips if t.loading_delay_minutes > 0], [t.capacity_utilization for t in given.trips if (t.capacity_utilization or 0) > 1]
    broken, whole = [b for t, b in pairs if t.breakdown_event_count > 0], [b for t, b in pairs if t.breakdown_event_count == 0]
    done = [b for b in given.books if b.financial_data_complete]
    rows = {
        "R1_express": (sum(t.priority == "express" for t in given.trips), on_time("express"), on_time("standard")),
        "R2_breakdown": (len(broken), mean(b.is_loss_making for b in broken), mean(b.is_loss_making for b in whole)),
        "R3_clients": (len({b.customer_id for b in done}), complete["group_margin_pct"], mean(b.is_loss_making for b in done)),
        "R4_loading": (len(loading), mean(t.loading_delay_minutes for t in given.trips), mean(t.is_on_time for t in given.trips if t.delivery_status == "delivered")),
        "R5_maintenance": (total(given.vehicle_months, "maintenance_events"), mean(m.breakdowns_per_10k_km for m in given.vehicle_months),
                           mean(m.late_delivery_rate for m in given.vehicle_months)),
        "R6_overload": (len(heavy), mean(heavy), max(heavy))}
    assert differences(given.result("kpi_guardrails"), {k: dict(zip(("sample_size", "primary_kpi", "guardrail"), v)) for k, v in rows.items()},
                       ["recommendation_id"]) == []


def deviations(given):
    events = given.spark.read.parquet(f"{given.folder}/route_events.parquet").where("event_type = 'route_deviation'").select("delivery_id").distinct()
    return {r.delivery_id for r in events.collect()}


def test_event_comparisons(given):
    detours = deviations(given)
    costs = {b.delivery_id: b.event_extra_cost for b in given.books}
    kinds = {"any_event": lambda t: t.event_count > 0, "loading_delay": lambda t: t.loading_delay_minutes > 0, "traffic": lambda t: t.traffic_delay_minutes > 0,
             "weather": lambda t: t.weather_delay_minutes > 0, "breakdown": lambda t: t.breakdown_event_count > 0,
             "route_deviation": lambda t: t.delivery_id in detours}
    expected = {}
    for kind, test in kinds.items():
        sides = {side: [t for t in given.trips if test(t) == (side == "with")] for side in ("with", "without")}
        rates = {}
        for side, trips in sides.items():
            own, delivered = service(trips), [t for t in trips if t.delivery_status == "delivered"]
            rates[side] = ratio(sum(t.is_on_time is False for t in delivered), len(delivered))
            books = [given.book[t.delivery_id] for t in trips]
            known = [costs[t.delivery_id] for t in trips if costs[t.delivery_id] is not None]
            expected[kind, side] = {**own, "late_delivery_rate": rates[side], "event_extra_cost": sum(known) if known else None,
                                    "average_delivery_profit": mean(b.delivery_profit for b in books if b.financial_data_complete),
                                    "profit_missing_rate": mean(b.delivery_profit is None for b in books), "delay_missing_rate": mean(t.delay_minutes is None for t in trips)}
        for side in sides:
            expected[kind, side] |= {"late_rate_absolute_difference": rates["with"] - rates["without"], "late_rate_relative_ratio": ratio(rates["with"], rates["without"])}
    assert differences(given.result("event_comparisons"), expected, ["event_type", "comparison_group"]) == []


def test_profitability_segments_and_histogram(given):
    groups = defaultdict(list)
    for t in given.trips:
        if t.customer_id in given.customers:
            book = given.book[t.delivery_id]
            for dimension, segment in (("priority", t.priority), ("customer_segment", given.customers[t.customer_id].customer_segment),
                                       ("breakdown", "with" if t.breakdown_event_count > 0 else "without"), ("overload", "with" if slight_overload(t) else "without")):
                groups[dimension, segment].append(book)
    expected = {k: {**money(books), "deliveries_count": len(books)} for k, books in groups.items()}
    assert differences(given.result("profitability_segments"), expected, ["dimension", "segment"]) == []
    profits = [float(b.delivery_profit) for b in given.books if b.financial_data_complete]
    low, high = percentile(profits, 0.01), percentile(profits, 0.99)
    width = (high - low) / 35
    bins = {b: {"bin_low": low + (b - 1) * width, "bin_high": low + b * width, "count": 0, "outside_count": sum(not low <= p <= high for p in profits)} for b in range(1, 36)}
    for p in profits:
        bins[min(35, 1 + int((min(max(p, low), high) - low) / width))]["count"] += 1
    assert differences(given.result("profit_histogram"), bins, ["bin"]) == []


def test_vehicle_summaries_and_rankings(given):
    began = min(r.period_start for r in given.table("export_batches", "batch_id").values()).year
    expected = {}
    for vehicle, rows in grouped(given.vehicle_months, lambda m: m.vehicle_id).items():
        if vehicle in given.vehicles:
            own = given.vehicles[vehicle]
            sums = {c: total(rows, c) for c in ("deliveries_count", "delivered_count", "actual_distance_km", "trip_hours", "breakdown_count", "breakdown_deliveries",
                                                "maintenance_events", "scheduled_maintenance_events", "repair_events", "maintenance_cost", "downtime_hours")}
            expected[vehicle] = {**sums, "vehicle_code": own.vehicle_code, "vehicle_type": own.vehicle_type, "vehicle_age_years": began - own.manufacture_year,
                                 **breakdown_rates(sums),
                                 "average_capacity_utilization": ratio(sum((r.average_capacity_utilization or 0) * r.deliveries_count for r in rows), sums["deliveries_count"]),
                                 "late_delivery_rate": ratio(sum((r.late_delivery_rate or 0) * r.delivered_count for r in rows), sums["delivered_count"])}
    found = given.result("vehicle_summary")
    assert differences(found, expected, ["vehicle_id"]) == []

    def whole(rows):
        sums = {c: total(rows, c) for c in ("deliveries_count", "actual_distance_km", "trip_hours", "breakdown_count", "maintenance_events", "maintenance_cost", "downtime_hours")}
        return {"vehicles_count": len(rows), **sums, **breakdown_rates(sums)}

    assert differences(given.result("vehicle_type_summary"), {k: whole(v) for k, v in grouped(found, lambda r: r.vehicle_type).items()}, ["vehicle_type"]) == []
    bands = grouped([r for r in found if r.vehicle_age_years > -1], lambda r: "0–3 years" if r.vehicle_age_years <= 3 else "4–7 years" if r.vehicle_age_years <= 7 else "8+ years")
    assert differences(given.result("vehicle_age_summary"), {k: whole(v) for k, v in bands.items()}, ["age_band"]) == []
    lists = {"most_breakdowns": top(found, "vehicle_id", "breakdown_count", -1, "deliveries_count"),
             "highest_rate": top(found, "vehicle_id", "breakdowns_per_10k_km", -1, "actual_distance_km", 10_000)}
    assert ranked(given.result("vehicle_rankings"), "vehicle_id", "sample_size") == {k: v for k, v in lists.items() if v}
    fleet = given.result("fleet_reliability")
    months = {(m.vehicle_id, m.calendar_month): {**m.asDict(), "vehicle_type": given.vehicles[m.vehicle_id].vehicle_type} for m in given.vehicle_months if m.vehicle_id in given.vehicles}
    assert differences(fleet, months, ["vehicle_id", "calendar_month"]) == []
    assert [tuple(r[c] for c in ("breakdown_count", "vehicle_id", "calendar_month")) for r in fleet] == sorted(
        (tuple(r[c] for c in ("breakdown_count", "vehicle_id", "calendar_month")) for r in fleet), key=lambda r: (-r[0], r[1], r[2]))


def breakdown_rates(sums):
    rates = (("breakdowns_per_10k_km", "actual_distance_km", 10_000), ("breakdowns_per_1000_trip_hours", "trip_hours", 1_000))
    return {name: None if not sums[over] else ratio(sums["breakdown_count"], sums[over]) * scale for name, over, scale in rates}


def test_modelling_tables(given):
    detours, routes, expected = deviations(given), given.table("routes", "route_id"), {}
    stored = grouped(given.spark.read.parquet(f"{given.folder}/routes.parquet").select("route_id", "route_class").distinct().collect(), lambda r: r.route_id)
    classes = {route: rows[0].route_class for route, rows in stored.items() if len(rows) == 1}  # some routes have two different rows
    for t in given.trips:
        if t.customer_id in given.customers and t.route_id in routes:
            book, vehicle, done = given.book[t.delivery_id], given.vehicles[t.vehicle_id], t.delivery_status == "delivered"
            expected[t.delivery_id] = {
                **book.asDict(), **t.asDict(), "is_late": int(not t.is_on_time) if done and t.is_on_time is not None else None,
                "distance_planned_1000km": float(t.distance_planned_km) / 1000, "has_loading_delay": int(t.loading_delay_minutes > 0),
                "has_traffic": int(t.traffic_delay_minutes > 0), "has_weather": int(t.weather_delay_minutes > 0), "has_breakdown": int(t.breakdown_event_count > 0),
                "has_route_deviation": int(t.delivery_id in detours), "operational_overload": None if t.capacity_utilization is None else int(slight_overload(t)),
                "is_loss_making": None if book.is_loss_making is None else int(book.is_loss_making), "vehicle_type": vehicle.vehicle_type,
                "manufacture_year": vehicle.manufacture_year, "customer_segment": given.customers[t.customer_id].customer_segment,
                **({"route_class": classes[t.route_id]} if t.route_id in classes else {}), "calendar_month": month(t.planned_departure_at).isoformat()}
    assert differences(given.result("delivery_features"), expected, ["delivery_id"]) == []
    expected = {}
    for vehicle, rows in grouped(sorted(given.vehicle_months, key=lambda m: m.calendar_month), lambda m: m.vehicle_id).items():
        before = 0
        for m in rows if vehicle in given.vehicles else ():
            own = given.vehicles[vehicle]
            expected[vehicle, m.calendar_month] = {
                **m.asDict(), "vehicle_type": own.vehicle_type, "vehicle_age_years": m.calendar_month.year - own.manufacture_year,
                "lag_scheduled_maintenance_events": before, "had_scheduled_maintenance_previous_month": int(before > 0)}
            before = m.scheduled_maintenance_events
    assert differences(given.result("vehicle_month_features"), expected, ["vehicle_id", "calendar_month"]) == []
