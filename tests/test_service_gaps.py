"""The last service before each departure, on hand-made rows and against a search over all services."""

from datetime import datetime, timedelta
from decimal import Decimal

from wayline import catalog
from wayline.plans.service_gaps import maintenance_gap_features
from wayline.sources.maintenance import coerce_maintenance

BEGAN = datetime(2023, 12, 31, 21)  # local midnight


def at(day, hour=0):
    return BEGAN + timedelta(days=day, hours=hour)


def features(spark, trips, visits, odometers=((1, "1000.00"),)):
    performance = spark.createDataFrame([(i, v, s, a, b, km and Decimal(km), 0) for i, v, s, a, b, km in trips],
                                        "delivery_id long, vehicle_id long, delivery_status string, actual_departure_at timestamp_ntz, "
                                        "actual_delivery_at timestamp_ntz, distance_actual_km decimal(10,2), breakdown_event_count long")
    log = spark.createDataFrame([(i, v, k, done, km and Decimal(km), s) for i, v, k, done, km, s in visits],
                                "maintenance_id long, vehicle_id long, maintenance_type string, completed_at timestamp_ntz, odometer_km decimal(12,2), "
                                "maintenance_status string")
    vehicles = spark.createDataFrame([(v, Decimal(km)) for v, km in odometers], "vehicle_id long, odometer_at_observation_start_km decimal(12,2)")
    batches = spark.createDataFrame([("2024-02-01",), ("2024-01-01",)], "d string").selectExpr("cast(d as date) as period_start")
    found = maintenance_gap_features(performance, log, vehicles, batches).collect()
    return {r.delivery_id: (r.last_maintenance_id, r.last_maintenance_type, r.days_since_last_maintenance, r.km_since_last_maintenance) for r in found}


def test_distance_and_days_since_the_last_service(spark):
    trips = [
        (1, 1, "delivered", at(1), at(2), "100.00"),
        (2, 1, "delivered", at(2), at(3), "50.00"),      # departs as trip 1 arrives
        (3, 1, "failed", at(40), at(41), "70.00"),       # its km never count
        (4, 1, "delivered", at(45), at(44), "9.00"),     # seems to arrive before it departs
        (5, 1, "delivered", at(50), at(51), "-5.00"),
        (6, 1, "delivered", None, at(52), "8.00"),
        (7, 1, "delivered", at(100), at(101), None),
        (8, 2, "delivered", at(1), at(2), "100.00"),     # never serviced
    ]
    visits = [
        (10, 1, "repair", at(-5), "900.00", "completed"), (11, 1, "scheduled", at(3), None, "completed"), (12, 1, "Repair ", at(3), "1.00", "completed"),
        (13, 1, "repair", at(42), "1.00", "cancelled"), (14, 1, "repair", at(100), None, "completed"), (15, 2, "repair", at(9), None, "completed"),
        (16, 1, "repair", None, None, "completed")]
    found = features(spark, trips, visits)
    assert found == {
        1: (10, "repair", 6.0, Decimal("100.00")),
        2: (10, "repair", 7.0, Decimal("200.00")),
        3: (12, "Repair ", 37.0, Decimal("0.00")),       # the arrival at the moment of the service came before it; ties take the larger id
        4: (12, "Repair ", 42.0, Decimal("0.00")),
        5: (12, "Repair ", 47.0, Decimal("9.00")),
        7: (14, "repair", 0.0, Decimal("0.00")),
        8: (None, None, None, None)}


def test_an_early_service_without_a_reading_gives_no_distance(spark):
    trips = [(1, 1, "delivered", at(1), at(2), "100.00")]
    assert features(spark, trips, [(10, 1, "repair", at(0, -1), None, "completed")])[1] == (10, "repair", 1 + 1 / 24, None)
    assert features(spark, trips, [(10, 1, "repair", at(0), None, "completed")])[1] == (10, "repair", 1.0, Decimal("0.00"))
    assert features(spark, [], []) == {}


def test_features_equal_a_search_over_all_services(spark, data_root):
    folder = f"{data_root}/odd"
    trips = catalog.delivery_performance(spark, folder).collect()
    services, arrivals = {}, {}
    for r in coerce_maintenance(spark.read.parquet(f"{folder}/maintenance_log.parquet")).dropDuplicates(["maintenance_id"]).collect():
        if r.maintenance_status == "completed" and r.completed_at:
            services.setdefault(r.vehicle_id, []).append(r)
    for t in trips:
        if t.delivery_status == "delivered" and t.actual_delivery_at and (t.distance_actual_km or 0) > 0:
            arrivals.setdefault(t.vehicle_id, []).append(t)
    odometer = {r.vehicle_id: r.odometer_at_observation_start_km for r in spark.read.parquet(f"{folder}/vehicles.parquet").collect()}
    found = {r.delivery_id: r for r in catalog.maintenance_gap_features(spark, folder).collect()}
    assert found.keys() == {t.delivery_id for t in trips if t.actual_departure_at}
    for t in trips:
        if not t.actual_departure_at:
            continue
        row = found[t.delivery_id]
        last = max((s for s in services.get(t.vehicle_id, ()) if s.completed_at <= t.actual_departure_at),
                   key=lambda s: (s.completed_at, s.maintenance_id), default=None)
        assert row.last_maintenance_id == (last and last.maintenance_id)
        if last:
            km = sum((o.distance_actual_km for o in arrivals.get(t.vehicle_id, ()) if o.delivery_id != t.delivery_id
                      and last.completed_at < o.actual_delivery_at <= t.actual_departure_at), Decimal(0))
            if last.completed_at < BEGAN:
                km = None if last.odometer_km is None else km + odometer[t.vehicle_id] - last.odometer_km
            assert row.km_since_last_maintenance == km
