"""Declared contracts of the raw source tables.

These values must match the operator's published data contract: table and
column names in stored order, nullable columns, closed category sets,
non-negative and positive measures, plausibility ceilings, references and
business keys.
"""

from __future__ import annotations

# Source tables in the order the exporter writes them.
SOURCE_TABLES = (
    "routes",
    "customer_accounts",
    "drivers",
    "vehicles",
    "transport_orders",
    "deliveries",
    "route_events",
    "maintenance_log",
    "export_batches",
)

# Tables that carry operational rows (the manifest itself is excluded).
DATA_TABLES = SOURCE_TABLES[:-1]

# Declared columns per table, in stored order; the first is the primary key.
COLUMNS = {
    "routes": (
        "route_id", "route_code", "origin_region", "destination_region",
        "standard_distance_km", "standard_transit_hours", "route_class", "is_active",
    ),
    "customer_accounts": (
        "customer_id", "customer_name", "customer_segment", "industry",
        "contract_start_date", "contract_end_date", "default_sla_hours",
        "payment_terms_days", "is_active",
    ),
    "drivers": (
        "driver_id", "driver_code", "hire_date", "experience_years",
        "license_class", "home_region", "employment_status",
    ),
    "vehicles": (
        "vehicle_id", "vehicle_code", "vehicle_type", "capacity_kg",
        "manufacture_year", "fuel_type", "fuel_consumption_l_100km",
        "odometer_at_observation_start_km", "home_region", "service_status",
    ),
    "transport_orders": (
        "order_id", "customer_id", "route_id", "created_at", "requested_pickup_at",
        "promised_delivery_at", "cargo_type", "cargo_weight_kg",
        "distance_planned_km", "quoted_revenue", "priority", "order_status",
    ),
    "deliveries": (
        "delivery_id", "order_id", "driver_id", "vehicle_id", "planned_departure_at",
        "actual_departure_at", "actual_delivery_at", "distance_actual_km",
        "delivery_status", "fuel_cost", "driver_cost", "toll_cost",
        "maintenance_allocated_cost", "other_cost", "penalty_amount",
    ),
    "route_events": (
        "event_id", "delivery_id", "event_at", "event_end_at", "event_type",
        "severity", "delay_minutes", "extra_cost", "region", "notes_code",
    ),
    "maintenance_log": (
        "maintenance_id", "vehicle_id", "maintenance_type", "started_at",
        "completed_at", "odometer_km", "cost_amount", "downtime_hours",
        "issue_category", "maintenance_status",
    ),
    "export_batches": (
        "batch_id", "table_name", "batch_seq", "declared_rows", "currency_code",
        "period_start", "months", "exported_at", "schema_version",
    ),
}

PRIMARY_KEY = {table: cols[0] for table, cols in COLUMNS.items()}

# Columns that may hold NULL; every other column of a data table is required.
NULLABLE = {
    "customer_accounts": ("contract_end_date",),
    "deliveries": (
        "actual_departure_at", "actual_delivery_at", "distance_actual_km",
        "fuel_cost", "driver_cost", "toll_cost", "maintenance_allocated_cost",
        "other_cost", "penalty_amount",
    ),
    "route_events": ("event_end_at", "notes_code"),
    "maintenance_log": ("completed_at", "downtime_hours", "issue_category"),
}


def required_columns(table: str) -> tuple[str, ...]:
    skip = set(NULLABLE.get(table, ()))
    return tuple(c for c in COLUMNS[table] if c not in skip)


# Closed category sets per (table, column).
CATEGORIES = {
    ("customer_accounts", "customer_segment"): ("small", "medium", "enterprise"),
    ("routes", "route_class"): ("regional", "interregional", "long_haul"),
    ("drivers", "license_class"): ("b", "c", "ce"),
    ("drivers", "employment_status"): ("active", "leave", "terminated"),
    ("vehicles", "vehicle_type"): ("van", "truck", "refrigerated_truck"),
    ("vehicles", "fuel_type"): ("diesel", "petrol", "electric", "hybrid"),
    ("vehicles", "service_status"): ("active", "maintenance", "retired"),
    ("transport_orders", "cargo_type"): ("general", "fragile", "refrigerated"),
    ("transport_orders", "priority"): ("standard", "express"),
    ("transport_orders", "order_status"): ("created", "assigned", "completed", "cancelled"),
    ("deliveries", "delivery_status"): ("planned", "in_transit", "delivered", "failed", "cancelled"),
    ("route_events", "event_type"): (
        "traffic", "weather", "loading_delay", "unloading_delay", "breakdown", "route_deviation",
    ),
    ("route_events", "severity"): ("low", "medium", "high"),
    ("maintenance_log", "maintenance_type"): ("scheduled", "repair", "inspection"),
    ("maintenance_log", "maintenance_status"): ("scheduled", "in_progress", "completed", "cancelled"),
}

# Measures that must be finite and >= 0.
NON_NEGATIVE = {
    "customer_accounts": ("payment_terms_days",),
    "drivers": ("experience_years",),
    "vehicles": ("odometer_at_observation_start_km",),
    "transport_orders": ("quoted_revenue",),
    "deliveries": (
        "fuel_cost", "driver_cost", "toll_cost", "maintenance_allocated_cost",
        "other_cost", "penalty_amount",
    ),
    "route_events": ("delay_minutes", "extra_cost"),
    "maintenance_log": ("odometer_km", "cost_amount", "downtime_hours"),
}

# Measures that must be finite and > 0.
POSITIVE = {
    "customer_accounts": ("default_sla_hours",),
    "routes": ("standard_distance_km", "standard_transit_hours"),
    "vehicles": ("capacity_kg", "fuel_consumption_l_100km"),
    "transport_orders": ("cargo_weight_kg", "distance_planned_km"),
    "deliveries": ("distance_actual_km",),
}

# Plausibility ceilings: a value strictly above is a warning.
CEILINGS = {
    ("routes", "standard_distance_km"): 15_000,
    ("routes", "standard_transit_hours"): 500,
    ("vehicles", "capacity_kg"): 100_000,
    ("vehicles", "fuel_consumption_l_100km"): 200,
    ("vehicles", "odometer_at_observation_start_km"): 5_000_000,
    ("transport_orders", "cargo_weight_kg"): 100_000,
    ("transport_orders", "distance_planned_km"): 15_000,
    ("transport_orders", "quoted_revenue"): 10_000_000,
    ("deliveries", "distance_actual_km"): 20_000,
    ("deliveries", "fuel_cost"): 5_000_000,
    ("deliveries", "driver_cost"): 5_000_000,
    ("deliveries", "toll_cost"): 5_000_000,
    ("deliveries", "maintenance_allocated_cost"): 5_000_000,
    ("deliveries", "other_cost"): 5_000_000,
    ("deliveries", "penalty_amount"): 10_000_000,
    ("route_events", "delay_minutes"): 43_200,
    ("route_events", "extra_cost"): 5_000_000,
    ("maintenance_log", "odometer_km"): 5_000_000,
    ("maintenance_log", "cost_amount"): 10_000_000,
    ("maintenance_log", "downtime_hours"): 10_000,
}

# Earliest plausible vehicle build year.
MIN_BUILD_YEAR = 1980

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("transport_orders", "customer_id", "customer_accounts", "customer_id"),
    ("transport_orders", "route_id", "routes", "route_id"),
    ("deliveries", "order_id", "transport_orders", "order_id"),
    ("deliveries", "driver_id", "drivers", "driver_id"),
    ("deliveries", "vehicle_id", "vehicles", "vehicle_id"),
    ("route_events", "delivery_id", "deliveries", "delivery_id"),
    ("maintenance_log", "vehicle_id", "vehicles", "vehicle_id"),
)

# Natural keys that must not repeat among complete key values.
BUSINESS_KEYS = (
    ("customer_accounts", ("customer_name",)),
    ("routes", ("route_code",)),
    ("routes", ("origin_region", "destination_region", "route_class")),
    ("drivers", ("driver_code",)),
    ("vehicles", ("vehicle_code",)),
    ("deliveries", ("order_id",)),
    ("route_events", ("delivery_id", "event_at", "event_type")),
)

# Allowed (order_status, delivery_status) pairs.
STATUS_PAIRS = (
    ("assigned", "planned"),
    ("assigned", "in_transit"),
    ("completed", "delivered"),
    ("completed", "failed"),
    ("cancelled", "cancelled"),
)

# Fields a delivered row must carry.
DELIVERED_REQUIRED = (
    "actual_departure_at", "actual_delivery_at", "distance_actual_km", "fuel_cost",
    "driver_cost", "toll_cost", "maintenance_allocated_cost", "other_cost",
    "penalty_amount",
)

# Ordered column pairs (left, right, strict) per table.
CHRONOLOGY = (
    ("transport_orders", "created_at", "requested_pickup_at", False),
    ("transport_orders", "requested_pickup_at", "promised_delivery_at", True),
    ("deliveries", "actual_departure_at", "actual_delivery_at", False),
    ("route_events", "event_at", "event_end_at", False),
    ("maintenance_log", "started_at", "completed_at", False),
)

# Delivery cost columns that make up the direct cost of a trip.
COST_COLUMNS = (
    "fuel_cost", "driver_cost", "toll_cost", "maintenance_allocated_cost", "other_cost",
)

CURRENCY = "RUB"
OPEN_TRIP_HOURS = 12
OVERLOAD_WARN_RATIO = "1.05"
