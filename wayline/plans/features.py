"""Modelling tables for the hypothesis studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.columns import LOCAL_ZONE, flag01, local_month
from wayline.plans.marts import typed_select


def first_per_key(frame: DataFrame, key: str) -> DataFrame:
    """One row per key: the smallest row in column order, so the pick is stable."""
    others = [F.col(c).asc_nulls_last() for c in frame.columns if c != key]
    order = Window.partitionBy(key).orderBy(*others)
    return frame.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")


def overload_flag(utilization: str = "capacity_utilization"):
    """Slight overload: utilisation in (1, 1.05]; NULL utilisation stays NULL."""
    u = F.col(utilization)
    return flag01((u > 1) & (u <= 1.05))


DELIVERY_FEATURE_COLUMNS = (
    ("delivery_id", "bigint"), ("customer_id", "bigint"), ("route_id", "bigint"),
    ("vehicle_id", "bigint"), ("priority", "string"), ("cargo_type", "string"),
    ("delivery_status", "string"), ("is_on_time", "boolean"), ("is_late", "int"),
    ("distance_planned_1000km", "double"), ("has_loading_delay", "int"),
    ("loading_delay_minutes", "bigint"), ("has_traffic", "int"), ("has_weather", "int"),
    ("has_breakdown", "int"), ("has_route_deviation", "int"), ("operational_overload", "int"),
    ("financial_data_complete", "boolean"), ("is_loss_making", "int"),
    ("delivery_profit", "decimal(18,2)"), ("net_revenue", "decimal(18,2)"),
    ("customer_segment", "string"), ("route_class", "string"), ("vehicle_type", "string"),
    ("manufacture_year", "smallint"), ("calendar_month", "string"),
)


def delivery_features(joined: DataFrame, customers: DataFrame, routes: DataFrame,
                      vehicles: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One modelling row per delivery with outcomes, flags and dimension attributes."""
    dims = (
        joined.join(customers.select("customer_id", "customer_segment"), "customer_id", "inner")
        .join(first_per_key(routes, "route_id").select("route_id", "route_class"), "route_id", "inner")
        .join(vehicles.select("vehicle_id", "vehicle_type", "manufacture_year"), "vehicle_id", "inner")
    )
    delivered = F.col("delivery_status") == "delivered"
    out = dims.select(
        "*",
        F.when(delivered, F.when(F.col("is_on_time"), 0).when(~F.col("is_on_time"), 1))
        .cast("int").alias("is_late"),
        (F.col("distance_planned_km").cast("double") / 1000.0).alias("distance_planned_1000km"),
        flag01(F.col("loading_delay_minutes") > 0).alias("has_loading_delay"),
        flag01(F.col("traffic_delay_minutes") > 0).alias("has_traffic"),
        flag01(F.col("weather_delay_minutes") > 0).alias("has_weather"),
        flag01(F.col("breakdown_event_count") > 0).alias("has_breakdown"),
        flag01(F.col("route_deviation_event_count") > 0).alias("has_route_deviation"),
        overload_flag().alias("operational_overload"),
        local_month("planned_departure_at", zone).cast("string").alias("calendar_month"),
    ).withColumn("is_loss_making", flag01(F.col("is_loss_making")))
    return typed_select(out, DELIVERY_FEATURE_COLUMNS)


VEHICLE_MONTH_COLUMNS = (
    ("vehicle_id", "bigint"), ("calendar_month", "date"), ("breakdown_count", "bigint"),
    ("actual_distance_km", "decimal(20,2)"), ("trip_hours", "double"),
    ("scheduled_maintenance_events", "bigint"), ("repair_events", "bigint"),
    ("vehicle_type", "string"), ("vehicle_age_years", "int"),
    ("lag_scheduled_maintenance_events", "bigint"),
    ("had_scheduled_maintenance_previous_month", "int"),
)


def vehicle_month_features(reliability: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicle-month rows with age and the previous row's scheduled services.

    The previous row is the vehicle's previous mart row, even across a gap in
    months. The window partitions by vehicle, so no task holds more than one
    vehicle's months.
    """
    previous = Window.partitionBy("vehicle_id").orderBy("calendar_month")
    rows = reliability.join(vehicles.select("vehicle_id", "vehicle_type", "manufacture_year"),
                            "vehicle_id", "inner")
    lagged = F.lag("scheduled_maintenance_events", 1, 0).over(previous)
    out = rows.select(
        "*",
        (F.year("calendar_month") - F.col("manufacture_year")).alias("vehicle_age_years"),
        lagged.alias("lag_scheduled_maintenance_events"),
    ).withColumn(
        "had_scheduled_maintenance_previous_month",
        F.when(F.col("lag_scheduled_maintenance_events") > 0, 1).otherwise(0),
    )
    return typed_select(out, VEHICLE_MONTH_COLUMNS)
