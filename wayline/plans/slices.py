"""Where service, cost and losses concentrate: by driver, weekday, cargo, region, vehicle type, route and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import LOCAL_ZONE, count_where, local_time, positive_part, ratio, sum_where
from wayline.operators.running import running
from wayline.plans.features import first_per_key
from wayline.plans.marts import typed_select

Z95 = 1.96

SLICE_COLUMNS = (
    ("dimension", "string"), ("value", "string"), ("deliveries_count", "bigint"), ("delivered_count", "bigint"),
    ("on_time_delivery_rate", "double"), ("ci_low", "double"), ("ci_high", "double"), ("p90_delay_minutes", "double"),
    ("group_margin_pct", "double"), ("loss_amount", "decimal(38,2)"),
)


def service_slices(joined: DataFrame, routes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Service, delay and margin by each value of five dimensions, in one pass over the deliveries.

    The weekday is that of the planned local departure, Monday being 1. Regions come from the route; deliveries on unknown routes are
    left out of the region dimensions only. The on-time rate has a normal 95% interval that is not clipped.
    """
    regions = first_per_key(routes, "route_id").select("route_id", "origin_region", "destination_region", F.lit(True).alias("route_found"))
    weekday = F.weekday(local_time("planned_departure_at", zone)) + 1
    found = F.coalesce("route_found", F.lit(False))
    dimensions = {"driver_id": F.col("driver_id"), "weekday": weekday, "cargo_type": F.col("cargo_type"),
                  "origin_region": F.col("origin_region"), "destination_region": F.col("destination_region")}
    slices = F.array(*[F.when(found | ~F.lit(name).endswith("_region"), F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value")))
                       for name, value in dimensions.items()])
    rows = joined.join(regions, "route_id", "left").select(
        F.inline(F.array_compact(slices)), "delivery_status", "is_on_time", "delay_minutes", "financial_data_complete", "net_revenue", "delivery_profit")
    delivered, complete = F.col("delivery_status") == "delivered", F.col("financial_data_complete")
    grouped = rows.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("deliveries_count"), count_where(delivered).alias("delivered_count"),
        ratio(count_where(F.col("is_on_time")), count_where(delivered)).alias("on_time_delivery_rate"),
        F.percentile(F.when(delivered & (F.col("delay_minutes") > 0), F.col("delay_minutes")), 0.9).alias("p90_delay_minutes"),
        ratio(sum_where(complete, "delivery_profit"), sum_where(complete, "net_revenue")).alias("group_margin_pct"),
        sum_where(complete, positive_part(-F.col("delivery_profit"))).alias("loss_amount"))
    rate = F.col("on_time_delivery_rate")
    half = Z95 * F.sqrt(rate * (1 - rate) / F.col("delivered_count"))
    return typed_select(grouped.withColumns({"ci_low": rate - half, "ci_high": rate + half}), SLICE_COLUMNS)


EFFICIENCY_COLUMNS = (
    ("route_id", "bigint"), ("vehicle_type", "string"), ("delivered_count", "bigint"), ("costed_deliveries", "bigint"),
    ("cost_per_actual_km", "double"), ("median_cycle_hours", "double"), ("p90_cycle_hours", "double"),
    ("route_deviation_rate", "double"), ("event_attributed_delay_share", "double"),
)


def trip_efficiency(joined: DataFrame, vehicles: DataFrame, detour: float = 0.10) -> DataFrame:
    """Cost per kilometre, cycle time, detours and delay explained by events of delivered trips, by route and vehicle type.

    All shares are ratios of sums. A trip is a detour if it is longer than planned by more than the share ``detour``. Events can explain more than the
    whole delay, since a trip may catch up.
    """
    types = first_per_key(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")
    km, delay, deviation = F.col("distance_actual_km"), F.col("delay_minutes"), F.col("distance_deviation_pct")
    costed, late = F.col("financial_data_complete") & (km > 0), delay > 0
    grouped = joined.where("delivery_status = 'delivered'").join(types, "vehicle_id").groupBy("route_id", "vehicle_type").agg(
        F.count(F.lit(1)).alias("delivered_count"), count_where(costed).alias("costed_deliveries"),
        ratio(sum_where(costed, "total_delivery_cost"), sum_where(costed, km)).alias("cost_per_actual_km"),
        F.percentile("delivery_cycle_hours", [0.5, 0.9]).alias("cycle"),
        ratio(count_where(deviation > detour), F.count(deviation)).alias("route_deviation_rate"),
        ratio(sum_where(late, "event_delay_minutes"), sum_where(late, delay)).alias("event_attributed_delay_share"))
    hours = {"median_cycle_hours": F.col("cycle")[0], "p90_cycle_hours": F.col("cycle")[1]}
    return typed_select(grouped.withColumns(hours), EFFICIENCY_COLUMNS)


CONCENTRATION_COLUMNS = (
    ("entity_type", "string"), ("entity_id", "bigint"), ("loss_rank", "bigint"), ("deliveries_count", "bigint"),
    ("loss_making_deliveries", "bigint"), ("loss_amount", "decimal(38,2)"), ("loss_share", "double"), ("delivery_share", "double"),
    ("cumulative_loss_share", "double"), ("cumulative_delivery_share", "double"),
)


def loss_concentration(financial: DataFrame) -> DataFrame:
    """Routes and customers from the greatest loss down, with the share of all losses and deliveries that they and those before them have.

    Only deliveries with complete money count. Entities without losses come last, by id.
    """
    entities = F.array(*[F.struct(F.lit(kind).alias("entity_type"), F.col(f"{kind}_id").alias("entity_id")) for kind in ("route", "customer")])
    losses = financial.where("financial_data_complete").select(F.inline(entities), "is_loss_making", "delivery_profit").groupBy(
        "entity_type", "entity_id").agg(
        F.count(F.lit(1)).alias("deliveries_count"), count_where(F.col("is_loss_making")).alias("loss_making_deliveries"),
        F.sum(positive_part(-F.col("delivery_profit"))).alias("loss_amount"))
    placed = running(losses, ["entity_type"], [F.desc("loss_amount"), F.asc("entity_id")],
                     {"loss_rank": F.lit(1), "losses": F.col("loss_amount"), "deliveries": F.col("deliveries_count")})
    return typed_select(placed.withColumns({
        "loss_share": ratio("loss_amount", "losses_all"), "delivery_share": ratio("deliveries_count", "deliveries_all"),
        "cumulative_loss_share": ratio("losses", "losses_all"), "cumulative_delivery_share": ratio("deliveries", "deliveries_all"),
    }), CONCENTRATION_COLUMNS)
