"""The five warehouse marts and the cleaning rules they share.

Design notes for scale:

* Child tables (route events, maintenance visits) are aggregated to the parent
  grain *before* any join, so a join never multiplies money or counts and the
  partial aggregation runs map-side.
* Cleaning deliveries needs one shuffle on ``delivery_id``; the de-duplication
  and the ambiguity test that follow reuse that partitioning.
* One "delivery base" row carries every column of both delivery marts, so the
  performance and financial marts are projections of one join plan instead of
  two joins that would have to be joined again.
* Exact percentiles over integer minutes keep a value -> count map per group,
  bounded by the number of distinct minute values, not by the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.columns import (
    LOCAL_ZONE,
    count_where,
    local_date,
    local_month,
    minutes_between,
    positive_part,
    ratio,
    sum_where,
)
from wayline.plans.contracts import COST_COLUMNS, CURRENCY, OPEN_TRIP_HOURS

# Progress order of delivery statuses; an unlisted status ranks lowest.
STATUS_PROGRESS = {"planned": 1, "in_transit": 2, "delivered": 3, "failed": 3, "cancelled": 3}

EVENT_TYPES = ("traffic", "weather", "loading_delay", "unloading_delay", "breakdown", "route_deviation")


def status_rank(column: str = "delivery_status"):
    expr = F.lit(0)
    for status, rank in STATUS_PROGRESS.items():
        expr = F.when(F.col(column) == status, F.lit(rank)).otherwise(expr)
    return expr


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery_id.

    Exact repeated rows count once; of several different rows of one id the
    row with the furthest status is kept, and an id still ambiguous after that
    is dropped. The rows are shuffled and sorted once, and whole rows are
    compared only where an id repeats.
    """
    in_order = Window.partitionBy("delivery_id").orderBy("delivery_id")
    by_id = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = deliveries.withColumn("_rank", status_rank()).withColumns({
        "_best": F.max("_rank").over(by_id), "_rows": F.count(F.lit(1)).over(by_id)})
    row = F.when(F.col("_rows") > 1, F.struct(*deliveries.columns))
    kept = ranked.where(F.col("_rank") == F.col("_best")).withColumns({
        "_least": F.min(row).over(by_id), "_greatest": F.max(row).over(by_id), "_place": F.row_number().over(in_order)})
    return kept.where((F.col("_place") == 1) & F.col("_least").eqNullSafe(F.col("_greatest"))).select(*deliveries.columns)


def unique_events(route_events: DataFrame) -> DataFrame:
    """Route events once per event_id (rows sharing an id are copies)."""
    return route_events.dropDuplicates(["event_id"])


def event_totals(route_events: DataFrame) -> DataFrame:
    """Per delivery: event counts, delay sums by type and extra cost.

    ``event_extra_cost`` is NULL when any of the delivery's events has an
    unknown cost, so an unknown never turns into 0.
    """
    # Types as numbers: Spark drops repeats by hashing if all columns have a fixed width, else it sorts the events twice.
    number = F.array_position(F.array(*map(F.lit, EVENT_TYPES)), F.col("event_type"))
    events = unique_events(route_events.select("event_id", "delivery_id", "delay_minutes", "extra_cost", number.alias("_type")))
    d = F.col("delay_minutes").cast("bigint")

    def of(kind: str):
        return F.col("_type") == EVENT_TYPES.index(kind) + 1

    def delay_of(kind: str):
        return F.sum(F.when(of(kind), d).otherwise(F.lit(0).cast("bigint")))

    return events.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(d).alias("event_delay_minutes"),
        delay_of("loading_delay").alias("loading_delay_minutes"),
        delay_of("unloading_delay").alias("unloading_delay_minutes"),
        delay_of("traffic").alias("traffic_delay_minutes"),
        delay_of("weather").alias("weather_delay_minutes"),
        count_where(of("breakdown")).alias("breakdown_event_count"),
        count_where(of("route_deviation")).alias("route_deviation_event_count"),
        F.when(
            F.count("extra_cost") == F.count(F.lit(1)), F.sum("extra_cost")
        ).cast("decimal(18,2)").alias("event_extra_cost"),
    )


EVENT_COUNT_COLUMNS = (
    "event_count", "event_delay_minutes", "loading_delay_minutes", "unloading_delay_minutes",
    "traffic_delay_minutes", "weather_delay_minutes", "breakdown_event_count",
    "route_deviation_event_count",
)


def delivery_base(deliveries: DataFrame, orders: DataFrame, vehicles: DataFrame,
                  route_events: DataFrame) -> DataFrame:
    """Every cleaned delivery whose order exists, with all mart columns.

    ``vehicle_found`` tells whether the vehicle exists; the performance mart
    keeps only those rows, the financial mart keeps all.
    """
    clean = clean_deliveries(deliveries)
    order_cols = orders.select(
        "order_id", "customer_id", "route_id", "created_at", "requested_pickup_at",
        "promised_delivery_at", "cargo_type", "cargo_weight_kg", "distance_planned_km",
        "quoted_revenue", "priority",
    )
    vehicle_cols = vehicles.select("vehicle_id", "capacity_kg").withColumn(
        "vehicle_found", F.lit(True)
    )
    # Events first: the cleaned deliveries are already partitioned by delivery_id.
    joined = (
        clean.join(event_totals(route_events), "delivery_id", "left")
        .join(order_cols, "order_id", "inner")
        .join(vehicle_cols, "vehicle_id", "left")
    )
    delivered = F.col("delivery_status") == "delivered"
    fill = {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in EVENT_COUNT_COLUMNS}
    extra = F.when(F.col("event_count") == 0, F.lit(0).cast("decimal(18,2)")).otherwise(
        F.col("event_extra_cost")
    )
    joined = joined.withColumns(fill).withColumn("event_extra_cost", extra)

    arrival_minutes = minutes_between("promised_delivery_at", "actual_delivery_at")
    net_revenue = (F.col("quoted_revenue") - F.col("penalty_amount")).cast("decimal(18,2)")
    complete = F.col("quoted_revenue").isNotNull() & F.col("penalty_amount").isNotNull()
    for c in COST_COLUMNS + ("event_extra_cost",):
        complete = complete & F.col(c).isNotNull()
    cost = sum((F.col(c) for c in COST_COLUMNS), F.col("event_extra_cost"))
    total_cost = F.when(complete, cost.cast("decimal(18,2)"))
    profit = F.when(complete, (net_revenue - cost).cast("decimal(18,2)"))

    return joined.select(
        "*",
        F.coalesce(F.col("vehicle_found"), F.lit(False)).alias("_vehicle_found"),
        minutes_between("planned_departure_at", "actual_departure_at")
        .cast("bigint").alias("departure_delay_minutes"),
        F.when(delivered, minutes_between("actual_departure_at", "actual_delivery_at") / 60.0)
        .alias("delivery_cycle_hours"),
        F.when(delivered & arrival_minutes.isNotNull(), F.greatest(arrival_minutes, F.lit(0)))
        .cast("bigint").alias("delay_minutes"),
        F.when(delivered, F.col("actual_delivery_at") <= F.col("promised_delivery_at"))
        .alias("is_on_time"),
        F.when(
            F.col("distance_planned_km") != 0,
            (F.col("distance_actual_km") - F.col("distance_planned_km")).cast("double")
            / F.col("distance_planned_km").cast("double"),
        ).alias("distance_deviation_pct"),
        ratio("cargo_weight_kg", "capacity_kg").alias("capacity_utilization"),
        F.lit(CURRENCY).alias("currency_code"),
        net_revenue.alias("net_revenue"),
        complete.alias("financial_data_complete"),
        total_cost.alias("total_delivery_cost"),
        profit.alias("delivery_profit"),
        F.when(profit.isNotNull() & (net_revenue != 0), profit.cast("double") / net_revenue.cast("double"))
        .alias("margin_pct"),
        (profit < 0).alias("is_loss_making"),
    ).drop("vehicle_found").withColumnRenamed("_vehicle_found", "vehicle_found")


PERFORMANCE_COLUMNS = (
    ("delivery_id", "bigint"), ("order_id", "bigint"), ("customer_id", "bigint"),
    ("route_id", "bigint"), ("driver_id", "bigint"), ("vehicle_id", "bigint"),
    ("priority", "string"), ("cargo_type", "string"), ("delivery_status", "string"),
    ("created_at", "timestamp_ntz"), ("requested_pickup_at", "timestamp_ntz"),
    ("promised_delivery_at", "timestamp_ntz"), ("planned_departure_at", "timestamp_ntz"),
    ("actual_departure_at", "timestamp_ntz"), ("actual_delivery_at", "timestamp_ntz"),
    ("departure_delay_minutes", "bigint"), ("delivery_cycle_hours", "double"),
    ("delay_minutes", "bigint"), ("is_on_time", "boolean"), ("event_count", "bigint"),
    ("event_delay_minutes", "bigint"), ("loading_delay_minutes", "bigint"),
    ("unloading_delay_minutes", "bigint"), ("traffic_delay_minutes", "bigint"),
    ("weather_delay_minutes", "bigint"), ("breakdown_event_count", "bigint"),
    ("distance_planned_km", "decimal(10,2)"), ("distance_actual_km", "decimal(10,2)"),
    ("distance_deviation_pct", "double"), ("cargo_weight_kg", "decimal(10,2)"),
    ("capacity_kg", "decimal(10,2)"), ("capacity_utilization", "double"),
)

FINANCIAL_COLUMNS = (
    ("delivery_id", "bigint"), ("order_id", "bigint"), ("customer_id", "bigint"),
    ("route_id", "bigint"), ("priority", "string"), ("delivery_status", "string"),
    ("currency_code", "string"), ("quoted_revenue", "decimal(14,2)"),
    ("penalty_amount", "decimal(14,2)"), ("net_revenue", "decimal(18,2)"),
    ("fuel_cost", "decimal(14,2)"), ("driver_cost", "decimal(14,2)"),
    ("toll_cost", "decimal(14,2)"), ("maintenance_allocated_cost", "decimal(14,2)"),
    ("other_cost", "decimal(14,2)"), ("event_extra_cost", "decimal(18,2)"),
    ("financial_data_complete", "boolean"), ("total_delivery_cost", "decimal(18,2)"),
    ("delivery_profit", "decimal(18,2)"), ("margin_pct", "double"),
    ("is_loss_making", "boolean"),
)


def typed_select(frame: DataFrame, columns) -> DataFrame:
    return frame.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def delivery_performance(base: DataFrame) -> DataFrame:
    return typed_select(base.where("vehicle_found"), PERFORMANCE_COLUMNS)


def delivery_financial(base: DataFrame) -> DataFrame:
    return typed_select(base, FINANCIAL_COLUMNS)


def joined_marts(base: DataFrame) -> DataFrame:
    """delivery_performance joined to delivery_financial on delivery_id."""
    return base.where("vehicle_found")


def _late_percentiles(delivered, delay):
    """Exact 0.5 and 0.9 percentiles of delay over delivered rows with delay > 0."""
    return F.percentile(F.when(delivered & (delay > 0), delay), [0.5, 0.9])


def money_totals(complete, prefix: str = ""):
    """Totals, group margin and losses over financially complete rows."""
    profit = F.col("delivery_profit")
    net = F.col("net_revenue")
    return [
        sum_where(complete, net).alias(prefix + "total_net_revenue"),
        sum_where(complete, "total_delivery_cost").alias(prefix + "total_delivery_cost"),
        sum_where(complete, profit).alias(prefix + "total_delivery_profit"),
        count_where(F.col("is_loss_making")).alias(prefix + "loss_making_deliveries"),
        sum_where(complete, positive_part(-profit)).alias(prefix + "loss_amount"),
        count_where(complete).alias(prefix + "complete_count"),
    ]


ROUTE_DAILY_COLUMNS = (
    ("route_id", "bigint"), ("calendar_date", "date"), ("deliveries_count", "bigint"),
    ("delivered_count", "bigint"), ("failed_count", "bigint"), ("cancelled_count", "bigint"),
    ("on_time_count", "bigint"), ("late_count", "bigint"), ("on_time_delivery_rate", "double"),
    ("median_delay_minutes", "double"), ("p90_delay_minutes", "double"),
    ("total_net_revenue", "decimal(28,2)"), ("total_delivery_cost", "decimal(28,2)"),
    ("total_delivery_profit", "decimal(28,2)"), ("group_margin_pct", "double"),
    ("loss_making_deliveries", "bigint"), ("loss_amount", "decimal(28,2)"),
    ("breakdown_deliveries", "bigint"), ("loading_delay_deliveries", "bigint"),
)


def route_daily(joined: DataFrame, zone: str = LOCAL_ZONE, approximate: bool = False,
                accuracy: int = 10_000) -> DataFrame:
    """Route x local day of planned departure.

    With ``approximate`` the two delay percentiles use ``percentile_approx``,
    whose sketch has a fixed size however large a route-day grows.
    """
    status = F.col("delivery_status")
    delivered = status == "delivered"
    delay = F.col("delay_minutes")
    if approximate:
        late = F.percentile_approx(F.when(delivered & (delay > 0), delay), [0.5, 0.9], accuracy)
    else:
        late = _late_percentiles(delivered, delay)
    grouped = joined.groupBy("route_id", local_date("planned_departure_at", zone).alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        count_where(delivered).alias("delivered_count"),
        count_where(status == "failed").alias("failed_count"),
        count_where(status == "cancelled").alias("cancelled_count"),
        count_where(F.col("is_on_time")).alias("on_time_count"),
        count_where(delivered & ~F.col("is_on_time")).alias("late_count"),
        late.alias("_late"),
        *money_totals(F.col("financial_data_complete")),
        count_where(F.col("breakdown_event_count") > 0).alias("breakdown_deliveries"),
        count_where(F.col("loading_delay_minutes") > 0).alias("loading_delay_deliveries"),
    )
    result = grouped.select(
        "*",
        ratio("on_time_count", "delivered_count").alias("on_time_delivery_rate"),
        F.col("_late")[0].alias("median_delay_minutes"),
        F.col("_late")[1].alias("p90_delay_minutes"),
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
    )
    return typed_select(result, ROUTE_DAILY_COLUMNS)


ROUTE_DAILY_APPROX_COLUMNS = (
    ("route_id", "bigint"), ("calendar_date", "date"), ("deliveries_count", "bigint"),
    ("delivered_count", "bigint"), ("on_time_count", "bigint"), ("late_count", "bigint"),
    ("on_time_delivery_rate", "double"), ("median_delay_minutes", "double"),
    ("p90_delay_minutes", "double"), ("total_delivery_profit", "decimal(28,2)"),
    ("group_margin_pct", "double"), ("loss_amount", "decimal(28,2)"),
)


def route_daily_approx(joined: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return typed_select(route_daily(joined, zone, approximate=True), ROUTE_DAILY_APPROX_COLUMNS)


CUSTOMER_MONTHLY_COLUMNS = (
    ("customer_id", "bigint"), ("calendar_month", "date"), ("orders_count", "bigint"),
    ("deliveries_count", "bigint"), ("delivered_count", "bigint"), ("failed_count", "bigint"),
    ("cancelled_count", "bigint"), ("on_time_delivery_rate", "double"),
    ("median_delay_minutes", "double"), ("total_net_revenue", "decimal(28,2)"),
    ("total_delivery_cost", "decimal(28,2)"), ("total_delivery_profit", "decimal(28,2)"),
    ("group_margin_pct", "double"), ("loss_making_deliveries", "bigint"),
    ("loss_amount", "decimal(28,2)"), ("express_order_share", "double"),
    ("breakdown_delivery_count", "bigint"), ("loading_delay_delivery_count", "bigint"),
)


def customer_monthly(orders: DataFrame, base: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Customer x local month of requested pickup, keeping orders without delivery.

    Service measures come from the performance mart (rows whose vehicle
    exists); money from the financial mart (every delivery of the order).
    The hot enterprise customer is a single group key, but every measure is a
    partial aggregate, so its rows are combined map-side before the shuffle.
    """
    perf = F.col("vehicle_found")
    side = base.select(
        "order_id",
        F.lit(True).alias("has_delivery"),
        "delivery_status",
        F.when(perf, F.col("is_on_time")).alias("is_on_time"),
        F.when(perf, F.col("delay_minutes")).alias("delay_minutes"),
        F.when(perf, F.col("breakdown_event_count")).alias("breakdown_event_count"),
        F.when(perf, F.col("loading_delay_minutes")).alias("loading_delay_minutes"),
        "financial_data_complete", "net_revenue", "total_delivery_cost", "delivery_profit",
        "is_loss_making",
    )
    rows = orders.select(
        "order_id", "customer_id", "priority",
        local_month("requested_pickup_at", zone).alias("calendar_month"),
    ).join(side, "order_id", "left")
    status = F.col("delivery_status")
    delivered = status == "delivered"
    delay = F.col("delay_minutes")
    grouped = rows.groupBy("customer_id", "calendar_month").agg(
        F.count(F.lit(1)).alias("orders_count"),
        count_where(F.col("has_delivery")).alias("deliveries_count"),
        count_where(delivered).alias("delivered_count"),
        count_where(status == "failed").alias("failed_count"),
        count_where(status == "cancelled").alias("cancelled_count"),
        count_where(F.col("is_on_time")).alias("_on_time"),
        F.percentile(F.when(delivered & (delay > 0), delay), 0.5).alias("median_delay_minutes"),
        *money_totals(F.col("financial_data_complete")),
        count_where(F.col("priority") == "express").alias("_express"),
        count_where(F.col("breakdown_event_count") > 0).alias("breakdown_delivery_count"),
        count_where(F.col("loading_delay_minutes") > 0).alias("loading_delay_delivery_count"),
    )
    result = grouped.select(
        "*",
        ratio("_on_time", "delivered_count").alias("on_time_delivery_rate"),
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
        ratio("_express", "orders_count").alias("express_order_share"),
    )
    return typed_select(result, CUSTOMER_MONTHLY_COLUMNS)


VEHICLE_RELIABILITY_COLUMNS = (
    ("vehicle_id", "bigint"), ("calendar_month", "date"), ("deliveries_count", "bigint"),
    ("delivered_count", "bigint"), ("actual_distance_km", "decimal(20,2)"),
    ("trip_hours", "double"), ("breakdown_count", "bigint"), ("breakdown_deliveries", "bigint"),
    ("maintenance_events", "bigint"), ("scheduled_maintenance_events", "bigint"),
    ("repair_events", "bigint"), ("maintenance_cost", "decimal(24,2)"),
    ("downtime_hours", "decimal(20,2)"), ("average_capacity_utilization", "double"),
    ("late_delivery_rate", "double"), ("breakdowns_per_10k_km", "double"),
    ("breakdowns_per_1000_trip_hours", "double"),
)


def unique_visits(maintenance: DataFrame) -> DataFrame:
    """Parsed maintenance visits once per maintenance_id.

    Rows sharing an id are copies; rows whose id failed to parse are kept
    once per distinct row.
    """
    with_id = maintenance.where(F.col("maintenance_id").isNotNull()).dropDuplicates(["maintenance_id"])
    without_id = maintenance.where(F.col("maintenance_id").isNull()).dropDuplicates(
        [c for c in maintenance.columns if c != "parse_failures"]
    )
    return with_id.unionByName(without_id)


def vehicle_reliability(performance: DataFrame, maintenance: DataFrame,
                        zone: str = LOCAL_ZONE) -> DataFrame:
    """Vehicle x local month: trip exposure and service side, full outer joined.

    Both sides are aggregated to (vehicle, month) before the join, so the join
    sees at most one row per key on each side.
    """
    delivered = F.col("delivery_status") == "delivered"
    km = F.col("distance_actual_km")
    hours = F.col("delivery_cycle_hours")
    trips = performance.groupBy(
        "vehicle_id", local_month("planned_departure_at", zone).alias("calendar_month")
    ).agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        count_where(delivered).alias("delivered_count"),
        sum_where(delivered & (km > 0), km).alias("actual_distance_km"),
        sum_where(delivered & (hours > 0), hours).alias("trip_hours"),
        F.sum("breakdown_event_count").alias("breakdown_count"),
        count_where(F.col("breakdown_event_count") > 0).alias("breakdown_deliveries"),
        F.avg("capacity_utilization").alias("average_capacity_utilization"),
        count_where(delivered & ~F.col("is_on_time")).alias("_late"),
    )
    kind = F.col("maintenance_type")
    services = (
        unique_visits(maintenance)
        .where(F.col("vehicle_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy("vehicle_id", local_month("started_at", zone).alias("calendar_month"))
        .agg(
            F.count(F.lit(1)).alias("maintenance_events"),
            count_where(kind == "scheduled").alias("scheduled_maintenance_events"),
            count_where(kind == "repair").alias("repair_events"),
            F.sum("cost_amount").alias("maintenance_cost"),
            F.sum("downtime_hours").alias("downtime_hours"),
        )
    )
    combined = trips.join(services, ["vehicle_id", "calendar_month"], "full")
    zero = F.lit(0).cast("bigint")
    counts = {
        c: F.coalesce(F.col(c), zero)
        for c in (
            "deliveries_count", "delivered_count", "breakdown_count", "breakdown_deliveries",
            "maintenance_events", "scheduled_maintenance_events", "repair_events",
        )
    }
    combined = combined.withColumns(counts).select(
        "*",
        ratio("_late", "delivered_count").alias("late_delivery_rate"),
        (ratio("breakdown_count", "actual_distance_km") * 10_000).alias("breakdowns_per_10k_km"),
        (ratio("breakdown_count", "trip_hours") * 1_000).alias("breakdowns_per_1000_trip_hours"),
    )
    return typed_select(combined, VEHICLE_RELIABILITY_COLUMNS)


def trip_intervals(clean: DataFrame, open_hours: int = OPEN_TRIP_HOURS) -> DataFrame:
    """Trips of cleaned deliveries: departure to arrival, or departure + open_hours."""
    start = F.col("actual_departure_at")
    end = F.coalesce(F.col("actual_delivery_at"), F.timestamp_add("HOUR", F.lit(open_hours), start))
    return clean.where(start.isNotNull()).select(
        "delivery_id", "vehicle_id", "driver_id", start.alias("trip_start"), end.alias("trip_end")
    )
