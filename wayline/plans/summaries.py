"""Summaries, segments and dashboard tables over the marts.

Every summary is one lazy aggregation over a mart. Where the same rows feed
several segments (event comparisons, profitability segments) the rows are
expanded once with ``explode`` and aggregated in one pass instead of one scan
per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.columns import count_where, mean_flag, positive_part, ratio, sum_where
from wayline.operators.percentiles import percentiles
from wayline.plans.features import first_per_key, overload_flag
from wayline.plans.marts import money_totals, typed_select

def delivered():
    return F.col("delivery_status") == "delivered"


def complete():
    return F.col("financial_data_complete")


def late_percentiles(condition=None):
    """Exact 0.5 and 0.9 percentiles of delay over delivered rows with delay > 0."""
    delay = F.col("delay_minutes")
    keep = delivered() & (delay > 0)
    if condition is not None:
        keep = keep & condition
    return F.percentile(F.when(keep, delay), [0.5, 0.9])


BASELINE_COLUMNS = (
    ("orders_count", "bigint"), ("deliveries_count", "bigint"), ("delivered_count", "bigint"),
    ("failed_count", "bigint"), ("cancelled_count", "bigint"), ("on_time_delivery_rate", "double"),
    ("median_delay_minutes", "double"), ("p90_delay_minutes", "double"),
    ("operational_overload_count", "bigint"), ("total_net_revenue", "decimal(38,2)"),
    ("total_delivery_cost", "decimal(38,2)"), ("total_delivery_profit", "decimal(38,2)"),
    ("group_margin_pct", "double"), ("loss_making_delivery_rate", "double"),
    ("loss_amount", "decimal(38,2)"), ("data_completeness_rate", "double"),
    ("breakdown_count", "bigint"),
)


def baseline_kpis(customer_monthly: DataFrame, performance: DataFrame, financial: DataFrame,
                  reliability: DataFrame) -> DataFrame:
    """One headline row; each input is reduced to one row before they are combined."""
    orders = customer_monthly.agg(F.sum("orders_count").alias("orders_count"))
    status = F.col("delivery_status")
    util = F.col("capacity_utilization")
    perf = performance.agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        count_where(delivered()).alias("delivered_count"),
        count_where(status == "failed").alias("failed_count"),
        count_where(status == "cancelled").alias("cancelled_count"),
        ratio(count_where(F.col("is_on_time")), count_where(delivered())).alias("on_time_delivery_rate"),
        late_percentiles().alias("_late"),
        count_where((util > 1) & (util <= 1.05)).alias("operational_overload_count"),
    )
    money = financial.agg(
        *money_totals(complete()),
        F.count(F.lit(1)).alias("_rows"),
    )
    breakdowns = reliability.agg(F.sum("breakdown_count").alias("breakdown_count"))
    row = orders.crossJoin(perf).crossJoin(money).crossJoin(breakdowns).select(
        "*",
        F.col("_late")[0].alias("median_delay_minutes"),
        F.col("_late")[1].alias("p90_delay_minutes"),
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
        ratio("loss_making_deliveries", "complete_count").alias("loss_making_delivery_rate"),
        ratio("complete_count", "_rows").alias("data_completeness_rate"),
    )
    return typed_select(row, BASELINE_COLUMNS)


MONTHLY_COLUMNS = (
    ("calendar_month", "date"), ("deliveries_count", "bigint"), ("delivered_count", "bigint"),
    ("failed_count", "bigint"), ("cancelled_count", "bigint"), ("on_time_delivery_rate", "double"),
    ("failed_rate", "double"), ("total_net_revenue", "decimal(38,2)"),
    ("total_delivery_cost", "decimal(38,2)"), ("total_delivery_profit", "decimal(38,2)"),
    ("group_margin_pct", "double"), ("loss_making_deliveries", "bigint"),
    ("loss_amount", "decimal(38,2)"), ("breakdown_deliveries", "bigint"),
    ("loading_delay_deliveries", "bigint"),
)


def _rollup_sums(extra=()):
    names = (
        "deliveries_count", "delivered_count", "failed_count", "cancelled_count", "on_time_count",
        "total_net_revenue", "total_delivery_cost", "total_delivery_profit",
        "loss_making_deliveries", "loss_amount", "breakdown_deliveries", "loading_delay_deliveries",
    ) + tuple(extra)
    return [F.sum(n).alias(n) for n in names]


def monthly_summary(route_daily: DataFrame) -> DataFrame:
    """Route-day rows rolled up to local months; rates recomputed from sums."""
    rolled = route_daily.groupBy(F.trunc("calendar_date", "month").alias("calendar_month")).agg(
        *_rollup_sums()
    )
    out = rolled.select(
        "*",
        ratio("on_time_count", "delivered_count").alias("on_time_delivery_rate"),
        ratio("failed_count", "deliveries_count").alias("failed_rate"),
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
    )
    return typed_select(out, MONTHLY_COLUMNS)


DAILY_COLUMNS = (
    ("calendar_date", "date"), ("deliveries_count", "bigint"), ("delivered_count", "bigint"),
    ("failed_count", "bigint"), ("on_time_delivery_rate", "double"),
    ("total_delivery_profit", "decimal(38,2)"), ("group_margin_pct", "double"),
    ("loss_making_deliveries", "bigint"), ("breakdown_deliveries", "bigint"),
    ("loading_delay_deliveries", "bigint"),
)


def daily_summary(route_daily: DataFrame) -> DataFrame:
    rolled = route_daily.groupBy("calendar_date").agg(*_rollup_sums())
    out = rolled.select(
        "*",
        ratio("on_time_count", "delivered_count").alias("on_time_delivery_rate"),
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
    )
    return typed_select(out, DAILY_COLUMNS)


PRIORITY_COLUMNS = (
    ("priority", "string"), ("deliveries_count", "bigint"), ("delivered_count", "bigint"),
    ("on_time_delivery_rate", "double"), ("median_delay_minutes", "double"),
    ("p90_delay_minutes", "double"), ("total_net_revenue", "decimal(38,2)"),
    ("total_delivery_cost", "decimal(38,2)"), ("total_delivery_profit", "decimal(38,2)"),
    ("group_margin_pct", "double"), ("loss_making_delivery_rate", "double"),
    ("breakdown_delivery_rate", "double"), ("loading_delay_delivery_rate", "double"),
)


def priority_summary(joined: DataFrame) -> DataFrame:
    grouped = joined.groupBy("priority").agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        count_where(delivered()).alias("delivered_count"),
        count_where(F.col("is_on_time")).alias("_on_time"),
        late_percentiles().alias("_late"),
        *money_totals(complete()),
        count_where(F.col("breakdown_event_count") > 0).alias("_breakdown"),
        count_where(F.col("loading_delay_minutes") > 0).alias("_loading"),
    )
    out = grouped.select(
        "*",
        ratio("_on_time", "delivered_count").alias("on_time_delivery_rate"),
        F.col("_late")[0].alias("median_delay_minutes"),
        F.col("_late")[1].alias("p90_delay_minutes"),
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
        ratio("loss_making_deliveries", "complete_count").alias("loss_making_delivery_rate"),
        ratio("_breakdown", "deliveries_count").alias("breakdown_delivery_rate"),
        ratio("_loading", "deliveries_count").alias("loading_delay_delivery_rate"),
    )
    return typed_select(out, PRIORITY_COLUMNS)


ROUTE_SUMMARY_COLUMNS = (
    ("route_id", "bigint"), ("route_code", "string"), ("origin_region", "string"),
    ("destination_region", "string"), ("deliveries_count", "bigint"),
    ("delivered_count", "bigint"), ("on_time_delivery_rate", "double"),
    ("median_delay_minutes", "double"), ("p90_delay_minutes", "double"),
    ("breakdown_deliveries", "bigint"), ("loading_delay_deliveries", "bigint"),
    ("total_delivery_profit", "decimal(38,2)"), ("group_margin_pct", "double"),
    ("loss_making_deliveries", "bigint"), ("loss_amount", "decimal(38,2)"),
)


def route_summary(base: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route: service measures over performance rows, money over financial rows."""
    perf = F.col("vehicle_found")
    grouped = base.groupBy("route_id").agg(
        count_where(perf).alias("deliveries_count"),
        count_where(perf & delivered()).alias("delivered_count"),
        count_where(perf & F.col("is_on_time")).alias("_on_time"),
        late_percentiles(perf).alias("_late"),
        count_where(perf & (F.col("breakdown_event_count") > 0)).alias("breakdown_deliveries"),
        count_where(perf & (F.col("loading_delay_minutes") > 0)).alias("loading_delay_deliveries"),
        *money_totals(complete()),
    ).where(F.col("deliveries_count") > 0)
    labels = first_per_key(routes, "route_id").select(
        "route_id", "route_code", "origin_region", "destination_region"
    )
    out = grouped.join(labels, "route_id", "inner").select(
        "*",
        ratio("_on_time", "delivered_count").alias("on_time_delivery_rate"),
        F.col("_late")[0].alias("median_delay_minutes"),
        F.col("_late")[1].alias("p90_delay_minutes"),
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
    )
    return typed_select(out, ROUTE_SUMMARY_COLUMNS)


CUSTOMER_SUMMARY_COLUMNS = (
    ("customer_id", "bigint"), ("customer_name", "string"), ("customer_segment", "string"),
    ("orders_count", "bigint"), ("deliveries_count", "bigint"), ("delivered_count", "bigint"),
    ("failed_count", "bigint"), ("cancelled_count", "bigint"), ("failed_rate", "double"),
    ("total_net_revenue", "decimal(38,2)"), ("total_delivery_profit", "decimal(38,2)"),
    ("group_margin_pct", "double"), ("loss_making_deliveries", "bigint"),
    ("loss_amount", "decimal(38,2)"), ("express_share", "double"),
    ("loading_delay_count", "bigint"), ("breakdown_count", "bigint"),
    ("on_time_delivery_rate", "double"), ("volume_band", "string"),
)


def volume_band(deliveries: str, n: int):
    d = F.col(deliveries)
    return (
        F.when(d < n, "small_sample").when(d < 3 * n, "medium_sample").otherwise("large_sample")
    )


def customer_summary(customer_monthly: DataFrame, performance: DataFrame,
                     customers: DataFrame, min_group_size: int = 30) -> DataFrame:
    rolled = customer_monthly.groupBy("customer_id").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("deliveries_count").alias("deliveries_count"),
        F.sum("delivered_count").alias("delivered_count"),
        F.sum("failed_count").alias("failed_count"),
        F.sum("cancelled_count").alias("cancelled_count"),
        F.sum("total_net_revenue").alias("total_net_revenue"),
        F.sum("total_delivery_profit").alias("total_delivery_profit"),
        F.sum("loss_making_deliveries").alias("loss_making_deliveries"),
        F.sum("loss_amount").alias("loss_amount"),
        F.sum(F.col("orders_count") * F.col("express_order_share")).alias("_express"),
        F.sum("loading_delay_delivery_count").alias("loading_delay_count"),
        F.sum("breakdown_delivery_count").alias("breakdown_count"),
    )
    otd = performance.groupBy("customer_id").agg(
        ratio(count_where(F.col("is_on_time")), count_where(delivered())).alias("on_time_delivery_rate")
    )
    out = (
        rolled.join(customers.select("customer_id", "customer_name", "customer_segment"),
                    "customer_id", "inner")
        .join(otd, "customer_id", "left")
        .select(
            "*",
            ratio("failed_count", "deliveries_count").alias("failed_rate"),
            ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
            ratio("_express", "orders_count").alias("express_share"),
            volume_band("deliveries_count", min_group_size).alias("volume_band"),
        )
    )
    return typed_select(out, CUSTOMER_SUMMARY_COLUMNS)


# Event kinds compared with and without, and the column whose positive value marks "with".
EVENT_KINDS = (
    ("any_event", "event_count"),
    ("loading_delay", "loading_delay_minutes"),
    ("traffic", "traffic_delay_minutes"),
    ("weather", "weather_delay_minutes"),
    ("breakdown", "breakdown_event_count"),
    ("route_deviation", "route_deviation_event_count"),
)

EVENT_COMPARISON_COLUMNS = (
    ("event_type", "string"), ("comparison_group", "string"), ("deliveries_count", "bigint"),
    ("delivered_count", "bigint"), ("late_delivery_rate", "double"),
    ("median_delay_minutes", "double"), ("p90_delay_minutes", "double"),
    ("event_extra_cost", "decimal(38,2)"), ("average_delivery_profit", "double"),
    ("profit_missing_rate", "double"), ("delay_missing_rate", "double"),
    ("late_rate_absolute_difference", "double"), ("late_rate_relative_ratio", "double"),
)


def _grid(spark: SparkSession, first: str, second: str, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), f"{first} string, {second} string")


def event_comparisons(joined: DataFrame) -> DataFrame:
    """Six event kinds x with/without, always twelve rows.

    Each delivery is expanded into its six (kind, group) cells and all cells
    are aggregated in one pass; a fixed twelve-cell grid keeps empty groups.
    """
    cells = F.array(*[
        F.struct(F.lit(kind).alias("event_type"),
                 F.when(F.col(column) > 0, "with").otherwise("without").alias("comparison_group"))
        for kind, column in EVENT_KINDS
    ])
    rows = joined.select("*", F.explode(cells).alias("_cell")).select("*", "_cell.*")
    grouped = rows.groupBy("event_type", "comparison_group").agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        count_where(delivered()).alias("delivered_count"),
        count_where(delivered() & ~F.col("is_on_time")).alias("_late"),
        late_percentiles().alias("_pct"),
        F.sum("event_extra_cost").alias("event_extra_cost"),
        F.avg(F.when(complete(), F.col("delivery_profit").cast("double"))).alias("average_delivery_profit"),
        count_where(F.col("delivery_profit").isNull()).alias("_no_profit"),
        count_where(F.col("delay_minutes").isNull()).alias("_no_delay"),
    )
    spark = joined.sparkSession
    grid = _grid(spark, "event_type", "comparison_group",
                 [(k, g) for k, _ in EVENT_KINDS for g in ("with", "without")])
    filled = F.broadcast(grid).join(grouped, ["event_type", "comparison_group"], "left").select(
        "event_type", "comparison_group",
        F.coalesce("deliveries_count", F.lit(0)).alias("deliveries_count"),
        F.coalesce("delivered_count", F.lit(0)).alias("delivered_count"),
        ratio("_late", "delivered_count").alias("late_delivery_rate"),
        F.col("_pct")[0].alias("median_delay_minutes"),
        F.col("_pct")[1].alias("p90_delay_minutes"),
        "event_extra_cost", "average_delivery_profit",
        ratio("_no_profit", "deliveries_count").alias("profit_missing_rate"),
        ratio("_no_delay", "deliveries_count").alias("delay_missing_rate"),
    )
    with_rate = filled.where("comparison_group = 'with'").select(
        "event_type", F.col("late_delivery_rate").alias("_with"))
    without_rate = filled.where("comparison_group = 'without'").select(
        "event_type", F.col("late_delivery_rate").alias("_without"))
    out = filled.join(with_rate, "event_type").join(without_rate, "event_type").select(
        "*",
        (F.col("_with") - F.col("_without")).alias("late_rate_absolute_difference"),
        ratio("_with", "_without").alias("late_rate_relative_ratio"),
    )
    return typed_select(out, EVENT_COMPARISON_COLUMNS)


EVENT_TYPE_COST_COLUMNS = (
    ("event_type", "string"), ("event_count", "bigint"), ("deliveries_count", "bigint"),
    ("extra_cost", "decimal(38,2)"), ("median_event_delay_minutes", "double"),
    ("p90_event_delay_minutes", "double"),
)


def event_type_costs(events: DataFrame) -> DataFrame:
    """Per event type over unique events: counts, cost and delay percentiles."""
    grouped = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("delivery_id").alias("deliveries_count"),
        F.sum("extra_cost").alias("extra_cost"),
        F.percentile("delay_minutes", [0.5, 0.9]).alias("_pct"),
    ).select("*", F.col("_pct")[0].alias("median_event_delay_minutes"),
             F.col("_pct")[1].alias("p90_event_delay_minutes"))
    return typed_select(grouped, EVENT_TYPE_COST_COLUMNS)


SEGMENT_COLUMNS = (
    ("dimension", "string"), ("segment", "string"), ("deliveries_count", "bigint"),
    ("complete_count", "bigint"), ("loss_making_deliveries", "bigint"),
    ("loss_making_delivery_rate", "double"), ("loss_amount", "decimal(38,2)"),
    ("group_margin_pct", "double"),
)


def with_without(test):
    return F.when(test, "with").otherwise("without")


def profitability_segments(joined: DataFrame, customers: DataFrame) -> DataFrame:
    """Losses and margin by four dimensions in one aggregation pass."""
    rows = joined.join(customers.select("customer_id", "customer_segment"), "customer_id", "inner")
    util = F.col("capacity_utilization")
    cells = F.array(
        F.struct(F.lit("priority").alias("dimension"), F.col("priority").alias("segment")),
        F.struct(F.lit("customer_segment").alias("dimension"), F.col("customer_segment").alias("segment")),
        F.struct(F.lit("breakdown").alias("dimension"),
                 with_without(F.col("breakdown_event_count") > 0).alias("segment")),
        F.struct(F.lit("overload").alias("dimension"),
                 with_without(F.coalesce((util > 1) & (util <= 1.05), F.lit(False))).alias("segment")),
    )
    grouped = rows.select("*", F.explode(cells).alias("_cell")).select("*", "_cell.*").groupBy(
        "dimension", "segment"
    ).agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        *money_totals(complete()),
    )
    out = grouped.select(
        "*",
        ratio("loss_making_deliveries", "complete_count").alias("loss_making_delivery_rate"),
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
    )
    return typed_select(out, SEGMENT_COLUMNS)


VEHICLE_SUMMARY_COLUMNS = (
    ("vehicle_id", "bigint"), ("vehicle_code", "string"), ("vehicle_type", "string"),
    ("vehicle_age_years", "int"), ("deliveries_count", "bigint"), ("delivered_count", "bigint"),
    ("actual_distance_km", "decimal(30,2)"), ("trip_hours", "double"),
    ("breakdown_count", "bigint"), ("breakdown_deliveries", "bigint"),
    ("breakdowns_per_10k_km", "double"), ("breakdowns_per_1000_trip_hours", "double"),
    ("maintenance_events", "bigint"), ("scheduled_maintenance_events", "bigint"),
    ("repair_events", "bigint"), ("maintenance_cost", "decimal(34,2)"),
    ("downtime_hours", "decimal(30,2)"), ("average_capacity_utilization", "double"),
    ("late_delivery_rate", "double"),
)


def vehicle_summary(reliability: DataFrame, vehicles: DataFrame,
                    export_batches: DataFrame | None) -> DataFrame:
    """Per vehicle over the whole period, weighting monthly rates by volume."""
    sums = [F.sum(c).alias(c) for c in (
        "deliveries_count", "delivered_count", "actual_distance_km", "trip_hours",
        "breakdown_count", "breakdown_deliveries", "maintenance_events",
        "scheduled_maintenance_events", "repair_events", "maintenance_cost", "downtime_hours",
    )]
    rolled = reliability.groupBy("vehicle_id").agg(
        *sums,
        F.sum(F.col("average_capacity_utilization") * F.col("deliveries_count")).alias("_util"),
        F.sum(F.col("late_delivery_rate") * F.col("delivered_count")).alias("_late"),
    )
    if export_batches is not None:
        start = export_batches.agg(F.year(F.min("period_start")).alias("_start_year"))
    else:
        start = reliability.sparkSession.range(1).select(F.lit(None).cast("int").alias("_start_year"))
    out = (
        rolled.join(vehicles.select("vehicle_id", "vehicle_code", "vehicle_type", "manufacture_year"),
                    "vehicle_id", "inner")
        .crossJoin(F.broadcast(start))
        .select(
            "*",
            (F.col("_start_year") - F.col("manufacture_year")).alias("vehicle_age_years"),
            (ratio("breakdown_count", "actual_distance_km") * 10_000).alias("breakdowns_per_10k_km"),
            (ratio("breakdown_count", "trip_hours") * 1_000).alias("breakdowns_per_1000_trip_hours"),
            ratio(F.coalesce(F.col("_util"), F.lit(0.0)), "deliveries_count").alias("average_capacity_utilization"),
            ratio(F.coalesce(F.col("_late"), F.lit(0.0)), "delivered_count").alias("late_delivery_rate"),
        )
    )
    return typed_select(out, VEHICLE_SUMMARY_COLUMNS)


def _positive_rate(num: str, den: str, scale: float):
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double") * scale)


VEHICLE_TYPE_COLUMNS = (
    ("vehicle_type", "string"), ("vehicles_count", "bigint"), ("deliveries_count", "bigint"),
    ("actual_distance_km", "decimal(38,2)"), ("trip_hours", "double"),
    ("breakdown_count", "bigint"), ("breakdowns_per_10k_km", "double"),
    ("breakdowns_per_1000_trip_hours", "double"), ("maintenance_events", "bigint"),
    ("maintenance_cost", "decimal(38,2)"), ("downtime_hours", "decimal(38,2)"),
)


def _fleet_rollup(frame: DataFrame, key) -> DataFrame:
    return frame.groupBy(key).agg(
        F.count(F.lit(1)).alias("vehicles_count"),
        F.sum("deliveries_count").alias("deliveries_count"),
        F.sum("actual_distance_km").alias("actual_distance_km"),
        F.sum("trip_hours").alias("trip_hours"),
        F.sum("breakdown_count").alias("breakdown_count"),
        F.sum("maintenance_events").alias("maintenance_events"),
        F.sum("maintenance_cost").alias("maintenance_cost"),
        F.sum("downtime_hours").alias("downtime_hours"),
    ).select(
        "*",
        _positive_rate("breakdown_count", "actual_distance_km", 10_000).alias("breakdowns_per_10k_km"),
        _positive_rate("breakdown_count", "trip_hours", 1_000).alias("breakdowns_per_1000_trip_hours"),
    )


def vehicle_type_summary(vehicle_summary_df: DataFrame) -> DataFrame:
    return typed_select(_fleet_rollup(vehicle_summary_df, "vehicle_type"), VEHICLE_TYPE_COLUMNS)


AGE_COLUMNS = (
    ("age_band", "string"), ("vehicles_count", "bigint"), ("deliveries_count", "bigint"),
    ("actual_distance_km", "decimal(38,2)"), ("trip_hours", "double"),
    ("breakdown_count", "bigint"), ("breakdowns_per_10k_km", "double"),
    ("breakdowns_per_1000_trip_hours", "double"),
)

# Vehicle age bands: (label, lower bound exclusive, upper bound inclusive).
AGE_BANDS = (("0–3 years", -1, 3), ("4–7 years", 3, 7), ("8+ years", 7, None))


def vehicle_age_summary(vehicle_summary_df: DataFrame) -> DataFrame:
    age = F.col("vehicle_age_years")
    band = F.lit(None).cast("string")
    for label, low, high in reversed(AGE_BANDS):
        test = age > low if high is None else (age > low) & (age <= high)
        band = F.when(test, F.lit(label)).otherwise(band)
    banded = vehicle_summary_df.withColumn("age_band", band).where(F.col("age_band").isNotNull())
    return typed_select(_fleet_rollup(banded, "age_band"), AGE_COLUMNS)


HISTOGRAM_COLUMNS = (
    ("bin", "int"), ("bin_low", "double"), ("bin_high", "double"), ("count", "bigint"),
    ("outside_count", "bigint"),
)


def profit_histogram(financial: DataFrame, bins: int = 35) -> DataFrame:
    """Profit of complete deliveries clipped to its p1-p99 range in equal bins.

    The bounds are one global aggregate (a single row, broadcast); the bin of
    every row is then a column expression and the counts a small aggregation.
    """
    values = financial.where(complete()).select(F.col("delivery_profit").cast("double").alias("v"))
    bounds = percentiles(values, "v", [0.01, 0.99]).select(
        F.col("percentiles")[0].alias("lo"), F.col("percentiles")[1].alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    clipped = F.least(F.greatest(F.col("v"), F.col("lo")), F.col("hi"))
    raw_bin = F.floor((clipped - F.col("lo")) / F.col("w")).cast("int") + 1
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("w") > 0, F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))).otherwise(1).alias("bin"),
        ((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("outside"),
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    outside = binned.agg(count_where(F.col("outside")).alias("outside_count"))
    spark = financial.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = (
        grid.crossJoin(F.broadcast(bounds)).where((F.col("w") > 0) | (F.col("bin") == 1))
        .join(counts, "bin", "left").crossJoin(F.broadcast(outside))
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
            F.when(F.col("w") > 0, F.col("lo") + F.col("bin") * F.col("w")).otherwise(F.col("hi")).alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).alias("count"),
            "outside_count",
        )
    )
    return typed_select(out, HISTOGRAM_COLUMNS)


EXECUTIVE_COLUMNS = (
    ("deliveries_count", "bigint"), ("delivered_count", "bigint"), ("failed_count", "bigint"),
    ("on_time_delivery_rate", "double"), ("total_net_revenue", "decimal(38,2)"),
    ("total_delivery_profit", "decimal(38,2)"), ("group_margin_pct", "double"),
    ("loss_making_rate", "double"), ("failed_rate", "double"),
)


def executive_overview(joined: DataFrame) -> DataFrame:
    """Headline row; money here is summed over all rows, complete or not."""
    row = joined.agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        count_where(delivered()).alias("delivered_count"),
        count_where(F.col("delivery_status") == "failed").alias("failed_count"),
        mean_flag(F.when(delivered(), F.col("is_on_time"))).alias("on_time_delivery_rate"),
        F.sum("net_revenue").alias("total_net_revenue"),
        F.sum("delivery_profit").alias("total_delivery_profit"),
        mean_flag("is_loss_making").alias("loss_making_rate"),
    ).select(
        "*",
        ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"),
        ratio("failed_count", "deliveries_count").alias("failed_rate"),
    )
    return typed_select(row, EXECUTIVE_COLUMNS)


ROUTE_PRIORITY_COLUMNS = (
    ("route_id", "bigint"), ("priority", "string"), ("deliveries_count", "bigint"),
    ("delivered_count", "bigint"), ("on_time_delivery_rate", "double"),
    ("median_late_minutes", "double"), ("p90_late_minutes", "double"),
    ("loading_delay_count", "bigint"), ("traffic_count", "bigint"), ("weather_count", "bigint"),
    ("breakdown_count", "bigint"),
)


def route_priority_reliability(performance: DataFrame) -> DataFrame:
    delay = F.col("delay_minutes")
    grouped = performance.groupBy("route_id", "priority").agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        count_where(delivered()).alias("delivered_count"),
        mean_flag(F.when(delivered(), F.col("is_on_time"))).alias("on_time_delivery_rate"),
        F.percentile(F.when(delay > 0, delay), [0.5, 0.9]).alias("_pct"),
        count_where(F.col("loading_delay_minutes") > 0).alias("loading_delay_count"),
        count_where(F.col("traffic_delay_minutes") > 0).alias("traffic_count"),
        count_where(F.col("weather_delay_minutes") > 0).alias("weather_count"),
        count_where(F.col("breakdown_event_count") > 0).alias("breakdown_count"),
    ).select("*", F.col("_pct")[0].alias("median_late_minutes"),
             F.col("_pct")[1].alias("p90_late_minutes"))
    return typed_select(grouped, ROUTE_PRIORITY_COLUMNS)


CUSTOMER_ROUTE_COLUMNS = (
    ("customer_id", "bigint"), ("route_id", "bigint"), ("deliveries_count", "bigint"),
    ("total_net_revenue", "decimal(38,2)"), ("total_delivery_cost", "decimal(38,2)"),
    ("total_delivery_profit", "decimal(38,2)"), ("group_margin_pct", "double"),
    ("loss_making_deliveries", "bigint"), ("loss_amount", "decimal(38,2)"),
)


def customer_route_profitability(financial: DataFrame) -> DataFrame:
    grouped = financial.where(complete()).groupBy("customer_id", "route_id").agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        F.sum("net_revenue").alias("total_net_revenue"),
        F.sum("total_delivery_cost").alias("total_delivery_cost"),
        F.sum("delivery_profit").alias("total_delivery_profit"),
        count_where(F.col("is_loss_making")).alias("loss_making_deliveries"),
        F.sum(positive_part(-F.col("delivery_profit"))).alias("loss_amount"),
    ).select("*", ratio("total_delivery_profit", "total_net_revenue").alias("group_margin_pct"))
    return typed_select(grouped, CUSTOMER_ROUTE_COLUMNS)


FLEET_COLUMNS = (
    ("vehicle_id", "bigint"), ("vehicle_type", "string"), ("calendar_month", "date"),
    ("deliveries_count", "bigint"), ("actual_distance_km", "decimal(20,2)"),
    ("trip_hours", "double"), ("breakdown_count", "bigint"), ("breakdowns_per_10k_km", "double"),
    ("breakdowns_per_1000_trip_hours", "double"), ("downtime_hours", "decimal(20,2)"),
    ("maintenance_events", "bigint"), ("maintenance_cost", "decimal(24,2)"),
    ("late_delivery_rate", "double"),
)


def fleet_reliability(reliability: DataFrame, vehicles: DataFrame) -> DataFrame:
    rows = reliability.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "inner")
    return typed_select(rows, FLEET_COLUMNS).orderBy(
        F.col("breakdown_count").desc(), "vehicle_id", "calendar_month"
    )


GUARDRAIL_COLUMNS = (
    ("recommendation_id", "string"), ("sample_size", "bigint"), ("primary_kpi", "double"),
    ("guardrail", "double"),
)


def kpi_guardrails(performance: DataFrame, joined: DataFrame, financial: DataFrame,
                   reliability: DataFrame) -> DataFrame:
    """Six monitoring rows; each input is reduced to one row per action."""
    express = F.col("priority") == "express"
    standard = F.col("priority") == "standard"
    util = F.col("capacity_utilization")
    on_time = F.col("is_on_time").cast("int").cast("double")
    loss = F.col("is_loss_making").cast("int").cast("double")
    r1_r4_r6 = performance.agg(
        count_where(express).alias("r1_n"),
        F.avg(F.when(express & delivered(), on_time)).alias("r1_p"),
        F.avg(F.when(standard & delivered(), on_time)).alias("r1_g"),
        count_where(F.col("loading_delay_minutes") > 0).alias("r4_n"),
        F.avg(F.col("loading_delay_minutes").cast("double")).alias("r4_p"),
        F.avg(F.when(delivered(), on_time)).alias("r4_g"),
        count_where(util > 1).alias("r6_n"),
        F.avg(F.when(util > 1, util)).alias("r6_p"),
        F.max(util).alias("r6_g"),
    )
    breakdown = F.col("breakdown_event_count")
    r2 = joined.agg(
        count_where(breakdown > 0).alias("r2_n"),
        F.avg(F.when(breakdown > 0, loss)).alias("r2_p"),
        F.avg(F.when(breakdown == 0, loss)).alias("r2_g"),
    )
    r3 = financial.where(complete()).agg(
        F.count_distinct("customer_id").alias("r3_n"),
        ratio(F.sum("delivery_profit"), F.sum("net_revenue")).alias("r3_p"),
        F.avg(loss).alias("r3_g"),
    )
    r5 = reliability.agg(
        F.sum("maintenance_events").alias("r5_n"),
        F.avg("breakdowns_per_10k_km").alias("r5_p"),
        F.avg("late_delivery_rate").alias("r5_g"),
    )
    wide = r1_r4_r6.crossJoin(r2).crossJoin(r3).crossJoin(r5)
    ids = ("R1_express", "R2_breakdown", "R3_clients", "R4_loading", "R5_maintenance", "R6_overload")
    stacked = wide.select(F.explode(F.array(*[
        F.struct(
            F.lit(rid).alias("recommendation_id"),
            F.col(f"r{i}_n").cast("bigint").alias("sample_size"),
            F.col(f"r{i}_p").cast("double").alias("primary_kpi"),
            F.col(f"r{i}_g").cast("double").alias("guardrail"),
        )
        for i, rid in enumerate(ids, start=1)
    ])).alias("r")).select("r.*")
    return typed_select(stacked, GUARDRAIL_COLUMNS)
