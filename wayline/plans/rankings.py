"""Route, customer and vehicle lists built from the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.ranking import rank_with_min_sample, ranked, ranking_order

LIST_COLUMNS = ("list_name", "rank")

# Route lists: (name, measure, ascending, applies the floor, sample column).
ROUTE_LISTS = (
    ("highest_loss", "loss_amount", False, False, "deliveries_count"),
    ("lowest_margin", "group_margin_pct", True, True, "deliveries_count"),
    ("lowest_otd", "on_time_delivery_rate", True, True, "delivered_count"),
    ("highest_p90", "p90_delay_minutes", False, True, "delivered_count"),
    ("most_breakdowns", "breakdown_deliveries", False, True, "deliveries_count"),
)


def route_rankings(route_summary: DataFrame, top_n: int = 10, min_group_size: int = 30) -> DataFrame:
    parts = []
    for name, measure, ascending, floor, sample in ROUTE_LISTS:
        ranked_df = rank_with_min_sample(
            route_summary, measure, top_n, ascending,
            min_group_size if floor else 0, sample, "route_id",
        )
        parts.append(ranked_df.select(
            F.lit(name).alias("list_name"), "rank", F.col("id").alias("route_id"),
            F.col("measure").alias("measure_value"), F.col("sample").alias("sample_size"),
        ))
    return _union(parts)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_watchlists(customer_summary: DataFrame, top_n: int = 10) -> DataFrame:
    def listed(name, frame, measure, ascending, limit):
        order = ranking_order(measure, ascending, "deliveries_count", "customer_id")
        return ranked(frame, order, limit).select(
            F.lit(name).alias("list_name"), "rank", "customer_id",
            F.col(measure).cast("double").alias("measure_value"),
            F.col("deliveries_count").cast("bigint").alias("deliveries_count"),
        )

    cs = customer_summary
    small = cs.where(F.col("volume_band") == "small_sample")
    small_list = ranked(
        small, [F.col("deliveries_count").asc_nulls_last(), F.col("customer_id").asc()], None
    ).select(
        F.lit("small_sample").alias("list_name"), "rank", "customer_id",
        F.col("deliveries_count").cast("double").alias("measure_value"),
        F.col("deliveries_count").cast("bigint").alias("deliveries_count"),
    )
    return _union([
        listed("highest_loss", cs, "loss_amount", False, top_n),
        listed("negative_margin", cs.where(F.col("group_margin_pct") < 0), "group_margin_pct", True, top_n),
        listed("large_low_margin", cs.where(F.col("volume_band") == "large_sample"),
               "group_margin_pct", True, top_n),
        listed("high_express", cs, "express_share", False, top_n),
        small_list,
    ])


def vehicle_rankings(vehicle_summary: DataFrame, top_n: int = 10,
                     min_distance_km: float = 10_000) -> DataFrame:
    most = ranked(
        vehicle_summary, ranking_order("breakdown_count", False, "deliveries_count", "vehicle_id"), top_n
    ).select(
        F.lit("most_breakdowns").alias("list_name"), "rank", "vehicle_id",
        F.col("breakdown_count").cast("double").alias("measure_value"),
        F.col("deliveries_count").cast("double").alias("sample_size"),
    )
    rate = ranked(
        vehicle_summary.where(F.col("actual_distance_km") >= min_distance_km),
        ranking_order("breakdowns_per_10k_km", False, "actual_distance_km", "vehicle_id"), top_n,
    ).select(
        F.lit("highest_rate").alias("list_name"), "rank", "vehicle_id",
        F.col("breakdowns_per_10k_km").cast("double").alias("measure_value"),
        F.col("actual_distance_km").cast("double").alias("sample_size"),
    )
    return most.unionByName(rate)
