"""Why results differ: profit between months, lateness between routes, and punctuality before and after a pilot."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import LOCAL_ZONE, count_where, local_date, local_month, ratio, sum_where
from wayline.plans.contracts import COST_COLUMNS
from wayline.plans.marts import typed_select
from wayline.plans.slices import Z95

BRIDGE_COLUMNS = (("calendar_month", "date"), ("effect", "string"), ("amount", "double"))
#: What enters profit, and whether it adds to it.
_PROFIT_PARTS = {"quoted_revenue": 1} | {c: -1 for c in ("penalty_amount", *COST_COLUMNS, "event_extra_cost")}


def profit_bridge(base: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each month's change in profit against the month before, split into ten effects that add up to it.

    ``volume`` is what more or fewer deliveries bring at the earlier mean profit, ``mix`` what shifts between routes and priorities bring, and the
    others what changed per delivery on routes and priorities served in both months. Only financially complete deliveries count, and
    months that follow a month without any have no rows.
    """
    segment = ("route_id", "priority")
    sums = base.where("financial_data_complete").groupBy(local_month("planned_departure_at", zone).alias("month"), *segment).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).cast("double").alias(c) for c in ("delivery_profit", *_PROFIT_PARTS)])
    # Each month's sums stand once for themselves and once for the past of the next month.
    measures = F.struct("n", "delivery_profit", *_PROFIT_PARTS)
    pairs = sums.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).groupBy(
        F.add_months("month", F.col("later")).alias("calendar_month"), *segment).agg(
        F.max(F.when(F.col("later") == 0, measures)).alias("now"), F.max(F.when(F.col("later") == 1, measures)).alias("past"))

    now, past = F.col("now"), F.col("past")
    n, before = F.coalesce(now["n"], F.lit(0)), F.coalesce(past["n"], F.lit(0))
    usual = F.coalesce(past["delivery_profit"] / past["n"], now["delivery_profit"] / now["n"])

    def per_delivery(part: str) -> Column:
        return F.coalesce(F.sum(n * (now[part] / now["n"] - past[part] / past["n"])), F.lit(0.0))

    months = pairs.groupBy("calendar_month").agg(
        F.sum(n).alias("n1"), F.sum(before).alias("n0"), F.sum(past["delivery_profit"]).alias("p0"), F.sum(n * usual).alias("at_usual"),
        *[(sign * per_delivery(part)).alias(part) for part, sign in _PROFIT_PARTS.items()]).where("n1 > 0 and n0 > 0")
    mean = F.col("p0") / F.col("n0")
    effects = {"volume": (F.col("n1") - F.col("n0")) * mean, "mix": F.col("at_usual") - F.col("n1") * mean} | {p: F.col(p) for p in _PROFIT_PARTS}
    return typed_select(months.select("calendar_month", F.inline(F.array(*[
        F.struct(F.lit(name).alias("effect"), amount.alias("amount")) for name, amount in effects.items()]))), BRIDGE_COLUMNS)


RESIDUAL_COLUMNS = (
    ("route_id", "bigint"), ("delivered_count", "bigint"), ("late_count", "bigint"), ("expected_late", "double"), ("late_ratio", "double"),
    ("ci_low", "double"), ("ci_high", "double"), ("needs_review", "boolean"),
)


def route_residual_lateness(joined: DataFrame) -> DataFrame:
    """Late deliveries of each route against those expected from its traffic, weather, detours and express share.

    A delivery is expected to be late as often as all deliveries under the same conditions. A route needs a review of its planned times if the whole 95%
    interval of late over expected lies above 1.
    """
    conditions = {"traffic": F.col("traffic_delay_minutes") > 0, "weather": F.col("weather_delay_minutes") > 0,
                  "detour": F.col("route_deviation_event_count") > 0, "express": F.col("priority") == "express"}
    grouped = joined.where("delivery_status = 'delivered'").groupBy(
        "route_id", *[F.coalesce(met, F.lit(False)).alias(name) for name, met in conditions.items()]).agg(
        F.count(F.lit(1)).alias("n"), count_where(~F.col("is_on_time")).alias("late"))
    overall = grouped.groupBy(*conditions).agg((F.sum("late") / F.sum("n")).alias("late_share"))  # at most 16 rows
    routes = grouped.join(F.broadcast(overall), list(conditions)).groupBy("route_id").agg(
        F.sum("n").alias("delivered_count"), F.sum("late").alias("late_count"), F.sum(F.col("n") * F.col("late_share")).alias("expected_late"))
    late = F.col("late_count")
    reach = F.when(late > 0, Z95 / F.sqrt(late))
    routes = routes.withColumn("late_ratio", ratio("late_count", "expected_late")).withColumns(
        {"ci_low": F.col("late_ratio") * F.exp(-reach), "ci_high": F.col("late_ratio") * F.exp(reach)})
    return typed_select(routes.withColumn("needs_review", F.coalesce(F.col("ci_low") > 1, F.lit(False))), RESIDUAL_COLUMNS)


PILOT_COLUMNS = (
    ("metric", "string"), ("pilot_before", "double"), ("pilot_during", "double"), ("comparison_before", "double"), ("comparison_during", "double"),
    ("effect", "double"), ("ci_low", "double"), ("ci_high", "double"), ("decision", "string"),
)
PILOT_GROUPS = ("pilot_before", "pilot_during", "comparison_before", "comparison_during")


def pilot_evaluation(base: DataFrame, routes: DataFrame, first_day: date, pilot_routes: Iterable[int] | None = None, weeks: int = 12,
                     limit: float = 0.02, zone: str = LOCAL_ZONE, least_express: int = 1000) -> DataFrame:
    """Change on the pilot routes less the change on comparable routes, for express and standard punctuality and for margin.

    ``weeks`` from ``first_day`` are set against as many before. Comparable are all other routes of a class that a pilot route has. Unless named, the
    pilot routes are the ten with most late express deliveries before. The pilot is stopped if a guardrail (standard punctuality or margin) fell by more
    than ``limit``, scaled if express punctuality surely rose on at least ``least_express`` deliveries, and else modified.

    Deliveries are summed per route and period first; all that follows works on these few rows.
    """
    length, day = timedelta(weeks=weeks), local_date("planned_departure_at", zone)
    delivered, complete = F.col("vehicle_found") & (F.col("delivery_status") == "delivered"), F.col("financial_data_complete")
    counts = [c for p in ("express", "standard") for c in (
        count_where(delivered & (F.col("priority") == p)).alias(f"{p}_n"),
        count_where(delivered & (F.col("priority") == p) & F.col("is_on_time")).alias(f"{p}_on_time"),
        count_where(delivered & (F.col("priority") == p) & ~F.col("is_on_time")).alias(f"{p}_late"))]
    by_route = base.where((day >= F.lit(first_day - length)) & (day < F.lit(first_day + length))).groupBy(
        "route_id", F.when(day < F.lit(first_day), "before").otherwise("during").alias("period")).agg(
        *counts, sum_where(complete, "delivery_profit").alias("profit"), sum_where(complete, "net_revenue").alias("revenue"))

    if pilot_routes is None:
        pilots = by_route.where("period = 'before' and express_late > 0").orderBy(F.desc("express_late"), "route_id").limit(10).select("route_id")
    else:
        pilots = base.sparkSession.createDataFrame([(int(r),) for r in sorted(set(pilot_routes))], "route_id bigint")
    classes = routes.join(F.broadcast(pilots), "route_id", "left_semi").select("route_class").distinct()
    comparable = routes.join(classes, "route_class", "left_semi").join(F.broadcast(pilots), "route_id", "left_anti").select("route_id").distinct()
    groups = pilots.select("route_id", F.lit("pilot").alias("side")).unionByName(comparable.select("route_id", F.lit("comparison").alias("side")))
    rows = by_route.join(groups, "route_id").withColumn("group", F.concat_ws("_", "side", "period"))

    def share(group: str, top: str, bottom: str) -> Column:
        return ratio(sum_where(F.col("group") == group, top), sum_where(F.col("group") == group, bottom))

    metrics = {"express_otd": ("express_on_time", "express_n"), "standard_otd": ("standard_on_time", "standard_n"), "group_margin": ("profit", "revenue")}
    wide = rows.agg(sum_where(F.col("group") == "pilot_during", "express_n").alias("tried"), *[
        F.struct(F.lit(name).alias("metric"), *[share(g, *parts).alias(g) for g in PILOT_GROUPS],
                 *[sum_where(F.col("group") == g, parts[1]).cast("double").alias(f"{g}_n") for g in PILOT_GROUPS]).alias(name)
        for name, parts in metrics.items()])

    def effect(m: Column) -> Column:
        return (m["pilot_during"] - m["pilot_before"]) - (m["comparison_during"] - m["comparison_before"])

    def reach(m: Column) -> Column:
        spread = sum((m[g] * (1 - m[g]) / m[f"{g}_n"] for g in PILOT_GROUPS), F.lit(0.0))
        return F.when(m["metric"] != "group_margin", Z95 * F.sqrt(spread))

    express, harmed = F.col("express_otd"), (effect(F.col("standard_otd")) < -limit, effect(F.col("group_margin")) < -limit)
    decision = F.when(F.coalesce(harmed[0], F.lit(False)) | F.coalesce(harmed[1], F.lit(False)), "stop").when(
        (effect(express) - reach(express) > 0) & (F.col("tried") >= least_express), "scale").otherwise("modify")
    found = wide.select(decision.alias("decision"), F.explode(F.array(*metrics)).alias("m"))
    m = F.col("m")
    return typed_select(found.select("decision", "m.*", effect(m).alias("effect"), (effect(m) - reach(m)).alias("ci_low"),
                                     (effect(m) + reach(m)).alias("ci_high")), PILOT_COLUMNS)
