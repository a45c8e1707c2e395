"""What vehicles do with their hours, and how long they run after a service before they break down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.columns import LOCAL_ZONE, count_where, local_month, local_time, sum_where
from wayline.plans.marts import trip_intervals, typed_select, unique_events, unique_visits

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def observation_period(batches: DataFrame) -> DataFrame:
    """One row with the first local day of the exported period and the day after its last; no row if the export declares no period."""
    return batches.agg(F.min("period_start").alias("began"), F.max("months").cast("int").alias("months")).where("began is not null and months > 0").select(
        "began", F.add_months("began", F.col("months")).alias("until"))


def _utc(day: str, zone: str) -> Column:
    """The moment at which a local day begins."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(day).cast("timestamp_ntz"))


def _micros(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end)


def _month_start(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


AVAILABILITY_COLUMNS = (
    ("vehicle_id", "bigint"), ("calendar_month", "date"), ("period_hours", "double"), ("trip_hours", "double"), ("maintenance_hours", "double"),
    ("idle_hours", "double"), ("maintenance_downtime_rate", "double"),
)


def fleet_availability(vehicles: DataFrame, clean: DataFrame, maintenance: DataFrame, batches: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Hours of every vehicle on trips, in maintenance and idle, for each local month of the exported period.

    Time under a visit is maintenance even if a trip covers it too, and overlaps count once. The downtime rate sets the workshop's own downtime of
    the visits started in the month against the month's hours; it is 0 without visits, and NULL if no visit states its downtime.

    Starts and ends are summed per moment before they are put in order, so the rows of a vehicle's month are bounded by its moments, not by
    the number of trips and visits.
    """
    period = observation_period(batches)
    month_end = F.add_months("calendar_month", 1)
    months = period.select("*", F.explode(F.sequence(F.trunc("began", "month"), F.date_sub("until", 1), F.expr("interval 1 month"))).alias("calendar_month")).select(
        "calendar_month", (F.datediff(F.least("until", month_end), F.greatest("began", "calendar_month")) * 24.0).alias("period_hours"))

    visits = unique_visits(maintenance).where("vehicle_id is not null and started_at is not null")
    busy = visits.select("vehicle_id", F.col("started_at").alias("start"), F.coalesce("completed_at", "started_at").alias("end"), F.lit(1).alias("visit")).unionByName(
        trip_intervals(clean).select("vehicle_id", F.col("trip_start").alias("start"), F.col("trip_end").alias("end"), F.lit(0).alias("visit")))
    inside = busy.where(F.col("start") < F.col("end")).crossJoin(F.broadcast(period)).select(
        "vehicle_id", "visit", F.greatest("start", _utc("began", zone)).alias("start"), F.least("end", _utc("until", zone)).alias("end"),
    ).where(F.col("start") < F.col("end")).select("vehicle_id", "visit", local_time("start", zone).alias("start"), local_time("end", zone).alias("end"))
    parts = inside.select("*", F.explode(F.sequence(_month_start("start"), _month_start("end"), F.expr("interval 1 month"))).alias("calendar_month")).select(
        "vehicle_id", "calendar_month", "visit", F.greatest("start", F.col("calendar_month").cast("timestamp_ntz")).alias("start"),
        F.least("end", month_end.cast("timestamp_ntz")).alias("end")).where(F.col("start") < F.col("end"))

    marks = parts.select("vehicle_id", "calendar_month", "visit", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    steps = marks.groupBy("vehicle_id", "calendar_month", "at").agg(
        F.sum(F.col("step") * F.col("visit")).alias("visits"), F.sum(F.col("step") * (1 - F.col("visit"))).alias("trips"))
    order = Window.partitionBy("vehicle_id", "calendar_month").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    spans = steps.select("vehicle_id", "calendar_month", F.sum("visits").over(so_far).alias("visits"), F.sum("trips").over(so_far).alias("trips"),
                         _micros("at", F.lead("at").over(order)).alias("span"))
    used = spans.groupBy("vehicle_id", "calendar_month").agg(
        sum_where(F.col("visits") > 0, "span").alias("in_visits"), sum_where((F.col("visits") == 0) & (F.col("trips") > 0), "span").alias("on_trips"))

    downtime = visits.groupBy("vehicle_id", local_month("started_at", zone).alias("calendar_month")).agg(
        F.lit(True).alias("visited"), F.sum("downtime_hours").cast("double").alias("downtime"))
    fleet = vehicles.select(F.col("vehicle_id").cast("bigint")).where("vehicle_id is not null").distinct().crossJoin(F.broadcast(months))
    hours = {"maintenance_hours": F.coalesce("in_visits", F.lit(0)) / _HOUR, "trip_hours": F.coalesce("on_trips", F.lit(0)) / _HOUR}
    joined = fleet.join(used, ["vehicle_id", "calendar_month"], "left").join(downtime, ["vehicle_id", "calendar_month"], "left").withColumns(hours)
    return typed_select(joined.withColumns({
        "idle_hours": F.col("period_hours") - F.coalesce("in_visits", F.lit(0)) / _HOUR - F.coalesce("on_trips", F.lit(0)) / _HOUR,
        "maintenance_downtime_rate": F.when(F.col("visited"), F.col("downtime") / F.col("period_hours")).otherwise(0.0)}), AVAILABILITY_COLUMNS)


SURVIVAL_COLUMNS = (("maintenance_type", "string"), ("day", "int"), ("at_risk", "bigint"), ("breakdowns", "bigint"), ("survival", "double"))
#: At the same moment a breakdown comes before a service, since it ends the time after the earlier one.
_BREAKDOWN, _SERVICE = 0, 1


def time_to_breakdown(clean: DataFrame, route_events: DataFrame, maintenance: DataFrame, batches: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Kaplan-Meier estimate of the share of vehicles still without a breakdown, by whole days since a completed service and by its type.

    A service is followed until the vehicle's next service or the end of the exported period. Only the next event after a service
    matters, so services and breakdowns are put in one order per vehicle and month, and the last of a month looks at the next month that has any.
    """
    period = observation_period(batches).select(_utc("began", zone).alias("opens"), _utc("until", zone).alias("closes"))
    services = unique_visits(maintenance).where("maintenance_status = 'completed' and vehicle_id is not null").select(
        "vehicle_id", F.col("completed_at").alias("at"), F.lit(_SERVICE).alias("kind"), F.col("maintenance_id").alias("id"), "maintenance_type")
    breakdowns = unique_events(route_events.where("event_type = 'breakdown'")).join(clean.select("delivery_id", "vehicle_id"), "delivery_id").select(
        "vehicle_id", F.col("event_at").alias("at"), F.lit(_BREAKDOWN).alias("kind"), F.col("event_id").alias("id"))
    events = services.unionByName(breakdowns, allowMissingColumns=True).crossJoin(F.broadcast(period)).where(
        (F.col("at") >= F.col("opens")) & ((F.col("at") < F.col("closes")) | (F.col("at") == F.col("closes")) & (F.col("kind") == _BREAKDOWN))
    ).withColumn("month", _month_start("at"))

    event = F.struct("at", "kind", "id")
    later = events.groupBy("vehicle_id", "month").agg(F.min(event).alias("first")).select(
        "vehicle_id", "month", F.lead("first").over(Window.partitionBy("vehicle_id").orderBy("month")).alias("later"))
    order = Window.partitionBy("vehicle_id", "month").orderBy("at", "kind", "id")
    followed = events.withColumn("next", F.lead(event).over(order)).join(later, ["vehicle_id", "month"]).where(F.col("kind") == _SERVICE)
    end = F.coalesce("next", "later")
    episodes = followed.select("maintenance_type", F.coalesce(end["kind"] == _BREAKDOWN, F.lit(False)).alias("broke"),
                               F.floor(_micros("at", F.coalesce(end["at"], F.col("closes"))) / _DAY).cast("int").alias("day"))

    by_type = Window.partitionBy("maintenance_type")
    days = episodes.groupBy("maintenance_type", "day").agg(F.count(F.lit(1)).alias("ended"), count_where(F.col("broke")).alias("breakdowns"))
    risk = days.withColumn("at_risk", F.sum("ended").over(by_type.orderBy(F.desc("day")))).where("breakdowns > 0")
    survival = F.product(1 - F.col("breakdowns") / F.col("at_risk")).over(by_type.orderBy("day"))
    return typed_select(risk.withColumn("survival", survival), SURVIVAL_COLUMNS)
