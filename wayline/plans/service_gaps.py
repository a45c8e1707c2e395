"""Time and distance since a vehicle's last service at each departure.

Departures, arrivals and services of a vehicle are put in one order, and the last service is carried forward, so no departure meets
more than one service. What earlier months add to a month is one row, so a busy vehicle is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.columns import LOCAL_ZONE
from wayline.plans.features import first_per_key
from wayline.plans.marts import typed_select, unique_visits

MAINTENANCE_GAP_COLUMNS = (
    ("delivery_id", "bigint"), ("vehicle_id", "bigint"), ("breakdown_event_count", "bigint"), ("last_maintenance_id", "bigint"),
    ("last_maintenance_type", "string"), ("days_since_last_maintenance", "double"), ("km_since_last_maintenance", "decimal(20,2)"),
)
#: At the same moment an arrival comes before a service, and a service before a departure.
_ARRIVAL, _SERVICE, _DEPARTURE = 0, 1, 2


def maintenance_gap_features(performance: DataFrame, maintenance: DataFrame, vehicles: DataFrame, batches: DataFrame,
                             zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per departed delivery, with the service of its vehicle completed last by then and what has passed since.

    Kilometres are those of the vehicle's other delivered trips that arrived after the service and by the departure. For a service before the
    observation began, what the odometer gained until then is added, or the distance is NULL if the service has no reading.
    All four service columns are NULL without a completed service.
    """
    km = F.when((F.col("delivery_status") == "delivered") & (F.col("distance_actual_km") > 0), F.col("distance_actual_km"))
    arrivals = performance.where(km.isNotNull() & F.col("actual_delivery_at").isNotNull()).select(
        "vehicle_id", F.col("actual_delivery_at").alias("at"), F.lit(_ARRIVAL).alias("kind"), F.col("delivery_id").alias("id"), km.alias("km"))
    visits = unique_visits(maintenance).where("maintenance_status = 'completed' and completed_at is not null and vehicle_id is not null")
    services = visits.select(
        "vehicle_id", F.col("completed_at").alias("at"), F.lit(_SERVICE).alias("kind"), F.col("maintenance_id").alias("id"),
        F.struct("maintenance_type", "odometer_km").alias("service"))
    departures = performance.where("actual_departure_at is not null").select(
        "vehicle_id", F.col("actual_departure_at").alias("at"), F.lit(_DEPARTURE).alias("kind"), F.col("delivery_id").alias("id"),
        F.struct("breakdown_event_count", "actual_delivery_at", km.alias("km")).alias("trip"))
    events = (arrivals.unionByName(services, allowMissingColumns=True).unionByName(departures, allowMissingColumns=True)
              .withColumn("month", F.trunc(F.to_date("at"), "month")))

    placed = _carried(events, "driven", "km", F.sum)
    done = F.when(F.col("kind") == _SERVICE, F.struct("at", "id", "driven", "service"))
    placed = _carried(placed.withColumn("done", done), "last", "done", F.max)

    started = batches.agg(F.min("period_start").alias("began")).select(
        F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("began").cast("timestamp_ntz")).alias("began"))
    odometer = first_per_key(vehicles.select("vehicle_id", "odometer_at_observation_start_km"), "vehicle_id")
    trips = placed.where(F.col("kind") == _DEPARTURE).join(odometer, "vehicle_id", "left").crossJoin(F.broadcast(started))
    last, arrived = F.col("last"), F.col("trip.actual_delivery_at")
    # A trip that seems to arrive before it departs is in the sum, but is not another trip.
    own = F.when((arrived <= F.col("at")) & (arrived > last["at"]), F.coalesce("trip.km", F.lit(0))).otherwise(0)
    before = F.when(last["at"] < F.col("began"), F.col("odometer_at_observation_start_km") - last["service"]["odometer_km"]).otherwise(0)
    return typed_select(trips.select(
        F.col("id").alias("delivery_id"), "vehicle_id", "trip.breakdown_event_count", last["id"].alias("last_maintenance_id"),
        last["service"]["maintenance_type"].alias("last_maintenance_type"),
        (F.timestamp_diff("MICROSECOND", last["at"], F.col("at")) / 86_400_000_000).alias("days_since_last_maintenance"),
        F.when(last.isNotNull(), F.col("driven") - last["driven"] - own + before).alias("km_since_last_maintenance"),
    ), MAINTENANCE_GAP_COLUMNS)


def _carried(events: DataFrame, name: str, value: str, add) -> DataFrame:
    """Add the sum or maximum (``add``) of ``value`` over a vehicle's events up to each one: in its month, and in all months before."""
    months = Window.partitionBy("vehicle_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    whole = events.groupBy("vehicle_id", "month").agg(add(value).alias("_whole"))
    earlier = whole.select("vehicle_id", "month", add("_whole").over(months).alias("_before"))
    order = Window.partitionBy("vehicle_id", "month").orderBy("at", "kind", "id").rowsBetween(Window.unboundedPreceding, 0)
    both = F.array_compact(F.array("_before", "_within"))
    return events.withColumn("_within", add(value).over(order)).join(earlier, ["vehicle_id", "month"]).withColumn(
        name, F.aggregate(both, F.lit(0).cast("decimal(20,2)"), lambda a, b: (a + b).cast("decimal(20,2)")) if add is F.sum else F.array_max(both)
    ).drop("_before", "_within")
