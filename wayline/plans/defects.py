"""Planting known defects into copies of the source tables, to measure rule recall.

For each defect kind the target row is the one whose first-column value v has
the lowest MD5 of ``seed:kind:v`` among rows not already chosen; finding it
is a distributed top-1 (``orderBy().limit(1)``). The edited tables are
written as new copies; the originals are never touched. ``recall`` runs the
quality report on the copies and says which planted defect was found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.plans.marts import clean_deliveries
from wayline.plans.quality import QualityRules
from wayline.sources.tables import Sources

MANIFEST_SCHEMA = "issue_type string, table_name string, record_id string, field_name string, expected_detection string"

# (kind, table, field, check-id prefix that must fire)
KINDS = (
    ("missing_required_value", "customer_accounts", "customer_name", "integrity.required.customer_accounts"),
    ("duplicate_primary_key", "routes", "route_id", "integrity.pk_duplicate.routes"),
    ("broken_foreign_key", "transport_orders", "customer_id", "integrity.fk.transport_orders"),
    ("chronology_violation", "transport_orders", "promised_delivery_at", "business.chronology.transport_orders"),
    ("unknown_category", "drivers", "license_class", "integrity.category.drivers"),
    ("cost_outlier", "deliveries", "fuel_cost", "business.ceiling.deliveries.fuel_cost"),
    ("artificial_overload", "transport_orders", "cargo_weight_kg", "business.artificial_overload"),
)
MISSING_CUSTOMER = 9_999_999
OUTLIER_FUEL = "99999999.99"
OVERLOAD_FACTOR = "1.8"


def _pick(candidates: DataFrame, key: str, seed: int, kind: str, chosen: list) -> object:
    rows = candidates.select(key).where(F.col(key).isNotNull())
    if chosen:
        rows = rows.where(~F.col(key).isin(*chosen))
    digest = F.md5(F.concat(F.lit(f"{seed}:{kind}:"), F.col(key).cast("string")))
    first = rows.orderBy(digest, F.col(key)).limit(1).collect()
    return first[0][0] if first else None


def plant(spark: SparkSession, sources: Sources, seed: int = 42) -> tuple[dict[str, DataFrame], DataFrame]:
    """Edited copies of the affected tables and the manifest of planted defects."""
    tables = {t: sources[t] for t in sources.expected if sources.has(t)}
    chosen: dict[str, list] = {}
    manifest = []
    for kind, table, field, detection in KINDS:
        frame = tables[table]
        key = frame.columns[0]
        candidates = frame
        capacity = None
        if kind == "artificial_overload":
            trips = clean_deliveries(tables["deliveries"]).select("order_id", "vehicle_id").join(
                tables["vehicles"].select("vehicle_id", "capacity_kg").dropDuplicates(["vehicle_id"]), "vehicle_id")
            capacity = trips.groupBy("order_id").agg(F.max("capacity_kg").alias("_capacity"))
            candidates = frame.join(capacity, "order_id", "left_semi")
        v = _pick(candidates, key, seed, kind, chosen.get(table, []))
        if v is None:
            continue
        chosen.setdefault(table, []).append(v)
        target = F.col(key) == F.lit(v)
        if kind == "missing_required_value":
            edited = frame.withColumn(field, F.when(target, F.lit(None).cast("string")).otherwise(F.col(field)))
        elif kind == "duplicate_primary_key":
            edited = frame.unionByName(frame.where(target))
        elif kind == "broken_foreign_key":
            edited = frame.withColumn(field, F.when(target, F.lit(MISSING_CUSTOMER).cast("bigint"))
                                      .otherwise(F.col(field)))
        elif kind == "chronology_violation":
            edited = frame.withColumn(field, F.when(target, F.timestamp_add("HOUR", F.lit(-1),
                                                                            F.col("requested_pickup_at")))
                                      .otherwise(F.col(field)))
        elif kind == "unknown_category":
            edited = frame.withColumn(field, F.when(target, F.lit("x")).otherwise(F.col(field)))
        elif kind == "cost_outlier":
            edited = frame.withColumn(field, F.when(target, F.lit(OUTLIER_FUEL).cast(frame.schema[field].dataType))
                                      .otherwise(F.col(field)))
        else:
            weight_type = frame.schema[field].dataType
            edited = frame.join(F.broadcast(capacity.where(F.col("order_id") == F.lit(v))), "order_id", "left") \
                .withColumn(field, F.when(target, (F.col("_capacity") * F.lit(OVERLOAD_FACTOR).cast("decimal(4,2)"))
                                          .cast(weight_type)).otherwise(F.col(field))) \
                .select(*frame.columns)
        tables[table] = edited
        manifest.append((kind, table, str(v), field, detection))
    return tables, spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def write_copies(tables: dict[str, DataFrame], folder: str) -> None:
    """Write every table (edited or not) as ``folder/<table>.parquet``."""
    for name, frame in tables.items():
        frame.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")


def recall(spark: SparkSession, edited_folder: str, manifest: DataFrame) -> DataFrame:
    """The manifest with ``detected``: whether a finding with the expected check-id prefix fired."""
    report = QualityRules(spark, Sources(spark, edited_folder)).report().select("check_id")
    hits = manifest.join(report, F.col("check_id").startswith(F.col("expected_detection")), "left")
    return hits.groupBy(*manifest.columns).agg(F.count("check_id").alias("_hits")).select(
        *manifest.columns, (F.col("_hits") > 0).alias("detected"))
