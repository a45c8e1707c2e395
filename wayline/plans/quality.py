"""Data-quality rules for the raw source tables.

Every rule yields *failures* (``check_id``, sample key, weight) and declares
its checks. Rules decided on one row alone are fused per table into a single
scan (``row_rule_failures``); set rules use joins: anti joins for references,
grouped counts plus a semi join for repeated keys, an equi-join with a time
bucket for interval conflicts and ordered windows for sequences. The report
summarises the union of all failures in one aggregation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from wayline.functions.columns import is_blank
from wayline.operators.findings import (
    FINDING_COLUMNS, Check, RowRule, empty_failures, failures, gate, literal_findings,
    ordered_report, row_rule_failures, summarise,
)
from wayline.operators.profiling import filled_cells, profile_tables, share, top_values
from wayline.plans import contracts as C
from wayline.plans.marts import clean_deliveries, trip_intervals, unique_visits
from wayline.session import stored
from wayline.sources.maintenance import coerce_maintenance
from wayline.sources.tables import Sources


#: What the rules read of the cleaned deliveries.
TRIP_COLUMNS = ("delivery_id", "vehicle_id", "driver_id", "planned_departure_at", "actual_departure_at", "actual_delivery_at")


class Part:
    """The checks one rule family declares, and what decides them.

    ``frames`` hold failures, ``rules`` are row rules by table, and ``literal`` holds findings known from metadata alone.
    """

    def __init__(self, checks: list[Check], frames: list[DataFrame], literal: DataFrame | None = None,
                 rules: dict[str, list[RowRule]] | None = None):
        self.checks = checks
        self.frames = frames
        self.literal = literal
        self.rules = rules or {}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class QualityRules:
    """All rules over one set of sources.

    ``as_of_year`` bounds vehicle build years; ``max_samples`` caps the sample
    keys per finding (the counts are always complete).
    """

    def __init__(self, spark: SparkSession, sources: Sources, max_samples: int = 5,
                 as_of_year: int = 2025):
        self.spark = spark
        self.sources = sources
        self.max_samples = max_samples
        self.as_of_year = as_of_year

    # Inputs -----------------------------------------------------------------

    @cached_property
    def maintenance(self) -> DataFrame | None:
        raw = self.sources.get("maintenance_log")
        return None if raw is None else coerce_maintenance(raw)

    def typed(self, table: str) -> DataFrame | None:
        """The table as the rules see it: the maintenance log parsed, others as stored."""
        if table == "maintenance_log":
            return self.maintenance
        return self.sources.get(table)

    def usable(self, table: str, *columns: str) -> DataFrame | None:
        frame = self.typed(table)
        if frame is None or any(c not in frame.columns for c in columns):
            return None
        return frame

    @cached_property
    def clean(self) -> DataFrame | None:
        d = self.usable("deliveries", "delivery_id", "delivery_status")
        return None if d is None else clean_deliveries(d)

    def _part(self, checks, frames, literal=None, rules=None) -> Part:
        return Part(checks, [f for f in frames if f is not None], literal, rules)

    def failed(self, parts: list[Part]) -> DataFrame:
        """Failures of all ``parts``; the row rules of a table share one scan."""
        by_table: dict[str, list[RowRule]] = {}
        for part in parts:
            for table, rules in part.rules.items():
                by_table.setdefault(table, []).extend(rules)
        frames = [row_rule_failures(self.typed(t), C.PRIMARY_KEY[t], rules) for t, rules in by_table.items()]
        frames += [f for part in parts for f in part.frames]
        return _union(frames) if frames else empty_failures(self.spark)

    def findings(self, part: Part) -> DataFrame:
        found = summarise(self.spark, self.failed([part]), part.checks, self.max_samples)
        if part.literal is not None:
            found = found.unionByName(part.literal)
        return found

    def table_rows(self) -> DataFrame:
        frames = [
            self.sources[t].agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(t).alias("table_name"), "rows")
            for t in C.DATA_TABLES if self.sources.has(t)
        ]
        return _union(frames) if frames else self.spark.createDataFrame([], "table_name string, rows bigint")

    # Schema and manifest ------------------------------------------------------

    def schema(self) -> Part:
        checks, frames, literal = [], [], []
        counted = []
        for table in C.SOURCE_TABLES:
            frame = self.sources.get(table)
            if frame is None:
                literal.append((f"schema.missing_table.{table}", "critical", table, None,
                                "missing_table", 1, []))
                continue
            rows = frame.agg(F.count(F.lit(1)).alias("n"))
            counted.append(rows.where("n = 0").select(
                F.lit(f"schema.empty_table.{table}").alias("check_id"), F.lit("critical").alias("severity"),
                F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                F.lit("empty_table").alias("issue_type"), F.lit(0).cast("bigint").alias("failed_count"),
                F.array().cast("array<string>").alias("sample_keys"),
            ))
            declared = C.COLUMNS[table]
            for column in declared:
                if column not in frame.columns:
                    counted.append(rows.select(
                        F.lit(f"schema.missing_column.{table}.{column}").alias("check_id"),
                        F.lit("critical").alias("severity"), F.lit(table).alias("table_name"),
                        F.lit(column).alias("column_name"), F.lit("missing_column").alias("issue_type"),
                        F.col("n").cast("bigint").alias("failed_count"),
                        F.array().cast("array<string>").alias("sample_keys"),
                    ))
            extra = [c for c in frame.columns if c not in declared]
            if extra:
                counted.append(rows.select(
                    F.lit(f"schema.extra_columns.{table}").alias("check_id"),
                    F.lit("warning").alias("severity"), F.lit(table).alias("table_name"),
                    F.lit(",".join(extra)).alias("column_name"), F.lit("unknown_columns").alias("issue_type"),
                    F.col("n").cast("bigint").alias("failed_count"),
                    F.array().cast("array<string>").alias("sample_keys"),
                ))
        parsed = self.maintenance
        if parsed is not None:
            for column in ("maintenance_id", "vehicle_id", "started_at", "completed_at",
                           "odometer_km", "cost_amount", "downtime_hours"):
                checks.append(Check(f"schema.parse.maintenance_log.{column}", "error",
                                    "maintenance_log", column, "type_parse_error"))
            frames.append(parsed.select(F.explode("parse_failures").alias("_c"), "maintenance_id").select(
                F.concat(F.lit("schema.parse.maintenance_log."), F.col("_c")).alias("check_id"),
                F.col("maintenance_id").alias("key"), F.lit(1).cast("bigint").alias("weight"),
            ))
        lit_frame = literal_findings(self.spark, literal)
        if counted:
            lit_frame = lit_frame.unionByName(_union(counted))
        return self._part(checks, frames, lit_frame)

    def manifest(self) -> Part:
        batches = self.sources.get("export_batches")
        missing = ("manifest.missing", "error", "export_batches", None, "missing_metadata", 1, [])
        if batches is None:
            return self._part([], [], literal_findings(self.spark, [missing]))
        n_batches = batches.agg(F.count(F.lit(1)).alias("n"))
        absent = n_batches.where("n = 0").select(
            *[F.lit(v).cast(t).alias(c) for v, c, t in zip(
                missing[:5], FINDING_COLUMNS[:5], ("string",) * 5)],
            F.lit(1).cast("bigint").alias("failed_count"), F.array().cast("array<string>").alias("sample_keys"),
        )
        declared = batches.groupBy("table_name").agg(F.sum("declared_rows").cast("bigint").alias("declared"))
        actual = _union([
            self.sources[t].agg(F.count(F.lit(1)).cast("bigint").alias("actual")).select(
                F.lit(t).alias("table_name"), "actual")
            for t in C.DATA_TABLES if self.sources.has(t)
        ])
        mismatch = (
            actual.join(declared, "table_name", "left")
            .crossJoin(n_batches)
            .where((F.col("n") > 0) & ~F.col("declared").eqNullSafe(F.col("actual")))
            .select(
                F.concat(F.lit("manifest.row_count."), F.col("table_name")).alias("check_id"),
                F.lit("error").alias("severity"), "table_name",
                F.lit("declared_rows").alias("column_name"),
                F.lit("metadata_row_count_mismatch").alias("issue_type"),
                F.lit(1).cast("bigint").alias("failed_count"),
                F.array(F.coalesce(F.col("declared").cast("string"), F.lit("NULL")),
                        F.col("actual").cast("string")).alias("sample_keys"),
            )
        )
        checks = [
            Check("manifest.currency", "error", "export_batches", "currency_code", "currency_mismatch"),
            Check("manifest.period", "error", "export_batches", "period_start", "period_mismatch"),
        ]
        wrong_currency = failures(
            batches.where(~F.coalesce(F.trim(F.col("currency_code")) == C.CURRENCY, F.lit(False))),
            "manifest.currency", "batch_id",
        )
        pairs = batches.groupBy("period_start", "months").agg(F.count(F.lit(1)).alias("n"))
        common = pairs.orderBy(F.col("n").desc(), F.col("period_start").asc_nulls_last(),
                               F.col("months").asc_nulls_last()).limit(1).select(
            F.col("period_start").alias("_ps"), F.col("months").alias("_m"))
        off_period = failures(
            batches.crossJoin(F.broadcast(common)).where(
                ~(F.col("period_start").eqNullSafe(F.col("_ps")) & F.col("months").eqNullSafe(F.col("_m")))),
            "manifest.period", "batch_id",
        )
        return self._part(checks, [wrong_currency, off_period], absent.unionByName(mismatch))

    # Integrity ----------------------------------------------------------------

    def primary_key(self) -> Part:
        checks, frames, rules = [], [], {}
        for table in C.DATA_TABLES:
            key = C.PRIMARY_KEY[table]
            frame = self.usable(table, key)
            if frame is None:
                continue
            null_id, nonpos_id, dup_id = (f"integrity.pk_null.{table}", f"integrity.pk_nonpositive.{table}",
                                          f"integrity.pk_duplicate.{table}")
            checks += [
                Check(null_id, "critical", table, key, "missing_primary_key"),
                Check(nonpos_id, "error", table, key, "non_positive_primary_key"),
                Check(dup_id, "error", table, key, "duplicate_primary_key"),
            ]
            k = F.col(key)
            rules[table] = [RowRule(checks[-3], k.isNull()), RowRule(checks[-2], k <= 0)]
            repeated = frame.where(k.isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            frames.append(failures(repeated, dup_id, key, F.col("n")))
        return self._part(checks, frames, rules=rules)

    def primary_key_findings(self) -> DataFrame:
        """Findings with the duplicate severity raised to critical at 5% of rows."""
        return self.raise_duplicate_severity(self.findings(self.primary_key()))

    def raise_duplicate_severity(self, found: DataFrame, share: float = 0.05) -> DataFrame:
        rows = F.broadcast(self.table_rows())
        dup = F.col("check_id").startswith("integrity.pk_duplicate.")
        return found.join(rows, "table_name", "left").withColumn(
            "severity",
            F.when(dup & (F.col("failed_count") >= F.lit(share) * F.col("rows")), "critical")
            .otherwise(F.col("severity")),
        ).select(*FINDING_COLUMNS)

    def required(self) -> Part:
        checks, by_table = [], {}
        for table in C.DATA_TABLES:
            frame = self.typed(table)
            if frame is None:
                continue
            rules = by_table[table] = []
            for column in C.required_columns(table):
                if column not in frame.columns:
                    continue
                check = Check(f"integrity.required.{table}.{column}", "error", table, column,
                              "missing_required_value")
                value = F.col(column)
                failing = value.isNull()
                if isinstance(frame.schema[column].dataType, StringType):
                    failing = failing | is_blank(value)
                rules.append(RowRule(check, failing))
                checks.append(check)
        return self._part(checks, [], rules=by_table)

    def business_key(self) -> Part:
        checks, frames = [], []
        for table, key in C.BUSINESS_KEYS:
            frame = self.usable(table, C.PRIMARY_KEY[table], *key)
            if frame is None:
                continue
            check_id = f"integrity.business_key.{table}.{'+'.join(key)}"
            checks.append(Check(check_id, "error", table, ",".join(key), "business_duplicate"))
            present = frame.dropna(subset=list(key))
            repeated = present.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
            rows = present.join(repeated, list(key), "left_semi")
            frames.append(failures(rows, check_id, C.PRIMARY_KEY[table]))
        return self._part(checks, frames)

    def foreign_key(self) -> Part:
        checks, frames = [], []
        for child, column, parent, parent_column in C.FOREIGN_KEYS:
            c = self.usable(child, column)
            p = self.usable(parent, parent_column)
            if c is None or p is None:
                continue
            check_id = f"integrity.fk.{child}.{column}"
            checks.append(Check(check_id, "error", child, column, "broken_foreign_key"))
            parents = p.select(F.col(parent_column).alias("_parent")).where(F.col("_parent").isNotNull())
            orphans = c.where(F.col(column).isNotNull()).join(
                parents, F.col(column) == F.col("_parent"), "left_anti")
            frames.append(failures(orphans, check_id, C.PRIMARY_KEY[child]))
        return self._part(checks, frames)

    def category(self) -> Part:
        by_table: dict[str, list[RowRule]] = {}
        checks = []
        for (table, column), allowed in C.CATEGORIES.items():
            frame = self.usable(table, column)
            if frame is None:
                continue
            check = Check(f"integrity.category.{table}.{column}", "error", table, column, "unknown_category")
            checks.append(check)
            value = F.col(column)
            by_table.setdefault(table, []).append(
                RowRule(check, value.isNotNull() & ~value.isin(*allowed)))
        return self._part(checks, [], rules=by_table)

    # Business rules -----------------------------------------------------------

    @staticmethod
    def _not_finite(frame: DataFrame, column: str) -> Column:
        if isinstance(frame.schema[column].dataType, (DoubleType, FloatType)):
            v = F.col(column)
            return F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
        return F.lit(False)

    def numeric_range(self) -> Part:
        checks, by_table = [], {}
        for table, columns in C.NON_NEGATIVE.items():
            for column in columns:
                frame = self.usable(table, column)
                if frame is None:
                    continue
                check = Check(f"business.nonnegative.{table}.{column}", "error", table, column,
                              "invalid_numeric_value")
                checks.append(check)
                v = F.col(column)
                by_table.setdefault(table, []).append(
                    RowRule(check, v.isNotNull() & (self._not_finite(frame, column) | (v < 0))))
        for table, columns in C.POSITIVE.items():
            for column in columns:
                frame = self.usable(table, column)
                if frame is None:
                    continue
                check = Check(f"business.positive.{table}.{column}", "error", table, column,
                              "invalid_numeric_value")
                checks.append(check)
                v = F.col(column)
                by_table.setdefault(table, []).append(
                    RowRule(check, v.isNotNull() & (self._not_finite(frame, column) | (v <= 0))))
        if self.usable("vehicles", "manufacture_year") is not None:
            check = Check("business.build_year.vehicles.manufacture_year", "error", "vehicles",
                          "manufacture_year", "invalid_numeric_value")
            checks.append(check)
            y = F.col("manufacture_year")
            by_table.setdefault("vehicles", []).append(
                RowRule(check, (y < C.MIN_BUILD_YEAR) | (y > self.as_of_year)))
        return self._part(checks, [], rules=by_table)

    def ceiling(self) -> Part:
        checks, by_table = [], {}
        for (table, column), upper in C.CEILINGS.items():
            frame = self.usable(table, column)
            if frame is None:
                continue
            issue = "cost_outlier" if "cost" in column else "suspicious_outlier"
            check = Check(f"business.ceiling.{table}.{column}", "warning", table, column, issue)
            checks.append(check)
            v = F.col(column)
            by_table.setdefault(table, []).append(
                RowRule(check, v.isNotNull() & ~F.isnan(v.cast("double")) & (v > F.lit(upper))))
        return self._part(checks, [], rules=by_table)

    def status_matrix(self) -> Part:
        d = self.usable("deliveries", "delivery_id", "order_id", "delivery_status")
        o = self.usable("transport_orders", "order_id", "order_status")
        if d is None or o is None:
            return self._part([], [])
        check = Check("business.status_matrix", "critical", "deliveries", "delivery_status",
                      "invalid_status_pair")
        statuses = o.select(F.col("order_id").alias("_oid"), "order_status").dropDuplicates()
        paired = d.join(statuses, F.col("order_id") == F.col("_oid"), "left")
        allowed = F.lit(False)
        for order_status, delivery_status in C.STATUS_PAIRS:
            allowed = allowed | ((F.col("order_status") == order_status)
                                 & (F.col("delivery_status") == delivery_status))
        bad = paired.where(~F.coalesce(allowed, F.lit(False)))
        return self._part([check], [failures(bad, check.check_id, "delivery_id")])

    def conditional_fields(self) -> Part:
        d = self.usable("deliveries", "delivery_id", "delivery_status", *C.DELIVERED_REQUIRED)
        if d is None:
            return self._part([], [])
        status = F.col("delivery_status")
        delivered_missing = F.lit(False)
        for column in C.DELIVERED_REQUIRED:
            delivered_missing = delivered_missing | F.col(column).isNull()
        required = Check("business.delivered_required_fields", "error", "deliveries",
                         ",".join(C.DELIVERED_REQUIRED), "missing_status_required_value")
        forbidden = Check("business.unfinished_without_completion", "error", "deliveries",
                          "actual_delivery_at", "status_completion_conflict")
        rules = [
            RowRule(required, (status == "delivered") & delivered_missing),
            RowRule(forbidden, ~F.coalesce(status == "delivered", F.lit(False))
                    & F.col("actual_delivery_at").isNotNull()),
        ]
        return self._part([required, forbidden], [], rules={"deliveries": rules})

    def required_child(self) -> Part:
        d = self.usable("deliveries", "delivery_id", "delivery_status")
        e = self.usable("route_events", "delivery_id", "event_type")
        if d is None or e is None:
            return self._part([], [])
        check = Check("business.failed_reason", "error", "deliveries", "delivery_status",
                      "missing_failed_reason")
        explained = e.where(F.col("event_type").isNotNull()).select(F.col("delivery_id").alias("_did"))
        bad = d.where(F.col("delivery_status") == "failed").join(
            explained, F.col("delivery_id") == F.col("_did"), "left_anti")
        return self._part([check], [failures(bad, check.check_id, "delivery_id")])

    def chronology(self) -> Part:
        checks, by_table = [], {}
        for table, left, right, strict in C.CHRONOLOGY:
            frame = self.usable(table, C.PRIMARY_KEY[table], left, right)
            if frame is None:
                continue
            check = Check(f"business.chronology.{table}.{left}.{right}", "error", table, right,
                          "chronology_violation")
            checks.append(check)
            a, b = F.col(left), F.col(right)
            broken = (a >= b) if strict else (a > b)
            by_table.setdefault(table, []).append(RowRule(check, broken))
        return self._part(checks, [], rules=by_table)

    def event_window(self, open_hours: int = C.OPEN_TRIP_HOURS) -> Part:
        e = self.usable("route_events", "event_id", "delivery_id", "event_at", "event_end_at")
        if e is None or self.clean is None:
            return self._part([], [])
        check = Check("business.event_window", "error", "route_events", "event_at", "event_outside_delivery")
        trips = self.clean.select(
            F.col("delivery_id").alias("_did"), "planned_departure_at",
            F.coalesce("actual_delivery_at",
                       F.timestamp_add("HOUR", F.lit(open_hours), F.col("actual_departure_at"))).alias("_end"),
        )
        joined = e.join(trips, F.col("delivery_id") == F.col("_did"))
        event_end = F.coalesce("event_end_at", "event_at")
        bad = joined.where(
            (F.col("event_at") < F.col("planned_departure_at"))
            | F.coalesce(event_end > F.col("_end"), F.lit(False))
        )
        return self._part([check], [failures(bad, check.check_id, "event_id")])

    def monotonic(self) -> Part:
        m = self.maintenance
        if m is None:
            return self._part([], [])
        check = Check("business.odometer_sequence", "error", "maintenance_log", "odometer_km",
                      "odometer_decrease")
        rows = m.where(F.col("vehicle_id").isNotNull() & F.col("started_at").isNotNull()
                       & F.col("odometer_km").isNotNull())
        order = Window.partitionBy("vehicle_id").orderBy("started_at", "maintenance_id")
        bad = rows.withColumn("_prev", F.lag("odometer_km").over(order)).where(
            F.col("odometer_km") < F.col("_prev"))
        return self._part([check], [failures(bad, check.check_id, "maintenance_id")])

    def capacity(self) -> Part:
        d = self.usable("deliveries", "delivery_id", "order_id", "vehicle_id")
        o = self.usable("transport_orders", "order_id", "cargo_weight_kg")
        v = self.usable("vehicles", "vehicle_id", "capacity_kg")
        if d is None or o is None or v is None:
            return self._part([], [])
        warn = Check("business.operational_overload", "warning", "deliveries", "cargo_weight_kg",
                     "operational_overload")
        error = Check("business.artificial_overload", "error", "deliveries", "cargo_weight_kg",
                      "artificial_overload")
        loads = (
            d.select("delivery_id", "order_id", "vehicle_id")
            .join(o.select("order_id", "cargo_weight_kg").dropDuplicates(["order_id"]), "order_id")
            .join(v.select("vehicle_id", "capacity_kg").dropDuplicates(["vehicle_id"]), "vehicle_id")
            .where(F.col("capacity_kg") > 0)
        )
        w, cap = F.col("cargo_weight_kg"), F.col("capacity_kg")
        limit = cap * F.lit(C.OVERLOAD_WARN_RATIO).cast("decimal(4,2)")
        rules = [RowRule(warn, (w > cap) & (w <= limit)), RowRule(error, w > limit)]
        return self._part([warn, error], [row_rule_failures(loads, "delivery_id", rules)])

    def interval_conflict(self) -> Part:
        if self.maintenance is None or self.clean is None:
            return self._part([], [])
        check = Check("business.maintenance_delivery_overlap", "error", "maintenance_log",
                      "started_at", "maintenance_delivery_overlap")
        visits = unique_visits(self.maintenance).where(
            F.col("vehicle_id").isNotNull() & F.col("started_at").isNotNull()
        ).select("maintenance_id", "vehicle_id", F.col("started_at").alias("v_start"),
                 F.coalesce("completed_at", "started_at").alias("v_end"))
        trips = trip_intervals(self.clean).select("vehicle_id", "trip_start", "trip_end")
        pairs = overlapping_pairs(visits, "v_start", "v_end", trips, "trip_start", "trip_end", "vehicle_id")
        return self._part([check], [failures(pairs, check.check_id, "maintenance_id")])

    def prior_history(self) -> Part:
        o = self.usable("transport_orders", "requested_pickup_at")
        v = self.usable("vehicles", "vehicle_id")
        m = self.maintenance
        if o is None or v is None or m is None:
            return self._part([], [])
        check = Check("business.preperiod_maintenance", "error", "maintenance_log", "completed_at",
                      "missing_preperiod_maintenance")
        start = o.agg(F.min("requested_pickup_at").alias("_start")).where(F.col("_start").isNotNull())
        serviced = m.where(F.col("maintenance_status") == "completed").crossJoin(F.broadcast(start)).where(
            F.col("completed_at") < F.col("_start")).select(F.col("vehicle_id").alias("_vid"))
        vehicles = v.select("vehicle_id").where(F.col("vehicle_id").isNotNull()).distinct()
        lacking = vehicles.crossJoin(F.broadcast(start)).join(
            serviced, F.col("vehicle_id") == F.col("_vid"), "left_anti")
        return self._part([check], [failures(lacking, check.check_id, "vehicle_id")])

    def resource_overlap(self) -> DataFrame:
        """One row per trip that starts before an earlier trip of its resource ends."""
        if self.clean is None:
            return self.spark.createDataFrame(
                [], "resource string, resource_id bigint, delivery_id bigint, "
                    "blocking_delivery_id bigint, severity string")
        trips = trip_intervals(self.clean)
        parts = []
        for resource in ("vehicle", "driver"):
            rid = f"{resource}_id"
            parts.append(
                blocked_intervals(trips.where(F.col(rid).isNotNull()), rid, "delivery_id",
                                  "trip_start", "trip_end")
                .select(F.lit(resource).alias("resource"), F.col(rid).cast("bigint").alias("resource_id"),
                        "delivery_id", F.col("blocking_id").alias("blocking_delivery_id"),
                        F.lit("warning").alias("severity"))
            )
        return parts[0].unionByName(parts[1])

    def resource_overlap_part(self) -> Part:
        checks = [
            Check("business.vehicle_overlap", "warning", "deliveries", "vehicle_id", "resource_overlap"),
            Check("business.driver_overlap", "warning", "deliveries", "driver_id", "resource_overlap"),
        ]
        rows = self.resource_overlap()
        failed = rows.select(
            F.concat(F.lit("business."), F.col("resource"), F.lit("_overlap")).alias("check_id"),
            F.col("delivery_id").alias("key"), F.lit(1).cast("bigint").alias("weight"))
        return self._part(checks, [failed])

    def follow_up(self) -> Part:
        e = self.usable("route_events", "event_id", "delivery_id", "event_type", "event_at")
        m = self.maintenance
        if e is None or m is None or self.clean is None:
            return self._part([], [])
        check = Check("business.breakdown_repair", "warning", "route_events", "event_type",
                      "breakdown_without_repair")
        breakdowns = e.where(F.col("event_type") == "breakdown").dropDuplicates(["event_id"]).join(
            self.clean.select(F.col("delivery_id").alias("_did"), "vehicle_id"),
            F.col("delivery_id") == F.col("_did"))
        last_repair = m.where((F.col("maintenance_type") == "repair") & F.col("vehicle_id").isNotNull()).groupBy(
            F.col("vehicle_id").alias("_vid")).agg(F.max("started_at").alias("_last"))
        bad = breakdowns.join(last_repair, F.col("vehicle_id") == F.col("_vid"), "left").where(
            ~F.coalesce(F.col("_last") >= F.col("event_at"), F.lit(False)))
        return self._part([check], [failures(bad, check.check_id, "event_id")])

    # The whole rule set -----------------------------------------------------------

    def record_parts(self) -> list[Part]:
        """Rules whose failures are rows of the table that they check."""
        return [
            self.schema(), self.primary_key(), self.required(), self.business_key(),
            self.foreign_key(), self.category(), self.numeric_range(), self.ceiling(),
            self.status_matrix(), self.conditional_fields(), self.required_child(), self.chronology(),
            self.event_window(), self.monotonic(), self.capacity(), self.interval_conflict(),
            self.follow_up(), self.resource_overlap_part(),
        ]

    def parts(self) -> list[Part]:
        return [*self.record_parts(), self.manifest(), self.prior_history()]

    def report(self) -> DataFrame:
        """All findings. The failures are checkpointed, since counts and samples both read them.

        Several rules read the cleaned deliveries, so these are stored first.
        """
        if self.clean is not None:
            self.clean = stored(self.clean.select(*[c for c in TRIP_COLUMNS if c in self.clean.columns]), "trips")
        parts = self.parts()
        checks = [c for p in parts for c in p.checks]
        found = summarise(self.spark, self.failed(parts).checkpoint(), checks, self.max_samples)
        for p in parts:
            if p.literal is not None:
                found = found.unionByName(p.literal)
        return ordered_report(self.raise_duplicate_severity(found))

    def gate(self, fail_on: str = "error") -> DataFrame:
        return gate(self.report(), fail_on)


#: Longer intervals are not spread over their days.
LONG_DAYS = 31
#: Where long intervals of the left or right side meet the others; no day has these numbers.
_LONG_LEFT, _LONG_RIGHT = -(10**9), -(10**9) - 1


def overlapping_pairs(left: DataFrame, l_start: str, l_end: str, right: DataFrame, r_start: str,
                      r_end: str, key: str) -> DataFrame:
    """Pairs on one ``key`` whose intervals overlap strictly: r_start < l_end and r_end > l_start.

    Both sides are spread over the days they cover and joined on (key,
    day), so a busy key is split into many small join groups. A pair is kept
    only on the day its overlap starts, so it is counted once. An interval of more than ``LONG_DAYS`` days, such as one that ends in the year
    9999, stays one row and meets all intervals of its key, most of which it overlaps anyway.
    """
    def day(time: Column) -> Column:
        return F.unix_date(F.to_date(time)).cast("bigint")

    def spread(frame: DataFrame, start: str, end: str, long: list[int], short: list[int]) -> DataFrame:
        first, last = day(F.col(start)), day(F.greatest(F.col(start), F.col(end)))
        fixed = [F.array(*[F.lit(b).cast("bigint") for b in buckets]) for buckets in (long, short)]
        buckets = F.when(last - first > LONG_DAYS, fixed[0]).otherwise(F.concat(F.sequence(first, last), fixed[1]))
        return frame.select("*", F.explode(buckets).alias("_bucket"))

    lhs = spread(left, l_start, l_end, [_LONG_LEFT], [_LONG_RIGHT])
    rhs = spread(right, r_start, r_end, [_LONG_LEFT, _LONG_RIGHT], [_LONG_LEFT]).select(
        F.col("_bucket").alias("_r_bucket"), *[F.col(c).alias(f"_r_{c}") for c in right.columns])
    joined = lhs.join(
        rhs,
        (F.col(key) == F.col(f"_r_{key}")) & (F.col("_bucket") == F.col("_r_bucket"))
        & (F.col(f"_r_{r_start}") < F.col(l_end)) & (F.col(f"_r_{r_end}") > F.col(l_start)),
    )
    first_day = day(F.greatest(F.col(l_start), F.col(f"_r_{r_start}")))
    return joined.where(F.col("_bucket").isin(_LONG_LEFT, _LONG_RIGHT, first_day)).drop("_bucket", "_r_bucket")


def blocked_intervals(intervals: DataFrame, resource: str, id_column: str, start: str,
                      end: str) -> DataFrame:
    """Intervals that start before the latest end of the resource's earlier intervals.

    Per resource, intervals are ordered by (start, end, id); a running maximum
    over the preceding rows carries the latest end and the first interval
    holding it, so each resource is one streaming pass with no pairs formed.
    """
    order = Window.partitionBy(resource).orderBy(start, end, id_column)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = intervals.withColumn("_pos", F.row_number().over(order))
    latest = F.max(F.struct(F.col(end).alias("end"), (-F.col("_pos")).alias("neg_pos"),
                            F.col(id_column).alias("id"))).over(before)
    return ranked.withColumn("_latest", latest).where(F.col(start) < F.col("_latest.end")).select(
        "*", F.col("_latest.id").alias("blocking_id")).drop("_pos", "_latest")


def completeness(rules: QualityRules) -> DataFrame:
    """Filled share of required cells per table, of delivered financial fields, and overall."""
    parts = []
    for table in C.DATA_TABLES:
        frame = rules.typed(table)
        if frame is None:
            continue
        if table == "maintenance_log":
            frame = frame.drop("parse_failures")
        parts.append(filled_cells(frame, list(C.required_columns(table))).select(
            F.lit(table).alias("scope"), "*"))
    tables = _union(parts)
    scoped = tables.withColumn("completeness", share())
    out = scoped
    d = rules.usable("deliveries", "delivery_status")
    if d is not None:
        out = out.unionByName(filled_cells(d, list(C.DELIVERED_REQUIRED), F.col("delivery_status") == "delivered")
                              .select(F.lit("delivered_rows").alias("scope"), "*").withColumn("completeness", share()))
    overall = scoped.agg(F.round(F.avg("completeness"), 6).alias("completeness")).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("bigint").alias("required_cells"),
        F.lit(None).cast("bigint").alias("filled_cells"), "completeness")
    return out.unionByName(overall)


def data_tables(sources: Sources) -> dict[str, DataFrame]:
    """Every present data table; the maintenance log as stored text."""
    return {t: sources[t] for t in C.DATA_TABLES if sources.has(t)}


def profile_columns(sources: Sources, approximate: bool = False, counts: DataFrame | None = None) -> DataFrame:
    return profile_tables(data_tables(sources), approximate, counts)


def profile_top_values(sources: Sources, top_n: int = 5, counts: DataFrame | None = None) -> DataFrame:
    return top_values(data_tables(sources), top_n, counts)
