"""End-to-end jobs: quality run, gated warehouse build, analysis, inference,
decisions and publishing.

Every job writes below a folder it is given (by default a fresh run folder
under the session's ``spark.checkpoint.dir``). A build writes a new version
folder, audits what it wrote and only then moves the ``CURRENT`` pointer, a
one-line file replaced by a file-system rename, so readers see either the
old or the new version and a failed build leaves the old one current.
Results that drive a decision (the gate, audits, row counts) are a few rows,
collected once.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wayline.functions.columns import ratio
from wayline.operators.findings import SEVERITIES
from wayline.operators.profiling import value_counts
from wayline.plans import audits, decisions, hypotheses, quality
from wayline.plans.quality import QualityRules
from wayline.plans.studies import FEASIBILITY_SCHEMA
from wayline.plans.warehouse import MART_NAMES, SUMMARY_NAMES, Analysis, Warehouse
from wayline.session import run_folder, stored, together
from wayline.sources import loading, sinks
from wayline.sources.tables import Sources

QUALITY_SCHEMA = ("status string, critical_count bigint, error_count bigint, warning_count bigint, "
                  "findings_count bigint, tables_checked bigint")


# Small file-system helpers through Hadoop, so they work on any cluster file system.

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def read_pointer(spark: SparkSession, root: str) -> str | None:
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/CURRENT")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def write_pointer(spark: SparkSession, root: str, version: str) -> None:
    """Point ``root/CURRENT`` at ``version``: write a new file, then rename it over the old one."""
    root = root.rstrip("/")
    fs, tmp, jvm = _fs(spark, f"{root}/.CURRENT-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    target = jvm.org.apache.hadoop.fs.Path(f"{root}/CURRENT")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, target, options)


def _write_counted(frame: DataFrame, path: str, name: str) -> int:
    """Write Parquet and return the row count observed during the write (no second read)."""
    obs = Observation(name)
    frame.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


# Quality --------------------------------------------------------------------------------

def quality_run(spark: SparkSession, folder: str, out: str, fail_on: str = "error",
                max_samples: int = 5) -> DataFrame:
    """All rules, profiles and completeness written below ``out``; one gate row returned."""
    if fail_on not in (*SEVERITIES, "none"):
        raise ValueError("fail_on must be critical, error, warning or none")
    sources = Sources(spark, folder)
    rules = QualityRules(spark, sources, max_samples)
    out = out.rstrip("/")

    def report_findings() -> DataFrame:
        found = rules.report()
        sinks.write_report(found, f"{out}/findings")
        return found

    def profile() -> None:
        # Profiles and frequent values both need to know how often each value occurs.
        counts = stored(value_counts(quality.data_tables(sources)), "value-counts")
        together(spark, *[lambda name=name, table=table: table(sources, counts=counts).write.mode("errorifexists").parquet(f"{out}/{name}")
                          for name, table in (("profile_columns", quality.profile_columns), ("profile_top_values", quality.profile_top_values))])

    def measure_completeness() -> None:
        quality.completeness(rules).write.mode("errorifexists").parquet(f"{out}/completeness")

    findings, *_ = together(spark, report_findings, profile, measure_completeness)
    report = spark.read.schema(findings.schema).json(f"{out}/findings/json")
    gate = quality.gate(report, fail_on).where(F.col("table_name") == "ALL")
    present = sum(1 for t in sources.expected if sources.has(t))
    result = gate.select(
        "status", "critical_count", "error_count", "warning_count",
        (F.col("critical_count") + F.col("error_count") + F.col("warning_count")).alias("findings_count"),
        F.lit(present).cast("bigint").alias("tables_checked"),
    )
    result.write.mode("errorifexists").parquet(f"{out}/gate")
    return spark.read.parquet(f"{out}/gate")


# Build ------------------------------------------------------------------------------------

class VersionWarehouse(Analysis):
    """The marts of one written version, with the sources they came from."""

    def __init__(self, spark: SparkSession, sources: Sources, version_folder: str):
        super().__init__(spark, sources)
        self.version_folder = version_folder.rstrip("/")

    def _mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.version_folder}/{name}")

    @cached_property
    def delivery_performance(self) -> DataFrame:
        return self._mart("delivery_performance")

    @cached_property
    def delivery_financial(self) -> DataFrame:
        return self._mart("delivery_financial")

    @cached_property
    def route_daily(self) -> DataFrame:
        return self._mart("route_daily")

    @cached_property
    def customer_monthly(self) -> DataFrame:
        return self._mart("customer_monthly")

    @cached_property
    def vehicle_reliability(self) -> DataFrame:
        return self._mart("vehicle_reliability")


def audit_version(wh: Warehouse) -> bool:
    """All five audits on the written marts; True only when every check passes."""
    checks = [
        audits.audit_sources(wh).select(F.col("passed")),
        audits.audit_grain(wh).select("passed"),
        audits.reconcile_status_counts(wh).select((F.col("difference") == 0).alias("passed")),
        audits.reconcile_child_totals(wh).select("passed"),
        audits.audit_formulas(wh).select("passed"),
    ]
    union = checks[0]
    for c in checks[1:]:
        union = union.unionByName(c)
    return union.agg(F.coalesce(F.min(F.col("passed").cast("int")), F.lit(1))).first()[0] == 1


PUBLISHED_DIMENSIONS = ("customer_accounts", "routes", "vehicles")
LOAD_MANIFEST = "load_manifest"


def write_version(spark: SparkSession, sources: Sources, version: str) -> dict[str, int]:
    """Write the dimensions, the five marts and the load manifest below ``version``; return their row counts.

    All marts come from one stored copy of the joined deliveries. Of customers and vehicles that repeat their id one is kept. Of routes only
    exact repeats go, since different rows of one route can both hold.
    """
    built = SnapshotAnalysis(spark, sources)
    tables = {t: sources[t].dropDuplicates(None if t == "routes" else sources[t].columns[:1]) for t in PUBLISHED_DIMENSIONS}
    tables |= {m: built.mart(m) for m in MART_NAMES}
    tables[LOAD_MANIFEST] = loading.load_manifest(sources)
    return {name: _write_counted(frame, f"{version}/{name}", name) for name, frame in tables.items()}


def gated_build(spark: SparkSession, folder: str, root: str, fail_on: str = "error",
                force: bool = False, reports: str | None = None) -> DataFrame:
    """Quality gate, tables written to a new version below ``root``, audits, then an atomic promote.

    The quality reports go to ``reports``, by default a new run folder, so that a blocked build leaves ``root`` untouched.
    """
    root = root.rstrip("/")
    run = uuid.uuid4().hex

    def outcome(status: str, counts: dict[str, int] | None = None) -> DataFrame:
        return spark.createDataFrame([(m, status, counts[m] if counts else None) for m in MART_NAMES],
                                     "table_name string, status string, row_count bigint")

    if quality_run(spark, folder, reports or run_folder(spark, "quality"), fail_on).first().status == "failed":
        return outcome("blocked")
    if read_pointer(spark, root) is not None and not force:
        return outcome("exists")
    sources, version = Sources(spark, folder), f"{root}/versions/{run}"
    counts = write_version(spark, sources, version)
    if not audit_version(VersionWarehouse(spark, sources, version)):
        return outcome("audit_failed")
    write_pointer(spark, root, version)
    return outcome("built", counts)


# Analysis ---------------------------------------------------------------------------------

class SnapshotAnalysis(Analysis):
    """Summaries over one stored copy of the delivery base, so every
    table of a run is computed from the same rows."""

    def kept(self, base: DataFrame) -> DataFrame:
        """What is stored of the joined deliveries."""
        return base

    @cached_property
    def base(self) -> DataFrame:
        return stored(self.kept(super().base), "delivery-base")

    @cached_property
    def studies(self) -> hypotheses.Studies:
        """The studies over stored modelling tables, since every fit reads them."""
        deliveries, months = self.delivery_features.select(*hypotheses.FEATURES), self.vehicle_month_features
        return hypotheses.Studies(self.spark, *together(self.spark, lambda: stored(deliveries, "delivery-features"), lambda: stored(months, "month-features")))


#: What the studies read of each delivery.
STUDY_COLUMNS = (
    "delivery_id", "customer_id", "route_id", "vehicle_id", "priority", "cargo_type", "delivery_status", "is_on_time", "distance_planned_km",
    "loading_delay_minutes", "traffic_delay_minutes", "weather_delay_minutes", "breakdown_event_count", "route_deviation_event_count",
    "capacity_utilization", "planned_departure_at", "financial_data_complete", "is_loss_making", "delivery_profit", "net_revenue",
    "distance_actual_km", "delivery_cycle_hours", "vehicle_found",
)


class StudyAnalysis(SnapshotAnalysis):
    """The studies alone, over a stored copy of the columns that they read."""

    def kept(self, base: DataFrame) -> DataFrame:
        return base.where("vehicle_found").select(*STUDY_COLUMNS)

    @cached_property
    def delivery_performance(self) -> DataFrame:
        return self.joined


def eda_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the sixteen summary tables; return their row counts observed while writing."""
    a = SnapshotAnalysis(spark, folder)
    out = out.rstrip("/")
    rows = [(name, _write_counted(getattr(a, name), f"{out}/{name}", name)) for name in SUMMARY_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def hypotheses_run(spark: SparkSession, folder: str, out: str, analysis: SnapshotAnalysis | None = None) -> DataFrame:
    """Feature tables, feasibility, the six studies and verdicts, all written below ``out``; ``analysis`` shares its deliveries with another job."""
    studies = (analysis or StudyAnalysis(spark, folder)).studies
    out = out.rstrip("/")
    spark.createDataFrame(list(studies.gates().values()), FEASIBILITY_SCHEMA).write.mode("errorifexists").parquet(f"{out}/feasibility")
    results = studies.all_results()
    results.write.mode("errorifexists").parquet(f"{out}/results")
    verdicts = hypotheses.verdicts(spark.read.parquet(f"{out}/results"))
    sinks.write_report(verdicts, f"{out}/verdicts")
    return spark.read.schema(verdicts.schema).json(f"{out}/verdicts/json")


def recommendations_run(spark: SparkSession, folder: str, out: str,
                        verdicts: DataFrame | None = None) -> DataFrame:
    """Score actions for every route, customer and vehicle; add route scenario effects."""
    a = SnapshotAnalysis(spark, folder)
    out = out.rstrip("/")
    if verdicts is None:
        verdicts = hypotheses_run(spark, folder, f"{out}/hypotheses", a)
    inputs = {
        "route": decisions.route_inputs(a.route_summary),
        "customer": decisions.customer_inputs(a.customer_summary),
        "vehicle": decisions.vehicle_inputs(a.vehicle_summary),
    }
    scored = decisions.recommendations(inputs, verdicts)
    scenarios = decisions.scenario_analysis(a.delivery_performance)
    with_effect = scored.join(
        scenarios.select(F.lit("route").alias("entity_type"), F.col("route_id").cast("bigint").alias("entity_id"),
                         "net_effect", "payback_months"),
        ["entity_type", "entity_id"], "left")
    with_effect.write.mode("errorifexists").parquet(f"{out}/recommendations")
    scenarios.write.mode("errorifexists").parquet(f"{out}/scenarios")
    return spark.read.parquet(f"{out}/recommendations")


# Publishing ---------------------------------------------------------------------------------

def version_tables(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """The nine tables of a written version: dimensions, marts and load manifest."""
    names = (*PUBLISHED_DIMENSIONS, *MART_NAMES, LOAD_MANIFEST)
    return {name: spark.read.parquet(f"{version.rstrip('/')}/{name}") for name in names}


def publish_ready(frame: DataFrame) -> DataFrame:
    """Explicit column types: integers as bigint, no nested columns."""
    cols = []
    for f in frame.schema.fields:
        t = f.dataType.simpleString()
        if t in ("tinyint", "smallint", "int"):
            cols.append(F.col(f.name).cast("bigint"))
        elif t.startswith(("array", "map", "struct")):
            cols.append(F.to_json(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return frame.select(*cols)


def reconcile_publication(source: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Counts, distinct keys, money sums, status counts and on-time rate on both sides."""
    def metrics(tables: dict[str, DataFrame]) -> DataFrame:
        parts = []
        for name, frame in tables.items():
            keys = audits.MART_KEYS.get(name, frame.columns[:1])
            parts.append(frame.agg(
                F.count(F.lit(1)).cast("string").alias(f"row_count.{name}"),
                F.count_distinct(*[F.col(k) for k in keys]).cast("string").alias(f"distinct_keys.{name}")))
        fin = tables["delivery_financial"]
        parts.append(fin.agg(
            F.sum("net_revenue").cast("string").alias("sum_net_revenue.delivery_financial"),
            F.sum("total_delivery_cost").cast("string").alias("sum_total_delivery_cost.delivery_financial"),
            F.sum("delivery_profit").cast("string").alias("sum_delivery_profit.delivery_financial"),
            F.count(F.when(F.col("is_loss_making"), 1)).cast("string").alias("loss_making_count.delivery_financial")))
        perf = tables["delivery_performance"]
        delivered = F.col("delivery_status") == "delivered"
        parts.append(perf.agg(
            *[F.count(F.when(F.col("delivery_status") == status, 1)).cast("string").alias(f"{status}_count.delivery_performance")
              for status in ("delivered", "failed", "cancelled")],
            ratio(F.count(F.when(F.col("is_on_time"), 1)), F.count(F.when(delivered, 1))).cast("string")
            .alias("otd.delivery_performance")))
        wide = parts[0]
        for p in parts[1:]:
            wide = wide.crossJoin(p)
        return wide.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(f"`{c}`").alias("value")) for c in wide.columns])))

    s = metrics(source).withColumnRenamed("value", "source_value")
    t = metrics(target).withColumnRenamed("value", "target_value")
    joined = s.join(t, "metric", "full")
    otd = F.col("metric").startswith("otd.")
    same = F.col("source_value").eqNullSafe(F.col("target_value")) | (
        otd & (F.abs(F.col("source_value").cast("double") - F.col("target_value").cast("double")) <= 1e-12))
    return joined.select("metric", "source_value", "target_value", F.coalesce(same, F.lit(False)).alias("matches"))


def publish_tables(spark: SparkSession, version: str, target_root: str, mode: str = "create") -> DataFrame:
    """Publish the tables of a written ``version`` below ``target_root``.

    They are copied to a staging folder with explicit types and reconciled with the version; only then does
    the target's pointer move to the copy. ``create`` fails if the target has been published before, ``replace``
    doesn't, and ``validate_only`` compares the typed tables without writing anything. A version whose contents
    change during the copy is not published.
    """
    if mode not in ("create", "replace", "validate_only"):
        raise ValueError("mode must be create, replace or validate_only")
    target_root, source = target_root.rstrip("/"), version_tables(spark, version)

    def outcome(status: str, counts: dict[str, int]) -> DataFrame:
        return spark.createDataFrame(
            [(n, counts[n], counts[n] if status == "published" else 0, status) for n in source],
            "table_name string, source_rows bigint, published_rows bigint, status string")

    def contents() -> dict[str, tuple]:
        return {n: tuple(loading.fingerprint(f).first()) for n, f in version_tables(spark, version).items()}

    def agrees(copy: dict[str, DataFrame]) -> bool:
        return reconcile_publication(source, copy).where(~F.col("matches")).isEmpty()

    before = contents()
    counts = {n: rows for n, (rows, _) in before.items()}
    if mode == "validate_only":
        return outcome("validated" if agrees({n: publish_ready(f) for n, f in source.items()}) else "failed", counts)
    if mode == "create" and read_pointer(spark, target_root) is not None:
        return outcome("failed", counts)
    stage = f"{target_root}/staging/{uuid.uuid4().hex}"
    written = {n: _write_counted(publish_ready(f), f"{stage}/{n}", n) for n, f in source.items()}
    spark.createDataFrame(list(written.items()), "table_name string, rows bigint").select(
        "*", F.lit(version).alias("version"), F.localtimestamp().alias("published_at"),
    ).write.mode("errorifexists").parquet(f"{stage}/_publish_metadata")
    if not agrees({n: spark.read.parquet(f"{stage}/{n}") for n in source}) or contents() != before:
        return outcome("failed", counts)
    write_pointer(spark, target_root, stage)
    return outcome("published", counts)
