"""One function per published result, each taking ``(spark, folder)``.

``folder`` holds one ``<table>.parquet`` dataset per source table. Most functions only plan their result, which is worked out
when the caller writes or collects it. Model fits, profiles, rankings of whole tables and all jobs that write run Spark jobs at once. These are the entry
points a scheduler or notebook calls.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wayline.operators.ranking import rank_with_min_sample as _rank
from wayline.operators import inference
from wayline.operators.models import Design, fit_glm, safe_exp
from wayline.plans import audits, decisions, defects, explanations, fleet_time, hypotheses, jobs, late_risk, quality, quarantine, service_gaps, slices, studies
from wayline.plans.hypotheses import Studies
from wayline.plans.quality import QualityRules
from wayline.plans.warehouse import Analysis
from wayline.session import run_folder
from wayline.sources import loading, sinks
from wayline.sources.maintenance import coerce_maintenance
from wayline.sources.tables import Sources
from wayline.streaming import loading_alerts as loading_stream


def _analysis(spark: SparkSession, folder: str) -> Analysis:
    return Analysis(spark, folder)


# Marts -------------------------------------------------------------------

def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).delivery_performance


def delivery_financial(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).delivery_financial


def route_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).route_daily


def route_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).route_daily_approx


def customer_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).customer_monthly


def vehicle_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).vehicle_reliability


def delivery_features(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).delivery_features


def vehicle_month_features(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).vehicle_month_features


def maintenance_gap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Days and kilometres since the vehicle's last completed service at each departure."""
    a = _analysis(spark, folder)
    return service_gaps.maintenance_gap_features(a.delivery_performance, a.maintenance, a.table("vehicles"), a.table("export_batches"), a.zone)


# Summaries and dashboards ---------------------------------------------------

def baseline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).baseline_kpis


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).monthly_summary


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).daily_summary


def priority_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).priority_summary


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).route_summary


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).customer_summary


def event_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).event_comparisons


def event_type_costs(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).event_type_costs


def profitability_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).profitability_segments


def vehicle_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).vehicle_summary


def vehicle_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).vehicle_type_summary


def vehicle_age_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).vehicle_age_summary


def profit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).profit_histogram


def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).executive_overview


def route_priority_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).route_priority_reliability


def customer_route_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).customer_route_profitability


def fleet_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).fleet_reliability


def kpi_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).kpi_guardrails


def service_slices(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate, delay and margin by driver, weekday, cargo type and region."""
    a = _analysis(spark, folder)
    return slices.service_slices(a.joined, a.table("routes"), a.zone)


def trip_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per kilometre, cycle time and detours by route and vehicle type."""
    a = _analysis(spark, folder)
    return slices.trip_efficiency(a.joined, a.table("vehicles"))


def loss_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Routes and customers by the money they lose, with cumulative shares."""
    return slices.loss_concentration(_analysis(spark, folder).delivery_financial)


def fleet_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of each vehicle on trips, in maintenance and idle, by month."""
    a = _analysis(spark, folder)
    return fleet_time.fleet_availability(a.table("vehicles"), a.clean_deliveries, a.maintenance, a.table("export_batches"), a.zone)


def time_to_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Share of vehicles still without a breakdown by days since a service, per type of service."""
    a = _analysis(spark, folder)
    return fleet_time.time_to_breakdown(a.clean_deliveries, a.table("route_events"), a.maintenance, a.table("export_batches"), a.zone)


def profit_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's change in profit by volume, mix, price, penalties and costs."""
    a = _analysis(spark, folder)
    return explanations.profit_bridge(a.base, a.zone)


def route_residual_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Routes that are late more often than their conditions explain."""
    return explanations.route_residual_lateness(_analysis(spark, folder).joined)


def pilot_evaluation(spark: SparkSession, folder: str, first_day: date = date(2024, 9, 2), pilot_routes: list[int] | None = None) -> DataFrame:
    """Effect of a pilot on punctuality and margin against comparable routes, with the decision that follows."""
    a = _analysis(spark, folder)
    return explanations.pilot_evaluation(a.base, a.table("routes"), first_day, pilot_routes, zone=a.zone)


# Rankings -----------------------------------------------------------------------

def rank_with_min_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Routes with the lowest group margin among those with at least 30 deliveries."""
    summary = _analysis(spark, folder).route_summary
    return _rank(summary, "group_margin_pct", top_n=10, ascending=True, min_group_size=30,
                 sample_column="deliveries_count")


def route_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).route_rankings


def customer_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).customer_watchlists


def vehicle_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).vehicle_rankings


# Data quality ----------------------------------------------------------------------

def _rules(spark: SparkSession, folder: str) -> QualityRules:
    return QualityRules(spark, Sources(spark, folder))


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.schema())


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.manifest())


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(spark, folder).primary_key_findings()


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.required())


def check_business_key(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.business_key())


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.foreign_key())


def check_category(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.category())


def check_numeric_range(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.numeric_range())


def check_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.ceiling())


def check_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.status_matrix())


def check_conditional_fields(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.conditional_fields())


def check_required_child(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.required_child())


def check_chronology(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.chronology())


def check_event_window(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.event_window())


def check_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.monotonic())


def check_capacity(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.capacity())


def check_interval_conflict(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.interval_conflict())


def check_prior_history(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.prior_history())


def check_resource_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(spark, folder).resource_overlap()


def check_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    rules = _rules(spark, folder)
    return rules.findings(rules.follow_up())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(spark, folder).report()


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(spark, folder).gate()


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.completeness(_rules(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_columns(Sources(spark, folder))


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_columns(Sources(spark, folder), approximate=True)


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_top_values(Sources(spark, folder))


# Sources, loads and sinks ------------------------------------------------------------

def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    return loading.source_scan(Sources(spark, folder))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_maintenance(Sources(spark, folder)["maintenance_log"])


def typed_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the typed tables below ``target`` if every count matches its declaration; return the counts.

    A rejected load writes nothing. It raises ``LoadRejected`` if the caller named a target; else the counts tell why.
    """
    sources = Sources(spark, folder)
    if target is not None:
        return loading.typed_load(sources, target)
    try:
        return loading.typed_load(sources, run_folder(spark, "typed-load"))
    except loading.LoadRejected:
        return loading.load_check(sources)


def load_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return loading.load_manifest(Sources(spark, folder))


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return loading.table_fingerprints(Sources(spark, folder))


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality report as CSV and JSON lines; return the CSV read back as text."""
    report = _rules(spark, folder).report()
    paths = sinks.write_report(report, run_folder(spark, "reports"))
    return sinks.read_csv_text(spark, paths["csv"], report.columns)


# Audits ----------------------------------------------------------------------------

def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_sources(_analysis(spark, folder))


def audit_grain(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_grain(_analysis(spark, folder))


def reconcile_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.reconcile_status_counts(_analysis(spark, folder))


def reconcile_child_totals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.reconcile_child_totals(_analysis(spark, folder))


def audit_formulas(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_formulas(_analysis(spark, folder))


# Inference -------------------------------------------------------------------------

def _studies(spark: SparkSession, folder: str) -> Studies:
    return jobs.StudyAnalysis(spark, folder).studies


def feasibility_screen(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return studies.feasibility_screen(a.delivery_features, a.vehicle_month_features)


def risk_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Late rate of delivered orders with a loading delay minus without."""
    features = studies.delivered(_analysis(spark, folder).delivery_features)
    return inference.risk_difference(features, "is_late", "has_loading_delay")


def rate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Breakdowns per km after a month with a scheduled service against without."""
    months = studies.exposure_months(_analysis(spark, folder).vehicle_month_features)
    return inference.rate_ratio(months, "had_scheduled_maintenance_previous_month", "breakdown_count",
                                "actual_distance_km")


def fisher_exact(spark: SparkSession, folder: str, segment: str | None = None) -> DataFrame:
    """Loss-making by slight overload over complete deliveries, in one row or per value of ``segment``."""
    features = studies.complete(_analysis(spark, folder).delivery_features)
    return inference.fisher_exact(features, "is_loss_making", "operational_overload", segment)


def bootstrap_mean_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of complete deliveries with a breakdown minus without, seeded bootstrap interval."""
    features = studies.complete(_analysis(spark, folder).delivery_features)
    return inference.bootstrap_mean_difference(features, "delivery_profit", "has_breakdown", "delivery_id")


def logit_robust(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratios of the loading-delay model (study H1) with HC3 intervals."""
    base, outcome, exposure, numeric, categorical = studies.binary_studies(
        _analysis(spark, folder).delivery_features)["H1"]
    return hypotheses.odds_ratios(spark, base, Design(outcome, [exposure, *numeric], categorical))


def standardized_risk_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Model-standardised late-risk difference for a loading delay (study H1)."""
    base, outcome, exposure, numeric, categorical = studies.binary_studies(
        _analysis(spark, folder).delivery_features)["H1"]
    design = Design(outcome, [exposure, *numeric], categorical)
    fit = fit_glm(base, design, "binomial")
    schema = "exposure string, estimate double, std_error double, ci_low double, ci_high double, p_value double, n bigint"
    if fit is None:
        return spark.createDataFrame([], schema)
    r = studies.standardized_risk_difference(base, design, fit, exposure)
    return spark.createDataFrame([(exposure, r["estimate"], r["std_error"], r["ci_low"], r["ci_high"],
                                   r["p_value"], r["n"])], schema)


def ols_robust(spark: SparkSession, folder: str) -> DataFrame:
    """Profit effect of a breakdown (study H3), least squares with HC3 errors."""
    features = studies.complete(_analysis(spark, folder).delivery_features)
    return hypotheses.coefficients(spark, features, studies.h3_profit_design(), "gaussian")


def trimmed_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """The profit model refitted inside the outcome's 1st-99th percentiles."""
    features = studies.complete(_analysis(spark, folder).delivery_features)
    design = studies.h3_profit_design()
    return hypotheses.coefficients(spark, studies.trimmed(features, design), design, "gaussian")


def _count_table(spark, fit, extra: str):
    schema = f"term string, estimate double, rate_ratio double, std_error double, n bigint, {extra} double"
    if fit is None:
        return spark.createDataFrame([], schema)
    value = fit.dispersion if extra == "dispersion" else fit.alpha
    value = None if value is None else float(value)
    return spark.createDataFrame([(t, float(b), safe_exp(b), float(s), int(fit.n), value)
                                  for t, b, s in zip(fit.terms, fit.beta, fit.std_error)], schema)


def poisson_offset(spark: SparkSession, folder: str) -> DataFrame:
    months = studies.exposure_months(_analysis(spark, folder).vehicle_month_features)
    return _count_table(spark, fit_glm(months, studies.h4_design(), "poisson"), "dispersion")


def negative_binomial(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted only when the Poisson model is over-dispersed (dispersion above 1.5)."""
    months = studies.exposure_months(_analysis(spark, folder).vehicle_month_features)
    poisson = fit_glm(months, studies.h4_design(), "poisson")
    if poisson is None or poisson.dispersion is None or poisson.dispersion <= 1.5:
        return _count_table(spark, None, "alpha")
    return _count_table(spark, fit_glm(months, studies.h4_design(), "negbin"), "alpha")


def fixed_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted profit effect of each customer with 90+ complete deliveries against the baseline customer, and their joint test."""
    a = _analysis(spark, folder)
    return Studies(spark, a.delivery_features, a.vehicle_month_features).fixed_effects().table()


def model_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return hypotheses.model_diagnostics_table(spark, _studies(spark, folder))


def study_loading_delay(spark: SparkSession, folder: str) -> DataFrame:
    return _studies(spark, folder).run("H1")


def study_express(spark: SparkSession, folder: str) -> DataFrame:
    return _studies(spark, folder).run("H2")


def study_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _studies(spark, folder).run("H3")


def study_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    return _studies(spark, folder).run("H4")


def study_customer_margin(spark: SparkSession, folder: str) -> DataFrame:
    return _studies(spark, folder).run("H5")


def study_overload(spark: SparkSession, folder: str) -> DataFrame:
    return hypotheses.overload_summary(_analysis(spark, folder).delivery_features)


def hypothesis_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return hypotheses.verdicts(_studies(spark, folder).all_results())


# Decisions and jobs --------------------------------------------------------------------

def scenario_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: late cases a measure with 50% coverage and 30% effect would prevent."""
    return decisions.scenario_analysis(_analysis(spark, folder).delivery_performance)


def late_risk_scores(spark: SparkSession, folder: str, cut: datetime = datetime(2024, 10, 1)) -> DataFrame:
    """Chance of a late arrival for every delivery planned after ``cut``, learned from those before."""
    a = _analysis(spark, folder)
    return late_risk.late_risk_scores(a.delivery_performance, a.table("routes"), cut, a.zone)


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quality_run(spark, folder, run_folder(spark, "quality"))


def quarantine_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split every table into a clean and a quarantined copy below ``out``, by default a new folder; return the evidence."""
    return quarantine.quarantine_run(spark, folder, out or run_folder(spark, "quarantine"))


def gated_build(spark: SparkSession, folder: str, root: str | None = None, fail_on: str = "error",
                force: bool = False) -> DataFrame:
    """Build the warehouse below ``root``, by default a new one."""
    return jobs.gated_build(spark, folder, root or run_folder(spark, "warehouse"), fail_on, force)


def eda_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.eda_run(spark, folder, run_folder(spark, "analysis"))


def hypotheses_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.hypotheses_run(spark, folder, run_folder(spark, "hypotheses"))


def recommendations_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.recommendations_run(spark, folder, run_folder(spark, "recommendations"))


def publish_tables(spark: SparkSession, folder: str, target: str | None = None, mode: str = "create", root: str | None = None) -> DataFrame:
    """Publish the current version of the warehouse below ``root`` to ``target``, by default a new folder.

    Without ``root`` there is no audited version. The tables are then built from ``folder`` for this publication alone, faulty
    records included, which shows what would be published.
    """
    if root is None:
        version = run_folder(spark, "versions")
        jobs.write_version(spark, Sources(spark, folder), version)
    else:
        version = jobs.read_pointer(spark, root)
        if version is None:
            raise ValueError(f"no version has been built below {root}")
    return jobs.publish_tables(spark, version, target or run_folder(spark, "published"), mode)


def reconcile_publication(spark: SparkSession, folder: str) -> DataFrame:
    """The nine tables of a version written from ``folder`` against their copy, typed for publishing."""
    version = run_folder(spark, "versions")
    jobs.write_version(spark, Sources(spark, folder), version)
    source = jobs.version_tables(spark, version)
    return jobs.reconcile_publication(source, {name: jobs.publish_ready(frame) for name, frame in source.items()})


def loading_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Follow the route events as a stream until all are read; return the alerts for long loading that stand then."""
    out = out or run_folder(spark, "loading-alerts")
    loading_stream.start(spark, Sources(spark, folder).path("route_events"), out).awaitTermination()
    return loading_stream.standing_alerts(spark, out)


def inject_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Plant seven known defects into written copies of the tables; return the manifest."""
    tables, manifest = defects.plant(spark, Sources(spark, folder))
    defects.write_copies(tables, run_folder(spark, "defects"))
    return manifest
