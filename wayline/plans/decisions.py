"""Follow-up actions scored per customer, route and vehicle, and scenario effects.

Each entity's inputs come from one aggregation of a summary table; the
study verdicts give the evidence level. Scores and categories are column
arithmetic, so every entity is scored on the executors. Impact and urgency
are quintiles of a measure, found with one approximate-percentile
aggregation and applied by comparison (no global sort or single-partition
window).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the priority score: impact, evidence, confidence, urgency,
# reversibility, (6 - effort), (6 - risk); the sum times 20 gives 0-100.
WEIGHTS = (0.25, 0.20, 0.15, 0.15, 0.10, 0.10, 0.05)
# Evidence level of a study verdict.
EVIDENCE = {"supported": 5.0, "not_supported": 2.0, "inconclusive": 1.0}
EVIDENCE_WITHOUT_STUDY = 3.5
P1_SCORE, P2_SCORE = 70, 55


@dataclass(frozen=True)
class Action:
    """An action that applies to every entity of one kind."""

    name: str
    entity: str
    study: str | None
    reversibility: int
    effort: int
    risk: int


ACTIONS = (
    Action("late_delivery_prevention", "route", "H1", 4, 3, 2),
    Action("express_capacity_review", "route", "H2", 4, 2, 2),
    Action("margin_review", "customer", "H5", 3, 2, 3),
    Action("preventive_maintenance", "vehicle", "H4", 4, 3, 1),
)


def priority_score(impact: Column, evidence: Column, confidence: Column, urgency: Column,
                   reversibility: Column, effort: Column, risk: Column) -> Column:
    w = WEIGHTS
    return F.lit(20.0) * (w[0] * impact + w[1] * evidence + w[2] * confidence + w[3] * urgency
                          + w[4] * reversibility + w[5] * (6 - effort) + w[6] * (6 - risk))


def priority_category(score: Column, evidence: Column, action_type: Column) -> Column:
    return (
        F.when(action_type == "do_not_act", "HOLD")
        .when(action_type.isin("collect_data", "monitor"), "P3")
        .when(evidence <= 1, "HOLD")
        .when(score >= P1_SCORE, "P1")
        .when(score >= P2_SCORE, "P2")
        .otherwise("P3")
    )


def status(category: Column, action_type: Column) -> Column:
    return (
        F.when(category == "HOLD", "blocked_by_evidence")
        .when(action_type == "collect_data", "monitoring")
        .otherwise("proposed")
    )


def quintile(measure: str, frame: DataFrame) -> Column:
    """1-5 by the measure's approximate 20/40/60/80th percentiles (NULL measure scores 1)."""
    cuts = frame.agg(F.percentile_approx(F.col(measure).cast("double"), [0.2, 0.4, 0.6, 0.8], 1000).alias("q")).first()["q"]
    m = F.col(measure).cast("double")
    if cuts is None:
        return F.lit(1)
    score = F.lit(1)
    for c in cuts:
        score = score + F.when(m > F.lit(float(c)), 1).otherwise(0)
    return F.coalesce(score, F.lit(1))


def sample_confidence(n: Column, small: int = 30) -> Column:
    return F.when(n >= 3 * small, 5).when(n >= small, 3).otherwise(2)


ENTITY_INPUTS = {
    # entity: (id column, impact measure, urgency measure, sample column)
    "route": ("route_id", "late_cases", "late_rate", "delivered_count"),
    "customer": ("customer_id", "loss_amount", "loss_rate", "deliveries_count"),
    "vehicle": ("vehicle_id", "breakdown_count", "breakdowns_per_10k_km", "deliveries_count"),
}


def route_inputs(route_summary: DataFrame) -> DataFrame:
    late = (F.col("delivered_count") * (1 - F.col("on_time_delivery_rate")))
    return route_summary.select("route_id", "delivered_count", F.round(late).cast("bigint").alias("late_cases"),
                                (1 - F.col("on_time_delivery_rate")).alias("late_rate"))


def customer_inputs(customer_summary: DataFrame) -> DataFrame:
    return customer_summary.select(
        "customer_id", "deliveries_count", F.col("loss_amount").cast("double").alias("loss_amount"),
        F.when(F.col("deliveries_count") > 0, F.col("loss_making_deliveries") / F.col("deliveries_count"))
        .alias("loss_rate"))


def vehicle_inputs(vehicle_summary: DataFrame) -> DataFrame:
    return vehicle_summary.select("vehicle_id", "deliveries_count", "breakdown_count", "breakdowns_per_10k_km")


def recommendations(inputs: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """One scored row per (action, entity)."""
    verdict_of = {r.study: r.verdict for r in verdicts.select("study", "verdict").collect()}
    parts = []
    for action in ACTIONS:
        id_col, impact_m, urgency_m, sample = ENTITY_INPUTS[action.entity]
        frame = inputs[action.entity]
        verdict = verdict_of.get(action.study) if action.study else None
        evidence = EVIDENCE.get(verdict, EVIDENCE_WITHOUT_STUDY) if action.study else EVIDENCE_WITHOUT_STUDY
        action_type = "monitor" if verdict == "not_supported" else "act"
        scored = frame.select(
            F.lit(action.entity).alias("entity_type"), F.col(id_col).cast("bigint").alias("entity_id"),
            F.lit(action.name).alias("action"), F.lit(action.study).cast("string").alias("study"),
            F.lit(verdict).cast("string").alias("verdict"), F.lit(action_type).alias("action_type"),
            quintile(impact_m, frame).cast("double").alias("impact"), F.lit(evidence).alias("evidence"),
            sample_confidence(F.col(sample)).cast("double").alias("confidence"),
            quintile(urgency_m, frame).cast("double").alias("urgency"),
            F.lit(float(action.reversibility)).alias("reversibility"), F.lit(float(action.effort)).alias("effort"),
            F.lit(float(action.risk)).alias("risk"),
        )
        scored = scored.withColumn("score", F.round(priority_score(
            F.col("impact"), F.col("evidence"), F.col("confidence"), F.col("urgency"), F.col("reversibility"),
            F.col("effort"), F.col("risk")), 2))
        scored = scored.withColumn("category", priority_category(F.col("score"), F.col("evidence"),
                                                                 F.col("action_type")))
        parts.append(scored.withColumn("status", status(F.col("category"), F.col("action_type"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scenario_analysis(performance: DataFrame, coverage: float = 0.5, reduction: float = 0.3,
                      value_per_case: float = 5_000.0, cost: float = 100_000.0, months: float = 12.0) -> DataFrame:
    """Per route: late cases, what a measure would prevent and gain, and its payback time."""
    for name, share in (("coverage", coverage), ("reduction", reduction)):
        if not 0 <= share <= 1:
            raise ValueError(f"{name} must be a share between 0 and 1, got {share}")
    if cost < 0:
        raise ValueError("cost must not be negative")
    if months <= 0:
        raise ValueError("months must be positive")
    late = (F.col("delivery_status") == "delivered") & ~F.col("is_on_time")
    cases = performance.groupBy("route_id").agg(F.count(F.when(late, 1)).cast("bigint").alias("cases"))
    prevented = F.col("cases") * F.lit(coverage) * F.lit(reduction)
    benefit = prevented * F.lit(value_per_case)
    return cases.select(
        "route_id", "cases", prevented.alias("prevented"), benefit.alias("benefit"),
        (benefit - F.lit(cost)).alias("net_effect"),
        F.when(benefit != 0, F.lit(cost) / (benefit / F.lit(months))).alias("payback_months"),
    )
