"""Running the six studies and combining them into verdicts.

A study returns tidy result rows (its primary analysis first, then
sensitivities); ``verdicts`` applies Benjamini-Hochberg across the primary
p-values of all six and decides supported, not supported or inconclusive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import inference
from wayline.operators.blocks import complete_blocks, packed
from wayline.operators.models import Design, Fit, coefficient_table, fit_glm, normal_two_sided, safe_exp
from wayline.plans import studies as S
from wayline.session import together

RESULT_SCHEMA = (
    "study string, analysis string, metric string, estimate double, ci_low double, ci_high double, "
    "p_value double, n bigint, feasible boolean, diagnostics_passed boolean, practical_effect boolean"
)
QUESTIONS = {
    "H1": "A loading delay raises the chance that a delivered order is late",
    "H2": "Express orders are late at a different rate than standard orders",
    "H3": "A breakdown makes a delivery more likely to lose money",
    "H4": "A scheduled service in the previous vehicle-month lowers breakdowns per km",
    "H5": "Customers differ in delivery profit after adjustment",
    "H6": "A slight overload is tied to loss-making deliveries",
}


def _row(study, analysis, metric, estimate=None, lo=None, hi=None, p=None, n=None, feasible=None,
         diag=None, practical=None):
    f = (lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
    return (study, analysis, metric, f(estimate), f(lo), f(hi), f(p), None if n is None else int(n),
            feasible, diag, practical)


#: What the models of single deliveries read. The first two tell which deliveries a study is about.
MODEL_NUMBERS = ["is_delivered", "financial_data_complete", "is_late", "is_loss_making", "delivery_profit", "is_express", "log1p_loading_delay",
                 "operational_overload", *S.COMMON_NUMERIC, *S.EVENT_FLAGS]
MODEL_CATEGORIES = [*S.COMMON_CATEGORICAL, "priority", "cargo_type", "customer_segment"]
#: What the studies read of the modelling rows of deliveries.
FEATURES = ["customer_id", "delivery_status", "financial_data_complete", "is_late", "is_loss_making", "delivery_profit", "loading_delay_minutes",
            "operational_overload", *S.COMMON_NUMERIC, *S.EVENT_FLAGS, *MODEL_CATEGORIES]
#: Which of the two is 1 for the deliveries of a study.
SCOPES = {"H1": "is_delivered", "H2": "is_delivered", "H3": "financial_data_complete"}


class Studies:
    """The six studies over one pair of feature tables; gates are computed once, and deliveries are packed once for all models."""

    def __init__(self, spark: SparkSession, features: DataFrame, vehicle_months: DataFrame):
        self.spark = spark
        self.features = features
        self.vehicle_months = vehicle_months
        self._gates = None

    def gates(self) -> dict[str, dict]:
        if self._gates is None:
            rows = S.feasibility_screen(self.features, self.vehicle_months).collect()
            self._gates = {r.study: r.asDict() for r in rows}
        return self._gates

    @cached_property
    def packed(self) -> DataFrame:
        frame = S.with_express(self.features).withColumns({
            "is_delivered": F.col("delivery_status") == "delivered", "log1p_loading_delay": F.log1p(F.col("loading_delay_minutes").cast("double"))})
        return packed(frame.select(*[F.col(c).cast("double").alias(c) for c in MODEL_NUMBERS], *[F.col(c).cast("string").alias(c) for c in MODEL_CATEGORIES]),
                      MODEL_NUMBERS, MODEL_CATEGORIES).checkpoint()

    @contextmanager
    def rows(self, study: str, design: Design, bounds: tuple[float, float] | None = None) -> Iterator[DataFrame]:
        """The study's complete rows for ``design`` as blocks, kept while they are in use; ``bounds`` limit the outcome."""
        within = {MODEL_NUMBERS.index(SCOPES[study]): (1.0, 1.0)}
        if bounds is not None:
            within[MODEL_NUMBERS.index(design.outcome)] = bounds
        blocks = complete_blocks(self.packed, [MODEL_NUMBERS.index(c) for c in (design.outcome, *design.numeric)],
                                 [MODEL_CATEGORIES.index(c) for c in design.categorical], within).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield blocks
        finally:
            blocks.unpersist()

    def fit(self, study: str, design: Design, family: str, bounds: tuple[float, float] | None = None) -> Fit | None:
        with self.rows(study, design, bounds) as blocks:
            return fit_glm(self.features, design, family, blocks=blocks)

    def _binary(self, study: str, practical, sensitivity=None) -> list[tuple]:
        base, outcome, exposure, numeric, categorical = S.binary_studies(self.features)[study]
        gate = self.gates()[study]
        feasible = bool(gate["feasible"])
        design = Design(outcome, [exposure, *numeric], categorical)
        with self.rows(study, design) as blocks:
            fit = fit_glm(base, design, "binomial", blocks=blocks)
            srd = None if fit is None else S.standardized_risk_difference(base, design, fit, exposure, blocks)
        diag = S.diagnostics(fit, gate["events"])
        rows = []
        if fit is None:
            rows.append(_row(study, "logit", "odds_ratio", feasible=feasible, diag=False, practical=False))
            return rows
        b, se = fit.coefficient(exposure)
        effect = practical(srd["estimate"])
        rows.append(_row(study, "logit", "odds_ratio", safe_exp(b), safe_exp(b - S.Z95 * se),
                         safe_exp(b + S.Z95 * se), normal_two_sided(b / se) if se > 0 else None, fit.n,
                         feasible, diag["passed"], effect))
        rows.append(_row(study, "standardized", "risk_difference", srd["estimate"], srd["ci_low"], srd["ci_high"],
                         srd["p_value"], srd["n"], feasible, diag["passed"], effect))
        crude = inference.risk_difference(base, outcome, exposure).first()
        rows.append(_row(study, "crude", "risk_difference", crude.risk_difference, crude.ci_low, crude.ci_high,
                         None, (crude.n1 or 0) + (crude.n0 or 0), feasible, None, None))
        if sensitivity is not None:
            rows += sensitivity(base, design)
        return rows

    def loading_delay(self) -> list[tuple]:
        def minutes(base, design):
            d = Design(design.outcome, ["log1p_loading_delay", *design.numeric[1:]], design.categorical)
            fit = self.fit("H1", d, "binomial")
            if fit is None:
                return []
            b, se = fit.coefficient("log1p_loading_delay")
            return [_row("H1", "sensitivity_log1p_minutes", "odds_ratio_per_log_minute", safe_exp(b),
                         safe_exp(b - S.Z95 * se), safe_exp(b + S.Z95 * se), normal_two_sided(b / se), fit.n)]
        return self._binary("H1", lambda rd: rd is not None and rd >= 0.01, minutes)

    def express(self) -> list[tuple]:
        def no_events(base, design):
            d = Design(design.outcome, [design.numeric[0], *S.COMMON_NUMERIC], design.categorical)
            fit = self.fit("H2", d, "binomial")
            if fit is None:
                return []
            b, se = fit.coefficient("is_express")
            return [_row("H2", "sensitivity_no_event_controls", "odds_ratio", safe_exp(b),
                         safe_exp(b - S.Z95 * se), safe_exp(b + S.Z95 * se), normal_two_sided(b / se), fit.n)]
        return self._binary("H2", lambda rd: rd is not None and abs(rd) >= 0.005, no_events)

    def breakdown(self) -> list[tuple]:
        profit = {}

        def linear(base, design):
            out, model = [], S.h3_profit_design()
            for name, bounds in (("ols_profit", None), ("ols_profit_trimmed", S.outcome_bounds(base, model))):
                fit = self.fit("H3", model, "gaussian", bounds)
                if fit is None:
                    continue
                b, se = fit.coefficient("has_breakdown")
                profit[name] = b
                out.append(_row("H3", name, "profit_effect", b, b - S.Z95 * se, b + S.Z95 * se,
                                normal_two_sided(b / se) if se > 0 else None, fit.n))
            return out

        rows = self._binary("H3", lambda rd: rd is not None and rd >= 0.02, linear)
        if profit.get("ols_profit") is not None and profit["ols_profit"] <= -5000:
            rows = [r[:10] + (True,) if r[1] in ("logit", "standardized") else r for r in rows]
        return rows

    def maintenance(self) -> list[tuple]:
        gate = self.gates()["H4"]
        feasible = bool(gate["feasible"])
        months = S.exposure_months(self.vehicle_months)
        poisson = fit_glm(months, S.h4_design(), "poisson")
        rows = []
        if poisson is None:
            return [_row("H4", "poisson", "rate_ratio", feasible=feasible, diag=False, practical=False)]
        primary, family = poisson, "poisson"
        if poisson.dispersion is not None and poisson.dispersion > 1.5:
            nb = fit_glm(months, S.h4_design(), "negbin")
            if nb is not None:
                primary, family = nb, "negative_binomial"
        term = "had_scheduled_maintenance_previous_month"
        b, se = primary.coefficient(term)
        lo, hi = b - S.Z95 * se, b + S.Z95 * se
        diag = S.diagnostics(primary, gate["events"], check_condition=False)
        stable = (hi - lo) < 10
        rr = safe_exp(b)
        effect = abs(rr - 1) >= 0.20
        rows.append(_row("H4", family, "rate_ratio", rr, safe_exp(lo), safe_exp(hi),
                         normal_two_sided(b / se) if se > 0 else None, primary.n, feasible,
                         diag["passed"] and stable, effect))
        crude = inference.rate_ratio(months, term, "breakdown_count", "actual_distance_km").first()
        rows.append(_row("H4", "crude", "rate_ratio", crude.rate_ratio, n=None))
        rows.append(_row("H4", "poisson", "dispersion", poisson.dispersion, n=poisson.n))
        hours = fit_glm(months, S.h4_design("trip_hours"), family if family == "poisson" else "negbin")
        if hours is not None:
            hb, hse = hours.coefficient(term)
            rows.append(_row("H4", "sensitivity_hours_offset", "rate_ratio", safe_exp(hb),
                             safe_exp(hb - S.Z95 * hse), safe_exp(hb + S.Z95 * hse),
                             normal_two_sided(hb / hse) if hse > 0 else None, hours.n))
        return rows

    def fixed_effects(self, trimmed: bool = False) -> S.FixedEffects:
        frame = S.complete(self.features)
        if trimmed:
            frame = S.within_percentiles(frame, "delivery_profit")
        return S.fixed_effects(self.spark, frame, "delivery_profit", "customer_id", S.COMMON_NUMERIC + S.EVENT_FLAGS,
                               S.COMMON_CATEGORICAL + ["priority", "cargo_type"])

    def customer_margin(self, fe: S.FixedEffects | None = None) -> list[tuple]:
        gate = self.gates()["H5"]
        feasible = bool(gate["feasible"])
        fe, trimmed = together(self.spark, lambda: fe or self.fixed_effects(), lambda: self.fixed_effects(trimmed=True))
        if fe.fit is None:
            return [_row("H5", "fixed_effects", "joint_f", feasible=feasible, diag=False, practical=False)]
        big = fe.effects.where((F.col("p_adjusted") < S.ALPHA) & (F.abs("effect") >= 5000)).limit(1).count() > 0
        effect = fe.adjusted_range is not None and fe.adjusted_range >= 5000 and big
        diag = fe.fit.converged and not fe.fit.warnings
        return [
            _row("H5", "fixed_effects", "joint_f", fe.joint_f, None, None, fe.joint_p, fe.fit.n, feasible,
                 diag, effect),
            _row("H5", "fixed_effects", "adjusted_effect_range", fe.adjusted_range, n=fe.groups),
            _row("H5", "crude", "mean_profit_range", fe.crude_range, n=fe.groups),
            _row("H5", "sensitivity_trimmed", "joint_f", trimmed.joint_f, p=trimmed.joint_p,
                 n=trimmed.fit.n if trimmed.fit else None),
            _row("H5", "sensitivity_trimmed", "adjusted_effect_range", trimmed.adjusted_range, n=trimmed.groups),
        ]

    def overload(self) -> list[tuple]:
        gate = self.gates()["H6"]
        row = overload_summary(self.features, self.gates()).first()
        return [_row("H6", "fisher", "odds_ratio", row.odds_ratio, None, None, row.p_value, row.n,
                     bool(gate["feasible"]), True, row.risk_difference is not None and abs(row.risk_difference) >= 0.02),
                _row("H6", "crude", "risk_difference", row.risk_difference, row.ci_low, row.ci_high, None, row.n)]

    def run(self, study: str) -> DataFrame:
        fn = {"H1": self.loading_delay, "H2": self.express, "H3": self.breakdown, "H4": self.maintenance,
              "H5": self.customer_margin, "H6": self.overload}[study]
        return self.spark.createDataFrame(fn(), RESULT_SCHEMA)

    def all_results(self) -> DataFrame:
        """All six studies, run at the same time; what they share is computed first."""
        together(self.spark, self.gates, lambda: self.packed)
        found = together(self.spark, self.loading_delay, self.express, self.breakdown, self.maintenance, self.customer_margin, self.overload)
        return self.spark.createDataFrame([row for rows in found for row in rows], RESULT_SCHEMA)


def overload_summary(features: DataFrame, gates: dict | None = None) -> DataFrame:
    """Study H6 in one row: counts, gate, risk difference, exact test; always inconclusive."""
    base = S.complete(features).where(F.col("is_loss_making").isNotNull() & F.col("operational_overload").isNotNull())
    rd = inference.risk_difference(base, "is_loss_making", "operational_overload")
    fisher = inference.fisher_exact(base, "is_loss_making", "operational_overload")
    screen = S._binary_screen("H6", base, "is_loss_making", "operational_overload").crossJoin(
        S._h6_vehicle_types_ok(base))
    return screen.crossJoin(rd.drop("group_key")).crossJoin(fisher.select("odds_ratio", "p_value")).select(
        F.col("observations").alias("n"), "exposed", "unexposed", "events", "exposed_events",
        (F.col("feasible") & (F.col("exposed_events") >= 20) & F.col("_types_ok")).alias("feasible"),
        "risk_difference", "ci_low", "ci_high", "odds_ratio", "p_value",
        F.lit("inconclusive").alias("verdict"),
    )


VERDICT_SCHEMA = (
    "study string, question string, metric string, estimate double, ci_low double, ci_high double, "
    "p_value double, p_adjusted double, feasible boolean, diagnostics_passed boolean, practical_effect boolean, "
    "verdict string, reason string"
)


def verdicts(results: DataFrame, alpha: float = S.ALPHA) -> DataFrame:
    """One verdict per study from its primary row (the first analysis of each study)."""
    primary_analysis = {"H1": "logit", "H2": "logit", "H3": "logit", "H5": "fixed_effects", "H6": "fisher"}
    cond = F.lit(False)
    for study, analysis in primary_analysis.items():
        cond = cond | ((F.col("study") == study) & (F.col("analysis") == analysis))
    cond = cond | ((F.col("study") == "H4") & F.col("analysis").isin("poisson", "negative_binomial")
                   & (F.col("metric") == "rate_ratio"))
    cond = cond & ~F.col("metric").isin("adjusted_effect_range", "dispersion")
    primary = results.where(cond)
    adjusted = inference.benjamini_hochberg(primary, "p_value")
    reason = (
        F.when(F.col("study") == "H6", "inconclusive by protocol: no adjusted model")
        .when(~F.coalesce(F.col("feasible"), F.lit(False)), "feasibility gate not met")
        .when(~F.coalesce(F.col("diagnostics_passed"), F.lit(False)), "model diagnostics failed")
        .when(F.col("p_adjusted").isNull(), "no p-value")
        .when(F.col("p_adjusted") >= alpha, "adjusted p-value not below alpha")
        .when(~F.coalesce(F.col("practical_effect"), F.lit(False)), "effect below the practical threshold")
        .otherwise("significant with a practical effect")
    )
    verdict = (
        F.when(F.col("study") == "H6", "inconclusive")
        .when(~F.coalesce(F.col("feasible"), F.lit(False)) | ~F.coalesce(F.col("diagnostics_passed"), F.lit(False))
              | F.col("p_adjusted").isNull(), "inconclusive")
        .when((F.col("p_adjusted") < alpha) & F.coalesce(F.col("practical_effect"), F.lit(False)), "supported")
        .otherwise("not_supported")
    )
    questions = F.create_map(*[x for k, v in QUESTIONS.items() for x in (F.lit(k), F.lit(v))])
    return adjusted.select(
        "study", questions[F.col("study")].alias("question"), "metric", "estimate", "ci_low", "ci_high", "p_value",
        "p_adjusted", "feasible", "diagnostics_passed", "practical_effect", verdict.alias("verdict"),
        reason.alias("reason"),
    ).orderBy("study")


DIAGNOSTIC_SCHEMA = (
    "study string, model string, parameters int, n bigint, converged boolean, condition_number double, "
    "events_per_parameter double, warnings string, passed boolean, term string, estimate double, std_error double, "
    "ci_low double, ci_high double, p_value double"
)


def model_diagnostics_table(spark: SparkSession, studies: Studies) -> DataFrame:
    """All coefficients of every fitted model, each with its model's convergence, condition number, events per parameter and warnings.

    Estimates are on the model's own scale (log odds, log rates or RUB). A model that can't be fitted has one row without a term.
    """
    gates, fits = studies.gates(), []
    for study in ("H1", "H2", "H3"):
        _, outcome, exposure, numeric, categorical = S.binary_studies(studies.features)[study]
        fits.append((study, "logit", studies.fit(study, Design(outcome, [exposure, *numeric], categorical), "binomial"), gates[study]["events"], True))
    fits.append(("H3", "linear", studies.fit("H3", S.h3_profit_design(), "gaussian"), None, True))
    months = S.exposure_months(studies.vehicle_months)
    poisson = fit_glm(months, S.h4_design(), "poisson")
    fits.append(("H4", "poisson", poisson, gates["H4"]["events"], False))
    if poisson is not None and poisson.dispersion is not None and poisson.dispersion > 1.5:
        fits.append(("H4", "negative_binomial", fit_glm(months, S.h4_design(), "negbin"), gates["H4"]["events"], False))
    fits.append(("H5", "fixed_effects", studies.fixed_effects().fit, None, True))
    rows = []
    for study, model, fit, events, check_condition in fits:
        d = S.diagnostics(fit, events, check_condition)
        whole = (study, model, len(fit.terms) if fit else None, fit.n if fit else None, d["converged"], d["condition_number"],
                 d["events_per_parameter"], d["warnings"], d["passed"])
        terms = zip(fit.terms, map(float, fit.beta), map(float, fit.std_error)) if fit else [(None, None, None)]
        rows += [(*whole, term, b, se, None if b is None else b - S.Z95 * se, None if b is None else b + S.Z95 * se,
                  normal_two_sided(b / se) if se else None) for term, b, se in terms]
    return spark.createDataFrame(rows, DIAGNOSTIC_SCHEMA)


def odds_ratios(spark: SparkSession, frame: DataFrame, design: Design) -> DataFrame:
    """Odds ratios of a logit model with a ``conclusion``, ``estimated`` or ``inconclusive``.

    A model that separates the outcomes, or doesn't converge, is inconclusive. A singular design gives one such row
    for the first numeric term, without numbers.
    """
    fit = fit_glm(frame, design, "binomial")
    table = coefficient_table(spark, fit, exponentiate=True)
    if fit is None:
        table = spark.createDataFrame([(design.numeric[0], *[None] * 6)], table.schema)
    sound = fit is not None and fit.converged and not fit.warnings
    return table.withColumn("conclusion", F.lit("estimated" if sound else "inconclusive"))


def coefficients(spark, frame: DataFrame, design: Design, family: str, exponentiate: bool = False) -> DataFrame:
    return coefficient_table(spark, fit_glm(frame, design, family), exponentiate)
