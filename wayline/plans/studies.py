"""The six hypothesis studies over the modelling tables, their gates and verdicts.

Every study starts from a feature table, screens feasibility with one
conditional aggregation, fits its model with the distributed IRLS of
``wayline.operators.models`` and reports its primary estimate. Verdicts
combine the studies: Benjamini-Hochberg across the primary p-values, then
supported only when the gate, the diagnostics, the adjusted p-value and a
practical effect all agree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import inference
from wayline.operators.models import (
    Z95, Design, Fit, _summed, block_reader, f_upper_tail, levels_of, normal_two_sided,
    pack, prepare, summed_blocks, term_names,
)
from wayline.operators.percentiles import percentiles

ALPHA = 0.05
COMMON_NUMERIC = ["distance_planned_1000km"]
COMMON_CATEGORICAL = ["route_id", "vehicle_type", "calendar_month"]
EVENT_FLAGS = ["has_loading_delay", "has_traffic", "has_weather", "has_breakdown", "has_route_deviation"]


@dataclass
class Gate:
    """Feasibility thresholds of a binary study."""

    parameters: int
    per_arm: int
    events: int


GATES = {
    "H1": Gate(35, 200, 350),
    "H2": Gate(40, 500, 400),
    "H3": Gate(35, 100, 350),
    "H6": Gate(20, 100, 200),
}
H4_GATE = {"parameters": 18, "rows": 500, "events": 180}
H5_MIN_ROWS, H5_MIN_CUSTOMERS = 90, 10


def delivered(features: DataFrame) -> DataFrame:
    return features.where(F.col("delivery_status") == "delivered")


def complete(features: DataFrame) -> DataFrame:
    return features.where(F.col("financial_data_complete"))


def with_express(features: DataFrame) -> DataFrame:
    return features.withColumn("is_express", (F.col("priority") == "express").cast("int"))


def exposure_months(vehicle_months: DataFrame) -> DataFrame:
    return vehicle_months.where((F.col("actual_distance_km") > 0) & (F.col("trip_hours") > 0))


# Study configurations: (study, base, outcome, exposure, numeric controls, categorical controls).
def binary_studies(features: DataFrame) -> dict[str, tuple]:
    d, c = delivered(features), complete(features)
    return {
        "H1": (d, "is_late", "has_loading_delay", COMMON_NUMERIC,
               COMMON_CATEGORICAL + ["priority", "cargo_type", "customer_segment"]),
        "H2": (with_express(d), "is_late", "is_express",
               COMMON_NUMERIC + ["has_loading_delay", "has_traffic", "has_weather"],
               COMMON_CATEGORICAL + ["cargo_type", "customer_segment"]),
        "H3": (c, "is_loss_making", "has_breakdown", COMMON_NUMERIC + ["operational_overload", "has_loading_delay"],
               COMMON_CATEGORICAL + ["priority", "customer_segment"]),
        "H6": (c, "is_loss_making", "operational_overload", [], []),
    }


FEASIBILITY_SCHEMA = (
    "study string, observations bigint, events bigint, exposed bigint, unexposed bigint, "
    "exposed_events bigint, missing_rate double, estimated_parameters int, events_per_parameter double, "
    "feasible boolean"
)


def _binary_screen(study: str, base: DataFrame, outcome: str, exposure: str) -> DataFrame:
    gate = GATES[study]
    kept = F.col(outcome).isNotNull() & F.col(exposure).isNotNull()
    y, x = F.col(outcome).cast("int"), F.col(exposure).cast("int")
    agg = base.agg(
        F.count(F.lit(1)).alias("_base"),
        F.count(F.when(kept, 1)).cast("bigint").alias("observations"),
        F.coalesce(F.sum(F.when(kept, y)), F.lit(0)).cast("bigint").alias("events"),
        F.count(F.when(kept & (x == 1), 1)).cast("bigint").alias("exposed"),
        F.count(F.when(kept & (x == 0), 1)).cast("bigint").alias("unexposed"),
        F.coalesce(F.sum(F.when(kept & (x == 1), y)), F.lit(0)).cast("bigint").alias("exposed_events"),
    )
    epp = F.col("events") / F.lit(gate.parameters)
    feasible = ((F.col("exposed") >= gate.per_arm) & (F.col("unexposed") >= gate.per_arm)
                & (F.col("events") >= gate.events) & (epp >= 10))
    return agg.select(
        F.lit(study).alias("study"), "observations", "events", "exposed", "unexposed", "exposed_events",
        F.when(F.col("_base") > 0, 1 - F.col("observations") / F.col("_base")).alias("missing_rate"),
        F.lit(gate.parameters).cast("int").alias("estimated_parameters"), epp.alias("events_per_parameter"),
        feasible.alias("feasible"),
    )


def _h6_vehicle_types_ok(base: DataFrame) -> DataFrame:
    """Every vehicle type needs 30 exposed rows and 5 exposed events (one row: ok)."""
    kept = base.where(F.col("is_loss_making").isNotNull() & F.col("operational_overload").isNotNull())
    per_type = kept.groupBy("vehicle_type").agg(
        F.count(F.when(F.col("operational_overload") == 1, 1)).alias("_x"),
        F.coalesce(F.sum(F.when(F.col("operational_overload") == 1, F.col("is_loss_making"))), F.lit(0)).alias("_e"),
    )
    return per_type.agg(F.coalesce(F.min((F.col("_x") >= 30) & (F.col("_e") >= 5)), F.lit(False)).alias("_types_ok"))


def feasibility_screen(features: DataFrame, vehicle_months: DataFrame) -> DataFrame:
    studies = binary_studies(features)
    rows = []
    for study in ("H1", "H2", "H3", "H6"):
        base, outcome, exposure, _, _ = studies[study]
        screen = _binary_screen(study, base, outcome, exposure)
        if study == "H6":
            screen = screen.crossJoin(_h6_vehicle_types_ok(base)).withColumn(
                "feasible", F.col("feasible") & (F.col("exposed_events") >= 20) & F.col("_types_ok")).drop("_types_ok")
        rows.append(screen)
    vm = vehicle_months
    months = exposure_months(vm)
    f = F.col("had_scheduled_maintenance_previous_month")
    kept = f.isNotNull() & F.col("breakdown_count").isNotNull()
    h4 = vm.agg(F.count(F.lit(1)).alias("_all")).crossJoin(months.agg(
        F.count(F.when(kept, 1)).cast("bigint").alias("observations"),
        F.coalesce(F.sum(F.when(kept, F.col("breakdown_count"))), F.lit(0)).cast("bigint").alias("events"),
        F.count(F.when(kept & (f == 1), 1)).cast("bigint").alias("exposed"),
        F.count(F.when(kept & (f == 0), 1)).cast("bigint").alias("unexposed"),
        F.coalesce(F.sum(F.when(kept & (f == 1), F.col("breakdown_count"))), F.lit(0)).cast("bigint")
        .alias("exposed_events"),
    ))
    epp = F.col("events") / F.lit(H4_GATE["parameters"])
    rows.append(h4.select(
        F.lit("H4").alias("study"), "observations", "events", "exposed", "unexposed", "exposed_events",
        F.when(F.col("_all") > 0, 1 - F.col("observations") / F.col("_all")).alias("missing_rate"),
        F.lit(H4_GATE["parameters"]).cast("int").alias("estimated_parameters"), epp.alias("events_per_parameter"),
        ((F.col("observations") >= H4_GATE["rows"]) & (F.col("events") >= H4_GATE["events"])
         & (F.col("exposed") > 0) & (F.col("unexposed") > 0) & (epp >= 10)).alias("feasible"),
    ))
    c = complete(features).where(F.col("delivery_profit").isNotNull())
    per_customer = c.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    h5 = c.agg(F.count(F.lit(1)).cast("bigint").alias("observations")).crossJoin(per_customer.agg(
        F.count(F.when(F.col("_n") >= H5_MIN_ROWS, 1)).cast("bigint").alias("_eligible")))
    rows.append(h5.select(
        F.lit("H5").alias("study"), "observations", F.lit(None).cast("bigint").alias("events"),
        F.lit(None).cast("bigint").alias("exposed"), F.lit(None).cast("bigint").alias("unexposed"),
        F.lit(None).cast("bigint").alias("exposed_events"), F.lit(None).cast("double").alias("missing_rate"),
        F.lit(None).cast("int").alias("estimated_parameters"), F.lit(None).cast("double").alias("events_per_parameter"),
        (F.col("_eligible") >= H5_MIN_CUSTOMERS).alias("feasible"),
    ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Model-based pieces ----------------------------------------------------------------------

def standardized_risk_difference(frame: DataFrame, design: Design, fit: Fit, exposure: str, blocks: DataFrame | None = None) -> dict:
    """Mean predicted risk with the exposure set to 1 minus set to 0, with a delta-method interval.

    ``blocks`` are the frame's rows if they are already packed.
    """
    lv = _levels_from_terms(design, fit)
    j = fit.terms.index(exposure)
    p = len(fit.terms)
    beta = fit.beta

    def fn(x):
        eta = x.times(beta) - x.dense[j] * beta[j]
        p1, p0 = 1 / (1 + np.exp(-(eta + beta[j]))), 1 / (1 + np.exp(-eta))
        w1, w0 = p1 * (1 - p1), p0 * (1 - p0)
        grad = x.totals(w1 - w0)
        grad[j] = w1.sum()
        return np.concatenate([[float(np.sum(p1 - p0)), float(x.rows)], grad])

    blocks = pack(prepare(frame, design), design) if blocks is None else blocks
    sums = summed_blocks(blocks, design, lv, fn, p + 2)
    n = sums[1]
    rd = sums[0] / n
    g = sums[2:] / n
    se = float(math.sqrt(max(g @ fit.covariance @ g, 0.0)))
    rd = float(rd)
    return {"estimate": rd, "std_error": se, "ci_low": rd - Z95 * se, "ci_high": rd + Z95 * se,
            "p_value": normal_two_sided(rd / se) if se > 0 else None, "n": int(n)}


def _levels_from_terms(design: Design, fit: Fit) -> dict[str, list[str]]:
    """Level lists as the fit coded them (the dropped first level is irrelevant to the matrix)."""
    lv = {}
    for c in design.categorical:
        kept = [t.split("=", 1)[1] for t in fit.terms if t.startswith(f"{c}=")]
        lv[c] = ["\0"] + kept
    return lv


def diagnostics(fit: Fit | None, events: int | None, check_condition: bool = True) -> dict:
    """Convergence, condition number under 1,000, events per parameter >= 10 and no warnings."""
    if fit is None:
        return {"converged": False, "condition_number": None, "events_per_parameter": None,
                "warnings": "singular design", "passed": False}
    epp = (events / len(fit.terms)) if events is not None and fit.terms else None
    ok = fit.converged and not fit.warnings
    if check_condition:
        ok = ok and fit.condition_number < 1000
    if epp is not None:
        ok = ok and epp >= 10
    return {"converged": fit.converged, "condition_number": fit.condition_number,
            "events_per_parameter": epp, "warnings": "; ".join(fit.warnings), "passed": bool(ok)}


def trimmed(frame: DataFrame, design: Design, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Complete rows of the design whose outcome lies within its interpolated low-high percentiles."""
    return within_percentiles(prepare(frame, design), design.outcome, low, high)


def outcome_bounds(frame: DataFrame, design: Design, low: float = 0.01, high: float = 0.99) -> tuple[float, float] | None:
    """The percentiles between which ``trimmed`` keeps rows; None without complete rows."""
    found = percentiles(prepare(frame, design), design.outcome, [low, high]).first()
    return None if found is None else tuple(found.percentiles)


def within_percentiles(rows: DataFrame, value: str, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Rows whose ``value`` lies within its interpolated low-high percentiles, bounds included."""
    bounds = percentiles(rows, value, [low, high]).withColumnRenamed("percentiles", "_b")
    return rows.crossJoin(F.broadcast(bounds)).where(
        (F.col(value) >= F.col("_b")[0]) & (F.col(value) <= F.col("_b")[1])).drop("_b")


def h3_profit_design() -> Design:
    return Design("delivery_profit", ["has_breakdown", "distance_planned_1000km", "operational_overload",
                                      "has_loading_delay"],
                  ["route_id", "vehicle_type", "calendar_month", "priority", "customer_segment"])


def h4_design(offset: str = "actual_distance_km") -> Design:
    return Design("breakdown_count", ["had_scheduled_maintenance_previous_month", "vehicle_age_years"],
                  ["vehicle_type", "calendar_month"], offset=offset)


# Fixed effects --------------------------------------------------------------------------------

@dataclass
class FixedEffects:
    fit: Fit | None
    effects: DataFrame
    groups: int
    baseline: object
    joint_f: float | None
    joint_p: float | None
    crude_range: float | None
    adjusted_range: float | None

    def table(self) -> DataFrame:
        """Effects by size, largest first, each with the joint test and the ranges over all groups."""
        whole = {"joint_f": self.joint_f, "joint_p_value": self.joint_p, "crude_range": self.crude_range,
                 "adjusted_range": self.adjusted_range}
        return self.effects.withColumns({name: F.lit(value).cast("double") for name, value in whole.items()}).orderBy(
            F.abs("effect").desc_nulls_last(), "group_id")


def fixed_effects(spark: SparkSession, frame: DataFrame, outcome: str, group: str, numeric: list[str],
                  categorical: list[str], min_group_size: int = H5_MIN_ROWS) -> FixedEffects:
    """Group fixed-effect linear model from sums per group.

    Groups with at least ``min_group_size`` rows are kept. One pass gives the sum of each design column per group and
    all cross-products; less the products of the groups' means, these are the cross-products within groups, and so the slopes. A second pass gives
    residuals for the robust (HC3) covariance and each group's variance. A group's effect is its mean outcome minus its mean design row times
    the slopes. Effects are compared with the smallest group id (the
    baseline); their joint robust Wald test has a diagonal-plus-low-rank
    covariance and is computed from per-group sums (Woodbury identity).
    """
    design = Design(outcome, numeric, categorical, intercept=False)
    # One and the outcome come before the design columns, so that their sums and products are found together.
    wide = Design(outcome, [outcome, *numeric], categorical)
    rows = pack(prepare_with_group(frame, design, group, min_group_size), wide, "_group").withColumn("_block", F.monotonically_increasing_id()).checkpoint()
    lv = levels_of(rows, categorical)
    terms = term_names(design, lv)
    k = len(terms)
    sums, products = _sums_per_group(rows, wide, lv, k + 2)
    within = products - _summed(sums, lambda pdf: _between(np.stack(pdf["sums"])), (k + 2) ** 2).reshape(k + 2, k + 2)
    gram, n = within[2:, 2:], int(round(products[0, 0]))
    if n == 0 or np.linalg.matrix_rank(gram) < k:
        return FixedEffects(None, spark.createDataFrame([], EFFECT_SCHEMA), 0, None, None, None, None, None)
    beta, bread = np.linalg.solve(gram, within[2:, 1]), np.linalg.inv(gram)
    per_group, meat = _residual_sums(rows, sums, wide, lv, beta, bread)
    cov, spread = bread @ meat @ bread, np.linalg.eigvalsh(gram)
    fit = Fit("gaussian", terms, beta, np.sqrt(np.maximum(np.diag(cov), 0.0)), n, True, 1,
              float(math.sqrt(spread.max() / spread.min())) if spread.min() > 0 else float("inf"), covariance=cov)
    per_group = sums.join(per_group, "_group").checkpoint()
    base = per_group.orderBy("_group").first()
    base_row = np.array(base.sums) / base.sums[0]
    base_variance = base.squares / base.sums[0] ** 2

    def contrast(batches):
        for pdf in batches:
            found = np.stack(pdf["sums"])
            count = found[:, 0]
            apart = found / count[:, None] - base_row
            delta, variance = apart[:, 2:], pdf["squares"].to_numpy(float) / count**2
            quad = np.einsum("ij,jk,ik->i", delta, cov, delta)
            yield pd.DataFrame({
                "group_id": pdf["_group"].astype("int64"), "rows": count.astype("int64"), "crude_mean": found[:, 1] / count,
                "effect": apart[:, 1] - delta @ beta, "std_error": np.sqrt(np.maximum(variance + base_variance + quad, 0.0)),
                "_v": variance, "_delta": list(delta)})

    schema = "group_id bigint, rows bigint, crude_mean double, effect double, std_error double, _v double, _delta array<double>"
    effects = per_group.where(F.col("_group") != F.lit(base["_group"])).mapInPandas(contrast, schema)
    effects = effects.withColumn("p_value", _normal_p(F.try_divide("effect", "std_error")))
    effects = inference.benjamini_hochberg(effects, "p_value").checkpoint()
    stats = _joint_wald(effects, k, base_variance, cov)
    n_groups = stats["groups"] + 1
    joint_f = stats["wald"] / (n_groups - 1) if n_groups > 1 else None
    joint_p = f_upper_tail(joint_f, n_groups - 1, max(n - n_groups - k, 1)) if joint_f is not None else None
    # The baseline group has effect 0.
    ends = effects.agg(*[f(c) for c in ("crude_mean", "effect") for f in (F.max, F.min)]).first()
    crude, adjusted = (None if high is None else max(high, own) - min(low, own)
                       for high, low, own in ((ends[0], ends[1], float(base_row[1])), (ends[2], ends[3], 0.0)))
    tidy = effects.select(
        "group_id", "rows", "crude_mean", "effect", "std_error",
        (F.col("effect") - Z95 * F.col("std_error")).alias("ci_low"),
        (F.col("effect") + Z95 * F.col("std_error")).alias("ci_high"), "p_value", "p_adjusted")
    return FixedEffects(fit, tidy, n_groups, base["_group"], joint_f, joint_p, crude or 0.0, adjusted)


def _between(sums: np.ndarray) -> np.ndarray:
    """Cross-products of group means, each weighted by its group's rows; the first column holds their number."""
    return ((sums / sums[:, :1]).T @ sums).ravel()


def _added(parts: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum by position of the matrices in ``column``, one per task."""
    total = np.zeros(size * size)
    for row in parts.where("_group is null").select(F.posexplode(column).alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect():
        total[row.i] = row.x
    return total.reshape(size, size)


def _sums_per_group(blocks: DataFrame, design: Design, lv: dict[str, list[str]], size: int) -> tuple[DataFrame, np.ndarray]:
    """``(_group, sums)`` over the terms of ``design``, and the cross-products of these over all rows."""
    read = block_reader(design, lv)

    def sums(batches):
        products = np.zeros((size, size))
        for pdf in batches:
            for x in read(pdf):
                one = np.ones(x.rows)
                products += x.products(one)
                yield pd.DataFrame({"_group": x.groups, "sums": list(x.group_totals(one)), "products": None})
        yield pd.DataFrame({"_group": [None], "sums": [None], "products": [products.ravel()]})

    parts = blocks.mapInPandas(sums, "_group bigint, sums array<double>, products array<double>").checkpoint()
    added = parts.where("_group is not null").groupBy("_group").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    return added.checkpoint(), _added(parts, "products", size)


def _residual_sums(blocks: DataFrame, sums: DataFrame, design: Design, lv: dict[str, list[str]], beta: np.ndarray,
                   bread: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """``(_group, squares)`` of residuals, and the middle part of the HC3 covariance.

    Rows count by their distance from their group's means. Only the means of a block's own groups go to it, and no row is changed: products of
    distances follow from those of the rows and the sums per group.
    """
    k, read = len(beta), block_reader(design, lv)
    slopes, inverse = np.concatenate([[0.0, 1.0], -beta]), np.pad(bread, ((2, 0), (2, 0)))

    def residuals(batches):
        meat = np.zeros((k + 2, k + 2))
        for pdf in batches:
            for x, own in zip(read(pdf), pdf["own"]):
                means = own.reshape(len(x.groups), -1)
                means = means / means[:, :1]
                error = x.times(slopes) - (means @ slopes)[x.places]
                toward = means @ inverse
                leverage = x.forms(inverse) - 2 * x.times_own(toward) + np.einsum("ij,ij->i", toward, means)[x.places]
                weight = (error / (1 - np.minimum(leverage, 1 - 1e-12))) ** 2
                totals = x.group_totals(weight)
                crossed = totals.T @ means
                meat += x.products(weight) - crossed - crossed.T + (means * totals[:, :1]).T @ means
                yield pd.DataFrame({"_group": x.groups, "squares": np.bincount(x.places, error**2, len(means)), "meat": None})
        yield pd.DataFrame({"_group": [None], "squares": [None], "meat": [meat.ravel()]})

    own = blocks.select("_block", F.posexplode("groups").alias("_i", "_group")).join(sums, "_group").groupBy("_block").agg(
        F.array_sort(F.collect_list(F.struct("_i", "sums"))).alias("_found"))
    placed = blocks.join(own.select("_block", F.flatten("_found.sums").alias("own")), "_block")
    parts = placed.mapInPandas(residuals, "_group bigint, squares double, meat array<double>").checkpoint()
    squares = parts.where("_group is not null").groupBy("_group").agg(F.sum("squares").alias("squares"))
    return squares, _added(parts, "meat", k + 2)[2:, 2:]


EFFECT_SCHEMA = ("group_id bigint, rows bigint, crude_mean double, effect double, std_error double, "
                 "ci_low double, ci_high double, p_value double, p_adjusted double")


def prepare_with_group(frame: DataFrame, design: Design, group: str, min_group_size: int) -> DataFrame:
    """``_group`` and the complete rows of the design, of groups that are large enough, sorted so that few groups share a block.

    The second sort key lets several tasks share a large group.
    """
    used = frame.select(F.col(group).cast("bigint").alias("_group"), *[
        F.col(c).cast("string" if c in design.categorical else "double").alias(c) for c in design.columns()]).dropna()
    big = used.groupBy("_group").count().where(F.col("count") >= min_group_size).select("_group")
    return used.join(big, "_group", "left_semi").orderBy("_group", F.xxhash64(*design.columns()))


def _normal_p(z):
    # 2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2)
    return F.when(z.isNotNull(), _erfc(F.abs(z) / F.lit(math.sqrt(2.0))))


def _erfc(x):
    """Complementary error function (Numerical Recipes erfcc, relative error < 1.2e-7)."""
    t = 1.0 / (1.0 + 0.5 * x)
    poly = (-x * x - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (
        -0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (
            -0.82215223 + t * 0.17087277)))))))))
    return t * F.exp(poly)


def _joint_wald(effects: DataFrame, p: int, v_b: float, cov: np.ndarray) -> dict:
    """d' (A + U B U')^-1 d with A = diag(v), U = [1, delta], B = diag(v_b, cov)."""
    k = 1 + p

    def fn(pdf):
        d = pdf["effect"].to_numpy(float)
        v = np.maximum(pdf["_v"].to_numpy(float), 1e-300)
        u = np.column_stack([np.ones(len(pdf)), np.stack(pdf["_delta"])])
        return np.concatenate([[float(np.sum(d * d / v)), float(len(pdf))], (u / v[:, None]).T @ d,
                               ((u / v[:, None]).T @ u).ravel()])

    sums = _summed(effects.select("effect", "_v", "_delta"), fn, 2 + k + k * k)
    dad, groups = sums[0], int(sums[1])
    uad = sums[2:2 + k]
    uau = sums[2 + k:].reshape(k, k)
    b = np.zeros((k, k))
    b[0, 0] = max(v_b, 1e-300)
    b[1:, 1:] = cov
    try:
        inner = np.linalg.inv(np.linalg.pinv(b) + uau)
        wald = float(dad - uad @ inner @ uad)
    except np.linalg.LinAlgError:
        wald = float("nan")
    return {"wald": wald, "groups": groups}
