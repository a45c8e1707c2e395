"""How likely a planned delivery is to arrive late, learned from past ones and known before it departs."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.columns import LOCAL_ZONE, flag01, ratio
from wayline.operators.models import Design, fit_glm
from wayline.plans.features import first_per_key
from wayline.plans.marts import typed_select

RISK_COLUMNS = (("delivery_id", "bigint"), ("late_probability", "double"), ("is_late", "int"))
#: Deliveries at the overall late share that are added to each route's own, so that a route with few of them says little.
ROUTE_PRIOR = 20


def late_risk_scores(performance: DataFrame, routes: DataFrame, cut: datetime, zone: str = LOCAL_ZONE) -> DataFrame:
    """Score every delivery planned to depart at or after the local time ``cut``, from those that departed and arrived before it.

    A logistic model takes the time promised against the route's usual transit time (a line with bends, since the first spare hours
    matter most), the length of the trip, the priority and the route's past lateness. Nothing that happens to a scored delivery enters its score
    or the model. Unknown routes count as average ones. If the past does not determine the model, a simpler one is taken, and in the
    end the route's own late share; without any past delivery the score is 0.5.
    """
    moment = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.lit(cut).cast("timestamp_ntz"))
    usual = first_per_key(routes.select("route_id", "standard_transit_hours"), "route_id")
    promised = F.timestamp_diff("SECOND", "planned_departure_at", "promised_delivery_at") / 3600
    rows = performance.join(usual, "route_id", "left").withColumns({
        "is_late": flag01(~F.col("is_on_time")),
        "spare": F.least(F.greatest(F.coalesce(ratio(promised, "standard_transit_hours") - 1, F.lit(0.0)), F.lit(-1.0)), F.lit(4.0)),
        "trip_length": F.log1p(F.greatest(F.coalesce(F.col("standard_transit_hours").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "express": F.coalesce(F.col("priority") == "express", F.lit(False)).cast("double")})
    later = F.col("planned_departure_at") >= moment
    past = rows.where(~later & (F.col("actual_delivery_at") < moment) & F.col("is_late").isNotNull())

    bends, overall = past.agg(F.percentile_approx("spare", [0.1, 0.3, 0.5, 0.7]), F.avg("is_late")).first()
    if overall is None:
        return typed_select(rows.where(later).withColumn("late_probability", F.lit(0.5)), RISK_COLUMNS)
    by_route = past.groupBy("route_id").agg(((F.sum("is_late") + ROUTE_PRIOR * overall) / (F.count(F.lit(1)) + ROUTE_PRIOR)).alias("route_share"))
    hinges = {f"spare_above_{i}": F.greatest(F.col("spare") - bend, F.lit(0.0)) for i, bend in enumerate(sorted(set(bends)))}

    def described(frame: DataFrame) -> DataFrame:
        share = F.coalesce("route_share", F.lit(overall))
        certain = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
        return frame.join(by_route, "route_id", "left").withColumns(hinges | {"route_share": share, "route_log_odds": F.log(certain / (1 - certain))})

    return typed_select(described(rows.where(later)).withColumn(
        "late_probability", _probability(described(past), ["spare", *hinges, "trip_length", "express", "route_log_odds"])), RISK_COLUMNS)


def _probability(past: DataFrame, terms: list[str]) -> Column:
    """The fitted chance as an expression over ``terms``: of all of them, of the first alone, or the route's late share."""
    for chosen in (terms, terms[:1]):
        fit = fit_glm(past, Design("is_late", chosen), "binomial")
        if fit is not None and fit.converged and np.isfinite(fit.beta).all() and not fit.warnings:
            score = sum((float(b) * F.col(t) for t, b in zip(fit.terms[1:], fit.beta[1:])), F.lit(float(fit.beta[0])))
            return 1 / (1 + F.exp(-score))
    return F.col("route_share")
