"""Decision scoring rules and scenario arithmetic."""

import pytest
from pyspark.sql import functions as F

from wayline.plans import decisions


def test_scenario_with_zero_effect_nets_zero(spark):
    rows = [(1, "delivered", False)] * 100 + [(1, "delivered", True)] * 5 + [(2, "failed", None)]
    perf = spark.createDataFrame(rows, "route_id long, delivery_status string, is_on_time boolean")
    out = {r.route_id: r for r in decisions.scenario_analysis(perf, 0.0, 0.0, 1000.0, 0.0).collect()}
    assert out[1].cases == 100 and out[1].net_effect == 0 and out[1].payback_months is None
    assert out[2].cases == 0


def test_scenario_arithmetic_and_checks(spark):
    perf = spark.createDataFrame([(1, "delivered", False)] * 10, "route_id long, delivery_status string, is_on_time boolean")
    r = decisions.scenario_analysis(perf, 0.5, 0.2, 1000.0, 600.0, 12).first()
    assert r.prevented == pytest.approx(1.0) and r.benefit == pytest.approx(1000.0)
    assert r.net_effect == pytest.approx(400.0) and r.payback_months == pytest.approx(7.2)
    with pytest.raises(ValueError):
        decisions.scenario_analysis(perf, 1.5)
    with pytest.raises(ValueError):
        decisions.scenario_analysis(perf, cost=-1.0)


def test_gates_override_scores(spark):
    rows = [(5.0, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0, "act"), (5.0, 1.0, 5.0, 5.0, 5.0, 1.0, 1.0, "act"),
            (5.0, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0, "monitor"), (5.0, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0, "do_not_act"),
            (3.0, 3.5, 3.0, 3.0, 3.0, 3.0, 3.0, "act"), (1.0, 2.0, 1.0, 1.0, 1.0, 5.0, 5.0, "act")]
    frame = spark.createDataFrame(rows, "i double, e double, c double, u double, r double, f double, k double, t string")
    score = decisions.priority_score(*[F.col(c) for c in "iecurfk"])
    out = frame.select(score.alias("s"), decisions.priority_category(score, F.col("e"), F.col("t")).alias("cat"),
                       "t").collect()
    assert out[0].s == pytest.approx(100.0) and out[0].cat == "P1"
    assert out[1].cat == "HOLD"
    assert out[2].cat == "P3" and out[3].cat == "HOLD"
    assert out[4].s == pytest.approx(20 * (0.25 * 3 + 0.2 * 3.5 + 0.15 * 3 + 0.15 * 3 + 0.1 * 3 + 0.1 * 3 + 0.05 * 3))
    assert out[5].cat == "P3"
