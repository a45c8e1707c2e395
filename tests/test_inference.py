"""Closed-form tests with known answers, and distributed fits against dense NumPy."""

import math
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wayline.operators import inference
from wayline.operators.models import Design, f_upper_tail, fit_glm
from wayline.plans.hypotheses import Studies


def test_risk_difference_known_answer(spark):
    pairs = list(zip([0, 0, 1, 1, 0, 1, 1, 1], [0, 0, 0, 0, 1, 1, 1, 1])) * 20
    frame = spark.createDataFrame(pairs + [(None, 1), (1, None)], "y int, x int")
    row = inference.risk_difference(frame, "y", "x").first()
    assert (row.n1, row.n0) == (80, 80)
    assert row.risk_difference == pytest.approx(0.25)
    se = math.sqrt(0.75 * 0.25 / 80 + 0.5 * 0.5 / 80)
    assert row.ci_low == pytest.approx(0.25 - 1.96 * se)


def test_risk_difference_empty_arm_is_null(spark):
    frame = spark.createDataFrame([(1, 1), (0, 1)], "y int, x int")
    row = inference.risk_difference(frame, "y", "x").first()
    assert row.n0 == 0 and row.p0 is None and row.risk_difference is None


def test_rate_ratio_known_answer(spark):
    rows = [(0, e, 100.0 * k) for e, k in zip([1, 2, 2, 4], [1, 2, 2, 4])]
    rows += [(1, e, 100.0 * k) for e, k in zip([2, 5, 3, 8], [1, 2, 2, 4])]
    row = inference.rate_ratio(spark.createDataFrame(rows, "f int, c long, km double"), "f", "c", "km").first()
    assert row.rate_ratio == pytest.approx(2.0)


@pytest.mark.parametrize("table,expected", [
    ((3, 1, 1, 3), 0.4857142857142857), ((8, 2, 1, 5), 0.03496503496503495),
    ((0, 10, 10, 0), 1.0825088224469e-05), ((5, 5, 5, 5), 1.0)])
def test_fisher_exact_known_p_values(table, expected):
    assert inference.fisher_p_value(*table) == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_fisher_exact_segments_are_zero_filled(spark):
    frame = spark.createDataFrame([(1, 1, "a"), (0, 0, "a"), (1, 0, "b")], "y int, x int, s string")
    rows = {r.group_key: r for r in inference.fisher_exact(frame, "y", "x", "s").collect()}
    assert (rows["b"].a, rows["b"].b, rows["b"].c, rows["b"].d) == (0, 0, 1, 0)
    assert rows["b"].odds_ratio is None


def test_benjamini_hochberg_vector(spark):
    frame = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.005), ("e", None)],
                                  "test string, p_value double")
    got = {r.test: r.p_adjusted for r in inference.benjamini_hochberg(frame).collect()}
    assert got["d"] == pytest.approx(0.02) and got["a"] == pytest.approx(0.02)
    assert got["c"] == pytest.approx(0.04) and got["b"] == pytest.approx(0.04)
    assert got["e"] is None


def test_adjusted_p_values_of_families_with_ties_equal_a_plain_loop(spark):
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(0, 3)), None if i % 11 == 0 else float(rng.integers(1, 40)) / 200) for i in range(400)]
    frame = spark.createDataFrame(rows, "i int, f int, p double").repartition(9)
    for family in (None, ["f"]):
        found = {r.i: r.q for r in inference.benjamini_hochberg(frame, "p", family, "q").collect()}
        for i, f, p in rows:
            own = sorted(x for _, g, x in rows if x is not None and (family is None or g == f))
            expected = None if p is None else min(min(1.0, x * len(own) / (k + 1)) for k, x in enumerate(own) if x >= p)
            assert found[i] == (expected if expected is None else pytest.approx(expected))


@pytest.mark.parametrize("n1, n0", [(30, 30), (30, 40_000)])
def test_bootstrap_stays_near_the_normal_interval_at_any_size(spark, n1, n0):
    rng = np.random.default_rng(n0)
    y = np.concatenate((rng.normal(3, 2, n1), rng.normal(0, 9, n0)))
    frame = spark.createDataFrame([(i, float(v), int(i < n1)) for i, v in enumerate(y)], "k long, y double, x int")
    found = inference.bootstrap_mean_difference(frame, "y", "x", "k").first()
    se = math.sqrt(y[:n1].var(ddof=1) / n1 + y[n1:].var(ddof=1) / n0)
    assert found.n1 == n1 and found.mean_difference == pytest.approx(y[:n1].mean() - y[n1:].mean())
    for end, side in ((found.ci_low, -1), (found.ci_high, 1)):
        assert abs(end - found.mean_difference - side * 1.96 * se) <= 0.25 * se
    alone = inference.bootstrap_mean_difference(frame.where("x = 1"), "y", "x", "k").first()
    assert (alone.n0, alone.mean_difference, alone.ci_low) == (0, None, None)


def test_bootstrap_is_seeded_and_near_the_normal_interval(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(rng.normal(10 if i % 3 == 0 else 0, 5)), int(i % 3 == 0)) for i in range(900)]
    frame = spark.createDataFrame(rows, "k long, y double, x int")
    a = inference.bootstrap_mean_difference(frame, "y", "x", "k", iterations=300).first()
    b = inference.bootstrap_mean_difference(frame.repartition(7), "y", "x", "k", iterations=300).first()
    assert a == b
    y = np.array([r[1] for r in rows]); x = np.array([r[2] for r in rows])
    se = math.sqrt(y[x == 1].var(ddof=1) / (x == 1).sum() + y[x == 0].var(ddof=1) / (x == 0).sum())
    assert abs(a.ci_low - (a.mean_difference - 1.96 * se)) <= 0.25 * se
    assert abs(a.ci_high - (a.mean_difference + 1.96 * se)) <= 0.25 * se


def _dense(X, y, family, offset=0.0):
    b = np.zeros(X.shape[1])
    for _ in range(100):
        eta = X @ b + offset
        if family == "gaussian":
            mu, w, z = eta, np.ones(len(y)), y
        else:
            mu = 1 / (1 + np.exp(-eta)) if family == "binomial" else np.exp(eta)
            w = mu * (1 - mu) if family == "binomial" else mu
            z = eta - offset + (y - mu) / w
        b = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (w * z))
    eta = X @ b + offset
    mu = eta if family == "gaussian" else (1 / (1 + np.exp(-eta)) if family == "binomial" else np.exp(eta))
    w = np.ones(len(y)) if family == "gaussian" else (mu * (1 - mu) if family == "binomial" else mu)
    bread = np.linalg.inv(X.T @ (X * w[:, None]))
    h = w * np.einsum("ij,jk,ik->i", X, bread, X)
    s = X * ((y - mu) / (1 - h))[:, None]
    return b, np.sqrt(np.diag(bread @ (s.T @ s) @ bread))


@pytest.mark.parametrize("family,outcome,offset", [("gaussian", "yg", None), ("binomial", "yb", None),
                                                   ("poisson", "yc", "e")])
def test_fit_matches_dense_numpy_with_hc3(spark, family, outcome, offset):
    rng = np.random.default_rng(1)
    n = 1500
    df = pd.DataFrame({"x": rng.normal(size=n), "g": rng.choice(["a", "b", "c"], n), "e": rng.uniform(0.5, 3, n)})
    eta = 0.3 + 0.8 * df.x + (df.g == "b") * 0.5 - (df.g == "c") * 0.4
    df["yb"] = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(float)
    df["yc"] = rng.poisson(np.exp(eta - 1 + np.log(df.e))).astype(float)
    df["yg"] = 2 + 1.5 * df.x + (df.g == "b") * 1.0 + rng.normal(size=n) * (1 + abs(df.x))
    fit = fit_glm(spark.createDataFrame(df).repartition(4), Design(outcome, ["x"], ["g"], offset=offset), family)
    X = np.column_stack([np.ones(n), df.x, df.g == "b", df.g == "c"]).astype(float)
    b, se = _dense(X, df[outcome].to_numpy(float), family, np.log(df.e.to_numpy()) if offset else 0.0)
    assert fit.terms == ["intercept", "x", "g=b", "g=c"]
    assert np.allclose(fit.beta, b, atol=1e-8) and np.allclose(fit.std_error, se, atol=1e-8)


@pytest.mark.parametrize("alpha", [0.05, 0.5, 3.0])
def test_negative_binomial_recovers_its_dispersion(spark, alpha):
    rng = np.random.default_rng(5)
    n = 20_000
    df = pd.DataFrame({"x": rng.normal(size=n), "e": rng.uniform(500, 3000, n)})
    mu = np.exp(-6.5 + 0.4 * df.x) * df.e
    df["y"] = rng.poisson(rng.gamma(1 / alpha, alpha * mu)).astype(float)
    fit = fit_glm(spark.createDataFrame(df), Design("y", ["x"], offset="e"), "negbin")
    assert fit.converged
    assert fit.alpha == pytest.approx(alpha, rel=0.15)
    assert fit.beta == pytest.approx([-6.5, 0.4], abs=0.08)


def test_count_model_without_a_finite_maximum_gives_no_fit(spark):
    rows = [(float(i % 4) if i % 2 else 0.0, "some" if i % 2 else "none") for i in range(400)]
    assert fit_glm(spark.createDataFrame(rows, "y double, g string"), Design("y", [], ["g"]), "poisson") is None


def test_singular_design_gives_no_fit(spark):
    frame = spark.createDataFrame([(float(i), float(i), 2.0 * i) for i in range(20)], "y double, a double, b double")
    assert fit_glm(frame, Design("y", ["a", "b"]), "gaussian") is None


def test_f_tail_matches_known_values():
    assert f_upper_tail(3.0, 2, 10) == pytest.approx(0.0954, abs=1e-4)
    assert f_upper_tail(1.0, 5, 50) == pytest.approx(0.4267, abs=1e-3)


def test_separated_outcomes_are_inconclusive(spark):
    from wayline.plans.hypotheses import odds_ratios
    mixed = spark.range(400).selectExpr("cast(id % 2 as double) x", "cast(id % 3 = 0 or id % 10 = 1 as double) y")
    apart = mixed.selectExpr("x", "x as y")
    for frame, conclusion in ((mixed, "estimated"), (apart, "inconclusive")):
        rows = odds_ratios(spark, frame, Design("y", ["x"], [])).collect()
        assert rows and {r.conclusion for r in rows} == {conclusion}


def test_fixed_effects_agree_with_indicator_regression(spark):
    from wayline.plans.studies import fixed_effects
    rng = np.random.default_rng(5)
    group, x = np.repeat(np.arange(1, 5), 100), rng.normal(size=400)
    y = 3 * x + np.array([0.0, 5.0, 2.0, 9.0])[group - 1] + rng.normal(size=400)
    kind = np.where(rng.random(400) < 0.5, "a", "b")
    frame = spark.createDataFrame([(int(g), float(a), float(b), str(k)) for g, a, b, k in zip(group, x, y, kind)],
                                  "g bigint, x double, y double, kind string")
    design = np.column_stack([np.ones(400), *(group == g for g in (2, 3, 4)), x, kind == "b"]).astype(float)
    dense = np.linalg.lstsq(design, y, rcond=None)[0]
    rows = fixed_effects(spark, frame, "y", "g", ["x"], ["kind"], min_group_size=90).table().collect()
    assert {r.group_id: r.effect for r in rows} == pytest.approx({2: dense[1], 3: dense[2], 4: dense[3]}, rel=1e-6)
    assert rows[0].group_id == 4 and rows[0].joint_p_value < 1e-6
    assert rows[0].adjusted_range == pytest.approx(dense[3], rel=1e-6)


def test_fixed_effect_errors_equal_dense_sums(spark):
    from wayline.plans.studies import fixed_effects
    rng = np.random.default_rng(6)
    sizes = np.array([95, 300, 120, 90, 89])
    group, x = np.repeat(np.arange(1, 6), sizes), rng.normal(size=sizes.sum())
    y = 2 * x + group * 3.0 + rng.normal(size=len(x)) * group
    frame = spark.createDataFrame([(int(g), float(a), float(b)) for g, a, b in zip(group, x, y)], "g bigint, x double, y double").repartition(6)
    found = fixed_effects(spark, frame, "y", "g", ["x"], [], min_group_size=90)
    keep = group < 5
    group, x, y = group[keep], x[keep], y[keep]
    n, mx, my = (np.array([f(v[group == g]) for g in range(1, 5)]) for f, v in ((len, x), (np.mean, x), (np.mean, y)))
    dx, dy = x - mx[group - 1], y - my[group - 1]
    beta = dx @ dy / (dx @ dx)
    error = dy - dx * beta
    var = ((dx * error / (1 - dx**2 / (dx @ dx))) ** 2).sum() / (dx @ dx) ** 2
    own = np.array([(error[group == g] ** 2).sum() for g in range(1, 5)]) / n**2
    assert found.fit.beta == pytest.approx([beta]) and found.fit.std_error == pytest.approx([math.sqrt(var)])
    rows = {r.group_id: r for r in found.table().collect()}
    assert rows.keys() == {2, 3, 4} and found.groups == 4 and found.baseline == 1
    assert found.crude_range == pytest.approx(my.max() - my.min())
    for g, r in rows.items():
        assert r.rows == n[g - 1] and r.effect == pytest.approx(my[g - 1] - my[0] - beta * (mx[g - 1] - mx[0]))
        assert r.std_error == pytest.approx(math.sqrt(own[g - 1] + own[0] + var * (mx[g - 1] - mx[0]) ** 2))
    assert fixed_effects(spark, frame.limit(0), "y", "g", ["x"], []).fit is None


def test_models_refuse_columns_with_too_many_values(spark, monkeypatch):
    from wayline.operators import models
    monkeypatch.setattr(models, "MAX_LEVELS", 5)
    frame = spark.range(20).select(F.col("id").alias("a"), (F.col("id") % 5).alias("b"))
    assert models.levels(frame, ["b"]) == {"b": ["0", "1", "2", "3", "4"]}
    with pytest.raises(ValueError):
        models.levels(frame, ["a", "b"])


def test_studies_run_at_the_same_time_and_keep_their_order(spark, monkeypatch):
    names = ["loading_delay", "express", "breakdown", "maintenance", "customer_margin", "overload"]
    started = threading.Barrier(len(names), timeout=60)

    def study(name):
        def run(self):
            started.wait()  # breaks unless all six have started
            return [(name, *[None] * 10)]
        return run

    for name in names:
        monkeypatch.setattr(Studies, name, study(name))
    monkeypatch.setattr(Studies, "gates", lambda self: {})
    monkeypatch.setattr(Studies, "packed", None)
    assert [row.study for row in Studies(spark, None, None).all_results().collect()] == names
