"""Generalised linear models fitted on Spark with robust standard errors.

Fitting is iteratively reweighted least squares. The rows are packed into
blocks once (``wayline.operators.blocks``). Each iteration is one distributed
pass over the blocks: every partition reduces its own to the Gram matrix X'WX
and the vector X'Wz, and Spark sums those partial sums by position. Only p x p numbers ever
reach the driver, where the p x p system is solved. One more pass gives the
sandwich ("meat") sum with the leverage correction of HC3 (MacKinnon and
White, 1985) and the Pearson statistic.

Categorical controls are coded as indicators of every level but the smallest
in sort order; their level lists are collected once (they are bounded by the
column's cardinality, not by the row count). Customer fixed effects, whose
number grows with the data, are never coded as indicators: ``fixed_effects``
removes them by demeaning within groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.blocks import Block, packed

#: Normal quantile of all 95% intervals, rounded as the reports state it.
Z95 = 1.96
FAMILIES = ("gaussian", "binomial", "poisson", "negbin")


@dataclass
class Design:
    """What to fit: outcome, numeric regressors, categorical controls and an optional offset.

    ``offset`` names a positive exposure column; the model uses its logarithm.
    """

    outcome: str
    numeric: list[str]
    categorical: list[str] = field(default_factory=list)
    offset: str | None = None
    intercept: bool = True

    def columns(self) -> list[str]:
        cols = [self.outcome, *self.numeric, *self.categorical]
        return cols + ([self.offset] if self.offset else [])


@dataclass
class Fit:
    family: str
    terms: list[str]
    beta: np.ndarray
    std_error: np.ndarray
    n: int
    converged: bool
    iterations: int
    condition_number: float
    dispersion: float | None = None
    alpha: float | None = None
    log_likelihood: float | None = None
    warnings: list[str] = field(default_factory=list)
    covariance: np.ndarray | None = None

    def coefficient(self, term: str) -> tuple[float, float]:
        i = self.terms.index(term)
        return float(self.beta[i]), float(self.std_error[i])


def safe_exp(x: float) -> float:
    """exp that gives infinity instead of raising for very large arguments."""
    return math.exp(x) if x < 709 else float("inf")


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F > f) for an F(d1, d2) variable."""
    if f <= 0:
        return 1.0
    return incomplete_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# Design ------------------------------------------------------------------------------

#: Values of one categorical column that a model can have; each becomes a parameter.
MAX_LEVELS = 2_000


def levels(frame: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct text values per categorical column, found in one pass. Raises ``ValueError`` above ``MAX_LEVELS``."""
    if not columns:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])
    return _collected(frame.select(F.inline(pairs)), columns)


def levels_of(blocks: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The same from packed rows, whose blocks list their own values of the categorical ``columns``."""
    if not columns:
        return {}
    listed = blocks.select(F.posexplode("values").alias("i", "found")).select(F.get(F.array(*map(F.lit, columns)), "i").alias("name"), F.explode("found").alias("value"))
    return _collected(listed, columns)


def _collected(pairs: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {c: [] for c in columns}
    for name, value in pairs.distinct().limit(MAX_LEVELS * len(columns) + 1).collect():
        found[name].append(value)
    for name, values in found.items():
        if len(values) > MAX_LEVELS:
            raise ValueError(f"{name} has more than {MAX_LEVELS} values; group them before fitting a model")
    return {name: sorted(values) for name, values in found.items()}


def term_names(design: Design, lv: dict[str, list[str]]) -> list[str]:
    names = ["intercept"] if design.intercept else []
    names += list(design.numeric)
    for c in design.categorical:
        names += [f"{c}={v}" for v in lv[c][1:]]
    return names


def prepare(frame: DataFrame, design: Design) -> DataFrame:
    """The used columns, rows with NULL in any of them dropped, categories as text."""
    cols = []
    for c in design.columns():
        if c in design.categorical:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    rows = frame.select(*cols).dropna()
    if design.offset:
        rows = rows.where(F.col(design.offset) > 0)
    return rows


def pack(rows: DataFrame, design: Design, group: str | None = None) -> DataFrame:
    """Prepared rows as blocks; ``summed_blocks`` reads them."""
    numbers = [design.outcome, *design.numeric, *([design.offset] if design.offset else [])]
    return packed(rows, numbers, design.categorical, group)


@contextmanager
def packed_rows(frame: DataFrame, design: Design) -> Iterator[DataFrame]:
    """The complete rows of ``frame`` as blocks, kept while they are in use."""
    rows = pack(prepare(frame, design), design).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def block_reader(design: Design, lv: dict[str, list[str]]) -> Callable[[pd.DataFrame], Iterator[Block]]:
    """Reads the design matrix of each packed row, with the given levels."""
    positions = [{v: i for i, v in enumerate(lv[c])} for c in design.categorical]
    return lambda pdf: (Block(row, len(design.numeric), positions, design.intercept) for row in pdf.itertuples())


def summed_blocks(blocks: DataFrame, design: Design, lv: dict[str, list[str]], fn: Callable[[Block], np.ndarray], size: int) -> np.ndarray:
    """Sum over all blocks of ``fn``, a vector of ``size``."""
    read = block_reader(design, lv)
    return _summed(blocks, lambda pdf: sum(map(fn, read(pdf))), size)


def _mean_weight(family: str, eta: np.ndarray, alpha: float):
    if family == "gaussian":
        mu = eta
        return mu, np.ones_like(mu)
    if family == "binomial":
        mu = 1.0 / (1.0 + np.exp(-np.clip(eta, -35, 35)))
        return mu, np.maximum(mu * (1 - mu), 1e-12)
    mu = np.exp(np.clip(eta, -50, 50))
    if family == "poisson":
        return mu, mu
    return mu, mu / (1.0 + alpha * mu)


def _log_likelihood(family: str, y, mu, alpha: float) -> float:
    if family == "gaussian":
        return float(-0.5 * np.sum((y - mu) ** 2))
    if family == "binomial":
        m = np.clip(mu, 1e-15, 1 - 1e-15)
        return float(np.sum(y * np.log(m) + (1 - y) * np.log1p(-m)))
    if family == "poisson":
        return float(np.sum(y * np.log(np.maximum(mu, 1e-300)) - mu))
    r = 1.0 / alpha
    return float(np.sum(_lgamma_ratio(y, r) + r * np.log(r / (r + mu)) + y * np.log(np.maximum(mu, 1e-300) / (r + mu))))


def _lgamma_ratio(y: np.ndarray, r: float) -> np.ndarray:
    """log Gamma(y + r) - log Gamma(r) for non-negative integer counts y."""
    yi = y.astype(np.int64)
    top = int(yi.max()) if len(yi) else 0
    steps = np.concatenate([[0.0], np.cumsum(np.log(r + np.arange(top)))])
    return steps[yi]


def _digamma_ratio(y: np.ndarray, r: float, power: int) -> np.ndarray:
    """sum_{j<y} (r + j)^-power for integer counts y (derivatives of the above)."""
    yi = y.astype(np.int64)
    top = int(yi.max()) if len(yi) else 0
    steps = np.concatenate([[0.0], np.cumsum((r + np.arange(top)) ** (-float(power)))])
    return steps[yi]


def _summed(rows: DataFrame, fn, size: int) -> np.ndarray:
    """Run ``fn`` over each partition (returns a vector of ``size``) and sum on Spark."""
    def per_partition(batches):
        total = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                total += fn(pdf)
        yield pd.DataFrame({"v": [total.tolist()]})

    parts = rows.mapInPandas(per_partition, "v array<double>")
    summed = parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect()
    out = np.zeros(size)
    for r in summed:
        out[r["i"]] = r["x"]
    return out


def _unpack_gram(vec: np.ndarray, p: int):
    return vec[: p * p].reshape(p, p), vec[p * p: p * p + p], vec[p * p + p:]


def fit_glm(frame: DataFrame, design: Design, family: str = "gaussian", max_iter: int = 50,
            tol: float = 1e-8, hc: str = "HC3", alpha: float | None = None,
            lv: dict[str, list[str]] | None = None, blocks: DataFrame | None = None) -> Fit | None:
    """Maximum-likelihood fit with robust (HC3 or HC0) standard errors.

    Returns None when the design is singular, and for counts also when the
    likelihood has no finite maximum, as with a category that has no event.
    For ``negbin`` the dispersion alpha is estimated jointly unless given:
    from the Poisson coefficients on, each pass takes one step for them and
    one bounded Newton step in log(alpha), until both stand still.
    ``blocks`` are the frame's rows if ``packed_rows`` already holds them.
    """
    if family not in FAMILIES:
        raise ValueError(f"family must be one of {FAMILIES}")
    with nullcontext(blocks) if blocks is not None else packed_rows(frame, design) as rows:
        return _fit(rows, design, family, max_iter, tol, hc, alpha, lv)


def _fit(rows, design, family, max_iter, tol, hc, alpha, lv):
    lv = lv if lv is not None else levels_of(rows, design.categorical)
    terms = term_names(design, lv)
    p = len(terms)
    est_alpha = family == "negbin" and alpha is None
    a = 1.0 if alpha is None else alpha
    beta = np.zeros(p)
    if family == "negbin":
        start = _fit(rows, design, "poisson", max_iter, tol, hc, None, lv)
        if start is None:
            return None
        beta = start.beta
    warnings: list[str] = []

    def pass_gram(b, alpha_value):
        def fn(x):
            y, off = x.outcome, np.log(x.exposure) if design.offset else 0.0
            eta = x.times(b) + off
            if family == "gaussian":
                w, z = np.ones_like(y), y
                mu = eta
            else:
                mu, w = _mean_weight(family, eta, alpha_value)
                z = eta - off + (y - mu) * (1.0 / np.maximum(mu * (1 - mu), 1e-12) if family == "binomial" else 1.0 / np.maximum(mu, 1e-300))
            extra = [_log_likelihood(family, y, mu, alpha_value), float(len(y))]
            if family == "negbin":
                r = 1.0 / alpha_value
                d1 = _digamma_ratio(y, r, 1) + np.log(r / (r + mu)) + 1 - (r + y) / (r + mu)
                d2 = -_digamma_ratio(y, r, 2) + 1 / r - 2 / (r + mu) + (r + y) / (r + mu) ** 2
                extra += [float(np.sum(d1)), float(np.sum(d2))]
            else:
                extra += [0.0, 0.0]
            return np.concatenate([x.products(w).ravel(), x.totals(w * z), extra])
        return summed_blocks(rows, design, lv, fn, p * p + p + 4)

    converged, it, n, ll = False, 0, 0, None
    prev_ll = -np.inf
    for it in range(1, max_iter + 1):
        gram, rhs, extra = _unpack_gram(pass_gram(beta, a), p)
        ll, n = extra[0], int(extra[1])
        if it == 1 and (n == 0 or np.linalg.matrix_rank(gram) < p):
            return None
        try:
            new = np.linalg.solve(gram, rhs)
        except np.linalg.LinAlgError:
            new = np.linalg.lstsq(gram, rhs, rcond=None)[0]
        alpha_step = 0.0
        if est_alpha:
            r = 1.0 / a
            slope, bend = r * extra[2], r * r * extra[3] + r * extra[2]
            alpha_step = float(np.clip(-slope / bend, -1, 1)) if bend < 0 else float(np.sign(slope))
            a = math.exp(-(math.log(r) + alpha_step))
        step = np.max(np.abs(new - beta)) if p else 0.0
        beta = new
        if family == "gaussian" or (step < tol or abs(ll - prev_ll) < 1e-10 * (1 + abs(ll))) and abs(alpha_step) < 1e-6:
            converged = True
            break
        prev_ll = ll
    if family == "gaussian":
        converged = True
    elif family in ("poisson", "negbin") and (not converged or step > 1e-3):
        return None  # coefficients keep growing although the likelihood stands still

    gram, rhs, extra = _unpack_gram(pass_gram(beta, a), p)
    ll = extra[0]
    try:
        bread = np.linalg.inv(gram)
    except np.linalg.LinAlgError:
        bread = np.linalg.pinv(gram)
        warnings.append("weighted design is singular at the estimate")

    def pass_meat(b, alpha_value):
        def fn(x):
            y, off = x.outcome, np.log(x.exposure) if design.offset else 0.0
            eta = x.times(b) + off
            mu, w = _mean_weight(family, eta, alpha_value)
            resid = y - mu
            score = resid if family != "negbin" else resid / (1.0 + alpha_value * mu)
            h = w * x.forms(bread)
            scale = (1.0 - np.minimum(h, 1 - 1e-12)) ** 2 if hc == "HC3" else np.ones_like(h)
            var = {"gaussian": np.ones_like(mu), "binomial": np.maximum(mu * (1 - mu), 1e-12),
                   "poisson": np.maximum(mu, 1e-300), "negbin": np.maximum(mu + alpha_value * mu ** 2, 1e-300)}[family]
            pearson = float(np.sum(resid ** 2 / var))
            return np.concatenate([x.products(score ** 2 / scale).ravel(), x.products(np.ones(x.rows)).ravel(), [pearson]])
        return summed_blocks(rows, design, lv, fn, 2 * p * p + 1)

    meat_vec = pass_meat(beta, a)
    meat = meat_vec[: p * p].reshape(p, p)
    xtx = meat_vec[p * p: 2 * p * p].reshape(p, p)
    pearson = meat_vec[-1]
    cov = bread @ meat @ bread
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    eig = np.linalg.eigvalsh(xtx)
    cond = float(math.sqrt(eig.max() / eig.min())) if eig.min() > 0 else float("inf")
    dispersion = float(pearson / (n - p)) if n > p else None
    if not converged:
        warnings.append("did not converge")
    if family == "binomial" and np.max(np.abs(beta)) > 15:
        warnings.append("possible separation")
    return Fit(family, terms, beta, se, n, converged, it, cond, dispersion,
               float(a) if family == "negbin" else None, float(ll), warnings, cov)


def coefficient_table(spark, fit: Fit | None, exponentiate: bool = False) -> DataFrame:
    """Tidy rows: term, estimate, std_error, ci_low, ci_high, p_value, n."""
    schema = ("term string, estimate double, std_error double, ci_low double, ci_high double, "
              "p_value double, n bigint")
    if fit is None:
        return spark.createDataFrame([], schema)
    rows = []
    for t, b, s in zip(fit.terms, fit.beta, fit.std_error):
        lo, hi = b - Z95 * s, b + Z95 * s
        pv = normal_two_sided(b / s) if s > 0 else None
        if exponentiate:
            b, lo, hi = safe_exp(b), safe_exp(lo), safe_exp(hi)
        rows.append((t, float(b), float(s), float(lo), float(hi), pv, fit.n))
    return spark.createDataFrame(rows, schema)
