"""Least-squares and robust (Cauchy) regression over Spark aggregates.

The driver holds only coefficients and sufficient statistics: sums of
squares and cross-products for least squares, and per-iteration weighted
cross-products for the robust fit.  Every pass over the rows is one
aggregation with map-side partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.tdist import t_quantile


@dataclass(frozen=True)
class LineFit:
    """Simple linear regression ``y = slope x + intercept`` with its sufficient statistics."""

    slope: float
    intercept: float
    n: int
    mean_x: float
    sxx: float
    rss: float

    @property
    def s(self) -> float:
        """Residual standard error ``sqrt(rss / (n - 2))``."""
        return math.sqrt(self.rss / (self.n - 2)) if self.n > 2 else float("nan")

    def t(self, level: float = 0.95) -> float:
        return t_quantile(0.5 + level / 2.0, self.n - 2) if self.n > 2 else float("nan")


def fit_line(df: DataFrame, x: str, y: str) -> LineFit:
    """Least-squares line of ``y`` on ``x`` over rows where both are present."""
    r = df.agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_avgx(F.col(y), F.col(x)).alias("mx"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
    ).first()
    n = int(r["n"] or 0)
    if n == 0:
        return LineFit(float("nan"), float("nan"), 0, float("nan"), 0.0, 0.0)
    slope, icpt = r["slope"], r["intercept"]
    sxx, sxy, syy = float(r["sxx"]), float(r["sxy"]), float(r["syy"])
    rss = max(syy - (sxy * sxy / sxx if sxx else 0.0), 0.0)
    return LineFit(
        float("nan") if slope is None else float(slope),
        float("nan") if icpt is None else float(icpt),
        n,
        float(r["mx"]),
        sxx,
        rss,
    )


def line_prediction(fit: LineFit, x: Column) -> Column:
    return F.lit(fit.intercept) + F.lit(fit.slope) * x


def coefficient_intervals(fit: LineFit, level: float = 0.95) -> list[tuple[str, float, float, float, float]]:
    """(term, estimate, se, lower, upper) for slope and intercept, Student-t at ``level``."""
    s, t = fit.s, fit.t(level)
    se_slope = s / math.sqrt(fit.sxx) if fit.sxx > 0 else float("nan")
    se_icpt = s * math.sqrt(1.0 / fit.n + fit.mean_x**2 / fit.sxx) if fit.sxx > 0 else float("nan")
    return [
        ("slope", fit.slope, se_slope, fit.slope - t * se_slope, fit.slope + t * se_slope),
        ("intercept", fit.intercept, se_icpt, fit.intercept - t * se_icpt, fit.intercept + t * se_icpt),
    ]


def confidence_band(fit: LineFit, lo: float, hi: float, points: int = 100, level: float = 0.95):
    """(i, x, fit, lower, upper) of the mean-response band at evenly spaced x."""
    s, t = fit.s, fit.t(level)
    out = []
    for i in range(points):
        x = lo + i * (hi - lo) / (points - 1) if points > 1 else lo
        yhat = fit.intercept + fit.slope * x
        half = t * s * math.sqrt(1.0 / fit.n + (x - fit.mean_x) ** 2 / fit.sxx)
        out.append((i, x, yhat, yhat - half, yhat + half))
    return out


def cauchy_rho(r: Column, c: float) -> Column:
    """Cauchy loss of a residual: ``c^2 / 2 * ln(1 + (r / c)^2)``."""
    return F.lit(c * c / 2.0) * F.log1p(F.pow(r / F.lit(c), F.lit(2.0)))


def cauchy_loglik_term(r: Column, c: float) -> Column:
    """Cauchy log-density of a residual: ``-ln(pi c) - ln(1 + (r / c)^2)``."""
    return F.lit(-math.log(math.pi * c)) - F.log1p(F.pow(r / F.lit(c), F.lit(2.0)))


def _moments(df: DataFrame, xs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(xs)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(xs)]
    ).first()
    mu = np.array([row[f"m{i}"] for i in range(len(xs))], dtype=float)
    sd = np.array([row[f"s{i}"] or 1.0 for i in range(len(xs))], dtype=float)
    sd[sd == 0] = 1.0
    return mu, sd


def _cross_products(df: DataFrame, zs: list[Column], y: Column, w: Column | None, extra: dict[str, Column]):
    d = len(zs)
    ww = w if w is not None else F.lit(1.0)
    aggs = [F.sum(ww * zs[i] * zs[j]).alias(f"a{i}_{j}") for i in range(d) for j in range(i, d)]
    aggs += [F.sum(ww * zs[i] * y).alias(f"b{i}") for i in range(d)]
    aggs += [v.alias(k) for k, v in extra.items()]
    row = df.agg(*aggs).first()
    a = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            a[i, j] = a[j, i] = row[f"a{i}_{j}"]
    b = np.array([row[f"b{i}"] for i in range(d)], dtype=float)
    return a, b, row


@dataclass(frozen=True)
class CauchyFit:
    terms: list[str]
    coefficients: list[float]
    loss: float
    iterations: int
    n: int


def fit_cauchy(
    df: DataFrame, xs: Sequence[str], y: str, c: float = 1.0, max_iter: int = 500, tol: float = 1e-10
) -> CauchyFit:
    """Minimize the mean Cauchy loss of ``y - b0 - sum(b_i x_i)``, starting from least squares.

    Steps are iteratively reweighted least squares (weights ``1 / (1 + (r/c)^2)``,
    a descent method for this loss); near the optimum, where the Hessian is
    positive definite, Newton steps finish the job.  ``df`` should be cached.
    """
    xs = list(xs)
    mu, sd = _moments(df, xs)
    zs = [F.lit(1.0)] + [(F.col(x) - F.lit(m)) / F.lit(s) for x, m, s in zip(xs, mu, sd)]
    yc = F.col(y).cast("double")
    a, b, row = _cross_products(df, zs, yc, None, {"n": F.count(F.lit(1))})
    n = int(row["n"])
    beta = np.linalg.solve(a, b)
    d = len(zs)
    prev_loss, prev_irls, it = math.inf, None, 0

    def scale(v: np.ndarray) -> float:
        return tol * max(1.0, float(np.max(np.abs(v))))

    for it in range(1, max_iter + 1):
        pred = F.lit(0.0)
        for bi, z in zip(beta, zs):
            pred = pred + F.lit(float(bi)) * z
        r = yc - pred
        q = F.pow(r / F.lit(c), F.lit(2.0))
        w = F.lit(1.0) / (F.lit(1.0) + q)
        curv = (F.lit(1.0) - q) / F.pow(F.lit(1.0) + q, F.lit(2.0))
        extra = {"loss": F.avg(cauchy_rho(r, c))}
        extra.update({f"g{i}": F.sum(r * w * zs[i]) for i in range(d)})
        extra.update({f"h{i}_{j}": F.sum(curv * zs[i] * zs[j]) for i in range(d) for j in range(i, d)})
        a, b, row = _cross_products(df, zs, yc, w, extra)
        loss = float(row["loss"])
        if prev_irls is not None and loss > prev_loss:
            # The Newton step went uphill: fall back to the reweighted step,
            # which never increases the loss.
            step = float(np.max(np.abs(prev_irls - beta)))
            beta, prev_irls = prev_irls, None
            if step < scale(beta):
                break
            continue
        g = np.array([row[f"g{i}"] for i in range(d)], dtype=float)
        h = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                h[i, j] = h[j, i] = row[f"h{i}_{j}"]
        prev_loss, prev_irls = loss, np.linalg.solve(a, b)
        try:
            np.linalg.cholesky(h)
            new = beta + np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            new = prev_irls
        step = float(np.max(np.abs(new - beta)))
        beta = new
        if step < scale(beta):
            break
    else:
        raise ArithmeticError(f"no minimum found in {max_iter} steps")
    coef = beta[1:] / sd
    b0 = beta[0] - float(np.sum(coef * mu))
    final = F.lit(float(b0))
    for cf, x in zip(coef, xs):
        final = final + F.lit(float(cf)) * F.col(x)
    loss = float(df.agg(F.avg(cauchy_rho(yc - final, c))).first()[0])
    return CauchyFit(["intercept"] + xs, [float(b0)] + [float(v) for v in coef], loss, it, n)


def prediction(fit: CauchyFit) -> Column:
    """The model's value as one expression over its predictors."""
    terms = [F.lit(b) * F.col(x) for x, b in zip(fit.terms[1:], fit.coefficients[1:])]
    return sum(terms, F.lit(fit.coefficients[0]))


def goodness_of_fit(df: DataFrame, fit: CauchyFit, y: str, by: str, c: float = 1.0) -> DataFrame:
    """Per value of ``by``: n, mean Cauchy loss, rss, rmse, r2 and adj_r2; ratios are NULL where undefined."""
    r = prediction(fit) - F.col(y)
    sums = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(cauchy_rho(r, c)).alias("cauchy_loss"), F.sum(r * r).alias("rss"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("tss"),
    )
    unexplained = F.try_divide(F.col("rss"), F.col("tss"))
    adjusted = F.try_divide(unexplained * (F.col("n") - 1), F.col("n") - len(fit.terms))
    return sums.select(
        by, "n", "cauchy_loss", "rss", F.sqrt(F.col("rss") / F.col("n")).alias("rmse"),
        (1 - unexplained).alias("r2"), (1 - adjusted).alias("adj_r2"),
    )


def cauchy_standard_errors(df: DataFrame, fit: CauchyFit, y: str, c: float = 1.0) -> tuple[list[float], float]:
    """Standard errors from the inverse observed information, and the log-likelihood."""
    xs = fit.terms[1:]
    r = F.col(y) - prediction(fit)
    zs = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    cc = F.lit(c * c)
    curv = F.lit(2.0) * (cc - r * r) / F.pow(cc + r * r, F.lit(2.0))
    d = len(zs)
    aggs = [F.sum(curv * zs[i] * zs[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)]
    aggs.append(F.sum(cauchy_loglik_term(r, c)).alias("ll"))
    row = df.agg(*aggs).first()
    info = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            info[i, j] = info[j, i] = row[f"h{i}_{j}"]
    cov = np.linalg.inv(info)
    se = [float(math.sqrt(v)) if v >= 0 else float("nan") for v in np.diag(cov)]
    return se, float(row["ll"])
