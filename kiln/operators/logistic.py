"""Unregularized binary logistic regression by Newton's method over Spark aggregates.

Each Newton step is one aggregation that returns the gradient and the
Hessian of the log-likelihood (``d + d(d+1)/2`` sums for ``d`` terms
including the intercept); the driver solves the small linear system.
Features are centred and scaled first for conditioning, and the coefficients
are mapped back to the original units.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.metrics import sigmoid, threshold_class


def linear_score(features: Sequence[str], coefficients: Sequence[float], intercept: float) -> Column:
    """``intercept + sum(b_i x_i)`` as one expression."""
    z = F.lit(float(intercept))
    for c, b in zip(features, coefficients):
        z = z + F.lit(float(b)) * F.col(c).cast("double")
    return z


def score(
    df: DataFrame,
    features: Sequence[str],
    coefficients: Sequence[float],
    intercept: float,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``z``, ``probability`` and ``prediction`` (1 when probability >= threshold)."""
    z = linear_score(features, coefficients, intercept)
    return (
        df.withColumn("z", z)
        .withColumn("probability", sigmoid(F.col("z")))
        .withColumn("prediction", threshold_class(F.col("probability"), threshold).cast("int"))
    )


def fit_newton(
    df: DataFrame, features: Sequence[str], label: str, max_iter: int = 100, tol: float = 1e-10
) -> tuple[float, list[float], int]:
    """Maximize ``sum(y z - ln(1 + e^z))``; return (intercept, coefficients, iterations)."""
    feats = list(features)
    d = len(feats) + 1
    st = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(feats)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(feats)],
    ).first()
    mu = np.array([st[f"m{i}"] for i in range(len(feats))], dtype=float)
    sd = np.array([st[f"s{i}"] or 1.0 for i in range(len(feats))], dtype=float)
    sd[sd == 0] = 1.0
    xs = [F.lit(1.0)] + [(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(feats, mu, sd)]
    y = F.col(label).cast("double")
    beta = np.zeros(d)
    it = 0
    for it in range(1, max_iter + 1):
        z = F.lit(0.0)
        for b, x in zip(beta, xs):
            z = z + F.lit(float(b)) * x
        p = sigmoid(z)
        w = p * (F.lit(1.0) - p)
        aggs = [F.sum((y - p) * x).alias(f"g{i}") for i, x in enumerate(xs)]
        aggs += [F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)]
        row = df.agg(*aggs).first()
        g = np.array([row[f"g{i}"] for i in range(d)], dtype=float)
        h = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                h[i, j] = h[j, i] = row[f"h{i}_{j}"]
        step = np.linalg.solve(h + 1e-12 * np.eye(d), g)
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            break
    else:
        raise ArithmeticError(f"no maximum found in {max_iter} steps; the features may tell the classes apart without error")
    coef = beta[1:] / sd
    intercept = beta[0] - float(np.sum(coef * mu))
    return float(intercept), [float(c) for c in coef], it
