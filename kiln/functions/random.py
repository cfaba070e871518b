"""Reproducible random columns keyed by a seed and row key.

Values come from a 64-bit hash of ``(seed, key...)`` computed on the JVM, so
they do not depend on partitioning, task retries or row order, and another
seed gives other values.  They are **not** cryptographically secure.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 2**53


def keyed_uniform(seed: int, *key: Column | str) -> Column:
    """U in [0, 1) from the low 53 bits of ``xxhash64(seed, key...)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA - 1)).cast("double") / F.lit(float(_MANTISSA))


def keyed_normal(seed: int, *key: Column | str) -> Column:
    """Standard normal variate by Box-Muller from two keyed uniforms of ``(seed, key...)``."""
    u1 = keyed_uniform(seed, *key)
    u2 = keyed_uniform(seed + 0x5BD1E995, *key)
    return F.sqrt(F.lit(-2.0) * F.log1p(-u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform(u: Column, a: float = 0.0, b: float = 1.0) -> Column:
    """``a + (b - a) u``: uniform on [a, b) for u uniform on [0, 1)."""
    if not b > a:
        raise ValueError("uniform needs b > a")
    return F.lit(float(a)) + F.lit(float(b - a)) * u


def exponential(u: Column, lam: float) -> Column:
    """Inverse-CDF exponential variate ``-ln(1 - u) / lambda``; finite because u < 1."""
    if not lam > 0:
        raise ValueError("exponential rate lambda must be > 0")
    return -F.log1p(-u) / F.lit(float(lam))


def poisson_cdf_table(lam: float) -> tuple[int, list[float]]:
    """CDF of Poisson(lam) from the first index whose CDF reaches 2**-53.

    Terms are formed in log space, so large means do not overflow.  Returns
    ``(offset, cdf)`` where ``cdf[j]`` is the CDF at ``offset + j``; the table
    ends where the CDF reaches 1 within double precision.
    """
    if not lam > 0:
        raise ValueError("poisson mean lambda must be > 0")
    log_lam = math.log(lam)
    stop = int(lam + 12.0 * math.sqrt(lam) + 40)
    i = np.arange(stop + 1, dtype=np.float64)
    log_pmf = -lam + i * log_lam - np.array([math.lgamma(x + 1.0) for x in i])
    cdf = np.cumsum(np.exp(log_pmf))
    cdf = np.minimum(cdf, 1.0)
    lo = int(np.searchsorted(cdf, 2.0**-53, side="left"))
    hi = min(int(np.searchsorted(cdf, 1.0 - 2.0**-54, side="left")), len(cdf) - 1)
    cdf[hi] = 1.0
    return lo, cdf[lo : hi + 1].tolist()


def poisson(u: Column, lam: float) -> Column:
    """Smallest ``i >= 0`` with ``CDF(i) >= u`` for Poisson(lam).

    Small tables are searched on the JVM with ``filter`` over a literal array;
    long tables (large means) use a vectorized binary search in Arrow batches.
    """
    offset, cdf = poisson_cdf_table(lam)
    if len(cdf) <= 256:
        table = F.array(*[F.lit(c) for c in cdf])
        below = F.size(F.filter(table, lambda c: c < u))
        k = F.lit(offset) + below
        return F.when(u <= 0, F.lit(0)).otherwise(k).cast("int")
    arr = np.asarray(cdf)

    @F.pandas_udf("int")
    def _search(us: pd.Series) -> pd.Series:
        k = offset + np.searchsorted(arr, us.to_numpy(), side="left")
        return pd.Series(np.where(us.to_numpy() <= 0, 0, k).astype(np.int32))

    return _search(u)


def synthetic_labelled_table(spark, n: int, d: int, seed: int = 0, threshold: float = 2.0):
    """``n`` rows of ``d`` standard normal features (keyed by row id and seed); label 1 when their sum exceeds ``threshold``.

    Columns: id, features ARRAY<DOUBLE>, label INT.  Values are computed on
    the executors, so the table can be as large as the cluster allows.
    """
    ids = spark.range(n)
    feats = F.array(*[keyed_normal(seed, "id", F.lit(j)) for j in range(d)])
    out = ids.select("id", feats.alias("features"))
    total = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x)
    return out.withColumn("label", (total > F.lit(float(threshold))).cast("int"))
