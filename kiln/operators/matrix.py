"""Elementary row operations and reduced row echelon form over a table of matrices.

A matrix is stored as rows ``(matrix_id, row_idx, vals)``, ``row_idx`` from 1.
Row operations need at most two rows of each matrix; those are gathered by
one aggregation (one row per matrix) and joined back, so a matrix whose rows
are copied many times never lands in a single task.  The echelon form of
many small matrices runs on matrix-clustered partitions; the row space of
one tall matrix is a tree reduction of per-partition echelon forms, which
keeps the row space at every step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from kiln.operators.ordering import join_small

ZERO_TOL = 1e-9


def rref(a: np.ndarray, tol: float = ZERO_TOL) -> np.ndarray:
    """Reduced row echelon form by Gauss-Jordan elimination with partial pivoting.

    Values within ``tol`` of zero count as zero, and are written as 0.
    """
    m = np.array(a, dtype=np.float64, copy=True)
    rows, cols = m.shape if m.ndim == 2 else (0, 0)
    r = 0
    for c in range(cols):
        if r == rows:
            break
        p = r + int(np.argmax(np.abs(m[r:, c])))
        if abs(m[p, c]) <= tol:
            m[r:, c] = 0.0
            continue
        if p != r:
            m[[r, p]] = m[[p, r]]
        m[r] = m[r] / m[r, c]
        others = np.arange(rows) != r
        m[others] -= np.outer(m[others, c], m[r])
        m[np.abs(m) <= tol] = 0.0
        r += 1
    m[np.abs(m) <= tol] = 0.0
    return m + 0.0


def nonzero_rows(m: np.ndarray) -> np.ndarray:
    """The rows of an echelon form that are not all zero."""
    if m.size == 0:
        return m
    return m[np.any(m != 0.0, axis=1)]


def _pair_rows(df: DataFrame, first: int, second: int) -> DataFrame:
    """One row per matrix with the vals of rows ``first`` and ``second`` (NULL when absent)."""
    pick = df.where(F.col("row_idx").isin(first, second))
    return pick.groupBy("matrix_id").agg(
        F.first(F.when(F.col("row_idx") == first, F.col("vals")), ignorenulls=True).alias("_r1"),
        F.first(F.when(F.col("row_idx") == second, F.col("vals")), ignorenulls=True).alias("_r2"),
        F.max((F.col("row_idx") == first).cast("int")).alias("_has1"),
        F.max((F.col("row_idx") == second).cast("int")).alias("_has2"),
    )


def row_swap(df: DataFrame, i: int = 1, j: int = 2) -> DataFrame:
    """Exchange rows ``i`` and ``j`` of every matrix that has both; others unchanged."""
    pairs = _pair_rows(df, i, j)
    out = join_small(df, pairs, ["matrix_id"], "left")
    both = (F.col("_has1") == 1) & (F.col("_has2") == 1)
    vals = (
        F.when(both & (F.col("row_idx") == i), F.col("_r2"))
        .when(both & (F.col("row_idx") == j), F.col("_r1"))
        .otherwise(F.col("vals"))
    )
    return out.select("matrix_id", "row_idx", vals.alias("vals"))


def row_scale(df: DataFrame, i: int = 1, factor: float = 5.0) -> DataFrame:
    """Multiply every entry of row ``i`` by ``factor`` in double precision."""
    scaled = F.transform(F.col("vals"), lambda x: x.cast("double") * F.lit(float(factor)))
    return df.select(
        "matrix_id", "row_idx", F.when(F.col("row_idx") == i, scaled).otherwise(F.col("vals")).alias("vals")
    )


def row_replace(df: DataFrame, first: int = 1, second: int = 2, j: float = 2.0, k: float = 1.0) -> DataFrame:
    """Row ``first`` becomes ``j * R_first + k * R_second`` where the matrix has both rows.

    Entries are NULL where either operand is NULL; rows of different length
    give NULL vals.  Replacing a row by itself gives ``(j + k) * R``.
    """
    pairs = _pair_rows(df, first, second)
    out = join_small(df, pairs, ["matrix_id"], "left")
    both = (F.col("_has1") == 1) & (F.col("_has2") == 1)
    same_len = F.size("_r1") == F.size("_r2")
    combo = F.zip_with(
        F.col("_r1"), F.col("_r2"), lambda a, b: F.lit(float(j)) * a + F.lit(float(k)) * b
    )
    new = F.when(same_len, combo).otherwise(F.lit(None).cast(ArrayType(DoubleType())))
    vals = F.when(both & (F.col("row_idx") == first), new).otherwise(F.col("vals"))
    return out.select("matrix_id", "row_idx", vals.alias("vals"))


def minmax_normalize(df: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Scale each matrix to [0, 1] by its own min and max: ``(v - lo) / (hi - lo + eps)``, clamped; NULL stays NULL."""
    bounds = df.groupBy("matrix_id").agg(
        F.min(F.array_min("vals")).alias("_lo"), F.max(F.array_max("vals")).alias("_hi")
    )
    out = join_small(df, bounds, ["matrix_id"], "left")

    def scale(v):
        unit = (v - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(eps))
        return F.when(v.isNotNull(), F.least(F.greatest(unit, F.lit(0.0)), F.lit(1.0)))

    return out.select("matrix_id", "row_idx", F.transform("vals", scale).alias("vals"))


RREF_SCHEMA = StructType(
    [
        StructField("matrix_id", LongType()),
        StructField("row_idx", IntegerType()),
        StructField("vals", ArrayType(DoubleType())),
    ]
)


def _rref_group(rows: pd.DataFrame) -> pd.DataFrame:
    idx = rows["row_idx"].to_numpy()
    vals = list(rows["vals"])
    r = len(vals)
    valid = sorted(idx.tolist()) == list(range(1, r + 1))
    valid = valid and all(v is not None for v in vals) and len({len(v) for v in vals}) == 1
    valid = valid and all(x is not None and not (isinstance(x, float) and math.isnan(x)) for v in vals for x in v)
    if not valid:
        out = [None] * r
    else:
        order = np.argsort(idx)
        m = np.array([[float(x) for x in vals[o]] for o in order], dtype=np.float64).reshape(r, -1)
        red = rref(m)
        out = [None] * r
        for pos, o in enumerate(order):
            out[o] = red[pos].tolist()
    return pd.DataFrame({"matrix_id": rows["matrix_id"].to_numpy(), "row_idx": idx, "vals": out})


def _rref_clustered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Echelon forms of matrices whose rows arrive together, sorted by matrix_id.

    A matrix cut by a batch boundary is held back and finished with the next batch.
    """
    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf["matrix_id"].iloc[-1]
        done, pending = pdf[pdf["matrix_id"] != last], pdf[pdf["matrix_id"] == last]
        if not done.empty:
            yield pd.concat([_rref_group(g) for _, g in done.groupby("matrix_id", sort=False)], ignore_index=True)
    if pending is not None and not pending.empty:
        yield _rref_group(pending)


def rref_all(df: DataFrame) -> DataFrame:
    """Reduced row echelon form of every matrix; every row of an invalid matrix gets NULL vals.

    A matrix is valid when its row_idx values are 1..r, its rows have equal
    length and no entry is NULL.  Copies of a row are reduced once and
    joined back to every copy.
    """
    distinct = df.dropDuplicates(["matrix_id", "row_idx"])
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    clustered = distinct.repartition(parts, "matrix_id").sortWithinPartitions("matrix_id", "row_idx")
    reduced = clustered.mapInPandas(_rref_clustered, RREF_SCHEMA)
    out = df.select("matrix_id", "row_idx").join(reduced, ["matrix_id", "row_idx"], "left")
    return out.select("matrix_id", "row_idx", "vals")


ROWSPACE_SCHEMA = StructType(
    [StructField("row_idx", IntegerType()), StructField("vals", ArrayType(DoubleType()))]
)


def _reduce_rows(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        basis = np.zeros((0, width))
        for pdf in batches:
            if pdf.empty:
                continue
            block = np.array(pdf["vals"].tolist(), dtype=np.float64).reshape(-1, width)
            basis = nonzero_rows(rref(np.vstack([basis, block])))
        yield pd.DataFrame(
            {"row_idx": np.arange(1, len(basis) + 1, dtype=np.int32), "vals": [row.tolist() for row in basis]}
        )

    return run


def row_space(df: DataFrame, width: int, fan_in: int = 32) -> DataFrame:
    """Nonzero rows of the echelon form of all ``vals`` rows of length ``width``, stacked as one matrix.

    Each partition reduces its rows to at most ``width`` basis rows, and only
    these are shuffled: about ``fan_in`` partial bases meet in a task until one
    basis remains.  Merging echelon forms keeps the row space, and the reduced
    echelon form of a row space is unique.
    """
    good = df.where((F.size("vals") == width) & F.forall("vals", lambda x: x.isNotNull()))
    cur = good.select(F.lit(0).alias("row_idx"), F.transform("vals", lambda x: x.cast("double")).alias("vals"))
    cur = cur.mapInPandas(_reduce_rows(width), ROWSPACE_SCHEMA)
    n = cur.rdd.getNumPartitions()
    while True:
        n = max(1, math.ceil(n / fan_in))
        cur = cur.repartition(n).mapInPandas(_reduce_rows(width), ROWSPACE_SCHEMA)
        if n == 1:
            return cur.select("row_idx", "vals")
