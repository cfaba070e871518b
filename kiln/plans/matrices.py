"""Stored matrices: elementary row operations, echelon forms, the row space of a tall stack, scaling.

The matrices table holds one row per matrix row: ``matrix_id``, ``row_idx``
(from 1) and ``vals``.  Every job returns one row per input row, copies
included, except the row space job, which returns the basis of the stack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import matrix
from kiln.sources.tables import read_table

ROW_SPACE_WIDTH = 6


def matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrices").select("matrix_id", "row_idx", "vals")


def matrix_row_swap(spark: SparkSession, data_dir: str, i: int = 1, j: int = 2) -> DataFrame:
    """Exchange rows 1 and 2 of every matrix that has both."""
    return matrix.row_swap(matrices(spark, data_dir), i, j)


def matrix_row_scale(spark: SparkSession, data_dir: str, i: int = 1, factor: float = 5.0) -> DataFrame:
    """Multiply row 1 of every matrix by 5."""
    return matrix.row_scale(matrices(spark, data_dir), i, factor)


def matrix_row_replace(
    spark: SparkSession, data_dir: str, first: int = 1, second: int = 2, j: float = 2.0, k: float = 1.0
) -> DataFrame:
    """Replace row 1 by 2 * R1 + 1 * R2 in every matrix that has both rows."""
    return matrix.row_replace(matrices(spark, data_dir), first, second, j, k)


def matrix_rref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduced row echelon form of every valid matrix (NULL rows for invalid ones)."""
    return matrix.rref_all(matrices(spark, data_dir))


def tall_matrix_row_space(spark: SparkSession, data_dir: str, width: int = ROW_SPACE_WIDTH) -> DataFrame:
    """Basis of the row space of all complete width-6 rows stacked as one matrix."""
    return matrix.row_space(matrices(spark, data_dir), width)


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix scaled to [0, 1] by its own min and max."""
    return matrix.minmax_normalize(matrices(spark, data_dir))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names)
# that states the results of the jobs above; the tests compare them.

_PAIRS_SQL = """
SELECT matrix_id, any_value(vals) FILTER (WHERE row_idx = 1) AS r1, any_value(vals) FILTER (WHERE row_idx = 2) AS r2,
       bool_or(row_idx = 1) AS has1, bool_or(row_idx = 2) AS has2
FROM matrices WHERE row_idx IN (1, 2) GROUP BY matrix_id
"""

ROW_SWAP_SQL = f"""
SELECT m.matrix_id, m.row_idx,
       CASE WHEN p.has1 AND p.has2 AND m.row_idx = 1 THEN p.r2
            WHEN p.has1 AND p.has2 AND m.row_idx = 2 THEN p.r1 ELSE m.vals END AS vals
FROM matrices m LEFT JOIN ({_PAIRS_SQL}) p USING (matrix_id)
"""

ROW_SCALE_SQL = """
SELECT matrix_id, row_idx,
       CASE WHEN row_idx = 1 THEN list_transform(vals, lambda x: CAST(x AS DOUBLE) * 5.0) ELSE vals END AS vals
FROM matrices
"""

ROW_REPLACE_SQL = f"""
SELECT m.matrix_id, m.row_idx,
       CASE WHEN p.has1 AND p.has2 AND m.row_idx = 1 THEN
              CASE WHEN len(p.r1) = len(p.r2) THEN list_transform(list_zip(p.r1, p.r2), lambda t: 2.0 * t[1] + 1.0 * t[2])
                   ELSE NULL END
            ELSE m.vals END AS vals
FROM matrices m LEFT JOIN ({_PAIRS_SQL}) p USING (matrix_id)
"""

MINMAX_SQL = """
WITH b AS (SELECT matrix_id, min(list_min(vals)) AS lo, max(list_max(vals)) AS hi FROM matrices GROUP BY matrix_id)
SELECT m.matrix_id, m.row_idx,
       list_transform(m.vals, lambda v: CASE WHEN v IS NOT NULL THEN least(greatest((v - b.lo) / (b.hi - b.lo + 1e-6), 0.0), 1.0) END) AS vals
FROM matrices m JOIN b USING (matrix_id)
"""
