"""NULL cells and heavily repeated values in the matrix and histogram jobs."""

import numpy as np

from kiln.operators import matrix, prep, summaries
from kiln.plans import sensor


def test_minmax_keeps_null(spark):
    df = spark.createDataFrame([(1, 1, [0.0, None]), (1, 2, [4.0, 2.0])], "matrix_id long, row_idx int, vals array<double>")
    rows = {r.row_idx: r.vals for r in matrix.minmax_normalize(df, eps=0.0).collect()}
    assert rows == {1: [0.0, None], 2: [1.0, 0.5]}


def test_exact_median_of_a_repeated_value(spark):
    df = spark.createDataFrame([(v,) for v in [1.0] * 3 + [2.0] * 50 + [9.0] * 4], "v double")
    rows = summaries.histogram_summary(df, "v", 10, exact_median=True).collect()
    assert sum(r.n for r in rows) == 57 and {r.median for r in rows} == {2.0}


def test_exact_quantiles_of_skewed_groups(spark):
    rng = np.random.default_rng(4)
    groups = {"even": rng.normal(size=5000), "one value": np.repeat([3.0, 8.0, 9.0], [4000, 10, 1]), None: rng.integers(0, 9, 77).astype(float)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("even", None), ("even", float("nan")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    found = summaries.exact_quantiles(df, "v", ["g"], {"a": 0.0, "b": 0.25, "c": 0.9, "d": 1.0}).collect()
    assert {r.g for r in found} == set(groups)
    for r in found:
        assert np.allclose(r[1:], np.quantile(groups[r.g], [0.0, 0.25, 0.9, 1.0]), atol=1e-12)


def test_speed_histogram_with_exact_median(spark, small_dir):
    speeds = [r.message for r in spark.read.parquet(f"{small_dir}/wheel_speed.parquet").where("message IS NOT NULL").collect()]
    rows = sensor.speed_histogram_summary_exact(spark, small_dir).collect()
    assert sum(r.n for r in rows) == len(speeds)
    assert {r.median for r in rows} == {float(np.median(speeds))}


def test_missing_elements_become_zero(spark):
    df = spark.createDataFrame([([1.5, None, float("nan"), float("-inf")],)], "features array<double>")
    assert prep.fill_missing(df).first().features == [1.5, 0.0, 0.0, 0.0]


def test_row_space_shuffles_reduced_rows_only(spark):
    rows = [(i, [float(i % 7), float(i % 5), 1.0]) for i in range(400)]
    df = spark.createDataFrame(rows, "i int, vals array<double>").repartition(16)
    reduced = matrix.row_space(df.select("vals"), 3)
    plan = reduced._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInPandas") < plan.index("Repartition 1, true") < plan.rindex("MapInPandas")
    assert np.allclose([r.vals for r in reduced.orderBy("row_idx").collect()], np.eye(3))
