"""Hand-worked expected values for the series, regression, loss, metric, matrix and image operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.functions import imaging
from kiln.functions.tdist import t_quantile
from kiln.operators import matrix, metrics
from kiln.operators import regression as reg
from kiln.plans import sensor


def approx(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_aligned_windows_golden(spark):
    speed = spark.createDataFrame(
        [("r1_CAN_Messages_decoded_wheel_speed_fl.csv", float(t), v, 0) for t, v in enumerate([36.0, 72.0, 108.0, 144.0, 180.0])],
        "file_name string, time double, message double, bus int",
    )
    status = spark.createDataFrame(
        [("r1_CAN_Messages_acc_status.csv", 1.0, 6, 0), ("r1_CAN_Messages_acc_status.csv", 2.5, 2, 0),
         ("r1_CAN_Messages_acc_status.csv", 4.0, 6, 0)],
        "file_name string, time double, message int, bus int",
    )
    aligned, _ = sensor.aligned_from(speed, status)
    got = sorted((r["time"], round(r["speed"], 9), r["status"]) for r in aligned.collect())
    assert got == [(1.0, 20.0, 1), (2.0, 30.0, 1), (3.0, 40.0, 0), (4.0, 50.0, 1)]
    win = sensor.windows_from(speed, status, k=2)
    got = sorted((tuple(round(v, 9) for v in r["features"]), r["label"]) for r in win.collect())
    assert got == [((40.0, 30.0, 20.0), 0), ((50.0, 40.0, 30.0), 1)]


def test_line_fit_and_intervals_golden(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])], "x double, y double")
    fit = reg.fit_line(df, "x", "y")
    assert approx(fit.slope, 0.6) and approx(fit.intercept, 2.2) and approx(fit.rss, 2.4)
    r2 = 1 - fit.rss / df.agg(F.var_pop("y") * F.count("y")).first()[0]
    assert approx(r2, 0.6) and approx(1 - (1 - r2) * 4 / 3, 0.466667)
    assert approx(math.sqrt(fit.rss / 5), 0.692820)
    (_, _, se_s, lo_s, hi_s), (_, _, se_i, _, _) = reg.coefficient_intervals(fit)
    assert approx(se_s, 0.282843) and approx(se_i, 0.938083)
    assert approx(lo_s, -0.300132) and approx(hi_s, 1.500132)
    band = {round(x, 9): (fit_v, lo, hi) for _, x, fit_v, lo, hi in reg.confidence_band(fit, 1.0, 5.0, 5)}
    assert approx(band[3.0][2] - band[3.0][0], 1.272979)


def test_t_quantile():
    assert approx(t_quantile(0.975, 3), 3.182446)
    assert approx(t_quantile(0.975, 1_000_000), 1.959966, 1e-5)


def test_losses_golden(spark):
    r = spark.createDataFrame([(v,) for v in [0.0, 1.0, -2.0, 10.0]], "r double")
    row = r.agg(
        F.avg(F.col("r") ** 2).alias("mse"),
        F.avg(reg.cauchy_rho(F.col("r"), 1.0)).alias("c"),
        F.sum(reg.cauchy_loglik_term(F.col("r"), 1.0)).alias("ll"),
    ).first()
    assert approx(row["mse"], 26.25) and approx(row["c"], 0.864713) and approx(row["ll"], -11.496625)

    z = spark.createDataFrame([(2.0, 1), (-1.0, 0), (0.0, 1), (1.0, 0)], "z double, y int")
    bce = z.agg(F.avg(metrics.bce_with_logits(F.col("z"), F.col("y").cast("double")))).first()[0]
    assert approx(bce, 0.611650)
    p = z.withColumn("p", metrics.sigmoid(F.col("z")))
    assert approx(metrics.focal_tversky(p, "p", "y").first()["loss"], 0.175510)
    preds = [r["c"] for r in p.select(metrics.threshold_class(F.col("p")).alias("c"), "z").orderBy(F.desc("z")).collect()]
    assert sorted(preds) == [0, 1, 1, 1]

    ce = spark.createDataFrame([([1.0, 3.0, 3.0], 1)], "z array<double>, y int")
    out = ce.select(metrics.cross_entropy(F.col("z"), F.col("y")).alias("l"), metrics.argmax_class(F.col("z")).alias("c")).first()
    assert approx(out["l"], 0.758624) and out["c"] == 1
    big = spark.createDataFrame([([1000.0, -1000.0], 0)], "z array<double>, y int")
    assert approx(big.select(metrics.cross_entropy(F.col("z"), F.col("y"))).first()[0], 0.0)


def _logit(p):
    return math.log(p / (1 - p))


def test_classification_metrics_golden(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1, 2, 2], [0, 1, 1, 1, 0, 0])), "t int, p int")
    assert approx(metrics.accuracy(df, "t", "p").first()["accuracy"], 0.5)
    f1 = {r["c"]: r["f1"] for r in metrics.per_class_scores(df, "t", "p").collect()}
    assert approx(f1[0], 0.4) and approx(f1[1], 0.8) and approx(f1[2], 0.0)
    m = metrics.macro_metrics(df, "t", "p").first()
    assert approx(m["precision"], 1 / 3) and approx(m["recall"], 0.5) and approx(m["f1"], 0.4)
    empty = spark.createDataFrame([], "t int, p int")
    row = metrics.accuracy(empty, "t", "p").first()
    assert row["accuracy"] is None and row["n"] == 0


def _matrix(spark, rows, mid=1):
    return spark.createDataFrame([(mid, i + 1, [float(v) for v in r]) for i, r in enumerate(rows)],
                                 "matrix_id bigint, row_idx int, vals array<double>")


def _rows(df):
    return [list(r["vals"]) if r["vals"] is not None else None for r in df.orderBy("matrix_id", "row_idx").collect()]


def test_row_operations_golden(spark):
    m = _matrix(spark, [[1, 2, 3], [4, 5, 6]])
    assert _rows(matrix.row_swap(m, 1, 2)) == [[4, 5, 6], [1, 2, 3]]
    assert _rows(matrix.row_scale(m, 1, 5.0)) == [[5, 10, 15], [4, 5, 6]]
    assert _rows(matrix.row_replace(m, 1, 2, 2.0, 1.0)) == [[6, 9, 12], [4, 5, 6]]
    assert _rows(matrix.row_replace(m, 1, 1, 2.0, 1.0)) == [[3, 6, 9], [4, 5, 6]]
    one = _matrix(spark, [[1, 2]])
    assert _rows(matrix.row_swap(one, 1, 2)) == [[1, 2]]


def test_rref_golden(spark):
    cases = [
        ([[1, 2, 3], [4, 5, 6]], [[1, 0, -1], [0, 1, 2]]),
        ([[1, 2, 3], [4, 5, 6], [7, 8, 9]], [[1, 0, -1], [0, 1, 2], [0, 0, 0]]),
        ([[0, 1, 1], [1, 1, 6], [2, 1, 8]], [[1, 0, 0], [0, 1, 0], [0, 0, 1]]),
    ]
    for i, (a, want) in enumerate(cases):
        got = _rows(matrix.rref_all(_matrix(spark, a, i)))
        assert np.allclose(np.array(got), np.array(want, dtype=float), atol=1e-9)
        assert np.allclose(matrix.rref(np.array(got)), np.array(got))


def test_rref_invalid_matrix_gives_null_rows(spark):
    bad = spark.createDataFrame([(1, 1, [1.0, 2.0]), (1, 3, [3.0, 4.0]), (2, 1, [1.0, None]), (3, 1, [1.0]), (3, 2, [1.0, 2.0])],
                                "matrix_id bigint, row_idx int, vals array<double>")
    assert all(v is None for v in _rows(matrix.rref_all(bad)))


def test_row_space_independent_of_grouping(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-5, 6, size=(3, 6)).astype(float)
    rows = [(1, i + 1, (rng.integers(-3, 4, size=3) @ base).astype(float).tolist()) for i in range(40)]
    df = spark.createDataFrame(rows, "matrix_id bigint, row_idx int, vals array<double>")
    want = matrix.nonzero_rows(matrix.rref(np.array([r[2] for r in rows])))
    for parts in (1, 3, 7):
        got = matrix.row_space(df.repartition(parts), 6).orderBy("row_idx").collect()
        assert np.allclose(np.array([r["vals"] for r in got]), want, atol=1e-9)


SQUARE = 64
CONSTANT = np.full((SQUARE, SQUARE), 100, np.uint8)
HALVES = np.zeros((SQUARE, SQUARE), np.uint8)
HALVES[:, SQUARE // 2 :] = 255
CHECKER = ((np.indices((SQUARE, SQUARE)).sum(axis=0) % 2) * 255).astype(np.uint8)


@pytest.mark.parametrize(
    "img,want",
    [
        (CONSTANT, [0, 0, 0, 0, 0]),
        (HALVES, [2032.03125, 31.875, 0.000979, 7.091374, 774.107143]),
        (CHECKER, [1040400, 0, 0.5, 127.397959, 32512.5]),
    ],
)
def test_quality_measures_golden(img, want):
    got = [f(img) for f in imaging.QUALITY_MEASURES.values()]
    for g, w in zip(got, want):
        assert approx(g, w, 1e-5)


def test_all_black_image_has_null_frequency_ratio():
    assert imaging.high_frequency_ratio(np.zeros((20, 30), np.uint8)) is None


def test_gray_uses_rgb_weights():
    px = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [7, 7, 7]]], np.uint8)
    assert imaging.to_gray(px).tolist() == [[76, 150, 29, 7]]
