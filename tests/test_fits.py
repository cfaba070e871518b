"""Fitted models and their reports against values computed with NumPy."""

import os

import numpy as np
import pytest

from kiln.operators import logistic, regression, transforms
from kiln.plans import plant


def cauchy_slope(x, y, b):
    """Gradient of the mean Cauchy loss at coefficients ``b``, with columns of ``x`` scaled to unit size."""
    r = y - x @ b
    return (x * (r / (1 + r * r))[:, None]).mean(axis=0) / np.abs(x).mean(axis=0)


@pytest.fixture(scope="module")
def readings(spark, medium_dir):
    rows = spark.read.parquet(os.path.join(medium_dir, "plant_readings.parquet")).toPandas().drop_duplicates("reading_id")
    return rows.set_index("reading_id")


def design(rows):
    return np.column_stack([np.ones(len(rows)), rows[["at", "v", "ap", "rh"]]])


def test_robust_fit_is_a_minimum(spark, medium_dir, readings):
    rows = readings.dropna()
    x, y = design(rows), rows["pe"].to_numpy()
    fit = {r.term: r for r in plant.plant_cauchy_fit(spark, medium_dir).collect()}
    b = np.array([fit[t].coefficient for t in ("intercept", "at", "v", "ap", "rh")])
    assert np.abs(cauchy_slope(x, y, b)).max() < 1e-6
    assert fit["at"].loss == pytest.approx(np.log1p((y - x @ b) ** 2).mean() / 2)
    assert fit["at"].loss < np.log1p((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).mean() / 2


def test_robust_standard_errors(spark, medium_dir, readings):
    rows = readings.dropna()
    x, y = design(rows), rows["pe"].to_numpy()
    fit = {r.term: r for r in plant.plant_cauchy_mle(spark, medium_dir).collect()}
    terms = ("intercept", "at", "v", "ap", "rh")
    r = y - x @ np.array([fit[t].estimate for t in terms])
    information = (x * (2 * (1 - r * r) / (1 + r * r) ** 2)[:, None]).T @ x
    assert np.allclose([fit[t].se for t in terms], np.sqrt(np.diag(np.linalg.inv(information))), rtol=1e-4)
    assert fit["at"].loglik == pytest.approx(-np.log(np.pi * (1 + r * r)).sum())
    assert all(f.upper - f.lower == pytest.approx(2 * 1.959964 * f.se) for f in fit.values())


def test_robust_evaluation_and_residuals(spark, medium_dir, readings):
    rows = readings.dropna()
    report = {r.split: r for r in plant.plant_robust_evaluation(spark, medium_dir).collect()}
    train = plant.cauchy_rows(spark, medium_dir)
    ids = plant.readings(spark, medium_dir).where("reading_id % 3 <> 0").dropna()
    fit = regression.fit_cauchy(ids, plant.PREDICTORS, "pe")
    assert train.count() == len(rows)
    for split, part in (("test", rows[rows.index % 3 == 0]), ("train", rows[rows.index % 3 != 0])):
        y = part["pe"].to_numpy()
        r = design(part) @ np.array(fit.coefficients) - y
        r2 = 1 - (r**2).sum() / ((y - y.mean()) ** 2).sum()
        expected = [len(y), np.log1p(r**2).mean() / 2, (r**2).sum(), np.sqrt((r**2).mean()), r2, 1 - (1 - r2) * (len(y) - 1) / (len(y) - 5)]
        assert np.allclose(report[split][1:], expected, rtol=1e-6)
    found = plant.plant_robust_residuals(spark, medium_dir).toPandas()
    known = readings.dropna(subset=["at", "v", "ap", "rh"])
    assert len(found) == 4 * len(known) and (found.groupby("reading_id")["predicted_pe"].nunique() == 1).all()
    joined = found.merge(known.reset_index(), on="reading_id")
    assert all((g["x"] == g[p]).all() for p, g in joined.groupby("predictor"))
    assert np.allclose(joined["residual"], joined["predicted_pe"] - joined["pe"], equal_nan=True)


@pytest.fixture(scope="module")
def accounts(spark, medium_dir):
    rows = spark.read.parquet(os.path.join(medium_dir, "churn_accounts.parquet")).toPandas().dropna()
    x = np.column_stack([np.ones(len(rows)), rows[["age", "listening_time", "skip_rate"]]]).astype(float)
    return rows["account_id"].to_numpy(), x, rows["is_churned"].to_numpy()


def test_transforms_apply_in_order_to_every_batch(spark):
    rows = spark.range(50).selectExpr("id AS x").repartition(3)
    twice = transforms.per_record(lambda row: {"x": row["x"] * 2})
    odd_only = lambda batch: batch[batch["x"] % 4 == 2]
    found = transforms.apply_chain(rows, [twice, odd_only, lambda batch: batch.assign(y=batch["x"] + 0.5)], "x long, y double").collect()
    assert sorted(map(tuple, found)) == [(2 * i, 2 * i + 0.5) for i in range(1, 50, 2)]


def test_separable_classes_have_no_maximum(spark):
    rows = spark.createDataFrame([(float(i), int(i > 5)) for i in range(10)], "x double, y int")
    with pytest.raises((ArithmeticError, np.linalg.LinAlgError)):
        logistic.fit_newton(rows, ["x"], "y", max_iter=20)
