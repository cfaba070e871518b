"""Power plant readings: least-squares line, its diagnostics, and robust Cauchy regression.

Net output ``pe`` is regressed on ambient temperature ``at`` by least squares
(with goodness of fit, coefficient intervals, a confidence band and
residuals), and on all four readings by a Cauchy-loss fit that glitch
readings barely move.  Exact repeated readings count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import regression as reg
from kiln.operators import summaries
from kiln.sources.tables import read_table

READINGS = ("at", "v", "ap", "rh", "pe")
PREDICTORS = ("at", "v", "ap", "rh")
CAUCHY_SCALE = 1.0
LEVEL = 0.95
Z_975 = 1.959964


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plant readings (rows sharing a reading_id are copies)."""
    return read_table(spark, data_dir, "plant_readings").dropDuplicates(["reading_id"])


def line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings used by the line: at and pe both present."""
    return readings(spark, data_dir).where(F.col("at").isNotNull() & F.col("pe").isNotNull())


def fitted_line(spark: SparkSession, data_dir: str) -> reg.LineFit:
    return reg.fit_line(line_rows(spark, data_dir), "at", "pe")


def plant_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope, intercept and row count of the least-squares line of pe on at."""
    fit = fitted_line(spark, data_dir)
    return spark.createDataFrame([(fit.slope, fit.intercept, fit.n)], "slope double, intercept double, n bigint")


def plant_linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted net output for every distinct reading with a temperature."""
    fit = fitted_line(spark, data_dir)
    rows = readings(spark, data_dir).where(F.col("at").isNotNull())
    return rows.select("reading_id", reg.line_prediction(fit, F.col("at")).alias("predicted_pe"))


def residual_rows(spark: SparkSession, data_dir: str, fit: reg.LineFit | None = None) -> DataFrame:
    fit = fit or fitted_line(spark, data_dir)
    rows = line_rows(spark, data_dir)
    return rows.select("reading_id", "at", (reg.line_prediction(fit, F.col("at")) - F.col("pe")).alias("residual"))


def plant_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual per reading, signed as prediction minus actual."""
    return residual_rows(spark, data_dir)


def plant_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared, adjusted R-squared, RMSE, RSS and n of the line on the rows used."""
    fit = fitted_line(spark, data_dir)
    rows = line_rows(spark, data_dir)
    r = F.col("pe") - reg.line_prediction(fit, F.col("at"))
    agg = rows.agg(
        F.sum(r * r).alias("rss"), (F.var_pop("pe") * F.count(F.lit(1))).alias("tss"), F.count(F.lit(1)).alias("n")
    )
    p = 1
    r2 = F.lit(1.0) - F.col("rss") / F.col("tss")
    adj = F.lit(1.0) - (F.lit(1.0) - r2) * (F.col("n") - 1) / (F.col("n") - p - 1)
    return agg.select(
        r2.alias("r2"), adj.alias("adj_r2"), F.sqrt(F.col("rss") / F.col("n")).alias("rmse"), "rss", "n"
    )


def plant_coefficient_intervals(spark: SparkSession, data_dir: str, level: float = LEVEL) -> DataFrame:
    """Standard errors and Student-t intervals of slope and intercept."""
    fit = fitted_line(spark, data_dir)
    rss = residual_rows(spark, data_dir, fit).agg(F.sum(F.col("residual") ** 2)).first()[0]
    fit = reg.LineFit(fit.slope, fit.intercept, fit.n, fit.mean_x, fit.sxx, float(rss or 0.0))
    rows = reg.coefficient_intervals(fit, level)
    return spark.createDataFrame(rows, "term string, estimate double, se double, lower double, upper double")


def plant_confidence_band(spark: SparkSession, data_dir: str, points: int = 100, level: float = LEVEL) -> DataFrame:
    """Mean-response band at evenly spaced temperatures from the smallest to the largest."""
    fit = fitted_line(spark, data_dir)
    rows = residual_rows(spark, data_dir, fit)
    st = rows.agg(F.sum(F.col("residual") ** 2).alias("rss"), F.min("at").alias("lo"), F.max("at").alias("hi")).first()
    fit = reg.LineFit(fit.slope, fit.intercept, fit.n, fit.mean_x, fit.sxx, float(st["rss"] or 0.0))
    band = reg.confidence_band(fit, float(st["lo"]), float(st["hi"]), points, level)
    return spark.createDataFrame(band, "i int, x double, fit double, lower double, upper double")


def plant_mse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error and residual sum of squares of the line."""
    r = F.col("residual")
    return residual_rows(spark, data_dir).agg(
        F.avg(r * r).alias("mse"), F.sum(r * r).alias("rss"), F.count(F.lit(1)).alias("n")
    )


def plant_cauchy_loss(spark: SparkSession, data_dir: str, c: float = CAUCHY_SCALE) -> DataFrame:
    """Cauchy loss and log-likelihood of the least-squares residuals."""
    r = F.col("residual")
    return residual_rows(spark, data_dir).agg(
        F.avg(reg.cauchy_rho(r, c)).alias("cauchy_loss"),
        F.sum(reg.cauchy_loglik_term(r, c)).alias("loglik"),
        F.count(F.lit(1)).alias("n"),
    )


def cauchy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = F.lit(True)
    for c in READINGS:
        ok = ok & F.col(c).isNotNull()
    return readings(spark, data_dir).where(ok).select(*READINGS)


def plant_cauchy_fit(spark: SparkSession, data_dir: str, c: float = CAUCHY_SCALE) -> DataFrame:
    """Robust regression of pe on at, v, ap and rh minimizing mean Cauchy loss."""
    rows = cauchy_rows(spark, data_dir).cache()
    try:
        fit = reg.fit_cauchy(rows, PREDICTORS, "pe", c)
    finally:
        rows.unpersist()
    out = [(t, b, fit.loss) for t, b in zip(fit.terms, fit.coefficients)]
    return spark.createDataFrame(out, "term string, coefficient double, loss double")


def plant_cauchy_mle(spark: SparkSession, data_dir: str, c: float = CAUCHY_SCALE) -> DataFrame:
    """Maximum-likelihood Cauchy regression with standard errors and 95% normal intervals."""
    rows = cauchy_rows(spark, data_dir).cache()
    try:
        fit = reg.fit_cauchy(rows, PREDICTORS, "pe", c)
        se, ll = reg.cauchy_standard_errors(rows, fit, "pe", c)
    finally:
        rows.unpersist()
    out = [
        (t, b, s, b - Z_975 * s, b + Z_975 * s, ll) for t, b, s in zip(fit.terms, fit.coefficients, se)
    ]
    return spark.createDataFrame(
        out, "term string, estimate double, se double, lower double, upper double, loglik double"
    )


def plant_robust_evaluation(spark: SparkSession, data_dir: str, test_every: int = 3) -> DataFrame:
    """Fit of the robust regression on the readings it was fitted on and on held-out ones (every third id)."""
    rows = readings(spark, data_dir).dropna(subset=list(READINGS))
    split = F.when(F.col("reading_id") % test_every == 0, "test").otherwise("train")
    rows = rows.select(*READINGS, split.alias("split")).cache()
    try:
        fit = reg.fit_cauchy(rows.where("split = 'train'"), PREDICTORS, "pe", CAUCHY_SCALE)
    finally:
        rows.unpersist()
    return reg.goodness_of_fit(rows, fit, "pe", "split", CAUCHY_SCALE)


def plant_robust_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust fit's prediction and residual of every reading, beside each of the four predictors."""
    rows = cauchy_rows(spark, data_dir).cache()
    try:
        fit = reg.fit_cauchy(rows, PREDICTORS, "pe", CAUCHY_SCALE)
    finally:
        rows.unpersist()
    scored = readings(spark, data_dir).dropna(subset=list(PREDICTORS)).withColumn("predicted_pe", reg.prediction(fit))
    predictors = F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(p).alias("x")) for p in PREDICTORS]))
    return scored.select("reading_id", "predicted_pe", (F.col("predicted_pe") - F.col("pe")).alias("residual"), predictors.alias("p")).select(
        "reading_id", "p.predictor", "p.x", "predicted_pe", "residual"
    )


def pairwise_profile(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts for every ordered pair of columns (non-empty cells only)."""
    st = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns], *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    binned = {}
    for c in columns:
        if st[f"lo_{c}"] is None:
            binned[c] = F.lit(None).cast("int")
            continue
        lo, hi = summaries.widen(float(st[f"lo_{c}"]), float(st[f"hi_{c}"]))
        binned[c] = summaries.equal_width_bin(F.col(c).cast("double"), lo, hi, bins)
    cells = []
    for i, x in enumerate(columns):
        for y in columns[i + 1 :]:
            cells.append(
                F.when(
                    F.col(x).isNotNull() & F.col(y).isNotNull(),
                    F.struct(F.lit(x).alias("x_col"), F.lit(y).alias("y_col"), binned[x].alias("x_bin"), binned[y].alias("y_bin")),
                )
            )
    exploded = df.select(F.explode(F.array(*cells)).alias("c")).where(F.col("c").isNotNull())
    return exploded.groupBy("c.x_col", "c.y_col", "c.x_bin", "c.y_bin").agg(F.count(F.lit(1)).alias("n"))


def plant_pairwise_profile(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """10 x 10 bin counts for each pair of plant columns, for a scatter-matrix view."""
    return pairwise_profile(readings(spark, data_dir), list(READINGS), bins)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names)
# that states the results of the jobs above; the tests compare them.

_DISTINCT_READINGS_SQL = "SELECT DISTINCT ON (reading_id) * FROM plant_readings"
_LINE_ROWS_SQL = f'SELECT * FROM ({_DISTINCT_READINGS_SQL}) WHERE "at" IS NOT NULL AND pe IS NOT NULL'
_LINE_SQL = f'SELECT regr_slope(pe, "at") AS slope, regr_intercept(pe, "at") AS intercept FROM ({_LINE_ROWS_SQL})'

LINEAR_FIT_SQL = f"""
SELECT regr_slope(pe, "at") AS slope, regr_intercept(pe, "at") AS intercept, count(*) AS n FROM ({_LINE_ROWS_SQL})
"""

LINEAR_PREDICT_SQL = f"""
SELECT r.reading_id, l.intercept + l.slope * r."at" AS predicted_pe
FROM ({_DISTINCT_READINGS_SQL}) r, ({_LINE_SQL}) l WHERE r."at" IS NOT NULL
"""

RESIDUALS_SQL = f"""
SELECT r.reading_id, r."at", (l.intercept + l.slope * r."at") - r.pe AS residual FROM ({_LINE_ROWS_SQL}) r, ({_LINE_SQL}) l
"""

MSE_LOSS_SQL = f"""
SELECT avg(residual * residual) AS mse, sum(residual * residual) AS rss, count(*) AS n FROM ({RESIDUALS_SQL})
"""

CAUCHY_LOSS_SQL = f"""
SELECT avg(0.5 * ln(1 + residual * residual)) AS cauchy_loss,
       sum(-ln(pi()) - ln(1 + residual * residual)) AS loglik, count(*) AS n
FROM ({RESIDUALS_SQL})
"""

REGRESSION_SUMMARY_SQL = f"""
WITH r AS (SELECT r.pe, r.pe - (l.intercept + l.slope * r."at") AS e FROM ({_LINE_ROWS_SQL}) r, ({_LINE_SQL}) l),
s AS (SELECT sum(e * e) AS rss, var_pop(pe) * count(*) AS tss, count(*) AS n FROM r)
SELECT 1 - rss / tss AS r2, 1 - (rss / tss) * (n - 1) / (n - 2) AS adj_r2, sqrt(rss / n) AS rmse, rss, n FROM s
"""

_PAIR_COLUMNS = list(READINGS)
_BOUNDS_SQL = ", ".join(
    f'min("{c}") AS lo_{c}, max("{c}") AS hi_{c}' for c in _PAIR_COLUMNS
)


def _bin_sql(c: str) -> str:
    lo = f"(CASE WHEN b.lo_{c} = b.hi_{c} THEN b.lo_{c} - 0.5 ELSE b.lo_{c} END)"
    hi = f"(CASE WHEN b.lo_{c} = b.hi_{c} THEN b.hi_{c} + 0.5 ELSE b.hi_{c} END)"
    return f'CAST(least(floor((r."{c}" - {lo}) / ({hi} - {lo}) * 10) + 1, 10) AS INTEGER)'


PAIRWISE_PROFILE_SQL = (
    f"WITH r AS ({_DISTINCT_READINGS_SQL}), b AS (SELECT {_BOUNDS_SQL} FROM r)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS x_col, '{y}' AS y_col, {_bin_sql(x)} AS x_bin, {_bin_sql(y)} AS y_bin, count(*) AS n "
        f'FROM r, b WHERE r."{x}" IS NOT NULL AND r."{y}" IS NOT NULL GROUP BY 1, 2, 3, 4'
        for i, x in enumerate(_PAIR_COLUMNS)
        for y in _PAIR_COLUMNS[i + 1 :]
    )
)

# The 0.975 quantile of Student's t with df degrees of freedom, by its
# Cornish-Fisher series in 1/df around the normal quantile z = 1.959963984540054;
# the omitted terms are far below 1e-9 once df is in the hundreds.
_T975_SQL = """(1.959963984540054e0
  + (pow(1.959963984540054e0, 3) + 1.959963984540054e0) / (4 * df)
  + (5 * pow(1.959963984540054e0, 5) + 16 * pow(1.959963984540054e0, 3) + 3 * 1.959963984540054e0) / (96 * df * df)
  + (3 * pow(1.959963984540054e0, 7) + 19 * pow(1.959963984540054e0, 5) + 17 * pow(1.959963984540054e0, 3)
     - 15 * 1.959963984540054e0) / (384 * df * df * df)
  + (79 * pow(1.959963984540054e0, 9) + 776 * pow(1.959963984540054e0, 7) + 1482 * pow(1.959963984540054e0, 5)
     - 1920 * pow(1.959963984540054e0, 3) - 945 * 1.959963984540054e0) / (92160 * df * df * df * df))"""

_FIT_STATS_SQL = f"""
SELECT regr_slope(pe, "at") AS slope, regr_intercept(pe, "at") AS intercept, count(*) AS n,
       avg("at") AS mx, regr_sxx(pe, "at") AS sxx, min("at") AS lo, max("at") AS hi,
       regr_syy(pe, "at") - pow(regr_sxy(pe, "at"), 2) / regr_sxx(pe, "at") AS rss, CAST(count(*) - 2 AS DOUBLE) AS df
FROM ({_LINE_ROWS_SQL})
"""

COEFFICIENT_INTERVALS_SQL = f"""
WITH f AS (SELECT *, sqrt(rss / (n - 2)) AS s, {_T975_SQL} AS t FROM ({_FIT_STATS_SQL})),
e AS (SELECT 'slope' AS term, slope AS estimate, s / sqrt(sxx) AS se, t FROM f
      UNION ALL SELECT 'intercept', intercept, s * sqrt(1.0 / n + mx * mx / sxx), t FROM f)
SELECT term, estimate, se, estimate - t * se AS lower, estimate + t * se AS upper FROM e
"""

CONFIDENCE_BAND_SQL = f"""
WITH f AS (SELECT *, sqrt(rss / (n - 2)) AS s, {_T975_SQL} AS t FROM ({_FIT_STATS_SQL})),
p AS (SELECT CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 99 AS x, f.* FROM f, range(100) r(i))
SELECT i, x, intercept + slope * x AS fit,
       intercept + slope * x - t * s * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS lower,
       intercept + slope * x + t * s * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS upper
FROM p
"""
