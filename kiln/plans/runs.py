"""Training-run scores: stamp checks and box-plot comparison of runs by keyword.

Each finished training run appends one row of train and test scores to the
runs table.  These jobs check each run's stamp against its log time and
compare the score distributions of the runs sharing a keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.ordering import join_small
from kiln.operators.summaries import exact_quantiles
from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

SCORES = ("train_f1", "train_prec", "train_recall", "train_acc", "test_f1", "test_prec", "test_recall", "test_acc")


def utc_stamp(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000))
    days = F.floor(secs / F.lit(86400))
    sod = secs - days * F.lit(86400)
    day = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyyMMdd")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    hh = two(F.floor(sod / F.lit(3600)))
    mm = two(F.floor((sod % F.lit(3600)) / F.lit(60)))
    ss = two(sod % F.lit(60))
    return F.concat(day, hh, mm, ss)


def run_stamp(ts: Column, keyword: Column) -> Column:
    """A run id: the UTC start stamp, an underscore and the run keyword."""
    return F.concat(utc_stamp(ts), F.lit("_"), keyword)


def run_stamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored run stamp, the stamp rebuilt from log time and keyword, and whether they match."""
    runs = read_table(spark, data_dir, "run_scores").select("run_stamp", "keyword", "logged_at")
    expected = run_stamp(F.col("logged_at"), F.col("keyword"))
    return runs.select(
        "run_stamp",
        expected.alias("expected_stamp"),
        F.coalesce(F.col("run_stamp") == expected, F.lit(False)).alias("matches"),
    )


def boxplot_summary(long: DataFrame, group: list[str], value: str = "value") -> DataFrame:
    """Quartiles, whiskers and outliers of ``value`` per group (NULL and NaN ignored).

    Quartiles interpolate linearly at position ``p (n - 1)`` and are exact
    without sorting a group in one task; whiskers are the furthest values
    within 1.5 IQR of the quartiles; outliers lie beyond them, ascending with
    repeats.
    """
    v = F.col(value)
    checkpoint_root(long.sparkSession)
    # Several aggregations read the cleaned values; materialize them once.
    clean = long.where(v.isNotNull() & ~F.isnan(v)).checkpoint(eager=True)
    n = clean.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    quartiles = exact_quantiles(clean, value, group, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = n.join(quartiles, group)
    q = q.withColumn("_lo", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    )
    # Per-group statistics are small (one row per group) and join back by a size-checked broadcast.
    q = q.persist()
    j = join_small(clean, q.select(*group, "_lo", "_hi"), group)
    wh = j.groupBy(*group).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
    ).persist()
    j2 = join_small(clean, wh, group)
    out_v = F.when((v < F.col("lower_whisker")) | (v > F.col("upper_whisker")), v)
    outl = j2.groupBy(*group).agg(F.array_sort(F.collect_list(out_v)).alias("outliers"))
    return q.drop("_lo", "_hi").join(wh, group).join(outl, group)


def run_comparison_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each score across the distinct runs of each keyword."""
    runs = read_table(spark, data_dir, "run_scores").distinct()
    long = runs.select(
        "keyword",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in SCORES])
        ).alias("m"),
    ).select("keyword", "m.metric", "m.value")
    out = boxplot_summary(long, ["keyword", "metric"])
    return out.select(
        "keyword", "metric", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names, in a
# session whose time zone is UTC) that states the results of the jobs above.

STAMP_CHECK_SQL = """
SELECT run_stamp, strftime(logged_at, '%Y%m%d%H%M%S') || '_' || keyword AS expected_stamp,
       coalesce(run_stamp = strftime(logged_at, '%Y%m%d%H%M%S') || '_' || keyword, false) AS matches
FROM run_scores
"""

BOXPLOT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM run_scores),
l AS (UNPIVOT r ON {", ".join(SCORES)} INTO NAME metric VALUE value),
v AS (SELECT keyword, metric, CAST(value AS DOUBLE) AS value FROM l WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT keyword, metric, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1, 2),
w AS (SELECT v.keyword, v.metric,
             min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM v JOIN q USING (keyword, metric) GROUP BY 1, 2),
o AS (SELECT v.keyword, v.metric,
             coalesce(list(value ORDER BY value) FILTER (WHERE value < lower_whisker OR value > upper_whisker), []) AS outliers
      FROM v JOIN w USING (keyword, metric) GROUP BY 1, 2)
SELECT keyword, metric, n, q1, median, q3, lower_whisker, upper_whisker, outliers
FROM q JOIN w USING (keyword, metric) JOIN o USING (keyword, metric)
"""
