"""Distribution summaries: class counts, histograms, box-plot statistics, 2-D bin counts.

Charts in a notebook become tables here.  Each summary runs one aggregation
for the bounds, brings back only a handful of numbers, and bins the data in a
second aggregation with map-side partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.ordering import running_totals


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per distinct label value (NULL is its own value) and their share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The grouped table has one row per label, so the total over it is cheap.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def exact_quantiles(df: DataFrame, value: str, group: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, one column per name in ``probs``, interpolated linearly at position ``p (n - 1)``.

    Equal values are counted before anything moves, so a value that fills a third of the table is one row per task.
    The distinct values are sorted over ranges; a range's running totals, on top of the totals of the ranges
    before it, tell which values hold the wanted ranks.  So no group is gathered in one task.
    NULL and NaN values are left out.
    """
    if not all(0.0 <= p <= 1.0 for p in probs.values()):
        raise ValueError("quantiles must lie in [0, 1]")
    v = F.col(value).cast("double")
    key = F.struct(*[F.col(c) for c in group], F.lit(0)).alias("key")
    counts = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(key, v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, "key", "v", "n")

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("n") <= rank) & (rank < F.col("upto")), F.col("v")))

    position = {name: F.lit(float(p)) * (F.col("total") - 1) for name, p in probs.items()}
    ranks = [at(end(pos)).alias(f"{name}_{side}") for name, pos in position.items() for side, end in (("low", F.floor), ("high", F.ceil))]
    found = placed.groupBy("key", "total").agg(*ranks)
    share = {name: pos - F.floor(pos) for name, pos in position.items()}
    between = [(F.col(f"{n}_low") + share[n] * (F.col(f"{n}_high") - F.col(f"{n}_low"))).alias(n) for n in probs]
    return found.select(*[F.col(f"key.{c}").alias(c) for c in group], *between)


def exact_medians(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """Exact median per group (middle value, or mean of the two middle ones); see :func:`exact_quantiles`."""
    return exact_quantiles(df, value, group, {"median": 0.5})


def equal_width_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin ``min(floor((v - lo) / (hi - lo) * bins) + 1, bins)`` of an equal-width histogram."""
    return F.least(
        F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)) + F.lit(1), F.lit(bins)
    ).cast("int")


def widen(lo: float, hi: float) -> tuple[float, float]:
    """Bounds of a histogram; a single value is widened by 0.5 each way."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def histogram_summary(
    df: DataFrame,
    value: str,
    bins: int = 10,
    group: str | None = None,
    exact_median: bool = False,
) -> DataFrame:
    """Equal-width histogram with mean and median, one row per (group,) bin; empty bins kept.

    Columns: [group,] bin, bin_lo, bin_hi, n, mean, median.  NULL values are
    left out.  ``exact_median`` uses the exact middle value (mean of the two
    middle ones for an even count); otherwise a quantile sketch whose rank
    error is below 0.0001 of the count.
    """
    keys = [group] if group else []
    src = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    if exact_median:
        stats = src.groupBy(*keys).agg(
            F.min(value).alias("lo"), F.max(value).alias("hi"), F.avg(value).alias("mean")
        )
        stats = stats.join(exact_medians(src, value, keys), keys, "left") if keys else stats.crossJoin(
            exact_medians(src, value, keys)
        )
        stats = stats.collect()
    else:
        med = F.percentile_approx(value, 0.5, 10000).cast("double")
        stats = src.groupBy(*keys).agg(
            F.min(value).alias("lo"), F.max(value).alias("hi"), F.avg(value).alias("mean"), med.alias("median")
        ).collect()
    spark = df.sparkSession
    rows, bounds = [], {}
    for r in stats:
        lo, hi = widen(float(r["lo"]), float(r["hi"]))
        g = r[group] if group else None
        bounds[g] = (lo, hi)
        step = (hi - lo) / bins
        for b in range(1, bins + 1):
            rows.append((g, b, lo + (b - 1) * step, lo + b * step, float(r["mean"]), float(r["median"])))
    schema = "g string, bin int, bin_lo double, bin_hi double, mean double, median double"
    grid = spark.createDataFrame(rows, schema)
    if not bounds:
        out = grid.withColumn("n", F.lit(0).cast("long"))
    else:
        if group:
            lo_e = F.lit(None).cast("double")
            hi_e = F.lit(None).cast("double")
            for g, (lo, hi) in bounds.items():
                lo_e = F.when(F.col(group) == F.lit(g), F.lit(lo)).otherwise(lo_e)
                hi_e = F.when(F.col(group) == F.lit(g), F.lit(hi)).otherwise(hi_e)
            v = F.col(value).cast("double")
            bin_e = F.least(F.floor((v - lo_e) / (hi_e - lo_e) * F.lit(bins)) + F.lit(1), F.lit(bins)).cast("int")
            counts = src.groupBy(F.col(group).alias("g"), bin_e.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        else:
            (lo, hi), = bounds.values()
            bin_e = equal_width_bin(F.col(value).cast("double"), lo, hi, bins)
            counts = src.groupBy(F.lit(None).cast("string").alias("g"), bin_e.alias("bin")).agg(
                F.count(F.lit(1)).alias("n")
            )
        out = grid.join(counts, ["g", "bin"] if group else ["bin"], "left") if group else grid.join(
            counts.drop("g"), ["bin"], "left"
        )
        out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    cols = ["bin", "bin_lo", "bin_hi", "n", "mean", "median"]
    if group:
        return out.select(F.col("g").alias(group), *cols)
    return out.select(*cols)
