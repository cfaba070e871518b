"""Classification metrics and losses as aggregations.

Every metric starts from one ``groupBy(truth, prediction).count()``, whose
size is bounded by the square of the class count whatever the row count, and
derives the rest from that small table.  Losses are single global
aggregates over numerically stable per-row expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """Logistic function, stable for large ``|z|``."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(F.exp(z) / (F.lit(1.0) + F.exp(z)))


def threshold_class(p: Column, threshold: float = 0.5) -> Column:
    """Class 1 when the probability reaches the threshold (equality counts as 1)."""
    return F.when(p >= F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0))


def bce_with_logits(z: Column, y: Column) -> Column:
    """Per-row binary log loss from a logit: ``max(z,0) - z y + ln(1 + e^-|z|)``."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def argmax_class(logits: Column) -> Column:
    """0-based position of the first maximum of an array."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def logsumexp(z: Column) -> Column:
    """``ln(sum(exp(z)))`` of an array, shifted by its maximum so it stays finite."""
    m = F.array_max(z)
    total = F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.coalesce(F.exp(x - m), F.lit(0.0)))
    return m + F.log(total)


def cross_entropy(logits: Column, label: Column) -> Column:
    """Per-row multiclass cross-entropy ``logsumexp(z) - z[label]`` (label 0-based)."""
    return logsumexp(logits) - F.try_element_at(logits, (label + F.lit(1)).cast("int"))


def confusion_counts(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Rows per (truth, prediction) pair that occurs."""
    return df.groupBy(F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, truth: str, pred: str, classes: int) -> DataFrame:
    """The full ``classes x classes`` grid of counts, empty cells included."""
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(a, b) for a in range(classes) for b in range(classes)], f"`{truth}` int, `{pred}` int"
    )
    counts = confusion_counts(df, truth, pred).select(
        F.col("t").alias(truth), F.col("p").alias(pred), "n"
    )
    out = grid.join(counts, [truth, pred], "left")
    return out.select(truth, pred, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_class_scores(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Per class seen in truth or prediction: tp, fp, fn, support, precision, recall, f1.

    A ratio with a zero denominator is 0.
    """
    cm = confusion_counts(df, truth, pred)
    as_truth = cm.select(
        F.col("t").alias("c"),
        F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0).alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.when(F.col("t") != F.col("p"), F.col("n")).otherwise(0).alias("fn"),
        F.col("n").alias("support"),
    )
    as_pred = cm.select(
        F.col("p").alias("c"),
        F.lit(0).cast("long").alias("tp"),
        F.when(F.col("t") != F.col("p"), F.col("n")).otherwise(0).alias("fp"),
        F.lit(0).cast("long").alias("fn"),
        F.lit(0).cast("long").alias("support"),
    )
    s = as_truth.unionByName(as_pred).where(F.col("c").isNotNull()).groupBy("c").agg(
        *[F.sum(x).cast("long").alias(x) for x in ("tp", "fp", "fn", "support")]
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    s = s.withColumn("precision", prec).withColumn("recall", rec)
    return s.withColumn(
        "f1", ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def accuracy(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: accuracy as a fraction (NULL for no rows) and n."""
    hit = (F.col(truth) == F.col(pred)).cast("double")
    return df.agg(F.avg(F.coalesce(hit, F.lit(0.0))).alias("accuracy"), F.count(F.lit(1)).alias("n"))


def macro_metrics(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: unweighted class means of precision, recall and F1, plus accuracy."""
    pc = per_class_scores(df, truth, pred)
    means = pc.agg(
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
    )
    return means


def classification_report(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus 'macro avg' and 'weighted avg' rows."""
    pc = per_class_scores(df, truth, pred)
    rows = pc.select(
        F.col("c").cast("string").alias("row_label"), "precision", "recall", "f1", "support"
    )
    tot = F.sum("support")
    macro = pc.agg(
        F.lit("macro avg").alias("row_label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        tot.cast("long").alias("support"),
    )

    def wavg(c: str) -> Column:
        return F.when(tot > 0, F.sum(F.col(c) * F.col("support")) / tot)

    weighted = pc.agg(
        F.lit("weighted avg").alias("row_label"),
        wavg("precision").alias("precision"),
        wavg("recall").alias("recall"),
        wavg("f1").alias("f1"),
        tot.cast("long").alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted)


def focal_tversky(
    df: DataFrame, p: str, y: str, alpha: float = 0.7, beta: float = 0.3, gamma: float = 4.0 / 3.0, smooth: float = 1.0
) -> DataFrame:
    """One row: focal Tversky loss ``(1 - (tp+s)/(tp + a fp + b fn + s))^g`` with tp, fp, fn.

    The loss is not a sum over rows; the three sums are aggregated first.
    """
    pc, yc = F.col(p), F.col(y).cast("double")
    sums = df.agg(
        F.sum(yc * pc).alias("tp"),
        F.sum((F.lit(1.0) - yc) * pc).alias("fp"),
        F.sum(yc * (F.lit(1.0) - pc)).alias("fn"),
    )
    sums = sums.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("tp", "fp", "fn")])
    tversky = (F.col("tp") + F.lit(smooth)) / (
        F.col("tp") + F.lit(alpha) * F.col("fp") + F.lit(beta) * F.col("fn") + F.lit(smooth)
    )
    return sums.select(F.pow(F.lit(1.0) - tversky, F.lit(gamma)).alias("loss"), "tp", "fp", "fn")
