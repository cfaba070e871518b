"""Cleaning, encoding, feature assembly, scaling and reproducible splits.

Fitted steps (label encoding, scaling) run one aggregation, bring back only
their sufficient statistics (the vocabulary, means and deviations), and apply
them as literal expressions, so the transform is a plain projection that
stays in whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kiln.functions.random import keyed_uniform

MAX_CLASSES = 100_000


def drop_sentinel_rows(df: DataFrame, sentinels: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which any string cell equals a sentinel, as a whole cell.

    Matching is exact and case-sensitive with no trimming; NULL cells never
    match.  ``columns`` defaults to every string column.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not columns:
        return df
    values = list(sentinels)
    hit = F.lit(False)
    for c in columns:
        hit = hit | F.coalesce(F.col(c).isin(values), F.lit(False))
    return df.where(~hit)


def assemble(columns: Sequence[str]) -> Column:
    """One ``ARRAY<DOUBLE>`` of the named columns; NULL cells stay NULL elements."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def all_finite(features: Column | str) -> Column:
    """True when every element is a finite number (not NULL, NaN or infinite)."""
    col = F.col(features) if isinstance(features, str) else features
    inf = float("inf")
    return F.coalesce(
        F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (x != F.lit(inf)) & (x != F.lit(-inf))),
        F.lit(False),
    )


def drop_non_finite(df: DataFrame, features: str = "features") -> DataFrame:
    """Keep rows whose feature array is entirely finite."""
    return df.where(all_finite(features))


def fill_missing(df: DataFrame, features: str = "features") -> DataFrame:
    """Put 0, the train mean of scaled features, where an element is NULL or not a finite number."""
    finite = lambda x: F.when(F.abs(x) < F.lit(float("inf")), x).otherwise(F.lit(0.0))
    return df.withColumn(features, F.transform(features, finite))


def fit_label_encoding(df: DataFrame, label: str, max_classes: int = MAX_CLASSES) -> list[str]:
    """Distinct non-NULL labels in ascending code-point order (the class ids are positions)."""
    labels = df.where(F.col(label).isNotNull()).select(label).distinct()
    found = [r[0] for r in labels.limit(max_classes + 1).collect()]
    if len(found) > max_classes:
        raise ValueError(f"more than {max_classes} distinct labels in {label!r}")
    return sorted(found, key=lambda s: s.encode("utf-8"))


def encoding_table(spark, classes: Sequence[str], label: str = "label") -> DataFrame:
    """The (label, class_id) table of a fitted encoding."""
    rows = [(c, i) for i, c in enumerate(classes)]
    return spark.createDataFrame(rows, f"`{label}` string, class_id int")


def encode_labels(df: DataFrame, label: str, classes: Sequence[str], out_col: str = "class_id") -> DataFrame:
    """Map labels to 0-based ids; rows whose label is NULL or unknown are dropped.

    The vocabulary is small and bounded, so it is inlined as a literal map.
    """
    mapping = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    ids = F.try_element_at(mapping, F.col(label)) if classes else F.lit(None).cast("int")
    return df.withColumn(out_col, ids.cast("int")).where(F.col(out_col).isNotNull())


def fit_standardizer(
    df: DataFrame, features: str, width: int, where: Column | None = None
) -> tuple[list[float | None], list[float]]:
    """Per-position mean and population deviation over the rows selected by ``where``.

    NULL elements are ignored.  A deviation of 0 (a constant position) is
    replaced by 1, so that position scales to 0.
    """
    src = df if where is None else df.where(where)
    aggs = []
    for i in range(width):
        x = F.try_element_at(F.col(features), F.lit(i + 1))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = src.agg(*aggs).first()
    means = [row[f"m{i}"] for i in range(width)]
    sds = []
    for i in range(width):
        s = row[f"s{i}"]
        sds.append(1.0 if s is None or s == 0 or (isinstance(s, float) and math.isnan(s)) else float(s))
    return means, sds


def apply_standardizer(
    df: DataFrame, features: str, means: Sequence[float | None], sds: Sequence[float], out_col: str | None = None
) -> DataFrame:
    """Scale each element by the fitted mean and deviation, as a literal projection."""
    elems = []
    for i, (m, s) in enumerate(zip(means, sds)):
        x = F.try_element_at(F.col(features), F.lit(i + 1))
        if m is None:
            elems.append(F.lit(None).cast("double"))
        else:
            elems.append((x - F.lit(float(m))) / F.lit(float(s)))
    return df.withColumn(out_col or features, F.array(*elems))


def hash_split(
    df: DataFrame,
    key: Sequence[Column | str],
    seed: int,
    shares: Mapping[str, float],
    out_col: str = "split",
) -> DataFrame:
    """Assign each row to a named split by a seeded hash of its key columns.

    Shares are taken in the given order; the last split takes the rest.
    Identical keys always land in the same split, whatever the partitioning.
    """
    names = list(shares)
    if not names:
        raise ValueError("need at least one split")
    total = sum(shares[n] for n in names[:-1])
    if total > 1.0 + 1e-12 or any(shares[n] < 0 for n in names):
        raise ValueError("split shares must be non-negative and sum to at most 1")
    u = keyed_uniform(seed, *key)
    cum, branches = 0.0, []
    for n in names[:-1]:
        cum += shares[n]
        branches.append((cum, n))
    out = F.lit(names[-1])
    for cut, n in reversed(branches):
        out = F.when(u < F.lit(cut), F.lit(n)).otherwise(out)
    return df.withColumn(out_col, out)


def assign_minibatches(
    df: DataFrame,
    key: Sequence[Column | str],
    split_col: str,
    batch_size: int,
    epochs: Sequence[int],
    seed: int,
    shuffled: Sequence[str] = ("train",),
) -> DataFrame:
    """One row per input row and epoch with a ``batch_id`` in ``[0, ceil(m / batch_size))``.

    ``m`` is the row count of the row's split.  Rows of the ``shuffled``
    splits are rehashed with the epoch, so their batches change between
    epochs; other splits keep one batch for every epoch.  Batch sizes are
    approximate (a hash spreads rows evenly), which keeps the assignment a
    single narrow projection with no sort.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    counts = {r[0]: r[1] for r in df.groupBy(split_col).count().collect()}
    nb = F.lit(1)
    for name, m in counts.items():
        nb = F.when(F.col(split_col) == F.lit(name), F.lit(max(1, math.ceil(m / batch_size)))).otherwise(nb)
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    ep = F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch")
    out = df.select("*", ep)
    salt = F.when(F.col(split_col).isin(list(shuffled)), F.col("epoch")).otherwise(F.lit(0))
    h = F.xxhash64(F.xxhash64(*cols), salt.cast("long"), F.lit(int(seed)).cast("long"))
    return out.withColumn("batch_id", F.pmod(h, nb.cast("long")).cast("int"))
