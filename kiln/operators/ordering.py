"""Order-dependent helpers that stay distributed when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one task.
Here the rows are range-partitioned on ``(group, order)`` instead, so a large
group spans many tasks; each task numbers its own rows, and a small table of
per-task counts turns those local numbers into ranks within the group.

Small side tables are broadcast only after their row count has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import checkpoint_root

# Largest side table, in rows and in bytes of its values as text, that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 200_000_000

_LOCAL_BITS = 33


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only when it has at most ``limit`` rows and ``BROADCAST_BYTE_LIMIT`` bytes.

    ``small`` should be cheap to read (an aggregate or a written table).
    Beyond the limits an ordinary shuffle join runs instead.
    """
    n_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    size = small.agg(F.count(F.lit(1)).alias("rows"), n_bytes.alias("bytes")).first()
    side = F.broadcast(small) if size["rows"] <= limit and (size["bytes"] or 0) <= BROADCAST_BYTE_LIMIT else small
    return big.join(side, list(on), how)


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    out_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """``row_number()`` within each ``by`` group in ``order``, without a per-group task.

    Rows are range-partitioned on ``by + order`` and sorted within each
    partition; the per-partition position comes from
    ``monotonically_increasing_id`` on a checkpointed copy, so it is stable
    on recomputation.  Rows with equal keys get distinct consecutive ranks.
    The ``by`` columns must not be NULL.
    """
    by, order = list(by), list(order)
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    checkpoint_root(spark)
    s = df.repartitionByRange(n, *by, *order).sortWithinPartitions(*by, *order)
    s = s.withColumn("_kiln_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_kiln_mid"), _LOCAL_BITS)
    firsts = s.groupBy(pid.alias("_kiln_pid"), *by).agg(
        F.min("_kiln_mid").alias("_kiln_first"), F.count(F.lit(1)).alias("_kiln_n")
    )
    before = Window.partitionBy(*by).orderBy("_kiln_pid").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_kiln_off", F.coalesce(F.sum("_kiln_n").over(before), F.lit(0))).drop("_kiln_n")
    out = join_small(s.withColumn("_kiln_pid", pid), firsts, ["_kiln_pid", *by])
    rank = F.col("_kiln_mid") - F.col("_kiln_first") + F.col("_kiln_off") + F.lit(1)
    return out.withColumn(out_col, rank.cast("long")).drop("_kiln_mid", "_kiln_pid", "_kiln_first", "_kiln_off")


def running_totals(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Add ``upto``, the sum of ``value`` up to each row within its ``key``, and ``total``, the sum over the key.

    Rows are sorted over ranges, and a range's own running sums are raised by the sums of the ranges before it,
    so a large key spans many tasks.  Rows must differ in ``key`` and ``order``, which must not be NULL.
    """
    checkpoint_root(df.sparkSession)
    # Written once, as ranges may be cut elsewhere when they are computed again.
    ranges = df.repartitionByRange(key, order).select("*", F.spark_partition_id().alias("_kiln_range")).checkpoint()
    sums = ranges.groupBy(key, "_kiln_range").agg(F.sum(value).alias("_kiln_sum"))
    by_key = Window.partitionBy(key)
    before = F.sum("_kiln_sum").over(by_key.orderBy("_kiln_range")) - F.col("_kiln_sum")
    total = F.sum("_kiln_sum").over(by_key)
    sums = sums.select(key, "_kiln_range", before.alias("_kiln_before"), total.alias("total")).persist()
    own = F.sum(value).over(Window.partitionBy(key, "_kiln_range").orderBy(order))
    out = join_small(ranges.withColumn("upto", own), sums, [key, "_kiln_range"])
    return out.withColumn("upto", F.col("upto") + F.col("_kiln_before")).drop("_kiln_range", "_kiln_before")
