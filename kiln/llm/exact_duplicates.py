"""Exact duplicates: rows whose texts are equal once white space is normalized.

Equal texts are combined in three steps, each comparing whole texts: within a task
(Spark's partial aggregation), then among the rows of one salt, then among the
winners of all salts.  A text that fills a third of the table thus reaches the last
step as at most one row per salt.  Of equal texts the row with the smallest
``doc_id`` stays.

Null text counts as empty text, and all empty texts are equal.  A null ``doc_id``
counts as larger than any other.  Repeated rows are duplicates of each other.  An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.text import table

SALTS = 16


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")


def _combine(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct ``full`` text: the smallest ``first`` and the ``group_size``."""
    keyed = rows.select("*", F.sha2("full", 256).alias("digest"), F.pmod(F.xxhash64("first"), F.lit(salts)).alias("salt"))
    merged = keyed.groupBy("digest", "salt", "full").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n"))
    return merged.groupBy("digest", "full").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))


def keep_first(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    Columns must have types that Spark can order, so no maps.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), row.alias("row"))
    return _combine(docs.select(first.alias("first"), normalized(F.col("text")).alias("full")), salts).select("first.row.*")


def mark_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every row's ``doc_id, keep_id, group_size, kept`` and ``text_sha256`` of its normalized text.

    Only groups of two or more are joined back, on the text's digest and a second,
    independent hash; Spark splits that join where one text has very many copies.
    """
    rows = docs.select(F.col("doc_id").alias("first"), normalized(F.col("text")).alias("full"))
    groups = _combine(rows, salts).where("group_size > 1").select(
        F.col("digest").alias("text_sha256"), F.xxhash64("full").alias("check"), "first", "group_size"
    )
    members = rows.select(F.col("first").alias("doc_id"), F.sha2("full", 256).alias("text_sha256"), F.xxhash64("full").alias("check"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return members.join(groups, ["text_sha256", "check"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier one."""
    return mark_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))
