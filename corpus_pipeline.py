"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns those that stay, with
the columns they came with; the last one returns packed pieces.  ``run`` writes every
stage's result to the shared checkpoint folder and reads it back, so that a lost
executor costs at most the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import exact_duplicates, packing, quality_rules, similar_documents, source_mix
from kiln.llm.text import scratch_table, table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the plain rules or look unlike trusted text."""
    return quality_rules.filter_documents(docs, quality_rules.trusted_documents(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar_documents.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that domains, languages and sources reach their target weights."""
    return source_mix.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and combine the documents' token ids into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact duplicates", drop_copies),
    ("similar documents", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
