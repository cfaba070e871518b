"""Quality grades by ordinal regression: one weight per text feature, ordered thresholds between grades.

The model is a cumulative link: a text with margin ``m`` has a grade above ``k`` with probability
``sigmoid(m - threshold k)``.  Thresholds rise, so these tail probabilities fall from grade to grade,
and the expected grade is their sum.  A document is kept when its grade is likely to reach ``KEEP_FROM``.

Grades are 0 for poor text, 1 for good text with toxic passages and 2 for good text.  Fitting uses
at most ``SAMPLE`` labelled rows.  Null and empty texts are scored by their size alone.  Repeated
rows score alike.  Without labels every document gets the same grade and is kept; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.linear_text import Sample, draw_sample, fit, sigmoid, with_margins
from kiln.llm.text import table

SAMPLE = 12_000
GRADES = 3
KEEP_FROM = 1
KEEP_PROBABILITY = 0.5


def thresholds(raw: np.ndarray) -> np.ndarray:
    """Rising thresholds from free parameters: the first, then the logarithms of the steps."""
    return raw[0] + np.concatenate(([0.0], np.cumsum(np.exp(raw[1:]))))


def fit_grades(sample: Sample, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and thresholds that maximize the likelihood of the ratings."""

    def slopes(margins: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.concatenate(([-np.inf], thresholds(raw), [np.inf]))
        above, reached = (sigmoid(np.clip(margins - cuts[grades + i], -30, 30)) for i in (1, 0))
        chance = np.maximum(reached - above, 1e-9)
        steep_above, steep_reached = above * (1 - above), reached * (1 - reached)
        by_margin = -(steep_reached - steep_above) / chance
        by_cut = np.zeros(GRADES + 1)
        np.add.at(by_cut, grades, steep_reached / chance)
        np.add.at(by_cut, grades + 1, -steep_above / chance)
        by_cut = by_cut[1:-1] / max(1, len(grades))
        tail = np.cumsum(by_cut[::-1])[::-1]
        return by_margin, np.concatenate(([tail[0]], tail[1:] * np.exp(raw[1:])))

    weights, raw = fit(sample, slopes, np.concatenate(([-1.0], np.zeros(GRADES - 2))))
    return weights, thresholds(raw)


def grade_documents(docs: DataFrame, ratings: DataFrame, sample_size: int = SAMPLE) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, kept`` of every row; ``ratings`` has ``doc_id`` and ``grade`` (int)."""
    sample = draw_sample(docs, ratings, F.col("grade").isNotNull(), sample_size)
    weights, cuts = fit_grades(sample, sample.labels["grade"].to_numpy(np.int64))
    above = [1 / (1 + F.exp(F.lit(float(c)) - F.col("margin"))) for c in cuts]
    tail = above[KEEP_FROM - 1]
    return with_margins(docs, weights).select(
        "doc_id",
        sum(above[1:], above[0]).alias("expected_grade"),
        tail.alias("tail_probability"),
        (tail >= KEEP_PROBABILITY).alias("kept"),
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return grade_documents(table(spark, data_dir, "documents"), ratings)
