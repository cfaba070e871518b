"""Toxicity by weak supervision: many voters, a model of how far to trust them, a classifier.

1. Voters.  Word beginnings that are much more frequent in the texts labelled toxic than in
   the others form a lexicon; each entry votes "toxic" on texts that have it and abstains
   on others.  The text's size and variety, as features, give pattern voters in the same way.
2. Label model.  Expectation maximization estimates how often each voter fires on toxic and on
   other texts, without looking at labels.  The share of toxic texts is
   taken as known.  A single voter's silence says nothing, that of all voters counts as a vote.  Voters that fire together more than the label
   explains are correlated, and each counts for less.
3. A logistic regression learns the model's posterior from all hashed features, and scores every
   document.

Fitting uses at most ``SAMPLE`` labelled rows whose crc32 of ``doc_id`` modulo 4 isn't 2; the
others are held out.  Labels, language, source and id are never inputs of a score.  Null and empty
texts get a score too, near the share of toxic texts.  Repeated rows score alike.  Without labels
every score is about 0.05; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.linear_text import FEATURES, Sample, draw_sample, fit, sigmoid, with_margins
from kiln.llm.text import table

SAMPLE = 12_000
VOTERS = 200
MIN_TOXIC_TEXTS = 4
MIN_SHARE = 0.015  # of the toxic texts
MAX_SLIPS = 0.05  # other texts with a voter's feature, per toxic text with it
ROUNDS = 30
MIN_CORRELATION = 0.5
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def find_voters(sample: Sample, toxic: np.ndarray) -> np.ndarray:
    """Features that mark labelled toxic texts, the most telling first."""
    owner = np.repeat(toxic, np.diff(sample.bounds))
    yes = np.bincount(sample.numbers[owner], minlength=FEATURES)
    no = np.bincount(sample.numbers[~owner], minlength=FEATURES)
    ratio = (yes / max(1, toxic.sum())) / ((no + 1) / max(1, (~toxic).sum()))
    telling = np.flatnonzero((yes >= max(MIN_TOXIC_TEXTS, MIN_SHARE * toxic.sum())) & (no <= MAX_SLIPS * yes))
    return telling[np.argsort(-yes[telling] * np.log(ratio[telling]), kind="stable")][:VOTERS]


def votes_of(sample: Sample, voters: np.ndarray) -> np.ndarray:
    """A 0/1 matrix of texts by voters."""
    column = np.full(FEATURES, -1)
    column[voters] = np.arange(len(voters))
    votes = np.zeros((len(sample.bounds) - 1, len(voters)))
    hit = column[sample.numbers] >= 0
    votes[np.repeat(np.arange(len(votes)), np.diff(sample.bounds))[hit], column[sample.numbers[hit]]] = 1
    return votes


def label_posterior(votes: np.ndarray, share: float) -> np.ndarray:
    """The probability that each text is toxic, from its votes and the ``share`` of toxic texts."""
    silent = ~votes.any(axis=1)
    votes = np.column_stack((votes, silent))
    n = len(votes)
    posterior = np.where(silent, share / 10, 0.9)
    for _ in range(ROUNDS if n else 0):
        toxic, other = posterior.sum() + 1, (1 - posterior).sum() + 1
        fires = (posterior @ votes + 0.5) / toxic
        slips = ((1 - posterior) @ votes + 0.05) / other
        spread = votes - np.outer(posterior, fires) - np.outer(1 - posterior, slips)
        scale = np.sqrt((spread**2).mean(axis=0)) + 1e-9
        together = np.clip((spread.T @ spread) / n / np.outer(scale, scale), 0, 1)
        trust = 1 / (np.where(together > MIN_CORRELATION, together, 0).sum(axis=1) + 1e-9)
        posterior = sigmoid(np.log(share / (1 - share)) + votes @ (np.log(fires / slips) * np.minimum(trust, 1)))
    return posterior


def fit_classifier(sample: Sample) -> tuple[np.ndarray, float]:
    """Feature weights and intercept of the classifier that learns the label model's posterior."""
    toxic = sample.labels["toxic"].fillna(0).to_numpy() == 1
    share = (toxic.sum() + 1) / (len(toxic) + 20)
    target = label_posterior(votes_of(sample, find_voters(sample, toxic)), share)

    def slopes(margins: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        error = sigmoid(margins + extra[0]) - target
        return error, np.array([error.mean() if len(error) else 0.0])

    weights, extra = fit(sample, slopes, np.array([-3.0]))
    return weights, float(extra[0])


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every row of ``docs``."""
    sample = draw_sample(docs, labels.select("doc_id", "toxic"), ~held_out(F.col("doc_id")), sample_size)
    weights, intercept = fit_classifier(sample)
    score = 1 / (1 + F.exp(-(F.col("margin") + intercept)))
    return with_margins(docs, weights).select("doc_id", score.alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    scores = toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
