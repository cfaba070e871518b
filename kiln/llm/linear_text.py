"""Linear models over hashed text features: sampling labelled rows, fitting and scoring.

A text's features are its distinct words, its distinct word beginnings, its size and
its share of distinct words, each hashed to one of ``FEATURES`` numbers.  Models are
fitted on the driver, from a sample whose size is a parameter, and score all documents
on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln import session
from kiln.llm.hashing import distinct, mixed, word_hashes

FEATURES = 1 << 20
STEM_BYTES = 4
STEPS = 150
RATE = 0.05
SHRINK = 1e-4
COPY_BANDS = 6
COPY_HASHES = 5


def features(text: str | None) -> np.ndarray:
    """The sorted feature numbers of a text."""
    words = distinct(word_hashes(text, lower=True))
    stems = word_hashes(text, lower=True, longest=STEM_BYTES)
    size = int(np.log2(1 + len(stems)) * 2)
    variety = 10 * len(words) // max(1, len(stems))
    shape = mixed(np.array([1000 + size, 2000 + variety], np.uint64))
    return distinct(np.concatenate((words, distinct(stems + np.uint64(1)), shape)) & np.uint64(FEATURES - 1)).astype(np.int32)


@dataclass
class Sample:
    """Feature numbers of all sampled texts in one array, with each text's bounds, and the labels."""

    numbers: np.ndarray
    bounds: np.ndarray
    labels: pd.DataFrame

    def margins(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(weights[self.numbers])))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def gradient(self, by_text: np.ndarray) -> np.ndarray:
        spread = np.repeat(by_text, np.diff(self.bounds))
        return np.bincount(self.numbers, weights=spread, minlength=FEATURES) / max(1, len(by_text))


def _first_of_kind(found: list[np.ndarray]) -> np.ndarray:
    """True for texts that aren't a near copy of an earlier one.

    Two texts count as copies when all smallest hashes of a band agree, which is likely for sets that
    share most features and very unlikely for others.
    """
    keep = np.ones(len(found), bool)
    starts = np.cumsum([0, *map(len, found)])[:-1]
    numbers = np.concatenate(found).astype(np.uint64) if found else np.zeros(0, np.uint64)
    for band in range(COPY_BANDS):
        seeds = range(band * COPY_HASHES, (band + 1) * COPY_HASHES)
        smallest = [np.minimum.reduceat(mixed(numbers + np.uint64((seed + 1) << 20)), starts) for seed in seeds] if found else []
        seen: set[tuple] = set()
        for i, key in enumerate(zip(*smallest)):
            keep[i] &= key not in seen
            seen.add(key)
    return keep


def draw_sample(docs: DataFrame, labels: DataFrame, allowed: Column, limit: int) -> Sample:
    """Features of at most ``limit`` labelled documents, picked by a hash of ``doc_id``; near copies count once."""
    session.ship_library(docs.sparkSession)
    picked = labels.where(allowed & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(limit)
    columns = [c for c in labels.columns if c != "doc_id"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["numbers"] = [features(text).tobytes() for text in frame.pop("text")]
            yield frame

    types = ", ".join(f"{c} {labels.schema[c].dataType.simpleString()}" for c in columns)
    joined = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", *columns, "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = joined.mapInPandas(read, f"doc_id {id_type}, {types}, numbers binary").toPandas().sort_values("doc_id", ignore_index=True)
    found = [np.frombuffer(b, np.int32) for b in rows.pop("numbers")]
    keep = _first_of_kind(found)
    found, rows = [f for f, k in zip(found, keep) if k], rows[keep].reset_index(drop=True)
    bounds = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int64)
    return Sample(np.concatenate([np.zeros(0, np.int32), *found]), bounds, rows)


def fit(sample: Sample, slopes: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], extra: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and extra parameters that minimize a loss (Adam, all rows in each step).

    ``slopes(margins, extra)`` returns the loss's slope in each text's margin and in each extra parameter.
    """
    theta = np.concatenate((np.zeros(FEATURES), extra))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        by_text, by_extra = slopes(sample.margins(theta[:FEATURES]), theta[FEATURES:])
        slope = np.concatenate((sample.gradient(by_text) + SHRINK * theta[:FEATURES], by_extra))
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return theta[:FEATURES], theta[FEATURES:]


def with_margins(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``margin``, the sum of its features' weights, of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            margins = [float(shared.value[features(text)].sum()) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "margin": margins})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {id_type}, margin double")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
