"""Remove passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Every word covered by a window that also occurs in
a document with a smaller ``doc_id`` goes; the first document keeps its passage.  Windows are
judged on the texts as given.

Two equal windows contain the same short word runs, so both choose the same one, the run with the
smallest hash, as their anchor.  Anchors are few (about one in twenty words).  Those found in more
than one document show which windows are worth comparing, and only these become rows: one per window,
reduced to the smallest ``doc_id`` per window before and after the shuffle.  A passage that very many
documents share thus never gathers in one task.

Null and blank texts have no words.  Rows with a null ``doc_id`` come after all others and
keep their text.  Repeated rows have the same ``doc_id`` and keep their text too, unless an earlier document has it; so do different texts under one ``doc_id``.  An empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.llm.hashing import distinct, gram_hashes, word_hashes
from kiln.llm.text import scratch_table, table

WINDOW = 50
RUN = 8
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of each window: the smallest hash of its word runs."""
    smallest, width = gram_hashes(words, RUN), 1
    span = WINDOW - RUN + 1
    while width < span:
        step = min(width, span - width)
        smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
        width += step
    return smallest


def _anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [word_hashes(text) for text in frame["text"]]
        found = [distinct(window_anchors(words)) if len(words) >= WINDOW else words[:0] for words in found]
        owners = np.repeat(frame["doc_id"].to_numpy(np.int64), [len(f) for f in found])
        yield pd.DataFrame({"anchor": np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64), "doc_id": owners})


def _windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of each text whose anchor is shared."""
    for frame in frames:
        hashes, starts, texts = [], [], frame["text_hash"].to_numpy()
        for text, anchors in zip(frame["text"], frame["anchors"]):
            words = word_hashes(text)
            at = np.flatnonzero(np.isin(window_anchors(words), np.asarray(anchors, np.int64).astype(np.uint64)))
            hashes.append(gram_hashes(words, WINDOW)[at])
            starts.append(at)
        counts = [len(s) for s in starts]
        owners = {"doc_id": np.repeat(frame["doc_id"].to_numpy(np.int64), counts), "text_hash": np.repeat(texts, counts)}
        yield pd.DataFrame(owners | {"start": np.concatenate(starts), "hash": np.concatenate(hashes).astype(np.int64)})


def kept_words(text: str | None, starts: np.ndarray) -> tuple[int, list[str]]:
    """The number of words of a text, and those that no window starting at ``starts`` covers."""
    words = WORD.findall(text or "")
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return len(words), [w for w, covered in zip(words, np.cumsum(change)) if not covered]


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        cut = [kept_words(text, np.asarray(s, np.int64)) for text, s in zip(frame["text"], frame["starts"])]
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": [n for n, _ in cut], "kept": [" ".join(k) for _, k in cut], "n_kept": [len(k) for _, k in cut]})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed`` and ``text``, the kept words joined by single spaces, of every row."""
    spark = docs.sparkSession
    session.ship_library(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    known = docs.where("doc_id IS NOT NULL")
    anchors = scratch_table(spark, known.mapInPandas(_anchors, "anchor long, doc_id long"), "passage_anchors")
    ends = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = anchors.join(ends.where("first < last").select("anchor"), "anchor")
    by_document = scratch_table(spark, shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "passage_documents")
    windows = known.join(by_document, "doc_id").select("doc_id", "text", "text_hash", "anchors")
    windows = scratch_table(spark, windows.mapInPandas(_windows, "doc_id long, text_hash long, start int, hash long"), "passage_windows")
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = windows.join(firsts.select("hash", "first"), "hash").where("first < doc_id")
    starts = scratch_table(spark, repeats.groupBy("doc_id", "text_hash").agg(F.collect_set("start").alias("starts")), "passage_repeats")
    none = F.array().cast("array<int>")
    marked = docs.join(starts, ["doc_id", "text_hash"], "left").select("doc_id", "text", F.coalesce("starts", none).alias("starts"))
    cut = marked.mapInPandas(_cut, "doc_id long, n_words long, kept string, n_kept long")
    return cut.select("doc_id", "n_words", (F.col("n_words") - F.col("n_kept")).alias("n_removed"), F.col("kept").alias("text"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what stays."""
    cut = remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
