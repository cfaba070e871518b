"""Similar documents: an exact join on the Jaccard similarity of five-word shingle sets.

Two documents are linked when their sets share at least 80 percent of their union.

1. Documents with equal sets form a class; only classes are compared.
2. Every set is put in one order, rare shingles first.  Two similar sets must then share a
   shingle within their first fifth, so only these prefixes are joined.  Frequent shingles
   are those that some block of documents has more than once.  The order decides how much work
   is done, never which links are found.
3. In each prefix shingle's group, all classes are first compared with one hub, its smallest
   member.  Near copies of the hub are linked through it and need no pairs of their own.
4. Left are pairs of classes that are not yet connected.  Sizes, the shingle's places
   in both sets and the two similarities to the hub (Jaccard distance obeys the triangle
   inequality) rule out most.  The suffix filter bounds what two sets can share by the parts of the
   hash range that only one of them touches; what passes is compared in full, once per pair.
5. Links are joined into components, each named by its smallest ``doc_id``.

Case of A to Z doesn't matter.  A text of fewer than five words is one shingle.  Null and
blank texts have no shingles and are linked with nothing, as are rows without ``doc_id``.
Repeated rows have equal sets and stay or go together.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.llm.components import connected_components
from kiln.llm.hashing import mixed, shingle_set
from kiln.llm.text import scratch_table, table

PERCENT = 80
FREQUENT_SHINGLES = 1 << 17
BLOCK_SHINGLES = 2_000_000
BLOCK_REPEATS = 3
HUB_REACH = 0.6  # a class less similar to a hub than this has no link to the hub's near copies
SLACK = 1e-9
MARK_BITS = 1024


def _set_id(shingles: np.ndarray) -> int:
    """One number for a whole set: equal sets have equal ids."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mixed(np.sum(mixed(shingles + mixed(places)), dtype=np.uint64)[None])[0].astype(np.int64))


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document with its set's id and size, and a row per shingle that a block repeats."""
    seen: list[np.ndarray] = []

    def repeated() -> pd.DataFrame:
        shingles = np.sort(np.concatenate(seen))
        seen.clear()
        ends = np.flatnonzero(np.concatenate((shingles[1:] != shingles[:-1], [True])))
        counts = np.diff(ends, prepend=-1)
        often = counts >= BLOCK_REPEATS
        return pd.DataFrame(
            {"doc_id": None, "value": shingles[ends[often]].astype(np.int64), "size": counts[often], "is_document": False}
        )

    for frame in frames:
        sets = [shingle_set(text) for text in frame["text"]]
        seen += sets
        ids = pd.array([_set_id(s) if len(s) else None for s in sets], "Int64")
        yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "value": ids, "size": [len(s) for s in sets], "is_document": True})
        if sum(map(len, seen)) >= BLOCK_SHINGLES:
            yield repeated()
    if seen:
        yield repeated()


def _prefixes(frequent: np.ndarray, counts: np.ndarray):
    """Emits the first shingles of each set in the common order, once per set and task."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()
        for frame in frames:
            parts, nodes, sizes = [], [], []
            for text in frame["text"]:
                shingles = shingle_set(text)
                n = len(shingles)
                node = _set_id(shingles) if n else 0
                if not n or node in done:
                    continue
                done.add(node)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    often = np.where(frequent[at] == shingles, counts[at], 0)
                    shingles = shingles[np.argsort(often, kind="stable")]
                parts.append(shingles[: n - (PERCENT * n + 99) // 100 + 1])
                nodes.append(node)
                sizes.append(n)
            if len(done) > 1_000_000:
                done.clear()
            if parts:
                lengths = [len(p) for p in parts]
                yield pd.DataFrame(
                    {
                        "shingle": np.concatenate(parts).astype(np.int64),
                        "node": np.repeat(np.array(nodes, np.int64), lengths),
                        "size": np.repeat(sizes, lengths),
                        "place": np.concatenate([np.arange(k) for k in lengths]),
                    }
                )

    return run


def _marked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``marks``: bit i is set when the text's set has a hash in part i of the hash range."""
    for frame in frames:
        marks = []
        for text in frame["text"]:
            bits = np.zeros(MARK_BITS, np.uint8)
            bits[(shingle_set(text) >> np.uint64(32)) % np.uint64(MARK_BITS)] = 1
            marks.append(np.packbits(bits).view(np.int64))
        yield frame.assign(marks=marks)


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replaces pairs of texts by the similarity of their sets."""
    last, first = None, None
    for frame in frames:
        out = []
        for a, text_a, text_b in zip(frame["a"], frame["text_a"], frame["text_b"]):
            if a != last:
                last, first = a, shingle_set(text_a)
            second = shingle_set(text_b)
            both = len(np.intersect1d(first, second, assume_unique=True))
            out.append(both / (len(first) + len(second) - both))
        yield pd.DataFrame({"a": frame["a"], "b": frame["b"], "similarity": out})


def _verified(pairs: DataFrame, texts: DataFrame, job: str) -> DataFrame:
    """The similarity of each pair ``a, b`` of classes, each compared once."""
    second = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    both = second.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    compared = both.select("a", "b", "text_a", "text_b").mapInPandas(_compare, "a long, b long, similarity double")
    return scratch_table(pairs.sparkSession, compared, job)


def _hub_pairs(shared: DataFrame) -> DataFrame:
    near_size = F.least("size", "hub_size") >= HUB_REACH * F.greatest("size", "hub_size")
    return shared.where(near_size & (F.col("node") != F.col("hub"))).select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()


def _shared_at_most(a: str, b: str) -> Column:
    """A bound on the shingles two sets share: the size of ``a`` less the marks that only ``a`` has."""
    only = [F.bit_count(F.col(f"{a}.marks")[i].bitwiseAND(F.bitwise_not(F.col(f"{b}.marks")[i]))) for i in range(MARK_BITS // 64)]
    return F.col(f"{a}.size") - sum(only[1:], only[0])


def _open_pairs(shared: DataFrame, hubs: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that share a prefix shingle, aren't connected yet and may still be similar."""
    known = hubs.select(F.col("a").alias("hub"), F.col("b").alias("node"), "similarity")
    ratio = F.least("size", "hub_size") / F.greatest("size", "hub_size")
    high = F.when(F.col("node") == F.col("hub"), 1.0).when(F.col("similarity") >= 0, F.col("similarity"))
    high = high.otherwise(F.least(ratio, F.lit(HUB_REACH)))
    low = F.when(F.col("node") == F.col("hub"), 1.0).otherwise(F.greatest(F.coalesce("similarity", F.lit(0.0)), F.lit(0.0)))
    placed = shared.join(known, ["hub", "node"], "left").join(components, "node", "left").select(
        "shingle", "node", "size", "place", high.alias("high"), low.alias("low"), F.coalesce("component", "node").alias("component")
    )
    placed = scratch_table(shared.sparkSession, placed, "similar_places")
    near, reach = F.col("low") >= PERCENT / 100, F.col("high") >= HUB_REACH - SLACK
    groups = placed.groupBy("shingle").agg(
        F.count_if(~near).alias("apart"), F.count_if(~near & reach).alias("reach"), F.count_if(near).alias("near")
    )
    undecided = groups.where("apart > 1 OR (reach > 0 AND near > 0)").select("shingle")
    placed = placed.join(undecided, "shingle").join(texts.select("node", "marks"), "node")
    placed = scratch_table(shared.sparkSession, placed, "similar_undecided")
    apart, around = placed.where(~near), placed.where(near)

    def pairs(left: DataFrame, right: DataFrame, ordered: bool) -> DataFrame:
        x, y = left.alias("x"), right.alias("y")
        rest = F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
        may = (
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.component") != F.col("y.component"))
            & (100 * F.least("x.size", "y.size") >= PERCENT * F.greatest("x.size", "y.size"))
            & ((100 + PERCENT) * rest >= PERCENT * F.expr("x.size + y.size"))
            & ((100 + PERCENT) * _shared_at_most("x", "y") >= PERCENT * F.expr("x.size + y.size"))
            & ((100 + PERCENT) * _shared_at_most("y", "x") >= PERCENT * F.expr("x.size + y.size"))
            & (F.expr("x.low - y.high") <= 1 - PERCENT / 100 + SLACK)
            & (F.expr("y.low - x.high") <= 1 - PERCENT / 100 + SLACK)
        )
        if ordered:
            may = may & (F.col("x.node") < F.col("y.node"))
        return x.join(y, may).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    return pairs(apart, apart, True).union(pairs(apart.where(reach), around, False)).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row; see the module's description."""
    spark = docs.sparkSession
    session.ship_library(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = docs.mapInPandas(_describe, "doc_id long, value long, size long, is_document boolean")
    described = scratch_table(spark, described, "similar_sets")
    members = described.where("is_document").select("doc_id", F.col("value").alias("node"), F.col("size").alias("n_shingles"))
    counts = described.where("NOT is_document").groupBy("value").agg(F.sum("size").alias("n"))
    top = counts.orderBy(F.desc("n"), "value").limit(FREQUENT_SHINGLES).toPandas()
    frequent = top["value"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(frequent)
    emit = _prefixes(frequent[order], top["n"].to_numpy(np.int64)[order])
    prefixes = docs.where("doc_id IS NOT NULL").mapInPandas(emit, "shingle long, node long, size int, place int")
    common = prefixes.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = scratch_table(spark, prefixes.join(common, "shingle").distinct(), "similar_common")
    hubs = shared.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("other"), F.min_by("size", "node").alias("hub_size"))
    shared = scratch_table(spark, shared.join(hubs.where("hub < other").drop("other"), "shingle"), "similar_shared")

    classes = members.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    needed = scratch_table(spark, classes.join(shared.select("node").distinct(), "node"), "similar_needed")
    texts = docs.join(needed, "doc_id").dropDuplicates(["node"]).select("node", "text")
    texts = scratch_table(spark, texts.mapInPandas(_marked, "node long, text string, marks array<long>"), "similar_texts")

    link = F.col("similarity") >= PERCENT / 100 - SLACK
    by_hub = _verified(_hub_pairs(shared), texts, "similar_to_hub")
    links = by_hub.where(link)
    components = connected_components(links)
    others = _verified(_open_pairs(shared, by_hub, components, texts), texts, "similar_pairs").where(link)
    if not others.isEmpty():
        components = connected_components(links.union(others))

    named = classes.join(components, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(first, "component").select("node", "component_id")
    return members.join(names, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is the smallest of their group, with the columns they came with."""
    later = similar_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    later = scratch_table(docs.sparkSession, later, "similar_later")
    return docs.join(later, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(table(spark, data_dir, "documents"))
