"""The trie of all conversation openings, with totals of every subtree.

A node is a distinct sequence of first turns; conversations that start with it are its members.  Totals
pass from children to parents by time-forward processing: nodes are sorted by depth, deepest first, and
each sends its totals to its parent through a priority queue, where they wait until the sort reaches it.
A queue that outgrows its memory goes on in sorted runs on the task's disk, which end with the task.

The trie is cut into shards, each processed by one task.  A shard holds a topmost node of at most
``SHARD_MEMBERS`` members and all below it.  The totals of the shards' topmost nodes, added up per parent, enter the next round,
whose shards hold nodes of up to ``SHARD_MEMBERS`` times as many members, and so on up to the root.  A
shard's size thus never depends on how many conversations share an opening.

Null roles and texts count as empty.  Turns are ordered by ``turn``, null first, then by role and text,
so ties and repeated rows have one order; repeated rows are turns of their own.  Rows with a null
``conv_id`` belong to no conversation.  Very long conversations pass as a stream, turn by turn.  An empty table gives an empty trie,
without a root.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln import session
from kiln.llm.text import scratch_table

SHARD_MEMBERS = 1000
SALTS = 32
QUEUE_MEMORY = 500_000
END_BLOCK_BITS = 12
ROOT = b""
PASSED = "node binary, parent binary, top boolean, n_children long, n_leaves long, saved_tokens long"


def _salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SALTS)).cast("int")


def _salts(last: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), last)).alias("salt")


class SpillingQueue:
    """A priority queue that keeps at most ``memory`` entries in memory and the rest in sorted runs on disk."""

    def __init__(self, memory: int = QUEUE_MEMORY):
        self.memory, self.heap, self.runs = memory, [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.memory:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        for entry in sorted(self.heap):
            pickle.dump(entry, run)
        run.seek(0)
        self.heap = []
        self._next_of(run)

    def _next_of(self, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def first(self) -> tuple | None:
        """The smallest entry, left in the queue."""
        heads = [h[0] for h in (self.heap[:1], self.runs and [self.runs[0][0]]) if h]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] <= self.heap[0]):
            entry, _, run = heapq.heappop(self.runs)
            self._next_of(run)
            return entry
        return heapq.heappop(self.heap)


def _openings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A node per turn: the digest of its parent's digest, its role and its text."""
    current, depth, node = None, 0, ROOT
    for frame in frames:
        rows = []
        for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
            if conv_id != current:
                current, depth, node = conv_id, 0, ROOT
            parent, depth = node, depth + 1
            turn = f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass")
            node = hashlib.blake2b(parent + turn, digest_size=16).digest()
            rows.append((conv_id, depth, node, parent, len(text)))
        yield pd.DataFrame(rows, columns=["conv_id", "depth", "node", "parent", "tokens"])


def conversation_openings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, tokens`` of every opening of every conversation, the empty one included."""
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    ordered = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    steps = ordered.mapInPandas(_openings, "conv_id long, depth int, node binary, parent binary, tokens long")
    starts = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = F.lit(None).cast("binary")
    return steps.union(starts.select("conv_id", F.lit(0), F.lit(bytearray(ROOT)), none, F.lit(0).cast("long")))


def _round(members: int) -> Column:
    """The round that processes a node of ``n_convs`` members, from 1, in a trie of ``members`` conversations."""
    last = 1
    while SHARD_MEMBERS**last < members:
        last += 1
    beyond = [(F.col("n_convs") > SHARD_MEMBERS**r).cast("int") for r in range(1, last)]
    return reduce(Column.__add__, beyond, F.lit(1))


def trie_nodes(openings: DataFrame, members: int) -> tuple[DataFrame, DataFrame]:
    """A row per node (its smallest member, its size, the round and shard that process it), and ``node, conv_id`` of every conversation's last node.

    Nodes with many members are few; they meet their openings on a salted key, so that no task gets all of a frequent one.
    """
    large = openings.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs")).where(F.col("n_convs") > SHARD_MEMBERS)
    large = large.select("node", _round(members).alias("round"), _salts(F.lit(SALTS - 1)))
    rounds = openings.withColumn("salt", _salt("conv_id")).join(large, ["node", "salt"], "left").na.fill(1, ["round"])
    path = Window.partitionBy("conv_id").orderBy("depth")
    shard = F.first("node").over(Window.partitionBy("conv_id", "round").orderBy("depth"))
    placed = rounds.select("*", shard.alias("shard"), F.lead("depth").over(path).isNull().alias("ends"))
    placed = scratch_table(openings.sparkSession, placed.drop("salt"), "trie_openings")
    same = [F.first(c).alias(c) for c in ("parent", "depth", "tokens", "round", "shard")]
    nodes = placed.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *same)
    ends = placed.where("ends").select("node", "conv_id")
    return scratch_table(openings.sparkSession, nodes, "trie_nodes"), ends


def _time_forward(memory: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Totals of all nodes of a task's shards; nodes arrive by depth, deepest first, then by digest."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue = SpillingQueue(memory)
        for frame in frames:
            rows = []
            for node, parent, depth, top, saved, children, leaves in frame.itertuples(index=False):
                node = bytes(node)
                while (entry := queue.first()) and entry[:2] == (-depth, node):
                    queue.pop()
                    children, leaves, saved = children + 1, leaves + entry[2], saved + entry[3]
                leaves = leaves or 1
                if not top:
                    queue.push((1 - depth, bytes(parent), leaves, saved))
                rows.append((node, parent, top, children, leaves, saved))
            yield pd.DataFrame(rows, columns=["node", "parent", "top", "n_children", "n_leaves", "saved_tokens"])

    return run


def subtree_totals(nodes: DataFrame, rounds: int, memory: int = QUEUE_MEMORY) -> DataFrame:
    """``node, n_children, n_leaves, saved_tokens`` of every node."""
    done = []
    for r in range(1, rounds + 1):
        own = nodes.where(F.col("round") == r)
        if done:
            tops = reduce(DataFrame.union, done).where("top").groupBy(F.col("parent").alias("node"))
            sums = tops.agg(F.sum("saved_tokens").alias("below"), F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"))
            own = own.join(sums, "node", "left").na.fill(0, ["below", "children", "leaves"])
        else:
            own = own.select("*", *[F.lit(0).cast("long").alias(c) for c in ("below", "children", "leaves")])
        saved = (F.col("n_convs") - 1) * F.col("tokens") + F.col("below")
        top = F.col("node") == F.col("shard")
        rows = own.repartition("shard").select("node", "parent", "depth", top.alias("top"), saved.alias("saved"), "children", "leaves")
        rows = rows.sortWithinPartitions(F.col("depth").desc(), "node")
        done.append(scratch_table(nodes.sparkSession, rows.mapInPandas(_time_forward(memory), PASSED), "trie_totals"))
    return reduce(DataFrame.union, done).select("node", "n_children", "n_leaves", "saved_tokens")


def _end_digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per node over its blocks of ids, which arrive in order."""
    current, digest = None, None
    for frame in frames:
        rows = []
        for node, ids in zip(frame["node"], frame["ids"]):
            if node != current:
                if digest:
                    rows.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pd.DataFrame(rows, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` over the ids, ascending, of the conversations that end at a node.

    Ids are first joined in blocks of a fixed range, in parallel; only the blocks of one node pass through one task, as a stream.
    """
    blocks = ends.groupBy("node", F.shiftright("conv_id", END_BLOCK_BITS).alias("block"))
    blocks = blocks.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInPandas(_end_digests, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, memory: int = QUEUE_MEMORY) -> DataFrame:
    """A row per node of the trie of ``conv_id, turn, role, text`` rows.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's; with ``depth`` they name
    nodes.  ``n_convs`` counts members, ``n_children`` children and ``n_leaves`` childless nodes below or
    at the node.  ``saved_tokens`` is the text that a cache of shared openings would save in the subtree, in code points.
    ``ends_sha256`` sums up the conversations that end at the node.  ``ids`` adds conversations without turns.
    """
    spark = turns.sparkSession
    session.ship_library(spark)
    ids = turns.select("conv_id") if ids is None else ids.select("conv_id").union(turns.select("conv_id"))
    openings = scratch_table(spark, conversation_openings(turns, ids), "conversation_openings")
    members = openings.where("depth = 0").count()
    nodes, ends = trie_nodes(openings, members)
    rounds = nodes.agg(F.max("round")).first()[0] or 1
    totals = subtree_totals(nodes, rounds, memory)
    # The parent of a shard's topmost node may have very many children; others have few.
    salt = F.when((F.col("round") > 1) | (F.col("node") == F.col("shard")), _salt("node")).otherwise(0)
    last = F.when(F.col("n_convs") > SHARD_MEMBERS, SALTS - 1).otherwise(0)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), _salts(last))
    placed = nodes.withColumn("salt", salt).join(parents, ["parent", "salt"], "left")
    return placed.join(totals, "node").join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
