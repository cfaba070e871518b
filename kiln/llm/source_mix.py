"""Mix a collection to target weights over a tree of domains, languages and sources.

A token budget is handed down the tree.  At each node the children share it by
weight, but none gets more than all documents below it can give in ``max_epochs``
passes; what one child cannot take goes to its siblings, and only what no sibling
can take is left to the level above.  A leaf fills its share with whole passes over
its documents and then with the first documents of one more pass.  The order of a
pass is a hash of seed, pass and ``doc_id``, so a rerun selects the same documents.

A text's tokens are estimated from its bytes.  The start of a pass is cut at a hash
value: token sums per slice of the hash range find the slice in which the budget
ends, and only that slice's documents are ordered, so no source is ever sorted in one
task.  The leaf whose next document would exceed the share stops before it.

Null or empty texts have no tokens; they come along in every pass their hash selects.
Null domain, language or source is a node of its own with the default weight.
Repeated rows have the same hash and are selected together.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.text import scratch_table, table

BYTES_PER_TOKEN = 4
SLICES = 4096
LEVELS = ("domain", "language", "source")


@dataclass(frozen=True)
class Target:
    """Relative weights of the nodes at each level, 1 for those not named, and how much to draw."""

    domain: Mapping[str, float] = field(default_factory=dict)
    language: Mapping[str, float] = field(default_factory=dict)
    source: Mapping[str, float] = field(default_factory=dict)
    budget_share: float = 1.0  # of the tokens the collection has
    max_epochs: int = 4
    seed: int = 17


PRODUCTION = Target(
    domain={"short": 0.2, "article": 0.5, "long": 0.3},
    language={"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    max_epochs=3,
)


def length_domain(text: Column) -> Column:
    """Text form by length: short (under 1,000 characters), article, or long (over 10,000)."""
    n = F.length(text)
    return F.when(n > 10_000, "long").when(n >= 1_000, "article").otherwise("short")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's ``given`` among its children by ``weight``, none above its ``room``.

    Children are taken by room per weight.  Those that fill up leave more to the rest:
    the common level of the rest is the largest of (given - rooms before) / (weights from
    here on).
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("room") / F.col("weight"), *[c for c in LEVELS if c in nodes.columns])
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    from_here = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = nodes.withColumn("level", (F.col("given") - before) / from_here)
    level = level.withColumn("level", F.max("level").over(siblings))
    return level.withColumn("given", F.least("room", F.col("level") * F.col("weight"))).drop("level")


def leaf_budgets(leaves: DataFrame, target: Target) -> DataFrame:
    """``leaves`` (the three levels and ``tokens``) with ``given``, the tokens to draw from each."""
    weights = dict(zip(LEVELS, (target.domain, target.language, target.source)))
    room = leaves.select(F.lit(0).alias("root"), *LEVELS, (F.col("tokens").cast("double") * target.max_epochs).alias("room"))
    given = room.groupBy("root").agg((F.sum("room") / target.max_epochs * target.budget_share).alias("given"))
    parent = ["root"]
    for level in LEVELS:
        nodes = room.groupBy(*parent, level).agg(F.sum("room").alias("room")).withColumn("weight", _weight(level, weights[level]))
        given = _share_out(nodes.join(given, parent), parent).select(*parent, level, "given")
        parent = [*parent, level]
    return leaves.join(given.drop("root"), list(LEVELS))


def _node(value: Column) -> Column:
    return F.coalesce(value, F.lit("(none)"))


def draw(docs: DataFrame, target: Target = PRODUCTION) -> DataFrame:
    """One row per drawn document and pass: ``row`` (all columns of ``docs``), the levels, ``tokens`` and ``epoch`` from 1."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select(
        "row",
        length_domain(text).alias("domain"),
        _node(F.col("row.lang")).alias("language"),
        _node(F.col("row.source")).alias("source"),
        F.ceil(F.octet_length(text) / BYTES_PER_TOKEN).alias("tokens"),
    )
    sizes = scratch_table(spark, rows.select("row.doc_id", *LEVELS, "tokens"), "source_mix_sizes")
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("given") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    budgets = leaf_budgets(leaves, target).select(*LEVELS, whole.alias("whole"), (F.col("given") - whole * F.col("tokens")).alias("rest"))
    budgets = scratch_table(spark, budgets, "source_mix_budgets")
    limits = scratch_table(spark, budgets.join(_pass_ends(sizes, budgets, target.seed), list(LEVELS), "left"), "source_mix_limits")
    drawn = rows.join(limits, list(LEVELS))
    begun = F.coalesce((_order(F.col("row.doc_id"), target.seed) < F.col("limit")).cast("int"), F.lit(0))
    passes = F.col("whole") + begun
    return drawn.where(passes > 0).select("row", *LEVELS, "tokens", F.explode(F.sequence(F.lit(1), passes)).alias("epoch"))


def _order(doc_id: Column, seed: int) -> Column:
    """A document's place in the pass after its leaf's whole passes: a hash from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed), F.col("whole")), 1)


def _pass_ends(sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """For each leaf, the smallest order value (``limit``) that its last, partial pass leaves out."""
    placed = sizes.join(budgets, list(LEVELS)).withColumn("place", _order(F.col("doc_id"), seed))
    placed = placed.withColumn("slice", F.floor(F.col("place") / (2**63 // SLICES)).cast("int"))
    leaf = Window.partitionBy(*LEVELS)
    sums = placed.groupBy(*LEVELS, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    so_far = sums.withColumn("until", F.sum("tokens").over(leaf.orderBy("slice")))
    last = so_far.where(F.col("until") > F.col("rest")).groupBy(*LEVELS).agg(
        F.min(F.struct("slice", (F.col("until") - F.col("tokens")).alias("before"))).alias("end")
    )
    edge = placed.join(last.select(*LEVELS, "end.*"), [*LEVELS, "slice"])
    filled = edge.withColumn("until", F.col("before") + F.sum("tokens").over(leaf.orderBy("place")))
    return filled.where(F.col("until") > F.col("rest")).groupBy(*LEVELS).agg(F.min("place").alias("limit"))


def mix_documents(docs: DataFrame, target: Target = PRODUCTION) -> DataFrame:
    """The drawn documents with the columns they came with, once per pass."""
    return draw(docs, target).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are drawn, and in which passes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return draw(docs).select("row.doc_id", *LEVELS, "tokens", "epoch")
