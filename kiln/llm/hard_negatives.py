"""Hard negatives: for each anchor and positive, the most similar vectors of other labels within a window of scores.

Vectors are scaled to integers and scored by their inner product, so that results are exact.  They are sorted by label and then
along a Hilbert curve, and written as blocks of ``BLOCK_ROWS`` rows with a zone map: the smallest and
largest value of every dimension, and of the label.  For an anchor and a zone map, interval arithmetic bounds the scores in
the block.  Only blocks whose bounds reach a window of one of a group's anchors are sent to that group; they come best bound first,
and are passed over once the group has better scores.  Anchors are read in groups of ``GROUP_ROWS``,
against slices of the blocks, and a slice returns just its best rows.

Rows take no part when ``vec_id``, the label, the vector or one of its components is null, or a component isn't finite.
Components beyond ``LARGEST`` count as that.  Shorter vectors count as if zeros followed.  Of equal scores
the smaller ``vec_id`` comes first.  Repeated rows count once; different rows that share a ``vec_id`` are never each other's
positive or negative.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln import session
from kiln.llm.text import scratch_table

SCALE = 256
LARGEST = 4096
BLOCK_ROWS = 1024
GROUP_ROWS = 512
SLICES = 8
ZONES_PER_PAGE = 1024
CURVE_BITS = 2
NO_SCORE = -(1 << 62)
ANY_SCORE = (NO_SCORE + 1, 1 << 62)

BLOCK = "n int, ids binary, labels binary, vectors binary, low array<long>, high array<long>, label_low long, label_high long"
FOUND = "group long, anchor int, window int, anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def curve_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Positions on the Hilbert curve, as rows of bytes in sorting order, of points with ``bits`` bits per dimension.

    Each bit plane, from the top, undoes the reflections and rotations that the planes above it caused (J. Skilling, 2004).
    """
    x = np.ascontiguousarray(cells.T, np.uint8)
    planes = [1 << b for b in reversed(range(1, bits))]
    for plane in planes:
        for axis in x:
            far = (axis & plane) != 0
            swap = np.where(far, 0, (x[0] ^ axis) & (plane - 1)).astype(np.uint8)
            x[0] ^= np.where(far, plane - 1, swap).astype(np.uint8)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.uint8)
    for plane in planes:
        turned ^= np.where(x[-1] & plane, plane - 1, 0).astype(np.uint8)
    x ^= turned
    by_plane = np.concatenate([(x >> b) & 1 for b in reversed(range(bits))])
    return np.packbits(by_plane, axis=0).T


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _with_curve(width: int, mean: float, deviation: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = 1 << CURVE_BITS - 1
        for frame in frames:
            grid = np.floor((_matrix(frame["vector"], width) - mean) / deviation) + half
            keys = curve_keys(np.clip(grid, 0, 2 * half - 1))
            yield frame.assign(curve=[k.tobytes() for k in keys])

    return run


def _blocks(width: int, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Blocks of ``size`` sorted rows; repeated rows are neighbours, and only the first of them stays."""

    def block(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> pd.DataFrame:
        order = np.argsort(ids, kind="stable")
        ids, labels, x = ids[order], labels[order], x[order]
        kind = np.int16 if np.abs(x).max(initial=0) < 1 << 15 else np.int32
        row = len(ids), ids.tobytes(), labels.tobytes(), x.astype(kind).tobytes(), x.min(0), x.max(0), labels.min(), labels.max()
        return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK.split(", ")])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, last = None, None
        for frame in frames:
            rows = np.column_stack([frame["vec_id"], frame["label"], _matrix(frame["vector"], width)]).astype(np.int64)
            before = rows[:1] - 1 if last is None else last
            new = (rows != np.concatenate([before, rows[:-1]])).any(axis=1)
            last = rows[-1:]
            held = rows[new] if held is None else np.concatenate([held, rows[new]])
            while len(held) >= size:
                yield block(held[:size, 0], held[:size, 1], held[:size, 2:])
                held = held[size:]
        if held is not None and len(held):
            yield block(held[:, 0], held[:, 1], held[:, 2:])

    return run


def write_blocks(rows: DataFrame, width: int, size: int, job: str) -> DataFrame:
    """``vec_id, label, vector, curve`` rows as a table of numbered blocks."""
    order = ["label", "curve", "vec_id", "vector"]
    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_blocks(width, size), BLOCK)
    return scratch_table(rows.sparkSession, packed.select(F.monotonically_increasing_id().alias("block"), "*"), job)


class Anchors:
    """The vectors of one group and, for each, its windows of scores."""

    def __init__(self, row, width: int, same_label: bool):
        self.ids, self.labels, x = unpack(row, width)
        self.x, self.same_label = x.astype(np.float64), same_label
        given = row.positives
        self.positives = [(i, 0, None, None, *ANY_SCORE) for i in range(row.n)] if given is None else [tuple(p.values()) for p in given]
        windows = 1 + max((p[1] for p in self.positives), default=0)
        self.low = np.full((row.n, windows), ANY_SCORE[1])
        self.high = np.full((row.n, windows), ANY_SCORE[0])
        for anchor, window, _, _, low, high in self.positives:
            self.low[anchor, window], self.high[anchor, window] = low, high

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest possible score of each anchor in each block with these zone maps."""
        up, down = np.maximum(self.x, 0), np.minimum(self.x, 0)
        return up @ low.T + down @ high.T, up @ high.T + down @ low.T

    def may_match(self, label_low: np.ndarray, label_high: np.ndarray) -> np.ndarray:
        mine = self.labels[:, None]
        return (label_low <= mine) & (mine <= label_high) if self.same_label else (label_low != mine) | (label_high != mine)

    def reach(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether scores between these bounds (anchors x blocks) can lie in one of an anchor's windows."""
        return ((self.low[:, :, None] <= high[:, None]) & (low[:, None] <= self.high[:, :, None])).any(axis=1)


def unpack(row, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = np.dtype(f"i{len(row.vectors) // (row.n * width)}") if width else np.int16
    x = np.frombuffer(row.vectors, kind).reshape(row.n, width)
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64), x


def _needed(width: int, same_label: bool, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The blocks that each group must read, from one page of zone maps at a time."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                group, zones = Anchors(row, width, same_label), pd.DataFrame(list(row.zones))
                number, n, label_low, label_high = (zones[c].to_numpy() for c in ("block", "n", "label_low", "label_high"))
                low, high = group.bounds(_matrix(zones["low"], width), _matrix(zones["high"], width))
                use = group.may_match(label_low, label_high)
                if same_label:
                    # A block with enough rows of the anchor's label alone guarantees k scores from its lower bound on.
                    sure = use & (label_low == label_high) & (n > k)
                    use &= high >= np.where(sure, low, NO_SCORE).max(axis=1)[:, None]
                use &= group.reach(low, high)
                best = np.where(use, high, NO_SCORE).max(axis=0)
                at = np.flatnonzero(use.any(axis=0))
                yield pd.DataFrame({"group": row.group, "block": number[at], "best": best[at].astype(np.int64)})

    return run


def _best(scores: np.ndarray, ids: np.ndarray, more: np.ndarray, more_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns per row of two sets of scores."""
    scores, ids = np.concatenate([scores, more], axis=1), np.concatenate([ids, more_ids], axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


class Search:
    """The best k rows so far in each window of a group."""

    def __init__(self, group: Anchors, k: int):
        self.group, self.k = group, k
        self.scores = np.full((*group.low.shape, k), NO_SCORE)
        self.ids = np.zeros((*group.low.shape, k), np.int64)

    def read(self, row, width: int) -> None:
        """Take up one block, unless its bounds show that it can't add to any window."""
        g = self.group
        low, high = (b[:, 0] for b in g.bounds(np.asarray(row.low)[None], np.asarray(row.high)[None]))
        open_ = (np.maximum(g.low, self.scores[:, :, -1]) <= high[:, None]) & (low[:, None] <= g.high)
        use = np.flatnonzero(open_.any(axis=1) & g.may_match(row.label_low, row.label_high)[:, 0])
        if not len(use):
            return
        ids, labels, x = unpack(row, width)
        scores = (g.x[use] @ x.T.astype(np.float64)).astype(np.int64)
        fits = ((g.labels[use, None] == labels) == g.same_label) & (g.ids[use, None] != ids)
        # Sorted once for all windows: by score, and of equal ones the smaller vec_id last.
        ranks = np.sort(np.where(fits, scores * row.n + np.arange(row.n - 1, -1, -1), NO_SCORE), axis=1)
        highest = np.clip(g.high[use], scores.min() - 1, scores.max())
        for w in range(g.low.shape[1]):
            end = (ranks < (highest[:, w, None] + 1) * row.n).sum(axis=1)
            at = end[:, None] - np.arange(1, min(self.k, row.n) + 1)
            top = np.take_along_axis(ranks, np.maximum(at, 0), axis=1)
            inside = (at >= 0) & (top != NO_SCORE) & (top // row.n >= g.low[use, w, None])
            found, found_ids = np.where(inside, top // row.n, NO_SCORE), ids[row.n - 1 - top % row.n]
            self.scores[use, w], self.ids[use, w] = _best(self.scores[use, w], self.ids[use, w], found, found_ids, self.k)

    def rows(self, number: int) -> pd.DataFrame:
        out = [
            (number, anchor, window, self.group.ids[anchor], positive, score, vec_id, found)
            for anchor, window, positive, score, _, _ in self.group.positives
            for vec_id, found in zip(self.ids[anchor, window], self.scores[anchor, window]) if found != NO_SCORE
        ]
        return pd.DataFrame(out, columns=[c.split()[0] for c in FOUND.split(", ")]).astype({"positive_id": "Int64", "positive_score": "Int64"})


def _search(width: int, same_label: bool, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows arrive by group and slice: first the group's anchors, then blocks, best bound first."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search, number = None, None
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.best is None or pd.isna(row.best):
                    if search:
                        yield search.rows(number)
                    search, number = Search(Anchors(row, width, same_label), k), row.group
                else:
                    search.read(row, width)
        if search:
            yield search.rows(number)

    return run


def best_in_windows(groups: DataFrame, blocks: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """The k best rows in each window of each anchor, as ``FOUND``.

    ``groups`` are blocks of anchors with a column ``positives``: windows as ``anchor, window, positive_id,
    positive_score, low, high``, or null for one window without bounds per anchor.
    """
    pages = max(1, -(-blocks.count() // ZONES_PER_PAGE))
    page = F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page")
    zones = blocks.select(page, F.struct("block", "n", "label_low", "label_high", "low", "high").alias("zone"))
    zones = zones.groupBy("page").agg(F.collect_list("zone").alias("zones"))
    groups = groups.withColumnRenamed("block", "group")
    asked = groups.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page")
    needed = asked.mapInPandas(_needed(width, same_label, k), "group long, block long, best long")
    part = F.pmod(F.xxhash64("block"), F.lit(SLICES)).cast("int").alias("slice")
    parts = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")
    sent = needed.join(blocks, "block").select("group", part, "best", *[c for c in blocks.columns if c != "block"])
    heads = groups.select("group", parts, F.lit(None).cast("long").alias("best"), *[c for c in groups.columns if c != "group"])
    rows = heads.unionByName(sent, allowMissingColumns=True).repartition("group", "slice")
    rows = rows.sortWithinPartitions("group", "slice", F.col("best").desc_nulls_first())
    found = rows.mapInPandas(_search(width, same_label, k), FOUND)
    order = Window.partitionBy("group", "anchor", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label`` and the integer ``vector`` of rows that take part."""
    sound = "vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    whole = f"transform(embedding, x -> CAST(floor({SCALE}D * greatest(least(CAST(x AS DOUBLE), {LARGEST}D), -{LARGEST}D)) AS BIGINT))"
    return vectors.where(f"embedding IS NOT NULL AND {sound}").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.expr(whole).alias("vector")
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of ``vec_id, embedding, label`` rows.

    ``is_anchor`` is an expression over ``vec_id``.  An anchor's positives are its best rows of the same label.  A negative has another label and a score
    from ``percent[0]`` to ``percent[1]`` percent of the positive's.
    """
    spark = vectors.sparkSession
    session.ship_library(spark)
    rows = scaled_vectors(vectors)
    parts = "aggregate(vector, {0}, (a, x) -> a + {1})"
    sums = rows.agg(
        F.max(F.size("vector")), F.sum(F.size("vector")), F.sum(F.expr(parts.format("0D", "x"))), F.sum(F.expr(parts.format("0D", "double(x) * x")))
    ).first()
    width, n = sums[0] or 0, sums[1] or 1
    mean = (sums[2] or 0) / n
    deviation = max((sums[3] or 0) / n - mean**2, 1e-9) ** 0.5
    placed = lambda some: some.mapInPandas(_with_curve(width, mean, deviation), "vec_id long, label long, vector array<long>, curve binary")
    blocks = write_blocks(placed(rows), width, BLOCK_ROWS, "vector_blocks")
    groups = write_blocks(placed(rows.where(is_anchor)), width, GROUP_ROWS, "anchor_groups")
    none = F.lit(None).cast("array<struct<anchor:int,window:int,positive_id:bigint,positive_score:bigint,low:bigint,high:bigint>>")
    near = best_in_windows(groups.withColumn("positives", none), blocks, width, positives, same_label=True)
    near = scratch_table(spark, near, "anchor_positives")
    least, most = (f"CAST({f}({p} * CAST(score AS DECIMAL(20)) / 100) AS BIGINT)" for f, p in zip(("ceil", "floor"), percent))
    window = F.struct("anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.expr(least).alias("low"), F.expr(most).alias("high"))
    windows = near.groupBy(F.col("group").alias("block")).agg(F.collect_list(window).alias("positives"))
    found = best_in_windows(groups.join(windows, "block"), blocks, width, negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
