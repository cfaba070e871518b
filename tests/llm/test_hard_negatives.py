"""Hard negatives against all pairs in plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import hard_negatives


def expected(rows, every):
    sound, out = {}, []
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            sound[vec_id, label, tuple(math.floor(256 * x) for x in vector)] = None
    for anchor, label, a in sound:
        if anchor % every:
            continue
        score = lambda b: sum(x * y for x, y in zip(a, b))
        others = sorted((-score(v), i, lab) for i, lab, v in sound if i != anchor)
        for s, positive, _ in [o for o in others if o[2] == label][:5]:
            hits = [(i, -t) for t, i, lab in others if lab != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out += [(anchor, positive, rank + 1, i, -s, t) for rank, (i, t) in enumerate(hits)]
    return sorted(out)


def mined(spark, rows, every):
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, score int")
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % every == 0).collect()))


def vectors(n, width, seed=3, spread=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width)) * spread
    return [(i, [float(np.float32(x)) for x in centres[i % 4] + rng.normal(size=width) * 0.3], int(i % 4 if i % 5 else rng.integers(4))) for i in range(n)]


@pytest.mark.parametrize("block, group, zones", [(1024, 512, 1024), (16, 4, 5)])
def test_clustered_vectors(spark, monkeypatch, block, group, zones):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group)
    monkeypatch.setattr(hard_negatives, "ZONES_PER_PAGE", zones)
    rows = vectors(400, 6)
    found = mined(spark, rows, 20)
    assert found == expected(rows, 20) and len(found) > 100


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = vectors(60, 3)
    rows += [(i, [0.5, 0.25, 0.125], 1 + i % 2) for i in range(100, 140)]
    rows += rows[:9] + [(100, [0.5, 0.25, 0.125], 1)]
    rows += [(200, None, 1), (210, [1.0, None, 1.0], 1), (220, [1.0, inf, 1.0], 1), (230, [nan, 1.0, 1.0], 2), (240, [1.0] * 3, None)]
    rows += [(250, [0.5], 1), (None, [1.0] * 3, 1), (260, [], 2), (270, [-3.0, 0.0, -1e-9], 3)]
    assert mined(spark, rows, 10) == expected(rows, 10)
    assert mined(spark, [], 10) == []
    assert mined(spark, [(1, [1.0], 1)], 10) == []


def test_equal_scores_at_the_edges_of_windows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    random.seed(5)
    rows = [(i, [random.choice([-1.0, 0.0, 0.5, 1.0]) for _ in range(3)], i % 3) for i in range(200)]
    found = mined(spark, rows, 10)
    assert found == expected(rows, 10) and len(found) > 100


def test_only_anchors_are_placed_on_the_curve_for_groups(spark, monkeypatch):
    plans, write = {}, hard_negatives.write_blocks

    def written(rows, width, size, job):
        plans[job] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write(rows, width, size, job)

    monkeypatch.setattr(hard_negatives, "write_blocks", written)
    assert mined(spark, vectors(60, 3), 10)
    above, below = plans["anchor_groups"].split("MapInPandas")
    assert "% 10" in below and "% 10" not in above and "% 10" not in plans["vector_blocks"]


def test_the_curve_visits_neighbours():
    random.seed(2)
    cells = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    order = sorted(range(64), key=lambda i: hard_negatives.curve_keys(cells)[i].tobytes())
    steps = np.abs(np.diff(cells[order], axis=0)).sum(axis=1)
    assert (steps == 1).all()
