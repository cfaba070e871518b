"""As-of join, lag windows and derivatives on small hand-built series."""

import math
from kiln.plans import sensor


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tasks_of_a_derivative_grow_with_the_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sensor, "WHEEL_ROWS_PER_BUCKET", 100)
    n = sensor.read_table(spark, small_dir, "wheel_speed").where("time IS NOT NULL").count()
    assert sensor.wheel_acceleration(spark, small_dir).rdd.getNumPartitions() == -(-n // 100)
