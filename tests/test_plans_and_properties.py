"""Plan shapes of the main operators, and property tests against brute-force versions."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import same_rows
from kiln.operators import matrix
from kiln.plans import sensor
from kiln.sources.runs import pair_runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_asof_and_windows_shuffle_the_logs_once(spark, small_dir):
    plan = _plan(sensor.build_lag_windows(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("hashpartitioning(run#") >= 1
    big_windows = [line for line in plan.splitlines() if "Window [" in line and "time#" in line and "bucket#" in line]
    assert len(big_windows) == 2
    lines = plan.splitlines()
    repartition = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "REPARTITION_BY_COL" in line]
    assert len(repartition) == 1 and "bucket" in lines[repartition[0]]
    # The speed rows reach that exchange through a broadcast join only: no shuffle of the logs before it.
    speed_path = lines[repartition[0] + 1 : repartition[0] + 8]
    assert not any("Exchange hashpartitioning" in line for line in speed_path)


def test_windows_of_long_runs_shuffle_the_logs_once(spark, small_dir):
    plan = _plan(sensor.build_lag_windows(spark, small_dir, rows_per_bucket=100))
    assert plan.count("REPARTITION_BY_COL") == 1
    # Context rows are limited to the last ones of each bucket before they move.
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_windows_are_cut_in_the_order_of_the_asof_join(spark, small_dir):
    plan = _plan(sensor.build_lag_windows(spark, small_dir))
    sorts = [line for line in plan.splitlines() if "Sort [run#" in line and "bucket#" in line and "time#" in line]
    assert len(sorts) == 1 and "speed#" in sorts[0]


def test_runs_are_paired_without_sorting_the_log_rows(spark):
    # Made-up file names; rows without a run are never a pair.
    speed = spark.createDataFrame([("a", "a2"), ("a", "a1"), ("a", None), ("b", "b1"), (None, "x")], "run string, file_name string")
    status = spark.createDataFrame([("a", "a3"), ("c", None), (None, "y")], "run string, file_name string")
    pairs = pair_runs(speed, status)
    found = sorted(map(tuple, pairs.collect()), key=repr)
    assert found == sorted([("a", "a1", "a3", True), ("b", "b1", None, False), ("c", None, None, False), (None, "x", None, False), (None, None, "y", False)], key=repr)
    below = [line for line in _plan(pairs).splitlines() if "Aggregate" in line or "Scan" in line]
    assert all("HashAggregate" in line for line, scan in zip(below, below[1:]) if "Scan" in scan)


def test_usage_is_the_same_for_any_bucket_size(spark, small_dir):
    base = sensor.cruise_usage_report(spark, small_dir).collect()
    ok, msg = same_rows(sensor.cruise_usage_report(spark, small_dir, rows_per_bucket=23).collect(), base)
    assert base and ok, msg


def test_expression_operators_have_no_python_stage(spark, small_dir):
    m = spark.read.parquet(f"{small_dir}/matrices.parquet")
    for df in (matrix.row_scale(m, 1, 5.0), sensor.sensor_aligned_readings(spark, small_dir)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def _brute_windows(speed, status, k):
    """Direct definition: hold the latest status at or before each reading, then the last k + 1 speeds."""
    out = []
    for run in sorted({r for r, _, _ in speed}):
        rows = sorted([(t, v) for r, t, v in speed if r == run and t is not None],
                      key=lambda tv: (tv[0], float("-inf") if tv[1] is None else tv[1]))
        st_rows = [(t, s) for r, t, s in status if r == run and t is not None]
        aligned = []
        for t, v in rows:
            before = [tt for tt, _ in st_rows if tt <= t]
            if not before:
                continue
            t0 = max(before)
            on = 1 if any(s == 6 for tt, s in st_rows if tt == t0) else 0
            aligned.append((t, v, on))
        for i in range(k, len(aligned)):
            feats = tuple(aligned[i - j][1] for j in range(k + 1))
            out.append((run, aligned[i][0], feats, aligned[i][2]))
    return sorted(out, key=repr)


series_rows = st.lists(
    st.tuples(st.sampled_from(["r1", "r2"]), st.one_of(st.none(), st.integers(0, 30).map(float)),
              st.one_of(st.none(), st.integers(0, 200).map(float))),
    min_size=0, max_size=60,
)
status_rows = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.one_of(st.none(), st.integers(0, 30).map(float)),
              st.one_of(st.none(), st.sampled_from([2, 6]))),
    min_size=0, max_size=20,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(speed=series_rows, status=status_rows, k=st.integers(0, 4), rpb=st.sampled_from([1, 3, 1000]))
def test_windows_match_brute_force(spark, speed, status, k, rpb):
    # Made-up readings: speeds given directly in m/s units of the file (km/h), statuses 2 or 6.
    ws = spark.createDataFrame([(f"{r}_CAN_Messages_decoded_wheel_speed_fl.csv", t, v, 0) for r, t, v in speed],
                               "file_name string, time double, message double, bus int")
    cs = spark.createDataFrame([(f"{r}_CAN_Messages_acc_status.csv", t, s, 0) for r, t, s in status],
                               "file_name string, time double, message int, bus int")
    got = sensor.windows_from(ws, cs, k, rows_per_bucket=rpb).collect()
    conv = [(r, t, None if v is None else v * 1000.0 / 3600.0) for r, t, v in speed]
    want = _brute_windows(conv, status, k)
    got_rows = sorted(((r["run"], r["time"], tuple(r["features"]), r["label"]) for r in got), key=repr)
    # Rows equal in (time, speed) are interchangeable, so compare the multisets.
    assert len(got_rows) == len(want)
    assert sorted(map(repr, got_rows)) == sorted(map(repr, want))


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 6), st.integers(1, 6), st.integers(0, 10_000))
def test_rref_properties(rows, cols, seed):
    a = np.random.default_rng(seed).integers(-4, 5, size=(rows, cols)).astype(float)
    r = matrix.rref(a)
    assert np.allclose(matrix.rref(r), r)
    assert np.linalg.matrix_rank(r) == np.linalg.matrix_rank(a)
    nz = matrix.nonzero_rows(r)
    if len(nz):
        assert np.linalg.matrix_rank(np.vstack([nz, a])) == len(nz)
        lead = [int(np.nonzero(row)[0][0]) for row in nz]
        assert lead == sorted(lead) and len(set(lead)) == len(lead)
        for i, c in enumerate(lead):
            assert abs(nz[i, c] - 1) < 1e-9 and np.allclose(np.delete(r[:, c], i), 0)
    assert all(not np.any(row) for row in r[len(nz):])
