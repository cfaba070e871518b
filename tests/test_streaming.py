"""The streaming window job: late rows, several micro-batches, and a restart from saved progress."""

import os

import pyarrow.parquet as pq

from kiln.plans import sensor


def _write_parts(table, folder, name, parts):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_stream_job_reads_tables_of_many_part_files(spark, small_dir, scratch):
    data = f"{scratch}/parts"
    for name in ("wheel_speed", "cruise_status"):
        _write_parts(pq.read_table(os.path.join(small_dir, f"{name}.parquet")), f"{data}/{name}.parquet", "part", 3)
    got, want = sensor.sensor_window_stream(spark, data), sensor.build_lag_windows(spark, small_dir)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
