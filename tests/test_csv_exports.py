"""CSV exports with varying headers, read into typed tables with bad lines set aside."""

import os

import pytest
from pyspark.sql.types import StructType

from kiln.plans import flows, sensor
from kiln.sources import csv_exports
from kiln.sources.runs import RunPairingError

# Made-up exports: other column orders, CRLF, a repeated header, blank, cut and long lines, misfit cells, quotes.
FILES = {
    "a.csv": "Flow ID, Source Port,Flow Bytes/s\r\nx,80,NaN\r\n\r\nFlow ID, Source Port,Flow Bytes/s\r\ny,,Infinity\r\ny,,Infinity\r\n",
    "b.csv": "Flow Bytes/s, Other,Flow ID, Source Port\n1.5,?,\"q, \"\"z\"\"\",443\n2.5,?,cut\n1,2,3,4,5\n,,,\n1,?,w,80.5\nno,?,w,1",
    "c.csv": "Flow ID\n",
}


@pytest.fixture()
def exports(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_flows_and_bad_lines_add_up(spark, exports, scratch):
    rows, bad = flows.import_captures(spark, exports, os.path.join(scratch, "captures"), "flow_id string, source_port int, flow_bytes_s double")
    found = sorted((r.file_name, r.flow_id, r.source_port, str(r.flow_bytes_s)) for r in rows.where("flow_id IS NOT NULL").collect())
    assert found == [
        ("a.csv", "x", 80, "nan"), ("a.csv", "y", None, "inf"), ("a.csv", "y", None, "inf"), ("b.csv", 'q, "z"', 443, "1.5"),
    ]
    assert rows.count() == 5
    assert sorted(map(tuple, bad.collect())) == [
        ("b.csv", "1,2,3,4,5", "5 fields instead of 4"),
        ("b.csv", "1,?,w,80.5", "not a value of column source_port"),
        ("b.csv", "2.5,?,cut", "3 fields instead of 4"),
        ("b.csv", "no,?,w,1", "not a value of column flow_bytes_s"),
    ]


def test_large_files_are_shared_by_tasks(spark, tmp_path):
    lines = "".join(f"{i},{i}\n" for i in range(60_000))
    (tmp_path / "big.csv").write_text("a,b\n" + lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        rows = csv_exports.typed_rows(csv_exports.read_exports(spark, str(tmp_path)), StructType.fromDDL("b long, a long"))
        assert rows.rdd.getNumPartitions() > 3
        assert rows.where("a = b AND reason IS NULL").agg({"a": "sum"}).first()[0] == sum(range(60_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_windows_need_both_logs_of_a_run(spark, tmp_path, scratch):
    # Made-up drive logs: r1 has both files, r2 lacks its status file.
    (tmp_path / "r1_CAN_Messages_decoded_wheel_speed_fl.csv").write_text("Message,Time\n36,0\nERR,1\n108,2\n,3\n")
    (tmp_path / "r1_CAN_Messages_acc_status.csv").write_text("Time,Bus,Message\r\n0,0,6\r\n2.5,0,2\r\n")
    (tmp_path / "r2_CAN_Messages_decoded_wheel_speed_fl.csv").write_text("Message,Time\n36,0\n36,1\n36,2\n")
    with pytest.raises(RunPairingError):
        sensor.windows_from_csv_logs(spark, str(tmp_path), k=1)
    rows = sensor.windows_from_csv_logs(spark, str(tmp_path), k=1, on_orphans="skip", out_path=os.path.join(scratch, "csv_windows"))
    assert sorted(map(tuple, rows.collect())) == [("r1", 1.0, [None, 10.0], 1), ("r1", 2.0, [30.0, None], 1), ("r1", 3.0, [None, 30.0], 0)]
    assert [r.run for r in spark.read.parquet(os.path.join(scratch, "csv_windows", "orphans")).collect()] == ["r2"]
