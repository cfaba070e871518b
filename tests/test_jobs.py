"""Laws of the preparation jobs: splits, scaling, batches, random columns, ranks and orphans."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.functions import random as rnd
from kiln.operators import ordering, prep
from kiln.plans import catalog, sensor
from kiln.sources.runs import RunPairingError, check_pairing


def test_window_split_shares_and_reproducibility(spark, medium_dir):
    split = sensor.sensor_window_split(spark, medium_dir).persist()
    n = split.count()
    shares = {r["split"]: r["count"] / n for r in split.groupBy("split").count().collect()}
    for name, p in (("train", 0.1), ("validation", 0.05), ("test", 0.85)):
        assert abs(shares[name] - p) <= 4 * math.sqrt(p * (1 - p) / n)
    again = sensor.sensor_window_split(spark, medium_dir).repartition(3)
    assert split.exceptAll(again).count() == 0
    other = sensor.split_windows(sensor.sensor_lag_windows(spark, medium_dir), seed=7)
    assert other.exceptAll(split).count() > 0


def test_standardize_laws(spark, medium_dir):
    st = sensor.sensor_window_standardize(spark, medium_dir).where(F.col("split") == "train")
    for i in (1, 6, 11):
        x = F.try_element_at("features", F.lit(i))
        row = st.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")).first()
        assert abs(row["m"]) < 1e-9 and (abs(row["s"] - 1) < 1e-9 or row["s"] == 0)


def test_minibatch_laws(spark, medium_dir):
    b = sensor.sensor_minibatches(spark, medium_dir).persist()
    sizes = b.groupBy("split", "epoch").agg(F.count(F.lit(1)).alias("m"), F.max("batch_id").alias("top"),
                                            F.countDistinct("batch_id").alias("used")).collect()
    for r in sizes:
        nb = math.ceil(r["m"] / 128)
        assert r["top"] < nb
        if r["m"] >= 1280:
            assert r["used"] == nb
    train = b.where("split = 'train'")
    e1 = train.where("epoch = 1").select("run", "time", F.col("batch_id").alias("b1"))
    e2 = train.where("epoch = 2").select("run", "time", F.col("batch_id").alias("b2"))
    assert e1.join(e2, ["run", "time"]).where("b1 <> b2").count() > 0
    val = b.where("split = 'validation'")
    assert val.groupBy("run", "time").agg(F.countDistinct("batch_id").alias("k")).where("k > 1").count() == 0


def test_random_columns_moments_and_keys(spark):
    df = spark.range(200_000).withColumnRenamed("id", "k")
    u = rnd.keyed_uniform(42, "k")
    cols = df.select(
        rnd.uniform(u, 0.0, 1.0).alias("u"), rnd.exponential(u, 2.0).alias("x"), rnd.poisson(u, 4.0).alias("p"),
        rnd.poisson(u, 5000.0).alias("big"),
    )
    row = cols.agg(F.avg("u"), F.avg("x"), F.avg("p"), F.var_samp("p"), F.avg("big"), F.min("x")).first()
    n = 200_000
    assert abs(row[0] - 0.5) < 4 * math.sqrt(1 / 12 / n)
    assert abs(row[1] - 0.5) < 4 * 0.5 / math.sqrt(n)
    assert abs(row[2] - 4) < 4 * math.sqrt(4 / n) and abs(row[3] - 4) < 0.2
    assert abs(row[4] - 5000) < 4 * math.sqrt(5000 / n) and row[5] >= 0
    with pytest.raises(ValueError):
        rnd.exponential(u, 0.0)
    with pytest.raises(ValueError):
        rnd.poisson(u, -1.0)
    a = df.select("k", u.alias("u")).repartition(7)
    b = df.select("k", u.alias("u")).repartition(2)
    assert a.exceptAll(b).count() == 0


def test_rank_within_matches_row_number(spark):
    rows = [("hot" if i % 3 else f"g{i % 5}", int(np.random.default_rng(i).integers(0, 50)), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    ranked = ordering.rank_within(df, ["g"], ["v", "i"], "r", partitions=5)
    from pyspark.sql import Window

    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v", "i")).cast("long"))
    assert ranked.select("g", "v", "i", "r").exceptAll(want).count() == 0


def test_prefix_subset_counts(spark, medium_dir):
    out = catalog.prefix_subset(spark, medium_dir, {"train": 0.5, "validation": 0.34})
    imgs = spark.read.parquet(f"{medium_dir}/labelled_images.parquet")
    for split, r in (("train", 0.5), ("validation", 0.34)):
        n = imgs.where(F.col("split") == split).count()
        ids = sorted(x["image_id"] for x in imgs.where(F.col("split") == split).select("image_id").collect())
        got = sorted(x["image_id"] for x in out.where(F.col("split") == split).collect())
        assert got == ids[: int(n * r)]


def test_orphans_fail_unless_skipped(spark, medium_dir):
    pairs = sensor.sensor_run_pairing(spark, medium_dir)
    assert pairs.where(~F.col("paired")).count() > 0
    with pytest.raises(RunPairingError):
        check_pairing(pairs, "fail")
    assert check_pairing(pairs, "skip").count() > 0
    with pytest.raises(RunPairingError):
        sensor.write_lag_windows(spark, medium_dir)


def test_sentinel_filter_is_exact(spark):
    # Made-up flow cells for the test.
    df = spark.createDataFrame([("BENIGN", "x"), ("benign", "x"), (" BENIGN", None), ("a", "SCAREWARE"), (None, None)],
                               "a string, b string")
    got = {(r["a"], r["b"]) for r in prep.drop_sentinel_rows(df, ["BENIGN", "SCAREWARE"]).collect()}
    assert got == {("benign", "x"), (" BENIGN", None), (None, None)}


def test_windows_same_with_small_time_buckets(spark, small_dir):
    base = sensor.build_lag_windows(spark, small_dir)
    small = sensor.build_lag_windows(spark, small_dir, rows_per_bucket=37)
    assert small.count() == base.count()
    assert small.exceptAll(base).count() == 0 and base.exceptAll(small).count() == 0
    acc = sensor.wheel_acceleration(spark, small_dir)
    acc_small = sensor.wheel_acceleration(spark, small_dir, rows_per_bucket=29)
    assert acc.exceptAll(acc_small).count() == 0 and acc_small.exceptAll(acc).count() == 0


def test_run_csv_files_and_run_tables(spark, scratch):
    import os

    from kiln.sources.runs import read_run_csvs, read_run_tables

    folder = f"{scratch}/csv_runs"
    os.makedirs(folder, exist_ok=True)
    # Made-up speed log files for the test, one per run.
    for run, rows in (("r1", [(0.0, 10.0), (1.0, 20.0)]), ("r2", [(5.0, 1.5)])):
        with open(f"{folder}/{run}_CAN_Messages_decoded_wheel_speed_fl.csv", "w") as fh:
            fh.write("Time,Message\n" + "".join(f"{t},{m}\n" for t, m in rows))
    df = read_run_csvs(spark, f"{folder}/*_decoded_wheel_speed_fl.csv", "Time double, Message double")
    got = sorted((r["run"], r["Time"], r["Message"]) for r in df.collect())
    assert got == [("r1", 0.0, 10.0), ("r1", 1.0, 20.0), ("r2", 5.0, 1.5)]
    a = spark.createDataFrame([("s1", 0.5)], "run_stamp string, test_f1 double")
    b = spark.createDataFrame([("s2", 0.7, 0.9), ("s2", 0.7, 0.9)], "run_stamp string, test_f1 double, test_acc double")
    a.write.parquet(f"{scratch}/runs_a")
    b.write.parquet(f"{scratch}/runs_b")
    both = read_run_tables(spark, [f"{scratch}/runs_a", f"{scratch}/runs_b"])
    assert both.count() == 3 and both.where("test_acc IS NULL").count() == 1


def test_window_classifier_quality(spark, medium_dir):
    h = sensor.sensor_window_classifier_fit(spark, medium_dir, epochs=5).collect()
    test = [r for r in h if r["split"] == "test"]
    assert len(test) == 1 and test[0]["epoch"] == 5
    assert {r["split"] for r in h} == {"train", "validation", "test"}
    train = sorted((r["epoch"], r["loss"]) for r in h if r["split"] == "train")
    assert train[-1][1] < train[0][1]
    share = sensor.sensor_window_split(spark, medium_dir).where("split = 'test'").agg(F.avg("label")).first()[0]
    assert test[0]["accuracy"] >= max(share, 1 - share) - 0.02


def test_flow_classifier_run_quality(spark, medium_dir, scratch):
    from kiln.plans import flows

    row = flows.flow_classifier_run(spark, medium_dir, keyword="check", runs_path=f"{scratch}/flow_runs").first()
    assert row["run_stamp"].endswith("_check") and len(row["run_stamp"]) == len("yyyyMMddHHmmss_check")
    assert all(0.0 <= row[c] <= 1.0 for c in flows.RUN_SCORES)
    test = flows.flow_standardize(spark, medium_dir).where("split = 'test'")
    top = test.groupBy("class_id").count().agg(F.max("count")).first()[0] / test.count()
    assert row["test_acc"] >= top - 0.02
    # A model that always names one of the three classes has a macro recall of 1/3.
    assert row["test_recall"] > 0.4
    assert spark.read.parquet(f"{scratch}/flow_runs").count() >= 1


@pytest.mark.parametrize("partitions", [1, 40])
def test_exact_median_matches_numpy(spark, partitions):
    from kiln.operators.summaries import exact_medians

    rng = np.random.default_rng(9)
    rows = [("a", float(v)) for v in rng.normal(size=3001)] + [("b", float(v)) for v in rng.integers(0, 5, 2000)]
    rows += [("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    got = {r["g"]: r["median"] for r in exact_medians(df, "v", ["g"]).collect()}
    for g in ("a", "b", "c"):
        want = float(np.median([v for k, v in rows if k == g]))
        assert abs(got[g] - want) < 1e-12
    whole = exact_medians(df, "v", []).first()["median"]
    assert abs(whole - float(np.median([v for _, v in rows]))) < 1e-12


def test_window_table_is_reused_after_a_restart(spark, small_dir):
    first = sensor.sensor_lag_windows(spark, small_dir)
    files = set(first.inputFiles())
    assert files and all("/kiln/sensor_lag_windows/" in f for f in files)
    again = sensor.sensor_lag_windows(spark, small_dir)
    assert set(again.inputFiles()) == files
    assert again.exceptAll(sensor.build_lag_windows(spark, small_dir)).count() == 0


@pytest.mark.parametrize("partitions", [3, 40])
def test_exact_quantiles_match_numpy(spark, partitions):
    from kiln.operators.summaries import exact_quantiles

    rng = np.random.default_rng(11)
    vals = [float(v) for v in rng.normal(size=2501)] + [float(v) for v in rng.integers(0, 4, 700)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double").repartition(partitions)
    for p in (0.0, 0.25, 0.5, 0.75, 1.0):
        got = exact_quantiles(df, "v", ["g"], {"q": p}).first()["q"]
        assert abs(got - float(np.quantile(vals, p))) < 1e-12


def test_exact_quantiles_of_several_groups(spark):
    from kiln.operators.summaries import exact_quantiles

    rng = np.random.default_rng(12)
    rows = [("a", float(v)) for v in rng.normal(size=801)] + [("b", float(v)) for v in rng.integers(0, 9, 300)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", ["g"], {"q1": 0.25, "q3": 0.75}).collect()}
    for g in ("a", "b"):
        vals = [v for k, v in rows if k == g]
        assert abs(got[g]["q1"] - np.quantile(vals, 0.25)) < 1e-12 and abs(got[g]["q3"] - np.quantile(vals, 0.75)) < 1e-12


def test_flow_capture_csv_and_csv_logs(spark, scratch, small_dir):
    import os

    from kiln.plans import flows

    folder = f"{scratch}/capture"
    os.makedirs(folder, exist_ok=True)
    headers = ["Flow ID", " Source IP", " Source Port", " Destination IP", " Destination Port", " Protocol",
               " Timestamp", " Flow Duration", "Flow Bytes/s", "Total Length of Fwd Packets", " Label"]
    # Made-up flow rows for the test, with the export's header spellings.
    lines = [",".join(headers),
             "b-a-80-1000-6,10.0.0.1,1000,10.0.0.2,80,6,5/06/2026 9:01:02,120,Infinity,64,ADWARE",
             "d-c-53-2000-17,10.0.0.3,2000,10.0.0.4,53,17,5/06/2026 9:01:03,0,NaN,0,BENIGN"]
    with open(f"{folder}/flows.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = flows.read_flow_capture(spark, f"{folder}/flows.csv")
    assert df.schema.simpleString() == spark.read.parquet(f"{small_dir}/flow_records.parquet").schema.simpleString()
    rows = {r["flow_id"]: r for r in df.collect()}
    assert rows["b-a-80-1000-6"]["flow_bytes_s"] == float("inf") and rows["b-a-80-1000-6"]["total_length_fwd_packets"] == 64
    assert rows["d-c-53-2000-17"]["label"] == "BENIGN" and rows["d-c-53-2000-17"]["ack_flag_count"] is None

    logs = f"{scratch}/csv_logs"
    os.makedirs(logs, exist_ok=True)
    # Made-up drive logs: five speeds and three status rows of one run.
    with open(f"{logs}/r9_CAN_Messages_decoded_wheel_speed_fl.csv", "w") as fh:
        fh.write("Time,Message\n" + "".join(f"{t},{v}\n" for t, v in enumerate([36, 72, 108, 144, 180])))
    with open(f"{logs}/r9_CAN_Messages_acc_status.csv", "w") as fh:
        fh.write("Time,Message\n1,6\n2.5,2\n4,6\n")
    win = sensor.windows_from_csv_logs(spark, logs, k=2)
    got = sorted((tuple(round(v, 9) for v in r["features"]), r["label"]) for r in win.collect())
    assert got == [((40.0, 30.0, 20.0), 0), ((50.0, 40.0, 30.0), 1)]


def test_flow_run_from_capture_csv(spark, scratch, small_dir):
    from kiln.plans import flows

    table = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    # Write the sample table as a capture export with spaced headers, then run from the CSV.
    headers = {c: (" " + c.replace("_", " ").title()) for c in table.columns}
    table.select([F.col(c).alias(h) for c, h in headers.items()]).write.option("header", True).csv(f"{scratch}/cap_csv")
    from_csv = flows.read_flow_capture(spark, f"{scratch}/cap_csv")
    assert from_csv.count() == table.count()
    row = flows.flow_classifier_run(spark, small_dir, keyword="csv", epochs=5, runs_path=f"{scratch}/csv_runs",
                                    flows=from_csv).first()
    same = flows.flow_classifier_run(spark, small_dir, keyword="csv", epochs=5, runs_path=f"{scratch}/csv_runs").first()
    assert all(abs(row[c] - same[c]) < 1e-9 for c in flows.RUN_SCORES)


def test_flow_split_and_scaling_laws(spark, medium_dir):
    from kiln.plans import flows

    split = flows.flow_split(spark, medium_dir).persist()
    n = split.count()
    test_share = split.where("split = 'test'").count() / n
    assert abs(test_share - 0.2) <= 4 * math.sqrt(0.16 / n)
    again = flows.flow_split(spark, medium_dir)
    assert split.exceptAll(again).count() == 0
    scaled = flows.flow_standardize(spark, medium_dir).where("split = 'train'")
    for i in (1, 10, 18):
        x = F.try_element_at("features", F.lit(i))
        row = scaled.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")).first()
        assert abs(row["m"]) < 1e-9 and (abs(row["s"] - 1) < 1e-9 or row["s"] == 0)


def test_primary_name_strips_unicode_white_space(spark):
    # Made-up class names with tabs, no-break and ideographic spaces.
    rows = [(0, "\tcafé latte ,  coffee"), (1, " zebra　, horse"), (2, "plain"), (3, "  , empty first")]
    df = spark.createDataFrame(rows, "label int, name string")
    got = {r["label"]: r["p"] for r in df.select("label", catalog.primary(F.col("name")).alias("p")).collect()}
    assert got == {0: "café latte", 1: "zebra", 2: "plain", 3: ""}
