"""Vehicle sensor logs: from decoded wheel-speed and cruise-status files to labelled lag windows.

Each drive (run) writes one speed file per wheel and one cruise-status file.
The jobs below pair the files by run, align every front-left speed reading
with the cruise status in force at its time (an as-of join), cut lag windows
of the last eleven speeds, split them reproducibly, scale them and group them
into minibatches; then train a window classifier (focal Tversky loss) and a
bias-free factorized network on them, score them with a supplied ONNX model,
and compute wheel accelerations.  ``kiln.streaming.windows`` keeps the same
window table current from file streams.

Scale: every step partitions by ``(run, bucket)``, where a bucket is a
contiguous time range of about ``rows_per_bucket`` rows, so one dense run is
spread over many tasks.  The big tables are shuffled once, for the as-of join;
the lag window reuses that partitioning.
"""

from __future__ import annotations

import math
import os

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import dense, metrics, prep, scoring, series, summaries
from kiln.operators.ordering import join_small
from kiln.session import (
    checkpoint_root,
    fresh_folder,
    frame_from_pandas,
    input_signature,
    job_folder,
    materialized,
    table_complete,
)
from kiln.sources.csv_exports import cell, read_exports
from kiln.sources.runs import check_pairing, files_with_suffix, pair_runs, run_of
from kiln.sources.tables import read_table, table_path

SPEED_SUFFIX = "_decoded_wheel_speed_fl.csv"
STATUS_SUFFIX = "_acc_status.csv"
CRUISE_ON = 6
KMH_TO_MS = (1000.0, 3600.0)
WINDOW_K = 10
ROWS_PER_BUCKET = series.DEFAULT_ROWS_PER_BUCKET
# Readings of a wheel file that are sorted together.
WHEEL_ROWS_PER_BUCKET = 500_000


def speed_from(wheel_speed: DataFrame) -> DataFrame:
    """Front-left speed readings: run, file_name, time, speed in m/s (NULL stays NULL)."""
    ws = files_with_suffix(wheel_speed.select("file_name", "time", "message"), SPEED_SUFFIX)
    speed = F.col("message") * F.lit(KMH_TO_MS[0]) / F.lit(KMH_TO_MS[1])
    return ws.select("run", "file_name", "time", speed.alias("speed"))


def status_from(cruise_status: DataFrame) -> DataFrame:
    """Cruise status per run and time: 1 when any reading at that time is 6 (on), else 0."""
    cs = files_with_suffix(cruise_status.select("file_name", "time", "message"), STATUS_SUFFIX)
    cs = cs.where(F.col("time").isNotNull())
    on = F.when(F.col("message") == F.lit(CRUISE_ON), F.lit(1)).otherwise(F.lit(0))
    return cs.groupBy("run", "time").agg(F.max(on).cast("int").alias("status"))


def speed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_from(read_table(spark, data_dir, "wheel_speed"))


def status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_from(read_table(spark, data_dir, "cruise_status"))


def sensor_run_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each run's front-left speed file with its status file; orphans have a NULL side."""
    ws = files_with_suffix(read_table(spark, data_dir, "wheel_speed").select("file_name"), SPEED_SUFFIX)
    cs = files_with_suffix(read_table(spark, data_dir, "cruise_status").select("file_name"), STATUS_SUFFIX)
    return pair_runs(ws, cs).select("run", "speed_file", "status_file", "paired")


def aligned_from(
    wheel_speed: DataFrame, cruise_status: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET, context: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Aligned readings with their time bucket, plus the per-run bucket statistics.

    Where runs have several buckets, ``context`` rows before each bucket come along, marked in column ``series.CONTEXT``.
    """
    speed = speed_from(wheel_speed).select("run", "time", "speed")
    stats = series.bucket_stats(speed, ["run"], "time", rows_per_bucket)
    status = status_from(cruise_status)
    if context:
        timed = speed.where(F.col("time").isNotNull())
        speed = series.with_buckets(timed, stats, ["run"], "time")
        if series.single_bucket(stats):
            speed = speed.withColumn(series.CONTEXT, F.lit(False))
        else:
            # Only readings from the first status on are aligned, and so can be context.
            first = status.groupBy("run").agg(F.min("time").alias("first_status")).persist()
            aligned = lambda rows: join_small(rows, first, ["run"]).where(F.col("time") >= F.col("first_status")).drop("first_status")
            split = aligned(series.with_buckets(timed, series.several_buckets(stats), ["run"], "time"))
            speed = series.with_context(aligned(speed), ["run"], "bucket", ["time", "speed"], context, split)
    joined = series.asof_join(speed, status, ["run"], "time", ["status"], "held", stats=stats, tie_cols=["speed"] if context else [])
    out = joined.where(F.col("held").isNotNull()).withColumn("status", F.col("held.status"))
    return out.select("run", "bucket", "time", "speed", "status", *([series.CONTEXT] if context else [])), stats


def aligned_with_buckets(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> tuple[DataFrame, DataFrame]:
    return aligned_from(
        read_table(spark, data_dir, "wheel_speed"), read_table(spark, data_dir, "cruise_status"), rows_per_bucket
    )


def sensor_aligned_readings(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Each front-left speed reading (m/s) with the 0/1 cruise status in force at its time.

    Readings before the run's first status, or of runs without status, are dropped.
    """
    out, _ = aligned_with_buckets(spark, data_dir, rows_per_bucket)
    return out.select("run", "time", "speed", "status")


def windows_from(
    wheel_speed: DataFrame, cruise_status: DataFrame, k: int = WINDOW_K, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Labelled lag windows computed from speed and status log rows (no table written)."""
    aligned, _ = aligned_from(wheel_speed, cruise_status, rows_per_bucket, context=max(k, 1))
    win = series.lag_windows(aligned, ["run"], "bucket", ["time", "speed"], "speed", k, "features")
    return win.select("run", "time", "features", F.col("status").alias("label"))


def build_lag_windows(
    spark: SparkSession, data_dir: str, k: int = WINDOW_K, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Lag windows computed from the logs of ``data_dir`` (no table written)."""
    return windows_from(
        read_table(spark, data_dir, "wheel_speed"), read_table(spark, data_dir, "cruise_status"), k, rows_per_bucket
    )


def write_lag_windows(
    spark: SparkSession,
    data_dir: str,
    k: int = WINDOW_K,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    on_orphans: str = "fail",
    out_path: str | None = None,
) -> DataFrame:
    """Labelled lag windows of the last ``k + 1`` front-left speeds, newest first.

    The job validates the file pairing first (``on_orphans="fail"`` stops on
    runs lacking a file; ``"skip"`` writes them to ``<out>/orphans`` and goes
    on), writes the windows to ``<out>/windows`` and returns the written
    table.  A rerun on unchanged inputs finds the finished table and reloads
    it instead of recomputing.
    """
    ws = read_table(spark, data_dir, "wheel_speed")
    cs = read_table(spark, data_dir, "cruise_status")
    if out_path is None:
        sig = input_signature(spark, ws, cs)
        out_path = job_folder(spark, "sensor_lag_windows", os.path.abspath(data_dir), k, rows_per_bucket, on_orphans, sig)
    windows_path = f"{out_path}/windows"
    if table_complete(spark, windows_path):
        return spark.read.parquet(windows_path)
    orphans = check_pairing(sensor_run_pairing(spark, data_dir), on_orphans)
    orphans.write.mode("overwrite").parquet(f"{out_path}/orphans")
    build_lag_windows(spark, data_dir, k, rows_per_bucket).write.mode("overwrite").parquet(windows_path)
    return spark.read.parquet(windows_path)


def sensor_lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag windows of all paired runs; runs that lack a file are reported beside them."""
    return write_lag_windows(spark, data_dir, on_orphans="skip")


def usage_by_run(aligned: DataFrame) -> DataFrame:
    """How long and how far each run ran, and how much of that under cruise control.

    ``aligned`` has ``run, bucket, time, speed, status``.  Each bucket is summed up by itself; the hold of its
    last reading and a change of status at its edge come from the neighbouring buckets' sums, so buckets change nothing.
    """
    reading = aligned.groupBy("run", "bucket", "time", "speed").agg(F.first("status").alias("status"))
    reading = reading.groupBy("run", "bucket", "time").agg(F.avg("speed").alias("speed"), F.first("status").alias("status"))
    order = Window.partitionBy("run", "bucket").orderBy("time")
    hold = F.coalesce(F.lead("time").over(order) - F.col("time"), F.lit(0.0))
    turned_on = (F.col("status") == 1) & (F.lag("status").over(order) == 0)
    steps = reading.select("*", hold.alias("hold"), turned_on.alias("turned_on"))
    distance = F.coalesce(F.col("speed"), F.lit(0.0)) * F.col("hold")
    on = F.col("status") == 1
    total = lambda c, when: F.sum(F.when(when, c).otherwise(0.0))
    parts = steps.groupBy("run", "bucket").agg(
        F.sum("hold").alias("seconds"), F.sum(distance).alias("distance"),
        total(F.col("hold"), on).alias("seconds_on"), total(distance, on).alias("distance_on"),
        F.count_if("turned_on").alias("engagements"),
        F.min(F.struct("time", "status")).alias("first"), F.max(F.struct("time", "status", "speed")).alias("last"),
    )
    across = Window.partitionBy("run").orderBy("bucket")
    gap = F.coalesce(F.lead("first.time").over(across) - F.col("last.time"), F.lit(0.0))
    begins_on = (F.col("first.status") == 1) & (F.coalesce(F.lag("last.status").over(across), F.lit(0)) == 0)
    edges = parts.select("*", gap.alias("gap"), begins_on.cast("long").alias("begins_on"))
    far = F.coalesce(F.col("last.speed"), F.lit(0.0)) * F.col("gap")
    late_on = F.col("last.status") == 1
    return edges.groupBy("run").agg(
        F.sum(F.col("seconds") + F.col("gap")).alias("seconds"),
        F.sum(F.col("distance") + far).alias("distance_m"),
        F.sum(F.col("seconds_on") + F.when(late_on, F.col("gap")).otherwise(0.0)).alias("seconds_on"),
        F.sum(F.col("distance_on") + F.when(late_on, far).otherwise(0.0)).alias("distance_on_m"),
        F.sum(F.col("engagements") + F.col("begins_on")).alias("engagements"),
    )


def cruise_usage_report(spark: SparkSession, data_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Seconds, metres and engagements of cruise control per drive, beside its whole time and distance."""
    return usage_by_run(aligned_with_buckets(spark, data_dir, rows_per_bucket)[0])


def smoothness_by_run(aligned: DataFrame) -> DataFrame:
    """Speed changes from second to second of each run, apart for cruise control on and off.

    Each second is sent to its own place and to the next one's, where the two meet; so no run is sorted in one task.
    """
    rows = aligned.where(F.col("speed").isNotNull()).select("run", "time", "speed", "status").distinct()
    seconds = rows.groupBy("run", F.floor("time").alias("second")).agg(
        F.avg("speed").alias("speed"), F.max_by("status", "time").alias("status")
    )
    to = F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    sent = seconds.select("run", "second", "speed", "status", to)
    own, before = F.col("ahead") == 0, F.col("ahead") == 1
    pairs = sent.groupBy("run", (F.col("second") + F.col("ahead")).alias("second")).agg(
        F.max(F.when(own, F.col("speed"))).alias("speed"), F.max(F.when(own, F.col("status"))).alias("status"),
        F.max(F.when(before, F.col("speed"))).alias("previous"),
    )
    change = F.col("speed") - F.col("previous")
    return pairs.where(change.isNotNull()).groupBy("run", "status").agg(
        F.count(F.lit(1)).alias("seconds"), F.avg("speed").alias("mean_speed"), F.sqrt(F.avg(change * change)).alias("rms_accel")
    )


def cruise_smoothness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How smoothly each drive ran with and without cruise control."""
    return smoothness_by_run(sensor_aligned_readings(spark, data_dir))


def wheel_acceleration(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = WHEEL_ROWS_PER_BUCKET
) -> DataFrame:
    """Acceleration (m/s^2) of each reading from its predecessor in the same wheel file.

    The number of tasks grows with the readings, so that the memory of one task does not.
    """
    ws = read_table(spark, data_dir, "wheel_speed").select("file_name", "time", "message")
    ws = ws.where(F.col("time").isNotNull())
    ws = ws.withColumn("v", F.col("message") * F.lit(KMH_TO_MS[0]) / F.lit(KMH_TO_MS[1]))
    stats = series.bucket_stats(ws, ["file_name"], "time", rows_per_bucket)
    carry = not series.single_bucket(stats)
    b = series.with_buckets(ws, stats, ["file_name"], "time")
    tasks = max(1, -(-ws.count() // WHEEL_ROWS_PER_BUCKET))
    out = series.discrete_derivative(
        b, ["file_name"], "bucket", "time", "v", ["time", "message"], "accel", carry=carry, tasks=tasks
    )
    return out.select("file_name", "time", "accel")


def split_windows(windows: DataFrame, seed: int = 42, train: float = 0.1, validation: float = 0.05) -> DataFrame:
    """Add ``split``: train, validation or test (the rest), by a seeded hash of the window."""
    return prep.hash_split(
        windows, ["run", "time", "features"], seed, {"train": train, "validation": validation, "test": 0.0}
    )


def sensor_window_split(
    spark: SparkSession, data_dir: str, seed: int = 42, train: float = 0.1, validation: float = 0.05
) -> DataFrame:
    """Lag windows with a reproducible train / validation / test assignment (10% / 5% / 85%)."""
    return split_windows(sensor_lag_windows(spark, data_dir), seed, train, validation)


def standardize_windows(split: DataFrame, k: int = WINDOW_K) -> DataFrame:
    """Scale each window position by its train mean and population deviation."""
    means, sds = prep.fit_standardizer(split, "features", k + 1, F.col("split") == "train")
    return prep.apply_standardizer(split, "features", means, sds)


def sensor_window_standardize(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split windows scaled by train-split statistics per position."""
    return standardize_windows(sensor_window_split(spark, data_dir, seed))


def sensor_minibatches(
    spark: SparkSession, data_dir: str, batch_size: int = 128, epochs: tuple[int, ...] = (1, 2, 3), seed: int = 42
) -> DataFrame:
    """Batch ids for each window and epoch; train batches are reshuffled every epoch."""
    split = sensor_window_split(spark, data_dir, seed)
    out = prep.assign_minibatches(split, ["run", "time", "features"], "split", batch_size, epochs, seed)
    return out.select("run", "time", "split", "epoch", "batch_id")


def speed_histogram_summary(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of all wheel speeds (km/h), with mean and approximate median."""
    ws = read_table(spark, data_dir, "wheel_speed").select(F.col("message").alias("v"))
    return summaries.histogram_summary(ws, "v", bins)


def speed_histogram_summary_exact(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of all wheel speeds (km/h), with mean and exact median."""
    ws = read_table(spark, data_dir, "wheel_speed").select(F.col("message").alias("v"))
    return summaries.histogram_summary(ws, "v", bins, exact_median=True)


# ----------------------------------------------------------------------------- window classifier

CLASSIFIER_HIDDEN = (32, 16)
CLASSIFIER_EPOCHS = 750
CLASSIFIER_BATCH = 128


def _positive_logit(df: DataFrame) -> float:
    r = df.agg(F.avg(F.col("label").cast("double")).alias("p")).first()["p"]
    p = min(max(float(r if r is not None else 0.5), 1e-6), 1 - 1e-6)
    return math.log(p / (1 - p))


def sensor_window_classifier_fit(
    spark: SparkSession,
    data_dir: str,
    epochs: int = CLASSIFIER_EPOCHS,
    batch_size: int = CLASSIFIER_BATCH,
    seed: int = 42,
    out_path: str | None = None,
) -> DataFrame:
    """Train a dense binary classifier of cruise status on standardized lag windows.

    Focal Tversky loss (alpha 0.7, beta 0.3, gamma 4/3, smoothing 1) on
    sigmoid outputs; SGD at 0.01 with momentum 0.9 and weight decay 1e-4,
    the rate divided by 10 every 30 epochs; minibatches of about 128, dealt afresh each epoch by the rule of
    :func:`sensor_minibatches`.  Fits at most ``dense.FIT_ROWS`` train windows and scores all windows.
    Returns loss, accuracy and rows per epoch for the train and validation splits, then the test split after the last epoch;
    the history and the model are written under the job's folder, and the history
    is also appended, with the folder's name as ``run``, to one table of all fits.
    Missing speeds count as the train mean, so every window takes part.
    """
    table = prep.fill_missing(sensor_window_standardize(spark, data_dir, seed)).persist()
    try:
        prior = _positive_logit(table.where(F.col("split") == "train"))
        net = dense.init_network([WINDOW_K + 1, *CLASSIFIER_HIDDEN, 1], ["relu", "relu", "identity"], seed, output_bias=[prior])
        opt = dense.Optimizer("sgd", lr=0.01, momentum=0.9, weight_decay=1e-4, schedule=dense.step_decay(30, 0.1))
        res = dense.train(
            table, net, dense.focal_tversky(), opt, epochs, batch_size=batch_size, seed=seed, key=["run", "time", "features"],
            split="split", eval_splits=("validation",), final_splits=("test",),
        )
    finally:
        table.unpersist()
    hist = dense.history_frame(spark, res.history)
    folder = out_path or fresh_folder(spark, "sensor_window_classifier")
    dense.save_network(spark, res.network, f"{folder}/network")
    hist.write.mode("overwrite").parquet(f"{folder}/history")
    every_fit = hist.withColumn("run", F.lit(os.path.basename(folder)))
    every_fit.write.mode("append").parquet(f"{checkpoint_root(spark)}/kiln/window_classifier_history")
    return spark.read.parquet(f"{folder}/history")


# ----------------------------------------------------------------------------- factorized network

FACTORIZED_WIDTHS = (48, 16, 32)
FACTORIZED_ACTIVATIONS = ("identity", "sigmoid", "identity", "identity")
FACTORIZED_EPOCHS = 10_000
FACTORIZED_RATE = 0.001
FACTORIZED_TOL = 1e-6


def fit_factorized(
    spark: SparkSession, data_dir: str, epochs: int = FACTORIZED_EPOCHS, rate: float = FACTORIZED_RATE,
    seed: int = 42, snapshot_every: int = 1,
) -> dense.TrainResult:
    """Bias-free ``sigmoid(X W1 W2) W3 W4`` on all windows of every split, by plain gradient descent on log loss.

    Missing speeds count as 0.  Stops when the loss moves by less than 1e-6 or after ``epochs`` steps.
    """
    table = prep.fill_missing(sensor_window_standardize(spark, data_dir, seed))
    net = dense.init_network([WINDOW_K + 1, *FACTORIZED_WIDTHS, 1], FACTORIZED_ACTIVATIONS, seed, bias=False)
    opt = dense.Optimizer("sgd", lr=rate)
    return dense.train_on_all(table, net, dense.bce_with_logits(), opt, epochs, tol=FACTORIZED_TOL, snapshot_every=snapshot_every)


def factorized_folder(spark: SparkSession, data_dir: str, epochs: int = FACTORIZED_EPOCHS, seed: int = 42) -> str:
    """Folder of the factorized fit for this input (trained on first use): ``history`` and ``snapshots``."""
    ws = read_table(spark, data_dir, "wheel_speed")
    cs = read_table(spark, data_dir, "cruise_status")
    key = (os.path.abspath(data_dir), input_signature(spark, ws, cs), epochs, FACTORIZED_RATE, seed)

    def build(path: str) -> None:
        res = fit_factorized(spark, data_dir, epochs, seed=seed, snapshot_every=1)
        dense.history_frame(spark, res.history).write.mode("overwrite").parquet(f"{path}/history")
        layout, start = [], 0
        for i, w in enumerate(res.network.weights):
            layout.append((i + 1, start, int(w.shape[1]), int(w.size)))
            start += w.size
        pdf = pd.DataFrame({"epoch": [int(e) for e, _ in res.snapshots], "flat": [v for _, v in res.snapshots]})
        snaps = frame_from_pandas(spark, pdf, "epoch int, flat array<double>")
        snaps.write.mode("overwrite").parquet(f"{path}/snapshots")
        spark.createDataFrame(layout, "layer int, offset int, n_cols int, size int").write.mode("overwrite").parquet(
            f"{path}/layout"
        )

    return materialized(spark, "factorized_net", key, build)


def factorized_net_fit(spark: SparkSession, data_dir: str, epochs: int = FACTORIZED_EPOCHS) -> DataFrame:
    """Loss before each step of the factorized network, over all windows, until the loss stops moving."""
    return spark.read.parquet(f"{factorized_folder(spark, data_dir, epochs)}/history").select("epoch", "loss", "n")


def weight_history(spark: SparkSession, data_dir: str, epochs: int = FACTORIZED_EPOCHS) -> DataFrame:
    """The factorized network's weights after every update: layer, epoch, row, col, value.

    Only epochs that ran are recorded; rows and columns count from 1.
    """
    folder = factorized_folder(spark, data_dir, epochs)
    layout = spark.read.parquet(f"{folder}/layout").collect()
    exploded = spark.read.parquet(f"{folder}/snapshots").select("epoch", F.posexplode("flat").alias("pos", "value"))
    layer = F.lit(None).cast("int")
    offset = F.lit(None).cast("int")
    cols = F.lit(None).cast("int")
    for r in sorted(layout, key=lambda r: -r["layer"]):
        inside = (F.col("pos") >= r["offset"]) & (F.col("pos") < r["offset"] + r["size"])
        layer = F.when(inside, F.lit(r["layer"])).otherwise(layer)
        offset = F.when(inside, F.lit(r["offset"])).otherwise(offset)
        cols = F.when(inside, F.lit(r["n_cols"])).otherwise(cols)
    local = F.col("pos") - offset
    return exploded.select(
        layer.alias("layer"),
        "epoch",
        (F.floor(local / cols) + 1).cast("int").alias("row"),
        (local % cols + 1).cast("int").alias("col"),
        "value",
    )


def sensor_window_scoring(spark: SparkSession, data_dir: str, model_path: str, threshold: float = 0.5) -> DataFrame:
    """Score every standardized lag window with a one-dimensional convolutional ONNX model.

    Each window is fed as one channel of ``k + 1`` values; the model's
    single output is a logit: probability is its sigmoid and the class is 1
    when the probability reaches ``threshold``.  Missing speeds count as the train mean.
    """
    w = prep.fill_missing(sensor_window_standardize(spark, data_dir))
    out = scoring.score_frame(w, model_path, "features", (1, WINDOW_K + 1), "logit")
    p = metrics.sigmoid(F.col("logit")[0].cast("double"))
    return out.select(
        "run", "time", "split", "label", p.alias("probability"),
        metrics.threshold_class(p, threshold).cast("int").alias("prediction"),
    )


def sensor_window_stream(
    spark: SparkSession, data_dir: str, out_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the streaming window job over the speed and status files of ``data_dir`` until caught up.

    The maintained table and the stream's progress live under ``out_path``
    (by default a new folder under the session's checkpoint folder); calling
    again with the same ``out_path`` resumes where the last run stopped.
    """
    from kiln.streaming import windows as stream

    folder = out_path or fresh_folder(spark, "sensor_window_stream")
    # As a pattern, the path may name one file or a folder of part files.
    speed, status = (f"{table_path(data_dir, name)[:-1]}[t]" for name in ("wheel_speed", "cruise_status"))
    q = stream.start_window_stream(spark, speed, status, folder, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return stream.read_windows(spark, folder)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names)
# that states the results of the jobs above; the tests compare them.

_SPEED_ROWS_SQL = """
  SELECT split_part(file_name, '_CAN_Messages', 1) AS run, time, message * 1000.0 / 3600.0 AS speed
  FROM wheel_speed WHERE ends_with(file_name, '_decoded_wheel_speed_fl.csv') AND time IS NOT NULL"""

_STATUS_ROWS_SQL = """
  SELECT split_part(file_name, '_CAN_Messages', 1) AS run, time,
         max(CASE WHEN message = 6 THEN 1 ELSE 0 END) AS status
  FROM cruise_status WHERE ends_with(file_name, '_acc_status.csv') AND time IS NOT NULL GROUP BY 1, 2"""

RUN_PAIRING_SQL = """
WITH s AS (SELECT split_part(file_name, '_CAN_Messages', 1) AS run, min(file_name) AS speed_file
           FROM wheel_speed WHERE ends_with(file_name, '_decoded_wheel_speed_fl.csv') GROUP BY 1),
     c AS (SELECT split_part(file_name, '_CAN_Messages', 1) AS run, min(file_name) AS status_file
           FROM cruise_status WHERE ends_with(file_name, '_acc_status.csv') GROUP BY 1)
SELECT coalesce(s.run, c.run) AS run, speed_file, status_file,
       (speed_file IS NOT NULL AND status_file IS NOT NULL) AS paired
FROM s FULL OUTER JOIN c ON s.run = c.run
"""

ALIGNED_READINGS_SQL = f"""
WITH sp AS ({_SPEED_ROWS_SQL}), st AS ({_STATUS_ROWS_SQL})
SELECT sp.run, sp.time, sp.speed, CAST(st.status AS INTEGER) AS status
FROM sp ASOF JOIN st ON sp.run = st.run AND sp.time >= st.time
"""

LAG_WINDOWS_SQL = f"""
WITH a AS ({ALIGNED_READINGS_SQL}),
w AS (SELECT run, time, status, row_number() OVER o AS rn,
             list_value(speed, {", ".join(f"lag(speed, {j}) OVER o" for j in range(1, WINDOW_K + 1))}) AS features
      FROM a WINDOW o AS (PARTITION BY run ORDER BY time, speed NULLS FIRST))
SELECT run, time, features, status AS label FROM w WHERE rn > {WINDOW_K}
"""

WHEEL_ACCELERATION_SQL = """
SELECT file_name, time, (v - prev_v) / nullif(time - prev_t, 0) AS accel
FROM (SELECT file_name, time, message * 1000.0 / 3600.0 AS v,
             lag(message * 1000.0 / 3600.0) OVER o AS prev_v, lag(time) OVER o AS prev_t, row_number() OVER o AS rn
      FROM wheel_speed WHERE time IS NOT NULL
      WINDOW o AS (PARTITION BY file_name ORDER BY time, message NULLS FIRST))
WHERE rn > 1
"""

CRUISE_USAGE_SQL = f"""
WITH a AS ({ALIGNED_READINGS_SQL}),
r AS (SELECT run, time, avg(DISTINCT speed) AS speed, any_value(status) AS status FROM a GROUP BY run, time),
h AS (SELECT *, coalesce(lead(time) OVER o - time, 0) AS hold, coalesce(lag(status) OVER o, 0) AS before
      FROM r WINDOW o AS (PARTITION BY run ORDER BY time))
SELECT run, sum(hold) AS seconds, coalesce(sum(speed * hold), 0) AS distance_m,
       coalesce(sum(hold) FILTER (status = 1), 0) AS seconds_on,
       coalesce(sum(speed * hold) FILTER (status = 1), 0) AS distance_on_m,
       count(*) FILTER (status = 1 AND before = 0) AS engagements
FROM h GROUP BY run
"""

CRUISE_SMOOTHNESS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({ALIGNED_READINGS_SQL}) WHERE speed IS NOT NULL),
s AS (SELECT run, CAST(floor(time) AS BIGINT) AS second, avg(speed) AS speed, max_by(status, time) AS status FROM a GROUP BY 1, 2),
d AS (SELECT s.*, s.speed - p.speed AS accel FROM s JOIN s p ON s.run = p.run AND s.second = p.second + 1)
SELECT run, status, count(*) AS seconds, avg(speed) AS mean_speed, sqrt(avg(accel * accel)) AS rms_accel FROM d GROUP BY run, status
"""


def sensor_orphan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that have a front-left speed file or a status file but not both (the pairing's side output)."""
    return check_pairing(sensor_run_pairing(spark, data_dir), "skip").select("run", "speed_file", "status_file")


def csv_log_rows(spark: SparkSession, pattern: str) -> DataFrame:
    """``file_name, time, message`` of every line of CSV logs; cells that are no number are NULL."""
    logs = read_exports(spark, pattern)
    number = lambda name: cell(name).try_cast("double").alias(name)
    return logs.select("file_name", number("time"), number("message"))


def windows_from_csv_logs(
    spark: SparkSession, folder: str, k: int = WINDOW_K, rows_per_bucket: int = ROWS_PER_BUCKET,
    on_orphans: str = "fail", out_path: str | None = None,
) -> DataFrame:
    """Lag windows straight from a folder of per-run CSV logs with columns ``Time`` and ``Message``.

    Reads every ``*_decoded_wheel_speed_fl.csv`` and ``*_acc_status.csv`` file in ``folder``; the run comes
    from each file's name.  Runs that lack one of the two logs stop the job, unless ``on_orphans="skip"``,
    which lists them in ``<out_path>/orphans``.  The windows are written to ``<out_path>/windows`` and read back.
    """
    base, out_path = folder.rstrip("/"), out_path or fresh_folder(spark, "csv_windows")
    speed, status = (csv_log_rows(spark, f"{base}/*{suffix}") for suffix in (SPEED_SUFFIX, STATUS_SUFFIX))
    runs = [logs.select("file_name", run_of("file_name").alias("run")) for logs in (speed, status)]
    check_pairing(pair_runs(*runs), on_orphans).write.parquet(f"{out_path}/orphans")
    windows_from(speed, status, k, rows_per_bucket).write.parquet(f"{out_path}/windows")
    return spark.read.parquet(f"{out_path}/windows")


def classifier_folder(
    spark: SparkSession, data_dir: str, epochs: int = CLASSIFIER_EPOCHS, batch_size: int = CLASSIFIER_BATCH,
    seed: int = 42,
) -> str:
    """Folder of the window classifier fitted on this input (trained on first use): ``network`` and ``history``."""
    ws = read_table(spark, data_dir, "wheel_speed")
    cs = read_table(spark, data_dir, "cruise_status")
    key = (os.path.abspath(data_dir), input_signature(spark, ws, cs), epochs, batch_size, seed, CLASSIFIER_HIDDEN)
    return materialized(
        spark, "window_classifier", key,
        lambda p: sensor_window_classifier_fit(spark, data_dir, epochs, batch_size, seed, out_path=p),
    )


def sensor_window_predict(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Probability and class of cruise being on for every standardized window, from the trained classifier.

    Missing speeds count as the train mean.
    """
    net = dense.load_network(spark, f"{classifier_folder(spark, data_dir)}/network")
    w = prep.fill_missing(sensor_window_standardize(spark, data_dir))
    out = dense.score(w, net, "features", "logit")
    p = metrics.sigmoid(F.col("logit")[0])
    return out.select(
        "run", "time", "split", "label", p.alias("probability"),
        metrics.threshold_class(p, threshold).cast("int").alias("prediction"),
    )
