"""Network flow records: cleaning, encoding, features and split for the malware classifier.

The classifier job sees only malware flows: rows with a ``BENIGN`` or
``SCAREWARE`` cell are dropped first.  Labels are encoded in sorted order,
identifiers are dropped, the 18 numeric measures are assembled into one
vector, non-finite rows are removed, rows are split 80/20 by a seeded hash,
and features are scaled by train statistics.  A nearest-class-mean baseline
stands in for a trained model so the metric jobs have predictions to score.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln.operators import dense, metrics, prep, summaries
from kiln.session import checkpoint_root, fresh_folder
from kiln.sources.csv_exports import read_exports, typed_rows, underscored
from kiln.sources.tables import read_table

SENTINELS = ("BENIGN", "SCAREWARE")
TEXT_COLUMNS = ("flow_id", "source_ip", "destination_ip", "timestamp", "label")
IDENTIFIERS = ("flow_id", "source_ip", "source_port", "destination_ip", "destination_port", "protocol", "timestamp")
FEATURES = (
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "total_length_fwd_packets",
    "total_length_bwd_packets",
    "fwd_packet_length_max",
    "fwd_packet_length_mean",
    "bwd_packet_length_max",
    "bwd_packet_length_mean",
    "flow_bytes_s",
    "flow_packets_s",
    "flow_iat_mean",
    "flow_iat_std",
    "syn_flag_count",
    "ack_flag_count",
    "init_win_bytes_forward",
    "init_win_bytes_backward",
    "down_up_ratio",
)
TEST_SHARE = 0.2
SEED = 42


def flow_sentinel_filter(spark: SparkSession, data_dir: str, flows: DataFrame | None = None) -> DataFrame:
    """Flow records without any text cell equal to BENIGN or SCAREWARE.

    ``flows`` replaces the table of ``data_dir``, for example with
    :func:`read_flow_capture` of CSV exports.
    """
    if flows is None:
        flows = read_table(spark, data_dir, "flow_records")
    return prep.drop_sentinel_rows(flows, SENTINELS, TEXT_COLUMNS)


def label_classes(spark: SparkSession, data_dir: str, flows: DataFrame | None = None) -> list[str]:
    """The sorted class labels that survive the sentinel filter."""
    return prep.fit_label_encoding(flow_sentinel_filter(spark, data_dir, flows).select("label"), "label")


def flow_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, class_id) with ids 0..K-1 in ascending code-point order of the labels."""
    return prep.encoding_table(spark, label_classes(spark, data_dir))


def features_from(filtered: DataFrame, classes: list[str]) -> DataFrame:
    """flow_id, label, class_id and the 18-measure feature vector of each encoded row."""
    enc = prep.encode_labels(filtered, "label", classes)
    return enc.select("flow_id", "label", "class_id", prep.assemble(FEATURES).alias("features"))


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rows with identifiers dropped and measures assembled (NaN and NULL kept)."""
    return features_from(flow_sentinel_filter(spark, data_dir), label_classes(spark, data_dir))


def flow_finite_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose every element is finite."""
    return prep.drop_non_finite(flow_features(spark, data_dir))


def split_flows(clean: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split`` (train or test) from a seeded hash of the whole row."""
    return prep.hash_split(clean, list(clean.columns), seed, {"test": test_share, "train": 0.0})


def flow_split(spark: SparkSession, data_dir: str, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Clean flows with a seeded, unstratified 80/20 train/test assignment."""
    return split_flows(flow_finite_filter(spark, data_dir), seed, test_share)


def standardize_flows(split: DataFrame) -> DataFrame:
    """Scale the 18 positions by train mean and population deviation."""
    means, sds = prep.fit_standardizer(split, "features", len(FEATURES), F.col("split") == "train")
    return prep.apply_standardizer(split, "features", means, sds)


def flow_standardize(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split flows scaled by train statistics, applied to both splits."""
    return standardize_flows(flow_split(spark, data_dir, seed))


def flow_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw label (NULL its own row) and share of all flow records."""
    flows = read_table(spark, data_dir, "flow_records").select("label")
    return summaries.class_distribution(flows, "label").select("label", "n", "share")


def baseline_predictions(clean: DataFrame, classes: int) -> DataFrame:
    """Nearest class mean of ``ln(1 + duration)``: logits ``-(x - m_c)^2`` and the top class."""
    x = F.log1p(F.try_element_at(F.col("features"), F.lit(1)))
    means = {r["class_id"]: r["m"] for r in clean.groupBy("class_id").agg(F.avg(x).alias("m")).collect()}
    logits = F.array(
        *[
            (-F.pow(x - F.lit(means[c]), F.lit(2.0))) if means.get(c) is not None else F.lit(None).cast("double")
            for c in range(classes)
        ]
    )
    out = clean.select("flow_id", "class_id", logits.alias("logits"))
    return out.withColumn("prediction", metrics.argmax_class(F.col("logits")))


def flow_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in model output for every clean flow: per-class logits and predicted class."""
    classes = label_classes(spark, data_dir)
    clean = prep.drop_non_finite(features_from(flow_sentinel_filter(spark, data_dir), classes))
    return baseline_predictions(clean, len(classes))


def flow_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over the full K x K grid of (class_id, prediction)."""
    k = len(label_classes(spark, data_dir))
    return metrics.confusion_matrix(flow_baseline_predictions(spark, data_dir), "class_id", "prediction", k)


def flow_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of baseline predictions equal to the true class."""
    return metrics.accuracy(flow_baseline_predictions(spark, data_dir), "class_id", "prediction")


def flow_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro precision, recall, F1 and accuracy of the baseline predictions."""
    return metrics.macro_metrics(flow_baseline_predictions(spark, data_dir), "class_id", "prediction")


def flow_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report with macro and support-weighted averages."""
    return metrics.classification_report(flow_baseline_predictions(spark, data_dir), "class_id", "prediction")


def flow_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean multiclass cross-entropy of the baseline logits."""
    pred = flow_baseline_predictions(spark, data_dir)
    loss = metrics.cross_entropy(F.col("logits"), F.col("class_id"))
    return pred.agg(F.avg(loss).alias("loss"), F.count(F.lit(1)).alias("n"))


# ----------------------------------------------------------------------------- classifier runs

HIDDEN = (3, 4, 5)
# Together, steps and rate let each weight move by about 2, as 200,000 steps at a rate of 1e-5 would.
RATE = 1e-3
EPOCHS = 2000
RUN_SCORES = ("train_f1", "train_prec", "train_recall", "train_acc", "test_f1", "test_prec", "test_recall", "test_acc")


def scaled_split_flows(
    spark: SparkSession, data_dir: str, classes: list[str], seed: int = SEED, flows: DataFrame | None = None
) -> DataFrame:
    """Encoded, finite, split and train-scaled flows: the classifier's input table."""
    encoded = features_from(flow_sentinel_filter(spark, data_dir, flows), classes)
    return standardize_flows(split_flows(prep.drop_non_finite(encoded), seed))


def split_scores(scored: DataFrame) -> dict[str, tuple[float, float, float, float]]:
    """(f1, precision, recall, accuracy) per split from class_id and prediction columns."""
    out = {}
    for split in ("train", "test"):
        m = metrics.macro_metrics(scored.where(F.col("split") == split), "class_id", "prediction").first()
        out[split] = tuple(float(m[c]) if m[c] is not None else 0.0 for c in ("f1", "precision", "recall", "accuracy"))
    return out


def flow_classifier_run(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "baseline",
    epochs: int = EPOCHS,
    rate: float = RATE,
    seed: int = SEED,
    runs_path: str | None = None,
    flows: DataFrame | None = None,
) -> DataFrame:
    """Clean, encode, split and scale the flows, train a 3-4-5-K ReLU network, and append one runs row.

    The network is trained full-batch with Adam on at most ``dense.FIT_ROWS`` rows of the train
    split, and scored on all rows.  Loss and accuracy per
    epoch, the model and the metrics row are written under the run's folder;
    the row is also appended to the runs table at ``runs_path``.
    """
    started = datetime.now(timezone.utc)
    stamp = f"{started.strftime('%Y%m%d%H%M%S')}_{keyword}"
    classes = label_classes(spark, data_dir, flows)
    k = len(classes)
    table = scaled_split_flows(spark, data_dir, classes, seed, flows).persist()
    try:
        sizes = [len(FEATURES), *HIDDEN, k]
        net = dense.init_network(sizes, ["relu"] * len(HIDDEN) + ["identity"], seed)
        opt = dense.Optimizer("adam", lr=rate)
        res = dense.train(
            table, net, dense.cross_entropy(), opt, epochs, split="split", eval_splits=("test",), label="class_id"
        )
        folder = fresh_folder(spark, "flow_classifier_run")
        dense.save_network(spark, res.network, f"{folder}/network")
        dense.history_frame(spark, res.history).write.mode("overwrite").parquet(f"{folder}/history")
        scored = dense.score(table, res.network, "features", "logits").withColumn(
            "prediction", metrics.argmax_class(F.col("logits"))
        )
        sc = split_scores(scored)
    finally:
        table.unpersist()
    row = (stamp, keyword, *sc["train"], *sc["test"])
    schema = "run_stamp string, keyword string, " + ", ".join(f"{c} double" for c in RUN_SCORES)
    out = spark.createDataFrame([row], schema)
    out.write.mode("overwrite").parquet(f"{folder}/metrics")
    out.write.mode("append").parquet(runs_path or f"{checkpoint_root(spark)}/kiln/flow_runs")
    return spark.read.parquet(f"{folder}/metrics")


CUSTOM_HIDDEN = (16,)
CUSTOM_EPOCHS = 60


def custom_objective_fit(
    spark: SparkSession,
    data_dir: str,
    loss: dense.Loss | None = None,
    hidden: tuple[int, ...] = CUSTOM_HIDDEN,
    optimizer: dense.Optimizer | None = None,
    epochs: int = CUSTOM_EPOCHS,
    batch_size: int | None = 256,
    seed: int = SEED,
) -> DataFrame:
    """Train a dense model on the scaled flows with a caller's loss, layers, optimizer and schedule.

    Defaults: class-weighted cross-entropy (weights inverse to the train
    class counts), one hidden ReLU layer of 16, Adam at 0.01 with the rate
    halved every 20 epochs, minibatches of 256.  Returns the loss and
    accuracy per epoch on the train and test splits.
    """
    classes = label_classes(spark, data_dir)
    k = len(classes)
    table = scaled_split_flows(spark, data_dir, classes, seed)
    if loss is None:
        train_counts = table.where(F.col("split") == "train").groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
        counts = {r["class_id"]: r["n"] for r in train_counts.collect()}
        total = sum(counts.values())
        loss = dense.weighted_cross_entropy([total / (k * counts[c]) if counts.get(c) else 0.0 for c in range(k)])
    opt = optimizer or dense.Optimizer("adam", lr=0.01, schedule=dense.step_decay(20, 0.5))
    net = dense.init_network([len(FEATURES), *hidden, k], ["relu"] * len(hidden) + ["identity"], seed)
    res = dense.train(
        table, net, loss, opt, epochs, batch_size=batch_size, seed=seed, key=["flow_id", "features"],
        split="split", eval_splits=("test",), label="class_id",
    )
    return dense.history_frame(spark, res.history)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names)
# that states the results of the jobs above; the tests compare them.

_NOT_SENTINEL = " AND ".join(
    f"NOT coalesce({c} IN ('BENIGN', 'SCAREWARE'), false)" for c in TEXT_COLUMNS
)

SENTINEL_FREE_FLOWS_SQL = f"SELECT * FROM flow_records WHERE {_NOT_SENTINEL}"

LABEL_ENCODING_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_id
FROM (SELECT DISTINCT label FROM ({SENTINEL_FREE_FLOWS_SQL}) WHERE label IS NOT NULL)
"""

FLOW_FEATURES_SQL = f"""
SELECT f.flow_id, f.label, e.class_id,
       list_value({", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)}) AS features
FROM ({SENTINEL_FREE_FLOWS_SQL}) f JOIN ({LABEL_ENCODING_SQL}) e ON f.label = e.label
"""

FINITE_FLOWS_SQL = f"""
SELECT * FROM ({FLOW_FEATURES_SQL})
WHERE list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

CLASS_DISTRIBUTION_SQL = """
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM flow_records GROUP BY label
"""

BASELINE_PREDICTIONS_SQL = f"""
WITH f AS ({FINITE_FLOWS_SQL}),
m AS (SELECT list(m ORDER BY class_id) AS ms
      FROM (SELECT class_id, avg(ln(1 + features[1])) AS m FROM f GROUP BY class_id)),
l AS (SELECT f.flow_id, f.class_id, list_transform(m.ms, lambda c: -pow(ln(1 + f.features[1]) - c, 2)) AS logits
      FROM f, m)
SELECT flow_id, class_id, logits, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction FROM l
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({BASELINE_PREDICTIONS_SQL}), k AS (SELECT class_id FROM ({LABEL_ENCODING_SQL}))
SELECT t.class_id, q.class_id AS prediction, count(p.flow_id) AS n
FROM k t CROSS JOIN k q LEFT JOIN p ON p.class_id = t.class_id AND p.prediction = q.class_id
GROUP BY 1, 2
"""

ACCURACY_SQL = f"""
SELECT avg(CASE WHEN prediction = class_id THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n
FROM ({BASELINE_PREDICTIONS_SQL})
"""

_PER_CLASS_SQL = f"""
WITH p AS ({BASELINE_PREDICTIONS_SQL}),
c AS (SELECT class_id AS c FROM p UNION SELECT prediction FROM p),
s AS (SELECT c.c,
             count(*) FILTER (WHERE p.class_id = c.c AND p.prediction = c.c) AS tp,
             count(*) FILTER (WHERE p.class_id <> c.c AND p.prediction = c.c) AS fp,
             count(*) FILTER (WHERE p.class_id = c.c AND p.prediction <> c.c) AS fn,
             count(*) FILTER (WHERE p.class_id = c.c) AS support
      FROM c CROSS JOIN p GROUP BY c.c),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM s)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM r
"""

MACRO_METRICS_SQL = f"""
SELECT avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1, sum(tp) / sum(support) AS accuracy
FROM ({_PER_CLASS_SQL})
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH r AS ({_PER_CLASS_SQL})
SELECT CAST(c AS VARCHAR) AS row_label, precision, recall, f1, support FROM r
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM r
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM r
"""

CROSS_ENTROPY_SQL = f"""
WITH p AS ({BASELINE_PREDICTIONS_SQL})
SELECT avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
           - logits[class_id + 1]) AS loss, count(*) AS n
FROM p
"""


FLOW_SCHEMA = (
    "flow_id string, source_ip string, source_port int, destination_ip string, destination_port int, "
    "protocol int, timestamp string, flow_duration bigint, total_fwd_packets int, total_backward_packets int, "
    "total_length_fwd_packets double, total_length_bwd_packets double, fwd_packet_length_max double, "
    "fwd_packet_length_mean double, bwd_packet_length_max double, bwd_packet_length_mean double, "
    "flow_bytes_s double, flow_packets_s double, flow_iat_mean double, flow_iat_std double, "
    "syn_flag_count int, ack_flag_count int, init_win_bytes_forward int, init_win_bytes_backward int, "
    "down_up_ratio double, label string"
)

# Capture headers whose name in lower case, with underscores, differs from the column name used here.
CAPTURE_ALIASES = {
    "total_length_of_fwd_packets": "total_length_fwd_packets",
    "total_length_of_bwd_packets": "total_length_bwd_packets",
}
CAPTURE_SCHEMA = (
    "flow_id string, source_ip string, source_port int, destination_ip string, destination_port int, protocol int, "
    "timestamp string, flow_duration long, total_fwd_packets int, total_backward_packets int, flow_bytes_s double, "
    "flow_packets_s double, syn_flag_count int, down_up_ratio double, label string"
)


def capture_column(header: str) -> str:
    """The column name used here for a header of a capture export."""
    name = underscored(header)
    return CAPTURE_ALIASES.get(name, name)


def read_flow_capture(spark: SparkSession, path: str) -> DataFrame:
    """The good lines of flow capture CSV files as a flow_records table.

    Columns are found by each file's own header, whatever their order; those that an export lacks are NULL,
    and extra ones are ignored.  :func:`import_captures` also keeps the bad lines.
    """
    schema = StructType.fromDDL(FLOW_SCHEMA)
    rows = typed_rows(read_exports(spark, path, capture_column), schema)
    return rows.where("reason IS NULL").select(*schema.names)


def import_captures(spark: SparkSession, folder: str, out_path: str, schema: str = CAPTURE_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Load a folder of capture exports once into a table under ``out_path``: its flows, and its bad lines.

    Flows have ``file_name`` and the columns of ``schema``; bad lines have ``file_name, line, reason``.
    Every line below a header is a flow, a bad line, blank, or the header again.
    """
    columns = StructType.fromDDL(schema)
    rows = typed_rows(read_exports(spark, folder, capture_column), columns).withColumn("bad", F.col("reason").isNotNull())
    rows.withColumn("line", F.when(F.col("bad"), F.col("line"))).write.partitionBy("bad").parquet(out_path)
    written = spark.read.schema(rows.schema).parquet(out_path)
    return written.where("NOT bad").select("file_name", *columns.names), written.where("bad").select("file_name", "line", "reason")
