"""Labelled image dataset metadata: class names, lookups, samples and prefixes.

Class names are stored one per line in a text file whose line number is the
class id; ``primary_name`` is the first synonym of a name.  The labelled
image table is ordered by ``image_id``, which defines "first", "last" and the
deterministic prefix subsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.batches import few_per_task
from kiln.operators import images as img
from kiln.operators import metrics, scoring
from kiln.operators import ordering
from kiln.operators.ordering import join_small
from kiln.session import fresh_folder, write_text
from kiln.sources import images as images_src
from kiln.sources.tables import read_table

# Whitespace removed around a primary name: Unicode white space plus the
# ASCII separator controls that Python's str.strip also removes.
_WS = "[\\s\\x1c-\\x1f]"
PREFIX_RATIOS = {"train": 0.0025, "validation": 0.0005}
TENSOR_SHORTER = 256
TENSOR_CROP = 224


def primary(name: Column) -> Column:
    """Text before the first comma, with surrounding white space removed."""
    head = F.substring_index(name, ",", 1)
    return F.regexp_replace(head, f"(?U)^{_WS}+|{_WS}+$", "")


def primary_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's primary name."""
    names = read_table(spark, data_dir, "class_names")
    return names.select("label", primary(F.col("name")).alias("primary"))


def write_class_names(names: DataFrame, path: str) -> None:
    """Write one text file whose line ``i`` is the name of label ``i``, lines joined by a newline.

    The class list is a small dimension table, so the driver writes it.
    """
    rows = names.select("label", "name").orderBy("label").collect()
    write_text(names.sparkSession, path, "\n".join(row["name"] for row in rows))


def read_class_names(spark: SparkSession, path: str) -> DataFrame:
    """Read a class-name text file back as (label, name); label is the 0-based line number."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("label", "name"))
    return lines.select(F.col("label").cast("int"), "name")


def class_names_io(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Export class names to a text file and import them back as a label-to-name table."""
    names = read_table(spark, data_dir, "class_names")
    path = out_path or f"{fresh_folder(spark, 'class_names')}/class_names.txt"
    write_class_names(names, path)
    return read_class_names(spark, path)


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled image with its class name (NULL for an unknown id such as -1)."""
    images = read_table(spark, data_dir, "labelled_images").select("image_id", "split", "label")
    names = read_table(spark, data_dir, "class_names").select("label", "name")
    # The class list is a small dimension: broadcast after its row count is checked.
    return join_small(images, names, ["label"], "left").select("image_id", "split", "label", "name")


def first_last_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last image (by image_id) of each split."""
    images = read_table(spark, data_dir, "labelled_images").select("image_id", "split", "label")
    rec = F.struct("image_id", "label")
    agg = images.groupBy("split").agg(
        F.min_by(rec, F.col("image_id")).alias("f"), F.max_by(rec, F.col("image_id")).alias("l")
    )
    return agg.select(
        "split",
        F.col("f.image_id").alias("first_image_id"),
        F.col("f.label").alias("first_label"),
        F.col("l.image_id").alias("last_image_id"),
        F.col("l.label").alias("last_label"),
    )


def prefix_subset(spark: SparkSession, data_dir: str, ratios: dict[str, float] | None = None) -> DataFrame:
    """The first ``floor(n * ratio)`` images of each listed split in image_id order.

    Images are ranked within their split by a range-partitioned rank (no
    task holds a whole split), and each split keeps the ranks up to its
    cut-off; split sizes come from one small aggregation.
    """
    ratios = dict(PREFIX_RATIOS if ratios is None else ratios)
    images = read_table(spark, data_dir, "labelled_images").select("image_id", "split", "label")
    images = images.where(F.col("split").isin(list(ratios)))
    counts = {r["split"]: r["n"] for r in images.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    keep = {sp: int(counts.get(sp, 0) * r) for sp, r in ratios.items()}
    keep = {sp: m for sp, m in keep.items() if m > 0}
    if not keep:
        return images.limit(0)
    images = images.where(F.col("split").isin(list(keep)))
    ranked = ordering.rank_within(images, ["split"], ["image_id"], "_rank")
    cut = F.lit(0)
    for sp, m in keep.items():
        cut = F.when(F.col("split") == sp, F.lit(m)).otherwise(cut)
    return ranked.where(F.col("_rank") <= cut).select("image_id", "split", "label")


def labelled_image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded labelled images (all splits) as RGB rows; undecodable files are quarantined."""
    return images_src.labelled_images(spark, data_dir)


def labelled_image_tensors(
    spark: SparkSession, data_dir: str, shorter: int = TENSOR_SHORTER, crop: int = TENSOR_CROP
) -> DataFrame:
    """Classifier input: shorter side 256, centre crop 224, channel-first floats in [-1, 1]."""
    scan = images_src.labelled_images(spark, data_dir)
    return img.classifier_tensors(scan, ["image_id", "split", "label"], shorter, crop)


def image_augment(
    spark: SparkSession, data_dir: str, epochs: tuple[int, ...] = (1,), seed: int = 42, size: int = TENSOR_CROP
) -> DataFrame:
    """Training augmentation of the train split: random-area crop to 224 and a coin-flip mirror, per epoch."""
    scan = images_src.labelled_images(spark, data_dir).where(F.col("split") == "train")
    out = img.augment(scan, "image_id", list(epochs), seed, size)
    return out.select("image_id", "split", "label", "epoch", "height", "width", "pixels")


def onnx_batch_score(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Apply a saved ONNX image model to every labelled image; its raw output per image.

    Each image is prepared as for :func:`labelled_image_tensors` (shorter
    side 256, centre crop 224, channel-first in [-1, 1]) inside the scoring
    UDF, right before inference.
    """
    scan = few_per_task(images_src.labelled_images(spark, data_dir), ["image_id"])
    out = scoring.onnx_image_output(
        spark, model_path, F.col("pixels"), F.col("height"), F.col("width"), TENSOR_SHORTER, TENSOR_CROP
    )
    return scan.select("image_id", "split", "label", out.alias("output"))


def image_classify(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Class id (top logit, first on ties) and primary class name of every labelled image."""
    scored = onnx_batch_score(spark, data_dir, model_path)
    pred = scored.select(
        "image_id", "split", "label", metrics.argmax_class(F.col("output")).alias("predicted_label")
    )
    names = primary_name(spark, data_dir).select(
        F.col("label").alias("predicted_label"), F.col("primary").alias("predicted_name")
    )
    return join_small(pred, names, ["predicted_label"], "left").select(
        "image_id", "split", "label", "predicted_label", "predicted_name"
    )


# ----------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names)
# that states the results of the jobs above; the tests compare them.

CLASS_NAMES_SQL = "SELECT label, name FROM class_names"

PRIMARY_NAME_SQL = r"""
SELECT label, regexp_replace(split_part(name, ',', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS "primary"
FROM class_names
"""

LABEL_LOOKUP_SQL = """
SELECT i.image_id, i.split, i.label, c.name FROM labelled_images i LEFT JOIN class_names c ON i.label = c.label
"""

FIRST_LAST_SQL = """
SELECT split, min(image_id) AS first_image_id, arg_min(label, image_id) AS first_label,
       max(image_id) AS last_image_id, arg_max(label, image_id) AS last_label
FROM labelled_images GROUP BY split
"""

PREFIX_SUBSET_SQL = """
WITH r AS (SELECT image_id, split, label, row_number() OVER (PARTITION BY split ORDER BY image_id) AS rn,
                  count(*) OVER (PARTITION BY split) AS n FROM labelled_images)
SELECT image_id, split, label FROM r
WHERE (split = 'train' AND rn <= floor(n * 0.0025)) OR (split = 'validation' AND rn <= floor(n * 0.0005))
"""


def labelled_image_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images whose file failed to decode, with the reason."""
    return images_src.labelled_quarantine(spark, data_dir)
