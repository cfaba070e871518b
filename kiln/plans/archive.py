"""Zip archive of face crops: scan, gray conversion, the five quality measures, crops and PNG export.

The archive table holds one row per zip member.  ``archive_image_scan``
decodes the image members once (rejects go to a quarantine table with the
reason) and every other job here starts from that decoded table.  All
per-image work is a narrow projection; only the per-image measures reach the
aggregation of the quality report.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.batches import few_per_task
from kiln.functions.imaging import QUALITY_MEASURES
from kiln.operators import images as img
from kiln.operators import summaries, transforms
from kiln.session import checkpoint_root, fresh_folder
from kiln.sources import images as src

CROP = 64
FFT_RADIUS = 30


def archive_image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded image members as RGB rows with their name rank within the archive."""
    return src.archive_images(spark, data_dir)


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members that are not images or failed to decode, with the reason."""
    return src.archive_quarantine(spark, data_dir)


def gray_images(spark: SparkSession, data_dir: str) -> DataFrame:
    scan = src.archive_decoded(spark, data_dir)
    return scan.select(
        "archive",
        "member_name",
        "height",
        "width",
        img.grayscale(F.col("pixels"), F.col("height"), F.col("width")).alias("gray"),
    )


def image_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-bit gray version of every decoded archive image (RGB luma weights)."""
    return gray_images(spark, data_dir)


def _measure(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    g = gray_images(spark, data_dir)
    value = img.quality_measure(name, F.col("gray"), F.col("height"), F.col("width"))
    return g.select("archive", "member_name", value.alias("value"))


def laplacian_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpness per gray image: population variance of the Laplacian response."""
    return _measure(spark, data_dir, "laplacian_variance")


def tenengrad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge strength per gray image: mean Sobel gradient magnitude."""
    return _measure(spark, data_dir, "tenengrad")


def high_frequency_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of spectral power outside the centred disc of radius 30 (NULL for an all-zero image)."""
    return _measure(spark, data_dir, "high_frequency_ratio")


def mean_local_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texture per gray image: mean 5x5 local standard deviation."""
    return _measure(spark, data_dir, "mean_local_std")


def glcm_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence contrast at distance one, averaged over four directions."""
    return _measure(spark, data_dir, "glcm_contrast")


def quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five measures per image, computed in one pass over the gray images."""
    g = gray_images(spark, data_dir)
    m = img.quality_measures(F.col("gray"), F.col("height"), F.col("width"))
    return g.select("archive", "member_name", m.alias("m")).select("archive", "member_name", "m.*")


def image_quality_report(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histogram, mean and exact median of each quality measure over all archive images."""
    checkpoint_root(spark)
    # The report passes over the measures several times; compute them once.
    q = quality_table(spark, data_dir).checkpoint(eager=True)
    stack = F.explode(
        F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in QUALITY_MEASURES])
    )
    long = q.select(stack.alias("s")).select("s.measure", "s.value")
    out = summaries.histogram_summary(long, "value", bins, group="measure", exact_median=True)
    return out.select("measure", "bin", "bin_lo", "bin_hi", "n", "mean", "median")


def crops(spark: SparkSession, data_dir: str, size: int = CROP) -> DataFrame:
    scan = few_per_task(src.archive_decoded(spark, data_dir), ["archive", "member_name"])
    px = img.resize_crop(F.col("pixels"), F.col("height"), F.col("width"), size, size)
    return scan.select("archive", "member_name", px.alias("pixels"))


def image_resize_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive image resized so its shorter side is 64, then centre-cropped to 64 x 64."""
    return crops(spark, data_dir, CROP)


def photo_archive_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """64 x 64 RGB faces from the archives of JPEG and PNG photos, with each photo's own height and width."""
    photos = src.archive_decoded(spark, data_dir, "photo_members")
    face = img.resize_crop(F.col("pixels"), F.col("height"), F.col("width"), CROP, CROP)
    return photos.select("archive", "member_name", "height", "width", face.alias("pixels"))


def photo_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the photo archives that are not photos or failed to decode, with the reason."""
    return src.archive_quarantine(spark, data_dir, "photo_members")


def image_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every decoded archive image as a PNG file; return the manifest of written files.

    ``out_dir`` must be visible to all executors at the same path; by
    default a new folder under the session's checkpoint folder is used.
    """
    folder = out_dir or fresh_folder(spark, "image_sink")
    if folder.startswith("file:"):
        folder = folder[len("file:") :]
    manifest = img.write_png_files(src.archive_decoded(spark, data_dir), folder)
    path = f"{folder}/_manifest"
    manifest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mirror_record(row: dict) -> dict:
    """Flip an RGB image left to right."""
    h, w = int(row["height"]), int(row["width"])
    px = np.frombuffer(row["pixels"], dtype=np.uint8).reshape(h, w, 3)[:, ::-1]
    return {**row, "pixels": np.ascontiguousarray(px).tobytes()}


def brightness_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Add the mean of all RGB bytes of each image, in [0, 255]."""
    means = [float(np.frombuffer(p, dtype=np.uint8).mean()) if p is not None else None for p in pdf["pixels"]]
    return pdf.assign(brightness=means)


CUSTOM_SCHEMA = "archive string, member_name string, height int, width int, pixels binary, brightness double"


def custom_transform(spark: SparkSession, data_dir: str, fns=None, schema: str | None = None) -> DataFrame:
    """Apply a chain of caller functions to every decoded archive image, lazily.

    By default the chain mirrors each image (a record function) and then
    adds its mean brightness (a batch function).
    """
    scan = src.archive_decoded(spark, data_dir)
    chain = fns if fns is not None else [transforms.per_record(mirror_record), brightness_batch]
    return transforms.apply_chain(scan, chain, schema or CUSTOM_SCHEMA)
