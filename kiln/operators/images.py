"""Image-table operators: gray conversion, quality measures, resizing, tensors, augmentation, PNG files.

Each operator is a projection that runs a small NumPy kernel per image in an
Arrow-batched pandas UDF, so images never leave their partition and nothing
is shuffled.  Select only the needed columns before these stages: their
functions are opaque to the optimizer.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, DoubleType, FloatType, StringType, StructField, StructType

from kiln.functions import imaging
from kiln.functions.batches import small_parts
from kiln.functions.png import encode_png
from kiln.sources.files import write_files


def _rgb(pixels: bytes, h: int, w: int) -> np.ndarray:
    return np.frombuffer(pixels, dtype=np.uint8).reshape(int(h), int(w), 3)


def _gray(pixels: bytes, h: int, w: int) -> np.ndarray:
    return np.frombuffer(pixels, dtype=np.uint8).reshape(int(h), int(w))


@F.pandas_udf(BinaryType())
def _gray_udf(pixels: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
    return pd.Series([imaging.to_gray(_rgb(p, a, b)).tobytes() for p, a, b in zip(pixels, h, w)])


def grayscale(pixels: Column, height: Column, width: Column) -> Column:
    """8-bit gray bytes (height * width) of an RGB pixel column, with RGB luma weights."""
    return _gray_udf(pixels, height, width)


def _measure_udf(fn):
    @F.pandas_udf(DoubleType())
    def run(gray: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        return pd.Series([fn(_gray(g, a, b)) for g, a, b in zip(gray, h, w)], dtype="float64")

    return run


_MEASURE_UDFS = {name: _measure_udf(fn) for name, fn in imaging.QUALITY_MEASURES.items()}

QUALITY_STRUCT = StructType([StructField(n, DoubleType()) for n in imaging.QUALITY_MEASURES])


@F.pandas_udf(QUALITY_STRUCT)
def _all_measures_udf(gray: pd.Series, h: pd.Series, w: pd.Series) -> pd.DataFrame:
    rows = []
    for g, a, b in zip(gray, h, w):
        img = _gray(g, a, b)
        rows.append([fn(img) for fn in imaging.QUALITY_MEASURES.values()])
    return pd.DataFrame(rows, columns=list(imaging.QUALITY_MEASURES), dtype="float64")


def quality_measure(name: str, gray: Column, height: Column, width: Column) -> Column:
    """One named quality measure of a gray image column (see ``imaging.QUALITY_MEASURES``)."""
    return _MEASURE_UDFS[name](gray, height, width)


def quality_measures(gray: Column, height: Column, width: Column) -> Column:
    """All five quality measures of a gray image column, in one pass, as a struct."""
    return _all_measures_udf(gray, height, width)


def resize_crop(pixels: Column, height: Column, width: Column, shorter: int, crop: int) -> Column:
    """RGB bytes of the centred ``crop`` square after resizing the shorter side to ``shorter``."""

    @F.pandas_udf(BinaryType())
    def run(px: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        out = []
        for p, a, b in zip(px, h, w):
            img = imaging.resize_shorter(_rgb(p, a, b), shorter)
            out.append(np.ascontiguousarray(imaging.center_crop(img, crop)).tobytes())
        return pd.Series(out)

    return run(pixels, height, width)


def image_tensor(
    pixels: Column, height: Column, width: Column, shorter: int | None, crop: int | None, normalize: bool = True
) -> Column:
    """Channel-first float tensor of an RGB pixel column, optionally resized and centre-cropped."""

    def prepare(p: bytes, a: int, b: int) -> np.ndarray:
        img = _rgb(p, a, b)
        if shorter:
            img = imaging.resize_shorter(img, shorter)
        if crop:
            img = imaging.center_crop(img, crop)
        return imaging.to_tensor(np.ascontiguousarray(img), normalize)

    @F.pandas_udf(ArrayType(FloatType()))
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for px, h, w in small_parts(batches):
            yield pd.Series([prepare(*row) for row in zip(px, h, w)])

    return run(pixels, height, width)


def tensor_pixels(tensor: Column, height: Column, width: Column, low: float = -1.0, high: float = 1.0) -> Column:
    """RGB bytes of a channel-first float tensor with values in ``[low, high]``."""

    @F.pandas_udf(BinaryType())
    def run(t: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        return pd.Series(
            [imaging.tensor_to_rgb(np.asarray(v), int(a), int(b), low, high).tobytes() for v, a, b in zip(t, h, w)]
        )

    return run(tensor, height, width)


# Images in one batch that a function returns; a prepared image can be forty times as large as its source.
IMAGES_AT_A_TIME = 16


def with_prepared(df: DataFrame, keep: list[str], name: str, kind: DataType, prepare: Callable[[dict], object]) -> DataFrame:
    """The columns ``keep`` and ``prepare(row)`` as column ``name``, returned a few rows at a time."""
    schema = StructType([*(df.schema[c] for c in keep), StructField(name, kind)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, IMAGES_AT_A_TIME):
                part = batch.slice(start, IMAGES_AT_A_TIME)
                prepared = pa.array([prepare(row) for row in part.to_pylist()], arrow.field(name).type)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), prepared], schema=arrow)

    return df.mapInArrow(run, schema)


def classifier_tensors(df: DataFrame, keep: list[str], shorter: int, crop: int) -> DataFrame:
    """``keep`` and ``tensor``: each image resized, centre-cropped and as channel-first floats in [-1, 1]."""

    def prepare(row: dict) -> np.ndarray:
        img = imaging.resize_shorter(_rgb(row["pixels"], row["height"], row["width"]), shorter)
        return imaging.to_tensor(np.ascontiguousarray(imaging.center_crop(img, crop)), True)

    return with_prepared(df, keep, "tensor", ArrayType(FloatType()), prepare)


def augment(
    df: DataFrame, key: str, epochs: list[int], seed: int, size: int = 224, flip_share: float = 0.5
) -> DataFrame:
    """Random-area crop resized to ``size`` and a horizontal flip with probability ``flip_share``.

    One output row per input row and epoch; the draws depend only on the
    row key, the epoch and the seed, so task retries reproduce them.
    Needs ``pixels``, ``height``, ``width`` and ``key`` columns.
    """

    def prepare(row: dict) -> bytes:
        rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, int(row[key]) & 0xFFFFFFFFFFFF, int(row["epoch"])])
        img = imaging.random_resized_crop(rng, _rgb(row["pixels"], row["height"], row["width"]), size)
        if rng.uniform() < flip_share:
            img = img[:, ::-1]
        return np.ascontiguousarray(img).tobytes()

    ep = F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch")
    keep = [c for c in df.columns if c not in ("pixels", "height", "width")]
    out = with_prepared(df.select("*", ep), [*keep, "epoch"], "pixels", BinaryType(), prepare)
    return out.withColumn("height", F.lit(size)).withColumn("width", F.lit(size))


_UNSAFE = re.compile(r"[^A-Za-z0-9._-]+")

def png_file_name(archive: str, member: str) -> str:
    """A distinct, file-system-safe file name for one archive member."""
    digest = hashlib.sha1(f"{archive}\x00{member}".encode("utf-8")).hexdigest()[:16]
    base = _UNSAFE.sub("_", os.path.basename(member.rstrip("/")))[:80]
    return f"{digest}_{base}.png"


@F.pandas_udf(StructType().add("name", StringType()).add("content", BinaryType()))
def _png_file(archive: pd.Series, member: pd.Series, height: pd.Series, width: pd.Series, pixels: pd.Series) -> pd.DataFrame:
    names = [png_file_name(a, m) for a, m in zip(archive, member)]
    return pd.DataFrame({"name": names, "content": [encode_png(_rgb(p, h, w)) for p, h, w in zip(pixels, height, width)]})


def write_png_files(df: DataFrame, folder: str) -> DataFrame:
    """Write each image as a PNG file under ``folder``, a path or URI that every executor reaches; return the manifest."""
    columns = ["archive", "member_name", "height", "width"]
    files = df.select(*columns, _png_file(*columns, "pixels").alias("file")).select(*columns, "file.*")
    return write_files(files, folder).select("archive", "member_name", "path", "height", "width", "n_bytes")
