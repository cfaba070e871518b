"""Batch scoring with saved ONNX model files.

The model file is read once on the driver and broadcast; each Python worker
opens one inference session per model and reuses it for every Arrow batch.
Rows are scored in batches of ``batch_size`` through the model's first
input; the output is the model's first output, flattened per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from kiln.functions.batches import ROWS_AT_A_TIME
from kiln.session import _fs_path

_SESSIONS: dict[str, object] = {}


def read_model_bytes(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file on any file system Spark can read."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data)


def _session(key: str, model: bytes):
    sess = _SESSIONS.get(key)
    if sess is None:
        import onnxruntime as ort

        opts = ort.SessionOptions()
        opts.intra_op_num_threads = 1
        opts.inter_op_num_threads = 1
        sess = ort.InferenceSession(model, sess_options=opts, providers=["CPUExecutionProvider"])
        _SESSIONS[key] = sess
    return sess


def onnx_output(
    spark: SparkSession,
    model_path: str,
    inputs: Column,
    shape: Sequence[int],
    batch_size: int = 256,
) -> Column:
    """The model's first output (flattened, float) for each row's input array, reshaped to ``shape``.

    ``shape`` is the input shape of one row without the batch axis, for
    example ``(3, 224, 224)`` for a channel-first image or ``(1, 11)`` for a
    window fed to a one-dimensional convolution.
    """
    import hashlib

    model = read_model_bytes(spark, model_path)
    key = hashlib.sha1(model).hexdigest()
    bc = spark.sparkContext.broadcast(model)
    row_shape = tuple(int(d) for d in shape)
    width = int(np.prod(row_shape))

    @F.pandas_udf(ArrayType(FloatType()))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sess = _session(key, bc.value)
        name = sess.get_inputs()[0].name
        for s in batches:
            if len(s) == 0:
                yield pd.Series([], dtype=object)
                continue
            x = np.stack([np.asarray(v, dtype=np.float32) for v in s]).reshape(-1, width)
            outs = []
            for start in range(0, len(x), batch_size):
                chunk = x[start : start + batch_size].reshape(-1, *row_shape)
                y = np.asarray(sess.run(None, {name: chunk})[0], dtype=np.float32)
                outs.append(y.reshape(len(chunk), -1))
            yield pd.Series(list(np.vstack(outs)))

    return run(inputs)


def score_frame(
    df: DataFrame, model_path: str, input_col: str, shape: Sequence[int], out_col: str = "output", batch_size: int = 256
) -> DataFrame:
    """``df`` with the model's output for ``input_col`` added as ``out_col``."""
    return df.withColumn(out_col, onnx_output(df.sparkSession, model_path, F.col(input_col), shape, batch_size))


def onnx_image_output(
    spark: SparkSession,
    model_path: str,
    pixels: Column,
    height: Column,
    width: Column,
    shorter: int,
    crop: int,
    batch_size: int = ROWS_AT_A_TIME,
) -> Column:
    """The model's first output for each RGB image, prepared inside the same UDF.

    Each image is resized (shorter side ``shorter``), centre-cropped to
    ``crop`` and turned into a channel-first tensor in [-1, 1] right before
    inference, so the large float tensors never cross into the JVM.
    """
    import hashlib

    from kiln.functions import imaging

    model = read_model_bytes(spark, model_path)
    key = hashlib.sha1(model).hexdigest()
    bc = spark.sparkContext.broadcast(model)

    @F.pandas_udf(ArrayType(FloatType()))
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        sess = _session(key, bc.value)
        name = sess.get_inputs()[0].name
        for px, hs, ws in batches:
            outs = []
            for start in range(0, len(px), batch_size):
                chunk = []
                for p, h, w in zip(px[start : start + batch_size], hs[start : start + batch_size], ws[start : start + batch_size]):
                    rgb = np.frombuffer(p, dtype=np.uint8).reshape(int(h), int(w), 3)
                    img = imaging.center_crop(imaging.resize_shorter(rgb, shorter), crop)
                    chunk.append(imaging.to_tensor(np.ascontiguousarray(img)).reshape(3, crop, crop))
                if chunk:
                    y = np.asarray(sess.run(None, {name: np.stack(chunk).astype(np.float32)})[0], dtype=np.float32)
                    outs.extend(list(y.reshape(len(chunk), -1)))
            yield pd.Series(outs, dtype=object)

    return run(pixels, height, width)
