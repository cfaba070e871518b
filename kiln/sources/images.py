"""Image sources: zip-archive members and labelled image tables, decoded to RGB pixel rows.

A decoded image is ``height``, ``width`` and ``pixels``: ``height * width * 3``
bytes, row by row, R, G, B interleaved.  Files that are not images, or fail
to decode, go to a quarantine table with the reason instead of failing the
job.  Decoding runs once per input: the decoded table is written under the
session's checkpoint folder and reused by every later job on the same input.
"""

from __future__ import annotations

import os
import struct
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from kiln.functions.batches import small_parts
from kiln.functions.png import ImageDecodeError, decode_png, sniff_format
from kiln.operators import ordering
from kiln.session import fresh_folder, input_signature, materialized, ship_library
from kiln.sources.files import write_files
from kiln.sources.tables import read_table

# Member names treated as images, compared in lower case.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")

# The reason that :func:`decode_bytes` gives for JPEG files, which :func:`decode_jpegs` decodes.
JPEG = "JPEG file"
JPEG_START = b"\xff\xd8\xff"

DECODED_FIELDS = [
    StructField("ok", BooleanType()),
    StructField("reason", StringType()),
    StructField("height", IntegerType()),
    StructField("width", IntegerType()),
    StructField("pixels", BinaryType()),
]
DECODED = StructType(DECODED_FIELDS)


def decode_bytes(data: bytes | None) -> tuple[bool, str | None, int | None, int | None, bytes | None]:
    """(ok, reason, height, width, pixels) for one file's bytes."""
    if data is None or len(data) == 0:
        return False, "empty file", None, None, None
    kind = sniff_format(data)
    if kind == "jpeg":
        return False, JPEG, None, None, None
    try:
        rgb = decode_png(bytes(data))
    except ImageDecodeError as exc:
        return False, str(exc), None, None, None
    h, w = rgb.shape[:2]
    return True, None, int(h), int(w), np.ascontiguousarray(rgb).tobytes()


def _decode_frame(content: pd.Series) -> pd.DataFrame:
    rows = [decode_bytes(b) for b in content]
    return pd.DataFrame(rows, columns=[f.name for f in DECODED_FIELDS])


@F.pandas_udf(DECODED)
def decode_image(content: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Decode a column of image files into the ``DECODED`` struct."""
    yield from map(_decode_frame, small_parts(content))


ARCHIVE_DECODED = StructType(
    [
        StructField("archive", StringType()),
        StructField("member_name", StringType()),
        *DECODED_FIELDS,
    ]
)


def _decode_sorted_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decode one partition sorted by (archive, member_name); copies of a member are adjacent and kept once."""
    last_key = None
    for pdf in small_parts(batches):
        out = []
        for archive, name, content in zip(pdf["archive"], pdf["member_name"], pdf["content"]):
            key = (archive, name)
            if key == last_key:
                continue
            last_key = key
            if name.endswith("/"):
                dec = (False, "directory entry", None, None, None)
            elif not name.lower().endswith(IMAGE_EXTENSIONS):
                dec = (False, "not an image file name", None, None, None)
            else:
                dec = decode_bytes(content)
            out.append((archive, name, *dec))
        yield pd.DataFrame(out, columns=ARCHIVE_DECODED.fieldNames())


def decode_archive_members(members: DataFrame, partitions: int) -> DataFrame:
    """Members hash-partitioned by (archive, member_name) and sorted, copies dropped, decoded.

    Hash partitioning needs no sampling pass over the member bytes, and all
    copies of a member meet in one partition, where they are adjacent.
    """
    s = members.select("archive", "member_name", "content")
    s = s.repartition(partitions, "archive", "member_name").sortWithinPartitions("archive", "member_name")
    return s.mapInPandas(_decode_sorted_members, ARCHIVE_DECODED)


@F.pandas_udf(BinaryType())
def _rgb_bytes(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Pixels with 1, 3 or 4 channels, blue first, as RGB; gray goes to all three, alpha is dropped."""
    pixels = (np.frombuffer(d, np.uint8).reshape(-1, c) for d, c in zip(data, channels))
    return pd.Series([(np.repeat(p, 3, axis=1) if p.shape[1] == 1 else p[:, 2::-1]).tobytes() for p in pixels])


def decode_jpegs(images: DataFrame) -> DataFrame:
    """Decode JPEG files in column ``content`` with Spark's image source; the other columns tell images apart and stay.

    The files are written to the shared checkpoint folder, as that source reads files.  Equal rows give one image.
    """
    spark = images.sparkSession
    folder = fresh_folder(spark, "jpegs")
    keys = [c for c in images.columns if c != "content"]
    name = F.concat(F.sha2(F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}), 256), F.lit(".jpg"))
    written = write_files(images.select(*keys, name.alias("name"), "content"), f"{folder}/files")
    written.write.parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names").select(*keys, "name").dropDuplicates(["name"])
    found = spark.read.format("image").option("dropInvalid", False).load(f"{folder}/files").select("image.*")
    ok = F.col("height") > 0
    value = lambda c: F.when(ok, c)
    decoded = found.select(
        F.element_at(F.split("origin", "/"), -1).alias("name"), ok.alias("ok"), F.when(~ok, F.lit("damaged JPEG file")).alias("reason"),
        value(F.col("height")).alias("height"), value(F.col("width")).alias("width"),
        value(_rgb_bytes("data", F.greatest("nChannels", F.lit(1)))).alias("pixels"),
    )
    return ordering.join_small(decoded, names, ["name"]).drop("name")


def _with_jpegs(spark: SparkSession, first: DataFrame, images: DataFrame, path: str) -> DataFrame:
    """Write ``first``, the decoded images, to ``path``, then add those of ``images`` that it left out as JPEG files."""
    first.write.mode("overwrite").parquet(path)
    decoded = spark.read.parquet(path)
    left_out = F.coalesce(F.col("reason"), F.lit("")) == JPEG
    if not decoded.where(left_out).isEmpty():
        jpegs = decode_jpegs(images.where(F.substring("content", 1, len(JPEG_START)) == F.lit(JPEG_START)))
        jpegs.select(*decoded.columns).write.mode("append").parquet(path)
    return spark.read.schema(decoded.schema).parquet(path).where(~left_out)


def scan_archive(spark: SparkSession, members: DataFrame, path: str) -> None:
    """Write the decoded members of ``members`` to ``path/decoded`` and the rejects to ``path/quarantine``."""
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    named = F.lower("member_name").rlike(r"\.(jpg|jpeg|png)$")
    dec = _with_jpegs(
        spark, decode_archive_members(members, parts), members.select("archive", "member_name", "content").where(named), f"{path}/decoded"
    )
    dec.where(~F.col("ok")).select("archive", "member_name", "reason").write.mode("overwrite").parquet(
        f"{path}/quarantine"
    )


def archive_folder(spark: SparkSession, data_dir: str, table: str = "archive_members") -> str:
    """Folder holding the decoded archive table for ``data_dir`` (written on first use)."""
    members = read_table(spark, data_dir, table)
    key = (os.path.abspath(data_dir), table, input_signature(spark, members))
    return materialized(spark, "archive_scan", key, lambda p: scan_archive(spark, members, p))


def archive_decoded(spark: SparkSession, data_dir: str, table: str = "archive_members") -> DataFrame:
    """Decoded archive images without positions: archive, member_name, height, width, pixels."""
    dec = spark.read.parquet(f"{archive_folder(spark, data_dir, table)}/decoded").where(F.col("ok"))
    return dec.select("archive", "member_name", "height", "width", "pixels")


def archive_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded archive images: archive, member_name, position, height, width, pixels.

    ``position`` ranks a member among its archive's decoded members by name
    (code-point order, from 1).  The rank is computed on the names alone,
    range-partitioned so one large archive spans many tasks, and joined back.
    """
    dec = archive_decoded(spark, data_dir)
    ranks = ordering.rank_within(dec.select("archive", "member_name"), ["archive"], ["member_name"], "position")
    out = ordering.join_small(dec, ranks, ["archive", "member_name"])
    return out.select(
        "archive", "member_name", F.col("position").cast("int").alias("position"), "height", "width", "pixels"
    )


def archive_quarantine(spark: SparkSession, data_dir: str, table: str = "archive_members") -> DataFrame:
    """Members that were not decoded: archive, member_name, reason."""
    return spark.read.parquet(f"{archive_folder(spark, data_dir, table)}/quarantine")


def scan_labelled(spark: SparkSession, images: DataFrame, path: str) -> None:
    """Write decoded labelled images to ``path/decoded`` and rejects to ``path/quarantine``."""
    dec = images.select("image_id", "split", "label", decode_image(F.col("image")).alias("d"))
    files = images.select("image_id", "split", "label", F.col("image").alias("content"))
    back = _with_jpegs(spark, dec.select("image_id", "split", "label", "d.*"), files, f"{path}/decoded")
    back.where(~F.col("ok")).select("image_id", "split", "label", "reason").write.mode("overwrite").parquet(
        f"{path}/quarantine"
    )


def labelled_folder(spark: SparkSession, data_dir: str) -> str:
    images = read_table(spark, data_dir, "labelled_images")
    key = (os.path.abspath(data_dir), input_signature(spark, images))
    return materialized(spark, "labelled_scan", key, lambda p: scan_labelled(spark, images, p))


def labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded labelled images: image_id, split, label, height, width, pixels."""
    dec = spark.read.parquet(f"{labelled_folder(spark, data_dir)}/decoded").where(F.col("ok"))
    return dec.select("image_id", "split", "label", "height", "width", "pixels")


def labelled_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images that failed to decode: image_id, split, label, reason."""
    return spark.read.parquet(f"{labelled_folder(spark, data_dir)}/quarantine")


MEMBER_SCHEMA = StructType(
    [
        StructField("archive", StringType()),
        StructField("member_name", StringType()),
        StructField("content", BinaryType()),
    ]
)


ZIP_MEMBERS = "archive string, path string, member_name string, is_folder boolean, position long, packed_bytes long, method int"
RANGE_BYTES = 128 << 20


def _list_zips(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The directory of each zip file; it lies at the file's end and is read alone."""
    for frame in frames:
        for path in frame["path"]:
            archive = path.rsplit("/", 1)[-1]
            filesystem, inner = fs.FileSystem.from_uri(path)
            rows = []
            with filesystem.open_input_file(inner) as file:
                try:
                    for m in zipfile.ZipFile(file).infolist():
                        rows.append((archive, path, m.filename, m.is_dir(), m.header_offset, m.compress_size, m.compress_type))
                except (zipfile.BadZipFile, pa.ArrowInvalid):
                    rows.append((archive, path, "", False, -1, 0, 0))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ZIP_MEMBERS.split(", ")])


def _read_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The content of each listed member, read from its own place in the file."""
    for frame in frames:
        for path, members in frame.groupby("path", sort=False):
            filesystem, inner = fs.FileSystem.from_uri(path)
            with filesystem.open_input_file(inner) as file:
                for m in members.itertuples(index=False):
                    content = b"" if m.is_folder or m.position < 0 else member_content(file, m.position, m.packed_bytes, m.method)
                    yield pd.DataFrame([(m.archive, m.member_name, content)], columns=MEMBER_SCHEMA.fieldNames())


def member_content(file, position: int, packed_bytes: int, method: int) -> bytes:
    """Unpack one member: after 30 bytes of header, with two lengths at its end, come name, extra field and data."""
    name_length, extra_length = struct.unpack("<26x2H", file.read_at(30, position))
    data = file.read_at(packed_bytes, position + 30 + name_length + extra_length)
    return data if method == zipfile.ZIP_STORED else zlib.decompress(data, wbits=-15)


def read_zip_members(spark: SparkSession, pattern: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Members of every zip file matching ``pattern`` as (archive, member_name, content) rows.

    Only the directories of the files are read first; then tasks share the members by ranges of about
    ``range_bytes``, so one large zip file is read by many tasks.  Directory entries have empty content.  A file that is
    not a zip gives one row with an empty member name, which the decoder
    quarantines.  The result has the layout of the ``archive_members`` table.
    """
    ship_library(spark)
    paths = spark.read.format("binaryFile").load(pattern).select(F.col("_metadata.file_path").alias("path"))
    listed = paths.mapInPandas(_list_zips, ZIP_MEMBERS).persist()
    total = listed.agg(F.sum("packed_bytes")).first()[0] or 0
    ranges = listed.repartitionByRange(-(-total // range_bytes) or 1, "path", "position").sortWithinPartitions("path", "position")
    return ranges.mapInPandas(_read_members, MEMBER_SCHEMA)
