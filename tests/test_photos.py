"""JPEG photos and zip files that several tasks share."""

import os
import zipfile

import numpy as np
from pyspark.sql import functions as F

from kiln.plans import archive
from kiln.sources import images


def jpeg(spark, pixels: np.ndarray) -> bytes:
    """A JPEG file of RGB pixels, written by Java."""
    jvm = spark.sparkContext._jvm
    height, width = pixels.shape[:2]
    image = jvm.java.awt.image.BufferedImage(width, height, 1)
    for y in range(height):
        for x in range(width):
            r, g, b = (int(c) for c in pixels[y, x])
            image.setRGB(x, y, r << 16 | g << 8 | b)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, "jpg", out)
    return bytes(out.toByteArray())


def test_jpegs_are_decoded_and_damaged_ones_set_aside(spark, scratch):
    y, x = np.mgrid[0:24, 0:40]
    smooth = np.stack([60 + 3 * x, 200 - 4 * y, 90 + x + y], axis=-1).astype(np.uint8)
    data = jpeg(spark, smooth)
    rows = [("a.zip", "x/é.JPG", data), ("a.zip", "x/é.JPG", data), ("b.zip", "named.png", data), ("b.zip", "cut.jpeg", data[:60]),
            ("b.zip", "page.jpg", b"<html></html>"), ("b.zip", "photo.txt", data), ("b.zip", "none.jpg", b"")]
    members = spark.createDataFrame(rows, "archive string, member_name string, content binary")
    images.scan_archive(spark, members, f"{scratch}/jpeg_scan")
    found = spark.read.parquet(f"{scratch}/jpeg_scan/decoded").where("ok").collect()
    assert sorted((r.archive, r.member_name, r.height, r.width) for r in found) == [("a.zip", "x/é.JPG", 24, 40), ("b.zip", "named.png", 24, 40)]
    for r in found:
        got = np.frombuffer(r.pixels, np.uint8).reshape(24, 40, 3).astype(int)
        assert np.abs(got - smooth).max() <= 12 and np.abs(got - smooth).mean() < 2
    rejected = {r.member_name for r in spark.read.parquet(f"{scratch}/jpeg_scan/quarantine").collect()}
    assert rejected == {"cut.jpeg", "page.jpg", "photo.txt", "none.jpg"}


def test_every_photo_becomes_a_face_or_is_set_aside(spark, small_dir):
    members = spark.read.parquet(os.path.join(small_dir, "photo_members.parquet"))
    faces = archive.photo_archive_faces(spark, small_dir).select("archive", "member_name", F.length("pixels").alias("n")).collect()
    rejected = archive.photo_quarantine(spark, small_dir).collect()
    assert {r.n for r in faces} == {64 * 64 * 3}
    assert len(faces) + len(rejected) == members.select("archive", "member_name").distinct().count()
    start = F.substring("content", 1, 3) == F.lit(b"\xff\xd8\xff")
    assert len(faces) >= members.where(start).select("archive", "member_name").distinct().count() > 0


def test_tasks_share_a_large_zip(spark, tmp_path):
    rng = np.random.default_rng(1)
    members = {f"d/{i}.bin": rng.bytes(20_000) if i % 2 else bytes(20_000) for i in range(50)} | {"d/": b"", "": b"x"}
    with zipfile.ZipFile(tmp_path / "big.zip", "w") as z:
        for i, (name, data) in enumerate(members.items()):
            z.writestr(name, data, zipfile.ZIP_STORED if i % 3 else zipfile.ZIP_DEFLATED)
    (tmp_path / "broken.zip").write_bytes(b"no zip file")
    rows = images.read_zip_members(spark, f"{tmp_path}/*.zip", range_bytes=100_000)
    found = rows.withColumn("task", F.spark_partition_id()).collect()
    assert {r.member_name: bytes(r.content) for r in found if r.archive == "big.zip"} == members
    assert [r.member_name for r in found if r.archive == "broken.zip"] == [""]
    assert len({r.task for r in found}) > 3
