"""PNG decoding and encoding, archive scanning with quarantine, and image operators."""

import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kiln.functions import batches, imaging, png
from kiln.operators import images as img
from kiln.functions.png import encode_png
from kiln.plans import catalog, generative
from kiln.sources import images as src
from kiln.sources.images import decode_image


def _chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _png(px, ctype, filt=0, depth=8, palette=None):
    """A PNG file of raw samples with every scanline using filter ``filt`` (built for the test)."""
    h, w = px.shape[:2]
    ch = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[ctype]
    raw = px.reshape(h, w * ch).astype(np.int32)
    bpp = ch
    lines = []
    prev = np.zeros(w * ch, np.int32)
    for y in range(h):
        cur = raw[y]
        left = np.concatenate([np.zeros(bpp, np.int32), cur[:-bpp]])
        ul = np.concatenate([np.zeros(bpp, np.int32), prev[:-bpp]])
        if filt == 0:
            f = cur
        elif filt == 1:
            f = cur - left
        elif filt == 2:
            f = cur - prev
        elif filt == 3:
            f = cur - (left + prev) // 2
        else:
            pp = left + prev - ul
            pa, pb, pc = abs(pp - left), abs(pp - prev), abs(pp - ul)
            f = cur - np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, ul))
        lines.append(bytes([filt]) + (f & 0xFF).astype(np.uint8).tobytes())
        prev = cur
    out = png.SIGNATURE + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, ctype, 0, 0, 0))
    if palette is not None:
        out += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    return out + _chunk(b"IDAT", zlib.compress(b"".join(lines))) + _chunk(b"IEND", b"")


RNG = np.random.default_rng(5)


@pytest.mark.parametrize("filt", [0, 1, 2, 3, 4])
def test_decode_every_filter(filt):
    rgb = RNG.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    assert (png.decode_png(_png(rgb, 2, filt)) == rgb).all()


def test_decode_gray_rgba_and_palette():
    gray = RNG.integers(0, 256, (5, 7), dtype=np.uint8)
    assert (png.decode_png(_png(gray, 0, 4)) == np.repeat(gray[..., None], 3, axis=2)).all()
    rgba = RNG.integers(0, 256, (6, 4, 4), dtype=np.uint8)
    assert (png.decode_png(_png(rgba, 6, 3)) == rgba[..., :3]).all()
    pal = RNG.integers(0, 256, (4, 3), dtype=np.uint8)
    idx = RNG.integers(0, 4, (3, 5), dtype=np.uint8)
    assert (png.decode_png(_png(idx, 3, 1, palette=pal)) == pal[idx]).all()


def test_roundtrip_and_truncation():
    rgb = RNG.integers(0, 256, (20, 33, 3), dtype=np.uint8)
    data = png.encode_png(rgb)
    assert (png.decode_png(data) == rgb).all()
    # Deliberately truncated and non-image bytes, made up for the test.
    with pytest.raises(png.ImageDecodeError):
        png.decode_png(data[: len(data) // 2])
    with pytest.raises(png.ImageDecodeError):
        png.decode_png(b"hello, not an image")


def test_resize_crop_rules():
    x = RNG.integers(0, 256, (64, 64, 3), dtype=np.uint8)
    assert (imaging.center_crop(imaging.resize_shorter(x, 64), 64) == x).all()
    wide = RNG.integers(0, 256, (40, 100, 3), dtype=np.uint8)
    r = imaging.resize_shorter(wide, 64)
    assert r.shape == (64, 160, 3)
    flat = np.full((30, 50, 3), 77, np.uint8)
    assert (imaging.resize_shorter(flat, 64) == 77).all()
    t = imaging.to_tensor(x)
    assert (imaging.tensor_to_rgb(t, 64, 64) == x).all()
    assert (imaging.tensor_to_rgb(np.full(3 * 4, 5.0), 2, 2) == 255).all()


def test_archive_scan_quarantine_and_positions(spark, scratch):
    good = RNG.integers(0, 256, (6, 8, 3), dtype=np.uint8)
    gray = RNG.integers(0, 256, (5, 5), dtype=np.uint8)
    rgba = RNG.integers(0, 256, (4, 6, 4), dtype=np.uint8)
    ok = png.encode_png(good)
    # Made-up archive members for the test: images, a directory, a resource fork, text and a broken file.
    rows = [
        ("a.zip", "faces/b.PNG", _png(gray, 0)),
        ("a.zip", "faces/", b""),
        ("a.zip", "__MACOSX/faces/._a.png", b"\x00\x05\x16\x07resource"),
        ("a.zip", "faces/readme.txt", b"just text"),
        ("a.zip", "faces/broken.png", ok[:40]),
        ("a.zip", "faces/a.png", ok),
        ("a.zip", "faces/a.png", ok),
        ("a.zip", "faces/c.Png", _png(rgba, 6)),
        ("b.zip", "x.png", ok),
    ]
    members = spark.createDataFrame(rows, "archive string, member_name string, content binary")
    path = f"{scratch}/archive_scan_test"
    src.scan_archive(spark, members, path)
    dec = spark.read.parquet(f"{path}/decoded")
    q = {r["member_name"]: r["reason"] for r in spark.read.parquet(f"{path}/quarantine").collect()}
    assert set(q) == {"faces/", "__MACOSX/faces/._a.png", "faces/readme.txt", "faces/broken.png"}
    good_rows = dec.where("ok").collect()
    assert sorted((r["archive"], r["member_name"]) for r in good_rows) == [
        ("a.zip", "faces/a.png"), ("a.zip", "faces/b.PNG"), ("a.zip", "faces/c.Png"), ("b.zip", "x.png")
    ]
    a = [r for r in good_rows if r["member_name"] == "faces/a.png"][0]
    assert a["height"] == 6 and a["width"] == 8 and a["pixels"] == good.tobytes()


def test_image_operators_on_table(spark):
    halves = np.zeros((64, 64, 3), np.uint8)
    halves[:, 32:] = 255
    df = spark.createDataFrame([("a", 64, 64, halves.tobytes())], "member_name string, height int, width int, pixels binary")
    g = df.withColumn("gray", img.grayscale(F.col("pixels"), F.col("height"), F.col("width")))
    m = g.select(img.quality_measures(F.col("gray"), F.col("height"), F.col("width")).alias("m")).first()["m"]
    assert abs(m["laplacian_variance"] - 2032.03125) < 1e-6 and abs(m["glcm_contrast"] - 774.107143) < 1e-5
    crop = df.select(img.resize_crop(F.col("pixels"), F.col("height"), F.col("width"), 64, 64).alias("p")).first()["p"]
    assert crop == halves.tobytes()


def test_zip_files_feed_the_archive_scan(spark, scratch):
    import io
    import os
    import zipfile

    folder = f"{scratch}/zips"
    os.makedirs(folder, exist_ok=True)
    px = RNG.integers(0, 256, (7, 9, 3), dtype=np.uint8)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("faces/", b"")
        zf.writestr("faces/z.png", png.encode_png(px))
        zf.writestr("faces/a.PNG", png.encode_png(px[:, ::-1].copy()))
        zf.writestr("faces/notes.txt", b"made-up text for the test")
    with open(f"{folder}/faces_000.zip", "wb") as fh:
        fh.write(buf.getvalue())
    members = src.read_zip_members(spark, f"{folder}/*.zip")
    assert members.count() == 4
    path = f"{scratch}/zip_scan"
    src.scan_archive(spark, members, path)
    good = spark.read.parquet(f"{path}/decoded").where("ok").orderBy("member_name").collect()
    assert [r["member_name"] for r in good] == ["faces/a.PNG", "faces/z.png"]
    assert good[1]["pixels"] == px.tobytes()


def test_image_sink_round_trip(spark, small_dir, scratch):
    from kiln.plans import archive

    folder = f"{scratch}/sink"
    manifest = archive.image_sink(spark, small_dir, folder).collect()
    scan = {(r["archive"], r["member_name"]): r for r in archive.archive_image_scan(spark, small_dir).collect()}
    assert len(manifest) == len(scan) > 0
    assert len({m["path"] for m in manifest}) == len(manifest)
    for m in manifest:
        with open(m["path"], "rb") as fh:
            data = fh.read()
        assert len(data) == m["n_bytes"]
        row = scan[(m["archive"], m["member_name"])]
        assert png.decode_png(data).tobytes() == row["pixels"] and (m["height"], m["width"]) == (row["height"], row["width"])
    again = archive.image_sink(spark, small_dir, f"{scratch}/sink_again").collect()
    assert sorted(m["n_bytes"] for m in again) == sorted(m["n_bytes"] for m in manifest)


def test_augment_is_keyed_by_image_epoch_and_seed(spark, small_dir):
    from kiln.plans import catalog

    a = {(r["image_id"], r["epoch"]): r["pixels"] for r in catalog.image_augment(spark, small_dir, (1, 2)).collect()}
    b = {(r["image_id"], r["epoch"]): r["pixels"] for r in catalog.image_augment(spark, small_dir, (1, 2)).collect()}
    assert a == b and a
    assert all(len(p) == 224 * 224 * 3 for p in a.values())
    ids = {k[0] for k in a}
    assert any(a[(i, 1)] != a[(i, 2)] for i in ids)
    c = {(r["image_id"], r["epoch"]): r["pixels"] for r in catalog.image_augment(spark, small_dir, (1,), seed=7).collect()}
    assert any(c[(i, 1)] != a[(i, 1)] for i in ids)


def test_archive_positions_follow_member_names(spark, medium_dir):
    from kiln.plans import archive

    rows = archive.archive_image_scan(spark, medium_dir).select("archive", "member_name", "position").collect()
    by_archive = {}
    for r in rows:
        by_archive.setdefault(r["archive"], []).append((r["member_name"], r["position"]))
    assert by_archive
    for members in by_archive.values():
        names = sorted(m for m, _ in members)
        assert sorted(members, key=lambda t: t[1]) == [(n, i + 1) for i, n in enumerate(names)]


def test_classifier_tensors_are_returned_a_few_at_a_time(spark, small_dir):
    from kiln.plans import catalog

    scan = catalog.labelled_image_scan(spark, small_dir)
    images = {r.image_id: np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width, 3) for r in scan.collect()}
    tensors = catalog.labelled_image_tensors(spark, small_dir, shorter=40, crop=32)
    assert tensors.schema["tensor"].dataType.simpleString() == "array<float>"
    rows = tensors.collect()
    assert {r.image_id for r in rows} == set(images)
    for r in rows:
        crop = imaging.center_crop(imaging.resize_shorter(images[r.image_id], 40), 32).astype(float) / 255
        assert np.allclose(np.array(r.tensor).reshape(3, 32, 32).transpose(1, 2, 0), (crop - 0.5) / 0.5, atol=1e-6)


def test_images_are_unpacked_a_few_at_a_time():
    files = pd.Series([encode_png(np.zeros((2, 2, 3), np.uint8))] * 40)
    assert [len(part) for part in decode_image.func(iter([files]))] == [16, 16, 8]


def test_tasks_that_make_image_tensors_hold_few_images(spark, small_dir, monkeypatch):
    monkeypatch.setattr(batches, "IMAGES_PER_TASK", 2)
    x = generative.training_rows(spark, small_dir)
    assert x.rdd.getNumPartitions() == -(-x.count() // 2)


def test_tasks_that_score_images_hold_few_images(spark, small_dir, monkeypatch):
    monkeypatch.setattr(batches, "IMAGES_PER_TASK", 2)
    monkeypatch.setattr(catalog.scoring, "onnx_image_output", lambda *a: F.array(F.lit(0.0)))
    scored = catalog.onnx_batch_score(spark, small_dir, "any.onnx")
    assert scored.rdd.getNumPartitions() == -(-scored.count() // 2)
