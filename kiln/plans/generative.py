"""Variational autoencoder of the archive's 64 x 64 face crops: fit, reconstruct, generate, loss.

Training rows are the 64 x 64 centre crops of the decoded archive images as
channel-first values in [0, 1].  The fit runs once per input and parameters
and is written under the session's checkpoint folder: the full model, the
decoder alone, a decoder checkpoint every few epochs (each in its own
folder) and the loss history.  The other jobs load that model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import random as rnd
from kiln.functions.imaging import QUALITY_MEASURES
from kiln.operators import images as img
from kiln.operators import vae
from kiln.plans import archive
from kiln.session import input_signature, materialized
from kiln.sources.tables import read_table

SIZE = 64
HIDDEN = 128
LATENT = 16
EPOCHS = 5
BATCH = 128
RATE = 1e-3
CHECKPOINT_EVERY = 2
SAMPLES = 25
SEED = 42
KEY = ["archive", "member_name"]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """archive, member_name and ``x``: the 64 x 64 crop as 12288 channel-first values in [0, 1]."""
    c = archive.crops(spark, data_dir, SIZE).withColumn("h", F.lit(SIZE)).withColumn("w", F.lit(SIZE))
    x = img.image_tensor(F.col("pixels"), F.col("h"), F.col("w"), None, None, normalize=False)
    return c.select("archive", "member_name", x.alias("x"))


def fit_folder(
    spark: SparkSession, data_dir: str, epochs: int = EPOCHS, hidden: int = HIDDEN, latent: int = LATENT,
    seed: int = SEED,
) -> str:
    """Folder of the fitted VAE for this input and these parameters (trained on first use)."""
    members = read_table(spark, data_dir, "archive_members")
    key = (os.path.abspath(data_dir), input_signature(spark, members), epochs, hidden, latent, BATCH, RATE, seed)

    def build(path: str) -> None:
        res = vae.fit_vae(
            training_rows(spark, data_dir), KEY, hidden, latent, epochs, BATCH, RATE, seed, snapshot_every=CHECKPOINT_EVERY,
            width=3 * SIZE * SIZE,
        )
        vae.save_vae(spark, res.network, f"{path}/model")
        vae.save_vae(spark, res.network, f"{path}/decoder", decoder_only=True)
        for epoch, flat in res.snapshots:
            vae.save_vae(spark, res.network.with_flat(flat), f"{path}/checkpoints/epoch={epoch}", decoder_only=True)
        hist = spark.createDataFrame(
            [(int(e), float(lv), int(n)) for e, _, lv, _, n in res.history], "epoch int, loss double, n bigint"
        )
        hist.write.mode("overwrite").parquet(f"{path}/history")

    return materialized(spark, "vae_fit", key, build)


def vae_fit(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Train the VAE (Adam at 1e-3, minibatches of 128); mean loss per row for every epoch."""
    return spark.read.parquet(f"{fit_folder(spark, data_dir, epochs)}/history")


def vae_reconstruct(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Each crop encoded, its latent code sampled (noise keyed by member) and decoded: RGB bytes."""
    model = vae.load_vae(spark, f"{fit_folder(spark, data_dir)}/model")
    rec = vae.reconstruct(training_rows(spark, data_dir), model, KEY, seed)
    return rec.select("archive", "member_name", vae.unit_to_pixels("recon", SIZE, SIZE).alias("pixels"))


def vae_loss(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per crop: summed reconstruction cross-entropy, KL divergence and their sum; plus the mean over crops."""
    model = vae.load_vae(spark, f"{fit_folder(spark, data_dir)}/model")
    rec = vae.reconstruct(training_rows(spark, data_dir), model, KEY, seed)
    per = rec.select("archive", "member_name", "bce", "kl", (F.col("bce") + F.col("kl")).alias("loss"))
    per = per.persist()
    mean = per.agg(F.avg("loss").alias("mean_loss"))
    return per.crossJoin(F.broadcast(mean))


def vae_generate(spark: SparkSession, data_dir: str, samples: int = SAMPLES, seed: int = SEED) -> DataFrame:
    """Decode ``samples`` standard normal latents with the saved decoder; the images and their five quality measures."""
    decoder = vae.load_vae(spark, f"{fit_folder(spark, data_dir)}/decoder")
    latent = int(decoder.p["W3"].shape[0])
    ids = spark.range(samples).withColumnRenamed("id", "sample_id")
    z = ids.select("sample_id", F.array(*[rnd.keyed_normal(seed, "sample_id", F.lit(j)) for j in range(latent)]).alias("z"))
    dec = vae.decode_latents(z, decoder, "z", "recon")
    px = dec.select("sample_id", vae.unit_to_pixels("recon", SIZE, SIZE).alias("pixels")).withColumn(
        "height", F.lit(SIZE)
    ).withColumn("width", F.lit(SIZE))
    gray = px.withColumn("gray", img.grayscale(F.col("pixels"), F.col("height"), F.col("width")))
    m = img.quality_measures(F.col("gray"), F.col("height"), F.col("width"))
    return gray.select("sample_id", "pixels", m.alias("m")).select("sample_id", "pixels", *[f"m.{n}" for n in QUALITY_MEASURES])
