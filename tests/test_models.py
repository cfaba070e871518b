"""Laws of the model jobs: VAE losses and reconstructions, checkpoint reloads, weight histories."""

import numpy as np
from pyspark.sql import functions as F
from kiln.plans import generative, sensor


def test_vae_loss_and_reconstruction(spark, small_dir):
    loss = generative.vae_loss(spark, small_dir).collect()
    assert loss and all(r["bce"] >= 0 and r["kl"] >= -1e-9 and abs(r["loss"] - r["bce"] - r["kl"]) < 1e-9 for r in loss)
    assert abs(np.mean([r["loss"] for r in loss]) - loss[0]["mean_loss"]) < 1e-6
    a = {r["member_name"]: r["pixels"] for r in generative.vae_reconstruct(spark, small_dir).collect()}
    b = {r["member_name"]: r["pixels"] for r in generative.vae_reconstruct(spark, small_dir).collect()}
    assert a == b and all(len(p) == 64 * 64 * 3 for p in a.values())
    hist = generative.vae_fit(spark, small_dir).orderBy("epoch").collect()
    assert [r["epoch"] for r in hist] == list(range(1, generative.EPOCHS + 1))
    gen = generative.vae_generate(spark, small_dir).collect()
    assert len(gen) == generative.SAMPLES and all(r["glcm_contrast"] >= 0 for r in gen)


def test_weight_history_shapes(spark, small_dir):
    hist = sensor.weight_history(spark, small_dir, epochs=40)
    fit = sensor.factorized_net_fit(spark, small_dir, epochs=40)
    assert fit.columns == ["epoch", "loss", "n"]
    losses = [r.loss for r in fit.orderBy("epoch").collect()]
    assert losses == sorted(losses, reverse=True)
    assert {r.n for r in fit.collect()} == {sensor.sensor_lag_windows(spark, small_dir).count()}
    epochs = fit.select(F.max("epoch")).first()[0]
    shapes = hist.groupBy("layer").agg(F.max("row").alias("r"), F.max("col").alias("c"), F.max("epoch").alias("e"))
    got = {r["layer"]: (r["r"], r["c"], r["e"]) for r in shapes.collect()}
    widths = [sensor.WINDOW_K + 1, *sensor.FACTORIZED_WIDTHS, 1]
    assert got == {i + 1: (widths[i], widths[i + 1], epochs) for i in range(4)}
    per_epoch = hist.groupBy("epoch").count().select("count").distinct().collect()
    assert [r[0] for r in per_epoch] == [sum(widths[i] * widths[i + 1] for i in range(4))]


def test_window_predictions_match_the_classifier_accuracy(spark, small_dir):
    pred = sensor.sensor_window_predict(spark, small_dir)
    rows = pred.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1 if r["probability"] >= 0.5 else 0) for r in rows)
    hist = spark.read.parquet(f"{sensor.classifier_folder(spark, small_dir)}/history")
    test = hist.where("split = 'test'").first()
    got = [r for r in rows if r["split"] == "test" and r["label"] is not None]
    acc = sum(r["prediction"] == r["label"] for r in got) / len(got)
    assert abs(acc - test["accuracy"]) < 1e-9 and len(got) == test["n"]
