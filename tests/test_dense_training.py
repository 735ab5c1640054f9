"""The trained dense network: derivatives against finite differences, learning, and saving."""

import os

import numpy as np
import pytest

from fincairn.modeling import dense_training as D
from fincairn.modeling.classifiers import dense_net_score
from fincairn.plans import model_jobs as MJ

SMALL = (6, 5, 4)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.random((1500, 4))
    label = (x[:, 0] + x[:, 1] + rng.normal(0, 0.1, 1500) > 1.2).astype(int)
    frame = spark.createDataFrame([(n, int(label[n]), x[n].tolist()) for n in range(1500)], "k long, y int, features array<double>")
    return frame.where("k < 1200"), frame.where("k >= 1200")


def test_derivatives_match_finite_differences():
    rng = np.random.default_rng(8)
    layers = D.initial_layers(3, 0.3, SMALL)
    for layer in layers:
        for name in D.TRAINED:
            if name in layer:
                layer[name] = layer[name] + rng.normal(0, 0.3, layer[name].shape)
    x, y = rng.normal(size=(9, 3)), rng.integers(0, 2, 9).astype(float)
    masks = [(rng.random((9, units)) > 0.3) / 0.7 for units in SMALL]
    _, found, moments = D.derivatives(layers, x, y, masks)
    assert [sorted(m) for m in moments] == [[], ["mean", "variance"], ["mean", "variance"]]
    for layer, own in zip(layers, found, strict=True):
        assert own.keys() == layer.keys() - {"mean", "variance"}
        for name, slopes in own.items():
            for at in np.ndindex(slopes.shape):
                kept, losses = layer[name][at], []
                for move in (1e-6, -1e-6):
                    layer[name][at] = kept + move
                    losses.append(D.derivatives(layers, x, y, masks)[0])
                layer[name][at] = kept
                assert slopes[at] == pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-5)


def test_the_job_saves_a_network_that_scores_alike(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    numbers = MJ.train_declared_network(spark, folder)
    per_layer = {(r["layer"], r["parameter"]): r["count"] for r in numbers.groupBy("layer", "parameter").count().collect()}
    assert per_layer[2, "weight"] == 400 * 160 and per_layer[6, "weight"] == 12 and per_layer[6, "bias"] == 1
    assert (1, "scale") not in per_layer and per_layer[5, "variance"] == 12
    assert numbers.where("value is null or isnan(value) or abs(value) = double('inf')").count() == 0
    network = D.DenseNetwork.load(spark, MJ.model_dir(spark, "declared_network", folder))
    unlabelled = MJ.design_matrix(spark, folder).where("TARGET is null")
    scores = {r[0]: r[1] for r in dense_net_score(unlabelled, network.weights(), "SK_ID_CURR", "features", "p").collect()}
    path = MJ.predictions_dir(spark, "declared_network", folder)
    written = {r[0]: r[1] for r in spark.read.option("header", True).schema("k long, p double").csv(path).collect()}
    assert scores.keys() == written.keys() and all(abs(scores[k] - written[k]) < 1e-9 for k in scores)
