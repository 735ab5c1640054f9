"""Default classifiers on prepared applicant rows, and scoring with saved models.

* The feed-forward network is MLlib's multilayer perceptron with hidden
  layers 400, 160, 64, 26, 12 and a two-class output, fitted by distributed
  L-BFGS (two passes by default).
* Boosted trees are in ``boosting``.
* ``dense_net_score`` scores with supplied weights of the declared dense
  architecture (PReLU, batch normalisation, sigmoid output), as an
  Arrow-batched pandas function over broadcast weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.modeling.preparation import FEATURES, Preparation

HIDDEN = (400, 160, 64, 26, 12)
LABEL = "__label"


def probability_of_default(scored: DataFrame, name: str) -> DataFrame:
    """The positive-class probability clipped to [0, 1]; a row that the model cannot score fails."""
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn(name, F.least(F.greatest(F.coalesce(p, F.raise_error(F.lit("a row has no probability")).cast("double")), F.lit(0.0)), F.lit(1.0)))


def fit_mlp(prepared: DataFrame, prep: Preparation, label: str, hidden: Sequence[int] = HIDDEN,
            max_iter: int = 2, seed: int = 42, block_size: int = 128) -> PipelineModel:
    """Fit the network on rows that ``prep`` has prepared; returns preparation and network as one pipeline."""
    layers = [len(prep.columns), *hidden, 2]
    mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=max_iter, seed=seed, blockSize=block_size,
                                         featuresCol=FEATURES, labelCol=LABEL)
    fitted = mlp.fit(prepared.select(FEATURES, F.col(label).cast("double").alias(LABEL)))
    return PipelineModel(stages=[*prep.stages(), fitted])


def score(model: PipelineModel, df: DataFrame, key: str, name: str) -> DataFrame:
    """Key and clipped probability of default for every row of ``df``."""
    scored = model.transform(df)
    return probability_of_default(scored, name).select(key, name)


# --------------------------------------------------------------------------------------------
# Scoring with supplied weights of the declared dense architecture
# --------------------------------------------------------------------------------------------


@dataclass
class DenseNetWeights:
    """Weights of the dense stack: per hidden layer W, b, PReLU slopes, and batch-norm parameters.

    ``norm[i]`` is ``(gamma, beta, mean, variance)`` for hidden layers 2..5 and
    ``None`` for the first; the output is ``sigmoid(w . h + d)``.
    """

    dense: list[tuple[np.ndarray, np.ndarray]]
    slopes: list[np.ndarray]
    norm: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None]
    out_w: np.ndarray
    out_b: float
    epsilon: float = 0.001


def dense_net_score(df: DataFrame, weights: DenseNetWeights, key: str, features: str, name: str) -> DataFrame:
    """Score an ``array<double>`` feature column with the dense stack, batch by batch.

    The weights (bounded by the architecture, not by the data) are broadcast
    once as plain arrays; each Arrow batch is one NumPy matrix product per
    layer.  The batch function is self-contained so executors need only NumPy.
    """
    spark = df.sparkSession
    layers = [(W, b, a, bn) for (W, b), a, bn in zip(weights.dense, weights.slopes, weights.norm)]
    bw = spark.sparkContext.broadcast((layers, weights.out_w, weights.out_b, weights.epsilon))
    key_type = df.schema[key].dataType.simpleString()

    def run(batches):
        import numpy as np
        import pandas as pd

        hidden, out_w, out_b, eps = bw.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            h = np.vstack(pdf[features].to_numpy()).astype(np.float64)
            for W, b, a, bn in hidden:
                z = h @ W.T + b
                h = np.maximum(z, 0) + a * np.minimum(z, 0)
                if bn is not None:
                    g, c, m, v = bn
                    h = g * (h - m) / np.sqrt(v + eps) + c
            p = 1.0 / (1.0 + np.exp(-(h @ out_w + out_b)))
            yield pd.DataFrame({key: pdf[key].to_numpy(), name: np.clip(p, 0.0, 1.0)})

    return df.select(key, features).mapInPandas(run, schema=f"{key} {key_type}, {name} double")
