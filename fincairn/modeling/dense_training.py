"""Training of the declared dense network: PReLU units, batch normalisation, dropout, log loss and Adam.

The labelled rows are written once, dealt to steps by a hash of their key.  In each step every task takes
its share of the step's rows, splits them into mini-batches, and returns one sum of derivatives; the
driver adds up at most ``TASKS`` such sums and moves the weights.  What travels is as large as the
network, however many rows there are.  A step's rows are read from their own folder, so a pass reads each row once,
and a lost task repeats with the same random numbers.

Each mini-batch is normalised by its own mean and variance.  Their running averages serve for scoring.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.modeling.classifiers import HIDDEN, DenseNetWeights, dense_net_score
from fincairn.modeling.metrics import log_loss
from fincairn.modeling.preparation import Preparation
from fincairn.session import fresh_path
from fincairn.sources.files import read_json, write_json

TASKS = 32
FILE_ROWS = 20_000
EPSILON = 0.001
#: Weight of the old value when a mini-batch's mean and variance enter the running averages.
MEMORY = 0.99
TRAINED = ("weight", "bias", "slope", "scale", "shift")
AVERAGED = ("mean", "variance")
NUMBERS = "layer int, parameter string, unit int, input int, value double"

#: One layer's arrays by parameter name; the last layer is the output unit.
Layer = dict[str, np.ndarray]


@dataclass(frozen=True)
class Schedule:
    """How to train: passes over the rows, rows in a mini-batch, the most steps in a pass, and Adam's settings."""

    passes: int = 2
    batch_rows: int = 32
    most_steps: int = 200
    learning_rate: float = 0.001
    momentum: float = 0.9
    scaling: float = 0.999
    dropout: float = 0.3
    seed: int = 42


def initial_layers(inputs: int, share: float, hidden: Sequence[int] = HIDDEN, seed: int = 42) -> list[Layer]:
    """Random hidden weights, and an output that starts at ``share``, the rate of positive labels."""
    rng = np.random.default_rng(seed)
    layers, before = [], inputs
    for n, units in enumerate(hidden):
        layer = {"weight": rng.normal(0, math.sqrt(2 / max(before, 1)), (units, before)), "bias": np.zeros(units), "slope": np.zeros(units)}
        if n:
            layer |= {"scale": np.ones(units), "shift": np.zeros(units), "mean": np.zeros(units), "variance": np.ones(units)}
        layers.append(layer)
        before = units
    return [*layers, {"weight": np.zeros((1, before)), "bias": np.array([math.log(share / (1 - share))])}]


def derivatives(layers: list[Layer], x: np.ndarray, y: np.ndarray, masks: Sequence[np.ndarray]) -> tuple[float, list[Layer], list[Layer]]:
    """Summed log loss of one mini-batch, its derivatives, and the mean and variance of each normalised layer.

    ``masks`` are the factors of the hidden outputs: 0 where a unit drops out.
    """
    h, passed, moments = x, [], []
    for layer, mask in zip(layers[:-1], masks, strict=True):
        z = h @ layer["weight"].T + layer["bias"]
        out, unit, root = np.where(z > 0, z, layer["slope"] * z), None, None
        if "scale" in layer:
            moments.append({"mean": out.mean(axis=0), "variance": out.var(axis=0)})
            root = np.sqrt(moments[-1]["variance"] + EPSILON)
            unit = (out - moments[-1]["mean"]) / root
            out = layer["scale"] * unit + layer["shift"]
        else:
            moments.append({})
        passed.append((layer, mask, h, z, unit, root))
        h = out * mask
    logit = (h @ layers[-1]["weight"].T + layers[-1]["bias"])[:, 0]
    loss = float((np.logaddexp(0, logit) - y * logit).sum())

    slope = (0.5 + 0.5 * np.tanh(logit / 2) - y)[:, None]
    found = [{"weight": slope.T @ h, "bias": slope.sum(axis=0)}]
    slope = slope @ layers[-1]["weight"]
    for layer, mask, below, z, unit, root in reversed(passed):
        slope, own = slope * mask, {}
        if unit is not None:
            own = {"scale": (slope * unit).sum(axis=0), "shift": slope.sum(axis=0)}
            slope = slope * layer["scale"]
            slope = (slope - slope.mean(axis=0) - unit * (slope * unit).mean(axis=0)) / root
        own["slope"] = (slope * np.minimum(z, 0)).sum(axis=0)
        slope = np.where(z > 0, slope, slope * layer["slope"])
        found.append(own | {"weight": slope.T @ below, "bias": slope.sum(axis=0)})
        slope = slope @ layer["weight"]
    return loss, found[::-1], moments


def _flat(layers: list[Layer], names: Sequence[str]) -> np.ndarray:
    return np.concatenate([layer[name].ravel() for layer in layers for name in names if name in layer] or [np.zeros(0)])


def _shaped(flat: np.ndarray, layers: list[Layer], names: Sequence[str]) -> list[Layer]:
    """The layers with the named parameters taken from one array, in the order of ``_flat``."""
    at, result = 0, []
    for layer in layers:
        new = dict(layer)
        for name in names:
            if name in layer:
                new[name] = flat[at : at + layer[name].size].reshape(layer[name].shape)
                at += layer[name].size
        result.append(new)
    return result


def _step(rows: DataFrame, layers: list[Layer], how: Schedule, number: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, summed derivatives, and the running averages after this step's mini-batches."""
    shared = rows.sparkSession.sparkContext.broadcast(layers)

    def add_up(batches):
        net, count, seen = shared.value, 0, 0
        rng = np.random.default_rng([how.seed, number, TaskContext.get().partitionId()])
        total, average = np.zeros(_flat(net, TRAINED).size), np.zeros(_flat(net, AVERAGED).size)
        for batch in batches:
            if not batch.num_rows:
                continue
            y = batch.column(0).to_numpy(zero_copy_only=False)
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
            for own in np.array_split(rng.permutation(len(y)), max(1, round(len(y) / how.batch_rows))):
                masks = [(rng.random((len(own), layer["bias"].size)) >= how.dropout) / (1 - how.dropout) for layer in net[:-1]]
                _, slopes, moments = derivatives(net, x[own], y[own], masks)
                total += _flat(slopes, TRAINED)
                average = MEMORY * average + (1 - MEMORY) * _flat(moments, AVERAGED)
                seen += 1
            count += len(y)
        if count:
            yield pa.record_batch([pa.array([v]) for v in (count, seen, total.tobytes(), average.tobytes())], ["rows", "seen", "total", "average"])

    sums = rows.mapInArrow(add_up, "rows long, seen long, total binary, average binary").collect()
    shared.destroy()
    total, average = np.zeros(_flat(layers, TRAINED).size), _flat(layers, AVERAGED)
    for row in sums:
        total += np.frombuffer(row["total"])
        average = MEMORY ** row["seen"] * average + np.frombuffer(row["average"])
    return sum(row["rows"] for row in sums), total, average


@dataclass
class DenseNetwork:
    """A trained network with the preparation of its inputs."""

    preparation: Preparation
    layers: list[Layer]

    def weights(self) -> DenseNetWeights:
        """The form that ``dense_net_score`` takes."""
        *hidden, out = self.layers
        return DenseNetWeights(
            [(layer["weight"], layer["bias"]) for layer in hidden], [layer["slope"] for layer in hidden],
            [tuple(layer[k] for k in ("scale", "shift", "mean", "variance")) if "scale" in layer else None for layer in hidden],
            out["weight"][0], float(out["bias"][0]), EPSILON)

    def numbers(self, spark: SparkSession) -> DataFrame:
        """One row per fitted number: layer and unit from 1, input from 1 for weights and 0 for all else."""
        parts = []
        for n, layer in enumerate(self.layers, 1):
            for name in (*TRAINED, *AVERAGED):
                if name in layer:
                    values = layer[name].reshape(len(layer["bias"]), -1)
                    unit, source = np.indices(values.shape, np.int32)
                    parts.append(pa.table({
                        "layer": pa.array(np.full(values.size, n, np.int32)), "parameter": pa.array([name] * values.size, pa.string()),
                        "unit": unit.ravel() + np.int32(1), "input": source.ravel() + np.int32(name == "weight"), "value": values.ravel()}))
        return spark.createDataFrame(pa.concat_tables(parts), NUMBERS)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write weights and preparation under one folder, replacing an earlier network there."""
        self.numbers(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "numbers"))
        write_json(spark, self.preparation.to_json(), os.path.join(path, "preparation"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DenseNetwork:
        """Read a saved network."""
        rows = spark.read.parquet(os.path.join(path, "numbers")).toPandas().sort_values(["layer", "unit", "input"])
        layers: list[Layer] = [{} for _ in range(rows["layer"].max())]
        for (layer, name), own in rows.groupby(["layer", "parameter"]):
            values = own["value"].to_numpy()
            layers[layer - 1][name] = values.reshape(own["unit"].max(), -1) if name == "weight" else values
        for layer in layers:
            layer.setdefault("weight", np.zeros((len(layer["bias"]), 0)))
        return cls(Preparation.from_json(read_json(spark, os.path.join(path, "preparation"))), layers)


def fit(train: DataFrame, validation: DataFrame, preparation: Preparation, key: str, label: str, features: str,
        how: Schedule = Schedule(), hidden: Sequence[int] = HIDDEN) -> tuple[DenseNetwork, list[dict]]:
    """Train on rows with an ``array<double>`` of prepared features; returns the network and both log losses per pass.

    Without rows to train on, the network stays as it was drawn.  Log losses are null where there are no rows.
    """
    spark = train.sparkSession
    count, positive = train.agg(F.count(label), F.sum(label)).first()
    share = ((positive or 0) + 0.5) / (count + 1)
    layers = initial_layers(len(preparation.columns), share, hidden, how.seed)
    steps = min(how.most_steps, math.ceil(count / how.batch_rows))
    path = fresh_path(spark, "network_rows")
    if steps:
        files = math.ceil(count / steps / FILE_ROWS)
        dealt = train.select(F.col(label).cast("double").alias("label"), F.col(features).alias("features"),
                             F.pmod(F.xxhash64(key, F.lit(how.seed)), F.lit(steps)).alias("step"), F.pmod(F.hash(key), F.lit(files)).alias("file"))
        dealt.repartition("step", "file").drop("file").write.partitionBy("step").parquet(path)
        filled = sorted(r["step"] for r in spark.read.parquet(path).select("step").distinct().collect())

    position = _flat(layers, TRAINED)
    speed, size = np.zeros_like(position), np.zeros_like(position)
    done, report = 0, []
    for number in range(1, how.passes + 1):
        for step in np.random.default_rng([how.seed, number]).permutation(filled if steps else []):
            rows = spark.read.schema("label double, features array<double>").parquet(os.path.join(path, f"step={step}")).coalesce(TASKS)
            seen, total, average = _step(rows, layers, how, done)
            done += 1
            slope = total / seen
            speed = how.momentum * speed + (1 - how.momentum) * slope
            size = how.scaling * size + (1 - how.scaling) * slope**2
            pace = how.learning_rate * math.sqrt(1 - how.scaling**done) / (1 - how.momentum**done)
            position = position - pace * speed / (np.sqrt(size) + 1e-7)
            layers = _shaped(average, _shaped(position, layers, TRAINED), AVERAGED)
        network = DenseNetwork(preparation, layers)
        losses = [log_loss(dense_net_score(rows.withColumn("__y", F.col(label).cast("int")), network.weights(), "__y", features, "__p"), "__p", "__y").first()["log_loss"]
                  for rows in (train, validation)]
        report.append({"pass": number, "train_log_loss": losses[0], "validation_log_loss": losses[1]})
    return DenseNetwork(preparation, layers), report
