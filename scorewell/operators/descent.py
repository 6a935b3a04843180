"""Fixed-step, full-batch gradient descent per dataset.

Two models: logistic regression without intercept, and the 5-2-3-1 sigmoid
network trained on the summed squared error. Gradients add across rows, so
the same steps run two ways with identical results:

* datasets up to ``local_limit`` training rows train inside one grouped
  pandas task each (all steps on a few kilobytes of NumPy arrays);
* larger datasets train with one distributed pass per step: every task
  computes partial gradients for its rows, Spark sums them per dataset,
  and the driver applies the step to the small parameter vectors.

No dataset, however large, is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.functions.vectors import sigmoid
from scorewell.operators import neural
from scorewell.operators.learners import fixed_network_weights

LOCAL_LIMIT = 200_000


def _sig(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


@dataclass(frozen=True)
class DescentModel:
    """A model trained by plain gradient steps on flat parameter vectors."""

    init: Callable[[], np.ndarray]
    grad: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]   # summed over rows
    step: Callable[[np.ndarray, np.ndarray, int], np.ndarray]           # (params, grad, n)
    loss: Callable[[np.ndarray, np.ndarray, np.ndarray], float]
    steps: int


# --------------------------------------------------------------------------
# Logistic regression: w -= lr * X'(s(Xw) - y) / n, zero start, no intercept
# --------------------------------------------------------------------------

def logistic_model(width: int = 2, lr: float = 0.1, steps: int = 1000) -> DescentModel:
    def grad(w, X, y):
        return X.T @ (_sig(X @ w) - y)

    def step(w, g, n):
        return w - lr * g / n if n > 0 else w

    def loss(w, X, y):
        p = np.clip(_sig(X @ w), 1e-12, 1 - 1e-12)
        return float(-np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))

    return DescentModel(lambda: np.zeros(width), grad, step, loss, steps)


# --------------------------------------------------------------------------
# 5-2-3-1 sigmoid network on the summed squared error
# --------------------------------------------------------------------------

NETWORK_SIZES = [5, 2, 3, 1]


def network_start() -> np.ndarray:
    """The fixed starting weights, each layer's followed by its zero biases."""
    layers = [np.array(w, dtype=float).reshape(shape)
              for w, shape in zip(fixed_network_weights(), zip(NETWORK_SIZES, NETWORK_SIZES[1:]))]
    return np.concatenate([part for w in layers for part in (w.ravel(), np.zeros(w.shape[1]))])


def network_predict(theta: np.ndarray, X: np.ndarray) -> np.ndarray:
    return neural.predict(theta, NETWORK_SIZES, X, neural.SIGMOID)


def network_model(lr: float = 0.001, steps: int = 200) -> DescentModel:
    def grad(theta, X, y):
        # The shared gradient is that of half the mean squared error.
        return 2.0 * len(y) * neural.loss_grad(theta, NETWORK_SIZES, X, y, 0.0, neural.SIGMOID)

    return DescentModel(
        init=network_start, grad=grad, step=lambda theta, g, n: theta - lr * g,
        loss=lambda theta, X, y: float(np.sum((y - network_predict(theta, X)) ** 2)), steps=steps)


# --------------------------------------------------------------------------
# Drivers of the two paths
# --------------------------------------------------------------------------

def fit_local(model: DescentModel, X: np.ndarray, y: np.ndarray) -> np.ndarray:
    theta = model.init()
    for _ in range(model.steps):
        theta = model.step(theta, model.grad(theta, X, y), len(y))
    return theta


_FIT_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("params", T.ArrayType(T.DoubleType())),
    T.StructField("train_loss", T.DoubleType()),
])


def _arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    X = np.array(pdf["features"].tolist(), dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    return X, y


def fit_per_dataset(train: DataFrame, model: DescentModel,
                    local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Fit ``model`` per ``dataset_id`` on rows ``(dataset_id, features, y)``.

    Returns ``dataset_id, params, train_loss``. Dataset sizes are counted
    with one grouped aggregate; the size decides the path.
    """
    sizes = train.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = train.join(sizes, "dataset_id")
    small = sized.where(F.col("_n") <= local_limit).drop("_n")

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        X, y = _arrays(pdf)
        theta = fit_local(model, X, y)
        return pd.DataFrame({"dataset_id": [int(pdf["dataset_id"].iloc[0])],
                             "params": [theta.tolist()],
                             "train_loss": [model.loss(theta, X, y)]})

    local = small.groupBy("dataset_id").applyInPandas(fit_group, _FIT_SCHEMA)
    big_ids = [r.dataset_id for r in sizes.where(F.col("_n") > local_limit).collect()]
    if not big_ids:
        return local
    big = sized.where(F.col("dataset_id").isin(big_ids)).drop("_n").persist()
    fitted = _fit_distributed(big, model, big_ids)
    big.unpersist()
    return local.unionByName(fitted)


def _fit_distributed(rows: DataFrame, model: DescentModel, ids: list[int]) -> DataFrame:
    spark = rows.sparkSession
    thetas = {i: model.init() for i in ids}
    counts = {r.dataset_id: r.n for r in rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    part_schema = "dataset_id long, g array<double>"

    def partial_sums(current: dict[int, np.ndarray], fn) -> dict[int, np.ndarray]:
        shared = spark.sparkContext.broadcast({k: v.tolist() for k, v in current.items()})

        def per_batch(batches):
            for pdf in batches:
                for ds, grp in pdf.groupby("dataset_id"):
                    X, y = _arrays(grp)
                    g = fn(np.array(shared.value[int(ds)]), X, y)
                    yield pd.DataFrame({"dataset_id": [int(ds)], "g": [np.atleast_1d(g).tolist()]})

        parts = rows.select("dataset_id", "features", "y").mapInPandas(per_batch, part_schema)
        summed = (parts.select("dataset_id", F.posexplode("g").alias("pos", "v"))
                  .groupBy("dataset_id", "pos").agg(F.sum("v").alias("v"))
                  .groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct("pos", "v")))
                                             .alias("g")))
        out = {r.dataset_id: np.array([e.v for e in r.g]) for r in summed.collect()}
        shared.unpersist()
        return out

    for _ in range(model.steps):
        grads = partial_sums(thetas, model.grad)
        thetas = {i: model.step(thetas[i], grads.get(i, np.zeros_like(thetas[i])), counts.get(i, 0))
                  for i in ids}
    losses = partial_sums(thetas, lambda th, X, y: np.array([model.loss(th, X, y)]))
    data = [(int(i), thetas[i].tolist(), float(losses.get(i, np.zeros(1))[0])) for i in ids]
    return spark.createDataFrame(data, _FIT_SCHEMA)


# --------------------------------------------------------------------------
# Jobs over the labelled point table
# --------------------------------------------------------------------------

def _usable(points: DataFrame, width: int) -> F.Column:
    f = F.col("features")
    return f.isNotNull() & (F.size(f) == width) & ~F.exists(f, lambda x: x.isNull())


def logistic_train(points: DataFrame, kind: str = "logistic2", lr: float = 0.1,
                   steps: int = 1000, local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Probabilities and classes for query points after fixed-step descent.

    Training rows carry label '1' or '0'; a dataset without usable rows
    keeps w = 0 (probability 0.5, class 1).
    """
    base = points.where(F.col("kind") == kind)
    train = base.where((F.col("split") == "train") & F.col("label").isin("0", "1")
                       & _usable(base, 2)).select(
        "dataset_id", "features", F.col("label").cast("double").alias("y"))
    fitted = fit_per_dataset(train, logistic_model(2, lr, steps), local_limit)
    query = base.where((F.col("split") == "query") & _usable(base, 2)).select(
        "point_id", "dataset_id", "features")
    joined = query.join(fitted.select("dataset_id", "params"), "dataset_id", "left")
    w = F.coalesce(F.col("params"), F.array(F.lit(0.0), F.lit(0.0)))
    z = F.get(F.col("features"), 0) * F.get(w, 0) + F.get(F.col("features"), 1) * F.get(w, 1)
    prob = sigmoid(z)
    return joined.select("point_id", "dataset_id", prob.alias("prob"),
                         F.when(prob >= 0.5, 1).otherwise(0).cast("int").alias("class"))


def network_train(points: DataFrame, kind: str = "network5", lr: float = 0.001,
                  steps: int = 200, local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Train the 5-2-3-1 network per dataset and predict its query points."""
    base = points.where(F.col("kind") == kind)
    train = base.where((F.col("split") == "train") & F.col("target").isNotNull()
                       & _usable(base, 5)).select("dataset_id", "features",
                                                  F.col("target").alias("y"))
    fitted = fit_per_dataset(train, network_model(lr, steps), local_limit)
    query = base.where((F.col("split") == "query") & _usable(base, 5)).select(
        "point_id", "dataset_id", "features")
    joined = query.join(fitted, "dataset_id", "left").select(
        "point_id", "dataset_id", "features",
        F.coalesce("params", F.array(*[F.lit(float(v)) for v in network_start()])).alias("params"),
        F.coalesce("train_loss", F.lit(0.0)).alias("train_loss"))
    th = F.col("params")
    x = [F.get(F.col("features"), i) for i in range(5)]
    # Flat layout: W1 (5x2) at 0, b1 at 10, W2 (2x3) at 12, b2 at 18, W3 at 21, b3 at 24.
    h1 = [sigmoid(sum((x[i] * F.get(th, i * 2 + j) for i in range(5)), F.lit(0.0))
                  + F.get(th, 10 + j)) for j in range(2)]
    staged = joined.select("point_id", "dataset_id", "train_loss", "params",
                           *[h.alias(f"a1_{j}") for j, h in enumerate(h1)])
    h2 = [sigmoid(sum((F.col(f"a1_{i}") * F.get(th, 12 + i * 3 + j) for i in range(2)),
                      F.lit(0.0)) + F.get(th, 18 + j)) for j in range(3)]
    staged = staged.select("point_id", "dataset_id", "train_loss", "params",
                           *[h.alias(f"a2_{j}") for j, h in enumerate(h2)])
    y = sum((F.col(f"a2_{i}") * F.get(th, 21 + i) for i in range(3)), F.lit(0.0)) + F.get(th, 24)
    return staged.select("point_id", "dataset_id", y.alias("y_hat"),
                         F.col("train_loss").alias("train_sse"))
