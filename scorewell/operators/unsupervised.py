"""Principal components and k-means clusters of the cost table.

The covariance comes from one distributed pass of per-batch cross
products (the same Gram pass as the linear models); only the d x d matrix
(d is the number of price columns) reaches the driver for the eigen
decomposition. k-means uses ``pyspark.ml``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell.operators.linear import gram_per_group


@dataclass
class CentredPCA:
    """Centre without scaling and project on the top-k covariance eigenvectors.

    Each component is signed so that its largest-magnitude entry is
    positive. Fit on training rows; ``project`` applies the same axes to any
    rows. Exact parity with other eigen solvers holds up to that sign rule.
    """
    columns: list[str]
    k: int = 5
    means: np.ndarray | None = None
    components: np.ndarray | None = None     # k x d
    eigenvalues: np.ndarray | None = None

    def fit(self, df: DataFrame) -> CentredPCA:
        cols = self.columns
        d = len(cols)
        rows = df.select(F.lit(0).cast("long").alias("part"), F.array(*cols).alias("x"),
                         F.lit(0.0).alias("y"))
        g = gram_per_group(rows, "part", "x", "y", d).collect()[0]
        n = float(g.n)
        self.means = np.array(g.sx, dtype=float) / n
        cov = np.array(g.sxx, dtype=float).reshape(d, d) / n - np.outer(self.means, self.means)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1][:min(self.k, d)]
        comps = vecs[:, order].T
        for r in range(comps.shape[0]):
            if comps[r, np.argmax(np.abs(comps[r]))] < 0:
                comps[r] = -comps[r]
        self.components = comps
        self.eigenvalues = vals[order]
        return self

    def project(self, prefix: str = "pca_") -> list[Column]:
        out = []
        for r, comp in enumerate(self.components, start=1):
            expr = F.lit(0.0)
            for c, m, w in zip(self.columns, self.means, comp):
                expr = expr + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
            out.append(expr.alias(f"{prefix}{r}"))
        return out


def best_kmeans(df: DataFrame, columns: list[str], k: int = 8, starts: int = 10,
                seed: int = 42, max_iter: int = 50) -> tuple[object, float]:
    """Best of ``starts`` k-means runs (lowest within-cluster cost).

    Seeds differ per start; results are not bit-identical to other k-means
    implementations, only the objective is comparable.
    """
    assembled = VectorAssembler(inputCols=columns, outputCol="_x").transform(df).select("_x")
    assembled = assembled.persist()
    best, best_cost = None, float("inf")
    for s in range(starts):
        model = KMeans(k=k, seed=seed + s, maxIter=max_iter, featuresCol="_x",
                       initMode="k-means||").fit(assembled)
        cost = model.summary.trainingCost
        if cost < best_cost:
            best, best_cost = model, cost
    assembled.unpersist()
    return best, best_cost


def assign_clusters(df: DataFrame, model, columns: list[str], output: str = "cluster") -> DataFrame:
    assembled = VectorAssembler(inputCols=columns, outputCol="_x").transform(df)
    return model.setFeaturesCol("_x").setPredictionCol(output).transform(assembled).drop("_x")
