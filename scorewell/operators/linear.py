"""Least squares and ridge regression from grouped Gram matrices.

The data pass computes the moment sums per group (``n``, ``sum x``,
``sum y``, ``sum x x'``, ``sum x y``): every Arrow batch contributes one
matrix product per group and Spark adds the partial sums by position, so
no group is gathered in one task. Each group's d x d system is then solved
on its single row of sums, so the solve never sees data rows.
Centring happens on the sums: the intercept is free and unpenalised, and
the minimum-norm solution is taken when the system is singular.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gram_per_group(rows: DataFrame, key: str, features: str, target: str, width: int) -> DataFrame:
    """One row per ``key`` with the raw moment sums of ``features`` and ``target``.

    Each Arrow batch computes its partial moments with one matrix product
    per group; Spark then sums the partial arrays position by position per
    group, so a group of any size is spread over every task that holds it.
    """
    moments = T.StructType([
        T.StructField("key", rows.schema[key].dataType),
        T.StructField("m", T.ArrayType(T.DoubleType())),
    ])
    k = key

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for value, grp in pdf.groupby(k, sort=False, dropna=False):
                X = np.array(grp[features].tolist(), dtype=float).reshape(len(grp), width)
                y = grp[target].to_numpy(dtype=float)
                m = np.concatenate([[len(y), y.sum(), y @ y], X.sum(axis=0), X.T @ y, (X.T @ X).ravel()])
                yield pd.DataFrame({"key": [value], "m": [m.tolist()]})

    parts = rows.select(F.col(key), features, target).mapInPandas(partial, moments)
    summed = (parts.select(F.col("key"), F.posexplode("m").alias("pos", "v"))
              .groupBy("key", "pos").agg(F.sum("v").alias("v"))
              .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("m")))
    m = F.transform(F.col("m"), lambda e: e["v"])
    d = width
    return summed.select(
        F.col("key").alias(key), m[0].cast("long").alias("n"), m[1].alias("sy"), m[2].alias("syy"),
        F.slice(m, 4, d).alias("sx"), F.slice(m, 4 + d, d).alias("sxy"),
        F.slice(m, 4 + 2 * d, d * d).alias("sxx"))


def solve_moments(n: float, sx, sy: float, sxx, sxy, width: int, alpha: float = 0.0,
                  standardise: bool = False) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from moment sums (minimum norm when singular).

    With ``standardise`` each feature is first divided by its population
    deviation (a constant feature by 1) and the coefficients are returned
    on that scale.
    """
    sx = np.asarray(sx, dtype=float)
    sxy = np.asarray(sxy, dtype=float)
    sxx = np.asarray(sxx, dtype=float).reshape(width, width)
    mx, my = sx / n, sy / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    scale = np.ones(width)
    if standardise:
        var = np.clip(np.diag(cxx) / n, 0.0, None)
        sd = np.sqrt(var)
        scale = np.where(sd > 0, sd, 1.0)
        cxx = cxx / np.outer(scale, scale)
        cxy = cxy / scale
        # A constant column has zero centred moments; make that exact.
        flat = sd == 0
        cxx[flat, :] = 0.0
        cxx[:, flat] = 0.0
        cxy[flat] = 0.0
    if alpha > 0:
        coef = np.linalg.solve(cxx + alpha * np.eye(width), cxy)
    else:
        coef = np.linalg.pinv(cxx, rcond=1e-12, hermitian=True) @ cxy
    coef = np.where(np.diag(cxx) == 0, 0.0, coef)  # rounding leaves traces on constant features
    intercept = my - float((mx / scale) @ coef)
    return float(intercept), coef


_FIT_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
])


def fit_per_group(rows: DataFrame, key: str, features: str, target: str, width: int,
                  alpha: float = 0.0, standardise: bool = False) -> DataFrame:
    """``key, n, intercept, coef`` for every group with at least one row."""
    gram = gram_per_group(rows, key, features, target, width)

    def solve(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                b0, coef = solve_moments(r.n, r.sx, r.sy, r.sxx, r.sxy, width, alpha, standardise)
                out.append((int(getattr(r, key)), int(r.n), b0, coef.tolist()))
            yield pd.DataFrame(out, columns=["key", "n", "intercept", "coef"])

    return gram.mapInPandas(solve, _FIT_SCHEMA).withColumnRenamed("key", key)


def regression_rows(points: DataFrame, kind: str = "network5", width: int = 5) -> DataFrame:
    """Usable regression training rows: target present, ``width`` non-null features."""
    f = F.col("features")
    return points.where((F.col("kind") == kind) & (F.col("split") == "train")
                        & F.col("target").isNotNull() & f.isNotNull() & (F.size(f) == width)
                        & ~F.exists(f, lambda v: v.isNull()))


def fit_from_lowest(rows: DataFrame, width: int, alpha: float = 0.0, standardise: bool = False) -> DataFrame:
    """Fits per ``dataset_id`` with every feature measured from its lowest value.

    Sums of squares lose digits where values lie far from zero, and a constant
    feature would get a coefficient from what is left. Measured from its lowest
    value it is exactly zero. ``intercept`` is that of the features as given
    (of the shifted ones with ``standardise``).
    """
    low = rows.groupBy("dataset_id").agg(F.array(*(F.min(F.get("features", F.lit(i))) for i in range(width))).alias("low"))
    shifted = rows.join(low, "dataset_id").select(
        "dataset_id", F.zip_with("features", "low", lambda x, least: x - least).alias("features"), "target")
    fits = fit_per_group(shifted, "dataset_id", "features", "target", width, alpha, standardise)
    if standardise:
        return fits
    moved = F.aggregate(F.zip_with("coef", "low", lambda c, least: c * least), F.lit(0.0), lambda total, x: total + x)
    return fits.join(low, "dataset_id").select("dataset_id", "n", (F.col("intercept") - moved).alias("intercept"), "coef")


def linear_fit(points: DataFrame) -> DataFrame:
    return fit_from_lowest(regression_rows(points), 5)


def ridge_fit(points: DataFrame, alpha: float = 1.0) -> DataFrame:
    return fit_from_lowest(regression_rows(points), 5, alpha)


def coefficient_importance(points: DataFrame) -> DataFrame:
    """Standardised least-squares coefficients ranked by absolute size."""
    fits = fit_from_lowest(regression_rows(points), 5, standardise=True)
    long = fits.select("dataset_id", F.posexplode("coef").alias("pos", "coef"))
    ranked = long.select(
        "dataset_id", (F.col("pos") + 1).cast("int").alias("feature"), "coef",
        F.abs("coef").alias("abs_coef"))
    from pyspark.sql import Window
    w = Window.partitionBy("dataset_id").orderBy(F.col("abs_coef").desc(), F.col("feature"))
    return ranked.withColumn("importance_rank", F.row_number().over(w).cast("int"))
