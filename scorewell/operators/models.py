"""Salary regressors on top of the fitted features: inputs of trees,
linear and ridge fits from one Gram aggregate, and shared helpers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell.functions.metrics import rmspe
from scorewell.operators import features as FE
from scorewell.operators.linear import fit_per_group
from scorewell.sources.tables import COST_COLUMNS

TREE_FEATURES = COST_COLUMNS + ["role_freq"]


def tree_feature_frames(train: DataFrame, test: DataFrame | None, costs: DataFrame
                        ) -> tuple[DataFrame, DataFrame | None, list[str]]:
    """City prices (gaps filled with training medians) and role share.

    ``train`` must already be the labelled training rows. Both frames keep
    their other columns; the fit sees training rows only, those of a city as one.
    """
    cities = FE.cost_enrich(train.groupBy(*FE.LOCATION).agg(F.count("*").alias("rows")), costs)
    medians = FE.column_medians(cities, COST_COLUMNS, bounded=True, times="rows")
    fallback = {c: (0.0 if v is None else v) for c, v in medians.items()}
    enc = FE.FrequencyEncoder("role").fit(train)

    def apply(rows: DataFrame) -> DataFrame:
        return enc.transform(FE.fill_with(FE.cost_enrich(rows, costs), fallback), "role_freq")

    return apply(train), None if test is None else apply(test), list(TREE_FEATURES)


def per_id(pred: DataFrame, col: str = "prediction", id_col: str = "ID") -> DataFrame:
    """One prediction per ID (rows duplicated by repeated cost keys are averaged)."""
    return pred.groupBy(id_col).agg(F.avg(col).alias(col))


def floored(col: str, floor: float | None) -> Column:
    c = F.col(col)
    return c if floor is None else F.when(c < floor, F.lit(float(floor))).otherwise(c)


# --------------------------------------------------------------------------
# Linear models on feature arrays
# --------------------------------------------------------------------------

def fit_linear(df: DataFrame, features: str, label: str, width: int, alpha: float = 0.0,
               group: str | None = None) -> dict:
    """Least squares (``alpha`` 0, minimum norm) or ridge from one Gram aggregate.

    With ``group`` one model is fitted per group value in the same pass.
    Returns {group value or None: (intercept, coef)}.
    """
    key = group or "all_rows"
    rows = df if group else df.withColumn("all_rows", F.lit(0).cast("long"))
    fits = fit_per_group(rows.where(F.col(label).isNotNull()), key, features, label, width, alpha)
    out = {}
    for r in fits.collect():
        out[None if not group else r[key]] = (r.intercept, np.array(r.coef))
    return out


def linear_prediction(features: str, intercept: float, coef) -> Column:
    expr = F.lit(float(intercept))
    for i, w in enumerate(coef):
        expr = expr + F.get(F.col(features), i) * F.lit(float(w))
    return expr


def holdout_rmspe(df: DataFrame, truth: str, pred: str) -> float | None:
    return df.agg(rmspe(truth, pred).alias("r")).collect()[0]["r"]


def median_salary(train: DataFrame, label: str = "salary_average") -> float:
    """Exact median of the training target, without gathering it in one task."""
    from scorewell.operators.quantiles import exact_group_median
    keyed = train.select(F.lit(0).alias("_all"), label)
    return exact_group_median(keyed, ["_all"], label, few_groups=True).collect()[0]["median"]
