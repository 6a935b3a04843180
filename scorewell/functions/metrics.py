"""Error metrics as aggregate Column expressions.

Each works globally (``df.agg``) or per group (``df.groupBy(...).agg``) and
is built from Spark's own partial aggregates, so a group's rows are never
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rmspe(truth: Column | str, pred: Column | str, scale: float = 100.0) -> Column:
    """Root mean squared percentage error over rows with non-zero truth.

    ``scale * sqrt(mean(((truth - pred) / truth)^2))`` over rows whose truth
    is not 0. All-zero truth gives 0.0; any null prediction among the rows
    gives null (an unusable upload is never silently scored on a subset).
    """
    t, p = _c(truth), _c(pred)
    nonzero = t != 0
    n = F.count_if(nonzero)
    sq = F.sum(F.when(nonzero, F.pow((t - p) / t, 2)))
    return (F.when(F.bool_or(p.isNull()), F.lit(None).cast("double"))
            .when(n == 0, F.lit(0.0))
            .otherwise(F.lit(scale) * F.sqrt(sq / n)))


def sse(truth: Column | str, pred: Column | str) -> Column:
    """Sum of squared errors."""
    return F.sum(F.pow(_c(truth) - _c(pred), 2))


def mae(truth: Column | str, pred: Column | str) -> Column:
    return F.avg(F.abs(_c(truth) - _c(pred)))


def r_squared(truth: Column | str, pred: Column | str) -> Column:
    """``1 - MSE / var_pop(truth)``; null when the truth is constant."""
    t, p = _c(truth), _c(pred)
    var = F.var_pop(t)
    return F.when(var != 0, F.lit(1.0) - F.avg(F.pow(t - p, 2)) / var)


def regression_metrics(truth: Column | str, pred: Column | str) -> list[Column]:
    """n, sse, mse, rmse, mae and r2 in one aggregate list."""
    t, p = _c(truth), _c(pred)
    return [
        F.count(F.lit(1)).alias("n"),
        sse(t, p).alias("sse"),
        F.avg(F.pow(t - p, 2)).alias("mse"),
        F.sqrt(F.avg(F.pow(t - p, 2))).alias("rmse"),
        mae(t, p).alias("mae"),
        r_squared(t, p).alias("r2"),
    ]
