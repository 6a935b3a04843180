"""Cross-validation from sums: rows are read once, however many folds and models there are.

Rows with equal inputs get equal predictions, so a cell of such rows needs only
its count, means and variances, per fold. What a model is fitted on for one fold
is the total less that fold, and its errors follow from the cells of the fold.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell.operators.linear import solve_moments
from scorewell.operators.quantiles import exact_group_median
from scorewell.session import run_folder
from scorewell.sources.sinks import write_table

_RANGES = 4096


def order_statistics(rows: DataFrame, column: str, places: list[int]) -> list[int]:
    """The values of a whole-number column at the given places (from 0) of its order.

    Each pass counts rows in ranges and looks on in the one that holds the
    place, so the driver sees counts of ranges and no task sorts the column.
    """
    ends = rows.agg(F.min(column).alias("low"), F.max(column).alias("high")).first()
    open_ = {i: (ends["low"], ends["high"], place) for i, place in enumerate(places)}
    while any(low < high for low, high, _ in open_.values()):
        counts = []
        for low, high in {(low, high) for low, high, _ in open_.values() if low < high}:
            width = (high - low) // _RANGES + 1
            inside = rows.where(F.col(column).between(low, high))
            counts.append(inside.groupBy(F.expr(f"(`{column}` - {low}L) DIV {width}L").alias("range")).count()
                          .select(F.lit(low).alias("low"), F.lit(high).alias("high"), "range", "count"))
        found: dict[tuple[int, int], list] = {}
        for r in reduce(DataFrame.unionAll, counts).orderBy("low", "high", "range").collect():
            found.setdefault((r["low"], r["high"]), []).append((r["range"], r["count"]))
        for i, (low, high, place) in open_.items():
            width = (high - low) // _RANGES + 1
            for range_, n in found.get((low, high), []):
                if place < n:
                    start = low + range_ * width
                    open_[i] = start, min(high, start + width - 1), place
                    break
                place -= n
    return [open_[i][0] for i in range(len(places))]


def ordered_folds(rows: DataFrame, column: str, folds: int) -> DataFrame:
    """``rows`` with ``fold``: runs in the order of a unique column, the first ones a row longer if they can't be equal."""
    n = rows.count()
    starts = [k * (n // folds) + min(k, n % folds) for k in range(1, folds)]
    firsts = order_statistics(rows, column, [s for s in starts if s < n]) if n else []
    return rows.withColumn("fold", sum((F.when(F.col(column) >= first, 1).otherwise(0) for first in firsts), F.lit(0)))


def compare_salary_models(rows: DataFrame, folds: int = 5, label: str = "salary_average") -> DataFrame:
    """``model, mean_rmse, std_rmse, mean_rmspe, std_rmspe, best`` of a median, a linear and a ridge model.

    ``rows`` has ``fold``, ``role``, ``col_index`` and the label, never null there.
    Inputs are the cost index, the share of the role among the rows fitted on
    (for unseen and null roles the median share), and their product.
    """
    spark = rows.sparkSession
    y = F.col(label)
    inverse = F.when(y != 0, 1 / y)
    cells = write_table(rows.groupBy("fold", "role", "col_index").agg(
        F.count("*").alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("variance"), F.count(inverse).alias("n_inverse"),
        F.avg(inverse).alias("inverse"), F.var_pop(inverse).alias("inverse_variance")), run_folder(spark, "fold_cells"))
    # From here on one row per cell and fold left out.
    left_out = cells.withColumn("without", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    fitted_on = left_out.where("fold <> without")
    totals = fitted_on.groupBy("without").agg(F.sum("n").alias("total"))
    shares = (fitted_on.where("role IS NOT NULL").groupBy("without", "role").agg(F.sum("n").alias("n")).join(totals, "without")
              .select("without", "role", (F.col("n") / F.col("total")).alias("share")))
    unseen = shares.groupBy("without").agg(F.median("share").alias("unseen"))
    share = F.coalesce("share", "unseen", F.lit(0.0))
    inputs = write_table(left_out.join(shares, ["without", "role"], "left").join(unseen, "without", "left").select(
        *left_out.columns, F.array("col_index", share, F.col("col_index") * share).alias("x")), run_folder(spark, "fold_inputs"))

    n, x = F.col("n"), lambda i: F.get("x", F.lit(i))
    sums = {"n": F.sum("n"), "y": F.sum(n * F.col("mean"))}
    sums |= {f"x{i}": F.sum(n * x(i)) for i in range(3)} | {f"xy{i}": F.sum(n * x(i) * F.col("mean")) for i in range(3)}
    sums |= {f"xx{i}{j}": F.sum(n * x(i) * x(j)) for i in range(3) for j in range(3)}
    medians = exact_group_median(rows.withColumn("without", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))).where("fold <> without"),
                                 ["without"], label, few_groups=True)
    models = [("median", r["without"], float(r["median"]), [0.0] * 3) for r in medians.collect()]
    for r in inputs.where("fold <> without").groupBy("without").agg(*(s.alias(k) for k, s in sums.items())).collect():
        sx, sxy = [r[f"x{i}"] for i in range(3)], [r[f"xy{i}"] for i in range(3)]
        sxx = np.array([[r[f"xx{i}{j}"] for j in range(3)] for i in range(3)])
        deviation = np.sqrt(np.clip(np.diag(sxx) / r["n"] - np.square(np.array(sx) / r["n"]), 0, None))
        for name, alpha in (("linear", 0.0), ("ridge", 1.0)):
            intercept, coef = solve_moments(r["n"], sx, r["y"], sxx, sxy, 3, alpha, standardise=True)
            models.append((name, r["without"], intercept, (coef / np.where(deviation > 0, deviation, 1)).tolist()))
    models = spark.createDataFrame(models, "model string, without int, intercept double, coef array<double>")

    guess = F.aggregate(F.zip_with("coef", "x", lambda c, v: c * v), F.col("intercept"), lambda a, v: a + v)
    tested = inputs.where("fold = without").join(F.broadcast(models), "without").withColumn("guess", guess)  # three models a fold
    squared = n * (F.col("variance") + F.pow(F.col("mean") - F.col("guess"), 2))
    relative = F.col("n_inverse") * (F.pow("guess", F.lit(2)) * F.col("inverse_variance") + F.pow(1 - F.col("guess") * F.col("inverse"), 2))
    scores = tested.groupBy("model", "without").agg(
        F.sqrt(F.sum(squared) / F.sum("n")).alias("rmse"),
        F.coalesce(100 * F.sqrt(F.sum(relative) / F.sum("n_inverse")), F.lit(0.0)).alias("rmspe"))
    compared = scores.groupBy("model").agg(F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("std_rmse"),
                                           F.avg("rmspe").alias("mean_rmspe"), F.stddev_pop("rmspe").alias("std_rmspe"))
    # Three rows; on a tie the first as listed here.
    order = F.array_position(F.array(*map(F.lit, ("median", "linear", "ridge"))), F.col("model"))
    return compared.withColumn("best", F.row_number().over(Window.orderBy("mean_rmspe", order)) == 1)
