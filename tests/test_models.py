"""Salary models: held-out accuracy laws, output shape and trainer internals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.functions.metrics import rmspe
from scorewell.operators import models as M
from scorewell.plans import salary_models as SM
from scorewell.sources.tables import read_table


@pytest.fixture(scope="module")
def median_rmspe(spark, sf_dir):
    train = read_table(spark, sf_dir, "salary_train").where("salary_average IS NOT NULL")
    med = M.median_salary(train)
    truth = read_table(spark, sf_dir, "salary_truth")
    return truth.agg(rmspe("salary_average", F.lit(med))).collect()[0][0]


def _check_law(spark, sf_dir, df, col, median_rmspe, floor=None):
    pdf = df.toPandas()
    test_ids = {r.ID for r in read_table(spark, sf_dir, "salary_test").select("ID").distinct().collect()}
    assert pdf.ID.is_unique and set(pdf.ID) == test_ids
    assert pdf[col].notna().all()
    if floor is not None:
        assert (pdf[col] >= floor).all()
    truth = read_table(spark, sf_dir, "salary_truth")
    got = spark.createDataFrame(pdf[["ID", col]]).join(
        truth.withColumnRenamed("salary_average", "t"), "ID").agg(rmspe("t", col)).collect()[0][0]
    assert got < median_rmspe
    return pdf


def test_median_salary_is_exact(spark, sf_dir):
    train = read_table(spark, sf_dir, "salary_train").where("salary_average IS NOT NULL")
    ref = float(np.median(train.select("salary_average").toPandas().salary_average))
    assert M.median_salary(train) == ref


def test_random_forest_law(spark, sf_dir, median_rmspe):
    pdf = _check_law(spark, sf_dir, SM.random_forest_fit(spark, sf_dir), "prediction", median_rmspe)
    train = read_table(spark, sf_dir, "salary_train").where("salary_average IS NOT NULL")
    lo, hi = train.agg(F.min("salary_average"), F.max("salary_average")).collect()[0]
    assert pdf.prediction.between(lo, hi).all()


def test_mlp_law(spark, sf_dir, median_rmspe):
    _check_law(spark, sf_dir, SM.mlp_regressor_fit(spark, sf_dir), "prediction", median_rmspe)


def test_baseline_law_and_floor(spark, sf_dir, median_rmspe):
    _check_law(spark, sf_dir, SM.salary_baseline(spark, sf_dir), "salary_average", median_rmspe, 1000.0)


def test_stacked_law(spark, sf_dir, median_rmspe):
    _check_law(spark, sf_dir, SM.salary_stacked(spark, sf_dir), "salary_average", median_rmspe)


def test_pca_mlp_law_and_floor(spark, sf_dir, median_rmspe):
    _check_law(spark, sf_dir, SM.salary_pca_mlp(spark, sf_dir), "salary_average", median_rmspe, 0.0)


def test_cross_validate_summary(spark, sf_dir):
    rows = {r.fold: r for r in SM.cross_validate(spark, sf_dir).collect()}
    assert sorted(rows) == [-1, 0, 1, 2, 3, 4]
    train_rows = read_table(spark, sf_dir, "salary_train").where("salary_average IS NOT NULL").count()
    assert sum(rows[k].n for k in range(5)) == rows[-1].n == train_rows
    scores = np.array([rows[k].rmspe for k in range(5)])
    assert rows[-1].rmspe == pytest.approx(scores.mean()) and rows[-1].std == pytest.approx(scores.std())


def test_tree_importance_sums_to_one(spark, sf_dir):
    pdf = SM.tree_importance(spark, sf_dir).toPandas()
    assert len(pdf) == 25 and pdf.importance.between(0, 1).all()
    assert pdf.importance.sum() == pytest.approx(1.0, abs=1e-9)


def test_early_stopped_boosting_law_and_rounds(spark, sf_dir, median_rmspe):
    pdf = _check_law(spark, sf_dir, SM.boosting_early_stop(spark, sf_dir), "prediction", median_rmspe)
    assert pdf.rounds.nunique() == 1 and 1 <= int(pdf.rounds.iloc[0]) <= 1000


def test_pca_ridge_law(spark, sf_dir, median_rmspe):
    _check_law(spark, sf_dir, SM.salary_pca_ridge(spark, sf_dir), "salary_average", median_rmspe)


def test_linear_cv_law_and_floor(spark, sf_dir, median_rmspe):
    _check_law(spark, sf_dir, SM.salary_linear_cv(spark, sf_dir), "salary_average", median_rmspe, 1000.0)


def test_recipe_writes_its_report(spark, sf_dir, tmp_path):
    SM.salary_linear_cv(spark, sf_dir, out_dir=str(tmp_path))
    report = {(r.part, r.name): r.value for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    assert {name for part, name in report if part == "coefficients"} == set(SM.LINEAR_CV_FEATURES)
    folds = [report["folds", f"rmspe fold {k}"] for k in range(5)]
    assert report["folds", "rmspe mean"] == pytest.approx(sum(folds) / 5)
    assert report["truth", "rmspe"] > 0
