"""The salary model that learns from a stream, against one fitted on all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.operators import features as FE
from scorewell.sources.tables import SCHEMAS, read_table
from scorewell.streaming.salaries import learn_salaries, live_salary_model, predict_salaries


def plain_fit(spark, data_dir):
    """Predictions of a NumPy ridge regression with one column per country and role."""
    index = FE.cost_index_table(read_table(spark, data_dir, "cost_of_living"))
    rows, asked = (FE.hierarchical_value(df, index, "col_index").toPandas() for df in (
        read_table(spark, data_dir, "salary_train").where("abs(salary_average) < double('inf')").dropDuplicates(["ID"]),
        read_table(spark, data_dir, "salary_test")))
    levels = [(c, v) for c in ("country", "role") for v in rows[c].astype(object).where(rows[c].notna(), None).unique()]
    design = lambda t: np.column_stack([t["col_index"], *((t[c].isna() if v is None else t[c] == v) for c, v in levels)]).astype(float)
    x, y = design(rows), rows["salary_average"].to_numpy()
    mean = x.mean(0)
    w = np.linalg.solve((x - mean).T @ (x - mean) + np.eye(x.shape[1]), (x - mean).T @ (y - y.mean()))
    return dict(zip(asked["ID"], y.mean() + (design(asked) - mean) @ w))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stream_and_plain_fit_agree(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = plain_fit(spark, data_dir)
    found = {r.ID: r.salary_average for r in live_salary_model(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    assert np.allclose([found[k] for k in expected], list(expected.values()), rtol=1e-6)


def test_batches_copies_and_restarts_change_nothing(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "salary_train")
    part = lambda i: rows.where(F.pmod("ID", F.lit(3)) == i).unionAll(rows.where(F.pmod("ID", F.lit(5)) == 0)).coalesce(1)
    source, work = str(tmp_path / "survey"), str(tmp_path / "work")
    sums = lambda df: {(r.country, r.state, r.role): (r.n, pytest.approx(r.total)) for r in df.collect()}
    part(0).write.parquet(source)
    first = sums(learn_salaries(spark, source, work, "part-*.parquet", max_files=1))
    assert sums(learn_salaries(spark, source, work, "part-*.parquet", max_files=1)) == first
    for i in (2, 1):
        part(i).write.mode("append").parquet(source)
    found = sums(learn_salaries(spark, source, work, "part-*.parquet", max_files=1))
    whole = rows.where("abs(salary_average) < double('inf')").dropDuplicates(["ID"]).groupBy("country", "state", "role").agg(
        F.count("*").alias("n"), F.sum("salary_average").alias("total"))
    assert found == sums(whole) != first


def test_without_survey_rows_there_is_no_salary(spark, small_dir):
    nothing = spark.createDataFrame([], "country string, state string, role string, n double, total double")
    asked = spark.createDataFrame([(1, "a", None, None, None)], SCHEMAS["salary_test"])
    assert [tuple(r) for r in predict_salaries(nothing, asked, read_table(spark, small_dir, "cost_of_living")).collect()] == [(1, None)]
