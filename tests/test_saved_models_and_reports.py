"""Boosting, saved models, fold sums, standings and repaired locations.

All rows written in the tests are made up for them.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.operators import standings
from scorewell.operators.features import labelled
from scorewell.operators.fold_sums import compare_salary_models, order_statistics, ordered_folds
from scorewell.operators.locations import match_locations
from scorewell.operators.salary_ridge import SalaryRidge
from scorewell.plans import competition, salary_features
from scorewell.plans import course_reports as R
from scorewell.plans.salary_features import STATE_COLUMNS_10
from scorewell.sources.tables import read_table
from scorewell.streaming.predictions import predict_stream
from tests.conftest import assert_same_rows, duck

CASES = [
    ("daily_standings", R.daily_standings, R.DAILY_STANDINGS_SQL, ["day", "student_id"]),
    ("copied_predictions", R.copied_predictions, R.COPIED_PREDICTIONS_SQL, ["student_a", "student_b"]),
    ("match_locations", salary_features.match_locations, salary_features.MATCH_LOCATIONS_SQL, ["ID"]),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir).sql(sql).df(), key)


def test_the_last_day_shows_the_final_results(spark, small_dir):
    days = R.daily_standings(spark, small_dir)
    last = days.where(F.col("day") == days.agg(F.max("day")).first()[0])
    final = competition.results(spark, small_dir)
    assert {(r.student_id, r.rmspe, r["rank"]) for r in last.collect()} == {(r.student_id, r.rmspe, r["rank"]) for r in final.collect()}


def test_values_shared_by_many_entrants_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(standings, "_SHARED", 3)
    current = spark.createDataFrame([(f"s{i:02}", k, float(i % 2 if k else 7)) for i in range(12) for k in range(2)],
                                    "student_id string, ID long, salary_average double")
    found = {(r.student_a, r.student_b): (r.identical, r.share) for r in standings.copied_predictions(current).collect()}
    assert found == {(f"s{a:02}", f"s{b:02}"): (2, 1.0) if a % 2 == b % 2 else (1, 0.5) for a in range(12) for b in range(a + 1, 12)}


def test_spelling_costs_no_match(spark):
    costs = spark.createDataFrame([("Perú", None, "Lima"), ("Perú", None, "Lima"), ("PERÚ", None, "LIMA")], "country string, state string, city string")
    rows = spark.createDataFrame([(1, "Perú", None, "Lima"), (2, " Perú", None, "lima "), (3, "Peru", None, "Lima"), (4, None, None, None)],
                                 "ID long, country string, state string, city string")
    found = {r.ID: (r.match, r.cost_country) for r in match_locations(rows, costs).collect()}
    assert found == {1: ("exact", "Perú"), 2: ("repaired", "PERÚ"), 3: ("none", None), 4: ("none", None)}


def _value(node, row):
    while node.feature is not None:
        node = node.left if row[node.feature] <= node.threshold else node.right
    return node.value


def test_saved_model_predicts_a_stream_like_the_fitted_one(spark, sf_dir, tmp_path):
    train, costs = labelled(read_table(spark, sf_dir, "salary_train")), read_table(spark, sf_dir, "cost_of_living")
    test = read_table(spark, sf_dir, "salary_test")
    fitted = SalaryRidge.fit(train, costs, STATE_COLUMNS_10)
    fitted.save(f"{tmp_path}/model")
    loaded = SalaryRidge.load(spark, f"{tmp_path}/model")
    odd = [(-1, "Nowhere", None, None, "no such role"), (-2, "Nowhere", "x", None, None)]
    test.unionAll(spark.createDataFrame(odd, test.schema)).repartition(4).write.parquet(f"{tmp_path}/rows")
    first = predict_stream(spark, f"{tmp_path}/rows", loaded, f"{tmp_path}/work", max_files=1).count()
    test.limit(7).withColumn("ID", F.col("ID") + 10**12).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rows")
    found = {r.ID: r.salary_average for r in predict_stream(spark, f"{tmp_path}/rows", loaded, f"{tmp_path}/work").collect()}
    assert first == test.count() + 2 and len(found) == first + 7

    # The same model by a plain solution over dense inputs.
    tr, te, _ = salary_features.model_matrix(train, test, costs)
    X, y = np.array([r.features for r in tr.select("features").collect()]), np.array([r[0] for r in tr.select("salary_average").collect()])
    centred = X - X.mean(axis=0)
    coef = np.linalg.solve(centred.T @ centred + np.eye(X.shape[1]), centred.T @ (y - y.mean()))
    for r in te.select("ID", "features").collect():
        assert found[r.ID] == pytest.approx(y.mean() + (np.array(r.features) - X.mean(axis=0)) @ coef, rel=1e-8)


def test_folds_are_runs_of_almost_equal_length(spark):
    ids = sorted({int(x) for x in np.random.default_rng(2).pareto(0.3, 1003) * 1000})
    rows = spark.createDataFrame([(i,) for i in ids], "ID long")
    assert order_statistics(rows, "ID", [0, 17, len(ids) - 1]) == [ids[0], ids[17], ids[-1]]
    folds = {r.ID: r.fold for r in ordered_folds(rows, "ID", 5).collect()}
    assert [folds[i] for i in ids] == np.concatenate([np.full(len(p), k) for k, p in enumerate(np.array_split(ids, 5))]).tolist()


def test_fold_sums_match_plain_fits(spark):
    random = np.random.default_rng(3)
    roles = [None if r == 0 else f"r{r}" for r in random.integers(0, 5, 300)]
    rows = [(int(i % 5), role, float(c), float(s)) for i, (role, c, s) in enumerate(zip(roles, random.integers(20, 60, 300), random.integers(1, 90, 300) * 1000))]
    rows[7] = (*rows[7][:3], 0.0)
    found = {r.model: r for r in compare_salary_models(spark.createDataFrame(
        rows, "fold int, role string, col_index double, salary_average double")).collect()}
    scores = {"median": [], "linear": [], "ridge": []}
    for k in range(5):
        fit, held = [r for r in rows if r[0] != k], [r for r in rows if r[0] == k]
        share = {r: sum(x[1] == r for x in fit) / len(fit) for r in {x[1] for x in fit} if r}
        x = lambda part: np.array([[c, s, c * s] for _, r, c, _ in part for s in [share.get(r, np.median(list(share.values())))]])
        mean, deviation, y = x(fit).mean(axis=0), x(fit).std(axis=0), np.array([r[3] for r in fit])
        Z, H, t = (x(fit) - mean) / deviation, (x(held) - mean) / deviation, np.array([r[3] for r in held])
        for name, alpha in (("median", None), ("linear", 0.0), ("ridge", 1.0)):
            guess = np.full(len(t), np.median(y)) if alpha is None else y.mean() + H @ np.linalg.solve(Z.T @ Z + alpha * np.eye(3), Z.T @ (y - y.mean()))
            real = t != 0
            scores[name].append((np.sqrt(np.mean((t - guess) ** 2)), 100 * np.sqrt(np.mean((1 - guess[real] / t[real]) ** 2))))
    for name, of_folds in scores.items():
        r = found[name]
        expected = [*np.mean(of_folds, axis=0), *np.std(of_folds, axis=0)]
        assert [r.mean_rmse, r.mean_rmspe, r.std_rmse, r.std_rmspe] == pytest.approx(expected, rel=1e-7)
    assert [m for m, r in found.items() if r.best] == [min(scores, key=lambda m: np.mean(scores[m], axis=0)[1])]


def test_published_board_lists_everyone_in_order(spark, small_dir, tmp_path):
    board = competition.detailed_leaderboard(spark, small_dir, out_dir=str(tmp_path))
    written = spark.read.option("header", True).csv(f"{tmp_path}/csv").collect()
    final = {r.student_id: r for r in competition.results(spark, small_dir).collect()}
    assert [r.student_id for r in written] == [k for k, _ in sorted(final.items(), key=lambda x: (x[1]["rank"], x[0]))]
    for r in board.where("rmspe IS NOT NULL").collect():
        assert float(r.rmspe.rstrip("%")) == pytest.approx(final[r.student_id].rmspe, abs=0.0051)
        assert float(r.avg_prediction.replace(",", "").lstrip("$")) == pytest.approx(final[r.student_id].avg_prediction, abs=1e-9)
