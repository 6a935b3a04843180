"""Learners and answer checks: DuckDB references and NumPy brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.operators import descent, learners, linear
from scorewell.plans import exercises as E
from scorewell.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    ("pair_angles", E.pair_angles, E.PAIR_ANGLES_SQL, ["pair_id"]),
    ("mean_pair_angle", E.mean_pair_angle, E.MEAN_PAIR_ANGLE_SQL, ["dimension"]),
    ("majority_vote", E.majority_vote, E.MAJORITY_VOTE_SQL, ["case_id"]),
    ("class_centroids", E.class_centroids, E.CLASS_CENTROIDS_SQL, ["dataset_id", "label"]),
    ("gaussian_nb", E.gaussian_nb, E.GAUSSIAN_NB_SQL, ["point_id"]),
    ("network_forward", E.network_forward, E.NETWORK_FORWARD_SQL, ["point_id"]),
    ("knn_classify", E.knn_classify, E.KNN_CLASSIFY_SQL, ["point_id"]),
    ("check_angles", E.check_angles, E.CHECK_ANGLES_SQL, ["student_id", "case_id"]),
    ("check_votes", E.check_votes, E.CHECK_VOTES_SQL, ["student_id", "case_id"]),
    ("check_naive_bayes", E.check_naive_bayes, E.CHECK_NAIVE_BAYES_SQL, ["student_id", "case_id"]),
    ("check_network", E.check_network, E.CHECK_NETWORK_SQL, ["student_id", "case_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_dir, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir).sql(sql).df(), key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).sql(sql).df(), key)


def _points(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["labelled_points"])


def test_angle_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, 2, [1.0, 0.0], [0.0, 1.0]), (2, 2, [1.0, 0.0], [0.0, 0.0]),
         (3, 2, [1.0, 0.0], [1.0]), (4, 2, [1.0, None], [1.0, 1.0]), (5, 2, [2.0, 0.0], None)],
        SCHEMAS["vector_pairs"])
    got = {r.pair_id: r.angle for r in learners.pair_angles(df).collect()}
    assert got[1] == pytest.approx(90.0) and got[2] is got[3] is got[4] is got[5] is None


def test_majority_vote_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, ["b", "a", "a", "b"]), (2, None), (3, []), (4, [None, None]),
         (5, ["comedy", "Comedy", None, "Comedy"])], SCHEMAS["vote_cases"])
    got = {r.case_id: (r.label, r.votes) for r in learners.majority_vote(df).collect()}
    assert got == {1: ("b", 2), 2: (None, None), 3: (None, None), 4: (None, None),
                   5: ("Comedy", 2)}


def _regression_frame(spark, seed=3, n=60, duplicate=False):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 5))
    if duplicate:
        X[:, 4] = X[:, 3]
    y = 3.0 + X @ np.array([1.0, -2.0, 0.5, 0.0, 1.5]) + rng.normal(scale=0.1, size=n)
    rows = [(i, 1, "network5", "train", X[i].tolist(), None, float(y[i])) for i in range(n)]
    return _points(spark, rows), X, y


def test_linear_fit_matches_numpy(spark):
    df, X, y = _regression_frame(spark)
    got = linear.linear_fit(df).collect()[0]
    A = np.column_stack([np.ones(len(y)), X])
    ref = np.linalg.lstsq(A, y, rcond=None)[0]
    assert got.intercept == pytest.approx(ref[0], abs=1e-8)
    assert np.allclose(got.coef, ref[1:], atol=1e-8)


def test_linear_fit_takes_minimum_norm_on_duplicate_columns(spark):
    df, X, y = _regression_frame(spark, duplicate=True)
    got = linear.linear_fit(df).collect()[0]
    assert got.coef[3] == pytest.approx(got.coef[4], abs=1e-8)
    A = np.column_stack([np.ones(len(y)), X])
    assert np.allclose(A @ np.r_[got.intercept, got.coef], A @ np.linalg.pinv(A) @ y, atol=1e-7)


def test_ridge_matches_closed_form(spark):
    df, X, y = _regression_frame(spark)
    got = linear.ridge_fit(df, alpha=1.0).collect()[0]
    Xc, yc = X - X.mean(0), y - y.mean()
    coef = np.linalg.solve(Xc.T @ Xc + np.eye(5), Xc.T @ yc)
    assert np.allclose(got.coef, coef, atol=1e-8)
    assert got.intercept == pytest.approx(y.mean() - X.mean(0) @ coef, abs=1e-8)


def test_coefficient_importance_is_standardised(spark):
    df, X, y = _regression_frame(spark)
    rows = sorted(linear.coefficient_importance(df).collect(), key=lambda r: r.feature)
    Z = (X - X.mean(0)) / X.std(0)
    ref = np.linalg.lstsq(np.column_stack([np.ones(len(y)), Z]), y, rcond=None)[0][1:]
    assert np.allclose([r.coef for r in rows], ref, atol=1e-8)
    assert sorted(r.importance_rank for r in rows) == [1, 2, 3, 4, 5]
    assert min(rows, key=lambda r: r.importance_rank).feature == 2


def _logistic_frame(spark, seed=5):
    rng = np.random.default_rng(seed)
    a = rng.normal(2, 1, size=(40, 2))
    b = rng.normal(-2, 1, size=(40, 2))
    rows = [(i, 9, "logistic2", "train", a[i].tolist(), "1", None) for i in range(40)]
    rows += [(100 + i, 9, "logistic2", "train", b[i].tolist(), "0", None) for i in range(40)]
    q = rng.normal(0, 3, size=(10, 2))
    rows += [(200 + i, 9, "logistic2", "query", q[i].tolist(), None, None) for i in range(10)]
    X = np.vstack([a, b])
    y = np.r_[np.ones(40), np.zeros(40)]
    return _points(spark, rows), X, y, q


def _numpy_logistic(X, y, steps, lr=0.1):
    w = np.zeros(2)
    for _ in range(steps):
        w -= lr * X.T @ (1 / (1 + np.exp(-X @ w)) - y) / len(y)
    return w


def test_logistic_matches_numpy(spark):
    df, X, y, q = _logistic_frame(spark)
    w = _numpy_logistic(X, y, 1000)
    got = {r.point_id: (r.prob, r["class"]) for r in descent.logistic_train(df).collect()}
    for i in range(10):
        p = 1 / (1 + math.exp(-(q[i] @ w)))
        assert got[200 + i][0] == pytest.approx(p, abs=1e-12)
        assert got[200 + i][1] == int(p >= 0.5)


def test_distributed_descent_equals_local(spark):
    df, X, y, q = _logistic_frame(spark)
    local = {r.point_id: r.prob for r in descent.logistic_train(df, steps=5).collect()}
    spread = {r.point_id: r.prob for r in
              descent.logistic_train(df.repartition(4), steps=5, local_limit=0).collect()}
    assert local.keys() == spread.keys()
    assert all(local[k] == pytest.approx(spread[k], abs=1e-12) for k in local)


def test_network_training_follows_the_numeric_gradient(spark):
    rng = np.random.default_rng(21)
    inputs, targets = rng.uniform(-1, 1, (25, 5)), rng.uniform(0, 2, 25)
    model = descent.network_model(lr=0.01, steps=3)
    params, shift = model.init(), 1e-5 * np.eye(25)
    for _ in range(model.steps):
        slope = [(model.loss(params + e, inputs, targets) - model.loss(params - e, inputs, targets)) / 2e-5 for e in shift]
        params = params - 0.01 * np.array(slope)
    rows = [(i, 4, "network5", "train", x.tolist(), None, float(t)) for i, (x, t) in enumerate(zip(inputs, targets))]
    asked = [[0.5, -0.5, 0.0, 1.0, 2.0]]
    rows.append((99, 4, "network5", "query", asked[0], None, None))
    got = descent.network_train(_points(spark, rows), lr=0.01, steps=3).first()
    assert got.y_hat == pytest.approx(descent.network_predict(params, np.array(asked))[0], abs=1e-7)
    assert got.train_sse == pytest.approx(model.loss(params, inputs, targets), abs=1e-6)


def test_network_starts_from_the_fixed_weights(spark):
    points = _points(spark, [(1, 4, "network5", "query", [1.0, 2.0, 3.0, 4.0, 5.0], None, None)])
    forward = learners.network_forward(points).first().y_hat
    assert descent.network_predict(descent.network_start(), np.array([[1.0, 2, 3, 4, 5]]))[0] == pytest.approx(forward)


def test_constant_feature_far_from_zero_has_no_coefficient(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 5)) + [0, 1e6, 0, 0, 0]
    x[:, 2] = 1234.567
    y = 1.0 + x @ [2.0, -1.0, 0, 0, 0.5] + 1e6
    rows = [(i, 1, "network5", "train", v.tolist(), None, float(t)) for i, (v, t) in enumerate(zip(x, y))]
    got = linear.linear_fit(_points(spark, rows)).first()
    assert got.coef[2] == 0
    assert np.allclose(got.coef, [2, -1, 0, 0, 0.5], atol=1e-6)
    assert got.intercept == pytest.approx(1e6 + 1, abs=0.1)


def test_standard_scale_matches_numpy(spark, sf_dir):
    pts = read_table(spark, sf_dir, "labelled_points")
    got = {r.point_id: r.scaled for r in learners.standard_scale(pts).collect()}
    pdf = pts.toPandas()
    for ds, grp in pdf.groupby("dataset_id"):
        train = np.array([f for f in grp[grp.split == "train"].features if f is not None
                          and len(f) == len(grp.features.dropna().iloc[0])], dtype=float)
        mean, sd = np.nanmean(train, 0), np.nanstd(train, 0)
        sd = np.where(sd == 0, 1.0, sd)
        for r in grp[(grp.split == "query") & grp.features.notna()].itertuples():
            assert np.allclose(got[r.point_id], (np.array(r.features) - mean) / sd, atol=1e-9)


def _nearest_vote(train, query, k=7):
    """Label with most votes among the k nearest (id, point, label) rows, the nearest winning ties."""
    near = sorted(train, key=lambda r: (math.dist(r[1], query) ** 2, r[0]))[:k]
    votes = [label for _, _, label in near]
    winner = max(votes, key=lambda label: (votes.count(label), -votes.index(label)))
    return winner, votes.count(winner)


@pytest.mark.parametrize("outlier", [None, [1e6, -1e6]])
def test_knn_with_ties_gaps_and_an_outlier(spark, outlier):
    # A lattice gives many equal distances, and its missing middle gives empty cells.
    lattice = [[float(x), float(y)] for x in range(20) for y in range(20) if not 6 < x < 13]
    places = lattice + ([outlier] if outlier else [])
    train = [(i, p, "Action" if (i * 7) % 3 else "Comedy") for i, p in enumerate(places)]
    asked = [[3.0, 3.0], [9.5, 9.5], [-4.0, 30.0], [19.0, 0.0], [5e5, -5e5]]
    rows = [(i, 1, "movies", "train", p, label, None) for i, p, label in train]
    rows += [(5000 + i, 1, "movies", "query", q, None, None) for i, q in enumerate(asked)]
    got = {r.point_id - 5000: (r.label, r.votes) for r in learners.knn_classify(_points(spark, rows)).collect()}
    assert got == {i: _nearest_vote(train, q) for i, q in enumerate(asked)}


def test_pass_rates_cover_all_questions(spark, sf_dir):
    got = {r.question: r for r in E.pass_rates(spark, sf_dir).collect()}
    answers = read_table(spark, sf_dir, "student_answers")
    expected = {r.question: r["count"] for r in answers.where(
        F.col("question").isin("q1", "q2", "q3", "q4", "q5")).groupBy("question").count().collect()}
    assert {q: r.total for q, r in got.items()} == expected
    assert all(r.pct == round(100 * r.passed / r.total, 2) for r in got.values())


def test_grade_answers_sums_to_pass_rates(spark, sf_dir):
    per_student = E.grade_answers(spark, sf_dir).toPandas()
    overall = {r.question: (r.passed, r.total) for r in E.pass_rates(spark, sf_dir).collect()}
    sums = per_student.groupby("question")[["passed", "total"]].sum()
    assert {q: (int(r.passed), int(r.total)) for q, r in sums.iterrows()} == overall


def test_check_tables_keep_the_text_of_failed_answers(spark, sf_dir, tmp_path):
    E.grade_answers(spark, sf_dir, str(tmp_path))
    answers = read_table(spark, sf_dir, "student_answers")
    for question, value in (("q1", "actual_angle"), ("q4", "actual_class"), ("q5", "actual")):
        table = spark.read.parquet(f"{tmp_path}/{question}_check")
        unread = table.where(F.col(value).isNull())
        assert unread.where("error IS NOT NULL").count() == unread.join(
            answers.where((F.col("question") == question) & F.col("answer").isNotNull()),
            ["student_id", "case_id"], "left_semi").count() > 0
