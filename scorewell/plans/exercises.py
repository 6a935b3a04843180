"""Exercise jobs: expected outputs of the classic learners and answer checks.

Each job reads whole tables from ``data_dir`` and returns a DataFrame.
``grade_answers`` also writes one check table per question and the
per-student pass rates below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.operators import checking, descent, learners, linear
from scorewell.session import run_folder
from scorewell.sources.sinks import write_table
from scorewell.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_points")


def pair_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.pair_angles(read_table(spark, data_dir, "vector_pairs"))


def mean_pair_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.mean_pair_angle(read_table(spark, data_dir, "vector_pairs"))


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.majority_vote(read_table(spark, data_dir, "vote_cases"))


def class_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.class_centroids(_points(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.standard_scale(_points(spark, data_dir))


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.gaussian_nb(_points(spark, data_dir))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.knn_classify(_points(spark, data_dir))


def network_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return learners.network_forward(_points(spark, data_dir))


def network_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return descent.network_train(_points(spark, data_dir))


def logistic_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return descent.logistic_train(_points(spark, data_dir))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.linear_fit(_points(spark, data_dir))


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.ridge_fit(_points(spark, data_dir), alpha=1.0)


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.coefficient_importance(_points(spark, data_dir))


# --------------------------------------------------------------------------
# Answer checks
# --------------------------------------------------------------------------

def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_answers")


def angle_checks(answers: DataFrame, pairs: DataFrame) -> DataFrame:
    expected = learners.pair_angles(pairs).select(F.col("pair_id").alias("case_id"),
                                                  F.col("angle").alias("expected"))
    out = checking.check_numeric(answers, expected, "q1", 1e-4, with_error=True)
    return out.withColumnsRenamed({"expected": "expected_angle", "actual": "actual_angle"})


def vote_checks(answers: DataFrame, cases: DataFrame) -> DataFrame:
    expected = learners.majority_vote(cases).select("case_id", F.col("label").alias("expected"))
    return checking.check_exact(answers, expected, "q2")


def naive_bayes_checks(answers: DataFrame, points: DataFrame) -> DataFrame:
    expected = learners.gaussian_nb(points).select(F.col("point_id").alias("case_id"),
                                                   F.col("label").alias("expected"))
    return checking.check_exact(answers, expected, "q3")


def logistic_checks(answers: DataFrame, points: DataFrame, with_error: bool = False) -> DataFrame:
    expected = descent.logistic_train(points).select(
        F.col("point_id").alias("case_id"), F.col("prob").alias("expected_prob"),
        F.col("class").alias("expected_class"))
    return checking.check_probability(answers, expected, "q4", 0.05, with_error)


def network_checks(answers: DataFrame, points: DataFrame, with_error: bool = False) -> DataFrame:
    expected = learners.network_forward(points).select(
        F.col("point_id").alias("case_id"), F.bround("y_hat", 6).alias("expected"))
    return checking.check_numeric(answers, expected, "q5", 1e-4, with_error=with_error)


def check_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    return angle_checks(_answers(spark, data_dir), read_table(spark, data_dir, "vector_pairs"))


def check_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_checks(_answers(spark, data_dir), read_table(spark, data_dir, "vote_cases"))


def check_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive_bayes_checks(_answers(spark, data_dir), _points(spark, data_dir))


def check_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_checks(_answers(spark, data_dir), _points(spark, data_dir))


def check_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_checks(_answers(spark, data_dir), _points(spark, data_dir))


def _all_checks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    answers = _answers(spark, data_dir)
    points = _points(spark, data_dir)
    return {
        "q1": angle_checks(answers, read_table(spark, data_dir, "vector_pairs")),
        "q2": vote_checks(answers, read_table(spark, data_dir, "vote_cases")),
        "q3": naive_bayes_checks(answers, points),
        "q4": logistic_checks(answers, points, with_error=True),
        "q5": network_checks(answers, points, with_error=True),
    }


def pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return checking.pass_rates(_all_checks(spark, data_dir))


def grade_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one check table per question and return per-student pass rates.

    Failed answers keep their text: as ``actual`` where text is compared, and
    as ``error`` where it is no number.
    The per-question summary is written beside the check tables.
    """
    out_dir = out_dir or run_folder(spark, "grade_answers")
    written = {q: write_table(t, f"{out_dir}/{q}_check") for q, t in _all_checks(spark, data_dir).items()}
    write_table(checking.pass_rates(written), f"{out_dir}/pass_rates")
    return write_table(checking.pass_rates(written, by_student=True), f"{out_dir}/student_pass_rates")


# DuckDB references -------------------------------------------------------------

PAIR_ANGLES_SQL = """
WITH u AS (
  SELECT pair_id, dimension,
    v1 IS NOT NULL AND v2 IS NOT NULL AND len(v1) = len(v2)
      AND list_count(v1) = len(v1) AND list_count(v2) = len(v2) AS ok, v1, v2
  FROM vector_pairs
), d AS (
  SELECT pair_id, dimension,
    CASE WHEN ok THEN list_sum(list_transform(list_zip(v1, v2), lambda p: p[1] * p[2])) END AS dot,
    CASE WHEN ok THEN sqrt(list_sum(list_transform(v1, lambda x: x * x))) END AS n1,
    CASE WHEN ok THEN sqrt(list_sum(list_transform(v2, lambda x: x * x))) END AS n2
  FROM u
)
SELECT pair_id, dimension,
  CASE WHEN n1 > 0 AND n2 > 0 THEN degrees(acos(greatest(-1.0, least(1.0, dot / (n1 * n2))))) END AS angle
FROM d
"""

MEAN_PAIR_ANGLE_SQL = f"""
SELECT dimension, count(angle) AS n, avg(angle) AS mean_angle
FROM ({PAIR_ANGLES_SQL}) GROUP BY dimension
"""

MAJORITY_VOTE_SQL = """
WITH e AS (
  SELECT case_id, unnest(labels) AS l, generate_subscripts(labels, 1) AS pos FROM vote_cases
), c AS (
  SELECT case_id, l, count(*) AS cnt, min(pos) AS first FROM e WHERE l IS NOT NULL GROUP BY case_id, l
), b AS (
  SELECT case_id, l AS label, cnt AS votes,
         row_number() OVER (PARTITION BY case_id ORDER BY cnt DESC, first) AS rn FROM c
)
SELECT v.case_id, b.label, CAST(b.votes AS INTEGER) AS votes
FROM vote_cases v LEFT JOIN b ON v.case_id = b.case_id AND b.rn = 1
"""

CLASS_CENTROIDS_SQL = """
SELECT dataset_id, label, count(*) AS n, avg(features[1]) AS mean_x, avg(features[2]) AS mean_y
FROM labelled_points WHERE split = 'train' AND label IS NOT NULL AND features IS NOT NULL
GROUP BY dataset_id, label
"""

GAUSSIAN_NB_SQL = """
WITH t AS (
  SELECT * FROM labelled_points
  WHERE kind = 'bayes3' AND split = 'train' AND label IS NOT NULL AND features IS NOT NULL
    AND len(features) = 3 AND list_count(features) = 3
), c AS (
  SELECT dataset_id, label, count(*) AS n,
    avg(features[1]) AS m0, var_pop(features[1]) AS v0, avg(features[2]) AS m1,
    var_pop(features[2]) AS v1, avg(features[3]) AS m2, var_pop(features[3]) AS v2
  FROM t GROUP BY dataset_id, label
), p AS (
  SELECT *, n / sum(n) OVER (PARTITION BY dataset_id) AS prior FROM c
), u AS (SELECT * FROM p WHERE v0 > 0 AND v1 > 0 AND v2 > 0),
q AS (
  SELECT point_id, dataset_id, features FROM labelled_points
  WHERE kind = 'bayes3' AND split = 'query' AND features IS NOT NULL
    AND len(features) = 3 AND list_count(features) = 3
), s AS (
  SELECT q.point_id, q.dataset_id, u.label,
    ln(u.prior) - 0.5 * ln(2 * pi() * u.v0) - (q.features[1] - u.m0) ^ 2 / (2 * u.v0)
                - 0.5 * ln(2 * pi() * u.v1) - (q.features[2] - u.m1) ^ 2 / (2 * u.v1)
                - 0.5 * ln(2 * pi() * u.v2) - (q.features[3] - u.m2) ^ 2 / (2 * u.v2) AS score
  FROM q LEFT JOIN u ON q.dataset_id = u.dataset_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY score DESC NULLS LAST, label) AS rn FROM s
)
SELECT point_id, dataset_id, label FROM r WHERE rn = 1
"""

NETWORK_FORWARD_SQL = """
WITH x AS (
  SELECT point_id, features AS f FROM labelled_points
  WHERE kind = 'network5' AND features IS NOT NULL AND len(features) = 5 AND list_count(features) = 5
), a AS (
  SELECT point_id,
    1 / (1 + exp(-(-0.2 * f[1] - 0.1 * f[2] + 0.0 * f[3] + 0.1 * f[4] + 0.2 * f[5]))) AS h0,
    1 / (1 + exp(-(0.0 * f[1] + 0.1 * f[2] + 0.2 * f[3] - 0.2 * f[4] - 0.1 * f[5]))) AS h1
  FROM x
), b AS (
  SELECT point_id, h0, h1,
    1 / (1 + exp(-(-0.2 * h0 + 0.2 * h1))) AS g0,
    1 / (1 + exp(-(0.0 * h0 - 0.2 * h1))) AS g1,
    1 / (1 + exp(-(0.2 * h0 + 0.0 * h1))) AS g2
  FROM a
)
SELECT point_id, [h0, h1] AS h1, [g0, g1, g2] AS h2, -0.25 * g0 + 0.0 * g1 + 0.25 * g2 AS y_hat FROM b
"""

KNN_CLASSIFY_SQL = """
WITH t AS (
  SELECT dataset_id, point_id AS tid, label, features[1] AS tx, features[2] AS ty FROM labelled_points
  WHERE kind = 'movies' AND split = 'train' AND label IS NOT NULL AND features IS NOT NULL
    AND len(features) = 2 AND list_count(features) = 2 AND NOT isnan(features[1]) AND NOT isnan(features[2])
), q AS (
  SELECT dataset_id, point_id, features[1] AS qx, features[2] AS qy FROM labelled_points
  WHERE kind = 'movies' AND split = 'query' AND features IS NOT NULL
    AND len(features) = 2 AND list_count(features) = 2 AND NOT isnan(features[1]) AND NOT isnan(features[2])
), d AS (
  SELECT q.point_id, q.dataset_id, t.tid, t.label,
    row_number() OVER (PARTITION BY q.point_id ORDER BY (t.tx - q.qx) ^ 2 + (t.ty - q.qy) ^ 2, t.tid) AS rn
  FROM q JOIN t ON q.dataset_id = t.dataset_id
), k AS (SELECT * FROM d WHERE rn <= 7),
c AS (SELECT point_id, dataset_id, label, count(*) AS cnt, min(rn) AS first FROM k GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY cnt DESC, first) AS w FROM c)
SELECT q.point_id, q.dataset_id, b.label, CAST(b.cnt AS INTEGER) AS votes
FROM (SELECT point_id, dataset_id FROM labelled_points WHERE kind = 'movies' AND split = 'query') q
LEFT JOIN b ON q.point_id = b.point_id AND b.w = 1
"""

CHECK_ANGLES_SQL = f"""
WITH e AS ({PAIR_ANGLES_SQL}), a AS (
  SELECT student_id, case_id, answer,
    CASE WHEN regexp_matches(trim(answer), '{checking.DECIMAL_PATTERN}') THEN TRY_CAST(trim(answer) AS DOUBLE) END AS actual
  FROM student_answers WHERE question = 'q1'
)
SELECT a.student_id, a.case_id, e.angle AS expected_angle, a.actual AS actual_angle,
  coalesce(abs(e.angle - a.actual) < 0.0001, false) AS correct,
  CASE WHEN a.actual IS NULL THEN a.answer END AS error
FROM a LEFT JOIN e ON a.case_id = e.pair_id
"""

CHECK_VOTES_SQL = f"""
WITH e AS ({MAJORITY_VOTE_SQL})
SELECT a.student_id, a.case_id, e.label AS expected, a.answer AS actual,
  coalesce(e.label = a.answer, false) AS correct
FROM student_answers a LEFT JOIN e ON a.case_id = e.case_id WHERE a.question = 'q2'
"""

CHECK_NAIVE_BAYES_SQL = f"""
WITH e AS ({GAUSSIAN_NB_SQL})
SELECT a.student_id, a.case_id, e.label AS expected, a.answer AS actual,
  coalesce(e.label = a.answer, false) AS correct
FROM student_answers a LEFT JOIN e ON a.case_id = e.point_id WHERE a.question = 'q3'
"""

CHECK_NETWORK_SQL = f"""
WITH e AS ({NETWORK_FORWARD_SQL}), a AS (
  SELECT student_id, case_id,
    CASE WHEN regexp_matches(trim(answer), '{checking.DECIMAL_PATTERN}') THEN TRY_CAST(trim(answer) AS DOUBLE) END AS actual
  FROM student_answers WHERE question = 'q5'
)
SELECT a.student_id, a.case_id, round_even(e.y_hat, 6) AS expected, a.actual,
  coalesce(abs(round_even(e.y_hat, 6) - a.actual) < 0.0001, false) AS correct
FROM a LEFT JOIN e ON a.case_id = e.point_id
"""
