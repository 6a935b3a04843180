"""Course reports against DuckDB references and the jobs they build on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorewell.plans import competition, salary_features
from scorewell.plans import course_reports as R
from scorewell.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, duck

CASES = [
    ("answer_errors", R.answer_errors, R.ANSWER_ERRORS_SQL, ["question", "error_type"]),
    ("segment_errors", R.segment_errors, R.SEGMENT_ERRORS_SQL, ["student_id", "dimension", "value"]),
    ("entrant_ensemble", R.entrant_ensemble, R.ENTRANT_ENSEMBLE_SQL, ["ID"]),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir).sql(sql).df(), key)


def test_only_the_last_line_names_an_error(spark, tmp_path):
    # Made-up answers for the test.
    answers = ["Traceback:\n  x\nValueError: bad: worse\n \n", "KeyError", "ValueError: a\n12.5", "my Error: x", " \n", None,
               "TypeError\n: x", "  ZeroDivisionError : x"]
    rows = [(f"s{i}", "q1", i, a, None) for i, a in enumerate(answers)]
    spark.createDataFrame(rows, SCHEMAS["student_answers"]).write.parquet(f"{tmp_path}/student_answers.parquet")
    found = {r.error_type: (r.answers, r.share) for r in R.answer_errors(spark, str(tmp_path)).collect()}
    assert found == {"ValueError": (1, 1 / 8), "KeyError": (1, 1 / 8), "no answer": (2, 2 / 8), "ZeroDivisionError": (1, 1 / 8)}


def test_ensemble_report_names_the_best_entrant(spark, small_dir, tmp_path):
    R.entrant_ensemble(spark, small_dir, out_dir=str(tmp_path))
    report = {r.name: r.rmspe for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    best = competition.results(spark, small_dir).agg(F.min("rmspe")).first()[0]
    assert set(report) == {"mean", "median", "best entrant"} and report["best entrant"] == pytest.approx(best, abs=1e-4)


def test_rule_changes_match_scores_under_each_rule(spark, sf_dir):
    got = {r.student_id: r for r in R.rule_change_impact(spark, sf_dir).collect()}
    old = {r.student_id: r for r in competition.results(spark, sf_dir).collect()}
    new = {r.student_id: r for r in competition.results(spark, sf_dir, baseline=20.0, deadline="2026-03-12 23:59:59").collect()}
    assert got.keys() == old.keys()
    for k, r in got.items():
        assert (r.competition_score, r.penalty_rmspe) == pytest.approx((old[k].competition_score, old[k].penalty_rmspe), abs=2e-4)
        assert (r.new_competition_score, r.new_penalty_rmspe) == pytest.approx(
            (new[k].competition_score, new[k].penalty_rmspe), abs=2e-4)
    same = R.rule_change_impact(spark, sf_dir, new_baseline=25.0, new_deadline="2026-03-14 23:59:59")
    assert same.where("verdict_changed OR late_changed OR competition_score != new_competition_score").isEmpty()
    with pytest.raises(ValueError):
        R.rule_change_impact(spark, sf_dir, new_baseline=0)


def test_every_state_has_all_years_or_one_row(spark, sf_dir):
    trend = R.state_salary_trend(spark, sf_dir).groupBy("country", "state").agg(
        F.count("*").alias("rows"), F.count("year").alias("years"), F.count("income").alias("incomes"))
    found = trend.collect()
    assert len(found) == salary_features.salary_medians(spark, sf_dir).count()
    assert {(r.rows, r.years, r.incomes) for r in found} == {(209, 209, 209), (1, 0, 0)}
