"""Survey jobs, chart data, rank ranges, exam questions and transcripts.

All rows written in the tests are made up for them.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.operators import scoring
from scorewell.operators import survey as S
from scorewell.plans import competition, course_reports, exercises, survey
from scorewell.sources.tables import SCHEMAS, read_table
ROWS = SCHEMAS["salary_train"]


def test_spellings_become_uniform_and_stay_so(spark):
    rows = [(1, "Perú", "a", "Lima", "Cook", 1.0), (1, "Perú", "a", "Lima", "Cook", 1.0), (2, " Perú", "A", "LIMA", " ", 0.0),
            (3, "PERÚ", None, "lima ", "", float("nan")), (4, "Perú", "b", "LIMA", None, float("inf")), (5, "Chad", "", "Lima", "cook", None)]
    cleaned = S.clean_survey(spark.createDataFrame(rows, ROWS))
    found = {r.ID: tuple(r)[1:] for r in cleaned.collect()}
    assert found == {1: ("Perú", "A", "LIMA", "Cook", 1.0, True), 2: ("Perú", "A", "LIMA", None, 0.0, True),
                     3: ("Perú", None, "LIMA", None, None, False), 4: ("Perú", "b", "LIMA", None, float("inf"), False),
                     5: ("Chad", None, "LIMA", "Cook", None, False)}
    assert {r.ID: tuple(r)[1:] for r in S.clean_survey(cleaned.drop("usable")).collect()} == found
    assert S.clean_survey(spark.createDataFrame([], ROWS)).isEmpty()


def test_own_salary_does_not_count_for_the_expected_one(spark, small_dir):
    rows = survey._usable(spark, small_dir)
    judge = lambda r: {x.ID: x for x in S.suspect_salaries(r).collect()}
    before = judge(rows)
    one = rows.where("salary_average > 0").first()["ID"]
    after = judge(rows.withColumn("salary_average", F.when(F.col("ID") == one, 1e9).otherwise(F.col("salary_average"))))
    assert after[one].expected == before[one].expected and after[one].suspect
    typical = np.median([r.salary_average for r in before.values()])
    error = lambda guess: np.median([abs(r.salary_average - guess(r)) / guess(r) for r in before.values()])
    assert error(lambda r: r.expected) < 0.8 * error(lambda r: typical)
    assert all(r.expected > 0 for r in before.values())


def test_one_salary_alone_is_never_suspect(spark):
    rows = spark.createDataFrame([(1, "a", None, None, None, 10.0), (2, "b", None, None, None, 0.0)], ROWS)
    found = {r.ID: (r.expected, r.suspect) for r in S.suspect_salaries(rows).collect()}
    assert found[1] == (None, False) and found[2] == (pytest.approx(10, rel=1e-5), True)


@pytest.mark.parametrize("most_direct", [4096, 0])
def test_pay_factors_solve_the_regression(spark, monkeypatch, most_direct):
    monkeypatch.setattr("scorewell.operators.salary_ridge._DIRECT_INPUTS", most_direct)
    rng = np.random.default_rng(5)
    rows = [(i, "ab"[i % 2], [None, "x", "y"][i % 3], [None, "x"][i % 5 == 0], ["p", "q", None][i % 7 % 3], float(rng.normal(100, 20)))
            for i in range(60)]
    found = S.pay_factors(spark.createDataFrame(rows, ROWS)).collect()
    where = {(r.factor, r.country, r.state, r.city, r.role): i for i, r in enumerate(found)}
    x = np.zeros((len(rows), len(found)))
    for i, (_, country, state, city, role, _) in enumerate(rows):
        for level in [("country", country, None, None, None), ("state", country, state, None, None),
                      ("city", country, state, city, None), ("role", None, None, None, role)]:
            x[i, where[level]] = 1
    y = np.array([r[-1] for r in rows])
    centred = x - x.mean(0)
    effects = np.linalg.solve(centred.T @ centred + np.eye(len(found)), centred.T @ (y - y.mean()))
    assert [r.effect for r in found] == pytest.approx(effects, abs=1e-5)
    assert found[0].base == pytest.approx(y.mean() - x.mean(0) @ effects, abs=1e-5)
    assert [r.n for r in found] == x.sum(0).tolist()


def test_no_usable_row_gives_no_factors(spark):
    assert S.pay_factors(spark.createDataFrame([], ROWS)).isEmpty()


def test_nine_of_ten_salaries_lie_in_their_range(spark, sf_dir, tmp_path):
    ranges = survey.salary_ranges(spark, sf_dir, out_dir=str(tmp_path))
    assert ranges.count() == read_table(spark, sf_dir, "salary_test").count()
    assert ranges.where("NOT (0 <= low AND low <= high AND high < double('inf'))").isEmpty()
    report = spark.read.parquet(f"{tmp_path}/report").first()
    spread = read_table(spark, sf_dir, "salary_train").where("salary_average < double('inf')").agg(
        F.percentile("salary_average", F.array(F.lit(0.05), F.lit(0.95)))).first()[0]
    assert 0.85 <= report.share_inside <= 0.95 and report.mean_width < spread[1] - spread[0]


def test_chart_repeats_the_views_it_draws(spark, sf_dir):
    drawn = {}
    for r in competition.distribution_chart(spark, sf_dir).collect():
        drawn.setdefault(r.panel, {})[r["item"]] = (r.x, r.y)
    scored = competition.results(spark, sf_dir, keep_raw=True).where("rmspe_raw IS NOT NULL")
    box = scoring.box_stats(scored).first()
    assert drawn["histogram"] == {str(r.bin): (r.lo, r.n) for r in scoring.rmspe_histogram(scored).collect()}
    assert drawn["marker"] == {"baseline": (25.0, None), "median": (box["median"], None)}
    assert drawn["box"] == {c: (None, box[c]) for c in ("q1", "median", "q3", "lower_whisker", "upper_whisker")}
    assert len(drawn.get("outlier", {})) == box.outliers
    assert drawn["rank"] == {r.student_id: (r["rank"], r.rmspe_raw) for r in scored.collect()}
    assert drawn["grade"] == {r.grade: (None, r.pct) for r in competition.grade_distribution(spark, sf_dir).collect()}


def test_chart_without_scores_shows_the_baseline(spark, small_dir):
    nobody = competition.results(spark, small_dir, keep_raw=True).where("false")
    assert [tuple(r) for r in scoring.distribution_chart(nobody, 30.0).collect()] == [("marker", "baseline", 30.0, None)]


def test_transcript_joins_both_parts_of_the_course(spark, small_dir):
    lines = {r.student_id: r for r in course_reports.student_transcript(spark, small_dir).collect()}
    scores = {r.student_id: r for r in competition.results(spark, small_dir).collect()}
    rates = {}
    for r in exercises.grade_answers(spark, small_dir).collect():
        rates.setdefault(r.student_id, {})[r.question] = r
    uploaded = {r[0] for r in read_table(spark, small_dir, "submissions").select("student_id").distinct().collect()}
    assert lines.keys() == rates.keys() | uploaded
    for who, line in lines.items():
        own, score = rates.get(who, {}), scores.get(who)
        assert [line[f"q{i}_pct"] for i in range(1, 6)] == [own[f"q{i}"].pct if f"q{i}" in own else None for i in range(1, 6)]
        assert (line.rmspe, line["rank"]) == ((score.rmspe, score["rank"]) if score else (None, None))
        total = sum(r.total for r in own.values())
        assert line.answers_pct == (pytest.approx(100 * sum(r.passed for r in own.values()) / total, abs=0.0051) if total else None)
