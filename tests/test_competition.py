"""Competition scoring against DuckDB references and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorewell.operators import scoring
from scorewell.plans import competition as C
from tests.conftest import assert_same_rows, duck

CASES = [
    ("score", C.score_submissions, C.SCORE_SUBMISSIONS_SQL, ["student_id"]),
    ("leaderboard", C.leaderboard, C.LEADERBOARD_SQL, ["student_id"]),
    ("unmatched", C.unmatched_entrants, C.UNMATCHED_ENTRANTS_SQL, ["student_id"]),
    ("profile", C.prediction_profile, C.PREDICTION_PROFILE_SQL, ["student_id"]),
    ("metrics", C.prediction_metrics, C.PREDICTION_METRICS_SQL, ["student_id"]),
    ("grades", C.grade_distribution, C.GRADE_DISTRIBUTION_SQL, ["tier"]),
    ("comparison", C.performance_comparison, C.PERFORMANCE_COMPARISON_SQL, ["student_id"]),
    ("report", C.entrant_report, C.ENTRANT_REPORT_SQL, ["student_id"]),
    ("best_upload", C.select_best_upload, C.SELECT_BEST_UPLOAD_SQL, ["student_id"]),
    ("upload_trend", C.upload_trend, C.UPLOAD_TREND_SQL, ["student_id", "submitted_at"]),
    ("upload_timeline", C.upload_timeline, C.UPLOAD_TIMELINE_SQL, ["student_id", "day"]),
    ("box_stats", C.rmspe_box_stats, C.RMSPE_BOX_STATS_SQL, ["n"]),
    ("histogram", C.rmspe_histogram, C.RMSPE_HISTOGRAM_SQL, ["bin"]),
    ("dashboard", C.scoring_dashboard, C.SCORING_DASHBOARD_SQL, ["entrants"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_dir, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir).sql(sql).df(), key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).sql(sql).df(), key)


def _frames(spark, subs, truth):
    s = spark.createDataFrame(subs, "student_id string, ID long, salary_average double, "
                                    "submitted_at timestamp_ntz")
    t = spark.createDataFrame(truth, "ID long, salary_average double")
    return s, t


def test_rmspe_masks_zero_truth_and_all_zero(spark):
    ts = dt.datetime(2026, 3, 1)
    subs = [("a", 1, 110.0, ts), ("a", 2, 180.0, ts), ("a", 3, 5.0, ts),
            ("z", 3, 5.0, ts)]
    s, t = _frames(spark, subs, [(1, 100.0), (2, 200.0), (3, 0.0)])
    got = {r.student_id: r.rmspe for r in scoring.score_entrants(s, t).collect()}
    assert got == {"a": 10.0, "z": 0.0}


def test_rank_and_percentile_share_ties(spark):
    ts = dt.datetime(2026, 3, 1)
    # Entrant scores 5, 7, 7, 9 (percent errors on a truth of 100).
    subs = [(e, 1, 100.0 + err, ts) for e, err in [("a", 5), ("b", 7), ("c", 7), ("d", 9)]]
    s, t = _frames(spark, subs, [(1, 100.0)])
    got = {r.student_id: (r.rank, r.percentile) for r in scoring.score_entrants(s, t).collect()}
    assert got == {"a": (1, 0.0), "b": (2, 25.0), "c": (2, 25.0), "d": (4, 75.0)}


def test_tier_bounds_are_inclusive(spark):
    from scorewell.functions.grades import tier
    df = spark.createDataFrame([(10.0,), (10.0001,), (35.0,), (35.0001,)], "r double")
    assert [r.t for r in df.select(tier(F.col("r")).alias("t")).collect()] == [1, 2, 6, 7]


def test_penalties_compound(spark):
    late = dt.datetime(2026, 3, 15)
    # All four factors on a base RMSPE of 10, through the expression itself.
    from scorewell.functions.grades import penalty_rmspe
    df = spark.createDataFrame([(10.0, True, True, True, True), (10.0, False, False, False, False)],
                               "r double, a boolean, b boolean, c boolean, d boolean")
    out = [round(x.p, 6) for x in df.select(penalty_rmspe(
        F.col("r"), F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("p")).collect()]
    assert out == [round(10 * 1.1 * 1.05 * 1.15 * 1.2, 6), 10.0]
    on_deadline = dt.datetime(2026, 3, 14, 23, 59, 59)
    subs = [("a", 1, 1000.0, on_deadline), ("a", 2, 1000000.0, on_deadline)]
    s, t = _frames(spark, subs, [(1, 1000.0), (2, 1000000.0)])
    row = scoring.score_entrants(s, t).collect()[0]
    assert row.penalty_rmspe == row.rmspe == 0.0
    subs = [("b", 1, 900.0, late)]
    s, t = _frames(spark, subs, [(1, 1000.0)])
    row = scoring.score_entrants(s, t).collect()[0]
    assert row.penalty_rmspe == pytest.approx(10.0 * 1.05 * 1.15 * 1.2)


def test_first_entrant_unmatched_does_not_shift_scores(spark):
    ts = dt.datetime(2026, 3, 1)
    subs = [("a", 99, 1.0, ts), ("b", 1, 110.0, ts), ("c", 1, 120.0, ts)]
    s, t = _frames(spark, subs, [(1, 100.0)])
    got = {r.student_id: r.rmspe for r in scoring.score_entrants(s, t).collect()}
    assert got == {"b": 10.0, "c": 20.0}
    assert [r.student_id for r in scoring.unmatched_entrants(s, t).collect()] == ["a"]


def test_null_prediction_ranks_last(spark):
    ts = dt.datetime(2026, 3, 1)
    subs = [("a", 1, float("nan"), ts), ("b", 1, 110.0, ts), ("c", 1, None, ts)]
    s, t = _frames(spark, subs, [(1, 100.0)])
    got = {r.student_id: (r.rmspe, r.rank, r.percentile)
           for r in scoring.score_entrants(s, t).collect()}
    assert got == {"b": (10.0, 1, 0.0), "a": (None, 2, None), "c": (None, 2, None)}


def test_missing_prediction_column_is_rejected(spark):
    s = spark.createDataFrame([("a", 1)], "student_id string, ID long")
    t = spark.createDataFrame([(1, 1.0)], "ID long, salary_average double")
    with pytest.raises(ValueError):
        scoring.score_entrants(s, t)


def test_histogram_has_all_bins_and_closed_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 10]], "rmspe_raw double")
    rows = scoring.rmspe_histogram(df).collect()
    assert len(rows) == 20 and sum(r.n for r in rows) == 4 and rows[-1].n == 1
    same = spark.createDataFrame([(3.0,), (3.0,)], "rmspe_raw double")
    rows = scoring.rmspe_histogram(same).collect()
    assert rows[0].n == 2 and all(r.lo == r.hi == 3.0 for r in rows)


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]], "rmspe_raw double")
    r = scoring.box_stats(df).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 4.0, 1)


def test_dashboard_quick_summary(spark, sf_dir):
    row = C.scoring_dashboard(spark, sf_dir).collect()[0]
    res = C.score_submissions(spark, sf_dir).toPandas()
    assert row.entrants == len(res)
    assert row.best_rmspe == res.rmspe.min()
    assert row.winner == res.sort_values(["rmspe", "student_id"]).student_id.iloc[0]


def test_uploads_without_a_prediction_column_are_rejected(spark, small_dir, tmp_path):
    for table in ("submissions", "salary_truth"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        (rows.drop("salary_average") if table == "submissions" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(ValueError, match="salary_average"):
        C.score_submissions(spark, str(tmp_path))


def test_baseline_and_deadline_are_parameters(spark, small_dir):
    usual = C.results(spark, small_dir).toPandas().set_index("student_id")
    strict = C.results(spark, small_dir, baseline=5.0, deadline="2026-03-02 00:00:00").toPandas().set_index("student_id")
    assert (usual.rmspe.dropna() == strict.rmspe[usual.rmspe.dropna().index]).all()
    assert not usual.equals(strict)


def test_summary_of_hand_made_results(spark):
    # Made-up results; the last entrant has no usable score.
    rows = [("a", 8.0, 1, 0.32), ("b", 20.0, 4, 0.8), ("c", 50.0, 7, 2.0), ("d", 25.0, 4, 1.0), ("e", None, None, None)]
    results = spark.createDataFrame(rows, "student_id string, rmspe double, tier int, competition_score double")
    found = scoring.performance_summary(results).first()
    assert (found.total_students, found.best_rmspe, found.worst_rmspe) == (5, 8.0, 50.0)
    assert (found.median_rmspe, found.mean_rmspe) == (22.5, 25.75)
    assert found.std_rmspe == pytest.approx((sum((x - 25.75) ** 2 for x in (8, 20, 50, 25)) / 3) ** 0.5)
    assert (found.above_baseline, found.below_baseline) == (1, 2)
    assert found.grade_distribution == {1: 1, 4: 2, 7: 1}
