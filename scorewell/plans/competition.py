"""Competition jobs over the uploads and the hidden truth.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
publish tables write them below the session's shared folder and return the
written copy, so later views never recompute the scoring join. Jobs that
grade entrants take ``baseline`` (the RMSPE to beat) and ``deadline``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.functions import grades
from scorewell.operators import scoring, standings
from scorewell.operators.joins import in_bounded_tasks
from scorewell.session import run_folder
from scorewell.sources.sinks import write_csv, write_table
from scorewell.sources.tables import read_table

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "salary_truth")


def results(spark: SparkSession, data_dir: str, keep_raw: bool = False, **rules) -> DataFrame:
    subs, truth = _inputs(spark, data_dir)
    return scoring.score_entrants(subs, truth, keep_raw=keep_raw, **rules)


def score_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None, **rules) -> DataFrame:
    """Score every entrant and write the per-entrant results table.

    Entrants with no matched row are left out and listed in a table of their own.
    """
    subs, truth = _inputs(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "score_submissions")
    unmatched = scoring.unmatched_entrants(subs, truth)
    written = write_table(scoring.score_entrants(subs, truth, **rules), f"{out_dir}/results")
    skipped = write_table(unmatched, f"{out_dir}/unmatched_entrants").count()
    if skipped:
        log.warning("%d entrants have no predicted ID in the truth; see %s/unmatched_entrants", skipped, out_dir)
    return written


def leaderboard(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    return scoring.leaderboard(results(spark, data_dir, **rules), top_n=10)



def detailed_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None, **rules) -> DataFrame:
    """The complete leaderboard, formatted, and written as CSV in order of rank."""
    folder = out_dir or run_folder(spark, "detailed_leaderboard")
    board = write_table(scoring.detailed_leaderboard(results(spark, data_dir, **rules)), f"{folder}/board")
    # One row per entrant, in one file so that its order lasts.
    write_csv(board.orderBy("rank", "student_id"), f"{folder}/csv", single_file=True)
    return board


def performance_summary(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    return scoring.performance_summary(results(spark, data_dir, **rules))


def grade_distribution(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    return scoring.grade_distribution(results(spark, data_dir, **rules))


def entrant_report(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    return scoring.entrant_report(results(spark, data_dir, **rules))


def performance_comparison(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    return scoring.performance_comparison(results(spark, data_dir, **rules))


def unmatched_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.unmatched_entrants(*_inputs(spark, data_dir))


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.prediction_metrics(*_inputs(spark, data_dir))


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.prediction_profile(read_table(spark, data_dir, "submissions"))


def select_best_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.select_best_upload(*_inputs(spark, data_dir))


def rmspe_histogram(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    return scoring.rmspe_histogram(results(spark, data_dir, keep_raw=True, **rules))


def rmspe_box_stats(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    return scoring.box_stats(results(spark, data_dir, keep_raw=True, **rules))


def distribution_chart(spark: SparkSession, data_dir: str, baseline: float = grades.DEFAULT_BASELINE,
                       out_dir: str | None = None, **rules) -> DataFrame:
    """All data of the score distribution's figure; the results behind it are written once."""
    scored = results(spark, data_dir, keep_raw=True, baseline=baseline, **rules)
    return scoring.distribution_chart(write_table(scored, f"{out_dir or run_folder(spark, 'distribution_chart')}/results"), baseline)


def rank_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far chance alone could move each entrant's score and place."""
    subs, truth = _inputs(spark, data_dir)
    return standings.rank_certainty(scoring.matched_uploads(in_bounded_tasks(subs, "ID"), truth, time_col=None))


def upload_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.upload_trend(*_inputs(spark, data_dir))


def upload_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    subs, truth = _inputs(spark, data_dir)
    return scoring.upload_timeline(in_bounded_tasks(subs, "ID"), in_bounded_tasks(truth, "ID", beside=subs))


def scoring_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None, **rules) -> DataFrame:
    """The whole dashboard: results, leaderboard, summary, grade distribution,
    reports and a CSV export, returning the one-row quick summary.

    The results are written once and every view reads the written copy.
    """
    subs, truth = _inputs(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "scoring_dashboard")
    res = write_table(scoring.score_entrants(subs, truth, **rules), f"{out_dir}/results")
    write_table(scoring.leaderboard(res, top_n=10), f"{out_dir}/leaderboard")
    write_table(scoring.performance_summary(res), f"{out_dir}/performance_summary")
    write_table(scoring.grade_distribution(res), f"{out_dir}/grade_distribution")
    write_table(scoring.entrant_report(res), f"{out_dir}/entrant_reports")
    write_csv(res.orderBy(F.col("rmspe").asc_nulls_last(), "student_id"),
              f"{out_dir}/results_csv", single_file=True)
    return scoring.quick_summary(res)


# DuckDB reference for the per-entrant results (tables as views by name).
SCORE_SUBMISSIONS_SQL = """
WITH m AS (
  SELECT s.student_id, CASE WHEN isnan(s.salary_average) THEN NULL ELSE s.salary_average END AS p,
         t.salary_average AS y, s.submitted_at AS ts
  FROM submissions s JOIN salary_truth t ON s.ID = t.ID
), a AS (
  SELECT student_id,
    CASE WHEN bool_or(p IS NULL) THEN NULL
         WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 0.0
         ELSE 100 * sqrt(sum(CASE WHEN y <> 0 THEN ((y - p) / y) ^ 2 END)
                         / count(*) FILTER (WHERE y <> 0)) END AS r,
    count(*) AS n, avg(p) AS av, stddev_pop(p) AS sd,
    bool_or(p < 0) AS neg, bool_or(p > 1000000 OR p < 1000) AS oor,
    max(ts) > TIMESTAMP '2026-03-14 23:59:59' AS late, min(p) = max(p) AS const
  FROM m GROUP BY student_id
), k AS (
  SELECT *, rank() OVER (ORDER BY r ASC NULLS LAST) AS rk, count(r) OVER () AS scored FROM a
)
SELECT student_id, round_even(r, 4) AS rmspe, CAST(rk AS INTEGER) AS rank,
  CASE WHEN r IS NOT NULL THEN round_even(100.0 * (rk - 1) / scored, 2) END AS percentile,
  round_even(r / 25.0, 4) AS competition_score,
  CASE WHEN r IS NULL THEN NULL WHEN r <= 10 THEN 1 WHEN r <= 15 THEN 2 WHEN r <= 20 THEN 3
       WHEN r <= 25 THEN 4 WHEN r <= 30 THEN 5 WHEN r <= 35 THEN 6 ELSE 7 END AS tier,
  round_even(r * (CASE WHEN neg THEN 1.1 ELSE 1 END) * (CASE WHEN oor THEN 1.05 ELSE 1 END)
             * (CASE WHEN late THEN 1.15 ELSE 1 END) * (CASE WHEN const THEN 1.2 ELSE 1 END), 4)
    AS penalty_rmspe,
  CASE WHEN r IS NOT NULL THEN round_even(greatest(0, 100 - r), 2) END AS inverse_score,
  n AS num_predictions, round_even(av, 2) AS avg_prediction, round_even(sd, 2) AS std_prediction
FROM k
"""

LEADERBOARD_SQL = f"""
WITH res AS ({SCORE_SUBMISSIONS_SQL})
SELECT rank, student_id, rmspe AS rmspe_pct,
  CASE tier WHEN 1 THEN 'A+' WHEN 2 THEN 'A' WHEN 3 THEN 'B+' WHEN 4 THEN 'B' WHEN 5 THEN 'C+'
            WHEN 6 THEN 'C' WHEN 7 THEN 'F' END AS grade,
  percentile, competition_score AS vs_baseline
FROM res ORDER BY rmspe ASC NULLS LAST, student_id LIMIT 10
"""

UNMATCHED_ENTRANTS_SQL = """
SELECT student_id, count(*) AS rows FROM submissions s
GROUP BY student_id
HAVING count(*) FILTER (WHERE ID IN (SELECT ID FROM salary_truth)) = 0
"""

PREDICTION_PROFILE_SQL = """
WITH s AS (SELECT student_id, CASE WHEN isnan(salary_average) THEN NULL ELSE salary_average END AS p
           FROM submissions)
SELECT student_id, count(*) AS rows, count(p) AS n, avg(p) AS mean, stddev_pop(p) AS std_pop,
       min(p) AS min, max(p) AS max
FROM s GROUP BY student_id
"""

PREDICTION_METRICS_SQL = """
WITH m AS (
  SELECT s.student_id, s.salary_average AS p, t.salary_average AS y
  FROM submissions s JOIN salary_truth t ON s.ID = t.ID
  WHERE s.salary_average IS NOT NULL AND NOT isnan(s.salary_average)
)
SELECT student_id, count(*) AS n, sum((y - p) ^ 2) AS sse, avg((y - p) ^ 2) AS mse,
  sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
  CASE WHEN var_pop(y) <> 0 THEN 1 - avg((y - p) ^ 2) / var_pop(y) END AS r2
FROM m GROUP BY student_id
"""

GRADE_DISTRIBUTION_SQL = f"""
WITH res AS ({SCORE_SUBMISSIONS_SQL}), c AS (
  SELECT tier, count(*) AS entrants FROM res WHERE tier IS NOT NULL GROUP BY tier)
SELECT CAST(tier AS INTEGER) AS tier,
  CASE tier WHEN 1 THEN 'A+' WHEN 2 THEN 'A' WHEN 3 THEN 'B+' WHEN 4 THEN 'B' WHEN 5 THEN 'C+'
            WHEN 6 THEN 'C' WHEN 7 THEN 'F' END AS grade,
  entrants, round_even(100.0 * entrants / sum(entrants) OVER (), 2) AS pct
FROM c ORDER BY tier
"""

PERFORMANCE_COMPARISON_SQL = f"""
WITH res AS ({SCORE_SUBMISSIONS_SQL})
SELECT student_id, rank, rmspe, percentile, competition_score,
  CASE WHEN rmspe IS NULL THEN NULL WHEN competition_score < 1 THEN 'better'
       WHEN competition_score > 1 THEN 'worse' ELSE 'equal' END AS baseline_class,
  rmspe IS NOT NULL AND row_number() OVER (ORDER BY rmspe ASC NULLS LAST, student_id) = 1 AS is_best,
  rmspe IS NOT NULL AND row_number() OVER (ORDER BY rmspe DESC NULLS LAST, student_id) = 1 AS is_worst
FROM res
"""

ENTRANT_REPORT_SQL = f"""
WITH res AS ({SCORE_SUBMISSIONS_SQL})
SELECT student_id, rank, count(*) OVER () AS of_n,
  CASE tier WHEN 1 THEN 'A+' WHEN 2 THEN 'A' WHEN 3 THEN 'B+' WHEN 4 THEN 'B' WHEN 5 THEN 'C+'
            WHEN 6 THEN 'C' WHEN 7 THEN 'F' END AS grade,
  CASE WHEN competition_score < 1 THEN 'Better' ELSE 'Worse' END AS verdict,
  coalesce(penalty_rmspe > rmspe, false) AS penalised,
  (SELECT count(*) FROM res r2 WHERE r2.rmspe < res.rmspe) AS better_peers,
  (SELECT count(*) FROM res r2 WHERE r2.rmspe > res.rmspe) AS worse_peers,
  CASE WHEN rmspe > (SELECT median(rmspe) FROM res) THEN 'above' ELSE 'below' END AS vs_median
FROM res
"""

SELECT_BEST_UPLOAD_SQL = """
WITH m AS (
  SELECT s.student_id, s.submitted_at, CASE WHEN isnan(s.salary_average) THEN NULL ELSE s.salary_average END AS p,
         t.salary_average AS y
  FROM submissions s JOIN salary_truth t ON s.ID = t.ID
), u AS (
  SELECT student_id, submitted_at,
    CASE WHEN bool_or(p IS NULL) THEN NULL
         WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 0.0
         ELSE 100 * sqrt(sum(CASE WHEN y <> 0 THEN ((y - p) / y) ^ 2 END)
                         / count(*) FILTER (WHERE y <> 0)) END AS r
  FROM m GROUP BY student_id, submitted_at
)
SELECT student_id, arg_min(submitted_at, (r, submitted_at)) FILTER (WHERE r IS NOT NULL) AS best_submitted_at,
  min(r) AS rmspe, count(*) AS uploads
FROM u GROUP BY student_id HAVING min(r) IS NOT NULL
"""

UPLOAD_TREND_SQL = """
WITH m AS (
  SELECT s.student_id, s.submitted_at, CASE WHEN isnan(s.salary_average) THEN NULL ELSE s.salary_average END AS p,
         t.salary_average AS y
  FROM submissions s JOIN salary_truth t ON s.ID = t.ID
), u AS (
  SELECT student_id, submitted_at, count(*) AS rows,
    CASE WHEN bool_or(p IS NULL) THEN NULL
         WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 0.0
         ELSE 100 * sqrt(sum(CASE WHEN y <> 0 THEN ((y - p) / y) ^ 2 END)
                         / count(*) FILTER (WHERE y <> 0)) END AS rmspe
  FROM m GROUP BY student_id, submitted_at
)
SELECT student_id, submitted_at,
  CAST(row_number() OVER (PARTITION BY student_id ORDER BY submitted_at) AS INTEGER) AS upload_no,
  rows, rmspe,
  rmspe - last_value(rmspe IGNORE NULLS) OVER (PARTITION BY student_id ORDER BY submitted_at
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change,
  submitted_at > TIMESTAMP '2026-03-14 23:59:59' AS late
FROM u
"""

UPLOAD_TIMELINE_SQL = """
SELECT student_id, CAST(submitted_at AS DATE) AS day, count(DISTINCT submitted_at) AS uploads,
  count(*) AS rows, count(*) FILTER (WHERE ID IN (SELECT ID FROM salary_truth)) AS matched,
  count(*) FILTER (WHERE submitted_at > TIMESTAMP '2026-03-14 23:59:59') / count(*) AS late_share
FROM submissions GROUP BY student_id, CAST(submitted_at AS DATE)
"""

RMSPE_BOX_STATS_SQL = """
WITH m AS (
  SELECT s.student_id, CASE WHEN isnan(s.salary_average) THEN NULL ELSE s.salary_average END AS p,
         t.salary_average AS y
  FROM submissions s JOIN salary_truth t ON s.ID = t.ID
), a AS (
  SELECT student_id,
    CASE WHEN bool_or(p IS NULL) THEN NULL
         WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 0.0
         ELSE 100 * sqrt(sum(CASE WHEN y <> 0 THEN ((y - p) / y) ^ 2 END)
                         / count(*) FILTER (WHERE y <> 0)) END AS x
  FROM m GROUP BY student_id
), v AS (SELECT x FROM a WHERE x IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.75) AS q3 FROM v)
SELECT q.n, q.q1, q.med AS median, q.q3,
  (SELECT min(x) FROM v WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max(x) FROM v WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CASE WHEN q.n > 0 THEN (SELECT count(*) FROM v WHERE x < q.q1 - 1.5 * (q.q3 - q.q1)
                                                 OR x > q.q3 + 1.5 * (q.q3 - q.q1)) END AS outliers
FROM q
"""

RMSPE_HISTOGRAM_SQL = """
WITH m AS (
  SELECT s.student_id, CASE WHEN isnan(s.salary_average) THEN NULL ELSE s.salary_average END AS p,
         t.salary_average AS y
  FROM submissions s JOIN salary_truth t ON s.ID = t.ID
), a AS (
  SELECT student_id,
    CASE WHEN bool_or(p IS NULL) THEN NULL
         WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 0.0
         ELSE 100 * sqrt(sum(CASE WHEN y <> 0 THEN ((y - p) / y) ^ 2 END)
                         / count(*) FILTER (WHERE y <> 0)) END AS x
  FROM m GROUP BY student_id
), v AS (SELECT x FROM a WHERE x IS NOT NULL),
e AS (SELECT min(x) AS lo0, max(x) AS hi0, count(*) AS cnt FROM v),
g AS (SELECT CAST(t.b AS INTEGER) AS bin, e.lo0, e.hi0 FROM e, range(1, 21) AS t(b) WHERE e.cnt > 0),
c AS (
  SELECT CASE WHEN e.hi0 = e.lo0 THEN 1
              ELSE least(20, CAST(floor((v.x - e.lo0) / ((e.hi0 - e.lo0) / 20)) AS INTEGER) + 1) END AS bin,
         count(*) AS n
  FROM v, e GROUP BY 1
)
SELECT g.bin,
  CASE WHEN g.hi0 = g.lo0 THEN g.lo0 ELSE g.lo0 + (g.bin - 1) * ((g.hi0 - g.lo0) / 20) END AS lo,
  CASE WHEN g.hi0 = g.lo0 THEN g.lo0 ELSE g.lo0 + g.bin * ((g.hi0 - g.lo0) / 20) END AS hi,
  coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.bin = c.bin
"""

SCORING_DASHBOARD_SQL = f"""
WITH res AS ({SCORE_SUBMISSIONS_SQL})
SELECT (SELECT student_id FROM res WHERE rmspe IS NOT NULL ORDER BY rmspe, student_id LIMIT 1) AS winner,
  min(rmspe) AS winner_rmspe, min(rmspe) AS best_rmspe, median(rmspe) AS median_rmspe,
  max(rmspe) AS worst_rmspe, count(*) FILTER (WHERE competition_score < 1) AS beating_baseline,
  count(*) AS entrants
FROM res
"""

RANK_CERTAINTY_SQL = """
WITH e AS (
  SELECT s.student_id, s.ID, ((t.salary_average - s.salary_average) / t.salary_average) ** 2 AS e
  FROM submissions s JOIN salary_truth t USING (ID) WHERE isfinite(s.salary_average) AND t.salary_average <> 0
), m AS (SELECT student_id, count(*) AS n, count(DISTINCT ID) AS k, avg(e) AS m FROM e GROUP BY ALL
), d AS (SELECT student_id, ID, sum(e - m) AS d FROM e JOIN m USING (student_id) GROUP BY ALL
), s AS (
  SELECT student_id, k, m, sqrt(k / (k - 1) * sum(d ** 2)) / n AS s FROM d JOIN m USING (student_id) WHERE k >= 2 GROUP BY student_id, k, m, n
), r AS (
  SELECT student_id, k AS ids, 100 * sqrt(m) AS rmspe, 100 * sqrt(greatest(0, m - 1.96 * s)) AS low, 100 * sqrt(m + 1.96 * s) AS high FROM s
)
SELECT *, 1 + (SELECT count(*) FROM r o WHERE o.high < r.low) AS best_rank,
  (SELECT count(*) FROM r) - (SELECT count(*) FROM r o WHERE o.low > r.high) AS worst_rank
FROM r
"""
