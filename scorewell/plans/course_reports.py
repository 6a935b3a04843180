"""Reports that join several course tables: where predictions and answers fail,
what the entrants know together, and how salaries follow their country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.functions import grades
from scorewell.functions.metrics import rmspe
from scorewell.operators import scoring, standings
from scorewell.operators import series as SR
from scorewell.operators.joins import in_bounded_tasks
from scorewell.plans import competition, exercises
from scorewell.plans.salary_features import salary_medians
from scorewell.session import run_folder
from scorewell.sources.sinks import write_table
from scorewell.sources.tables import nan_to_null, read_table
from scorewell.streaming.uploads import latest_view, upload_entries



def daily_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard at the end of every day with uploads, with each entrant's climb or fall."""
    return standings.daily_standings(scoring.matched_uploads(
        read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "salary_truth")))


def copied_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of entrants whose latest predictions agree, and on how many test rows."""
    uploads = in_bounded_tasks(read_table(spark, data_dir, "submissions"), "ID").withColumn("delivery", F.lit(0).cast("long"))
    current = latest_view(upload_entries(uploads)).where("salary_average IS NOT NULL")
    asked = read_table(spark, data_dir, "salary_test").select("ID")
    return standings.copied_predictions(current.join(asked, "ID", "left_semi").select("student_id", "ID", "salary_average"))


def student_transcript(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """One line per student over both parts of the course: answers and competition.

    Students who took part in only one of them have nulls for the other.
    """
    questions = ["q1", "q2", "q3", "q4", "q5"]
    answers = read_table(spark, data_dir, "student_answers").where(F.col("question").isin(questions))
    everyone = answers.select("student_id").union(read_table(spark, data_dir, "submissions").select("student_id")).distinct()
    rates = exercises.grade_answers(spark, data_dir).groupBy("student_id").agg(
        *(F.max(F.when(F.col("question") == q, F.col("pct"))).alias(f"{q}_pct") for q in questions),
        F.bround(100.0 * F.sum("passed") / F.sum("total"), 2).alias("answers_pct"))
    scores = competition.score_submissions(spark, data_dir, **rules).select(
        "student_id", "rmspe", "rank", grades.grade_label(F.col("tier")).alias("grade"))
    return everyone.join(rates, "student_id", "left").join(scores, "student_id", "left")


def state_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median salary of every state beside the yearly figures of its country.

    Records of one nation are averaged per year. A state whose country has no
    record keeps one row, without a year.
    """
    nations = SR.resample_yearly(SR.parse_nations(read_table(spark, data_dir, "national_series")))
    figures = list(SR.SERIES_FIELDS.values())
    yearly = nations.groupBy(F.col("name").alias("country"), "year").agg(*(F.avg(c).alias(c) for c in figures))
    return salary_medians(spark, data_dir).join(yearly, "country", "left").select(
        "country", "state", "year", "median_salary", "n", *figures)


def answer_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors in captured answers per question, with the students they hit.

    An error is named at the start of an answer's last line, below any
    traceback. Blank answers count as 'no answer'; all others only count in
    the question's total.
    """
    answers = read_table(spark, data_dir, "student_answers").where(F.col("question").isin("q1", "q2", "q3", "q4", "q5"))
    named = F.regexp_extract(
        "answer", r"(?:\A|\n)[^\S\n]*([A-Za-z]*(?:Error|Exception|Warning))[^\S\n]*(?::[^\n]*)?\s*\z", 1)
    blank = F.col("answer").isNull() | ~F.col("answer").rlike(r"\S")
    typed = answers.withColumn("error_type", F.when(blank, "no answer").when(named != "", named))
    found = typed.groupBy("question", "error_type").agg(
        F.count("*").alias("answers"), F.count_distinct(F.when(F.col("error_type").isNotNull(), F.col("student_id"))).alias("students"))
    # One row per question.
    totals = found.groupBy("question").agg(F.sum("answers").alias("total"))
    return found.where("error_type IS NOT NULL").join(totals, "question").select(
        "question", "error_type", "answers", "students", (F.col("answers") / F.col("total")).alias("share"))


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSPE and bias of every entrant per country and per role of the predicted rows.

    ``bias`` is the mean signed error in percent of the truth; like RMSPE it is
    null where a prediction is missing.
    """
    uploads = in_bounded_tasks(read_table(spark, data_dir, "submissions"), "ID")
    matched = scoring.matched_uploads(uploads, read_table(spark, data_dir, "salary_truth"), time_col=None)
    places = read_table(spark, data_dir, "salary_test").select("ID", "country", "role")
    segment = lambda c: F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value"))
    rows = matched.join(places, "ID").select(
        "student_id", "pred", "truth", F.explode(F.array(segment("country"), segment("role"))).alias("segment"))
    off = F.when(F.col("truth") != 0, (F.col("pred") - F.col("truth")) / F.col("truth"))
    return rows.groupBy("student_id", "segment.dimension", "segment.value").agg(
        F.count("*").alias("n"), rmspe("truth", "pred").alias("rmspe"),
        F.when(~F.bool_or(F.col("pred").isNull()), 100 * F.avg(off)).alias("bias"))


def entrant_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean and median of all entrants' latest predictions for every test row.

    An entrant counts once per row, with the prediction uploaded last. The
    table ``report`` below ``out_dir`` holds the RMSPE of both and of the best
    entrant.
    """
    subs, truth = read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "salary_truth")
    # Within one upload the largest of repeated predictions counts; nulls sort lowest.
    latest = subs.groupBy("student_id", "ID").agg(
        F.max(F.struct("submitted_at", nan_to_null("salary_average").alias("value")))["value"].alias("value"))
    combined = latest.where("value IS NOT NULL").groupBy("ID").agg(
        F.count("*").alias("entrants"), F.avg("value").alias("mean_prediction"), F.median("value").alias("median_prediction"))
    out = read_table(spark, data_dir, "salary_test").select("ID").join(combined, "ID", "left").select(
        "ID", F.coalesce("entrants", F.lit(0)).alias("entrants"), "mean_prediction", "median_prediction")
    folder = out_dir or run_folder(spark, "entrant_ensemble")
    written = write_table(out, f"{folder}/predictions")
    scored = written.where("entrants > 0").join(truth, "ID")
    best = scoring.score_entrants(subs, truth, keep_raw=True).agg(F.min("rmspe_raw").alias("rmspe"))
    report = [scored.agg(rmspe("salary_average", f"{c}_prediction").alias("rmspe")).select(F.lit(c).alias("name"), "rmspe")
              for c in ("mean", "median")]
    write_table(report[0].unionAll(report[1]).unionAll(best.select(F.lit("best entrant"), "rmspe")), f"{folder}/report")
    return written


def rule_change_impact(spark: SparkSession, data_dir: str, baseline: float = grades.DEFAULT_BASELINE,
                       deadline: str = grades.DEFAULT_DEADLINE, new_baseline: float = 20.0,
                       new_deadline: str = "2026-03-12 23:59:59") -> DataFrame:
    """Scores of every entrant under the standing and under new competition rules.

    ``verdict_changed`` marks entrants who beat only one of the baselines,
    ``late_changed`` those who are late for only one of the deadlines.
    """
    matched = scoring.matched_uploads(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "salary_truth"))
    stats = scoring.entrant_stats(matched)
    raw = F.col("rmspe_raw")
    late = lambda limit: F.col("last_upload") > F.lit(limit).cast("timestamp_ntz")
    score = lambda base: grades.baseline_ratio(raw, base)
    penalty = lambda limit: F.bround(grades.penalty_rmspe(
        raw, F.col("any_negative"), F.col("any_out_of_range"), late(limit), F.col("constant")), 4)
    return stats.select(
        "student_id", F.bround(score(baseline), 4).alias("competition_score"),
        F.bround(score(new_baseline), 4).alias("new_competition_score"), penalty(deadline).alias("penalty_rmspe"),
        penalty(new_deadline).alias("new_penalty_rmspe"),
        F.coalesce((score(baseline) < 1) != (score(new_baseline) < 1), F.lit(False)).alias("verdict_changed"),
        (late(deadline) != late(new_deadline)).alias("late_changed"))


# DuckDB references -------------------------------------------------------------

ANSWER_ERRORS_SQL = r"""
WITH l AS (
  SELECT question, student_id,
    list_filter(string_split(coalesce(answer, ''), chr(10)), lambda x: regexp_matches(x, '\S'))[-1] AS last_line
  FROM student_answers WHERE question IN ('q1', 'q2', 'q3', 'q4', 'q5')
), t AS (
  SELECT *, regexp_replace(split_part(last_line, ':', 1), '^\s+|\s+$', '', 'g') AS head FROM l
), e AS (
  SELECT question, student_id, CASE WHEN last_line IS NULL THEN 'no answer'
    WHEN regexp_full_match(head, '[A-Za-z]*(Error|Exception|Warning)') THEN head END AS error_type
  FROM t
)
SELECT question, error_type, count(*) AS answers, count(DISTINCT student_id) AS students,
  count(*) / (SELECT count(*) FROM e a WHERE a.question = e.question) AS share
FROM e WHERE error_type IS NOT NULL GROUP BY question, error_type
"""

SEGMENT_ERRORS_SQL = """
WITH m AS (
  SELECT s.student_id, t.salary_average AS truth, x.country, x.role,
    CASE WHEN isnan(s.salary_average) THEN NULL ELSE s.salary_average END AS pred
  FROM submissions s JOIN salary_truth t USING (ID) JOIN salary_test x USING (ID)
), d AS (
  SELECT student_id, truth, pred, 'country' AS dimension, country AS value FROM m
  UNION ALL SELECT student_id, truth, pred, 'role', role FROM m
)
SELECT student_id, dimension, value, count(*) AS n,
  CASE WHEN count(pred) < count(*) THEN NULL
    ELSE coalesce(100 * sqrt(avg(pow((truth - pred) / truth, 2)) FILTER (truth <> 0)), 0) END AS rmspe,
  CASE WHEN count(pred) = count(*) THEN 100 * avg((pred - truth) / truth) FILTER (truth <> 0) END AS bias
FROM d GROUP BY student_id, dimension, value
"""

ENTRANT_ENSEMBLE_SQL = """
WITH v AS (
  SELECT student_id, ID, CASE WHEN isnan(salary_average) THEN NULL ELSE salary_average END AS value,
    rank() OVER (PARTITION BY student_id, ID ORDER BY submitted_at DESC) AS age
  FROM submissions
), c AS (SELECT student_id, ID, max(value) AS value FROM v WHERE age = 1 GROUP BY student_id, ID)
SELECT t.ID, count(value) AS entrants, avg(value) AS mean_prediction, median(value) AS median_prediction
FROM salary_test t LEFT JOIN c USING (ID) GROUP BY t.ID
"""

DAILY_STANDINGS_SQL = """
WITH m AS (
  SELECT s.student_id, s.submitted_at::DATE AS day, t.salary_average AS y,
    CASE WHEN isnan(s.salary_average) THEN NULL ELSE s.salary_average END AS p
  FROM submissions s JOIN salary_truth t USING (ID)
), e AS (
  SELECT d.day, m.student_id, CASE WHEN bool_or(p IS NULL) THEN NULL WHEN count_if(y <> 0) = 0 THEN 0
      ELSE 100 * sqrt(sum(((y - p) / y) ** 2) FILTER (y <> 0) / count_if(y <> 0)) END AS exact
  FROM (SELECT DISTINCT day FROM m) d JOIN m ON m.day <= d.day GROUP BY ALL
), r AS (SELECT *, rank() OVER (PARTITION BY day ORDER BY exact NULLS LAST) AS rank FROM e)
SELECT day, student_id, round_even(exact, 4) AS rmspe, rank,
  lag(rank) OVER (PARTITION BY student_id ORDER BY day) - rank AS rank_change FROM r
"""

COPIED_PREDICTIONS_SQL = """
WITH ranked AS (
  SELECT student_id, ID, rank() OVER (PARTITION BY student_id, ID ORDER BY submitted_at DESC) AS r,
    CASE WHEN isnan(salary_average) THEN NULL ELSE salary_average END AS p
  FROM submissions
), c AS (
  SELECT student_id, ID, max(p) AS p FROM ranked WHERE r = 1 AND ID IN (SELECT ID FROM salary_test) GROUP BY ALL HAVING max(p) IS NOT NULL
), n AS (SELECT student_id, count(*) AS n FROM c GROUP BY ALL)
SELECT a.student_id AS student_a, b.student_id AS student_b, count(*) AS identical, least(any_value(x.n), any_value(y.n)) AS smaller,
  count(*) / least(any_value(x.n), any_value(y.n)) AS share
FROM c a JOIN c b ON a.ID = b.ID AND a.p = b.p AND a.student_id < b.student_id
  JOIN n x ON x.student_id = a.student_id JOIN n y ON y.student_id = b.student_id
GROUP BY ALL
"""
