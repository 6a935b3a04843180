"""Survey jobs: a clean training table, doubtful salaries, what places and roles
add to a salary, and ranges instead of single predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.operators import survey as S
from scorewell.operators.features import unit_hash
from scorewell.operators.salary_ridge import SalaryRidge
from scorewell.plans.salary_features import STATE_COLUMNS_10
from scorewell.session import run_folder
from scorewell.sources.sinks import write_table
from scorewell.sources.tables import read_table


def clean_survey(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survey rows with uniform texts, once per ID.

    Rows with a finite salary are written to ``training`` below ``out_dir``,
    all others to ``quarantine``.
    """
    folder = out_dir or run_folder(spark, "clean_survey")
    cleaned = write_table(S.clean_survey(read_table(spark, data_dir, "salary_train")), f"{folder}/survey")
    write_table(cleaned.where("usable").drop("usable"), f"{folder}/training")
    write_table(cleaned.where("NOT usable").drop("usable"), f"{folder}/quarantine")
    return cleaned


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_survey(spark, data_dir).where("usable").drop("usable")


def suspect_salaries(spark: SparkSession, data_dir: str, times: float = 5.0) -> DataFrame:
    """Salaries that no other row makes likely, such as those with a slipped decimal point."""
    return S.suspect_salaries(_usable(spark, data_dir), times)


def pay_factors(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """What every country, state, city and role adds to a salary, all else equal."""
    return S.pay_factors(_usable(spark, data_dir), alpha)


def salary_ranges(spark: SparkSession, data_dir: str, out_dir: str | None = None, share: float = 0.9,
                  held_out: float = 0.25, seed: int = 42) -> DataFrame:
    """``ID, low, high``: a range for every test row that holds ``share`` of the true salaries.

    A ridge model of log salaries is fitted on part of the survey. Its errors
    on the other part, salaries of zero included, say how far a range must
    reach to either side. The table ``report`` below ``out_dir`` holds the
    share of truths in their range and the mean width.
    """
    salary = F.col("salary_average")
    rows = S.one_row_per_id(read_table(spark, data_dir, "salary_train")).where(F.abs(salary) < float("inf"))
    rows = rows.withColumns({"log": F.when(salary > 0, F.ln(salary)), "held": unit_hash("ID", seed) < held_out})
    model = SalaryRidge.fit(rows.where("NOT held"), read_table(spark, data_dir, "cost_of_living"), STATE_COLUMNS_10, label="log")
    off = F.coalesce("log", F.lit(float("-inf"))) - F.col("expected")
    tails = F.array(F.lit((1 - share) / 2), F.lit((1 + share) / 2))
    below, above = model.predict(rows.where("held"), "expected").agg(F.percentile_approx(off, tails, F.lit(100_000))).first()[0] or (-1.0, 1.0)
    asked = model.predict(read_table(spark, data_dir, "salary_test"), "expected")
    folder = out_dir or run_folder(spark, "salary_ranges")
    ranges = write_table(asked.select("ID", F.exp(F.col("expected") + below).alias("low"), F.exp(F.col("expected") + above).alias("high")),
                         f"{folder}/ranges")
    known = ranges.join(read_table(spark, data_dir, "salary_truth"), "ID", "left")
    write_table(known.agg(F.avg(salary.between(F.col("low"), F.col("high")).cast("int")).alias("share_inside"),
                          F.avg(F.col("high") - F.col("low")).alias("mean_width")), f"{folder}/report")
    return ranges


# DuckDB reference; its lower() and Unicode form agree with Python's on the survey's texts.
CLEAN_SURVEY_SQL = """
WITH one AS (SELECT DISTINCT ON (ID) * FROM salary_train), texts AS (
  UNPIVOT (SELECT ID, country, state, city, role FROM one) ON country, state, city, role INTO NAME part VALUE raw
), tidy AS (SELECT part, raw, nullif(trim(nfc_normalize(raw)), '') AS t FROM texts
), chosen AS (
  SELECT part, lower(t) AS alike, t AS spelling FROM tidy WHERE t IS NOT NULL GROUP BY part, t
  QUALIFY row_number() OVER (PARTITION BY part, lower(t) ORDER BY count(*) DESC, t) = 1
)
SELECT ID, a.spelling AS country, b.spelling AS state, c.spelling AS city, d.spelling AS role,
  CASE WHEN NOT isnan(salary_average) THEN salary_average END AS salary_average,
  coalesce(isfinite(salary_average), false) AS usable
FROM one o
  LEFT JOIN chosen a ON a.part = 'country' AND a.alike = lower(trim(nfc_normalize(o.country)))
  LEFT JOIN chosen b ON b.part = 'state' AND b.alike = lower(trim(nfc_normalize(o.state)))
  LEFT JOIN chosen c ON c.part = 'city' AND c.alike = lower(trim(nfc_normalize(o.city)))
  LEFT JOIN chosen d ON d.part = 'role' AND d.alike = lower(trim(nfc_normalize(o.role)))
"""
