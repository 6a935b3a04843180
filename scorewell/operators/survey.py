"""Raw survey rows made uniform, and salaries judged by what all other rows say.

Places and roles are few beside the rows, so spellings, sums and effects are
worked out per distinct text or level and joined back.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.operators.features import LOCATION
from scorewell.operators.joins import broadcast_if_small, null_safe_left_join
from scorewell.operators.locations import normal_form
from scorewell.operators.salary_ridge import penalised_regression
from scorewell.session import run_folder
from scorewell.sources.sinks import write_table

TEXTS = [*LOCATION, "role"]

# The levels of each factor that a salary is split into.
FACTORS = {"country": ["country"], "state": ["country", "state"], "city": ["country", "state", "city"], "role": ["role"]}

# What one salary says about others: first everywhere, then in ever closer groups.
_PLACES = [[], ["country"], ["country", "state"], ["country", "state", "city"]]
_JOBS = [[], ["country"], ["country", "role"]]


@F.pandas_udf(T.StringType())
def tidy(texts: pd.Series) -> pd.Series:
    """Composed accents and no white space at either end; an empty text becomes null."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t).strip() or None, na_action="ignore")


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """Copies count once; of differing rows with the same ID the smallest stays."""
    others = [c for c in rows.columns if c != "ID"]
    return rows.groupBy("ID").agg(F.min(F.struct(*others)).alias("_")).select("ID", "_.*")


def uniform_spelling(rows: DataFrame) -> DataFrame:
    """Texts that differ only in case, outer white space or accents' form take their most frequent spelling.

    Of equally frequent spellings the first in code point order is taken. Each
    column has spellings of its own.
    """
    texts = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in TEXTS)))
    written = rows.select(texts.alias("_")).select("_.*").where("text IS NOT NULL").groupBy("column", "text").agg(F.count("*").alias("n"))
    named = written.select("*", tidy("text").alias("tidy"), normal_form("text").alias("alike"))
    counts = named.groupBy("column", "alike", "tidy").agg(F.sum("n").alias("n"))
    chosen = counts.groupBy("column", "alike").agg(F.min(F.struct(-F.col("n"), "tidy"))["tidy"].alias("spelling"))
    spellings = write_table(named.join(chosen, ["column", "alike"]).select("column", "text", "spelling"),
                            run_folder(rows.sparkSession, "spellings"))
    for c in TEXTS:
        own = spellings.where(F.col("column") == c).select(F.col("text").alias(c), "spelling")
        rows = rows.join(broadcast_if_small(own), c, "left").withColumn(c, F.col("spelling")).drop("spelling")
    return rows


def clean_survey(rows: DataFrame) -> DataFrame:
    """One row per ID with uniform texts; ``usable`` tells whether the salary is a finite number."""
    salary = F.col("salary_average")
    once = write_table(one_row_per_id(rows.select("ID", *TEXTS, salary)), run_folder(rows.sparkSession, "survey_rows"))
    return uniform_spelling(once).select(
        "ID", *TEXTS, F.when(~F.isnan(salary), salary).alias("salary_average"),
        F.coalesce(F.abs(salary) < float("inf"), F.lit(False)).alias("usable"))


def suspect_salaries(rows: DataFrame, times: float = 5.0, trust: float = 2.0) -> DataFrame:
    """``ID, salary_average, expected, suspect``: salaries more than ``times`` above or below what other rows suggest.

    A group's typical salary is the geometric mean of its positive salaries
    without the row's own, drawn towards that of the next wider group as if
    ``trust`` rows had it. The expected salary is that of the place, times what
    the role earns in the country compared with others there. Logarithms are summed up
    as whole numbers, so taking the own one out leaves no trace of it.
    """
    log = F.when(F.col("salary_average") > 0, F.round(F.ln("salary_average") * 1_000_000).cast("decimal(38,0)"))
    rows = rows.select("ID", *TEXTS, "salary_average", log.alias("log"))
    groups = list({tuple(g): g for g in _PLACES + _JOBS}.values())
    for i, keys in enumerate(groups):
        sums = rows.groupBy(*keys).agg(F.count("log").alias(f"n{i}"), F.sum("log").alias(f"sum{i}"))
        if keys:
            rows = null_safe_left_join(rows, broadcast_if_small(sums), keys)
        else:
            total = sums.first()
            rows = rows.withColumns({"n0": F.lit(total["n0"]), "sum0": F.lit(total["sum0"]).cast("decimal(38,0)")})

    def typical(wider, keys):
        i = groups.index(keys)
        n = F.col(f"n{i}") - F.when(F.col("log").isNotNull(), 1).otherwise(0)
        others = (F.coalesce(f"sum{i}", F.lit(0)) - F.coalesce("log", F.lit(0))).cast("double")
        return others / F.when(n > 0, n) if wider is None else (others + trust * wider) / (n + trust)

    place, job, country = (reduce(typical, chain, None) for chain in (_PLACES, _JOBS, _PLACES[:2]))
    judged = rows.select("ID", "salary_average", F.exp((place + job - country) / 1_000_000).alias("expected"))
    off = (F.col("salary_average") > times * F.col("expected")) | (F.col("salary_average") < F.col("expected") / times)
    return judged.withColumn("suspect", F.coalesce(off, F.lit(False)))


def pay_factors(rows: DataFrame, alpha: float = 1.0) -> DataFrame:
    """``factor, country, state, city, role, n, effect, base``: what each level adds to a salary, all else equal.

    One regression over all levels of all factors minimises the summed squared
    error plus ``alpha`` times the squared effects. Rows of one city and role
    are added up first. Null is a level like any other.
    """
    cells = rows.groupBy(*TEXTS).agg(F.count("*").cast("double").alias("n"), F.avg("salary_average").alias("mean"))
    level = lambda keys: F.to_json(F.array(*keys))  # keeps null apart from any text
    inputs = cells.withColumns({f"_{f}": level(keys) for f, keys in FACTORS.items()}).persist()
    if inputs.isEmpty():
        return inputs.select(F.lit("").alias("factor"), *TEXTS, F.col("n").cast("long"), F.col("mean").alias("effect"), F.col("mean").alias("base"))
    names = [f"_{f}" for f in FACTORS]
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=[f"{c}_at" for c in names], stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}_at" for c in names], outputCols=[f"{c}_is" for c in names], dropLast=False),
        VectorAssembler(inputCols=[f"{c}_is" for c in names], outputCol="_inputs")]).fit(inputs)
    labels = encoder.stages[0].labelsArray
    fitted = penalised_regression(encoder.transform(inputs), sum(map(len, labels)), alpha)
    # As many rows as the model has coefficients.
    coefficients = iter(fitted.coefficients.toArray().tolist())
    effects = rows.sparkSession.createDataFrame(
        [(f, name, next(coefficients)) for f, found in zip(FACTORS, labels) for name in found], "factor string, level string, effect double")
    levels = F.explode(F.array(*(F.struct(
        F.lit(f).alias("factor"), F.col(f"_{f}").alias("level"),
        *((F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in TEXTS)) for f, keys in FACTORS.items())))
    counted = inputs.select(levels.alias("_"), "n").groupBy("_").agg(F.sum("n").cast("long").alias("n")).select("_.*", "n")
    return counted.join(effects, ["factor", "level"]).select("factor", *TEXTS, "n", "effect", F.lit(fitted.intercept).alias("base"))
