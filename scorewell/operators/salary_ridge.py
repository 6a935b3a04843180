"""A salary model that is fitted once, saved with its preparation and loaded elsewhere.

Inputs are the place's median prices, filled and standardised, and one
indicator per role and per country. Rows of one state and role have the same
inputs, so fitting adds such rows up first. Indicators stay sparse vectors, so
thousands of roles cost no more per row than ten.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.operators import features as FE
from scorewell.operators.joins import broadcast_if_small

_PLACE = ["country", "state"]
_LEVELS = ["role", "country"]
_DIRECT_INPUTS = 4096  # the most inputs that Spark's direct solver takes


class SalaryRidge:
    """Ridge regression on prices, roles and countries.

    ``places`` holds each state's prepared prices, and in its row without a
    country those of unknown places. ``pipeline`` has the levels and coefficients.
    """

    def __init__(self, places: DataFrame, pipeline: PipelineModel):
        self.places, self.pipeline = places, pipeline

    @classmethod
    def fit(cls, train: DataFrame, costs: DataFrame, columns: list[str], label: str = "salary_average", alpha: float = 1.0) -> SalaryRidge:
        """Minimise the summed squared error plus ``alpha`` times the squared coefficients; the intercept is free.

        Rows whose label is null or NaN take no part; repeated rows count each time.
        """
        rows = train.where(F.col(label).isNotNull() & ~F.isnan(label))
        medians = FE.state_medians(costs, columns)
        scaler = FE.MedianScaler(columns, bounded=True).fit(rows.join(medians, _PLACE, "left"))
        unknown = train.sparkSession.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in medians.schema))
        places = medians.unionAll(unknown).select(*_PLACE, F.array(*(scaler.scaled(c) for c in columns)).alias("prices"))

        cells = rows.groupBy(*_PLACE, "role").agg(F.count("*").cast("double").alias("n"), F.avg(label).alias("mean"))
        inputs = _with_prices(cells, places).persist()
        encoder = Pipeline(stages=[
            StringIndexer(inputCols=[f"_{c}" for c in _LEVELS], outputCols=[f"_{c}_at" for c in _LEVELS], handleInvalid="keep",
                          stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=[f"_{c}_at" for c in _LEVELS], outputCols=[f"_{c}_is" for c in _LEVELS]),
            VectorSizeHint(inputCol="_prices", size=len(columns)),  # a stream has no first row to tell
            VectorAssembler(inputCols=["_prices", *(f"_{c}_is" for c in _LEVELS)], outputCol="_inputs")]).fit(inputs)
        n_inputs = len(columns) + sum(len(x) for x in encoder.stages[0].labelsArray)
        fitted = penalised_regression(encoder.transform(inputs), n_inputs, alpha)
        inputs.unpersist()
        return cls(places, PipelineModel([*encoder.stages, fitted]))

    def save(self, folder: str) -> None:
        """Write preparation and coefficients below ``folder``, which must be new."""
        self.places.write.parquet(f"{folder}/places")
        self.pipeline.save(f"{folder}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SalaryRidge:
        return cls(spark.read.parquet(f"{folder}/places"), PipelineModel.load(f"{folder}/pipeline"))

    def predict(self, rows: DataFrame, output: str = "salary_average") -> DataFrame:
        """``rows``, a table or a stream, with the model's value; unknown roles and places get one too."""
        return self.pipeline.transform(_with_prices(rows, self.places)).select(
            *(rows[c] for c in rows.columns if c != output), F.col("_prediction").alias(output))


def penalised_regression(inputs: DataFrame, n_inputs: int, alpha: float) -> LinearRegressionModel:
    """Ridge regression of ``mean`` on the vectors ``_inputs``; a row stands for ``n`` rows with this mean.

    Minimises the summed squared error plus ``alpha`` times the squared coefficients.
    """
    direct = n_inputs <= _DIRECT_INPUTS
    sums = inputs.agg(F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("squares"), F.sum(F.col("n") * F.col("mean")).alias("total")).first()
    off = inputs.agg(F.sum(F.col("n") * (F.col("mean") - sums["total"] / sums["n"]) ** 2)).first()[0]
    # Spark takes the penalty per row and in deviations of the label, which its two solvers measure differently.
    deviation = (off / (sums["n"] if direct else sums["n"] - sums["squares"] / sums["n"])) ** 0.5 if off else 1.0
    return LinearRegression(
        featuresCol="_inputs", labelCol="mean", weightCol="n", predictionCol="_prediction", standardization=False,
        solver="normal" if direct else "l-bfgs", regParam=alpha * deviation / sums["n"], tol=1e-12, maxIter=1000).fit(inputs)


def _with_prices(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` with the inputs of the pipeline: prices of their place and names of their levels."""
    unknown = places.where("country IS NULL").first()["prices"]
    known = broadcast_if_small(places.where("country IS NOT NULL"))
    prices = F.coalesce(F.col("prices"), F.array(*map(F.lit, unknown)))
    return rows.join(known, _PLACE, "left").withColumns(
        {"_prices": array_to_vector(prices), **{f"_{c}": F.coalesce(c, F.lit("missing")) for c in _LEVELS}})
