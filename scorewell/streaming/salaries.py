"""A salary model that learns from survey rows as they arrive.

The sums that a least-squares fit needs add up over rows, so each batch of
the survey only adds its own to those of the batches before. The model is
solved from the sums whenever predictions are wanted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.operators import features as FE
from scorewell.operators.salary_ridge import penalised_regression
from scorewell.session import run_folder
from scorewell.sources.tables import SCHEMAS, read_table

_CELL = ["country", "state", "role"]
_LEVELS = ["country", "role"]
_SUMS = "country string, state string, role string, n double, total double"


def learn_salaries(spark: SparkSession, source_dir: str, work_dir: str, pattern: str = "*.parquet",
                   max_files: int | None = None) -> DataFrame:
    """Add the survey rows that have arrived in ``source_dir`` since the last call; returns all sums so far.

    One row per country, state and role: ``n`` finite salaries and their
    ``total``. Rows with an ID seen before are copies and do not count.
    ``work_dir`` holds the sums after every batch and the stream's progress,
    seen IDs included. After a stop, call again with the same folder: a batch
    that was cut off writes its sums anew from those before it.
    """
    reader = spark.readStream.schema(SCHEMAS["salary_train"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Braces make the path a pattern even where it names a single table.
    rows = reader.parquet(f"{source_dir.rstrip('/')}/{{{pattern}}}")
    after = lambda batch_id: f"{work_dir}/sums/batch={batch_id}"

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*_CELL).agg(F.count("*").cast("double").alias("n"), F.sum("salary_average").alias("total"))
        if batch_id:
            earlier = batch.sparkSession.read.schema(_SUMS).parquet(after(batch_id - 1))
            sums = earlier.unionByName(sums).groupBy(*_CELL).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        sums.write.mode("overwrite").parquet(after(batch_id))

    query = (rows.where(F.abs("salary_average") < float("inf")).dropDuplicates(["ID"]).writeStream.foreachBatch(add)
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        batches = spark.read.schema(f"{_SUMS}, batch long").parquet(f"{work_dir}/sums")
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], _SUMS)
    return batches.where(F.col("batch") == (batches.agg(F.max("batch")).first()[0] or 0)).drop("batch")


def predict_salaries(sums: DataFrame, rows: DataFrame, costs: DataFrame, alpha: float = 1.0) -> DataFrame:
    """``ID, salary_average`` of ``rows`` by the model that ``sums`` give.

    A salary is a base, plus a slope times the place's cost index, plus what
    the country and the role add. ``alpha`` weighs the squares of all but the
    base. Unknown countries and roles add nothing; without any sums the salary is null.
    """
    if sums.isEmpty():
        return rows.select("ID", F.lit(None).cast("double").alias("salary_average"))
    index = FE.cost_index_table(costs)

    def inputs(df: DataFrame) -> DataFrame:
        placed = FE.hierarchical_value(df, index, "col_index").withColumn("col_index", F.coalesce("col_index", F.lit(0.0)))
        return placed.withColumns({f"_{c}": F.to_json(F.array(c)) for c in _LEVELS})  # keeps null apart from any text

    cells = inputs(sums.withColumn("mean", F.col("total") / F.col("n"))).persist()
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=[f"_{c}" for c in _LEVELS], outputCols=[f"_{c}_at" for c in _LEVELS], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"_{c}_at" for c in _LEVELS], outputCols=[f"_{c}_is" for c in _LEVELS]),
        VectorAssembler(inputCols=["col_index", *(f"_{c}_is" for c in _LEVELS)], outputCol="_inputs")]).fit(cells)
    fitted = penalised_regression(encoder.transform(cells), 1 + sum(map(len, encoder.stages[0].labelsArray)), alpha)
    cells.unpersist()
    return fitted.transform(encoder.transform(inputs(rows))).select("ID", F.col("_prediction").alias("salary_average"))


def live_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey as a stream and predict the test rows with the model after its last batch."""
    sums = learn_salaries(spark, data_dir, run_folder(spark, "live_salary_model"), "salary_train.parquet")
    return predict_salaries(sums, read_table(spark, data_dir, "salary_test"), read_table(spark, data_dir, "cost_of_living"))
