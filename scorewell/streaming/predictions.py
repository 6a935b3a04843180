"""Salary predictions for rows that arrive as a stream, from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewell.operators.features import labelled
from scorewell.operators.salary_ridge import SalaryRidge
from scorewell.plans.salary_features import STATE_COLUMNS_10
from scorewell.session import run_folder
from scorewell.sources.tables import SCHEMAS, read_table


def predict_stream(spark: SparkSession, source_dir: str, model: SalaryRidge, work_dir: str, pattern: str = "*.parquet",
                   max_files: int | None = None) -> DataFrame:
    """Predict all rows that have arrived in ``source_dir`` since the last call and return all predictions so far.

    ``work_dir`` holds the predictions and the stream's progress. After a stop,
    call again with the same folder: no row is lost or written twice.
    """
    reader = spark.readStream.schema(SCHEMAS["salary_test"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Braces make the path a pattern even where it names a single table.
    rows = reader.parquet(f"{source_dir.rstrip('/')}/{{{pattern}}}")
    query = (model.predict(rows).select("ID", "salary_average").writeStream.format("parquet")
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start(f"{work_dir}/predictions"))
    query.awaitTermination()
    return spark.read.schema("ID long, salary_average double").parquet(f"{work_dir}/predictions")


def salary_model_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, load it again, and predict the test rows as a stream."""
    folder = run_folder(spark, "salary_model_serving")
    train = labelled(read_table(spark, data_dir, "salary_train"))
    SalaryRidge.fit(train, read_table(spark, data_dir, "cost_of_living"), STATE_COLUMNS_10).save(f"{folder}/model")
    return predict_stream(spark, data_dir, SalaryRidge.load(spark, f"{folder}/model"), folder, "salary_test.parquet")
