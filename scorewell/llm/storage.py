"""Written tables that cut lineage between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewell.session import run_folder


def saved(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    never a repeat of the steps before.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.option("compression", compression).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
