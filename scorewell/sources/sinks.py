"""Sinks: result tables as Parquet, prediction and export files as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back.

    Reading back cuts the lineage, so later views over a result never
    recompute the join and aggregate that produced it.
    """
    df.write.mode("overwrite").parquet(path)
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header row and no index column.

    By default every task writes its own part file in parallel. A single file
    is written only on request, for small tables such as a leaderboard.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_predictions(df: DataFrame, path: str, id_col: str = "ID",
                      pred_col: str = "salary_average") -> str:
    """The two-column prediction file, header ``ID,salary_average``."""
    return write_csv(df.select(id_col, pred_col), path)
