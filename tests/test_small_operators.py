"""Formatting, CSV scans, labelled stacks and grid gradients."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorewell.operators import learners
from scorewell.operators import series as SR
from scorewell.operators.joins import in_bounded_tasks
from scorewell.operators.quantiles import exact_group_median
from scorewell.sources.sinks import write_csv
from scorewell.sources.tables import read_csv


def test_csv_round_trip_keeps_hex_ids_as_text(spark, tmp_path):
    # Made-up IDs that look like numbers.
    df = spark.createDataFrame([("1e5", 1.5), ("00a1", None)], "ID string, mark double")
    path = write_csv(df, str(tmp_path / "marks"), single_file=True)
    back = read_csv(spark, path, "ID string, mark double").collect()
    assert sorted((r.ID, r.mark) for r in back) == sorted([("1e5", 1.5), ("00a1", None)])


def test_stack_labelled(spark):
    a = spark.createDataFrame([(1,), (1,)], "x long")
    b = spark.createDataFrame([(2, "z")], "x long, extra string")
    got = learners.stack_labelled({"a": a, "b": b}).collect()
    assert sorted((r.x, r.label) for r in got) == [(1, "a"), (1, "a"), (2, "b")]


def test_grid_gradient_matches_numpy(spark):
    xs = [0.0, 0.25, 0.5, 1.0, 1.75]
    ys = [0.0, 1.0, 3.0]
    grid = SR.grid_expand(xs, ys, spark).withColumn("z", F.col("x") * F.col("x") * F.col("y") + F.col("y"))
    grid = SR.axis_gradient(grid, "x", "y", "z", "dz_dx")
    grid = SR.axis_gradient(grid, "y", "x", "z", "dz_dy")
    pdf = grid.toPandas().sort_values(["y", "x"])
    Z = np.array([[x * x * y + y for x in xs] for y in ys])
    gy, gx = np.gradient(Z, ys, xs)
    assert np.allclose(pdf.dz_dx.to_numpy(), gx.ravel())
    assert np.allclose(pdf.dz_dy.to_numpy(), gy.ravel())


def test_large_tables_are_dealt_to_tasks_of_bounded_size(spark):
    rows = spark.range(1000).selectExpr("id % 250 AS ID", "id AS value")
    dealt = in_bounded_tasks(rows, "ID", task_rows=20)
    sizes = dealt.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert dealt.rdd.getNumPartitions() >= 50 and max(r["count"] for r in sizes) < 100
    assert sorted(dealt.collect()) == sorted(rows.collect())
    assert in_bounded_tasks(rows, "ID") is rows


def test_a_table_is_dealt_to_as_many_tasks_as_the_one_beside_it(spark):
    few, many = spark.range(10).toDF("ID"), spark.range(1000).toDF("ID")
    dealt = in_bounded_tasks(few, "ID", task_rows=20, beside=many)
    assert dealt.rdd.getNumPartitions() == in_bounded_tasks(many, "ID", task_rows=20).rdd.getNumPartitions()
    assert sorted(dealt.collect()) == sorted(few.collect())


def test_medians_of_few_groups_leave_their_rows_where_they_are(spark):
    rows = spark.range(2001).selectExpr("id % 2 AS part", "id * 1.5D AS v")
    medians = exact_group_median(rows, ["part"], "v", few_groups=True)
    assert {r["part"]: (r["n"], r["median"]) for r in medians.collect()} == {0: (1001, 1500.0), 1: (1000, 1500.0)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [exact_group_median(rows, ["part"], "v", few_groups=few)._jdf.queryExecution().executedPlan().toString() for few in (True, False)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans[0].count("SortMergeJoin") < plans[1].count("SortMergeJoin")
    assert "BroadcastHashJoin" in plans[0]
