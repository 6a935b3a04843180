"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value: str, order: list[str], bucket: Column, out: str,
                  group: list[str] | None = None) -> DataFrame:
    """``df`` with the sum of ``value`` over all earlier rows and the row itself.

    ``bucket`` is a number that never falls along ``order``. Rows are summed
    within their bucket, and buckets among themselves, so a task holds one
    bucket and never a whole group; choose it to hold some ten thousand rows.
    """
    group = group or []
    rows = df.withColumn("_bucket", bucket)
    sums = rows.groupBy(*group, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*(F.col(c).alias(f"_of_{c}") for c in [*group, "_bucket"]),
                         F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Null is a group like any other.
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*group, "_bucket"]]
    return (rows.withColumn("_within", F.sum(value).over(within)).join(before, same)
            .withColumn(out, F.col("_before") + F.col("_within")).select(*df.columns, out))
