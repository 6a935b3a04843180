"""Exact grouped medians that never gather a whole group in one task.

``F.median`` keeps a count per distinct value of a group in one buffer. That
is fine for columns with few distinct values (prices copied from a small
dimension table), but a continuous column in a group holding a third of a
large table would not fit. ``exact_group_median`` narrows each group to a
thin bracket around the middle rank with a mergeable quantile sketch, counts
the rows below the bracket exactly, and resolves the median from the
distinct values inside the bracket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def exact_group_median(df: DataFrame, keys: list[str], value: str,
                       accuracy: int = SKETCH_ACCURACY, few_groups: bool = False) -> DataFrame:
    """``keys..., n, median`` over non-null ``value`` (mean of the two middle values).

    1. One grouped aggregate gives n and sketch quantiles a few rank-errors
       either side of the middle (``percentile_approx`` bounds the rank
       error by n / accuracy).
    2. A second pass counts the rows below the bracket and the count of each
       distinct value inside it; the bracket holds O(n / accuracy) distinct
       values.
    3. The middle ranks are found in-row from the sorted bracket. Groups whose
       bracket misses a middle rank (the sketch bound violated) fall back to
       ``F.median`` so results stay exact.

    With ``few_groups`` the statistics of all groups go to every task, so that
    the rows of a large group stay where they are.
    """
    v = F.col(value)
    sent = F.broadcast if few_groups else lambda groups: groups
    rows = df.where(v.isNotNull()).select(*keys, v.alias("v"))
    margin = 3.0 / accuracy
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin))),
                            accuracy).alias("b"))
    bounds = bounds.select(*keys, "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    tagged = rows.join(sent(bounds), keys, "inner")
    below = tagged.groupBy(*keys).agg(F.count_if(F.col("v") < F.col("lo")).alias("below"))
    stats = bounds.join(below, keys, "left")
    r1 = F.floor((F.col("n") - 1) / 2)
    r2 = F.ceil((F.col("n") - 1) / 2)
    inside = (tagged.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
              .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")))
    # Running count over the bracket's distinct values, in value order.
    running = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    located = (inside.join(stats, keys, "inner")
               .withColumn("upto", F.col("below") + F.sum("c").over(running))
               .groupBy(*keys).agg(F.min(F.when(F.col("upto") > r1, F.col("v"))).alias("m1"),
                                   F.min(F.when(F.col("upto") > r2, F.col("v"))).alias("m2")))
    solved = stats.join(located, keys, "left")
    ok = (F.col("below") <= r1) & F.col("m1").isNotNull() & F.col("m2").isNotNull()
    good = solved.where(ok).select(*keys, "n", ((F.col("m1") + F.col("m2")) / 2).alias("median"))
    bad_keys = solved.where(~F.coalesce(ok, F.lit(False))).select(*keys)
    fallback = rows.join(sent(bad_keys), keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.median("v").alias("median"))
    return good.unionByName(fallback)
