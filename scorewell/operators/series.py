"""Time series: resampling nation series onto a yearly grid, monthly means,
interval means and skew-safe running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.operators.joins import null_safe_left_join

SERIES_FIELDS = {"income": "income", "lifeExpectancy": "life_expectancy",
                 "population": "population"}

NATION_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    *[T.StructField(f, T.ArrayType(T.ArrayType(T.DoubleType()))) for f in SERIES_FIELDS],
])


def parse_nations(records: DataFrame, payload: str = "payload", min_points: int = 5) -> DataFrame:
    """Parse JSON nation records; keep those whose three series all have at
    least ``min_points`` points (unparsable payloads are dropped)."""
    parsed = records.select("series_id", F.from_json(payload, NATION_SCHEMA).alias("r"))
    keep = F.col("r").isNotNull()
    for f in SERIES_FIELDS:
        keep = keep & F.coalesce(F.size(F.col(f"r.{f}")) >= min_points, F.lit(False))
    return parsed.where(keep).select("series_id", "r.*")


def resample_yearly(nations: DataFrame, first: int = 1800, last: int = 2008) -> DataFrame:
    """One row per (series_id, year) with each series interpolated.

    Points sharing a year are averaged. Consecutive points form segments
    (``lead`` over each record's points); every segment emits only the grid
    years it covers, computed in O(1) each, and the years before the first
    or after the last point hold the end values. The three series are then
    pivoted back onto one row per (series_id, year).
    """
    parts = []
    for src, dst in SERIES_FIELDS.items():
        pts = nations.select("series_id", F.explode(src).alias("p")).select(
            "series_id", F.col("p")[0].alias("year"), F.col("p")[1].alias("value"))
        pts = pts.where(F.col("year").isNotNull() & F.col("value").isNotNull())
        per_year = pts.groupBy("series_id", "year").agg(F.avg("value").alias("value"))
        parts.append(per_year.withColumn("var", F.lit(dst)))
    points = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("series_id", "var").orderBy("year")
    seg = points.select(
        "series_id", "var", F.col("year").alias("y0"), F.col("value").alias("v0"),
        F.lead("year").over(w).alias("y1"), F.lead("value").over(w).alias("v1"),
        (F.row_number().over(w) == 1).alias("is_first"))
    g0, g1 = F.lit(first), F.lit(last)
    # Inner segments cover integer years in [y0, y1); the last point covers
    # [y_last, last]; the first point also covers [first, y0).
    lo = F.when(F.col("is_first"), g0).otherwise(F.ceil("y0").cast("int"))
    hi = F.when(F.col("y1").isNull(), g1).otherwise(F.ceil("y1").cast("int") - 1)
    lo, hi = F.greatest(lo, g0), F.least(hi, g1)
    spans = seg.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("year"))
    y = F.col("year").cast("double")
    value = (F.when(y <= F.col("y0"), F.col("v0"))
             .when(F.col("y1").isNull(), F.col("v0"))
             .otherwise(F.col("v0") + (F.col("v1") - F.col("v0")) * (y - F.col("y0"))
                        / (F.col("y1") - F.col("y0"))))
    long = spans.select("series_id", "var", "year", value.alias("value"))
    wide = long.groupBy("series_id", "year").agg(*[
        F.max(F.when(F.col("var") == d, F.col("value"))).alias(d) for d in SERIES_FIELDS.values()])
    names = nations.select("series_id", "name")
    complete = F.lit(True)
    for d in SERIES_FIELDS.values():
        complete = complete & F.col(d).isNotNull()
    return wide.where(complete).join(names, "series_id").select(
        "series_id", "name", F.col("year").cast("int"),
        F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("year_end"),
        *SERIES_FIELDS.values())


def monthly_mean(events: DataFrame, ts: str = "ts", value: str = "value") -> DataFrame:
    rows = events.where(F.col(ts).isNotNull())
    return rows.groupBy(F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_value"))


def interval_mean(events: DataFrame, first_month: int, last_month: int, ts: str = "ts",
                  value: str = "value") -> DataFrame:
    m = F.month(ts)
    rows = events.where(F.col(ts).isNotNull() & m.between(first_month, last_month))
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_value"))


def running_sum(events: DataFrame, key: str = "user_id", ts: str = "ts", value: str = "value",
                bucket_seconds: int = 3600) -> DataFrame:
    """Cumulative sum per key in time order, one row per distinct (key, ts).

    A key holding a large share of the rows is never sorted in one task: the
    time line is cut into buckets, each bucket's total is summed in one small
    grouped aggregate, the bucket totals are accumulated per key (one row per
    bucket), and within each (key, bucket) the running sum is a window over
    that bucket only.
    """
    rows = events.where(F.col(ts).isNotNull())
    per_ts = rows.groupBy(key, ts).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("value_sum"))
    per_ts = per_ts.withColumn(
        "_b", F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(bucket_seconds * 1_000_000)))
    buckets = per_ts.groupBy(key, "_b").agg(F.sum("value_sum").alias("_bt"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(key, "_b", F.coalesce(F.sum("_bt").over(before), F.lit(0.0)).alias("_off"))
    within = Window.partitionBy(key, "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    joined = null_safe_left_join(per_ts, offsets, [key, "_b"], how="inner")
    return joined.select(key, ts, "value_sum",
                         (F.col("_off") + F.sum("value_sum").over(within)).alias("running_value"))


def grid_expand(xs: list[float], ys: list[float], spark, x: str = "x", y: str = "y") -> DataFrame:
    """Every (x, y) pair of two axes, generated in-row (no join)."""
    row = spark.range(1).select(F.array(*[F.lit(float(v)) for v in xs]).alias("_xs"),
                                F.array(*[F.lit(float(v)) for v in ys]).alias("_ys"))
    return row.select(F.explode("_xs").alias(x), "_ys").select(x, F.explode("_ys").alias(y))


def axis_gradient(grid: DataFrame, along: str, across: str, z: str, out: str) -> DataFrame:
    """Derivative of ``z`` along one axis, per line of the other axis.

    Second-order differences inside (spacing taken from the coordinates, so
    uneven steps are handled) and one-sided differences at both ends; a line
    with one point gets null. Each window holds one grid line.
    """
    w = Window.partitionBy(across).orderBy(along)
    x0, x1, x2 = F.lag(along).over(w), F.col(along), F.lead(along).over(w)
    z0, z1, z2 = F.lag(z).over(w), F.col(z), F.lead(z).over(w)
    hd, hs = x1 - x0, x2 - x1
    inner = (hd * hd * z2 - hs * hs * z0 + (hs * hs - hd * hd) * z1) / (hs * hd * (hd + hs))
    value = (F.when(x0.isNull() & x2.isNull(), F.lit(None).cast("double"))
             .when(x0.isNull(), (z2 - z1) / hs)
             .when(x2.isNull(), (z1 - z0) / hd)
             .otherwise(inner))
    return grid.withColumn(out, value)


def event_grid(events: DataFrame, ts: str = "ts", value: str = "value") -> DataFrame:
    """Mean event value on a (day, hour) grid covering every day and hour seen,
    with its gradient along both axes; cells without events are null."""
    rows = events.where(F.col(ts).isNotNull()).select(
        F.datediff(F.to_date(ts), F.lit("1970-01-01")).alias("day"), F.hour(ts).alias("hour"),
        F.col(value).alias("v"))
    cells = rows.groupBy("day", "hour").agg(F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("n"))
    span = rows.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    axes = span.where(F.col("d0").isNotNull()).select(
        F.explode(F.sequence("d0", "d1")).alias("day")).select(
        "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    grid = axes.join(cells, ["day", "hour"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long"))
    grid = axis_gradient(grid, "hour", "day", "mean_value", "d_hour")
    grid = axis_gradient(grid, "day", "hour", "mean_value", "d_day")
    return grid.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("date"),
                       "hour", "n", "mean_value", "d_hour", "d_day")
