"""Competition scoring: per-entrant RMSPE, rank, percentile, tiers, penalties
and every view built on the per-entrant results.

Plan shape: one equi-join of the uploads to the truth on ``ID`` and one
``groupBy(entrant)`` whose partial aggregation runs before the shuffle, so
an entrant holding a large share of rows never lands whole in one task. The
rank, percentile and median views then see one row per entrant only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell.functions import formats, grades
from scorewell.functions.metrics import rmspe
from scorewell.sources.tables import nan_to_null, require_columns

def matched_uploads(submissions: DataFrame, truth: DataFrame, *, id_col: str = "ID",
                    pred_col: str = "salary_average", truth_col: str = "salary_average",
                    entrant_col: str = "student_id",
                    time_col: str | None = "submitted_at") -> DataFrame:
    """Upload rows whose ID has a truth: ``student_id, ID, pred, truth[, submitted_at]``.

    An inner equi-join; every upload and repeat counts. NaN predictions
    become null. The truth side is broadcast by adaptive execution only when
    its measured size is under the broadcast threshold; otherwise both sides
    shuffle on ``ID``.
    """
    require_columns(submissions, [entrant_col, id_col, pred_col], "submissions")
    require_columns(truth, [id_col, truth_col], "truth")
    cols = [F.col(entrant_col).alias("student_id"), F.col(id_col).alias("ID"),
            nan_to_null(pred_col).alias("pred")]
    if time_col:
        cols.append(F.col(time_col).alias("submitted_at"))
    subs = submissions.select(*cols)
    t = truth.select(F.col(id_col).alias("ID"), F.col(truth_col).alias("truth"))
    return subs.join(t, "ID", "inner")


def entrant_stats(matched: DataFrame, *, deadline: str | None = grades.DEFAULT_DEADLINE,
                  group_cols: list[str] | None = None) -> DataFrame:
    """One row per entrant (or per ``group_cols``): unrounded RMSPE and the
    aggregates the penalties and profile need, in a single pass."""
    keys = group_cols or ["student_id"]
    p = F.col("pred")
    aggs = [
        rmspe("truth", "pred").alias("rmspe_raw"),
        F.count(F.lit(1)).alias("num_predictions"),
        F.avg(p).alias("avg_raw"),
        F.stddev_pop(p).alias("std_raw"),
        F.bool_or(p < 0).alias("any_negative"),
        F.bool_or((p > grades.RANGE_HIGH) | (p < grades.RANGE_LOW)).alias("any_out_of_range"),
        (F.min(p) == F.max(p)).alias("constant"),
    ]
    if "submitted_at" in matched.columns:
        aggs.append(F.max("submitted_at").alias("last_upload"))
    if deadline is not None and "submitted_at" in matched.columns:
        aggs.append((F.max("submitted_at") > F.lit(deadline).cast("timestamp_ntz")).alias("late"))
    else:
        aggs.append(F.lit(False).alias("late"))
    return matched.groupBy(*keys).agg(*aggs)


def rank_and_grade(stats: DataFrame, baseline: float = grades.DEFAULT_BASELINE,
                   keep_raw: bool = False) -> DataFrame:
    """Rank, percentile, tier, penalties and rounding over per-entrant stats.

    rank is 1 + entrants with strictly lower RMSPE (null RMSPE shares the
    last rank); percentile is 100 x strictly-lower / non-null entrants. The
    window has no partition key on purpose: it sees one row per entrant.
    Derived scores use the unrounded RMSPE; rounding is half-even.
    """
    r = F.col("rmspe_raw")
    everyone = Window.partitionBy()
    ordered = Window.orderBy(r.asc_nulls_last())
    ranked = (stats
              .withColumn("rank", F.rank().over(ordered))
              .withColumn("_scored", F.count(r).over(everyone)))
    out = ranked.select(
        "student_id",
        F.bround(r, 4).alias("rmspe"),
        F.col("rank").cast("int").alias("rank"),
        F.when(r.isNotNull(), F.bround(F.lit(100.0) * (F.col("rank") - 1) / F.col("_scored"), 2))
        .alias("percentile"),
        F.bround(grades.baseline_ratio(r, baseline), 4).alias("competition_score"),
        grades.tier(r).alias("tier"),
        F.bround(grades.penalty_rmspe(r, F.col("any_negative"), F.col("any_out_of_range"),
                                      F.col("late"), F.col("constant")), 4).alias("penalty_rmspe"),
        F.bround(grades.inverse_score(r), 2).alias("inverse_score"),
        F.col("num_predictions").cast("long"),
        F.bround(F.col("avg_raw"), 2).alias("avg_prediction"),
        F.bround(F.col("std_raw"), 2).alias("std_prediction"),
        *([r] if keep_raw else []),
    )
    return out


def score_entrants(submissions: DataFrame, truth: DataFrame, *,
                   baseline: float = grades.DEFAULT_BASELINE,
                   deadline: str | None = grades.DEFAULT_DEADLINE,
                   keep_raw: bool = False, **cols) -> DataFrame:
    """Per-entrant results: one row per entrant with at least one matched row."""
    matched = matched_uploads(submissions, truth, **cols)
    return rank_and_grade(entrant_stats(matched, deadline=deadline), baseline, keep_raw)


def unmatched_entrants(submissions: DataFrame, truth: DataFrame, *, id_col: str = "ID",
                       entrant_col: str = "student_id") -> DataFrame:
    """Entrants none of whose IDs is in the truth, with their row counts.

    Per entrant, count all rows and rows whose ID is a truth ID (a left join
    to the distinct truth IDs), then keep entrants with no match.
    """
    ids = truth.select(F.col(id_col).alias("_tid")).distinct()
    rows = submissions.select(F.col(entrant_col).alias("student_id"), F.col(id_col).alias("ID"))
    flagged = rows.join(ids, rows["ID"] == ids["_tid"], "left")
    per = flagged.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_tid").alias("_matched"))
    return per.where(F.col("_matched") == 0).select("student_id", "rows")



def detailed_leaderboard(results: DataFrame) -> DataFrame:
    """All entrants with their metrics as texts for publication."""
    return results.select(
        "rank", "student_id", formats.percent("rmspe").alias("rmspe"), grades.grade_label(F.col("tier")).alias("grade"), "percentile",
        formats.ratio("competition_score").alias("vs_baseline"), "tier", "penalty_rmspe", "num_predictions",
        formats.money("avg_prediction").alias("avg_prediction"), formats.money("std_prediction").alias("std_prediction"))


def leaderboard(results: DataFrame, top_n: int | None = 10) -> DataFrame:
    """Top ``top_n`` entrants (all when None or 0) with grade labels."""
    ordered = results.orderBy(F.col("rmspe").asc_nulls_last(), F.col("student_id").asc())
    if top_n:
        ordered = ordered.limit(top_n)
    return ordered.select(
        "rank", "student_id", F.col("rmspe").alias("rmspe_pct"),
        grades.grade_label(F.col("tier")).alias("grade"), "percentile",
        F.col("competition_score").alias("vs_baseline"))


def performance_summary(results: DataFrame) -> DataFrame:
    """One-row summary over rounded RMSPE with tier counts, in one aggregate."""
    r = F.col("rmspe")
    tiers = list(grades.TIER_LABELS)
    tier_counts = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(t) for t in tiers]),
                          F.array(*[F.count_if(F.col("tier") == t) for t in tiers])),
        lambda k, v: v > 0)
    return results.agg(
        F.count(F.lit(1)).alias("total_students"),
        F.min(r).alias("best_rmspe"), F.max(r).alias("worst_rmspe"),
        F.median(r).alias("median_rmspe"), F.avg(r).alias("mean_rmspe"),
        F.stddev_samp(r).alias("std_rmspe"),
        F.count_if(F.col("competition_score") > 1).alias("above_baseline"),
        F.count_if(F.col("competition_score") < 1).alias("below_baseline"),
        tier_counts.cast("map<int,bigint>").alias("grade_distribution"))


def grade_distribution(results: DataFrame) -> DataFrame:
    """Count and share of entrants per occupied tier, in tier order."""
    graded = results.where(F.col("tier").isNotNull())
    counts = graded.groupBy("tier").agg(F.count(F.lit(1)).alias("entrants"))
    total = F.sum("entrants").over(Window.partitionBy())
    return counts.select(
        F.col("tier").cast("int"), grades.grade_label(F.col("tier")).alias("grade"), "entrants",
        F.bround(F.lit(100.0) * F.col("entrants") / total, 2).alias("pct")).orderBy("tier")


def entrant_report(results: DataFrame) -> DataFrame:
    """Report card for every entrant at once (an unknown ID has no row)."""
    r = F.col("rmspe")
    everyone = Window.partitionBy()
    lower = F.rank().over(Window.orderBy(r.asc_nulls_last())) - 1
    higher = F.rank().over(Window.orderBy(r.desc_nulls_last())) - 1
    return (results
            .withColumn("of_n", F.count(F.lit(1)).over(everyone))
            .withColumn("_median", F.median(r).over(everyone))
            .select(
                "student_id", "rank", F.col("of_n").cast("long"),
                grades.grade_label(F.col("tier")).alias("grade"),
                F.when(F.col("competition_score") < 1, "Better").otherwise("Worse").alias("verdict"),
                F.coalesce(F.col("penalty_rmspe") > r, F.lit(False)).alias("penalised"),
                F.when(r.isNull(), F.lit(0)).otherwise(lower).cast("long").alias("better_peers"),
                F.when(r.isNull(), F.lit(0)).otherwise(higher).cast("long").alias("worse_peers"),
                F.when(r > F.col("_median"), "above").otherwise("below").alias("vs_median")))


def performance_comparison(results: DataFrame) -> DataFrame:
    """Each entrant against the baseline, with the best and worst marked."""
    r = F.col("rmspe")
    cs = F.col("competition_score")
    best = F.row_number().over(Window.orderBy(r.asc_nulls_last(), F.col("student_id")))
    worst = F.row_number().over(Window.orderBy(r.desc_nulls_last(), F.col("student_id")))
    return results.select(
        "student_id", "rank", "rmspe", "percentile", "competition_score",
        F.when(r.isNull(), F.lit(None).cast("string")).when(cs < 1, "better")
        .when(cs > 1, "worse").otherwise("equal").alias("baseline_class"),
        (r.isNotNull() & (best == 1)).alias("is_best"),
        (r.isNotNull() & (worst == 1)).alias("is_worst"))


def quick_summary(results: DataFrame) -> DataFrame:
    """Winner, best, median and worst RMSPE and the number beating the baseline."""
    r = F.col("rmspe")
    return results.agg(
        F.min_by("student_id", F.when(r.isNotNull(), F.struct(r, F.col("student_id"))))
        .alias("_w"),
        F.min(r).alias("best_rmspe"), F.median(r).alias("median_rmspe"),
        F.max(r).alias("worst_rmspe"),
        F.count_if(F.col("competition_score") < 1).alias("beating_baseline"),
        F.count(F.lit(1)).alias("entrants"),
    ).select(
        F.when(F.col("best_rmspe").isNotNull(), F.col("_w")).alias("winner"),
        F.col("best_rmspe").alias("winner_rmspe"), "best_rmspe", "median_rmspe",
        "worst_rmspe", "beating_baseline", "entrants")


def rmspe_histogram(values: DataFrame, col: str = "rmspe_raw", bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins kept.

    The bin edges come from a one-row min/max aggregate exploded into
    ``bins`` rows, and the counts are left-joined onto them by bin number.
    """
    v = values.where(F.col(col).isNotNull()).select(F.col(col).alias("x"))
    edges = v.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"), F.count("x").alias("_n"))
    edges = edges.where(F.col("_n") > 0)
    width = (F.col("hi0") - F.col("lo0")) / bins
    grid = edges.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo0", "hi0")
    grid = grid.select(
        "bin",
        F.when(F.col("hi0") == F.col("lo0"), F.col("lo0"))
        .otherwise(F.col("lo0") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("hi0") == F.col("lo0"), F.col("lo0"))
        .otherwise(F.col("lo0") + F.col("bin") * width).alias("hi"))
    mm = v.select("x", F.min("x").over(Window.partitionBy()).alias("lo0"),
                  F.max("x").over(Window.partitionBy()).alias("hi0"))
    binned = mm.select(
        F.when(F.col("hi0") == F.col("lo0"), F.lit(1))
        .otherwise(F.least(F.lit(bins), F.floor((F.col("x") - F.col("lo0")) / width).cast("int") + 1))
        .alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))


def box_stats(values: DataFrame, col: str = "rmspe_raw") -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR, outliers."""
    x = F.col(col)
    v = values.where(x.isNotNull()).select(x.alias("x"))
    q = F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    with_q = v.select("x", q.over(Window.partitionBy()).alias("q"))
    iqr = F.col("q")[2] - F.col("q")[0]
    low_fence = F.col("q")[0] - 1.5 * iqr
    high_fence = F.col("q")[2] + 1.5 * iqr
    per = with_q.select("x", "q", (F.col("x") >= low_fence).alias("in_lo"),
                        (F.col("x") <= high_fence).alias("in_hi"))
    # Values outside the whiskers are exactly those outside the fences.
    agg = per.agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q", ignorenulls=True).alias("q"),
        F.min(F.when(F.col("in_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("in_hi"), F.col("x"))).alias("upper_whisker"),
        F.count_if(~F.col("in_lo") | ~F.col("in_hi")).alias("_o"),
    )
    return agg.select("n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"), "lower_whisker", "upper_whisker",
                      F.when(F.col("n") > 0, F.col("_o")).cast("long").alias("outliers"))


def distribution_chart(results: DataFrame, baseline: float = grades.DEFAULT_BASELINE) -> DataFrame:
    """``panel, item, x, y``: every element drawn in the figure of the score distribution.

    ``results`` has the unrounded ``rmspe_raw``; entrants without a score are
    not drawn. Panels are 'histogram', 'marker', 'box', 'outlier', 'rank' and
    'grade'. Without any score only the marker of the baseline is left.
    """
    scored = results.where("rmspe_raw IS NOT NULL")
    box = box_stats(scored).where("n > 0")
    reach = box.first() or {"lower_whisker": None, "upper_whisker": None}
    nothing = F.lit(None)

    def drawn(rows, panel, item, x, y):
        value = lambda c: (F.col(c) if isinstance(c, str) else c).cast("double")
        return rows.select(F.lit(panel).alias("panel"), F.col(item).cast("string").alias("item"), value(x).alias("x"), value(y).alias("y"))

    values = ["q1", "median", "q3", "lower_whisker", "upper_whisker"]
    outside = ~F.col("rmspe_raw").between(F.lit(reach["lower_whisker"]), F.lit(reach["upper_whisker"]))
    parts = [
        drawn(rmspe_histogram(scored), "histogram", "bin", "lo", "n"),
        drawn(results.sparkSession.range(1).select(F.lit("baseline").alias("name")), "marker", "name", F.lit(baseline), nothing),
        drawn(box.withColumn("name", F.lit("median")), "marker", "name", "median", nothing),
        drawn(box.unpivot([], values, "name", "value"), "box", "name", nothing, "value"),
        drawn(scored.where(outside), "outlier", "student_id", nothing, "rmspe_raw"),
        drawn(scored, "rank", "student_id", "rank", "rmspe_raw"),
        drawn(grade_distribution(scored), "grade", "grade", nothing, "pct")]
    return reduce(DataFrame.unionAll, parts)


def prediction_metrics(submissions: DataFrame, truth: DataFrame) -> DataFrame:
    """MSE, RMSE, MAE, R-squared and SSE per entrant over matched non-null rows."""
    from scorewell.functions.metrics import regression_metrics
    m = matched_uploads(submissions, truth, time_col=None).where(F.col("pred").isNotNull())
    return m.groupBy("student_id").agg(*regression_metrics("truth", "pred")).select(
        "student_id", F.col("n").cast("long"), "sse", "mse", "rmse", "mae", "r2")


def prediction_profile(submissions: DataFrame, entrant_col: str = "student_id",
                       pred_col: str = "salary_average") -> DataFrame:
    """Count, mean, population deviation and range of each entrant's uploads."""
    p = nan_to_null(pred_col)
    return submissions.select(F.col(entrant_col).alias("student_id"), p.alias("p")).groupBy(
        "student_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("p").alias("n"), F.avg("p").alias("mean"),
        F.stddev_pop("p").alias("std_pop"), F.min("p").alias("min"), F.max("p").alias("max"))


def select_best_upload(submissions: DataFrame, truth: DataFrame) -> DataFrame:
    """The upload (one ``submitted_at``) of each entrant that scores best.

    Uploads are scored by the same RMSPE in one grouped aggregate over
    ``(student_id, submitted_at)``; the pick is a ``min_by`` per entrant.
    """
    m = matched_uploads(submissions, truth)
    per_upload = m.groupBy("student_id", "submitted_at").agg(rmspe("truth", "pred").alias("rmspe"))
    r = F.col("rmspe")
    best = per_upload.groupBy("student_id").agg(
        F.min_by("submitted_at", F.when(r.isNotNull(), F.struct(r, F.col("submitted_at"))))
        .alias("best_submitted_at"),
        F.min(r).alias("rmspe"),
        F.count(F.lit(1)).alias("uploads"))
    return best.where(F.col("rmspe").isNotNull()).select(
        "student_id", "best_submitted_at", "rmspe", F.col("uploads").cast("long"))


def upload_trend(submissions: DataFrame, truth: DataFrame,
                 deadline: str = grades.DEFAULT_DEADLINE) -> DataFrame:
    """RMSPE of every upload (one ``submitted_at``) in time order per entrant.

    Uploads are scored in one grouped aggregate; the order, the change from
    the entrant's previous scored upload and the late flag come from a
    window per entrant, which holds one row per upload.
    """
    m = matched_uploads(submissions, truth)
    per_upload = m.groupBy("student_id", "submitted_at").agg(
        rmspe("truth", "pred").alias("rmspe"), F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("student_id").orderBy("submitted_at")
    prev = F.last("rmspe", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return per_upload.select(
        "student_id", "submitted_at", F.row_number().over(w).cast("int").alias("upload_no"),
        "rows", "rmspe", (F.col("rmspe") - prev).alias("change"),
        (F.col("submitted_at") > F.lit(deadline).cast("timestamp_ntz")).alias("late"))


def upload_timeline(submissions: DataFrame, truth: DataFrame) -> DataFrame:
    """Uploads, rows and matched rows per entrant per day, with the late share."""
    ids = truth.select(F.col("ID").alias("_tid")).distinct()
    rows = submissions.select("student_id", "ID", "submitted_at")
    flagged = rows.join(ids, rows["ID"] == ids["_tid"], "left")
    late = F.col("submitted_at") > F.lit(grades.DEFAULT_DEADLINE).cast("timestamp_ntz")
    return flagged.groupBy("student_id", F.to_date("submitted_at").alias("day")).agg(
        F.count_distinct("submitted_at").alias("uploads"), F.count(F.lit(1)).alias("rows"),
        F.count("_tid").alias("matched"), (F.count_if(late) / F.count(F.lit(1))).alias("late_share"))
