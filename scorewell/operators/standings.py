"""Views of the competition beyond its final results: standings per day and copied predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SHARED = 1000  # entrants with the same value for an ID that are compared in one task


def daily_standings(matched: DataFrame) -> DataFrame:
    """``day, student_id, rmspe, rank, rank_change`` after every day with uploads.

    ``matched`` holds uploads with their truth. They are summed per entrant and
    day once; every later day adds to the sums, so entrants without new
    uploads stay in the list. A climb is positive.
    """
    off = F.pow((F.col("truth") - F.col("pred")) / F.col("truth"), 2)
    sums = matched.groupBy("student_id", F.to_date("submitted_at").alias("day")).agg(
        F.sum(F.when(F.col("truth") != 0, off)).alias("squares"), F.count_if(F.col("truth") != 0).alias("n"),
        F.bool_or(F.col("pred").isNull()).alias("incomplete"))
    days = sums.select("day").distinct()
    first = sums.groupBy("student_id").agg(F.min("day").alias("first"))
    listed = first.join(F.broadcast(days), F.col("day") >= F.col("first")).select("student_id", "day")  # one row per day
    so_far = Window.partitionBy("student_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    n, squares = F.sum("n").over(so_far), F.sum("squares").over(so_far)
    rmspe = F.when(~F.coalesce(F.max("incomplete").over(so_far), F.lit(False)), F.when(n > 0, 100 * F.sqrt(squares / n)).otherwise(0.0))
    scored = listed.join(sums, ["student_id", "day"], "left").select("day", "student_id", rmspe.alias("exact"))
    # One row per entrant and day from here on.
    ranked = scored.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("exact").asc_nulls_last())))
    before = F.lag("rank").over(Window.partitionBy("student_id").orderBy("day"))
    return ranked.select("day", "student_id", F.bround("exact", 4).alias("rmspe"), F.col("rank").cast("int"),
                         (before - F.col("rank")).cast("int").alias("rank_change"))


def copied_predictions(current: DataFrame) -> DataFrame:
    """``student_a, student_b, identical, smaller, share`` of all entrants that agree on an ID.

    ``current`` has one row ``student_id, ID, salary_average`` per entrant and ID.
    ``smaller`` counts the predictions of the entrant with fewer. A value that
    very many entrants share is compared in blocks of entrants, each in its own task.
    """
    shared = current.groupBy("ID", "salary_average").agg(F.count("*").alias("entrants")).where("entrants > 1")
    blocks = F.ceil(F.col("entrants") / _SHARED).cast("int")
    block = F.pmod(F.xxhash64("student_id"), blocks).cast("int")
    rows = current.join(shared, ["ID", "salary_average"]).select("ID", "salary_average", "student_id", block.alias("block"), blocks.alias("blocks"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = rows.select("ID", "salary_average", F.col("student_id").alias("student_a"), F.col("block").alias("block_a"), others.alias("block_b"))
    b = rows.select("ID", "salary_average", F.col("student_id").alias("student_b"), F.col("block").alias("block_b"), others.alias("block_a"))
    pairs = (a.join(b, ["ID", "salary_average", "block_a", "block_b"]).where("student_a < student_b")
             .groupBy("student_a", "student_b").agg(F.count("*").alias("identical")))
    sizes = current.groupBy("student_id").agg(F.count("*").alias("n"))
    of = lambda c: sizes.select(F.col("student_id").alias(f"student_{c}"), F.col("n").alias(f"n_{c}"))
    smaller = F.least("n_a", "n_b")
    return pairs.join(of("a"), "student_a").join(of("b"), "student_b").select(
        "student_a", "student_b", "identical", smaller.alias("smaller"), (F.col("identical") / smaller).alias("share"))


def rank_certainty(matched: DataFrame, width: float = 1.96) -> DataFrame:
    """``student_id, ids, rmspe, low, high, best_rank, worst_rank``: the range of each entrant's score and place.

    ``matched`` has ``student_id, ID, pred, truth``. The range reaches
    ``width`` standard errors of the mean squared error to both sides; repeated
    predictions of one ID are no separate evidence. Entrants with fewer than
    two scored IDs are not listed.
    """
    error = F.pow((F.col("truth") - F.col("pred")) / F.col("truth"), 2)
    scored = matched.where((F.abs("pred") < float("inf")) & (F.col("truth") != 0))
    per_id = scored.groupBy("student_id", "ID").agg(F.count("*").cast("double").alias("c"), F.sum(error).alias("e"))
    sums = per_id.groupBy("student_id").agg(
        F.count("*").alias("ids"), F.sum("c").alias("n"), (F.sum("e") / F.sum("c")).alias("mean"),
        F.var_samp("e").alias("var_e"), F.var_samp("c").alias("var_c"), F.covar_samp("e", "c").alias("cov")).where("ids >= 2")
    # An ID's sum of deviations is e - mean * c; over all IDs these add up to 0.
    spread = F.greatest(F.lit(0.0), F.col("var_e") - 2 * F.col("mean") * F.col("cov") + F.col("mean") ** 2 * F.col("var_c"))
    reach = width * F.sqrt(F.col("ids") * spread) / F.col("n")
    percent = lambda c: 100 * F.sqrt(F.greatest(F.lit(0.0), c))
    ranges = sums.select("student_id", "ids", percent(F.col("mean")).alias("rmspe"), percent(F.col("mean") - reach).alias("low"),
                         percent(F.col("mean") + reach).alias("high"))
    # One row per entrant. Both ends of all ranges in one order tell how many end before or begin up to each.
    end = lambda name, upper: F.struct(F.col(name).alias("at"), F.lit(upper).alias("upper"))
    order = Window.orderBy("at", "upper")
    placed = ranges.select("*", F.explode(F.array(end("low", 0), end("high", 1))).alias("end")).select("*", "end.*").select(
        *ranges.columns, "upper", F.sum("upper").over(order).alias("ended"), F.sum(1 - F.col("upper")).over(order).alias("begun"))
    return placed.groupBy(*ranges.columns).agg(
        F.max(F.when(F.col("upper") == 0, F.col("ended") + 1)).alias("best_rank"),
        F.max(F.when(F.col("upper") == 1, F.col("begun"))).alias("worst_rank"))
