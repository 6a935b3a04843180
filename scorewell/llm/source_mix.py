"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has sent, itself
included, divided by the source's target. Sorted by finish time, the sources
advance in step, and the mix ends where the total budget is used up. Where a long
document would cross the end, its source sends the next ones that fit. A source
whose target exceeds its size starts again, up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell.llm.running import running_total
from scorewell.llm.storage import saved
from scorewell.operators.joins import broadcast_if_small

MAX_REPEATS = 3
_BUCKET_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    words = F.size(F.split(text, r"[\x20\x09-\x0D]+")).cast("long")
    # split() adds an empty piece where white space begins or ends the text.
    edges = sum(F.when(text.rlike(edge), 1).otherwise(0) for edge in (r"\A[\x20\x09-\x0D]", r"[\x20\x09-\x0D]\z"))
    return F.when(text.isNull() | ~text.rlike(r"[^\x20\x09-\x0D]"), F.lit(0)).otherwise(words - edges).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, source_rows, target`` for each source.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn and
    share the sum of all sizes. No target passes ``max_repeats`` times its
    source's size; the excess goes to the others by weight. So all targets are
    ``min(cap, weight * level)`` with one level. Sources are capped in the order
    in which a rising level reaches their caps; each cap below the level raises
    it for the others and each cap above would lower it, so the highest is right.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = by_source.withColumn("weight", (place - 1) % 3 + 1).withColumn("cap", max_repeats * F.col("source_size"))
    # One row per source from here on.
    everything = Window.partitionBy()
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = weighted.select(
        "*", F.sum("source_size").over(everything).alias("budget"), F.sum("weight").over(everything).alias("weights"),
        F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("capped"),
        F.coalesce(F.sum("weight").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("full"))
    level = (F.col("budget") - F.col("capped")) / (F.col("weights") - F.col("full"))
    reached = levels.withColumn("level", F.max(level).over(everything))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level"))
    return reached.select("source", "source_size", "source_rows", F.coalesce(target, F.lit(0.0)).alias("target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken, shuffled`` for every row.

    ``size`` counts words, ``copies`` says how often the mix holds the document
    and ``taken`` how many words that makes. The shuffle depends on ids, sizes
    and the seed alone, so reruns agree; rows with equal ids are told apart by
    their texts' hashes, and equal rows follow one another. Rows without words
    take part with size 0 and stay in the mix once. Null sources form a source
    of their own. An empty table gives no rows; other columns are ignored.
    """
    id_, text = docs[id_column], docs[text_column]
    sizes = saved(docs.select(
        id_.alias("doc_id"), docs[source_column].alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), id_, text).alias("shuffled")), "mix_sizes")
    targets = saved(source_targets(sizes, max_repeats), "mix_targets")
    # Repeated rows share one place in the queue.
    rows = sizes.groupBy("doc_id", "source", "size", "shuffled").agg(F.count("*").alias("equal"))
    queued = (rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("words", F.col("size") * F.col("equal")))
    spread = F.col("shuffled") / F.lit(2.0**64) + 0.5
    order = ["shuffled", "doc_id"]
    sent = running_total(queued, "words", order, F.floor(spread * F.ceil(F.col("source_rows") / _BUCKET_ROWS)), "sent",
                         ["source"])
    # One round more than the target asks for: the budget may end a little later than any target.
    rounds = F.least(F.lit(max_repeats), F.floor(F.col("target") / F.col("source_size")) + 2).cast("int")
    copies = sent.where("size > 0").select(
        "doc_id", "source", "size", "shuffled", "words", "target", "source_size",
        "sent", F.explode(F.sequence(F.lit(0), rounds - 1)).alias("round"))
    timed = saved(copies.withColumn("finish", (F.col("round") * F.col("source_size") + F.col("sent")) / F.col("target"))
                  .drop("target", "source_size", "sent"), "mix_times")
    totals = targets.agg(F.sum("source_size").alias("budget"), F.sum("source_rows").alias("n")).first()
    budget, n = totals["budget"] or 0, totals["n"] or 0
    slot = F.floor(F.col("finish") * F.lit(max(1, n // _BUCKET_ROWS)))
    order = ["finish", "source", "shuffled", "doc_id"]
    # A source that is through with its target by then sends no more.
    in_mix = (F.col("mixed") <= budget) & (F.col("finish") <= 1)
    mixed = saved(running_total(timed, "words", order, slot, "mixed").withColumn("taken", in_mix).drop("mixed"), "mixed")
    taken = (_with_gaps_filled(mixed, targets, order, slot).groupBy("doc_id", "source", "size", "shuffled")
             .agg(F.count("*").alias("copies")))
    key = ["doc_id", "source", "size", "shuffled"]
    kept = taken.select(*(F.col(c).alias(f"_{c}") for c in key), "copies")
    match = [sizes[c].eqNullSafe(kept[f"_{c}"]) for c in key]
    out = sizes.join(kept, match, "left").join(
        F.broadcast(targets.withColumnRenamed("source", "_of")), F.col("source").eqNullSafe(F.col("_of")))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.coalesce("copies", F.lit(0)))
    return out.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"), "shuffled")


def _with_gaps_filled(mixed: DataFrame, targets: DataFrame, order: list[str], slot: Column) -> DataFrame:
    """The taken copies, and of sources that miss their target by a hundredth or more the next ones that fit.

    A pass takes copies no larger than the gap until one would cross it. The
    others wait for the next pass, so each is shorter, and most mixes need none.
    """
    taken, left = mixed.where("taken"), mixed.where("NOT taken")
    while True:
        sent = taken.groupBy("source").agg(F.sum("words").alias("sent"))
        gap = targets["target"] - F.coalesce(sent["sent"], F.lit(0))
        gaps = saved(targets.join(sent, targets["source"].eqNullSafe(sent["source"]), "left").where(gap > 0.01 * targets["target"])
                .select(targets["source"].alias("_source"), gap.alias("gap")), "gaps")
        fitting = left.join(broadcast_if_small(gaps), left["source"].eqNullSafe(gaps["_source"])).where("words <= gap").drop("_source")
        filled = saved(running_total(fitting, "words", order, slot, "filled", ["source"])
                       .withColumn("taken", F.col("filled") <= F.col("gap")).select(*mixed.columns), "filled")
        if filled.isEmpty():
            return taken
        taken, left = taken.unionAll(filled.where("taken")), filled.where("NOT taken")


def draw_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix holds it, with all its columns."""
    mix = mix_sources(docs, id_column, text_column, source_column, max_repeats, seed)
    drawn = mix.where("copies > 0").select("doc_id", F.col("source").alias("of"), "shuffled", "copies").distinct()
    # Whole rows in one column, so that no name of theirs meets another.
    rows = docs.select(F.struct("*").alias("row"), docs[id_column].alias("id"), docs[source_column].alias("source"),
                       F.xxhash64(F.lit(seed), docs[id_column], docs[text_column]).alias("hash"))
    same = rows["id"].eqNullSafe(drawn["doc_id"]) & rows["source"].eqNullSafe(drawn["of"]) & (rows["hash"] == drawn["shuffled"])
    return rows.join(drawn, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
