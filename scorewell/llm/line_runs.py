"""Removing repeated runs of lines, by a suffix array over line ids.

All lines of a corpus form sequences of line ids, one per document. Prefix
doubling sorts the suffixes: after a round, a suffix's rank orders it by its
first ``2**k`` lines, and the next round sorts by the pair of its own rank and
the rank ``2**k`` lines further on. Suffixes of equal rank are the intervals of
the suffix array whose common prefix is at least that long, so they start the
same run of lines. A run with an earlier occurrence, in order of document and
line, is a later copy and goes; the first copy of every run stays. Lines
without a word are not counted, so blank lines between them part no run.

Short runs also recur by chance, the more often the fewer words they have and
the larger the corpus is. They stay only while they recur as rarely as that.

Only lines that occur twice can belong to a repeated run, so the others leave
before the first round, and every round drops the suffixes that have become
unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell.llm.storage import saved

MIN_WORDS = 8
_WORD = r"[^\x20\x09-\x0D]"


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_hash, lines``: the numbers (from 0) of the lines that are later copies.

    Runs that overlap form a stretch, which goes with the blank lines inside it.
    No run of ``min_words`` words recurs by chance. Of ``n`` lines in the corpus,
    one of fewer words ``w`` may occur ``n ** ((1 - w / min_words) / 2)`` times;
    beyond that its later copies go too. Null ids, null texts and empty tables
    give no rows, and rows with equal id and text count as one document.
    """
    doc = F.struct(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("text"))
    placed = F.transform(F.split(docs[text_column], "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text")))
    lines = docs.where(docs[id_column].isNotNull()).select(
        doc.alias("doc"), F.posexplode(F.filter(placed, lambda x: x["text"].rlike(_WORD))).alias("at", "x"))
    lines = lines.select("doc", "at", "x.line", _line_id("x.text").alias("rank"), _words("x.text").alias("words"))
    numbered = saved(lines.distinct(), "lines")
    suffixes = _classes(numbered.select("doc", "at", "rank"), ["rank"])
    length, covered = 1, None
    while True:
        later = suffixes.where(F.struct("doc", "at") > F.col("first")).select("doc", "at", "n", F.lit(length).alias("length"))
        covered = later if covered is None else covered.unionAll(later)
        ahead = suffixes.select("doc", (F.col("at") - length).alias("at"), F.col("rank").alias("next"))
        suffixes = _classes(suffixes.select("doc", "at", "rank").join(ahead, ["doc", "at"]), ["rank", "next"])
        if suffixes.isEmpty():
            break
        length *= 2
    # The longer a run, the fewer its copies: the most are those of the line alone, the least those of the longest run.
    runs = covered.groupBy("doc", "at").agg(F.max("length").alias("length"), F.max("n").alias("alone"), F.min("n").alias("n"))
    return _stretches(runs, numbered, min_words)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines.

    All columns stay. A document that loses every line that has a word was a
    copy as a whole and leaves the table; all others stay, changed or not.
    """
    found = repeated_lines(docs, id_column, text_column, min_words)
    # Whole rows in one column, so that no name of theirs meets another.
    rows = docs.select(F.struct("*").alias("row"), docs[id_column].alias("doc_id"), docs[text_column].alias("text"),
                       F.xxhash64(docs[text_column]).alias("text_hash"))
    joined = rows.join(found, ["doc_id", "text_hash"], "left")
    # Both the split and the set difference are computed once per text, so long documents take linear time.
    others = lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "lines"), lambda i: F.get(x, i))
    left = F.array_join(F.transform(F.array(F.split("text", "\n")), others)[0], "\n")
    cut = joined.withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(left))
    kept = cut.where(F.col("lines").isNull() | F.col("text").rlike(_WORD))
    return kept.select(*(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))


def _line_id(line: str) -> Column:
    # Room between the hashes lets a rank be a line's hash plus a place within its class.
    return F.shiftright(F.xxhash64(line), 1)


def _words(line: str) -> Column:
    return F.size(F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def _classes(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes that share their keys with another, with their new rank and the class's size and first place."""
    classes = suffixes.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first"))
    if len(keys) == 2:
        # A class is split in the order of what follows; thin rows, one for each pair of classes.
        smaller = Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
        classes = classes.withColumn("place", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    else:
        classes = classes.withColumn("place", F.lit(0))
    shared = classes.where("n > 1").select(*keys, "place", "n", "first")
    ranked = suffixes.join(shared, keys).select("doc", "at", (F.col("rank") + F.col("place")).alias("rank"), "n", "first")
    return saved(ranked, "suffixes")


def _stretches(runs: DataFrame, numbered: DataFrame, min_words: int) -> DataFrame:
    """Lines of overlapping runs, where these recur more often than by chance, together or alone."""
    n_lines = numbered.count()
    recurs = lambda n, words: F.col(n) > F.pow(F.lit(float(n_lines)), (1 - F.col(words) / min_words) / 2)
    reach = F.max(F.col("at") + F.col("length")).over(
        Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("at") < reach, 0).otherwise(1)
    # Every line of a later copy is one itself, so each has its own row here.
    lines = runs.withColumn("begins", begins).withColumn(
        "stretch", F.sum("begins").over(Window.partitionBy("doc").orderBy("at"))).join(numbered, ["doc", "at"])
    spans = lines.groupBy("doc", "stretch").agg(
        F.sum("words").alias("all_words"), F.min("n").alias("n"), F.min("line").alias("low"), F.max("line").alias("high"),
        F.collect_list(F.when(recurs("alone", "words"), F.col("line"))).alias("alone"))
    gone = F.when(recurs("n", "all_words"), F.sequence("low", "high")).otherwise(F.col("alone"))
    return (spans.select("doc", gone.alias("lines")).where(F.size("lines") > 0).groupBy("doc")
            .agg(F.flatten(F.collect_list("lines")).alias("lines"))
            .select(F.col("doc.id").alias("doc_id"), F.col("doc.text").alias("text_hash"), "lines"))
