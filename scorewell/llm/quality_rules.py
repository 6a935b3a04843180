"""Quality rules whose limits follow each language and source.

Every document gets a few shares: symbols, capitals, repeated lines, and its
mean word length. Quantile sketches of them per language and source replace
fixed cutoffs: a document fails if a share lies far above the middle half of
its own group. Sketches merge, so a group with few documents uses the merged
sketch of its language, and a language with few that of the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell.llm.storage import saved

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Shares, and how far above its group's upper quartile one may lie in any case.
SLACK = {"symbols": 0.01, "capitals": 0.05, "repeated_lines": 0.25, "word_length": 0.5}
SPREAD = 4.0
MIN_GROUP = 200


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in windows of five words found twice or more in ``words``."""
    window = lambda w, i: F.xxhash64(*(F.get(w, i + k) for k in range(_WINDOW)))
    hashes = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - _WINDOW), lambda i: window(w, i))
    same = lambda s, x, i, step: F.coalesce(F.get(s, i + step)["hash"] == x["hash"], F.lit(False))
    found = lambda s: F.filter(s, lambda x, i: same(s, x, i, -1) | same(s, x, i, 1))
    ordered = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    places = lambda h: F.sort_array(F.transform(_let(ordered(h), found), lambda x: x["at"]))
    covered = lambda h: F.aggregate(
        places(h), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["n"] + at + _WINDOW - F.greatest(at, a["end"])).alias("n"), (at + _WINDOW).alias("end")),
        lambda a: a["n"])
    count = _let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > _WINDOW, count).otherwise(0).cast("long")


def text_counts(text: Column) -> list[Column]:
    """Counts over a whole text; all 0 for a null one."""
    text = F.coalesce(text, F.lit(""))
    removed = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    in_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))
    in_lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    return [_let(F.filter(F.split(text, _SPACE), lambda w: w != ""), in_words).alias("in_words"),
            _let(lines, in_lines).alias("in_lines"),
            removed(r"[#*$%&|<>]").cast("long").alias("n_symbols"), removed(r"\p{Lu}{2,}").alias("n_capitals")]


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                     source_column: str = "source") -> DataFrame:
    """One row per document: its language, source, counts, ``base_failed`` and ``kept``.

    A document fails outright with fewer than ten words, or with over a fifth
    of them in repeated five-word windows; null texts have no words. The others
    are held against the limits of their language and source. Nulls there form
    groups like any value. Rows with repeated ids are judged one by one, other
    columns are ignored, and an empty table gives no rows.
    """
    counts = saved(docs.select(
        docs[id_column].alias("doc_id"), docs[lang_column].alias("lang"), docs[source_column].alias("source"),
        F.xxhash64(docs[text_column]).alias("text_hash"), *text_counts(docs[text_column]))
        .select("doc_id", "lang", "source", "text_hash", "in_words.*", "in_lines.*", "n_symbols", "n_capitals"), "counts")
    chars, words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("word_chars", "n_words", "n_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = counts.withColumns({
        "base_failed": failed, "symbols": F.col("n_symbols") / chars, "capitals": F.col("n_capitals") / chars,
        "repeated_lines": F.col("n_dup_lines") / lines, "word_length": F.col("word_chars") / words})
    limits = group_limits(judged.where(~F.col("base_failed")))
    joined = judged.join(limits, judged["lang"].eqNullSafe(limits["_lang"]) & judged["source"].eqNullSafe(limits["_source"]), "left")
    within = reduce(lambda a, b: a & b, (F.col(c) <= F.col(f"{c}_limit") for c in SLACK))
    return joined.select(
        "doc_id", judged["lang"], judged["source"], "text_hash", "n_words", "word_chars", "n_symbols", F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        "n_repeat_words", "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def group_limits(shares: DataFrame) -> DataFrame:
    """Upper limits of all shares per language and source, from merged sketches."""
    sketches = saved(shares.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in SLACK)), "sketches")
    merged = lambda df, suffix, *by: df.groupBy(*by).agg(
        F.sum("n").alias(f"n{suffix}"), *(F.kll_merge_agg_double(c).alias(f"{c}{suffix}") for c in SLACK))
    by_lang, overall = merged(sketches, "_lang", F.col("lang").alias("of")), merged(sketches, "_all")
    wide = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(overall))  # one row
    best = lambda c: (F.when(F.col("n") >= MIN_GROUP, F.col(c)).when(F.col("n_lang") >= MIN_GROUP, F.col(f"{c}_lang"))
                      .otherwise(F.col(f"{c}_all")))
    quantile = lambda c, q: F.kll_sketch_get_quantile_double(best(c), F.lit(q))
    limit = lambda c, slack: quantile(c, 0.75) + F.greatest(SPREAD * (quantile(c, 0.75) - quantile(c, 0.25)), F.lit(slack))
    return wide.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                       *(limit(c, slack).alias(f"{c}_limit") for c, slack in SLACK.items()))


def keep_good(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
              source_column: str = "source") -> DataFrame:
    """``docs`` without the rows that the quality rules reject; all columns stay."""
    rejected = quality_verdicts(docs, id_column, text_column, lang_column, source_column).where("NOT kept").select(
        F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"))
    same = (docs[id_column].eqNullSafe(rejected["_id"]) & docs[lang_column].eqNullSafe(rejected["_lang"])
            & docs[source_column].eqNullSafe(rejected["_source"]) & (F.xxhash64(docs[text_column]) == rejected["_hash"]))
    return docs.join(rejected, same, "left_anti")
