"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of letter sequences. All
models share sorted arrays of n-grams, with one column of log
probabilities per language, so one search serves every language. A
text goes to the language with the lowest cross-entropy per character, and is
rejected if that lies above what the language's own training texts reach.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.llm.storage import saved

ORDER = 4  # characters of an n-gram; all but the last, of 21 bits each, fit one number
UNKNOWN = "und"
_DISCOUNT = 0.75
_SPACE = np.uint64(32)
_CHAR_BITS = np.uint64(21)
_BATCH_CHARS = 1 << 20


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower case, or 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(sys.maxunicode + 1))], np.uint32)


def ngrams(text: str | None) -> np.ndarray:
    """The text's n-grams, one for each letter and each end of a word.

    A row holds the characters before the last one, as one number, and the
    last one. Words are lower-case runs of letters with one space around them;
    a text without a letter has none.
    """
    if not text:
        return np.zeros((0, 2), np.uint64)
    letters = _letters()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    is_letter = letters > 0
    word_ends = ~is_letter
    word_ends[1:] &= is_letter[:-1]
    word_ends[:1] = False
    kept = np.where(is_letter, letters, _SPACE)[is_letter | word_ends]
    padded = np.concatenate((np.full(ORDER - 1, _SPACE), kept))
    context = np.zeros(len(kept), np.uint64)
    for i in range(ORDER - 1):
        context = (context << _CHAR_BITS) | padded[i:i + len(kept)]
    return np.column_stack((context, padded[ORDER - 1:]))


def _last(packed: np.ndarray, chars: int) -> np.ndarray:
    return packed & np.uint64((1 << int(_CHAR_BITS) * chars) - 1)


def _keys(places: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One number for each n-gram, from the place of its context in a sorted list and its last character."""
    return (places.astype(np.uint64) << _CHAR_BITS) | last


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams and how often each occurs."""
    contexts = np.unique(grams[:, 0])
    keys, n = np.unique(_keys(np.searchsorted(contexts, grams[:, 0]), grams[:, 1]), return_counts=True)
    return np.column_stack((contexts[keys >> _CHAR_BITS], _last(keys, 1))), n


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``keys``, -1 where absent."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


class LanguageModels:
    """Kneser-Ney models of several languages over shared sorted key arrays."""

    def __init__(self, levels: list[dict[str, tuple[np.ndarray, np.ndarray]]]):
        """``levels``: for each order from 1 and each language, the n-grams and their counts."""
        self.languages = sorted(levels[0])
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        nothing = np.zeros((0, 2), np.uint64), np.zeros(0)
        self._floor = -np.log(len(np.unique(np.concatenate([g[:, 1] for g, _ in levels[0].values()] or [nothing[1]]))) + 1)
        for order, counts in enumerate(levels, 1):
            self._add_level(order, [counts.get(x, nothing) for x in self.languages])

    def _add_level(self, order: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        contexts = np.unique(np.concatenate([g[:, 0] for g, _ in counts] or [np.zeros(0, np.uint64)]))
        known = [_keys(np.searchsorted(contexts, g[:, 0]), g[:, 1]) for g, _ in counts]
        keys = np.unique(np.concatenate(known or [np.zeros(0, np.uint64)]))
        own = (keys >> _CHAR_BITS).astype(np.int64)
        lower = np.exp(self.log_probabilities(np.column_stack((contexts[own], _last(keys, 1))), order - 1))
        log_p = np.empty((len(keys), len(counts)), np.float32)
        log_backoff = np.zeros((len(contexts), len(counts)), np.float32)
        for i, (found, (_, n)) in enumerate(zip(known, counts)):
            count = np.zeros(len(keys))
            count[np.searchsorted(keys, found)] = n
            total = np.bincount(own, count, len(contexts))
            kinds = np.bincount(own, count > 0, len(contexts))
            seen = total > 0
            backoff = np.where(seen, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            discounted = np.maximum(count - _DISCOUNT, 0) / np.maximum(total, 1)[own]
            log_p[:, i] = np.log(discounted + backoff[own] * lower[:, i])
            log_backoff[:, i] = np.log(backoff)
        self.levels.append((keys, log_p, contexts, log_backoff))

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """A row for each n-gram: the log probability of its last character in every language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), self._floor, np.float32)
        known, log_p, contexts, log_backoff = self.levels[order - 1]
        context = _find(contexts, _last(grams[:, 0], order - 1))
        at = np.where(context < 0, -1, _find(known, _keys(context, grams[:, 1])))
        out = log_p[at] if len(known) else np.zeros((len(grams), len(self.languages)), np.float32)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            out[missing] = self.log_probabilities(grams[missing], order - 1)
            context = context[missing]
            out[missing[context >= 0]] += log_backoff[context[context >= 0]]
        return out


def fit_language_models(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModels:
    """Models of every language in ``lang_column``, from all rows with a text and a language.

    Spark counts all n-grams, and from them the continuations of every shorter
    one. None is left out, however large the corpus. Models grow with the
    different sequences of four letters in use, of which languages have few.
    """
    source = labelled.where(labelled[lang_column].isNotNull()).select(
        labelled[lang_column].alias("lang"), labelled[text_column].alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                for grams in _joined(map(ngrams, texts)):
                    found, n = _counted(np.concatenate(grams))
                    context, last = found.astype(np.int64).T
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), pa.array(context), pa.array(last), pa.array(n)],
                        ["lang", "context", "last", "n"])

    counts = source.mapInArrow(count, "lang string, context long, last long, n long")
    counts = counts.groupBy("lang", "context", "last").agg(F.sum("n").alias("n"))
    counts = saved(counts, "ngrams")
    levels = [counts]
    longer = counts
    for order in range(ORDER - 1, 0, -1):
        # Every longer n-gram counts once for the one that it ends with.
        shorter = F.col("context").bitwiseAND((1 << int(_CHAR_BITS) * (order - 1)) - 1)
        longer = longer.groupBy("lang", shorter.alias("context"), "last").agg(F.count("*").alias("n"))
        levels.insert(0, longer)
    by_lang = lambda df, columns: {x: rows[columns].to_numpy(np.uint64) for x, rows in df.toPandas().groupby("lang")}
    grams = [by_lang(level, ["context", "last", "n"]) for level in levels]
    return LanguageModels([{x: (g[:, :2], g[:, 2].astype(np.float64)) for x, g in level.items()} for level in grams])


def identify_languages(docs: DataFrame, models: LanguageModels, known: DataFrame | None = None,
                       id_column: str = "doc_id", text_column: str = "text", rejected_share: float = 0.001) -> DataFrame:
    """``doc_id, lang_pred, score, cross_entropy, rejected`` for every row.

    ``lang_pred`` is ``und`` for a null text or one without a letter, and for
    all texts if no language was learned; their score is 0. ``score`` is the
    share of the best language in the likelihoods of all, over at most 50
    characters. With the ids ``known`` to be in a learned language, a limit is
    set per language above which only ``rejected_share`` of those lie, and
    texts beyond it are marked ``rejected``. Ties go to the first language by
    name. Rows with repeated ids are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("cross_entropy", T.DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for grams in _joined(ngrams(t.as_py()) for t in batch.column(1)) for x in _judged(grams, shared.value)]
            lang, score, entropy = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(entropy, pa.float64())], schema.names)

    scored = saved(source.mapInArrow(judge, schema), "languages")
    if known is None:
        return scored.withColumn("rejected", F.lit(False))
    own = scored.join(known.select(known[id_column].alias("doc_id")).distinct(), "doc_id", "left_semi")
    # One row per language.
    limits = own.groupBy("lang_pred").agg(F.percentile_approx("cross_entropy", 1 - rejected_share).alias("limit"))
    return (scored.join(F.broadcast(limits), "lang_pred", "left")
            .select(*scored.columns, F.coalesce(F.col("cross_entropy") > F.col("limit"), F.lit(False)).alias("rejected")))


def _joined(arrays: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Lists of arrays with about ``_BATCH_CHARS`` rows together."""
    part, size = [], 0
    for grams in arrays:
        part.append(grams)
        size += len(grams)
        if size >= _BATCH_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _judged(texts: list[np.ndarray], models: LanguageModels) -> list[tuple[str, float, float | None]]:
    out: list[tuple[str, float, float | None]] = [(UNKNOWN, 0.0, None)] * len(texts)
    lengths = np.array([len(t) for t in texts])
    full = np.flatnonzero(lengths)
    if not len(full) or not models.languages:
        return out
    starts = (np.cumsum(lengths) - lengths)[full]
    log_p = models.log_probabilities(np.concatenate(texts))
    entropy = -np.add.reduceat(log_p, starts, axis=0, dtype=np.float64) / lengths[full, None]
    best = entropy.argmin(axis=1)
    least = entropy[np.arange(len(full)), best]
    share = 1 / np.exp((least[:, None] - entropy) * np.minimum(lengths[full], 50)[:, None]).sum(axis=1)
    for i, b, s, e in zip(full, best, share, least):
        out[i] = models.languages[b], float(s), float(e)
    return out
