"""Toxicity from character n-grams scaled by naive Bayes.

A text counts as the set of its hashed character n-grams. How much more often
toxic texts hold an n-gram than clean ones gives its log-count ratio, from all
labelled texts. A linear classifier on these ratios, fitted on a sample, tells
which n-grams matter; it divides by the length of a text's ratio vector, so
that long texts are judged like short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = (4, 5, 6)
_BITS = 20  # n-grams are hashed to 2**_BITS numbers
_SLICES = 64
_BLOCK = 1 << 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, with well mixed bits


class NgramReader:
    """Turns texts into sets of hashed n-grams."""

    def __init__(self):
        self._last_use = np.full(1 << _BITS, -1)
        self._uses = 0

    def read(self, text: str | None) -> np.ndarray:
        """The text's different n-grams as numbers; a null text counts as empty."""
        chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), "<u4")
        first_use, found = self._uses, []
        for at in range(0, len(chars), _BLOCK):
            block = chars[at:at + _BLOCK + max(ORDERS) - 1].astype(np.uint64)
            hashed = np.zeros(len(block), np.uint64)
            for n in range(1, min(max(ORDERS), len(block)) + 1):
                hashed = hashed[:len(block) - n + 1] * _FACTOR + block[n - 1:]
                if n in ORDERS:
                    numbers = ((hashed + np.uint64(n)) * _FACTOR >> np.uint64(64 - _BITS)).astype(np.int64)
                    found.append(self._new(numbers, first_use))
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def _new(self, numbers: np.ndarray, first_use: int) -> np.ndarray:
        """Each number once, without those used since ``first_use``."""
        numbers = numbers[self._last_use[numbers] < first_use]
        uses = np.arange(self._uses, self._uses + len(numbers))
        self._last_use[numbers] = uses
        self._uses += len(numbers)
        return numbers[self._last_use[numbers] == uses]


class ToxicityModel:
    """Log-count ratios of all n-grams and the classifier's weights on them."""

    def __init__(self, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, min_texts: int, min_ratio: float):
        """``toxic`` and ``clean``: how many texts of each kind hold each n-gram."""
        ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
        ratio[(toxic + clean < min_texts) | (np.abs(ratio) < min_ratio)] = 0
        self.ratio = ratio.astype(np.float32)
        self.weighted = np.zeros_like(self.ratio)
        self.offset = float(np.log((n_toxic + 1) / (n_clean + 1)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int, rate: float, penalty: float) -> None:
        """Logistic regression by Adam steps over all ``texts``; both labels weigh the same."""
        texts = [t[self.ratio[t] != 0] for t in texts]
        row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        used, column = np.unique(np.concatenate(texts), return_inverse=True)
        value = self.ratio[used][column]
        value /= np.sqrt(np.bincount(row, value * value, len(texts)))[row]
        share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
        weights = np.zeros(len(used) + 1)  # the last one is the offset
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            logit = np.bincount(row, weights[column] * value, len(texts)) + weights[-1]
            error = (1 / (1 + np.exp(-logit)) - labels) * share
            slope = np.append(np.bincount(column, error[row] * value, len(used)) + penalty / len(texts) * weights[:-1], error.sum())
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weighted[used] = weights[:-1] * self.ratio[used]
        self.offset = float(weights[-1])

    def score(self, ngrams: np.ndarray) -> float:
        """The probability that a text with these n-grams is toxic."""
        length = np.sqrt(np.square(self.ratio[ngrams]).sum(dtype=np.float64)) or 1.0
        logit = self.weighted[ngrams].sum(dtype=np.float64) / length + self.offset
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _text_counts(labelled: DataFrame) -> np.ndarray:
    """How many clean and toxic texts hold each n-gram, from every row of ``text, label``.

    Tasks send dense slices of their counts, which are added up slice by slice,
    so the driver receives one number per label and hash whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = NgramReader(), np.zeros((2, 1 << _BITS), np.int32)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[label, reader.read(text.as_py())] += 1
        if counts.any():
            yield _rows({i: part for i, part in enumerate(np.split(counts, _SLICES, axis=1))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[i] = sums.get(i, np.int64(0)) + np.frombuffer(part.as_py(), np.int32).reshape(2, -1)
        if sums:
            yield _rows(sums)

    def _rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([p.tobytes() for p in parts.values()])],
                                          ["slice", "counts"])

    schema = "slice int, counts binary"
    found = labelled.mapInArrow(count, schema).repartition(_SLICES, "slice").mapInArrow(add, schema).collect()
    totals = np.zeros((2, _SLICES, (1 << _BITS) // _SLICES), np.int64)
    for r in found:
        totals[:, r["slice"]] = np.frombuffer(r["counts"], np.int64).reshape(2, -1)
    return totals.reshape(2, -1)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "toxic", per_label: int = 1000, max_chars: int = 50_000, min_texts: int = 3,
                       min_ratio: float = 1.0, steps: int = 100, rate: float = 0.3, penalty: float = 0.1) -> ToxicityModel:
    """A model of the labelled documents; labels other than 0 and 1 are left out.

    N-grams are counted over all labelled texts; those in fewer than
    ``min_texts`` of them, or with a log ratio below ``min_ratio``, say nothing.
    The classifier is fitted on at most ``per_label`` texts of each label of up to
    ``max_chars`` characters, those with the smallest hashes of their ids. With
    one label missing, every text gets the share of toxic ones.
    """
    known = labels.where(labels[label_column].isin(0, 1)).select(
        labels[id_column].alias("id"), labels[label_column].cast("int").alias("label"))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    n = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    # Labels grow with the documents, so they are never sent whole to every task.
    clean, toxic = _text_counts(texts.join(known.hint("merge"), "id").select("text", "label"))
    model = ToxicityModel(toxic, clean, n.get(1, 0), n.get(0, 0), min_texts, min_ratio)
    chosen = [known.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(per_label) for x in (0, 1)]
    sample = (texts.where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
              .join(F.broadcast(chosen[0].unionAll(chosen[1])), "id").toPandas().sort_values(["id", "text"]))
    if sample["label"].nunique() == 2:
        reader = NgramReader()
        model.fit([reader.read(t) for t in sample["text"]], sample["label"].to_numpy(float), steps, rate, penalty)
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that each text is toxic, computed in Arrow batches; null and empty texts get one too."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = NgramReader()
        for batch in texts:
            yield batch.map(lambda t: model.score(reader.read(t))).astype("float64")

    return scores(text)
