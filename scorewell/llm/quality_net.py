"""Text quality from a convolutional network over bytes.

Learned filters run over all bytes of a text. Within each chunk, and chunks
overlap by a filter's width, only the strongest answer of every filter counts;
the largest and the mean answer over all chunks give one probability. Filters
read bytes through lookup tables, so scoring is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1024
_WIDTH = 6
_FILTERS = 24
_BLOCK = 128 * CHUNK
_BATCH = 32


def _bytes(text: str | None) -> np.ndarray:
    data = (text or "").encode() or b" "
    return np.frombuffer(data + bytes(_WIDTH - 1), np.uint8)


class QualityNetwork:
    """Filters as tables ``(place, byte, filter)``, and the weights of what they find."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.parameters = {
            "filters": random.normal(0, 0.1, (_WIDTH, 256, _FILTERS)).astype(np.float32),
            "bias": np.zeros(_FILTERS, np.float32),
            "weights": random.normal(0, 0.1, 2 * _FILTERS).astype(np.float32),
            "offset": np.zeros(1, np.float32)}
        self.prior = 0.0

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Each filter's answer at each byte."""
        filters, n = self.parameters["filters"], len(data) - _WIDTH + 1
        out = filters[0].take(data[:n], axis=0)
        for i in range(1, _WIDTH):
            out += filters[i].take(data[i:i + n], axis=0)
        return out

    def score(self, text: str | None) -> float:
        """The probability that the text is good; an empty or null one counts as a space."""
        data = _bytes(text)
        n = len(data) - _WIDTH + 1
        pooled = np.concatenate([
            np.maximum.reduceat(block := self.answers(data[i:i + _BLOCK + _WIDTH - 1]), np.arange(0, len(block), CHUNK), axis=0)
            for i in range(0, n, _BLOCK)])
        found = np.maximum(pooled + self.parameters["bias"], 0)
        logit = np.concatenate((found.max(axis=0), found.mean(axis=0))) @ self.parameters["weights"]
        return float(1 / (1 + np.exp(-np.clip(logit + self.parameters["offset"][0] + self.prior, -30, 30))))

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        p = self.parameters
        out = {k: np.zeros_like(v) for k, v in p.items()}
        for data, label in zip(texts, labels):
            answers = self.answers(data)
            starts = np.arange(0, len(answers), CHUNK)
            at = np.array([answers[i:i + CHUNK].argmax(axis=0) + i for i in starts])
            found = np.maximum(answers[at, np.arange(_FILTERS)] + p["bias"], 0)
            strongest = found.argmax(axis=0)
            features = np.concatenate((found.max(axis=0), found.mean(axis=0)))
            logit = features @ p["weights"] + p["offset"][0]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) / len(texts)
            out["weights"] += error * features
            out["offset"] += error
            back = np.tile(error * p["weights"][_FILTERS:] / len(starts), (len(starts), 1))
            back[strongest, np.arange(_FILTERS)] += error * p["weights"][:_FILTERS]
            back *= found > 0
            out["bias"] += back.sum(axis=0)
            for i in range(_WIDTH):
                np.add.at(out["filters"][i], (data[at + i], np.arange(_FILTERS)), back)
        return out

    def fit(self, good: list[np.ndarray], bad: list[np.ndarray], steps: int, rate: float, seed: int = 1) -> None:
        """Adam steps on batches with as many good texts as bad ones."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        square = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        labels = np.repeat([1.0, 0.0], _BATCH // 2)
        for step in range(1, steps + 1):
            batch = [part[i] for part in (good, bad) for i in random.integers(len(part), size=_BATCH // 2)]
            for k, g in self.gradients(batch, labels).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.parameters[k] -= size * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)


def fit_quality_network(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", per_label: int = 1000, max_chars: int = 50_000,
                        steps: int = 400, rate: float = 0.01) -> QualityNetwork:
    """A network fitted on a sample of the labelled documents.

    The sample holds at most ``per_label`` documents of each label, those with
    the smallest hashes of their ids; longer texts than ``max_chars`` are not
    sampled. These two bound what the driver receives. Null labels are left out.
    With one label missing, the network gives every text the share of good ones.
    """
    network = QualityNetwork()
    known = labels.where(F.col(label_column).isin(0, 1)).select(id_column, label_column)
    counts = {r[label_column]: r["count"] for r in known.groupBy(label_column).count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    network.prior = float(np.log((good + 1) / (bad + 1)))
    chosen = [known.where(F.col(label_column) == x).orderBy(F.xxhash64(id_column), id_column).limit(per_label) for x in (0, 1)]
    sample = (docs.select(id_column, text_column).where(F.length(text_column) <= max_chars).join(F.broadcast(chosen[0].unionAll(chosen[1])), id_column)
              .select(text_column, label_column, id_column).toPandas().sort_values(id_column))
    texts = {x: [_bytes(t) for t in sample.loc[sample[label_column] == x, text_column]] for x in (0, 1)}
    if texts[0] and texts[1]:
        network.fit(texts[1], texts[0], steps, rate)
    else:
        network.parameters["weights"][:] = 0
    return network


def quality_score(text: Column, network: QualityNetwork) -> Column:
    """The network's probability for each text, computed in Arrow batches."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(network.score).astype("float64")

    return scores(text)
