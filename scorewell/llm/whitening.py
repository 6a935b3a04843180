"""Whitening of vectors by their principal components.

Every task keeps the spectrum of the rows it has read: their number, sum, and
the eigenvalues and eigenvectors of their scatter matrix. New rows change it by
rank-one updates around the mean, each of which solves a secular equation; the
spectra of two tasks are joined in the same way. A Rayleigh-Ritz step over all
rows then removes what rounding the updates has left, and measures the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.llm.storage import saved
from scorewell.llm.vectors import finite_vectors, vector_width

_EPS = np.finfo(np.float64).eps
_HALVINGS = 60
_MERGED = 32  # spectra joined in one task
_NO_VARIANCE = 1e-12  # of the largest eigenvalue


class Spectrum:
    """Number, sum and scatter matrix of some rows, the matrix as eigenvalues and eigenvectors."""

    def __init__(self, width: int):
        self.n, self.total = 0, np.zeros(width)
        self.values, self.vectors = np.zeros(width), np.eye(width)

    def add_rows(self, rows: np.ndarray) -> None:
        """Take in a batch. The rows of its triangular factor have the batch's scatter matrix, and are never more than its width."""
        if len(rows):
            total = rows.sum(axis=0)
            self._join(len(rows), total, np.linalg.qr(rows - total / len(rows), mode="r"))

    def merge(self, other: Spectrum) -> None:
        """Take in the rows of another spectrum, one eigenpair after the other."""
        if other.n:
            self._join(other.n, other.total, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def _join(self, n: int, total: np.ndarray, scatter_rows: np.ndarray) -> None:
        between = (total / n - self.total / max(1, self.n)) * np.sqrt(self.n * n / (self.n + n))
        self.n, self.total = self.n + n, self.total + total
        for row in (*scatter_rows, between):
            self._update(row)

    def _update(self, row: np.ndarray) -> None:
        """The spectrum of the scatter matrix plus ``outer(row, row)``."""
        z = row @ self.vectors
        size = z @ z
        scale = max(self.values[-1], size)
        if scale == 0:
            return
        self._gather_equal(z, 8 * _EPS * scale)
        # Deflation: directions that the row does not touch keep their eigenpairs.
        active = np.flatnonzero(np.abs(z) * np.sqrt(size) > 8 * _EPS * scale)
        if len(active):
            values, turned = solve_secular(self.values[active], z[active])
            self.values[active] = values
            self.vectors[:, active] = self.vectors[:, active] @ turned
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _gather_equal(self, z: np.ndarray, tolerance: float) -> None:
        """Turn the eigenvectors of equal eigenvalues so that the row touches only the last of them."""
        starts = np.flatnonzero(np.diff(self.values, prepend=-np.inf) > tolerance)
        for start, end in zip(starts, [*starts[1:], len(z)]):
            length = np.sqrt(z[start:end] @ z[start:end])
            if end - start > 1 and length > 0:
                turned = np.append(np.zeros(end - start - 1), -np.copysign(length, z[end - 1]))
                mirror = z[start:end] - turned
                own = self.vectors[:, start:end]
                own -= np.outer(own @ mirror, mirror * (2 / (mirror @ mirror)))
                z[start:end] = turned
                self.values[start:end] = self.values[end - 1]


def solve_secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + outer(z, z)``.

    ``d`` rises strictly and no entry of ``z`` is 0. Each eigenvalue lies between
    two entries of ``d``, the last one above all, and is a root of
    ``1 + sum(z**2 / (d - x))``. Roots are measured from the closer entry.
    """
    above = np.append(d[1:], d[-1] + z @ z)
    half = (above - d) / 2
    squares = z * z
    falls_short = 1 + (squares / (d - (d + half)[:, None])).sum(axis=1) < 0
    falls_short[-1] = False  # nothing lies above the last entry to measure from
    origin = np.where(falls_short, above, d)
    distance = d - origin[:, None]  # of entry j from the origin of root i
    low, high = np.where(falls_short, -half, 0.0), np.where(falls_short, 0.0, half)
    high[-1] = 2 * half[-1]
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        rising = 1 + (squares / (distance - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    root = np.where(falls_short, low, high)
    gaps = root[:, None] - distance  # root i minus entry j
    # The row for which these roots are exact: its eigenvectors are orthogonal.
    others = np.abs(d[:, None] - d) + np.eye(len(d))
    exact = np.copysign(np.exp((np.log(np.abs(gaps)).sum(axis=0) - np.log(others).sum(axis=0)) / 2), z)
    vectors = (exact / gaps).T
    return origin + root, vectors / np.sqrt(np.square(vectors).sum(axis=0))


@dataclass
class Whitening:
    """Principal components of ``n`` rows, by falling eigenvalue, and how well they whiten them."""

    n: int
    total: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float


_SPECTRUM = "n long, total binary, eigenvalues binary, eigenvectors binary"


def _row(s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"n": s.n, "total": s.total.tobytes(), "eigenvalues": s.values.tobytes(),
                                        "eigenvectors": s.vectors.tobytes()}])


def _merged(rows: Iterator[dict], width: int) -> Spectrum:
    total = Spectrum(width)
    for r in rows:
        other = Spectrum(width)
        other.n, other.total = r["n"], np.frombuffer(r["total"])
        other.values, other.vectors = np.frombuffer(r["eigenvalues"]), np.frombuffer(r["eigenvectors"]).reshape(width, width)
        total.merge(other)
    return total


def corpus_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of all usable rows of a one-column table; tasks join a bounded number of spectra each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(width)
        for batch in batches:
            own.add_rows(finite_vectors(batch.column(0), width)[1])
        if own.n:
            yield _row(own)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _merged((r for batch in batches for r in batch.to_pylist()), width)
        if own.n:
            yield _row(own)

    spectra = saved(vectors.mapInArrow(read, _SPECTRUM), "spectra")
    while (n := spectra.count()) > _MERGED:
        spectra = saved(spectra.repartition(-(-n // _MERGED)).mapInArrow(merge, _SPECTRUM), "spectra")
    return _merged((r.asDict() for r in spectra.orderBy("n", "total").collect()), width)


def fit_whitening(rows: DataFrame, vector_column: str = "embedding", max_components: int = 32, tolerance: float = 1e-12,
                  max_refinements: int = 3) -> Whitening:
    """The principal components of all usable vectors of ``rows``.

    Every refinement projects all rows on the components and solves the small
    matrix of their products anew, until the whitened rows' covariance is within
    ``tolerance`` of the identity. Directions without variance are no components.
    """
    width = vector_width(rows, vector_column)
    vectors = rows.select(rows[vector_column].alias("vector"))
    spectrum = corpus_spectrum(vectors, width)
    n = max(1, spectrum.n)
    values, basis = spectrum.values[::-1] / n, np.linalg.qr(spectrum.vectors[:, ::-1])[0]
    for left in reversed(range(max_refinements + 1)):
        covariance = _projected_products(vectors, spectrum.total / n, basis) / n
        found = int((values > _NO_VARIANCE * values.max(initial=0)).sum())
        kept = slice(min(max_components, found))
        roots = np.sqrt(values[kept])
        error = float(np.abs(covariance[kept, kept] / np.outer(roots, roots) - np.eye(len(roots))).max(initial=0))
        if error <= tolerance or not left:
            break
        refined, turned = np.linalg.eigh(covariance)
        values, basis = refined[::-1], basis @ turned[:, ::-1]
    components = basis[:, kept]
    # The largest entry of every component is positive, so that reruns agree.
    largest = components[np.abs(components).argmax(axis=0), np.arange(len(roots))] if len(roots) else roots
    return Whitening(spectrum.n, spectrum.total, values[kept], components * np.copysign(1, largest), float(np.trace(covariance)), error)


def _projected_products(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The sum over all rows of the products of their places along the basis, seen from the mean."""
    width = len(mean)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            places = (finite_vectors(batch.column(0), width)[1] - mean) @ basis
            total += places.T @ places
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.mapInArrow(project, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(width * width)
    total[sums["at"]] = sums["value"]
    return total.reshape(width, width)


def whiten(rows: DataFrame, fitted: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, whitened, deviation`` for every row with a usable vector.

    ``whitened`` holds one number per component: each has mean 0 and variance 1
    over the fitted rows, and no two are correlated. ``deviation`` is the squared distance
    from the mean times the square of the number of rows: a whole number, and
    exact, for vectors of whole numbers; null if it exceeds a long. Vectors that
    are null or hold a null or non-finite entry are left out; shorter ones end
    in zeros. Repeated rows each give a row, and other columns are ignored.
    """
    source = rows.select(rows[id_column].alias("id"), rows[vector_column].alias("vector"))
    schema = T.StructType([source.schema["id"], T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    scaled, mean = fitted.components / np.sqrt(fitted.values), fitted.total / max(1, fitted.n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, matrix = finite_vectors(batch.column(1), len(mean))
            places = (matrix - mean) @ scaled
            offsets = np.arange(len(places) + 1, dtype=np.int32) * scaled.shape[1]
            apart = np.rint(fitted.n * matrix - fitted.total)
            too_large = np.square(apart).sum(axis=1) >= 2.0**63
            apart[too_large] = 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0).filter(pa.array(usable)), pa.ListArray.from_arrays(offsets, places.ravel()),
                pa.array(np.square(apart.astype(np.int64)).sum(axis=1), mask=too_large)], schema.names)

    return source.mapInArrow(project, schema)
