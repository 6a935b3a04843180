"""Array arithmetic as native higher-order expressions (no Python UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length arrays (null if any element is null)."""
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: x * y))


def norm(a: Column | str) -> Column:
    return F.sqrt(array_sum(F.transform(_c(a), lambda x: x * x)))


def has_null(a: Column | str) -> Column:
    return F.exists(_c(a), lambda x: x.isNull())


def squared_distance(a: Column | str, b: Column | str) -> Column:
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y)))


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    return F.sqrt(squared_distance(a, b))


def usable_pair(a: Column | str, b: Column | str) -> Column:
    """Both arrays present, the same length and free of null elements."""
    a, b = _c(a), _c(b)
    return (a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b))
            & ~has_null(a) & ~has_null(b))


def vector_angle(a: Column | str, b: Column | str) -> Column:
    """Angle in degrees between two vectors.

    The cosine is clamped to [-1, 1] before ``acos``. Null when either
    vector is null, holds a null, has norm 0, or the lengths differ.
    """
    a, b = _c(a), _c(b)
    na, nb = norm(a), norm(b)
    cosine = dot(a, b) / (na * nb)
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine))
    return F.when(usable_pair(a, b) & (na > 0) & (nb > 0), F.degrees(F.acos(clamped)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def sigmoid_deriv(a: Column) -> Column:
    """Derivative of the sigmoid expressed through its output ``a``."""
    return a * (F.lit(1.0) - a)


def row_dot(columns: list[str], weights: list[float]) -> Column:
    """Weighted sum of fixed columns as plain arithmetic (stays in codegen)."""
    expr = F.lit(0.0)
    for c, w in zip(columns, weights):
        expr = expr + F.col(c) * F.lit(float(w))
    return expr


TWO_PI = 2.0 * math.pi
