"""Context-triggered fingerprints of documents.

A rolling hash over seven bytes decides where a text is cut, so an insertion
moves only the cuts near it. Each chunk gives one character, and the
characters in order are the signature. The block size is the power of two that
leaves at least 32 chunks; a second signature at twice the size makes texts of
neighbouring block sizes comparable, by the edit distance of signatures.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WINDOW = 7
_MIN_CHUNKS = 32
_MAX_CHUNKS = 128
_FACTOR = np.uint32(0x01000193)
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_RUN = re.compile(rb"(.)\1{3,}", re.DOTALL)


def fingerprint(text: str | None) -> str:
    """``block:signature:signature`` at a block size (as a power of two) and the next.

    A null text counts as empty; the fingerprint of an empty text is ``0::``.
    """
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if not len(data):
        return "0::"
    rolling = data.copy()
    for _ in range(_WINDOW - 1):
        rolling[1:] = rolling[:-1] * _FACTOR + data[1:]
        rolling[0] = data[0]
    rolling = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(13)
    # A place ends a chunk at block size 2**k if its hash ends in k zero bits.
    zeros = np.bitwise_count((rolling & -rolling) - np.uint32(1))
    enough = np.flatnonzero(np.bincount(zeros)[::-1].cumsum()[::-1] >= _MIN_CHUNKS)
    block = int(enough[-1]) if len(enough) else 0
    return f"{block}:{_signature(rolling, zeros >= block)}:{_signature(rolling, zeros > block)}"


def _signature(rolling: np.ndarray, ends: np.ndarray) -> str:
    starts = np.concatenate(([0], np.flatnonzero(ends[:-1]) + 1))
    # Only texts that repeat themselves have more chunks than this; neighbours are then taken together.
    starts = starts[::-(-len(starts) // _MAX_CHUNKS)]
    sums = np.add.reduceat(rolling, starts, dtype=np.uint32)
    letters = _ALPHABET[sums >> np.uint32(26)].tobytes()
    # Long runs say little and would drown the rest.
    return _RUN.sub(rb"\1\1\1", letters).decode()


def fingerprint_column(text: Column) -> Column:
    """Fingerprints of a text column, computed in Arrow batches."""

    @F.pandas_udf("string")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(fingerprint)

    return fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 if their block sizes are too far apart."""
    x, y = F.split(a, ":"), F.split(b, ":")
    step = x[0].cast("int") - y[0].cast("int")
    alike = lambda p, q: 1 - F.levenshtein(p, q) / F.greatest(F.length(p), F.length(q), F.lit(1))
    return (F.when(a == b, 1.0).when(step == 0, alike(x[1], y[1])).when(step == 1, alike(x[1], y[2]))
            .when(step == -1, alike(x[2], y[1])).otherwise(0.0))
