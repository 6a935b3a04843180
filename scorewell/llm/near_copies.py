"""Near copies by SimHash fingerprints.

A text's 64-bit fingerprint is taken from its word shingles. Two fingerprints
that differ in at most ``max_bits`` bits agree in at least ``8 - max_bits`` of
their eight bytes, because each differing bit spoils one byte at most. An
inverted index over positional bytes finds them: its keys combine as many
bytes as any such pair must share, the pairs under a key are tallied, those
with enough equal bytes are verified bit by bit. Equal fingerprints enter the
index once, and a key yields the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell.llm.components import components
from scorewell.llm.storage import saved

_BYTES = 8
_SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed integer; 0 for a text without words.

    A bit is 1 if it is set in over half of the hashes of all shingles. A text
    of fewer words than a shingle has one shingle, all of its words.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    ends = list(accumulate(map(len, words), lambda end, n: end + n + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    joined = b" ".join(words)
    shingles = [joined[a:b] for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8", len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    # Sums of up to 255 rows fit a byte, which keeps the additions short.
    set_bits = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(bits)).view(">i8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprints (long) of a text column, computed in Arrow batches."""

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return fingerprints(text)


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Rows are in one component if a chain of fingerprints joins them in which
    neighbours differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id in it. Texts without words, null ones too, have fingerprint 0
    and are joined like any others. Rows with repeated ids each get their own
    result; null ids never name a component unless it has no other. Other
    columns are ignored, and an empty table gives no rows.
    """
    prints = saved(docs.select(docs[id_column].alias("doc_id"),
                               simhash_column(docs[text_column], shingle_words).alias("fingerprint")), "fingerprints")
    groups = _grouped(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), max_bits)
    least = groups.groupBy("group").agg(F.min("smallest").alias("component_id"))
    named = groups.join(least, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _grouped(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, smallest, group``: the component of each distinct fingerprint, named by one of them."""
    joined = components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    return distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        distinct["fingerprint"], "smallest", F.coalesce("component", distinct["fingerprint"]).alias("group"))


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits."""
    if not 0 <= max_bits < _BYTES:
        raise ValueError(f"max_bits must lie between 0 and {_BYTES - 1}")
    # Of all but one byte, a pair shares at least this many; one byte is left to the tally.
    shared = max(1, _BYTES - 1 - max_bits)
    positions = range(_BYTES - 1 if max_bits < _BYTES - 1 else _BYTES)
    keys = [F.struct(F.lit(n).alias("at"), F.col("fingerprint").bitwiseAND(F.lit(_mask(chosen))).alias("bytes"))
            for n, chosen in enumerate(combinations(positions, shared))]
    index = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("key.*", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _lists(batches):
            a, b = _forest(fingerprints, max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return index.repartition("at", "bytes").sortWithinPartitions("at", "bytes").mapInArrow(link, "a long, b long")


def _mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints under each key that has two or more."""
    at = key = None
    rest: list[np.ndarray] = []
    for batch in batches:
        ats, keys, prints = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero((np.diff(ats) != 0) | (np.diff(keys) != 0)) + 1
        bounds = np.concatenate(([0], cuts, [len(keys)]))
        if not len(keys):
            continue
        if rest and (ats[0], keys[0]) != (at, key):
            yield from _several(rest)
            rest = []
        if len(bounds) > 2:
            yield from _several([*rest, prints[:bounds[1]]])
            rest = []
            for i in np.flatnonzero(np.diff(bounds[1:-1]) > 1) + 1:
                yield prints[bounds[i]:bounds[i + 1]].view(np.uint64)
        rest.append(prints[bounds[-2]:])
        at, key = ats[-1], keys[-1]
    yield from _several(rest)


def _several(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
    if sum(map(len, parts)) > 1:
        yield np.concatenate(parts).view(np.uint64)


def _forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what pairs within ``max_bits`` join, at most one per fingerprint.

    Each fingerprint is compared with those that nothing has reached yet.
    """
    left, reached = prints, []
    a, b = [], []
    while len(left) or reached:
        if not reached:
            reached, left = [left[-1]], left[:-1]
        x = reached.pop()
        other = left ^ x
        tally = (other.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
        near = tally >= _BYTES - max_bits
        near[near] = np.bitwise_count(other[near]) <= max_bits
        if near.any():
            found = left[near]
            a.append(np.full(len(found), x))
            b.append(found)
            reached.extend(found)
            left = left[~near]
        elif not len(left):
            break
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def keep_first_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id.

    Null ids come last. Among equal ids the text's hash decides, and of rows
    that share id and text one stays, so ids may be missing or repeated.
    """
    # Whole rows in one column, so that no name of theirs meets another.
    rows = docs.select(F.struct("*").alias("row"), docs[id_column].alias("doc_id"),
                       F.xxhash64(docs[text_column]).alias("text_hash"))
    prints = saved(docs.select(docs[id_column].alias("doc_id"), F.xxhash64(docs[text_column]).alias("text_hash"),
                               simhash_column(docs[text_column], shingle_words).alias("fingerprint")), "fingerprints")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    keys = prints.groupBy("fingerprint", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    groups = _grouped(keys.groupBy("fingerprint").agg(F.min(F.struct(key.alias("key"), "n")).alias("smallest")), max_bits)
    first = groups.groupBy("group").agg(F.min("smallest").alias("first")).select(
        F.col("first.key.doc_id").alias("first_id"), F.col("first.key.text_hash").alias("first_hash"), F.col("first.n").alias("n"))
    first = saved(first, "first_copies")
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    single = rows.join(first.where("n = 1"), same, "left_semi").select("row")
    # Only rows that share id and text are gathered; their other columns decide, whatever the order of reading.
    equal = rows.join(first.where("n > 1"), same, "left_semi").groupBy("doc_id", "text_hash").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")).select("row")
    return single.unionAll(equal).select(*(F.col("row")[c].alias(c) for c in docs.columns))
