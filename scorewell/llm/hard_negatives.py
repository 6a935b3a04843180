"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Both searches are threshold joins. Anchors first look for rows that score far
above a threshold; those that find too few look again with a lower one. Each
task holds one part of the rows in an inverted index and lets the anchors
stream past it. The index leaves out the dimensions at a row's end whose norm
is too small to reach the threshold. What the indexed ones add up to, plus the
most that the others can add, decides which pairs are worth an exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell.llm.storage import saved
from scorewell.llm.vectors import finite_vectors, vector_width

_PART_NUMBERS = 1 << 22  # entries of all vectors in one index
_ANCHORS = 128  # anchors scored at a time
_DIMENSIONS = 8  # indexed dimensions added at a time
_PAIRS = 1 << 16  # pairs checked at a time
_ANY = 2**62
_FOUND = "anchor_id long, window long, id long, score long"


def scaled_vectors(rows: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int, width: int) -> DataFrame:
    """``id, label, vector, squared, place`` of the usable rows.

    Entries become whole numbers ``floor(scale * x)``, and ``squared`` is the sum of
    their squares. ``place`` counts rows, so that equal rows can be dealt evenly.
    """
    source = rows.where(rows[id_column].isNotNull() & rows[label_column].isNotNull()).select(
        rows[id_column].cast("long").alias("id"), rows[label_column].cast("long").alias("label"), rows[vector_column].alias("vector"))
    names = ["id", "label", "vector", "squared", "place"]

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        for batch in batches:
            usable, matrix = finite_vectors(batch.column(2), width)
            kept, whole = batch.filter(pa.array(usable)), np.floor(scale * matrix)
            yield pa.RecordBatch.from_arrays([
                kept.column(0), kept.column(1), pa.array([v.tobytes() for v in whole], pa.binary()),
                pa.array(np.square(whole).sum(axis=1).astype(np.int64)), pa.array(np.arange(place, place + len(whole)))], names)
            place += len(whole)

    return source.mapInArrow(scaled, "id long, label long, vector binary, squared long, place long")


class NormIndex:
    """An inverted index over vectors that answers threshold searches.

    Dimensions with much weight come first. ``rest[i, k]`` is the norm of what
    row i holds from its k-th dimension on.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self.ids, self.labels, self.vectors = ids, labels, np.ascontiguousarray(vectors[:, self.order])
        self.rest = _rest_norms(self.vectors)

    def search(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs (anchor, row) with a score of ``least[anchor]`` or more, and their exact scores."""
        anchors = anchors[:, self.order]
        rest = _rest_norms(anchors)
        needed = (least / np.maximum(rest[:, 0], 1e-300)).min()
        # A row is listed under its first dimensions, until the norm of the others can't reach any threshold.
        listed = (self.rest[:, :-1] >= needed).sum(axis=1) if needed > 0 else np.full(len(self.ids), anchors.shape[1])
        by_length = np.argsort(-listed, kind="stable")
        listed = listed[by_length]
        rows = self.vectors[by_length]
        partial = np.zeros((len(anchors), len(rows)))
        for k in range(0, anchors.shape[1], _DIMENSIONS):
            n = np.searchsorted(-listed, -k)  # rows listed under more than k dimensions come first
            partial[:, :n] += anchors[:, k:k + _DIMENSIONS] @ rows[:n, k:k + _DIMENSIONS].T
        # Dimensions were added by the block, so the rest begins at the next block.
        end = np.minimum(-(-listed // _DIMENSIONS) * _DIMENSIONS, anchors.shape[1])
        partial += rest[:, end] * self.rest[by_length, end]
        anchor, at = np.nonzero(partial >= (least - 1)[:, None])
        score = np.concatenate([np.einsum("ij,ij->i", anchors[anchor[i:i + _PAIRS]], rows[at[i:i + _PAIRS]])
                                for i in range(0, max(1, len(at)), _PAIRS)]).astype(np.int64)
        reached = score >= least[anchor]
        return anchor[reached], by_length[at[reached]], score[reached]


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    squares = np.cumsum(np.square(vectors[:, ::-1]), axis=1)[:, ::-1]
    return np.sqrt(np.column_stack((squares, np.zeros(len(vectors)))))


def _best_in_windows(index: NormIndex, part: list[dict], percent: int | None, same_label: bool, count: int) -> list[np.ndarray]:
    """For each window of each anchor, the ``count`` highest scores in it: anchor id, window, row id, score."""
    vectors = np.stack([np.frombuffer(a["vector"], np.float64) for a in part])
    owner = np.repeat(np.arange(len(part)), [len(a["windows"]) for a in part])
    name, high, base = np.array([[w["window"], w["high"], w["base"]] for a in part for w in a["windows"]], np.int64).T
    low = np.full(len(base), -_ANY) if percent is None else -(-percent * base // 100)
    least = np.full(len(part), _ANY)
    np.minimum.at(least, owner, low)
    anchor, row, score = index.search(vectors, least.astype(np.float64))
    ids, labels = (np.array([a[c] for a in part]) for c in ("anchor_id", "label"))
    wanted = ((index.labels[row] == labels[anchor]) == same_label) & (index.ids[row] != ids[anchor])
    anchor, row, score = anchor[wanted], row[wanted], score[wanted]
    ranked = np.lexsort((index.ids[row], -score, anchor))
    anchor, row, score = anchor[ranked], row[ranked], score[ranked]
    found = []
    for a, w, lowest, highest in zip(owner, name, low, high):
        start, end = np.searchsorted(anchor, (a, a + 1))
        first = start + np.searchsorted(-score[start:end], -highest)
        best = slice(first, min(end, first + count))
        hits = score[best] >= lowest
        found.append(np.column_stack((np.full(hits.sum(), ids[a]), np.full(hits.sum(), w), index.ids[row[best]][hits], score[best][hits])))
    return found


def _threshold_join(rows: DataFrame, anchors: DataFrame, parts: int, percent: int | None, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows in each window of each anchor that score ``percent`` of its base or more.

    Rows are dealt into parts of bounded size. Every part gets all anchors, which
    stream past its index in small groups, so no task holds all of either side.
    """
    of_rows = rows.select((F.col("place") % parts).cast("int").alias("part"), F.lit(False).alias("anchor"),
                          F.col("id").alias("anchor_id"), "label", "vector",
                          F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    of_anchors = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("anchor"),
                                "anchor_id", "label", "vector", "windows")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, index = None, [], None
        for batch in batches:
            of_part = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(of_part, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(of_part)]):
                if of_part[start] != part:
                    part, held, index = of_part[start], [], None
                piece = batch.slice(start, end - start)
                is_anchor = piece.column(1).to_numpy(zero_copy_only=False)
                if not is_anchor.all():
                    held.append(piece.filter(pa.array(~is_anchor)).select([2, 3, 4]))
                if not is_anchor.any() or not held:
                    continue
                if index is None:
                    table = pa.Table.from_batches(held)
                    vectors = np.frombuffer(b"".join(table.column(2).to_pylist()), np.float64).reshape(len(table), -1)
                    index = NormIndex(table.column(0).to_numpy(), table.column(1).to_numpy(), vectors)
                asking = piece.filter(pa.array(is_anchor)).to_pylist()
                for i in range(0, len(asking), _ANCHORS):
                    found = np.concatenate(_best_in_windows(index, asking[i:i + _ANCHORS], percent, same_label, count))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], ["anchor_id", "window", "id", "score"])

    dealt = of_rows.unionByName(of_anchors).repartition(parts, "part").sortWithinPartitions("part", "anchor")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "id")
    return dealt.mapInArrow(join, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _fill_windows(rows: DataFrame, anchors: DataFrame, parts: int, percents: list[int | None], same_label: bool, count: int) -> DataFrame:
    """Lower the threshold step by step, each time for the anchors that have a window with free places."""
    done = []
    for percent in percents:
        found = saved(_threshold_join(rows, anchors, parts, percent, same_label, count), "closest")
        if percent == percents[-1]:
            done.append(found)
            break
        filled = found.groupBy("anchor_id").agg(F.count("*").alias("n"))
        filled = (anchors.select("anchor_id", F.size("windows").alias("places")).join(filled, "anchor_id")
                  .where(F.col("n") == count * F.col("places")).select("anchor_id"))
        done.append(found.join(filled, "anchor_id", "left_semi"))
        anchors = saved(anchors.join(filled, "anchor_id", "left_anti"), "open_anchors")
        if anchors.isEmpty():
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", n_positives: int = 5, n_negatives: int = 5, min_percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of vectors whose entries are rounded down to whole
    numbers of ``1 / scale``, so they are exact and the same on every run as
    long as squared lengths stay below 2**53. An anchor's positives are its best other
    rows of the same label. The negatives of each are the best rows of other
    labels that score between ``min_percent`` percent of the positive's score and
    all of it. Higher scores come first, then smaller ids.

    Rows take no part if their id, label or vector is null or an entry is null
    or not finite. Shorter vectors end in zeros. Of several anchors with the same
    id the one with the smallest label and vector counts, and no row with an
    anchor's id is among its matches. Repeated rows each take a rank. Other columns are ignored.
    """
    width = vector_width(rows, vector_column)
    usable = saved(scaled_vectors(rows, id_column, vector_column, label_column, scale, width), "scaled_vectors")
    wanted = rows.where(is_anchor).select(rows[id_column].cast("long").alias("id")).distinct()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(usable.count() * width / _PART_NUMBERS))
    anchors = saved(usable.join(wanted, "id", "left_semi").groupBy(F.col("id").alias("anchor_id"))
                    .agg(F.min(F.struct("label", "vector", "squared")).alias("row")).select("anchor_id", "row.*"), "anchors")
    window = lambda name, high, base: F.struct(name.cast("long").alias("window"), high.cast("long").alias("high"), base.alias("base"))

    closest = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(_ANY), F.col("squared"))))
    positives = saved(_fill_windows(usable, closest, parts, [60, 30, None], True, n_positives).select(
        "anchor_id", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    windows = positives.groupBy("anchor_id").agg(F.collect_list(window(F.col("window"), score, score)).alias("windows"))
    percents = sorted({min_percent, (100 + min_percent) // 2}, reverse=True)
    negatives = _fill_windows(usable, anchors.join(windows, "anchor_id"), parts, percents, False, n_negatives)
    return negatives.join(positives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
